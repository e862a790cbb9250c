"""Reference SQL (DuckDB dialect) stating what each job returns at its default clock.

The statements read the raw tables ``feed_actions``, ``message_actions`` and
``metric_points`` as views and are used by the tests to check the Spark jobs.
Timestamps are converted to UTC with ``timezone('UTC', ...)`` so the result does
not depend on the DuckDB session's time zone.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``, with each ``{{other}}`` replaced by the text of ``other.sql``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    for match in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + match + "}}", load(match))
    return text


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
