"""Allow and block rules for URLs, found by a trie over host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlTrie:
    """Host labels from the last to the first, then path segments.

    The path of a rule ends inside a segment (``/en/`` ends in an empty one), so each
    node keeps the endings of its rules and every url segment that starts with one fits.
    """

    def __init__(self, rules: Iterable[UrlRule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".") if rule.host else []):
                node = node.setdefault(label, {})
            *segments, ending = rule.path.split("/")
            node = node.setdefault("/", {})
            for segment in segments:
                node = node.setdefault(segment, {})
            # The longest rule wins, then the one with the longer host, then block.
            rank = (len(rule.host) + len(rule.path), len(rule.host), rule.verdict == "block")
            found = node.setdefault("//", {})
            found[ending] = max(found.get(ending, (rank,)), (rank, rule.host + rule.path, rule.verdict))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The winning rule, written as host and path, and its verdict; nulls if none fits."""
        best: tuple = ()
        node, labels, segments = self.root, host.split("."), path.split("/")
        while node is not None:
            paths = node.get("/")
            for segment in segments:
                if paths is None:
                    break
                for ending, found in paths.get("//", {}).items():
                    if segment.startswith(ending):
                        best = max(best, found)
                paths = paths.get(segment) if segment != "//" else None
            node = node.get(labels.pop()) if labels else None
        return best[1:] if best else (None, None)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a url; both empty for a null or a text without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def url_verdict(
    spark: SparkSession, host: Column, path: Column, rules: Iterable[UrlRule], default: str = "allow", max_rules: int = 200_000
) -> Column:
    """Struct of ``rule`` (null if none fits) and ``verdict`` (then ``default``) for each url.

    The trie goes to every executor, so more than ``max_rules`` rules are refused.
    Null hosts and paths count as empty; repeated urls are judged alike.
    """
    rules = list(rules)
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules are more than max_rules={max_rules}, the bound of the trie sent to executors")
    trie = spark.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        find = trie.value.find
        found = [find(h, p) for h, p in zip(hosts.fillna(""), paths.fillna(""))]
        return pd.DataFrame([(rule, verdict or default) for rule, verdict in found], columns=["rule", "verdict"])

    return judge(host, path)
