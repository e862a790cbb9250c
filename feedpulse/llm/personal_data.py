"""Personal data in texts: mail and network addresses, card, phone and account numbers.

One pass over a text finds the few characters and words that can belong to such data: at
signs, plus signs, digits, schemes and cues like "IBAN". A parser for the kind then looks
around each of them for where the data begins and ends, and checks it. Text without any of
them is never looked at again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.tokens import text_batches

#: Kinds in the order in which they are listed. The first four are the base kinds, found wherever they stand.
KINDS = ("email", "ip", "card", "phone", "account", "url")
BASE_KINDS = KINDS[:4]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Words in front of a number that names an account or opens one, each written small, large or with a capital.
CUES = ("account", "customer", "iban", "login", "passport", "password", "secret", "ssn", "token", "user")
NUMBER = re.compile(r"(?:[ _-](?i:id|key|no|nr|number)\b)?\.? ?[:=#] ?[\"']?([A-Za-z0-9][A-Za-z0-9_-]{4,}[A-Za-z0-9])")
IBAN = re.compile(r":? ?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
# An address with the name, and perhaps the password, of a user.
LOGIN_URL = re.compile(r"://[^\s/?#@\"'<>]+@[A-Za-z0-9.-]+(?::[0-9]+)?(?:[/?#][^\s\"'<>]*)?")
SCHEME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-"


class Span(NamedTuple):
    """Data of ``KINDS[kind]`` from character ``start`` up to ``end``, which is not part of it."""

    kind: int
    start: int
    end: int


@cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in ("@", "+", "://", *"0123456789", *chain.from_iterable((c, c.upper(), c.capitalize()) for c in CUES)):
        found.add_word(word, "0" if word.isdigit() else word)
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts twice, its digits added up."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def passes_iban(number: str) -> bool:
    """Country and check digits moved to the end and letters read as 10 to 35, the rest by 97 is 1."""
    compact = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def account_after(text: str, cue: str, end: int) -> tuple[int, int] | None:
    """The account number behind the cue that ends at ``end``."""
    before = end - len(cue) - 1
    if before >= 0 and text[before].isalnum():
        return None
    if cue.lower() == "iban":
        found = IBAN.match(text, end)
        return found.span(1) if found and passes_iban(found[1]) else None
    found = NUMBER.match(text, end)
    return found.span(1) if found and sum(c.isdigit() for c in found[1]) >= 3 else None


def find_spans(text: str) -> list[Span]:
    """All personal data of ``text``, by kind and place.

    Spans of one kind don't overlap: the first one counts, and what fails its check is passed
    over as a whole.
    """
    found = []
    # Up to where each kind, runs of digits and local parts have been read.
    read = [0] * len(KINDS)
    digits_end = last_at = 0
    for last, anchor in anchors().iter(text):
        if anchor == "0":
            if last < digits_end:
                continue
            digits_end = DIGITS.match(text, last).end()
            if last >= read[1] and (m := IP.match(text, last)):
                read[1] = m.end()
                if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.groups()):
                    found.append(Span(1, *m.span()))
            if last >= read[2] and (m := CARD.match(text, last)):
                read[2] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append(Span(2, *m.span()))
        elif anchor == "@":
            begin = max(read[0], last_at)
            start = begin + len(text[begin:last].rstrip(LOCAL_PART))
            last_at = last + 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                read[0] = m.end()
                found.append(Span(0, start, m.end()))
        elif anchor == "+":
            if last >= read[3] and (m := PHONE.match(text, last)):
                read[3] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append(Span(3, *m.span()))
        elif anchor == "://":
            colon = last - 2
            if colon >= read[5] and (m := LOGIN_URL.match(text, colon)):
                begin = max(read[5], colon - 20)
                start = begin + len(text[begin:colon].rstrip(SCHEME))
                read[5] = m.end()
                if start < colon:
                    found.append(Span(5, start, m.end()))
        elif last >= read[4] and (place := account_after(text, anchor, last + 1)):
            read[4] = place[1]
            found.append(Span(4, *place))
    return sorted(found)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with the name of the kind in place of its personal data; of overlapping data the first one names it."""
    parts, done = [], 0
    for start, end, kind in sorted((s.start, s.end, s.kind) for s in spans):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """``spans`` (kind, start, end) of the whole text of every row of ``docs`` (doc_id, text).

    Places count characters (code points) from 0, the end is exclusive. With ``redact`` the
    text follows, with the kinds in place of the data. Null and empty texts have no spans
    and an empty text. Rows with the same ``doc_id`` are searched each by itself; other
    columns are left out.
    """
    names = np.array(KINDS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            spans = [find_spans(text) for text in texts]
            flat = np.array([*chain.from_iterable(spans)], np.int64).reshape(-1, 3)
            values = pa.StructArray.from_arrays([pa.array(names[flat[:, 0]], pa.string()), flat[:, 1], flat[:, 2]], ["kind", "start", "end"])
            edges = pa.array(np.cumsum([0, *map(len, spans)]), pa.int32())
            columns = {"doc_id": batch.column("doc_id"), "spans": pa.ListArray.from_arrays(edges, values)}
            if redact:
                columns["text"] = pa.array(map(redacted, texts, spans), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>" + (", text string" if redact else "")
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: number of spans of each base kind, a digest of these, and all spans as text."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_personal_data(docs).select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
