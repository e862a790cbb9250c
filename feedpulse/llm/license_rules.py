"""License detection by ordered signature rules.

A rule is a run of words. It is only tried where its keyword, its least common word,
stands; texts without any keyword are not searched. Words that name a license in front of
a match ("licensed under the", "SPDX-License-Identifier:") belong to the detection and
raise its rank. A detection inside a longer or equal one of a higher rank is suppressed.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.license_signatures import NAMES, SENTENCES, TAGS


# Long words of signatures that are frequent in other texts.
COMMON = {"version", "later", "only", "attribution", "universal", "international", "developed", "distribute", "organization", "clause", "three", "just", "want"}


class LicenseRule(NamedTuple):
    phrase: str
    label: str
    rank: int
    base: bool = False
    # Counts only behind words that name a license.
    tag: bool = False

    @property
    def keyword(self) -> str:
        words = self.phrase.split(" ")
        return next((w for w in words if w in ("license", "licence")), max(words, key=lambda w: (w not in COMMON, len(w))))


# The plain names, reported wherever they stand.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Words in front of a name that make it a license notice, and the rank of the whole.
LEADS = {
    r"(?:^| )(spdx licen[cs]e identifier)$": 4,
    r"(?:^| )((?:(?:licen[cs]ed|released|distributed) under(?: the terms of)?|under the terms of|licen[cs]e)(?: the| an?)?)$": 3,
}
LEAD_WORDS = 8
TOP_RANK = 4
# Whatever stands between words: ASCII characters other than digits and letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spellings(signature: str) -> list[str]:
    """A signature with its version, if any, and the word license in every way they are written."""
    name, _, rest = signature.partition("#")
    found = [signature]
    if rest:
        version, _, behind = rest.partition(" ")
        numbers = {version.replace(".", " "), version.removesuffix(".0")} if version.endswith(".0") else {version.replace(".", " ")}
        found = [f"{name}{before}{number} {behind}".strip() for number in sorted(numbers) for before in ("", "v", "v ", "version ")]
    return found + [f.replace("license", "licence") for f in found if "license" in f]


def signature_rules() -> list[LicenseRule]:
    """All signatures, one rule per spelling, then the base phrases."""
    rules = {}
    for signatures, rank, tag in ((TAGS, 1, True), (NAMES, 1, False), (SENTENCES, TOP_RANK, False)):
        for label, several in signatures.items():
            for signature in several.split("|"):
                for phrase in spellings(signature):
                    # A name with a version says more than one without.
                    rules[phrase] = LicenseRule(phrase, label, max(rank, 2 if any(map(str.isdigit, phrase)) else 1), tag=tag)
    return [*rules.values(), *(LicenseRule(phrase, label, 1, base=True) for phrase, label in BASE_PHRASES.items())]


def rules_by_keyword(rules: list[LicenseRule]) -> Column:
    """A constant map from keyword to its rules, with the number of words of each and of those before its keyword."""
    found: dict[str, list[dict]] = {}
    for rule in rules:
        words = rule.phrase.split(" ")
        found.setdefault(rule.keyword, []).append(rule._asdict() | {"size": len(words), "ahead": words.index(rule.keyword)})
    kind = "struct<phrase: string, label: string, rank: int, base: boolean, tag: boolean, size: int, ahead: int>"
    return F.from_json(F.lit(json.dumps(found)), f"map<string, array<{kind}>>")


def detect_licenses(docs: DataFrame, rules: list[LicenseRule] | None = None) -> DataFrame:
    """License detections in the whole texts of ``docs`` (doc_id, text), one row per input row.

    ``n_words``; ``base``, every place of a base phrase; ``detections``, the places of all
    rules that stay after suppression. A place has its first and last word, counted from
    0, the label and the rank of its rule. Null and empty texts have no words.
    """
    rules = rules or signature_rules()
    keywords = sorted({rule.keyword for rule in rules})
    longest = max(len(rule.phrase.split(" ")) for rule in rules)
    # What holds a detection begins at most so many words before it, with one match per length at each word.
    most = (longest + 2 * LEAD_WORDS) * longest
    lowered = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    by_keyword = rules_by_keyword(rules)

    def run(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", first + 1, size), " ")

    places = F.filter(F.transform("words", lambda word, i: F.struct(i.alias("at"), word.alias("word"))), lambda p: p["word"].isin(keywords))

    def matches(p: Column) -> Column:
        """The rules whose words stand around a keyword, with the words in front of them."""
        fitting = F.filter(
            F.try_element_at(by_keyword, p["word"]),
            lambda r: (p["at"] >= r["ahead"]) & (run(F.greatest(p["at"] - r["ahead"], F.lit(0)), r["size"]) == r["phrase"]),
        )

        def placed(r: Column) -> Column:
            first = p["at"] - r["ahead"]
            before = F.least(first, F.lit(LEAD_WORDS))
            return F.struct(first.alias("first"), r.alias("rule"), run(first - before, before).alias("before"))

        return F.transform(fitting, placed)

    def judged(m: Column) -> Column:
        """A match with its lead, ordered so that whatever holds a detection comes before it."""
        rule, lead, rank = m["rule"], F.lit(""), m["rule"]["rank"]
        for pattern, value in reversed(LEADS.items()):
            led = F.regexp_extract(m["before"], pattern, 1)
            lead, rank = F.when(led != "", led).otherwise(lead), F.when(led != "", F.greatest(rule["rank"], F.lit(value))).otherwise(rank)
        n_lead = F.when(rule["base"] | (lead == ""), 0).otherwise(F.size(F.split(lead, " ")))
        return F.struct(
            (m["first"] - n_lead).alias("first"), (-(m["first"] + rule["size"] - 1)).alias("minus_last"),
            (-F.when(rule["base"], rule["rank"]).otherwise(rank)).alias("minus_rank"),
            rule["label"].alias("label"), rule["base"].alias("base"), (rule["size"] + n_lead).alias("size"), (rule["tag"] & (n_lead == 0)).alias("bare"),
        )

    found = F.array_sort(F.array_distinct(F.filter(F.transform("matches", judged), lambda d: ~d["bare"])))

    def holds(one: Column, other: Column) -> Column:
        """``one`` covers ``other`` and ranks higher, or as high and is longer."""
        return (
            (one["first"] <= other["first"]) & (one["minus_last"] <= other["minus_last"])
            & ((one["minus_rank"] < other["minus_rank"]) | ((one["minus_rank"] == other["minus_rank"]) & (one["size"] > other["size"])))
        )

    stays = F.filter(
        F.col("own"),
        lambda d, i: ~F.exists(F.slice("own", F.greatest(F.lit(1), i - most), F.least(i, F.lit(most + 1)) + 1), lambda other: holds(other, d)),
    )

    def shown(items: Column) -> Column:
        return F.transform(
            items, lambda d: F.struct(d["first"].alias("first"), (-d["minus_last"]).alias("last"), d["label"].alias("label"), (-d["minus_rank"]).alias("rank"))
        )

    has_keyword = F.exists("words", lambda word: word.isin(keywords))
    return (
        docs.select("doc_id", lowered.alias("text"))
        .select("doc_id", F.array_remove(F.split("text", GAPS), "").alias("words"))
        .select("doc_id", F.size("words").cast("bigint").alias("n_words"), F.when(has_keyword, F.col("words")).otherwise(F.array().cast("array<string>")).alias("words"))
        .withColumn("places", places)
        .withColumn("matches", F.flatten(F.transform("places", matches)))
        .select("doc_id", "n_words", found.alias("found"))
        .select("doc_id", "n_words", F.filter("found", lambda d: d["base"]).alias("base"), F.filter("found", lambda d: ~d["base"]).alias("own"))
        .select("doc_id", "n_words", shown(F.col("base")).alias("base"), shown(stays).alias("detections"))
    )


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: number and range of base phrases, labels, and a score, the highest rank found over the highest there is."""
    found = detect_licenses(docs)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first").cast("bigint").alias("first_word"), F.array_max("base.first").cast("bigint").alias("last_word"),
        joined(F.col("base.label")).alias("base_labels"),
        joined(F.concat("base.label", "detections.label")).alias("labels"),
        (F.coalesce(F.array_max(F.concat("base.rank", "detections.rank")), F.lit(0)) / F.lit(TOP_RANK)).alias("score"),
        "detections",
    )
