"""Benchmark items that stand inside documents, found by a size-partitioned MinHash containment search.

An item is signed by the smallest hashes of its shingles. The number of them grows with
the item's size, so that a document that holds the wanted share of the item's shingles
always holds one of them, however long the document is. Documents only probe the small
table of signatures; the pairs found are verified by counting shingles exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.tables import keep


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(words: Column, width: int) -> Column:
    """Hash of each run of ``width`` words; null for a text with fewer words."""
    last = F.size(words) - width
    return F.when(
        last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))
    )


def padded(words: Column) -> Column:
    """Words with a space before, between and behind them, so that whole runs can be looked up."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def sign_items(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Signatures of ``items`` (item_id, text): one row per hash, with the item's padded shingles.

    Items with the same words are one, with the smallest id and a list of all. Its ``item``
    is a hash of the words, so items without an id are found too.
    """
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") >= width)
    same = words.groupBy("words").agg(F.min("item_id").alias("item_id"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    shingles = F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.size("words") - width + 1), lambda i: padded(F.slice("words", i, width)))
    )
    hashes = F.array_sort(F.array_distinct(shingle_hashes(F.col("words"), width)))
    sized = same.select(F.xxhash64("words").alias("item"), "item_id", "item_ids", shingles.alias("shingles"), hashes.alias("hashes"))
    # Whoever holds ceil(threshold * n) of n shingles lacks at most the rest, so one more than the rest always hits.
    enough = F.size("hashes") - F.ceil(F.size("hashes") * F.lit(threshold)).cast("int") + 1
    return sized.select("item", "item_id", "item_ids", "shingles", F.explode(F.slice("hashes", F.lit(1), enough)).alias("hash"))


def find_contained_items(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of documents (doc_id, text) and items (item_id, text) they hold at least ``threshold`` of.

    Columns: doc_id; item_id, the smallest id of the items with these words, and item_ids,
    all of them; n_shingles of the item, how many of them are ``shared``, and their share,
    ``containment``. Words are compared in lower case and without punctuation. Null texts
    hold nothing; items of fewer than ``width`` words prove nothing and match no document;
    rows that repeat a doc_id are judged together by their best one.
    """
    signatures = keep(sign_items(items, width, threshold), "containment-signatures")
    largest = signatures.agg(F.coalesce(F.max("hash"), F.lit(-(2**63)))).first()[0]
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    hashes = words.select("doc_id", F.explode(shingle_hashes(F.col("words"), width)).alias("hash"))
    # The signatures are a stored table: Spark knows their size and broadcasts them only if
    # they are small. The same holds for the pairs found.
    probes = hashes.where(F.col("hash") <= largest)
    pairs = keep(probes.join(signatures.select("hash", "item"), "hash").select("doc_id", "item").distinct(), "containment-pairs")

    wanted = signatures.select("item", "item_id", "item_ids", "shingles").distinct()
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    found = pairs.join(texts, F.col("doc_id").eqNullSafe(F.col("id"))).select("doc_id", "item", padded(words_of(F.col("text"))).alias("words"))
    shared = F.size(F.filter("shingles", lambda s: F.contains(F.col("words"), s)))
    return (
        found.join(wanted, "item")
        .select("doc_id", "item", "item_id", "item_ids", F.size("shingles").alias("n_shingles"), shared.alias("shared"))
        .groupBy("doc_id", "item", "item_id", "item_ids", "n_shingles")
        .agg(F.max("shared").alias("shared"))
        .drop("item")
        .where(F.col("shared") >= F.lit(threshold) * F.col("n_shingles"))
        .withColumn("containment", F.col("shared") / F.col("n_shingles"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose own text holds no item, as :func:`find_contained_items` judges it.

    Ids play no part, so neither rows without one nor rows that repeat one decide for each other.
    """
    name = F.xxhash64("text")
    leaks = find_contained_items(docs.select(name.alias("doc_id"), "text"), items, width, threshold).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, name == F.col("leak"), "left_anti")
