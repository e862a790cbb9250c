"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the other tables. All but the last return rows of the documents table.

Every row counts, also those without a doc_id. Quality and benchmark items are judged by
each row's own text, so rows that repeat a doc_id don't decide for each other; only where
similar documents are thinned out do such rows stay or go together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.containment import drop_contaminated
from feedpulse.llm.count_tree import similar_documents
from feedpulse.llm.packing import pack_documents
from feedpulse.llm.rule_ensemble import score_quality, text_statistics
from feedpulse.llm.tables import keep, read_texts
from feedpulse.llm.tokens import load_vocabulary

LEAST_QUALITY = 0.3
# Names of documents without an id begin here.
LAST_NAMES = 1 << 62


def text_name() -> Column:
    """A name that rows share only if their texts are equal."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def accept_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rows whose text the quality classifier scores below ``LEAST_QUALITY``; labels are found by doc_id."""
    statistics, names = text_statistics(docs.withColumn("text_name", text_name()), keys=("doc_id", "text_name"))
    scored = score_quality(keep(statistics, "text-statistics"), names, read_texts(spark, tables_dir, "labels"))
    rejected = scored.where(scored["score"] < LEAST_QUALITY).select("text_name").distinct()
    return docs.join(rejected, text_name() == rejected["text_name"], "left_anti")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of documents linked by a similarity of 0.8 of their five-word shingles, keep the smallest id.

    Rows without a doc_id are named by their text, behind all others. Rows of the same
    name stay or go together. Texts without words are never similar.
    """
    name = F.coalesce("doc_id", text_name().bitwiseAND(F.lit(LAST_NAMES - 1)).bitwiseOR(F.lit(LAST_NAMES)))
    groups = similar_documents(docs.select(name.alias("doc_id"), "text"), width=5, percent=80)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, name == copies["copy"], "left_anti")


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item."""
    return drop_contaminated(docs, read_texts(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize every remaining row, with or without id, and pack them into sequences of 4,096 ids."""
    return pack_documents(docs, load_vocabulary(spark))


STAGES = [
    ("quality classifier", accept_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmarks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each one keeps."""
    docs = read_texts(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = keep(stage(spark, docs, tables_dir), f"corpus-stage-{number + 1}")
    return docs
