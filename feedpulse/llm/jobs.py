"""The operators applied to whole tables. Every job takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.containment import find_contained_items
from feedpulse.llm.count_tree import similar_documents
from feedpulse.llm.impact_index import quantised, top_neighbours
from feedpulse.llm.license_rules import license_report
from feedpulse.llm.packing import pack_documents
from feedpulse.llm.personal_data import personal_data_report
from feedpulse.llm.rule_ensemble import held_out, score_quality, text_statistics
from feedpulse.llm.tables import keep, read_texts
from feedpulse.llm.token_files import read_token_files, token_checksums, write_token_files
from feedpulse.llm.tokens import load_vocabulary
from feedpulse.llm.url_rules import UrlRule, split_url, url_verdict
from feedpulse.llm.warc import archive_pages
from feedpulse.session import new_workspace

URL_RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's url."""
    host, path = split_url(F.col("url"))
    pages = read_texts(spark, tables_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    judged = pages.withColumn("found", url_verdict(spark, F.col("host"), F.col("path"), URL_RULES))
    return judged.select("page_id", "host", "path", "found.rule", "found.verdict")


def run_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 token ids, each piece described by the checksum of its ids."""
    return token_checksums(pack_documents(read_texts(spark, tables_dir, "documents"), load_vocabulary(spark)))


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as the files hold it."""
    path = new_workspace(spark, "token-files")
    write_token_files(read_texts(spark, tables_dir, "documents"), path, load_vocabulary(spark))
    return token_checksums(read_token_files(spark, path))


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items: at least 0.8 of an item's five-word shingles."""
    return find_contained_items(read_texts(spark, tables_dir, "documents"), read_texts(spark, tables_dir, "benchmark"))


def run_license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return license_report(read_texts(spark, tables_dir, "documents"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted (1) or rejected (0)."""
    statistics, names = text_statistics(read_texts(spark, tables_dir, "documents"))
    scored = score_quality(keep(statistics, "text-statistics"), names, read_texts(spark, tables_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def run_archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and describe each page as the archives hold it."""
    return archive_pages(spark, read_texts(spark, tables_dir, "pages"), new_workspace(spark, "warc"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by inner product of quantised components."""
    vectors = read_texts(spark, tables_dir, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("components"))
    return top_neighbours(vectors, F.col("vec_id") % 50 == 0)


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with a Jaccard similarity of 0.85 or more of their four-word shingles."""
    return similar_documents(read_texts(spark, tables_dir, "documents"))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail and network addresses, card, phone and account numbers of every document."""
    return personal_data_report(read_texts(spark, tables_dir, "documents"))
