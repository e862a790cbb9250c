"""The stages of the corpus pipeline on documents made up for the tests, odd rows among them."""

import os
import tempfile

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=60):
    """Invented words in sentences."""
    words = [f"{'abcdefghij'[i % 10]}ord{'klmnopqrst'[i // 10 % 10]}{'uvwxyz'[i // 100]}" for i in np.random.default_rng(seed).integers(0, 600, n)]
    return " ".join(words) + "."


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "x", len(text or "")) for i, text in rows], COLUMNS)


def kept(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark):
    """A folder with labels for prose (1) and rows of symbols (0), and one benchmark item."""
    folder = tempfile.mkdtemp(prefix="pipeline-")
    rows = [(i, prose(i) if i % 2 else "#$ 12 %% 9 " * (5 + i % 7)) for i in range(1000, 1120)]
    table(spark, rows).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, i % 2, 0) for i, _ in rows], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(None, prose(7, 20))], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_quality_is_judged_by_row(spark, tables):
    labelled = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    good, bad = prose(1), "#$ 12 %% 9 " * 9
    odd = [(None, good), (None, bad), (5, good), (5, bad)]
    found = kept(corpus_pipeline.accept_quality(spark, labelled.unionByName(table(spark, odd)), tables))
    assert [row for row in found if row in odd] == sorted([(None, good), (5, good)], key=str)
    assert {i for i, _ in found if i and i >= 1000} == set(range(1001, 1120, 2))


def test_one_of_similar_documents_stays(spark, tables):
    first, other = prose(2, 300), prose(3)
    near = first.replace(first.split()[100], "changed", 1)
    rows = [(4, near), (3, first), (None, first), (None, other), (9, ""), (10, None), (None, None)]
    docs = table(spark, rows)
    assert kept(corpus_pipeline.keep_one_of_similar(spark, docs, tables)) == sorted([(3, first), *rows[3:]], key=str)


def test_benchmark_items_leave_by_row(spark, tables):
    clean, leak = prose(4), f"{prose(5)} {prose(7, 20)} {prose(6)}"
    docs = table(spark, [(None, clean), (None, leak), (1, clean), (1, leak), (2, None)])
    found = corpus_pipeline.remove_benchmarks(spark, docs, tables)
    assert kept(found) == sorted([(None, clean), (1, clean), (2, None)], key=str) and found.columns == docs.columns


def test_all_stages_pack_what_is_kept(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in packed} == set(range(1001, 1120, 2))
