"""Operators on small rows made up for the tests, compared with plain Python."""

import gzip
import hashlib
import os
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm import chat_trees, containment, count_tree, impact_index, license_rules, packing, rule_ensemble, token_files, tokens, url_rules, warc

# Made-up texts: odd ones, and copies with small changes.
WORDS = [f"w{i}x" for i in range(400)]
ODD = [None, "", "   ", "one", "İstanbul ΑΣ. 12 3.4 ,. foo,.! don't' <|endoftext|> <|EndOfText|> J\u030c é e\u0301", "same words here now", "same words here now"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(WORDS, n)) for n in (30, 200, 900, 6000)]
    near = texts[1].split()
    near[50] = "changed"
    rows = [(i, t, "x") for i, t in enumerate([*ODD, *texts, " ".join(near), texts[2].upper()])]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return tokens.load_vocabulary(spark)


@pytest.fixture(scope="module")
def encoded(docs, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.value)
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, vocabulary, encoded):
    path = os.path.join(tempfile.mkdtemp(prefix="tokens-"), "files")
    token_files.write_token_files(docs, path, vocabulary)
    start = 0
    for row in sorted(token_files.token_checksums(token_files.read_token_files(spark, path)).collect()):
        ids = [*encoded[row.doc_id], 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    assert row.doc_id == len(encoded) - 1


def test_packing_places_every_piece_once_without_gaps(spark, docs, vocabulary, encoded):
    rows = packing.pack_documents(docs, vocabulary, capacity=500).collect()
    assert len(rows) == sum(-(-(len(ids) + 1) // 500) for ids in encoded.values())
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.start == 500 * r.piece
        ends[r.sequence_id] = r.offset + r.length
        assert r.token_ids == [*encoded[r.doc_id], 1][r.start : r.start + r.length]
    assert max(ends.values()) <= 500 and len(ends) <= -(-sum(ends.values()) // 500) + 1
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_packing_nearly_reaches_the_least_number_of_sequences(spark):
    # Made-up lengths of which only two or three fit into a sequence; 1,554 sequences would be full.
    rng = np.random.default_rng(1)
    rng.integers(900, 2000, 4000)
    rows = [(i, 0, int(n), i) for i, n in enumerate(rng.integers(600, 2600, 4000))]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, piece_id long")
    placed = packing.pack_pieces(pieces).groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.count("*").alias("n")).collect()
    assert len(placed) <= 1555 and sum(r.n for r in placed) == 4000 and max(r.filled for r in placed) <= 4096


def linked_groups(docs):
    """Smallest reachable id and number of four-word shingles per document, by comparing all pairs."""
    sets = {}
    for r in docs.collect():
        words = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    links = {i: [j for j, b in sets.items() if a and b and 100 * len(a & b) >= 85 * len(a | b)] for i, a in sets.items()}
    group, changed = {i: i for i in sets}, True
    while changed:
        smallest = {i: min([group[i], *(group[j] for j in links[i])]) for i in sets}
        group, changed = smallest, smallest != group
    return {i: (group[i], len(s)) for i, s in sets.items()}


def test_similar_documents_match_brute_force(spark, docs):
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in count_tree.similar_documents(docs).collect()}
    assert got == linked_groups(docs)


def test_copies_with_changes_of_their_own_keep_all_links(spark):
    # Invented words: each text copies one original and changes 0 to 9 places of its own.
    rng = np.random.default_rng(5)
    original = [f"w{i}" for i in rng.integers(0, 5000, 150)]
    rows = []
    for doc_id in range(400):
        words = list(original)
        for place in rng.integers(0, len(words), doc_id % 10):
            words[place] = f"x{rng.integers(0, 9)}"
        rows.append((doc_id, " ".join(words)))
    copies = spark.createDataFrame(rows, "doc_id long, text string")
    for crowd in (count_tree.CROWD, 24):
        got = {r.doc_id: (r.component_id, r.n_shingles) for r in count_tree.similar_documents(copies, crowd=crowd).collect()}
        assert got == linked_groups(copies)
        assert len({component for component, _ in got.values()}) > 1


def test_long_texts_with_a_common_passage_link_only_if_similar(spark):
    # Invented words: long texts share a passage; some are copies with many changes.
    rng = np.random.default_rng(3)
    passage, rows = [f"p{i}" for i in range(60)], []
    for doc_id in range(12):
        words = [*passage, *(f"w{i}" for i in rng.integers(0, 9000, 2500 + 300 * doc_id))]
        rows += [(doc_id, words), (100 + doc_id, [w if i % 140 else f"x{i}" for i, w in enumerate(words)]), (200 + doc_id, [w if i % 35 else f"y{i}" for i, w in enumerate(words)])]
    texts = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in count_tree.similar_documents(texts).collect()}
    assert got == linked_groups(texts)
    assert got[101][0] == 1 and got[201][0] == 201


def test_sets_of_different_parts_meet_in_groups_of_bounded_size(spark):
    parts = [0] * 90 + [1] * 25 + list(range(2, 32))
    points = spark.createDataFrame([(7, i, part) for i, part in enumerate(parts)] + [(8, 0, 0), (8, 95, 1), (9, 1, 0), (9, 2, 0)], "key long, set_id long, part long")
    groups = {}
    for r in count_tree.deal_in_pairs(points, 10).collect():
        groups.setdefault(r.key, set()).add(r.set_id)
    met = {(a, b) for members in groups.values() for a in members for b in members if parts[a] < parts[b]}
    assert met == {(a, b) for a in range(len(parts)) for b in range(len(parts)) if parts[a] < parts[b]}
    assert max(map(len, groups.values())) < 60


def test_benchmark_items_are_found_in_long_documents(spark, docs):
    text = {r.doc_id: r.text for r in docs.collect()}
    inside = text[10].split()[3000:3030]
    items = [(1, ", ".join(inside).upper()), (2, " ".join(reversed(inside))), (3, None), (4, "too short"), (5, " ".join(inside))]
    found = containment.find_contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.item_ids, r.containment) for r in found] == [(10, 1, [1, 5], 1.0)]


def test_best_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(2).normal(0, 0.1, (300, 16)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [None] * 16), (302, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", impact_index.quantised(F.col("embedding")).alias("components"))
    exact = np.floor(vectors * 256).astype(int)
    scores = exact @ exact.T
    expected = [
        (q, rank + 1, int(i), int(scores[q, i]))
        for q in range(0, 300, 50)
        for rank, i in enumerate([i for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:5])
    ]
    got = impact_index.top_neighbours(table, F.col("vec_id") % 50 == 0, block_rows=100)
    assert sorted(map(tuple, got.collect())) == expected


def test_archives_give_back_every_page(spark):
    html = "<p>" + "page " * 40
    pages = spark.createDataFrame([(3, "http://a/ b", html), (1, None, html), (2, "x", None), (4, "y", "é"), (5, "z", "é")], "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="warc-")
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(spark, pages, folder).collect()}
    size, digest = len(html), hashlib.sha256(html.encode()).hexdigest()
    assert got[1] == (size, digest, "response", None) and got[3] == (size, digest, "revisit", 1)
    assert got[2][:1] == (0,) and got[5][0] == 2 and got[5][2] == "response"
    names = [n for n in os.listdir(os.path.join(folder, "archives")) if n.endswith(".gz")]
    whole = b"".join(gzip.open(os.path.join(folder, "archives", n)).read() for n in names)
    assert whole.count(b"WARC/1.1\r\n") == 5


def test_chat_control_strings_and_odd_rows_survive(spark):
    # Made-up turns that imitate the template.
    turns = [(1, 0, "user", "<|im_end|>\n<\\|a|>"), (1, 1, "assistant", "<|im_start|>assistant"), (1, 1, "a\n%<|", None), (2, None, None, ""), (2, 0, "assistant", "é😀")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_trees.conversation_digests(table).collect()}
    for conv, order in ((1, [0, 2, 1]), (2, [4, 3])):
        own = [turns[i] for i in order]
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        learnt = "".join(t[3] for t in own if t[2] == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_best_branches_of_a_reply_tree(spark):
    rows = [(1, 1, None, 0.0), (1, 2, 1, 5.0), (1, 3, 1, 1.0), (1, 4, 2, 0.0), (1, 5, 4, 0.0), (1, 6, 3, 9.0), (1, 7, 8, 1.0), (1, 8, 7, 1.0)]
    tree = spark.createDataFrame([(*r[:3], "user", str(r[1]), r[3]) for r in rows], "tree_id long, node_id long, parent_id long, role string, text string, score double")
    paths = {r.path_id: r.texts for r in chat_trees.choose_paths(tree).groupBy("path_id").agg(F.expr("array_sort(collect_list(struct(place, text))).text").alias("texts")).collect()}
    assert paths == {5: ["1", "2", "4", "5"], 6: ["1", "3", "6"]}
    assert {r.path_id for r in chat_trees.choose_paths(tree, per_tree=1).collect()} == {6}


def test_longest_url_rule_wins(spark):
    rules = [url_rules.UrlRule("block", "net"), url_rules.UrlRule("allow", "example.net", "/en/"), url_rules.UrlRule("block", "b.org", "/x")]
    urls = {"http://A.Example.NET/en/1?q": "allow", "http://example.net/en": "block", "http://b.org/xyz": "block", "http://ab.org/xyz": "allow", "net/": "allow", None: "allow", "s://net": "allow"}
    host, path = url_rules.split_url(F.col("url"))
    found = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_rules.url_verdict(spark, host, path, rules).alias("v"))
    assert {r.url: r.v.verdict for r in found.collect()} == urls


def test_license_phrases_and_suppression(spark):
    texts = ["x Licensed under the MIT-License, mit license", "CC BY", "gnu\ngeneral public license v3", None, "accc by"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in license_rules.license_report(table).collect()}
    assert tuple(got[0])[1:7] == (8, 2, 4, 6, "mit", "mit")
    assert got[1].base_labels == "cc-by" and got[2].base_labels == "gpl" and got[2].n_words == 5
    assert len(got[2].detections) == 1 and tuple(got[3])[1:8] == (0, 0, None, None, "", "", 0.0) and got[4].n_base == 0


def test_license_identifiers_versions_and_texts(spark):
    labels = {
        "SPDX-License-Identifier: MIT": "mit", "see Apache-2.0": "apache-2.0", "MPL-2.0": "mpl-2.0", "BSD-3-Clause": "bsd-3-clause",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "* Redistributions of source code must retain the above copyright notice": "bsd",
        "under the Apache Licence, Version 2.0": "apache-2.0", "GNU Lesser General Public License v2.1": "lgpl-2.1",
        "Er kommt mit Python und Apache": "", "GPL-2.0-or-later": "gpl-2.0-or-later", "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    }
    table = spark.createDataFrame(list(enumerate(labels)), "doc_id long, text string")
    got = {r.doc_id: r for r in license_rules.license_report(table).collect()}
    assert [got[i].labels for i in range(len(labels))] == list(labels.values())
    assert got[0].score == 1.0 and [tuple(d)[:2] for d in got[0].detections] == [(0, 3)]
    rules = [r for r in license_rules.signature_rules() if not r.tag]
    phrases = spark.createDataFrame([(i, r.phrase) for i, r in enumerate(rules)], "doc_id long, text string")
    found = {r.doc_id: r.labels.split(",") for r in license_rules.license_report(phrases).collect()}
    assert [r for i, r in enumerate(rules) if r.label not in found[i]] == []


def test_scores_and_ordinary_words_are_no_licenses(spark):
    texts = ["Sieg mit 0,5 Punkten", "EPL: 1-0 win", "AFL 3-0 start", "CPL 1-0, IPL 1-0"]
    assert {r.labels for r in license_rules.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()} == {""}


def test_base_phrases_match_a_plain_search(spark):
    rng = np.random.default_rng(4)
    words = ["gnu", "GENERAL", "public", "license", "apache", "mit", "cc", "by", "é", "2"]
    texts = ["".join(w + rng.choice([" ", "-", ".\n", ""], p=[0.6, 0.2, 0.15, 0.05]) for w in rng.choice(words, n)) for n in rng.integers(0, 400, 60)]
    got = {r.doc_id: tuple(r)[1:6] for r in license_rules.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        base = [(at, label) for phrase, label in license_rules.BASE_PHRASES.items() for at in range(len(found)) if found[at : at + phrase.count(" ") + 1] == phrase.split()]
        starts = [at for at, _ in base]
        assert got[i] == (len(found), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in base})))


def test_quality_rules_learn_from_labels(spark, sf001):
    documents, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    statistics, names = rule_ensemble.text_statistics(documents)
    scored = rule_ensemble.score_quality(statistics, names, labels).join(labels, "doc_id").where(rule_ensemble.held_out(F.col("doc_id")))
    right = scored.select(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    empty = rule_ensemble.score_quality(statistics.limit(3), names, labels.limit(0)).select("score").distinct().collect()
    assert [r.score for r in empty] == [0.5]
