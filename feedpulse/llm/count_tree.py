"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Each set of shingles is also a point: its shingles are hashed into groups, and the counts
of the groups are the coordinates. Two sets overlap at most by the sum of the smaller
coordinates, and the same holds for the boxes of an R-tree over the points, so most pairs
are ruled out without comparing sets. The points are dealt to tasks by the rarest
shingles of each set: two similar sets always share one of those. Large groups of sets
around one shingle are dealt into smaller ones, so no task holds a whole group of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.tables import keep
from feedpulse.llm.tokens import split_words, text_batches
from feedpulse.operators.graph import connected_components

GROUPS = 128
# Larger sets have more groups, so that a group of any set holds about so many shingles at most.
GROUP_SIZE = 16
SKETCH_BITS = 20
SKETCH_PART = 1 << 14
# Sets that meet in one task at a time; larger groups are dealt into several.
CROWD = 4096
# Shingles that are held in memory at a time to compare sets.
TABLE = 4_000_000
# Sets of one group that are compared in one task at a time, so that stars around one set spread too.
SEATS = 1024
SURVEY = "doc_id bigint, n_shingles bigint, set_id bigint, counts binary, finer binary, part int, cells array<bigint>"


def overlap_needed(a, b, percent: int):
    """Least intersection of sets of ``a`` and ``b`` shingles with 100 * intersection >= percent * union."""
    return -(-(a + b) * percent // (100 + percent))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The set of shingles of each text as sorted distinct 64-bit hashes."""
    words, edges = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    hashed = names[coded.indices.to_numpy(zero_copy_only=False)]

    def mix(hashed: np.ndarray, width: int) -> np.ndarray:
        mixed = np.full(max(0, len(hashed) - width + 1), width, np.uint64)
        for k in range(width):
            mixed = (mixed ^ hashed[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed * np.uint64(0xBF58476D1CE4E5B9)

    shingles = mix(hashed, width)
    for start, end in zip(edges.tolist(), edges[1:].tolist()):
        # A text of fewer words is one shingle.
        found = np.sort(shingles[start : end - width + 1]) if end - start >= width else mix(hashed[start:end], end - start)[: end - start]
        yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def set_name(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def survey_sets(docs: DataFrame, width: int) -> DataFrame:
    """One pass over all texts for two kinds of rows.

    Per document: doc_id, n_shingles, set_id, a name that only equal sets share (null for an
    empty set), the ``counts`` of its groups, and those of ``finer`` groups for a large set.
    Per task and ``part``: how often the shingles of each cell occur; the cells are as many
    whatever the data.
    """

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in text_batches(batches):
            found = list(shingle_sets(batch.column("text"), width))
            cells += np.bincount(cell_of(np.concatenate(found)), minlength=len(cells))
            none = [None] * len(found)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array([len(x) for x in found], pa.int64()),
                    pa.array([set_name(x) if len(x) else None for x in found], pa.int64()),
                    pa.array([group_counts(x) for x in found], pa.binary()), pa.array([finer_counts(x) for x in found], pa.binary()),
                    pa.array(none, pa.int32()), pa.array(none, pa.list_(pa.int64())),
                ],
                names,
            )
        if cells.any():
            parts = cells.reshape(-1, SKETCH_PART)
            none, nothing = pa.nulls(len(parts), pa.int64()), pa.nulls(len(parts), pa.binary())
            yield pa.RecordBatch.from_arrays([none, none, none, nothing, nothing, pa.array(range(len(parts)), pa.int32()), pa.array(list(parts), pa.list_(pa.int64()))], names)

    names = [column.split()[0] for column in SURVEY.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(survey, SURVEY)


def group_counts(hashes: np.ndarray) -> bytes:
    counts = np.bincount((hashes & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
    return counts.astype("u1" if counts.max() < 256 else "<u4").tobytes()


def is_large(n_shingles):
    return n_shingles > GROUPS * GROUP_SIZE


def finer_counts(hashes: np.ndarray) -> bytes | None:
    """Counts of so many groups that each takes one byte; null for a set that isn't large."""
    if not is_large(len(hashes)):
        return None
    groups = 1 << (len(hashes) // GROUP_SIZE).bit_length()
    while (counts := np.bincount((hashes & np.uint64(groups - 1)).astype(np.int64), minlength=groups)).max() > 255:
        groups *= 2
    return counts.astype("u1").tobytes()


def read_counts(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, "u1" if len(counts) == GROUPS else "<u4").astype(np.int64)


def cell_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def cell_counts(survey: DataFrame) -> np.ndarray:
    """How often the shingles of each cell occur in all documents."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"].iloc[:1], "cells": [np.sum(np.stack(rows["cells"].to_list()), axis=0)]})

    parts = survey.where("part IS NOT NULL").select("part", "cells").groupBy("part").applyInPandas(add, "part int, cells array<bigint>").toPandas()
    cells = np.zeros((1 << SKETCH_BITS) // SKETCH_PART * SKETCH_PART, np.int64).reshape(-1, SKETCH_PART)
    for part, found in zip(parts["part"], parts["cells"]):
        cells[part] = found
    return cells.ravel()


def rarest_shingles(docs: DataFrame, cells: np.ndarray, width: int, percent: int, crowd: int = CROWD) -> DataFrame:
    """The rarest shingles (key) of each set (set_id, n_shingles), so many that any two similar sets share one.

    A key is ``common`` if more than ``crowd`` documents may hold it, by the count of its cell.
    """
    # Rank 0 for usual cells, more for those with shingles that very many documents share.
    ranks = np.log2(np.maximum(1, (cells + 1) / (2 * cells.mean() + 2))).astype(np.uint8)
    ranked, common = (docs.sparkSession.sparkContext.broadcast(x) for x in (ranks, cells > crowd))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in text_batches(batches):
            keys, names, lengths, sizes = [np.zeros(0, np.int64)], [], [], []
            for found in shingle_sets(batch.column("text"), width):
                # Copies within a task count once.
                if not len(found) or (name := set_name(found)) in seen:
                    continue
                seen.add(name)
                names.append(name)
                lengths.append(len(found))
                sizes.append(len(found) - -(-len(found) * percent // 100) + 1)
                keys.append(found[np.argsort(ranked.value[cell_of(found)], kind="stable")[: sizes[-1]]].view(np.int64))
            key = np.concatenate(keys)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (key, np.repeat(np.array(names, np.int64), sizes), np.repeat(np.array(lengths, np.int64), sizes), common.value[cell_of(key.view(np.uint64))]))],
                ["key", "set_id", "n_shingles", "common"],
            )

    return docs.select("text").mapInArrow(choose, "key bigint, set_id bigint, n_shingles bigint, common boolean")


def meeting_places(shingles: DataFrame, percent: int) -> DataFrame:
    """Groups of at least two sets that share a shingle: rows of key and set_id.

    Groups are split where their sizes differ too much for similar sets to lie on both
    sides. Similar sets share many shingles, so groups are named by their members and each
    different group stays once. Groups of common shingles may be of any size and are named
    by an aggregation; the others are small enough to be named where they meet.
    """
    shingles = keep(shingles, "jaccard-shingles")

    def name_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in by_key(batches):
            order = np.lexsort((rows["n_shingles"], rows["key"]))
            keys, names, sizes = (rows[c].to_numpy()[order] for c in ("key", "set_id", "n_shingles"))
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])])
            members = np.diff(np.r_[starts, len(keys)])
            mixed = names.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            named = np.repeat(np.add.reduceat(mixed, starts), members)
            yield pd.DataFrame({"key": named.view(np.int64), "set_id": names})[np.repeat(members > 1, members)]

    rare = shingles.where("NOT common").select("key", "set_id", "n_shingles").repartition("key").sortWithinPartitions("key")
    rare = rare.mapInPandas(name_groups, "key bigint, set_id bigint")
    common = shingles.where("common").select("key", "set_id").distinct()
    names = common.groupBy("key").agg(F.bit_xor(F.xxhash64("set_id")).alias("name"), F.count("*").alias("n")).where("n > 1")
    common = common.join(keep(names.select("key", "name"), "jaccard-names"), "key").select(F.col("name").alias("key"), "set_id")
    return rare.unionByName(common).distinct()


def deal(points: DataFrame, crowd: int) -> DataFrame:
    """Deal the sets of each large group at random into groups of about ``crowd``."""
    large = points.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
    hand = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("n") / crowd))
    return points.join(large, "key", "left").withColumn("key", F.when(F.col("n").isNull(), F.col("key")).otherwise(F.xxhash64("key", hand))).drop("n")


def deal_in_pairs(points: DataFrame, crowd: int) -> DataFrame:
    """Deal each large group into groups of a few ``crowd`` in which any two sets of different parts still meet.

    A large part gets hands of its own, which never meet each other; small parts share
    hands. Every other two hands of a group meet in a group of their own.
    """
    parts = points.groupBy("key", "part").agg(F.count("*").alias("n"))
    groups = parts.groupBy("key").agg(F.sum("n").alias("all"), F.count("*").alias("parts")).where("parts > 1")
    parts = keep(parts.join(groups, "key"), "jaccard-hands")
    small = points.join(parts.where(F.col("all") <= crowd).select("key", "part"), ["key", "part"], "left_semi")

    large = parts.where(F.col("all") > crowd).withColumn("owner", F.when(F.col("n") > crowd, F.col("part")))
    hands = F.ceil(F.coalesce(F.when(F.col("owner").isNotNull(), F.col("n")), F.col("all")) / crowd)
    large = large.select("key", "part", "owner", hands.alias("hands"))
    shared = F.pmod(F.xxhash64("part"), F.col("hands"))
    numbers = F.when(F.col("owner").isNull(), F.array(shared)).otherwise(F.sequence(F.lit(0).cast("bigint"), F.col("hands") - 1))
    dealt = large.select("key", "owner", F.explode(numbers).alias("number")).distinct()
    dealt = dealt.select("key", "owner", F.xxhash64("owner", "number").alias("hand"))
    other = dealt.select("key", F.col("owner").alias("other_owner"), F.col("hand").alias("other"))
    meetings = dealt.join(other, "key").where("hand <= other AND NOT coalesce(owner = other_owner, false)")
    meetings = meetings.select("key", F.xxhash64("key", "hand", "other").alias("meeting"), F.explode(F.array_distinct(F.array("hand", "other"))).alias("hand"))

    own = F.when(F.col("owner").isNull(), shared).otherwise(F.pmod(F.xxhash64("set_id"), F.col("hands")))
    held = points.join(large, ["key", "part"]).withColumn("hand", F.xxhash64("owner", own))
    held = held.join(meetings, ["key", "hand"]).withColumn("key", F.col("meeting"))
    return small.unionByName(held.select(*points.columns))


def by_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of whole keys, with at least two sets each, from rows sorted by key; every set once per key."""
    rest = None
    for batch in chain(batches, [None]):
        rows = pd.concat([x for x in (rest, batch) if x is not None])
        last = rows["key"].iloc[-1] if batch is not None and len(rows) else None
        rest = rows[rows["key"] == last] if last is not None else None
        whole = (rows if last is None else rows[rows["key"] != last]).drop_duplicates(["key", "set_id"])
        whole = whole[whole.duplicated("key", keep=False)]
        if len(whole):
            yield whole


class CountTree:
    """A two-level R-tree over count vectors.

    Leaves hold neighbours in size with the box of their points. Points of a large part have
    leaves of their own, so that whole leaves of the same part are never compared.
    """

    def __init__(self, counts: np.ndarray, parts: np.ndarray, leaf: int = 32):
        sizes = counts.sum(axis=1)
        _, parts, members = np.unique(parts, return_inverse=True, return_counts=True)
        self.order = np.lexsort((counts[:, 0], sizes, np.where(members[parts] >= leaf, parts, -1)))
        self.sizes, self.counts, self.parts = sizes[self.order], counts[self.order], parts[self.order]
        self.starts = np.arange(0, len(sizes), leaf)
        self.ends = np.minimum(self.starts + leaf, len(sizes))
        self.tops = np.maximum.reduceat(self.counts, self.starts)
        self.least, self.most = np.minimum.reduceat(self.sizes, self.starts), np.maximum.reduceat(self.sizes, self.starts)
        self.first, self.last = np.minimum.reduceat(self.parts, self.starts), np.maximum.reduceat(self.parts, self.starts)

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of points of different parts whose bound allows the wanted similarity, leaf by leaf."""
        for i, (start, end) in enumerate(zip(self.starts, self.ends)):
            # Neither sizes that differ too much nor boxes that overlap too little can hold a pair.
            bound = np.minimum(self.tops[i], self.tops[i:]).sum(axis=1)
            near = bound >= overlap_needed(self.least[i], self.least[i:], percent)
            near &= (self.least[i:] * percent <= 100 * self.most[i]) & (self.least[i] * percent <= 100 * self.most[i:])
            near &= np.minimum(self.first[i], self.first[i:]) != np.maximum(self.last[i], self.last[i:])
            for j in np.flatnonzero(near) + i:
                a, b = np.nonzero(self._allowed(slice(start, end), slice(self.starts[j], self.ends[j]), percent)[0])
                a, b = a + start, b + self.starts[j]
                apart = (a < b) & (self.parts[a] != self.parts[b])
                yield self.order[a[apart]], self.order[b[apart]]

    def _allowed(self, some, others, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether the bounds allow the wanted similarity, and the bounds as a share of both sizes."""
        overlap = np.minimum(self.counts[some, None], self.counts[None, others]).sum(axis=2)
        sizes = self.sizes[some, None], self.sizes[None, others]
        return overlap >= overlap_needed(*sizes, percent), overlap / (sizes[0] + sizes[1])

    def guides(self, percent: int, n_centres: int = 4) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each point its likeliest partner among the centres of all points, and among its leaf.

        Copies with changes of their own lie around what they were copied from, which is
        close to the mean of them all.
        """
        centres = np.argsort(np.abs(self.counts - self.counts.mean(axis=0)).sum(axis=1), kind="stable")[:n_centres]
        for start, end in zip(self.starts, self.ends):
            own = np.arange(start, end)
            others = np.concatenate([centres, own])
            allowed, share = self._allowed(slice(start, end), others, percent)
            share = np.where(allowed & (own[:, None] != others), share, 0)
            for begin, some in ((0, share[:, : len(centres)]), (len(centres), share[:, len(centres) :])):
                known = some.max(axis=1) > 0
                yield self.order[own[known]], self.order[others[begin + some.argmax(axis=1)[known]]]


def candidate_pairs(points: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs of sets (src, dst) that the trees can't rule out, among ``points`` with a ``part`` each.

    With each pair come one ``key`` where its sets met, and whether both are ``large``.
    Sets of the same part are not paired. Unless ``every``, a set is paired only with its
    likeliest partners, so the pairs are no more than a few for each point.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in by_key(batches):
            found = []
            for key, own in rows.groupby("key"):
                names, parts = own["set_id"].to_numpy(), own["part"].to_numpy()
                if (parts == parts[0]).all():
                    continue
                counts = np.stack([*map(read_counts, own["counts"])])
                tree, large = CountTree(counts, parts), is_large(counts.sum(axis=1))
                for a, b in tree.pairs(percent) if every else tree.guides(percent):
                    found.append(np.stack([np.minimum(names[a], names[b]), np.maximum(names[a], names[b]), np.full(len(a), key), np.full(len(a), len(own)), large[a] & large[b]], axis=1))
            if found:
                yield pd.DataFrame(np.concatenate(found), columns=["src", "dst", "key", "members", "large"]).astype({"large": bool})

    pairs = points.repartition("key").sortWithinPartitions("key").mapInPandas(search, "src bigint, dst bigint, key bigint, members bigint, large boolean")
    # Pairs that name the largest group in which they met share it with many others.
    return pairs.groupBy("src", "dst").agg(F.max_by("key", F.struct("members", "key")).alias("key"), F.first("large").alias("large"))


def tables_of_pairs(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Give each pair a ``table`` at which its sets meet, so that a set comes once for many pairs.

    Pairs that met at one key share a table. If its sets are more than ``SEATS`` or have
    more than ``TABLE`` shingles in all, they are dealt into hands, and every two hands have
    a table.
    """
    members = pairs.select("key", F.explode(F.array("src", "dst")).alias("set_id")).distinct()
    hands = F.greatest(F.ceil(F.sum("n_shingles") / TABLE), F.ceil(F.count("*") / SEATS))
    hands = members.join(sizes.select("set_id", "n_shingles"), "set_id").groupBy("key").agg(hands.alias("hands"))
    table = F.xxhash64("key", *[F.pmod(F.xxhash64(c), F.col("hands")) for c in ("src", "dst")])
    return pairs.join(hands, "key").select("src", "dst", "key", table.alias("table"))


def compare_at_tables(pairs: DataFrame, sizes: DataFrame, sets: DataFrame, similar: Callable[[np.ndarray, np.ndarray], bool]) -> DataFrame:
    """Those of ``pairs`` (src, dst, key) for which ``similar`` holds, given the bytes that ``sets`` (set_id, held) has of each."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """At each table the sets come first, then the pairs."""
        at, seated = None, {}
        for batch in batches:
            chosen = []
            tables, sources, targets = (batch.column(c).to_pylist() for c in ("table", "src", "dst"))
            for table, src, dst, held in zip(tables, sources, targets, batch.column("held")):
                if table != at:
                    at, seated = table, {}
                if dst is None:
                    seated[src] = np.frombuffer(held.as_buffer().to_pybytes(), np.uint8)
                chosen.append(dst is not None and bool(similar(seated[src], seated[dst])))
            yield batch.select(["src", "dst", "key"]).filter(pa.array(chosen, pa.bool_()))

    pairs = keep(tables_of_pairs(pairs, sizes), "jaccard-tables")
    seats = pairs.select("table", F.explode(F.array("src", "dst")).alias("set_id")).distinct()
    seated = seats.join(sets, "set_id").select("table", F.col("set_id").alias("src"), F.lit(None).cast("bigint").alias("dst"), "held")
    both = seated.unionByName(pairs, allowMissingColumns=True).repartition("table").sortWithinPartitions("table", F.col("dst").asc_nulls_first())
    return both.mapInArrow(compare, "src bigint, dst bigint, key bigint")


def rule_out_large(named: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Drop pairs of large sets whose finer groups overlap too little.

    Few groups bound the overlap of large sets badly, and their shingles take much more
    room than these counts.
    """

    def may_be_similar(a: np.ndarray, b: np.ndarray) -> bool:
        # Fewer groups of one set are sums of the other's.
        groups = min(len(a), len(b))
        a, b = (x if len(x) == groups else x.reshape(-1, groups).sum(axis=0) for x in (a, b))
        return np.minimum(a, b).sum() >= overlap_needed(int(a.sum()), int(b.sum()), percent)

    sets = named.where("finer IS NOT NULL").groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("finer").alias("held"))
    left = compare_at_tables(pairs.where("large"), sets, sets.select("set_id", "held"), may_be_similar)
    return keep(pairs.where("NOT large").select("src", "dst", "key").unionByName(left), "jaccard-left")


def similar_pairs(docs: DataFrame, named: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose sets, taken again from the text of one document each, really are similar."""
    pairs = rule_out_large(named, pairs, percent)
    asked = pairs.select(F.explode(F.array("src", "dst")).alias("set_id")).distinct()
    one = named.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    asked = keep(one.join(asked, "set_id"), "jaccard-asked")
    # A bit per cell of ids, as many whatever the data, lets tasks pass over most other documents.
    bits = np.zeros(1 << SKETCH_BITS, bool)
    bits[asked.select(F.pmod("doc_id", F.lit(len(bits))).alias("cell")).distinct().toPandas()["cell"].to_numpy(np.int64)] = True
    wanted = docs.sparkSession.sparkContext.broadcast(bits)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            batch = batch.filter(pa.array(wanted.value[batch.column("doc_id").to_numpy() % len(wanted.value)]))
            found = list(shingle_sets(batch.column("text"), width))
            names = [set_name(x) if len(x) else None for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())], ["doc_id", "set_id", "held"]
            )

    def are_similar(a: np.ndarray, b: np.ndarray) -> bool:
        a, b = a.view(np.uint64), b.view(np.uint64)
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= percent * (len(a) + len(b) - both)

    sets = docs.mapInArrow(take, "doc_id bigint, set_id bigint, held binary").join(asked, ["doc_id", "set_id"]).select("set_id", "held")
    return compare_at_tables(pairs, asked, sets, are_similar).select("src", "dst")


def link_to_centres(docs: DataFrame, named: DataFrame, places: DataFrame, counts: DataFrame, width: int, percent: int, crowd: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links (src, dst) of each set to its likeliest partners, the parts they make (set_id, part), and all pairs tried.

    Hands of a large group are linked by their most linked sets, which meet again until
    they fit into one hand or nothing is left to link.
    """
    sets = places.select(F.col("set_id").alias("node")).distinct()
    points, links, tried = places, None, None
    while True:
        found = keep(candidate_pairs(deal(points, crowd).join(counts, "set_id").withColumn("part", F.col("set_id")), percent, every=False), "jaccard-first")
        fresh = keep(similar_pairs(docs, named, found, width, percent), "jaccard-links")
        links, tried = (fresh, found) if links is None else (links.unionByName(fresh), tried.unionByName(found))
        parts = keep(connected_components(sets, links).select(F.col("node").alias("set_id"), F.col("component").alias("part")), "jaccard-parts")
        large = points.groupBy("key").count().where(F.col("count") > crowd).select("key")
        if large.isEmpty() or fresh.isEmpty():
            return links, parts, tried
        degrees = links.select(F.explode(F.array("src", "dst")).alias("set_id")).groupBy("set_id").count()
        leaders = parts.join(degrees, "set_id").groupBy("part").agg(F.max_by("set_id", F.struct("count", "set_id")).alias("set_id"))
        points = keep(points.join(large, "key", "left_semi").join(leaders.select("set_id"), "set_id", "left_semi"), "jaccard-leaders")


def similar_documents(docs: DataFrame, width: int = 4, percent: int = 85, crowd: int = CROWD) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links between texts whose shingle sets are similar.

    Words are what stands between ASCII white space, A-Z in lower case; a text of fewer
    than ``width`` words is one shingle; null and blank texts have none and no links. Two
    texts link when 100 * intersection >= ``percent`` * union. Returns doc_id, n_shingles
    and component_id, the smallest doc_id that can be reached by links. Rows that repeat a
    doc_id stay; those without one are left out. About ``crowd`` sets at most are compared
    in one task at a time; the result does not depend on it.
    """
    docs = docs.select("doc_id", "text").dropna(subset=["doc_id"])
    survey = keep(survey_sets(docs, width), "jaccard-survey")
    named = survey.where("doc_id IS NOT NULL").select("doc_id", "n_shingles", "set_id", "finer")
    places = keep(meeting_places(rarest_shingles(docs, cell_counts(survey), width, percent, crowd), percent), "jaccard-places")
    counts = survey.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("counts").alias("counts"))

    # Few pairs join most of what belongs together; all other pairs are then tried only between the parts.
    links, parts, tried = link_to_centres(docs, named, places, counts, width, percent, crowd)
    between = deal_in_pairs(places.join(parts, "set_id"), crowd).join(counts, "set_id")
    second = keep(candidate_pairs(between, percent, every=True).join(tried, ["src", "dst"], "left_anti"), "jaccard-second")
    if not second.isEmpty():
        links = links.unionByName(similar_pairs(docs, named, second, width, percent))
        parts = connected_components(parts.select(F.col("set_id").alias("node")), links).select(F.col("node").alias("set_id"), F.col("component").alias("part"))

    # Sets without a point in common with others are parts of their own.
    sized = named.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).where("set_id IS NOT NULL").join(parts, "set_id", "left")
    sized = sized.withColumn("part", F.coalesce("part", "set_id"))
    smallest = sized.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    labels = sized.join(smallest, "part").select("set_id", "component_id")
    return named.join(labels, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
