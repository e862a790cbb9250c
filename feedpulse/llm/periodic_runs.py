"""Stretches of text that repeat themselves, found in a grammar of the words.

A run is a stretch of words in which every word equals the one a period before it. The
texts of a batch are compressed by pairs, as Re-Pair does: a pair of symbols that returns
becomes a new symbol. Each symbol stands for the same words everywhere, so the runs that
cross its middle are computed once and then placed wherever the symbol stands. Every run
crosses the middle of the smallest symbol around it. Symbols that end inside a run report
only part of it, which the whole run contains and replaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.tokens import split_words, text_batches

LEAST_WORDS = 12
# In a run of 12 words or more, twice its period at least, each word belongs to 6 words in a row that return.
RETURNING = LEAST_WORDS // 2
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Symbols(NamedTuple):
    """Pairs of a grammar: number of words of both parts and of the left one, and where each pair stands."""

    sizes: np.ndarray
    cuts: np.ndarray
    # Places of all pairs, in the order of the pairs, and where those of each pair begin.
    places: np.ndarray
    edges: np.ndarray


def returning_words(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Marks words in any ``RETURNING`` words in a row that stand twice in their text."""
    count = len(words) - RETURNING + 1
    marked = np.zeros(len(words), bool)
    if count < 1:
        return marked
    # Windows are named by 64-bit hashes; a collision only marks words in vain.
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    code = texts[:count].astype(np.uint64)
    for k in range(RETURNING):
        code = (code ^ mixed[k : k + count]) * np.uint64(0xBF58476D1CE4E5B9)
        code ^= code >> np.uint64(32)
    starts = np.flatnonzero(texts[:count] == texts[RETURNING - 1 :])
    order = starts[np.argsort(code[starts], kind="stable")]
    same = code[order[1:]] == code[order[:-1]]
    twice = np.union1d(order[1:][same], order[:-1][same])
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, twice, 1)
    np.add.at(steps, twice + RETURNING, -1)
    return np.cumsum(steps[:-1]) > 0


def compress_pairs(words: np.ndarray, texts: np.ndarray, wanted: np.ndarray) -> Symbols:
    """Compress the ``wanted`` words of all texts until each stretch of them is one symbol.

    A round replaces every pair that returns and is at least as frequent as the pairs it
    overlaps. When no pair returns, neighbours are joined by twos.
    """
    places = np.flatnonzero(wanted)
    symbols = words[places].astype(np.int64)
    sizes = np.ones(len(places), np.int64)
    # A symbol is joined to the next one of the same stretch only.
    joined = np.append((np.diff(places) == 1) & (np.diff(texts[places]) == 0), False) if len(places) else np.zeros(0, bool)
    fresh = int(words.max(initial=0)) + 1
    found: list[tuple[np.ndarray, ...]] = []
    while joined.any():
        at = np.flatnonzero(joined)
        code = symbols[at] * (1 << 31) + symbols[at + 1]
        _, kind, total = np.unique(code, return_inverse=True, return_counts=True)
        counts = np.zeros(len(symbols) + 2, np.int64)
        counts[at + 1] = total[kind]
        here = counts[1:-1]
        best = joined & (here > 1) & (here >= counts[:-2]) & (here >= counts[2:])
        if not best.any():
            best = joined
        # Of overlapping pairs take every other one.
        index = np.arange(len(best))
        begins = best & ~np.append(False, best[:-1])
        first = np.maximum.accumulate(np.where(begins, index, 0))
        chosen = np.flatnonzero(best & ((index - first) % 2 == 0))
        _, names = np.unique(symbols[chosen] * (1 << 31) + symbols[chosen + 1], return_inverse=True)
        found.append((names + fresh, places[chosen], sizes[chosen], sizes[chosen] + sizes[chosen + 1]))
        symbols[chosen], sizes[chosen], joined[chosen] = names + fresh, found[-1][3], joined[chosen + 1]
        fresh += int(names.max()) + 1
        left = np.ones(len(symbols), bool)
        left[chosen + 1] = False
        symbols, places, sizes, joined = symbols[left], places[left], sizes[left], joined[left]
    if not found:
        return Symbols(*(np.zeros(0, np.int64),) * 3, np.zeros(1, np.int64))
    names, starts, cuts, sizes = map(np.concatenate, zip(*found))
    order = np.argsort(names, kind="stable")
    _, edges = np.unique(names[order], return_index=True)
    return Symbols(sizes[order][edges], cuts[order][edges], starts[order], np.append(edges, len(order)))


def common_starts(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal those at the beginning."""
    size = len(words)
    same, left, right = [size] + [0] * (size - 1), 0, 0
    for i in range(1, size):
        k = min(same[i - left], right - i) if i < right else 0
        while i + k < size and words[k] == words[i + k]:
            k += 1
        same[i] = k
        if i + k > right:
            left, right = i, i + k
    return same


def runs_across(words: list[int], cut: int) -> dict[tuple[int, int], int]:
    """Runs of ``words`` that begin before ``cut`` and end after it: (start, end) and smallest period."""
    found: dict[tuple[int, int], int] = {}
    size = len(words)

    def reach_right(words: list[int], cut: int) -> Iterator[tuple[int, int, int]]:
        """Runs that reach at least one period beyond ``cut``."""
        ahead = [*common_starts(words[cut:]), 0]
        back = common_starts([*words[:cut][::-1], -1, *words[::-1]])
        for period in range(1, len(words) - cut + 1):
            before = back[len(words) + 1 - period]
            if before and before + ahead[period] >= period and before + ahead[period] + period >= LEAST_WORDS:
                yield cut - before, cut + period + ahead[period], period

    spans = [*reach_right(words, cut), *((size - end, size - start, period) for start, end, period in reach_right(words[::-1], size - cut))]
    for start, end, period in spans:
        found[start, end] = min(period, found.get((start, end), period))
    return found


def runs_of_texts(words: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs of texts given by word numbers, in order of start and period."""
    texts = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    grammar = compress_pairs(words, texts, returning_words(words, texts))
    spans = [np.zeros((0, 3), np.int64)]
    for k in np.flatnonzero(grammar.sizes >= LEAST_WORDS):
        places = grammar.places[grammar.edges[k] : grammar.edges[k + 1]]
        inside = runs_across(words[places[0] : places[0] + grammar.sizes[k]].tolist(), int(grammar.cuts[k]))
        spans += [np.stack([places + start, places + end, np.full(len(places), period)], 1) for (start, end), period in inside.items()]
    start, end, period = np.concatenate(spans).T
    # Of runs with the same period keep those that no other contains.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = period * (len(words) + 1) + end
    whole = reach > np.append(-1, np.maximum.accumulate(reach)[:-1])
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return np.stack([start, end, period], 1)[order]


def describe_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    words, edges = split_words(texts)
    numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    start, end, period = runs_of_texts(numbers, edges).T
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, end, -1)
    kept = np.cumsum(steps[:-1]) == 0
    kept_edges = np.concatenate([[0], np.cumsum(kept)])[edges]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_edges, pa.int32()), words.filter(pa.array(kept))), " ")
    owner = np.searchsorted(edges, start, side="right") - 1
    runs = pa.StructArray.from_arrays([start - edges[owner], end - start, period], fields=list(RUN))
    run_edges = np.searchsorted(owner, np.arange(len(edges)))
    return pa.array(np.diff(edges)), pa.ListArray.from_arrays(pa.array(run_edges, pa.int32()), runs), collapsed


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``n_words``, ``runs`` and ``collapsed`` of the whole text of every row of ``docs`` (doc_id, text).

    Words are what stands between ASCII white space. A run has at least 12 words and two
    periods, and no word beside it continues it; its ``start`` is a word number from 0.
    ``collapsed`` has the words that are in no run after its first period, with single
    spaces. Null and empty texts have no words, no runs and an empty ``collapsed``. Rows
    with the same ``doc_id`` are described each by itself; other columns are left out.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *describe_batch(batch.column("text"))], ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = find_periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
