"""Packing documents into sequences of a fixed length by a grouping genetic algorithm.

Documents are tokenized and cut into pieces no longer than a sequence. Pieces are dealt
into blocks of bounded size; for each block several islands breed packings of their own
and pass their best one to the next island between epochs. A packing is a list of bins;
a child takes whole well-filled bins from one parent, keeps the other parent's bins that
they leave intact, and places the remaining pieces by best fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.tables import keep
from feedpulse.llm.tokens import WordEncoder, text_batches

PIECES = "doc_id bigint, piece int, start bigint, length bigint, token_ids array<int>"
ISLANDS = "block int, island int, piece_ids array<bigint>, sizes array<bigint>, bins array<int>"


def cut_pieces(docs: DataFrame, vocabulary: Broadcast, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts of ``docs`` (doc_id, text), close each with ``end_id`` and cut it every ``capacity`` ids.

    A null or empty text is one piece holding the end id. ``piece_id`` tells all pieces
    apart, those of repeated rows too, once the result is stored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(vocabulary)
        for batch in text_batches(batches):
            ids, counts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            pieces = -(-counts // capacity)
            doc = np.repeat(np.arange(len(counts)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            lengths = np.minimum(counts[doc] - number * capacity, capacity)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(number, pa.int32()),
                    pa.array(number * capacity),
                    pa.array(lengths),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(ids.view(np.int32))),
                ],
                ["doc_id", "piece", "start", "length", "token_ids"],
            )

    pieces = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
    return pieces.withColumn("piece_id", F.monotonically_increasing_id())


class OpenBins:
    """Bins by free space; a bit mask finds the fullest bin that still takes a piece."""

    def __init__(self, capacity: int):
        self.by_space: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
        self.mask = 0

    def add(self, members: list[int], space: int) -> None:
        self.by_space[space].append(members)
        self.mask |= 1 << space

    def place(self, item: int, size: int, capacity: int) -> None:
        fitting = self.mask >> size
        if not fitting:
            self.add([item], capacity - size)
            return
        space = size + (fitting & -fitting).bit_length() - 1
        members = self.by_space[space].pop()
        if not self.by_space[space]:
            self.mask ^= 1 << space
        members.append(item)
        self.add(members, space - size)

    def all(self) -> list[list[int]]:
        return [members for bins in self.by_space for members in bins]


def best_fit(sizes: list[int], order: list[int], capacity: int, bins: list[list[int]] = ()) -> list[list[int]]:
    """Place the pieces of ``order`` one by one, each into the fullest of ``bins`` or new bins that takes it."""
    opened = OpenBins(capacity)
    for members in bins:
        opened.add(list(members), capacity - sum(sizes[i] for i in members))
    for item in order:
        opened.place(item, sizes[item], capacity)
    return opened.all()


def fill_in_turn(sizes: list[int], capacity: int) -> list[list[int]]:
    """Fill one bin after the other: with the largest piece left, then with the one or two others that fill it best."""
    left: list[list[int]] = [[] for _ in range(capacity + 1)]
    for item, size in enumerate(sizes):
        left[size].append(item)
    mask = sum(1 << size for size, items in enumerate(left) if items)

    def largest(most: int) -> int:
        """The greatest length of at most ``most`` that a piece still has, or -1."""
        return (mask & ((2 << most) - 1)).bit_length() - 1

    bins = []
    while mask:
        members: list[int] = []
        space = capacity
        while (size := largest(space)) > 0:
            chosen, first = [size], size
            # Where two pieces could fill the rest, look for the fullest two.
            while members and size < space <= 2 * size and 2 * first > sum(chosen) < space:
                second = largest(min(first - (len(left[first]) == 1), space - first))
                if second > 0 and first + second > sum(chosen):
                    chosen = [first, second]
                first = largest(first - 1)
            for size in chosen:
                members.append(left[size].pop())
                space -= size
                if not left[size]:
                    mask ^= 1 << size
        bins.append(members)
    return bins


def cross(one: list[list[int]], other: list[list[int]], sizes: list[int], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """Inject well-filled bins of ``other`` into ``one``; best-fit the pieces of the bins they break."""
    filled = [b for b in other if sum(sizes[i] for i in b) >= 0.995 * capacity]
    taken = [filled[i] for i in np.flatnonzero(rng.random(len(filled)) < 0.5)]
    inside = {i for b in taken for i in b}
    kept, loose = [], []
    for members in one:
        if inside.isdisjoint(members):
            kept.append(members)
        else:
            loose += [i for i in members if i not in inside]
    # The emptiest bins are dissolved as well, which is what can save a bin.
    kept.sort(key=lambda b: sum(sizes[i] for i in b))
    few = len(kept) // 20
    loose += [i for b in kept[:few] for i in b]
    loose.sort(key=lambda i: -sizes[i])
    return best_fit(sizes, loose, capacity, kept[few:] + taken)


def fitness(bins: list[list[int]], sizes: list[int]) -> tuple[int, int]:
    """Fewer bins first, then fuller ones: the sum of squared fillings grows with uneven bins."""
    return -len(bins), sum(sum(sizes[i] for i in b) ** 2 for b in bins)


def as_bins(numbers: np.ndarray) -> list[list[int]]:
    order = np.argsort(numbers, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def as_numbers(bins: list[list[int]], n: int) -> np.ndarray:
    numbers = np.empty(n, np.int32)
    for number, members in enumerate(bins):
        numbers[members] = number
    return numbers


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, block_size: int = 20_000, islands: int = 4, epochs: int = 2, children: int = 2
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, gapless from 0 in each sequence, to every row of ``pieces``.

    ``pieces`` has the columns of :func:`cut_pieces` and must be a stored table, as it is
    read twice. Repeated rows are packed as often as they come, null ids like others. The
    search moves lengths only; the token ids join its result at the end.
    ``block_size`` is the mean number of pieces that one task packs; each block leaves at
    most a few sequences badly filled.
    """
    n_blocks = -(-pieces.count() // block_size) or 1
    columns = ["block", "island", "piece_ids", "sizes", "bins"]
    # Pieces of documents with an id meet in the same block and order, however the table is split into files.
    spread = F.xxhash64(F.coalesce("doc_id", "piece_id"), "piece", "length")
    dealt = pieces.select("piece_id", "length", spread.alias("spread")).withColumn("block", F.pmod("spread", F.lit(n_blocks)).cast("int"))

    def on_islands(block: int, island: int, piece_ids: np.ndarray, sizes: list[int], bins: np.ndarray) -> list[tuple]:
        """A packing stays on its island and also travels to the next one."""
        return [(block, i, piece_ids, sizes, bins) for i in sorted({island, (island + 1) % islands})]

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "spread", "piece_id"], ascending=[False, True, True])
        piece_ids, sizes = rows["piece_id"].to_numpy(), rows["length"].to_numpy()
        packed: list[tuple] = []
        for island in range(islands):
            # The first island begins with exact best fit decreasing, the last with full bins, the others with blurred orders.
            if 0 < island == islands - 1:
                bins = fill_in_turn(sizes.tolist(), capacity)
            else:
                blur = np.random.default_rng(island).uniform(1 - 0.1 * island, 1, len(sizes))
                bins = best_fit(sizes.tolist(), np.argsort(-sizes * blur, kind="stable").tolist(), capacity)
            if len(bins) == -(-sizes.sum() // capacity):
                # No packing has fewer bins, so there is nothing to breed.
                return pd.DataFrame([(rows["block"].iloc[0], island, piece_ids, sizes, as_numbers(bins, len(sizes)))], columns=columns)
            packed += on_islands(rows["block"].iloc[0], island, piece_ids, sizes, as_numbers(bins, len(sizes)))
        return pd.DataFrame(packed, columns=columns)

    def breed(key: tuple[int, int, int], rows: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([int(k) for k in key])
        epoch, block, island = key
        sizes = np.asarray(rows["sizes"].iloc[0]).tolist()
        least = -(-sum(sizes) // capacity)
        if (rows["bins"].map(max) + 1).min() == least:
            return rows.loc[[rows["bins"].map(max).idxmin()], columns]
        people = [as_bins(np.asarray(bins)) for bins in rows["bins"]]
        for child in range(children + 1):
            people = sorted(people, key=lambda bins: fitness(bins, sizes), reverse=True)[: len(rows)]
            if child == children or len(people[0]) == least:
                break
            people.append(cross(people[0], people[-1], sizes, capacity, rng))
        return pd.DataFrame(on_islands(block, island, rows["piece_ids"].iloc[0], sizes, as_numbers(people[0], len(sizes))), columns=columns)

    def number(rows: pd.DataFrame) -> pd.DataFrame:
        best = rows.loc[rows["bins"].map(max).idxmin()]
        out = pd.DataFrame({"piece_id": best["piece_ids"], "length": best["sizes"], "bin": best["bins"]})
        out["offset"] = out.groupby("bin")["length"].cumsum() - out["length"]
        out["sequence_id"] = (int(best["block"]) << 32) + out["bin"].astype("int64")
        return out[["piece_id", "sequence_id", "offset"]]

    state = dealt.groupBy("block").applyInPandas(settle, ISLANDS)
    for epoch in range(epochs):
        state = state.groupBy(F.lit(epoch).alias("epoch"), "block", "island").applyInPandas(breed, ISLANDS)
    packed = state.groupBy("block").applyInPandas(number, "piece_id bigint, sequence_id bigint, offset bigint")
    return pieces.join(packed, "piece_id").drop("piece_id")


def pack_documents(docs: DataFrame, vocabulary: Broadcast, capacity: int = 4096) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences of at most ``capacity`` ids.

    One row per piece: its place in the document (``piece``, ``start``, ``length``), its
    ``token_ids``, its ``sequence_id`` and its ``offset`` there. The ids of a sequence are
    those of its pieces by ``offset``.
    """
    return pack_pieces(keep(cut_pieces(docs, vocabulary, capacity), "packing-pieces"), capacity)
