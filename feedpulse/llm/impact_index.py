"""Exact top-k search by inner product in an impact-ordered index.

Vectors are dealt into blocks. For each dimension a block keeps its postings ordered by
value, so that the postings that add most to a query's score form one segment. A query
takes segments of falling impact and knows at any time how much each vector can still
gain; those that cannot reach the best k any more are out by proof, and the rest are
scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id bigint, vec_id bigint, score bigint"


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null for a vector that is null or has a null or non-finite one."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


class ImpactBlock:
    """Postings of one block of vectors, by dimension and value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Sums of small whole numbers are exact as doubles, and much faster.
        largest = int(np.abs(vectors).max(initial=0))
        self.ids, self.vectors = ids, vectors.astype(np.float64) if largest**2 * vectors.shape[1] < 2**50 else vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.values = np.take_along_axis(np.ascontiguousarray(self.vectors.T), self.order, axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int, rounds: int = 2) -> list[tuple[int, int, int]]:
        """The best ``k`` of the block: highest score first, then smallest id; never ``query_id`` itself."""
        n, dims = self.vectors.shape
        # Scores count from the least that a dimension can add, so impacts are never negative.
        ends = np.stack([self.values[:, 0] * query, self.values[:, -1] * query])
        least, ranges = ends.min(axis=0), np.abs(ends[1] - ends[0])
        gained = np.zeros(n)
        unseen = np.ones((dims, n), np.float32)
        taken = np.zeros(dims, np.int64)
        level = float(ranges.max(initial=0))
        possible = others = self.ids != query_id
        for _ in range(rounds):
            if possible.sum() <= 4 * k:
                break
            level /= 2
            for d in np.flatnonzero(ranges > level):
                # Postings of dimension d whose impact is above the level and was not before.
                edge = (level + least[d]) / query[d]
                if query[d] > 0:
                    count = n - int(np.searchsorted(self.values[d], edge, "right"))
                    new = slice(n - count, n - taken[d])
                else:
                    count = int(np.searchsorted(self.values[d], edge, "left"))
                    new = slice(taken[d], count)
                strongest = self.order[d, new]
                gained[strongest] += self.values[d, new] * query[d] - least[d]
                unseen[d, strongest] = 0
                taken[d] = count
            # What a vector can still gain: at most the level in each dimension not yet seen.
            # One more than that covers the rounding of this bound.
            most = gained + np.minimum(ranges, level).astype(np.float32) @ unseen * (1 + 1e-4) + 1
            possible = others & (most >= np.partition(gained[others], -k)[-k])
        members = np.flatnonzero(possible)
        scores = self.vectors[members] @ query
        first = np.lexsort((self.ids[members], -scores))[:k]
        return [(query_id, int(self.ids[members[i]]), int(scores[i])) for i in first]


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 8192) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row of ``vectors`` that ``is_query`` marks.

    ``vectors`` has vec_id and integer ``components``. Returns query_id, rank from 1, vec_id
    and score; ties go to the smaller id. Rows without id or components take no part,
    vectors of different lengths are never compared, and a repeated id counts once per row.
    """
    rows = vectors.where("vec_id IS NOT NULL AND components IS NOT NULL")
    blocks = -(-rows.count() // block_rows) or 1
    rows = rows.withColumn("size", F.size("components"))
    stored = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "size", "vec_id", "components")
    # Every block of vectors meets all queries, dealt into blocks of their own.
    asked = rows.where(is_query).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "size", F.col("vec_id").alias("query_id"), "components"
    )
    part = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(-(-blocks // 50))).cast("int")
    asked = asked.withColumn("part", part)
    stored = stored.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(-(-blocks // 50) - 1))))

    def search(key: tuple, own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if own.empty or queries.empty:
            return pd.DataFrame([], columns=["query_id", "vec_id", "score"], dtype="int64")
        block = ImpactBlock(own["vec_id"].to_numpy(), np.stack(own["components"].to_list()).astype(np.int64))
        found = [hit for i, q in zip(queries["query_id"], queries["components"]) for hit in block.search(i, np.asarray(q, np.int64), k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    keys = ["block", "part", "size"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
