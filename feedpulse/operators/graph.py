"""Connected components of the messaging graph.

Users are nodes; a message joins its sender and receiver, ignoring direction,
repeats and self-messages. Every node that has a smaller neighbour points to its
smallest one; pointers are followed to their ends, each step doubling the distance;
then all nodes merge into those ends and the same is done with the links that are left.
Both the following and the merging shrink the work geometrically, so long chains take
a number of joins that grows with the logarithm of their length.

Very many nodes may point to the same one. Joins on such a target are salted, so no
join key holds most nodes. Lineage is cut with reliable checkpoints in the shared
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import ensure_checkpoint_dir


def message_graph(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes ``(node)`` and undirected edges ``(src, dst)`` in both directions."""
    linked = messages.where(F.col("receiver_id").isNotNull() & (F.col("receiver_id") != F.col("user_id")))
    pairs = linked.select(
        F.least("user_id", "receiver_id").alias("a"), F.greatest("user_id", "receiver_id").alias("b")
    ).distinct()
    edges = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    nodes = (
        messages.select(F.col("user_id").alias("node"))
        .unionByName(messages.where(F.col("receiver_id").isNotNull()).select(F.col("receiver_id").alias("node")))
        .distinct()
    )
    return nodes, edges


SALTS = 8


def _follow(rows: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace ``column`` by where ``pointers`` (node, root) lead from it; ``moved`` tells whether they do."""
    ahead = pointers.select(
        F.col("node").alias(column), F.col("root").alias("_ahead"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    )
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    joined = salted.join(ahead, [column, "_salt"], "left")
    others = [c for c in rows.columns if c not in (column, "moved")]
    return joined.select(*others, F.coalesce("_ahead", column).alias(column), F.col("_ahead").isNotNull().alias("moved"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` in any direction.
    Returns ``(node, component)``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)

    def merged(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        return ordered.where("src < dst").distinct().checkpoint()

    pairs, levels = merged(edges), []
    while not pairs.isEmpty():
        pointers = pairs.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("root")).checkpoint()
        while True:
            ahead = _follow(pointers, "root", pointers).checkpoint()
            pointers = ahead.select("node", "root")
            if ahead.where("moved").isEmpty():
                break
        levels.append(pointers)
        pairs = merged(_follow(_follow(pairs, "src", pointers), "dst", pointers))
    if not levels:
        return nodes.select("node", F.col("node").alias("component"))
    # A node merged at one level is none of the nodes of the next, so the levels add up.
    roots = levels.pop()
    while levels:
        level = levels.pop()
        roots = _follow(level, "root", roots).select("node", "root").unionByName(roots).checkpoint()
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("component"))


def messenger_components(messages: DataFrame) -> DataFrame:
    """Per user of the messaging graph: its component (smallest user id) and size."""
    nodes, edges = message_graph(messages)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("user_id"),
        F.col("component").alias("component_id"),
        F.col("component_size").cast("long").alias("component_size"),
    )
