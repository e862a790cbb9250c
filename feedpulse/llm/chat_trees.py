"""Conversations from reply trees: rank the root-to-leaf paths and format the chosen ones.

Paths are followed by joining the messages with themselves. Each join doubles the
distance, so a thread of a thousand replies takes ten joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import ensure_checkpoint_dir

START, END = "<|im_start|>", "<|im_end|>"


def turns_as_tree(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations (conv_id, turn, role, text): each row replies to the one before.

    Rows with equal turns follow in order of role and text; rows without a turn come last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    place = F.row_number().over(order).cast("bigint")
    return turns.select(
        F.col("conv_id").alias("tree_id"), place.alias("node_id"), F.when(place > 1, place - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def choose_paths(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """The messages (tree_id, node_id, parent_id, role, text, score) of each tree's best paths.

    A path leads from a root to a leaf and is named by the leaf (``path_id``); ``place``
    counts its messages from 1. Paths rank by their mean score, then the smaller leaf id;
    null ``per_tree`` keeps all. A reply to an unknown message starts a tree of its own.
    Left out, having no path: rows without tree or node id, and replies in a circle.
    Of rows with the same ids one stays.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    key = ["tree_id", "node_id"]
    fields = F.struct("parent_id", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    nodes = messages.dropna(subset=key).groupBy(*key).agg(F.min(fields).alias("m")).select(*key, "m.*").checkpoint()

    known = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("known"))
    step = nodes.join(known, ["tree_id", "parent_id"], "left").select(
        *key, F.when(F.col("known"), F.col("parent_id")).alias("up"), F.lit(1).cast("bigint").alias("place"), "score"
    )
    steps = [step.checkpoint()]
    longest = nodes.count().bit_length()
    while len(steps) <= longest and not steps[-1].where("up IS NOT NULL").isEmpty():
        above = steps[-1].select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"), F.col("place").alias("p"), F.col("score").alias("s"))
        # Messages whose way has reached the root need no further join.
        further = steps[-1].where("up IS NOT NULL").join(above, ["tree_id", "up"]).select(
            *key, F.col("next").alias("up"), (F.col("place") + F.col("p")).alias("place"), (F.col("score") + F.col("s")).alias("score")
        )
        steps.append(further.unionByName(steps[-1].where("up IS NULL")).checkpoint())

    parents = steps[0].select("tree_id", F.col("up").alias("node_id"))
    paths = steps[-1].where("up IS NULL").join(parents, key, "left_anti")
    if per_tree is not None:
        best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("score") / F.col("place")), "node_id")
        paths = paths.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tree)
    members = paths.select("tree_id", F.col("node_id").alias("path_id"), "node_id", "place")
    for k in reversed(range(len(steps) - 1)):
        up = members.join(steps[k].select(*key, "up").where("up IS NOT NULL"), key)
        members = members.unionByName(
            up.select("tree_id", "path_id", F.col("up").alias("node_id"), (F.col("place") - 2**k).alias("place"))
        ).checkpoint()
    return members.join(nodes.select(*key, "role", "text"), key).select("tree_id", "path_id", "place", "role", "text")


def guard(text: Column) -> Column:
    """Put a backslash into every ``<|``, so that no control string stands in a text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unguard(text: Column) -> Column:
    """Undo :func:`guard`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def guard_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def unguard_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%3C"), F.lit("<")), F.lit("%25"), F.lit("%"))


def format_paths(paths: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per path: ``formatted`` text and ``loss_spans``, the places of ``learn_role``'s texts in it.

    A turn reads ``<|im_start|>role``, a line break, the guarded text, ``<|im_end|>`` and a
    line break. Spans count code points from 0. Null roles and texts are empty.
    """
    head = F.concat(F.lit(START), guard_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = paths.select(
        "tree_id", "path_id", "place", "role", head.alias("head"), guard(F.coalesce("text", F.lit(""))).alias("body")
    ).withColumn("turn", F.concat("head", "body", F.lit(END + "\n")))
    before = Window.partitionBy("tree_id", "path_id").orderBy("place")
    start = F.sum(F.length("turn")).over(before) - F.length(F.lit(END + "\n")) - F.length("body")
    span = F.struct(start.cast("int").alias("start"), F.length("body").alias("length"))
    turns = turns.withColumn("span", F.when(F.col("role") == learn_role, span))
    return (
        turns.groupBy("tree_id", "path_id")
        .agg(F.array_sort(F.collect_list(F.struct("place", "turn", "span"))).alias("turns"))
        .select(
            "tree_id", "path_id", F.array_join("turns.turn", "").alias("formatted"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """Roles and texts, as they were before formatting."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    end = len(END) + 1

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - end)
        return F.struct(unguard_role(role).alias("role"), unguard(text).alias("text"))

    return F.transform(parts, turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unguard(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations (conv_id, turn, role, text) and describe each as read back from its text."""
    done = format_paths(choose_paths(turns_as_tree(turns)))
    read = done.withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
