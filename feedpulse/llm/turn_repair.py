"""Repair of damaged conversations with the fewest and cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant
turn. What was emitted last (nothing, system, user or assistant) is all that matters for
the rest, so a part of a conversation is a step between four states. The cheapest edits are
found by divide and conquer: costs from the front and from the back meet in the middle,
the best crossing splits the task in two, and no table of all turns and states is kept.

Texts stay where they are: only a character per turn comes together for each conversation.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.tables import keep

SPACE = " \t\n\x0b\x0c\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
AFTER = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: A turn is known by its role's initial, o for any other, in capitals if truncated. These two stand for a turn that must go, and for the end.
UNUSABLE, END = "x", "."


class Step(NamedTuple):
    """Cheapest edits between two states: of equally cheap ones the least as text."""

    cost: float
    edits: str


NEVER = Step(float("inf"), "")


def _inserts(state: int) -> dict[int, Step]:
    """States to be reached by inserting turns."""
    found = {state: Step(0, "")}
    for _ in range(2):
        for at, (cost, edits) in list(found.items()):
            for after in (AFTER["u"], AFTER["a"]):
                if at in after:
                    found.setdefault(after[at], Step(cost + INSERT, edits + "I"))
    return found


def _steps(code: str) -> list[list[Step]]:
    """Steps over one turn, with inserted turns before it, by state before and after."""
    table = [[NEVER] * 4 for _ in STATES]
    for before in STATES:
        for at, (cost, edits) in _inserts(before).items():
            if code == END:
                # A conversation may end after an assistant or before anything.
                options = {NOTHING: Step(0, "")} if at in (NOTHING, ASSISTANT) else {}
            else:
                options = {at: Step(DELETE, "D")}
                extra = TRUNCATED if code.isupper() else 0
                for role, after in AFTER.items():
                    if at in after and code != UNUSABLE and (role != "s" or code.lower() == "s"):
                        options[after[at]] = Step(extra, "K") if code.lower() == role else Step(extra + REROLE, "R")
            for after, step in options.items():
                table[before][after] = min(table[before][after], Step(cost + step.cost, edits + step.edits))
    return table


STEPS = {code: _steps(code) for code in "suaoSUAO" + UNUSABLE + END}
COSTS = {code: [[step.cost for step in row] for row in table] for code, table in STEPS.items()}


def cheapest_edits(codes: str) -> Step:
    """Cost and edits (Delete, Insert, Keep, Rerole) that make the turns ``codes`` a sound conversation."""
    codes += END
    solved: dict[tuple[int, int, int, int], str] = {}

    def from_front(first: int, last: int, state: int) -> list[float]:
        costs = COSTS[codes[first]][state]
        for code in codes[first + 1 : last]:
            table = COSTS[code]
            costs = [min([costs[p] + table[p][q] for p in STATES]) for q in STATES]
        return costs

    def from_back(first: int, last: int, state: int) -> list[float]:
        costs = [row[state] for row in COSTS[codes[last - 1]]]
        for code in reversed(codes[first : last - 1]):
            costs = [min([c + d for c, d in zip(row, costs)]) for row in COSTS[code]]
        return costs

    def edits(first: int, last: int, before: int, after: int) -> str:
        if last - first == 1:
            return STEPS[codes[first]][before][after].edits
        task = first, last, before, after
        if task not in solved:
            middle = (first + last) // 2
            total = [a + b for a, b in zip(from_front(first, middle, before), from_back(middle, last, after))]
            # Edits of equal cost between the same states never begin one another, so the least halves make the least whole.
            solved[task] = min(edits(first, middle, before, s) + edits(middle, last, s, after) for s in STATES if total[s] == min(total))
        return solved[task]

    return Step(from_front(0, len(codes), NOTHING)[NOTHING], edits(0, len(codes), NOTHING, NOTHING))


def edits_by_turn(codes: str, edits: str) -> list[str]:
    """For each turn, and once more for the end, what happens there.

    U and A insert a user or assistant turn before it; K keeps, D deletes the turn; u and a
    give it that role.
    """
    found, state, here, place = [], NOTHING, "", 0
    for edit in edits:
        role = codes[place].lower() if edit == "K" else "a" if state == USER else "u"
        if edit != "D":
            state = AFTER[role][state]
        here += {"I": role.upper(), "R": role}.get(edit, edit)
        if edit != "I":
            found.append(here)
            here, place = "", place + 1
    return [*found, here]


def _repair(codes: pd.Series) -> pd.DataFrame:
    steps = codes.map(cheapest_edits)
    by_turn = [edits_by_turn(code, step.edits) for code, step in zip(codes, steps)]
    return pd.DataFrame({"cost": [int(s.cost) for s in steps], "audit": [s.edits for s in steps], "edits": by_turn})


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Store the turns in order with ``place``, which grows within each conversation, and their ``fault``.

    They are dealt by ranges, so even a very long conversation is sorted by many tasks.
    Turns with equal numbers are ordered by role and text; those without one come first.
    """
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return keep(rows, "ordered-turns")


def turn_faults(ordered: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``turn``, ``role`` initial and the first ``fault`` of each turn: blank, duplicate, truncated or null."""
    written = F.rtrim(F.col("text"), F.lit(SPACE))
    said = ordered.select(
        "conv_id", "place", "turn", F.substring("role", 1, 1).alias("role"), F.md5(F.concat(F.md5("role"), "text")).alias("said"), F.right(written, F.lit(1)).alias("last")
    )
    repeats = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("place")) > 1
    fault = F.when(F.col("last") == "", "blank").when(repeats, "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    return said.select("conv_id", "place", "turn", "role", fault.alias("fault"))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row per conversation: its faults counted, and the cheapest edits.

    ``gaps``: missing turn numbers; ``illegal``: neighbours whose roles can't follow each
    other; ``edits``: what happens at each of ``places`` and at the end.
    """
    turns = faults.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "turn", "role", "fault"))).alias("turns"))

    def code(t: Column) -> Column:
        role = F.when(t["role"].isin(*AFTER), t["role"]).otherwise("o")
        return F.when(t["fault"].isin("blank", "duplicate"), UNUSABLE).when(t["fault"] == "truncated", F.upper(role)).otherwise(role)

    roles, numbers = F.col("turns.role"), F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull()))
    pairs = F.zip_with(roles, F.slice(roles, 2, F.size(roles)), lambda a, b: F.concat(a, b))

    def count(fault: str) -> Column:
        return F.size(F.filter("turns", lambda t: t["fault"] == fault)).cast("bigint").alias(fault)

    repair = F.pandas_udf(_repair, "cost bigint, audit string, edits array<string>")
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("bigint")
    return turns.select(
        "conv_id", gaps.alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("bigint").alias("illegal"),
        F.col("turns.place").alias("places"), repair(F.array_join(F.transform("turns", code), "")).alias("repair"),
    ).select("*", "repair.*").drop("repair")


def repaired_turns(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``position`` (place and number there), ``edit``, ``role``, ``text``."""
    places = repairs.select("conv_id", F.posexplode("edits").alias("i", "here"), "places")
    # What is inserted at the end comes after the last turn.
    at = places.select("conv_id", F.coalesce(F.get("places", "i"), F.element_at("places", -1) + 1).alias("place"), F.get("places", "i").alias("of"), "here").where("here <> ''")
    there = at.join(ordered.select(F.col("place").alias("of"), "role", "text"), "of", "left")
    each = there.select("conv_id", "place", "role", "text", F.posexplode(F.split("here", "")).alias("n", "edit")).where("edit NOT IN ('', 'D')")
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text"))
    return each.select("conv_id", F.struct("place", "n").alias("position"), "edit", role.alias("role"), text.alias("text"))


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns of every conversation in ``turns``.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as empty, other
    columns are left out. A repeated turn is a duplicate. Turns without a ``conv_id`` make
    one conversation.
    """
    ordered = ordered_turns(turns)
    repairs = keep(plan_repairs(turn_faults(ordered)), "conversation-repairs")
    lines = repaired_turns(ordered, repairs).select(F.col("conv_id").alias("of"), "position", F.concat("role", F.lit(":"), "text").alias("line"))
    whole = lines.groupBy("of").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "line"))), lambda t: t["line"]), "\n").alias("whole"))
    return repairs.join(whole, repairs["conv_id"].eqNullSafe(whole["of"]), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.sha2(F.coalesce("whole", F.lit("")), 256).alias("repaired_sha256")
    )
