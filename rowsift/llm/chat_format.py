"""Chat transcripts in a training format, with the least repair that makes roles legal.

A legal sequence may start with one system turn, then user and assistant take turns.
Each turn can keep its role, take another one, or join the turn before it, and an
empty turn can be put in front of it. These choices have costs, and the cheapest way
through a transcript is a shortest path over the role of the last turn so far.
Costs of stretches combine like matrices, so long transcripts are split. Where they are
split depends on the transcript alone, so its repair does, too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsift.session import work_path

#: States: nothing written yet, or the role of the last turn.
STATES = ["start", "system", "user", "assistant"]
NEXT = {"start": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]}
RELABEL, INSERT, MERGE_OTHER, MERGE_SAME = 2.0, 1.5, 3.0, 0.5
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"
_MARKER = re.compile(r"<(?=\|im_(start|end)\|>)")


def _moves() -> dict[str, list[tuple[float, int, int, str]]]:
    """For each role of a turn: (cost, state before, state after, action)."""
    moves = {}
    for role in [*STATES[1:], "unknown"]:
        found = []
        for before, state in enumerate(STATES):
            if state != "start":
                found.append((MERGE_SAME if role == state else MERGE_OTHER, before, before, "merge"))
            for new in NEXT[state]:
                found.append((0.0 if role == new else RELABEL, before, STATES.index(new), "keep" if role == new else "relabel"))
                for after in NEXT[new]:
                    found.append((INSERT + (0.0 if role == after else RELABEL), before, STATES.index(after),
                                  f"insert {new}" + ("" if role == after else ", relabel")))
        moves[role] = found
    return moves


MOVES = _moves()


def repair_chats(turns: DataFrame, stretch: int = 2000) -> DataFrame:
    """Repairs and renders conversations (conv_id, turn, role, text).

    Returns a row for each turn: conv_id, position (from 0), turn, role (after
    repair), action and rendered. The rendered parts of a conversation, joined by
    position, are the whole training text. Turns are in order of turn (null last),
    then role and text, so repeated rows stay next to each other. Roles are compared
    in lower case; null and unknown ones are relabelled or merged. A null text is
    empty; a null conv_id is a conversation like any other. Of equally cheap repairs,
    the same one is always chosen, whatever else is in the table. ``stretch`` turns at
    most are handled at a time. A marker of the format within a text gets a space after
    its first character, so no text can begin or end a turn.
    """
    spark = turns.sparkSession
    path, costs_path = work_path(spark, "turns"), work_path(spark, "stretch-costs")
    keys = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]
    (turns.select("conv_id", "turn", "role", "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    # Rows of a conversation follow each other, also from one part to the next. Only of
    # those longer than a stretch, the position of rows has to be known.
    rows = spark.read.parquet(path).withColumn("part", F.expr("shiftright(row, 33)"))
    conversation = Window.partitionBy("conv_id")
    earlier = F.sum("n").over(conversation.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    long = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.min("row").alias("start")) \
        .select(F.col("conv_id").alias("c"), F.col("part").alias("p"), (F.coalesce(earlier, F.lit(0)) - F.col("start")).alias("shift"),
                F.sum("n").over(conversation).alias("turns")).filter(F.col("turns") > stretch)
    rows = rows.join(long, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")), "left") \
        .withColumn("stretch", F.coalesce(F.expr(f"(row + shift) div {stretch}"), F.lit(0))).drop("c", "p", "part", "shift", "turns")
    sizes = rows.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"))
    order = Window.partitionBy("conv_id").orderBy("stretch")
    (rows.groupBy("conv_id", "stretch").applyInPandas(_costs, "conv_id long, stretch long, costs array<double>")
     .join(sizes.withColumnRenamed("conv_id", "c").withColumnRenamed("stretch", "s"),
           F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("stretch") == F.col("s"))).drop("c", "s")
     .withColumn("first", F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
     .write.parquet(costs_path))
    ends = spark.read.parquet(costs_path).groupBy("conv_id").applyInPandas(
        _choose_ends, "c long, s long, first long, enter int, leave int, last boolean")
    return rows.join(ends, rows["conv_id"].eqNullSafe(ends["c"]) & (rows["stretch"] == ends["s"])) \
        .drop("c", "s").groupBy("conv_id", "stretch").applyInPandas(
            _render, "conv_id long, position long, turn long, role string, action string, rendered string")


def _role(role: str | None) -> str:
    role = role.strip().lower() if isinstance(role, str) else ""
    return role if role in STATES[1:] else "unknown"


def _steps(rows: pd.DataFrame) -> Iterator[list[tuple[float, int, int, str]]]:
    return (MOVES[_role(role)] for role in rows["role"])


def _costs(rows: pd.DataFrame) -> pd.DataFrame:
    """The least cost of a stretch between each pair of states before and after it."""
    rows = rows.sort_values("row")
    least = np.where(np.eye(len(STATES), dtype=bool), 0.0, np.inf)
    for moves in _steps(rows):
        new = np.full_like(least, np.inf)
        for cost, before, after, _ in moves:
            new[:, after] = np.minimum(new[:, after], least[:, before] + cost)
        least = new
    return pd.DataFrame({"conv_id": rows["conv_id"].iloc[:1], "stretch": rows["stretch"].iloc[:1], "costs": [least.ravel()]})


def _path(steps: list[list[tuple[float, int, int, object]]], enter: int, leave: int | None) -> list[tuple[int, object]]:
    """The cheapest way: for each step, the state after it and its action."""
    least, back = [0.0 if s == enter else np.inf for s in range(len(STATES))], []
    for moves in steps:
        new, how = [np.inf] * len(STATES), [None] * len(STATES)
        for cost, before, after, action in moves:
            if least[before] + cost < new[after]:
                new[after], how[after] = least[before] + cost, (before, action)
        least = new
        back.append(how)
    state, found = int(np.argmin(least)) if leave is None else leave, []
    for how in reversed(back):
        before, action = how[state]
        found.append((state, action))
        state = before
    return found[::-1]


def _choose_ends(stretches: pd.DataFrame) -> pd.DataFrame:
    """The states in which each stretch of a conversation begins and ends."""
    stretches = stretches.sort_values("stretch")
    steps = [[(float(cost), i // len(STATES), i % len(STATES), None) for i, cost in enumerate(costs) if np.isfinite(cost)]
             for costs in stretches["costs"]]
    leave = [state for state, _ in _path(steps, 0, None)]
    return pd.DataFrame({"c": stretches["conv_id"], "s": stretches["stretch"], "first": stretches["first"],
                         "enter": [0, *leave[:-1]], "leave": leave, "last": [False] * (len(leave) - 1) + [True]})


def _render(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("row")
    head = rows.iloc[0]
    path = _path(list(_steps(rows)), int(head["enter"]), int(head["leave"]))
    parts, state = [], int(head["enter"])
    for (after, action), text in zip(path, rows["text"]):
        text = _MARKER.sub("< ", text) if isinstance(text, str) else ""
        if action == "merge":
            parts.append("\n" + text)
        else:
            part = CLOSE if state else ""
            if action.startswith("insert"):
                part += OPEN.format(action.split()[1].rstrip(",")) + CLOSE
            parts.append(part + OPEN.format(STATES[after]) + text)
        state = after
    if head["last"]:
        parts[-1] += CLOSE
    return pd.DataFrame({"conv_id": rows["conv_id"], "position": int(head["first"]) + np.arange(len(rows)), "turn": rows["turn"],
                         "role": [STATES[s] for s, _ in path], "action": [a for _, a in path], "rendered": parts})
