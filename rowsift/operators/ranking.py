"""Ranking operators: global top-k, top-k per group and arg-max per group.

All of them are plain sorts and windows so Catalyst can pick the cheap
physical form: a global ``orderBy().limit(k)`` becomes TakeOrderedAndProject
(each task keeps only k rows, no full sort), and a ``row_number() <= k``
filter over a window becomes a partial WindowGroupLimit before the shuffle,
so a hot group never ships more than k rows per task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[ColumnLike], k: int) -> DataFrame:
    """The first k rows in ``order``; the order must break every tie."""
    return df.orderBy(*_cols(order)).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[ColumnLike],
                    k: int, rank_col: str | None = None) -> DataFrame:
    """The first k rows of each group in ``order`` (positions without gaps)."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    ranked = df.withColumn("__pos", F.row_number().over(w)).filter(F.col("__pos") <= k)
    if rank_col:
        return ranked.withColumnRenamed("__pos", rank_col)
    return ranked.drop("__pos")


def best_per_group(df: DataFrame, group: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """The single first row of each group in ``order``."""
    return top_k_per_group(df, group, order, 1)
