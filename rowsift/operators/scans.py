"""Ordered scans that stay parallel when one group holds most of the rows.

A window partitioned by station or by file puts the whole group in one task.
These operators split each group into bounded chunks, do the per-row work
inside chunks, and carry a small per-chunk summary across chunks with a
window over one row per chunk:

* ``prior_max``: the largest value among earlier rows of the group;
* ``gaps``: consecutive distinct times further apart than a limit;
* ``sessions``: runs of times separated by silences of a minimum length;
* ``exponential_average``: an exponential moving average (linear recurrence).

Gaps and sessions need no per-row window at all: with buckets as wide as the
silence limit, only a bucket's first time can follow a long silence, so they
are decided on per-bucket min/max rows.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from rowsift.session import materialize

_UNBOUNDED_TO_PREVIOUS = (Window.unboundedPreceding, -1)


def prior_max(df: DataFrame, group: Sequence[str], position: str, value: str,
              alias: str, chunk_rows: int = 4096) -> DataFrame:
    """Add ``alias``: max of ``value`` over the group's rows with a smaller
    ``position`` (null for the first row). Positions must be unique per group.
    """
    chunk = F.floor(F.col(position) / F.lit(chunk_rows)).alias("__chunk")
    rows = df.withColumn("__chunk", chunk)
    per_chunk = rows.groupBy(*group, "__chunk").agg(F.max(value).alias("__cmax"))
    w_chunks = Window.partitionBy(*group).orderBy("__chunk").rowsBetween(*_UNBOUNDED_TO_PREVIOUS)
    carried = per_chunk.select(*group, "__chunk", F.max("__cmax").over(w_chunks).alias("__carry"))
    w_rows = Window.partitionBy(*group, "__chunk").orderBy(position).rowsBetween(*_UNBOUNDED_TO_PREVIOUS)
    local = rows.withColumn("__local", F.max(value).over(w_rows))
    out = local.join(carried, [*group, "__chunk"])
    return out.withColumn(alias, F.greatest("__local", "__carry")).drop("__chunk", "__local", "__carry")


def _buckets(df: DataFrame, group: Sequence[str], time: str, width: int) -> DataFrame:
    b = F.floor(F.col(time) / F.lit(width)).alias("__b")
    return df.groupBy(*group, b).agg(F.min(time).alias("__min"), F.max(time).alias("__max"),
                                     F.count(F.lit(1)).alias("__n"))


def gaps(df: DataFrame, group: Sequence[str], time: str, min_gap: int) -> DataFrame:
    """Consecutive distinct times a < b of a group with b - a > min_gap.

    Returns group columns, gap_start, gap_end and gap_seconds (64-bit).
    """
    width = max(int(min_gap), 1)
    buckets = _buckets(df, group, time, width)
    w = Window.partitionBy(*group).orderBy("__b")
    prev = buckets.withColumn("__prev", F.lag("__max").over(w))
    span = F.col("__min").cast("bigint") - F.col("__prev").cast("bigint")
    return prev.filter(span > min_gap).select(
        *group, F.col("__prev").alias("gap_start"), F.col("__min").alias("gap_end"),
        span.alias("gap_seconds"))


def sessions(df: DataFrame, group: Sequence[str], time: str, gap: int) -> DataFrame:
    """Split each group's times into sessions: a session starts at the first
    time and wherever a time is at least ``gap`` after the previous one.

    Returns group columns, session_start, session_end (last time + gap) and
    n_readings.
    """
    buckets = _buckets(df, group, time, max(int(gap), 1))
    w = Window.partitionBy(*group).orderBy("__b")
    prev = F.lag("__max").over(w)
    starts = buckets.withColumn(
        "__start", F.when(prev.isNull() | (F.col("__min").cast("bigint") - prev >= gap), F.col("__min")))
    carry = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    tagged = starts.withColumn("session_start", F.last("__start", ignorenulls=True).over(carry))
    return tagged.groupBy(*group, "session_start").agg(
        (F.max("__max").cast("bigint") + F.lit(gap)).alias("session_end"),
        F.sum("__n").alias("n_readings"))


def exponential_average(df: DataFrame, group: str, order: Sequence[str], value: str, alpha: float,
                        alias: str = "ema") -> DataFrame:
    """Per group, in ``order``: ema_1 = v_1, ema_i = alpha*v_i + (1-alpha)*ema_(i-1).

    A NaN makes its own and every later value NaN. ``order`` must make rows
    distinct within a group.

    A parallel prefix scan with bounded memory, whatever the skew:

    1. a range-partitioned sort by (group, order) gives every task one
       contiguous slice of the global order; a hot group spans many tasks;
    2. each task streams its slice in Arrow batches and runs the recurrence
       from 0 for each group segment it holds (state carried across batches),
       numbering the rows k = 1, 2, ...;
    3. one summary row per (task, group) segment -- last value, length, first
       input -- is scanned in task order per group to give each segment the
       average it starts from;
    4. ema = local + (1-alpha)^k * start.

    The local pass is materialised once in the session's checkpoint folder,
    so the sort and the Python step run once although two steps read it.
    """
    decay = 1.0 - alpha
    cols = list(df.columns)
    order = list(order)
    parts = df.sparkSession.sparkContext.defaultParallelism
    shuffle = df.sparkSession.conf.get("spark.sql.shuffle.partitions", None)
    n = max(parts, int(shuffle)) if shuffle and shuffle.isdigit() else parts
    ranged = df.repartitionByRange(n, group, *order).sortWithinPartitions(group, *order) \
        .withColumn("__pid", F.spark_partition_id())
    # Arrow turns a pandas NaN into a SQL null, so NaN travels as a flag.
    schema = StructType(list(ranged.schema.fields) + [StructField("__local", DoubleType()),
                                                      StructField("__local_nan", BooleanType()),
                                                      StructField("__k", LongType())])

    def local(batches):
        current, state, k = None, 0.0, 0
        for pdf in batches:
            g = pdf[group].to_numpy()
            v = pdf[value].astype("float64").to_numpy()
            out = np.empty(len(pdf))
            ks = np.empty(len(pdf), dtype="int64")
            starts = np.flatnonzero(np.r_[True, g[1:] != g[:-1]]) if len(pdf) else np.array([], dtype=int)
            bounds = list(starts) + [len(pdf)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                if g[a] != current:
                    current, state, k = g[a], 0.0, 0
                seg = v[a:b]
                seeded = np.concatenate([[state], seg])
                finite = np.isfinite(seeded)
                vals = pd.Series(np.where(finite, seeded, 0.0)).ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]
                # An infinite value or NaN outlasts all finite ones; both infinities make NaN.
                with np.errstate(invalid="ignore"):
                    lasting = np.cumsum(np.where(finite, 0.0, seeded))[1:]
                vals = np.where(np.isfinite(lasting), vals, lasting)
                out[a:b] = vals
                ks[a:b] = np.arange(k + 1, k + 1 + (b - a))
                state, k = vals[-1], k + (b - a)
            pdf["__local"] = out
            pdf["__local_nan"] = np.isnan(out)
            pdf["__k"] = ks
            yield pdf

    nan = F.lit(float("nan"))
    locals_ = ranged.mapInPandas(local, schema)
    locals_ = locals_.withColumn("__local", F.when(F.col("__local_nan"), nan).otherwise(F.col("__local"))) \
        .drop("__local_nan")
    locals_ = materialize(locals_)
    first = F.min_by(F.col(value).cast("double"), F.col("__k"))
    summary = locals_.groupBy(group, "__pid").agg(
        F.max_by("__local", "__k").alias("__last"), F.max("__k").alias("__len"), first.alias("__first"))

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__pid").reset_index(drop=True)
        first_value = pdf["__first"].iloc[0]
        start = float("nan") if first_value is None or pd.isna(first_value) else float(first_value)
        starts = np.empty(len(pdf))
        for i, (last, length) in enumerate(zip(pdf["__last"].to_numpy(), pdf["__len"].to_numpy())):
            starts[i] = start
            start = last + (decay ** int(length) * start if np.isfinite(start) else start)
        return pd.DataFrame({group: pdf[group], "__pid": pdf["__pid"], "__start": starts,
                             "__start_nan": np.isnan(starts)})

    carry_schema = (f"{group} {df.schema[group].dataType.simpleString()}, __pid int, "
                    "__start double, __start_nan boolean")
    starts = summary.groupBy(group).applyInPandas(carry, carry_schema)
    starts = starts.withColumn("__start", F.when(F.col("__start_nan"), nan).otherwise(F.col("__start")))
    joined = locals_.join(starts, [group, "__pid"])
    lasting = F.isnan("__start") | (F.abs("__start") == F.lit(float("inf")))
    ema: Column = F.col("__local") + F.when(lasting, F.col("__start")).otherwise(
        F.pow(F.lit(decay), F.col("__k")) * F.col("__start"))
    return joined.select(*cols, ema.alias(alias))
