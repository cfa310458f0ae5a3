"""Order-dependent operators that stay spread out on hot keys.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one
task. When one ref or one pusher holds a large share of all events, that task
sorts and buffers a third of the data. The operators here split each key's
rows by a time bucket first: rows are ordered inside (key, bucket), which
spreads a hot key over many tasks, and only one summary row per (key, bucket)
crosses bucket borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>``: the values of the previous row of the same key.

    Rows of a key are ordered by ``order`` (ties must not occur; include a
    unique column). ``bucket`` must be non-decreasing along that order, for
    example the day of a timestamp. The first row of a key gets nulls.
    """
    keys, order, values = list(keys), list(order), list(values)
    b = "_bucket"
    data = df.withColumn(b, bucket)
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    ordered_values = F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values])
    with_lag = data.withColumn("_lag", F.lag(ordered_values).over(inner))
    # Last row of each bucket, then the last row of the previous non-empty
    # bucket of the same key: one row per (key, bucket) enters this window.
    last = data.groupBy(*keys, b).agg(F.max(ordered_values).alias("_last"))
    outer = Window.partitionBy(*keys).orderBy(b)
    carried = last.withColumn("_carry", F.lag("_last").over(outer)).select(*keys, b, "_carry")
    joined = with_lag.join(carried, [*keys, b], "left")
    prev = F.coalesce(F.col("_lag"), F.col("_carry"))
    out = joined
    for v in values:
        out = out.withColumn(f"{prefix}{v}", prev.getField(f"_v_{v}"))
    return out.drop("_lag", "_carry", b)


def session_starts(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    gap_seconds: int,
    bucket: Column,
) -> DataFrame:
    """Add ``session_start``: the first ``ts`` of the activity session of each row.

    A session is a maximal run of a key's rows, ordered by (``ts``,
    ``tiebreak``), in which each row is at most ``gap_seconds`` after the
    previous one. ``bucket`` must be non-decreasing in ``ts``.
    """
    keys = list(keys)
    with_prev = previous_in_group(df, keys, [ts, tiebreak], [ts], bucket, prefix="_p_")
    # Microsecond difference of zone-less timestamps, independent of the session time zone.
    gap = F.timestamp_diff("MICROSECOND", F.col(f"_p_{ts}"), F.col(ts))
    starts_here = F.col(f"_p_{ts}").isNull() | (gap > F.lit(gap_seconds * 1_000_000))
    marked = with_prev.withColumn("_start", F.when(starts_here, F.col(ts))).drop(f"_p_{ts}")
    b = "_bucket"
    marked = marked.withColumn(b, bucket)
    inner = Window.partitionBy(*keys, b).orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_run", F.max("_start").over(inner))
    # Latest session start of earlier buckets of the same key.
    per_bucket = marked.groupBy(*keys, b).agg(F.max("_start").alias("_bstart"))
    outer = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_carry", F.max("_bstart").over(outer)).select(*keys, b, "_carry")
    out = marked.join(carried, [*keys, b], "left").withColumn("session_start", F.coalesce(F.col("_run"), F.col("_carry")))
    return out.drop("_start", "_run", "_carry", b)
