"""Ordered scans per key that stay correct and balanced when one key is hot.

A window partitioned only by a key (an address, a unit) sends all of that
key's rows to one task. These operators split each key's rows into time
buckets, scan each (key, bucket) with an ordinary window, and carry what the
scan needs from earlier buckets through a small per-(key, bucket) summary
whose size is bounded by the number of buckets in the time span, not by rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    prev_ts: str = "prev_ts",
    prev_tiebreak: str = "prev_tiebreak",
    bucket_unit: str = "hour",
    same_ts_count: str | None = None,
) -> DataFrame:
    """Add the preceding row's ``ts`` and ``tiebreak`` within each key, in
    ``(ts, tiebreak)`` order; null for the first row of a key.

    Rows with null ``ts`` must be removed beforehand. Equal to
    ``lag(struct(ts, tiebreak)) over (partition by keys order by ts, tiebreak)``.
    With ``same_ts_count`` also adds the number of the key's rows with the
    same ``ts``; equal times share a bucket, so it costs no extra shuffle.
    """
    bucket = F.date_trunc(bucket_unit, F.col(ts))
    packed = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("k"))
    staged = df.withColumn("_bucket", bucket).withColumn("_packed", packed)
    within = Window.partitionBy(*keys, "_bucket").orderBy(ts, tiebreak)
    staged = staged.withColumn("_prev", F.lag("_packed").over(within))
    if same_ts_count:
        staged = staged.withColumn(
            same_ts_count, F.count(F.lit(1)).over(Window.partitionBy(*keys, "_bucket", ts))
        )
    last = staged.groupBy(*keys, "_bucket").agg(F.max("_packed").alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.withColumn("_carry", F.max("_last").over(earlier)).drop("_last")
    out = staged.join(carry, [*keys, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return out.withColumn(prev_ts, prev["t"]).withColumn(prev_tiebreak, prev["k"]).drop(
        "_bucket", "_packed", "_prev", "_carry"
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    value: str,
    name: str = "running",
    bucket_unit: str = "hour",
) -> DataFrame:
    """Add, per row, the sum of ``value`` over the key's rows up to and
    including it in ``(ts, tiebreak)`` order. Rows with null ``ts`` must be
    removed beforehand.

    The sum within the row's (key, bucket) comes from a window; the total of
    the key's earlier buckets comes from the per-bucket summary.
    """
    staged = df.withColumn("_bucket", F.date_trunc(bucket_unit, F.col(ts)))
    within = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(ts, tiebreak)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    staged = staged.withColumn("_run", F.sum(value).over(within))
    totals = staged.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    out = staged.join(offsets, [*keys, "_bucket"])
    return out.withColumn(name, F.col("_offset") + F.col("_run")).drop("_bucket", "_run", "_offset")


def running_values(df: DataFrame, keys: Sequence[str], ts: str, sums: Mapping[str, str] = {},
                   latest: Mapping[str, str] = {}, bucket_unit: str = "hour") -> DataFrame:
    """Add several running values per row, over the key's rows up to and including
    those at its ``ts``, in one scan.

    ``sums`` maps new columns to the columns they add up, ``latest`` to those whose
    greatest value they hold; nulls count as absent. With a struct that starts with the
    time, the latter is the latest of the rows that hold one: an as-of join after a
    union. Rows with null ``ts`` must be removed beforehand.
    """
    staged = df.withColumn("_bucket", F.date_trunc(bucket_unit, F.col(ts)))
    within = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    values = {x: (F.sum, column) for x, column in sums.items()} | {x: (F.max, column) for x, column in latest.items()}
    staged = staged.withColumns({f"_run_{x}": f(column).over(within) for x, (f, column) in values.items()})
    totals = staged.groupBy(*keys, "_bucket").agg(*(f(column).alias(f"_all_{x}") for x, (f, column) in values.items()))
    carry = totals.select(*keys, "_bucket", *(f(f"_all_{x}").over(earlier).alias(f"_carry_{x}") for x, (f, _) in values.items()))
    found = {x: F.coalesce(f"_carry_{x}", F.lit(0)) + F.coalesce(f"_run_{x}", F.lit(0)) for x in sums}
    found |= {x: F.greatest(f"_run_{x}", f"_carry_{x}") for x in latest}
    out = staged.join(carry, [*keys, "_bucket"], "left").withColumns(found)
    return out.drop("_bucket", *(f"_{kind}_{x}" for kind in ("run", "carry") for x in values))


def max_running_sum(
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    delta: str,
    name: str = "max_running",
    bucket_unit: str = "hour",
) -> DataFrame:
    """Per key, the largest prefix sum of ``delta`` over events in
    ``(ts, delta)`` order (so at equal times negative deltas come first).

    A prefix sum at an event is the sum within its (key, bucket) up to the
    event plus the total of all earlier buckets of the key, taken from the
    per-bucket summary.
    """
    staged = events.withColumn("_bucket", F.date_trunc(bucket_unit, F.col(ts)))
    within = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(ts, delta)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    staged = staged.withColumn("_run", F.sum(delta).over(within))
    totals = staged.groupBy(*keys, "_bucket").agg(
        F.sum(delta).alias("_total"), F.max("_run").alias("_peak")
    )
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    return offsets.groupBy(*keys).agg(F.max(F.col("_offset") + F.col("_peak")).alias(name))
