"""Statistics of values that count several times, without repeating them.

Joining two tables on a key of which both have several rows repeats every value as often
as the other table has the key. Counting those matches first gives each value a weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchscope.sources.parquet import saved


def weighted_values(df: DataFrame, columns: dict[str, str], weight: str) -> DataFrame:
    """The distinct values of some columns with their summed weight.

    ``columns`` maps a column to the name it goes by. Returns ``col_name``, ``v`` (a double) and
    ``w``; equal values are added up before they are shuffled, and nulls are one value.
    """
    cells = F.array(*(F.struct(F.lit(name).alias("col_name"), F.col(f"`{c}`").cast("double").alias("v")) for c, name in columns.items()))
    return df.select(F.inline(cells), F.col(weight).alias("w")).groupBy("col_name", "v").agg(F.sum("w").alias("w"))


def weighted_profile(values: DataFrame, quantiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample standard deviation, least, greatest and exact quantiles of each column.

    ``values`` is what ``weighted_values`` returns, or a union of such tables. Quantiles interpolate
    linearly at position ``(n - 1) * q`` of all values in order, each taken ``w`` times. The
    values are sorted in ranges, whose sums say how many values lie before each range, so no
    task holds a column.
    """
    ranged = values.repartitionByRange("col_name", "v").withColumn("part", F.spark_partition_id())
    known = saved(ranged, "weighted_values")
    some = known.where("v is not null and w > 0")
    sums = some.groupBy("col_name", "part").agg(F.sum("w").alias("n"))
    earlier = Window.partitionBy("col_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("col_name", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    basic = some.groupBy("col_name").agg(
        F.sum("w").alias("n"), (F.sum(F.col("v") * F.col("w")) / F.sum("w")).alias("mean"), F.min("v").alias("min"), F.max("v").alias("max")
    )
    # A second pass over the distances from the mean keeps the digits that a sum of squares loses.
    # Both broadcast tables have one row per column, or one per column and range.
    centred = some.join(F.broadcast(basic), "col_name").join(F.broadcast(offsets), ["col_name", "part"])
    before = Window.partitionBy("col_name", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = centred.withColumn("end", F.col("before") + F.sum("w").over(before)).withColumn("begin", F.col("end") - F.col("w"))

    def at(position):
        return F.max(F.when((F.col("begin") <= position) & (position < F.col("end")), F.col("v")))

    aggregates = [F.sum(F.col("w") * (F.col("v") - F.col("mean")) ** 2).alias("squares")]
    for i, q in enumerate(quantiles):
        place = (F.col("n") - 1) * F.lit(float(q))
        low, high = at(F.floor(place)), at(F.ceil(place))
        aggregates.append((low + F.max(place - F.floor(place)) * (high - low)).alias(f"q{i}"))
    found = placed.groupBy("col_name", "n", "mean", "min", "max").agg(*aggregates)
    rows = known.select("col_name").distinct().join(found, "col_name", "left")
    deviation = F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1)))
    return rows.select("col_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", deviation.alias("std"), "min", *(f"q{i}" for i in range(len(quantiles))), "max")
