"""Table-agnostic exploration: counts, frequencies, top-k, previews, profiles.

Every operator returns a distributed DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row holding the number of rows (partial counts, then one merge)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, expr: str | Column, name: str | None = None) -> DataFrame:
    """Distinct values of a column or expression; null counts as a value."""
    c = F.col(expr) if isinstance(expr, str) else expr
    return df.select(c.alias(name) if name else c).distinct()


def frequency(
    df: DataFrame,
    keys: Sequence[str | Column],
    name: str = "n",
    count_nulls: bool = True,
) -> DataFrame:
    """Rows per key. With ``count_nulls=False`` only non-null values of the
    single key are counted, so the null group scores 0."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if count_nulls:
        agg = F.count(F.lit(1))
    else:
        if len(cols) != 1:
            raise ValueError("count_nulls=False needs exactly one key")
        agg = F.count(cols[0])
    return df.groupBy(*cols).agg(agg.alias(name))


def top_k(counts: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``key`` ascending, nulls last.

    Sort plus limit plans as a single top-k (TakeOrderedAndProject), not a
    global sort.
    """
    return counts.orderBy(F.col(value).desc(), F.col(key).asc_nulls_last()).limit(k)


def ranked_within(
    counts: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rnk",
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial window group limit
    before the shuffle, so at most ``k`` rows per group leave each task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows in a stated order (any ``n`` rows when none is given)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Position (from 1), name, lower-case Spark type name and nullability of each column."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)
    ]
    schema = "position int, col_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def integer_columns(df: DataFrame) -> list[str]:
    """Names of the int/bigint (and smaller integer) columns; booleans excluded."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _INTEGER_TYPES)]


def quantile_bracket_aggs(quantiles: Sequence[float], accuracy: int = 100_000) -> list:
    """Aggregates ``exact_quantiles`` needs per column (``n`` and ``_b``), to be
    computed in an aggregation the caller runs anyway."""
    delta = 2.0 / accuracy
    probes = []
    for q in quantiles:
        probes += [max(0.0, q - delta), min(1.0, q + delta)]
    return [
        F.count("v").alias("n"),
        F.percentile_approx("v", probes, accuracy).alias("_b"),
    ]


def exact_quantiles(
    long: DataFrame, quantiles: Sequence[float], accuracy: int = 100_000, stats: DataFrame | None = None
) -> DataFrame:
    """Exact quantiles by linear interpolation at ``(n - 1) * q``, per ``col_name``.

    ``long`` holds ``(col_name, v)`` with ``v`` a non-null double. No task
    holds all values of a column: an approximate sketch (rank error at most
    ``n / accuracy``) gives, per quantile, a bracket ``[lo, hi]`` that holds the
    two ranks to interpolate or lies next to them. One more pass counts, per
    distinct value, those inside it (about ``4 n / accuracy`` of them), and of
    the others keeps the count and the value nearest to the bracket on either
    side; these few are then ranked. ``stats`` may hold the per-column
    aggregates of ``quantile_bracket_aggs`` when the caller computes them
    already. Returns ``(col_name, qi, value)`` with ``qi`` the index in
    ``quantiles``.
    """
    if stats is None:
        stats = long.groupBy("col_name").agg(*quantile_bracket_aggs(quantiles, accuracy))
    stats = stats.filter(F.col("n") > 0)
    # One row per column: its size is bounded by the number of columns.
    tagged = long.join(F.broadcast(stats.select("col_name", "n", "_b")), "col_name")
    sides = [
        F.when(F.col("v") < F.col("_b")[2 * i], -1).when(F.col("v") > F.col("_b")[2 * i + 1], 1).otherwise(0)
        for i in range(len(quantiles))
    ]
    marks = F.array(*[
        F.struct(F.lit(i).alias("qi"), side.alias("side"), F.when(side == 0, F.col("v")).alias("inside"))
        for i, side in enumerate(sides)
    ])
    slices = (
        tagged.select("col_name", "n", "v", F.explode(marks).alias("m"))
        .groupBy("col_name", "n", F.col("m.qi").alias("qi"), F.col("m.side").alias("side"), "m.inside")
        .agg(F.count(F.lit(1)).alias("_c"), F.min("v").alias("_least"), F.max("v").alias("_most"))
        .withColumn("v", F.when(F.col("side") < 0, F.col("_most")).otherwise(F.col("_least")))
    )
    w = Window.partitionBy("col_name", "qi").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = slices.withColumn("_end", F.sum("_c").over(w))
    qlit = F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("qi") + 1)
    h = (F.col("n") - 1) * qlit
    first = F.col("_end") - F.col("_c")
    last = F.col("_end") - 1
    r0, r1 = F.floor(h), F.ceil(h)
    located = ranked.select(
        "col_name",
        "qi",
        (h - r0).alias("_frac"),
        F.when((first <= r0) & (r0 <= last), F.col("v")).alias("_v0"),
        F.when((first <= r1) & (r1 <= last), F.col("v")).alias("_v1"),
    )
    picked = located.groupBy("col_name", "qi").agg(
        F.max("_v0").alias("_v0"), F.max("_v1").alias("_v1"), F.first("_frac").alias("_frac")
    )
    return picked.select(
        "col_name", "qi", (F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))).alias("value")
    )


def numeric_profile(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per integer column.

    The table is unpivoted to ``(col_name, v)`` once; one aggregation gives
    count, mean, std, min and max per column. With ``exact`` the quartiles
    interpolate linearly at ``(n - 1) * q`` via ``exact_quantiles``, which
    never gathers a column's values in one task; otherwise
    ``percentile_approx`` sketches of fixed size give them.
    """
    cols = list(cols) if cols is not None else integer_columns(df)
    spark = df.sparkSession
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("col_name"), F.col(f"`{c}`").cast("double").alias("v")) for c in cols
        ])).alias("p")
    ).select("p.col_name", "p.v")
    values = long.filter(F.col("v").isNotNull())
    quartiles = [0.25, 0.5, 0.75]
    extra = (
        quantile_bracket_aggs(quartiles)[1:]
        if exact
        else [F.percentile_approx("v", quartiles, 10000).cast("array<double>").alias("_q")]
    )
    basic = long.groupBy("col_name").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        *extra,
    )
    if exact:
        q = exact_quantiles(values, quartiles, stats=basic).groupBy("col_name").agg(
            F.map_from_entries(F.collect_list(F.struct("qi", "value"))).alias("_m")
        )
        basic = basic.join(q, "col_name", "left").withColumn(
            "_q", F.array(*[F.col("_m")[i] for i in range(3)])
        )
    names = spark.createDataFrame([(c,) for c in cols], "col_name string")
    out = names.join(basic, "col_name", "left")
    return out.select(
        "col_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, blanks (text that is empty or white space) and
    exact distinct non-null values.

    Null and blank counts come from one aggregation. Distinct counts unpivot
    the table to (column, value-as-text) pairs, drop duplicates (combined
    map-side, so low-cardinality columns shrink before the shuffle) and count
    per column, instead of one distinct aggregate per column.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"null_{i}") for i, f in enumerate(fields)],
        *[
            (
                F.count_if(F.col(f"`{f.name}`").rlike(r"^\s*$"))
                if isinstance(f.dataType, T.StringType)
                else F.lit(0).cast("bigint")
            ).alias(f"blank_{i}")
            for i, f in enumerate(fields)
        ],
    )
    per_col = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pos"),
                        F.lit(f.name).alias("col_name"),
                        F.col("n_rows"),
                        F.col(f"null_{i}").alias("n_null"),
                        F.col(f"blank_{i}").alias("n_blank"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pos"), F.col(f"`{f.name}`").cast("string").alias("v"))
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("p")
    ).select("p.pos", "p.v").filter(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("pos").agg(F.count(F.lit(1)).alias("n_distinct"))
    return (
        per_col.join(distinct, "pos", "left")
        .select(
            "col_name",
            "n_rows",
            "n_null",
            "n_blank",
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        )
    )


def partition_profile(df: DataFrame, n: int | None = None) -> DataFrame:
    """Rows held by each non-empty partition, after an optional even
    (round-robin) redistribution over ``n`` partitions."""
    spread = df.repartition(n) if n else df
    return spread.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
