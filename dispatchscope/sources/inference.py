"""Finding out the columns and types of a CSV export that nobody has declared.

Every value fits some of five types, and a column has those that all its values fit: one
aggregation over the whole export intersects them. Nothing is sampled, so loading the
export with the types found can't fail on a later row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispatchscope.functions.text import normalize_name
from dispatchscope.sources.csv import CSV_OPTIONS, EMPTY_MARK, HeaderMismatch

#: Types in the order in which they are tried, with the Spark type that a column of each is loaded as.
TYPES = {"int": "int", "bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz", "boolean": "boolean"}
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _BOOLEAN = (1 << i for i in range(len(TYPES)))

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
#: Digits with a point; an exponent needs one, so that codes like 3E5 stay text.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """All values of a CSV export as text, under the normalized names of its header.

    Empty fields are null, quoted empty ones empty text. Raises ``HeaderMismatch`` when two
    headers give one name.
    """
    plain = spark.read.options(**CSV_OPTIONS).option("header", "false")
    first = plain.csv(path).head()
    names: dict[str, str] = {}
    for i, header in enumerate(first or []):
        name = normalize_name((header or "").replace(EMPTY_MARK, "")) or f"column_{i + 1}"
        if name in names:
            raise HeaderMismatch(f"headers {names[name]!r} and {header!r} both normalize to {name!r}")
        names[name] = header
    schema = T.StructType([T.StructField(x, T.StringType()) for x in names])
    rows = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return rows.select(*(F.when(F.col(x) == EMPTY_MARK, "").otherwise(F.col(x)).alias(x) for x in names))


def _fitting(value: Column) -> Column:
    """The types that a value fits, as bits; null for an empty one."""
    # A failed cast costs far more than a comparison, so 32 bits are told from 64 by the value.
    number = value.try_cast("bigint")
    whole = F.when(number.between(-(1 << 31), (1 << 31) - 1), _INT | _BIGINT | _DOUBLE).when(number.isNotNull(), _BIGINT | _DOUBLE).otherwise(_DOUBLE)
    return (
        F.when(value.isNull() | (value == ""), None)
        .when(~F.substring(value, 1, 1).isin(*"+-.0123456789tTfF"), 0)  # as most texts, without further tests
        .when(value.rlike(WHOLE_NUMBER), whole)
        .when(value.rlike(DECIMAL_NUMBER), _DOUBLE)
        .when(value.rlike(ISO_DATE_TIME) & value.try_cast("timestamp_ntz").isNotNull(), _TIMESTAMP)
        .when(F.lower(value).isin("true", "false"), _BOOLEAN)
        .otherwise(0)
    )


def column_types(texts: DataFrame) -> DataFrame:
    """The type of each column of texts: ``position`` from 1, ``col_name``, ``data_type``.

    It is the first of int, bigint, double, timestamp and boolean that fits all values but
    empty ones, else string. A column without values is string.
    """
    # The tests stand once for all columns: once for each, they are too long for Spark to compile.
    values = texts.select(F.posexplode(F.array(*map(F.col, texts.columns))).alias("i", "value"))
    common = values.groupBy("i").agg(F.bit_and(_fitting(F.col("value"))).alias("fits"))
    found = common.agg(F.map_from_entries(F.collect_list(F.struct("i", "fits"))).alias("fits"))  # one entry per column
    rows = found.select(F.inline(F.array(*(
        F.struct(F.lit(i + 1).alias("position"), F.lit(x).alias("col_name"), F.col("fits")[i].alias("fits")) for i, x in enumerate(texts.columns)
    ))))
    name = F.coalesce(*(F.when(F.col("fits").bitwiseAND(1 << i) != 0, x) for i, x in enumerate(TYPES)), F.lit("string"))
    return rows.select("position", "col_name", name.alias("data_type"))


def typed_texts(texts: DataFrame, types: dict[str, str]) -> DataFrame:
    """The rows of ``texts`` with the types that ``column_types`` found, by column name."""
    def value(name: str) -> Column:
        if types[name] == "string":
            return F.col(name)
        return F.when(F.col(name) != "", F.col(name)).cast(TYPES[types[name]]).alias(name)

    return texts.select(*map(value, texts.columns))
