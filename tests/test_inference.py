"""Types of undeclared CSV exports. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from dispatchscope.sources.inference import WHOLE_NUMBER, column_types, read_texts

COLUMNS = {
    "Box Code": ["0312", "", "-7"], "Big": ["3000000000", "1", ""], "Huge": ["99999999999999999999", "1", ""], "Loss ($)": ["1.5", "2", ".5e3"],
    "As Of": ["2015-01-02T03:04:05.123456", "2015-01-02 03:04:05", ""], "Flag": ["TRUE", "false", ""], "Call Date": ["01/02/2015", "", ""],
    "Nothing": ["", "", ""], "Quoted": ['""', "5", ""], "Mixed": ["1", "true", ""], "Not A Day": ["2015-02-30 00:00:00", "", ""],
    "Code": ["3E5", "1E2", ""], "Padded": [" 1", "2", ""], "Date Only": ["2015-01-02", "", ""], "Text": ['"a, b"', "é", '"say ""x"""'],
}
TYPES = ["int", "bigint", "double", "double", "timestamp", "boolean", "string", "string", "int", "string", "string", "string", "string", "string", "string"]


def export(folder, headers, rows):
    folder.mkdir()
    for i in range(0, len(rows), 2):  # several files, each with the header
        (folder / f"part{i}.csv").write_text("\n".join([",".join(headers), *map(",".join, rows[i : i + 2])]) + "\n")
    return str(folder)


def test_export_without_rows(spark, tmp_path):
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "a.csv").write_text("Unit ID,Call Number\n")
    got = column_types(read_texts(spark, str(tmp_path / "none"))).collect()
    assert [tuple(r) for r in got] == [(1, "unit_id", "string"), (2, "call_number", "string")]


def test_the_tests_of_values_stand_once_for_all_columns(spark):
    texts = spark.createDataFrame([("1", "x", None)] * 2, "a string, b string, c string")
    types = column_types(texts)
    assert types._jdf.queryExecution().optimizedPlan().toString().count("bit_and(") == 1
    assert [tuple(r) for r in types.collect()] == [(1, "a", "int"), (2, "b", "string"), (3, "c", "string")]


def test_whole_numbers_at_the_limits(spark):
    columns = {
        "int": ["2147483647", "-2147483648", "+0000000000000000000007"], "bigint": ["2147483648", "-1"], "low_bigint": ["-2147483649", "1"],
        "last_bigint": ["9223372036854775807", "-9223372036854775808"], "double": ["9223372036854775808", "1"], "low_double": ["-9223372036854775809", None],
    }
    rows = [tuple(x[i] if i < len(x) else "" for x in columns.values()) for i in range(3)]
    types = column_types(spark.createDataFrame(rows, ", ".join(f"{x} string" for x in columns)))
    assert {r.col_name: r.data_type for r in types.collect()} == {x: x.split("_")[-1] for x in columns}


def test_a_value_is_tested_for_a_whole_number_once(spark):
    texts = spark.createDataFrame([("3000000000",)], "a string")
    plan = column_types(texts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(WHOLE_NUMBER) == 1 and "as int)" not in plan
