"""Strict date parsing and text normalization on small hand-made values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dispatchscope.functions.text import normalize_address, normalize_name, situation_code, title_header
from dispatchscope.functions.timestamps import in_year, minutes_between, parse_date, parse_datetime

DATE_CASES = [
    ("01/02/2016", dt.datetime(2016, 1, 2)),
    ("12/31/2016", dt.datetime(2016, 12, 31)),
    ("02/29/2016", dt.datetime(2016, 2, 29)),
    ("02/29/2015", None),
    ("02/30/2011", None),
    ("00/00/0000", None),
    ("13/01/2016", None),
    ("1/2/2016", None),
    ("01/2/2016", None),
    (" 01/02/2016", None),
    ("01/02/2016 ", None),
    ("2016-01-02", None),
    ("", None),
    ("N/A", None),
    ("unknown", None),
    (None, None),
    ("01/01/0000", None),
]

DATETIME_CASES = [
    ("01/02/2016 12:00:00 AM", dt.datetime(2016, 1, 2, 0, 0, 0)),
    ("01/02/2016 12:30:15 PM", dt.datetime(2016, 1, 2, 12, 30, 15)),
    ("01/02/2016 01:05:09 PM", dt.datetime(2016, 1, 2, 13, 5, 9)),
    ("01/02/2016 11:59:59 PM", dt.datetime(2016, 1, 2, 23, 59, 59)),
    ("03/13/2016 02:30:00 AM", dt.datetime(2016, 3, 13, 2, 30, 0)),
    ("01/02/2016 13:00:00 PM", None),
    ("01/02/2016 00:10:00 AM", None),
    ("01/02/2016 10:60:00 AM", None),
    ("01/02/2016 10:00:60 AM", None),
    ("02/29/2015 10:00:00 AM", None),
    ("1/2/2016 10:00:00 AM", None),
    (" 01/02/2016 10:00:00 AM ", None),
    ("2016-01-02 10:00:00", None),
    ("01/02/2016 10:00:00", None),
    ("01/02/2016 10:00:00 am", None),
    ("01/02/2016 1:00:00 AM", None),
    ("01/02/2016  1:00:00 AM", None),
    ("01/02/+016 10:00:00 AM", None),
    ("01-02-2016 10:00:00 AM", None),
    ("0a/02/2016 10:00:00 AM", None),
    ("01/02/2016T10:00:00 AM", None),
    ("01/02/2016 10:00:00  AM", None),
    ("12/31/9999 11:59:59 PM", dt.datetime(9999, 12, 31, 23, 59, 59)),
    ("", None),
    ("N/A", None),
    (None, None),
]


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_date(spark):
    got = _one(spark, [c for c, _ in DATE_CASES], parse_date)
    assert got == [want for _, want in DATE_CASES]


def test_parse_datetime(spark):
    got = _one(spark, [c for c, _ in DATETIME_CASES], parse_datetime)
    assert got == [want for _, want in DATETIME_CASES]


def test_parsed_type_is_zone_free(spark):
    df = spark.createDataFrame([("01/02/2016",)], "s string").select(parse_date("s").alias("t"))
    assert df.schema["t"].dataType.simpleString() == "timestamp_ntz"


def test_parse_does_not_shift_with_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = _one(spark, ["03/13/2016 02:30:00 AM"], parse_datetime)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2016, 3, 13, 2, 30)]


def test_in_year_is_half_open(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2015, 12, 31, 23, 59, 59),), (dt.datetime(2016, 1, 1),), (dt.datetime(2017, 1, 1),)],
        "t timestamp_ntz",
    )
    assert [r[0] for r in df.select(in_year("t", 2016)).collect()] == [False, True, False]


def test_minutes_between(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 1, 10), dt.datetime(2016, 1, 1, 9, 30))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minutes_between("a", "b")).first()[0] == pytest.approx(-30.0)


def test_normalize_address(spark):
    # Addresses made up for the test.
    got = _one(spark, ["  2300  block of Alder\tSt ", "A ST \\ B AVE", None, "   "], normalize_address)
    assert got == ["2300 BLOCK OF ALDER ST", "A ST \\ B AVE", None, ""]


def test_situation_code(spark):
    # Situation texts made up for the test, in the older and newer spelling styles.
    values = [
        "S745 - Alarm activation, no fire, unintentional",
        "745 alarm activation, no fire, unintentional",
        "  s745 - alarm activation  ",
        "110 cooking fire, confined to vessel ",
        None,
    ]
    assert _one(spark, values, situation_code) == ["S745", "S745", "S745", "S110", None]


def test_header_names():
    assert normalize_name("Call Number") == "call_number"
    assert normalize_name("Neighborhooods - Analysis Boundaries") == "neighborhooods_analysis_boundaries"
    assert normalize_name("Unit sequence in call dispatch") == "unit_sequence_in_call_dispatch"
    assert title_header("call_number") == "Call Number"
    assert normalize_name(title_header("zipcode_of_incident")) == "zipcode_of_incident"


def test_in_year_does_not_shift_with_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("01/01/2016 12:30:00 AM",), ("12/31/2015 11:30:00 PM",)], "s string")
        got = [r[0] for r in df.select(in_year(parse_datetime("s"), 2016)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [True, False]
