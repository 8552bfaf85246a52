"""Loads that end in saved tables: accounts of rows, history, published headers, answers."""

from __future__ import annotations

import datetime as dt

import pytest
from dispatchscope.plans import calls, joined, nightly, versions
from dispatchscope.schema import CALLS_SCHEMA
from dispatchscope.sources import parquet
from dispatchscope.sources.tables import read_calls, read_refresh
from tests.compare import assert_same, duck


def made_calls(spark, rows):
    """Calls made up for a test: (row_id, call_date, day of data_as_of, city)."""
    full = [{"row_id": r, "call_date": d, "received_dttm": "01/02/2016 03:00:00 PM", "data_as_of": dt.datetime(2020, 1, day),
             "city": c} for r, d, day, c in rows]
    return spark.createDataFrame([tuple(x.get(n) for n in CALLS_SCHEMA.fieldNames()) for x in full], CALLS_SCHEMA)


def test_nightly_load_accounts_for_every_row(spark, scratch):
    snapshot = made_calls(spark, [("a", "01/02/2016", 1, "old"), ("a", "01/02/2016", 1, "old"), ("b", "01/02/2016", 1, "kept"),
                                  ("c", "N/A", 1, "bad")])
    refresh = made_calls(spark, [("a", "01/02/2016", 2, "new"), ("b", "02/30/2016", 2, "bad"), ("d", "01/03/2017", 2, "more")])
    exports = {"snapshot": snapshot, "refresh": refresh}
    first, again = (nightly.nightly_calls_load(exports, f"{scratch}/{x}") for x in ("first", "again"))
    assert sorted((r.row_id, r.city, r.call_year) for r in first.calls.collect()) == [
        ("a", "new", 2016), ("b", "kept", 2016), ("d", "more", 2017)]
    assert first.calls.exceptAll(again.calls).isEmpty() and again.calls.exceptAll(first.calls).isEmpty()
    assert sorted((r.export, r.row_id, r.reason, r.call_date) for r in first.quarantine.collect()) == [
        ("refresh", "b", "bad_call_date", "02/30/2016"), ("snapshot", "c", "bad_call_date", "N/A")]
    # read, saved, outdated, repeated, invalid
    assert sorted(tuple(r) for r in first.report.collect()) == [("refresh", 3, 2, 0, 0, 1), ("snapshot", 4, 1, 1, 1, 1)]


def test_nightly_load_shuffles_sorted_rows_once(spark, scratch, monkeypatch):
    balanced = []
    rebalanced = parquet.rebalanced
    monkeypatch.setattr(parquet, "rebalanced", lambda df, columns: balanced.append(columns) or rebalanced(df, columns))
    nightly.nightly_calls_load({"snapshot": made_calls(spark, [("a", "01/02/2016", 1, "x")])}, f"{scratch}/once")
    assert [list(x) for x in balanced] == [["call_year"]]


def test_nightly_load_of_empty_exports(spark, scratch):
    empty = made_calls(spark, [])
    load = nightly.nightly_calls_load({"snapshot": empty, "refresh": empty}, f"{scratch}/empty")
    assert load.calls.isEmpty() and load.quarantine.isEmpty() and load.report.isEmpty()


def test_history_gives_calls_as_of_a_time_and_takes_a_refresh_twice(spark, sf001, scratch):
    base, refresh = read_calls(spark, sf001), read_refresh(spark, sf001)
    history = versions.save_history(base, refresh, f"{scratch}/history")
    again = versions.version_history(history, refresh)
    assert history.exceptAll(again).isEmpty() and again.exceptAll(history).isEmpty()
    newest = duck(sf001).execute(versions.MERGE_CALL_REFRESH_SQL).fetchall()
    assert_same(versions.calls_as_of(history, "9999-01-01 00:00:00").collect(), newest)
    assert versions.calls_as_of(history, "1999-01-01 00:00:00").isEmpty()


@pytest.mark.parametrize("job,sql", [(calls.run_years_covered, calls.YEARS_COVERED_SQL),
                                     (joined.run_neighborhood_matched_calls, joined.NEIGHBORHOOD_MATCHED_CALLS_SQL)])
def test_order_of_rows(spark, sf001, job, sql):
    assert_same(job(spark, sf001).collect(), duck(sf001).execute(sql).fetchall(), ordered=True)
