"""Updates of the saved calls table, folder by folder."""

from __future__ import annotations

import os

import pytest

from dispatchscope.plans import updates
from dispatchscope.plans.versions import run_merge_call_refresh
from dispatchscope.sources import folders
from dispatchscope.sources.tables import read_calls, read_refresh


def files(table):
    return {os.path.join(where, x) for where, _, names in os.walk(f"{table}/data") for x in names if x.endswith(".parquet")}


def same(a, b):
    assert a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_update_holds_the_merged_rows_and_again_does_nothing(spark, sf001, scratch):
    table, refresh = f"{scratch}/calls", read_refresh(spark, sf001)
    updates.save_calls_by_year(read_calls(spark, sf001), table)
    assert all(r.rewritten for r in updates.update_saved_calls(refresh, table).collect() if r.n_taken)
    merged = run_merge_call_refresh(spark, sf001)
    same(merged, updates.read_saved_calls(spark, table, refresh))
    before = files(table)
    again = updates.update_saved_calls(refresh, table).collect()
    assert not any(r.rewritten or r.n_taken or r.n_before != r.n_after for r in again) and files(table) == before


def test_only_touched_years_are_rewritten(spark, sf001, scratch, monkeypatch):
    table, calls = f"{scratch}/calls", read_calls(spark, sf001)
    updates.save_calls_by_year(calls, table)
    first = folders.current_folders(spark, table)[1]
    row = calls.where("call_date like '__/__/2010'").limit(1).toPandas().iloc[0]
    moved = calls.where(calls.row_id == row.row_id).limit(1).replace({row.call_date: "03/04/2012"}, subset=["call_date"])

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # the new folders are written, the manifest isn't
        m.setattr(folders, "write_manifest", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            updates.update_saved_calls(moved, table)
    assert folders.current_folders(spark, table)[1] == first
    report = {r.call_year: r for r in updates.update_saved_calls(moved, table).collect()}
    after = folders.current_folders(spark, table)[1]
    assert {x for x in after if after[x] != first.get(x)} == {2010, 2012} == {x for x, r in report.items() if r.rewritten}
    assert (report[2010].n_after - report[2010].n_before, report[2012].n_after - report[2012].n_before) == (-1, 1)
    assert (report[2010].n_taken, report[2012].n_taken) == (0, 1)


def test_rows_are_shuffled_once_for_an_update(spark, sf001, monkeypatch, scratch):
    table, refresh, plans = f"{scratch}/calls", read_refresh(spark, sf001), []
    updates.save_calls_by_year(read_calls(spark, sf001), table)
    write = folders.write_parquet

    def watched(df, path, **options):
        if options.get("partition_by"):
            plans.append((df._jdf.queryExecution().executedPlan().toString(), options.get("balance", True)))
        write(df, path, **options)

    monkeypatch.setattr(folders, "write_parquet", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large refresh
    try:
        updates.update_saved_calls(refresh, table)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    [(plan, balance)] = plans
    assert plan.count("Exchange hashpartitioning") + balance == 1


def test_a_year_without_rows_loses_its_folder(spark, scratch):
    rows = spark.createDataFrame([(1, 2001), (2, None)], "a int, y int")
    table = f"{scratch}/t"
    folders.replace_folders(rows, table, "y", {2001, None})
    folders.replace_folders(rows.where("y is null"), table, "y", {2001, None})
    assert set(folders.current_folders(spark, table)[1]) == {None}
    folders.replace_folders(rows.limit(0), table, "y", {None})
    version, left = folders.current_folders(spark, table)
    assert (version, left) == (3, {}) and folders.read_folders(spark, table, rows.schema, "y", left).count() == 0
    with pytest.raises(ValueError, match="aren't replaced"):
        folders.replace_folders(rows, table, "y", {2001})
