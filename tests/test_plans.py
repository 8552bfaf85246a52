"""Plan shape: no Python evaluation, top-k without a global sort, pruned scans."""

from __future__ import annotations

import importlib
import inspect

import pytest

MODULES = ["calls", "timing", "incidents", "joined", "addresses", "quality", "versions", "ingest"]
WRITES = {"run_latest_incident_reports", "run_dedupe_calls", "run_quarantine_invalid_calls",
          "run_merge_call_refresh", "run_calls_year_partition_read", "run_linked_call_groups"}


def _jobs():
    out = []
    for mod in MODULES:
        m = importlib.import_module(f"dispatchscope.plans.{mod}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == m.__name__ and name not in WRITES:
                out.append(pytest.param(fn, id=name))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", _jobs())
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_take_ordered(spark, sf001):
    from dispatchscope.plans import calls, joined

    for df in (calls.run_top_neighborhoods(spark, sf001), joined.run_top_situations(spark, sf001)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    from dispatchscope.plans import calls

    spark.catalog.clearCache()
    plan = _plan(calls.run_calls_by_type(spark, sf001))
    assert "ReadSchema: struct<call_type:string>" in plan


def test_partitioned_writes_are_rebalanced_on_the_partition_column(spark, sf001):
    from dispatchscope.operators.typing import typed_calls
    from dispatchscope.sources.parquet import rebalanced
    from dispatchscope.sources.tables import read_calls

    plan = _plan(rebalanced(typed_calls(read_calls(spark, sf001)), ["call_year"]))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan and "hashpartitioning(call_year" in plan


def test_flagship_pushes_the_neighborhood_filter_into_the_scan(spark, sf001):
    from dispatchscope.plans import joined

    spark.catalog.clearCache()
    plan = _plan(joined.run_top_situations(spark, sf001))
    assert "EqualTo(neighborhood,Lantern Row)" in plan
    assert "ReadSchema: struct<incident_number:bigint,call_date:string,neighborhood:string>" in plan
    assert "ReadSchema: struct<incident_number:bigint,primary_situation:string>" in plan


def test_coverage_gaps_read_their_tables_a_few_times(spark, sf001):
    from dispatchscope.plans import coverage

    spark.catalog.clearCache()
    assert _plan(coverage.run_station_coverage_gaps(spark, sf001)).count("FileScan") < 20


def test_a_busy_units_totals_are_a_row_a_month(spark, sf001):
    from dispatchscope.plans import timing

    plan = _plan(timing.run_unit_overlapping_dispatches(spark, sf001))
    assert "date_trunc(month" in plan and "date_trunc(hour" not in plan
