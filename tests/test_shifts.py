"""Busy spells of units, from tables and from a stream with late rows."""

from __future__ import annotations

import datetime as dt

from dispatchscope.schema import CALLS_SCHEMA
from dispatchscope.sources.tables import read_calls
from dispatchscope.streaming.jobs import run_to_completion
from dispatchscope.streaming.shifts import UNIT_SHIFTS_SQL, compact_unit_shifts, dispatches, joined_spells, read_unit_shifts, start_unit_shifts
from tests.compare import assert_same, duck


def test_spells_match_reference_sql(spark, sf001, odd):
    for root in (sf001, odd):
        got = joined_spells(dispatches(read_calls(spark, root)))
        assert_same(got.collect(), duck(root).execute(UNIT_SHIFTS_SQL).fetchall())


def test_late_rows_join_spells_across_a_restart(spark, scratch):
    start = dt.datetime(2020, 1, 1, 6)

    def land(*rows: tuple[str, str, float]) -> None:
        full = [{"row_id": i, "unit_id": unit, "dispatch_dttm": (start + dt.timedelta(hours=h)).strftime("%m/%d/%Y %I:%M:%S %p")} for i, unit, h in rows]
        spark.createDataFrame([tuple(x.get(c) for c in CALLS_SCHEMA.names) for x in full], CALLS_SCHEMA).write.mode("append").parquet(f"{scratch}/landing")

    def spells(sink: str) -> set[tuple]:
        run_to_completion(start_unit_shifts(spark, f"{scratch}/landing", f"{scratch}/{sink}", f"{scratch}/checkpoint"))
        hours = lambda t: (t - start).total_seconds() / 3600
        return {(r.unit_id, hours(r.first_dispatch), hours(r.last_dispatch), r.n_dispatches) for r in read_unit_shifts(spark, f"{scratch}/{sink}").collect()}

    land(("a", "E1", 0), ("b", "E1", 12), ("c", "E1", 36), ("d", "M2", 12))
    assert spells("spells") == {("E1", 0, 12, 2), ("E1", 36, 36, 1), ("M2", 12, 12, 1)}
    land(("b", "E1", 12), ("e", "E1", 24), ("f", "M2", 24.001))
    want = {("E1", 0, 36, 4), ("M2", 12, 12, 1), ("M2", 24.001 // (1 / 3600) / 3600, 24.001 // (1 / 3600) / 3600, 1)}
    assert spells("spells") == want
    compact_unit_shifts(spark, f"{scratch}/spells", f"{scratch}/compacted")
    land(("g", "M2", 18))
    assert {x for x in spells("compacted") if x[0] == "M2"} == {("M2", 12, max(x[2] for x in want if x[0] == "M2"), 3)}
