"""Laws that tie analyses to each other and to the tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from dispatchscope.plans import addresses, calls, incidents, joined, quality, versions
from dispatchscope.sources.tables import read_calls, read_incidents, read_refresh


def test_calls_by_type_sums_to_rows_and_keys_are_call_types(spark, sf001):
    c = read_calls(spark, sf001)
    counts = calls.run_calls_by_type(spark, sf001).collect()
    assert sum(r.n_calls for r in counts) == c.count()
    assert all(r.n_calls >= 1 for r in counts)
    assert {r.call_type for r in counts} == {r.call_type for r in calls.run_call_types(spark, sf001).collect()}
    ns = [(-r.n_calls, r.call_type) for r in counts]
    assert ns == sorted(ns)


def test_recent_days_are_recent_daily_call_keys(spark, sf001):
    days = [r.day_of_year for r in calls.run_recent_days(spark, sf001).collect()]
    daily = calls.run_recent_daily_calls(spark, sf001).collect()
    assert days == [r.day_of_year for r in daily] == sorted(days)
    assert all(d >= 360 for d in days) and len(days) <= 7


def test_one_name_of_top_situations_by_neighborhood_equals_top_situations(spark, sf001):
    c, f = read_calls(spark, sf001), read_incidents(spark, sf001)
    for name in ["Lantern Row", "Harbor Terrace"]:
        many = joined.top_situations_by_neighborhood(c, f, 2015, [name, "Quarry Hill"]).filter(
            F.col("neighborhood") == name).orderBy("rnk").collect()
        one = joined.top_situations(c, f, 2015, name).collect()
        assert [(r.primary_situation, r.n_calls) for r in many] == [tuple(r) for r in one]


def test_matched_count_equals_join_row_count(spark, sf001):
    c, f = read_calls(spark, sf001), read_incidents(spark, sf001)
    assert joined.matched_call_count(c, f).first().n_calls == joined.join_incidents(c, f).count()


def test_partition_profile_is_even(spark, sf001):
    rows = quality.run_partition_profile(spark, sf001).collect()
    total = read_calls(spark, sf001).count()
    assert len(rows) == 6 and sum(r.n_rows for r in rows) == total
    assert all(0.9 * total / 6 <= r.n_rows <= 1.1 * total / 6 for r in rows)


def test_describe_schema_lists_typed_columns(spark, sf001):
    rows = quality.run_describe_schema(spark, sf001).collect()
    assert len(rows) == 37 and rows[0].col_name == "call_number" and rows[-1].col_name == "call_year"
    assert rows[4].col_name == "call_date_ts" and rows[4].data_type == "timestamp_ntz"
    assert [r.col_name for r in rows[12:15]] == ["hospital_ts", "call_final_disposition", "available_ts"]
    assert all(r.nullable for r in rows)


def test_dedupe_latest_and_merge_are_idempotent(spark, sf001, scratch):
    c = read_calls(spark, sf001)
    once = quality.save_deduped(c, f"{scratch}/d1")
    twice = quality.save_deduped(once, f"{scratch}/d2")
    assert once.count() == twice.count() == c.select("row_id").distinct().count()
    f = read_incidents(spark, sf001)
    cur = incidents.latest_reports(f)
    assert incidents.latest_reports(cur).exceptAll(cur).count() == 0
    r = read_refresh(spark, sf001)
    merged = versions.save_merged(c, r, f"{scratch}/m1")
    again = versions.save_merged(merged, r, f"{scratch}/m2")
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0
    assert merged.count() == c.select("row_id").union(r.select("row_id")).distinct().count()


def test_quarantine_splits_every_row(spark, sf001, scratch):
    c = read_calls(spark, sf001)
    res = quality.quarantine_calls(c, f"{scratch}/checked")
    assert res.n_valid + res.n_quarantined == c.count()
    clean = quality.read_clean(spark, res)
    assert clean.columns == c.columns and clean.count() == res.n_valid
    bad = quality.read_quarantine(spark, res)
    assert bad.count() == res.n_quarantined
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= set(quality.CALL_RULES)
    assert clean.unionByName(c.join(bad.select("row_id", "data_loaded_at"), ["row_id", "data_loaded_at"], "left_semi")
                             ).exceptAll(c).count() == 0


def test_timestamp_audit_adds_up(spark, sf001):
    rows = quality.run_timestamp_parse_audit(spark, sf001).collect()
    assert len(rows) == 14
    assert all(r.n_null + r.n_blank + r.n_parsed + r.n_malformed == r.n_rows for r in rows)


def test_column_profile_matches_direct_counts(spark, odd):
    c = read_calls(spark, odd)
    rows = {r.col_name: r for r in quality.run_column_null_profile(spark, odd).collect()}
    assert len(rows) == 36
    for name in ["neighborhood", "zipcode_of_incident", "als_unit", "data_as_of", "address"]:
        assert rows[name].n_null == c.filter(F.col(name).isNull()).count()
        assert rows[name].n_distinct == c.filter(F.col(name).isNotNull()).select(name).distinct().count()
    assert rows["zipcode_of_incident"].n_blank == 0


def test_linked_call_groups_match_brute_force(spark, sf001):
    import datetime as dt

    c = read_calls(spark, sf001)
    got = {r.call_number: (r.group_id, r.group_size) for r in addresses.linked_call_groups(c).collect()}
    at = addresses.calls_at_addresses(c).collect()
    inc = c.select("incident_number", "call_number").distinct().collect()
    nodes = {r.call_number for r in c.select("call_number").distinct().collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_inc = {}
    for r in inc:
        if r.incident_number is not None:
            by_inc.setdefault(r.incident_number, []).append(r.call_number)
    for group in by_inc.values():
        for x in group[1:]:
            union(group[0], x)
    by_addr = {}
    for r in at:
        if r.t is not None:
            by_addr.setdefault(r.address, []).append((r.t, r.call_number))
    for items in by_addr.values():
        for i, (t1, c1) in enumerate(items):
            for t2, c2 in items[i + 1:]:
                if abs(t1 - t2) <= dt.timedelta(minutes=30):
                    union(c1, c2)
    sizes = {}
    for n in nodes:
        sizes[find(n)] = sizes.get(find(n), 0) + 1
    want = {n: (find(n), sizes[find(n)]) for n in nodes}
    assert got == want


def test_change_log_matches_row_by_row_diff(spark, odd):
    snap, ref = read_calls(spark, odd), read_refresh(spark, odd)
    got = sorted(tuple(r) for r in versions.change_log(snap, ref).collect())
    cols = [c for c in snap.columns if c not in ("data_as_of", "data_loaded_at")]

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    rows = [(0, r) for r in snap.collect()] + [(1, r) for r in ref.collect()]
    by_id = {}
    for src, r in rows:
        by_id.setdefault(r.row_id, []).append((src, r))
    want = set()
    for src, v in rows:
        if src != 1:
            continue
        older = [(w.data_as_of, s, w) for s, w in by_id[v.row_id] if w.data_as_of < v.data_as_of]
        if not older:
            continue
        p = max(older, key=lambda x: (x[0], x[1]))[2]
        for c in cols:
            if text(p[c]) != text(v[c]):
                want.add((v.row_id, v.data_as_of, c, text(p[c]), text(v[c])))
    assert got == sorted(want)


def test_quarantine_of_tables_without_rows_of_a_kind(spark, sf001, scratch):
    c = read_calls(spark, sf001)
    reason = quality.call_rejection_reason(c)
    for name, part in (("none", c.limit(0)), ("valid", reason.filter("reason IS NULL").drop("reason")), ("invalid", reason.filter("reason IS NOT NULL").drop("reason"))):
        res = quality.quarantine_calls(part, f"{scratch}/{name}")
        assert (res.n_valid, res.n_quarantined) == (part.count() * (name == "valid"), part.count() * (name == "invalid"))
        assert quality.read_clean(spark, res).count() == res.n_valid
        assert quality.read_quarantine(spark, res).count() == res.n_quarantined


def test_date_text_with_a_final_line_break_is_no_date(spark):
    from dispatchscope.functions.timestamps import parse_date

    df = spark.createDataFrame([("01/02/2016\n",), ("01/02/2016",)], "d string")
    assert [r[0] is None for r in df.select(parse_date("d")).collect()] == [True, False]
