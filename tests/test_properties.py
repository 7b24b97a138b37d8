"""Properties of the operators, on small random inputs built by the test."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitalframe.operators import daily, intervals, snapshots

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

times = st.one_of(st.none(), st.integers(min_value=0, max_value=2_000))
interval_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 30), times, times),
                         max_size=25, unique_by=lambda r: (r[0], r[1]))
point_rows = st.lists(st.tuples(st.integers(1, 3), times, st.integers(0, 200)), max_size=40)


@SETTINGS
@given(ivs=interval_rows, pts=point_rows, bin_ms=st.sampled_from([1, 7, 50, 400]))
def test_points_in_intervals_equals_brute_force(spark, ivs, pts, bin_ms):
    iv = spark.createDataFrame(ivs, "subject_id long, iv_id long, s long, e long")
    pt = spark.createDataFrame(pts, "subject_id long, t long, v long")
    got = sorted(tuple(r) for r in intervals.points_in_intervals(
        pt, iv, "t", "s", "e", bin_ms=bin_ms)
        .select("subject_id", "iv_id", "t", "v").collect())
    want = sorted((p[0], i[1], p[1], p[2]) for p in pts for i in ivs
                  if p[0] == i[0] and None not in (p[1], i[2], i[3]) and i[2] <= p[1] <= i[3])
    assert got == want


@SETTINGS
@given(ivs=interval_rows, bin_ms=st.sampled_from([1, 7, 50, 400]))
def test_overlapping_pairs_equals_brute_force(spark, ivs, bin_ms):
    iv = spark.createDataFrame(ivs, "subject_id long, iv_id long, s long, e long")
    got = sorted(tuple(r) for r in intervals.overlapping_pairs(
        iv, "iv_id", "s", "e", bin_ms=bin_ms)
        .select("subject_id", "iv_id_a", "iv_id_b").collect())
    ok = [i for i in ivs if i[2] is not None and i[3] is not None and i[3] >= i[2]]
    want = sorted((a[0], a[1], b[1]) for a in ok for b in ok
                  if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3])
    assert got == want


step_rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from([100, 200, 300]),
                               st.integers(1, 6),
                               st.one_of(st.none(), st.integers(0, 5 * 86_400_000)),
                               st.one_of(st.none(), st.integers(0, 70_000))), max_size=40)


@SETTINGS
@given(rows=step_rows)
def test_current_rows_and_daily_totals(spark, rows):
    df = spark.createDataFrame(rows, "subject_id long, snapshot_ms long, row_id long, "
                                     "start_time long, count long")
    current = snapshots.current_rows(df)
    newest = {}
    for r in rows:
        newest[r[0]] = max(newest.get(r[0], r[1]), r[1])
    want_current = sorted({r for r in rows if r[1] == newest[r[0]]},
                          key=lambda r: tuple((x is None, x or 0) for x in r))
    got_current = sorted((tuple(r) for r in current.collect()),
                         key=lambda r: tuple((x is None, x or 0) for x in r))
    assert got_current == want_current
    totals = {}
    for s, _, _, start, count in want_current:
        if start is None:
            continue
        day = dt.date(1970, 1, 1) + dt.timedelta(days=start // 86_400_000)
        seen, total = totals.get((s, day), (False, None))
        totals[(s, day)] = (True, total if count is None else (total or 0) + count)
    got = {(r["subject_id"], r["day"]): r["steps"] for r in daily.daily_steps(current).collect()}
    assert got == {k: v[1] for k, v in totals.items()}
    # One person's rows never change another person's totals.
    if rows:
        first = rows[0][0]
        alone = daily.daily_steps(snapshots.current_rows(df.filter(df.subject_id == first)))
        assert {(r["subject_id"], r["day"]): r["steps"] for r in alone.collect()} == \
            {k: v for k, v in got.items() if k[0] == first}


def key(row):
    return tuple((x is None, x or 0) for x in row)


@SETTINGS
@given(cur=step_rows, inc=step_rows)
def test_replace_snapshot_is_idempotent(spark, cur, inc):
    schema = "subject_id long, snapshot_ms long, row_id long, start_time long, count long"
    current, incoming = spark.createDataFrame(cur, schema), spark.createDataFrame(inc, schema)
    once = snapshots.replace_snapshot(current, incoming)
    twice = snapshots.replace_snapshot(once, incoming)
    assert sorted(map(tuple, once.collect()), key=key) == sorted(map(tuple, twice.collect()), key=key)
    arriving = {r[0] for r in inc}
    want = [r for r in cur if r[0] not in arriving] + list(inc)
    assert sorted(map(tuple, once.collect()), key=key) == sorted(want, key=key)


def test_window_bounds():
    assert daily.this_week("2026-04-01") == (1_774_396_800_000, 1_775_088_000_000)
    assert daily.last_week("2026-04-01") == (1_773_792_000_000, 1_774_396_800_000)
    assert daily.this_month("2026-04-01") == (1_772_409_600_000, 1_775_088_000_000)
