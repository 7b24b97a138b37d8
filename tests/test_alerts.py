"""Stale periods against a look at every moment, restarts, and timers without input."""

import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import duckdb_frame
from vitalframe.plans.quality import AS_OF_MS
from vitalframe.sources.tables import stream_table
from vitalframe.streaming import alerts, jobs

DAY = 86_400_000


def moment_by_moment(exports, now, max_age, moments):
    """Stale periods found by asking at each moment; they can only change at ``moments``."""
    found = []
    for t in sorted(m for m in moments if m <= now):
        taken = [s for s in exports if s <= t]
        if not taken:
            continue
        stale = t - exports[max(taken)] >= max_age
        open_period = bool(found) and found[-1][2] is None
        if stale and not open_period:
            found.append([t, exports[max(taken)], None])
        elif not stale and open_period:
            found[-1][2] = t
    return [tuple(f) for f in found]


def test_periods_match_a_look_at_every_moment():
    rng = random.Random(2)
    for _ in range(3000):
        exports = {rng.randint(0, 40): rng.randint(-10, 45) for _ in range(rng.randint(1, 7))}
        got, due = alerts.stale_periods(exports, 40, 5)
        assert got == moment_by_moment(exports, 40, 5, range(41))
        assert (due is None) == bool(got and got[-1][2] is None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_a_look_at_every_moment(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exports = {}
    for r in duckdb_frame(f"SELECT subject_id s, snapshot_ms t, max(start_time) l FROM step_records WHERE snapshot_ms <= {AS_OF_MS} "
                          "GROUP BY ALL HAVING l IS NOT NULL", data_dir).itertuples():
        exports.setdefault(r.s, {})[r.t] = r.l
    want = {(s, *p) for s, e in exports.items()
            for p in moment_by_moment(e, AS_OF_MS, 3 * DAY, [*e, *[latest + 3 * DAY for latest in e.values()]])}
    got = [tuple(r) for r in jobs.stream_stale_alerts(spark, data_dir).collect()]
    assert set(got) == want and len(got) == len(want) and want


def steps(folder, name, *rows):
    pq.write_table(pa.table({k: pa.array(v, pa.int64()) for k, v in zip(("subject_id", "snapshot_ms", "start_time"), zip(*rows))}),
                   f"{folder}/step_records-{name}.parquet")


def stream(spark, folder):
    return stream_table(spark, folder, "step_records", glob="step_records-*.parquet", max_files_per_trigger=1)


def raised(spark, root):
    return sorted((r.subject_id, r.stale_from) for r in spark.read.parquet(f"{root}/raised").collect())


def test_restart_repeats_no_alert_and_late_exports_correct_periods(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    os.mkdir(folder)
    now = 100 * DAY
    steps(folder, 0, (1, 10 * DAY, 9 * DAY), (2, 10 * DAY, 9 * DAY), (3, 20 * DAY, 2 * DAY))
    alerts.stale_alerts_stream(stream(spark, folder), root, clock_ms=now)
    assert raised(spark, root) == [(1, 12 * DAY), (2, 12 * DAY), (3, 20 * DAY)]
    # The same rows again, one person's recovery, and a late export that was fresh for three more days.
    steps(folder, 1, (1, 10 * DAY, 9 * DAY), (1, 50 * DAY, 200 * DAY))
    steps(folder, 2, (2, 11 * DAY, 11 * DAY))
    alerts.stale_alerts_stream(stream(spark, folder), root, clock_ms=now)
    assert raised(spark, root) == [(1, 12 * DAY), (2, 12 * DAY), (2, 14 * DAY), (3, 20 * DAY)]
    assert sorted(map(tuple, alerts.read_alerts(spark, root).collect())) == [
        (1, 12 * DAY, 9 * DAY, 50 * DAY), (2, 14 * DAY, 11 * DAY, None), (3, 20 * DAY, 2 * DAY, None)]


def test_alert_comes_in_time_without_new_rows(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    os.mkdir(folder)
    now = time.time_ns() // 1_000_000
    due = now + 25_000
    steps(folder, 0, (5, now - DAY, due - 3 * DAY), (6, now - DAY, now))
    # Stopped before the time has come, then started again with nothing new to read.
    alerts.stale_alerts_stream(stream(spark, folder), root)
    assert raised(spark, root) == []
    query = alerts.stale_alerts_stream(stream(spark, folder), root, every="1 second")
    try:
        while not raised(spark, root) and time.time_ns() // 1_000_000 < due + 60_000:
            time.sleep(1)
    finally:
        query.stop()
    assert raised(spark, root) == [(5, due)]
