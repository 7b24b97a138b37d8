"""Covered time against a look at every moment of made-up intervals."""

import random
from datetime import date

from vitalframe.operators import coverage


def moments(intervals):
    return {t for start, end in intervals if start is not None and end is not None for t in range(start, end)}


def test_sleep_regularity(spark):
    rng = random.Random(8)
    people = {p: [(s, s + rng.randint(-2, 9)) for s in (rng.randint(0, 60) for _ in range(rng.randint(1, 8)))] for p in range(150)}
    people |= {900: [(0, 8), (10, 18), (20, 28)], 901: [(0, 10)], 902: [(None, 5), (3, None)], 903: [(0, 10), (10, 20), (20, 25)],
               904: [(0, 10), (20, 21), (30, 40)]}
    want = {}
    for p, sessions in people.items():
        asleep = moments(sessions)
        if asleep and max(asleep) + 1 - min(asleep) > 10:
            compared = range(min(asleep), max(asleep) + 1 - 10)
            want[p] = (len(compared) / 3_600_000, sum((t in asleep) == (t + 10 in asleep) for t in compared) / len(compared))
    rows = [(p, s, e) for p, sessions in people.items() for s, e in sessions * 2]
    df = spark.createDataFrame(rows, "subject_id long, start_time long, end_time long")
    got = {r.subject_id: r for r in coverage.sleep_regularity(df, shift_ms=10).collect()}
    assert {p: (r.compared_hours, r.same_share) for p, r in got.items()} == want
    assert got[900].regularity == got[903].regularity == 100 and 901 not in got and 902 not in got


def test_deduplicated_activity(spark):
    # Times are made up in sixths of a day, so that many records overlap and cross midnight.
    rng, unit = random.Random(10), coverage.DAY_MS // 6
    rows = [(rng.randint(1, 4), i, rng.choice([None, *range(-9, 20)]), rng.choice([None, *range(-9, 24)]), rng.choice([None, 0, 7, 60, 500]))
            for i in range(160)]
    rows += [(s, 1000 + i, a, b, c) for s, i, a, b, c in rows[:40]] + [(9, 1, 5, 5, 10), (10, 1, 0, 3, None)]
    records = spark.createDataFrame([(s, i, a if a is None else a * unit, b if b is None else b * unit, c) for s, i, a, b, c in rows],
                                    "subject_id long, row_id long, start_time long, end_time long, count long")
    want = {}
    for s in {r[0] for r in rows}:
        valid = [r[2:] for r in rows if r[0] == s and None not in r[2:4] and r[3] > r[2]]
        for t in moments(r[:2] for r in valid):
            rates = [c / (b - a) for a, b, c in valid if a <= t < b and c is not None]
            steps, hours = want.setdefault((s, t // 6), ([], []))
            steps.extend([max(rates)] if rates else [])
            hours.append(4)
    got = coverage.deduplicated_activity(records, records, records.where("subject_id = 1")).collect()
    assert {(r.subject_id, (r.day - date(1970, 1, 1)).days) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        steps, hours = want[r.subject_id, (r.day - date(1970, 1, 1)).days]
        assert r.workout_hours == sum(hours) and r.sleep_hours == (sum(hours) if r.subject_id == 1 else None)
        assert (r.steps is None) == (not steps) and abs((r.steps or 0) - sum(steps)) < 1e-6


def test_segment_summary(spark):
    rng = random.Random(9)
    rows = [(rng.randint(1, 3), rng.choice([None, *range(12)]), rng.choice([None, *range(30)]), rng.choice([None, *range(40)]),
             rng.choice([None, 5, 12]), rng.choice([None, 2000.0, 60_500.0])) for _ in range(150)]
    rows += [rows[0], (9, 1, None, None, None, None)]
    segments = spark.createDataFrame(rows, "subject_id long, parent_key long, segment_start_time long, segment_end_time long, "
                                           "repetitions_count long, weight_grams double")
    sessions = spark.createDataFrame([(s, w, 10 * s + w) for s in (1, 2, 3) for w in range(6)],
                                     "subject_id long, row_id long, exercise_type long")
    want = {}
    for s, w in {r[:2] for r in rows if r[1] is not None}:
        own = [r[2:] for r in rows if r[:2] == (s, w)]
        reps, kgs = [r[2] for r in own if r[2] is not None], [r[3] / 1000 for r in own if r[3] is not None]
        volume = [r[2] * r[3] / 1000 for r in own if None not in r[2:]]
        active = moments(r[:2] for r in own)
        want[s, w] = (10 * s + w if s < 4 and w < 6 else None, len(own), sum(reps) if reps else None, max(kgs, default=None),
                      sum(volume) if volume else None, len(active) / 3_600_000 if active else None,
                      (max(active) + 1 - min(active) - len(active)) / 3_600_000 if active else None)
    got = {tuple(r[:2]): tuple(r[2:]) for r in coverage.segment_summary(segments, sessions).collect()}
    assert got == want
