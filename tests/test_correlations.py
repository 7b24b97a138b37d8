"""Correlations of daily measures against numpy over made-up days."""

import random
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np

from vitalframe.operators.correlations import METRICS, daily_correlations


def test_daily_correlations(spark):
    rng = random.Random(6)
    days = {(p, d): [rng.choice([None, round(rng.random(), 3), 2.5, 4.0]) if m else 1.1 for m in range(6)]
            for p in range(8) for d in range(14) if rng.random() < 0.8}
    days |= {(20, 0): [1.0] * 6, (20, 1): [2.0] * 6, (20, 2): [3.0] * 6, (21, 0): [1.0] * 6, (21, 2): [2.0] * 6}
    rows = [(p, date(2026, 2, 27) + timedelta(d), *values) for (p, d), values in days.items()]
    got = daily_correlations(spark.createDataFrame(
        rows, "subject_id long, day date, " + ", ".join(f"{m} double" for m in METRICS))).collect()
    want = {}
    for p in {p for p, _ in days}:
        for lag, pairs in ((0, combinations(range(6), 2)), (1, product(range(6), repeat=2))):
            for a, b in pairs:
                both = [(v[a], days[p, d + lag][b]) for (q, d), v in days.items() if q == p and (p, d + lag) in days]
                x, y = zip(*kept) if (kept := [v for v in both if None not in v]) else ((), ())
                if len(x) >= 3:
                    varied = len(set(x)) > 1 and len(set(y)) > 1
                    want[p, METRICS[a], METRICS[b], lag] = (len(x), np.corrcoef(x, y)[0, 1] if varied else None)
    assert len(got) == len(want) and any(r.correlation is None for r in got)
    for r in got:
        n, correlation = want[r.subject_id, r.metric_a, r.metric_b, r.lag_days]
        assert r.n == n and (r.correlation is None) == (correlation is None)
        assert correlation is None or abs(r.correlation - correlation) < 1e-9
