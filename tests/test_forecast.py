"""Linear forecasts agree with a least-squares fit done directly."""

from __future__ import annotations

import datetime as dt

import numpy as np

from melodex import jobs
from melodex.plans import forecast


def test_linear_forecast_matches_polyfit(spark):
    # made-up daily scores: an exact line for 'a', noise for 'b', one day for 'c'
    base = dt.date(2024, 6, 1)
    rows = [("a", base + dt.timedelta(days=i), 2.0 + 0.5 * i) for i in range(10)]
    rows += [("b", base + dt.timedelta(days=i), v) for i, v in enumerate([3.0, 1.0, 4.0, 1.0, 5.0, 9.0])]
    rows += [("c", base, 7.0)]
    hist = spark.createDataFrame(rows, "genre string, day date, v double")
    out = forecast.linear_forecast(hist, "genre", "day", "v", horizon=3).collect()
    got = {(r.genre, r.forecast_date): r.forecast for r in out}
    assert len(out) == 9
    for g in ("a", "b"):
        pts = [(d.toordinal(), v) for k, d, v in rows if k == g]
        slope, icpt = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
        last = max(p[0] for p in pts)
        for step in (1, 2, 3):
            want = icpt + slope * (last + step)
            assert abs(got[(g, dt.date.fromordinal(last + step))] - want) < 1e-6
    assert got[("c", base + dt.timedelta(days=2))] == 7.0


def test_trend_forecast_job(spark, data_dir):
    df = jobs.trend_forecast(spark, f"{data_dir}/sf0.001")
    rows = df.collect()
    assert rows and all(r.history_days >= 1 for r in rows)
    assert len({(r.genre, r.forecast_date) for r in rows}) == len(rows)
