"""Reports without a SQL statement: the forecast and the models against plain numpy
versions, held-out accuracy and fixpoint properties, and the daily run's manifest."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from pushrpm.plans import  trends
from pushrpm.sources import tables
from tests.conftest import data_root


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecast_matches_a_numpy_fit(spark, name):
    rates, segs = tables.daily_rpc(spark, folder(name)), tables.segments(spark, folder(name))
    as_of, history, horizon = dt.date(2025, 10, 15), 28, 7
    lo = as_of - dt.timedelta(days=history)
    days = trends.segment_days(rates, segs, lo, as_of - dt.timedelta(days=1)).collect()
    series = {}
    for r in days:
        series.setdefault((r.country, r.platform), []).append((r.date, float(r.receives or 0)))
    want = {}
    for seg, pts in series.items():
        if len(pts) < 7:
            continue
        x = np.array([(d - lo).days for d, _ in pts], dtype=float)
        y = np.array([v for _, v in pts])
        slope, intercept = np.polyfit(x, y, 1) if len(set(x)) > 1 else (0.0, y.mean())
        trend = intercept + slope * x
        ratios = {}
        for (d, _), yi, ti in zip(pts, y, trend):
            if ti > 0:
                ratios.setdefault(d.isoweekday() % 7, []).append(yi / ti)
        for i in range(horizon):
            d = as_of + dt.timedelta(days=i)
            t = intercept + slope * (d - lo).days
            index = np.mean(ratios[d.isoweekday() % 7]) if d.isoweekday() % 7 in ratios else 1.0
            want[(*seg, d)] = max(t * index, 0.0)
    got = {(r.country, r.platform, r.date): r.forecast_receives
           for r in trends.receives_forecast(rates, segs, as_of, history, horizon).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value, rel=1e-6, abs=1e-6)


def _counts(df, name):
    return {(name, r.country, r.platform): r[2] for r in df.groupBy("country", "platform").count().collect()}
