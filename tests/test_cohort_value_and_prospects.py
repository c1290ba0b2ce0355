"""Booked revenue by age on made-up odd days, and market estimates against a plain version."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from pushrpm.plans.cohort_value import reported_revenue_by_cohort
from pushrpm.plans.prospects import market_prospects
from pushrpm.sources import tables
from pushrpm.sources.schemas import DAILY_RPC, USER_METRICS
from tests.conftest import data_root

DAY = dt.date(2025, 9, 1)


@pytest.mark.parametrize(("revenue", "clicks", "expected"), [
    ("0.0002", [1, 1, 1], {"0-7": "0.0001", "8-21": "0.0001", "22+": "0"}),
    ("-0.0001", [1, 1, 1], {"0-7": "0", "8-21": "0", "22+": "-0.0001"}),
    ("1", [1, 0, 2], {"0-7": "0.3333", "22+": "0.6667"}),
    ("5", [0, -3, None], {None: "5"}),
])
def test_parts_add_up_to_what_was_reported(spark, revenue, clicks, expected):
    rates = spark.createDataFrame([(DAY, "us ", "mobile", "Acme", 10, Decimal(revenue), None)], DAILY_RPC)
    activity = spark.createDataFrame([(DAY, "US", "Mobile", "acme ", age, n, 5)
                                      for age, n in zip([0, 8, None], clicks, strict=True)], USER_METRICS)
    found = reported_revenue_by_cohort(rates, activity).collect()
    assert {r.age_bucket: r.revenue for r in found} == {k: Decimal(v) for k, v in expected.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_market_estimates_leave_the_pair_out(spark, folder):
    rates = tables.daily_rpc(spark, os.path.join(data_root(), folder))
    sums = defaultdict(lambda: [Decimal(0), 0])
    for r in rates.collect():
        if None not in (r.country, r.platform, r.advertiser):
            place = (r.country.rstrip(" ").upper(), r.platform.rstrip(" ").capitalize())
            total = sums[place, r.advertiser.rstrip(" ").lower()]
            total[0], total[1] = total[0] + (r.revenue or 0), total[1] + (r.receives or 0)
    logs = {k: math.log(1000 * float(m) / n) for k, (m, n) in sums.items() if n and m / n > 0}
    found = {((r.country, r.platform), r.advertiser): r for r in market_prospects(rates).collect()}
    assert set(found) == {(m, a) for m, _ in sums for _, a in sums}
    by_market, by_advertiser = defaultdict(dict), defaultdict(dict)
    for (m, a), log in logs.items():
        by_market[m][a] = by_advertiser[a][m] = log
    mean = {m: sum(x.values()) / len(x) for m, x in by_market.items()}
    for m, a in sorted(found)[::max(1, len(found) // 500)]:
        others = [x for b, x in by_market[m].items() if b != a] or [x for k, x in logs.items() if k != (m, a)] or [0]
        above = [x - mean[k] for k, x in by_advertiser[a].items() if k != m]
        expected = sum(others) / len(others) + sum(above) / (len(above) + 1)
        assert math.log(found[m, a].estimated_rpm) == pytest.approx(expected, abs=1e-6)
    overall = {m: [sum(v[i] for (k, _), v in sums.items() if k == m) for i in (0, 1)] for m in by_market}
    usable = {k: x for k, x in logs.items() if overall[k[0]][1] and overall[k[0]][0] > 0}
    if len(usable) >= 300:
        ours = sum(abs(math.log(found[k].estimated_rpm) - x) for k, x in usable.items())
        plain = sum(abs(math.log(1000 * float(overall[k[0]][0]) / overall[k[0]][1]) - x) for k, x in usable.items())
        print("error against the market's overall RPM:", round(ours / plain, 3), len(usable))
        assert ours <= 0.8 * plain
