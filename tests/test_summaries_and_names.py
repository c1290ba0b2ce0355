"""Stored summaries, level shifts, and names with typing errors, against plain versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pushrpm.plans import correlation, level_shifts, master_names, summaries
from pushrpm.plans.segment_report import advertiser_rpm_history
from pushrpm.sources import tables
from tests.conftest import data_root


def key(*parts):
    return tuple(part.rstrip(" ").lower() for part in parts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_windows_follow_from_stored_summaries(spark, workdir, folder):
    folder = os.path.join(data_root(), folder)
    rates, segments = tables.daily_rpc(spark, folder), tables.segments(spark, folder)
    wanted = {key(r.country, r.platform) for r in segments.collect()}
    sums = defaultdict(lambda: [0, 0])
    for r in rates.collect():
        if None not in (r.country, r.platform, r.advertiser) and key(r.country, r.platform) in wanted:
            total = sums[*key(r.country, r.platform), r.date, r.advertiser.rstrip(" ").lower()]
            total[0], total[1] = total[0] + (r.revenue or 0), total[1] + (r.receives or 0)
    days = defaultdict(dict)
    for (country, platform, date, advertiser), (revenue, receives) in sums.items():
        days[country, platform, date][advertiser] = float(1000 * revenue) / receives if receives else 0.0
    # The first run lacks the last weeks, so that the second one adds to what is stored.
    summaries.refresh_summaries(rates.where("date < '2025-10-10'"), workdir)
    found = summaries.segment_summary_store(rates, segments, workdir).collect()
    assert {(*key(r.country, r.platform), r.date) for r in found} == set(days)
    for r in found:
        now, before = ([days.get((*key(r.country, r.platform), r.date - dt.timedelta(days=i)), {}) for i in window]
                       for window in (range(28), range(28, 56)))
        names = set().union(*now)
        both = len(names.union(*before))
        error = 0 if both < 100 else 0.05 * both
        assert abs(r.advertisers - len(names)) <= error
        assert abs(r.returning - len(names & set().union(*before))) <= error
        rpms = np.sort([rpm for day in now for rpm in day.values()])
        assert r.advertiser_days == len(rpms)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first, last = np.searchsorted(rpms, value), np.searchsorted(rpms, value, "right")
            assert last > first
            room = 1 + 0.02 * len(rpms)
            assert first + 1 - room <= q * len(rpms) <= last + room


def cheapest_levels(values, penalty, shortest):
    """Tries every way to cut a series; the fewest, earliest cuts come first among equals."""
    n, best = len(values), None
    for k in range(n // shortest):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= shortest:
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(edges, edges[1:]))
                if best is None or cost < best[0] - 1e-7:
                    best = cost, [0, *cuts]
    return best[1]


def test_levels_are_the_cheapest_of_all_cuts():
    rng = np.random.default_rng(3)
    for i in range(60):
        values = np.repeat(rng.integers(0, 60, 4), 4) + rng.integers(0, 1 + i % 20, 16)
        penalty = float(rng.integers(0, 400))
        assert level_shifts.level_starts(values, penalty, 3) == cheapest_levels(values, penalty, 3)


def test_shifts_are_found_and_steady_series_are_left_whole(spark):
    start = dt.date(2025, 8, 1)
    made = {"Steady": lambda day: 500, "Shifted": lambda day: 500 if day < 20 else 900 if day < 33 else 300}
    rows = [(start + dt.timedelta(days=day), "US", "Desktop", name, 1000, level(day) / 100 + day % 3 / 100, None)
            for name, level in made.items() for day in range(45)] + [(start, "US", "Desktop", "Short", 1000, 5.0, None)]
    rates = spark.createDataFrame(rows, "date date, country string, platform string, advertiser string, receives long, "
                                        "revenue double, rpc double").selectExpr(
        "date", "country", "platform", "advertiser", "receives", "CAST(revenue AS DECIMAL(19,4)) revenue",
        "CAST(rpc AS DECIMAL(19,4)) rpc")
    segments = spark.createDataFrame([("us", "desktop")], "country string, platform string")
    found = defaultdict(list)
    for r in level_shifts.rpm_level_shifts(rates, segments).orderBy("level").collect():
        found[r.advertiser].append((r.first_date, r.days, round(r.mean_rpm, 1), None if r.change is None else round(r.change)))
    assert found["Steady"] == [(start, 45, 5.0, None)]
    assert found["Shifted"] == [(start, 20, 5.0, None), (start + dt.timedelta(days=20), 13, 9.0, 4),
                                (start + dt.timedelta(days=33), 12, 3.0, -6)]
    assert set(found) == {"Steady", "Shifted", "Blended"}


def test_levels_cover_every_long_series(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rates, segments = tables.daily_rpc(spark, folder), tables.segments(spark, folder)
    days = Counter((r.country, r.platform, r.advertiser, r.is_total)
                   for r in advertiser_rpm_history(rates, segments).collect())
    found = Counter()
    for r in level_shifts.rpm_level_shifts(rates, segments).collect():
        assert r.days >= 7 and (r.change is None) == (r.level == 1)
        found[r.country, r.platform, r.advertiser, r.is_total] += r.days
    assert found == Counter({series: n for series, n in days.items() if n >= 28})


def one_error_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(a == b[:i] + b[i + 1:] for i in range(len(b))) if len(b) == len(a) + 1 else False
    places = [i for i in range(len(a)) if a[i] != b[i]]
    return len(places) == 1 or (len(places) == 2 and places[1] == places[0] + 1
                                and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]])


def test_names_one_typing_error_apart_share_a_master(spark):
    # Made-up names: chains of errors, swaps, accents, a short pair that must stay apart, and one long name.
    names = ["Orbit Ads", "orbit ads ", "orbti ads", "orbit adss", "rbit adss", "orbit bds", "Café Uno", "cafe uno", "acme1",
             "acme2", "aaaaaa", "aaaaaaa", "aaaaab", "aaaaba", "abcdef", "abcdfe", "bacdfe", None, "", "x" * 420, "x" * 419,
             "🙂 smile", "🙃 smile", "no match"]
    rates = spark.createDataFrame([(name,) for name in names * 2], "advertiser string")
    activity = spark.createDataFrame([("orbti ads",)] * 9, "advertiser string")
    rows = Counter(name.rstrip(" ").lower() for name in names * 2 if name is not None) + Counter({"orbti ads": 9})
    group = {name: {name} for name in rows}
    for a, b in combinations(rows, 2):
        if min(len(a), len(b)) >= 6 and one_error_apart(a, b):
            merged = group[a] | group[b]
            group |= {name: merged for name in merged}
    want = {name: (min(group[name], key=lambda n: (-rows[n], n)), len(group[name]), rows[name]) for name in rows}
    found = {r.advertiser: (r.master, r.group_size, r.rows) for r in master_names.advertiser_master(rates, activity).collect()}
    assert found == want


def test_master_names_of_the_feeds(spark):
    folder = os.path.join(data_root(), "odd")
    rates, activity = tables.daily_rpc(spark, folder), tables.user_metrics(spark, folder)
    found = {r.advertiser: r for r in master_names.advertiser_master(rates, activity).collect()}
    assert sum(r.rows for r in found.values()) == sum(
        feed.where("advertiser IS NOT NULL").count() for feed in (rates, activity))
    for a, b in combinations(found, 2):
        if min(len(a), len(b)) >= 6 and one_error_apart(a, b):
            assert found[a].master == found[b].master


def test_partners_correlate_best_over_common_days(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK", 20)
    rates = tables.daily_rpc(spark, os.path.join(data_root(), "sf0.01"))
    values = defaultdict(dict)
    for r in rates.where("advertiser IS NOT NULL AND receives IS NOT NULL").collect():
        days = values[r.advertiser.rstrip(" ").lower()]
        days[r.date] = days.get(r.date, 0) + r.receives
    want = defaultdict(list)
    for a, b in combinations(values, 2):
        common = sorted(values[a].keys() & values[b].keys())
        x, y = ([values[name][day] for day in common] for name in (a, b))
        if len(common) >= 28 and len(set(x)) > 1 and len(set(y)) > 1:
            found = round(float(np.corrcoef(x, y)[0, 1]), 4)
            if found > 0:
                want[a].append((-found, -len(common), b))
                want[b].append((-found, -len(common), a))
    found = defaultdict(list)
    for r in correlation.advertisers_moving_together(rates).orderBy("advertiser", "rank").collect():
        found[r.advertiser].append((-r.correlation, -r.days, r.partner))
    assert found and found == {name: sorted(partners)[:10] for name, partners in want.items()}
    assert correlation.advertisers_moving_together(rates.limit(0)).count() == 0


def test_a_task_holds_two_blocks_of_advertisers_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK", 2)
    first = dt.date(2025, 8, 1)
    rates = spark.createDataFrame(
        [(first + dt.timedelta(days=i), f"a{j}", (i * (j + 1)) % 31) for i in range(40) for j in range(7)]
        + [(dt.date(9999, 12, 31), "a0", 5), (None, "a1", 5)], "date date, advertiser string, receives long")
    found = correlation.advertisers_moving_together(rates, k=2)
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()
    series = np.array([[(i * (j + 1)) % 31 for i in range(40)] for j in range(7)])
    exact = np.corrcoef(series)
    for j in range(7):
        want = sorted((-round(float(exact[j, i]), 4), f"a{i}") for i in range(7) if i != j and round(exact[j, i], 4) > 0)[:2]
        assert [(-r.correlation, r.partner) for r in found.where(F.col("advertiser") == f"a{j}").orderBy("rank").collect()] == want
