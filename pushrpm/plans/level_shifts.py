"""Days on which an RPM series moved to a new lasting level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushrpm.plans.segment_report import advertiser_rpm_history

SERIES = ["country", "platform", "advertiser", "is_total"]
LEVELS = ("country string, platform string, advertiser string, is_total boolean, level long, first_date date, "
          "last_date date, days long, mean_rpm double, change double")


def level_starts(values: np.ndarray, penalty: float, shortest: int) -> list[int]:
    """Where the levels of a series start, so that squared distances from their means plus penalties are lowest.

    ``values`` are whole numbers, whose sums are exact, so that a series without
    any spread costs nothing. Works backwards: the best cut of each rest of the
    series follows from the best cuts of the shorter rests. Of equal costs the
    fewest levels win, then the earliest cuts.
    """
    n = len(values)
    sums, squares = (np.append(0, np.cumsum(x)) for x in (values, values * values))
    cost, levels, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = 0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        length, total = ends - start, sums[ends] - sums[start]
        spread = (length * (squares[ends] - squares[start]) - total * total) / length
        costs = spread + penalty + cost[ends]
        equal = np.flatnonzero(costs <= costs.min() + 1e-9 * (1 + abs(costs.min())))
        best = equal[levels[ends[equal]].argmin()]
        cost[start], levels[start], following[start] = costs[best], 1 + levels[ends[best]], ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def rpm_level_shifts(daily_rpc: DataFrame, segments: DataFrame, shortest: int = 7, least_days: int = 28) -> DataFrame:
    """The levels of each segment's and advertiser's daily RPM over the whole history.

    Series of fewer than ``least_days`` days are left out, and no level is
    shorter than ``shortest`` days. A new level must pay for itself: its penalty
    grows with the series' noise from day to day, which shifts hardly touch.
    """
    def find(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        rpm = series["rpm"].to_numpy()
        cents = np.rint(rpm * 100).astype(np.int64)
        penalty = 3 * np.log(len(cents)) * np.mean(np.diff(cents).astype(float) ** 2) / 2
        starts = level_starts(cents, penalty, shortest)
        ends = [*starts[1:], len(rpm)]
        means = np.array([rpm[a:b].mean() for a, b in zip(starts, ends, strict=True)])
        dates = series["date"].to_numpy()
        return pd.DataFrame({
            **{key: [series[key].iloc[0]] * len(starts) for key in SERIES}, "level": range(1, len(starts) + 1),
            "first_date": dates[starts], "last_date": dates[np.array(ends) - 1], "days": np.subtract(ends, starts),
            "mean_rpm": means, "change": [None, *np.diff(means)]})

    history = advertiser_rpm_history(daily_rpc, segments).select(*SERIES, "date", "rpm")
    long_enough = history.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_days)
    match = [history[key].eqNullSafe(long_enough[key]) for key in SERIES]
    return history.join(long_enough, match, "left_semi").groupBy(*SERIES).applyInPandas(find, LEVELS)
