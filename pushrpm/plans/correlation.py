"""Advertisers whose daily receives rise and fall together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushrpm.functions.keys import advertiser_key
from pushrpm.session import checkpoint_root

#: Advertisers in a block. A task holds the sums of two blocks' pairs, a few megabytes each.
BLOCK = 1024
PARTNERS = "advertiser string, partner string, days long, correlation double"


def _flat(series: pa.Table, column: str) -> np.ndarray:
    return series[column].combine_chunks().flatten().to_numpy()


def _dense(series: pa.Table, dates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a block by advertiser and date, less each advertiser's mean, and 1 where there is a value."""
    sizes = series["days"].combine_chunks().value_lengths().to_numpy()
    row, at = np.repeat(np.arange(len(sizes)), sizes), np.searchsorted(dates, _flat(series, "days"))
    receives = _flat(series, "receives").astype(float)
    means = np.rint(np.bincount(row, receives, len(sizes)) / sizes)
    values, known = np.zeros((len(sizes), len(dates))), np.zeros((len(sizes), len(dates)))
    values[row, at], known[row, at] = receives - means[row], 1
    return values, known


def correlations(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The common days and Pearson coefficients over them of every pair of two blocks; NaN where one doesn't vary.

    Missing values are zeros, so that matrix products sum over common days only.
    """
    (x, in_x), (y, in_y) = a, b
    n = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    squares_x, squares_y = n * (x * x @ in_y.T), n * (in_x @ (y * y).T)
    spread_x, spread_y = squares_x - sum_x ** 2, squares_y - sum_y ** 2
    varies = (spread_x > 1e-12 * squares_x) & (spread_y > 1e-12 * squares_y)
    found = np.full(n.shape, np.nan)
    found[varies] = (n * (x @ y.T) - sum_x * sum_y)[varies] / np.sqrt(spread_x[varies] * spread_y[varies])
    return n, found


def _best(names: pa.ChunkedArray, partners: pa.ChunkedArray, days: np.ndarray, found: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best partners of each name, by ``found`` (correlations in ten-thousandths), days and their own order."""
    n = len(partners)
    # One whole number holds all that partners are ranked by.
    rank = (found * (days.max(initial=0) + 1) + days) * n + np.arange(n)[::-1]
    rank[found == 0] = -1
    best = np.argpartition(rank, n - k, axis=1)[:, n - k:] if n > k else np.tile(np.arange(n), (len(names), 1))
    row, at = np.repeat(np.arange(len(names)), best.shape[1]), best.ravel()
    row, at = (x[rank[row, at] >= 0] for x in (row, at))
    return pa.table({"advertiser": names.take(pa.array(row)), "partner": partners.take(pa.array(at)),
                     "days": days[row, at].astype(np.int64), "correlation": found[row, at] / 1e4})


def advertisers_moving_together(daily_rpc: DataFrame, k: int = 10, least_days: int = 28) -> DataFrame:
    """For each advertiser the ``k`` others whose daily receives correlate best with its own.

    An advertiser's value on a day is its receives over all countries and
    platforms. Pairs need ``least_days`` common days and a positive correlation.
    Advertisers are dealt to blocks. Each two blocks are one group and one matrix
    computation, so a task holds two blocks at a time however many there are.
    Only the best ``k`` partners of each advertiser leave it.
    """
    checkpoint_root(daily_rpc.sparkSession)
    values = (daily_rpc.groupBy(advertiser_key("advertiser").alias("advertiser"), F.unix_date("date").alias("day"))
              .agg(F.sum("receives").alias("receives")).dropna())
    series = (values.groupBy("advertiser").agg(F.collect_list(F.struct("day", "receives")).alias("x"))
              .where(F.size("x") >= least_days)
              .select("advertiser", F.col("x.day").alias("days"), F.col("x.receives").alias("receives")).checkpoint())
    blocks = 1 + series.count() // BLOCK
    block = F.pmod(F.xxhash64("advertiser"), F.lit(blocks))
    lower = series.select("*", block.alias("low"), F.explode(F.sequence(block, F.lit(blocks - 1).cast("long"))).alias("high"))
    higher = series.select("*", F.explode(F.sequence(F.lit(0).cast("long"), block)).alias("low"), block.alias("high"))

    def best_partners(tile: tuple[pa.Scalar, ...], low: pa.Table, high: pa.Table) -> pa.Table:
        low, high = (side.sort_by("advertiser") for side in (low, high))
        dates = np.unique(np.concatenate([_flat(side, "days") for side in (low, high)]))
        days, found = correlations(_dense(low, dates), _dense(high, dates))
        found = np.floor(found * 1e4 + 0.5)
        found[(days < least_days) | ~(found > 0)] = 0
        names, partners = low["advertiser"], high["advertiser"]
        if tile[0] == tile[1]:
            np.fill_diagonal(found, 0)
            return _best(names, partners, days, found, k)
        return pa.concat_tables([_best(names, partners, days, found, k), _best(partners, names, days.T, found.T, k)])

    in_order = Window.partitionBy("advertiser").orderBy(F.desc("correlation"), F.desc("days"), "partner")
    pairs = lower.groupBy("low", "high").cogroup(higher.groupBy("low", "high")).applyInArrow(best_partners, PARTNERS)
    ranked = pairs.withColumn("rank", F.row_number().over(in_order).cast("long"))
    return ranked.where(F.col("rank") <= k).select("advertiser", "rank", "partner", "days", "correlation")
