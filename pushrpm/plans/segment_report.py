"""The segment report: receives and RPM per advertiser, with a Blended row.

For each country x platform segment and each day of the window, one row per
advertiser and one all-advertiser row (``is_total``). RPM is a ratio of sums,
``1000 * sum(revenue) / sum(receives)``, and a row is shown only when its own
unrounded RPM is positive. The Blended row is aggregated from all of the day's
rows, so it also counts advertisers that the report hides.

All segments are computed in one job: the segment is a grouping column, not a
loop, and detail and total rows come from one scan and one shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushrpm.config import BLENDED_LABEL, DEFAULT_AS_OF, SEGMENT_WINDOW_DAYS
from pushrpm.functions.dates import as_date, in_window, window_bounds
from pushrpm.functions.keys import advertiser_key, country_key, platform_key
from pushrpm.functions.measures import per_mille, round_cents
from pushrpm.operators.keys import in_segments, normalise_segment_keys
from pushrpm.operators.rollup import with_total

REPORT_COLUMNS = ["country", "platform", "date", "advertiser", "is_total", "receives", "rpm"]


def segment_rows(daily_rpc: DataFrame, segments: DataFrame | None,
                 lo=None, hi=None) -> DataFrame:
    """Rate-feed rows of the window with normalised country and platform.

    The date range is a literal filter on the raw column, so it reaches the
    Parquet scan; with ``segments`` only rows of a report segment are kept.
    """
    rows = daily_rpc
    if lo is not None:
        rows = rows.where(in_window("date", lo, hi))
    rows = normalise_segment_keys(
        rows.select("date", "country", "platform", "advertiser", "receives", "revenue"))
    if segments is not None:
        rows = in_segments(rows, segments)
    return rows


def advertiser_day_groups(rows: DataFrame, keys: Sequence[str] = ("country", "platform", "date")
                          ) -> DataFrame:
    """Sums per ``keys`` and advertiser plus per ``keys`` alone, before any filter.

    Columns: ``keys``, advertiser (display spelling, 'Blended' on totals),
    is_total, receives, revenue, raw_rpm (unrounded).
    """
    keys = list(keys)
    # Sum per spelling first: a hash aggregation over the raw rows, combined
    # before the shuffle. The grouping sets then run on that smaller input,
    # where picking the smallest spelling (a string minimum) is cheap.
    spelled = (rows.groupBy(*keys, advertiser_key("advertiser").alias("adv_key"),
                            F.rtrim("advertiser").alias("spelling"))
                   .agg(F.sum("receives").alias("receives"), F.sum("revenue").alias("revenue")))
    grouped = with_total(
        spelled, keys, "adv_key",
        [F.sum("receives").alias("receives"), F.sum("revenue").alias("revenue"),
         F.min("spelling").alias("name")],
    )
    return grouped.select(
        *keys,
        F.when(F.col("is_total"), F.lit(BLENDED_LABEL)).otherwise(F.col("name")).alias("advertiser"),
        "is_total", "receives", "revenue",
        per_mille("revenue", "receives").alias("raw_rpm"),
    )


def shown_rows(groups: DataFrame, keys: Sequence[str] = ("country", "platform", "date")) -> DataFrame:
    """Keep groups with positive unrounded RPM and round it to cents."""
    return (groups.where(F.col("raw_rpm") > 0)
                  .select(*keys, "advertiser", "is_total",
                          F.col("receives").cast("long").alias("receives"),
                          round_cents("raw_rpm").alias("rpm")))


def advertiser_rpm(daily_rpc: DataFrame, segments: DataFrame, as_of=DEFAULT_AS_OF,
                   days: int = SEGMENT_WINDOW_DAYS) -> DataFrame:
    """The segment report for every segment of ``segments`` over the window."""
    lo, hi = window_bounds(as_of, days)
    return shown_rows(advertiser_day_groups(segment_rows(daily_rpc, segments, lo, hi)))


def single_segment_report(daily_rpc: DataFrame, as_of=DEFAULT_AS_OF, country: str = "US",
                          platform: str = "Desktop", days: int = SEGMENT_WINDOW_DAYS) -> DataFrame:
    """The segment report for one caller-named country and platform."""
    lo, hi = window_bounds(as_of, days)
    rows = segment_rows(daily_rpc, None, lo, hi).where(
        (F.col("country") == country_key(F.lit(country)))
        & (F.col("platform") == platform_key(F.lit(platform))))
    return shown_rows(advertiser_day_groups(rows))


def advertiser_rpm_all_countries(daily_rpc: DataFrame, as_of=DEFAULT_AS_OF,
                                 days: int = SEGMENT_WINDOW_DAYS) -> DataFrame:
    """The segment report over every normalised (country, platform) present."""
    lo, hi = window_bounds(as_of, days)
    return shown_rows(advertiser_day_groups(segment_rows(daily_rpc, None, lo, hi)))


def advertiser_rpm_history(daily_rpc: DataFrame, segments: DataFrame) -> DataFrame:
    """The segment report over every date of the feed."""
    return shown_rows(advertiser_day_groups(segment_rows(daily_rpc, segments)))


def as_of_range(first, last) -> list[_dt.date]:
    first, last = as_date(first), as_date(last)
    return [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]


def backfill_segment_report(daily_rpc: DataFrame, segments: DataFrame,
                            first=_dt.date(2025, 8, 10), last=_dt.date(2025, 11, 1),
                            days: int = SEGMENT_WINDOW_DAYS) -> DataFrame:
    """The segment report for every as_of from ``first`` to ``last``, tagged with it.

    A report row depends only on the rows of its own day, so each day's rows
    are computed once and then repeated under every as_of whose window holds
    the day (``date + 1`` to ``date + days``, within the range): the work is
    one report over the whole range, not one per as_of.
    """
    first, last = as_date(first), as_date(last)
    lo, hi = first - _dt.timedelta(days=days), last - _dt.timedelta(days=1)
    daily = shown_rows(advertiser_day_groups(segment_rows(daily_rpc, segments, lo, hi)))
    offsets = F.sequence(F.lit(1), F.lit(days))
    tagged = daily.withColumn("as_of", F.explode(F.transform(offsets, lambda i: F.date_add("date", i))))
    return (tagged.where(in_window("as_of", first, last))
                  .select("as_of", *REPORT_COLUMNS))


def report_dates(as_of=DEFAULT_AS_OF, days: int = SEGMENT_WINDOW_DAYS) -> list[_dt.date]:
    """The days of the segment report window, oldest first."""
    lo, hi = window_bounds(as_of, days)
    return as_of_range(lo, hi)
