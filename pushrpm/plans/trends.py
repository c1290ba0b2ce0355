"""Trends, rankings and rollups over the rate feed.

Time-series reports first aggregate to one row per key and day (partial
aggregation before the shuffle) and only then use windows, so each window
partition holds at most one row per calendar day of its key, whatever the
skew of the raw rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushrpm.config import DEFAULT_AS_OF, SEGMENT_WINDOW_DAYS
from pushrpm.functions.dates import as_date, days_before, in_window, window_bounds
from pushrpm.functions.keys import advertiser_key, country_key, display_name, platform_key
from pushrpm.functions.measures import per_mille, round_cents, share
from pushrpm.plans.segment_report import advertiser_rpm, segment_rows

SEGMENT = ["country", "platform"]


def _day_number(c="date"):
    """Days since 1970-01-01, for range windows over dates."""
    return F.datediff(F.col(c), F.lit(_dt.date(1970, 1, 1)))


def segment_days(daily_rpc: DataFrame, segments: DataFrame, lo=None, hi=None) -> DataFrame:
    """Blended sums and unrounded RPM per segment and day with rows."""
    rows = segment_rows(daily_rpc, segments, lo, hi)
    return (rows.groupBy(*SEGMENT, "date")
                .agg(F.sum("receives").alias("receives"), F.sum("revenue").alias("revenue"))
                .withColumn("rpm", per_mille("revenue", "receives")))


def weekly_segment_rpm(daily_rpc: DataFrame, segments: DataFrame) -> DataFrame:
    """Receives, revenue and blended RPM per segment and week (weeks start on Monday)."""
    rows = segment_rows(daily_rpc, segments).withColumn("week_start", F.date_trunc("week", "date").cast("date"))
    out = rows.groupBy(*SEGMENT, "week_start").agg(F.sum("receives").alias("receives"),
                                                     F.sum("revenue").alias("revenue"))
    return out.withColumn("rpm", round_cents(per_mille("revenue", "receives")))


def monthly_advertiser_revenue(daily_rpc: DataFrame) -> DataFrame:
    """Receives, revenue, RPM and active days per calendar month and advertiser."""
    rows = daily_rpc.select(F.trunc("date", "month").alias("month"), "date", "advertiser",
                            advertiser_key("advertiser").alias("adv_key"), "receives", "revenue")
    out = rows.groupBy("month", "adv_key").agg(
        display_name("advertiser").alias("advertiser"),
        F.sum("receives").alias("receives"), F.sum("revenue").alias("revenue"),
        F.count_distinct("date").alias("active_days"))
    return out.select("month", "advertiser", "receives", "revenue",
                      round_cents(per_mille("revenue", "receives")).alias("rpm"), "active_days")


def _segment_advertiser_days(daily_rpc: DataFrame, segments: DataFrame, lo=None, hi=None) -> DataFrame:
    rows = segment_rows(daily_rpc, segments, lo, hi).withColumn("adv_key", advertiser_key("advertiser"))
    return rows.groupBy(*SEGMENT, "adv_key", "date").agg(
        display_name("advertiser").alias("advertiser"),
        F.sum("receives").alias("receives"), F.sum("revenue").alias("revenue"))


def rolling_7day_rpm(daily_rpc: DataFrame, segments: DataFrame) -> DataFrame:
    """Trailing seven-day receives and RPM per segment, advertiser and day present."""
    days = _segment_advertiser_days(daily_rpc, segments).withColumn("day", _day_number())
    key = Window.partitionBy(*SEGMENT, "adv_key")
    w = key.orderBy("day").rangeBetween(-6, 0)
    out = days.select(
        *SEGMENT, F.min("advertiser").over(key).alias("advertiser"), "date",
        F.sum("receives").over(w).alias("receives_7d"),
        F.sum("revenue").over(w).cast("decimal(29,4)").alias("revenue_7d"),
        F.count(F.lit(1)).over(w).alias("days_present"))
    return out.withColumn("rpm_7d", round_cents(per_mille("revenue_7d", "receives_7d")))


def week_over_week_rpm(daily_rpc: DataFrame, segments: DataFrame) -> DataFrame:
    """Blended RPM per segment and day against the same weekday a week before."""
    days = segment_days(daily_rpc, segments).select(*SEGMENT, "date", "rpm")
    prev = days.select(*SEGMENT, F.date_add("date", 7).alias("date"), F.col("rpm").alias("prev_rpm"))
    out = days.join(prev, [*SEGMENT, "date"], "left")
    change = F.col("rpm") - F.col("prev_rpm")
    return out.select(*SEGMENT, "date", "rpm", "prev_rpm", change.alias("change"),
                      F.try_divide(change, F.col("prev_rpm")).alias("change_pct"))


def advertiser_receives_share(daily_rpc: DataFrame, segments: DataFrame) -> DataFrame:
    """Each advertiser's share of its segment's daily receives."""
    days = _segment_advertiser_days(daily_rpc, segments)
    total = F.sum("receives").over(Window.partitionBy(*SEGMENT, "date"))
    out = days.select(*SEGMENT, "date", "advertiser",
                      F.coalesce("receives", F.lit(0)).cast("long").alias("receives"),
                      total.alias("day_total"))
    return out.select(*SEGMENT, "date", "advertiser", "receives",
                      share("receives", "day_total").alias("share"))


def platform_split(daily_rpc: DataFrame) -> DataFrame:
    """Receives, revenue, RPM per day, country and platform, with the platform's share."""
    rows = daily_rpc.select("date", country_key("country").alias("country"),
                            platform_key("platform").alias("platform"), "receives", "revenue")
    out = rows.groupBy("date", "country", "platform").agg(
        F.coalesce(F.sum("receives"), F.lit(0)).cast("long").alias("receives"),
        F.sum("revenue").alias("revenue"))
    country_total = F.sum("receives").over(Window.partitionBy("date", "country"))
    return out.select("date", "country", "platform", "receives", "revenue",
                      round_cents(per_mille("revenue", "receives")).alias("rpm"),
                      share("receives", country_total).alias("share"))


def country_revenue_ranking(daily_rpc: DataFrame) -> DataFrame:
    """Countries ranked by revenue per calendar month; ties share a rank."""
    rows = daily_rpc.select(F.trunc("date", "month").alias("month"),
                            country_key("country").alias("country"), "receives", "revenue")
    out = (rows.where(F.col("country").isNotNull())
               .groupBy("month", "country")
               .agg(F.sum("revenue").alias("revenue"),
                    F.coalesce(F.sum("receives"), F.lit(0)).cast("long").alias("receives"))
               .where(F.col("revenue").isNotNull()))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.col("revenue").desc()))
    return out.select("month", "country", "revenue", "receives", rank.cast("int").alias("revenue_rank"))


def advertiser_first_seen(daily_rpc: DataFrame) -> DataFrame:
    """First and last day of each advertiser in the feed, with its first day's reach."""
    rows = (daily_rpc.where(F.col("advertiser").isNotNull())
            .select("date", advertiser_key("advertiser").alias("adv_key"), "advertiser",
                    country_key("country").alias("country"), "receives"))
    daily = rows.groupBy("adv_key", "date").agg(
        display_name("advertiser").alias("name"),
        F.coalesce(F.sum("receives"), F.lit(0)).cast("long").alias("receives"),
        F.count_distinct("country").alias("countries"))
    out = daily.groupBy("adv_key").agg(
        F.min("name").alias("advertiser"),
        F.min("date").alias("first_date"),
        F.min_by("receives", "date").alias("first_receives"),
        F.min_by("countries", "date").alias("first_countries"),
        F.max("date").alias("last_date"))
    return out.select("advertiser", "first_date", "first_receives",
                      F.col("first_countries").cast("long").alias("first_countries"), "last_date")


def lapsed_advertisers(daily_rpc: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Advertisers with receives in the week before last and none in the last week."""
    as_of = as_date(as_of)
    prior = in_window("date", days_before(as_of, 14), days_before(as_of, 8))
    recent = in_window("date", days_before(as_of, 7), days_before(as_of, 1))
    keyed = (daily_rpc.where(F.col("advertiser").isNotNull())
             .withColumn("adv_key", advertiser_key("advertiser")))
    # A lapsed advertiser's last day with receives lies in the week before last.
    per = keyed.where(in_window("date", days_before(as_of, 14), days_before(as_of, 1))).groupBy("adv_key").agg(
        F.sum(F.when(prior, F.col("receives"))).cast("long").alias("prior_receives"),
        F.count(F.when(recent & (F.col("receives") > 0), F.lit(1))).alias("recent_positive"),
        F.max(F.when(F.col("receives") > 0, F.col("date"))).alias("last_date"))
    lapsed = per.where((F.col("prior_receives") > 0) & (F.col("recent_positive") == 0))
    names = (keyed.select("adv_key", "advertiser").join(lapsed, "adv_key", "left_semi")
             .groupBy("adv_key").agg(display_name("advertiser").alias("advertiser")))
    return lapsed.join(names, "adv_key").select("advertiser", "prior_receives", "last_date")


def advertiser_active_streaks(daily_rpc: DataFrame) -> DataFrame:
    """Runs of consecutive days with positive receives per advertiser."""
    rows = daily_rpc.where(F.col("advertiser").isNotNull())
    names = rows.groupBy(advertiser_key("advertiser").alias("adv_key")).agg(
        display_name("advertiser").alias("advertiser"))
    daily = (rows.groupBy(advertiser_key("advertiser").alias("adv_key"), "date")
                 .agg(F.sum("receives").alias("receives"), F.sum("revenue").alias("revenue"))
                 .where(F.col("receives") > 0))
    order = F.row_number().over(Window.partitionBy("adv_key").orderBy("date"))
    islands = daily.withColumn("island", F.date_sub("date", order))
    streaks = islands.groupBy("adv_key", "island").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.sum("receives").alias("receives"),
        F.sum("revenue").cast("decimal(29,4)").alias("revenue"))
    out = streaks.join(names, "adv_key")
    return out.select("advertiser", "first_day", "last_day",
                      (F.datediff("last_day", "first_day") + 1).cast("int").alias("days"),
                      F.col("receives").cast("long").alias("receives"), "revenue")


def rpm_outlier_days(daily_rpc: DataFrame, segments: DataFrame, min_days: int = 14,
                     lookback: int = 28, z_limit: float = 3.0) -> DataFrame:
    """Segment days whose blended RPM is more than three deviations off the prior four weeks."""
    days = segment_days(daily_rpc, segments).withColumn("day", _day_number())
    w = Window.partitionBy(*SEGMENT).orderBy("day").rangeBetween(-lookback, -1)
    stats = days.select(*SEGMENT, "date", "rpm",
                        F.count("rpm").over(w).alias("n"),
                        F.avg("rpm").over(w).alias("baseline_mean"),
                        F.stddev_pop("rpm").over(w).alias("baseline_std"))
    z = (F.col("rpm") - F.col("baseline_mean")) / F.col("baseline_std")
    return (stats.where((F.col("n") >= min_days) & (F.col("baseline_std") > 0))
                 .where(F.abs(F.col("rpm") - F.col("baseline_mean")) > z_limit * F.col("baseline_std"))
                 .select(*SEGMENT, "date", "rpm", "baseline_mean", "baseline_std", z.alias("z")))


def rpm_trend_fit(daily_rpc: DataFrame, segments: DataFrame, as_of=DEFAULT_AS_OF,
                  days: int = 28) -> DataFrame:
    """Least-squares line of blended daily RPM over the ``days`` days before as_of."""
    lo, hi = window_bounds(as_of, days)
    pts = segment_days(daily_rpc, segments, lo, hi).select(
        *SEGMENT, F.datediff("date", F.lit(lo)).cast("double").alias("x"), F.col("rpm").alias("y"))
    fit = pts.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.corr("x", "y").alias("r"),
        (F.min("y") == F.max("y")).alias("flat"))
    r2 = F.when(F.col("flat"), F.lit(None).cast("double")).otherwise(F.col("r") * F.col("r"))
    return (fit.where(F.col("days") >= 2)
               .select(*SEGMENT, "slope", "intercept", r2.alias("r_squared"), "days"))


def receives_forecast(daily_rpc: DataFrame, segments: DataFrame, as_of=DEFAULT_AS_OF,
                      history: int = 28, horizon: int = 7) -> DataFrame:
    """Daily receives per segment for the ``horizon`` days from as_of.

    A linear trend fitted to the segment's daily receives over the
    ``history`` days before as_of, times a weekday index (the mean ratio of
    actual to fitted receives on that weekday). Segments with fewer than
    seven days of history are not forecast.
    """
    as_of = as_date(as_of)
    lo, hi = window_bounds(as_of, history)
    pts = (segment_days(daily_rpc, segments, lo, hi)
           .select(*SEGMENT, "date", F.datediff("date", F.lit(lo)).cast("double").alias("x"),
                   F.coalesce("receives", F.lit(0)).cast("double").alias("y")))
    fit = pts.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("n"),
                                    F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
                                    F.coalesce(F.regr_intercept("y", "x"), F.avg("y")).alias("intercept"))
    fit = fit.where(F.col("n") >= 7)
    fitted = pts.join(fit, SEGMENT).withColumn("trend", F.col("intercept") + F.col("slope") * F.col("x"))
    index = (fitted.where(F.col("trend") > 0)
             .groupBy(*SEGMENT, F.dayofweek("date").alias("weekday"))
             .agg(F.avg(F.col("y") / F.col("trend")).alias("weekday_index")))
    future = fit.select(*SEGMENT, "slope", "intercept", "n",
                        F.explode(F.sequence(F.lit(as_of), F.lit(as_of + _dt.timedelta(days=horizon - 1))))
                        .alias("date"))
    out = future.withColumn("weekday", F.dayofweek("date")).join(index, [*SEGMENT, "weekday"], "left")
    trend = F.col("intercept") + F.col("slope") * F.datediff("date", F.lit(lo)).cast("double")
    value = F.greatest(trend * F.coalesce("weekday_index", F.lit(1.0)), F.lit(0.0))
    return out.select(*SEGMENT, "date", value.alias("forecast_receives"),
                      trend.alias("trend_receives"), F.col("n").alias("history_days"))


def top_advertisers_by_revenue(daily_rpc: DataFrame, segments: DataFrame, as_of=DEFAULT_AS_OF,
                               k: int = 10, days: int = SEGMENT_WINDOW_DAYS) -> DataFrame:
    """The ``k`` advertisers with most revenue per segment over the window."""
    lo, hi = window_bounds(as_of, days)
    rows = segment_rows(daily_rpc, segments, lo, hi).where(F.col("advertiser").isNotNull())
    per = (rows.groupBy(*SEGMENT, advertiser_key("advertiser").alias("adv_key"))
               .agg(display_name("advertiser").alias("advertiser"),
                    F.sum("revenue").alias("revenue"), F.sum("receives").alias("receives"))
               .where(F.col("revenue").isNotNull()))
    rank = F.row_number().over(Window.partitionBy(*SEGMENT)
                               .orderBy(F.col("revenue").desc(), F.col("advertiser").asc()))
    ranked = per.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    return ranked.select(*SEGMENT, "rank", "advertiser", "revenue",
                         F.col("receives").cast("long").alias("receives"),
                         round_cents(per_mille("revenue", "receives")).alias("rpm"))


def advertiser_rank_by_rpm(daily_rpc: DataFrame, segments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dense rank of the shown advertisers by RPM within each segment and day."""
    detail = advertiser_rpm(daily_rpc, segments, as_of).where(~F.col("is_total"))
    part = Window.partitionBy(*SEGMENT, "date")
    return detail.select(*SEGMENT, "date", "advertiser", "rpm",
                         F.dense_rank().over(part.orderBy(F.col("rpm").desc())).cast("int").alias("rpm_rank"),
                         F.count(F.lit(1)).over(part).alias("advertisers"))


def revenue_rollup(daily_rpc: DataFrame, as_of=DEFAULT_AS_OF, days: int = SEGMENT_WINDOW_DAYS) -> DataFrame:
    """Receives, revenue and RPM at every level of country, platform and advertiser."""
    lo, hi = window_bounds(as_of, days)
    rows = segment_rows(daily_rpc, None, lo, hi)
    # The cube copies its input once per level, so it gets sums instead of raw rows.
    spelled = rows.groupBy("country", "platform", advertiser_key("advertiser").alias("adv_key"),
                           F.rtrim("advertiser").alias("name")).agg(
        F.sum("receives").alias("receives"), F.sum("revenue").alias("revenue"))
    cube = spelled.cube("country", "platform", "adv_key").agg(
        F.min("name").alias("name"),
        F.sum("receives").alias("receives"), F.sum("revenue").cast("decimal(29,4)").alias("revenue"),
        F.grouping("country").alias("g_c"), F.grouping("platform").alias("g_p"),
        F.grouping("adv_key").alias("g_a"))
    return cube.select(
        "country", "platform",
        F.when(F.col("g_a") == 0, F.col("name")).alias("advertiser"),
        (F.col("g_c") == 0).alias("by_country"), (F.col("g_p") == 0).alias("by_platform"),
        (F.col("g_a") == 0).alias("by_advertiser"),
        F.col("receives").cast("long").alias("receives"), "revenue",
        round_cents(per_mille("revenue", "receives")).alias("rpm"))


def rpc_jumps(daily_rpc: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rate keys whose click rate moved by more than ``threshold`` since their previous rate day."""
    keys = ["k_country", "k_platform", "k_advertiser"]
    rows = daily_rpc.select(
        "date", "advertiser", "rpc",
        country_key("country").alias("k_country"), platform_key("platform").alias("k_platform"),
        advertiser_key("advertiser").alias("k_advertiser"),
    ).where(F.col("k_country").isNotNull() & F.col("k_platform").isNotNull()
            & F.col("k_advertiser").isNotNull())
    names = rows.groupBy(*keys).agg(display_name("advertiser").alias("advertiser"))
    counted = (rows.groupBy(*keys, "date")
                   .agg(F.count_distinct("rpc").alias("n_rpc"), F.min("rpc").alias("rpc"))
                   .where(F.col("n_rpc") == 1))
    w = Window.partitionBy(*keys).orderBy("date")
    prev = counted.select(*keys, "date", "rpc",
                          F.lag("date").over(w).alias("prev_date"),
                          F.lag("rpc").over(w).alias("prev_rpc"))
    diff = F.col("rpc") - F.col("prev_rpc")
    jumps = prev.where((F.col("prev_rpc") > 0)
                       & (F.abs(diff) > F.col("prev_rpc") * F.lit(threshold).cast("decimal(10,6)")))
    out = jumps.join(names, keys)
    return out.select(F.col("k_country").alias("country"), F.col("k_platform").alias("platform"),
                      "advertiser", "date", "prev_date", "prev_rpc", "rpc",
                      (diff.cast("double") / F.col("prev_rpc").cast("double")).alias("change"))


def rpm_change_drivers(daily_rpc: DataFrame, segments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each advertiser's part in its segment's change of blended RPM from one week to the next.

    ``mix_effect`` is what its share of the receives brought, ``rate_effect``
    what its own RPM did. A segment's effects add up to its whole change.
    Segments without receives in either week are left out.
    """
    lo, hi = window_bounds(as_of, 14)
    now = F.col("date") >= F.lit(days_before(as_of, 7))
    weeks = {"now": now, "before": ~now}
    own = (segment_rows(daily_rpc, segments, lo, hi)
           .groupBy("country", "platform", advertiser_key("advertiser").alias("advertiser"))
           .agg(*(F.coalesce(F.sum(F.when(week, F.col(what))), F.lit(0)).alias(f"{what}_{name}")
                  for name, week in weeks.items() for what in ("receives", "revenue"))))
    whole = (own.groupBy("country", "platform")
             .agg(*(F.sum(c).alias(f"all_{c}") for c in ("receives_now", "receives_before", "revenue_before")))
             .where("all_receives_now > 0 AND all_receives_before > 0"))
    shift = share("receives_now", "all_receives_now") - share("receives_before", "all_receives_before")
    usual = (F.when(F.col("receives_before") > 0, per_mille("revenue_before", "receives_before"))
             .otherwise(per_mille("revenue_now", "receives_now")))
    gained = per_mille("revenue_now", "all_receives_now") - per_mille("revenue_before", "all_receives_before")
    effects = {"mix_effect": shift * (usual - per_mille("all_revenue_before", "all_receives_before")),
               "rate_effect": gained - shift * usual}
    return own.join(whole, ["country", "platform"]).select(
        "country", "platform", "advertiser",
        *((F.round(effect * 10_000.0) / 10_000.0).alias(name) for name, effect in effects.items()))
