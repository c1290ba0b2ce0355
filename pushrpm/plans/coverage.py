"""Coverage and reconciliation: where rates are missing and where the feeds disagree.

Activity is priced by the rate of its day and key. These reports find the
activity left unpriced, the days a key's rates did not arrive, how much of a
segment's total the report hides, and how far the feed's own receives and
revenue are from what the activity adds up to.

Every check aggregates the large activity table per match key first (partial
aggregation runs before the shuffle), so joins and unions work on one row per
key and day, never on raw activity rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushrpm.config import DEFAULT_AS_OF, SEGMENT_WINDOW_DAYS
from pushrpm.functions.dates import window_bounds
from pushrpm.functions.keys import advertiser_key, country_key, platform_key
from pushrpm.functions.measures import share
from pushrpm.operators.joins import MATCH_KEYS, broadcast_if_small, rate_index, rate_keys
from pushrpm.operators.keys import segment_list
from pushrpm.operators.ordering import with_storage_position
from pushrpm.plans.segment_report import advertiser_day_groups, segment_rows


def _keyed(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        country_key("country").alias("k_country"),
        platform_key("platform").alias("k_platform"),
        advertiser_key("advertiser").alias("k_advertiser"),
    )


def activity_by_key(user_metrics: DataFrame) -> DataFrame:
    """Activity rows, clicks and receives per day and match key (NULL parts kept)."""
    return _keyed(user_metrics).groupBy(*MATCH_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("clicks").alias("clicks"),
        F.sum("receives").alias("receives"),
    )


def rate_key_days(daily_rpc: DataFrame) -> DataFrame:
    """Distinct complete rate keys per day."""
    return rate_keys(daily_rpc).select(*MATCH_KEYS).distinct()


def unpriced_activity(user_metrics: DataFrame, daily_rpc: DataFrame) -> DataFrame:
    """Activity no rate row can price, per day and normalised key."""
    unpriced = activity_by_key(user_metrics).join(rate_key_days(daily_rpc), MATCH_KEYS, "left_anti")
    return unpriced.select(
        "date", F.col("k_country").alias("country"), F.col("k_platform").alias("platform"),
        F.col("k_advertiser").alias("advertiser"), "rows",
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
        F.coalesce("receives", F.lit(0)).cast("long").alias("receives"))


def rate_coverage(user_metrics: DataFrame, daily_rpc: DataFrame) -> DataFrame:
    """Per day and country: activity rows and receives, and the part a rate prices."""
    flagged = (activity_by_key(user_metrics)
               .join(rate_key_days(daily_rpc).withColumn("priced", F.lit(True)), MATCH_KEYS, "left"))
    priced = F.col("priced").isNotNull()
    out = flagged.groupBy("date", F.col("k_country").alias("country")).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(priced, F.col("rows"))), F.lit(0)).cast("long").alias("priced_rows"),
        F.coalesce(F.sum("receives"), F.lit(0)).cast("long").alias("receives"),
        F.coalesce(F.sum(F.when(priced, F.col("receives"))), F.lit(0)).cast("long").alias("priced_receives"),
    )
    return out.withColumn("priced_share", share("priced_receives", "receives"))


def segment_coverage(daily_rpc: DataFrame, segments: DataFrame, as_of=DEFAULT_AS_OF,
                     days: int = SEGMENT_WINDOW_DAYS) -> DataFrame:
    """Every segment and window day: rate rows, advertisers, receives, Blended shown.

    The segment x day frame is generated from the (small) segment list with
    ``sequence``, so days without any row still appear.
    """
    lo, hi = window_bounds(as_of, days)
    frame = segment_list(segments).withColumn(
        "date", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    rows = segment_rows(daily_rpc, segments, lo, hi)
    stats = rows.groupBy("country", "platform", "date").agg(
        F.count(F.lit(1)).alias("rate_rows"),
        (F.count_distinct(advertiser_key("advertiser"))
         + F.max(F.when(F.col("advertiser").isNull(), 1).otherwise(0))).alias("n_adv"),
        F.sum("receives").alias("receives"),
    )
    groups = advertiser_day_groups(rows)
    shown = (groups.where(F.col("is_total") & (F.col("raw_rpm") > 0))
                   .select("country", "platform", "date", F.lit(True).alias("total_shown")))
    keys = ["country", "platform", "date"]
    out = frame.join(stats, keys, "left").join(shown, keys, "left")
    return out.select(
        *keys,
        F.coalesce("rate_rows", F.lit(0)).cast("long").alias("rate_rows"),
        F.coalesce("n_adv", F.lit(0)).cast("long").alias("advertisers"),
        F.coalesce("receives", F.lit(0)).cast("long").alias("receives"),
        F.coalesce("total_shown", F.lit(False)).alias("total_shown"),
    )


def hidden_receives(daily_rpc: DataFrame, segments: DataFrame, as_of=DEFAULT_AS_OF,
                    days: int = SEGMENT_WINDOW_DAYS) -> DataFrame:
    """Per segment and day: receives of the Blended total that no shown row carries."""
    lo, hi = window_bounds(as_of, days)
    groups = advertiser_day_groups(segment_rows(daily_rpc, segments, lo, hi))
    detail = F.col("is_total") == F.lit(False)
    kept = detail & (F.col("raw_rpm") > 0)
    recv = F.coalesce(F.col("receives"), F.lit(0))
    out = groups.groupBy("country", "platform", "date").agg(
        F.sum(F.when(F.col("is_total"), recv)).cast("long").alias("total_receives"),
        F.coalesce(F.sum(F.when(kept, recv)), F.lit(0)).cast("long").alias("shown_receives"),
        F.count(F.when(detail & ~(F.col("raw_rpm") > 0), F.lit(1))).alias("hidden_advertisers"),
        F.coalesce(F.max(F.when(F.col("is_total"), F.col("raw_rpm") > 0)), F.lit(False)).alias("total_shown"),
    )
    return out.select("country", "platform", "date", "total_receives", "shown_receives",
                      (F.col("total_receives") - F.col("shown_receives")).alias("hidden_receives"),
                      "hidden_advertisers", "total_shown")


def zero_denominator_days(daily_rpc: DataFrame) -> DataFrame:
    """Advertiser days with non-zero revenue but no receives."""
    keyed = _keyed(daily_rpc)
    grouped = keyed.groupBy("date", "k_country", "k_platform", "k_advertiser").agg(
        F.min(F.rtrim("advertiser")).alias("advertiser"),
        F.sum("revenue").alias("revenue"), F.sum("receives").alias("receives"))
    cond = (F.col("revenue").isNotNull() & (F.col("revenue") != 0)
            & (F.col("receives").isNull() | (F.col("receives") == 0)))
    return grouped.where(cond).select(
        "date", F.col("k_country").alias("country"), F.col("k_platform").alias("platform"),
        "advertiser", "revenue", "receives")


def rate_gaps(daily_rpc: DataFrame, user_metrics: DataFrame) -> DataFrame:
    """Days inside a rate key's span with no rate row, and the activity they leave unpriced.

    Gaps are found from consecutive rate days of each key (``lead``), so only
    the missing days are generated; a key has at most one row per calendar
    day before the window, however many rate rows it has.
    """
    keys = ["k_country", "k_platform", "k_advertiser"]
    rates = _keyed(daily_rpc).where(
        F.col("date").isNotNull() & F.col("k_country").isNotNull()
        & F.col("k_platform").isNotNull() & F.col("k_advertiser").isNotNull())
    names = rates.groupBy(*keys).agg(F.min(F.rtrim("advertiser")).alias("advertiser"))
    days = rates.select(*keys, "date").distinct()
    nxt = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    gaps = (days.withColumn("next_date", nxt)
                .where(F.datediff("next_date", "date") > 1)
                .select(*keys, F.explode(F.sequence(F.date_add("date", 1),
                                                    F.date_sub("next_date", 1))).alias("date")))
    act = activity_by_key(user_metrics)
    out = gaps.join(act, [*keys, "date"], "left").join(names, keys, "inner")
    return out.select(
        F.col("k_country").alias("country"), F.col("k_platform").alias("platform"),
        "advertiser", "date",
        F.coalesce("rows", F.lit(0)).cast("long").alias("activity_rows"),
        F.coalesce("receives", F.lit(0)).cast("long").alias("receives"))


def receives_reconciliation(daily_rpc: DataFrame, user_metrics: DataFrame) -> DataFrame:
    """Feed receives against activity receives per complete key.

    Both sides are summed per key and stacked with ``unionByName`` before one
    final grouping, instead of a full outer join of raw rows.
    """
    def side(df, feed: bool):
        keyed = _keyed(df).where(F.col("k_country").isNotNull() & F.col("k_platform").isNotNull()
                                 & F.col("k_advertiser").isNotNull())
        summed = keyed.groupBy(*MATCH_KEYS).agg(F.sum("receives").alias("receives"))
        return summed.select(*MATCH_KEYS,
                             (F.col("receives") if feed else F.lit(None).cast("long")).alias("feed"),
                             (F.lit(None).cast("long") if feed else F.col("receives")).alias("act"),
                             F.lit(feed).alias("in_feed"), F.lit(not feed).alias("in_activity"))
    both = side(daily_rpc, True).unionByName(side(user_metrics, False))
    out = both.groupBy(*MATCH_KEYS).agg(
        F.coalesce(F.sum("feed"), F.lit(0)).cast("long").alias("feed_receives"),
        F.coalesce(F.sum("act"), F.lit(0)).cast("long").alias("activity_receives"),
        F.max("in_feed").alias("in_feed"), F.max("in_activity").alias("in_activity"))
    return out.select(
        "date", F.col("k_country").alias("country"), F.col("k_platform").alias("platform"),
        F.col("k_advertiser").alias("advertiser"), "feed_receives", "activity_receives",
        (F.col("feed_receives") - F.col("activity_receives")).alias("difference"),
        "in_feed", "in_activity")


def revenue_reconciliation(daily_rpc: DataFrame, user_metrics: DataFrame) -> DataFrame:
    """Reported revenue against clicks priced at the day's rate, per day, country, platform."""
    money = T_MONEY
    keys = ["date", "k_country", "k_platform"]
    reported = (_keyed(daily_rpc).groupBy(*keys).agg(F.sum("revenue").alias("amount"))
                .select(*keys, F.col("amount").cast(money).alias("reported"),
                        F.lit(None).cast(money).alias("priced")))
    clicks = _keyed(user_metrics).groupBy(*MATCH_KEYS).agg(F.sum("clicks").alias("clicks"))
    priced_keys = clicks.join(rate_index(daily_rpc), MATCH_KEYS, "left")
    priced = (priced_keys.groupBy(*keys).agg(F.sum(F.col("clicks") * F.col("rpc_sum")).alias("amount"))
              .select(*keys, F.lit(None).cast(money).alias("reported"),
                      F.col("amount").cast(money).alias("priced")))
    both = reported.unionByName(priced).groupBy(*keys).agg(
        F.coalesce(F.sum("reported"), F.lit(0)).cast(money).alias("reported"),
        F.coalesce(F.sum("priced"), F.lit(0)).cast(money).alias("priced"))
    return both.select("date", F.col("k_country").alias("country"),
                       F.col("k_platform").alias("platform"), "reported", "priced",
                       (F.col("reported") - F.col("priced")).cast(money).alias("gap"))


T_MONEY = "decimal(38,4)"


def late_arrivals(user_metrics: DataFrame, daily_rpc: DataFrame) -> DataFrame:
    """Rows loaded after rows of a later day, per table and day.

    Arrival order is storage order (file, then row within the file; see
    :func:`pushrpm.operators.ordering.with_storage_position`), since the
    tables carry no load time. A row of day ``d`` is late when a
    row of some later day was stored before it, that is when its position is
    past the first position of any later day. The per-day first positions are
    one row per calendar day, so the running minimum over later days and the
    lookup are on a table bounded by the number of days.
    """
    out = None
    for source, df in (("user_metrics", user_metrics), ("daily_rpc", daily_rpc)):
        pos = with_storage_position(df).select("date", "pos")
        first = pos.groupBy("date").agg(F.min("pos").alias("first_pos"))
        later = Window.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
        bound = first.select("date", F.min("first_pos").over(later).alias("later_first"))
        bound = broadcast_if_small(bound, 1_000_000)
        flagged = pos.join(bound, "date", "left").withColumn(
            "late", F.coalesce(F.col("pos") > F.col("later_first"), F.lit(False)))
        part = flagged.groupBy("date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("late"), F.lit(1))).alias("late_rows"),
        ).select(F.lit(source).alias("source"), "date", "rows", "late_rows",
                 share("late_rows", "rows").alias("late_share"))
        out = part if out is None else out.unionByName(part)
    return out
