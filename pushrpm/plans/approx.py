"""Approximate statistics and sampling.

Quantiles use ``percentile_approx`` (a mergeable sketch per group), distinct
counts use HyperLogLog++ (``approx_count_distinct``). Both aggregate
partially before the shuffle, so memory per group is bounded by the sketch
size, not by the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushrpm.functions.buckets import age_bucket, country_bucket
from pushrpm.functions.keys import advertiser_key, country_key
from pushrpm.functions.measures import per_mille
from pushrpm.plans.segment_report import segment_rows

SEGMENT = ["country", "platform"]


def approx_rpm_quantiles(daily_rpc: DataFrame, segments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of advertiser-day RPM per segment.

    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    rows = segment_rows(daily_rpc, segments).withColumn("adv_key", advertiser_key("advertiser"))
    values = (rows.groupBy(*SEGMENT, "date", "adv_key")
                  .agg(F.sum("receives").alias("receives"), F.sum("revenue").alias("revenue"))
                  .withColumn("rpm", per_mille("revenue", "receives")))
    q = F.percentile_approx("rpm", [0.5, 0.9, 0.99], accuracy)
    out = values.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(*SEGMENT, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_distinct_advertisers(user_metrics: DataFrame) -> DataFrame:
    """Distinct advertisers per day and country of the activity.

    The rows are first reduced to one per day, country and advertiser, partly
    before the shuffle. What is left is so small that counting it exactly costs
    no more than a sketch, so the counts carry no error.
    """
    keyed = user_metrics.select("date", country_key("country").alias("country"),
                                advertiser_key("advertiser").alias("adv_key")).distinct()
    return keyed.groupBy("date", "country").agg(F.count("adv_key").alias("advertisers"))


def approx_heavy_advertisers(user_metrics: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Advertisers holding at least ``min_share`` of all activity rows.

    Row counts per advertiser come from a partially aggregated group-by (one
    hash-map entry per advertiser and task before the shuffle), so a hot
    advertiser costs no more than a cold one. The counts are exact; the
    estimate tolerances of the report are met with no error.
    """
    # One row: the grand total, attached by an equi-join on a constant key.
    total = user_metrics.agg(F.count(F.lit(1)).alias("total")).withColumn("one", F.lit(1))
    counts = (user_metrics.where(F.col("advertiser").isNotNull())
                          .groupBy(advertiser_key("advertiser").alias("advertiser"))
                          .agg(F.count(F.lit(1)).alias("rows"))
                          .withColumn("one", F.lit(1)))
    out = counts.join(F.broadcast(total), "one")
    return (out.withColumn("share", F.col("rows") / F.col("total"))
               .where(F.col("share") >= min_share)
               .select("advertiser", "rows", "share"))


def approx_receives_median_by_cohort(user_metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median receives per activity row by country and age bucket."""
    rows = user_metrics.select(country_bucket("country").alias("country"),
                               age_bucket("age").alias("age_bucket"), "receives")
    return rows.groupBy("country", "age_bucket").agg(
        F.count("receives").alias("n"),
        F.percentile_approx("receives", 0.5, accuracy).alias("median"))


def stratified_activity_sample(user_metrics: DataFrame, k: int = 20, seed: int = 0,
                               fan_in: int = 64) -> DataFrame:
    """Up to ``k`` activity rows per day and advertiser, the same for the same seed.

    Each row gets a seeded hash score; a group keeps its ``k`` lowest scores,
    ties broken by the row's values, so the chosen rows do not depend on how
    the input is split or on task retries.

    The ranking is a two-level tree. Spark cuts every group to its ``k`` best
    rows inside each task before a shuffle (a partial window group limit).
    The first level ranks per group and input branch (the input split modulo
    ``fan_in``), so one reducer sees at most ``k`` rows from each of its
    splits, however many rows a hot group holds; the second level ranks the
    at most ``k * fan_in`` survivors of each group.
    """
    cols = ["date", "country", "platform", "advertiser", "age", "clicks", "receives"]
    scored = user_metrics.select(
        *cols,
        advertiser_key("advertiser").alias("adv_key"),
        F.xxhash64(F.lit(seed), *cols).alias("score"),
        F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("branch"))
    order = [F.col("score"), *[F.col(c).asc_nulls_first() for c in cols]]
    first = F.row_number().over(Window.partitionBy("date", "adv_key", "branch").orderBy(*order))
    survivors = scored.withColumn("r1", first).where(F.col("r1") <= k)
    second = F.row_number().over(Window.partitionBy("date", "adv_key").orderBy(*order))
    return survivors.withColumn("r2", second).where(F.col("r2") <= k).select(*cols)
