"""What subscribers of different ages bring in: booked revenue by age, and the value of new subscribers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushrpm.config import AGE_LABELS
from pushrpm.functions.buckets import age_bucket, country_bucket
from pushrpm.functions.keys import advertiser_key, country_key, platform_key
from pushrpm.operators.joins import MATCH_KEYS, rate_index

FOLLOWED_WEEKS = 8


def _keys() -> list[Column]:
    return [F.col("date"), country_key("country").alias("country"), platform_key("platform").alias("platform"),
            advertiser_key("advertiser").alias("advertiser")]


def reported_revenue_by_cohort(daily_rpc: DataFrame, user_metrics: DataFrame) -> DataFrame:
    """Each advertiser day's reported revenue, split over age buckets by their clicks.

    Parts are rounded down to 0.0001 dollars. What is missing then goes out in
    steps of 0.0001 to the parts that lost most, the younger bucket first, so
    that the rows of a day add up to what was reported. A day without clicks,
    or with a NULL in its key, keeps its revenue in one row without a bucket.

    Both feeds are summed per key before the join, which is one to one.
    """
    keys = ["date", "country", "platform", "advertiser"]
    reported = (daily_rpc.where("revenue IS NOT NULL").select(*_keys(), "revenue")
                .groupBy(*keys).agg(F.sum("revenue").alias("reported")))
    clicks = F.greatest(F.coalesce("clicks", F.lit(0)), F.lit(0))
    activity = (user_metrics.select(*_keys(), age_bucket("age").alias("bucket"), clicks.alias("clicks"))
                .where("clicks > 0").groupBy(*keys)
                .agg(F.sum("clicks").cast("decimal(18,0)").alias("total"),
                     *(F.sum(F.when(F.col("bucket") == label, F.col("clicks")).otherwise(0)).alias(f"c{i}")
                       for i, label in enumerate(AGE_LABELS))))
    # In whole steps of 0.0001: what each bucket's exact part loses by rounding down, times the day's clicks.
    steps = (F.col("reported") * 10000).cast("decimal(20,0)")
    exact = [steps * F.col(f"c{i}").cast("decimal(18,0)") for i in range(len(AGE_LABELS))]
    split = reported.join(activity, keys, "left").select(
        "*", *(x.alias(f"x{i}") for i, x in enumerate(exact)),
        *(F.pmod(x, F.col("total")).alias(f"lost{i}") for i, x in enumerate(exact)))
    lost = [F.col(f"lost{i}") for i in range(len(AGE_LABELS))]
    missing = reduce(Column.__add__, lost) / F.col("total")
    parts = []
    for i, label in enumerate(AGE_LABELS):
        ahead = [(lost[j] >= lost[i] if j < i else lost[j] > lost[i]).cast("int") for j in range(len(lost)) if j != i]
        part = (F.col(f"x{i}") - lost[i]) / F.col("total") + (reduce(Column.__add__, ahead) < missing).cast("int")
        parts.append(F.struct(F.lit(label).alias("age_bucket"), (part / 10000).cast("decimal(38,4)").alias("revenue"),
                              (F.col(f"c{i}") > 0).alias("clicked")))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("age_bucket"),
                             F.col("reported").cast("decimal(38,4)").alias("revenue"), F.lit(True).alias("clicked")))
    return split.select(*keys, F.inline(F.when(F.col("total").isNull(), whole).otherwise(
        F.filter(F.array(*parts), lambda part: part["clicked"])))).drop("clicked")


def subscriber_value_projection(user_metrics: DataFrame, daily_rpc: DataFrame) -> DataFrame:
    """What each week's new subscribers earned in up to eight weeks, and will have earned after eight.

    A cohort is followed for as many life weeks as all its subscribers have
    completed. ``projected`` multiplies what it earned by the growth from week
    to week of the same country's older cohorts; it is NULL where none of them
    shows that growth. Only cohorts that began after the feed did are returned.
    """
    span = user_metrics.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    first, last = (F.lit(day).cast("date") for day in span)
    cohort = F.trunc(F.date_sub("date", F.col("age")), "week")
    life_week = F.least(F.floor(F.col("age") / 7) + 1, F.lit(FOLLOWED_WEEKS + 1))
    sums = (user_metrics.where("age >= 0")
            .select("date", country_key("country").alias("k_country"), platform_key("platform").alias("k_platform"),
                    advertiser_key("advertiser").alias("k_advertiser"), cohort.alias("cohort"),
                    life_week.alias("week"), "clicks")
            .where(F.col("cohort") >= first)
            .groupBy(*MATCH_KEYS, "cohort", "week").agg(F.sum("clicks").alias("clicks")))
    weeks = F.least(F.floor((F.datediff(last, "cohort") - 5) / 7), F.lit(FOLLOWED_WEEKS)).cast("long")
    money = F.coalesce(F.col("clicks") * F.col("rpc_sum"), F.lit(0)).cast("decimal(38,4)")
    until = [F.sum(F.when(F.col("week") <= k, money).otherwise(0)).cast("decimal(38,4)").alias(f"until{k}")
             for k in range(1, FOLLOWED_WEEKS + 1)]
    cohorts = (sums.join(rate_index(daily_rpc), MATCH_KEYS, "left")
               .groupBy(country_bucket("k_country", normalised=True).alias("country"), "cohort").agg(*until)
               .withColumn("weeks", weeks).where("weeks > 0"))
    same_country = Window.partitionBy("country")
    growth = []
    for k in range(1, FOLLOWED_WEEKS):
        later, earlier = (F.sum(F.when(F.col("weeks") > k, F.col(f"until{n}"))).over(same_country).cast("double")
                          for n in (k + 1, k))
        growth.append(F.when(F.col("weeks") <= k, F.try_divide(later, earlier)).otherwise(1.0))
    earned = F.element_at(F.array(*(F.col(f"until{k}") for k in range(1, FOLLOWED_WEEKS + 1))), F.col("weeks").cast("int"))
    return cohorts.select("country", "cohort", "weeks", earned.alias("earned"),
                          reduce(Column.__mul__, growth, earned.cast("double")).alias("projected"))
