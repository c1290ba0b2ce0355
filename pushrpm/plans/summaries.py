"""Stored summaries of segment days that merge into answers for any span of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushrpm.functions.keys import advertiser_key
from pushrpm.functions.measures import per_mille
from pushrpm.operators.keys import in_segments
from pushrpm.plans.segment_report import segment_rows
from pushrpm.session import checkpoint_root
from pushrpm.sources.schemas import DAILY_RPC
from pushrpm.sources.versions import DayTables

#: Logarithm of the advertisers that a summary holds exactly. Beyond it, counts are off by about 1% of the union.
REACH_LG_ENTRIES = 14
#: Size of the RPM summaries: exact up to about as many values, ranks off by less than 1% of the values beyond.
QUANTILE_K = 800
DAY_SUMMARIES = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("platform", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("advertisers", T.BinaryType()),
    T.StructField("rpms", T.BinaryType()), T.StructField("advertiser_days", T.LongType())])
DAY_DIGESTS = T.StructType([T.StructField("date", T.DateType()), T.StructField("rows", T.LongType()),
                            T.StructField("checksum", T.DecimalType(30, 0))])


def day_summaries(daily_rpc: DataFrame) -> DataFrame:
    """One row per country, platform and day: a sketch of its advertisers, one of their RPMs, and their number."""
    rows = segment_rows(daily_rpc, None).withColumn("advertiser", advertiser_key("advertiser"))
    sums = rows.where("advertiser IS NOT NULL").groupBy("country", "platform", "date", "advertiser").agg(
        F.sum("revenue").alias("revenue"), F.sum("receives").alias("receives"))
    return sums.groupBy("country", "platform", "date").agg(
        F.theta_sketch_agg("advertiser", REACH_LG_ENTRIES).alias("advertisers"),
        F.kll_sketch_agg_double(per_mille("revenue", "receives"), QUANTILE_K).alias("rpms"),
        F.count(F.lit(1)).alias("advertiser_days"))


def refresh_summaries(daily_rpc: DataFrame, root: str) -> DataFrame:
    """Summarise the days that are new or have changed, and return the summaries of all days."""
    tables = DayTables(daily_rpc.sparkSession, root)
    checkpoint_root(tables.spark)
    checksum = F.sum(F.xxhash64(*DAILY_RPC.fieldNames()).cast("decimal(20,0)"))
    now = daily_rpc.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), checksum.alias("checksum"))
    changed = now.join(tables.read("digests", DAY_DIGESTS), now.columns, "left_anti").checkpoint()
    if not changed.isEmpty():
        days = changed.select("date")
        tables.write("summaries", days, day_summaries(daily_rpc.join(days, "date", "left_semi")))
        tables.write("digests", days, changed)
        tables.commit()
    return tables.read("summaries", DAY_SUMMARIES)


def window_summaries(summaries: DataFrame, span: int = 28) -> DataFrame:
    """Reach, return and RPM quantiles of each segment over the ``span`` days up to each of its days.

    ``returning`` counts advertisers that were also there in the ``span`` days
    before. Each day's summary is offered to the days whose windows hold it, so
    no raw row is read and no range join is needed.
    """
    segment = ["country", "platform"]
    offers = summaries.select("*", F.posexplode(F.sequence("date", F.date_add("date", 2 * span - 1))).alias("age", "day"))
    current = F.col("age") < span
    merged = offers.join(summaries.select(*segment, F.col("date").alias("day")), [*segment, "day"], "left_semi").groupBy(
        *segment, F.col("day").alias("date")).agg(
        F.theta_union_agg(F.when(current, F.col("advertisers")), REACH_LG_ENTRIES).alias("now"),
        F.theta_union_agg(F.when(~current, F.col("advertisers")), REACH_LG_ENTRIES).alias("before"),
        F.kll_merge_agg_double(F.when(current, F.col("rpms")), QUANTILE_K).alias("rpms"),
        F.sum(F.when(current, F.col("advertiser_days"))).alias("advertiser_days"))
    return merged.select(
        *segment, "date", F.theta_sketch_estimate("now").alias("advertisers"),
        F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias("returning"), "advertiser_days",
        *(F.kll_sketch_get_quantile_double("rpms", F.lit(q)).alias(name)
          for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))))


def segment_summary_store(daily_rpc: DataFrame, segments: DataFrame, root: str, span: int = 28) -> DataFrame:
    """Bring the stored summaries up to date and answer every window of ``span`` days from them."""
    return window_summaries(in_segments(refresh_summaries(daily_rpc, root), segments), span)
