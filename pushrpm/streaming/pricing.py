"""Streamed activity priced once and for good, with clicks that wait for a late rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushrpm.functions.keys import advertiser_key, country_key, platform_key
from pushrpm.plans.deliveries import last_rate, next_rate, rates_by_key
from pushrpm.sources.schemas import ACTIVITY_DELIVERIES, RATE_DELIVERIES
from pushrpm.sources.versions import stored_rows
from pushrpm.streaming.sinks import BATCH_COLUMN, changelog_writer, run_to_changelog

IS_RATE = "is_rate"
PRICED = T.StructType([
    *ACTIVITY_DELIVERIES.fields, T.StructField("rpc", T.DecimalType(19, 4)),
    T.StructField("revenue", T.DecimalType(38, 4)), T.StructField("status", T.StringType()),
    T.StructField("settled_at", T.TimestampNTZType())])
BATCH = T.StructField(BATCH_COLUMN, T.LongType())


def priced(activity: DataFrame, rates: DataFrame, max_wait_days: int) -> DataFrame:
    """Each activity row at the last rate loaded before it, else at the next one within the wait, else expired.

    A task looks its rows up in a table of its share of the rates, so that activity is not sorted.
    """
    keys = {"k_country": country_key("country"), "k_platform": platform_key("platform"),
            "k_advertiser": advertiser_key("advertiser")}
    by_key = rates_by_key(rates.where("rpc IS NOT NULL")).select(
        "date", *(F.col(k[2:]).alias(k) for k in keys), "rates")
    loaded = F.col("loaded_at")
    found = (activity.withColumns(keys).join(by_key.hint("shuffle_hash"), ["date", *keys], "left")
             .withColumn("direct", last_rate(loaded))
             .withColumn("later", next_rate(loaded, loaded + F.make_dt_interval(F.lit(max_wait_days)))))
    rpc = F.coalesce("direct.rpc", "later.rpc")
    status = F.when(F.col("direct").isNotNull(), "direct").when(F.col("later").isNotNull(), "waited").otherwise("expired")
    return found.select(
        *ACTIVITY_DELIVERIES.fieldNames(), rpc.alias("rpc"), (F.col("clicks") * rpc).cast("decimal(38,4)").alias("revenue"),
        status.alias("status"),
        F.when(F.col("direct").isNotNull(), loaded).otherwise(F.col("later.loaded_at")).alias("settled_at"))


def run_late_pricing(activity: DataFrame, rates: DataFrame, root: str, checkpoint: str, max_wait_days: int = 7
                     ) -> DataFrame:
    """Price the activity streamed so far, and return every row of it with its price.

    Both feeds go through one query, each in order of ``loaded_at``; one may be
    ahead of the other. A row is settled once the rates that decide on it are
    in: all up to its own load, then the first one after it, or all of the wait.
    Until then it is kept in ``waiting``, which each batch writes anew with what
    is still open. Settled rows never change. Each batch writes folders of its
    own, so a batch that is repeated after a stop replaces what it wrote.

    Rows that still wait are returned as they stand: expired, unless a rate that
    is already in prices them.
    """
    spark = activity.sparkSession
    rate_log = T.StructType([*RATE_DELIVERIES.fields, BATCH])

    def settle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new_rates = batch.where(IS_RATE).select(*RATE_DELIVERIES.fieldNames())
        changelog_writer(f"{root}/rates")(new_rates, batch_id)
        known = stored_rows(spark, f"{root}/rates", rate_log).where(F.col(BATCH_COLUMN) <= batch_id)
        rates_until = known.agg(F.max("loaded_at")).first()[0]
        open_rows = _waiting(spark, root, batch_id - 1).unionByName(
            batch.where(~F.col(IS_RATE)).select(*ACTIVITY_DELIVERIES.fieldNames()))
        until = F.lit(rates_until).cast("timestamp_ntz")
        deadline = F.col("loaded_at") + F.make_dt_interval(F.lit(max_wait_days))
        decided = F.coalesce((F.col("loaded_at") <= until) & ((F.col("status") != "expired") | (deadline <= until)),
                             F.lit(False))
        found = priced(open_rows, known, max_wait_days).withColumn("settled", decided)
        # ``settled`` is a plain column: to split files by it, each task would have to sort its rows.
        changelog_writer(f"{root}/priced")(found, batch_id)
        batch.unpersist()

    feeds = activity.withColumn(IS_RATE, F.lit(False)).unionByName(
        rates.withColumn(IS_RATE, F.lit(True)), allowMissingColumns=True)
    run_to_changelog(feeds, root, checkpoint, "append", write=settle)
    rows = _priced_rows(spark, root)
    last = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    return rows.where(F.col("settled") | (F.col(BATCH_COLUMN) == last)).select(*PRICED.fieldNames())


def _priced_rows(spark: SparkSession, root: str) -> DataFrame:
    return stored_rows(spark, f"{root}/priced", T.StructType([*PRICED.fields, BATCH, T.StructField("settled", T.BooleanType())]))


def _waiting(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The activity rows that a batch left open."""
    return (_priced_rows(spark, root).where(~F.col("settled") & (F.col(BATCH_COLUMN) == batch_id))
            .select(*ACTIVITY_DELIVERIES.fieldNames()))
