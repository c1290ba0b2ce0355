"""Batch jobs: staging, exports, segment outputs, the daily run, history and upserts.

Every job writes with overwrite semantics to a fixed location per output, so a
rerun (also after a failure part way) replaces what an earlier run wrote
instead of adding to it. Jobs return what they wrote, read back from storage:
this both proves the round trip and cuts the lineage, so later steps do not
recompute the report if an executor is lost.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushrpm.config import DEFAULT_AS_OF
from pushrpm.functions.dates import as_date, in_window
from pushrpm.functions.keys import advertiser_key, country_key, display_name, platform_key
from pushrpm.functions.measures import per_mille, round_cents
from pushrpm.operators.ordering import with_storage_position
from pushrpm.plans import charts
from pushrpm.plans.cohort_report import age_cohort_rpm
from pushrpm.plans.quality import quarantined_rate_rows, rate_key_validation
from pushrpm.plans.segment_report import advertiser_rpm, backfill_segment_report, report_dates
from pushrpm.session import checkpoint_root
from pushrpm.sources.files import (
    read_by_segment,
    read_csv,
    read_parquet_by_dates,
    write_by_segment,
    write_csv,
    write_partitions,
)
from pushrpm.sources.schemas import DAILY_RPC, USER_METRICS
from pushrpm.sources.versions import DayTables

T_ = TypeVar("T_")

COHORT_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("platform", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("advertiser", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("receives", T.LongType()),
    T.StructField("rpm", T.DoubleType()),
    T.StructField("age_bucket", T.StringType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("output", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("rows", T.LongType()),
])


# Staging ---------------------------------------------------------------------

def normalise_feed_keys(df: DataFrame) -> DataFrame:
    """Country upper case, platform capitalised, advertiser right-trimmed (case kept)."""
    return (df.withColumn("country", country_key("country"))
              .withColumn("platform", platform_key("platform"))
              .withColumn("advertiser", F.rtrim("advertiser")))


def stage_table(spark: SparkSession, source_path: str, schema: T.StructType, target: str,
                lo=None, hi=None, n: int | None = None) -> DataFrame:
    """Load a feed with its declared schema into a date-partitioned staging table.

    The source is validated against the schema (a mismatching file is
    rejected), dealt to tasks by date, normalised and written with
    ``partitionBy("date")``; the table is replaced on every run. Returns the
    staged rows read back.
    """
    rows = normalise_feed_keys(read_parquet_by_dates(spark, source_path, schema, lo, hi, n))
    rows.write.mode("overwrite").partitionBy("date").parquet(target)
    staged = spark.read.schema(T.StructType(
        [f for f in schema.fields if f.name != "date"] + [T.StructField("date", T.DateType())]
    )).parquet(target)
    return staged.select(*[f.name for f in schema.fields])


def stage_daily_rpc(spark: SparkSession, source_path: str, target: str, lo=None, hi=None,
                    n: int | None = None) -> DataFrame:
    return stage_table(spark, source_path, DAILY_RPC, target, lo, hi, n)


def stage_user_metrics(spark: SparkSession, source_path: str, target: str, lo=None, hi=None,
                       n: int | None = None) -> DataFrame:
    return stage_table(spark, source_path, USER_METRICS, target, lo, hi, n)


# Exports ---------------------------------------------------------------------

def export_cohort_report(user_metrics: DataFrame, daily_rpc: DataFrame, path: str,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the age-cohort report as a CSV folder with a header; return it read back."""
    report = age_cohort_rpm(user_metrics, daily_rpc, as_of).select(*COHORT_SCHEMA.fieldNames())
    write_csv(report, path)
    return read_csv(report.sparkSession, path, COHORT_SCHEMA)


def _manifest(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return (df.groupBy("country", "platform").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("output"), "country", "platform", "rows"))


def _write_segment_dataset(df: DataFrame, path: str) -> DataFrame:
    write_by_segment(df, path)
    return read_by_segment(df.sparkSession, path, df.schema)


def run_concurrently(steps: dict[str, Callable[[], T_]]) -> dict[str, T_]:
    """Run independent driver-side steps, each submitting its own Spark jobs, at once.

    The chart outputs are small next to the scans behind them, so one at a
    time each would occupy a few task slots of the cluster; submitted
    together, their jobs share it. Once every step has ended, the failure of
    the first failed step (in ``steps`` order) is raised.
    """
    if len(steps) <= 1:
        return {k: f() for k, f in steps.items()}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {k: pool.submit(f) for k, f in steps.items()}
        return {k: f.result() for k, f in futures.items()}


def _write_outputs(builders: dict[str, Callable[[], DataFrame]], root: str) -> dict[str, DataFrame]:
    """Build and write each output under ``root/<name>`` concurrently; return them read back."""
    return run_concurrently({
        name: (lambda name=name, build=build: _write_segment_dataset(build(), f"{root}/{name}"))
        for name, build in builders.items()
    })


def write_segment_outputs(daily_rpc: DataFrame, segments: DataFrame, root: str,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the report, both text tables and the tick scale, one dataset each.

    Each dataset is partitioned by segment and fully replaced. The report is
    written first and read back; the other outputs are derived from the
    stored copy. Returns one manifest row per output and segment partition,
    counted from the stored data.
    """
    spark = daily_rpc.sparkSession
    report = _write_segment_dataset(advertiser_rpm(daily_rpc, segments, as_of), f"{root}/advertiser_rpm")
    dates = report_dates(as_of)
    outputs = {"advertiser_rpm": report, **_write_outputs({
        "receives_table": lambda: charts.receives_table(report, dates),
        "rpm_table": lambda: charts.rpm_table(report, dates),
        "rpm_scale": lambda: charts.rpm_scale(report),
    }, root)}
    return reduce(DataFrame.unionByName, [_manifest(spark, k, v) for k, v in outputs.items()])


def segment_report_job(daily_rpc: DataFrame, segments: DataFrame, root: str,
                       as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """The daily segment report and its chart outputs.

    Writes the report and the receives and RPM series, text tables and tick
    scale, each partitioned by segment and replaced on every run. Returns
    the report (read back) and the manifest of chart outputs.
    """
    spark = daily_rpc.sparkSession
    report, labels = charts.report_and_labels(daily_rpc, segments, as_of)
    report, dates = _write_segment_dataset(report, f"{root}/advertiser_rpm"), report_dates(as_of)
    written = _write_outputs({
        "receives_series": lambda: charts.receives_series(report, labels),
        "rpm_series": lambda: charts.rpm_series(report, labels),
        "receives_table": lambda: charts.receives_table(report, dates),
        "rpm_table": lambda: charts.rpm_table(report, dates),
        "rpm_scale": lambda: charts.rpm_scale(report),
    }, root)
    manifest = reduce(DataFrame.unionByName, [_manifest(spark, k, v) for k, v in written.items()])
    return report, manifest


def age_cohort_export_job(user_metrics: DataFrame, daily_rpc: DataFrame, root: str,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """The weekly age-cohort export, written under ``root/cohort_export``."""
    return export_cohort_report(user_metrics, daily_rpc, f"{root}/cohort_export", as_of)


def daily_report_run(daily_rpc: DataFrame, user_metrics: DataFrame, segments: DataFrame,
                     root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One daily run: both reports for one as_of, every output, then the manifest.

    ``as_of`` is fixed once and passed to every step. Each output is replaced
    as a whole, and the manifest is written last from the stored outputs, so a
    run restarted after a stop ends with the same outputs and manifest as an
    uninterrupted one.
    """
    as_of = as_date(as_of)
    spark = daily_rpc.sparkSession
    done = run_concurrently({
        "segments": lambda: segment_report_job(daily_rpc, segments, root, as_of),
        "cohort": lambda: age_cohort_export_job(user_metrics, daily_rpc, root, as_of),
    })
    (_, chart_manifest), cohort = done["segments"], done["cohort"]
    cohort_row = cohort.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("cohort_export").alias("output"), F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("platform"), "rows")
    manifest = chart_manifest.unionByName(cohort_row)
    path = f"{root}/manifest"
    manifest.write.mode("overwrite").parquet(path)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def backfill_job(daily_rpc: DataFrame, segments: DataFrame, path: str,
                 first=_dt.date(2025, 8, 10), last=_dt.date(2025, 11, 1)) -> DataFrame:
    """Write the backfilled report partitioned by as_of, replacing only those as_of days."""
    rows = backfill_segment_report(daily_rpc, segments, first, last)
    spark = daily_rpc.sparkSession
    # A row of NULLs per day makes sure that a day whose report is now empty is replaced too.
    days = spark.range(1).select(F.explode(F.sequence(F.lit(as_date(first)), F.lit(as_date(last)))).alias("as_of"))
    write_partitions(rows.unionByName(days, allowMissingColumns=True), path, "as_of")
    stored = spark.read.schema(T.StructType(
        [f for f in rows.schema.fields if f.name != "as_of"] + [T.StructField("as_of", T.DateType())]
    )).parquet(path)
    return stored.where(in_window("as_of", first, last)).where(F.col("date").isNotNull()).select(*rows.columns)


# Current rates and history ---------------------------------------------------

def rate_upsert(daily_rpc: DataFrame, order: str | None = None) -> DataFrame:
    """One current rate row per key; a later delivery of a key replaces earlier ones.

    Key: date and the normalised country, platform and advertiser (advertiser
    compared ignoring case). Delivery order is ``order`` if given, else
    storage order (file, then row within the file). The winner per key is
    picked with ``max_by`` in an aggregation, which combines partially
    before the shuffle, so a key delivered very often sends one row per task.
    """
    if order is None:
        daily_rpc, order = with_storage_position(daily_rpc, "_stored"), "_stored"
    pos = F.col(order)
    keyed = daily_rpc.select(
        "date", country_key("country").alias("country"), platform_key("platform").alias("platform"),
        advertiser_key("advertiser").alias("adv_key"), F.rtrim("advertiser").alias("advertiser"),
        "receives", "revenue", "rpc", pos.alias("delivery"))
    latest = keyed.groupBy("date", "country", "platform", "adv_key").agg(
        F.max_by(F.struct("advertiser", "receives", "revenue", "rpc"), "delivery").alias("row"),
        F.count(F.lit(1)).alias("deliveries"))
    return latest.select("date", "country", "platform", "row.advertiser", "row.receives",
                         "row.revenue", "row.rpc", "deliveries")


HISTORY_KEYS = ["date", "country", "platform", "adv_key"]


def history_rows(raw: DataFrame) -> DataFrame:
    """Daily receives, revenue and RPM per normalised key from raw feed rows."""
    keyed = raw.select("date", country_key("country").alias("country"),
                       platform_key("platform").alias("platform"),
                       advertiser_key("advertiser").alias("adv_key"), "advertiser",
                       "receives", "revenue")
    out = keyed.groupBy(*HISTORY_KEYS).agg(display_name("advertiser").alias("advertiser"),
                                           F.sum("receives").alias("receives"),
                                           F.sum("revenue").alias("revenue"))
    return out.select("date", "country", "platform", "advertiser", "receives", "revenue",
                      round_cents(per_mille("revenue", "receives")).alias("rpm"))


FEED_ROWS = T.StructType([*DAILY_RPC.fields, T.StructField("file", T.StringType()), T.StructField("row", T.LongType())])
RPM_HISTORY = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("country", T.StringType()),
    T.StructField("platform", T.StringType()), T.StructField("advertiser", T.StringType()),
    T.StructField("receives", T.LongType()), T.StructField("revenue", T.DecimalType(29, 4)),
    T.StructField("rpm", T.DoubleType())])
MERGED_DAYS = T.StructType([T.StructField("date", T.DateType()), T.StructField("rows", T.LongType()),
                            T.StructField("checksum", T.DecimalType(30, 0))])


def incremental_history_refresh(daily_rpc: DataFrame, root: str) -> DataFrame:
    """Merge the feed's rows into the history under ``root`` and return the history.

    ``daily_rpc`` is read straight from Parquet, as a whole or in any portions.
    A row is known by its file and its place there, so it counts once however
    often it is passed in, while equal rows each count. Days whose rows are as
    they were at the last run are left alone, the others are merged by row and
    summed anew. All tables change at once, so a refresh that was stopped is
    repeated.
    """
    tables = DayTables(daily_rpc.sparkSession, root)
    checkpoint_root(tables.spark)
    feed = daily_rpc.select(*DAILY_RPC.fieldNames(), F.col("_metadata.file_path").alias("file"),
                            F.col("_metadata.row_index").alias("row"))
    checksum = F.sum(F.xxhash64(*FEED_ROWS.fieldNames()).cast("decimal(20,0)"))
    now = feed.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), checksum.alias("checksum"))
    # Fixed before anything is written: these are the digests of the rows merged below.
    changed = now.join(tables.read("merged", MERGED_DAYS), now.columns, "left_anti").checkpoint()
    if not changed.isEmpty():
        days = changed.select("date")
        rows = (feed.join(days, "date", "left_semi")
                .unionByName(tables.read("rows", FEED_ROWS).join(days, "date", "left_semi"))
                .dropDuplicates(["date", "file", "row"]))
        tables.write("history", days, history_rows(tables.write("rows", days, rows)))
        tables.write("merged", days, changed)
        tables.commit()
    return tables.read("history", RPM_HISTORY)


# Validation outputs ------------------------------------------------------------

REASON_COUNTS_SCHEMA = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def _write_reason_counts(rows: DataFrame, path: str) -> None:
    (rows.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(path))


def split_validated(checked: DataFrame, root: str) -> DataFrame:
    """Store validated rows as a clean and a quarantine table in one pass.

    ``checked`` holds the input columns plus ``reason`` (NULL when clean).
    Rows are written once, partitioned by ``status``: ``root/rows/status=clean``
    is the clean table, ``root/rows/status=quarantine`` the quarantine with
    each row's reason. The row count per reason, read from the stored rows,
    goes to ``root/reason_counts``. Returns every stored row with its reason,
    so clean and quarantined rows together are exactly the input rows.
    """
    spark = checked.sparkSession
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    (checked.withColumn("status", status)
            .write.mode("overwrite").partitionBy("status").parquet(f"{root}/rows"))
    stored = spark.read.schema(
        T.StructType(list(checked.schema.fields) + [T.StructField("status", T.StringType())])
    ).parquet(f"{root}/rows")
    _write_reason_counts(stored, f"{root}/reason_counts")
    return stored.select(*checked.columns)


def reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REASON_COUNTS_SCHEMA).parquet(f"{root}/reason_counts")


def quarantine_rate_keys(daily_rpc: DataFrame, root: str) -> DataFrame:
    """Quarantine the raw rate rows whose key breaks the grain, and report the keys.

    The offending raw rows, with their key's reason, go to ``root/quarantine``;
    the per-key report to ``root/keys`` and the raw row count per reason to
    ``root/reason_counts``. Returns the per-key report read back.
    """
    spark = daily_rpc.sparkSession
    keys = rate_key_validation(daily_rpc)
    keys.write.mode("overwrite").parquet(f"{root}/keys")
    quarantined_rate_rows(daily_rpc).write.mode("overwrite").parquet(f"{root}/quarantine")
    _write_reason_counts(spark.read.parquet(f"{root}/quarantine"), f"{root}/reason_counts")
    return spark.read.schema(keys.schema).parquet(f"{root}/keys")
