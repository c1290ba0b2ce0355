"""Reports that keep progress: a feed that grows between runs gives what one run over all of it gives."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushrpm import entrypoints
from pushrpm.plans import jobs, trends
from pushrpm.sources import tables
from pushrpm.sources.jdbc import date_predicates
from pushrpm.sources.schemas import ACTIVITY_DELIVERIES, RATE_DELIVERIES
from pushrpm.streaming.pricing import priced

STREAMS = [entrypoints.streaming_activity_totals, entrypoints.streaming_cohort_rpm,
           entrypoints.streaming_blended_rpm, entrypoints.streaming_unpriced_counts,
           entrypoints.streaming_activity_dedup]


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_streams_continue_where_the_last_run_stopped(spark, odd_dir, workdir):
    def deliver(part: int) -> None:
        for table in ("daily_rpc", "user_metrics"):
            rows = spark.read.parquet(f"{odd_dir}/{table}.parquet")
            half = F.pmod(F.xxhash64(F.col("receives"), F.col("advertiser")), F.lit(2)) == part
            rows.where(half).write.mode("append").parquet(f"{workdir}/{table}.parquet")

    spark.read.parquet(f"{odd_dir}/segments.parquet").write.parquet(f"{workdir}/segments.parquet")
    deliver(0)
    first = [rows_of(stream(spark, workdir)) for stream in STREAMS]
    # The second delivery has rates for activity of the first one.
    deliver(1)
    for stream, before in zip(STREAMS, first, strict=True):
        after = rows_of(stream(spark, workdir))
        assert after != before
        assert after == rows_of(stream(spark, odd_dir)), stream.__name__
    assert rows_of(entrypoints.streaming_cohort_rpm(spark, workdir)) == rows_of(
        entrypoints.cohort_rpm_history(spark, odd_dir))


def test_repeated_rows_of_later_batches_are_dropped(spark, odd_dir, workdir):
    rows = spark.read.parquet(f"{odd_dir}/user_metrics.parquet")
    for _ in range(2):
        rows.write.mode("append").parquet(f"{workdir}/user_metrics.parquet")
        found = entrypoints.streaming_activity_dedup(spark, workdir)
        assert rows_of(found) == rows_of(rows.distinct())


@pytest.mark.parametrize("report", [*STREAMS, entrypoints.incremental_history_refresh, entrypoints.rate_load_job])
def test_a_replaced_file_is_read_anew(spark, odd_dir, workdir, report):
    for table in ("daily_rpc", "user_metrics", "segments", "rate_deliveries"):
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        pq.write_table(rows.slice(0, rows.num_rows // 2 if table != "segments" else None), f"{workdir}/{table}.parquet")
    report(spark, workdir)
    for table in ("daily_rpc", "user_metrics", "rate_deliveries"):
        pq.write_table(pq.read_table(f"{odd_dir}/{table}.parquet"), f"{workdir}/{table}.parquet")
    assert rows_of(report(spark, workdir)) == rows_of(report(spark, odd_dir))


def test_history_is_the_same_for_any_portions_of_the_feed(spark, odd_dir, workdir):
    feed = tables.daily_rpc(spark, odd_dir)
    whole = rows_of(jobs.incremental_history_refresh(feed, f"{workdir}/whole"))
    for part in (0, 1, 0, 2):
        some = feed.where(F.pmod(F.xxhash64("receives", "advertiser"), F.lit(3)) == part)
        found = jobs.incremental_history_refresh(some, f"{workdir}/portions")
    assert rows_of(found) == whole
    assert rows_of(jobs.incremental_history_refresh(feed, f"{workdir}/portions")) == whole


def test_database_ranges_use_plain_dates():
    assert date_predicates("date", "2025-08-01", "2025-08-03", 2) == [
        "date >= '2025-08-01' AND date <= '2025-08-02'", "date >= '2025-08-03' AND date <= '2025-08-03'"]


@pytest.mark.parametrize("last_week, expected", [(0, [("ACME", 5, dt.date(2025, 10, 3))]), (1, [])])
def test_lapsed_advertisers_are_named_from_the_whole_table(spark, last_week, expected):
    rates = spark.createDataFrame(
        [(dt.date(2025, 8, 1), "ACME", 9), (dt.date(2025, 10, 3), "acme ", 5), (dt.date(2025, 10, 5), "acme", 0),
         (dt.date(2025, 10, 9), "Acme", last_week)], "date date, advertiser string, receives long")
    assert [tuple(r) for r in trends.lapsed_advertisers(rates, "2025-10-15").collect()] == expected


def test_late_pricing_is_the_same_for_any_split_of_the_loads(spark, odd_dir, workdir):
    feeds = {"activity_deliveries": tables.activity_deliveries(spark, odd_dir),
             "rate_deliveries": tables.rate_deliveries(spark, odd_dir)}
    # Up to when each feed has arrived at a run: now the rates are behind, now the activity.
    runs = [("2000-01-01", "2000-01-01"), ("2025-10-01", "2025-09-20"), ("2025-10-02", "2025-10-20"),
            ("2026-02-01", "2025-10-20"), ("2026-02-01", "2025-11-25"), ("2026-02-01", "2026-02-01")]
    for before, now in pairwise(runs):
        for (table, rows), since, until in zip(feeds.items(), before, now, strict=True):
            arrived = rows.where(F.col("loaded_at").between(F.lit(since).cast("timestamp_ntz"), F.lit(until).cast("timestamp_ntz")))
            arrived.write.mode("append").parquet(f"{workdir}/{table}.parquet")
        found = entrypoints.streaming_late_pricing(spark, workdir)
        assert found.count() == spark.read.parquet(f"{workdir}/activity_deliveries.parquet").count()
    assert rows_of(found) == rows_of(entrypoints.streaming_late_pricing(spark, odd_dir))
    assert {r.status for r in found.select("status").distinct().collect()} == {"direct", "waited", "expired"}


def test_pricing_does_not_sort_activity(spark):
    moment, day = dt.datetime(2025, 8, 2, 5), dt.date(2025, 8, 1)
    activity = spark.createDataFrame([(moment, day, "us", "Mobile", "Acme ", 30, 2, 5)], ACTIVITY_DELIVERIES)
    rates = spark.createDataFrame(
        [(moment + dt.timedelta(days=1), day, "US", "mobile", "acme", 5, Decimal(1), Decimal("0.5"))], RATE_DELIVERIES)
    found = priced(activity, rates, 7)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert [(r.status, r.revenue) for r in found.collect()] == [("waited", Decimal(1))]
