"""Laws of the reports that no single SQL statement states: reshapes, samples, sketches, reruns."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
import shutil
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pushrpm import entrypoints
from pushrpm.plans import approx, charts, jobs, segment_report
from pushrpm.operators.ordering import with_storage_position
from pushrpm.sources import tables
from pushrpm.sources.schemas import DAILY_RPC
from tests.conftest import data_root


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def report(spark):
    return entrypoints.advertiser_rpm(spark, folder("sf0.01")).cache()


def test_series_unpivot_back_to_the_report(spark, report):
    wide = charts.receives_series(report).toPandas()
    labels = [c for c in wide.columns if c not in ("country", "platform", "date")]
    long = wide.melt(id_vars=["country", "platform", "date"], value_vars=labels).dropna()
    got = Counter((r.country, r.platform, r.date, r.variable, int(r.value)) for r in long.itertuples())
    want = Counter()
    for r in report.collect():
        label = "Total" if r.is_total else (r.advertiser if r.advertiser is not None else "(none)")
        if not r.is_total and label.lower() in ("country", "platform", "date", "total", "blended"):
            label += " (advertiser)"
        want[(r.country, r.platform, r.date, label, r.receives)] += 1
    assert got == want


def test_rpm_series_keeps_gaps_null(spark, report):
    wide = charts.rpm_series(report)
    assert wide.columns[-1] == "Blended"
    cells = wide.select(*[F.col(f"`{c}`") for c in wide.columns[3:]]).toPandas()
    assert cells.isna().values.any()


def test_text_tables_format_cells_and_put_the_total_last(spark, report):
    dates = segment_report.report_dates()
    table = charts.rpm_table(report, dates).toPandas()
    days = [d.isoformat() for d in dates]
    assert list(table.columns) == ["country", "platform", "row_pos", "advertiser", "is_total", *days]
    for (_, _), seg in table.groupby(["country", "platform"]):
        last = seg.sort_values("row_pos").iloc[-1]
        assert bool(last.is_total) and last.advertiser == "Blended"
        assert sorted(seg.row_pos) == list(range(1, len(seg) + 1))
    values = {(r.country, r.platform, r.advertiser if not r.is_total else "Blended", r.is_total,
               r.date.isoformat()): r.rpm for r in report.collect()}
    for r in table.itertuples():
        for day in days:
            cell = table.loc[r.Index, day]
            key = (r.country, r.platform, r.advertiser, r.is_total, day)
            assert cell == (f"${values[key]:.2f}" if key in values else "-")


def test_receives_table_uses_thousands_separators(spark, report):
    table = charts.receives_table(report, segment_report.report_dates())
    cells = [c for row in table.select(*[F.col(f"`{c}`") for c in table.columns[5:]]).collect()
             for c in row]
    assert any("," in c for c in cells)
    assert all(c == "-" or c.replace(",", "").isdigit() for c in cells)


def test_rpm_scale_grid_edges(spark):
    # Ranges chosen by hand to hit the exclusive stop: 5 * 1.1 is exactly 5.5, 25 * 1.1 is not.
    df = spark.createDataFrame(
        [("US", "Desktop", 0.3, False), ("US", "Desktop", 5.0, True),
         ("GB", "Mobile", 1.2, False), ("GB", "Mobile", 25.0, True)],
        "country string, platform string, rpm double, is_total boolean")
    ticks = {}
    for r in charts.rpm_scale(df).collect():
        ticks.setdefault(r.country, []).append(r.tick)
    assert sorted(ticks["US"]) == [i * 0.5 for i in range(11)]
    assert max(ticks["GB"]) == 27.5 and min(ticks["GB"]) == 1.0


def test_stratified_sample_is_an_exact_repeatable_sub_multiset(spark):
    data = folder("odd")
    activity = tables.user_metrics(spark, data)
    sample = entrypoints.stratified_activity_sample(spark, data)
    have, took = rows_of(activity), rows_of(sample)
    assert all(took[r] <= have[r] for r in took)
    key = [F.col("date"), F.lower(F.rtrim("advertiser"))]
    want = {(r[0], r[1]): min(20, r[2]) for r in activity.groupBy(*key).count().collect()}
    got = {(r[0], r[1]): r[2] for r in sample.groupBy(*key).count().collect()}
    assert got == want
    assert rows_of(entrypoints.stratified_activity_sample(spark, data)) == took


def test_stratified_sample_matches_one_global_ranking(spark):
    data = folder("odd")
    activity = tables.user_metrics(spark, data)
    cols = activity.columns
    score = F.xxhash64(F.lit(0), *cols)
    order = [score, *[F.col(c).asc_nulls_first() for c in cols]]
    group = Window.partitionBy("date", F.lower(F.rtrim("advertiser"))).orderBy(*order)
    brute = activity.withColumn("r", F.row_number().over(group)).where("r <= 20").select(*cols)
    want = rows_of(brute)
    for splits in (1, 7, 64):
        got = rows_of(approx.stratified_activity_sample(activity.repartition(splits), fan_in=4))
        assert got == want


def test_heavy_advertisers_meet_the_share_bounds(spark):
    data = folder("sf0.01")
    activity = tables.user_metrics(spark, data).where(F.col("advertiser").isNotNull())
    n = tables.user_metrics(spark, data).count()
    exact = {r[0]: r[1] for r in activity.groupBy(F.lower(F.rtrim("advertiser"))).count().collect()}
    found = {r.advertiser: r for r in entrypoints.approx_heavy_advertisers(spark, data).collect()}
    for adv, rows in exact.items():
        if rows >= 0.01 * n:
            assert adv in found
        if rows < 0.009 * n:
            assert adv not in found
    for adv, r in found.items():
        assert abs(r.rows - exact[adv]) <= 0.001 * n
        assert r.share == pytest.approx(r.rows / n)


def test_distinct_advertisers_close_to_exact(spark):
    data = folder("sf0.01")
    approx = {(r.date, r.country): r.advertisers
              for r in entrypoints.approx_distinct_advertisers(spark, data).collect()}
    activity = tables.user_metrics(spark, data)
    exact = (activity.groupBy("date", F.upper(F.rtrim("country")).alias("country"))
                     .agg(F.count_distinct(F.lower(F.rtrim("advertiser"))).alias("n")).collect())
    for r in exact:
        if r.n < 100:
            assert approx[(r.date, r.country)] == r.n
        else:
            assert abs(approx[(r.date, r.country)] - r.n) <= 0.05 * r.n


def _within_rank(values: list, got, q: float) -> bool:
    """Is ``got`` one of the values whose 1-based rank lies within 0.01 * n of q * n?"""
    ordered = sorted(values)
    n = len(ordered)
    return any(v == got and abs(rank - q * n) <= 0.01 * n
               for rank, v in enumerate(ordered, start=1))


def test_rpm_quantiles_within_rank_error(spark):
    data = folder("sf0.01")
    rows = segment_report.segment_rows(tables.daily_rpc(spark, data), tables.segments(spark, data))
    values = (rows.groupBy("country", "platform", "date", F.lower(F.rtrim("advertiser")))
                  .agg(F.coalesce(F.try_divide((1000 * F.sum("revenue")).cast("double"),
                                               F.sum("receives").cast("double")),
                                  F.lit(0.0)).alias("rpm"))
                  .groupBy("country", "platform").agg(F.collect_list("rpm").alias("v")).collect())
    exact = {(r.country, r.platform): r.v for r in values}
    for r in entrypoints.approx_rpm_quantiles(spark, data).collect():
        vals = exact[(r.country, r.platform)]
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(vals, got, q)


def test_receives_median_within_rank_error(spark):
    data = folder("odd")
    buckets = entrypoints.activity_buckets(spark, data)
    exact = {(r.country_bucket, r.age_bucket): r.v for r in
             buckets.groupBy("country_bucket", "age_bucket")
                    .agg(F.collect_list("receives").alias("v")).collect()}
    for r in entrypoints.approx_receives_median_by_cohort(spark, data).collect():
        vals = exact[(r.country, r.age_bucket)]
        assert r.n == len(vals)
        if vals:
            assert _within_rank(vals, r.median, 0.5)
        else:
            assert r.median is None


def test_staging_normalises_keys_and_replaces_on_rerun(spark, workdir):
    path = tables.table_path(folder("odd"), "daily_rpc")
    target = os.path.join(workdir, "staged")
    first = rows_of(jobs.stage_daily_rpc(spark, path, target))
    again = rows_of(jobs.stage_daily_rpc(spark, path, target))
    assert first == again
    assert sum(first.values()) == tables.daily_rpc(spark, folder("odd")).count()
    for r in first:
        if r[1] is not None:
            assert r[1] == r[1].upper() and not r[1].endswith(" ")


def test_segment_outputs_rerun_leaves_no_stale_segment(spark, workdir):
    rates = tables.daily_rpc(spark, folder("sf0.01"))
    segs = tables.segments(spark, folder("sf0.01"))
    root = os.path.join(workdir, "outputs")
    jobs.write_segment_outputs(rates, segs, root)
    fewer = segs.where(F.upper(F.rtrim("country")) != "GB")
    manifest = jobs.write_segment_outputs(rates, fewer, root)
    assert "GB" not in {r.country for r in manifest.collect()}
    stored = spark.read.parquet(os.path.join(root, "advertiser_rpm"))
    assert stored.where(F.col("country") == "GB").count() == 0


def test_backfill_rerun_replaces_only_its_days(spark, workdir):
    rates = tables.daily_rpc(spark, folder("sf0.01"))
    segs = tables.segments(spark, folder("sf0.01"))
    path = os.path.join(workdir, "backfill")
    full = rows_of(jobs.backfill_job(rates, segs, path, dt.date(2025, 9, 1), dt.date(2025, 9, 10)))
    jobs.backfill_job(rates, segs, path, dt.date(2025, 9, 5), dt.date(2025, 9, 6))
    stored = spark.read.parquet(path)
    assert stored.select("as_of").distinct().count() == 10
    assert rows_of(jobs.backfill_job(rates, segs, path, dt.date(2025, 9, 1), dt.date(2025, 9, 10))) == full


def test_history_refresh_merges_new_and_restated_days(spark, workdir):
    rates = tables.daily_rpc(spark, folder("sf0.01"))
    root, fresh = os.path.join(workdir, "history"), os.path.join(workdir, "fresh")
    restated = dt.date(2025, 9, 5)
    early = rates.where((F.col("date") < dt.date(2025, 9, 10))
                        & ((F.col("date") != restated) | (F.col("country") == "US")))
    jobs.incremental_history_refresh(early, root)
    untouched = set(glob.glob(f"{root}/history/date=2025-09-04/*"))
    merged = rows_of(jobs.incremental_history_refresh(rates, root))
    assert merged == rows_of(jobs.incremental_history_refresh(rates, fresh))
    assert set(glob.glob(f"{root}/history/date=2025-09-04/*")) == untouched
    assert rows_of(jobs.incremental_history_refresh(rates, root)) == merged


def test_streaming_dedup_emits_each_row_once(spark, workdir):
    data = folder("odd")
    out = entrypoints.streaming_activity_dedup(spark, data)
    distinct = rows_of(tables.user_metrics(spark, data).distinct())
    assert rows_of(out) == distinct


# Hand-built rows for the rules that fail without an error.
EDGE_ROWS = [
    # A hidden advertiser: its own RPM is negative, yet it counts in the Blended total.
    (dt.date(2025, 10, 10), "US", "Desktop", "Refundco", 1000, Decimal("-1.0000"), None),
    (dt.date(2025, 10, 10), "us ", "desktop", "Acme", 1000, Decimal("3.0000"), None),
    # An advertiser literally named Blended stays a detail row.
    (dt.date(2025, 10, 10), "US", "Desktop", "Blended", 500, Decimal("1.0000"), None),
    # A NULL advertiser is its own group.
    (dt.date(2025, 10, 10), "US", "Desktop", None, 100, Decimal("0.5000"), None),
    # A tiny RPM is kept and shows as 0.0.
    (dt.date(2025, 10, 11), "US", "Desktop", "Tinyco", 1_000_000, Decimal("0.0010"), None),
    # Outside the window (as_of itself).
    (dt.date(2025, 10, 15), "US", "Desktop", "Acme", 1000, Decimal("9.0000"), None),
]


def test_segment_report_edge_rows(spark):
    rates = spark.createDataFrame(EDGE_ROWS, DAILY_RPC)
    segs = spark.createDataFrame([("US", "Desktop")], "country string, platform string")
    got = {(r.date.day, r.advertiser, r.is_total): (r.receives, r.rpm)
           for r in segment_report.advertiser_rpm(rates, segs).collect()}
    assert got == {
        (10, "Acme", False): (1000, 3.0),
        (10, "Blended", False): (500, 2.0),
        (10, None, False): (100, 5.0),
        (10, "Blended", True): (2600, 1.35),
        (11, "Tinyco", False): (1_000_000, 0.0),
        (11, "Blended", True): (1_000_000, 0.0),
    }


def test_no_python_udf_and_pushed_date_filter(spark):
    data = folder("sf0.01")
    for name in ("advertiser_rpm", "age_cohort_rpm", "priced_activity", "rate_gaps"):
        plan = getattr(entrypoints, name)(spark, data)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Another as_of than the cached report, so the plan is built from the scans.
    report = segment_report.advertiser_rpm(tables.daily_rpc(spark, data), tables.segments(spark, data),
                                           as_of=dt.date(2025, 10, 1))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan
    assert plan.count("FileScan parquet") == 2


def _stored_rows(data: str, table: str) -> list[dict]:
    """The table's rows in file order, read without Spark."""
    return pq.read_table(tables.table_path(data, table)).to_pylist()


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_late_arrivals_match_a_scan_in_file_order(spark, name):
    data = folder(name)
    want = {}
    for source in ("user_metrics", "daily_rpc"):
        latest = None
        for row in _stored_rows(data, source):
            d = row["date"]
            rows, late = want.get((source, d), (0, 0))
            is_late = d is not None and latest is not None and latest > d
            want[(source, d)] = (rows + 1, late + int(is_late))
            if d is not None and (latest is None or d > latest):
                latest = d
    got = {(r.source, r.date): (r.rows, r.late_rows)
           for r in entrypoints.late_arrivals(spark, data).collect()}
    assert got == want


def _platform(p):
    p = p.rstrip(" ")
    return p[:1].upper() + p[1:].lower()


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_rate_upsert_keeps_the_last_stored_row_per_key(spark, name):
    data = folder(name)
    want = {}
    for row in _stored_rows(data, "daily_rpc"):
        key = (row["date"],
               None if row["country"] is None else row["country"].rstrip(" ").upper(),
               None if row["platform"] is None else _platform(row["platform"]),
               None if row["advertiser"] is None else row["advertiser"].rstrip(" ").lower())
        count = want.get(key, (None, 0))[1]
        adv = None if row["advertiser"] is None else row["advertiser"].rstrip(" ")
        want[key] = ((adv, row["receives"], row["revenue"], row["rpc"]), count + 1)
    got = {(r.date, r.country, r.platform, None if r.advertiser is None else r.advertiser.lower()):
           ((r.advertiser, r.receives, r.revenue, r.rpc), r.deliveries)
           for r in entrypoints.rate_upsert(spark, data).collect()}
    assert got == want


def test_storage_position_ignores_how_the_scan_is_split(spark):
    path = tables.table_path(folder("sf0.01"), "user_metrics")
    positions = []
    for max_bytes in ("128MB", "64KB"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        try:
            df = spark.read.schema(tables.TABLE_SCHEMAS["user_metrics"]).parquet(path)
            positions.append(sorted((r.pos, r.date, r.receives)
                                    for r in with_storage_position(df).collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert positions[0] == positions[1]
    assert [p[0].row_index for p in positions[0]] == list(range(len(positions[0])))
