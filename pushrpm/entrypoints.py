"""Runnable reports: one function per report, taking a session and a table folder.

Each function reads ``daily_rpc``, ``user_metrics`` and ``segments`` from
``data_dir`` (a folder of ``<table>.parquet`` tables) with their declared
schemas and returns the report as a DataFrame with the report's default
parameters. Jobs that write outputs write under :func:`pushrpm.session.output_root`
and return what they wrote, read back from storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pushrpm.config import DEFAULT_AS_OF
from pushrpm.plans import approx, charts, cohort_report, cohort_value, correlation, coverage, deliveries, jobs, level_shifts
from pushrpm.plans import master_names, models, prospects, quality, refresh, summaries, trends
from pushrpm.plans import segment_report
from pushrpm.operators.keys import segment_list as _segment_list
from pushrpm.session import output_root
from pushrpm.sources import tables
from pushrpm.sources.files import read_parquet_by_dates
from pushrpm.sources.schemas import ACTIVITY_DELIVERIES, DAILY_RPC, RATE_DELIVERIES, USER_METRICS
from pushrpm.streaming import reports as streams
from pushrpm.streaming.pricing import run_late_pricing
from pushrpm.streaming.sinks import read_feed_stream


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.daily_rpc(spark, data_dir)


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.user_metrics(spark, data_dir)


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.segments(spark, data_dir)


# Segment report and its reshapes ---------------------------------------------

def advertiser_rpm(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_report.advertiser_rpm(_rates(spark, data_dir), _segments(spark, data_dir))


def single_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_report.single_segment_report(_rates(spark, data_dir))


def advertiser_rpm_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_report.advertiser_rpm_all_countries(_rates(spark, data_dir))


def advertiser_rpm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_report.advertiser_rpm_history(_rates(spark, data_dir), _segments(spark, data_dir))


def backfill_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.backfill_job(_rates(spark, data_dir), _segments(spark, data_dir),
                             f"{output_root(spark)}/segment_report_backfill")


def segment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment_list(_segments(spark, data_dir))


def series_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.series_labels(_rates(spark, data_dir), _segments(spark, data_dir))


def receives_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.receives_series(*charts.report_and_labels(_rates(spark, data_dir), _segments(spark, data_dir)))


def rpm_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.rpm_series(*charts.report_and_labels(_rates(spark, data_dir), _segments(spark, data_dir)))


def receives_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.receives_table(advertiser_rpm(spark, data_dir), segment_report.report_dates())


def rpm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.rpm_table(advertiser_rpm(spark, data_dir), segment_report.report_dates())


def rpm_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.rpm_scale(advertiser_rpm(spark, data_dir))


# Age-cohort report -------------------------------------------------------------

def age_cohort_rpm(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_report.age_cohort_rpm(_activity(spark, data_dir), _rates(spark, data_dir))


def cohort_rpm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_report.cohort_rpm_history(_activity(spark, data_dir), _rates(spark, data_dir))


def cohort_rpm_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_report.cohort_rpm_rollup(_activity(spark, data_dir), _rates(spark, data_dir))


def activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_report.activity_buckets(_activity(spark, data_dir))


def priced_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_report.priced_activity(_activity(spark, data_dir), _rates(spark, data_dir))


def reported_revenue_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_value.reported_revenue_by_cohort(_rates(spark, data_dir), _activity(spark, data_dir))


def subscriber_value_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_value.subscriber_value_projection(_activity(spark, data_dir), _rates(spark, data_dir))


def cohort_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_report.cohort_mix(_activity(spark, data_dir))


def click_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_report.click_rate_by_cohort(_activity(spark, data_dir))


def rate_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_report.rate_carry_forward(_activity(spark, data_dir), _rates(spark, data_dir))


# Coverage and reconciliation ---------------------------------------------------

def unpriced_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.unpriced_activity(_activity(spark, data_dir), _rates(spark, data_dir))


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.rate_coverage(_activity(spark, data_dir), _rates(spark, data_dir))


def segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.segment_coverage(_rates(spark, data_dir), _segments(spark, data_dir))


def hidden_receives(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.hidden_receives(_rates(spark, data_dir), _segments(spark, data_dir))


def zero_denominator_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.zero_denominator_days(_rates(spark, data_dir))


def rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.rate_gaps(_rates(spark, data_dir), _activity(spark, data_dir))


def receives_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.receives_reconciliation(_rates(spark, data_dir), _activity(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.revenue_reconciliation(_rates(spark, data_dir), _activity(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.late_arrivals(_activity(spark, data_dir), _rates(spark, data_dir))


# Data quality --------------------------------------------------------------------

def duplicate_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_activity_rows(_activity(spark, data_dir))


def duplicate_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rate_rows(_rates(spark, data_dir))


def activity_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.activity_quality_report(_activity(spark, data_dir))


def rate_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rate_quality_report(_rates(spark, data_dir))


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_spelling_variants(_rates(spark, data_dir), _activity(spark, data_dir))


def reserved_advertiser_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reserved_advertiser_names(_rates(spark, data_dir), _activity(spark, data_dir))


def conflicting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_rates(_rates(spark, data_dir))


def rate_key_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.quarantine_rate_keys(_rates(spark, data_dir),
                                     f"{output_root(spark)}/validation/rate_keys")


def activity_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.split_validated(quality.activity_row_validation(_activity(spark, data_dir)),
                                f"{output_root(spark)}/validation/user_metrics")


def rate_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.split_validated(quality.rate_row_validation(_rates(spark, data_dir)),
                                f"{output_root(spark)}/validation/daily_rpc")


def advertiser_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.advertiser_dimension(_rates(spark, data_dir), _activity(spark, data_dir))


# Trends, rankings and rollups ------------------------------------------------------

def weekly_segment_rpm(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekly_segment_rpm(_rates(spark, data_dir), _segments(spark, data_dir))


def monthly_advertiser_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_advertiser_revenue(_rates(spark, data_dir))


def rolling_7day_rpm(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_7day_rpm(_rates(spark, data_dir), _segments(spark, data_dir))


def week_over_week_rpm(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.week_over_week_rpm(_rates(spark, data_dir), _segments(spark, data_dir))


def advertiser_receives_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.advertiser_receives_share(_rates(spark, data_dir), _segments(spark, data_dir))


def platform_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.platform_split(_rates(spark, data_dir))


def country_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.country_revenue_ranking(_rates(spark, data_dir))


def advertiser_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.advertiser_first_seen(_rates(spark, data_dir))


def lapsed_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.lapsed_advertisers(_rates(spark, data_dir))


def advertiser_active_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.advertiser_active_streaks(_rates(spark, data_dir))


def rpm_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rpm_outlier_days(_rates(spark, data_dir), _segments(spark, data_dir))


def rpm_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rpm_trend_fit(_rates(spark, data_dir), _segments(spark, data_dir))


def receives_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.receives_forecast(_rates(spark, data_dir), _segments(spark, data_dir))


def top_advertisers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_advertisers_by_revenue(_rates(spark, data_dir), _segments(spark, data_dir))


def advertiser_rank_by_rpm(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.advertiser_rank_by_rpm(_rates(spark, data_dir), _segments(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.revenue_rollup(_rates(spark, data_dir))


def rpc_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rpc_jumps(_rates(spark, data_dir))


# Approximate summaries and samples ----------------------------------------------------

def approx_rpm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rpm_quantiles(_rates(spark, data_dir), _segments(spark, data_dir))


def approx_distinct_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_advertisers(_activity(spark, data_dir))


def approx_heavy_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_advertisers(_activity(spark, data_dir))


def approx_receives_median_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_receives_median_by_cohort(_activity(spark, data_dir))


def stratified_activity_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.stratified_activity_sample(_activity(spark, data_dir))


def segment_summary_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.segment_summary_store(_rates(spark, data_dir), _segments(spark, data_dir),
                                           _state_folder(spark, data_dir, "segment-summaries"))


def rpm_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_shifts.rpm_level_shifts(_rates(spark, data_dir), _segments(spark, data_dir))


def advertiser_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_names.advertiser_master(_rates(spark, data_dir), _activity(spark, data_dir))


def market_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    return prospects.market_prospects(_rates(spark, data_dir))


def advertisers_moving_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.advertisers_moving_together(_rates(spark, data_dir))


# Models ---------------------------------------------------------------------------------

def advertiser_rpm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.advertiser_rpm_clusters(_rates(spark, data_dir), None)


def rate_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.rate_imputation_model(_rates(spark, data_dir), _activity(spark, data_dir))


# Sources ----------------------------------------------------------------------------------

def source_rate_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate table read once and dealt to tasks by date."""
    return read_parquet_by_dates(spark, tables.table_path(data_dir, "daily_rpc"), DAILY_RPC)


def source_query_read(spark: SparkSession, data_dir: str, query: str | None = None) -> DataFrame:
    """A caller's SQL over the source tables: by default, receives per day and country as both tables have them.

    The statement names the tables as ``{daily_rpc}`` and ``{user_metrics}``.
    """
    return spark.sql(query or SOURCE_QUERY, daily_rpc=_rates(spark, data_dir), user_metrics=_activity(spark, data_dir))


# The statement ``source_query_read`` runs by default: receives per day and
# country as the revenue feed reports them and as user activity sums them.
SOURCE_QUERY = """
SELECT coalesce(a.date, r.date) AS date, coalesce(a.country, r.country) AS country,
       a.activity_receives, r.feed_receives
FROM (SELECT date, upper(rtrim(country)) AS country, sum(receives) AS activity_receives
      FROM {user_metrics} GROUP BY date, upper(rtrim(country))) a
FULL OUTER JOIN
     (SELECT date, upper(rtrim(country)) AS country, sum(receives) AS feed_receives
      FROM {daily_rpc} GROUP BY date, upper(rtrim(country))) r
  ON a.date = r.date AND a.country <=> r.country
"""


# Jobs that write ----------------------------------------------------------------------------

def stage_daily_rpc(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stage_daily_rpc(spark, tables.table_path(data_dir, "daily_rpc"),
                                f"{output_root(spark)}/staging/daily_rpc")


def stage_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stage_user_metrics(spark, tables.table_path(data_dir, "user_metrics"),
                                   f"{output_root(spark)}/staging/user_metrics")


def export_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.export_cohort_report(_activity(spark, data_dir), _rates(spark, data_dir),
                                     f"{output_root(spark)}/cohort_report_csv")


def write_segment_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.write_segment_outputs(_rates(spark, data_dir), _segments(spark, data_dir),
                                      f"{output_root(spark)}/segment_outputs")


def segment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report, _ = jobs.segment_report_job(_rates(spark, data_dir), _segments(spark, data_dir),
                                        f"{output_root(spark)}/segment_report")
    return report


def age_cohort_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.age_cohort_export_job(_activity(spark, data_dir), _rates(spark, data_dir),
                                      f"{output_root(spark)}/weekly")


def daily_report_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return jobs.daily_report_run(_rates(spark, data_dir), _activity(spark, data_dir),
                                 _segments(spark, data_dir), f"{output_root(spark)}/daily", as_of)


def rate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.rate_upsert(_rates(spark, data_dir))


def _state_folder(spark: SparkSession, data_dir: str, name: str, *feeds: str) -> str:
    """Where a job on one table folder keeps its state, so that its next run continues there.

    A feed that is a folder of files grows, and the state with it. One that is a
    single file can only be replaced; the new file gets a state of its own.
    """
    parts = [data_dir, *(tables.file_stamp(spark, tables.table_path(data_dir, feed)) for feed in feeds)]
    return f"{output_root(spark)}/{name}/{hashlib.sha256('|'.join(parts).encode()).hexdigest()[:16]}"


def incremental_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of one table folder; it stays in the output folder, so the next run continues it."""
    return jobs.incremental_history_refresh(_rates(spark, data_dir),
                                            _state_folder(spark, data_dir, "rpm-history", "daily_rpc"))


# Streaming -------------------------------------------------------------------------------------

def _stream(spark: SparkSession, data_dir: str, table: str, schema) -> DataFrame:
    return read_feed_stream(spark, streams.feed_path(data_dir, table), schema)


def _run_dirs(spark: SparkSession, data_dir: str, name: str, feed: str = "user_metrics") -> tuple[str, str]:
    root = _state_folder(spark, data_dir, f"streams/{name}", feed)
    return f"{root}/sink", f"{root}/checkpoint"


def streaming_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.run_activity_totals(_stream(spark, data_dir, "user_metrics", USER_METRICS),
                                       *_run_dirs(spark, data_dir, "activity-totals"))


def streaming_cohort_rpm(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.run_cohort_rpm(_stream(spark, data_dir, "user_metrics", USER_METRICS),
                                  _rates(spark, data_dir), *_run_dirs(spark, data_dir, "cohort-rpm"))


def streaming_blended_rpm(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.run_blended_rpm(_stream(spark, data_dir, "daily_rpc", DAILY_RPC),
                                   _segments(spark, data_dir), *_run_dirs(spark, data_dir, "blended-rpm", "daily_rpc"))


def streaming_unpriced_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.run_unpriced_counts(_stream(spark, data_dir, "user_metrics", USER_METRICS),
                                       _rates(spark, data_dir), *_run_dirs(spark, data_dir, "unpriced"))


def streaming_activity_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.run_activity_dedup(_stream(spark, data_dir, "user_metrics", USER_METRICS),
                                      *_run_dirs(spark, data_dir, "activity-dedup"))


def streaming_late_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _state_folder(spark, data_dir, "streams/late-prices", "activity_deliveries", "rate_deliveries")
    return run_late_pricing(_stream(spark, data_dir, "activity_deliveries", ACTIVITY_DELIVERIES),
                            _stream(spark, data_dir, "rate_deliveries", RATE_DELIVERIES), f"{root}/sink", f"{root}/checkpoint")


# Feeds with load times -------------------------------------------------------

def rate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.rate_versions(tables.rate_deliveries(spark, data_dir))


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.report_restatements(tables.rate_deliveries(spark, data_dir), _segments(spark, data_dir))


def revenue_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.revenue_adjustments(tables.activity_deliveries(spark, data_dir),
                                          tables.rate_deliveries(spark, data_dir))


def cohort_reports_as_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.cohort_reports_as_sent(tables.activity_deliveries(spark, data_dir),
                                             tables.rate_deliveries(spark, data_dir))


def rate_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of all rate loads; the next run takes in only those that have arrived since."""
    return refresh.rate_load_job(tables.rate_deliveries(spark, data_dir),
                                 _state_folder(spark, data_dir, "rate-loads", "rate_deliveries"))


def cohort_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age-cohort history of both feeds' loads; the next run takes in only those that have arrived since."""
    return refresh.cohort_history_refresh(
        tables.activity_deliveries(spark, data_dir), tables.rate_deliveries(spark, data_dir),
        _state_folder(spark, data_dir, "cohort-history", "activity_deliveries", "rate_deliveries"))


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """All statements so far; a later run bills the months that have closed since."""
    return refresh.monthly_statements(tables.rate_deliveries(spark, data_dir),
                                      _state_folder(spark, data_dir, "statements", "rate_deliveries"))


def rpm_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rpm_change_drivers(_rates(spark, data_dir), _segments(spark, data_dir))
