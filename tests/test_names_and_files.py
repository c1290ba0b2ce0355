"""Awkward names, empty strings and reruns: nothing is lost, merged or left behind."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import types as T

from pushrpm.plans import charts, jobs
from pushrpm.sources.schemas import DAILY_RPC

DAY = dt.date(2025, 10, 10)


def rates(spark, names, country="US"):
    """Made-up rate rows, one a day for each name."""
    rows = [(DAY + dt.timedelta(days=i % 2), country, "Desktop", name, 1000 + i, Decimal(5 + i), Decimal(1))
            for i, name in enumerate(names)]
    return spark.createDataFrame(rows, DAILY_RPC)


def segments(spark):
    return spark.createDataFrame([("US", "Desktop")], "country string, platform string")


def test_clashing_advertiser_names_get_a_column_and_a_row_each(spark, workdir):
    names = ["Acme", "acme", "total", "Date", "Total (advertiser)", "tick`ed", "a.b", "Blended", None]
    report, _ = jobs.segment_report_job(rates(spark, names), segments(spark), workdir, DAY + dt.timedelta(days=2))
    wide = charts.receives_series(report)
    labels = wide.columns[3:]
    assert len({x.lower() for x in labels}) == len(labels) == len(names)
    assert labels[-1] == "Total" and "Acme" in labels
    table = charts.receives_table(report).collect()
    assert sum(not r.is_total for r in table) == len(names) - 1


def test_an_empty_country_is_not_null(spark, workdir):
    frame = spark.createDataFrame([("", "p", 1), (None, "p", 2), ("US", "", 3)], "country string, platform string, n int")
    path = os.path.join(workdir, "segments")
    jobs.write_by_segment(frame, path)
    stored = jobs.read_by_segment(spark, path, frame.schema)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, frame.collect()))


def test_backfill_drops_days_whose_rates_were_withdrawn(spark, workdir):
    path, last = os.path.join(workdir, "backfill"), DAY + dt.timedelta(days=30)
    full = rates(spark, ["a", "b", "c"])
    assert jobs.backfill_job(full, segments(spark), path, DAY, last).count() > 0
    assert jobs.backfill_job(full.limit(0), segments(spark), path, DAY, last).count() == 0
