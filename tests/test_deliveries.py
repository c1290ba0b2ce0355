"""Rates that arrive late or again, on a few made-up deliveries worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pushrpm.plans import charts
from pushrpm.sources.schemas import RATE_DELIVERIES

DAY = dt.date(2025, 10, 1)


def at(day: int, hour: int = 4) -> dt.datetime:
    return dt.datetime(2025, 10, day, hour)


def rate_rows(spark):
    rows = [(at(9), DAY, "us ", "desktop", "ACME", 10, Decimal(4), Decimal("0.5")),
            (at(2), DAY, "US", "Desktop", "Acme", 10, Decimal(2), Decimal("0.2")),
            (at(3), DAY, "US", "Desktop", "acme ", 10, Decimal(2), Decimal("0.2")),
            (at(5), DAY, "US", "Desktop", "late", 30, None, None),
            (at(12), DAY, "US", "Desktop", "Acme", 10, Decimal(2), Decimal("0.2")),
            (at(2, 5), DAY, None, "Desktop", "Acme", 99, Decimal(9), Decimal(9))]
    return spark.createDataFrame(rows, RATE_DELIVERIES)


def test_labels_stay_clear_of_key_columns_totals_and_each_other(spark):
    names = ["total", "Total (Advertiser)", "(None)", None, "", "a.b"]
    frame = spark.createDataFrame([(n and n.lower(), n) for n in names], "advertiser string, name string")
    assert {r.advertiser: r.label for r in charts.advertiser_labels(frame).collect()} == {
        "total": "total (advertiser) (advertiser)", "total (advertiser)": "Total (Advertiser)", "(none)": "(None)",
        None: "(none) (advertiser)", "": "(empty)", "a.b": "a.b"}
