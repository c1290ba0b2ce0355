"""Column expressions: key normalisation, buckets, measures, formats, dates.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""
from pushrpm.functions.dates import days_before, in_window, trailing_days, window_bounds
from pushrpm.functions.formats import format_count, format_dollars
from pushrpm.functions.keys import (
    advertiser_key,
    country_key,
    display_name,
    platform_key,
    trimmed,
)
from pushrpm.functions.measures import per_mille, round_cents, share

__all__ = [
    "advertiser_key", "country_key", "days_before",
    "display_name", "format_count", "format_dollars", "in_window", "per_mille",
    "platform_key", "round_cents", "share", "trailing_days", "trimmed", "window_bounds",
]
