"""Declared schemas of the input tables.

Every column is nullable: the feeds are not cleaned before they arrive.
Revenue and click rates are decimals so that sums are exact and do not depend
on how the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import types as T

DAILY_RPC = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("advertiser", T.StringType()),
    T.StructField("receives", T.LongType()),
    T.StructField("revenue", T.DecimalType(19, 4)),
    T.StructField("rpc", T.DecimalType(19, 4)),
])

USER_METRICS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("advertiser", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("receives", T.LongType()),
])

SEGMENTS = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("platform", T.StringType()),
])

# The same feeds with the moment at which each row was loaded.
RATE_DELIVERIES = T.StructType([T.StructField("loaded_at", T.TimestampNTZType()), *DAILY_RPC.fields])
ACTIVITY_DELIVERIES = T.StructType([T.StructField("loaded_at", T.TimestampNTZType()), *USER_METRICS.fields])

TABLE_SCHEMAS = {
    "daily_rpc": DAILY_RPC,
    "user_metrics": USER_METRICS,
    "segments": SEGMENTS,
    "rate_deliveries": RATE_DELIVERIES,
    "activity_deliveries": ACTIVITY_DELIVERIES,
}
