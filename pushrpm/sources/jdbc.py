"""Database sources read over JDBC, split by date range.

The operational database holds the same tables as the Parquet folders. A
split read turns ``[lo, hi]`` into ``n`` contiguous, non-overlapping date
ranges and hands each to its own task as a ``WHERE`` predicate, so rows
outside the bounds are never fetched and every row inside is fetched exactly
once, whatever ``n`` is. ``customSchema`` pins the declared Spark types
instead of the driver's guesses.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pushrpm.functions.dates import as_date


def date_ranges(lo, hi, n: int) -> list[tuple[_dt.date, _dt.date]]:
    """Split the days ``lo..hi`` (inclusive) into at most ``n`` contiguous ranges."""
    if n < 1:
        raise ValueError("n must be at least 1")
    lo, hi = as_date(lo), as_date(hi)
    days = (hi - lo).days + 1
    if days <= 0:
        return []
    n = min(n, days)
    out, start = [], lo
    for i in range(n):
        size = days // n + (1 if i < days % n else 0)
        end = start + _dt.timedelta(days=size - 1)
        out.append((start, end))
        start = end + _dt.timedelta(days=1)
    return out


def date_predicates(column: str, lo, hi, n: int) -> list[str]:
    """One SQL predicate per date range, for ``DataFrameReader.jdbc(predicates=...)``.

    Dates are plain strings, as SQL Server has no ``DATE`` literals.
    """
    return [f"{column} >= '{a.isoformat()}' AND {column} <= '{b.isoformat()}'"
            for a, b in date_ranges(lo, hi, n)]


def custom_schema(schema: T.StructType) -> str:
    """The ``customSchema`` option text for a declared schema."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                    lo, hi, n: int = 8, date_column: str = "date",
                    properties: dict | None = None) -> DataFrame:
    """Read ``table`` rows with ``lo <= date_column <= hi`` in ``n`` parallel range queries."""
    props = dict(properties or {})
    props["customSchema"] = custom_schema(schema)
    cols = ", ".join(f.name for f in schema.fields)
    source = f"(SELECT {cols} FROM {table}) src"
    df = spark.read.jdbc(url, source, predicates=date_predicates(date_column, lo, hi, n),
                         properties=props)
    return df.select(*[f.name for f in schema.fields])


def read_jdbc_query(spark: SparkSession, url: str, sql: str, date_column: str | None = None,
                    lo=None, hi=None, n: int = 8, properties: dict | None = None) -> DataFrame:
    """Run ``sql`` on the database; with ``date_column`` and bounds, as ``n`` range queries.

    Unsplit, the statement goes through the ``query`` option; split, it is
    wrapped as a derived table so each task adds its own range predicate.
    """
    props = dict(properties or {})
    if date_column is None:
        reader = spark.read.format("jdbc").option("url", url).option("query", sql)
        for k, v in props.items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.read.jdbc(url, f"({sql}) q", predicates=date_predicates(date_column, lo, hi, n),
                           properties=props)
