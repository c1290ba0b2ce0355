"""Chart-ready reshapes of the segment report.

* ``receives_series``: one row per segment and day, one receives column per
  advertiser and a ``Total`` column (stacked bars with the total line);
* ``rpm_series``: the same for RPM with a ``Blended`` column (line chart);
  days without a value stay NULL;
* ``receives_table`` / ``rpm_table``: advertiser x day text tables with
  formatted cells, ``-`` in empty cells and the total row last (``row_pos``);
* ``rpm_scale``: each segment's RPM range and a half-dollar tick grid.

All take the long report (:func:`pushrpm.plans.segment_report.advertiser_rpm`)
and cover every segment in one job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushrpm.config import (
    BLENDED_LABEL,
    DEFAULT_AS_OF,
    EMPTY_CELL,
    SEGMENT_WINDOW_DAYS,
    TICK_HEADROOM,
    TICK_STEP,
    TOTAL_LABEL,
)
from pushrpm.functions.dates import window_bounds
from pushrpm.functions.formats import format_count, format_dollars
from pushrpm.functions.keys import advertiser_key, display_name
from pushrpm.operators.grid import value_grid
from pushrpm.operators.ordering import total_last
from pushrpm.operators.pivot import distinct_labels, pivot_unique, quoted
from pushrpm.plans.segment_report import advertiser_day_groups, segment_rows, shown_rows
from pushrpm.session import checkpoint_root

SEGMENT = ["country", "platform"]
RESERVED_LABELS = [*SEGMENT, "date", TOTAL_LABEL.lower(), BLENDED_LABEL.lower()]
NO_ADVERTISER, EMPTY_NAME = "(none)", "(empty)"
SUFFIX = " (advertiser)"


def advertiser_labels(names: DataFrame) -> DataFrame:
    """The column label of each advertiser, from its key ``advertiser`` and its spelling ``name``.

    Spark compares column names ignoring case, so labels must differ by more.
    A NULL and an empty name get a label in brackets. A label that a key
    column, a total or another advertiser has gets `` (advertiser)`` appended
    until it is free.
    """
    base = (F.when(F.col("advertiser").isNull(), NO_ADVERTISER).when(F.col("advertiser") == "", EMPTY_NAME)
            .otherwise(F.col("name")))
    special = "|".join([*RESERVED_LABELS, r"\(none\)", r"\(empty\)"])
    # Only names that look like a special label can clash with one, and those are few.
    alike = names.where(F.col("advertiser").rlike(rf"^({special})( \(advertiser\))*$"))
    taken = alike.agg(F.collect_set("advertiser").alias("taken"))
    suffixed = F.transform(F.sequence(F.lit(1), F.size("taken") + 1), lambda n: F.concat("base", F.repeat(F.lit(SUFFIX), n)))
    free = F.filter(suffixed, lambda label: ~F.array_contains("taken", F.lower(label)))[0]
    placeholder = F.coalesce(F.col("advertiser") == "", F.lit(True))
    clashes = F.lower("base").isin(RESERVED_LABELS) | (placeholder & F.array_contains("taken", F.col("base")))
    return (names.withColumn("base", base).crossJoin(F.broadcast(taken))
            .select("advertiser", F.when(clashes, free).otherwise(F.col("base")).alias("label")))


def series_labels(daily_rpc: DataFrame, segments: DataFrame, as_of=DEFAULT_AS_OF,
                  days: int = SEGMENT_WINDOW_DAYS) -> DataFrame:
    """The column label of every advertiser that the segment report shows on some day."""
    return _labels(advertiser_day_groups(segment_rows(daily_rpc, segments, *window_bounds(as_of, days))))


def report_and_labels(daily_rpc: DataFrame, segments: DataFrame, as_of=DEFAULT_AS_OF,
                      days: int = SEGMENT_WINDOW_DAYS) -> tuple[DataFrame, DataFrame]:
    """The segment report and its advertisers' column labels, from one pass over the feed."""
    checkpoint_root(daily_rpc.sparkSession)
    groups = advertiser_day_groups(segment_rows(daily_rpc, segments, *window_bounds(as_of, days))).checkpoint()
    return shown_rows(groups), _labels(groups)


def _labels(groups: DataFrame) -> DataFrame:
    names = (groups.where(~F.col("is_total")).groupBy(advertiser_key("advertiser").alias("advertiser"))
             .agg(F.min("advertiser").alias("name"), F.max("raw_rpm").alias("best")).where("best > 0"))
    return advertiser_labels(names.drop("best"))


def _series(report: DataFrame, value: str, total_label: str, labels: DataFrame | None) -> DataFrame:
    index = [*SEGMENT, "date"]
    keyed = report.withColumn("key", advertiser_key("advertiser"))
    if labels is None:
        labels = advertiser_labels(keyed.where(~F.col("is_total")).groupBy("key")
                                   .agg(display_name("advertiser").alias("name"))
                                   .withColumnRenamed("key", "advertiser"))
    # Cells are gathered under prefixed keys, so no name can clash with another column on the way.
    cell = (F.when(F.col("is_total"), "total").when(F.col("key").isNull(), "no advertiser")
            .otherwise(F.concat(F.lit("advertiser:"), "key")))
    columns = {"no advertiser" if row["advertiser"] is None else f"advertiser:{row['advertiser']}": row["label"]
               for row in sorted(labels.collect(), key=lambda row: row["label"])}
    columns["total"] = total_label
    wide = pivot_unique(keyed.select(*index, cell.alias("cell"), value), index, "cell", value, list(columns))
    return wide.toDF(*index, *columns.values())


def receives_series(report: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Receives per segment and day: one column per advertiser, plus ``Total``."""
    return _series(report, "receives", TOTAL_LABEL, labels)


def rpm_series(report: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """RPM per segment and day: one column per advertiser, plus ``Blended``."""
    return _series(report, "rpm", BLENDED_LABEL, labels)


def _table(report: DataFrame, cell, total_label: str, dates=None) -> DataFrame:
    # One row per advertiser, however its name is spelled on the days of the window.
    same = Window.partitionBy(*SEGMENT, "is_total", advertiser_key("advertiser"))
    name = F.min("advertiser").over(same)
    labelled = report.select(
        *SEGMENT, "date", "is_total",
        F.when(F.col("is_total"), F.lit(total_label)).otherwise(name).alias("advertiser"),
        cell.alias("cell"),
        F.date_format("date", "yyyy-MM-dd").alias("day"),
    )
    if dates is None:
        days = distinct_labels(labelled, "day")
    else:
        days = [d.isoformat() if isinstance(d, _dt.date) else str(d) for d in dates]
    # Segment, label and total flag identify a row; a NULL advertiser is its own row.
    wide = pivot_unique(labelled.withColumn("row_key", F.col("advertiser")),
                        [*SEGMENT, "row_key", "is_total"], "day", "cell", days,
                        reserved=["advertiser", "row_pos"])
    wide = wide.withColumnRenamed("row_key", "advertiser").fillna(EMPTY_CELL, subset=days)
    ordered = total_last(wide, SEGMENT)
    return ordered.select(*SEGMENT, "row_pos", "advertiser", "is_total", *[quoted(d) for d in days])


def receives_table(report: DataFrame, dates=None) -> DataFrame:
    """Advertiser x day receives text table, ``1,234`` cells, ``Total`` row last."""
    return _table(report, format_count("receives"), TOTAL_LABEL, dates)


def rpm_table(report: DataFrame, dates=None) -> DataFrame:
    """Advertiser x day RPM text table, ``$1.23`` cells, ``Blended`` row last."""
    return _table(report, format_dollars("rpm"), BLENDED_LABEL, dates)


def rpm_scale(report: DataFrame, step: float = TICK_STEP, headroom: float = TICK_HEADROOM) -> DataFrame:
    """Per segment: least and greatest RPM (totals included) and one row per tick."""
    ranges = report.groupBy(*SEGMENT).agg(F.min("rpm").alias("rpm_min"), F.max("rpm").alias("rpm_max"))
    return ranges.select(*SEGMENT, "rpm_min", "rpm_max",
                         F.explode(value_grid("rpm_min", "rpm_max", step, headroom)).alias("tick"))
