"""Row order as data: the total row placed after the advertisers, and storage order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def total_last(df: DataFrame, partition: Sequence[str], label: str = "advertiser",
               flag: str = "is_total", position: str = "row_pos") -> DataFrame:
    """Number the rows of each partition: details by label, the total last.

    The position is a column, because a distributed result has no row order.
    NULL labels sort first among the details.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(flag).asc(), F.col(label).asc_nulls_first())
    return df.withColumn(position, F.row_number().over(w).cast("long"))


def with_storage_position(df: DataFrame, name: str = "pos") -> DataFrame:
    """Add ``name``: each row's place in storage order, as a value to sort by.

    Storage order is the order of the files' paths, then the row's index in
    its Parquet file. It does not depend on how the scan is split into
    tasks, so a rerun or a retried task sees the same positions. Only a frame
    read straight from Parquet files has one; others are rejected.
    """
    return df.withColumn(name, F.struct("_metadata.file_path", "_metadata.row_index"))
