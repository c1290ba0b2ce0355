"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pushrpm.session import scratch_path

#: The folders that each open :func:`temporary_tables` deletes at its end, the innermost last.
_made_here: ContextVar[tuple[list[str], ...]] = ContextVar("made_here", default=())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize` writes in this block when it ends.

    What outlives the block must not read them: write it with ``keep=True``.
    """
    made: list[str] = []
    outer = _made_here.set((*_made_here.get(), made))
    try:
        yield
    finally:
        _made_here.reset(outer)
        for path in made:
            _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, name: str, keep: bool = False, **options: str) -> DataFrame:
    """Write a DataFrame once as Parquet in the shared checkpoint folder and read it back.

    The copy survives lost executors, cuts the lineage, and gives the planner
    the table's true size, so small tables are broadcast and large ones are
    not. Columns keep their names, order and types. ``options`` go to the writer.
    A copy made in a block of :func:`temporary_tables` goes with it, or with the
    block around that one if ``keep`` is set.

    Spark deletes the shuffle files of finished work once the driver collects
    its garbage, which an idle driver may put off for long; it is done here so
    that a job of many steps needs the disk of its largest step only.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    blocks = _made_here.get()
    if blocks := blocks[:-1] if keep else blocks:
        blocks[-1].append(path)
    df.write.options(**options).parquet(path)
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)
