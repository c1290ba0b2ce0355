"""File sources: the three feeds read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pushrpm.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise unless every declared column is present with its declared type.

    Column names compare case-insensitively, as Spark resolves them. Extra
    columns are allowed; the declared projection drops them.
    """
    by_name = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = by_name.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"{field.name} is {got.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType,
                 validate: bool = True) -> DataFrame:
    """Read Parquet data with a declared schema.

    With ``validate`` the files' own schema (footer metadata only) is checked
    first, so a file with a wrong type is rejected instead of being silently
    read as NULLs or failing half-way through a job. The declared projection
    keeps column pruning and filter pushdown intact.
    """
    if validate:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def file_stamp(spark: SparkSession, path: str) -> str:
    """Size and time of a table that is a single file, or nothing if it is a folder, to which files are added."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location)
    return "" if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"


def read_table(spark: SparkSession, base_dir: str, name: str,
               validate: bool = True) -> DataFrame:
    """Read one of the declared tables from a folder."""
    return read_parquet(spark, table_path(base_dir, name), TABLE_SCHEMAS[name], validate)


def daily_rpc(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_rpc")


def user_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_metrics")


def segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "segments")


def rate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rate_deliveries")


def activity_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activity_deliveries")
