"""Writing result tables.

A published table is a folder of versions. Each run writes a new version and
then adds its name to the ``published`` list beside it, so readers never see a
half-written table, and DataFrames over an earlier version stay valid while a
job runs again. Old versions are removed by whoever manages the storage. After
writing, the job reads its version back, which cuts the lineage: later steps
start from files on shared storage, not from a recomputation of the whole plan.

Partitioned tables are written after a ``rebalance`` on the partition
columns: adaptive execution keeps each partition value in as few tasks as
possible, splits a busy date or month over several tasks instead of landing it
in one, and merges small ones, so folders get few, evenly sized files. It
needs no sampling pass over the data (range partitioning would compute the
input twice).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def spread_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows grouped by output partition value, busy values split over tasks."""
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                key: Sequence[str] = (), mode: str = "overwrite") -> None:
    writer_df = df
    if partition_by:
        # Files sorted by the key carry tight min/max statistics per row
        # group, so lookups by id (merges, anti-joins) skip most of them.
        writer_df = spread_by_partition(df, partition_by).sortWithinPartitions(
            *partition_by, *key)
    writer = writer_df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if mode == "overwrite":
            # A full rewrite replaces every partition of the table.
            writer = writer.option("partitionOverwriteMode", "static")
    writer.save(path)


def new_version(path: str) -> str:
    """A folder for the next version of what is published at ``path``."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(path, f"version-{now}-{uuid.uuid4().hex[:8]}")


def announce(spark: SparkSession, path: str, version: str) -> None:
    """Make a complete version the current one."""
    name = spark.createDataFrame([(os.path.basename(version),)], "version string")
    name.coalesce(1).write.mode("append").json(os.path.join(path, "published"))


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the version published last, or None if there is none yet."""
    try:
        names = spark.read.schema("version string").json(os.path.join(path, "published"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = names.agg(F.max("version")).first()[0]
    return latest and os.path.join(path, latest)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: Sequence[str] = (),
                   key: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` as a new version at ``path`` and return it, columns in the
    order of ``df`` (partition columns would otherwise move to the end)."""
    version = new_version(path)
    write_table(df, version, partition_by, key)
    announce(spark, path, version)
    return spark.read.parquet(version).select(*df.columns)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table published at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table has been published at {path}")
    return spark.read.parquet(version)


def values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column, to prune folders by."""
    return [row[0] for row in df.select(column).distinct().collect()]


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a parquet table, false when nothing has been written there.

    Any other failure is raised: taking it for a missing table would write rows a second time.
    """
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the table at ``path``, none if nothing has been written there."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``rows`` over the partitions that they belong to; all others stay."""
    (spread_by_partition(rows, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
