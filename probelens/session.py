"""Spark session settings and shared storage locations for the jobs.

Every job in this package is a lazy DataFrame plan; the settings here make the
plans behave the same on a laptop and on a large cluster:

* times carry no time zone, so the session zone is pinned to UTC and epoch
  seconds read a zoneless time as UTC;
* adaptive query execution re-plans at run time: it coalesces small shuffle
  partitions, turns joins whose measured side is small into broadcast joins
  and splits skewed join partitions (one scenario may hold a third of all rows);
* the web UI stays off.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import astuple, dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when the step after the join then
    # needs its own shuffle: a hot scenario must not stay in one task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once the DataFrame that wrote them is released.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # List partitioned tables on the driver up to this many folders; beyond it
    # Spark lists them with a distributed job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

OUTPUT_DIR_KEY = "probelens.output.dir"


def build_session(app_name: str = "probelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL defaults on a session built elsewhere."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage that survives the loss of an
    executor; it is where lineage is cut and where stream progress is kept.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None)
                or spark.sparkContext.getCheckpointDir())


def _stored(df: DataFrame) -> tuple[DataFrame, Callable[[], object]]:
    """A stored copy of ``df`` and the function that removes it."""
    spark = df.sparkSession
    if not has_checkpoint_dir(spark):
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept, kept.unpersist
    path = os.path.join(checkpoint_dir(spark), "probelens-reuse", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)

    def remove() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return spark.read.parquet(path), remove


def reuse(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once for a multi-pass algorithm.

    With a shared checkpoint folder configured, the rows are written there as
    a parquet table and read back, so every later pass reads compact columns
    instead of recomputing the whole upstream plan, and the lost executor of
    a later pass does not lose them. The upstream plan runs once (Dataset
    ``checkpoint`` would run it twice: to count, then to write). Without a
    checkpoint folder, ``df`` is persisted in memory and on disk instead;
    lost blocks are recomputed from the lineage.

    The copy stays, as results may read it at any time; where nothing does
    after some steps, use ``reused``.
    """
    return _stored(df)[0]


@contextmanager
def reused(df: DataFrame) -> Iterator[DataFrame]:
    """``reuse`` for the steps of a ``with`` block; the copy is removed after it."""
    kept, remove = _stored(df)
    try:
        yield kept
    finally:
        remove()


@dataclass(frozen=True)
class Selection:
    """The scenario and the period that jobs are limited to; None means all."""

    scenario: int | None = None
    start: str | None = None
    end: str | None = None
    whole_end_day: bool = False


_selection: ContextVar[Selection] = ContextVar("selection", default=Selection())


def selection() -> Selection:
    return _selection.get()


@contextmanager
def selected(scenario: int | None = None, start: str | None = None, end: str | None = None,
             whole_end_day: bool = False) -> Iterator[None]:
    """Limit the jobs called inside to a scenario, a period, or both.

        with selected(scenario=12, start="2024-03-01", end="2024-03-31"):
            ranking = step_ranking(spark, tables_dir)

    The period runs from midnight of ``start`` to midnight of ``end``, or through
    ``end`` if its whole day is asked for. Tables that such a job publishes get
    names of their own, so they never replace the full ones.
    """
    token = _selection.set(Selection(scenario, start, end, whole_end_day))
    try:
        yield
    finally:
        _selection.reset(token)


def output_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """Folder where jobs write their tables.

    An explicit argument wins, then the ``probelens.output.dir`` setting, then
    the session's warehouse folder.
    """
    if explicit:
        return explicit
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured
    return spark.conf.get("spark.sql.warehouse.dir")


def table_path(spark: SparkSession, name: str, explicit_dir: str | None = None) -> str:
    """Where table ``name`` is published, under its own name for a selection."""
    if selection() != Selection():
        name = "-".join([name, *map(str, astuple(selection()))])
    return os.path.join(output_dir(spark, explicit_dir), name)
