"""Shared storage for intermediate tables, and code for the Python workers."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which all executors share.

    A session on one machine that names none gets a temporary folder; on a
    cluster a missing setting is an error, as no local folder is shared there.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        folder = tempfile.mkdtemp(prefix="run-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and go on from there.

    Spark removes the files once nothing refers to them, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def set_aside(df: DataFrame, names: Iterable[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with its columns of these names renamed, and the function that gives the names back.

    For steps that need the names for columns of their own; those are gone afterwards.
    """
    clashing = [name for name in names if name in df.columns]

    def restore(result: DataFrame) -> DataFrame:
        return result.select(*(F.col(f"__own_{c}").alias(c) if c in clashing else c for c in df.columns))
    return df.withColumnsRenamed({name: f"__own_{name}" for name in clashing}), restore


_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Operators with Python steps call it first, so that a job also runs where
    the package is only installed beside the Spark driver.
    """
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="run-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as file:
        for source in sorted(package.rglob("*.py")):
            file.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _sent.add(context.applicationId)
