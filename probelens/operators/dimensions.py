"""Scenario and queue names.

Name lists are re-exported after renames, so an id can appear several times;
the row with the latest update time holds the current name, and on equal times
the greater name in code-point order wins. Facts may use ids with no name row:
their label is the id as decimal text. Two ids may share a name.

Name tables are small next to the facts (one row per id). Joins against them
are left to Spark's size-checked broadcast: the optimizer broadcasts a side
only when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
and adaptive execution re-checks with the measured size, falling back to a
shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.functions.labels import id_label


def latest_names(dim: DataFrame, key: str, name: str, updated: str) -> DataFrame:
    """One row per id: the name of its latest row whose name is not null.

    An id whose names are all null keeps a row with a null name.
    """
    latest = F.max(F.when(F.col(name).isNotNull(), F.struct(F.col(updated), F.col(name))))
    return (dim.where(F.col(key).isNotNull())
            .groupBy(key).agg(latest.alias("_latest"))
            .select(key, F.col(f"_latest.{name}").alias(name)))


def latest_scenario_names(scenarios: DataFrame) -> DataFrame:
    return latest_names(scenarios, "scn_id", "scn_name", "scn_updated")


def latest_queue_names(queues: DataFrame) -> DataFrame:
    return latest_names(queues, "que_id", "que_name", "que_updated")


def attach_label(df: DataFrame, names: DataFrame, key: str, name: str,
                 label: str) -> DataFrame:
    """Add ``label``: the current name of ``key``, or the id as text."""
    return (df.join(names.select(key, F.col(name).alias("_name")), key, "left")
            .withColumn(label, id_label(F.col("_name"), F.col(key)))
            .drop("_name"))


def unnamed_ids(step_ids: DataFrame, status_ids: DataFrame, dim: DataFrame,
                key: str, kind: str) -> DataFrame:
    """Ids of the facts with no row in their name table, with row counts."""
    steps = step_ids.groupBy(key).agg(F.count(F.lit(1)).alias("step_rows"))
    statuses = status_ids.groupBy(key).agg(F.count(F.lit(1)).alias("status_rows"))
    used = steps.join(statuses, key, "full")
    known = dim.select(key).where(F.col(key).isNotNull()).distinct()
    return (used.join(known, key, "left_anti")
            .select(F.lit(kind).alias("kind"), F.col(key).alias("id"),
                    F.coalesce("step_rows", F.lit(0)).alias("step_rows"),
                    F.coalesce("status_rows", F.lit(0)).alias("status_rows")))


def shared_names(names: DataFrame, key: str, name: str, kind: str) -> DataFrame:
    """Current names carried by two or more ids."""
    return (names.where(F.col(name).isNotNull())
            .groupBy(name)
            .agg(F.count(F.lit(1)).alias("ids"), F.min(key).alias("first_id"))
            .where(F.col("ids") >= 2)
            .select(F.lit(kind).alias("kind"), F.col(name).alias("name"), "ids", "first_id"))


def resolve_labels(labelled: DataFrame, key: str, label: str) -> DataFrame:
    """One row per label: the smallest id carrying it and how many do."""
    return (labelled.select(key, label).distinct()
            .groupBy(label)
            .agg(F.min(key).alias(key), F.count(F.lit(1)).alias("matching_ids")))
