"""Cleaning of raw step and status deliveries.

A robot may deliver the same row more than once: exact copies, and re-sends
with a later load time and otherwise equal values. Cleaning keeps one row per
delivery id, stamped with the earliest load time. Its planning time is that of
the earliest delivery whose text parses; ids without any go to a quarantine.

Steps use the strict time rule, statuses the lenient one (see
``probelens.functions.times``). Status codes other than 1 (available) and
2 (not available) become null; such rows stay in the cleaned table.

The de-duplication is one aggregation keyed by the delivery id. Each column is
taken from the earliest delivery with ``min_by``, one aggregate per column, so
a downstream query that needs three columns only shuffles those three. Rows are
dealt out by id before they are grouped: few ids are delivered twice, so grouping
them first in every task would make the rows wider and hardly fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelens.functions.labels import valid_status
from probelens.functions.times import parse_lenient, parse_strict

CALENDAR = ["month", "day", "hour", "day_of_week", "part_of_day", "is_business_hour"]

CLEAN_STEP_COLUMNS = ["rsl_id", "scn_id", "que_id", "sit_id", "planning_time", "step_name",
                      "duration", *CALENDAR, "is_weekend", "loaded_at"]

CLEAN_STATUS_COLUMNS = ["scs_id", "scn_id", "que_id", "sit_id", "planning_time", "status",
                        *CALENDAR, "loaded_at"]


def first_deliveries(raw: DataFrame, id_col: str, loaded_col: str,
                     known: str | None = None) -> DataFrame:
    """One row per ``id_col``: every column of its earliest delivery.

    ``known`` is taken from the earliest delivery in which it is not null.
    """
    others = [c for c in raw.columns if c not in (id_col, loaded_col)]
    loaded = F.col(loaded_col)
    return (raw.where(F.col(id_col).isNotNull())
            .repartition(id_col).groupBy(id_col)
            .agg(F.min(loaded).alias(loaded_col),
                 *[F.min_by(c, F.when(F.col(c).isNotNull(), loaded) if c == known else loaded)
                   .alias(c) for c in others])
            .select(*raw.columns))


def _failing(raw: DataFrame, id_col: str, loaded_col: str, time: Column) -> DataFrame:
    """First deliveries of ids that never come with a readable planning time.

    Only the failing rows and the other rows' ids are shuffled.
    """
    failing = first_deliveries(raw.where(time.isNull()), id_col, loaded_col)
    return failing.join(raw.where(time.isNotNull()).select(id_col), id_col, "left_anti")


def _step_rows(rows: DataFrame) -> DataFrame:
    duration = F.col("rsl_duration")
    return rows.withColumns({"step_name": F.col("rsl_stepname"), "loaded_at": F.col("rsl_loaded_at"),
                             "duration": F.when(~F.isnan(duration), duration)})


def clean_steps(raw: DataFrame) -> DataFrame:
    """Cleaned steps: one row per rsl_id with a planning time that parses strictly.

    Times are parsed before grouping, so unused text is not shuffled.
    """
    parsed = raw.withColumn("planning_time", parse_strict("rsl_planningtime")).drop("rsl_planningtime")
    rows = _step_rows(first_deliveries(parsed, "rsl_id", "rsl_loaded_at", "planning_time"))
    return rows.where(F.col("planning_time").isNotNull()).select(*CLEAN_STEP_COLUMNS)


def quarantined_steps(raw: DataFrame) -> DataFrame:
    """Steps whose planning time fails the strict rule in every delivery, with the raw text."""
    failing = _failing(raw, "rsl_id", "rsl_loaded_at", parse_strict("rsl_planningtime"))
    return _step_rows(failing).select("rsl_id", "scn_id", "que_id", "sit_id", "rsl_planningtime",
                                      "step_name", "duration", "loaded_at")


def _status_rows(raw: DataFrame) -> DataFrame:
    parsed = raw.withColumn("planning_time", parse_lenient("scs_planningtime")).drop("scs_planningtime")
    rows = first_deliveries(parsed, "scs_id", "scs_loaded_at", "planning_time")
    return (rows.where(F.col("planning_time").isNotNull())
            .withColumns({"status": valid_status("scs_status"), "loaded_at": F.col("scs_loaded_at")}))


def clean_statuses(raw: DataFrame) -> DataFrame:
    """Cleaned statuses: one row per scs_id with a planning time that parses leniently."""
    return _status_rows(raw).select(*CLEAN_STATUS_COLUMNS)


def quarantined_statuses(raw: DataFrame) -> DataFrame:
    """Statuses whose planning time fails the lenient rule in every delivery, with the raw text."""
    return (_failing(raw, "scs_id", "scs_loaded_at", parse_lenient("scs_planningtime"))
            .withColumn("loaded_at", F.col("scs_loaded_at"))
            .select("scs_id", "scn_id", "que_id", "sit_id", "scs_planningtime",
                    "scs_status", "loaded_at"))


def unknown_status_rows(raw: DataFrame) -> DataFrame:
    """Cleaned status rows whose code is not 1 or 2, with the code as delivered."""
    s = F.col("scs_status")
    odd = raw.where(s.isNull() | ~s.isin(1, 2))
    return (_status_rows(odd)
            .select("scs_id", "scn_id", "que_id", "sit_id", "planning_time",
                    "scs_status", "loaded_at"))


def decided_statuses(clean: DataFrame) -> DataFrame:
    """Cleaned statuses whose status is 1 or 2."""
    return clean.where(F.col("status").isNotNull())
