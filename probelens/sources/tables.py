"""Explicit schemas and readers for the monitoring tables.

Every table is read with a fixed schema, never inferred, so a dirty file cannot
change a column's type and the parquet reader can prune columns and push
filters down to the scan. Tables live in one folder as ``<name>.parquet``
(a file or a folder of parts). CSV exports with a header row are matched by column
name and cast to the same schema; ``probelens.tables.format`` makes every job read them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEP_RESULTS = T.StructType([
    T.StructField("rsl_id", T.LongType()),
    T.StructField("scn_id", T.LongType()),
    T.StructField("que_id", T.LongType()),
    T.StructField("sit_id", T.LongType()),
    T.StructField("rsl_planningtime", T.StringType()),
    T.StructField("rsl_stepname", T.StringType()),
    T.StructField("rsl_duration", T.DoubleType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("part_of_day", T.IntegerType()),
    T.StructField("is_business_hour", T.BooleanType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("rsl_loaded_at", T.TimestampNTZType()),
])

STATUS_RESULTS = T.StructType([
    T.StructField("scs_id", T.LongType()),
    T.StructField("scn_id", T.LongType()),
    T.StructField("que_id", T.LongType()),
    T.StructField("sit_id", T.LongType()),
    T.StructField("scs_planningtime", T.StringType()),
    T.StructField("scs_status", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("part_of_day", T.IntegerType()),
    T.StructField("is_business_hour", T.BooleanType()),
    T.StructField("scs_loaded_at", T.TimestampNTZType()),
])

SCENARIOS = T.StructType([
    T.StructField("scn_id", T.LongType()),
    T.StructField("scn_name", T.StringType()),
    T.StructField("scn_updated", T.TimestampNTZType()),
])

QUEUES = T.StructType([
    T.StructField("que_id", T.LongType()),
    T.StructField("que_name", T.StringType()),
    T.StructField("que_updated", T.TimestampNTZType()),
])

CONSTANT_STATUS = T.StructType([
    T.StructField("scn_id", T.LongType()),
    T.StructField("scs_status", T.IntegerType()),
])

FORECAST_SITES = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("scn_id", T.LongType()),
    T.StructField("que_id", T.LongType()),
    T.StructField("sit_id", T.LongType()),
])

STATUS_FORECASTS = T.StructType([
    T.StructField("fc_id", T.LongType()),
    T.StructField("scn_id", T.LongType()),
    T.StructField("sit_id", T.LongType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    T.StructField("slot_start", T.TimestampNTZType()),
    T.StructField("predicted_class", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
])

PUBLIC_HOLIDAYS = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "step_results": STEP_RESULTS,
    "status_results": STATUS_RESULTS,
    "scenarios": SCENARIOS,
    "queues": QUEUES,
    "constant_status": CONSTANT_STATUS,
    "forecast_sites": FORECAST_SITES,
    "status_forecasts": STATUS_FORECASTS,
    "public_holidays": PUBLIC_HOLIDAYS,
}


FORMAT_KEY = "probelens.tables.format"


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Columns by header name, in any order and beside others; a value that does
    not fit its type is null, and so is an empty field.

    Quoted text may hold quotes (doubled), commas and line breaks, and is kept exactly, as parsing
    rules depend on surrounding spaces. A file with line breaks in its fields can't be split, so a
    file is read by one task, row by row: export large tables as a folder of many files. Files whose
    header differs from the first one's are an error.
    """
    text = (spark.read.option("header", True).option("enforceSchema", False)
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))
    missing = [name for name in schema.names if name not in text.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return text.select(*(F.nullif(F.col(field.name), F.lit("")).try_cast(field.dataType)
                         .alias(field.name) for field in schema))


def read_table(spark: SparkSession, tables_dir: str, name: str,
               fmt: str | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema.

    Without ``fmt`` the session's ``probelens.tables.format`` holds, or else parquet.
    """
    fmt = fmt or spark.conf.get(FORMAT_KEY, "parquet")
    schema = SCHEMAS[name]
    path = os.path.join(tables_dir, f"{name}.{fmt}")
    if fmt == "csv":
        return _read_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_step_results(spark: SparkSession, tables_dir: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "step_results", fmt)


def read_status_results(spark: SparkSession, tables_dir: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "status_results", fmt)


def read_scenarios(spark: SparkSession, tables_dir: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "scenarios", fmt)


def read_queues(spark: SparkSession, tables_dir: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "queues", fmt)


def read_constant_status(spark: SparkSession, tables_dir: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "constant_status", fmt)


def read_forecast_sites(spark: SparkSession, tables_dir: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_sites", fmt)


def read_status_forecasts(spark: SparkSession, tables_dir: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "status_forecasts", fmt)


def read_public_holidays(spark: SparkSession, tables_dir: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "public_holidays", fmt)
