"""Readers accept CSV exports with a header as well as parquet."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from conftest import data_dir
from probelens.operators import cleaning
from probelens.sources import tables


def test_csv_export_cleans_like_parquet(spark, scratch):
    folder = os.path.join(scratch, "csv-export")
    for name in ("step_results", "status_results"):
        # Export without trimming and with microseconds, as the raw rows are.
        (tables.read_table(spark, data_dir("sf0.001"), name).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
         .csv(os.path.join(folder, f"{name}.csv")))
    for read, clean in ((tables.read_step_results, cleaning.clean_steps),
                        (tables.read_status_results, cleaning.clean_statuses)):
        from_csv = clean(read(spark, folder, fmt="csv"))
        from_parquet = clean(read(spark, data_dir("sf0.001")))
        assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_parquet.collect()))


def _scenarios_csv(spark, folder, columns):
    row = spark.createDataFrame([("7", "Checkout", "2024-05-01 10:00:00", "x")],
                                "scn_id string, scn_name string, updated string, note string")
    schema = tables.SCHEMAS["scenarios"].names
    named = row.toDF(*schema, "note") if len(schema) == 3 else row
    named.select(*columns(schema)).write.option("header", True).csv(
        os.path.join(folder, "scenarios.csv"))


def test_csv_columns_are_found_by_name(spark, scratch):
    folder = os.path.join(scratch, "csv-reordered")
    _scenarios_csv(spark, folder, lambda names: ["note", *reversed(names)])
    row = tables.read_scenarios(spark, folder, fmt="csv").first()
    assert tuple(row) == (7, "Checkout", datetime(2024, 5, 1, 10))


def test_csv_without_a_column_is_an_error(spark, scratch):
    folder = os.path.join(scratch, "csv-missing")
    _scenarios_csv(spark, folder, lambda names: names[1:])
    with pytest.raises(ValueError, match="has no column scn_id"):
        tables.read_scenarios(spark, folder, fmt="csv")


# Made-up names with everything that CSV has to quote.
NAMES = ['say "hi", you', "two\nlines", "  spaces  ", '"', "back\\slash", "\u0645\u0631\u062d\u0628\u0627", "a\r\nb", ","]


def _exports(spark, folder, files=1, columns=list):
    """Exports of a few rows, each in ``files`` files, with the columns in the order of ``columns``."""
    when = datetime(2024, 5, 1, 10, 0, 0, 123456)
    rows = {
        "step_results": [(i, i, i, 5, "2024-05-01 10:00:00", name, 0.1 + i, 5, 1, 10, 2, 0, True, False, when)
                         for i, name in enumerate(NAMES)],
        "status_results": [(1, 1, 1, 5, "2024-05-01 10:00", 2, 5, 1, 10, 2, 0, True, when)],
        "scenarios": [(i, name, when) for i, name in enumerate(NAMES)] + [(0, "", datetime(2025, 1, 1))],
        "queues": [(i, name, when) for i, name in enumerate(NAMES)],
        "constant_status": [(1, 0)], "forecast_sites": [(1, 1, 1, 5)]}
    for name, values in rows.items():
        df = spark.createDataFrame(values, tables.SCHEMAS[name])
        (df.select(*columns(df.columns)).repartition(files).write.option("header", True)
         .option("escape", '"').option("quoteAll", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(f"{folder}/{name}.csv"))
    return folder
