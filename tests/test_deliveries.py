"""Re-deliveries and repeated runs give one answer in batch, merge and streams."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from probelens.functions.times import parse_strict
from probelens.operators import cleaning
from probelens.sources import sinks
from probelens.sources.tables import STEP_RESULTS
from probelens.streaming import ingest

COLUMNS = ["rsl_id", "planning_time", "loaded_at"]
DELIVERIES = [(1, None, "2024-03-01 10:00:00"), (1, "2024-03-01 09:00:00", "2024-03-02 10:00:00"),
              (2, "N/A", "2024-03-01 11:00:00"), (3, "2024-03-01 08:00:00", "2024-03-01 12:00:00"),
              (3, "2024-03-01 08:00:00", "2024-03-03 12:00:00")]
EXPECTED = [(1, "2024-03-01 09:00:00", "2024-03-01 10:00:00"), (3, "2024-03-01 08:00:00", "2024-03-01 12:00:00")]


def deliveries(spark, rows):
    raw = spark.createDataFrame(rows, "rsl_id long, rsl_planningtime string, rsl_loaded_at string")
    known = {"rsl_loaded_at": F.col("rsl_loaded_at").cast("timestamp_ntz")}
    return raw.select(*(known.get(f.name, F.col(f.name)) if f.name in raw.columns
                        else F.lit(1).cast(f.dataType).alias(f.name) for f in STEP_RESULTS)).select(
        *(F.col(c).alias(f.name) for c, f in zip(STEP_RESULTS.names, STEP_RESULTS)))


def found(df):
    return sorted((r[0], str(r[1]), str(r[2])) for r in df.select(*COLUMNS).collect())


def test_first_readable_time_and_earliest_load_win(spark):
    raw = deliveries(spark, DELIVERIES)
    assert found(cleaning.clean_steps(raw)) == EXPECTED
    assert [r.rsl_id for r in cleaning.quarantined_steps(raw).collect()] == [2]


def test_stream_cut_anywhere_equals_the_batch(spark, scratch):
    rows = sorted(DELIVERIES, key=lambda r: r[2])
    for cut in (1, 3, 4):
        work = os.path.join(scratch, uuid.uuid4().hex)
        table, quarantine = f"{work}/table", f"{work}/quarantine"
        for part, own in enumerate((rows[:cut], rows[cut:])):
            deliveries(spark, own).write.parquet(f"{work}/landing/part={part}")
            ingest.start_step_ingest(spark, f"{work}/landing/*", table, quarantine, f"{work}/progress").awaitTermination()
        assert found(spark.read.parquet(table)) == EXPECTED
        left = ingest.read_quarantine(spark, quarantine, table, "rsl_id").collect()
        assert {r.rsl_id for r in left} == {2}


def test_a_line_break_after_the_time_fails(spark):
    texts = spark.createDataFrame([("2024-03-01 09:00:00\n",), ("2024-03-01 09:00:00",)], "t string")
    assert [r[0] is None for r in texts.select(parse_strict("t")).collect()] == [True, False]


def test_earlier_versions_stay_readable(spark, scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    first = sinks.write_and_read(spark, spark.range(3), path)
    second = sinks.write_and_read(spark, spark.range(5), path)
    assert (first.count(), second.count(), sinks.read_published(spark, path).count()) == (3, 5, 5)
