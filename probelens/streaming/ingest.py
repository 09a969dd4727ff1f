"""Streaming ingest of step and status deliveries into the cleaned tables.

Deliveries land as parquet files in a source folder, in load order. Each
micro-batch is cleaned like the batch ingest (one row per id, earliest load
time, parsed planning time) and appended to the cleaned table, partitioned by
planning date, and to a quarantine table for rows whose time fails.

The sink is idempotent. A batch only appends ids absent from the target table,
and re-deliveries of an id carry the same planning time, so the check reads
just the planning-date partitions the batch touches. If a batch is replayed
after a failure, or a re-delivery arrives days later, nothing is appended
twice. Stream progress lives in the checkpoint folder, so a stopped job
restarts where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probelens.operators import cleaning
from probelens.sources.sinks import table_exists, values
from probelens.sources.tables import STATUS_RESULTS, STEP_RESULTS


def append_new_ids(spark: SparkSession, rows: DataFrame, path: str, id_col: str,
                   partition_col: str | None) -> None:
    """Append rows whose id is not yet in the table at ``path``.

    A table that does not exist yet is created by the first append.
    """
    writer = rows.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    if not table_exists(spark, path):
        writer.parquet(path)
        return
    existing = spark.read.parquet(path)
    keys = [id_col]
    if partition_col:
        existing = existing.where(F.col(partition_col).isin(values(rows, partition_col)))
        keys = [partition_col, id_col]
    new = rows.join(existing.select(*keys), keys, "left_anti")
    writer = new.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def _with_earliest_load(spark: SparkSession, rows: DataFrame, quarantine: str, id_col: str) -> DataFrame:
    """Take over the load time of an earlier delivery that had no readable time."""
    if not table_exists(spark, quarantine):
        return rows
    earlier = spark.read.parquet(quarantine).groupBy(id_col).agg(F.min("loaded_at").alias("earlier"))
    return (rows.join(earlier, id_col, "left")
            .withColumn("loaded_at", F.least("loaded_at", "earlier")).select(*rows.columns))


def read_quarantine(spark: SparkSession, quarantine: str, table: str, id_col: str) -> DataFrame:
    """Quarantined rows whose id has not come with a readable time since."""
    return spark.read.parquet(quarantine).join(
        spark.read.parquet(table).select(id_col), id_col, "left_anti")


def _batch_writer(spark: SparkSession, clean: Callable[[DataFrame], DataFrame],
                  quarantine: Callable[[DataFrame], DataFrame], id_col: str,
                  table: str, quarantine_table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Read twice, for its dates and to be appended, but shuffled once.
        cleaned = clean(batch).withColumn("planning_date", F.to_date("planning_time")).persist()
        try:
            rows = _with_earliest_load(spark, cleaned, quarantine_table, id_col)
            append_new_ids(spark, rows, table, id_col, "planning_date")
            bad = quarantine(batch)
            append_new_ids(spark, bad, quarantine_table, id_col, None)
        finally:
            cleaned.unpersist()
            batch.unpersist()
    return write


def _start(spark: SparkSession, source: str, schema, writer, checkpoint: str,
           available_now: bool, max_files: int | None) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)
    query = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if available_now:
        query = query.trigger(availableNow=True)
    return query.start()


def start_step_ingest(spark: SparkSession, source: str, table: str, quarantine_table: str,
                      checkpoint: str, available_now: bool = True,
                      max_files: int | None = None) -> StreamingQuery:
    """Stream step deliveries from ``source`` into the cleaned step table."""
    writer = _batch_writer(spark, cleaning.clean_steps, cleaning.quarantined_steps,
                           "rsl_id", table, quarantine_table)
    return _start(spark, source, STEP_RESULTS, writer, checkpoint, available_now, max_files)


def start_status_ingest(spark: SparkSession, source: str, table: str, quarantine_table: str,
                        checkpoint: str, available_now: bool = True,
                        max_files: int | None = None) -> StreamingQuery:
    """Stream status deliveries from ``source`` into the cleaned status table."""
    writer = _batch_writer(spark, cleaning.clean_statuses, cleaning.quarantined_statuses,
                           "scs_id", table, quarantine_table)
    return _start(spark, source, STATUS_RESULTS, writer, checkpoint, available_now, max_files)


def read_table(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table).select(*columns)
