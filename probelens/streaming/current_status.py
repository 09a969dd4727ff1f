"""Current availability of every scenario on every queue, kept as runs stream in.

For each (scn_id, que_id), with runs ordered by (planning_time, scs_id), the
state holds the last run's status and time, the first run of the final streak
of equal status, the streak's length, and the boundary: the latest run before
the streak whose status differs.

Runs may arrive late and out of planning order, and the state stays exact:

* a run after the last one extends the streak or starts a new one;
* a run before the boundary changes nothing;
* a run between the boundary and the streak extends the streak backwards if
  its status matches, or moves the boundary otherwise;
* a run inside the streak with the other status splits it. Only then is the
  run history read, and only that key's runs after the new boundary.

Each micro-batch appends its first-seen runs to a history table, tagged with
the batch id, and writes the whole new state as a new version. Two versions
alternate, and a batch reads the newest version older than itself. A replayed
batch therefore recomputes the same state from the same inputs, and nothing
is counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probelens.operators import cleaning
from probelens.sources.sinks import table_exists, values
from probelens.sources.tables import STATUS_RESULTS

KEY = ["scn_id", "que_id"]
STATE_COLUMNS = ["scn_id", "que_id", "status", "last_t", "last_id", "since_t", "since_id",
                 "streak_runs", "bnd_t", "bnd_id"]


def _run(t: str, i: str) -> Column:
    return F.struct(F.col(t).alias("t"), F.col(i).alias("id"))


def _slots(state: str) -> list[str]:
    return [os.path.join(state, f"slot={k}") for k in (0, 1)]


def read_state(spark: SparkSession, state: str,
               before_batch: int | None = None) -> tuple[DataFrame | None, int]:
    """The newest state version older than ``before_batch`` (any when None),
    and the slot holding it (-1 when there is none)."""
    best, best_slot, best_batch = None, -1, -1
    for k, path in enumerate(_slots(state)):
        if not table_exists(spark, path):
            continue
        version = spark.read.parquet(path)
        if before_batch is not None:
            version = version.where(F.col("batch_id") < before_batch)
        newest = version.agg(F.max("batch_id")).first()[0]
        if newest is not None and newest > best_batch:
            best, best_slot, best_batch = version.where(F.col("batch_id") == newest), k, newest
    return best, best_slot


def _new_runs(spark: SparkSession, batch: DataFrame, history: str, batch_id: int,
              cached: list[DataFrame]) -> DataFrame:
    """Decided first deliveries of this batch not seen by an earlier batch.

    The batch's runs are read twice but cleaned once; they are appended to ``cached`` for the caller to release.
    """
    runs = (cleaning.decided_statuses(cleaning.clean_statuses(batch))
            .select("scs_id", *KEY, "planning_time", "status",
                    F.to_date("planning_time").alias("planning_date")).persist())
    cached.append(runs)
    if not table_exists(spark, history):
        return runs
    # The batch's own dates, listed first, prune the history to their folders.
    seen = spark.read.parquet(history).where(
        F.col("planning_date").isin(values(runs, "planning_date")) & (F.col("batch_id") != batch_id))
    return runs.join(seen.select("planning_date", "scs_id"), ["planning_date", "scs_id"],
                     "left_anti")


def _append_history(spark: SparkSession, new: DataFrame, history: str, batch_id: int) -> None:
    rows = new.withColumn("batch_id", F.lit(batch_id))
    if table_exists(spark, history):
        mine = spark.read.parquet(history).where(F.col("batch_id") == batch_id)
        rows = rows.join(mine.select("scs_id"), "scs_id", "left_anti")
    rows.write.mode("append").partitionBy("planning_date").parquet(history)


def update_state(spark: SparkSession, old: DataFrame | None, new: DataFrame,
                 history: str, batch_id: int,
                 cached: list[DataFrame] | None = None) -> DataFrame:
    """New state for every key from the old state and this batch's new runs.

    Frames persisted on the way are appended to ``cached`` for the caller to
    release once the state is written.
    """
    cached = cached if cached is not None else []
    o = _run("planning_time", "scs_id")
    new = new.select(*KEY, o.alias("o"), "status").persist()
    cached.append(new)
    if old is None:
        old = spark.createDataFrame([], "scn_id long, que_id long, status int, last_t "
                                    "timestamp_ntz, last_id long, since_t timestamp_ntz, "
                                    "since_id long, streak_runs long, bnd_t timestamp_ntz, "
                                    "bnd_id long")
    s = old.select(*KEY, F.col("status").alias("s_status"), _run("last_t", "last_id")
                   .alias("s_last"), _run("since_t", "since_id").alias("s_since"),
                   F.col("streak_runs").alias("s_runs"),
                   F.when(F.col("bnd_t").isNotNull(), _run("bnd_t", "bnd_id")).alias("s_bnd"))

    latest_new = new.groupBy(*KEY).agg(
        F.max(F.struct(F.col("o.t").alias("t"), F.col("o.id").alias("id"),
                       F.col("status").alias("status"))).alias("n_last"))
    touched = latest_new.join(s, KEY, "left")
    old_last = F.struct(F.col("s_last.t").alias("t"), F.col("s_last.id").alias("id"),
                        F.col("s_status").alias("status"))
    final_last = F.greatest(F.when(F.col("s_last").isNotNull(), old_last), F.col("n_last"))
    touched = touched.withColumn("f_last", final_last) \
        .withColumn("f_status", F.col("f_last.status"))

    differing = (new.join(touched.select(*KEY, "f_status"), KEY)
                 .where(F.col("status") != F.col("f_status"))
                 .groupBy(*KEY).agg(F.max("o").alias("n_diff")))
    same = F.col("s_status") == F.col("f_status")
    touched = touched.join(differing, KEY, "left").withColumn(
        "f_bnd", F.greatest(F.when(~same, F.col("s_last")), F.when(same, F.col("s_bnd")),
                            F.col("n_diff")))

    after_bnd = F.col("f_bnd").isNull() | (F.col("o") > F.col("f_bnd"))
    new_part = (new.join(touched.select(*KEY, "f_bnd"), KEY).where(after_bnd)
                .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_runs"),
                                   F.min("o").alias("n_since")))
    touched = touched.join(new_part, KEY, "left")

    keeps_old = same & (F.col("f_bnd").isNull() | (F.col("f_bnd") < F.col("s_since")))
    splits_old = same & F.col("f_bnd").isNotNull() & (F.col("f_bnd") >= F.col("s_since"))
    touched = touched.withColumn("_split", F.coalesce(splits_old, F.lit(False))).persist()
    cached.append(touched)

    split_keys = touched.where("_split").select(*KEY, "f_bnd", "s_last")
    first_date = split_keys.agg(F.min(F.to_date("f_bnd.t"))).first()[0]
    if first_date is not None:
        hist = (spark.read.parquet(history)
                .where((F.col("planning_date") >= F.lit(first_date))
                       & (F.col("batch_id") != batch_id))
                .select(*KEY, o.alias("o")))
        old_part = (hist.join(split_keys, KEY)
                    .where((F.col("o") > F.col("f_bnd")) & (F.col("o") <= F.col("s_last")))
                    .groupBy(*KEY).agg(F.count(F.lit(1)).alias("h_runs"),
                                       F.min("o").alias("h_since")))
    else:
        old_part = spark.createDataFrame(
            [], "scn_id long, que_id long, h_runs long, "
                "h_since struct<t: timestamp_ntz, id: long>")
    touched = touched.join(old_part, KEY, "left")

    old_runs = (F.when(keeps_old, F.col("s_runs")).when(F.col("_split"), F.col("h_runs"))
                .otherwise(F.lit(0)))
    old_since = F.when(keeps_old, F.col("s_since")).when(F.col("_split"), F.col("h_since"))
    since = F.least(old_since, F.col("n_since"))
    updated = touched.select(
        *KEY, F.col("f_status").alias("status"), F.col("f_last.t").alias("last_t"),
        F.col("f_last.id").alias("last_id"), since.t.alias("since_t"),
        since.id.alias("since_id"),
        (F.coalesce(old_runs, F.lit(0)) + F.coalesce(F.col("n_runs"), F.lit(0)))
        .cast("long").alias("streak_runs"),
        F.col("f_bnd.t").alias("bnd_t"), F.col("f_bnd.id").alias("bnd_id"))
    untouched = old.select(*STATE_COLUMNS).join(latest_new.select(*KEY), KEY, "left_anti")
    return untouched.unionByName(updated)


def _batch_writer(spark: SparkSession, history: str, state: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        cached: list[DataFrame] = []
        try:
            new = _new_runs(spark, batch, history, batch_id, cached).persist()
            cached.append(new)
            old, old_slot = read_state(spark, state, before_batch=batch_id)
            result = update_state(spark, old, new, history, batch_id, cached)
            # Write the version the batch did not read, so a failure mid-write
            # leaves the state it started from intact.
            slot = _slots(state)[1 if old_slot == 0 else 0]
            (result.withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").parquet(slot))
            _append_history(spark, new, history, batch_id)
        finally:
            for frame in cached:
                frame.unpersist()
            batch.unpersist()
    return write


def start_current_status(spark: SparkSession, source: str, history: str, state: str,
                         checkpoint: str, available_now: bool = True,
                         max_files: int | None = None) -> StreamingQuery:
    """Stream status deliveries from ``source`` and keep the current status."""
    reader = spark.readStream.schema(STATUS_RESULTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (reader.parquet(source).writeStream
             .foreachBatch(_batch_writer(spark, history, state))
             .option("checkpointLocation", checkpoint))
    if available_now:
        query = query.trigger(availableNow=True)
    return query.start()


def read_current_status(spark: SparkSession, state: str) -> DataFrame:
    latest, _ = read_state(spark, state)
    return latest.select(*KEY, F.col("status").cast("int").alias("status"),
                         F.col("last_t").alias("last_time"),
                         F.col("since_t").alias("since_time"), "streak_runs")
