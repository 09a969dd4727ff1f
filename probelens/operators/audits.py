"""Data-quality reports over raw and cleaned deliveries.

They tell data owners what cleaning removed, how late rows arrive, whether the
stored calendar columns agree with the planning time, which parsing rule
accepts which texts, and whether exported lookup lists have gone stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelens.functions.calendar import calendar_of
from probelens.functions.times import parse_lenient, parse_strict


def invalid_rows(raw: DataFrame, table_name: str, id_col: str, loaded_col: str,
                 reasons: dict[str, F.Column]) -> DataFrame:
    """Rows per reason and load date; every raw row counts under each reason
    it meets. ``repeated_delivery`` counts deliveries of an id beyond its first.
    """
    load_date = F.to_date(F.col(loaded_col))
    per_reason = [F.when(cond, F.lit(name)) for name, cond in reasons.items()]
    flagged = (raw.select(load_date.alias("load_date"),
                          F.explode(F.array(*per_reason)).alias("reason"))
               .where(F.col("reason").isNotNull())
               .groupBy("reason", "load_date").agg(F.count(F.lit(1)).alias("rows")))
    # Repeats: all deliveries of an id minus one, dated by each repeat's load time.
    per_time = raw.groupBy(id_col, loaded_col).agg(F.count(F.lit(1)).alias("_copies"))
    first = F.min(loaded_col).over(Window.partitionBy(id_col))
    repeats = (per_time.withColumn("_first", first)
               .select(F.to_date(loaded_col).alias("load_date"),
                       F.when(F.col(loaded_col) == F.col("_first"), F.col("_copies") - 1)
                       .otherwise(F.col("_copies")).alias("_r"))
               .groupBy("load_date").agg(F.sum("_r").alias("rows"))
               .where(F.col("rows") > 0)
               .select(F.lit("repeated_delivery").alias("reason"), "load_date", "rows"))
    return (flagged.unionByName(repeats)
            .select(F.lit(table_name).alias("table_name"), "reason", "load_date",
                    F.col("rows").cast("long").alias("rows")))


def step_invalid_rows(raw_steps: DataFrame) -> DataFrame:
    d = F.col("rsl_duration")
    return invalid_rows(raw_steps, "step_results", "rsl_id", "rsl_loaded_at", {
        "bad_time": parse_strict("rsl_planningtime").isNull(),
        "null_duration": d.isNull() | F.isnan(d),
        "null_step_name": F.col("rsl_stepname").isNull(),
        "null_calendar": F.col("month").isNull(),
    })


def status_invalid_rows(raw_statuses: DataFrame) -> DataFrame:
    s = F.col("scs_status")
    return invalid_rows(raw_statuses, "status_results", "scs_id", "scs_loaded_at", {
        "bad_time": parse_lenient("scs_planningtime").isNull(),
        "bad_status": s.isNull() | ~s.isin(1, 2),
        "null_calendar": F.col("month").isNull(),
    })


def late_arrivals(clean: DataFrame, table_name: str, late_seconds: int = 7200) -> DataFrame:
    """Delay from planning time to first load, per scenario and planning date.

    The delay is in whole seconds, rounded down.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("planning_time"), F.col("loaded_at"))
    delay = ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("long")
    return (clean.select("scn_id", F.to_date("planning_time").alias("planning_date"),
                         delay.alias("_delay"))
            .groupBy("scn_id", "planning_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_delay") > late_seconds).alias("late_rows"),
                 F.max("_delay").alias("max_delay_s"))
            .select(F.lit(table_name).alias("table_name"), "scn_id", "planning_date", "rows",
                    "late_rows", "max_delay_s"))


def calendar_audit(clean_steps: DataFrame) -> DataFrame:
    """Per column and scenario: steps, null stored values, and stored values
    that differ from the calendar of the planning time.

    All columns are counted in one row per scenario, which then becomes a row per column.
    """
    derived = calendar_of("planning_time")
    counts = clean_steps.groupBy("scn_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(name).isNull()).alias(f"_missing_{name}") for name in derived],
        *[F.count_if(F.col(name) != expr).alias(f"_mismatched_{name}") for name, expr in derived.items()])
    columns = [F.struct(F.lit(name).alias("column_name"), F.col(f"_missing_{name}").alias("missing"),
                        F.col(f"_mismatched_{name}").alias("mismatched")) for name in derived]
    return (counts.select("scn_id", "rows", F.explode(F.array(*columns)).alias("_c"))
            .select("_c.column_name", "scn_id", "rows", "_c.missing", "_c.mismatched"))


def parse_outcomes(raw: DataFrame, text_col: str, table_name: str) -> DataFrame:
    """Rows per outcome of the strict and lenient rules on every raw text."""
    t = F.col(text_col)
    strict_ok = parse_strict(t).isNotNull()
    lenient_ok = parse_lenient(t).isNotNull()
    outcome = (F.when(t.isNull(), "null").when(strict_ok & lenient_ok, "both")
               .when(strict_ok, "strict_only").when(lenient_ok, "lenient_only")
               .otherwise("neither"))
    return (raw.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "outcome", "rows"))


def stale_lookups(exported_constants: DataFrame, derived_constants: DataFrame,
                  exported_sites: DataFrame, derived_sites: DataFrame) -> DataFrame:
    """Rows where an exported lookup value differs from the derived one.

    Inputs have columns scn_id and value (text); a missing value counts as
    different from a present one.
    """
    def compare(kind: str, export: DataFrame, derived: DataFrame) -> DataFrame:
        e = export.select("scn_id", F.col("value").alias("export_value"))
        d = derived.select("scn_id", F.col("value").alias("derived_value"))
        return (e.join(d, "scn_id", "full")
                .where(~F.col("export_value").eqNullSafe(F.col("derived_value")))
                .select(F.lit(kind).alias("kind"), "scn_id", "export_value", "derived_value"))
    return (compare("constant", exported_constants, derived_constants)
            .unionByName(compare("site", exported_sites, derived_sites)))
