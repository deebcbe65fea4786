"""Migration of stored water levels from the loggers' fixed UTC-5 clock to true instants.

Stamps at second 59 belong to the next second.  Rows without a level are set aside first; where several
readings then fall on one instant, the one stored first stays, as a later one is the first of a new
deployment.  Every stored row ends up in the new table or in quarantine, and the new table is published only
if their counts agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlake.functions.time import civil_to_instant, fix_second_59
from stormlake.operators.quality import differing_ranges, digest_tree
from stormlake.operators.timeseries import keep_first
from stormlake.session import write_aside
from stormlake.sources.sinks import append_table, refresh_table
from stormlake.sources.tables import table

LOGGER_ZONE = "-05:00"
COLUMNS = ["ow_uid", "dtime", "level_ft", "date_added"]
RANGES = ["ow_uid", "month", "day"]


def on_true_clock(old: DataFrame) -> DataFrame:
    """Stored levels with ``dtime``, the instant of ``recorded_at``."""
    return old.select("record_uid", "ow_uid", civil_to_instant(fix_second_59("recorded_at"), LOGGER_ZONE).alias("dtime"), "level_ft", "date_added")


def migrated_levels(old: DataFrame) -> DataFrame:
    """One level per well and instant, with the day it was first loaded."""
    valid = on_true_clock(old).where("level_ft IS NOT NULL")
    return keep_first(valid, ["ow_uid", "dtime"], ["record_uid"]).select(COLUMNS)


def with_outcome(old: DataFrame) -> DataFrame:
    """Every stored level with its ``outcome``: kept, rejected (no level) or collision (its instant is taken)."""
    missing = F.col("level_ft").isNull()
    place = F.row_number().over(Window.partitionBy("ow_uid", "dtime", missing).orderBy("record_uid"))
    return on_true_clock(old).withColumn("outcome", F.when(missing, "rejected").when(place == 1, "kept").otherwise("collision"))


def earlier_differences(levels: DataFrame, earlier: DataFrame) -> DataFrame:
    """Readings that an earlier migration lacks, has in excess or holds with another level: ``earlier_ft`` beside ``level_ft``."""
    held = earlier.select("ow_uid", F.col("recorded_at").cast("timestamp").alias("dtime"), F.col("level_ft").alias("earlier_ft"), F.lit(True).alias("_held"))
    both = levels.select("ow_uid", "dtime", "level_ft", F.lit(True).alias("_new")).join(held, ["ow_uid", "dtime"], "full")
    same = F.col("_held") & F.col("_new") & F.col("level_ft").eqNullSafe(F.col("earlier_ft"))
    return both.where(~F.coalesce(same, F.lit(False))).select("ow_uid", "dtime", "level_ft", "earlier_ft")


def migrate_level_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored water levels on their true instants, each with the day it was first loaded."""
    return migrated_levels(table(spark, tables_dir, "well_records").where("record_kind = 'old level'"))


def level_migration_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells, months and days in which the levels migrated earlier differ from those that the old ones give now.

    Level 0 is the whole table, 1 a well, 2 its month and 3 its day, each with the rows that either side holds.
    """
    records = table(spark, tables_dir, "well_records")
    held = records.where("record_kind = 'new level'").select("ow_uid", F.col("recorded_at").cast("timestamp").alias("dtime"), "level_ft")
    trees = [digest_tree(rows.select("ow_uid", "dtime", "level_ft", F.trunc("dtime", "month").alias("month"), F.to_date("dtime").alias("day")),
                         RANGES, ["ow_uid", "dtime", "level_ft"])
             for rows in (migrated_levels(records.where("record_kind = 'old level'")), held)]
    return differing_ranges(*trees, RANGES).withColumnsRenamed({"left_rows": "expected_rows", "right_rows": "stored_rows"})


def run_level_migration(spark: SparkSession, records: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Publish the migrated levels of ``records`` at ``target`` and append all other rows to ``quarantine``.

    Nothing is written to either if the counts disagree; that is an error.  Returns the collisions per well.
    """
    old = records.where("record_kind = 'old level'")
    settled = write_aside(with_outcome(old), "level-migration")
    levels = write_aside(settled.where("outcome = 'kept'").select(COLUMNS), "migrated-levels")
    aside = settled.where("outcome <> 'kept'")
    n_old, n_aside, n_new = old.count(), aside.count(), levels.count()
    if n_new != n_old - n_aside:
        raise ValueError(f"{n_old} stored levels, but {n_new} migrated and {n_aside} in quarantine")
    append_table(aside, quarantine)
    refresh_table(levels, target)
    return settled.where("outcome = 'collision'").groupBy("ow_uid").agg(F.count("*").alias("n_collisions"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MIGRATE_LEVEL_TABLE_SQL = """
SELECT ow_uid, dtime, level_ft, date_added
FROM (SELECT *, row_number() OVER (PARTITION BY ow_uid, dtime ORDER BY record_uid) AS place
      FROM (SELECT record_uid, ow_uid, level_ft, date_added,
                   (recorded_at + INTERVAL 5 HOUR + CASE WHEN second(recorded_at) = 59 THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END)
                     AT TIME ZONE 'UTC' AS dtime
            FROM well_records WHERE record_kind = 'old level' AND level_ft IS NOT NULL))
WHERE place = 1
"""

# Readings are counted on both sides; a range differs if one of its readings occurs more often on one side.
LEVEL_MIGRATION_RANGES_SQL = f"""
WITH sides AS (
  SELECT ow_uid, dtime, level_ft, 1 AS expected, 0 AS stored FROM ({MIGRATE_LEVEL_TABLE_SQL})
  UNION ALL
  SELECT ow_uid, recorded_at AT TIME ZONE 'UTC', level_ft, 0, 1 FROM well_records WHERE record_kind = 'new level'),
readings AS (
  SELECT ow_uid, CAST(date_trunc('month', dtime) AS DATE) AS month, CAST(dtime AS DATE) AS day, dtime, level_ft,
         sum(expected) AS expected, sum(stored) AS stored
  FROM sides GROUP BY ALL)
SELECT CAST(3 - GROUPING(ow_uid) - GROUPING(month) - GROUPING(day) AS INTEGER) AS level, ow_uid, month, day,
       CAST(sum(expected) AS BIGINT) AS expected_rows, CAST(sum(stored) AS BIGINT) AS stored_rows
FROM readings GROUP BY ROLLUP (ow_uid, month, day) HAVING bool_or(expected <> stored)
"""
