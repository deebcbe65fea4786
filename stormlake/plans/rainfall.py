"""Rainfall jobs: gauge loads, storms, interval tagging and rain checks.

The gauge feed delivers samples in arrival order, with re-sent rows,
corrections and late rows.  The jobs here keep the first arrival per gauge and
instant, load only samples after each gauge's stored mark, cut the series into
storms (positive samples, a gap of more than six hours starts a new burst, a
burst of at least 0.10 in is a storm) and check that rain is conserved.

Radar archives deliver civil time with an EST/EDT label per row; the import
turns them into instants and feeds the same storm operator keyed by cell.

Every function named after a job takes ``(spark, tables_dir)`` and returns a
``DataFrame``; the ``load_*`` runners also write to a store folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.functions.rules import depth_bin
from stormlake.functions.time import civil_date, floor_instant, labelled_to_instant
from stormlake.operators.quality import promote_if_valid
from stormlake.operators.spatial import nearest
from stormlake.operators.timeseries import (BUCKET, after_marks, detect_storms, high_water_marks, keep_first,
                                            tag_intervals, time_bucket, withhold_latest)
from stormlake.session import cut_lineage
from stormlake.sources.sinks import append_table, log_run, month_of, not_stored, read_stored, update_marks
from stormlake.sources.tables import table

GAGE = "gage_uid"
RADAR = "radar_uid"
SAMPLE_SCHEMA = "gage_uid bigint, dtime timestamp, rainfall_in decimal(8,4)"
STORM_COLUMNS = ["eventdatastart", "eventdataend", "eventduration_hr", "eventpeakintensity_inhr",
                 "eventavgintensity_inhr", "eventdepth_in"]
STORM_SCHEMA = ("gage_uid bigint, eventdatastart timestamp, eventdataend timestamp, "
                "eventduration_hr decimal(8,4), eventpeakintensity_inhr decimal(8,4), "
                "eventavgintensity_inhr decimal(8,4), eventdepth_in decimal(8,4)")


# ---------------------------------------------------------------- operators

def gauge_samples(raw: DataFrame, bucketed: bool = False) -> DataFrame:
    """First arrival per gauge and instant after the floor date; rows without a value are dropped.

    A later row for the same gauge and instant (a re-send or a correction)
    never replaces the first one, which is the one already stored.  With
    ``bucketed`` the rows are shuffled once by gauge and day and keep the
    day bucket ``_b``: the dedupe and the storm windows that follow then
    share that one shuffle.
    """
    valid = raw.where(F.col("rainfall_in").isNotNull() & (F.col("dtime") > floor_instant())).select(GAGE, "dtime", "rainfall_in", "reading_id")
    if not bucketed:
        return keep_first(valid, [GAGE, "dtime"], ["reading_id"]).select(GAGE, "dtime", "rainfall_in")
    b = valid.withColumn(BUCKET, time_bucket("dtime")).repartition(GAGE, BUCKET)
    return keep_first(b, [GAGE, BUCKET, "dtime"], ["reading_id"]).select(GAGE, BUCKET, "dtime", "rainfall_in")


def new_gauge_samples(raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Samples strictly later than their gauge's stored mark (the floor date without one)."""
    marks = high_water_marks(stored, GAGE, "dtime") if stored is not None else None
    return after_marks(gauge_samples(raw), marks, GAGE, "dtime")


def gauge_storms(samples: DataFrame, key: str = GAGE) -> DataFrame:
    """Storm table of a rain series keyed by ``key``."""
    return detect_storms(samples, key, "dtime", "rainfall_in", gap_hours=6, interval_minutes=15,
                         min_depth="0.10")


def catalog_storms(storms: DataFrame) -> DataFrame:
    """Storms with the depth type of the storm tables; a depth of 10,000 in or more does not fit it and is NULL."""
    return storms.withColumn("eventdepth_in", F.col("eventdepth_in").try_cast("decimal(8,4)"))


def closed_storms(samples: DataFrame, stored_storms: DataFrame | None = None, key: str = GAGE) -> DataFrame:
    """Storms of the samples after each sensor's last stored storm, the newest withheld.

    The newest storm of a sensor may still continue in the next load, so it
    is only stored once a later storm exists.
    """
    if stored_storms is not None:
        resume = stored_storms.groupBy(key).agg(F.max("eventdataend").alias("last_dtime"))
        samples = after_marks(samples, resume, key, "dtime")
    return catalog_storms(withhold_latest(gauge_storms(samples, key), key))


def batch_summary(samples: DataFrame, key: str = GAGE) -> DataFrame:
    """Count, first and last instant and exact total per sensor of a load."""
    return samples.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("dtime").alias("first_dtime"),
        F.max("dtime").alias("last_dtime"),
        F.sum(F.col("rainfall_in").cast("decimal(18,4)")).cast("decimal(18,4)").alias("total_in"))


def tag_samples(samples: DataFrame, storms: DataFrame, key: str = GAGE) -> DataFrame:
    """Every sample with the start of the storm whose closed span holds it, else NULL."""
    return tag_intervals(samples, storms, key, "dtime", "eventdatastart", "eventdataend",
                         keep=["eventdatastart"])


def rain_balance_of(tagged: DataFrame, storms: DataFrame, key: str = GAGE) -> DataFrame:
    """Rain inside storms against the sum of stored storm depths, per sensor.

    The stored depths carry two decimals, so a tolerance of 0.01 per storm
    plus 0.01 absorbs their rounding.
    """
    dec = "decimal(18,4)"
    rain = tagged.groupBy(key).agg(
        F.sum(F.col("rainfall_in").cast(dec)).cast(dec).alias("total_in"),
        F.coalesce(F.sum(F.when(F.col("eventdatastart").isNotNull(), F.col("rainfall_in").cast(dec))),
                   F.lit(0).cast(dec)).cast(dec).alias("inside_in"))
    depth = storms.groupBy(key).agg(F.sum(F.col("eventdepth_in").cast(dec)).cast(dec).alias("storm_depth_in"),
                                    F.count(F.lit(1)).alias("n_storms"))
    out = rain.join(depth, key, "left").select(
        key, "total_in", "inside_in", (F.col("total_in") - F.col("inside_in")).cast(dec).alias("outside_in"),
        F.coalesce("storm_depth_in", F.lit(0).cast(dec)).alias("storm_depth_in"),
        F.coalesce("n_storms", F.lit(0).cast("long")).alias("n_storms"))
    tolerance = F.lit(0.01).cast("decimal(10,4)") * F.col("n_storms") + F.lit(0.01).cast("decimal(10,4)")
    return out.withColumn("balanced", F.abs(F.col("inside_in") - F.col("storm_depth_in")) <= tolerance)


def reconcile_totals(raw: DataFrame, loaded: DataFrame, key: str, value: str) -> DataFrame:
    """Row counts and exact sums per sensor of a feed and of what was loaded from it.

    Feed rows without a value are not counted.  A sensor with no loaded rows
    compares as 0 rows and 0.
    """
    dec = "decimal(18,4)"

    def totals(df, prefix):
        v = df.where(F.col(value).isNotNull())
        return v.groupBy(key).agg(F.count(F.lit(1)).alias(prefix + "_rows"),
                                  F.sum(F.col(value).cast(dec)).cast(dec).alias(prefix + "_in"))

    keys = raw.select(key).distinct()
    out = (keys.join(totals(raw, "raw"), key, "left").join(totals(loaded, "loaded"), key, "left")
           .select(key, *[F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in
                          (("raw_rows", "long"), ("raw_in", dec), ("loaded_rows", "long"), ("loaded_in", dec))]))
    return out.select(key, "raw_rows", "raw_in", "loaded_rows", "loaded_in",
                      (F.col("raw_rows") - F.col("loaded_rows")).alias("dropped_rows"),
                      (F.col("raw_rows").eqNullSafe(F.col("loaded_rows"))
                       & F.col("raw_in").eqNullSafe(F.col("loaded_in"))).alias("matches"))


def feed_constraint_violations(raw: DataFrame) -> DataFrame:
    """Violations of the stored rain table's rules in a raw feed, one row per rule.

    NOT NULL value, unique (gauge, instant) counting rows beyond the first,
    and no negative depth.  One aggregation pass plus one keyed count.
    """
    nulls = raw.agg(F.count_if(F.col("rainfall_in").isNull()).alias("n_violations"))
    negative = raw.agg(F.count_if(F.col("rainfall_in") < 0).alias("n_violations"))
    repeats = (raw.groupBy(GAGE, "dtime").agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("n_violations")))
    return (nulls.select(F.lit("not_null_rainfall").alias("rule"), F.col("n_violations").cast("long"))
            .unionByName(repeats.select(F.lit("unique_gage_time").alias("rule"), F.col("n_violations").cast("long")))
            .unionByName(negative.select(F.lit("range_rainfall").alias("rule"), F.col("n_violations").cast("long"))))


def radar_samples(raw: DataFrame) -> DataFrame:
    """Radar archive rows as unique (cell, instant) samples with positive depth.

    The EST/EDT label resolves the repeated autumn hour.  Exact repeats count
    once; two values for one instant keep the larger.  Depths are rounded
    half up to four decimals.
    """
    inst = labelled_to_instant("dtime_raw", "tzone")
    pos = raw.where(F.col("rainfall_in") > 0).select(
        F.col(RADAR), inst.alias("dtime"), F.col("rainfall_in"))
    return (pos.where(F.col("dtime").isNotNull()).groupBy(RADAR, "dtime")
            .agg(F.max("rainfall_in").alias("rainfall_in"))
            .select(RADAR, "dtime", F.round(F.col("rainfall_in").cast("decimal(20,8)"), 4)
                    .cast("decimal(8,4)").alias("rainfall_in")))


# ---------------------------------------------------------------- jobs over a tables folder

def load_gauge_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New gauge samples, first arrival per gauge and instant, after each gauge's mark."""
    return new_gauge_samples(table(spark, tables_dir, "gauge_rain"))


def all_gauge_storms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All storms of every gauge, with depths of any size."""
    return gauge_storms(gauge_samples(table(spark, tables_dir, "gauge_rain"), bucketed=True))


def storm_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All storms of every gauge with their metrics."""
    return catalog_storms(all_gauge_storms(spark, tables_dir))


def load_closed_storms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storms of each gauge except its newest, which may still continue."""
    return closed_storms(gauge_samples(table(spark, tables_dir, "gauge_rain"), bucketed=True))


def load_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gauge: count, first and last instant and total depth of a load."""
    return batch_summary(load_gauge_rain(spark, tables_dir))


def tag_storm_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gauge sample with the storm that holds it."""
    samples = gauge_samples(table(spark, tables_dir, "gauge_rain"), bucketed=True)
    return tag_samples(samples.drop(BUCKET), gauge_storms(samples))


def rain_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gauge, rain inside storms against the sum of storm depths."""
    samples = gauge_samples(table(spark, tables_dir, "gauge_rain"), bucketed=True)
    storms = gauge_storms(samples)
    return rain_balance_of(tag_samples(samples.drop(BUCKET), storms), storms)


def storm_depth_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting depth class of every gauge storm."""
    storms = storm_catalog(spark, tables_dir)
    return storms.select(GAGE, "eventdatastart", "eventdepth_in", depth_bin("eventdepth_in").alias("depth_bin"))


def import_radar_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radar rows as unique instants with positive rainfall."""
    return radar_samples(table(spark, tables_dir, "radar_rain_raw"))


def radar_storms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storms and metrics per radar cell."""
    return catalog_storms(gauge_storms(import_radar_archive(spark, tables_dir), RADAR))


def reconcile_rain_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and sums per gauge, raw feed against loaded samples."""
    raw = table(spark, tables_dir, "gauge_rain")
    return reconcile_totals(raw, new_gauge_samples(raw), GAGE, "rainfall_in")


def reading_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of rain-table rule violations in the raw gauge feed."""
    return feed_constraint_violations(table(spark, tables_dir, "gauge_rain"))


def gauge_day_gaps(samples: DataFrame, key: str = GAGE) -> DataFrame:
    """Per sensor: US Eastern days from its first to its last sample, and how many hold no sample.

    Days with data are a distinct (sensor, day) aggregate; the span is the
    min and max of those days, so no calendar is exploded.
    """
    days = samples.select(key, civil_date(F.col("dtime")).alias("day")).distinct()
    per = days.groupBy(key).agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                F.count(F.lit(1)).alias("days_with_data"))
    n_days = (F.datediff("last_day", "first_day") + 1).cast("int")
    return per.select(key, "first_day", "last_day", n_days.alias("n_days"),
                      (n_days - F.col("days_with_data")).cast("int").alias("days_without_data"))


def storm_radar_depths(storms: DataFrame, radar: DataFrame, gauge_cell: DataFrame) -> DataFrame:
    """Each gauge storm beside the rain its radar cell recorded over the same closed span.

    ``gauge_cell`` maps each gauge to its radar cell.  Radar samples are
    tagged with the storm span of each gauge mapped to their cell by a
    bucketed range join keyed by cell.
    """
    spans = storms.join(gauge_cell, GAGE).select(RADAR, GAGE, "eventdatastart", "eventdataend", "eventdepth_in")
    tagged = tag_intervals(radar, spans.select(RADAR, "eventdatastart", "eventdataend", GAGE),
                           RADAR, "dtime", "eventdatastart", "eventdataend", keep=["eventdatastart", GAGE])
    sums = (tagged.where(F.col("eventdatastart").isNotNull())
            .groupBy(GAGE, "eventdatastart").agg(F.sum(F.col("rainfall_in").cast("decimal(18,4)")).alias("_r")))
    out = spans.join(sums, [GAGE, "eventdatastart"], "left")
    radar_in = F.coalesce(F.col("_r"), F.lit(0)).cast("decimal(18,4)")
    return out.select(GAGE, "eventdatastart", "eventdataend", "eventdepth_in", RADAR,
                      radar_in.alias("radar_depth_in"),
                      F.try_divide(radar_in, F.col("eventdepth_in")).cast("decimal(18,4)").alias("radar_to_gauge"))


def gauge_data_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without any sample per gauge, between its first and last sample."""
    return gauge_day_gaps(gauge_samples(table(spark, tables_dir, "gauge_rain")))


def gauge_radar_storm_depths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gauge storm with the depth its nearest radar cell recorded over the storm."""
    st = table(spark, tables_dir, "stations")
    gages = st.where(F.col("station_kind") == "gage").select(F.col("station_uid").alias(GAGE), "lon_wgs84", "lat_wgs84")
    cells = st.where(F.col("station_kind") == "radar")
    gauge_cell = nearest(gages, GAGE, "lon_wgs84", "lat_wgs84", cells, "station_uid", "lon_wgs84", "lat_wgs84", RADAR)
    return storm_radar_depths(all_gauge_storms(spark, tables_dir), import_radar_archive(spark, tables_dir), gauge_cell)


# ---------------------------------------------------------------- runners that write to a store

def stored_samples_to_recut(spark: SparkSession, store_dir: str, stored_storms: DataFrame | None = None) -> DataFrame:
    """Stored gauge samples from the month of the earliest resume point on.

    A gauge resumes after the end of its last stored storm, or at the floor
    date without one.  The month bound is a partition filter, so older
    months are never read; the per-gauge bound is applied afterwards.
    """
    store = store_dir.rstrip("/")
    if stored_storms is None:
        stored_storms = read_stored(spark, f"{store}/gage_event", STORM_SCHEMA)
    resume = stored_storms.groupBy(GAGE).agg(F.max("eventdataend").alias("last_dtime"))
    gauges = read_stored(spark, f"{store}/gage_marks", f"{GAGE} bigint, last_dtime timestamp").select(GAGE)
    earliest = (gauges.join(resume, GAGE, "left")
                .agg(month_of(F.min(F.coalesce(F.col("last_dtime"), floor_instant()))).alias("m")).first()["m"])
    samples = read_stored(spark, f"{store}/gage_rain", SAMPLE_SCHEMA + ", month string")
    if earliest is not None:
        samples = samples.where(F.col("month") >= F.lit(earliest))
    return samples.drop("month")


def run_rainfall_load(spark: SparkSession, feed: DataFrame, store_dir: str, run_id: str,
                      as_of: _dt.date | None = None) -> dict[str, DataFrame | None]:
    """Recurring gauge load: append new samples, then new closed storms.

    ``store_dir`` holds ``gage_rain`` (Parquet, partitioned by month),
    ``gage_marks`` (latest sample per gauge), ``gage_event`` and the two log
    tables.  Samples strictly after each gauge's mark are appended and the
    marks updated; then the stored samples after each gauge's last stored
    storm are cut into storms and all but the newest per gauge are appended.
    The storm step reads only the months from the earliest resume point on.
    A second run with the same feed appends nothing, also when the first one
    stopped before its marks were stored.  Returns the per-gauge write counts.
    """
    store = store_dir.rstrip("/")
    marks = read_stored(spark, f"{store}/gage_marks", f"{GAGE} bigint, last_dtime timestamp")
    fresh = cut_lineage(gauge_samples(after_marks(feed, marks, GAGE, "dtime")).withColumn("month", month_of("dtime")))
    sample_counts = append_table(not_stored(fresh, f"{store}/gage_rain", GAGE), f"{store}/gage_rain",
                                 count_by=[GAGE], partition_by=["month"])
    update_marks(spark, f"{store}/gage_marks", fresh, GAGE)
    log_run(spark, f"{store}/log", run_id, "rainfall", milestones=[(1, 0, "samples appended")],
            writes=sample_counts.withColumn("type", F.lit("gage_rain")), write_type_col="type", as_of=as_of)

    stored_storms = read_stored(spark, f"{store}/gage_event", STORM_SCHEMA)
    samples = stored_samples_to_recut(spark, store, stored_storms)
    storms = closed_storms(samples, stored_storms)
    storm_counts = append_table(storms, f"{store}/gage_event", count_by=[GAGE])
    log_run(spark, f"{store}/log", run_id, "rainfall", milestones=[(2, 0, "storms appended")],
            writes=storm_counts.withColumn("type", F.lit("gage_event")), write_type_col="type", as_of=as_of)
    return {"samples": sample_counts, "storms": storm_counts}


def run_radar_import(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Stage the radar import, check it against the staged copy, then append.

    Only instants the target does not hold yet are imported, so the table
    stays unique on cell and instant across runs.  The checks are the escrow
    round trip: equal row counts, equal per-cell sums and equal sets between
    the computed and the staged rows, and uniqueness of the staged rows; the
    append happens only if all pass.  Returns the check results.
    """
    stored = read_stored(spark, target, f"{RADAR} bigint, dtime timestamp, rainfall_in decimal(8,4)")
    fresh = radar_samples(raw).join(stored.select(RADAR, "dtime"), [RADAR, "dtime"], "left_anti")
    return promote_if_valid(fresh, target, key=RADAR, value="rainfall_in", unique_on=[RADAR, "dtime"])


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes its job's result over the raw tables registered as
# views under their names; the tests compare the jobs with them.

GAUGE_SAMPLES_SQL = """
SELECT gage_uid, dtime, rainfall_in FROM (
  SELECT gage_uid, dtime, rainfall_in,
         row_number() OVER (PARTITION BY gage_uid, dtime ORDER BY reading_id) AS rn
  FROM gauge_rain WHERE rainfall_in IS NOT NULL) WHERE rn = 1
"""


def _storms_sql(samples_sql: str, key: str, depth_type: str = "DECIMAL(8,4)") -> str:
    # Bursts by lag and running sum; metrics in exact integer units
    # (1e-4 in, microseconds) with half-even rounding done by hand.
    # A metric that its type cannot hold is NULL.
    return f"""
WITH s AS ({samples_sql}),
p AS (SELECT {key} AS k, dtime, rainfall_in FROM s WHERE rainfall_in > 0),
b AS (SELECT *, CASE WHEN lag(dtime) OVER w IS NULL
                      OR epoch_us(dtime) - epoch_us(lag(dtime) OVER w) > CAST(21600000000 AS BIGINT)
                     THEN 1 ELSE 0 END AS brk
      FROM p WINDOW w AS (PARTITION BY k ORDER BY dtime)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY k ORDER BY dtime ROWS UNBOUNDED PRECEDING) AS burst FROM b),
m AS (SELECT k, burst, min(dtime) AS st, max(dtime) AS en,
             CAST(sum(rainfall_in) * 10000 AS HUGEINT) AS du, max(rainfall_in) AS peak
      FROM g GROUP BY k, burst HAVING sum(rainfall_in) >= 0.10),
u AS (SELECT *, CAST((epoch_us(en) - epoch_us(st)) / 1000000 + 900 AS HUGEINT) AS secs FROM m)
SELECT k AS {key}, st AS eventdatastart, en AS eventdataend,
       TRY_CAST(round_even(CAST(secs AS DECIMAL(38,10)) / 3600, 4) AS DECIMAL(8,4)) AS eventduration_hr,
       TRY_CAST(peak * 4 AS DECIMAL(8,4)) AS eventpeakintensity_inhr,
       TRY_CAST((du * 3600 // secs + CASE WHEN 2 * (du * 3600 % secs) > secs THEN 1
                                     WHEN 2 * (du * 3600 % secs) = secs AND (du * 3600 // secs) % 2 = 1 THEN 1
                                     ELSE 0 END) / 10000.0 AS DECIMAL(8,4)) AS eventavgintensity_inhr,
       TRY_CAST(round_even(CAST(du AS DECIMAL(38,4)) / 10000, 2) AS {depth_type}) AS eventdepth_in
FROM u
"""


LOAD_GAUGE_RAIN_SQL = GAUGE_SAMPLES_SQL
STORM_CATALOG_SQL = _storms_sql(GAUGE_SAMPLES_SQL, "gage_uid")
LOAD_CLOSED_STORMS_SQL = f"""
WITH st AS ({STORM_CATALOG_SQL})
SELECT * FROM st
WHERE eventdatastart < (SELECT max(eventdatastart) FROM st s2 WHERE s2.gage_uid = st.gage_uid)
"""
LOAD_BATCH_SUMMARY_SQL = f"""
SELECT gage_uid, count(*) AS n_rows, min(dtime) AS first_dtime, max(dtime) AS last_dtime,
       CAST(sum(rainfall_in) AS DECIMAL(18,4)) AS total_in
FROM ({GAUGE_SAMPLES_SQL}) GROUP BY gage_uid
"""
TAG_STORM_SAMPLES_SQL = f"""
WITH s AS ({GAUGE_SAMPLES_SQL}), st AS ({STORM_CATALOG_SQL})
SELECT s.gage_uid, s.dtime, s.rainfall_in, st.eventdatastart
FROM s LEFT JOIN st ON s.gage_uid = st.gage_uid AND s.dtime BETWEEN st.eventdatastart AND st.eventdataend
"""
RAIN_BALANCE_SQL = f"""
WITH t AS ({TAG_STORM_SAMPLES_SQL}), st AS ({_storms_sql(GAUGE_SAMPLES_SQL, "gage_uid", "DECIMAL(18,4)")}),
r AS (SELECT gage_uid, CAST(sum(rainfall_in) AS DECIMAL(18,4)) AS total_in,
             CAST(coalesce(sum(rainfall_in) FILTER (WHERE eventdatastart IS NOT NULL), 0) AS DECIMAL(18,4)) AS inside_in
      FROM t GROUP BY gage_uid),
d AS (SELECT gage_uid, CAST(sum(eventdepth_in) AS DECIMAL(18,4)) AS storm_depth_in, count(*) AS n_storms
      FROM st GROUP BY gage_uid)
SELECT r.gage_uid, total_in, inside_in, CAST(total_in - inside_in AS DECIMAL(18,4)) AS outside_in,
       CAST(coalesce(storm_depth_in, 0) AS DECIMAL(18,4)) AS storm_depth_in, coalesce(n_storms, 0) AS n_storms,
       abs(inside_in - coalesce(storm_depth_in, 0)) <= 0.01 * coalesce(n_storms, 0) + 0.01 AS balanced
FROM r LEFT JOIN d USING (gage_uid)
"""
STORM_DEPTH_BINS_SQL = f"""
SELECT gage_uid, eventdatastart, eventdepth_in,
       CASE WHEN eventdepth_in < 0.5 THEN 1 WHEN eventdepth_in < 1 THEN 2 WHEN eventdepth_in < 1.5 THEN 3
            WHEN eventdepth_in < 2 THEN 4 WHEN eventdepth_in < 3 THEN 5 ELSE 6 END AS depth_bin
FROM ({STORM_CATALOG_SQL})
"""
IMPORT_RADAR_ARCHIVE_SQL = """
SELECT radar_uid, dtime, CAST(round(CAST(max(rainfall_in) AS DECIMAL(20,8)), 4) AS DECIMAL(8,4)) AS rainfall_in
FROM (SELECT radar_uid, rainfall_in,
             CAST(strptime(dtime_raw || CASE tzone WHEN 'EDT' THEN ' -04:00' ELSE ' -05:00' END,
                           '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMPTZ) AS dtime
      FROM radar_rain_raw WHERE rainfall_in > 0 AND tzone IN ('EDT', 'EST'))
GROUP BY radar_uid, dtime
"""
RADAR_STORMS_SQL = _storms_sql(IMPORT_RADAR_ARCHIVE_SQL, "radar_uid")
RECONCILE_RAIN_TOTALS_SQL = f"""
WITH raw AS (SELECT gage_uid, count(rainfall_in) AS raw_rows,
                    CAST(coalesce(sum(rainfall_in), 0) AS DECIMAL(18,4)) AS raw_in
             FROM gauge_rain GROUP BY gage_uid),
ld AS (SELECT gage_uid, count(*) AS loaded_rows, CAST(sum(rainfall_in) AS DECIMAL(18,4)) AS loaded_in
       FROM ({GAUGE_SAMPLES_SQL}) GROUP BY gage_uid)
SELECT raw.gage_uid, raw_rows, raw_in, coalesce(loaded_rows, 0) AS loaded_rows,
       CAST(coalesce(loaded_in, 0) AS DECIMAL(18,4)) AS loaded_in, raw_rows - coalesce(loaded_rows, 0) AS dropped_rows,
       raw_rows = coalesce(loaded_rows, 0) AND raw_in = coalesce(loaded_in, 0) AS matches
FROM raw LEFT JOIN ld USING (gage_uid)
"""
READING_CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'not_null_rainfall' AS rule, count(*) FILTER (WHERE rainfall_in IS NULL) AS n_violations FROM gauge_rain
UNION ALL
SELECT 'unique_gage_time', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM gauge_rain GROUP BY gage_uid, dtime)
UNION ALL
SELECT 'range_rainfall', count(*) FILTER (WHERE rainfall_in < 0) FROM gauge_rain
"""
GAUGE_DATA_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT gage_uid, CAST(timezone('America/New_York', dtime) AS DATE) AS day
           FROM ({GAUGE_SAMPLES_SQL}))
SELECT gage_uid, min(day) AS first_day, max(day) AS last_day, CAST(max(day) - min(day) + 1 AS INTEGER) AS n_days,
       CAST(max(day) - min(day) + 1 - count(*) AS INTEGER) AS days_without_data
FROM d GROUP BY gage_uid
"""
