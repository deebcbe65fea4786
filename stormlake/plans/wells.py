"""Observation-well jobs: export parsing, incremental loads, coverage and gaps.

Well exports name their well in the file path; lines carry a year-first time
on the fixed UTC-5 logger clock and a value in feet.  Level wells (OW) feed
the level series, groundwater wells (GW, CW) the groundwater series.  The
jobs parse every export line in one scan, match wells by a join, keep one
reading per well and minute, and load only readings after each well's stored
mark.  Coverage (well days holding data) feeds the gap report for collected
deployments.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.functions.ids import series_of_suffix, system_of_site
from stormlake.functions.time import civil_date, civil_to_instant, fiscal_quarter, floor_instant
from stormlake.operators.quality import combine_scalars
from stormlake.operators.relational import assign_keys, symmetric_difference
from stormlake.operators.timeseries import after_marks, high_water_marks, keep_first
from stormlake.session import cut_lineage, scratch_path
from stormlake.sources.exports import export_file_ids, parse_well_lines
from stormlake.sources.sinks import (append_table, export_csv, log_run, month_of, not_stored, read_stored,
                                    refresh_table, update_marks)
from stormlake.sources.tables import table

WELL = "ow_uid"
READING_SCHEMA = "ow_uid bigint, dtime timestamp, value_ft decimal(8,4), series string"


# ---------------------------------------------------------------- operators

def file_wells(lines: DataFrame, wells: DataFrame) -> DataFrame:
    """``file_path, ow_uid, ow_suffix, file_rank`` of every export file whose path names an existing well.

    ``file_rank`` numbers the files in path order (range partition and
    per-partition offsets, no global window), so a line's place in the
    export order is one long, ``file_rank * 2^31 + line_no``.  The join is
    NULL-safe on purpose: a plain equality would let the optimizer infer NOT
    NULL filters on the parsed ids and push them below the per-file
    distinct, parsing the path once per line again.  Wells always carry both
    ids, so the result is the same.
    """
    f = export_file_ids(lines)
    w = wells.select(WELL, F.col("smp_id").alias("_s"), F.col("ow_suffix").alias("_o"))
    cond = f["smp_id"].eqNullSafe(w["_s"]) & f["ow_suffix"].eqNullSafe(w["_o"])
    matched = f.join(w, cond).select("file_path", WELL, "ow_suffix")
    return assign_keys(matched, "file_path", "file_rank")


def matched_lines(lines: DataFrame, wells: DataFrame, snap: str = "round") -> DataFrame:
    """Parsed export lines of files that name an existing well (other lines drop out).

    The file-to-well table has one row per export file; it is joined to the
    lines on the path.  ``line_order`` is the line's place in export order.
    """
    m = parse_well_lines(lines, snap).join(file_wells(lines, wells), "file_path")
    return m.withColumn("line_order", F.col("file_rank") * F.lit(1 << 31) + F.col("line_no"))


def well_readings(lines: DataFrame, wells: DataFrame, snap: str = "round", marks: DataFrame | None = None) -> DataFrame:
    """One reading per well and instant after the floor date; the line with the smallest (file_path, line_no) wins.

    With ``marks``, lines at or before their well's mark are dropped before the choice.  A logger clock that
    was reset to a year before the floor gives no readings.

    The export order is a single long and the payload is fixed-width, so the
    choice is a hash aggregate combined map-side, and only numbers cross the
    shuffle.
    """
    gw = series_of_suffix("ow_suffix") == "groundwater"
    m = matched_lines(lines, wells, snap).select(WELL, "dtime", "value_ft", gw.alias("_gw"), "line_order")
    m = after_marks(m, marks, WELL, "dtime")
    first = keep_first(m, [WELL, "dtime"], ["line_order"])
    series = F.when(F.col("_gw"), F.lit("groundwater")).otherwise(F.lit("level"))
    return first.select(WELL, "dtime", "value_ft", series.alias("series"))


def new_readings(readings: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Readings strictly after their well's stored mark (the floor date without one)."""
    marks = high_water_marks(stored, WELL, "dtime") if stored is not None else None
    return after_marks(readings, marks, WELL, "dtime")


def file_registry(lines: DataFrame, wells: DataFrame, registered: DataFrame | None = None) -> DataFrame:
    """Class each export file as registered, new (a well matches) or orphaned (none does)."""
    files = export_file_ids(lines)
    out = files.join(wells.select("smp_id", "ow_suffix", WELL), ["smp_id", "ow_suffix"], "left")
    status = F.when(F.col(WELL).isNotNull(), F.lit("new")).otherwise(F.lit("orphaned"))
    if registered is not None:
        reg = registered.select("file_path").distinct().withColumn("_reg", F.lit(True))
        out = out.join(reg, "file_path", "left")
        status = F.when(F.col("_reg"), F.lit("registered")).otherwise(status)
    return out.select("file_path", "smp_id", "ow_suffix", WELL, status.alias("status"))


def resolve_registry(lines: DataFrame, wells: DataFrame, registered: DataFrame) -> DataFrame:
    """Class every export file: 'registered', 'new', 'orphaned' (no such well) or 'missing'.

    'missing' files are registered but no longer found among the exports.
    One full outer join of the current files with the registry on the path.
    """
    current = file_registry(lines, wells).withColumn("_here", F.lit(True))
    reg = registered.select("file_path", F.col(WELL).alias("_reg_uid")).distinct()
    j = current.join(reg, "file_path", "full")
    status = (F.when(F.col("_here").isNull(), F.lit("missing"))
              .when(F.col("_reg_uid").isNotNull(), F.lit("registered")).otherwise(F.col("status")))
    return j.select("file_path", "smp_id", "ow_suffix", F.coalesce(F.col(WELL), F.col("_reg_uid")).alias(WELL),
                    status.alias("status"))


def audit_source_tables(registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Class each registered source table as 'unchanged', 'new', 'gone' or 'no_tables'.

    ``registry`` holds ``ow_uid, smp_id, ow_suffix, file_path, datatable``;
    the expected table is ``datatable``, else ``<site>_<suffix>``.
    ``catalog`` lists the tables found, ``file_path, table_name``.  A
    registered file with no table at all in the catalog is 'no_tables'.
    """
    expected = registry.select(WELL, "file_path", F.coalesce(
        F.col("datatable"), F.concat_ws("_", "smp_id", "ow_suffix")).alias("table_name"), F.lit(True).alias("_exp"))
    found = catalog.select("file_path", "table_name", F.lit(True).alias("_found")).distinct()
    any_table = catalog.select("file_path").distinct().withColumn("_has_any", F.lit(True))
    j = expected.join(found, ["file_path", "table_name"], "full").join(any_table, "file_path", "left")
    status = (F.when(F.col("_exp") & F.col("_found"), F.lit("unchanged"))
              .when(F.col("_exp") & F.col("_has_any").isNull(), F.lit("no_tables"))
              .when(F.col("_exp"), F.lit("gone")).otherwise(F.lit("new")))
    return j.select(WELL, "file_path", "table_name", status.alias("status"))


def marks_with_floor(readings: DataFrame, wells: DataFrame) -> DataFrame:
    """Latest reading per well; wells without data get the floor date, routed by suffix."""
    marks = high_water_marks(readings, WELL, "dtime", roster=wells.select(WELL), floor=floor_instant())
    return (marks.join(wells.select(WELL, "ow_suffix"), WELL)
            .select(WELL, series_of_suffix("ow_suffix").alias("series"), "last_dtime", "has_data"))


def coverage(readings: DataFrame) -> DataFrame:
    """Distinct (well, US Eastern day) pairs with data, labelled with their fiscal quarter."""
    days = readings.select(WELL, civil_date(F.col("dtime")).alias("day")).distinct()
    return days.withColumn("fiscal_quarter", fiscal_quarter("day"))


def gap_report(deployments: DataFrame, covered: DataFrame) -> DataFrame:
    """Days without data for collected short- and long-term level deployments.

    The span runs from the deployment date to the earlier of the collection
    date and the memory-full date (15 days per minute of sampling interval),
    ends included; reversed spans are left out.  Days with data are counted by
    a join on the well with the span as a range condition, so each deployment
    meets only its well's covered days.
    """
    d = deployments.where((F.col("sensor_purpose") == 1) & F.col("long_term_lookup_uid").isin(1, 2)
                          & F.col("collection_dtime").isNotNull())
    start = F.to_date("deployment_dtime")
    full = F.date_add(start, (F.col("interval_min") * 15))
    end = F.least(F.to_date("collection_dtime"), F.coalesce(full, F.to_date("collection_dtime")))
    spans = (d.select("deployment_uid", WELL, start.alias("start_day"), end.alias("end_day"))
             .where(F.col("end_day") >= F.col("start_day")))
    c = covered.select(F.col(WELL).alias("_w"), "day")
    hits = (spans.join(c, (spans[WELL] == c["_w"]) & c["day"].between(spans["start_day"], spans["end_day"]))
            .groupBy("deployment_uid").agg(F.count(F.lit(1)).alias("_with")))
    n_days = (F.datediff("end_day", "start_day") + 1).cast("int")
    return (spans.join(hits, "deployment_uid", "left")
            .select("deployment_uid", WELL, "start_day", "end_day", n_days.alias("n_days"),
                    (n_days - F.coalesce(F.col("_with"), F.lit(0))).cast("int").alias("days_without_data")))


def sump_correct(levels: DataFrame, wells: DataFrame) -> DataFrame:
    """Level minus the well's sump depth, never below zero; an unknown sump gives 0.

    The sump is the well's override, else 0 for a lined well, else unknown.
    """
    w = wells.select(WELL, F.coalesce(F.col("sump_depth_ft"),
                                      F.when(F.col("lined") == F.lit(True), F.lit(0).cast("decimal(8,4)")))
                     .alias("_sump"))
    diff = F.greatest(F.col("value_ft") - F.col("_sump"), F.lit(0).cast("decimal(9,4)"))
    level = F.when(F.col("_sump").isNull(), F.lit(0).cast("decimal(8,4)")) \
        .otherwise(F.round(diff, 4).cast("decimal(8,4)"))
    return levels.join(w, WELL, "left").select(WELL, "dtime", level.alias("level_ft"))


# ---------------------------------------------------------------- jobs over a tables folder

def _readings(spark: SparkSession, tables_dir: str, snap: str = "round") -> DataFrame:
    return well_readings(table(spark, tables_dir, "level_lines"), table(spark, tables_dir, "wells"), snap)


def load_well_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean level and groundwater readings per well, after each well's mark."""
    return new_readings(_readings(spark, tables_dir))


def well_file_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file with the well its path names and its status."""
    return file_registry(table(spark, tables_dir, "level_lines"), table(spark, tables_dir, "wells"))


def well_high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading time per well, floor date for wells without data."""
    return marks_with_floor(_readings(spark, tables_dir), table(spark, tables_dir, "wells"))


def export_well_levels_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings written as a CSV folder with a header, read back."""
    return export_csv(load_well_levels(spark, tables_dir), scratch_path(spark, "well-levels-csv"))


def repair_level_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the one-second clock fix instead of rounding, collisions dropped."""
    return _readings(spark, tables_dir, snap="fix59").select(WELL, "dtime", "value_ft")


def well_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct well days with readings and their fiscal quarters."""
    return coverage(_readings(spark, tables_dir))


def well_data_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without data for each collected short- or long-term level deployment."""
    return gap_report(table(spark, tables_dir, "deployments"), coverage(_readings(spark, tables_dir)))


def earliest_well_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First reading date of every well, with fiscal quarter and system."""
    first = _readings(spark, tables_dir).groupBy(WELL).agg(F.min("dtime").alias("_first"))
    wells = table(spark, tables_dir, "wells").select(WELL, "smp_id")
    day = civil_date(F.col("_first"))
    return first.join(wells, WELL).select(WELL, "smp_id", day.alias("first_day"),
                                          fiscal_quarter(day).alias("fiscal_quarter"),
                                          system_of_site("smp_id").alias("system_id"))


def sump_corrected_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level readings less each well's sump depth, floored at zero."""
    levels = _readings(spark, tables_dir).where(F.col("series") == "level")
    return sump_correct(levels, table(spark, tables_dir, "wells"))


def work_queue(readings: DataFrame, wells: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """Level reading counts of first wells at sites with storage, largest first; with ``results``, only wells that it lacks."""
    first = wells.where((F.col("ow_suffix") == "OW1") & (F.col("storage_depth_ft") > 0)).select(WELL, "smp_id")
    if results is not None:
        first = first.join(results.select(WELL).distinct(), WELL, "left_anti")
    counts = readings.where(F.col("series") == "level").groupBy(WELL).agg(F.count(F.lit(1)).alias("n_readings"))
    return counts.join(first, WELL).select(WELL, "smp_id", "n_readings").orderBy(F.col("n_readings").desc(), F.col(WELL).asc())


def pending_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level reading counts of first wells at sites with storage, largest first."""
    return work_queue(_readings(spark, tables_dir), table(spark, tables_dir, "wells"))


def deployments_in_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployments collected within the time span of the current load for their well."""
    batch = load_well_levels(spark, tables_dir).groupBy(WELL).agg(
        F.min("dtime").alias("batch_first"), F.max("dtime").alias("batch_last"))
    d = table(spark, tables_dir, "deployments").where(F.col("collection_dtime").isNotNull())
    collected = civil_to_instant(F.col("collection_dtime"))
    return (d.join(batch, WELL).where(collected.between(F.col("batch_first"), F.col("batch_last")))
            .select("deployment_uid", WELL, "batch_first", "batch_last"))


def migration_report(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare a migrated level table with the old one it came from.

    ``old`` has ``ow_uid, recorded_at, level_ft`` on the fixed UTC-5 clock, ``new`` the same in
    UTC.  Readings at second 59 belong to the next second; where another old reading
    already holds that time, the earlier one wins and the other is a collision.
    One row: n_old, n_collisions, n_new, count_ok, n_differ, rows_match.
    """
    shift = F.expr("INTERVAL 5 HOURS") + F.when(F.second("recorded_at") == 59, F.expr("INTERVAL 1 SECOND")).otherwise(F.expr("INTERVAL 0 SECOND"))
    moved = old.select(WELL, (F.col("recorded_at") + shift).alias("dtime"), "recorded_at", "level_ft")
    expected = keep_first(moved, [WELL, "dtime"], ["recorded_at", "level_ft"]).select(WELL, "dtime", "level_ft")
    held = new.select(WELL, F.col("recorded_at").alias("dtime"), "level_ft")

    def n(df):
        return df.agg(F.count(F.lit(1)))

    summary = combine_scalars(n_old=n(old), n_expected=n(expected), n_new=n(new), n_differ=n(symmetric_difference(expected, held)))
    return summary.select("n_old", (F.col("n_old") - F.col("n_expected")).alias("n_collisions"), "n_new",
                          (F.col("n_new") == F.col("n_expected")).alias("count_ok"), "n_differ",
                          (F.col("n_differ") == 0).alias("rows_match"))


def verify_level_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the stored levels after their migration to UTC against those before it."""
    records = table(spark, tables_dir, "well_records")
    return migration_report(records.where("record_kind = 'old level'"), records.where("record_kind = 'new level'"))


# ---------------------------------------------------------------- runner that writes to a store

def run_well_load(spark: SparkSession, lines: DataFrame, wells: DataFrame, store_dir: str, run_id: str,
                  as_of: _dt.date | None = None, deployments: DataFrame | None = None) -> dict[str, DataFrame | None]:
    """Recurring well load into ``store_dir``.

    Registers new export files with their well, quarantines the lines of
    files whose well does not exist, and appends readings after each well's
    stored mark to the level or groundwater table.  Those tables are
    partitioned by month; marks are kept per well in a small table.  The
    exports are parsed once for both series and only the new rows are
    materialized.  The new well days are added to the coverage table, and
    milestones and rows written per well are logged.  A second run with the
    same exports appends nothing.  Each newly orphaned file gets a run-log
    note; with ``deployments`` a new version of the gap table is published.
    """
    store = store_dir.rstrip("/")
    day = as_of or _dt.date.today()
    registered = read_stored(spark, f"{store}/file_registry", "file_path string, smp_id string, "
                             "ow_suffix string, ow_uid bigint, status string")
    reg = file_registry(lines, wells, registered)
    orphans = reg.where(F.col("status") == "orphaned")
    append_table(reg.where(F.col("status") == "new").withColumn("status", F.lit("registered")),
                 f"{store}/file_registry")
    kept = read_stored(spark, f"{store}/quarantine", "file_path string, line_no int, line string").select("file_path").distinct()
    fresh_orphans = cut_lineage(orphans.join(kept, "file_path", "left_anti"))
    quarantined = append_table(lines.join(fresh_orphans.select("file_path"), "file_path", "left_semi"),
                               f"{store}/quarantine", count_by=["file_path"])
    (fresh_orphans.select(F.lit(run_id).alias("run_id"), F.lit("wells").alias("job"), F.lit(day).alias("date"),
                          F.lit(3).alias("milestone"), F.lit(1).alias("exit_code"),
                          F.concat(F.lit("orphaned file: "), F.col("file_path")).alias("note"))
     .write.mode("append").parquet(f"{store}/log/run_log"))
    marks = read_stored(spark, f"{store}/level_marks", f"{WELL} bigint, last_dtime timestamp").unionByName(
        read_stored(spark, f"{store}/groundwater_marks", f"{WELL} bigint, last_dtime timestamp"))
    fresh = cut_lineage(well_readings(lines, wells, marks=marks))
    counts, new_days = {}, []
    for series in ("level", "groundwater"):
        rows = fresh.where(F.col("series") == series).withColumn("month", month_of("dtime"))
        counts[series] = append_table(not_stored(rows, f"{store}/{series}", WELL), f"{store}/{series}",
                                      count_by=[WELL], partition_by=["month"])
        new_days.append(coverage(rows))
        log_run(spark, f"{store}/log", run_id, "wells", milestones=[(1, 0, f"{series} appended")],
                writes=counts[series].withColumn("type", F.lit(series)), write_type_col="type", as_of=as_of)
    stored_days = read_stored(spark, f"{store}/coverage", f"{WELL} bigint, day date, fiscal_quarter string")
    covered = refresh_table(stored_days.unionByName(new_days[0]).unionByName(new_days[1]).distinct(),
                            f"{store}/coverage")
    for series in ("level", "groundwater"):  # last, so that a run that stops before is made up for in full
        update_marks(spark, f"{store}/{series}_marks", fresh.where(F.col("series") == series), WELL)
    if deployments is not None:
        refresh_table(gap_report(deployments, covered), f"{store}/gaps")
    log_run(spark, f"{store}/log", run_id, "wells", milestones=[(2, 0, "coverage refreshed")], as_of=as_of)
    return {"quarantined": quarantined, **counts}


# ---------------------------------------------------------------- reference SQL (DuckDB)

_WELL_LINES_SQL = r"""
WITH t AS (
  SELECT file_path, line_no, line,
         list_filter(regexp_extract_all(file_path, '\d+(?:-\d+)*(?:[_ ][A-Za-z]{2}\d)?'),
                     lambda x: regexp_matches(x, '^(\d+-\d+-\d+|\d{5})([_ ][A-Za-z]{2}\d)?$')) AS toks
  FROM level_lines),
p AS (
  SELECT file_path, line_no,
         regexp_extract(list_last(toks), '^(\d+-\d+-\d+|\d{5})', 1) AS smp_id,
         nullif(upper(regexp_extract(list_last(toks), '[_ ]([A-Za-z]{2}\d)$', 1)), '') AS ow_suffix,
         coalesce(try_strptime(trim(split_part(line, ',', 1)), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(split_part(line, ',', 1)), '%Y-%m-%d %H:%M')) + INTERVAL 5 HOUR AS ts,
         TRY_CAST(round(TRY_CAST(trim(list_last(string_split(line, ','))) AS DECIMAL(20,8)), 4) AS DECIMAL(8,4))
           AS value_ft
  FROM t WHERE len(toks) > 0)
SELECT file_path, line_no, smp_id, ow_suffix, ts, value_ft FROM p WHERE ts IS NOT NULL AND value_ft IS NOT NULL
"""


def _readings_sql(time_expr: str) -> str:
    return f"""
SELECT ow_uid, dtime, value_ft, CASE WHEN upper(ow_suffix) LIKE 'GW%' OR upper(ow_suffix) LIKE 'CW%'
                                     THEN 'groundwater' ELSE 'level' END AS series
FROM (SELECT w.ow_uid, w.ow_suffix, l.value_ft, l.dtime,
             row_number() OVER (PARTITION BY w.ow_uid, l.dtime ORDER BY l.file_path, l.line_no) AS rn
      FROM (SELECT *, {time_expr} AS dtime FROM ({_WELL_LINES_SQL})) l
      JOIN wells w ON w.smp_id = l.smp_id AND w.ow_suffix = l.ow_suffix)
WHERE rn = 1
"""


READINGS_SQL = _readings_sql(
    "CAST(make_timestamp(CAST(floor((epoch_us(ts) + 30000000) / 60000000) AS BIGINT) * 60000000) AS TIMESTAMPTZ)")
REPAIRED_READINGS_SQL = _readings_sql(
    "CAST(CASE WHEN second(ts) = 59 THEN ts + INTERVAL 1 SECOND ELSE ts END AS TIMESTAMPTZ)")

LOAD_WELL_LEVELS_SQL = READINGS_SQL
EXPORT_WELL_LEVELS_CSV_SQL = READINGS_SQL
REPAIR_LEVEL_SERIES_SQL = f"SELECT ow_uid, dtime, value_ft FROM ({REPAIRED_READINGS_SQL})"
WELL_FILE_REGISTRY_SQL = rf"""
WITH t AS (
  SELECT file_path, list_filter(regexp_extract_all(file_path, '\d+(?:-\d+)*(?:[_ ][A-Za-z]{{2}}\d)?'),
                     lambda x: regexp_matches(x, '^(\d+-\d+-\d+|\d{{5}})([_ ][A-Za-z]{{2}}\d)?$')) AS toks
  FROM (SELECT DISTINCT file_path FROM level_lines)),
p AS (SELECT file_path,
             CASE WHEN len(toks) > 0 THEN regexp_extract(list_last(toks), '^(\d+-\d+-\d+|\d{{5}})', 1) END AS smp_id,
             nullif(upper(regexp_extract(list_last(toks), '[_ ]([A-Za-z]{{2}}\d)$', 1)), '') AS ow_suffix
      FROM t)
SELECT p.file_path, p.smp_id, p.ow_suffix, w.ow_uid, CASE WHEN w.ow_uid IS NULL THEN 'orphaned' ELSE 'new' END AS status
FROM p LEFT JOIN wells w ON w.smp_id = p.smp_id AND w.ow_suffix = p.ow_suffix
"""
WELL_HIGH_WATER_MARKS_SQL = f"""
SELECT w.ow_uid, CASE WHEN upper(w.ow_suffix) LIKE 'GW%' OR upper(w.ow_suffix) LIKE 'CW%'
                      THEN 'groundwater' ELSE 'level' END AS series,
       coalesce(r.last_dtime, TIMESTAMPTZ '2001-02-20 05:00:00+00') AS last_dtime, r.last_dtime IS NOT NULL AS has_data
FROM wells w LEFT JOIN (SELECT ow_uid, max(dtime) AS last_dtime FROM ({READINGS_SQL}) GROUP BY ow_uid) r USING (ow_uid)
"""
_FISCAL_SQL = ("'FY' || lpad(CAST(year(day + INTERVAL 6 MONTH) % 100 AS VARCHAR), 2, '0') || 'Q' || "
               "CAST(quarter(day + INTERVAL 6 MONTH) AS VARCHAR)")
WELL_DAY_COVERAGE_SQL = f"""
SELECT ow_uid, day, {_FISCAL_SQL} AS fiscal_quarter
FROM (SELECT DISTINCT ow_uid, CAST(timezone('America/New_York', dtime) AS DATE) AS day FROM ({READINGS_SQL}))
"""
WELL_DATA_GAPS_SQL = f"""
WITH c AS (SELECT ow_uid, day FROM ({WELL_DAY_COVERAGE_SQL})),
d AS (SELECT deployment_uid, ow_uid, CAST(deployment_dtime AS DATE) AS start_day,
             least(CAST(collection_dtime AS DATE),
                   coalesce(CAST(deployment_dtime AS DATE) + 15 * interval_min, CAST(collection_dtime AS DATE))) AS end_day
      FROM deployments
      WHERE sensor_purpose = 1 AND long_term_lookup_uid IN (1, 2) AND collection_dtime IS NOT NULL)
SELECT deployment_uid, d.ow_uid, start_day, end_day, CAST(end_day - start_day + 1 AS INTEGER) AS n_days,
       CAST(end_day - start_day + 1 - (SELECT count(*) FROM c WHERE c.ow_uid = d.ow_uid
                                       AND c.day BETWEEN d.start_day AND d.end_day) AS INTEGER) AS days_without_data
FROM d WHERE end_day >= start_day
"""
EARLIEST_WELL_DATA_SQL = f"""
SELECT ow_uid, smp_id, day AS first_day, {_FISCAL_SQL} AS fiscal_quarter,
       CASE WHEN regexp_matches(smp_id, '^\\d+-\\d+-\\d+$') THEN regexp_extract(smp_id, '^(\\d+-\\d+)-\\d+$', 1) END
         AS system_id
FROM (SELECT ow_uid, CAST(timezone('America/New_York', min(dtime)) AS DATE) AS day
      FROM ({READINGS_SQL}) GROUP BY ow_uid) JOIN wells USING (ow_uid)
"""
SUMP_CORRECTED_LEVELS_SQL = f"""
SELECT r.ow_uid, r.dtime,
       CAST(CASE WHEN s.sump IS NULL THEN 0 ELSE round(greatest(r.value_ft - s.sump, 0), 4) END AS DECIMAL(8,4))
         AS level_ft
FROM ({READINGS_SQL}) r
LEFT JOIN (SELECT ow_uid, coalesce(sump_depth_ft, CASE WHEN lined THEN 0 END) AS sump FROM wells) s USING (ow_uid)
WHERE r.series = 'level'
"""
PENDING_WELLS_SQL = f"""
SELECT ow_uid, smp_id, count(*) AS n_readings
FROM ({READINGS_SQL}) r JOIN wells w USING (ow_uid)
WHERE r.series = 'level' AND w.ow_suffix = 'OW1' AND w.storage_depth_ft > 0
GROUP BY ow_uid, smp_id
"""
DEPLOYMENTS_IN_BATCH_SQL = f"""
SELECT d.deployment_uid, d.ow_uid, b.batch_first, b.batch_last
FROM deployments d
JOIN (SELECT ow_uid, min(dtime) AS batch_first, max(dtime) AS batch_last FROM ({READINGS_SQL}) GROUP BY ow_uid) b
  USING (ow_uid)
WHERE d.collection_dtime IS NOT NULL
  AND timezone('America/New_York', d.collection_dtime) BETWEEN b.batch_first AND b.batch_last
"""
