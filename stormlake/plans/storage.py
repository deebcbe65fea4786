"""Storage use of observation wells during storms.

Each site's wells are tied to the rain gauge nearest the site.  A gauge
storm owns the well readings from its start until the next storm of the
gauge starts, however long that takes.  Per well and
storm: the level at the start of the span, the peak level, and the peak as a
percent of the well's storage depth, absolute and relative to the starting
level.  Levels are the well readings less the sump depth (the well's
override, else 0 for a lined well, else 1 ft), never below zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlake.functions.ids import system_of_site
from stormlake.functions.rules import depth_bin, drained, relative_depth_bin, responded
from stormlake.functions.time import civil_date
from stormlake.operators.changes import record_history
from stormlake.operators.timeseries import after_marks, asof_join
from stormlake.plans.rainfall import all_gauge_storms
from stormlake.plans.sites import site_locations
from stormlake.plans.wells import well_readings
from stormlake.session import write_aside
from stormlake.sources.sinks import read_stored, refresh_table
from stormlake.sources.tables import table

DEFAULT_SUMP_FT = "1.0"
PEAK_SCHEMA = ("ow_uid bigint, gage_uid bigint, eventdatastart timestamp, start_level_ft decimal(8,4), peak_level_ft decimal(8,4), "
               "first_dtime timestamp, last_dtime timestamp")
DESIGN = ["storage_depth_ft", "storage_volume_ft3", "orifice_diam_in", "lined"]


def well_gauges(wells: DataFrame, shapes: DataFrame, stations: DataFrame) -> DataFrame:
    """``ow_uid, gage_uid``: the rain gauge nearest each well's site; sites without one drop out."""
    located = site_locations(shapes, stations)
    return (wells.select("ow_uid", F.col("smp_id").alias("site_id")).join(located, "site_id")
            .select("ow_uid", F.col("nearest_gage_uid").alias("gage_uid")).where(F.col("gage_uid").isNotNull()))


def readings_with_storms(levels: DataFrame, well_gauge: DataFrame, storms: DataFrame) -> DataFrame:
    """Every reading with its gauge and the storm that owns it: the gauge's latest one that starts at or before it."""
    at_gauge = levels.join(well_gauge, "ow_uid", "left")
    return asof_join(at_gauge, storms, "gage_uid", "dtime", "eventdatastart", ["eventdatastart", "eventdataend", "eventdepth_in"])


def owned_levels(readings: DataFrame, wells: DataFrame) -> DataFrame:
    """Readings owned by a storm, with ``level_ft``: the value less the well's sump, never below zero."""
    sump = F.coalesce(F.col("sump_depth_ft"), F.when(F.col("lined") == F.lit(True), F.lit(0).cast("decimal(8,4)")),
                      F.lit(DEFAULT_SUMP_FT).cast("decimal(8,4)"))
    level = F.greatest(F.col("value_ft") - F.col("_sump"), F.lit(0).cast("decimal(9,4)")).cast("decimal(8,4)")
    return (readings.where("eventdatastart IS NOT NULL").join(wells.select("ow_uid", sump.alias("_sump")), "ow_uid")
            .withColumn("level_ft", level).drop("_sump", "value_ft"))


def percent_of(level, depth) -> Column:
    """``level`` as a percent of a storage depth, to two places; NULL without a positive depth."""
    return F.round(F.lit(100) * level / F.when(F.col(depth) > 0, F.col(depth)), 2).cast("decimal(9,2)")


def storm_peaks(levels: DataFrame, wells: DataFrame, well_gauge: DataFrame, storms: DataFrame) -> DataFrame:
    """First and highest level per well and storm, with the times of the first and last reading (``PEAK_SCHEMA``)."""
    return (owned_levels(readings_with_storms(levels, well_gauge, storms), wells).groupBy("ow_uid", "gage_uid", "eventdatastart")
            .agg(F.min_by("level_ft", "dtime").alias("start_level_ft"), F.max("level_ft").alias("peak_level_ft"),
                 F.min("dtime").alias("first_dtime"), F.max("dtime").alias("last_dtime")))


def use_of_peaks(peaks: DataFrame, wells: DataFrame, storms: DataFrame) -> DataFrame:
    """Storage use from the result of :func:`storm_peaks`: peaks as a percent of the storage depth, absolute and relative."""
    out = peaks.join(storms.select("gage_uid", "eventdatastart", "eventdepth_in"), ["gage_uid", "eventdatastart"]) \
        .join(wells.select("ow_uid", "storage_depth_ft"), "ow_uid")
    rel = percent_of(F.col("peak_level_ft") - F.col("start_level_ft"), "storage_depth_ft")
    return out.select("ow_uid", "gage_uid", "eventdatastart", "eventdepth_in", "storage_depth_ft",
                      "start_level_ft", "peak_level_ft", percent_of(F.col("peak_level_ft"), "storage_depth_ft").alias("peak_pct"),
                      rel.alias("relative_peak_pct"), responded(rel, F.col("eventdepth_in")).alias("responded"))


def storage_use_of(levels: DataFrame, wells: DataFrame, well_gauge: DataFrame, storms: DataFrame) -> DataFrame:
    """Peak storage use per observation well and storm.

    ``levels`` are level readings ``ow_uid, dtime, value_ft``; ``well_gauge`` maps each well to its gauge.
    """
    return use_of_peaks(storm_peaks(levels, wells, well_gauge, storms), wells, storms)


def run_storage_peaks(spark: SparkSession, levels: DataFrame, wells: DataFrame, well_gauge: DataFrame, storms: DataFrame,
                      target: str) -> DataFrame:
    """Bring the stored peaks at ``target`` up to date with new readings and return them all.

    Only readings after a well's last stored one count, so a second run with the same input changes nothing.  The last
    stored storm of a well is opened again: its new readings can raise its peak, while its first level stays.
    Later storms are added.  Rain up to the newest reading must be loaded before.
    """
    stored = read_stored(spark, target, PEAK_SCHEMA)
    marks = stored.groupBy("ow_uid").agg(F.max("last_dtime").alias("last_dtime"))
    fresh = storm_peaks(after_marks(levels, marks, "ow_uid", "dtime"), wells, well_gauge, storms)
    merged = stored.unionByName(fresh).groupBy("ow_uid", "gage_uid", "eventdatastart").agg(
        F.min_by("start_level_ft", "first_dtime").alias("start_level_ft"), F.max("peak_level_ft").alias("peak_level_ft"),
        F.min("first_dtime").alias("first_dtime"), F.max("last_dtime").alias("last_dtime"))
    return refresh_table(merged, target)


def performance_of(owned: DataFrame, designs: DataFrame) -> DataFrame:
    """Storage used and hours to drain per well and storm, against the design valid on the storm's US Eastern day.

    ``owned`` is the result of :func:`owned_levels`, ``designs`` the validity history of the wells' designs.  A
    system has drained at the first reading, after both the storm and the earliest highest level, that is no
    higher than the storm's first one; NULL if the next storm came first.
    """
    storm = Window.partitionBy("ow_uid", "eventdatastart")
    seen = owned.select("*", F.min_by("level_ft", "dtime").over(storm).alias("_first"),
                        F.min(F.struct((-F.col("level_ft")).alias("low"), "dtime")).over(storm).alias("_top"))
    back = ((F.col("dtime") >= F.greatest(F.col("eventdataend"), F.col("_top.dtime"))) & (F.col("level_ft") <= F.col("_first")))
    per = seen.groupBy("ow_uid", "eventdatastart").agg(
        F.first("eventdataend").alias("eventdataend"), F.first("eventdepth_in").alias("eventdepth_in"), F.first("_first").alias("_first"),
        F.max("level_ft").alias("_peak"), F.min(F.when(back, F.col("dtime"))).alias("_back"))
    day = civil_date(F.col("eventdatastart"))
    valid = per.select("ow_uid", "eventdatastart", day.alias("_day")).join(designs, "ow_uid") \
        .where(F.col("_day").between(F.col("date_start"), F.col("date_end"))) \
        .groupBy("ow_uid", "eventdatastart").agg(F.max_by(F.struct(F.col("record_uid").alias("design_uid"), "storage_depth_ft"),
                                                          F.struct("recorded_at", "record_uid")).alias("_design"))
    scored = per.join(valid, ["ow_uid", "eventdatastart"], "left").select("*", "_design.*")
    relative = percent_of(F.col("_peak") - F.col("_first"), "storage_depth_ft").cast("double")
    hours = (F.unix_micros("_back") - F.unix_micros("eventdataend")) / F.lit(3.6e9)
    return scored.select(
        "ow_uid", "eventdatastart", "design_uid", percent_of(F.col("_peak"), "storage_depth_ft").cast("double").alias("peak_pct"),
        relative.alias("relative_pct"), hours.alias("drain_hr"), drained(hours, relative, F.col("eventdepth_in")).alias("drained"))


# ---------------------------------------------------------------- jobs over a tables folder

def _level_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = well_readings(table(spark, tables_dir, "level_lines"), table(spark, tables_dir, "wells"))
    return readings.where(F.col("series") == "level").select("ow_uid", "dtime", "value_ft")


def _gauges_and_storms(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The gauge of each observation well, and all gauge storms, written once as they are read in several places."""
    wells = table(spark, tables_dir, "wells").where(F.col("ow_suffix").startswith("OW"))
    gauges = well_gauges(wells, table(spark, tables_dir, "site_shapes"), table(spark, tables_dir, "stations"))
    return gauges, write_aside(all_gauge_storms(spark, tables_dir), "storms")


def storage_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation well and storm of its nearest gauge, peak percent of storage used."""
    wells = table(spark, tables_dir, "wells").where(F.col("ow_suffix").startswith("OW"))
    return storage_use_of(_level_readings(spark, tables_dir), wells, *_gauges_and_storms(spark, tables_dir))


def level_storms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every level reading with the last storm before it and the dry hours since; tells wet from dry weather."""
    tagged = readings_with_storms(_level_readings(spark, tables_dir), *_gauges_and_storms(spark, tables_dir))
    dry = F.greatest(F.unix_micros("dtime") - F.unix_micros("eventdataend"), F.lit(0)) / F.lit(3.6e9)
    # greatest() skips NULLs, so readings without a storm are set apart.
    return tagged.select("ow_uid", "dtime", "value_ft", "eventdatastart", F.when(F.col("eventdatastart").isNotNull(), dry).alias("dry_hr"))


def well_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of every design recorded for a well, corrections included."""
    designs = table(spark, tables_dir, "well_records").where("record_kind = 'design'")
    return record_history(designs, "ow_uid", DESIGN, "recorded_at", "record_uid")


def storm_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well and storm: storage used of the design then valid, hours to drain, and whether 72 hours were enough."""
    wells = table(spark, tables_dir, "wells").where(F.col("ow_suffix").startswith("OW"))
    tagged = readings_with_storms(_level_readings(spark, tables_dir), *_gauges_and_storms(spark, tables_dir))
    return performance_of(owned_levels(tagged, wells), well_snapshot_history(spark, tables_dir))


def response_of(use: DataFrame, wells: DataFrame, systems: DataFrame) -> DataFrame:
    """How each well's system responded to each storm.

    ``use`` is the result of :func:`storage_use_of`; ``systems`` holds
    ``system_id, storm_size_in``, the design storm.  Storms are classed by
    depth and by depth against the design storm; wells at private sites and
    systems without a design storm get the last relative class.
    """
    design = (wells.select("ow_uid", system_of_site("smp_id").alias("system_id"))
              .join(systems.select("system_id", "storm_size_in"), "system_id").select("ow_uid", "storm_size_in"))
    return use.join(design, "ow_uid", "left").select(
        "ow_uid", "eventdatastart", F.col("eventdepth_in").try_cast("decimal(8,4)").alias("eventdepth_in"),
        depth_bin("eventdepth_in").alias("depth_bin"),
        relative_depth_bin("eventdepth_in", "storm_size_in").alias("relative_bin"),
        F.col("relative_peak_pct").cast("double").alias("relative_pct"),
        responded("relative_peak_pct", "eventdepth_in").alias("responded"))


def storm_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well and storm, the storm's size classes and whether storage filled noticeably."""
    systems = table(spark, tables_dir, "places").where(F.col("place_kind") == "system").select(
        F.col("place_id").alias("system_id"), "storm_size_in")
    return response_of(storage_use(spark, tables_dir), table(spark, tables_dir, "wells"), systems)
