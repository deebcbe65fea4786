"""Deployment views: labels and lookups, memory calendar, monitoring status and checks.

A deployment is one logger placed in one well, from deployment to
collection; times are US Eastern civil wall time (``timestamp_ntz``).  The
views join the small well and lookup tables to the deployment table; Spark
broadcasts the small side when its measured size is under the broadcast
threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlake.functions.ids import PUBLIC_SITE, system_or_private
from stormlake.functions.rules import well_offsets
from stormlake.operators.quality import check_foreign_keys, migrate_children
from stormlake.sources.tables import table

WELL = "ow_uid"
# Term and type labels of the lookup tables.
TERM_LABELS = {1: "Short", 2: "Long", 3: "SRT"}
TYPE_LABELS = {1: "LEVEL", 2: "BARO"}


def _label(col: str, labels: dict) -> F.Column:
    expr = None
    for k, v in labels.items():
        expr = F.when(F.col(col) == k, F.lit(v)) if expr is None else expr.when(F.col(col) == k, F.lit(v))
    return expr


def _days(n) -> F.Column:
    return F.make_dt_interval(n)


def orphans(deployments: DataFrame, wells: DataFrame) -> DataFrame:
    """Deployments whose non-NULL well does not exist."""
    return check_foreign_keys(deployments, wells, WELL).select("deployment_uid", WELL)


def full_view(deployments: DataFrame, wells: DataFrame) -> DataFrame:
    """Deployments with well, term and type labels, ownership and previous download error.

    The previous deployment is that of the same logger in the same well with
    the latest earlier deployment time (ties to the lower uid); a NULL logger
    has none.
    """
    w = wells.select(WELL, "smp_id", "ow_suffix")
    d = deployments.join(w, WELL, "left")
    order = Window.partitionBy(WELL, "inventory_sensors_uid").orderBy("deployment_dtime", "deployment_uid")
    prev = F.when(F.col("inventory_sensors_uid").isNotNull(), F.lag("download_error").over(order))
    return d.select("deployment_uid", WELL, "smp_id", "ow_suffix",
                    _label("long_term_lookup_uid", TERM_LABELS).alias("term"),
                    _label("sensor_purpose", TYPE_LABELS).alias("type"),
                    F.when(F.col("smp_id").isNotNull(), F.col("smp_id").rlike(PUBLIC_SITE)).alias("is_public"),
                    "deployment_dtime", "collection_dtime", prev.alias("previous_download_error"))


def of_level_loggers(full: DataFrame, with_baro: bool = False) -> DataFrame:
    """Short, long or unknown-term deployments of level loggers (and baro loggers when asked).

    ``full`` is the labelled view of :func:`full_view`.
    """
    types = ["LEVEL", "BARO"] if with_baro else ["LEVEL"]
    return full.where((F.col("term").isNull() | F.col("term").isin("Short", "Long")) & F.col("type").isin(*types))


def memory_calendar(deployments: DataFrame, wells: DataFrame) -> DataFrame:
    """Dates at which active loggers' memory is 80 % and 100 % full.

    Test deployments fill in 5 and 7 days; others in 12 and 15 days per
    minute of sampling interval (NULL without an interval).  The well must
    exist and carry a site id or name.
    """
    w = wells.where(F.col("smp_id").isNotNull() | F.col("site_name").isNotNull()).select(WELL, "smp_id")
    d = deployments.where(F.col("collection_dtime").isNull()).join(w, WELL)
    test = F.col("long_term_lookup_uid") == 3
    d80 = F.when(test, F.col("deployment_dtime") + _days(F.lit(5))).otherwise(
        F.col("deployment_dtime") + _days(F.col("interval_min") * 12))
    d100 = F.when(test, F.col("deployment_dtime") + _days(F.lit(7))).otherwise(
        F.col("deployment_dtime") + _days(F.col("interval_min") * 15))
    return d.select("deployment_uid", WELL, "smp_id", "deployment_dtime",
                    d80.cast("timestamp_ntz").alias("date_80pct"), d100.cast("timestamp_ntz").alias("date_100pct"))


def open_per_logger(deployments: DataFrame) -> DataFrame:
    """Loggers with two or more uncollected deployments."""
    return (deployments.where(F.col("collection_dtime").isNull() & F.col("inventory_sensors_uid").isNotNull())
            .groupBy("inventory_sensors_uid").agg(F.count(F.lit(1)).alias("n_open"))
            .where(F.col("n_open") >= 2))


def level_with_wells(deployments: DataFrame, wells: DataFrame) -> DataFrame:
    return deployments.where(F.col("sensor_purpose") == 1).join(wells.select(WELL, "smp_id"), WELL)


def site_status(deployments: DataFrame, wells: DataFrame) -> DataFrame:
    """Active wells with their first deployment; former wells at sites with nothing active.

    Sites are compared with plain equality, so a NULL site is never active.
    """
    per_well = level_with_wells(deployments, wells).groupBy(WELL, "smp_id").agg(
        F.max(F.col("collection_dtime").isNull().cast("int")).alias("_active"),
        F.min("deployment_dtime").alias("first_dtime"), F.max("collection_dtime").alias("_last"))
    active = per_well.where(F.col("_active") == 1)
    active_sites = active.select("smp_id").where(F.col("smp_id").isNotNull()).distinct()
    former = per_well.where(F.col("_active") == 0).join(active_sites, "smp_id", "left_anti")
    return (active.select(WELL, "smp_id", F.lit("active").alias("status"), "first_dtime",
                          F.lit(None).cast("timestamp_ntz").alias("last_dtime"))
            .unionByName(former.select(WELL, "smp_id", F.lit("former").alias("status"), "first_dtime",
                                       F.col("_last").alias("last_dtime"))))


def earliest_per_system(deployments: DataFrame, wells: DataFrame) -> DataFrame:
    """Earliest level deployment per system and ownership."""
    lv = level_with_wells(deployments, wells)
    return (lv.groupBy(system_or_private("smp_id").alias("system_id"),
                       F.col("smp_id").rlike(PUBLIC_SITE).alias("is_public"))
            .agg(F.min("deployment_dtime").alias("first_deployment_dtime")))


def measurements(wells: DataFrame) -> DataFrame:
    """Wells with sensor depth and the installation offsets derived from their measurements."""
    off = well_offsets()
    return wells.select(WELL, "smp_id", "ow_suffix", *[off[k].alias(k) for k in (
        "sensor_depth_ft", "install_height_ft", "weir_to_sensor_ft", "orifice_to_sensor_ft", "weir_to_orifice_ft")])


def run_migrate_deployments(deployments: DataFrame, wells: DataFrame, target: str) -> DataFrame:
    """Write the distinct deployments whose well exists to the new table ``target``; return the orphans."""
    kept, lost = migrate_children(deployments, wells, WELL)
    kept.write.mode("errorifexists").parquet(target)
    return lost.select("deployment_uid", WELL)


# ---------------------------------------------------------------- jobs over a tables folder

def _tables(spark, tables_dir):
    return table(spark, tables_dir, "deployments"), table(spark, tables_dir, "wells")


def orphan_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployments whose well does not exist."""
    return orphans(*_tables(spark, tables_dir))


def deployment_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployments with labels, ownership and previous download error."""
    return full_view(*_tables(spark, tables_dir))


def level_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled deployments of level loggers, tests aside."""
    return of_level_loggers(full_view(*_tables(spark, tables_dir)))


def collected_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled deployments whose logger has been collected."""
    return full_view(*_tables(spark, tables_dir)).where("collection_dtime IS NOT NULL")


def collection_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory-full dates of active deployments."""
    return memory_calendar(*_tables(spark, tables_dir))


def double_deployed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loggers with more than one uncollected deployment."""
    return open_per_logger(table(spark, tables_dir, "deployments"))


def monitored_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and former monitored wells."""
    return site_status(*_tables(spark, tables_dir))


def first_deployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest level deployment per system and ownership."""
    return earliest_per_system(*_tables(spark, tables_dir))


def well_measurement_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells with measurements and derived installation offsets."""
    return measurements(table(spark, tables_dir, "wells"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORPHAN_DEPLOYMENTS_SQL = """
SELECT deployment_uid, ow_uid FROM deployments d
WHERE ow_uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wells w WHERE w.ow_uid = d.ow_uid)
"""
DEPLOYMENT_FULL_SQL = """
SELECT d.deployment_uid, d.ow_uid, w.smp_id, w.ow_suffix,
       CASE d.long_term_lookup_uid WHEN 1 THEN 'Short' WHEN 2 THEN 'Long' WHEN 3 THEN 'SRT' END AS term,
       CASE d.sensor_purpose WHEN 1 THEN 'LEVEL' WHEN 2 THEN 'BARO' END AS type,
       CASE WHEN w.smp_id IS NOT NULL THEN regexp_matches(w.smp_id, '^\\d+-\\d+-\\d+$') END AS is_public,
       d.deployment_dtime, d.collection_dtime,
       CASE WHEN d.inventory_sensors_uid IS NOT NULL THEN
         lag(d.download_error) OVER (PARTITION BY d.ow_uid, d.inventory_sensors_uid
                                     ORDER BY d.deployment_dtime, d.deployment_uid) END AS previous_download_error
FROM deployments d LEFT JOIN wells w USING (ow_uid)
"""
LEVEL_DEPLOYMENTS_SQL = f"""
SELECT * FROM ({DEPLOYMENT_FULL_SQL}) WHERE type = 'LEVEL' AND (term IS NULL OR term <> 'SRT')
"""
COLLECTED_DEPLOYMENTS_SQL = f"SELECT * FROM ({DEPLOYMENT_FULL_SQL}) WHERE collection_dtime IS NOT NULL"
COLLECTION_CALENDAR_SQL = """
SELECT d.deployment_uid, d.ow_uid, w.smp_id, d.deployment_dtime,
       CASE WHEN d.long_term_lookup_uid = 3 THEN d.deployment_dtime + INTERVAL 5 DAY
            ELSE d.deployment_dtime + to_days(CAST(d.interval_min * 12 AS INTEGER)) END AS date_80pct,
       CASE WHEN d.long_term_lookup_uid = 3 THEN d.deployment_dtime + INTERVAL 7 DAY
            ELSE d.deployment_dtime + to_days(CAST(d.interval_min * 15 AS INTEGER)) END AS date_100pct
FROM deployments d JOIN wells w USING (ow_uid)
WHERE d.collection_dtime IS NULL AND (w.smp_id IS NOT NULL OR w.site_name IS NOT NULL)
"""
DOUBLE_DEPLOYED_SQL = """
SELECT inventory_sensors_uid, count(*) AS n_open FROM deployments
WHERE collection_dtime IS NULL AND inventory_sensors_uid IS NOT NULL
GROUP BY inventory_sensors_uid HAVING count(*) >= 2
"""
MONITORED_SITES_SQL = """
WITH lv AS (SELECT d.*, w.smp_id FROM deployments d JOIN wells w USING (ow_uid) WHERE d.sensor_purpose = 1),
pw AS (SELECT ow_uid, smp_id, bool_or(collection_dtime IS NULL) AS active, min(deployment_dtime) AS first_dtime,
              max(collection_dtime) AS last_c FROM lv GROUP BY ow_uid, smp_id)
SELECT ow_uid, smp_id, 'active' AS status, first_dtime, CAST(NULL AS TIMESTAMP) AS last_dtime FROM pw WHERE active
UNION ALL
SELECT ow_uid, smp_id, 'former', first_dtime, last_c FROM pw
WHERE NOT active AND NOT EXISTS (SELECT 1 FROM pw a WHERE a.active AND a.smp_id = pw.smp_id)
"""
FIRST_DEPLOYMENT_SQL = """
SELECT CASE WHEN regexp_matches(w.smp_id, '^\\d+-\\d+-\\d+$') THEN regexp_extract(w.smp_id, '^(\\d+-\\d+)-\\d+$', 1)
            ELSE w.smp_id END AS system_id,
       regexp_matches(w.smp_id, '^\\d+-\\d+-\\d+$') AS is_public, min(d.deployment_dtime) AS first_deployment_dtime
FROM deployments d JOIN wells w USING (ow_uid) WHERE d.sensor_purpose = 1
GROUP BY ALL
"""
WELL_MEASUREMENT_VIEW_SQL = """
SELECT ow_uid, smp_id, ow_suffix, CAST(cap_to_hook_ft + hook_to_sensor_ft AS DECIMAL(9,4)) AS sensor_depth_ft,
       CAST(CASE WHEN sensor_one_inch_off_bottom THEN 0.0833
                 ELSE well_depth_ft - (cap_to_hook_ft + hook_to_sensor_ft) END AS DECIMAL(9,4)) AS install_height_ft,
       CAST(CASE WHEN weir THEN cap_to_hook_ft + hook_to_sensor_ft - cap_to_weir_ft END AS DECIMAL(9,4))
         AS weir_to_sensor_ft,
       CAST(CASE WHEN weir THEN cap_to_hook_ft + hook_to_sensor_ft - cap_to_orifice_ft END AS DECIMAL(9,4))
         AS orifice_to_sensor_ft,
       CAST(CASE WHEN weir THEN cap_to_orifice_ft - cap_to_weir_ft END AS DECIMAL(9,4)) AS weir_to_orifice_ft
FROM wells
"""
