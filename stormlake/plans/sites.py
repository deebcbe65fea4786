"""Site jobs over the stormwater map layers: id cleaning, centroids, location and systems.

Features come from thirteen map layers with the site id as typed (padded,
with letters, component ids, NULL).  The jobs clean ids into component, site
and system levels, compute planar centroids, locate each site (reprojected to
lon/lat, nearest rain gauge and radar cell) and measure systems against
property parcels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.functions.ids import id_hierarchy
from stormlake.operators.changes import insert_missing
from stormlake.operators.spatial import (box_pairs, centroids, lcc_inverse, nearest, shape_distance_sql,
                                         within_distance)
from stormlake.session import cut_lineage
from stormlake.sources.sinks import append_table, read_stored
from stormlake.sources.tables import table

# Grid cell for candidate pairs, in feet: well above a lot's size, so most
# shapes fall in one to four cells.
GRID_FT = 500.0
NEAR_FT = 100.0


def clean_site_ids(shapes: DataFrame) -> DataFrame:
    """One row per distinct raw site id (NULL included) with its cleaned levels."""
    h = id_hierarchy("raw_id")
    return (shapes.select(F.col("smp_id").alias("raw_id")).distinct()
            .select("raw_id", *[h[k].alias(k) for k in ("clean_id", "valid", "is_public", "site_id", "system_id")]))


def with_site_ids(shapes: DataFrame) -> DataFrame:
    """Features with ``site_id``, ``system_id`` and ``valid`` from their raw id."""
    h = id_hierarchy("smp_id")
    return shapes.select("*", h["valid"].alias("valid"), h["site_id"].alias("site_id"),
                         h["system_id"].alias("system_id"))


def feature_centroids(shapes: DataFrame) -> DataFrame:
    """Centroid and net area of every feature with a valid site id."""
    f = with_site_ids(shapes).where(F.col("valid"))
    return centroids(f).select("shape_id", "layer", "site_id", "x", "y", "area_sqft")


def site_locations(shapes: DataFrame, stations: DataFrame) -> DataFrame:
    """Per site: area-weighted centroid of its features in lon/lat, nearest gauge and radar cell."""
    c = feature_centroids(shapes).where(F.col("area_sqft") > 0)
    site = (c.groupBy("site_id")
            .agg((F.sum(F.col("x") * F.col("area_sqft")) / F.sum("area_sqft")).alias("_x"),
                 (F.sum(F.col("y") * F.col("area_sqft")) / F.sum("area_sqft")).alias("_y")))
    lon, lat = lcc_inverse(F.col("_x"), F.col("_y"))
    located = cut_lineage(site.select("site_id", lon.alias("lon_wgs84"), lat.alias("lat_wgs84")))
    st = stations.select("station_uid", "station_kind", "lon_wgs84", "lat_wgs84")
    wanted = located.select("site_id", "lon_wgs84", "lat_wgs84",
                            F.explode(F.array(F.lit("gage"), F.lit("radar"))).alias("station_kind"))
    near = nearest(wanted, ["site_id", "station_kind"], "lon_wgs84", "lat_wgs84", st, "station_uid",
                   "lon_wgs84", "lat_wgs84", "_uid", group="station_kind")
    picks = near.groupBy("site_id").agg(
        F.max(F.when(F.col("station_kind") == "gage", F.col("_uid"))).alias("nearest_gage_uid"),
        F.max(F.when(F.col("station_kind") == "radar", F.col("_uid"))).alias("nearest_radar_uid"))
    return located.join(picks, "site_id", "left")


def system_features(shapes: DataFrame) -> DataFrame:
    return with_site_ids(shapes).where(F.col("system_id").isNotNull()).select("shape_id", "system_id", "shape")


def system_summary(shapes: DataFrame) -> DataFrame:
    """Per system: number of polygon parts and summed net area (overlaps counted twice)."""
    f = centroids(system_features(shapes))
    return f.groupBy("system_id").agg(F.sum(F.size("shape")).cast("int").alias("n_parts"),
                                      F.sum("area_sqft").alias("area_sqft"))


def system_parcel_pairs(shapes: DataFrame, parcels: DataFrame, distance: float = NEAR_FT,
                        cell: float = GRID_FT) -> DataFrame:
    """System and parcel pairs within ``distance``, with distances to the parcel and its building.

    The distance of a system is the least over its features.  Candidates come
    from a grid join of the features' boxes grown by ``distance`` with the
    parcels' boxes.  The building distance is also a least over all features
    of the system, searched in two steps so that a system with many features
    never meets a building feature by feature: the features near the lot
    give an upper bound, then a grid search around the building, grown by
    that bound and keyed by system, finds every feature that could be closer.
    """
    feats = system_features(shapes).withColumnRenamed("shape", "fshape")
    lots = parcels.select("parcel_id", F.col("shape").alias("pshape"))
    pairs = within_distance(feats, "fshape", lots, "pshape", distance, cell)
    near = pairs.groupBy("system_id", "parcel_id").agg(F.min("_dist").alias("_pd"))
    foot = parcels.where(F.col("footprint").isNotNull()).select("parcel_id", "footprint")
    first = (pairs.select("system_id", "parcel_id", "fshape").join(foot, "parcel_id")
             .select("system_id", "parcel_id", "footprint",
                     F.expr(shape_distance_sql("fshape", "footprint")).alias("_bd"))
             .groupBy("system_id", "parcel_id").agg(F.min("_bd").alias("_ub")))
    around = first.join(foot, "parcel_id")
    closer = (box_pairs(around, feats.select("system_id", "fshape"), "footprint", "fshape", cell,
                        distance=F.col("_ub"), on=["system_id"])
              .select("system_id", "parcel_id", F.expr(shape_distance_sql("fshape", "footprint")).alias("_bd"))
              .groupBy("system_id", "parcel_id").agg(F.min("_bd").alias("_bd")))
    bdist = first.join(closer, ["system_id", "parcel_id"], "left").select(
        "system_id", "parcel_id", F.least(F.col("_ub"), F.col("_bd")).alias("_bd"))
    return (near.join(bdist, ["system_id", "parcel_id"], "left")
            .select("system_id", "parcel_id", F.bround("_pd", 0).cast("bigint").alias("parcel_ft"),
                    F.bround("_bd", 0).cast("bigint").alias("building_ft")))


# ---------------------------------------------------------------- jobs over a tables folder

def site_system_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned component, site and system ids of every raw site id in the map layers."""
    return clean_site_ids(table(spark, tables_dir, "site_shapes"))


def site_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planar centroid and net area of every feature with a usable site id."""
    return feature_centroids(table(spark, tables_dir, "site_shapes"))


def locate_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location, nearest rain gauge and nearest radar cell of each site."""
    return site_locations(table(spark, tables_dir, "site_shapes"), table(spark, tables_dir, "stations"))


def system_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts and area of each system's combined features."""
    return system_summary(table(spark, tables_dir, "site_shapes"))


def system_parcel_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System and parcel pairs within 100 ft with distances in whole feet."""
    return system_parcel_pairs(table(spark, tables_dir, "site_shapes"), table(spark, tables_dir, "parcels"))


def insert_missing_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites found in the map layers that the site table does not hold yet."""
    cand = clean_site_ids(table(spark, tables_dir, "site_shapes")).where(F.col("valid")).select("site_id", "system_id")
    existing = table(spark, tables_dir, "wells").select(F.col("smp_id").alias("site_id")).distinct()
    return insert_missing(existing, cand, "site_id")


# ---------------------------------------------------------------- runners that write to a store

def run_insert_missing_sites(spark: SparkSession, shapes: DataFrame, sites_path: str) -> DataFrame | None:
    """Append sites not yet in the stored site table; a second run adds nothing."""
    stored = read_stored(spark, sites_path, "site_id string, system_id string")
    cand = clean_site_ids(shapes).where(F.col("valid")).select("site_id", "system_id")
    return append_table(insert_missing(stored, cand, "site_id"), sites_path, count_by=["system_id"])


def run_locate_sites(spark: SparkSession, shapes: DataFrame, stations: DataFrame, target: str) -> DataFrame | None:
    """Store the location of sites not yet located; a second run adds nothing."""
    stored = read_stored(spark, target, "site_id string, lon_wgs84 double, lat_wgs84 double, "
                         "nearest_gage_uid bigint, nearest_radar_uid bigint")
    fresh = site_locations(shapes, stations).join(stored.select("site_id"), "site_id", "left_anti")
    return append_table(fresh, target, count_by=["nearest_gage_uid"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_IDS = """
SELECT raw_id, clean_id, valid, is_public,
       CASE WHEN is_public THEN regexp_extract(clean_id, '^(\\d+-\\d+-\\d+)', 1) WHEN valid THEN clean_id END AS site_id,
       CASE WHEN is_public THEN regexp_extract(clean_id, '^(\\d+-\\d+)-\\d+', 1) END AS system_id
FROM (SELECT raw_id, clean_id,
             coalesce(clean_id IS NOT NULL AND clean_id <> '' AND NOT regexp_matches(clean_id, '[A-Za-z]'), false)
               AS valid,
             coalesce(clean_id IS NOT NULL AND clean_id <> '' AND NOT regexp_matches(clean_id, '[A-Za-z]')
                      AND regexp_matches(clean_id, '^\\d+-\\d+-\\d+(-\\d+)?$'), false) AS is_public
      FROM (SELECT DISTINCT smp_id AS raw_id, regexp_replace(smp_id, '\\s+', '', 'g') AS clean_id FROM site_shapes))
"""
SITE_SYSTEM_IDS_SQL = _IDS
INSERT_MISSING_SITES_SQL = f"""
SELECT DISTINCT site_id, system_id FROM ({_IDS})
WHERE valid AND site_id NOT IN (SELECT smp_id FROM wells WHERE smp_id IS NOT NULL)
"""
