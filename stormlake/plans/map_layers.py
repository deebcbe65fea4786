"""Map layers of the complaint review: outlines of complaint properties, buildings, sites and systems.

An outline is a multipolygon made of all parts of its features, undissolved.  It is kept as one row per part, so
that a system of any size is spread over many tasks; only the numbers of parts are added up per place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlake.operators.relational import stack
from stormlake.plans.complaints import complaint_parcels, complaints_of, match_parcels
from stormlake.plans.sites import with_site_ids
from stormlake.sources.sinks import append_table, log_run, read_stored
from stormlake.sources.tables import table

OUTLINE_SCHEMA = "layer string, place string, part_no int, rings array<array<struct<x: double, y: double>>>"


def combine_outlines(features: DataFrame) -> DataFrame:
    """``layer, place, part_no, rings``: all parts of the features of a place, numbered by feature, then in their order.

    ``features`` holds ``layer, place, feature_id, shape``.  Shapes that are NULL or empty add nothing; rows that repeat
    a feature all count.
    """
    whole = features.where("shape IS NOT NULL").groupBy("layer", "place", "feature_id").agg(F.flatten(F.collect_list("shape")).alias("shape"))
    earlier = Window.partitionBy("layer", "place").orderBy("feature_id").rowsBetween(Window.unboundedPreceding, -1)
    before = features.where("shape IS NOT NULL").groupBy("layer", "place", "feature_id").agg(F.sum(F.size("shape")).alias("_n")) \
        .select("layer", "place", "feature_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return whole.join(before, ["layer", "place", "feature_id"]).select("layer", "place", "_before", F.posexplode("shape").alias("_at", "rings")) \
        .select("layer", "place", (F.col("_before") + F.col("_at") + 1).cast("int").alias("part_no"), "rings")


def map_features(complaint_lots: DataFrame, parcels: DataFrame, shapes: DataFrame) -> DataFrame:
    """The features behind each outline: lots and buildings by address, stormwater features by site and system."""
    hit = parcels.join(complaint_lots.select("parcel_id").distinct(), "parcel_id", "left_semi")
    lots = parcels.where("address <> ''").join(hit.select("address").distinct(), "address", "left_semi")
    known = with_site_ids(shapes).where("system_id IS NOT NULL")

    def layer(df: DataFrame, name: str, place: str, uid: str, shape: str) -> DataFrame:
        return df.select(F.lit(name).alias("layer"), F.col(place).alias("place"), F.col(uid).alias("feature_id"), F.col(shape).alias("shape"))

    return stack(layer(lots, "property", "address", "parcel_id", "shape"), layer(lots, "building", "address", "parcel_id", "footprint"),
                 layer(known, "site", "site_id", "shape_id", "shape"), layer(known, "system", "system_id", "shape_id", "shape"))


def complaint_map_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined outlines of complaint properties, their buildings, stormwater sites and systems, by part."""
    lots = complaint_parcels(spark, tables_dir)
    return combine_outlines(map_features(lots, table(spark, tables_dir, "parcels"), table(spark, tables_dir, "site_shapes")))


def run_complaint_map_layers(spark: SparkSession, work_orders: DataFrame, parcels: DataFrame, shapes: DataFrame,
                             target: str, log_dir: str, run_id: str) -> DataFrame | None:
    """Store the outlines of places not stored yet and log how many each layer gained; a second run adds nothing."""
    features = map_features(match_parcels(complaints_of(work_orders), parcels), parcels, shapes)
    stored = read_stored(spark, target, OUTLINE_SCHEMA).select("layer", "place").distinct()
    new = combine_outlines(features.join(stored, ["layer", "place"], "left_anti"))
    written = append_table(new, target, count_by=["layer", "place"])
    counts = written.groupBy("layer").agg(F.count("*").alias("records"))
    log_run(spark, log_dir, run_id, "complaint_map_layers", writes=counts, write_type_col="layer")
    return counts
