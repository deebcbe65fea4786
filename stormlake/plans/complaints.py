"""Complaint jobs: water-in-cellar work orders, comment cleaning and parcel matching.

Work orders arrive joined to requests and comments, so one order may span
several rows with other addresses or facility ids.  The jobs keep property
and leak investigations raised by a water-in-cellar request, reduce repeated
orders to one row per address (or per facility id when the address is
empty), clean comment text for display and match each complaint to parcels
by address, then facility id, then point in polygon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.functions.hashing import row_hash
from stormlake.functions.rules import construction_phase
from stormlake.functions.text import clean_text
from stormlake.operators.relational import keep_first, null_safe_equal, stack
from stormlake.operators.spatial import points_in_shapes
from stormlake.plans.fieldwork import system_projects
from stormlake.plans.sites import system_parcel_pairs
from stormlake.sources.sinks import append_table, read_stored
from stormlake.sources.tables import table

REQUEST_TEXT = "WATER IN CELLAR"
REQUEST_TYPES = ("PROPERTY INVESTIGATION", "LEAK INVESTIGATION")
COLUMNS = ["workorder_id", "wo_date", "address", "facility_id", "xcoordinate", "ycoordinate", "comment"]
# Survivor order among repeated rows of one order: a total order on the row.
SURVIVOR_ORDER = ["wo_date", "address", "facility_id", "xcoordinate", "ycoordinate", "comment"]
POINT_GRID_FT = 500.0


def _has_address() -> F.Column:
    return F.col("address").isNotNull() & (F.col("address") != "")


def _real_facility() -> F.Column:
    return F.col("facility_id").isNotNull() & (F.col("facility_id") != "NA")


def dedupe_work_orders(orders: DataFrame) -> DataFrame:
    """One row per order, or per (order, address) / (order, facility id) for repeated orders.

    Orders on one row pass.  For a repeated order, rows with an address and a
    real facility id give one row per address; rows with an empty address
    give one row per facility id; its other rows are dropped.
    """
    counts = orders.groupBy("workorder_id").agg(F.count(F.lit(1)).alias("_n"))
    o = orders.join(counts, "workorder_id")
    once = o.where(F.col("_n") == 1).drop("_n")
    rep = o.where(F.col("_n") > 1).drop("_n")
    by_address = keep_first(rep.where(_has_address() & _real_facility()), ["workorder_id", "address"],
                            SURVIVOR_ORDER)
    by_facility = keep_first(rep.where(~_has_address()), ["workorder_id", "facility_id"], SURVIVOR_ORDER)
    return stack(once, by_address, by_facility)


def complaints_of(work_orders: DataFrame) -> DataFrame:
    """Water-in-cellar investigations, deduplicated, with cleaned comments."""
    wo = work_orders.where((F.col("request_text") == REQUEST_TEXT) & F.col("request_type").isin(*REQUEST_TYPES))
    d = dedupe_work_orders(wo.select(*COLUMNS))
    return d.withColumn("comment", clean_text("comment")).select(*COLUMNS)


def match_parcels(complaints: DataFrame, parcels: DataFrame, cell: float = POINT_GRID_FT) -> DataFrame:
    """Complaint-parcel pairs by the first rule that hits: address, facility id, then location.

    Every match of that rule is kept.  A complaint is one row of the
    complaint table; its rules cascade on the rows the earlier rules left.
    """
    c = complaints.select("workorder_id", "address", "facility_id", "xcoordinate", "ycoordinate") \
        .withColumn("_row", row_hash("workorder_id", "address", "facility_id"))
    p = parcels.select("parcel_id", F.col("address").alias("_paddr"), F.col("facility_id").alias("_pfac"), "shape")
    by_addr = (c.where(_has_address()).join(p, F.col("address") == F.col("_paddr"))
               .select("_row", "workorder_id", "parcel_id", F.lit("address").alias("rule")))
    rest = c.join(by_addr.select("_row").distinct(), "_row", "left_anti")
    by_fac = (rest.where(_real_facility()).join(p, F.col("facility_id") == F.col("_pfac"))
              .select("_row", "workorder_id", "parcel_id", F.lit("facility").alias("rule")))
    rest = rest.join(by_fac.select("_row").distinct(), "_row", "left_anti")
    by_point = (points_in_shapes(rest, "xcoordinate", "ycoordinate", p, "shape", cell)
                .select("_row", "workorder_id", "parcel_id", F.lit("point").alias("rule")))
    rank = F.when(F.col("rule") == "address", 1).when(F.col("rule") == "facility", 2).otherwise(3)
    found = stack(by_addr, by_fac, by_point).withColumn("_rank", rank)
    return keep_first(found.select("workorder_id", "parcel_id", "_rank", "rule"), ["workorder_id", "parcel_id"],
                      ["_rank", "rule"]).select("workorder_id", "parcel_id", "rule")


def near_systems(complaint_lots: DataFrame, complaints: DataFrame, system_lots: DataFrame,
                 projects: DataFrame | None = None) -> DataFrame:
    """Complaints whose parcel lies within reach of a stormwater system, with distances and status.

    ``complaint_lots`` pairs complaints with parcels, ``system_lots`` pairs
    systems with parcels within 100 ft (distances in whole feet).  With
    ``projects`` (``system_id`` and the four milestone dates), the complaint
    date gets the system's construction phase; status is 2 for a complaint
    raised before construction and 3 otherwise.  Without projects the phase
    is 4 (unknown).
    """
    dates = complaints.groupBy("workorder_id").agg(F.min("wo_date").alias("wo_date"))
    pairs = complaint_lots.select("workorder_id", "parcel_id").distinct().join(system_lots, "parcel_id") \
        .join(dates, "workorder_id")
    if projects is not None:
        p = projects.select("system_id", "construction_start_date", "pc_ntp_date", "construction_complete_date",
                            "contract_closed_date")
        pairs = pairs.join(p, "system_id", "left")
        phase = construction_phase("wo_date", "construction_start_date", "pc_ntp_date",
                                   "construction_complete_date", "contract_closed_date")
    else:
        phase = F.lit(4)
    out = pairs.withColumn("phase", phase.cast("int"))
    return out.select("workorder_id", "system_id", "parcel_id", "wo_date", "parcel_ft", "building_ft", "phase",
                      F.when(F.col("phase") == 3, F.lit(2)).otherwise(F.lit(3)).alias("status"))


# ---------------------------------------------------------------- jobs over a tables folder

def extract_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated water-in-cellar investigations with cleaned comments."""
    return complaints_of(table(spark, tables_dir, "work_orders"))


def clean_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct comment with its display form."""
    c = table(spark, tables_dir, "work_orders").where(F.col("comment").isNotNull()).select("comment").distinct()
    return c.select("comment", clean_text("comment").alias("cleaned"))


def complaint_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels of each complaint by address, facility id or location."""
    return match_parcels(extract_complaints(spark, tables_dir), table(spark, tables_dir, "parcels"))


def complaints_near_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints within 100 ft of a stormwater system, with distances, phase and status."""
    parcels = table(spark, tables_dir, "parcels")
    found = extract_complaints(spark, tables_dir)
    lots = match_parcels(found, parcels)
    systems = system_parcel_pairs(table(spark, tables_dir, "site_shapes"), parcels)
    projects = system_projects(table(spark, tables_dir, "places"), table(spark, tables_dir, "projects"))
    return near_systems(lots, found, systems, projects)


def run_complaints_near_systems(spark: SparkSession, work_orders: DataFrame, parcels: DataFrame,
                                shapes: DataFrame, target: str, projects: DataFrame | None = None) -> DataFrame | None:
    """Store complaint-system pairs that are new or changed (NULL-safe row comparison); returns counts."""
    found = complaints_of(work_orders)
    fresh = near_systems(match_parcels(found, parcels), found, system_parcel_pairs(shapes, parcels), projects)
    stored = read_stored(spark, target, "workorder_id bigint, system_id string, parcel_id bigint, wo_date date, "
                         "parcel_ft bigint, building_ft bigint, phase int, status int")
    new = fresh.join(stored, null_safe_equal(fresh, stored, fresh.columns), "left_anti")
    return append_table(new, target, count_by=["status"])


def run_extract_complaints(spark: SparkSession, work_orders: DataFrame, target: str) -> DataFrame | None:
    """Store complaints that are new or changed against the stored ones (NULL-safe row comparison)."""
    stored = read_stored(spark, target, "workorder_id bigint, wo_date date, address string, facility_id string, "
                         "xcoordinate double, ycoordinate double, comment string")
    fresh = complaints_of(work_orders)
    new = fresh.join(stored, null_safe_equal(fresh, stored, COLUMNS), "left_anti")
    return append_table(new, target, count_by=["wo_date"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLEAN = ("replace(replace(replace(replace(replace(comment, chr(13), ''), chr(10), '<br>'), "
          "chr(8226), '-'), chr(8220), '\"'), chr(8221), '\"')")
_ORDER = ("wo_date NULLS FIRST, address NULLS FIRST, facility_id NULLS FIRST, xcoordinate NULLS FIRST, "
          "ycoordinate NULLS FIRST, comment NULLS FIRST")
EXTRACT_COMPLAINTS_SQL = f"""
WITH w AS (SELECT workorder_id, wo_date, address, facility_id, xcoordinate, ycoordinate, comment,
                  count(*) OVER (PARTITION BY workorder_id) AS n
           FROM work_orders WHERE request_text = 'WATER IN CELLAR'
             AND request_type IN ('PROPERTY INVESTIGATION', 'LEAK INVESTIGATION')),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workorder_id, address ORDER BY {_ORDER}) AS rn
                     FROM w WHERE n > 1 AND address IS NOT NULL AND address <> ''
                       AND facility_id IS NOT NULL AND facility_id <> 'NA') WHERE rn = 1),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workorder_id, facility_id ORDER BY {_ORDER}) AS rn
                     FROM w WHERE n > 1 AND (address IS NULL OR address = '')) WHERE rn = 1)
SELECT workorder_id, wo_date, address, facility_id, xcoordinate, ycoordinate, {_CLEAN} AS comment
FROM (SELECT workorder_id, wo_date, address, facility_id, xcoordinate, ycoordinate, comment FROM w WHERE n = 1
      UNION ALL SELECT workorder_id, wo_date, address, facility_id, xcoordinate, ycoordinate, comment FROM a
      UNION ALL SELECT workorder_id, wo_date, address, facility_id, xcoordinate, ycoordinate, comment FROM f)
"""
CLEAN_COMMENTS_SQL = f"SELECT DISTINCT comment, {_CLEAN} AS cleaned FROM work_orders WHERE comment IS NOT NULL"
