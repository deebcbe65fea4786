"""Design values of private sites in plan review, and the stored mirror of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.operators.relational import best_available
from stormlake.plans.assets import run_mirror_table
from stormlake.sources.tables import table

STAGES = ("maintained", "built", "approved")  # in order of preference
VALUES = ("stone_depth_in", "footprint_ft2", "static_volume_ft3", "quality_volume_ft3")
PAYLOAD = ["project_id", "smp_type", "stone_depth_ft", "footprint_ft2", "static_volume_ft3", "quality_volume_ft3",
           "static_head_ft", "quality_head_ft"]


def designs(places: DataFrame) -> DataFrame:
    """Best available design of each private site, one row per site.

    Each value is taken on its own: as maintained, else as built, else as
    approved.  A storage head is volume over footprint, NULL where either is
    missing or the footprint is 0.
    """
    chosen = best_available(places.where(F.col("place_kind") == "private"),
                            {v: [f"{v}_{s}" for s in STAGES] for v in VALUES})

    def head(volume: str):
        return F.try_divide(F.col(volume).cast("double"), F.col("footprint_ft2").cast("double"))

    return chosen.select(
        F.col("place_id").alias("site_id"), "project_id", "smp_type",
        (F.col("stone_depth_in").cast("double") / 12).alias("stone_depth_ft"), "footprint_ft2", "static_volume_ft3",
        "quality_volume_ft3", head("static_volume_ft3").alias("static_head_ft"),
        head("quality_volume_ft3").alias("quality_head_ft"))


def plan_review_designs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best available design values and storage heads of every private site."""
    return designs(table(spark, tables_dir, "places"))


def run_plan_review(spark: SparkSession, places: DataFrame, mirror_path: str, store_dir: str, run_id: str) -> DataFrame:
    """Store new sites and replace changed ones, which keep their ``design_uid``; returns and logs the counts.

    The first run makes the mirror; a second run with the same input changes nothing.
    """
    return run_mirror_table(spark, designs(places), mirror_path, "site_id", PAYLOAD, "design_uid", store_dir, run_id,
                            "plan_review")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_BEST = ", ".join(f"coalesce({', '.join(f'{v}_{s}' for s in STAGES)}) AS {v}" for v in VALUES)
PLAN_REVIEW_DESIGNS_SQL = f"""
SELECT site_id, project_id, smp_type, stone_depth_in::DOUBLE / 12 AS stone_depth_ft, footprint_ft2, static_volume_ft3,
       quality_volume_ft3, static_volume_ft3::DOUBLE / nullif(footprint_ft2::DOUBLE, 0) AS static_head_ft,
       quality_volume_ft3::DOUBLE / nullif(footprint_ft2::DOUBLE, 0) AS quality_head_ft
FROM (SELECT place_id AS site_id, project_id, smp_type, {_BEST} FROM places WHERE place_kind = 'private')
"""
