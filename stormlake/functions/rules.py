"""Domain rules as column expressions, and their SQL registration.

Each rule is a plain ``when`` chain or decimal arithmetic, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Storm depth classes: upper bounds (exclusive) of classes 1-5 in inches.
DEPTH_BIN_BOUNDS = (0.5, 1.0, 1.5, 2.0, 3.0)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def depth_bin(depth) -> Column:
    """Storm depth class 1-5 below 0.5, 1, 1.5, 2 and 3 inches; 6 otherwise, NULL included."""
    d = _c(depth)
    expr = None
    for i, bound in enumerate(DEPTH_BIN_BOUNDS, start=1):
        cond = d < F.lit(bound).cast("decimal(8,4)")
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(6)).cast("int")


def relative_depth_bin(depth, design) -> Column:
    """Class of a depth against its design value, on ``depth - design``.

    (-1.25, -0.75] is 1, (-0.75, -0.25] is 2, (-0.25, 0.25) is 3, [0.25, 0.75)
    is 4, [0.75, 1.25) is 5; both tails and NULL are 6.
    """
    r = _c(depth) - _c(design)

    def dec(v):
        return F.lit(v).cast("decimal(8,4)")

    return (F.when((r > dec(-1.25)) & (r <= dec(-0.75)), 1)
            .when((r > dec(-0.75)) & (r <= dec(-0.25)), 2)
            .when((r > dec(-0.25)) & (r < dec(0.25)), 3)
            .when((r >= dec(0.25)) & (r < dec(0.75)), 4)
            .when((r >= dec(0.75)) & (r < dec(1.25)), 5)
            .otherwise(6).cast("int"))


# One inch in feet, to four places.
ONE_INCH_FT = "0.0833"


def well_offsets(depth="well_depth_ft", cap_to_hook="cap_to_hook_ft", hook_to_sensor="hook_to_sensor_ft",
                 cap_to_weir="cap_to_weir_ft", cap_to_orifice="cap_to_orifice_ft", weir="weir",
                 one_inch_off_bottom="sensor_one_inch_off_bottom") -> dict[str, Column]:
    """Installation offsets of a level sensor in a well.

    sensor depth = cap-to-hook + hook-to-sensor; installation height = well
    depth - sensor depth, or one twelfth of a foot (to 4 places) when the
    sensor sits one inch off the bottom.  With a weir: weir-to-sensor,
    orifice-to-sensor and weir-to-orifice; otherwise NULL.  A NULL operand
    gives NULL.
    """
    sensor = (_c(cap_to_hook) + _c(hook_to_sensor)).cast("decimal(9,4)")
    height = (F.when(_c(one_inch_off_bottom) == F.lit(True), F.lit(ONE_INCH_FT).cast("decimal(9,4)"))
              .otherwise((_c(depth) - sensor).cast("decimal(9,4)")))
    has_weir = _c(weir) == F.lit(True)
    return {
        "sensor_depth_ft": sensor,
        "install_height_ft": height,
        "weir_to_sensor_ft": F.when(has_weir, (sensor - _c(cap_to_weir)).cast("decimal(9,4)")),
        "orifice_to_sensor_ft": F.when(has_weir, (sensor - _c(cap_to_orifice)).cast("decimal(9,4)")),
        "weir_to_orifice_ft": F.when(has_weir, (_c(cap_to_orifice) - _c(cap_to_weir)).cast("decimal(9,4)")),
    }


def responded(pct, depth) -> Column:
    """For storms of 1 inch or more, whether relative storage use is known to have reached 15 %; else NULL."""
    return F.when(_c(depth) >= 1, F.coalesce(_c(pct) >= 15, F.lit(False)))


def drained(hours, pct, depth) -> Column:
    """Where the system responded, whether it drained within 72 hours; else NULL."""
    return F.when(responded(pct, depth) == F.lit(True), _c(hours) <= 72)


def is_public(site, private_register_ids: Column | None = None) -> Column:
    """True when a site has no row in the private register (join result column)."""
    return _c(private_register_ids).isNull() if private_register_ids is not None else _c(site).rlike(r"^\d+-\d+-\d+$")


def construction_phase(day, start, notice, complete, closed) -> Column:
    """Construction phase of a date against project milestones.

    The window runs from coalesce(start, notice) to coalesce(complete, closed).
    Either end unknown gives 4; inside, ends included, 1 (during); before the
    start 3 (pre-construction); after the end 2 (post-construction).
    """
    lo = F.coalesce(_c(start), _c(notice))
    hi = F.coalesce(_c(complete), _c(closed))
    d = _c(day)
    return (F.when(lo.isNull() | hi.isNull(), 4)
            .when((d >= lo) & (d <= hi), 1)
            .when(d < lo, 3)
            .otherwise(2).cast("int"))


def display_name(site_name, project_name, title, work_number) -> Column:
    """Site name, else project name, else the title with its work number (NULL if either is NULL)."""
    return F.coalesce(_c(site_name), _c(project_name), F.concat(_c(title), F.lit(" (WN "), _c(work_number), F.lit(")")))


def register_sql_functions(spark: SparkSession) -> None:
    """Make the rules callable from SQL as temporary functions."""
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION depth_bin(d DECIMAL(8,4)) RETURNS INT RETURN
        CASE WHEN d < 0.5 THEN 1 WHEN d < 1 THEN 2 WHEN d < 1.5 THEN 3 WHEN d < 2 THEN 4
             WHEN d < 3 THEN 5 ELSE 6 END""")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION relative_depth_bin(d DECIMAL(8,4), design DECIMAL(8,4))
        RETURNS INT RETURN CASE
          WHEN d - design > -1.25 AND d - design <= -0.75 THEN 1
          WHEN d - design > -0.75 AND d - design <= -0.25 THEN 2
          WHEN d - design > -0.25 AND d - design < 0.25 THEN 3
          WHEN d - design >= 0.25 AND d - design < 0.75 THEN 4
          WHEN d - design >= 0.75 AND d - design < 1.25 THEN 5 ELSE 6 END""")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION responded(pct DOUBLE, depth DOUBLE) RETURNS BOOLEAN
        RETURN CASE WHEN depth >= 1 THEN coalesce(pct >= 15, false) END""")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION drained(hours DOUBLE, pct DOUBLE, depth DOUBLE)
        RETURNS BOOLEAN RETURN CASE WHEN depth >= 1 AND pct >= 15 THEN hours <= 72 END""")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION construction_phase(d DATE, s DATE, n DATE, c DATE, x DATE)
        RETURNS INT RETURN CASE
          WHEN coalesce(s, n) IS NULL OR coalesce(c, x) IS NULL THEN 4
          WHEN d BETWEEN coalesce(s, n) AND coalesce(c, x) THEN 1
          WHEN d < coalesce(s, n) THEN 3 ELSE 2 END""")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION install_height(depth DECIMAL(8,4), hook DECIMAL(8,4),
        sensor DECIMAL(8,4), one_inch BOOLEAN) RETURNS DECIMAL(9,4) RETURN
        CASE WHEN one_inch THEN CAST(0.0833 AS DECIMAL(9,4)) ELSE CAST(depth - (hook + sensor) AS DECIMAL(9,4)) END""")
    spark.sql(r"""CREATE OR REPLACE TEMPORARY FUNCTION is_public_site(site STRING) RETURNS BOOLEAN
        RETURN site RLIKE '^[0-9]+-[0-9]+-[0-9]+$'""")
    # Offsets at a weir, NULL where there is none.
    for name, upper, lower in (("weir_to_sensor", "sensor", "weir_cap"), ("orifice_to_sensor", "sensor", "orifice_cap"),
                               ("weir_to_orifice", "orifice_cap", "weir_cap")):
        spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}({upper} DECIMAL(9,4), {lower} DECIMAL(8,4), has_weir BOOLEAN)
            RETURNS DECIMAL(9,4) RETURN CASE WHEN has_weir THEN CAST({upper} - {lower} AS DECIMAL(9,4)) END""")
