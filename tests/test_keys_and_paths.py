"""Surrogate keys after a write, odd logger paths, overlapping parcel parts and the migration report."""

import datetime as dt

from pyspark.sql import functions as F
from stormlake.functions.ids import id_hierarchy
from stormlake.operators.relational import assign_keys
from stormlake.operators.spatial import _part_edges, point_in_shape_sql, shape_distance_sql
from stormlake.plans.storage import storage_use_of
from stormlake.plans.wells import migration_report
from stormlake.sources.exports import logger_file_listing


def test_written_keys_are_gapless_and_follow_the_order(spark, scratch):
    rows = spark.range(30_000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"), F.repeat(F.lit("x"), 200).alias("payload"))
    assign_keys(rows, "name", "uid", start=1000).write.parquet(f"{scratch}/keys")
    stored = spark.read.parquet(f"{scratch}/keys")
    names = [r.name for r in stored.orderBy("uid").collect()]
    assert sorted(r.uid for r in stored.collect()) == list(range(1001, 31_001))
    assert names == sorted(names)


def test_logger_paths_without_folder_and_with_a_known_owner(spark):
    schema = "path string, modification_time timestamp, length long, content binary"
    now = dt.datetime(2024, 1, 1)
    rows = [("alone.csv", now, 1, b"x"), ("Root\\Bob\\a.csv", now, 1, b"x")]
    assert {r.file_path: r.owner for r in logger_file_listing(spark.createDataFrame(rows, schema)).collect()} == {
        "alone.csv": None, "root/bob/a.csv": "bob"}
    tagged = spark.createDataFrame([("/tmp/share/a.csv", now, 1, b"x", "alice")], schema + ", owner string")
    assert logger_file_listing(tagged).first().owner == "alice"


def test_site_ids_lose_tabs_and_line_ends(spark):
    levels = id_hierarchy("raw")
    row = spark.createDataFrame([("\t1-2-3 \n",)], "raw string").select(levels["clean_id"].alias("c"), levels["system_id"].alias("s")).first()
    assert tuple(row) == ("1-2-3", "1-2")


def test_point_where_two_parts_overlap_is_inside(spark):
    square = lambda x, y, n: [[(float(a), float(b)) for a, b in ((x, y), (x + n, y), (x + n, y + n), (x, y + n), (x, y))]]
    kind = "array<array<array<struct<x:double,y:double>>>>"
    df = spark.createDataFrame([([square(0, 0, 4), square(2, 2, 4)], [square(2.5, 2.5, 1)])], f"shape {kind}, small {kind}")
    inside = [df.select(F.expr(point_in_shape_sql(x, x, _part_edges("shape")))).first()[0] for x in ("3D", "1D", "5D", "7D")]
    assert inside == [True, True, True, False]
    assert df.select(F.expr(shape_distance_sql("shape", "small"))).first()[0] == 0


def test_migration_report_finds_lost_and_changed_rows(spark):
    schema = "ow_uid long, recorded_at timestamp_ntz, level_ft double"
    at = lambda h, m, s: dt.datetime(2024, 1, 1, h, m, s)
    old = spark.createDataFrame([(1, at(0, 4, 59), 1.0), (1, at(0, 5, 0), 2.0), (1, at(0, 10, 0), 3.0), (2, at(0, 0, 0), 4.0)], schema)
    good = [(1, at(5, 5, 0), 1.0), (1, at(5, 10, 0), 3.0), (2, at(5, 0, 0), 4.0)]
    assert tuple(migration_report(old, spark.createDataFrame(good, schema)).first()) == (4, 1, 3, True, 0, True)
    bad = [good[0], (1, at(5, 10, 0), 9.0)]
    assert tuple(migration_report(old, spark.createDataFrame(bad, schema)).first()) == (4, 1, 2, False, 3, False)


def test_readings_long_after_the_last_storm_count(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    levels = spark.createDataFrame([(1, day(1), 2.0), (1, day(21), 6.0), (1, day(61), 8.0)], "ow_uid long, dtime timestamp, value_ft double") \
        .withColumn("value_ft", F.col("value_ft").cast("decimal(8,4)"))
    wells = spark.sql("SELECT 1L AS ow_uid, 10.0BD AS storage_depth_ft, 0.0BD AS sump_depth_ft, false AS lined")
    storms = spark.createDataFrame([(7, day(1), day(1), 1.0), (7, day(40), day(40), 1.0)],
                                   "gage_uid long, eventdatastart timestamp, eventdataend timestamp, eventdepth_in double")
    gauges = spark.createDataFrame([(1, 7)], "ow_uid long, gage_uid long")
    used = {r.eventdatastart.day: float(r.peak_pct) for r in storage_use_of(levels, wells, gauges, storms).collect()}
    assert used == {2: 60.0, 10: 80.0}
