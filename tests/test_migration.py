"""Level migration and map layers: results on the tables, and what their store runs write."""

import datetime as dt
from decimal import Decimal

import pytest
from oracle import data_dir, duckdb_for, normalize, oracle_rows, spark_rows
from stormlake.plans import map_layers, migration, sites


@pytest.fixture()
def records(spark):
    """Stored levels made up for this test: a collision at second 59, a missing level, an unknown load day."""
    day, at = dt.date(2023, 8, 1), lambda h, m, s=0: dt.datetime(2023, 11, 5, h, m, s)
    rows = [(5, 1, at(1, 0), "1.0", day), (6, 1, at(1, 4, 59), "2.0", day), (4, 1, at(1, 5), "3.0", None), (7, 1, at(1, 5), None, day), (8, 1, at(2, 0), None, day)]
    rows = [(u, "old level", w, t, level and Decimal(level), d) for u, w, t, level, d in rows] + [(9, "new level", 1, at(6, 0), Decimal("9.0"), day)]
    return spark.createDataFrame(rows, "record_uid long, record_kind string, ow_uid long, recorded_at timestamp_ntz, level_ft decimal(8,4), date_added date")


def test_migration_publishes_kept_levels_and_quarantines_the_rest(spark, records, scratch):
    counts = migration.run_level_migration(spark, records, f"{scratch}/levels", f"{scratch}/aside")
    assert [tuple(r) for r in counts.collect()] == [(1, 1)]
    levels = spark.read.parquet(f"{scratch}/levels/version=1").orderBy("dtime")
    assert [(r.dtime, int(r.level_ft), r.date_added) for r in levels.collect()] == [
        (dt.datetime(2023, 11, 5, 6), 1, dt.date(2023, 8, 1)), (dt.datetime(2023, 11, 5, 6, 5), 3, None)]
    assert {(r.record_uid, r.outcome) for r in spark.read.parquet(f"{scratch}/aside").collect()} == {(6, "collision"), (7, "rejected"), (8, "rejected")}
    earlier = migration.earlier_differences(levels, records.where("record_kind = 'new level'"))
    assert {(r.dtime.minute, r.level_ft and int(r.level_ft), r.earlier_ft and int(r.earlier_ft)) for r in earlier.collect()} == {(0, 1, 9), (5, 3, None)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_migrated_levels_equal_reference_sql(spark, name):
    got = migration.migrate_level_table(spark, data_dir(name))
    want = oracle_rows(duckdb_for(data_dir(name)), migration.MIGRATE_LEVEL_TABLE_SQL, got.columns)
    assert normalize(spark_rows(got)) == normalize(want)


def test_map_layers_equal_a_loop_over_features(spark):
    d = data_dir("sf0.01")
    lots = map_layers.complaint_parcels(spark, d)
    features = map_layers.map_features(lots, spark.read.parquet(f"{d}/parcels.parquet"), spark.read.parquet(f"{d}/site_shapes.parquet")).collect()
    want, parts = {}, {}
    for f in sorted((f for f in features if f["shape"]), key=lambda f: f.feature_id):
        for rings in f["shape"]:
            parts[f.layer, f.place] = parts.get((f.layer, f.place), 0) + 1
            want[f.layer, f.place, parts[f.layer, f.place]] = rings
    got = map_layers.complaint_map_layers(spark, d).collect()
    assert len(got) == len(want) and {(r.layer, r.place, r.part_no): r.rings for r in got} == want
    assert {layer for layer, _ in parts} == {"property", "building", "site", "system"}
    assert {r.system_id: r.n_parts for r in sites.system_shapes(spark, d).collect()} == {p: n for (layer, p), n in parts.items() if layer == "system"}


def test_a_second_run_stores_no_map_layer(spark, scratch):
    orders, parcels, shapes = (spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in ("work_orders", "parcels", "site_shapes"))
    run = lambda name: map_layers.run_complaint_map_layers(spark, orders, parcels, shapes, f"{scratch}/layers", f"{scratch}/log", name).collect()
    assert {r.layer for r in run("first")} >= {"site", "system"}
    assert run("second") == []


def test_ids_lose_white_space_inside_too(spark):
    shapes = spark.createDataFrame([(" 12- 3-4\t",), ("12-3-4-7",), ("1 2345",)], "smp_id string")
    assert {(r.clean_id, r.site_id, r.system_id) for r in sites.clean_site_ids(shapes).collect()} == {
        ("12-3-4", "12-3-4", "12-3"), ("12-3-4-7", "12-3-4", "12-3"), ("12345", "12345", None)}


def test_samples_before_the_floor_date_are_left_out(spark):
    from stormlake.plans import rainfall, wells

    at = [dt.datetime(2000, 1, 1), dt.datetime(2024, 1, 1)]
    raw = spark.createDataFrame([(i, 1, t, Decimal("0.5")) for i, t in enumerate(at)], "reading_id long, gage_uid long, dtime timestamp, rainfall_in decimal(8,4)")
    assert [r.dtime for r in rainfall.gauge_samples(raw).collect()] == at[1:]
    lines = spark.createDataFrame([("x/1-2-3_OW1_1.csv", i + 2, f"{t:%Y-%m-%d %H:%M},1.5") for i, t in enumerate(at)], "file_path string, line_no int, line string")
    roster = spark.createDataFrame([(1, "1-2-3", "OW1")], "ow_uid long, smp_id string, ow_suffix string")
    assert [r.dtime for r in wells.well_readings(lines, roster).collect()] == [dt.datetime(2024, 1, 1, 5)]
