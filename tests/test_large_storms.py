"""A gauge whose rain never pauses for six hours has one storm of the whole record, deeper than a storm table can hold."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from oracle import normalize, oracle_rows, spark_rows
from stormlake.plans import rainfall, storage

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """Folder with six samples of 2,000 in at gauge 7, and one common storm at gauge 8."""
    rows = [(i, 7, START + dt.timedelta(minutes=15 * i), Decimal(2000)) for i in range(6)] + [(9, 8, START, Decimal("1.5"))]
    folder = str(tmp_path_factory.mktemp("busy"))
    spark.createDataFrame(rows, "reading_id long, gage_uid long, dtime timestamp, rainfall_in decimal(8,4)") \
        .write.parquet(f"{folder}/gauge_rain.parquet")
    return folder


def same_as_sql(df, folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW gauge_rain AS SELECT * FROM read_parquet('{folder}/gauge_rain.parquet/*.parquet')")
    assert normalize(spark_rows(df)) == normalize(oracle_rows(con, sql, df.columns))


def test_catalog_lists_the_storm(spark, busy):
    storms = rainfall.storm_catalog(spark, busy)
    got = {r.gage_uid: (r.eventduration_hr, r.eventpeakintensity_inhr, r.eventavgintensity_inhr, r.eventdepth_in) for r in storms.collect()}
    assert got == {7: (Decimal("1.5"), Decimal(8000), Decimal(8000), None), 8: (Decimal("0.25"), Decimal(6), Decimal(6), Decimal("1.5"))}
    same_as_sql(storms, busy, rainfall.STORM_CATALOG_SQL)


def test_balance_counts_the_whole_depth(spark, busy):
    balance = rainfall.rain_balance(spark, busy)
    assert {r.gage_uid: (r.inside_in, r.storm_depth_in, r.balanced) for r in balance.collect()} == {
        7: (12000, 12000, True), 8: (Decimal("1.5"), Decimal("1.5"), True)}
    same_as_sql(balance, busy, rainfall.RAIN_BALANCE_SQL)


def test_deepest_storm_is_in_the_highest_bin(spark, busy):
    bins = rainfall.storm_depth_bins(spark, busy)
    assert {r.gage_uid: r.depth_bin for r in bins.collect()} == {7: 6, 8: 4}
    same_as_sql(bins, busy, rainfall.STORM_DEPTH_BINS_SQL)


def test_radar_is_compared_with_the_whole_depth(spark, busy):
    tables = {"stations": "SELECT * FROM VALUES (7L, 'gage', 1.0BD, 1.0BD), (8L, 'gage', 2.0BD, 2.0BD), (70L, 'radar', 1.0BD, 1.0BD), (80L, 'radar', 2.0BD, 2.0BD)"
                          " AS t(station_uid, station_kind, lon_wgs84, lat_wgs84)",
              "radar_rain_raw": "SELECT '2024-01' AS archive, '2023-12-31 19:00:00' AS dtime_raw, 'EST' AS tzone, 70L AS radar_uid, 3000.0D AS rainfall_in"}
    for name, sql in tables.items():
        spark.sql(sql).write.mode("overwrite").parquet(f"{busy}/{name}.parquet")
    got = {r.gage_uid: (r.eventdepth_in, r.radar_depth_in, r.radar_to_gauge) for r in rainfall.gauge_radar_storm_depths(spark, busy).collect()}
    assert got == {7: (12000, 3000, Decimal("0.25")), 8: (Decimal("1.5"), 0, 0)}


WELL = "SELECT 1L AS ow_uid, '1-1-1' AS smp_id, 10.0BD AS storage_depth_ft, 0.0BD AS sump_depth_ft, false AS lined"


@pytest.fixture()
def at_gauge(spark, busy):
    """Levels of a well near gauge 7 that fills and drains, the well, its gauge and all storms."""
    levels = [(1, START, Decimal(1)), (1, START + dt.timedelta(hours=1), Decimal(6)), (1, START + dt.timedelta(hours=5, minutes=15), Decimal(1))]
    return (spark.createDataFrame(levels, "ow_uid long, dtime timestamp, value_ft decimal(8,4)"), spark.sql(WELL),
            spark.sql("SELECT 1L AS ow_uid, 7L AS gage_uid"), rainfall.all_gauge_storms(spark, busy))


def test_storage_use_keeps_the_whole_depth(at_gauge):
    assert [(r.eventdepth_in, r.peak_pct, r.relative_peak_pct, r.responded) for r in storage.storage_use_of(*at_gauge).collect()] == [(12000, 60, 50, True)]


def test_response_to_the_deepest_storm_is_judged(spark, at_gauge):
    systems = spark.sql("SELECT '1-1' AS system_id, 1.5BD AS storm_size_in")
    got = storage.response_of(storage.storage_use_of(*at_gauge), at_gauge[1], systems).first()
    assert (got.eventdepth_in, got.depth_bin, got.relative_bin, got.relative_pct, got.responded) == (None, 6, 6, 50.0, True)


def test_drain_time_after_the_deepest_storm_is_judged(spark, at_gauge):
    levels, wells, gauges, storms = at_gauge
    designs = spark.sql("SELECT 1L AS ow_uid, 5L AS record_uid, 10.0BD AS storage_depth_ft, DATE'2001-01-01' AS date_start, DATE'9999-12-31' AS date_end,"
                        " TIMESTAMP'2001-01-01' AS recorded_at")
    got = storage.performance_of(storage.owned_levels(storage.readings_with_storms(levels, gauges, storms), wells), designs).first()
    assert (got.peak_pct, got.drain_hr, got.drained) == (60.0, 4.0, True)


def test_levels_have_the_deepest_storm(at_gauge):
    levels, _, gauges, storms = at_gauge
    got = storage.readings_with_storms(levels, gauges, storms).collect()
    assert {(r.eventdatastart, r.eventdepth_in) for r in got} == {(START, 12000)} and len(got) == 3
