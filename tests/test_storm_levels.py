"""Levels beside storms, designs over time and drain-down, against plain loops over the same rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from oracle import data_dir
from pyspark.sql import functions as F
from stormlake.operators.changes import record_history, snapshot_history
from stormlake.plans import rainfall, sites, storage, wells
from stormlake.session import cut_lineage
from storm_loops import design_versions, drain_time

FIRST, LAST = dt.date(2001, 1, 1), dt.date(9999, 12, 31)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_equals_a_loop_over_the_records(spark, name):
    rows = spark.read.parquet(f"{data_dir(name)}/well_records.parquet").where("record_kind = 'design'").collect()
    got = {(r.ow_uid, r.record_uid, r.date_start, r.date_end) for r in storage.well_snapshot_history(spark, data_dir(name)).collect()}
    assert got == {(v["well"], v["uid"], v["start"], v["end"]) for v in design_versions(rows)}


def test_history_in_one_pass_equals_rounds(spark):
    records = [(1, 1, "2020-01-01", 5, False), (1, 2, "2020-03-01", 5, True), (1, 3, "2020-05-01", 6, True), (1, 4, "2020-06-01", 7, False),
               (1, 5, "2020-07-01", None, True), (1, 6, "2020-08-01", 7, False), (2, 7, "2020-05-01", None, True), (2, 8, "2020-09-01", None, False)]
    df = spark.createDataFrame(records, "ow_uid long, snapshot_uid long, at string, depth int, old_stays_valid boolean") \
        .withColumn("at", F.col("at").cast("timestamp_ntz"))
    rounds = spark.createDataFrame([], "ow_uid long, snapshot_uid long, depth int, md5hash string, date_start date, date_end date")
    for day in sorted({r[2] for r in records}):
        batch = df.where(F.to_date("at") == F.lit(day).cast("date")).drop("at")
        rounds = cut_lineage(snapshot_history(rounds, batch, "ow_uid", ["depth"], dt.date.fromisoformat(day)))
    columns = ["ow_uid", "snapshot_uid", "depth", "date_start", "date_end"]
    got = record_history(df, "ow_uid", ["depth"], "at", "snapshot_uid").select(columns).collect()
    assert sorted(got, key=str) == sorted(rounds.select(columns).collect(), key=str)


@pytest.fixture(scope="module")
def site_data(spark):
    """Per well its level readings and its gauge's storms, both in order."""
    d = data_dir("sf0.01")
    gauge = {r.site_id: r.nearest_gage_uid for r in sites.locate_sites(spark, d).collect()}
    storms, readings = {}, {}
    for s in rainfall.storm_catalog(spark, d).orderBy("eventdatastart").collect():
        storms.setdefault(s.gage_uid, []).append(s)
    for r in wells.load_well_levels(spark, d).where("series = 'level'").orderBy("dtime").collect():
        readings.setdefault(r.ow_uid, []).append(r)
    by_uid = {r.ow_uid: r for r in spark.read.parquet(f"{d}/wells.parquet").collect()}
    return {uid: (by_uid[uid], rows, storms.get(gauge.get(by_uid[uid].smp_id), [])) for uid, rows in readings.items()}


def owner(storms, at):
    return max((s for s in storms if s.eventdatastart <= at), key=lambda s: s.eventdatastart, default=None)


def test_every_level_has_the_last_storm_before_it(spark, site_data):
    want = set()
    for uid, (_, rows, storms) in site_data.items():
        for r in rows:
            s = owner(storms, r.dtime)
            dry = max((r.dtime - s.eventdataend).total_seconds(), 0) / 3600 if s else None
            want.add((uid, r.dtime, r.value_ft, s and s.eventdatastart, dry if dry is None else round(dry, 6)))
    got = [(r.ow_uid, r.dtime, r.value_ft, r.eventdatastart, r.dry_hr if r.dry_hr is None else round(r.dry_hr, 6))
           for r in storage.level_storms(spark, data_dir("sf0.01")).collect()]
    assert len(got) == len(want) and set(got) == want


def test_performance_equals_a_search_reading_by_reading(spark, site_data):
    records = spark.read.parquet(f"{data_dir('sf0.01')}/well_records.parquet").where("record_kind = 'design'").collect()
    versions, want = design_versions(records), {}
    for uid, (well, rows, storms) in site_data.items():
        sump = well.sump_depth_ft if well.sump_depth_ft is not None else Decimal(0 if well.lined else 1)
        owned = {}
        for r in rows:
            if s := owner(storms, r.dtime):
                owned.setdefault(s.eventdatastart, (s, []))[1].append((r.dtime, max(r.value_ft - sump, Decimal(0))))
        for start, (s, levels) in owned.items():
            day = start.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/New_York")).date()
            fits = [v for v in versions if v["well"] == uid and v["start"] <= day <= v["end"]]
            design = max(fits, key=lambda v: (v["at"], v["uid"]), default=None)
            depth = design and design["row"].storage_depth_ft
            first, peak = levels[0][1], max(level for _, level in levels)
            pct, rel = (float((100 * x / depth).quantize(Decimal("0.01"), ROUND_HALF_UP)) if depth else None for x in (peak, peak - first))
            hours = drain_time(levels, s.eventdataend)
            big = s.eventdepth_in >= 1 and rel is not None and rel >= 15 and hours is not None
            want[uid, start] = (design and design["uid"], pct, rel, hours, hours <= 72 if big else None)
    got = {(r.ow_uid, r.eventdatastart): (r.design_uid, r.peak_pct, r.relative_pct, r.drain_hr, r.drained)
           for r in storage.storm_performance(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == want.keys() and {v[4] for v in want.values()} >= {None, True}
    for k, v in want.items():
        assert got[k] == pytest.approx(v) if None not in v[:4] else got[k] == v, k


def test_peaks_loaded_month_by_month_equal_one_run(spark, scratch):
    d = data_dir("sf0.01")
    roster = spark.read.parquet(f"{d}/wells.parquet").where("ow_suffix LIKE 'OW%'")
    gauges, storms = storage._gauges_and_storms(spark, d)
    levels = cut_lineage(storage._level_readings(spark, d))
    whole = sorted(map(tuple, storage.storm_peaks(levels, roster, gauges, storms).collect()))
    for until in ("2023-10-01", "2024-02-10", "2024-07-01", "2024-07-01"):
        loaded = storage.run_storage_peaks(spark, levels.where(F.col("dtime") < until), roster, gauges, storms, f"{scratch}/peaks")
    assert sorted(map(tuple, loaded.collect())) == whole
    queue = wells.work_queue(levels.withColumn("series", F.lit("level")), roster, loaded).collect()
    assert not {r.ow_uid for r in queue} & {row[0] for row in whole}


def test_drain_time():
    at = [dt.datetime(2024, 1, 1, h) for h in range(6)]
    assert [drain_time(list(zip(at, levels)), at[end]) for levels, end in (
        ([1, 3, 2, 1, 0, 0], 1), ([1, 3, 2, 1, 0, 0], 4), ([1, 3, 1, 3, 2, 1], 1), ([1, 2, 3, 2, 2, 2], 1))] == [2, 0, 1, None]
