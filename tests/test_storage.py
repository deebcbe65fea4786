"""Storage use per well and storm against a plain-Python pass over the same readings and storms."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from oracle import data_dir
from stormlake.plans import rainfall, sites, storage, wells


def test_storage_use_matches_a_python_pass(spark):
    d = data_dir("sf0.01")
    got = {(r.ow_uid, r.eventdatastart): (r.start_level_ft, r.peak_level_ft, r.peak_pct)
           for r in storage.storage_use(spark, d).collect()}
    w = {r.ow_uid: r for r in spark.read.parquet(f"{d}/wells.parquet").collect() if r.ow_suffix.startswith("OW")}
    site_gauge = {r.site_id: r.nearest_gage_uid for r in sites.locate_sites(spark, d).collect()}
    storms = {}
    for s in rainfall.storm_catalog(spark, d).collect():
        storms.setdefault(s.gage_uid, []).append(s)
    readings = {}
    lines = spark.read.parquet(f"{d}/level_lines.parquet")
    for r in wells.well_readings(lines, spark.read.parquet(f"{d}/wells.parquet")).collect():
        if r.series == "level" and r.ow_uid in w:
            readings.setdefault(r.ow_uid, []).append((r.dtime, r.value_ft))
    want = {}
    for uid, well in w.items():
        gauge = site_gauge.get(well.smp_id)
        if gauge is None or uid not in readings:
            continue
        sump = well.sump_depth_ft if well.sump_depth_ft is not None else (Decimal(0) if well.lined else Decimal("1.0"))
        ordered = sorted(storms.get(gauge, []), key=lambda s: s.eventdatastart)
        for i, s in enumerate(ordered):
            end = dt.datetime.max
            if i + 1 < len(ordered):
                end = ordered[i + 1].eventdatastart - dt.timedelta(microseconds=1)
            inside = sorted((t, max(v - sump, Decimal(0))) for t, v in readings[uid] if s.eventdatastart <= t <= end)
            if not inside:
                continue
            peak = max(v for _, v in inside)
            depth = well.storage_depth_ft
            pct = None if not depth or depth <= 0 else (Decimal(100) * peak / depth).quantize(
                Decimal("0.01"), rounding=ROUND_HALF_UP)
            want[(uid, s.eventdatastart)] = (inside[0][1], peak, pct)
    assert got == want


def test_complaints_near_systems_is_the_parcel_composition(spark):
    from stormlake.plans import complaints, fieldwork

    d = data_dir("odd")
    got = {(r.workorder_id, r.system_id, r.parcel_id): (r.parcel_ft, r.building_ft, r.phase, r.status)
           for r in complaints.complaints_near_systems(spark, d).collect()}
    lots = {(r.workorder_id, r.parcel_id) for r in complaints.complaint_parcels(spark, d).collect()}
    near = {(r.system_id, r.parcel_id): (r.parcel_ft, r.building_ft)
            for r in sites.system_parcel_distances(spark, d).collect()}
    projects = {r.system_id: r for r in fieldwork.system_projects(
        spark.read.parquet(f"{d}/places.parquet"), spark.read.parquet(f"{d}/projects.parquet")).collect()}
    day = {r.workorder_id: r.wo_date for r in complaints.extract_complaints(spark, d).collect()}

    def phase(wo, sys_id):
        p = projects.get(sys_id)
        first = p and (p.construction_start_date or p.pc_ntp_date)
        last = p and (p.construction_complete_date or p.contract_closed_date)
        if not first or not last:
            return 4, 3
        return (1, 3) if first <= day[wo] <= last else (3, 2) if day[wo] < first else (2, 3)

    want = {(wo, sys_id, pid): (*near[(sys_id, pid)], *phase(wo, sys_id))
            for wo, pid in lots for (sys_id, p2) in near if p2 == pid}
    assert got == want and got


def test_response_classes_storms_against_the_design_storm(spark):
    start = dt.datetime(2024, 1, 1)
    use = spark.createDataFrame(
        [(1, start, Decimal("1.0000"), Decimal("15.00")), (2, start, Decimal("1.2500"), None),
         (3, start, Decimal("0.9000"), Decimal("40.00")), (4, start, Decimal("3.0000"), Decimal("14.99"))],
        "ow_uid long, eventdatastart timestamp, eventdepth_in decimal(8,4), relative_peak_pct decimal(9,2)")
    sites = spark.createDataFrame([(1, "1-1-1"), (2, "1-1-2"), (3, "12345"), (4, "2-1-1")], "ow_uid long, smp_id string")
    systems = spark.createDataFrame([("1-1", Decimal("1.5000")), ("2-1", None)], "system_id string, storm_size_in decimal(8,4)")
    got = {r.ow_uid: (r.depth_bin, r.relative_bin, r.relative_pct, r.responded)
           for r in storage.response_of(use, sites, systems).collect()}
    assert got == {1: (3, 2, 15.0, True), 2: (3, 2, None, False), 3: (2, 6, 40.0, None), 4: (6, 6, 14.99, False)}
