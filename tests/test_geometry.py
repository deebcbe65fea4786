"""Geometry jobs against brute-force nested loops over all pairs, and hand-made shapes."""

import datetime as dt
import math
import random

import pandas as pd
from pyspark.sql import functions as F
import pytest

import brute_geometry as bg
from oracle import data_dir
from stormlake.operators import spatial
from stormlake.plans import complaints, sites

DATASETS = ["sf0.01", "odd"]


def _shapes(spark, dataset, name):
    return spark.read.parquet(f"{data_dir(dataset)}/{name}.parquet")


def _valid_site(raw):
    if raw is None:
        return None
    c = raw.strip()
    if c == "" or any(ch.isalpha() for ch in c):
        return None
    parts = c.split("-")
    if len(parts) in (3, 4) and all(p.isdigit() for p in parts):
        return "-".join(parts[:3])
    return c


def _system(raw):
    site = _valid_site(raw)
    if site is None:
        return None
    parts = site.split("-")
    return "-".join(parts[:2]) if len(parts) == 3 and all(p.isdigit() for p in parts) else None


@pytest.mark.parametrize("dataset", DATASETS)
def test_site_centroids_match_shoelace(spark, dataset):
    got = {r.shape_id: r for r in sites.site_centroids(spark, data_dir(dataset)).collect()}
    rows = _shapes(spark, dataset, "site_shapes").collect()
    want = {r.shape_id: r for r in rows if _valid_site(r.smp_id) is not None}
    assert set(got) == set(want)
    for sid, r in want.items():
        area, x, y = bg.area_centroid(r.shape)
        assert got[sid].area_sqft == pytest.approx(area, rel=1e-9, abs=1e-6)
        if x is None:
            assert got[sid].x is None
        else:
            assert got[sid].x == pytest.approx(x, abs=1e-6) and got[sid].y == pytest.approx(y, abs=1e-6)
        assert got[sid].site_id == _valid_site(r.smp_id)


@pytest.mark.parametrize("dataset", DATASETS)
def test_system_shapes_sum_parts_and_areas(spark, dataset):
    got = {r.system_id: (r.n_parts, r.area_sqft) for r in sites.system_shapes(spark, data_dir(dataset)).collect()}
    want = {}
    for r in _shapes(spark, dataset, "site_shapes").collect():
        sys_id = _system(r.smp_id)
        if sys_id is None:
            continue
        n, a = want.get(sys_id, (0, 0.0))
        want[sys_id] = (n + len(r.shape), a + bg.area_centroid(r.shape)[0])
    assert set(got) == set(want)
    for k, (n, a) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(a, rel=1e-9)


@pytest.mark.parametrize("dataset", DATASETS)
def test_system_parcel_distances_match_all_pairs(spark, dataset):
    got = {(r.system_id, r.parcel_id): (r.parcel_ft, r.building_ft)
           for r in sites.system_parcel_distances(spark, data_dir(dataset)).collect()}
    feats = [(r.shape, _system(r.smp_id)) for r in _shapes(spark, dataset, "site_shapes").collect()]
    feats = [(s, k) for s, k in feats if k is not None]
    want = {}
    for p in _shapes(spark, dataset, "parcels").collect():
        by_sys = {}
        for shape, sys_id in feats:
            d = bg.distance(shape, p.shape)
            b = bg.distance(shape, p.footprint) if p.footprint is not None else None
            cur = by_sys.get(sys_id)
            by_sys[sys_id] = (d, b) if cur is None else (min(cur[0], d), None if b is None else min(cur[1], b))
        for sys_id, (d, b) in by_sys.items():
            if d <= 100:
                want[(sys_id, p.parcel_id)] = (round(d), None if b is None else round(b))
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == v, k


@pytest.mark.parametrize("dataset", DATASETS)
def test_locate_sites_nearest_stations_by_brute_force(spark, dataset):
    got = sites.locate_sites(spark, data_dir(dataset)).collect()
    stations = _shapes(spark, dataset, "stations").collect()
    assert got
    for r in got:
        for kind, col in (("gage", "nearest_gage_uid"), ("radar", "nearest_radar_uid")):
            cands = [(math.hypot(float(s.lon_wgs84) - r.lon_wgs84, float(s.lat_wgs84) - r.lat_wgs84), s.station_uid)
                     for s in stations if s.station_kind == kind]
            assert getattr(r, col) == (min(cands)[1] if cands else None)


def _forward_lcc(lon, lat, p=spatial.PA_SOUTH_FTUS):
    # Forward Lambert conformal conic, written independently of the inverse under test.
    a, f = p["a"], 1 / p["inv_f"]
    e = math.sqrt(2 * f - f * f)

    def m(ph):
        return math.cos(ph) / math.sqrt(1 - (e * math.sin(ph)) ** 2)

    def t(ph):
        return math.tan(math.pi / 4 - ph / 2) / ((1 - e * math.sin(ph)) / (1 + e * math.sin(ph))) ** (e / 2)

    p1, p2, p0 = (math.radians(p[k]) for k in ("lat_1", "lat_2", "lat_0"))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho = a * big_f * t(math.radians(lat)) ** n
    rho0 = a * big_f * t(p0) ** n
    theta = n * (math.radians(lon) - math.radians(p["lon_0"]))
    x = rho * math.sin(theta) + p["x_0_m"]
    y = rho0 - rho * math.cos(theta) + p["y_0_m"]
    return x / p["unit_m"], y / p["unit_m"]


def test_reprojection_round_trips(spark):
    pts = [(-75.1635, 39.9526), (-77.75, 39.3333333), (-75.28, 39.87), (-76.5, 40.5)]
    rows = [_forward_lcc(lon, lat) for lon, lat in pts]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["x", "y"]))
    lon, lat = spatial.lcc_inverse(df["x"], df["y"])
    back = df.select(lon.alias("lon"), lat.alias("lat")).collect()
    for (lo, la), r in zip(pts, back):
        assert r.lon == pytest.approx(lo, abs=1e-9) and r.lat == pytest.approx(la, abs=1e-9)


def test_point_in_shape_edges_holes_and_parts(spark):
    # A 10x10 square with a 4x4 hole, plus a second part far away.
    sq = [[{"x": 0.0, "y": 0.0}, {"x": 10.0, "y": 0.0}, {"x": 10.0, "y": 10.0}, {"x": 0.0, "y": 10.0},
           {"x": 0.0, "y": 0.0}],
          [{"x": 3.0, "y": 3.0}, {"x": 7.0, "y": 3.0}, {"x": 7.0, "y": 7.0}, {"x": 3.0, "y": 7.0},
           {"x": 3.0, "y": 3.0}]]
    far = [[{"x": 100.0, "y": 100.0}, {"x": 101.0, "y": 100.0}, {"x": 101.0, "y": 101.0},
            {"x": 100.0, "y": 100.0}]]
    shapes = spark.createDataFrame([(1, [sq, far])], "id int, shape array<array<array<struct<x:double,y:double>>>>")
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 5.0, 5.0), (3, 10.0, 5.0), (4, 3.0, 5.0), (5, 11.0, 5.0),
                                 (6, 100.5, 100.2), (7, float("nan"), 1.0), (8, None, 1.0)],
                                "pid int, x double, y double")
    got = sorted(r.pid for r in spatial.points_in_shapes(pts, "x", "y", shapes, "shape", 4.0).collect())
    assert got == [1, 3, 4, 6]


@pytest.mark.parametrize("dataset", DATASETS)
def test_complaint_parcels_cascade(spark, dataset):
    got = {(r.workorder_id, r.parcel_id): r.rule for r in complaints.complaint_parcels(spark, data_dir(dataset)).collect()}
    comps = complaints.extract_complaints(spark, data_dir(dataset)).collect()
    parcels = _shapes(spark, dataset, "parcels").collect()
    want = {}
    for c in comps:
        hits = []
        if c.address not in (None, ""):
            hits = [(p.parcel_id, "address") for p in parcels if p.address == c.address]
        if not hits and c.facility_id not in (None, "NA"):
            hits = [(p.parcel_id, "facility") for p in parcels if p.facility_id == c.facility_id]
        if not hits and c.xcoordinate is not None and c.ycoordinate is not None \
                and not math.isnan(c.xcoordinate) and not math.isnan(c.ycoordinate):
            hits = [(p.parcel_id, "point") for p in parcels if bg.contains(p.shape, c.xcoordinate, c.ycoordinate)]
        order = {"address": 1, "facility": 2, "point": 3}
        for pid, rule in hits:
            key = (c.workorder_id, pid)
            if key not in want or order[rule] < order[want[key]]:
                want[key] = rule
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_gauge_radar_storm_depths_by_brute_force(spark, dataset):
    from stormlake.plans import rainfall

    d = data_dir(dataset)
    got = {(r.gage_uid, r.eventdatastart): (r.radar_uid, float(r.radar_depth_in))
           for r in rainfall.gauge_radar_storm_depths(spark, d).collect()}
    stations = _shapes(spark, dataset, "stations").collect()
    cells = [s for s in stations if s.station_kind == "radar"]
    radar = rainfall.import_radar_archive(spark, d).collect()
    storms = rainfall.storm_catalog(spark, d).collect()
    want = {}
    for st in storms:
        g = [s for s in stations if s.station_kind == "gage" and s.station_uid == st.gage_uid]
        if not g or not cells:
            continue
        cell = min((math.hypot(float(c.lon_wgs84) - float(g[0].lon_wgs84), float(c.lat_wgs84) - float(g[0].lat_wgs84)),
                    c.station_uid) for c in cells)[1]
        depth = sum(float(r.rainfall_in) for r in radar
                    if r.radar_uid == cell and st.eventdatastart <= r.dtime <= st.eventdataend)
        want[(st.gage_uid, st.eventdatastart)] = (cell, round(depth, 4))
    assert set(got) == set(want)
    for k, (cell, depth) in want.items():
        assert got[k][0] == cell and got[k][1] == pytest.approx(depth, abs=1e-9)


def _rect(x0, y0, x1, y1):
    ring = [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]
    return [[ring]]


def test_shape_distance_crossing_hole_and_exact_limit(spark):
    plus_a = _rect(0.0, 4.0, 10.0, 6.0)
    plus_b = _rect(4.0, 0.0, 6.0, 10.0)
    donut = [[_rect(0.0, 0.0, 100.0, 100.0)[0][0], _rect(20.0, 20.0, 80.0, 80.0)[0][0]]]
    inside_hole = _rect(40.0, 40.0, 60.0, 60.0)
    far = _rect(200.0, 0.0, 210.0, 10.0)
    shape_t = "array<array<array<struct<x:double,y:double>>>>"
    df = spark.createDataFrame([(1, plus_a, plus_b), (2, inside_hole, donut), (3, _rect(0.0, 0.0, 100.0, 100.0), far)],
                               f"id int, a {shape_t}, b {shape_t}")
    got = {r.id: r.d for r in df.select("id", F.expr(spatial.shape_distance_sql("a", "b")).alias("d")).collect()}
    assert got == {1: 0.0, 2: 20.0, 3: 100.0}
    pairs = spatial.within_distance(df.select("id", "a"), "a", df.select(F.col("id").alias("j"), "b"), "b", 100.0, 50.0)
    assert sorted((r.id, r.j) for r in pairs.collect() if r.id == r.j) == [(1, 1), (2, 2), (3, 3)]


def _star(x, y, n, seed):
    rng = random.Random(seed)
    radii = [rng.uniform(50.0, 100.0) for _ in range(n)]
    ring = [{"x": x + r * math.cos(2 * math.pi * i / n), "y": y + r * math.sin(2 * math.pi * i / n)} for i, r in enumerate(radii)]
    return [[ring + ring[:1]]]


def test_shape_distance_by_brute_force(spark):
    rng = random.Random(8)
    pairs = [(i, _star(2_700_000, 230_000, rng.randint(3, 40), i), _star(2_700_000 + rng.uniform(-250, 250), 230_000 + rng.uniform(-250, 250), rng.randint(3, 40), -i))
             for i in range(1, 120)]
    shape = "array<array<array<struct<x:double,y:double>>>>"
    df = spark.createDataFrame(pairs, f"id int, a {shape}, b {shape}")
    got = {r.id: r.d for r in df.select("id", F.expr(spatial.shape_distance_sql("a", "b")).alias("d")).collect()}
    want = {i: bg.distance(a, b) for i, a, b in pairs}
    assert got == pytest.approx(want, abs=1e-6) and 0 < sum(d == 0 for d in got.values()) < 100


def test_shapes_of_ten_thousand_vertices(spark):
    shape = "array<array<array<struct<x:double,y:double>>>>"
    df = spark.createDataFrame([(_star(0, 0, 10_000, 1), _star(230, 0, 10_000, 2))], f"a {shape}, b {shape}")
    assert 30 < df.select(F.expr(spatial.shape_distance_sql("a", "b"))).first()[0] < 60


def test_nearest_ties_go_to_the_lowest_id(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 5.0, 5.0)], "p int, x double, y double")
    targets = spark.createDataFrame([(30, 1.0, 0.0), (20, -1.0, 0.0), (10, 0.0, 1.5), (40, 500.0, 500.0)],
                                    "t int, x double, y double")
    got = {r.p: r.best for r in spatial.nearest(pts, "p", "x", "y", targets, "t", "x", "y", "best").collect()}
    assert got == {1: 20, 2: 10}


def test_storm_threshold_and_single_sample(spark):
    from decimal import Decimal

    from stormlake.plans import rainfall

    t0 = dt.datetime(2024, 1, 1)
    # Made-up samples: a 0.09 in burst, a 0.10 in burst split by exactly six hours, and one lone sample.
    rows = [(1, t0, Decimal("0.05")), (1, t0 + dt.timedelta(minutes=15), Decimal("0.04")),
            (1, t0 + dt.timedelta(hours=10), Decimal("0.05")), (1, t0 + dt.timedelta(hours=16), Decimal("0.05")),
            (2, t0, Decimal("0.25"))]
    df = spark.createDataFrame(rows, "gage_uid long, dtime timestamp, rainfall_in decimal(8,4)")
    got = sorted((r.gage_uid, r.eventdatastart, float(r.eventdepth_in), float(r.eventduration_hr))
                 for r in rainfall.gauge_storms(df).collect())
    assert got == [(1, t0 + dt.timedelta(hours=10), 0.1, 6.25), (2, t0, 0.25, 0.25)]
