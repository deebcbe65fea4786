"""Planar geometry on coordinate arrays, as Spark SQL expressions and grid joins.

A shape is ``array<array<array<struct<x double, y double>>>>``: parts, each a
list of rings (the shell first, then holes), each a closed vertex list.  All
per-shape math (areas, centroids, containment, distances) is written with
higher-order functions (``transform``, ``aggregate``, ``zip_with``,
``exists``), so it runs on the executors inside the JVM.

Candidate pairs never come from a cross join.  Both sides are assigned to the
cells of a square grid that their bounding boxes (grown by the search
distance) overlap; the equi-join on the cell finds the pairs, and a pair is
kept only in the cell holding the lower-left corner of the two boxes'
overlap, so it is tested once.  Exact tests then run on the candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.session import cut_lineage

# ---------------------------------------------------------------- expression builders


def _part_edges(shape: str) -> str:
    """The edges of each part of a shape as ``array<array<struct<ax, ay, bx, by>>>``."""
    return (f"transform({shape}, p -> flatten(transform(p, r -> zip_with("
            f"slice(r, 1, greatest(size(r) - 1, 0)), slice(r, 2, greatest(size(r) - 1, 0)), "
            f"(a, b) -> named_struct('ax', a.x, 'ay', a.y, 'bx', b.x, 'by', b.y)))))")


def _edges(shape: str) -> str:
    """All edges of a shape as one array."""
    return f"flatten({_part_edges(shape)})"


def _vertices(shape: str) -> str:
    return f"flatten(flatten({shape}))"


def _point_on_edge(px: str, py: str, e: str) -> str:
    return (f"(({e}.bx - {e}.ax) * ({py} - {e}.ay) - ({e}.by - {e}.ay) * ({px} - {e}.ax) = 0 "
            f"AND {px} BETWEEN least({e}.ax, {e}.bx) AND greatest({e}.ax, {e}.bx) "
            f"AND {py} BETWEEN least({e}.ay, {e}.by) AND greatest({e}.ay, {e}.by))")


def _crosses_ray(px: str, py: str, e: str) -> str:
    return (f"(({e}.ay > {py}) != ({e}.by > {py}) AND "
            f"{px} < ({e}.bx - {e}.ax) * ({py} - {e}.ay) / ({e}.by - {e}.ay) + {e}.ax)")


def point_in_shape_sql(px: str, py: str, part_edges: str) -> str:
    """True when the point lies inside a part (even-odd over its rings) or on its boundary; parts may overlap."""
    return (f"exists({part_edges}, q -> exists(q, e -> {_point_on_edge(px, py, 'e')}) OR "
            f"size(filter(q, e -> {_crosses_ray(px, py, 'e')})) % 2 = 1)")


def _point_segment_distance(px: str, py: str, e: str) -> str:
    dx, dy = f"({e}.bx - {e}.ax)", f"({e}.by - {e}.ay)"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t = (f"(CASE WHEN {len2} = 0 THEN 0D ELSE least(1D, greatest(0D, "
         f"(({px} - {e}.ax) * {dx} + ({py} - {e}.ay) * {dy}) / {len2})) END)")
    return f"hypot({px} - ({e}.ax + {t} * {dx}), {py} - ({e}.ay + {t} * {dy}))"


def _orient(ax, ay, bx, by, cx, cy) -> str:
    return f"sign(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def _proper_cross(e: str, f: str) -> str:
    o1 = _orient(f"{e}.ax", f"{e}.ay", f"{e}.bx", f"{e}.by", f"{f}.ax", f"{f}.ay")
    o2 = _orient(f"{e}.ax", f"{e}.ay", f"{e}.bx", f"{e}.by", f"{f}.bx", f"{f}.by")
    o3 = _orient(f"{f}.ax", f"{f}.ay", f"{f}.bx", f"{f}.by", f"{e}.ax", f"{e}.ay")
    o4 = _orient(f"{f}.ax", f"{f}.ay", f"{f}.bx", f"{f}.by", f"{e}.bx", f"{e}.by")
    return f"({o1} * {o2} < 0 AND {o3} * {o4} < 0)"


def _box(vertices: str) -> str:
    ends = [f"'{c}{i}', array_{f}(transform({vertices}, p -> p.{c}))" for c in "xy" for i, f in enumerate(("min", "max"))]
    return f"named_struct({', '.join(ends)})"


def _gap_to_box(x0: str, x1: str, y0: str, y1: str, box: str) -> str:
    """Distance between a box and the box with the given ends."""
    return f"hypot(greatest({box}.x0 - {x1}, {x0} - {box}.x1, 0D), greatest({box}.y0 - {y1}, {y0} - {box}.y1, 0D))"


def _vertex_gap(v: str, box: str) -> str:
    return _gap_to_box(f"{v}.x", f"{v}.x", f"{v}.y", f"{v}.y", box)


def _edge_gap(e: str, box: str) -> str:
    return _gap_to_box(*[f"{f}({e}.a{c}, {e}.b{c})" for c in "xy" for f in ("least", "greatest")], box)


def shape_distance_sql(a: str, b: str) -> str:
    """Exact minimum distance between two shapes; 0 when they touch, cross or one holds the other.

    Holes are not part of a shape, so a shape lying in another's hole is at
    the distance of the hole's boundary.  Edges and vertices are built once
    per pair and bound to ``g``, not once per vertex that is compared.  The
    distance of one vertex bounds the result; edges and vertices further than
    that from the other shape's box are left out, so large shapes side by side
    compare only what faces the other.
    """
    parts = ", ".join(f"'p{i}', {_part_edges(s)}, 'e{i}', {_edges(s)}, 'v{i}', {_vertices(s)}" for i, s in (("a", a), ("b", b)))
    boxes = f"'a', {_box('g.va')}, 'b', {_box('g.vb')}"
    # Only what reaches into the other's box can cross it or lie in it.
    inner = ", ".join(f"'e{i}', filter(g.e{i}, e -> {_edge_gap('e', f'box.{j}')} = 0), 'v{i}', filter(g.v{i}, v -> {_vertex_gap('v', f'box.{j}')} = 0)"
                      for i, j in ("ab", "ba"))
    crossing = f"exists(n.ea, e -> exists(n.eb, f -> {_proper_cross('e', 'f')}))"
    a_in_b = f"exists(n.va, v -> {point_in_shape_sql('v.x', 'v.y', 'g.pb')})"
    b_in_a = f"exists(n.vb, v -> {point_in_shape_sql('v.x', 'v.y', 'g.pa')})"
    meets = f"transform(array(named_struct({inner})), n -> {crossing} OR {a_in_b} OR {b_in_a})[0]"

    first = f"array_min(transform(g.va, v -> named_struct('gap', {_vertex_gap('v', 'box.b')}, 'x', v.x, 'y', v.y)))"
    bound = f"transform(array({first}), v -> array_min(transform(g.eb, e -> {_point_segment_distance('v.x', 'v.y', 'e')})))[0] + 1e-6D"
    facing = ", ".join(f"'e{i}', filter(g.e{i}, e -> {_edge_gap('e', f'box.{j}')} <= u), 'v{i}', filter(g.v{i}, v -> {_vertex_gap('v', f'box.{j}')} <= u)"
                       for i, j in ("ab", "ba"))
    d_ab, d_ba = (f"array_min(transform(n.v{i}, v -> array_min(transform(n.e{j}, e -> {_point_segment_distance('v.x', 'v.y', 'e')}))))"
                  for i, j in ("ab", "ba"))
    apart = f"transform(array({bound}), u -> transform(array(named_struct({facing})), n -> least({d_ab}, {d_ba}))[0])[0]"
    distance = f"transform(array(named_struct({boxes})), box -> CASE WHEN {meets} THEN 0D ELSE {apart} END)[0]"
    return f"(transform(array(named_struct({parts})), g -> {distance})[0])"


def shape_moments(shape: str) -> Column:
    """``struct<area, mx, my, ox, oy>``: net area and first moments about a local origin.

    The origin is the shape's first vertex, which keeps the shoelace sums
    accurate for state-plane coordinates in the millions.  Each ring's
    orientation is normalized; shells add, holes subtract; parts add.
    """
    ox, oy = f"{shape}[0][0][0].x", f"{shape}[0][0][0].y"
    ring = (f"aggregate(zip_with(slice(r, 1, greatest(size(r) - 1, 0)), slice(r, 2, greatest(size(r) - 1, 0)), "
            f"(a, b) -> named_struct('c', (a.x - {ox}) * (b.y - {oy}) - (b.x - {ox}) * (a.y - {oy}), "
            f"'sx', (a.x - {ox}) + (b.x - {ox}), 'sy', (a.y - {oy}) + (b.y - {oy}))), "
            f"named_struct('a', 0D, 'mx', 0D, 'my', 0D), "
            f"(acc, e) -> named_struct('a', acc.a + e.c, 'mx', acc.mx + e.sx * e.c, 'my', acc.my + e.sy * e.c))")
    rings = f"flatten(transform({shape}, p -> transform(p, (r, i) -> named_struct('i', i, 'm', {ring}))))"
    w = "(CASE WHEN r.i = 0 THEN 1D ELSE -1D END)"
    total = (f"aggregate({rings}, named_struct('area', 0D, 'mx', 0D, 'my', 0D), "
             f"(acc, r) -> named_struct('area', acc.area + {w} * abs(r.m.a) / 2, "
             f"'mx', acc.mx + {w} * signum(r.m.a) * r.m.mx / 6, 'my', acc.my + {w} * signum(r.m.a) * r.m.my / 6))")
    return F.expr(f"named_struct('area', {total}.area, 'mx', {total}.mx, 'my', {total}.my, 'ox', {ox}, 'oy', {oy})")


def bbox(shape: str) -> Column:
    """``struct<minx, miny, maxx, maxy>`` of a shape."""
    v = _vertices(shape)
    return F.expr(f"named_struct('minx', array_min(transform({v}, p -> p.x)), 'miny', array_min(transform({v}, p -> p.y)), "
                  f"'maxx', array_max(transform({v}, p -> p.x)), 'maxy', array_max(transform({v}, p -> p.y)))")


# ---------------------------------------------------------------- table operators

def centroids(shapes: DataFrame, shape: str = "shape") -> DataFrame:
    """Adds ``x, y, area_sqft``: the area-weighted planar centroid and net area of each shape."""
    m = shapes.withColumn("_m", shape_moments(shape))
    return (m.withColumn("area_sqft", F.col("_m.area"))
            .withColumn("x", F.col("_m.ox") + F.try_divide(F.col("_m.mx"), F.col("_m.area")))
            .withColumn("y", F.col("_m.oy") + F.try_divide(F.col("_m.my"), F.col("_m.area")))
            .drop("_m"))


def grid_cells(df: DataFrame, box: Column, cell: float, grow=0.0) -> DataFrame:
    """Explode each row to the grid cells its box (grown by ``grow``) overlaps, as ``_cx, _cy``.

    ``grow`` is a number or a per-row column.
    """
    g = grow if isinstance(grow, Column) else F.lit(float(grow))
    b = df.withColumn("_box", box)
    lo_x = F.floor((F.col("_box.minx") - g) / cell)
    hi_x = F.floor((F.col("_box.maxx") + g) / cell)
    lo_y = F.floor((F.col("_box.miny") - g) / cell)
    hi_y = F.floor((F.col("_box.maxy") + g) / cell)
    return (b.withColumn("_cx", F.explode(F.sequence(lo_x, hi_x)))
            .withColumn("_cy", F.explode(F.sequence(lo_y, hi_y))))


def box_pairs(left: DataFrame, right: DataFrame, left_shape: str, right_shape: str, cell: float,
              distance=0.0, on: list[str] | None = None) -> DataFrame:
    """Candidate pairs whose boxes, the left one grown by ``distance``, overlap.

    ``distance`` is a number or a column of ``left``; ``on`` names extra
    equi-join keys present on both sides.  Returns the columns of both sides
    (the caller keeps other names apart); each pair appears once.
    """
    on = list(on or [])
    if isinstance(distance, Column):
        left = left.withColumn("_grow", distance)
    else:
        left = left.withColumn("_grow", F.lit(float(distance)))
    lg = grid_cells(left, bbox(left_shape), cell, F.col("_grow")).withColumnRenamed("_box", "_lbox")
    rg = grid_cells(right, bbox(right_shape), cell).withColumnRenamed("_box", "_rbox")
    j = lg.join(rg, ["_cx", "_cy", *on])
    d = F.col("_grow")
    overlap = ((F.col("_lbox.minx") - d <= F.col("_rbox.maxx"))
               & (F.col("_rbox.minx") <= F.col("_lbox.maxx") + d)
               & (F.col("_lbox.miny") - d <= F.col("_rbox.maxy"))
               & (F.col("_rbox.miny") <= F.col("_lbox.maxy") + d))
    ref_x = F.floor(F.greatest(F.col("_lbox.minx") - d, F.col("_rbox.minx")) / cell)
    ref_y = F.floor(F.greatest(F.col("_lbox.miny") - d, F.col("_rbox.miny")) / cell)
    return (j.where(overlap & (F.col("_cx") == ref_x) & (F.col("_cy") == ref_y))
            .drop("_cx", "_cy", "_lbox", "_rbox", "_grow"))


def points_in_shapes(points: DataFrame, x: str, y: str, shapes: DataFrame, shape: str, cell: float) -> DataFrame:
    """Pairs of points and the shapes that contain or touch them.

    NULL or NaN coordinates never match.  Points join the grid cells of the
    shapes' boxes; ray casting confirms each candidate.
    """
    p = (points.where(F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y))
         .withColumn("_cx", F.floor(F.col(x) / cell)).withColumn("_cy", F.floor(F.col(y) / cell)))
    s = grid_cells(shapes, bbox(shape), cell).drop("_box")
    j = p.join(s, ["_cx", "_cy"]).drop("_cx", "_cy")
    return j.where(F.expr(point_in_shape_sql(x, y, _part_edges(shape))))


def nearest(points: DataFrame, keys, x: str, y: str, targets: DataFrame, target_key: str,
            tx: str, ty: str, out: str, group: str | None = None,
            cells=(0.02, 0.5, 1000.0)) -> DataFrame:
    """Nearest target of each point by planar distance, ties to the lowest target key.

    With ``group``, a point only meets targets of its own group value.  Search
    runs on grids of growing cell size.  At each level a point meets the
    targets of its cell and the eight around it; if the best of them is within
    one cell size, no target outside can be closer and the point is settled,
    else it moves on to the next, coarser level.  The last level must span
    every coordinate, so it settles all points left.  The points still open
    are written to the shared checkpoint folder between levels, which keeps
    each level's plan small.  Returns ``keys, out``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    gcols = [group] if group else []
    t = targets.select(*gcols, F.col(target_key).alias("_t"), F.col(tx).cast("double").alias("_tx"),
                       F.col(ty).cast("double").alias("_ty"))
    todo = points.select(*keys, *[c for c in gcols if c not in keys], F.col(x).cast("double").alias("_px"),
                         F.col(y).cast("double").alias("_py"))
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    found = []
    for level, cell in enumerate(cells):
        last = level == len(cells) - 1
        p = (todo.withColumn("_ox", F.explode(offsets)).withColumn("_oy", F.explode(offsets))
             .withColumn("_cx", F.floor(F.col("_px") / cell) + F.col("_ox"))
             .withColumn("_cy", F.floor(F.col("_py") / cell) + F.col("_oy")).drop("_ox", "_oy"))
        tc = t.withColumn("_cx", F.floor(F.col("_tx") / cell)).withColumn("_cy", F.floor(F.col("_ty") / cell))
        cand = p.join(tc, ["_cx", "_cy", *gcols]).withColumn(
            "_d", F.hypot(F.col("_px") - F.col("_tx"), F.col("_py") - F.col("_ty")))
        best = cand.groupBy(*keys).agg(F.min(F.struct("_d", "_t")).alias("_b"))
        if last:
            found.append(best.select(*keys, F.col("_b._t").alias(out)))
            break
        found.append(best.where(F.col("_b._d") <= F.lit(cell)).select(*keys, F.col("_b._t").alias(out)))
        todo = cut_lineage(todo.join(best.where(F.col("_b._d") <= F.lit(cell)).select(*keys), keys, "left_anti"))
    out_df = found[0]
    for f in found[1:]:
        out_df = out_df.unionByName(f)
    return out_df


def within_distance(left: DataFrame, left_shape: str, right: DataFrame, right_shape: str, distance: float,
                    cell: float) -> DataFrame:
    """Candidate pairs with their exact distance ``_dist``, kept when it is at most ``distance``."""
    pairs = box_pairs(left, right, left_shape, right_shape, cell, distance)
    d = pairs.withColumn("_dist", F.expr(shape_distance_sql(left_shape, right_shape)))
    return d.where(F.col("_dist") <= distance)


# ---------------------------------------------------------------- projection

# EPSG:2272, NAD83 / Pennsylvania South (US survey feet): Lambert conformal
# conic with two standard parallels on the GRS80 ellipsoid.
PA_SOUTH_FTUS = {
    "lat_1": 40.0 + 58.0 / 60.0, "lat_2": 39.0 + 56.0 / 60.0, "lat_0": 39.0 + 20.0 / 60.0,
    "lon_0": -(77.0 + 45.0 / 60.0), "x_0_m": 600000.0, "y_0_m": 0.0,
    "a": 6378137.0, "inv_f": 298.257222101, "unit_m": 1200.0 / 3937.0,
}


def lcc_inverse(x: Column, y: Column, params: dict = PA_SOUTH_FTUS, iterations: int = 6) -> tuple[Column, Column]:
    """Projected Lambert conformal conic coordinates to (lon, lat) degrees, as column math.

    Constants of the projection are computed once in Python; the latitude
    comes from the usual fixed-point iteration, run as an ``aggregate`` over
    a short sequence so the expression stays small.  NAD83 and WGS84
    are taken as equal, as common practice for this datum pair at map scale.
    """
    a = params["a"]
    f = 1.0 / params["inv_f"]
    e = math.sqrt(2 * f - f * f)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    p1, p2, p0 = (math.radians(params[k]) for k in ("lat_1", "lat_2", "lat_0"))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = a * big_f * t(p0) ** n
    lam0 = math.radians(params["lon_0"])
    xm = x * F.lit(params["unit_m"]) - F.lit(params["x_0_m"])
    ym = F.lit(rho0) - (y * F.lit(params["unit_m"]) - F.lit(params["y_0_m"]))
    rho = F.sqrt(xm * xm + ym * ym) * F.lit(math.copysign(1.0, n))
    tt = F.pow(rho / F.lit(a * big_f), F.lit(1.0 / n))
    theta = F.atan2(xm * F.lit(math.copysign(1.0, n)), ym * F.lit(math.copysign(1.0, n)))
    lon = F.degrees(theta / F.lit(n) + F.lit(lam0))
    phi0 = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(tt)

    def step(phi, _):
        es = F.lit(e) * F.sin(phi)
        return F.lit(math.pi / 2) - F.lit(2.0) * F.atan(
            tt * F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(e / 2)))

    phi = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), phi0, step)
    return lon, F.degrees(phi)
