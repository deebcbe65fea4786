"""Plain-Python geometry used as a brute-force reference for the Spark geometry jobs."""

from __future__ import annotations

import math
from fractions import Fraction


def ring_edges(shape):
    for part in shape:
        for ring in part:
            pts = [(p["x"], p["y"]) if isinstance(p, dict) else (p.x, p.y) for p in ring]
            for a, b in zip(pts, pts[1:]):
                yield a, b


def vertices(shape):
    for part in shape:
        for ring in part:
            for p in ring:
                yield (p["x"], p["y"]) if isinstance(p, dict) else (p.x, p.y)


def area_centroid(shape):
    """Net area and centroid in exact rational arithmetic, rounded to floats at the end."""
    area = mx = my = Fraction(0)
    for part in shape:
        for i, ring in enumerate(part):
            pts = [(Fraction(p["x"]), Fraction(p["y"])) if isinstance(p, dict) else (Fraction(p.x), Fraction(p.y))
                   for p in ring]
            a = cx = cy = Fraction(0)
            for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
                c = x1 * y2 - x2 * y1
                a += c
                cx += (x1 + x2) * c
                cy += (y1 + y2) * c
            sign = 1 if a >= 0 else -1
            w = 1 if i == 0 else -1
            area += w * abs(a) / 2
            mx += w * sign * cx / 6
            my += w * sign * cy / 6
    if area == 0:
        return 0.0, None, None
    return float(area), float(mx / area), float(my / area)


def point_segment(px, py, a, b):
    (ax, ay), (bx, by) = a, b
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / l2))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


def contains(shape, px, py):
    inside = False
    for a, b in ring_edges(shape):
        (ax, ay), (bx, by) = a, b
        if point_segment(px, py, a, b) == 0:
            return True
        if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def _orient(a, b, c):
    v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return (v > 0) - (v < 0)


def distance(s1, s2):
    e1, e2 = list(ring_edges(s1)), list(ring_edges(s2))
    for a, b in e1:
        for c, d in e2:
            if _orient(a, b, c) * _orient(a, b, d) < 0 and _orient(c, d, a) * _orient(c, d, b) < 0:
                return 0.0
    if any(contains(s2, x, y) for x, y in vertices(s1)) or any(contains(s1, x, y) for x, y in vertices(s2)):
        return 0.0
    best = math.inf
    for x, y in vertices(s1):
        for a, b in e2:
            best = min(best, point_segment(x, y, a, b))
    for x, y in vertices(s2):
        for a, b in e1:
            best = min(best, point_segment(x, y, a, b))
    return best
