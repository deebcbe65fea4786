"""Burst labelling and range tagging against plain-Python versions, across bucket edges."""

import datetime as dt
import random

from pyspark.sql import functions as F

from stormlake.operators.timeseries import keep_first, sessionize, tag_intervals


def _bursts(rows, gap):
    out, by = {}, {}
    for k, t in sorted(rows):
        by.setdefault(k, []).append(t)
    for k, ts in by.items():
        start = None
        for i, t in enumerate(ts):
            if i == 0 or (t - ts[i - 1]).total_seconds() > gap:
                start = t
            out[(k, t)] = start
    return out


def test_sessionize_matches_a_sequential_scan(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    rows = set()
    for k in range(4):
        t = t0
        for _ in range(300):
            t += dt.timedelta(minutes=rnd.choice([5, 15, 60, 359, 360, 361, 600, 2000, 4000]))
            rows.add((k, t))
    # Made-up edge cases: exactly six hours across midnight, one lone sample, a burst over three days.
    rows |= {(9, dt.datetime(2024, 3, 1, 21, 0)), (9, dt.datetime(2024, 3, 2, 3, 0)), (10, dt.datetime(2024, 3, 5))}
    rows |= {(11, dt.datetime(2024, 4, 1) + dt.timedelta(hours=5 * i)) for i in range(15)}
    df = spark.createDataFrame(sorted(rows), "k long, ts timestamp")
    got = {(r.k, r.ts): r.burst_start for r in sessionize(df, "k", "ts", 6 * 3600).collect()}
    assert got == _bursts(rows, 6 * 3600)
    got_hourly = {(r.k, r.ts): r.burst_start for r in sessionize(df, "k", "ts", 6 * 3600, bucket_seconds=3600).collect()}
    assert got_hourly == got


def test_tag_intervals_closed_bounds_and_gaps(spark):
    points = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, h)) for h in range(0, 24, 2)] +
                                   [(2, dt.datetime(2024, 1, 3))], "k long, ts timestamp")
    iv = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 2), dt.datetime(2024, 1, 1, 6)),
                                (1, dt.datetime(2023, 12, 31), dt.datetime(2024, 1, 1, 0)),
                                (1, dt.datetime(2024, 1, 1, 22), dt.datetime(2024, 1, 2, 5))],
                               "k long, s timestamp, e timestamp")
    got = {r.ts.hour: r.s for r in tag_intervals(points, iv, "k", "ts", "s", "e", keep=["s"]).where("k = 1").collect()}
    assert got[0] == dt.datetime(2023, 12, 31) and got[2] == got[4] == got[6] == dt.datetime(2024, 1, 1, 2)
    assert got[8] is None and got[22] == dt.datetime(2024, 1, 1, 22)
    assert tag_intervals(points, iv, "k", "ts", "s", "e").where("k = 2").first().s is None


def test_keep_first_with_one_or_several_order_columns(spark):
    df = spark.createDataFrame([(1, 10, "b", 5.0), (1, 11, "a", 6.0), (2, 12, "c", 7.0), (1, 9, "z", 8.0)],
                               "k long, o long, p string, v double")
    one = {r.k: (r.o, r.v) for r in keep_first(df, "k", "o").collect()}
    assert one == {1: (9, 8.0), 2: (12, 7.0)}
    two = {r.k: (r.o, r.v) for r in keep_first(df, "k", ["p", "o"]).collect()}
    assert two == {1: (11, 6.0), 2: (12, 7.0)}
    assert keep_first(df, "k", "o").select(F.count(F.lit(1))).first()[0] == 2


def test_prior_max_matches_a_sequential_scan(spark):
    from stormlake.operators.timeseries import prior_max

    rnd = random.Random(3)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), i, rnd.randint(0, 1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = {r.o: r.m for r in prior_max(df, "k", "o", "v", "m", bucket_size=64).collect()}
    best = {}
    want = {}
    for k, o, v in rows:
        want[o] = best.get(k)
        best[k] = v if k not in best else max(best[k], v)
    assert got == want


def test_fill_down_relative_to_first_previous_value_and_duplicate_flags(spark):
    from stormlake.operators.timeseries import fill_down, flag_duplicates, previous_value, relative_to_first

    df = spark.createDataFrame([(1, 1, "s1", 2.0), (1, 2, None, 3.5), (1, 3, "s2", 1.0), (2, 1, None, 4.0),
                                (2, 2, "s3", 6.0)], "k long, o long, storm string, level double")
    rows = fill_down(df, "k", "o", "storm", "owner")
    rows = relative_to_first(rows, "k", "o", "level", "rise")
    rows = previous_value(rows, "k", "o", "level", "prev")
    got = sorted((r.k, r.o, r.owner, r.rise, r.prev) for r in rows.collect())
    assert got == [(1, 1, "s1", 0.0, None), (1, 2, "s1", 1.5, 2.0), (1, 3, "s2", -1.0, 3.5),
                   (2, 1, None, 0.0, None), (2, 2, "s3", 2.0, 4.0)]
    dup = spark.createDataFrame([(1, 5), (1, 3), (2, 1)], "k long, o long")
    flags = sorted((r.k, r.o, r.is_duplicate) for r in flag_duplicates(dup, "k", "o").collect())
    assert flags == [(1, 3, False), (1, 5, True), (2, 1, False)]


def test_values_carried_over_blocks_match_a_sequential_scan(spark):
    from stormlake.operators.timeseries import fill_down, previous_value, relative_to_first

    rnd = random.Random(5)
    rows = [(rnd.choice([None, 1, 1, 2]), i, rnd.choice([None, None, rnd.randint(0, 99)])) for i in range(600)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    filled = {r.o: r.f for r in fill_down(df, "k", "o", "v", "f", block=16).collect()}
    before = {r.o: r.p for r in previous_value(df, "k", "o", "v", "p", block=16).collect()}
    rise = {r.o: r.d for r in relative_to_first(df, "k", "o", "v", "d").collect()}
    seen, last, first = {}, {}, {}
    for k, o, v in rows:
        assert before[o] == seen.get(k)
        seen[k] = v
        last[k] = last.get(k) if v is None else v
        assert filled[o] == last[k]
        first.setdefault(k, v)
        assert rise[o] == (None if v is None or first[k] is None else v - first[k])
    assert len(filled) == len(before) == len(rise) == 600
