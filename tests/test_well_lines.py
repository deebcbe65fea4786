"""Well export lines: which clock texts and values are read, and how often a line is worked on."""

import datetime as dt
from decimal import Decimal

from oracle import data_dir
from stormlake.functions.time import civil_date
from stormlake.plans import wells
from stormlake.sources.exports import fixed_offset_instant, parse_well_lines


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clock_text_is_read_only_in_its_two_shapes(spark):
    # Made-up clock texts, most of them damaged on purpose.
    at = dt.datetime(2024, 2, 29, 5)
    want = {"2024-02-29 00:00": at, "2024-02-29 00:00:00": at, "  2024-02-29 00:00 ": at, "2024-02-29 00:00:00\n": at,
            "2024-02-29 00:00\n": None, "\t2024-02-29 00:00": None, "2024-02-29T00:00:00": None, "2024-02-29 00:00:0Z": None,
            "2024-02-29": None, "2024-2-29 0:00": None, "2023-02-29 00:00": None, "2024-02-29 24:00": None,
            "2024-02-29 00:00:60": None, "00:00": None, "": None, None: None}
    texts = spark.createDataFrame([(t,) for t in want], "t string")
    assert {r.t: r.i for r in texts.select("t", fixed_offset_instant(texts["t"]).alias("i")).collect()} == want
    east = texts.select(fixed_offset_instant(texts["t"], "+05:30").alias("i")).first().i
    assert east == dt.datetime(2024, 2, 28, 18, 30)


def test_lines_without_time_or_value_are_dropped(spark):
    # Made-up export lines, some of them damaged on purpose.
    lines = ["Standard Dtime,Level ft", "2024-01-01 00:00:59,20.5,1.00005", "2024-01-01 00:15,NA", "2024-01-01 00:15", "junk,1.0",
             "", None, "2024-01-01 00:29:30, 2 ", "2024-01-01 00:45,99999", "2024-13-01 00:45,1.0",
             "294247-01-10 04:00:54,1.0"]
    df = spark.createDataFrame([("f.csv", i, x) for i, x in enumerate(lines)] + [(None, None, "2024-01-01 01:00,3")],
                               "file_path string, line_no int, line string")
    for snap, times in {"round": [(5, 1, 0), (5, 30, 0)], "fix59": [(5, 1, 0), (5, 29, 30)], "none": [(5, 0, 59), (5, 29, 30)]}.items():
        got = {(r.file_path, r.line_no): (r.dtime, r.value_ft) for r in parse_well_lines(df, snap).collect()}
        first, second = [dt.datetime(2024, 1, 1, *t) for t in times]
        assert got == {("f.csv", 1): (first, Decimal("1.0001")), ("f.csv", 7): (second, Decimal("2.0000")),
                       (None, None): (dt.datetime(2024, 1, 1, 6), Decimal("3.0000"))}


def test_no_zone_is_written_into_the_clock_text(spark):
    plan = _plan(wells.sump_corrected_levels(spark, data_dir("sf0.01")))
    assert "as timestamp)" in plan and "-05:00" not in plan


def test_civil_day_follows_the_clock_changes(spark):
    instants = {dt.datetime(2024, 3, 10, 4, 59, 59): dt.date(2024, 3, 9), dt.datetime(2024, 3, 10, 5): dt.date(2024, 3, 10),
                dt.datetime(2024, 3, 11, 3, 59, 59): dt.date(2024, 3, 10), dt.datetime(2024, 3, 11, 4): dt.date(2024, 3, 11),
                dt.datetime(2024, 11, 3, 4): dt.date(2024, 11, 3), dt.datetime(2024, 11, 4, 4, 59): dt.date(2024, 11, 3),
                dt.datetime(2024, 11, 4, 5): dt.date(2024, 11, 4), None: None}
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    assert {r.t: r.d for r in df.select("t", civil_date("t").alias("d")).collect()} == instants


def test_gap_report_looks_its_time_zone_up_once(spark):
    assert "convert_timezone" not in _plan(wells.well_data_gaps(spark, data_dir("sf0.01")))


def test_shape_of_the_clock_text_is_checked_once_per_line(spark):
    steps = _plan(wells.repair_level_series(spark, data_dir("sf0.01"))).splitlines()
    assert [s.count("RLIKE") for s in steps if "RLIKE" in s and "FileScan" not in s] == [1]
