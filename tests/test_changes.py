"""Hand-made cases for fingerprints, key assignment, upserts and validity history."""

import datetime as dt

from pyspark.sql import functions as F

from stormlake.functions.hashing import row_hash
from stormlake.operators.changes import diff_by_hash, snapshot_history, sync_plan, upsert
from stormlake.operators.relational import assign_keys


def test_fingerprint_tells_null_na_and_empty_apart(spark):
    df = spark.createDataFrame([(None, "c"), ("NA", "c"), ("", "c"), ("a_b", "c"), ("a", "b_c")], "a string, b string")
    hashes = [r.h for r in df.select(row_hash("a", "b").alias("h")).collect()]
    assert len(set(hashes)) == 5


def test_assign_keys_numbers_in_order_without_gaps(spark):
    df = spark.range(0, 1000).select(F.format_string("k%04d", "id").alias("k")).repartition(7)
    got = assign_keys(df, "k", "uid", start=41, partitions=5).orderBy("k").collect()
    assert [r.uid for r in got] == list(range(42, 1042))


def test_upsert_keeps_uids_and_adds_after_maximum(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (7, "z", "gone upstream")],
                                   "uid bigint, k string, v string")
    source = spark.createDataFrame([("a", "x"), ("b", "Y"), ("c", None), ("d", "NA")], "k string, v string")
    changes = diff_by_hash(source, target, "k", ["v"], "uid")
    got = {r.k: (r.uid, r.v) for r in upsert(target, changes, "k", "uid", 7).collect()}
    assert got == {"a": (1, "x"), "b": (2, "Y"), "z": (7, "gone upstream"), "c": (8, None), "d": (9, "NA")}
    plan = {r.k: (r.change_type, r.uid) for r in sync_plan(source, target, "k", ["v"], "uid").collect()}
    assert plan == {"b": ("update", 2), "c": ("insert", None), "d": ("insert", None), "z": ("delete", 7)}


SCHEMA = "ow_uid bigint, snapshot_uid bigint, depth decimal(8,4), md5hash string, date_start date, date_end date"


def test_snapshot_history_first_change_correction_and_two_in_one_batch(spark):
    empty = spark.createDataFrame([], SCHEMA)
    s1 = spark.createDataFrame([(1, 10, 1.0, False), (2, 20, 2.0, False), (3, 30, 3.0, False)],
                               "ow_uid bigint, snapshot_uid bigint, depth double, old_stays_valid boolean") \
        .withColumn("depth", F.col("depth").cast("decimal(8,4)"))
    h1 = snapshot_history(empty, s1, "ow_uid", ["depth"], dt.date(2024, 1, 1))
    assert {(r.ow_uid, r.date_start, r.date_end) for r in h1.collect()} == {
        (k, dt.date(2001, 1, 1), dt.date(9999, 12, 31)) for k in (1, 2, 3)}
    # Well 1 unchanged; well 2 changes and the old design stays valid; well 3 is corrected twice in one batch.
    s2 = spark.createDataFrame([(1, 11, 1.0, False), (2, 21, 2.5, True), (3, 31, 3.1, False), (3, 32, 3.2, False)],
                               "ow_uid bigint, snapshot_uid bigint, depth double, old_stays_valid boolean") \
        .withColumn("depth", F.col("depth").cast("decimal(8,4)"))
    h2 = snapshot_history(h1, s2, "ow_uid", ["depth"], dt.date(2024, 4, 1))
    rows = sorted((r.ow_uid, r.snapshot_uid, r.date_start, r.date_end) for r in h2.collect())
    assert rows == [
        (1, 10, dt.date(2001, 1, 1), dt.date(9999, 12, 31)),
        (2, 20, dt.date(2001, 1, 1), dt.date(2024, 4, 1)),
        (2, 21, dt.date(2024, 4, 1), dt.date(9999, 12, 31)),
        (3, 30, dt.date(2001, 1, 1), dt.date(2024, 4, 1)),
        (3, 32, dt.date(2001, 1, 1), dt.date(9999, 12, 31)),
    ]
    again = snapshot_history(h2, s2, "ow_uid", ["depth"], dt.date(2024, 5, 1))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in h2.collect())


def test_diff_by_columns_and_rekeyed_pairs(spark):
    from stormlake.operators.changes import detect_rekeyed, diff_by_columns, insert_missing

    target = spark.createDataFrame([(1, "a", None, "x"), (2, "b", "NA", "y"), (3, "c", "", "z")],
                                   "uid long, k string, v string, w string")
    source = spark.createDataFrame([("a", None, "x"), ("b", None, "y"), ("c", "", "z"), ("d", "q", "r")],
                                   "k string, v string, w string")
    got = {r.k: r.change_type for r in diff_by_columns(source, target, "k", ["v", "w"]).collect()}
    assert got == {"b": "changed", "d": "new"}
    moved = spark.createDataFrame([("e", None, "x"), ("c", "", "z")], "k string, v string, w string")
    pairs = sorted(tuple(r) for r in detect_rekeyed(target, moved, "k", ["v", "w"], "uid").collect())
    assert pairs == [(1, "a", "e")]
    extra = insert_missing(target.select("k"), spark.createDataFrame([("a",), ("z",), ("z",)], "k string"), "k")
    assert [r.k for r in extra.collect()] == ["z"]
