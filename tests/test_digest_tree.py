"""Digests of key ranges find where two copies of a table differ."""

import pytest

from oracle import data_dir, diff_rows, duckdb_for, normalize, oracle_rows, spark_rows
from stormlake.operators.quality import differing_ranges, digest_tree, table_digest
from stormlake.plans import migration

SCHEMA = "well long, day int, level int"
RANGES = ["well", "day"]


def tree(spark, rows):
    return digest_tree(spark.createDataFrame(rows, SCHEMA), RANGES)


def test_ranges_that_differ(spark):
    rows = [(w, d, w * d) for w in (1, 2, 3) for d in range(4)] + [(None, 1, 5), (3, None, 6), (1, 0, 0)]
    # One value changed, one repeated row lost, one row without a well added.
    other = [r for r in rows if r != (1, 0, 0)] + [(1, 0, 0), (None, 1, 5)]
    other[other.index((2, 3, 6))] = (2, 3, 7)
    got = {tuple(r) for r in differing_ranges(tree(spark, rows), tree(spark, other), RANGES).collect()}
    assert got == {(0, None, None, 15, 15), (1, 1, None, 5, 4), (1, 2, None, 4, 4), (1, None, None, 1, 2),
                   (2, 1, 0, 2, 1), (2, 2, 3, 1, 1), (2, None, 1, 1, 2)}


def test_equal_and_empty_tables(spark):
    rows = [(1, 1, None), (1, 1, None), (None, None, None)]
    full, none = tree(spark, rows), tree(spark, [])
    assert differing_ranges(full, tree(spark, rows[::-1]), RANGES).count() == 0
    assert differing_ranges(none, none, RANGES).count() == 0
    assert differing_ranges(full, none, RANGES).where("right_rows = 0").count() == 5
    whole = table_digest(spark.createDataFrame(rows, SCHEMA)).first()
    assert tuple(full.where("level = 0").select("n_rows", "digest").first()) == tuple(whole)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranges_of_the_level_migration(spark, folder):
    got = migration.level_migration_ranges(spark, data_dir(folder))
    g, w = normalize(spark_rows(got)), normalize(oracle_rows(duckdb_for(data_dir(folder)), migration.LEVEL_MIGRATION_RANGES_SQL, got.columns))
    assert g == w, diff_rows(g, w)
    assert len(g) > 0
