"""Data-quality checks: reconciliation, round trips, constraints and staged promotion.

Parquet enforces no keys, so the rules a database would enforce on write run
here as whole-table checks.  Each check returns a small aggregated
``DataFrame``; only those few rows ever reach the driver, when a caller must
decide whether to promote a staged write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.functions.hashing import hash_prefix_value, row_hash
from stormlake.session import scratch_path, write_aside


def _cols(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def table_digest(df: DataFrame, cols=None) -> DataFrame:
    """Order-free digest of a table: row count and the exact sum of row-hash prefixes.

    Two tables with equal digests hold the same multiset of rows (up to hash
    collisions); the sum is a decimal, so it does not depend on row order or
    partitioning.
    """
    cols = _cols(cols or df.columns)
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.coalesce(F.sum(hash_prefix_value(row_hash(*cols))), F.lit(0).cast("decimal(38,0)"))
                  .cast("decimal(38,0)").alias("digest"))


def digest_tree(df: DataFrame, ranges: list[str], cols=None) -> DataFrame:
    """Digests of a table's key ranges at every level: ``level``, the columns ``ranges``, ``n_rows``, ``digest``.

    ``ranges`` goes from coarse to fine, such as sensor, month, day.  Level 0 is the whole table with the digest of
    :func:`table_digest`, and each further level splits by one more column; the columns below a level are NULL there.
    Rows are hashed once, for the finest ranges, and the levels above add up their digests.  The result is small
    enough to be stored beside the table and sent to where the other copy is.
    """
    value = hash_prefix_value(row_hash(*_cols(cols or df.columns)))
    leaves = df.groupBy(*ranges).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(value).cast("decimal(38,0)").alias("digest"))
    return leaves.rollup(*ranges).agg((F.lit(len(ranges)) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
                                      F.sum("n_rows").alias("n_rows"), F.sum("digest").cast("decimal(38,0)").alias("digest")) \
        .select("level", *ranges, "n_rows", "digest")


def differing_ranges(left: DataFrame, right: DataFrame, ranges: list[str]) -> DataFrame:
    """Key ranges in which two tables differ, from their digest trees: ``level``, ``ranges``, ``left_rows``, ``right_rows``.

    A level is compared only inside the ranges that differ one level up, so equal tables cost one comparison.
    """
    signed = left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
    found, above = None, None
    for level in range(len(ranges) + 1):
        keys = ranges[:level]
        nodes = signed.where(F.col("level") == level)
        if level > 1:
            parents = above.select(*[F.col(k).alias(f"_{k}") for k in keys[:-1]])
            nodes = nodes.join(parents, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys[:-1]], "left_semi")
        sums = nodes.groupBy("level", *ranges).agg(
            F.sum(F.when(F.col("_side") == 1, F.col("n_rows")).otherwise(0)).alias("left_rows"),
            F.sum(F.when(F.col("_side") == -1, F.col("n_rows")).otherwise(0)).alias("right_rows"),
            F.sum(F.col("digest") * F.col("_side")).alias("_gap"))
        above = write_aside(sums.where("left_rows <> right_rows OR _gap <> 0").drop("_gap"), "differing-ranges")
        found = above if found is None else found.unionByName(above)
        if above.isEmpty():
            break
    return found


def combine_scalars(**scalars: DataFrame) -> DataFrame:
    """One row holding several one-row, one-column aggregates as named columns.

    The aggregates are stacked with their name and folded by a conditional
    sum, so no join (and no nested-loop plan) is needed to put them side by
    side.
    """
    parts = [df.select(F.lit(name).alias("_name"), F.col(df.columns[0]).cast("long").alias("_v"))
             for name, df in scalars.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.sum(F.when(F.col("_name") == name, F.col("_v"))).cast("long").alias(name)
                         for name in scalars])


def count_hash_mismatches(left: DataFrame, right: DataFrame, key, cols) -> DataFrame:
    """Matched keys whose fingerprints over ``cols`` differ; one row ``n_matched, n_mismatched``."""
    key = _cols(key)
    lh = left.select(*key, row_hash(*cols).alias("_lh"))
    rh = right.select(*key, row_hash(*cols).alias("_rh"))
    return (lh.join(rh, key).agg(F.count(F.lit(1)).alias("n_matched"),
                                 F.count_if(F.col("_lh") != F.col("_rh")).alias("n_mismatched")))


def set_difference_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows only in ``a`` and only in ``b``: one row ``only_left, only_right``.

    Rows are compared through a NULL-aware fingerprint of all columns, joined
    on the fingerprint with a full outer join of the two distinct sets.
    """
    ah = a.select(row_hash(*a.columns).alias("_h")).distinct().withColumn("_a", F.lit(True))
    bh = b.select(row_hash(*b.columns).alias("_h")).distinct().withColumn("_b", F.lit(True))
    return (ah.join(bh, "_h", "full")
            .agg(F.count_if(F.col("_b").isNull()).alias("only_left"),
                 F.count_if(F.col("_a").isNull()).alias("only_right")))


def reconcile_counts_and_sums(a: DataFrame, b: DataFrame, key: str, value: str) -> DataFrame:
    """Per-key counts and exact sums of two tables, with a NULL-safe match flag."""
    dec = "decimal(38,4)"

    def agg(df, p):
        return df.groupBy(key).agg(F.count(F.lit(1)).alias(p + "_rows"),
                                   F.sum(F.col(value).cast(dec)).cast(dec).alias(p + "_sum"))

    j = agg(a, "a").join(agg(b, "b"), key, "full")
    return j.withColumn("matches", F.col("a_rows").eqNullSafe(F.col("b_rows"))
                        & F.col("a_sum").eqNullSafe(F.col("b_sum")))


def check_not_null(df: DataFrame, cols) -> DataFrame:
    """Rows with a NULL per column: ``rule, n_violations``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in _cols(cols)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit("not_null_" + c).alias("rule"), F.col(c).cast("long").alias("n_violations"))
        for c in _cols(cols)])).alias("v")).select("v.*")


def check_unique(df: DataFrame, keys, rule: str | None = None) -> DataFrame:
    """Rows beyond the first per key: one row ``rule, n_violations``."""
    keys = _cols(keys)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("n_violations"))
            .select(F.lit(rule or "unique_" + "_".join(keys)).alias("rule"), "n_violations"))


def check_range(df: DataFrame, col: str, low=None, high=None, rule: str | None = None) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside ``[low, high]``: one row ``rule, n_violations``."""
    bad = F.lit(False)
    if low is not None:
        bad = bad | (F.col(col) < F.lit(low))
    if high is not None:
        bad = bad | (F.col(col) > F.lit(high))
    return df.agg(F.count_if(F.col(col).isNotNull() & bad).cast("long").alias("n_violations")).select(
        F.lit(rule or f"range_{col}").alias("rule"), "n_violations")


def check_any_of(df: DataFrame, cols, rule: str | None = None) -> DataFrame:
    """Rows where every one of ``cols`` is NULL (an "at least one of" rule)."""
    cols = _cols(cols)
    none = F.lit(True)
    for c in cols:
        none = none & F.col(c).isNull()
    return df.agg(F.count_if(none).cast("long").alias("n_violations")).select(
        F.lit(rule or "any_of_" + "_".join(cols)).alias("rule"), "n_violations")


def check_constraints(df: DataFrame, not_null=(), unique=(), ranges=(), any_of=()) -> DataFrame:
    """All rule checks of a table stacked into ``rule, n_violations`` rows, zero counts included.

    ``unique`` is a list of key lists, ``ranges`` of ``(col, low, high)`` and
    ``any_of`` of column lists.
    """
    parts = []
    if not_null:
        parts.append(check_not_null(df, list(not_null)))
    parts += [check_unique(df, list(k)) for k in unique]
    parts += [check_range(df, c, lo, hi) for c, lo, hi in ranges]
    parts += [check_any_of(df, list(c)) for c in any_of]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias("_pk")).distinct()
    return (child.where(F.col(key).isNotNull())
            .join(parents, F.col(key) == F.col("_pk"), "left_anti"))


def migrate_children(child: DataFrame, parent: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split child rows into those with a parent (kept, distinct) and the orphans (reported)."""
    parents = parent.select(F.col(key).alias("_pk")).distinct()
    kept = child.join(parents, F.col(key) == F.col("_pk"), "left_semi").distinct()
    lost = check_foreign_keys(child, parent, key)
    return kept, lost


def promote_if_valid(staged_rows: DataFrame, target: str, key: str, value: str,
                     unique_on=None) -> DataFrame:
    """Write rows to a staging folder, verify the copy, append it to ``target`` only if it holds.

    Checks: the staged copy has the same row count, the same per-key count
    and exact sum of ``value`` and the same set of rows as the computed rows,
    and is unique on ``unique_on``.  Returns one row per check with its result;
    the append happens only when every check passes.
    """
    spark = staged_rows.sparkSession
    stage = scratch_path(spark, "promote")
    staged_rows.write.mode("errorifexists").parquet(stage)
    copy = spark.read.parquet(stage)
    fresh = staged_rows
    recon = reconcile_counts_and_sums(fresh, copy, key, value).agg(
        F.count_if(~F.col("matches")).alias("n_violations"))
    diff = set_difference_counts(fresh, copy).select(
        (F.col("only_left") + F.col("only_right")).alias("n_violations"))
    checks = (recon.select(F.lit("per_key_counts_and_sums").alias("check"), "n_violations")
              .unionByName(diff.select(F.lit("set_equality").alias("check"), "n_violations")))
    if unique_on:
        checks = checks.unionByName(check_unique(copy, unique_on).select(
            F.lit("unique").alias("check"), "n_violations"))
    result = checks.withColumn("passed", F.col("n_violations") == 0)
    failed = result.where(~F.col("passed")).limit(1).count()
    if failed == 0:
        copy.write.mode("append").parquet(target)
    return spark.createDataFrame(result.collect(), result.schema)
