"""Relational helpers: first-row selection, set differences and surrogate keys.

Every helper keeps the work on the executors.  Where a result depends on row
order the caller passes a total ordering, so reruns and retried tasks give the
same survivor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlake.session import write_aside

from stormlake.operators.timeseries import keep_first

__all__ = ["keep_first", "stack", "union_distinct", "symmetric_difference", "null_safe_equal", "assign_keys",
           "conform", "drop_incomplete", "best_available", "anti_join", "sort_rows", "preview", "list_offenders"]


def _cols(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def stack(*dfs: DataFrame) -> DataFrame:
    """Union all by column name; columns missing on one side become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``: union by name, then whole-row distinct."""
    return stack(*dfs).distinct()


def symmetric_difference(a: DataFrame, b: DataFrame, side: str = "side") -> DataFrame:
    """Distinct rows found in exactly one input, tagged 'left' or 'right'; empty means equal sets."""
    return (a.subtract(b).withColumn(side, F.lit("left"))
            .unionByName(b.subtract(a).withColumn(side, F.lit("right"))))


def null_safe_equal(left: DataFrame, right: DataFrame, cols) -> Column:
    """AND of ``left[c] <=> right[c]`` over ``cols``."""
    cond = None
    for c in _cols(cols):
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def assign_keys(df: DataFrame, order, out: str, start: Column | int = 0,
                partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` without a global window.

    Rows are range-partitioned on ``order``; one small aggregate gives each
    partition its row count, a window over those counts (one row per
    partition) gives the offsets, and a ``row_number`` inside each partition
    finishes the numbering.  ``order`` must be a total ordering.  The rows are
    written once with their partition number: range bounds are sampled, so two
    evaluations could deal the rows differently and repeat or skip numbers.
    """
    order = _cols(order)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    d = write_aside(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "numbered")
    counts = d.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    base = start if isinstance(start, Column) else F.lit(start)
    w = Window.partitionBy("_part").orderBy(*order)
    return (d.join(F.broadcast(offsets), "_part")
            .withColumn(out, (base + F.col("_off") + F.row_number().over(w)).cast("long"))
            .drop("_part", "_off"))


def conform(df: DataFrame, mapping: dict | list, schema: str | None = None) -> DataFrame:
    """Select, rename and cast columns to a target layout.

    ``mapping`` maps target names to a source column name, a 1-based source
    position (for exports whose headers vary) or a ``Column``; a list keeps
    names as they are.  With ``schema`` (a DDL string) every target column is
    cast with ``try_cast``, so text that does not fit becomes NULL.
    """
    if isinstance(mapping, list):
        mapping = {c: c for c in mapping}
    cols = []
    for target, src in mapping.items():
        if isinstance(src, int):
            c = F.col(df.columns[src - 1])
        elif isinstance(src, str):
            c = F.col(src)
        else:
            c = src
        cols.append(c.alias(target))
    out = df.select(*cols)
    if schema:
        types = {f.name: f.dataType for f in df.sparkSession.createDataFrame([], schema).schema.fields}
        out = out.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in out.columns])
    return out


def drop_incomplete(df: DataFrame, cols) -> DataFrame:
    """Rows with no NULL, and no NaN in floating columns, among ``cols``."""
    kinds = dict(df.dtypes)
    cond = None
    for c in _cols(cols):
        ok = F.col(c).isNotNull()
        if kinds[c] in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def best_available(df: DataFrame, groups: dict[str, list], inches: set | None = None) -> DataFrame:
    """Per attribute, the first non-NULL of its candidate columns (as maintained, as built, approved).

    ``groups`` maps an output name to its candidates in order of preference;
    names in ``inches`` are converted from inches to feet.
    """
    inches = inches or set()
    extra = []
    for name, candidates in groups.items():
        v = F.coalesce(*[F.col(c) for c in candidates])
        extra.append((v / F.lit(12) if name in inches else v).alias(name))
    return df.select("*", *extra)


def anti_join(left: DataFrame, right: DataFrame, on, null_safe: bool = False) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` on ``on``; NULL keys match each other when ``null_safe``."""
    on = _cols(on)
    if not null_safe:
        return left.join(right.select(*on).distinct(), on, "left_anti")
    r = right.select(*[F.col(c).alias("_r_" + c) for c in on]).distinct()
    cond = None
    for c in on:
        e = left[c].eqNullSafe(r["_r_" + c])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left_anti")


def sort_rows(df: DataFrame, keys) -> DataFrame:
    """Sort with the NULL order of SQL databases stated: NULLs last ascending, first descending.

    ``keys`` are names, or ``(name, 'desc')`` pairs.
    """
    order = []
    for k in keys if isinstance(keys, (list, tuple)) else [keys]:
        name, direction = (k, "asc") if isinstance(k, str) else k
        order.append(F.col(name).desc_nulls_first() if direction == "desc" else F.col(name).asc_nulls_last())
    return df.orderBy(*order)


def preview(df: DataFrame, keys, n: int = 6) -> DataFrame:
    """The first ``n`` rows in ``keys`` order (a top-n: Spark keeps n rows per task, then merges)."""
    return sort_rows(df, keys).limit(n)


def list_offenders(df: DataFrame, group, label: str, sep: str = ", ") -> DataFrame:
    """Per group, the distinct labels joined into one sorted string for a log note."""
    return df.groupBy(*_cols(group)).agg(F.array_join(F.array_sort(F.collect_set(label)), sep).alias(label + "s"))
