"""Change capture between an upstream table and its stored mirror.

Rows are compared by a fingerprint of their payload columns (a NULL-aware,
length-prefixed MD5, so NULL, 'NA' and '' stay distinct and no two column
splits collide).  Keys that repeat upstream are set aside before any
comparison: a mirror keyed on them could not say which row is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormlake.functions.hashing import row_hash
from stormlake.operators.relational import assign_keys, keep_first, null_safe_equal


def _cols(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def split_repeated_keys(source: DataFrame, key) -> tuple[DataFrame, DataFrame]:
    """Rows whose key occurs once, and rows of keys that occur more than once."""
    key = _cols(key)
    counts = source.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    tagged = source.join(counts, key)
    return tagged.where(F.col("_n") == 1).drop("_n"), tagged.where(F.col("_n") > 1).drop("_n")


def diff_by_hash(source: DataFrame, target: DataFrame, key, cols, uid: str) -> DataFrame:
    """Source rows that are new (key absent from the target) or changed (another fingerprint).

    Adds ``change_type`` ('new' or 'changed') and the target's ``uid`` for
    changed rows (NULL for new ones).  Unchanged rows give nothing; nothing
    is ever classed as deleted.
    """
    key = _cols(key)
    s = source.withColumn("_sh", row_hash(*cols))
    t = target.select(*key, F.col(uid).alias("_uid"), row_hash(*cols).alias("_th"))
    j = s.join(t, key, "left")
    change = F.when(F.col("_th").isNull(), F.lit("new")).when(F.col("_sh") != F.col("_th"), F.lit("changed"))
    return (j.withColumn("change_type", change).where(F.col("change_type").isNotNull())
            .withColumn(uid, F.col("_uid")).drop("_sh", "_th", "_uid"))


def diff_by_columns(source: DataFrame, target: DataFrame, key, cols) -> DataFrame:
    """The same classes as :func:`diff_by_hash`, by NULL-safe comparison of each column."""
    key = _cols(key)
    t = target.select(*key, *[F.col(c).alias("_t_" + c) for c in cols], F.lit(True).alias("_in_t"))
    j = source.join(t, key, "left")
    same = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col("_t_" + c))
        same = e if same is None else same & e
    change = F.when(F.col("_in_t").isNull(), F.lit("new")).when(~same, F.lit("changed"))
    return (j.withColumn("change_type", change).where(F.col("change_type").isNotNull())
            .drop("_in_t", *["_t_" + c for c in cols]))


def sync_plan(source: DataFrame, target: DataFrame, key, cols, uid: str) -> DataFrame:
    """Three-way plan: 'insert' (source only), 'update' (payload differs), 'delete' (target only).

    One full outer join on the key; keys equal on both sides give no row.
    """
    key = _cols(key)
    s = source.select(*key, row_hash(*cols).alias("_sh"))
    t = target.select(*key, F.col(uid), row_hash(*cols).alias("_th"))
    j = s.join(t, key, "full")
    change = (F.when(F.col("_th").isNull(), F.lit("insert")).when(F.col("_sh").isNull(), F.lit("delete"))
              .when(F.col("_sh") != F.col("_th"), F.lit("update")))
    return (j.select(*key, change.alias("change_type"), F.when(F.col("_th").isNotNull(), F.col(uid)).alias(uid))
            .where(F.col("change_type").isNotNull()))


def upsert(target: DataFrame, changes: DataFrame, key, uid: str, next_uid_from: int) -> DataFrame:
    """New version of ``target``: changed rows replaced (keeping their uid), new rows added.

    New rows get uids ``next_uid_from + 1, ...`` in key order.  Target rows
    without a change, and target keys missing upstream, stay as they are.
    """
    key = _cols(key)
    cols = target.columns
    changed = changes.where(F.col("change_type") == "changed").drop("change_type")
    new = changes.where(F.col("change_type") == "new").drop("change_type", uid)
    kept = target.join(changed.select(*key), key, "left_anti")
    numbered = assign_keys(new, key, uid, start=next_uid_from)
    return kept.select(*cols).unionByName(changed.select(*cols)).unionByName(numbered.select(*cols))


def detect_rekeyed(old: DataFrame, new: DataFrame, key: str, cols, uid: str) -> DataFrame:
    """Pairs (old uid, old key, new key) whose payload is equal NULL-safely under another key.

    Joined on the payload fingerprint, confirmed column by column.
    """
    o = old.select(F.col(uid), F.col(key).alias("old_" + key), *cols, row_hash(*cols).alias("_h"))
    n = new.select(F.col(key).alias("new_" + key), *[F.col(c).alias("_n_" + c) for c in cols],
                   row_hash(*cols).alias("_h")).distinct()
    same = None
    for c in cols:
        e = o[c].eqNullSafe(n["_n_" + c])
        same = e if same is None else same & e
    j = o.join(n, (o["_h"] == n["_h"]) & same & (o["old_" + key] != n["new_" + key]))
    return j.select(uid, "old_" + key, "new_" + key).distinct()


def insert_missing(target: DataFrame, candidates: DataFrame, key) -> DataFrame:
    """Candidate rows whose key the target does not hold yet, one per key."""
    key = _cols(key)
    return candidates.dropDuplicates(key).join(target.select(*key).distinct(), key, "left_anti")


def update_columns(target: DataFrame, patch: DataFrame, key, cols) -> DataFrame:
    """``target`` with only ``cols`` overwritten from matching ``patch`` rows; other rows and columns stay."""
    key = _cols(key)
    p = patch.select(*key, *[F.col(c).alias("_p_" + c) for c in cols], F.lit(True).alias("_hit"))
    j = target.join(p, key, "left")
    return j.select(*[F.when(F.col("_hit"), F.col("_p_" + c)).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
                      for c in target.columns])


OPEN_END = "9999-12-31"
FIRST_START = "2001-01-01"


def snapshot_history(history: DataFrame, snapshots: DataFrame, key: str, cols, as_of,
                     uid: str = "snapshot_uid", stays_valid: str | None = "old_stays_valid") -> DataFrame:
    """Type-2 validity history after a batch of design snapshots.

    ``history`` holds ``key, uid, md5hash, date_start, date_end`` and the
    design columns; the open version of a key ends ``9999-12-31``.  For each
    key in ``snapshots`` (its latest uid when it has several) whose
    fingerprint differs from the open version, the open version closes on
    ``as_of`` and a new open version starts: on ``2001-01-01`` for a key
    without history, on ``as_of`` when the old version stays valid, else on
    the old version's start (a correction, so the two overlap and the newer
    wins on lookup).  Unchanged keys and all closed versions stay as they are.
    """
    cols = list(cols)
    day = F.lit(as_of).cast("date")
    open_end, first = F.lit(OPEN_END).cast("date"), F.lit(FIRST_START).cast("date")
    latest = keep_first(snapshots.withColumn("_neg", -F.col(uid)), [key], ["_neg"]).drop("_neg")
    new = latest.withColumn("md5hash", row_hash(*cols))
    is_open = F.col("date_end") == open_end
    cur = history.where(is_open).select(key, F.col("md5hash").alias("_oh"), F.col("date_start").alias("_os"))
    seen = history.select(key).distinct().withColumn("_seen", F.lit(True))
    j = new.join(cur, key, "left").join(seen, key, "left")
    changed = j.where(F.col("_oh").isNull() | (F.col("_oh") != F.col("md5hash")))
    valid = F.col(stays_valid) == F.lit(True) if stays_valid and stays_valid in snapshots.columns else F.lit(False)
    start = (F.when(F.col("_seen").isNull(), first).when(valid, day)
             .otherwise(F.coalesce(F.col("_os"), day)))
    opened = changed.select(key, uid, *cols, "md5hash", start.alias("date_start"), open_end.alias("date_end"))
    to_close = changed.select(key).withColumn("_close", F.lit(True))
    h = history.join(to_close, key, "left")
    kept = h.withColumn("date_end", F.when(F.col("_close") & is_open, day).otherwise(F.col("date_end"))).drop("_close")
    return kept.select(*opened.columns).unionByName(opened)


def record_history(records: DataFrame, key: str, cols, at: str, uid: str, stays_valid: str = "old_stays_valid") -> DataFrame:
    """Type-2 validity history of all recorded states of each key, in one pass.

    Records of a key are taken by day and ``uid``.  One that repeats the state before it is left out.  A
    version ends on the day the next one is recorded, the last on ``9999-12-31``.  The first starts on
    ``2001-01-01``; another on its own day if the old state stays valid, else (a correction) where the version before
    it starts, and where that is unknown (NULL) on ``2001-01-01``.  The result has ``key, uid``, ``cols``, ``at``,
    ``date_start`` and ``date_end``.  Keys have few records each, so a key is one window.
    """
    w = Window.partitionBy(key).orderBy(at, uid)
    day, first = F.to_date(at), F.lit(FIRST_START).cast("date")
    state = F.struct(*cols)
    versions = records.withColumn("_before", F.lag(F.struct(state.alias("s"))).over(w)) \
        .where(F.col("_before").isNull() | ~F.col("_before.s").eqNullSafe(state))
    own_start = F.when(F.lag(uid).over(w).isNull() | F.col(stays_valid).isNull(), first).when(F.col(stays_valid), day)
    return versions.withColumn("_own", own_start).select(
        key, uid, *cols, at, F.last("_own", ignorenulls=True).over(w).alias("date_start"),
        F.coalesce(F.lead(day).over(w), F.lit(OPEN_END).cast("date")).alias("date_end"))


__all__ = ["split_repeated_keys", "diff_by_hash", "diff_by_columns", "sync_plan", "upsert", "detect_rekeyed",
           "insert_missing", "null_safe_equal", "record_history", "snapshot_history", "update_columns"]
