"""Asset-register mirroring: change capture, upsert, sync plan, rekeying and round-trip checks.

The upstream register writes facility ids in upper case, the mirror in lower
case; both are compared on the lower-cased id.  Payload columns are compared
exactly: 'NA', '' and NULL are three different values.  Keys that repeat
upstream are quarantined and leave the mirror untouched.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.functions.hashing import row_hash
from stormlake.operators.changes import detect_rekeyed, diff_by_hash, split_repeated_keys, sync_plan, upsert
from stormlake.operators.quality import combine_scalars
from stormlake.sources.sinks import append_table, current_path, log_run, read_current, read_stored, refresh_table
from stormlake.sources.tables import table

KEY = "facility_id"
UID = "asset_uid"
PAYLOAD = ["asset_type", "lifecycle_status", "smp_id", "component_id", "install_date", "depth_ft", "notes"]
MIRROR_COLUMNS = [UID, KEY, *PAYLOAD]


def upstream(source: DataFrame) -> DataFrame:
    """Upstream rows with the key lower-cased."""
    return source.select(F.lower(F.col(KEY)).alias(KEY), *PAYLOAD)


def mirror_rows(mirror: DataFrame) -> DataFrame:
    return mirror.select(UID, F.lower(F.col(KEY)).alias(KEY), *PAYLOAD)


def changes(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """New and changed upstream rows (repeated keys left out)."""
    unique, _ = split_repeated_keys(upstream(source), KEY)
    d = diff_by_hash(unique, mirror_rows(mirror), KEY, PAYLOAD, UID)
    return d.select(KEY, "change_type", UID, *PAYLOAD)


def new_mirror(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """The whole upserted mirror: changed rows keep their uid, new keys get uids above the maximum."""
    m = mirror_rows(mirror)
    top = m.agg(F.coalesce(F.max(UID), F.lit(0)).alias("m")).first()["m"]
    return upsert(m, changes(source, mirror), KEY, UID, int(top)).select(*MIRROR_COLUMNS)


def asset_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upstream asset rows that are new or changed against the mirror."""
    return changes(table(spark, tables_dir, "asset_source"), table(spark, tables_dir, "asset_mirror"))


def mirror_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The asset mirror after the upsert."""
    return new_mirror(table(spark, tables_dir, "asset_source"), table(spark, tables_dir, "asset_mirror"))


def asset_sync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys needing an insert, update or delete to make the mirror equal upstream."""
    unique, _ = split_repeated_keys(upstream(table(spark, tables_dir, "asset_source")), KEY)
    m = mirror_rows(table(spark, tables_dir, "asset_mirror"))
    repeated = upstream(table(spark, tables_dir, "asset_source")).groupBy(KEY).count().where("count > 1")
    m = m.join(repeated.select(KEY), KEY, "left_anti")
    return sync_plan(unique, m, KEY, PAYLOAD, UID).select(KEY, "change_type", UID)


def asset_rekeyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror rows whose content reappears upstream under another key."""
    return detect_rekeyed(mirror_rows(table(spark, tables_dir, "asset_mirror")),
                          upstream(table(spark, tables_dir, "asset_source")), KEY, PAYLOAD, UID)


def asset_hash_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip check of the mirror: mismatched fingerprints on matched keys and set equality."""
    src = upstream(table(spark, tables_dir, "asset_source"))
    mir = mirror_rows(table(spark, tables_dir, "asset_mirror"))
    unique, _ = split_repeated_keys(src, KEY)
    matched = (unique.select(KEY, row_hash(*PAYLOAD).alias("_sh"))
               .join(mir.select(KEY, row_hash(*PAYLOAD).alias("_mh")), KEY)
               .agg(F.count(F.lit(1)).alias("n_matched"),
                    F.count_if(F.col("_sh") != F.col("_mh")).alias("n_mismatched")))
    a = src.select(row_hash(KEY, *PAYLOAD).alias("_h")).distinct().withColumn("_a", F.lit(True))
    b = mir.select(row_hash(KEY, *PAYLOAD).alias("_h")).distinct().withColumn("_b", F.lit(True))
    differ = a.join(b, "_h", "full").agg(F.count_if(F.col("_a").isNull() | F.col("_b").isNull()).alias("_d"))
    counts = combine_scalars(n_source=src.agg(F.count(F.lit(1))), n_mirror=mir.agg(F.count(F.lit(1))),
                             n_matched=matched.select("n_matched"), n_mismatched=matched.select("n_mismatched"),
                             n_differ=differ)
    return counts.select("n_source", "n_mirror", "n_matched", "n_mismatched",
                         (F.col("n_differ") == 0).alias("same_set"))


def run_mirror_table(spark: SparkSession, source: DataFrame, mirror_path: str, key: str, payload: list[str],
                     uid: str, store_dir: str, run_id: str, job: str, lower_key: bool = False,
                     as_of: _dt.date | None = None) -> DataFrame:
    """Upsert any stored mirror at ``mirror_path`` from ``source``, one table of a spec-driven load.

    Repeated upstream keys go to ``<store>/<job>_quarantine``; new keys get
    uids above the mirror's maximum in key order; changed rows keep their uid;
    the new mirror is written aside and swapped in; counts of new and changed
    rows are logged.  A mirror that does not exist yet counts as empty.
    A second run finds nothing to change.  Returns the
    change counts.
    """
    store = store_dir.rstrip("/")
    k = F.lower(F.col(key)) if lower_key else F.col(key)
    src = source.select(k.alias(key), *payload)
    if current_path(spark, mirror_path) is None:
        mirror = src.select(F.lit(0).cast("long").alias(uid), "*").limit(0)
    else:
        mirror = read_current(spark, mirror_path)
    m = mirror.select(uid, k.alias(key), *payload)
    unique, repeated = split_repeated_keys(src, key)
    held = read_stored(spark, f"{store}/{job}_quarantine", repeated.schema)
    append_table(repeated.exceptAll(held.select(repeated.columns)), f"{store}/{job}_quarantine")
    diff = diff_by_hash(unique, m, key, payload, uid)
    counts = diff.groupBy("change_type").agg(F.count(F.lit(1)).alias("records"))
    counts = spark.createDataFrame(counts.collect(), counts.schema)
    top = m.agg(F.coalesce(F.max(uid), F.lit(0)).alias("m")).first()["m"]
    refresh_table(upsert(m, diff, key, uid, int(top)).select(uid, key, *payload), mirror_path)
    log_run(spark, f"{store}/log", run_id, job, milestones=[(1, 0, "mirror refreshed")],
            writes=counts, write_type_col="change_type", as_of=as_of)
    return counts


def run_asset_sync(spark: SparkSession, source: DataFrame, mirror_path: str, store_dir: str, run_id: str,
                   dry_run: bool = True, as_of: _dt.date | None = None) -> DataFrame:
    """Three-way sync of the stored mirror with upstream; counts per change type are logged.

    With ``dry_run`` nothing is applied.  Otherwise inserts get uids above
    the maximum, updates keep their uid and deletes drop the mirror row; the
    new mirror is written aside and swapped in.  Returns the counts.
    """
    store = store_dir.rstrip("/")
    mirror = read_current(spark, mirror_path)
    src = upstream(source)
    unique, _ = split_repeated_keys(src, KEY)
    repeated = src.groupBy(KEY).count().where("count > 1").select(KEY)
    m = mirror_rows(mirror)
    plan = sync_plan(unique, m.join(repeated, KEY, "left_anti"), KEY, PAYLOAD, UID)
    counts = plan.groupBy("change_type").agg(F.count(F.lit(1)).alias("records"))
    counts = spark.createDataFrame(counts.collect(), counts.schema)
    log_run(spark, f"{store}/log", run_id, "asset_sync",
            milestones=[(1, 0, "dry run" if dry_run else "sync applied")],
            writes=counts, write_type_col="change_type", as_of=as_of)
    if not dry_run:
        deletes = plan.where(F.col("change_type") == "delete").select(KEY)
        top = m.agg(F.coalesce(F.max(UID), F.lit(0)).alias("m")).first()["m"]
        upserted = upsert(m, changes(source, mirror), KEY, UID, int(top))
        refresh_table(upserted.join(deletes, KEY, "left_anti").select(*MIRROR_COLUMNS), mirror_path)
    return counts


def run_mirror_specs(spark: SparkSession, specs: list[dict], store_dir: str, run_id: str,
                     as_of: _dt.date | None = None) -> dict[str, DataFrame]:
    """Mirror several upstream tables, one spec each.

    A spec names ``job``, the ``source`` DataFrame, ``mirror_path``,
    ``key``, ``payload`` and ``uid``, and optionally ``lower_key``.  Tables
    run one after another; each is its own staged upsert.  Returns the change
    counts per job.
    """
    out = {}
    for spec in specs:
        out[spec["job"]] = run_mirror_table(spark, spec["source"], spec["mirror_path"], spec["key"], spec["payload"],
                                            spec["uid"], store_dir, run_id, spec["job"],
                                            lower_key=spec.get("lower_key", False), as_of=as_of)
    return out


def run_mirror_assets(spark: SparkSession, source: DataFrame, mirror_path: str, store_dir: str, run_id: str,
                      as_of: _dt.date | None = None) -> DataFrame:
    """Upsert the stored asset mirror at ``mirror_path`` from the upstream register."""
    return run_mirror_table(spark, source, mirror_path, KEY, PAYLOAD, UID, store_dir, run_id, "asset",
                            lower_key=True, as_of=as_of)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_P = "asset_type, lifecycle_status, smp_id, component_id, install_date, depth_ft, notes"
_SRC = f"SELECT lower(facility_id) AS facility_id, {_P} FROM asset_source"
_UNIQUE_SRC = f"""SELECT * FROM ({_SRC}) WHERE facility_id IN
  (SELECT facility_id FROM ({_SRC}) GROUP BY facility_id HAVING count(*) = 1)"""
_MIR = f"SELECT asset_uid, lower(facility_id) AS facility_id, {_P} FROM asset_mirror"
_SAME = " AND ".join(f"s.{c} IS NOT DISTINCT FROM m.{c}" for c in PAYLOAD)

ASSET_CHANGES_SQL = f"""
SELECT s.facility_id, CASE WHEN m.facility_id IS NULL THEN 'new' ELSE 'changed' END AS change_type,
       m.asset_uid, {", ".join("s." + c for c in PAYLOAD)}
FROM ({_UNIQUE_SRC}) s LEFT JOIN ({_MIR}) m USING (facility_id)
WHERE m.facility_id IS NULL OR NOT ({_SAME})
"""
MIRROR_ASSETS_SQL = f"""
WITH c AS ({ASSET_CHANGES_SQL}), m AS ({_MIR})
SELECT * FROM m WHERE facility_id NOT IN (SELECT facility_id FROM c WHERE change_type = 'changed')
UNION ALL
SELECT asset_uid, facility_id, {_P} FROM c WHERE change_type = 'changed'
UNION ALL
SELECT (SELECT coalesce(max(asset_uid), 0) FROM m) + row_number() OVER (ORDER BY facility_id), facility_id, {_P}
FROM c WHERE change_type = 'new'
"""
ASSET_SYNC_PLAN_SQL = f"""
WITH rep AS (SELECT facility_id FROM ({_SRC}) GROUP BY facility_id HAVING count(*) > 1),
s AS ({_UNIQUE_SRC}), m AS (SELECT * FROM ({_MIR}) WHERE facility_id NOT IN (SELECT facility_id FROM rep))
SELECT coalesce(s.facility_id, m.facility_id) AS facility_id,
       CASE WHEN m.facility_id IS NULL THEN 'insert' WHEN s.facility_id IS NULL THEN 'delete' ELSE 'update' END
         AS change_type, m.asset_uid
FROM s FULL JOIN m ON s.facility_id = m.facility_id
WHERE s.facility_id IS NULL OR m.facility_id IS NULL OR NOT ({_SAME})
"""
ASSET_REKEYED_SQL = f"""
SELECT DISTINCT m.asset_uid, m.facility_id AS old_facility_id, s.facility_id AS new_facility_id
FROM ({_MIR}) m JOIN ({_SRC}) s ON {_SAME} AND m.facility_id <> s.facility_id
"""
ASSET_HASH_CHECK_SQL = f"""
WITH s AS ({_SRC}), u AS ({_UNIQUE_SRC}), m AS ({_MIR}),
a AS (SELECT DISTINCT facility_id, {_P} FROM s), b AS (SELECT DISTINCT facility_id, {_P} FROM m)
SELECT (SELECT count(*) FROM asset_source) AS n_source, (SELECT count(*) FROM asset_mirror) AS n_mirror,
       (SELECT count(*) FROM u s JOIN m USING (facility_id)) AS n_matched,
       (SELECT count(*) FROM u s JOIN m USING (facility_id) WHERE NOT ({_SAME})) AS n_mismatched,
       (SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b)) = 0
         AND (SELECT count(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM a)) = 0 AS same_set
"""
