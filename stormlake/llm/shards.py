"""Global shuffle of a corpus into equal shards, by a two-pass external shuffle.

The first pass scatters records by a seeded hash into buckets that fit in
memory.  The second permutes each bucket (``shuffle`` is a Fisher-Yates pass)
and writes it.  Records are then numbered along the buckets and cut into shards
whose row counts differ by one at most.  Column functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlake.llm.staging import stage

BUCKET_BYTES = 8 << 20
BUCKETS_PER_TASK = 4
COPIES_PER_TASK = 10_000
SHARDS = 8
SEED = 20


def _spread_copies(packed: DataFrame, repeated: DataFrame) -> DataFrame:
    """Give equal rows different keys, so that they land in different buckets.

    Equal rows are counted, not collected, and as many are dealt out again, in parts.
    """
    counted = packed.join(repeated, "key", "left_semi").groupBy("key", "record").agg(F.count("*").alias("n"))
    parts = counted.select("*", F.explode(F.expr(f"sequence(0, n - 1, {COPIES_PER_TASK})")).alias("from")).repartition("key", "from")
    copies = parts.select("record", "key", F.explode(F.expr(f"sequence(from, least(n, from + {COPIES_PER_TASK}) - 1)")).alias("copy"))
    return packed.join(repeated, "key", "left_anti").select("key", "record") \
        .unionByName(copies.select(F.xxhash64("key", "copy").alias("key"), "record"))


def shuffle_into_shards(records: DataFrame, n_shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return all columns of ``records`` with ``shard`` (from 0) and ``slot``, gapless from 0 in each shard.

    Every row is kept, nulls and repeated rows included.  The seed and the rows' values decide where a
    row lands, however the input is partitioned.  Input columns named ``shard`` or ``slot`` are replaced.
    An empty table gives an empty result.
    """
    records = records.drop("shard", "slot")
    size = sum((F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0)) for name, kind in records.dtypes if kind in ("string", "binary")),
               F.lit(8 * len(records.columns)))
    packed = records.select(F.struct("*").alias("record"), size.alias("size")).withColumn("key", F.xxhash64(F.lit(seed), "record"))
    keys = stage(packed.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("size")), "row-keys")
    n_buckets = (keys.agg(F.sum("size")).first()[0] or 0) // bucket_bytes + 1
    # Written on its own, so that the planner knows its size and shuffles no records to find a few repeated ones.
    repeated = stage(keys.where("n > 1").select("key"), "repeated-keys")
    # A fixed number of partitions, sorted by key, hands ``shuffle`` the same rows in the same order in every run.
    scattered = _spread_copies(packed, repeated).withColumn("bucket", F.pmod("key", F.lit(n_buckets))) \
        .repartition(n_buckets // BUCKETS_PER_TASK + 1, "bucket").sortWithinPartitions("bucket", "key")
    buckets = scattered.groupBy("bucket").agg(F.collect_list("record").alias("rows"))
    written = stage(buckets.select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "record")), "buckets")

    counts = written.groupBy("bucket").agg(F.count("*").alias("n"))
    whole = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # a row per bucket
    starts = counts.select("bucket", F.coalesce(F.sum("n").over(whole), F.lit(0)).alias("start"),
                           F.sum("n").over(Window.partitionBy()).alias("total"))
    number = F.col("start") + F.col("place")
    placed = written.join(starts, "bucket").withColumn("number", number) \
        .withColumn("shard", F.expr(f"int((number * {n_shards}) div total)"))
    first = F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}")
    return placed.select("record.*", "shard", (F.col("number") - first).alias("slot"))


def equal_row_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, size and checksum of every document after the global shuffle."""
    placed = shuffle_into_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
