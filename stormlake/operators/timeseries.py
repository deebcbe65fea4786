"""Time-series operators: marks, repairs, bursts and storms, interval tagging.

Series are long tables ``(sensor, instant, value)``.  Windows over a sensor
never take the whole sensor into one task: they partition by sensor *and* a
time bucket, and carry state from bucket to bucket through a small per-bucket
summary.  A sensor that holds a third of all rows is then spread over as many
tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlake.functions.time import floor_instant

DAY_SECONDS = 86_400


def _cols(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def keep_first(df: DataFrame, keys, order) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (a total ordering) wins.

    Written as a grouped ``min_by``, so Spark combines map-side before the
    shuffle instead of sorting every row of a key in one task.  With a single
    ordering column each payload column gets its own ``min_by``; their
    buffers are then fixed-width for numeric payloads, which lets Spark use
    a hash aggregate.  Several ordering columns go through one struct.
    """
    keys = _cols(keys)
    order = _cols(order)
    rest = [c for c in df.columns if c not in keys]
    if len(order) == 1:
        o = order[0]
        aggs = [F.min(o).alias(o) if c == o else F.min_by(c, F.col(o)).alias(c) for c in rest]
        return df.groupBy(*keys).agg(*aggs).select(*df.columns)
    packed = F.struct(*[F.col(c) for c in rest])
    ordering = F.struct(*[F.col(c) for c in order])
    out = df.groupBy(*keys).agg(F.min_by(packed, ordering).alias("_row"))
    return out.select(*keys, *[F.col("_row." + c).alias(c) for c in rest]).select(*df.columns)


def flag_duplicates(df: DataFrame, keys, order, flag: str = "is_duplicate") -> DataFrame:
    """Keep every row and flag all but the first per key (by ``order``)."""
    keys = _cols(keys)
    first = keep_first(df.select(*keys, *_cols(order)), keys, order).withColumn("_first", F.lit(True))
    return (df.join(first, on=keys + _cols(order), how="left")
            .withColumn(flag, F.col("_first").isNull()).drop("_first"))


def high_water_marks(series: DataFrame, key: str, ts: str, roster: DataFrame | None = None,
                     floor: Column | None = None) -> DataFrame:
    """Latest instant per sensor; roster sensors without data get ``floor``.

    Returns ``key, last_dtime, has_data``.
    """
    marks = series.groupBy(key).agg(F.max(ts).alias("last_dtime"))
    if roster is None:
        return marks.withColumn("has_data", F.lit(True))
    floor = floor if floor is not None else floor_instant()
    return (roster.select(key).distinct().join(marks, key, "left")
            .withColumn("has_data", F.col("last_dtime").isNotNull())
            .withColumn("last_dtime", F.coalesce(F.col("last_dtime"), floor)))


def after_marks(source: DataFrame, marks: DataFrame | None, key: str, ts: str,
                mark_col: str = "last_dtime", floor: Column | None = None) -> DataFrame:
    """Rows strictly later than their sensor's mark; sensors without a mark use ``floor``.

    The smallest mark is also applied as a plain lower bound, so Parquet
    statistics skip row groups that lie wholly before every mark.
    """
    floor = floor if floor is not None else floor_instant()
    if marks is None:
        return source.where(F.col(ts) > floor)
    m = marks.select(key, F.col(mark_col).alias("_mark"))
    return (source.join(m, key, "left")
            .where(F.col(ts) > F.coalesce(F.col("_mark"), floor)).drop("_mark"))


BUCKET = "_b"


def time_bucket(ts, bucket_seconds: int = DAY_SECONDS) -> Column:
    """Index of the fixed-length time bucket holding an instant (days by default)."""
    return F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / bucket_seconds)


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, out: str = "burst_start",
               bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Give each row the start instant of its burst.

    Per sensor and in time order, a gap of more than ``gap_seconds`` since the
    previous row starts a new burst; exactly the gap does not.  Rows are
    windowed per (sensor, time bucket), so a sensor with very many rows is
    spread over many tasks.  One summary row per bucket (first and last
    instant, latest start inside the bucket) is windowed per sensor to find
    whether a bucket's first row starts a burst and which burst is still
    open when the bucket begins; joined back to the rows, it completes the
    labelling.  Only the small summary is shuffled by sensor.  Input that
    already carries the bucket column ``_b`` (see :func:`time_bucket`) and is
    partitioned by (sensor, bucket) is windowed without another shuffle.
    """
    gap_us = F.lit(int(gap_seconds) * 1_000_000)
    t = F.col(ts)
    d = df if BUCKET in df.columns else df.withColumn(BUCKET, time_bucket(ts, bucket_seconds))
    w_in = Window.partitionBy(key, "_b").orderBy(ts)
    d = d.withColumn("_prev", F.lag(ts).over(w_in))
    d = d.withColumn("_istart", F.col("_prev").isNotNull()
                     & ((F.unix_micros(t) - F.unix_micros(F.col("_prev"))) > gap_us))
    w_b = Window.partitionBy(key).orderBy("_b")
    summary = (d.groupBy(key, "_b")
               .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                    F.max(F.when(F.col("_istart"), t)).alias("_lastin"))
               .withColumn("_prevlast", F.lag("_last").over(w_b)))
    first_starts = F.col("_prevlast").isNull() | (
        (F.unix_micros(F.col("_first")) - F.unix_micros(F.col("_prevlast"))) > gap_us)
    summary = (summary.withColumn("_fstart", first_starts)
               .withColumn("_blast", F.coalesce(F.col("_lastin"), F.when(F.col("_fstart"), F.col("_first"))))
               .withColumn("_carry", F.last("_blast", ignorenulls=True).over(
                   w_b.rowsBetween(Window.unboundedPreceding, -1)))
               .select(key, "_b", "_fstart", "_carry"))
    d = d.join(summary, [key, "_b"])
    starts = F.col("_istart") | (F.col("_prev").isNull() & F.col("_fstart"))
    d = d.withColumn("_local", F.last(F.when(starts, t), ignorenulls=True).over(
        w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return d.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_b", "_prev", "_istart", "_fstart", "_carry", "_local")


def prior_max(df: DataFrame, key: str, order: str, value: str, out: str, bucket_size: int = 1 << 16) -> DataFrame:
    """Adds ``out``: the largest ``value`` among earlier rows (smaller ``order``) of the same key.

    ``order`` is a whole number (an arrival sequence).  Rows are windowed per
    key and block of ``bucket_size`` consecutive order values, and the
    maximum of earlier blocks comes from a one-row-per-block summary, so a
    key with very many rows is still spread over many tasks.  NULL when no
    earlier row exists.
    """
    d = df.withColumn("_ob", F.floor(F.col(order) / bucket_size))
    w_in = Window.partitionBy(key, "_ob").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max(value).over(w_in))
    blocks = (d.groupBy(key, "_ob").agg(F.max(value).alias("_bm"))
              .withColumn("_carry", F.max("_bm").over(
                  Window.partitionBy(key).orderBy("_ob").rowsBetween(Window.unboundedPreceding, -1)))
              .select(key, "_ob", "_carry"))
    return (d.join(blocks, [key, "_ob"]).withColumn(out, F.greatest(F.col("_in"), F.col("_carry")))
            .drop("_ob", "_in", "_carry"))


def storm_metrics(bursts: DataFrame, key: str, ts: str = "dtime", value: str = "rainfall_in",
                  start: str = "burst_start", interval_minutes: int = 15,
                  min_depth: str = "0.10", aggregated: bool = False) -> DataFrame:
    """Storm table from bursts: one row per burst of at least ``min_depth`` inches.

    duration = end - start + one interval, in hours; peak = largest sample per
    interval, in in/h; mean = depth / duration; depth = sum of samples.  Depth
    is reported to 2 places, the rest to 4, halves to even; the threshold and
    the mean use the exact depth.  The depth is as wide as a sum of samples can
    get, since a busy sensor can have one burst of a year.  Another metric that its
    column cannot hold is NULL.  With ``aggregated`` the input already holds
    one row per burst with ``_end``, ``_depth`` and ``_peak``.
    """
    g = bursts if aggregated else bursts.groupBy(key, start).agg(
        F.max(ts).alias("_end"), F.sum(value).alias("_depth"), F.max(value).alias("_peak"))
    g = g.where(F.col("_depth") >= F.lit(min_depth).cast("decimal(8,4)"))
    secs = (F.unix_seconds(F.col("_end")) - F.unix_seconds(F.col(start)) + F.lit(interval_minutes * 60))
    secs_dec = secs.cast("decimal(20,0)")
    duration = secs_dec / F.lit(3600).cast("decimal(20,0)")
    per_hour = F.lit(60 // interval_minutes if 60 % interval_minutes == 0 else 60 / interval_minutes)
    mean = (F.col("_depth").cast("decimal(18,4)") * F.lit(3600).cast("decimal(5,0)")) / secs_dec
    return g.select(
        F.col(key), F.col(start).alias("eventdatastart"), F.col("_end").alias("eventdataend"),
        F.bround(duration, 4).try_cast("decimal(8,4)").alias("eventduration_hr"),
        F.bround(F.col("_peak") * per_hour, 4).try_cast("decimal(8,4)").alias("eventpeakintensity_inhr"),
        F.bround(mean, 4).try_cast("decimal(8,4)").alias("eventavgintensity_inhr"),
        F.bround(F.col("_depth"), 2).cast("decimal(18,4)").alias("eventdepth_in"))


def detect_storms(samples: DataFrame, key: str, ts: str = "dtime", value: str = "rainfall_in",
                  gap_hours: int = 6, interval_minutes: int = 15, min_depth: str = "0.10") -> DataFrame:
    """Storms of a rain series: positive samples, cut at gaps over ``gap_hours``."""
    keep = [BUCKET] if BUCKET in samples.columns else []
    positive = samples.where(F.col(value) > 0).select(key, ts, value, *keep)
    bursts = sessionize(positive, key, ts, gap_hours * 3600)
    return storm_metrics(bursts, key, ts, value, interval_minutes=interval_minutes, min_depth=min_depth)


def withhold_latest(storms: DataFrame, key: str, start: str = "eventdatastart") -> DataFrame:
    """All storms but the latest-starting one of each sensor, which may still continue."""
    latest = storms.groupBy(key).agg(F.max(start).alias("_latest"))
    return storms.join(latest, key).where(F.col(start) < F.col("_latest")).drop("_latest")


def tag_intervals(points: DataFrame, intervals: DataFrame, key: str, ts: str, start: str, end: str,
                  keep: list[str] | None = None, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Left range join: each point gets the interval of its key with ``start <= ts <= end``.

    Intervals are exploded to the time buckets they cover, so the join is an
    equi-join on (key, bucket) with the range as a residual filter; work grows
    with the data, not with the square of a key's rows.  Points outside every
    interval keep NULLs.  Where intervals of one key overlap, a point appears
    once per interval that holds it.
    """
    keep = keep or [start]
    iv = intervals.select(F.col(key).alias("_k"), F.col(start).alias("_s"), F.col(end).alias("_e"),
                          *[F.col(c).alias("_iv_" + c) for c in keep])
    iv = iv.withColumn("_b", F.explode(F.sequence(
        F.floor(F.unix_seconds("_s") / bucket_seconds), F.floor(F.unix_seconds("_e") / bucket_seconds))))
    p = points.withColumn("_b", F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds))
    cond = ((p[key] == iv["_k"]) & (p["_b"] == iv["_b"]) & (p[ts] >= iv["_s"]) & (p[ts] <= iv["_e"]))
    joined = p.join(iv, cond, "left")
    return joined.select(*[p[c] for c in points.columns], *[iv["_iv_" + c].alias(c) for c in keep])


def asof_join(points: DataFrame, events: DataFrame, key: str, ts: str, start: str, keep: list[str]) -> DataFrame:
    """Backward as-of join: each point gets the latest event of its key that starts at or before it, however long ago.

    Adds the event columns ``keep``, NULL for points before the first event or without a key.  An event
    lasts until the next one; spans are met by time bucket, so a key with very many points is spread over many tasks
    and a small event table is broadcast, without a shuffle of the points.  ``events`` is read twice.
    """
    until = F.lead(start).over(Window.partitionBy(key).orderBy(start)) - F.expr("INTERVAL 1 MICROSECOND")
    spans = events.select(key, start, F.struct(*keep).alias("_event"), until.alias("_until"))
    tagged = tag_intervals(points, spans.where("_until IS NOT NULL"), key, ts, start, "_until", keep=["_event"])
    latest = spans.where("_until IS NULL").select(key, F.col(start).alias("_from"), F.col("_event").alias("_latest"))
    event = F.coalesce("_event", F.when(F.col(ts) >= F.col("_from"), F.col("_latest")))
    return tagged.join(latest, key, "left").select(*points.columns, *[event[c].alias(c) for c in keep])


def _with_blocks(df: DataFrame, keys: list[str], order: str, value: Column, carry: Column, size: int) -> DataFrame:
    """Adds block ``_ob`` and ``_carry``, what ``carry`` makes of the ``value`` of the earlier blocks of the same keys.

    ``order`` is an instant or a whole number; a block spans ``size`` seconds or numbers.
    """
    d = df.withColumn("_ob", F.floor(F.col(order).cast("long") / size))
    blocks = d.groupBy(*keys, "_ob").agg(value.alias("_v")).withColumn("_carry", carry.over(Window.partitionBy(*keys).orderBy("_ob")
                                                                       .rowsBetween(Window.unboundedPreceding, -1)))
    blocks = blocks.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_ob").alias("_kb"), "_carry")
    same = d["_ob"].eqNullSafe(blocks["_kb"])
    for i, k in enumerate(keys):
        same &= d[k].eqNullSafe(blocks[f"_k{i}"])
    return d.join(blocks, same).select(*[d[c] for c in d.columns], "_carry")


def fill_down(df: DataFrame, keys, order: str, col: str, out: str | None = None, block: int = DAY_SECONDS) -> DataFrame:
    """Carry the last non-NULL value of ``col`` forward in ``order`` within ``keys``."""
    keys = _cols(keys)
    latest = F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))
    d = _with_blocks(df, keys, order, latest, F.last("_v", ignorenulls=True), block)
    w = Window.partitionBy(*keys, "_ob").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return d.withColumn(out or col, F.coalesce(F.last(col, ignorenulls=True).over(w), "_carry")).drop("_ob", "_carry")


def relative_to_first(df: DataFrame, keys, order: str, col: str, out: str) -> DataFrame:
    """``col`` minus the first value of its group in ``order``."""
    keys = _cols(keys)
    first = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.min_by(col, order).alias("_first"))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same &= df[k].eqNullSafe(first[f"_k{i}"])
    return df.join(first, same).select(*[df[c] for c in df.columns], (df[col] - F.col("_first")).alias(out))


def previous_value(df: DataFrame, keys, order: str, col: str, out: str, block: int = DAY_SECONDS) -> DataFrame:
    """Value of ``col`` on the previous row of the same keys in ``order``."""
    keys = _cols(keys)
    d = _with_blocks(df, keys, order, F.max_by(col, order), F.last("_v"), block)
    w = Window.partitionBy(*keys, "_ob").orderBy(order)
    return d.withColumn(out, F.when(F.row_number().over(w) == 1, F.col("_carry")).otherwise(F.lag(col).over(w))).drop("_ob", "_carry")
