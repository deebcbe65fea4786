"""Job-monitoring views over the run logs: health status per job and write totals.

Every scheduled job appends milestone rows (date, milestone, exit code,
note) and write counts (date, records, type) under its run id.  These views
summarize them for the monitoring page: the latest run's status per job and
the records written per job, date and type.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def job_status(run_log: DataFrame, as_of: _dt.date, stale_days: int = 2) -> DataFrame:
    """Per job: the latest run date, its worst exit code and a status.

    A NULL exit code counts as 0.  Status is 'error' when the exit code is
    above 0, else 'stale' when the run is ``stale_days`` or more before
    ``as_of``, else 'ok'.  Reduces to one row per (job, date) first, so the
    per-job step only sees run dates.
    """
    per_day = run_log.groupBy("job", "date").agg(
        F.max(F.coalesce(F.col("exit_code"), F.lit(0))).cast("int").alias("exit_code"))
    last = per_day.groupBy("job").agg(F.max_by(F.struct("date", "exit_code"), F.col("date")).alias("_l"))
    status = (F.when(F.col("_l.exit_code") > 0, F.lit("error"))
              .when(F.datediff(F.lit(as_of), F.col("_l.date")) >= stale_days, F.lit("stale"))
              .otherwise(F.lit("ok")))
    return last.select("job", F.col("_l.date").alias("last_run"), F.col("_l.exit_code").alias("exit_code"),
                       status.alias("status"))


def write_totals(write_log: DataFrame) -> DataFrame:
    """Records written and number of writes per job, date and write type."""
    return write_log.groupBy("job", "date", "type").agg(
        F.sum("records").cast("bigint").alias("records"), F.count(F.lit(1)).alias("n_writes"))


def write_types(write_log: DataFrame) -> DataFrame:
    """Per job and date, the sorted list of write types joined into one note."""
    return write_log.groupBy("job", "date").agg(
        F.array_join(F.array_sort(F.collect_set("type")), ", ").alias("types"))
