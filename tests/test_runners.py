"""Jobs that write to a store: the first run loads, a second run with the same input writes nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from oracle import data_dir
from stormlake.plans import  rainfall

DAY = dt.date(2024, 7, 1)


def test_storm_recut_reads_only_recent_months(spark, scratch):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/gauge_rain.parquet")
    rainfall.run_rainfall_load(spark, feed, scratch, "run1", DAY)
    recut = rainfall.stored_samples_to_recut(spark, scratch)
    plan = recut._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and ">= 20" in plan
    months = {r.month for r in spark.read.parquet(f"{scratch}/gage_rain").select("month").distinct().collect()}
    read = {r.m for r in recut.select(F.date_format("dtime", "yyyy-MM").alias("m")).distinct().collect()}
    assert len(months) > 1 and read < months
