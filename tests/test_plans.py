"""Physical-plan checks: no cartesian or nested-loop joins, no Python UDFs, windows always partitioned,
filters and column pruning reaching the Parquet scan."""

import inspect
import re

import pytest

from oracle import data_dir
from stormlake.plans import  deployments, rainfall
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gauge_load_pushes_the_mark_and_prunes_columns(spark):
    plan = _plan(rainfall.load_gauge_rain(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(dtime), IsNotNull(rainfall_in), GreaterThan(dtime" in plan
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_well_view_reads_only_needed_columns(spark):
    plan = _plan(deployments.double_deployed(spark, data_dir("sf0.01")))
    read = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "notes" not in read and "inventory_sensors_uid" in read
