"""Session settings and shared-storage helpers.

All jobs work on instants and run the session in UTC; every conversion to a
civil clock names its zone.  Scratch output (staged tables, exports,
checkpoints) goes under the folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session clock, adaptive execution with
# runtime partition coalescing and skew-join splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "stormlake") -> SparkSession:
    """Create (or reuse) a session with the job settings.

    ``master`` is only set when given; on a cluster the launcher names it.
    ``checkpoint_dir`` is only applied when the session does not already name one.
    """
    builder = SparkSession.builder.master(master) if master else SparkSession.builder
    builder = (builder.appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir(spark, required=False):
        use_shared_dir(spark, checkpoint_dir)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session (UTC clock, AQE)."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def use_shared_dir(spark: SparkSession, path: str) -> None:
    """Name the shared folder for checkpoints and staged output."""
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and required:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used where a result is read twice and must not be recomputed differently
    (numbering, staged comparisons), and to bound lineage in long jobs.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def write_aside(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and return the written table."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
