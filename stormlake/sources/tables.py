"""Table sources: Parquet tables in a folder, or a JDBC table or query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, source: str, table_or_query: str, fmt: str = "parquet",
               options: dict | None = None, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Read a stored table, or a query that runs at the source.

    ``fmt='parquet'`` reads ``<source>/<table>.parquet``.  ``fmt='jdbc'`` reads
    from the JDBC URL ``source``; a ``table_or_query`` starting with SELECT is
    pushed to the database as a query, otherwise it names a table, which can be
    split into ``num_partitions`` range reads on ``partition_column``.
    """
    if fmt == "parquet":
        return table(spark, source, table_or_query)
    if fmt != "jdbc":
        return spark.read.format(fmt).options(**(options or {})).load(f"{source}/{table_or_query}")
    reader = spark.read.format("jdbc").option("url", source).options(**(options or {}))
    if table_or_query.lstrip().lower().startswith("select"):
        return reader.option("query", table_or_query).load()
    reader = reader.option("dbtable", table_or_query)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()
