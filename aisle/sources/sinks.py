"""Sink: a partitioned table that can be rewritten by partition."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _catalog_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def write_partitioned(df: DataFrame, path: str, partition_col: str = "transaction_date",
                      replace_values=None) -> None:
    """Write ``df`` to ``path`` with one folder per value of ``partition_col``.

    Without ``replace_values`` the table is written whole, replacing what was at
    ``path``. With ``replace_values`` (values of the partition column) only those
    partitions are rewritten: the ones holding rows in ``df`` are replaced by
    dynamic partition overwrite, and the ones left without rows are emptied by
    Spark with a static ``INSERT OVERWRITE`` of no rows, so no stale row survives
    when a correction moves a sale to another date. Rows are clustered by the
    partition column with a rebalance hint, so a date lands in few files while
    adaptive execution splits a date too large for one task (a hot day) across
    several writers and merges small dates into one.
    """
    spark = df.sparkSession
    out = df.hint("rebalance", partition_col)
    if replace_values is None:
        (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(partition_col).parquet(path))
        return
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    present = {r[0] for r in df.select(partition_col).distinct().collect()}
    emptied = [v for v in set(replace_values) if v not in present]
    if emptied:
        _empty_partitions(spark, df, path, partition_col, emptied)


def _literal(v) -> str:
    if isinstance(v, dt.date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


def _empty_partitions(spark: SparkSession, df: DataFrame, path: str, partition_col: str, values) -> None:
    table = _catalog_name("aisle_partitioned")
    nothing = _catalog_name("aisle_nothing")
    data_cols = [f for f in df.schema.fields if f.name != partition_col]
    part_type = df.schema[partition_col].dataType.simpleString()
    cols_sql = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    spark.sql(f"CREATE TABLE {table} ({cols_sql}, `{partition_col}` {part_type}) USING parquet "
              f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        df.select([F.col(f.name) for f in data_cols]).limit(0).createOrReplaceTempView(nothing)
        names = ", ".join(f"`{f.name}`" for f in data_cols)
        for v in values:
            spark.sql(f"INSERT OVERWRITE {table} PARTITION (`{partition_col}` = {_literal(v)}) "
                      f"SELECT {names} FROM {nothing}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(nothing)
