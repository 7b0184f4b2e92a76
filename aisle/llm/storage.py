"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.session import run_dir


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables written by this process


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This computes ``df`` once, cuts its lineage, and survives lost executors.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table made by ``stored`` once nothing will read it any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """Store ``df`` with a new column that tells its rows apart, and that column's name.

    Stored, the numbers stay the same however often the table is read.
    """
    row = "row"
    while row in {c.lower() for c in df.columns}:
        row += "_"
    return stored(df.withColumn(row, F.monotonically_increasing_id()), "numbered"), row
