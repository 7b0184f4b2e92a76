"""Declared schemas of the raw sales sources and a reader that binds by name.

Every source is read with its declared column types, matched by column name:
extra columns are ignored, and a missing declared column fails the read, so a
reordered or widened export never shifts values into the wrong column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               StringType, StructField, StructType, TimestampType)

MONEY = DecimalType(18, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "stores": _schema(
        ("store_id", StringType()), ("store_name", StringType()), ("country", StringType()),
        ("city", StringType()), ("format", StringType()), ("size_sqm", IntegerType()),
        ("opening_date", DateType()), ("region", StringType())),
    "products": _schema(
        ("item_id", StringType()), ("item_name", StringType()), ("brand", StringType()),
        ("vendor_id", StringType()), ("category", StringType()), ("department", StringType()),
        ("cost", MONEY)),
    "vendor_master": _schema(
        ("vendor_id", StringType()), ("vendor_name", StringType()), ("country", StringType()),
        ("tier", StringType()), ("is_shared_catalog", BooleanType())),
    "store_promotions": _schema(
        ("store_id", StringType()), ("promo_name", StringType()), ("variant", StringType()),
        ("promo_type", StringType()), ("start_date", DateType()), ("end_date", DateType())),
    "tx_headers": _schema(
        ("transaction_id", StringType()), ("customer_id", StringType()),
        ("transaction_date", DateType()), ("store_id", StringType()), ("total_amount", MONEY),
        ("payment_method", StringType()), ("loyalty_card", BooleanType()), ("status", StringType())),
    "tx_lines": _schema(
        ("transaction_id", StringType()), ("item_id", StringType()), ("quantity", IntegerType()),
        ("unit_price", MONEY), ("was_on_promo", BooleanType()), ("line_number", IntegerType())),
    "pos_feed": _schema(
        ("transaction_id", StringType()), ("store_id", StringType()), ("customer_id", StringType()),
        ("event_ts", TimestampType()), ("total_amount", MONEY), ("payment_method", StringType()),
        ("loyalty_card", BooleanType()), ("status", StringType()),
        ("load_timestamp", TimestampType()), ("source_file", StringType())),
    "pos_feed_lines": _schema(
        ("transaction_id", StringType()), ("line_number", IntegerType()), ("item_id", StringType()),
        ("quantity", IntegerType()), ("unit_price", MONEY), ("was_on_promo", BooleanType()),
        ("load_timestamp", TimestampType()), ("source_file", StringType())),
}

# The six sources of the sales history, in load order.
SALES_SOURCES = ("stores", "products", "vendor_master", "store_promotions",
                 "tx_headers", "tx_lines")

# Natural key of each sales source, used by the load report.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "stores": ("store_id",),
    "products": ("item_id",),
    "vendor_master": ("vendor_id",),
    "store_promotions": ("store_id", "variant"),
    "tx_headers": ("transaction_id",),
    "tx_lines": ("transaction_id", "line_number"),
}


class MissingColumnError(ValueError):
    """A source lacks a declared column."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` by name and cast them to type."""
    schema = SCHEMAS[table]
    have = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise MissingColumnError(f"{table}: missing declared columns {missing}")
    return df.select([F.col(f"`{have[f.name.lower()]}`").cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def read_stored(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one source with all the columns it is stored with, undeclared ones too."""
    if fmt == "parquet":
        return spark.read.parquet(f"{folder}/{table}.parquet")
    if fmt == "csv":
        return (spark.read.option("header", True).option("inferSchema", False)
                .option("encoding", "UTF-8").csv(f"{folder}/{table}.csv"))
    raise ValueError(f"unknown format {fmt!r}")


def read_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one source from ``folder`` as a typed DataFrame.

    Parquet is read from ``<folder>/<table>.parquet``. CSV is read from
    ``<folder>/<table>.csv`` (a file or a folder of parts) with a header row;
    every CSV column is read as text and cast by name, because an explicit CSV
    schema would bind by position.
    """
    return conform(read_stored(spark, folder, table, fmt), table)


def read_tables(spark: SparkSession, folder: str, tables=SALES_SOURCES,
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several sources into a name -> DataFrame mapping."""
    return {t: read_table(spark, folder, t, fmt) for t in tables}
