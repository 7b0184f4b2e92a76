"""Star schema against its plain-SQL statements on DuckDB, laws of the fact, and partition rewrites."""

import datetime as dt
from decimal import Decimal

import pytest
from aisle.session import run_dir
from aisle.sources.sinks import write_partitioned


def test_partition_rewrite_leaves_no_stale_rows(spark):
    path = run_dir(spark, "rewrite") + "/t"
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    df = spark.createDataFrame([(1, d1), (2, d2), (3, d3)], "x int, transaction_date date")
    write_partitioned(df, path)
    write_partitioned(df, path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 2, 3]
    # Sale 2 moves from d2 to d3: d2 and d3 are rewritten and d2 ends up empty.
    moved = spark.createDataFrame([(2, d3), (3, d3)], "x int, transaction_date date")
    write_partitioned(moved, path, replace_values=[d2, d3])
    got = sorted((r.x, r.transaction_date) for r in spark.read.parquet(path).collect())
    assert got == [(1, d1), (2, d3), (3, d3)]
