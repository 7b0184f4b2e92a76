"""Streaming loads over small made-up landing folders: restart, replay and date moves."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

from aisle.plans import feed_jobs
from aisle.sources.tables import SCHEMAS
from aisle.streaming import first_copies
from tests.conftest import data_dir

UTC = dt.timezone.utc


def _land(spark, folder, name, rows, table):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _head(tid, event, load, status="COMPLETED", total="30.00"):
    return (tid, "S1", None, event, Decimal(total), "X", False, status, load, f"f-{load:%H%M}")


def _line(tid, item, qty, load):
    return (tid, 1, item, qty, Decimal("10.00"), False, load, f"f-{load:%H%M}")


def _hours(spark, work):
    return sorted((r.store_id, r.hour_start.replace(tzinfo=None), r.sales, r.amount)
                  for r in first_copies.summary_table(spark, work, "hourly").collect())


def _rows(spark, name, rows):
    """Feed rows made up for a test; columns not given are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_upsert_fact_gives_the_same_rows_for_any_cut(spark):
    cuts = ("2025-06-01T00:00:00+00:00", "2025-07-15T00:00:00+00:00", "2026-01-01T00:00:00+00:00")
    results = [sorted(map(str, feed_jobs.run_upsert_fact(spark, data_dir("sf0.001"), cut=c).collect())) for c in cuts]
    assert results[0] == results[1] == results[2] and results[0]


def _parquet_files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def _dates_of(files, table):
    return {part[-10:] for f in files if f"/{table}/" in f for part in f.split("/") if part.startswith("transaction_date=")}


def _feed_of(spark, days, shift=0):
    """Made-up sales, three a day; ``shift`` moves their event and load times by hours."""
    heads, lines = [], []
    for day in days:
        for i in range(3):
            at = dt.datetime(2025, 7, day, 10 + i, tzinfo=UTC) + dt.timedelta(hours=shift)
            heads.append(_head(f"TX_{day:06}{i:06}", at, at + dt.timedelta(minutes=5)))
            lines.append(_line(f"TX_{day:06}{i:06}", "A", 1, at + dt.timedelta(minutes=5)))
    return heads, lines


def _stage(spark, work, batch, heads, lines):
    spark.createDataFrame(heads, SCHEMAS["pos_feed"]).write.parquet(f"{work}/staging/pos_feed/batch_id={batch}")
    spark.createDataFrame(lines, SCHEMAS["pos_feed_lines"]).write.parquet(f"{work}/staging/pos_feed_lines/batch_id={batch}")
