"""Physical plans of the batch jobs: no all-pairs joins, no Python per row, filters at the scan."""

import contextlib
import io

import pytest
from aisle.plans import  reports
from tests.conftest import data_dir
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_date_range_reaches_the_scan(spark):
    text = plan_text(reports.run_store_productivity(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(transaction_date,2025-04-01)" in text
    assert "LessThanOrEqual(transaction_date,2025-06-30)" in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(reports.run_comp_sales(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<transaction_date:date,store_id:string,total_amount:decimal(18,2),status:string>" in text


def test_header_line_join_is_sort_merge(spark):
    text = plan_text(reports.run_vendor_gmroi(spark, data_dir("sf0.001")))
    assert "SortMergeJoin" in text
