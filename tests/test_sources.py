"""Typed source reading: columns bound by name from CSV and Parquet, extra columns ignored."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from aisle.sources.tables import MissingColumnError, read_table


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_binds_by_name_and_ignores_extra_columns(spark):
    folder = tempfile.mkdtemp(prefix="aisle-csv-")
    # Made-up export with reordered columns, an extra column and a blank customer id.
    _write(f"{folder}/tx_headers.csv",
           "store_id,transaction_id,extra,total_amount,customer_id,transaction_date,loyalty_card,status,payment_method\n"
           "TIENDA_001,TX_1,x,12.50,,2024-05-01,false,COMPLETED,EFECTIVO\n"
           "TIENDA_002,TX_2,y,7.05,CUST_00000009,2024-05-02,true,COMPLETED,TARJETA\n")
    rows = {r.transaction_id: r for r in read_table(spark, folder, "tx_headers", fmt="csv").collect()}
    assert rows["TX_1"].store_id == "TIENDA_001" and rows["TX_1"].total_amount == Decimal("12.50")
    assert rows["TX_2"].transaction_date == dt.date(2024, 5, 2) and rows["TX_2"].loyalty_card is True
    assert rows["TX_1"].customer_id is None


def test_missing_declared_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="aisle-csv-")
    _write(f"{folder}/stores.csv", "store_id,store_name\nTIENDA_001,A\n")
    with pytest.raises(MissingColumnError):
        read_table(spark, folder, "stores", fmt="csv")
