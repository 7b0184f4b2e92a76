"""Exact rounding helpers against Python's decimal rounding, half away from zero."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from aisle.functions import numbered_key, round_div, round_div_int, surrogate_key, week_start


def _expected(num: Decimal, den: Decimal, digits: int, factor: int = 1):
    if den == 0:
        return None
    q = num / den * factor
    return float(q.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_round_div_matches_decimal(spark):
    rng = random.Random(7)
    pairs = [(1, 8), (-1, 8), (5, 2), (-5, 2), (1, 3), (2, 3), (0, 5), (7, 0), (10005, 1000)]
    pairs += [(rng.randint(-10**9, 10**9), rng.randint(-1000, 1000)) for _ in range(300)]
    pairs += [(10**17 + 5, 10), (-(10**17) - 5, 10)]
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n long, d long")
    got = df.select("n", "d", round_div("n", "d", 2).alias("a"), round_div("n", "d", 1, factor=100).alias("b"),
                    round_div_int("n", "d", 2).alias("c"), round_div_int("n", "d", 2, num_scale=2).alias("e")
                    ).collect()
    for r in got:
        n, d = Decimal(r.n), Decimal(r.d)
        assert r.a == _expected(n, d, 2)
        assert r.b == _expected(n, d, 1, 100)
        assert r.c == _expected(n, d, 2)
        assert r.e == _expected(n / 100, d, 2)


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame([("2024-01-07",), ("2024-01-08",), ("2025-06-30",)], "d string")
    got = [r.w.isoformat() for r in df.select(week_start(F.to_date("d")).alias("w")).collect()]
    assert got == ["2024-01-01", "2024-01-08", "2025-06-30"]


def test_surrogate_key_is_stable_and_not_negative(spark):
    df = spark.createDataFrame([("A",), ("B",), (None,)], "k string")
    keys = [r.key for r in df.select(surrogate_key("k").alias("key")).collect()]
    again = [r.key for r in df.select(surrogate_key("k").alias("key")).collect()]
    assert keys == again and len(set(keys)) == 3 and all(k >= 0 for k in keys)


def test_numbered_keys_keep_apart_ids_of_any_form(spark):
    ids = ["CUST_00000001", "CUST_00000002", "CUST_1", "CUST_000000001", "cust_00000001", "CUST_00000001 ", "x"]
    df = spark.createDataFrame([(i,) for i in ids], "k string")
    keys = [r[0] for r in df.select(numbered_key("k", "CUST_", 8)).collect()]
    assert keys[:2] == [1, 2] and len(set(keys)) == len(ids) and min(keys[2:]) >= 2**60
