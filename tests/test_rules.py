"""Business rules, surrogate keys and exact rounding."""

from __future__ import annotations

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import money, rules

STOCK_CODE_VECTORS = [
    ("71053", "71053", None, False),
    ("85123a", "85123", "A", False),
    ("15056BL", "15056", "BL", False),
    ("123456", "12345", "6", False),
    ("123", "123", None, False),
    ("12.34X", "12.34", "X", False),
    ("1234A", "1234A", None, True),
    ("POST", "POST", None, True),
    ("DCGS0003", "DCGS0003", None, False),
    ("gift_0001_20", "GIFT_0001_20", None, False),
]


def test_stock_code_parts(spark):
    df = spark.createDataFrame([(c,) for c, *_ in STOCK_CODE_VECTORS], "StockCode string")
    parts = rules.stock_code_columns("StockCode")
    got = df.select("StockCode", parts["ProductModel"], parts["ProductVersion"],
                    parts["IsSpecial"]).collect()
    assert [tuple(r)[1:] for r in got] == [v[1:] for v in STOCK_CODE_VECTORS]


def test_customer_normalization(spark):
    values = [None, "", "   ", "nan", "NaN", " nan ", "\tNAN", "17850", " 17850", "abc"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(rules.normalize_customer("c")).collect()]
    assert got == ["Unknown"] * 7 + ["17850", " 17850", "abc"]


def test_invoice_kinds(spark):
    df = spark.createDataFrame([("536365",), ("C536379",), ("A563185",), ("c1",), ("a1",)], "n string")
    got = df.select(rules.order_type("n"), rules.is_adjustment("n")).collect()
    assert [tuple(r) for r in got] == [("Order", False), ("Cancellation", False), ("Order", True),
                                       ("Order", False), ("Order", False)]


def test_surrogate_keys_exact_and_distinct(spark):
    # Numbers that collide under a 32-bit hash must get distinct keys.
    naturals = ["161656", "355334", "C536379", "85123A", "0", "00", "ZZZZZZZZZZZZ", "Unknown",
                "gift_0001_20", "12345678901234"]
    df = spark.createDataFrame([(n,) for n in naturals], "n string")
    keys = [r[0] for r in df.select(rules.surrogate_key("Order", "n")).collect()]
    assert len(set(keys)) == len(keys)
    for n, k in zip(naturals, keys):
        if n.isalnum() and n.upper() == n and len(n) <= 12:
            assert k >= 0
        else:
            assert k < 0
    h32 = df.select(rules.hash32_key("Order", "n", F.lit("Kafka"))).collect()
    assert h32[0][0] == h32[1][0] == -1373368801


def _round_half_away(x: decimal.Decimal) -> decimal.Decimal:
    return x.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)),
                min_size=1, max_size=20))
def test_exact_ratio_matches_decimal(spark, pairs):
    rows = [(decimal.Decimal(n) / 1000, d) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(20,3), d long")
    got = [r[0] for r in df.select(money.exact_ratio(F.col("n"), F.col("d"))).collect()]
    for (n, d), g in zip(rows, got):
        if d == 0:
            assert g is None
        else:
            exp = _round_half_away(decimal.Decimal(n) / decimal.Decimal(d))
            with decimal.localcontext() as ctx:
                ctx.prec = 60
                exp = _round_half_away(decimal.Decimal(n) / decimal.Decimal(d))
            assert g == float(exp), (n, d, g, exp)


def test_percent_and_money(spark):
    df = spark.createDataFrame([(decimal.Decimal("1.005"), decimal.Decimal("3"))],
                               "a decimal(12,3), b decimal(12,3)")
    r = df.select(money.money(F.col("a")), money.percent(F.col("a"), F.col("b"))).first()
    assert r[0] == 1.01 and r[1] == 33.5


def test_float_price_reads_shortest_text(spark):
    df = spark.createDataFrame([(2.55,), (38970.01,), (-11000.0,)], "p float")
    got = [r[0] for r in df.select(rules.float_to_money("p")).collect()]
    assert got == [decimal.Decimal("2.550"), decimal.Decimal("38970.010"), decimal.Decimal("-11000.000")]
