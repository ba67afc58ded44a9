"""The repeat-purchase model: quality, no look into the future, and features by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from duckdb_check import data_dir
from pyspark.sql import functions as F

from tillroll.operators import retention
from tillroll.plans import catalog

DATE = dt.datetime(2025, 9, 1)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_beats_the_overall_share(spark, size):
    rows = catalog.repeat_purchase_model(spark, data_dir(size)).collect()
    share = sum(r.Reordered for r in rows) / len(rows)
    assert len({r.CustomerId for r in rows}) == len(rows) and all(0 <= r.Probability <= 1 for r in rows)
    error = sum((r.Probability - r.Reordered) ** 2 for r in rows) / len(rows)
    assert error <= share * (1 - share)


def test_later_rows_change_no_prediction(spark, small_dir):
    ledger = catalog.ledger_of(spark, small_dir)
    past = ledger.filter(F.col("InvoiceDate") < F.lit(str(DATE)).cast("timestamp"))
    with_future = {r.CustomerId: r.Probability for r in retention.repeat_purchase(ledger, DATE).collect()}
    without = retention.repeat_purchase(past, DATE).collect()
    assert {r.CustomerId for r in without} == set(with_future) and not any(r.Reordered for r in without)
    assert all(r.Probability == pytest.approx(with_future[r.CustomerId], abs=1e-6) for r in without)


def test_examples_by_hand(spark):
    # Made-up invoices: (customer, date, value, is an order).
    rows = [("a", dt.datetime(2025, 6, 1), 10.0, True), ("a", dt.datetime(2025, 8, 22), 20.0, True),
            ("a", dt.datetime(2025, 8, 30), -5.0, False), ("a", dt.datetime(2025, 11, 30, 23), 1.0, True),
            ("b", dt.datetime(2025, 8, 1), 1.0, True), ("b", dt.datetime(2025, 12, 1), 1.0, True),
            ("b", dt.datetime(2025, 9, 2), -1.0, False), ("c", dt.datetime(2025, 9, 1), 1.0, True)]
    history = spark.createDataFrame(rows, "CustomerId string, InvoiceDate timestamp, Value double, IsOrder boolean")
    found = {r.CustomerId: r for r in retention.examples(history, [DATE]).collect()}
    assert {k: r.Reordered for k, r in found.items()} == {"a": True, "b": False}
    a = found["a"]
    assert [round(math.expm1(a[k]), 6) for k in ("recency", "tenure", "spend", "returns", "orders30", "orders365")] == [
        10, 92, 30, 1, 1, 2]


def test_nobody_to_predict(spark, small_dir):
    ledger = catalog.ledger_of(spark, small_dir)
    assert retention.repeat_purchase(ledger.limit(0), DATE).count() == 0
