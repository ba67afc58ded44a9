"""The silver star: rebuilds, increments, integrity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.operators import warehouse
from tillroll.plans import catalog, silver
from tillroll.session import run_dir
from tillroll.sources.schemas import STAR_TABLES


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_rerun_is_identical(spark, odd_dir):
    events = catalog.events(spark, odd_dir)
    root = run_dir(spark, "test-silver")
    counts = {r.TableName: r.Rows for r in silver.build_silver_star(spark, events, root).collect()}
    first = {t: silver.load_star(spark, root)[t].collect() for t in STAR_TABLES}
    again = {r.TableName: r.Rows for r in silver.build_silver_star(spark, events, root).collect()}
    assert counts == again and set(counts) == set(STAR_TABLES)
    star = silver.load_star(spark, root)
    for t in STAR_TABLES:
        assert _same(star[t], spark.createDataFrame(first[t], star[t].schema))
    report = {r.Check: r.Violations for r in warehouse.integrity_report(star).collect()}
    assert len(report) == 9 and all(v == 0 for v in report.values())


def test_increment_equals_rebuild_and_is_idempotent(spark, odd_dir):
    events = catalog.events(spark, odd_dir)
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp")
    before, after = events.filter(F.col("InvoiceDate") < cut), events.filter(F.col("InvoiceDate") >= cut)
    root, full = run_dir(spark, "test-upsert"), run_dir(spark, "test-full")
    silver.build_silver_star(spark, before, root)
    silver.upsert_star_increment(spark, root, before, after)
    silver.build_silver_star(spark, events, full)
    merged, rebuilt = silver.load_star(spark, root), silver.load_star(spark, full)
    for t in STAR_TABLES:
        assert _same(merged[t], rebuilt[t]), t
    silver.upsert_star_increment(spark, root, events, after)
    again = silver.load_star(spark, root)
    for t in STAR_TABLES:
        assert _same(again[t], rebuilt[t]), t


def test_detail_keys_match_headers(spark, small_dir):
    star = warehouse.build_star(catalog.events(spark, small_dir))
    det = warehouse.fact_order_detail(catalog.events(spark, small_dir))
    hdr = star["fact_order"].unionByName(star["fact_cancellation"])
    joined = det.join(hdr.select("DimOrderKey", F.col("InvoiceNo").alias("h")), "DimOrderKey")
    assert joined.count() == det.count()
    assert joined.filter(F.col("h") != F.col("InvoiceNo")).count() == 0


def test_integrity_report_sees_32_bit_collisions(spark):
    # Two made-up order numbers that share a 32-bit hash key.
    t = dt.datetime(2024, 1, 1)
    rows = [(n, t, "1", "UK", [("A", "x", 1, 1.0)]) for n in ("161656", "355334")]
    schema = ("InvoiceNo string, InvoiceDate timestamp, CustomerID string, Country string, "
              "OrderList array<struct<StockCode:string,Description:string,Quantity:int,UnitPrice:float>>")
    star = warehouse.build_star(spark.createDataFrame(rows, schema))
    assert {r.Check: r.Violations for r in warehouse.integrity_report(star).collect()}[
        "order_key_collision"] == 0
    narrow = star["fact_order"].withColumn(
        "DimOrderKey", rules.hash32_key("Order", "InvoiceNo", F.lit("Kafka")))
    star32 = {**star, "fact_order": narrow,
              "fact_order_detail": star["fact_order_detail"].limit(0)}
    report = {r.Check: r.Violations for r in warehouse.integrity_report(star32).collect()}
    assert report["order_key_collision"] == 1 and report["duplicate_order_key"] == 1
