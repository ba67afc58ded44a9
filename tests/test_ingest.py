"""Typing raw lines, assembling events, runs and merged invoices."""

from __future__ import annotations

import collections
import datetime as dt
import os

from pyspark.sql import functions as F

from tillroll.operators import ingest
from tillroll.plans import catalog
from tillroll.plans import ingest as ingest_jobs
from tillroll.session import run_dir

RAW = "InvoiceNo string, StockCode string, Description string, Quantity string, InvoiceDate string, " \
      "UnitPrice string, CustomerID string, Country string, LineNo int"

# Made-up export rows: one good row and one row per kind of bad text.
ODD_ROWS = [
    ("1", "A", None, "3", "2024-01-02 10:00:00", "1.25", None, "UK", 1, None),
    ("1", "A", "d", "x", "2024-01-02 10:00:00", "1.25", "7", "UK", 2, "Quantity"),
    ("1", "A", "d", "1.5", "2024-01-02 10:00:00", "1.25", "7", "UK", 3, "Quantity"),
    ("1", "A", "d", "", "2024-01-02 10:00:00", "1.25", "7", "UK", 4, "Quantity"),
    ("1", "A", "d", "99999999999", "2024-01-02 10:00:00", "1.25", "7", "UK", 5, "Quantity"),
    ("1", "A", "d", "2", "31/12/2024 10:00", "1.25", "7", "UK", 6, "InvoiceDate"),
    ("1", "A", "d", "2", "2025-02-30 10:00:00", "1.25", "7", "UK", 7, "InvoiceDate"),
    ("1", "A", "d", "2", "2025-02-03 10:00", "1.25", "7", "UK", 8, "InvoiceDate"),
    ("1", "A", "d", "2", "2025-02-03 10:00:00", "1,25", "7", "UK", 9, "UnitPrice"),
    ("1", "A", "d", "2", "2025-02-03 10:00:00", "N/A", "7", "UK", 10, "UnitPrice"),
    ("1", "A", "d", "2", "2025-02-03 10:00:00", "2.5.0", "7", "UK", 11, "UnitPrice"),
    ("1", "A", "d", "2", "2025-02-03 10:00:00", "", "7", "UK", 12, "UnitPrice"),
    ("1", "A", "d", "x", "bad", "bad", "7", "UK", 13, "Quantity"),
    ("1", "A", "d", "-4", "2025-02-03 10:00:00", "-0.125", " 7 ", "UK", 14, None),
]


def test_type_lines_reasons(spark):
    raw = spark.createDataFrame([r[:9] for r in ODD_ROWS], RAW)
    typed = ingest.type_lines(raw)
    got = {r.LineNo: r.RejectReason for r in typed.collect()}
    assert got == {r[8]: r[9] for r in ODD_ROWS}
    valid = ingest.valid_lines(typed).orderBy("LineNo").collect()
    assert [r.LineNo for r in valid] == [1, 14]
    assert valid[1].Quantity == -4 and str(valid[1].UnitPrice) == "-0.125"
    assert valid[1].CustomerID == " 7 " and valid[0].Description is None
    assert valid[0].InvoiceDate == dt.datetime(2024, 1, 2, 10, 0)


def test_valid_plus_rejected_is_input(spark, odd_dir):
    raw = catalog.lines(spark, odd_dir)
    folder = run_dir(spark, "test-validate")
    valid = ingest_jobs.type_and_quarantine(raw, f"{folder}/rejects")
    rejects = spark.read.parquet(f"{folder}/rejects")
    assert valid.count() + rejects.count() == raw.count()
    assert rejects.filter(F.col("RejectReason").isNull()).count() == 0
    assert dict(rejects.dtypes)["Quantity"] == "string"
    assert set(rejects.columns) == set(raw.columns) | {"RejectReason"}


def test_assembly_round_trip(spark, odd_dir):
    valid = ingest.validate_lines(catalog.lines(spark, odd_dir))
    events = ingest.assemble_invoices(valid)
    assert events.count() == valid.select("InvoiceNo").distinct().count()
    items = events.select(F.inline("OrderList")).groupBy("StockCode", "Description", "Quantity",
                                                         "UnitPrice").count()
    lines = (valid.select("StockCode", "Description", "Quantity",
                          F.col("UnitPrice").cast("float").alias("UnitPrice"))
             .groupBy("StockCode", "Description", "Quantity", "UnitPrice").count())
    assert items.exceptAll(lines).count() == 0 and lines.exceptAll(items).count() == 0


def _runs_by_replay(rows):
    pairs = sorted({(d, n) for n, d in rows})
    counts = collections.Counter((d, n) for n, d in rows)
    runs, prev, seq = [], None, collections.Counter()
    for d, n in pairs:
        if n != prev:
            seq[n] += 1
            runs.append([n, seq[n], d, d, 0])
        run = runs[-1]
        run[3] = d
        run[4] += counts[(d, n)]
        prev = n
    return sorted(tuple(r) for r in runs)


def test_invoice_runs_match_sequential_replay(spark):
    base = dt.datetime(2024, 3, 1, 23, 58)
    rows = []
    # Made-up interleaved invoices across midnight, with repeated lines.
    for i, inv in enumerate(["B", "A", "B", "B", "C", "A", "A", "C", "B"]):
        t = base + dt.timedelta(minutes=i // 2)
        rows.append((inv, t))
        if i % 3 == 0:
            rows.append((inv, t))
    df = spark.createDataFrame(rows, "InvoiceNo string, InvoiceDate timestamp")
    got = sorted(tuple(r) for r in ingest.invoice_runs(df).collect())
    assert got == _runs_by_replay(rows)


def test_merge_invoice_runs_joins_split_events(spark):
    t0, t1 = dt.datetime(2024, 5, 1, 10, 0), dt.datetime(2024, 5, 1, 10, 1)
    def item(code):
        return (code, None, 1, 1.0)

    rows = [
        ("9", t1, "7", "UK", [item("B")]),
        ("9", t0, None, "UK", [item("A"), item("A")]),
        ("9", t0, None, "UK", [item("A"), item("A")]),
        ("8", t0, "nan", "FR", []),
    ]
    schema = ("InvoiceNo string, InvoiceDate timestamp, CustomerID string, Country string, "
              "OrderList array<struct<StockCode:string,Description:string,Quantity:int,UnitPrice:float>>")
    merged = {r.InvoiceNo: r for r in ingest.merge_invoice_runs(spark.createDataFrame(rows, schema)).collect()}
    assert merged["9"].EventCount == 2 and merged["9"].InvoiceDate == t0
    assert merged["9"].CustomerID is None
    assert [i.StockCode for i in merged["9"].OrderList] == ["A", "A", "B"]
    assert merged["8"].OrderList == [] and merged["8"].EventCount == 1


def test_catalog_reads_only_given_folder(spark, small_dir):
    assert os.path.isdir(small_dir)
    assert catalog.merge_invoice_runs(spark, small_dir).count() == \
        catalog.events(spark, small_dir).select("InvoiceNo").distinct().count()
