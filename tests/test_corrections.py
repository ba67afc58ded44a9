"""Corrections of invoices whose lines arrive in several deliveries; all lines are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tillroll.operators.ingest import assemble_invoices
from tillroll.session import run_dir
from tillroll.sources.schemas import EVENT_COLUMNS, LINE_SCHEMA
from tillroll.streaming import corrections
from tillroll.streaming.corrections import assemble_delivery, read_versions


def lines(seed: int, invoices: list[str]) -> list[tuple]:
    rng = random.Random(seed)
    return [(i, rng.choice("AB"), None, rng.randint(1, 5), dt.datetime(2024, 1, rng.randint(1, 28)),
             Decimal("1.25"), rng.choice(["7", None]), "UK", rng.randint(1, 3))
            for i in invoices for _ in range(rng.randint(1, 4))]


def deliver(spark, root, rows, files=3):
    spark.createDataFrame(rows, LINE_SCHEMA).repartition(files).write.mode("append").parquet(f"{root}/source")
    return assemble_delivery(spark, f"{root}/source", root)


def by_key(df):
    return {(r.InvoiceNo, r.Version): (r.InvoiceDate, r.CustomerID, r.Country, r.OrderList) for r in df.collect()}


def expected(spark, rows):
    return {r.InvoiceNo: (r.InvoiceDate, r.CustomerID, r.Country, r.OrderList)
            for r in assemble_invoices(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}


def test_each_delivery_corrects_the_invoices_it_touches(spark):
    root = run_dir(spark, "test-corrections")
    deliveries = [lines(1, ["1", "2", "3", "C4"]), lines(2, ["2", "5"]), lines(3, ["2", "C4"])]
    so_far, want, versions = [], {}, {}
    for rows in deliveries:
        found = deliver(spark, root, rows)
        so_far += rows
        whole = expected(spark, so_far)
        for invoice in {row[0] for row in rows}:
            versions[invoice] = versions.get(invoice, 0) + 1
            want[invoice, versions[invoice]] = whole[invoice]
        assert found.columns == ["InvoiceNo", "Version", *EVENT_COLUMNS[1:]]
        assert by_key(found) == want and found.count() == len(want)
    # No new lines: a restart emits nothing.
    assert by_key(assemble_delivery(spark, f"{root}/source", root)) == want


def test_stop_before_the_emission_is_complete(spark, monkeypatch):
    root = run_dir(spark, "test-corrections-stop")
    first = lines(4, ["1", "2"])
    deliver(spark, root, first)
    numbers = corrections._numbers

    def stopped(session, folder):
        if folder.endswith("/lines"):
            raise RuntimeError("stopped")
        return numbers(session, folder)

    monkeypatch.setattr(corrections, "_numbers", stopped)
    late = lines(5, ["2", "3"])
    with pytest.raises(RuntimeError, match="stopped"):
        deliver(spark, root, late)
    monkeypatch.undo()
    assert set(by_key(read_versions(spark, root))) == {("1", 1), ("2", 1)}
    # An emission that was written but not noted as complete is replaced.
    spark.range(1).selectExpr("'9' AS InvoiceNo", "1 AS Version", "0 AS bucket").write.partitionBy(
        "bucket").parquet(f"{root}/events/emission=2")
    found = by_key(assemble_delivery(spark, f"{root}/source", root))
    assert set(found) == {("1", 1), ("2", 1), ("2", 2), ("3", 1)}
    assert found["2", 2] == expected(spark, first + late)["2"]
