"""A twelve-line fixture that pins the business rules end to end."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators import ingest, warehouse
from tillroll.operators.reports import sales

# Made-up invoice lines covering mixed-case codes, missing descriptions and
# customers, a zero price, a cancellation, an adjustment, special codes, a
# year boundary and an invoice interrupted by another (500006).
EDGE_LINES = """\
500001,85123A,HEART HOLDER,6,2010-12-01 08:26:00,2.55,17850,United Kingdom,1
500001,71053,LANTERN,2,2010-12-01 08:26:00,3.39,17850,United Kingdom,2
500002,85123a,,4,2010-12-01 09:00:00,2.55,,United Kingdom,1
500002,POST,POSTAGE,1,2010-12-01 09:00:00,18.00,,United Kingdom,2
500003,22139,,56,2010-12-02 10:00:00,0,13047,United Kingdom,1
C500004,71053,LANTERN,-1,2010-12-03 11:00:00,3.39,17850,United Kingdom,1
C500004,D,Discount,-1,2010-12-03 11:00:00,5.00,17850,United Kingdom,2
A500005,B,Adjustment,1,2010-12-04 12:00:00,-11000.00,,United Kingdom,1
500006,DCGS0003,ASHTRAY,2,2011-01-04 10:00:00,2.50,12583,France,1
500007,gift_0001_20,VOUCHER,1,2011-01-04 10:00:00,20.00,12662,France,1
500006,15056BL,PARASOL,3,2011-01-04 10:01:00,5.95,12583,France,2
500008,71053,LANTERN,10,2011-02-01 09:00:00,3.39,12662,Germany,1
"""


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for line in EDGE_LINES.strip().splitlines():
        f = line.split(",")
        rows.append(tuple(v if v != "" else None for v in f[:8]) + (int(f[8]),))
    return spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Description string, "
                                       "Quantity string, InvoiceDate string, UnitPrice string, "
                                       "CustomerID string, Country string, LineNo int")


@pytest.fixture(scope="module")
def events(raw):
    return ingest.assemble_invoices(ingest.validate_lines(raw))


def test_counts(events):
    star = warehouse.build_star(events)
    assert events.count() == 8
    assert star["dim_product"].count() == 7
    assert star["dim_customer"].count() == 5
    assert star["fact_order"].count() == 6
    assert star["fact_cancellation"].count() == 1
    assert star["fact_order_detail"].count() == 10


def test_runs(raw):
    runs = ingest.invoice_runs(ingest.validate_lines(raw))
    assert runs.count() == 9
    split = runs.filter("InvoiceNo = '500006'").orderBy("RunNo").collect()
    assert [r.RunNo for r in split] == [1, 2]


def test_sales_summary(events):
    got = sales.sales_summary(warehouse.ledger_from_events(events)).orderBy("Year", "Month").collect()
    assert [tuple(r) for r in got] == [
        ("United Kingdom", 2010, 12, 50.28, 2, 25.14, 2),
        ("France", 2011, 1, 42.85, 2, 21.43, 2),
        ("Germany", 2011, 2, 33.9, 1, 33.9, 1),
    ]


def test_product_dimension(events):
    prod = {r.StockCode: r for r in warehouse.dim_product(events).collect()}
    assert prod["85123A"].Description == "HEART HOLDER"
    assert prod["POST"].IsSpecial and not prod["DCGS0003"].IsSpecial
    assert prod["15056BL"].ProductVersion == "BL"
    assert "22139" not in prod and "B" not in prod


def test_assembled_header_and_items(events):
    e = events.filter("InvoiceNo = '500006'").first()
    assert e.InvoiceDate == dt.datetime(2011, 1, 4, 10, 0)
    assert [i.StockCode for i in e.OrderList] == ["DCGS0003", "15056BL"]
    unknown = events.filter("InvoiceNo = '500002'").first()
    assert unknown.CustomerID is None
    assert unknown.OrderList[0].UnitPrice == pytest.approx(2.55)
