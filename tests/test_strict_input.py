"""Text that only starts like a valid value is rejected; all records are made up."""

from __future__ import annotations

from tillroll.operators.ingest import type_lines
from tillroll.sources.messages import parse_messages

EVENT = ('{"InvoiceNo":"1","InvoiceDate":0,"CustomerID":"2","Country":"Norway",'
         '"OrderList":[{"StockCode":"3","Description":"x","Quantity":1,"UnitPrice":1.5}]}')


def test_only_a_single_json_value_is_well_formed(spark):
    values = [EVENT, f" {EVENT}\n", f"{EVENT} more", f"{EVENT}}}", f"{EVENT}{EVENT}",
              f"{EVENT},{EVENT}", f"{EVENT}]}}", "", None]
    rows = parse_messages(spark.createDataFrame([(v, i) for i, v in enumerate(values)],
                                                "value string, offset long"))
    assert [r.offset for r in rows.filter("Reason IS NULL").orderBy("offset").collect()] == [0, 1]


def test_numbers_end_where_the_text_ends(spark):
    rows = [("5", "1.25"), ("5\n", "1.25"), ("5", "1.25\n")]
    raw = spark.createDataFrame(
        [("1", "2", "x", q, "2024-01-02 03:04:05", p, "7", "Norway", 1) for q, p in rows],
        "InvoiceNo string, StockCode string, Description string, Quantity string, "
        "InvoiceDate string, UnitPrice string, CustomerID string, Country string, LineNo int")
    assert [r.RejectReason for r in type_lines(raw).collect()] == [None, "Quantity", "UnitPrice"]
