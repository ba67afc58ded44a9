"""Topic records: decoding with quarantine, framed publishing, bronze landing."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillroll.operators import ingest
from tillroll.plans import catalog
from tillroll.plans import ingest as ingest_jobs
from tillroll.session import run_dir
from tillroll.sources import messages as msg
from tillroll.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA, MESSAGE_SCHEMA

GOOD = ('{"InvoiceNo":"1","InvoiceDate":1704067200000,"CustomerID":"nan","Country":"UK",'
        '"OrderList":[{"StockCode":"A","Description":"x","Quantity":2,"UnitPrice":1.5},'
        '{"StockCode":"B","Quantity":-1,"UnitPrice":3}]}')
# Made-up malformed payloads, one per rule.
BAD = {
    "truncated": GOOD[:-5],
    "date as text": GOOD.replace("1704067200000", '"1704067200000"'),
    "date as float": GOOD.replace("1704067200000", "1.7e12"),
    "no country": GOOD.replace('"Country":"UK",', ""),
    "null invoice": GOOD.replace('"InvoiceNo":"1"', '"InvoiceNo":null'),
    "quantity too big": GOOD.replace('"Quantity":2', '"Quantity":3000000000'),
    "quantity float": GOOD.replace('"Quantity":2', '"Quantity":2.5'),
    "price as text": GOOD.replace('"UnitPrice":1.5', '"UnitPrice":"1.5"'),
    "null code": GOOD.replace('"StockCode":"A"', '"StockCode":null'),
    "list as text": GOOD.replace(GOOD[GOOD.index("["):-1], '"none"'),
    "not json": "hello",
    "closes a wrapper early": GOOD + '],"end":1} junk',
    "closes the other wrapper": GOOD + ',"end":1} junk',
    "two values": GOOD + "," + GOOD,
    "text after the value": GOOD + " x",
    "date beyond 64 bits of microseconds": GOOD.replace("1704067200000", "9223372036854775000"),
    "date after the year 9999": GOOD.replace("1704067200000", "253402300800000"),
}


def _records(spark, values):
    rows = [("k", v, "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_and_quarantine(spark):
    values = [GOOD] + list(BAD.values())
    parsed = msg.parse_messages(_records(spark, values))
    good = msg.decoded_events(parsed).collect()
    bad = msg.quarantined(parsed).collect()
    assert len(good) == 1 and len(bad) == len(BAD)
    e = good[0]
    assert e.InvoiceDate == dt.datetime(2024, 1, 1) and e.CustomerID == "nan"
    assert [(i.StockCode, i.Description, i.Quantity) for i in e.OrderList] == [("A", "x", 2), ("B", None, -1)]
    assert sorted(r.offset for r in bad) == list(range(1, len(values)))
    assert all(r.Reason for r in bad)


def test_every_record_lands_once(spark, odd_dir):
    records = spark.read.parquet(os.path.join(odd_dir, "event_messages.parquet"))
    parsed = msg.parse_messages(records)
    assert msg.decoded_events(parsed).count() + msg.quarantined(parsed).count() == records.count()


def test_published_value_is_framed(spark):
    # A made-up event with missing values, an accent and a large negative price.
    items = [("85123A", None, 6, 2.55), ("POST", "CAF\u00c9 \"SET\"", -1, -11000.5)]
    rows = [("C536379", dt.datetime(2024, 1, 1, 0, 0, 1), None, "United Kingdom", items),
            ("1", dt.datetime(1969, 12, 31), "", "UK", [])]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    published = msg.publish_events(events, schema_id=258)
    assert {bytes(r.value)[:6] for r in published.collect()} == {b"\x00\x00\x00\x01\x02{"}
    back = msg.read_published(published)
    assert sorted(back.collect(), key=str) == sorted(events.collect(), key=str)


def test_publish_then_read_back(spark, small_dir):
    events = ingest.assemble_invoices(ingest.validate_lines(catalog.lines(spark, small_dir)))
    published = msg.publish_events(events)
    assert published.select("key").distinct().count() == events.count()
    back = msg.read_published(published)
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_land_bronze_idempotent_and_partitioned(spark, small_dir):
    records = spark.read.parquet(os.path.join(small_dir, "event_messages.parquet"))
    root = run_dir(spark, "test-land")
    first = ingest_jobs.land_bronze(spark, records, root).collect()
    second = ingest_jobs.land_bronze(spark, records, root)
    assert second.exceptAll(spark.createDataFrame(first, second.schema)).count() == 0
    assert second.count() == len(first)
    distinct = records.dropDuplicates(["key", "value"])
    assert len(first) == msg.decode_messages(distinct).count()
    assert all(r.year == r.InvoiceDate.year for r in first)
    path = root.replace("file:", "") + "/bronze"
    files = glob.glob(f"{path}/year=*/*.parquet")
    assert files and max(pq.ParquetFile(f).metadata.num_rows for f in files) <= 3000


def test_workbook_to_bronze_equals_assembly(spark, small_dir):
    bronze = catalog.workbook_to_bronze(spark, small_dir)
    events = catalog.assemble_invoice_events(spark, small_dir)
    expected = events.withColumn("year", F.year("InvoiceDate"))
    assert bronze.exceptAll(expected).count() == 0 and expected.exceptAll(bronze).count() == 0


def test_avro_files_keep_every_event(spark, odd_dir):
    events = spark.read.parquet(os.path.join(odd_dir, "invoice_events.parquet"))
    stored = catalog.bronze_avro_files(spark, odd_dir)
    assert all(f.endswith(".avro") for f in stored.inputFiles())
    assert stored.filter("year IS DISTINCT FROM year(InvoiceDate)").isEmpty()
    back = stored.select(*EVENT_COLUMNS)
    assert back.exceptAll(events).isEmpty() and events.exceptAll(back).isEmpty()
    assert catalog.bronze_avro_files(spark, odd_dir).count() == events.count()
