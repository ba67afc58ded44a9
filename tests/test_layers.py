"""Finding, describing, replacing and publishing the tables of a layer."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tillroll.operators import profiling, warehouse
from tillroll.operators.reports import sales
from tillroll.plans import accounting, catalog, gold, silver
from tillroll.session import run_dir
from tillroll.sources.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA, STAR_TABLES
from tillroll.sources.storage import read_gold, replace_tables, write_gold
from tillroll.sources.tables import load_layer, read_table


def test_catalog_finds_tables_added_later(spark, odd_dir):
    root = run_dir(spark, "test-catalog")
    silver.build_silver_star(spark, catalog.events(spark, odd_dir), root)
    extra = spark.createDataFrame([(1, None, [1, None], b"a"), (1, "", [1], b"b"), (None, "x ", None, b"a"),
                                   (2, "x", [1], None)], "`a.b` int, t string, l array<int>, b binary")
    extra.write.parquet(f"{root}/silver/extra/v1")
    extra.limit(0).write.parquet(f"{root}/silver/nothing/v1")
    tables = load_layer(spark, root, views=True)
    assert set(tables) == {*STAR_TABLES, "extra", "nothing"}
    found = {(r.TableName, r.ColumnName): tuple(r)[2:] for r in profiling.column_catalog(tables).collect()}
    assert found["extra", "a.b"] == ("int", 4, 1, 2)
    assert found["extra", "t"] == ("string", 4, 1, 3)
    assert found["extra", "l"] == ("array<int>", 4, 1, 2)
    assert found["extra", "b"] == ("binary", 4, 1, 2)
    assert found["nothing", "t"] == ("string", 0, 0, 0)
    for name in STAR_TABLES:
        df = spark.table(name)
        assert {c for t, c in found if t == name} == set(df.columns)
        for column, kind in df.dtypes:
            values = [r[0] for r in df.select(column).collect()]
            there = [v for v in values if v is not None]
            assert found[name, column] == (kind, len(values), len(values) - len(there), len(set(there)))


def test_preview_shows_every_table(spark, small_dir):
    rows = catalog.silver_layer_preview(spark, small_dir).collect()
    assert {r.TableName for r in rows} == set(STAR_TABLES) and len(rows) == 25
    assert all(json.loads(r.Row) for r in rows)


def test_failed_rebuild_leaves_the_old_tables(spark, small_dir):
    root = run_dir(spark, "test-replace")
    old = spark.range(3)
    replace_tables(root, {"silver/a/v1": old, "silver/b/v1": old}, lambda df, path: df.write.parquet(path))
    broken = spark.range(1).select(F.raise_error(F.lit("stopped before the end")).alias("id"))
    with pytest.raises(Exception, match="stopped before the end"):
        replace_tables(root, {"silver/a/v1": spark.range(9), "silver/b/v1": broken},
                       lambda df, path: df.write.parquet(path))
    assert [df.count() for df in load_layer(spark, root).values()] == [3, 3]
    stored = load_layer(spark, root)["a"]
    replace_tables(root, {"silver/a/v1": stored.union(stored)}, lambda df, path: df.write.parquet(path))
    assert {n: df.count() for n, df in load_layer(spark, root).items()} == {"a": 6, "b": 3}


def test_csv_gives_back_every_text(spark):
    # Made-up descriptions with everything that CSV uses for itself.
    texts = ['6" ruler, "large"', "two\nlines", "win\r\nline", " padded ", "back\\slash", '\\"', "", None, "#1", "a,b", "'"]
    df = spark.createDataFrame([(k, t, dt.datetime(2024, 1, 1, 0, 0, 0, 5), 0.1 + k) for k, t in enumerate(texts)],
                               "k int, text string, at timestamp, x double")
    back = write_gold(df.coalesce(1), run_dir(spark, "test-csv"), "test", "texts")
    assert sorted(back.collect()) == sorted(df.collect())


def test_gold_layer_twice_is_the_same(spark, small_dir):
    root = run_dir(spark, "test-gold")
    events = catalog.events(spark, small_dir)
    regions = read_table(spark, small_dir, "country_regions")
    silver.build_silver_star(spark, events, root)
    first = sorted(gold.build_gold_layer(spark, root, regions).collect())
    assert sorted(gold.build_gold_layer(spark, root, regions).collect()) == first and len(first) == 9
    led = warehouse.ledger_from_events(events)
    for name, report in gold.gold_reports(led, regions).items():
        stored = read_gold(report, root, *name)
        if name[1] != "revenue_forecast":  # sums of doubles differ in the last digits
            assert sorted(stored.collect(), key=str) == sorted(report.collect(), key=str), name


def message(number, items, offset, customer="1", when=1704067200000):
    value = json.dumps({"InvoiceNo": number, "InvoiceDate": when, "CustomerID": customer, "Country": "UK",
                        "OrderList": [dict(zip(("StockCode", "Quantity", "UnitPrice"), i)) for i in items]})
    return (number, value, "t", 0, offset, dt.datetime(2024, 1, 1), 0)


def test_every_record_and_item_is_accounted_for(spark):
    # Made-up records; the second order arrives under another key, so its items repeat.
    order = message("1", [("X", 2, 1.5), ("Y", 1, 0)], 0)
    rows = [order, (*order[:4], 1, *order[5:]), ("other", *order[1:4], 2, *order[5:]),
            message("A1", [("B", 1, -11062.06)], 3), message("C1", [("X", -1, 1.5), ("Z", -1, 0.0)], 4),
            message("2", [], 5), ("bad", "{", "t", 0, 6, dt.datetime(2024, 1, 1), 0),
            ("bad", "{", "t", 0, 7, dt.datetime(2024, 1, 1), 0)]
    root = run_dir(spark, "test-account")
    found = accounting.topic_to_gold(spark, spark.createDataFrame(rows, MESSAGE_SCHEMA), root)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == {
        ("record", "malformed"): (2, None), ("record", "retry"): (1, None), ("record", "landed"): (5, None),
        ("item", "repeat"): (2, 3.0), ("item", "adjustment"): (1, -11062.06), ("item", "unpriced"): (2, 0.0),
        ("item", "cancellation"): (1, -1.5), ("item", "order"): (1, 3.0)}


def test_account_matches_the_summary(spark, odd_dir):
    records = read_table(spark, odd_dir, "event_messages")
    root = run_dir(spark, "test-account-odd")
    found = {(r.Level, r.Outcome): r for r in accounting.topic_to_gold(spark, records, root).collect()}
    assert sum(r.Count for (level, _), r in found.items() if level == "record") == records.count()
    summary = sales.sales_summary_from_star(silver.load_star(spark, root))
    stored = read_gold(summary, root, "sales", "fact_sales_summary")
    assert stored.agg(F.sum("TotalRevenue")).first()[0] == pytest.approx(found["item", "order"].Amount, abs=1)


def test_nothing_landed(spark):
    found = accounting.item_outcomes(spark.createDataFrame([], EVENT_SCHEMA))
    assert found.count() == 0
