"""Hot keys: one invoice or one customer holding a large share of all rows."""

from __future__ import annotations

import datetime as dt

from tillroll.operators import warehouse
from tillroll.sources.schemas import EVENT_SCHEMA


def _hot_events(spark):
    # Made-up data: invoice 999 has 300 distinct events, each landed three
    # times; a few small invoices surround it.
    t0 = dt.datetime(2024, 6, 1, 9, 0)
    rows = []
    for i in range(300):
        ev = ("999", t0 + dt.timedelta(minutes=i % 7), "10550", "UK",
              [(f"{10000 + i}", None, 1 + i % 5, 1.25), ("POST", "POSTAGE", 1, 3.0)])
        rows += [ev, ev, ev]
    for n in range(5):
        rows.append((f"{n}", t0 + dt.timedelta(days=n), f"{12000 + n}", "FR", [("20000", "x", 2, 2.0)]))
    rows.append(("C5", t0, "10550", "UK", [("10001", None, -1, 1.25)]))
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_salted_ledger_equals_star_ledger(spark):
    ev = _hot_events(spark)
    via_star = warehouse.ledger(warehouse.build_star(ev))
    for salts in (1, 8):
        assert _same(warehouse.ledger_from_events(ev, salts), via_star)
    assert via_star.filter("InvoiceNo = '999'").count() == 600
