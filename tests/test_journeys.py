"""Patterns of successive orders against a count of all of them by plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from duckdb_check import data_dir

from tillroll.operators.reports import journeys
from tillroll.plans import catalog

SCHEMA = "OrderType string, CustomerId string, InvoiceDate timestamp, StockCode string"


def expected(rows, support):
    """All patterns, by trying every product set at every basket."""
    baskets = defaultdict(set)
    for kind, customer, date, code in rows:
        if kind == "Order" and customer != "Unknown":
            baskets[customer, date] |= {code} - {None}
    keys, counts = sorted(baskets), defaultdict(list)
    sets = {k: [s for n in range(1, len(v) + 1) for s in itertools.combinations(sorted(v), n)]
            for k, v in baskets.items()}
    frequent = {()}
    for length in range(1, len(keys) + 1):
        now = defaultdict(list)
        for at, (customer, _) in enumerate(keys[:len(keys) - length + 1]):
            if keys[at + length - 1][0] != customer:
                continue
            for pattern in itertools.product(*(sets[k] for k in keys[at:at + length])):
                if pattern[:-1] in frequent or length == 1:
                    now[pattern].append(customer)
        frequent = {p for p, c in now.items() if len(c) * 100 >= round(support * 100) * len(keys)}
        if not frequent:
            break
        counts.update({p: (len(now[p]), len(set(now[p]))) for p in frequent if length > 1})
    return dict(counts), len(keys)


def found(ledger, support):
    rows = journeys.next_order_patterns(ledger, support).collect()
    out = {tuple(map(tuple, r.Pattern)): (r.Baskets, r.Customers) for r in rows}
    assert len(out) == len(rows)
    return out, rows


@pytest.mark.parametrize("seed, support", [(1, 0.05), (2, 0.1), (3, 0.03)])
def test_all_patterns(spark, seed, support):
    # Made-up orders; one customer has a third of them, some codes are missing.
    draw = random.Random(seed)
    rows = [(draw.choice(["Order"] * 9 + ["Cancellation"]), draw.choice(["a", "a", "b", "c", "d", "Unknown"]),
             dt.datetime(2025, 1, draw.randint(1, 25)), draw.choice(["A", "B", "C", "D", "a", None]))
            for _ in range(160)]
    got, raw = found(spark.createDataFrame(rows, SCHEMA), support)
    want, n = expected(rows, support)
    assert want and got == want
    assert all(r.Support == r.Baskets / n for r in raw)


def test_no_orders(spark):
    assert found(spark.createDataFrame([], SCHEMA), 0.02) == ({}, [])


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_pairs_of_whole_tables(spark, size):
    """Patterns of one product and then another, counted from the ledger's own rows."""
    rows = [tuple(r) for r in catalog.ledger_of(spark, data_dir(size))
            .select("OrderType", "CustomerId", "InvoiceDate", "StockCode").distinct().collect()]
    baskets = defaultdict(set)
    for kind, customer, date, code in rows:
        if kind == "Order" and customer != "Unknown":
            baskets[customer, date] |= {code} - {None}
    keys, pairs = sorted(baskets), defaultdict(int)
    for a, b in zip(keys, keys[1:]):
        if a[0] == b[0]:
            for pair in itertools.product(baskets[a], baskets[b]):
                pairs[pair] += 1
    want = {((a,), (b,)): n for (a, b), n in pairs.items() if 50 * n >= len(keys)}
    got = {tuple(map(tuple, r.Pattern)): r.Baskets
           for r in catalog.next_order_patterns(spark, data_dir(size)).collect()}
    assert {p: n for p, n in got.items() if len(p) == 2 and len(p[0]) == len(p[1]) == 1} == want
