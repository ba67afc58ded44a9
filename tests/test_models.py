"""Models: demand forecast quality bar and a true k-means fixed point."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillroll.operators import models
from tillroll.plans import catalog


def test_demand_model_beats_previous_month(spark, small_dir):
    led = catalog.ledger_of(spark, small_dir)
    got = models.demand_model(led).collect()
    start = 2025 * 12 + 8
    feats = models.demand_features(led)
    sold_before = (led.filter((F.col("OrderType") == "Order") & (F.col("InvoiceDate") < "2025-09-01"))
                   .select("StockCode").distinct())
    naive = (feats.filter((F.col("M") >= start) & (F.col("M") < start + 3))
             .join(sold_before, "StockCode", "left_semi"))
    assert len(got) == naive.count() > 0
    assert all(math.isfinite(r.Predicted) for r in got)
    model_err = sum(abs(r.Predicted - r.Actual) for r in got)
    naive_err = naive.agg(F.sum(F.abs(F.col("lag1") - F.col("Units")))).first()[0]
    assert model_err <= naive_err
    assert {(r.Year, r.Month) for r in got} == {(2025, 9), (2025, 10), (2025, 11)}


def test_clusters_are_a_fixed_point(spark, small_dir):
    led = catalog.ledger_of(spark, small_dir)
    clusters = {r.StockCode: r for r in models.product_geo_clusters(led).collect()}
    points, _ = models.country_mix(led)
    vec = {r.StockCode: r.v for r in points.collect()}
    assert set(clusters) == set(vec)
    members = {}
    for code, r in clusters.items():
        members.setdefault(r.Cluster, []).append(vec[code])
    assert sorted(members) == [0, 1, 2, 3, 4]
    cents = {c: [sum(x) / len(vs) for x in zip(*vs)] for c, vs in members.items()}
    for code, r in clusters.items():
        dist = {c: math.dist(vec[code], m) for c, m in cents.items()}
        assert dist[r.Cluster] <= min(dist.values()) + 1e-9
        assert abs(dist[r.Cluster] - r.Distance) < 1e-9


def test_many_countries_are_planned_quickly(spark):
    # Made-up products, each sold in two of 60 countries and returned in a country without a name.
    rows = [(f"P{k}", f"Country {(k + j * 7) % 60}", "Order", 1 + j * 2) for k in range(60) for j in (0, 1)]
    rows.append(("P0", None, "Cancellation", -1))
    led = spark.createDataFrame(rows, "StockCode string, Country string, OrderType string, Quantity int")
    points, countries = models.country_mix(led)
    assert len(countries) == 61
    mixes = {r.StockCode: dict(zip(countries, r.v)) for r in points.collect()}
    assert len(mixes) == 60
    assert mixes["P3"]["Country 3"] == 0.25 and mixes["P3"]["Country 10"] == 0.75
    assert all(abs(sum(mix.values()) - 1) < 1e-12 for mix in mixes.values())
