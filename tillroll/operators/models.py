"""Models over the ledger: monthly product demand and product clusters by
country mix. Both train with Spark ML on distributed feature tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.reports.common import ORDER, attach, month_index, order_rows
from tillroll.sources.storage import stored

# Demand lags used as features: the last three months and the same season a
# year earlier (the month itself and its neighbours).
DEMAND_LAGS = (1, 2, 3, 11, 12, 13)
VALIDATION_MONTHS = 3
CLUSTERS = 5
MAX_REFINEMENTS = 200


def _month(year: int, month: int) -> int:
    return year * 12 + month - 1


def demand_features(ledger: DataFrame) -> DataFrame:
    """Units per (StockCode, month) on a complete product x month grid with lag features.

    Every product's series runs from the ledger's first order month to its
    last, 0 when it sold nothing; lags before the series start are 0.
    """
    rows = order_rows(ledger)
    per = rows.groupBy("StockCode", month_index(F.col("Year"), F.col("Month")).alias("M")).agg(
        F.sum("Quantity").alias("Units"))
    span = per.agg(F.min("M").alias("lo"), F.max("M").alias("hi"))
    codes = per.select("StockCode").distinct()
    grid = attach(codes, span).select("StockCode", F.explode(F.sequence("lo", "hi")).alias("M"))
    series = grid.join(per, ["StockCode", "M"], "left").withColumn(
        "Units", F.coalesce("Units", F.lit(0)).cast("long"))
    w = Window.partitionBy("StockCode").orderBy("M")
    for lag in DEMAND_LAGS:
        series = series.withColumn(f"lag{lag}", F.coalesce(F.lag("Units", lag).over(w), F.lit(0))
                                   .cast("double"))
    return series


def _fit(train: DataFrame):
    cols = [f"lag{lag}" for lag in DEMAND_LAGS]
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", loss="huber", regParam=0.0,
                          maxIter=200)
    model = lr.fit(assembler.transform(train.withColumn("label", F.col("Units").cast("double"))))
    return assembler, model


def _abs_error(df: DataFrame, pred: Column) -> float:
    return df.agg(F.sum(F.abs(pred - F.col("Units")))).first()[0] or 0.0


def demand_model(ledger: DataFrame, test_year: int = 2025, test_month: int = 9,
                 test_months: int = 3) -> DataFrame:
    """Predict monthly units per product for the held-out months.

    A linear model on lagged demand is trained on months before the test
    period. It is kept only if it beats the previous-month forecast on the
    last training months (the validation window); otherwise the forecast is
    the previous month's units.
    """
    start = _month(test_year, test_month)
    end = start + test_months
    feats = demand_features(ledger).checkpoint()
    known = feats.filter(F.col("M") < start)
    products = (order_rows(ledger).filter(month_index(F.col("Year"), F.col("Month")) < start)
                .select("StockCode").distinct())
    val_start = start - VALIDATION_MONTHS
    fit_rows = known.filter(F.col("M") < val_start)
    val_rows = known.filter(F.col("M") >= val_start)
    use_model = False
    if fit_rows.limit(1).count() and val_rows.limit(1).count():
        assembler, model = _fit(fit_rows)
        scored = model.transform(assembler.transform(val_rows))
        use_model = _abs_error(scored, F.col("prediction")) < _abs_error(val_rows, F.col("lag1"))
    test = feats.filter((F.col("M") >= start) & (F.col("M") < end)).join(products, "StockCode",
                                                                         "left_semi")
    if use_model:
        assembler, model = _fit(known)
        test = model.transform(assembler.transform(test)).withColumn("Predicted", F.col("prediction"))
    else:
        test = test.withColumn("Predicted", F.col("lag1"))
    return test.select("StockCode", (F.floor(F.col("M") / 12)).cast("int").alias("Year"),
                       (F.col("M") % 12 + 1).cast("int").alias("Month"),
                       F.col("Units").cast("long").alias("Actual"),
                       F.col("Predicted").cast("double").alias("Predicted"))


def country_mix(ledger: DataFrame) -> tuple[DataFrame, list[str | None]]:
    """Per product with positive units: its share of units in each header country."""
    per = stored(ledger.groupBy("StockCode", "Country").agg(
        F.coalesce(F.sum(F.when(F.col("OrderType") == ORDER, F.col("Quantity"))), F.lit(0)).alias("u")), "country-mix")
    found = [r[0] for r in per.select("Country").distinct().collect()]
    countries = sorted(found, key=lambda c: (c is not None, c))
    # Shares are looked up in one map per product: with a column for each country, planning
    # would take time and memory that explode with their number. Map keys are never null.
    name = F.coalesce(F.concat(F.lit("="), "Country"), F.lit(""))
    rows = per.groupBy("StockCode").agg(F.sum("u").alias("total"), F.map_from_entries(
        F.collect_list(F.struct(name, "u"))).alias("units")).filter(F.col("total") > 0)
    keys = F.array(*[F.lit("" if c is None else f"={c}") for c in countries])
    vec = F.transform(keys, lambda c: F.coalesce(F.col("units")[c], F.lit(0)) / F.col("total"))
    return rows.select("StockCode", vec.alias("v")), countries


def _nearest(mixes: pa.Array, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points as a matrix, the nearest centroid of each (ties to the first) and its squared distance."""
    points = mixes.flatten().to_numpy().reshape(-1, centers.shape[1])
    squares = np.stack([((points - center) ** 2).sum(axis=1) for center in centers], axis=1)
    nearest = squares.argmin(axis=1)
    return points, nearest, squares[np.arange(len(points)), nearest]


def _refinement(points: DataFrame, before: np.ndarray, centers: np.ndarray):
    """Assign all points to ``centers``.

    Returns the size and the sum of each cluster, how many points had another centroid
    ``before``, and the point farthest from its centroid with its squared distance.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums, moved, far = np.zeros(len(centers), np.int64), np.zeros(centers.shape), 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            mixes, nearest, square = _nearest(batch.column(1), centers)
            sizes += np.bincount(nearest, minlength=len(centers))
            np.add.at(sums, nearest, mixes)
            moved += int((nearest != _nearest(batch.column(1), before)[1]).sum())
            at = int(square.argmax())
            if far is None or square[at] > far[0]:
                far = float(square[at]), mixes[at].tolist()
        if far:
            yield pa.RecordBatch.from_pylist([{"sizes": sizes.tolist(), "sums": sums.ravel().tolist(),
                                               "moved": moved, "square": far[0], "far": far[1]}])

    parts = points.select("StockCode", "v").mapInArrow(
        summed, "sizes array<bigint>, sums array<double>, moved bigint, square double, far array<double>").collect()
    farthest = max(parts, key=lambda r: (r.square, r.far))
    return (np.sum([r.sizes for r in parts], axis=0),
            np.sum([r.sums for r in parts], axis=0).reshape(centers.shape),
            sum(r.moved for r in parts), np.array(farthest.far), farthest.square)


def product_geo_clusters(ledger: DataFrame, k: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """k-means clusters of products by country mix, refined to a fixed point.

    Spark ML's k-means|| gives the start; Lloyd steps then alternate assignment and
    centroid means until no product changes cluster, so every product's centroid is a
    nearest one. A step is one pass over the products that returns only sums per cluster.
    An emptied cluster is re-seeded with the product farthest from its centroid.
    """
    points = stored(country_mix(ledger)[0], "country-mix")
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(
        points.select(array_to_vector("v").alias("features")))
    before = centers = np.array(model.clusterCenters(), float)
    for step in range(MAX_REFINEMENTS):
        sizes, sums, moved, far, square = _refinement(points, before, centers)
        empty = np.flatnonzero(sizes == 0)
        if step and not moved and not len(empty):
            break
        before, centers = centers, np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers)
        if len(empty) and square > 0:
            centers[empty[0]] = far
    else:
        raise RuntimeError(f"clusters still change after {MAX_REFINEMENTS} refinements")

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, square = _nearest(batch.column(1), centers)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nearest, pa.int32()), pa.array(np.sqrt(square))],
                ["StockCode", "Cluster", "Distance"])

    return points.select("StockCode", "v").mapInArrow(assigned, "StockCode string, Cluster int, Distance double")
