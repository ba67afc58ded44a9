"""Data profiling of landed events: prefixes, odd codes, price outliers.

These reports read item rows as landed (no de-duplication), so they show the
data exactly as it arrived.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import rules
from tillroll.operators.warehouse import event_items

# Price limits beyond which a line is an outlier (fees, bad-debt adjustments).
HIGH_PRICE_LIMIT = 10000
LOW_PRICE_LIMIT = -10000


def stock_code_parts(events: DataFrame) -> DataFrame:
    """One row per distinct upper-cased stock code with model, version and special flag."""
    codes = (events.select(F.explode("OrderList.StockCode").alias("StockCode"))
             .filter(F.col("StockCode").isNotNull())
             .select(F.upper("StockCode").alias("StockCode"))
             .distinct())
    parts = rules.stock_code_columns(F.col("StockCode"))
    return codes.select("StockCode", parts["ProductModel"].alias("ProductModel"),
                        parts["ProductVersion"].alias("ProductVersion"),
                        parts["IsSpecial"].alias("IsSpecial"))


def invoice_prefixes(events: DataFrame) -> DataFrame:
    """Invoice numbers grouped by prefix (all but the last six characters)."""
    n = F.col("InvoiceNo")
    prefix = F.when(F.length(n) > 6, F.expr("substring(InvoiceNo, 1, length(InvoiceNo) - 6)")
                    ).otherwise(F.lit(""))
    return (events.select(prefix.alias("Prefix"), "InvoiceNo")
            .groupBy("Prefix")
            .agg(F.count(F.lit(1)).alias("Events"),
                 F.countDistinct("InvoiceNo").alias("Invoices"),
                 F.min("InvoiceNo").alias("SampleInvoiceNo")))


def adjustment_lines(events: DataFrame) -> DataFrame:
    return event_items(events.filter(rules.is_adjustment("InvoiceNo")))


def non_numeric_codes(events: DataFrame) -> DataFrame:
    """Priced items whose code head is not a number, grouped by lower-cased code."""
    items = event_items(events).filter(F.col("UnitPrice") != 0)
    upper = F.upper("StockCode")
    return (items.filter(~rules.is_numeric_head(upper))
            .groupBy(F.lower("StockCode").alias("Code"))
            .agg(F.count(F.lit(1)).alias("Lines"),
                 F.min("UnitPrice").alias("MinPrice"),
                 F.max("UnitPrice").alias("MaxPrice"),
                 F.min(rules.missing_as_null(F.col("Description"))).alias("SampleDescription")))


def model_version_split(events: DataFrame) -> DataFrame:
    """Raw numeric codes with their model/version split and line counts."""
    items = event_items(events).filter(F.col("UnitPrice") != 0)
    upper = F.upper("StockCode")
    counted = (items.filter(rules.is_numeric_head(upper))
               .groupBy("StockCode").agg(F.count(F.lit(1)).alias("Lines")))
    up = F.upper("StockCode")
    return counted.select("StockCode", rules.product_model(up).alias("ProductModel"),
                          rules.product_version(up).alias("ProductVersion"), "Lines")


def price_outliers_high(events: DataFrame, limit: float = HIGH_PRICE_LIMIT) -> DataFrame:
    return event_items(events).filter(F.col("UnitPrice") > F.lit(limit))


def price_outliers_low(events: DataFrame, limit: float = LOW_PRICE_LIMIT) -> DataFrame:
    return event_items(events).filter(F.col("UnitPrice") < F.lit(limit))


def preview(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order (a deterministic sample for eyeballing)."""
    return (df.orderBy(*order) if order else df).limit(n)


def layer_preview(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The first ``n`` rows of every table in order of its first column, as JSON."""
    heads = [preview(df, n, [f"`{df.columns[0]}`"]).select(F.lit(name).alias("TableName"),
                                                       F.to_json(F.struct("*")).alias("Row"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, heads)


def _exact_text(column: Column, kind: T.DataType) -> Column:
    """Text that differs for different values of a column of any type."""
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        return F.when(column.isNotNull(), F.to_json(F.struct(column)))
    return F.hex(column) if isinstance(kind, T.BinaryType) else column.cast("string")


def column_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, rows, nulls and exact number of different values of every column of every table.

    Each row gives one (table, column, value); equal ones are counted before the shuffle, and
    one shuffle serves all columns of all tables, however the values are spread.
    """
    spark = next(iter(tables.values())).sparkSession if tables else SparkSession.active()
    columns = spark.createDataFrame(
        [(name, field.name, field.dataType.simpleString()) for name, df in tables.items() for field in df.schema],
        "TableName string, ColumnName string, DataType string")
    values = [df.select(F.lit(name).alias("TableName"), F.explode(F.array(*[
        F.struct(F.lit(field.name).alias("ColumnName"),
                 _exact_text(F.col(f"`{field.name}`"), field.dataType).alias("Value"))
        for field in df.schema])).alias("c")) for name, df in tables.items() if df.columns]
    if not values:
        return columns.selectExpr("*", "0L AS Rows", "0L AS Nulls", "0L AS DistinctValues")
    found = (reduce(DataFrame.unionByName, values).groupBy("TableName", "c.ColumnName", "c.Value")
             .agg(F.count(F.lit(1)).alias("n")).groupBy("TableName", "ColumnName")
             .agg(F.sum("n").alias("Rows"), F.sum(F.when(F.col("Value").isNull(), F.col("n"))).alias("Nulls"),
                  F.count("Value").alias("DistinctValues")))
    return columns.join(found, ["TableName", "ColumnName"], "left").na.fill(
        0, ["Rows", "Nulls", "DistinctValues"])



# Reference SQL (DuckDB) for the profiling reports over landed events.
EVENT_ITEMS_SQL = """
WITH items AS (
  SELECT InvoiceNo, timezone('UTC', InvoiceDate) AS InvoiceDate, CustomerID, Country,
         UNNEST(OrderList) AS it, generate_subscripts(OrderList, 1) AS ItemNo
  FROM invoice_events)
SELECT InvoiceNo, InvoiceDate, CustomerID, Country, CAST(ItemNo AS INTEGER) AS ItemNo,
       it.StockCode AS StockCode, it.Description AS Description, it.Quantity AS Quantity, it.UnitPrice AS UnitPrice
FROM items
"""

_NUMERIC = "regexp_matches(substr(upper(StockCode), 1, 5), '^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*) *$')"

STOCK_CODE_PARTS_SQL = f"""
WITH c AS (SELECT DISTINCT upper(it.StockCode) AS StockCode
           FROM (SELECT UNNEST(OrderList) AS it FROM invoice_events) WHERE it.StockCode IS NOT NULL)
SELECT StockCode,
       CASE WHEN {_NUMERIC} THEN substr(StockCode, 1, 5) ELSE StockCode END AS ProductModel,
       CASE WHEN {_NUMERIC} AND length(StockCode) > 5 THEN substr(StockCode, 6) END AS ProductVersion,
       NOT {_NUMERIC} AND NOT starts_with(StockCode, 'DCGS') AND NOT starts_with(StockCode, 'GIFT') AS IsSpecial
FROM c
"""

INVOICE_PREFIXES_SQL = """
SELECT CASE WHEN length(InvoiceNo) > 6 THEN substr(InvoiceNo, 1, length(InvoiceNo) - 6) ELSE '' END AS Prefix,
       count(*) AS Events, count(DISTINCT InvoiceNo) AS Invoices, min(InvoiceNo) AS SampleInvoiceNo
FROM invoice_events GROUP BY 1
"""

ADJUSTMENT_LINES_SQL = EVENT_ITEMS_SQL + " WHERE starts_with(InvoiceNo, 'A')"

NON_NUMERIC_CODES_SQL = f"""
WITH i AS ({EVENT_ITEMS_SQL})
SELECT lower(StockCode) AS Code, count(*) AS Lines, min(UnitPrice) AS MinPrice, max(UnitPrice) AS MaxPrice,
       min(CASE WHEN lower(Description) = 'nan' THEN NULL ELSE Description END) AS SampleDescription
FROM i WHERE UnitPrice <> 0 AND NOT {_NUMERIC} GROUP BY 1
"""

MODEL_VERSION_SPLIT_SQL = f"""
WITH i AS ({EVENT_ITEMS_SQL})
SELECT StockCode, substr(upper(StockCode), 1, 5) AS ProductModel,
       CASE WHEN length(StockCode) > 5 THEN substr(upper(StockCode), 6) END AS ProductVersion, count(*) AS Lines
FROM i WHERE UnitPrice <> 0 AND {_NUMERIC} GROUP BY 1
"""

PRICE_OUTLIERS_HIGH_SQL = EVENT_ITEMS_SQL + " WHERE it.UnitPrice > 10000"
PRICE_OUTLIERS_LOW_SQL = EVENT_ITEMS_SQL + " WHERE it.UnitPrice < -10000"
