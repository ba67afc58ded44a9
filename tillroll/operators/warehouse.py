"""Silver star schema: two dimensions and three facts built from bronze events.

Every builder takes invoice events (the bronze schema) and returns a
DataFrame; none does I/O. Keys are computed from natural keys (see
``surrogate_key``), so no table depends on another being built first and
every table can be rebuilt or merged independently.

Plan shape: one exact de-duplication of the events (a hash aggregate with
map-side combine, so mass-redelivered copies collapse before the shuffle),
then per-invoice headers by a partial ``min`` aggregate and items by
``inline``. Headers are joined to items on their key; Spark sizes the
dimension join at run time (AQE) instead of a forced broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.sources.schemas import (DETAIL_COLUMNS, DIM_CUSTOMER_COLUMNS,
                                      DIM_PRODUCT_COLUMNS, EVENT_COLUMNS,
                                      HEADER_COLUMNS, LEDGER_COLUMNS)


def distinct_events(events: DataFrame) -> DataFrame:
    """Events equal in all five fields count once (redelivered copies)."""
    return events.select(*EVENT_COLUMNS).dropDuplicates()


def event_items(events: DataFrame) -> DataFrame:
    """One row per OrderList element with the event header and a 1-based ItemNo."""
    return events.select(
        "InvoiceNo", "InvoiceDate", "CustomerID", "Country",
        F.posexplode("OrderList").alias("pos", "item"),
    ).select(
        "InvoiceNo", "InvoiceDate", "CustomerID", "Country",
        (F.col("pos") + 1).cast("int").alias("ItemNo"),
        "item.StockCode", "item.Description", "item.Quantity", "item.UnitPrice",
    )


# Items of one invoice are spread over this many join partitions, so a single
# huge invoice is handled by several tasks; each header is copied once per salt.
HEADER_SALTS = 8


def _star_events(events: DataFrame) -> DataFrame:
    """Distinct order and cancellation events.

    An exact de-duplication over all five fields, planned as a hash aggregate
    with map-side combine: thousands of redelivered copies of one event
    collapse inside each map task, and the distinct events of a very large
    invoice still spread over many partitions.
    """
    return distinct_events(events.filter(~rules.is_adjustment("InvoiceNo")))


def _header_rows(ev: DataFrame) -> DataFrame:
    """One header per invoice: its earliest event, ties to the smallest
    (CustomerId, Country), NULL first (a partial ``min`` aggregate)."""
    return (ev.groupBy("InvoiceNo")
            .agg(F.min(F.struct("InvoiceDate",
                                rules.normalize_customer("CustomerID").alias("CustomerId"),
                                "Country")).alias("h"))
            .select("InvoiceNo", "h.*"))


def _priced_items(ev: DataFrame) -> DataFrame:
    """Priced items of each event, with the event's time and the item position."""
    items = ev.select("InvoiceNo", F.col("InvoiceDate").alias("EventDate"),
                      F.posexplode("OrderList").alias("Pos", "item"))
    return items.select("InvoiceNo", "EventDate", "Pos", "item.*").filter(F.col("UnitPrice") != 0)


def _headers(ev: DataFrame, cancellations: bool) -> DataFrame:
    kind = rules.is_cancellation("InvoiceNo") if cancellations else rules.is_order("InvoiceNo")
    namespace = "Cancellation" if cancellations else "Order"
    return _header_rows(ev.filter(kind)).select(
        rules.surrogate_key(namespace, "InvoiceNo").alias("DimOrderKey"),
        "InvoiceNo", "InvoiceDate",
        rules.surrogate_key("Customer", "CustomerId").alias("DimCustomerKey"),
        "CustomerId", "Country",
        F.lit(rules.SOURCE_SYSTEM).alias("SourceSystem"),
    ).select(*HEADER_COLUMNS)


def _order_key(invoice_no: Column | str = "InvoiceNo") -> Column:
    return F.when(rules.is_cancellation(invoice_no), rules.surrogate_key("Cancellation", invoice_no)
                  ).otherwise(rules.surrogate_key("Order", invoice_no))


def _details(ev: DataFrame) -> DataFrame:
    code = F.upper("StockCode")
    return _priced_items(ev).select(
        _order_key("InvoiceNo").alias("DimOrderKey"),
        rules.surrogate_key("Product", code).alias("DimProductKey"),
        F.col("Quantity").cast("int").alias("Quantity"),
        rules.float_to_money("UnitPrice").alias("UnitPrice"),
        rules.order_type("InvoiceNo").alias("OrderType"),
        "InvoiceNo", code.alias("StockCode"),
    )


def _dim_customer(events: DataFrame) -> DataFrame:
    ids = (events.filter(~rules.is_adjustment("InvoiceNo"))
           .select(rules.normalize_customer("CustomerID").alias("CustomerId"))
           .distinct())
    return ids.select(
        rules.surrogate_key("Customer", "CustomerId").alias("DimCustomerKey"),
        "CustomerId", F.lit(rules.SOURCE_SYSTEM).alias("SourceSystem"),
    ).select(*DIM_CUSTOMER_COLUMNS)


def _raw_priced_items(events: DataFrame) -> DataFrame:
    """Priced items of order and cancellation events as landed (copies included:
    they cannot change a distinct set or a minimum)."""
    return (events.filter(~rules.is_adjustment("InvoiceNo"))
            .select(F.inline("OrderList")).filter(F.col("UnitPrice") != 0))


def _product_descriptions(items: DataFrame) -> DataFrame:
    """Per upper-cased code, the smallest real description ('nan' counts as missing)."""
    return (items.select(F.upper("StockCode").alias("StockCode"),
                         rules.missing_as_null(F.col("Description")).alias("Description"))
            .groupBy("StockCode").agg(F.min("Description").alias("Description")))


def _dim_product(events: DataFrame) -> DataFrame:
    codes = _product_descriptions(_raw_priced_items(events))
    parts = rules.stock_code_columns(F.col("StockCode"))
    return codes.select(
        rules.surrogate_key("Product", "StockCode").alias("DimProductKey"),
        "StockCode", "Description",
        parts["ProductModel"].alias("ProductModel"),
        parts["ProductVersion"].alias("ProductVersion"),
        parts["IsSpecial"].alias("IsSpecial"),
        F.lit(rules.SOURCE_SYSTEM).alias("SourceSystem"),
    ).select(*DIM_PRODUCT_COLUMNS)


def headers(events: DataFrame, cancellations: bool) -> DataFrame:
    """One header per invoice of a kind, from its earliest event."""
    return _headers(_star_events(events), cancellations)


def fact_order(events: DataFrame) -> DataFrame:
    return headers(events, cancellations=False)


def fact_cancellation(events: DataFrame) -> DataFrame:
    return headers(events, cancellations=True)


def dim_customer(events: DataFrame) -> DataFrame:
    """One member per customer of orders and cancellations; blanks fold into 'Unknown'."""
    return _dim_customer(events)


def dim_product(events: DataFrame) -> DataFrame:
    """One member per upper-cased code among priced items of orders and cancellations."""
    return _dim_product(events)


def fact_order_detail(events: DataFrame) -> DataFrame:
    """One row per priced item of each distinct order or cancellation event.

    InvoiceNo and the upper-cased StockCode ride along for checking; the
    written table keeps its five columns.
    """
    return _details(_star_events(events))


def build_star(events: DataFrame, distinct: DataFrame | None = None) -> dict[str, DataFrame]:
    """All five silver tables over one set of events.

    ``distinct`` may pass the already de-duplicated order and cancellation
    events (for example a checkpoint of ``star_events``). Details need no
    header join: their keys are computed from the invoice number.
    """
    ev = distinct if distinct is not None else _star_events(events)
    return {
        "dim_product": _dim_product(events),
        "dim_customer": _dim_customer(events),
        "fact_order": _headers(ev, cancellations=False),
        "fact_cancellation": _headers(ev, cancellations=True),
        "fact_order_detail": _details(ev).select(*DETAIL_COLUMNS),
    }


def star_events(events: DataFrame) -> DataFrame:
    return _star_events(events)


def ledger(star: dict[str, DataFrame]) -> DataFrame:
    """Order and cancellation lines with header, customer and product attributes,
    from the star tables.

    One row per detail row; Amount = Quantity x UnitPrice exactly (returns
    stay negative). Reports read these rows.
    """
    header_cols = ["DimOrderKey", "InvoiceNo", "InvoiceDate", "Country", "CustomerId"]
    hdr = star["fact_order"].select(*header_cols).unionByName(
        star["fact_cancellation"].select(*header_cols))
    prod = star["dim_product"].select("DimProductKey", "StockCode", "Description",
                                      "ProductModel", "IsSpecial")
    det = star["fact_order_detail"].select(*DETAIL_COLUMNS)
    rows = det.join(hdr, "DimOrderKey").join(prod, "DimProductKey")
    return _ledger_columns(rows)


def _ledger_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "InvoiceNo", "OrderType", "InvoiceDate",
        F.year("InvoiceDate").alias("Year"), F.month("InvoiceDate").alias("Month"),
        "Country", "CustomerId", "StockCode", "Description", "ProductModel", "IsSpecial",
        "Quantity", "UnitPrice",
        (F.col("Quantity").cast("decimal(10,0)") * F.col("UnitPrice")).alias("Amount"),
    ).select(*LEDGER_COLUMNS)


def attach_headers(items: DataFrame, hdr: DataFrame, salts: int = HEADER_SALTS) -> DataFrame:
    """Join items to their invoice header, salted against very large invoices.

    Each item gets a salt from its event time and position; each header is
    copied once per salt. The join on (InvoiceNo, salt) then spreads one
    invoice's items over ``salts`` partitions while every item still meets
    exactly one copy of its header.
    """
    salt = F.pmod(F.xxhash64("InvoiceNo", "EventDate", "Pos"), F.lit(salts)).cast("int")
    salted_items = items.withColumn("__salt", salt)
    salted_hdr = hdr.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_items.join(salted_hdr, ["InvoiceNo", "__salt"]).drop("__salt")


def ledger_from_events(events: DataFrame, salts: int = HEADER_SALTS) -> DataFrame:
    """The same rows as ``ledger(build_star(events))``, built without surrogate-key joins.

    Distinct events give the headers (a partial aggregate) and the items; the
    items meet their header in a salted join. Product descriptions come from
    a partial aggregate over the landed items and are attached with a left
    join on a key unique on that side, so Catalyst drops the join when a
    report reads no product column.
    """
    ev = _star_events(events)
    hdr = _header_rows(ev)
    items = _priced_items(ev)
    key = rules.surrogate_key("Product", F.upper("StockCode"))
    descriptions = (_raw_priced_items(events)
                    .groupBy(key.alias("DimProductKey"))
                    .agg(F.min(rules.missing_as_null(F.col("Description"))).alias("Description")))
    joined = attach_headers(items, hdr, salts)
    code = F.upper("StockCode")
    rows = joined.select(
        key.alias("DimProductKey"),
        "InvoiceNo", rules.order_type("InvoiceNo").alias("OrderType"),
        "InvoiceDate", "Country", "CustomerId", code.alias("StockCode"),
        F.col("Quantity").cast("int").alias("Quantity"),
        rules.float_to_money("UnitPrice").alias("UnitPrice"))
    parts = rules.stock_code_columns(F.col("StockCode"))
    rows = rows.select("*", parts["ProductModel"].alias("ProductModel"),
                       parts["IsSpecial"].alias("IsSpecial"))
    rows = rows.join(descriptions, "DimProductKey", "left")
    return _ledger_columns(rows)


def integrity_report(star: dict[str, DataFrame]) -> DataFrame:
    """Orphan foreign keys, duplicate keys and surrogate-key collisions, one row per check."""
    det = star["fact_order_detail"]
    hdr = star["fact_order"].select("DimOrderKey", "InvoiceNo", "DimCustomerKey").unionByName(
        star["fact_cancellation"].select("DimOrderKey", "InvoiceNo", "DimCustomerKey"))
    prod = star["dim_product"]
    cust = star["dim_customer"]

    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("Violations")).select(
            F.lit(name).alias("Check"), "Violations")

    def dup(df: DataFrame, key: str, name: str) -> DataFrame:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long")
                           .alias("Violations")).select(F.lit(name).alias("Check"), "Violations")

    def collision(df: DataFrame, key: str, natural: str, name: str) -> DataFrame:
        per_key = df.groupBy(key).agg(F.countDistinct(natural).alias("n"))
        return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long")
                           .alias("Violations")).select(F.lit(name).alias("Check"), "Violations")

    checks = [
        count_of(det.join(hdr, "DimOrderKey", "left_anti"), "detail_orphan_order"),
        count_of(det.join(prod, "DimProductKey", "left_anti"), "detail_orphan_product"),
        count_of(hdr.join(cust, "DimCustomerKey", "left_anti"), "header_orphan_customer"),
        dup(prod, "DimProductKey", "duplicate_product_key"),
        dup(cust, "DimCustomerKey", "duplicate_customer_key"),
        dup(hdr, "DimOrderKey", "duplicate_order_key"),
        collision(prod, "DimProductKey", "StockCode", "product_key_collision"),
        collision(cust, "DimCustomerKey", "CustomerId", "customer_key_collision"),
        collision(hdr, "DimOrderKey", "InvoiceNo", "order_key_collision"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("Check", F.col("Violations").cast("long"))


# Reference SQL (DuckDB dialect) for the ledger, written from flat unnested
# items and joined on natural keys rather than surrogate keys, so it checks
# the Spark star independently. Report queries append their own SELECT.
LEDGER_SQL = r"""
WITH ev AS (
  SELECT DISTINCT InvoiceNo, timezone('UTC', InvoiceDate) AS InvoiceDate, CustomerID, Country, OrderList
  FROM invoice_events WHERE NOT starts_with(InvoiceNo, 'A')
), evc AS (
  SELECT InvoiceNo, InvoiceDate, Country,
         CASE WHEN CustomerID IS NULL OR regexp_matches(CustomerID, '^\s*$')
                   OR lower(regexp_replace(CustomerID, '^\s+|\s+$', '', 'g')) = 'nan'
              THEN 'Unknown' ELSE CustomerID END AS CustomerId
  FROM ev
), hdr AS (
  SELECT InvoiceNo, InvoiceDate, CustomerId, Country FROM (
    SELECT *, row_number() OVER (PARTITION BY InvoiceNo
                                 ORDER BY InvoiceDate, CustomerId NULLS FIRST, Country NULLS FIRST) AS rn
    FROM evc) WHERE rn = 1
), items AS (
  SELECT InvoiceNo, UNNEST(OrderList) AS it FROM ev
), priced AS (
  SELECT InvoiceNo, upper(it.StockCode) AS StockCode, it.Quantity AS Quantity,
         CAST(CAST(it.UnitPrice AS VARCHAR) AS DECIMAL(12,3)) AS UnitPrice
  FROM items WHERE it.UnitPrice <> 0
), prod AS (
  SELECT StockCode, min(CASE WHEN lower(Description) = 'nan' THEN NULL ELSE Description END) AS Description
  FROM (SELECT upper(it.StockCode) AS StockCode, it.Description AS Description
        FROM (SELECT UNNEST(OrderList) AS it FROM invoice_events WHERE NOT starts_with(InvoiceNo, 'A'))
        WHERE it.UnitPrice <> 0)
  GROUP BY StockCode
), ledger AS (
  SELECT p.InvoiceNo,
         CASE WHEN starts_with(p.InvoiceNo, 'C') THEN 'Cancellation' ELSE 'Order' END AS OrderType,
         h.InvoiceDate, CAST(year(h.InvoiceDate) AS INTEGER) AS Year,
         CAST(month(h.InvoiceDate) AS INTEGER) AS Month, h.Country, h.CustomerId,
         p.StockCode, d.Description,
         CASE WHEN regexp_matches(substr(p.StockCode, 1, 5), '^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*) *$')
              THEN substr(p.StockCode, 1, 5) ELSE p.StockCode END AS ProductModel,
         NOT regexp_matches(substr(p.StockCode, 1, 5), '^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*) *$')
           AND NOT starts_with(p.StockCode, 'DCGS') AND NOT starts_with(p.StockCode, 'GIFT') AS IsSpecial,
         p.Quantity, p.UnitPrice, p.Quantity * p.UnitPrice AS Amount
  FROM priced p JOIN hdr h ON h.InvoiceNo = p.InvoiceNo
  JOIN prod d ON d.StockCode IS NOT DISTINCT FROM p.StockCode
)
"""

LEDGER_ROWS_SQL = LEDGER_SQL + "SELECT * FROM ledger"

# Reference SQL (DuckDB): row counts of the five star tables built from events.
STAR_ROW_COUNTS_SQL = r"""
WITH ev AS (SELECT DISTINCT * FROM invoice_events WHERE NOT starts_with(InvoiceNo, 'A'))
, items AS (SELECT UNNEST(OrderList) AS it FROM ev)
, raw_items AS (SELECT UNNEST(OrderList) AS it FROM invoice_events WHERE NOT starts_with(InvoiceNo, 'A'))
SELECT 'dim_product' AS TableName,
       (SELECT count(*) FROM (SELECT DISTINCT upper(it.StockCode) FROM raw_items WHERE it.UnitPrice <> 0)) AS Rows
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM (SELECT DISTINCT
       CASE WHEN CustomerID IS NULL OR regexp_matches(CustomerID, '^\s*$')
                 OR lower(regexp_replace(CustomerID, '^\s+|\s+$', '', 'g')) = 'nan'
            THEN 'Unknown' ELSE CustomerID END FROM ev))
UNION ALL SELECT 'fact_order', (SELECT count(DISTINCT InvoiceNo) FROM ev WHERE NOT starts_with(InvoiceNo, 'C'))
UNION ALL SELECT 'fact_cancellation', (SELECT count(DISTINCT InvoiceNo) FROM ev WHERE starts_with(InvoiceNo, 'C'))
UNION ALL SELECT 'fact_order_detail', (SELECT count(*) FROM items WHERE it.UnitPrice <> 0)
"""

# With the star built as specified, every integrity check finds nothing.
INTEGRITY_REPORT_SQL = """
SELECT c AS "Check", CAST(0 AS BIGINT) AS Violations FROM (VALUES
  ('detail_orphan_order'), ('detail_orphan_product'), ('header_orphan_customer'),
  ('duplicate_product_key'), ('duplicate_customer_key'), ('duplicate_order_key'),
  ('product_key_collision'), ('customer_key_collision'), ('order_key_collision')) t(c)
"""
