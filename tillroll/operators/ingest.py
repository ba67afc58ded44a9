"""Ingest: type raw invoice lines, nest them into invoice events, and study runs.

The raw export is text; ``type_lines`` parses it once and tags each row with
the first column that fails, so valid rows and rejects come from one pass.
Events are built with a single ``groupBy(InvoiceNo)``: the header is a
partial ``min`` over (time, line) structs and the item list is sorted with
``array_sort``, so the result does not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.schemas import EVENT_COLUMNS, MONEY, RAW_LINE_SCHEMA

# Accepted text forms of the three typed columns of the export.
QUANTITY_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
PRICE_PATTERN = r"^-?[0-9]+([.][0-9]{1,3})?\z"

REASON = "RejectReason"


def type_lines(raw: DataFrame) -> DataFrame:
    """Parse Quantity, InvoiceDate and UnitPrice; add RejectReason (NULL when valid).

    The reason names the first failing column in the order Quantity,
    InvoiceDate, UnitPrice. Raw text columns are kept with a ``Raw`` prefix so
    rejects can be written exactly as received.
    """
    q, d, p = F.col("Quantity"), F.col("InvoiceDate"), F.col("UnitPrice")
    qty = F.when(q.rlike(QUANTITY_PATTERN), q.try_cast("int"))
    ts = F.when(d.rlike(DATE_PATTERN), F.try_to_timestamp(d, F.lit(DATE_FORMAT)))
    price = F.when(p.rlike(PRICE_PATTERN), p.try_cast(MONEY))
    reason = (F.when(qty.isNull(), F.lit("Quantity"))
              .when(ts.isNull(), F.lit("InvoiceDate"))
              .when(price.isNull(), F.lit("UnitPrice")))
    return raw.select(
        "InvoiceNo", "StockCode", "Description",
        qty.alias("Quantity"), ts.alias("InvoiceDate"), price.alias("UnitPrice"),
        "CustomerID", "Country", "LineNo",
        q.alias("RawQuantity"), d.alias("RawInvoiceDate"), p.alias("RawUnitPrice"),
        reason.alias(REASON),
    )


def valid_lines(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col(REASON).isNull()).select(
        "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
        "CustomerID", "Country", "LineNo")


def rejected_lines(typed: DataFrame) -> DataFrame:
    """Rejects with their raw text and the reason."""
    return typed.filter(F.col(REASON).isNotNull()).select(
        "InvoiceNo", "StockCode", "Description",
        F.col("RawQuantity").alias("Quantity"), F.col("RawInvoiceDate").alias("InvoiceDate"),
        F.col("RawUnitPrice").alias("UnitPrice"), "CustomerID", "Country", "LineNo", REASON)


def validate_lines(raw: DataFrame) -> DataFrame:
    return valid_lines(type_lines(raw))


def conform_raw(raw: DataFrame) -> DataFrame:
    """Select the raw export columns with their declared types."""
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in RAW_LINE_SCHEMA.fields])


def assemble_invoices(lines: DataFrame) -> DataFrame:
    """One event per InvoiceNo holding every valid line, the last invoice included.

    The header comes from the first line in (InvoiceDate, LineNo) order, ties
    to the smallest (CustomerID, Country), NULL first. Items are ordered by
    InvoiceDate, LineNo, then the item's own fields; UnitPrice becomes float.
    """
    item = F.struct(
        F.col("InvoiceDate").alias("d"), F.col("LineNo").alias("n"),
        F.col("StockCode"), F.col("Description"), F.col("Quantity"),
        F.col("UnitPrice").cast("float").alias("UnitPrice"))
    grouped = lines.groupBy("InvoiceNo").agg(
        F.min(F.struct("InvoiceDate", "LineNo", "CustomerID", "Country")).alias("h"),
        F.array_sort(F.collect_list(item)).alias("items"))
    return grouped.select(
        "InvoiceNo", "h.InvoiceDate", "h.CustomerID", "h.Country",
        F.transform("items", lambda x: F.struct(
            x["StockCode"].alias("StockCode"), x["Description"].alias("Description"),
            x["Quantity"].alias("Quantity"), x["UnitPrice"].alias("UnitPrice"))
        ).alias("OrderList"),
    ).select(*EVENT_COLUMNS)


def invoice_runs(lines: DataFrame) -> DataFrame:
    """Consecutive runs of each invoice when lines are replayed in time order.

    Distinct (InvoiceDate, InvoiceNo) pairs are ordered by time, then
    InvoiceNo. A pair continues the previous pair's run only when it is the
    first pair at its time and the previous time's last pair has the same
    InvoiceNo. The previous time is found per day, and the last pair of the
    previous non-empty day comes from a per-day summary, so no step needs a
    global sort of all pairs.
    """
    pairs = (lines.groupBy("InvoiceDate", "InvoiceNo")
             .agg(F.count(F.lit(1)).alias("Lines"))
             .withColumn("Day", F.to_date("InvoiceDate")))
    per_time = (pairs.groupBy("Day", "InvoiceDate")
                .agg(F.min("InvoiceNo").alias("FirstNo"), F.max("InvoiceNo").alias("LastNo")))
    in_day = Window.partitionBy("Day").orderBy("InvoiceDate")
    per_time = per_time.withColumn("PrevLastInDay", F.lag("LastNo").over(in_day))
    per_day = (per_time.groupBy("Day")
               .agg(F.max_by("LastNo", "InvoiceDate").alias("DayLastNo")))
    # One row per calendar day with data: a small table whatever the volume.
    per_day = per_day.withColumn(
        "PrevDayLastNo", F.lag("DayLastNo").over(Window.orderBy("Day")))
    per_time = per_time.join(per_day.select("Day", "PrevDayLastNo"), "Day")
    prev_no = F.coalesce(F.col("PrevLastInDay"), F.col("PrevDayLastNo"))
    flagged = pairs.join(per_time.select("Day", "InvoiceDate", "FirstNo", prev_no.alias("PrevNo")),
                         ["Day", "InvoiceDate"])
    continues = (F.col("InvoiceNo") == F.col("FirstNo")) & (F.col("PrevNo") == F.col("InvoiceNo"))
    starts = F.when(continues, 0).otherwise(1)
    per_invoice = Window.partitionBy("InvoiceNo").orderBy("InvoiceDate").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.withColumn("RunNo", F.sum(starts).over(per_invoice).cast("int"))
    return (numbered.groupBy("InvoiceNo", "RunNo")
            .agg(F.min("InvoiceDate").alias("RunStart"), F.max("InvoiceDate").alias("RunEnd"),
                 F.sum("Lines").alias("Lines"))
            .select("InvoiceNo", "RunNo", "RunStart", "RunEnd", F.col("Lines").cast("long")))


def merge_invoice_runs(events: DataFrame) -> DataFrame:
    """One canonical invoice per InvoiceNo from landed events.

    Copies count once; the header is the earliest event (ties to the smallest
    (CustomerID, Country), NULL first); items of the distinct events are
    concatenated in event-time order, each event keeping its own item order.
    One shuffle by InvoiceNo does it all: the set of distinct events is built
    by a partial aggregate, so redelivered copies collapse before the shuffle.
    """
    ev = events.select(*EVENT_COLUMNS)
    grouped = ev.groupBy("InvoiceNo").agg(
        F.min(F.struct("InvoiceDate", "CustomerID", "Country")).alias("h"),
        F.collect_set(F.struct("InvoiceDate", "CustomerID", "Country", "OrderList")).alias("runs"))
    empty = F.array().cast(ev.schema["OrderList"].dataType)
    return grouped.select(
        "InvoiceNo", "h.InvoiceDate", "h.CustomerID", "h.Country",
        F.flatten(F.transform(F.array_sort("runs"), lambda r: F.coalesce(r["OrderList"], empty))
                  ).alias("OrderList"),
        F.size("runs").cast("int").alias("EventCount"))


# Reference SQL (DuckDB) for typing, assembly and runs over the raw export.
VALID_LINES_SQL = r"""
WITH t AS (
  SELECT *,
    CASE WHEN regexp_matches(Quantity, '^-?[0-9]+$') THEN TRY_CAST(Quantity AS INTEGER) END AS q,
    CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS d,
    CASE WHEN regexp_matches(UnitPrice, '^-?[0-9]+([.][0-9]{1,3})?$') THEN TRY_CAST(UnitPrice AS DECIMAL(12,3)) END AS p
  FROM invoice_lines)
SELECT InvoiceNo, StockCode, Description, q AS Quantity, d AS InvoiceDate, p AS UnitPrice, CustomerID, Country, LineNo
FROM t WHERE q IS NOT NULL AND d IS NOT NULL AND p IS NOT NULL
"""

ASSEMBLED_EVENTS_SQL = f"""
WITH v AS ({VALID_LINES_SQL})
, h AS (SELECT InvoiceNo, InvoiceDate, CustomerID, Country FROM (
          SELECT *, row_number() OVER (PARTITION BY InvoiceNo
                                       ORDER BY InvoiceDate, LineNo, CustomerID NULLS FIRST, Country NULLS FIRST) AS rn
          FROM v) WHERE rn = 1)
, l AS (SELECT InvoiceNo,
               list({{'StockCode': StockCode, 'Description': Description, 'Quantity': Quantity,
                      'UnitPrice': CAST(UnitPrice AS FLOAT)}}
                    ORDER BY InvoiceDate, LineNo, StockCode NULLS FIRST, Description NULLS FIRST, Quantity, UnitPrice)
                 AS OrderList
        FROM v GROUP BY 1)
SELECT h.InvoiceNo, h.InvoiceDate, h.CustomerID, h.Country, l.OrderList FROM h JOIN l USING (InvoiceNo)
"""

INVOICE_RUNS_SQL = f"""
WITH v AS ({VALID_LINES_SQL})
, pairs AS (SELECT InvoiceDate, InvoiceNo, count(*) AS Lines FROM v GROUP BY 1, 2)
, o AS (SELECT *, lag(InvoiceNo) OVER (ORDER BY InvoiceDate, InvoiceNo) AS prev FROM pairs)
, s AS (SELECT *, sum(CASE WHEN prev IS NOT DISTINCT FROM InvoiceNo THEN 0 ELSE 1 END)
                    OVER (PARTITION BY InvoiceNo ORDER BY InvoiceDate ROWS UNBOUNDED PRECEDING) AS RunNo FROM o)
SELECT InvoiceNo, CAST(RunNo AS INTEGER) AS RunNo, min(InvoiceDate) AS RunStart, max(InvoiceDate) AS RunEnd,
       CAST(sum(Lines) AS BIGINT) AS Lines
FROM s GROUP BY 1, 2
"""

BRONZE_RANGE_SQL = """
SELECT InvoiceNo, timezone('UTC', InvoiceDate) AS InvoiceDate, CustomerID, Country, OrderList
FROM invoice_events
WHERE InvoiceDate >= TIMESTAMPTZ '2024-11-01 00:00:00+00' AND InvoiceDate < TIMESTAMPTZ '2025-02-01 00:00:00+00'
"""

REJECTED_LINES_SQL = r"""
WITH t AS (
  SELECT *,
    CASE WHEN regexp_matches(Quantity, '^-?[0-9]+$') THEN TRY_CAST(Quantity AS INTEGER) END AS q,
    CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS d,
    CASE WHEN regexp_matches(UnitPrice, '^-?[0-9]+([.][0-9]{1,3})?$') THEN TRY_CAST(UnitPrice AS DECIMAL(12,3)) END AS p
  FROM invoice_lines)
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, LineNo,
       CASE WHEN q IS NULL THEN 'Quantity' WHEN d IS NULL THEN 'InvoiceDate' ELSE 'UnitPrice' END AS RejectReason
FROM t WHERE q IS NULL OR d IS NULL OR p IS NULL
"""

WORKBOOK_BRONZE_SQL = f"""
SELECT *, CAST(year(InvoiceDate) AS INTEGER) AS year FROM ({ASSEMBLED_EVENTS_SQL})
"""

MERGED_INVOICES_SQL = """
WITH ev AS (SELECT DISTINCT InvoiceNo, timezone('UTC', InvoiceDate) AS InvoiceDate, CustomerID, Country, OrderList
            FROM invoice_events)
, h AS (SELECT InvoiceNo, InvoiceDate, CustomerID, Country FROM (
          SELECT *, row_number() OVER (PARTITION BY InvoiceNo
                                       ORDER BY InvoiceDate, CustomerID NULLS FIRST, Country NULLS FIRST) AS rn
          FROM ev) WHERE rn = 1)
, l AS (SELECT InvoiceNo, flatten(list(OrderList ORDER BY InvoiceDate, CustomerID NULLS FIRST, Country NULLS FIRST))
               AS OrderList, CAST(count(*) AS INTEGER) AS EventCount
        FROM ev GROUP BY 1)
SELECT h.InvoiceNo, h.InvoiceDate, h.CustomerID, h.Country, l.OrderList, l.EventCount FROM h JOIN l USING (InvoiceNo)
"""
