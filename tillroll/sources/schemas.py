"""Table schemas: the Spark schemas of every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw spreadsheet export: every value but LineNo is text.
RAW_LINE_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.StringType()),
    T.StructField("InvoiceDate", T.StringType()),
    T.StructField("UnitPrice", T.StringType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("LineNo", T.IntegerType()),
])

MONEY = T.DecimalType(12, 3)

# Typed invoice line, as kept by validation.
LINE_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.TimestampType()),
    T.StructField("UnitPrice", MONEY),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("LineNo", T.IntegerType()),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("UnitPrice", T.FloatType()),
])

# One invoice event: a header and its nested list of items.
EVENT_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("InvoiceDate", T.TimestampType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("OrderList", T.ArrayType(ITEM_SCHEMA)),
])

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Topic record, as a Kafka source returns it with string key and value.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

DIM_PRODUCT_COLUMNS = ["DimProductKey", "StockCode", "Description", "ProductModel",
                       "ProductVersion", "IsSpecial", "SourceSystem"]
DIM_CUSTOMER_COLUMNS = ["DimCustomerKey", "CustomerId", "SourceSystem"]
HEADER_COLUMNS = ["DimOrderKey", "InvoiceNo", "InvoiceDate", "DimCustomerKey",
                  "CustomerId", "Country", "SourceSystem"]
DETAIL_COLUMNS = ["DimOrderKey", "DimProductKey", "Quantity", "UnitPrice", "OrderType"]

STAR_TABLES = ["dim_product", "dim_customer", "fact_order", "fact_cancellation",
               "fact_order_detail"]

LEDGER_COLUMNS = ["InvoiceNo", "OrderType", "InvoiceDate", "Year", "Month", "Country",
                  "CustomerId", "StockCode", "Description", "ProductModel", "IsSpecial",
                  "Quantity", "UnitPrice", "Amount"]

SALES_SUMMARY_COLUMNS = ["Country", "Year", "Month", "TotalRevenue", "TotalOrders",
                         "AverageOrderValue", "TotalCustomers"]
