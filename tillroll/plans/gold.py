"""Gold jobs: compute reports from the silver star and write them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import warehouse
from tillroll.operators.reports import (baskets, customers, geography, periods, products, returns, rfm,
                                        sales, seasonality)
from tillroll.plans.silver import load_star
from tillroll.sources.storage import gold_path, read_gold, replace_tables, write_csv, write_gold


def write_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Read the star from silver, compute the monthly sales summary and write it
    as CSV (with header) to gold/sales/fact_sales_summary, overwriting; read back."""
    summary = sales.sales_summary_from_star(load_star(spark, root))
    return write_gold(summary, root, "sales", "fact_sales_summary")


# The column whose sum is reported for each table of the gold layer.
TOTALS = {
    ("sales", "fact_sales_summary"): "TotalRevenue",
    ("customers", "customer_lifetime_value"): "NetValue",
    ("rfm", "rfm_scores"): "Monetary",
    ("products", "product_performance"): "Revenue",
    ("geography", "country_metrics"): "Revenue",
    ("returns", "cancelled_invoices"): "ReturnValue",
    ("forecast", "revenue_forecast"): "Forecast",
    ("baskets", "product_pairs"): "Orders",
    ("leakage", "low_price_lines"): "Shortfall",
}


def gold_reports(ledger: DataFrame, regions: DataFrame) -> dict[tuple[str, str], DataFrame]:
    """The main table behind each dashboard, by dashboard and table name."""
    return {
        ("sales", "fact_sales_summary"): sales.sales_summary(ledger),
        ("customers", "customer_lifetime_value"): customers.customer_lifetime_value(ledger),
        ("rfm", "rfm_scores"): rfm.rfm_scores(ledger),
        ("products", "product_performance"): products.product_performance(ledger),
        ("geography", "country_metrics"): geography.country_metrics(ledger, regions),
        ("returns", "cancelled_invoices"): returns.cancelled_invoices(ledger),
        ("forecast", "revenue_forecast"): seasonality.revenue_forecast(ledger),
        ("baskets", "product_pairs"): baskets.product_pairs(ledger),
        ("leakage", "low_price_lines"): products.low_price_lines(ledger),
    }


def build_gold_layer(spark: SparkSession, root: str, regions: DataFrame) -> DataFrame:
    """Rebuild all gold tables from the stored star and put them in place together.

    The star is joined once, into a ledger that all reports read. Returns the row count and
    the main total of each table as read back from its files.
    """
    ledger = warehouse.ledger(load_star(spark, root)).checkpoint()
    reports = gold_reports(ledger, regions)
    replace_tables(root, {gold_path("", *name).lstrip("/"): report for name, report in reports.items()},
                   write_csv)
    return reduce(DataFrame.unionByName, [
        read_gold(report, root, *name)
        .agg(F.count(F.lit(1)).alias("Rows"), F.sum(TOTALS[name]).cast("double").alias("Total"))
        .select(F.lit(name[0]).alias("Dashboard"), F.lit(name[1]).alias("TableName"), "Rows", "Total")
        for name, report in reports.items()])


def period_customer_counts(spark: SparkSession, root: str, ledger: DataFrame) -> DataFrame:
    """Store the monthly summaries (sketches, hence Parquet), then answer all periods from them."""
    path = gold_path("", "periods", "monthly_counts").lstrip("/")
    replace_tables(root, {path: periods.monthly_counts(ledger)}, lambda df, folder: df.write.parquet(folder))
    return periods.period_counts(spark.read.parquet(f"{root}/{path}"))


_REPORT_SQL = {
    "fact_sales_summary": sales.SALES_SUMMARY_SQL,
    "customer_lifetime_value": customers.CUSTOMER_LIFETIME_VALUE_SQL,
    "rfm_scores": rfm.RFM_SCORES_SQL,
    "product_performance": products.PRODUCT_PERFORMANCE_SQL,
    "country_metrics": geography.COUNTRY_METRICS_SQL,
    "cancelled_invoices": returns.CANCELLED_INVOICES_SQL,
    "revenue_forecast": seasonality.REVENUE_FORECAST_SQL,
    "product_pairs": baskets.PRODUCT_PAIRS_SQL,
    "low_price_lines": products.LOW_PRICE_LINES_SQL,
}
GOLD_LAYER_SQL = " UNION ALL ".join(
    f"""SELECT '{dashboard}' AS Dashboard, '{table}' AS TableName, count(*) AS Rows,
        CAST(sum("{total}") AS DOUBLE) AS Total FROM ({_REPORT_SQL[table]})"""
    for (dashboard, table), total in TOTALS.items())
