"""Runnable jobs over a folder of input tables, one function per report or job.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
input tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write
(silver, gold, bronze) write under a fresh run folder inside the cluster's
shared folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import warehouse
from tillroll.operators import ingest, models, profiling, retention
from tillroll.operators.reports import (baskets, communities, customers, geography, journeys,
                                        products, returns, rfm, sales, seasonality, stock)
from tillroll.plans import accounting, gold, silver
from tillroll.plans import ingest as ingest_jobs
from tillroll.streaming import assembly, landing, summary
from tillroll.session import run_dir
from tillroll.sources import messages
from tillroll.sources.storage import read_bronze, write_bronze
from tillroll.sources.tables import load_layer, read_table, scan_lines, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An input table; calendar fields in every job are UTC, so the session is pinned to it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_table(spark, tables_dir, name)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "invoice_events")


def ledger_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows built from the landed invoice events."""
    return warehouse.ledger_from_events(events(spark, tables_dir))


def sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the silver star, then the gold monthly sales summary from it (written as CSV)."""
    root = run_dir(spark, "sales-summary")
    silver.build_silver_star(spark, events(spark, tables_dir), root)
    return gold.write_sales_summary(spark, root)


def sales_summary_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_summary(ledger_of(spark, tables_dir))


# sales reports over the ledger


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_kpis(ledger_of(spark, tables_dir))


def revenue_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.revenue_yoy(ledger_of(spark, tables_dir))


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.revenue_trend(ledger_of(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_products(ledger_of(spark, tables_dir))


def revenue_mom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.revenue_mom(ledger_of(spark, tables_dir))


def sales_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_drilldown(ledger_of(spark, tables_dir))


def approx_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.approx_sales_summary(ledger_of(spark, tables_dir))


# customers reports over the ledger


def customer_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_kpis(ledger_of(spark, tables_dir))


def new_vs_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.new_vs_returning(ledger_of(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(ledger_of(spark, tables_dir))


def customer_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_funnel(ledger_of(spark, tables_dir))


def customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customers_by_country(ledger_of(spark, tables_dir))


def purchase_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.purchase_heatmap(ledger_of(spark, tables_dir))


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.order_history(ledger_of(spark, tables_dir))


# products reports over the ledger


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_performance(ledger_of(spark, tables_dir))


def product_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_return_rate(ledger_of(spark, tables_dir))


def monthly_gross_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.monthly_gross_profit(ledger_of(spark, tables_dir), _table(spark, tables_dir, "stock_deliveries"),
                                      _table(spark, tables_dir, "exchange_rates"))


def product_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_pareto(ledger_of(spark, tables_dir))


def low_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.low_price_lines(ledger_of(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.approx_price_quantiles(ledger_of(spark, tables_dir))


# geography reports over the ledger


def top_country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.top_country_share(ledger_of(spark, tables_dir))


def country_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.country_trend(ledger_of(spark, tables_dir))


def geo_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.geo_drilldown(ledger_of(spark, tables_dir))


# returns reports over the ledger


def return_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.return_kpis(ledger_of(spark, tables_dir))


def returns_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.returns_trend(ledger_of(spark, tables_dir))


def frequent_returners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.frequent_returners(ledger_of(spark, tables_dir))


def return_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.return_drilldown(ledger_of(spark, tables_dir))


def refund_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned lines with the sale each reverses and what was refunded above its price."""
    return returns.refund_check(ledger_of(spark, tables_dir))


def cancelled_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.cancelled_invoices(ledger_of(spark, tables_dir))


# baskets reports over the ledger


def basket_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_kpis(ledger_of(spark, tables_dir))


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.product_pairs(ledger_of(spark, tables_dir))


def cross_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.cross_sell(ledger_of(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(ledger_of(spark, tables_dir))


def pair_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.pair_transactions(ledger_of(spark, tables_dir))


# seasonality reports over the ledger


def product_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communities.product_communities(product_pairs(spark, tables_dir))


def next_order_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.next_order_patterns(ledger_of(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonality.revenue_forecast(ledger_of(spark, tables_dir))


def seasonality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonality.seasonality_index(ledger_of(spark, tables_dir))


def demand_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonality.demand_peaks(ledger_of(spark, tables_dir))


def seasonal_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonality.seasonal_decomposition(ledger_of(spark, tables_dir))


def demand_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonality.demand_heatmap(ledger_of(spark, tables_dir))


def product_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonality.product_seasonality(ledger_of(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_scores(ledger_of(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_segments(rfm.rfm_scores(ledger_of(spark, tables_dir)))


def rfm_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_matrix(rfm.rfm_scores(ledger_of(spark, tables_dir)))


def revenue_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    led = ledger_of(spark, tables_dir)
    return returns.revenue_loss(led, rfm.rfm_scores(led))


def country_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.country_metrics(ledger_of(spark, tables_dir),
                                     _table(spark, tables_dir, "country_regions"))


def product_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_drilldown(ledger_of(spark, tables_dir),
                                      _table(spark, tables_dir, "country_regions"))


def current_product_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.current_product_costs(_table(spark, tables_dir, "product_costs"))


def product_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_margin(ledger_of(spark, tables_dir),
                                   _table(spark, tables_dir, "product_costs"))


# Star tables and profiling over the landed events


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_of(spark, tables_dir)


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.rebuild_table(warehouse.dim_product(events(spark, tables_dir)), run_dir(spark, "silver"),
                                "dim_product")


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.rebuild_table(warehouse.dim_customer(events(spark, tables_dir)), run_dir(spark, "silver"),
                                "dim_customer")


def fact_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.rebuild_table(warehouse.fact_order(events(spark, tables_dir)), run_dir(spark, "silver"),
                                "fact_order")


def fact_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.rebuild_table(warehouse.fact_cancellation(events(spark, tables_dir)), run_dir(spark, "silver"),
                                "fact_cancellation")


def fact_order_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.rebuild_table(warehouse.fact_order_detail(events(spark, tables_dir)), run_dir(spark, "silver"),
                                "fact_order_detail")


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the star, then check it read back from storage."""
    root = run_dir(spark, "integrity")
    silver.build_silver_star(spark, events(spark, tables_dir), root)
    return warehouse.integrity_report(silver.load_star(spark, root))


def build_silver_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.build_silver_star(spark, events(spark, tables_dir), run_dir(spark, "silver"))


def _silver_layer(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Build the silver layer, then find its tables in storage without naming them."""
    root = run_dir(spark, "silver-layer")
    silver.build_silver_star(spark, events(spark, tables_dir), root)
    return load_layer(spark, root)


def silver_layer_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, nulls and number of different values of every column of the silver layer."""
    return profiling.column_catalog(_silver_layer(spark, tables_dir))


def silver_layer_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first rows of every table of the silver layer, for a look at what it holds."""
    return profiling.layer_preview(_silver_layer(spark, tables_dir))


def build_gold_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star, then the nine gold tables behind the dashboards from it."""
    root = run_dir(spark, "gold-layer")
    silver.build_silver_star(spark, events(spark, tables_dir), root)
    return gold.build_gold_layer(spark, root, _table(spark, tables_dir, "country_regions"))


def topic_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records through all layers to the sales summary, with an account of each."""
    return accounting.topic_to_gold(spark, _table(spark, tables_dir, "event_messages"),
                                    run_dir(spark, "topic-to-gold"))


def event_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.event_items(events(spark, tables_dir))


def stock_code_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.stock_code_parts(events(spark, tables_dir))


def invoice_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.invoice_prefixes(events(spark, tables_dir))


def adjustment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.adjustment_lines(events(spark, tables_dir))


def non_numeric_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.non_numeric_codes(events(spark, tables_dir))


def model_version_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.model_version_split(events(spark, tables_dir))


def price_outliers_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.price_outliers_high(events(spark, tables_dir))


def price_outliers_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.price_outliers_low(events(spark, tables_dir))


# Ingest jobs


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return scan_lines(spark, table_path(tables_dir, "invoice_lines"))


def validate_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid lines; rejects with their reason are written beside them."""
    return ingest_jobs.type_and_quarantine(lines(spark, tables_dir),
                                           f"{run_dir(spark, 'validate')}/rejects")


def assemble_invoice_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.assemble_invoices(ingest.validate_lines(lines(spark, tables_dir)))


def invoice_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.invoice_runs(ingest.validate_lines(lines(spark, tables_dir)))


def merge_invoice_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.merge_invoice_runs(events(spark, tables_dir))


def publish_invoice_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed, registry-framed JSON messages, one per assembled invoice event."""
    return messages.publish_events(assemble_invoice_events(spark, tables_dir))


def bronze_avro_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events stored as Avro files by year, as read back from these files."""
    path = write_bronze(_table(spark, tables_dir, "invoice_events"),
                        f"{run_dir(spark, 'avro')}/bronze", "avro")
    return read_bronze(spark, path, "avro")


def decode_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded topic records; malformed ones are written to a quarantine."""
    records = _table(spark, tables_dir, "event_messages")
    return ingest_jobs.decode_and_quarantine(records, f"{run_dir(spark, 'decode')}/quarantine")


def land_bronze_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_jobs.land_bronze(spark, _table(spark, tables_dir, "event_messages"),
                                   run_dir(spark, "land"))


def workbook_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_jobs.workbook_to_bronze(spark, lines(spark, tables_dir), run_dir(spark, "workbook"))


# Event-time range read over bronze (2024-11-01 inclusive to 2025-02-01 exclusive, UTC).
RANGE_START = "2024-11-01 00:00:00"
RANGE_END = "2025-02-01 00:00:00"


def bronze_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the events as bronze partitioned by year, then read one time range."""
    path = f"{run_dir(spark, 'bronze-range')}/bronze"
    write_bronze(events(spark, tables_dir), path)
    return ingest_jobs.bronze_range(spark, path, RANGE_START, RANGE_END)


# Boundary between the existing star and the increment merged into it.
INCREMENT_FROM = "2025-01-01 00:00:00"


def upsert_star_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star from events before the boundary, then merge the later ones."""
    ev = events(spark, tables_dir)
    cut = F.lit(INCREMENT_FROM).cast("timestamp")
    before, after = ev.filter(F.col("InvoiceDate") < cut), ev.filter(F.col("InvoiceDate") >= cut)
    root = run_dir(spark, "upsert")
    silver.build_silver_star(spark, before, root)
    return silver.upsert_star_increment(spark, root, before, after)


def dim_product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the names of products up to the boundary, then merge the later events."""
    ev = events(spark, tables_dir)
    cut = F.lit(INCREMENT_FROM).cast("timestamp")
    before, after = ev.filter(F.col("InvoiceDate") < cut), ev.filter(F.col("InvoiceDate") >= cut)
    root = run_dir(spark, "product-history")
    silver.update_product_history(spark, root, before)
    return silver.update_product_history(spark, root, before, after)


def period_customer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and products of every period and country from monthly summaries."""
    return gold.period_customer_counts(spark, run_dir(spark, "periods"), ledger_of(spark, tables_dir))


# Models


# The date from which on repeat purchases are predicted, UTC.
PREDICT_FROM = dt.datetime(2025, 9, 1)


def repeat_purchase_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each customer orders again within three months."""
    return retention.repeat_purchase(ledger_of(spark, tables_dir), PREDICT_FROM)


def demand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.demand_model(ledger_of(spark, tables_dir))


def product_geo_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.product_geo_clusters(ledger_of(spark, tables_dir))


# Streaming jobs, each replaying its input table as files for a file stream source


def stream_land_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "stream-land")
    source = landing.stage_records(_table(spark, tables_dir, "event_messages"), f"{root}/topic")
    return landing.stream_land_bronze(spark, source, root)


def stream_land_bronze_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "stream-restart")
    source = landing.stage_records(_table(spark, tables_dir, "event_messages"), f"{root}/topic")
    return landing.stream_land_bronze_restart(spark, source, root)


def stream_assemble_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "stream-assemble")
    valid = ingest.validate_lines(lines(spark, tables_dir))
    source = assembly.stage_lines(valid, f"{root}/lines")
    return assembly.stream_assemble_invoices(spark, source, root)


def stream_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "stream-summary")
    source = summary.stage_events(events(spark, tables_dir), f"{root}/events", files=4)
    return summary.stream_sales_summary(spark, source, root)


# Quarantine reports


def line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spreadsheet rows that fail typing, with their raw text and the first failing column."""
    return ingest.rejected_lines(ingest.type_lines(ingest.conform_raw(lines(spark, tables_dir))))


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed topic records with partition, offset, raw value and the reason."""
    return messages.quarantined(messages.parse_messages(_table(spark, tables_dir, "event_messages")))
