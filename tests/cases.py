"""Queries paired with their reference SQL, for parity tests against DuckDB."""

from __future__ import annotations

from tillroll.operators import history, ingest, profiling, warehouse
from tillroll.operators.reports import ( geography, products, returns, rfm,
                                        sales, seasonality)
from tillroll.plans import catalog, gold
from tillroll.sources import messages

WITH_SQL = {
    "sales_summary": (catalog.sales_summary, sales.SALES_SUMMARY_SQL),
    "sales_kpis": (catalog.sales_kpis, sales.SALES_KPIS_SQL),
    "revenue_trend": (catalog.revenue_trend, seasonality.REVENUE_TREND_SQL),
    "country_metrics": (catalog.country_metrics, geography.COUNTRY_METRICS_SQL),
    "rfm_scores": (catalog.rfm_scores, rfm.RFM_SCORES_SQL),
    "rfm_segments": (catalog.rfm_segments, rfm.RFM_SEGMENTS_SQL),
    "rfm_matrix": (catalog.rfm_matrix, rfm.RFM_MATRIX_SQL),
    "product_performance": (catalog.product_performance, products.PRODUCT_PERFORMANCE_SQL),
    "product_return_rate": (catalog.product_return_rate, products.PRODUCT_RETURN_RATE_SQL),
    "current_product_costs": (catalog.current_product_costs, products.CURRENT_PRODUCT_COSTS_SQL),
    "product_margin": (catalog.product_margin, products.PRODUCT_MARGIN_SQL),
    "product_pareto": (catalog.product_pareto, products.PRODUCT_PARETO_SQL),
    "product_drilldown": (catalog.product_drilldown, products.PRODUCT_DRILLDOWN_SQL),
    "low_price_lines": (catalog.low_price_lines, products.LOW_PRICE_LINES_SQL),
    "top_country_share": (catalog.top_country_share, geography.TOP_COUNTRY_SHARE_SQL),
    "country_trend": (catalog.country_trend, geography.COUNTRY_TREND_SQL),
    "geo_drilldown": (catalog.geo_drilldown, geography.GEO_DRILLDOWN_SQL),
    "return_kpis": (catalog.return_kpis, returns.RETURN_KPIS_SQL),
    "returns_trend": (catalog.returns_trend, returns.RETURNS_TREND_SQL),
    "frequent_returners": (catalog.frequent_returners, returns.FREQUENT_RETURNERS_SQL),
    "return_drilldown": (catalog.return_drilldown, returns.RETURN_DRILLDOWN_SQL),
    "cancelled_invoices": (catalog.cancelled_invoices, returns.CANCELLED_INVOICES_SQL),
    "refund_check": (catalog.refund_check, returns.REFUND_CHECK_SQL),
    "build_gold_layer": (catalog.build_gold_layer, gold.GOLD_LAYER_SQL),
    "dim_product_history": (catalog.dim_product_history, history.PRODUCT_HISTORY_SQL),
    "revenue_loss": (catalog.revenue_loss, returns.REVENUE_LOSS_SQL),
    "revenue_forecast": (catalog.revenue_forecast, seasonality.REVENUE_FORECAST_SQL),
    "seasonality_index": (catalog.seasonality_index, seasonality.SEASONALITY_INDEX_SQL),
    "demand_peaks": (catalog.demand_peaks, seasonality.DEMAND_PEAKS_SQL),
    "seasonal_decomposition": (catalog.seasonal_decomposition, seasonality.SEASONAL_DECOMPOSITION_SQL),
    "demand_heatmap": (catalog.demand_heatmap, seasonality.DEMAND_HEATMAP_SQL),
    "product_seasonality": (catalog.product_seasonality, seasonality.PRODUCT_SEASONALITY_SQL),
    "ledger": (catalog.ledger, warehouse.LEDGER_ROWS_SQL),
    "event_items": (catalog.event_items, profiling.EVENT_ITEMS_SQL),
    "stock_code_parts": (catalog.stock_code_parts, profiling.STOCK_CODE_PARTS_SQL),
    "invoice_prefixes": (catalog.invoice_prefixes, profiling.INVOICE_PREFIXES_SQL),
    "adjustment_lines": (catalog.adjustment_lines, profiling.ADJUSTMENT_LINES_SQL),
    "non_numeric_codes": (catalog.non_numeric_codes, profiling.NON_NUMERIC_CODES_SQL),
    "model_version_split": (catalog.model_version_split, profiling.MODEL_VERSION_SPLIT_SQL),
    "price_outliers_high": (catalog.price_outliers_high, profiling.PRICE_OUTLIERS_HIGH_SQL),
    "price_outliers_low": (catalog.price_outliers_low, profiling.PRICE_OUTLIERS_LOW_SQL),
    "validate_invoice_lines": (catalog.validate_invoice_lines, ingest.VALID_LINES_SQL),
    "assemble_invoice_events": (catalog.assemble_invoice_events, ingest.ASSEMBLED_EVENTS_SQL),
    "invoice_runs": (catalog.invoice_runs, ingest.INVOICE_RUNS_SQL),
    "bronze_range_scan": (catalog.bronze_range_scan, ingest.BRONZE_RANGE_SQL),
    "line_rejects": (catalog.line_rejects, ingest.REJECTED_LINES_SQL),
    "decode_event_messages": (catalog.decode_event_messages, messages.DECODED_EVENTS_SQL),
    "land_bronze_batch": (catalog.land_bronze_batch, messages.LANDED_EVENTS_SQL),
    "build_silver_star": (catalog.build_silver_star, warehouse.STAR_ROW_COUNTS_SQL),
    "upsert_star_increment": (catalog.upsert_star_increment, warehouse.STAR_ROW_COUNTS_SQL),
    "integrity_report": (catalog.integrity_report, warehouse.INTEGRITY_REPORT_SQL),
    "revenue_yoy": (catalog.revenue_yoy, sales.REVENUE_YOY_SQL),
    "revenue_mom": (catalog.revenue_mom, sales.REVENUE_MOM_SQL),
    "top_products": (catalog.top_products, sales.TOP_PRODUCTS_SQL),
    "sales_drilldown": (catalog.sales_drilldown, sales.SALES_DRILLDOWN_SQL),
    "workbook_to_bronze": (catalog.workbook_to_bronze, ingest.WORKBOOK_BRONZE_SQL),
    "merge_invoice_runs": (catalog.merge_invoice_runs, ingest.MERGED_INVOICES_SQL),
}
