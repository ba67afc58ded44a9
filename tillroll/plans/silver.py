"""Silver jobs: rebuild the star from bronze, or merge an increment into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import history, warehouse
from tillroll.operators.warehouse import DETAIL_COLUMNS
from tillroll.sources.schemas import STAR_TABLES
from tillroll.sources.storage import read_silver, replace_tables, silver_path, write_silver


def star_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """TableName and Rows of each star table, read back from storage."""
    out = None
    for t in STAR_TABLES:
        part = read_silver(spark, root, t).agg(F.count(F.lit(1)).alias("Rows")).select(
            F.lit(t).alias("TableName"), F.col("Rows").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def rebuild_table(rows: DataFrame, root: str, table: str) -> DataFrame:
    """Overwrite one star table and return its rows.

    Columns that only serve checking are returned as well but not stored.
    """
    rows = rows.checkpoint()
    write_silver(rows.select(*DETAIL_COLUMNS) if table == "fact_order_detail" else rows, root, table)
    return rows


def build_silver_star(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Rebuild and replace all five star tables from bronze events.

    Bronze is read once into a checkpoint that both dimensions use; its distinct order
    and cancellation events (one shuffle) are checkpointed for the three facts.
    """
    events = events.select(*warehouse.EVENT_COLUMNS).checkpoint()
    distinct = warehouse.star_events(events).checkpoint()
    star = warehouse.build_star(events, distinct)
    replace_star(star, root)
    return star_row_counts(spark, root)


def replace_star(star: dict[str, DataFrame], root: str) -> None:
    """Put all five tables in place of the stored ones, together."""
    replace_tables(root, {silver_path("", name).lstrip("/"): star[name] for name in STAR_TABLES},
                   lambda df, path: df.write.parquet(path))


def load_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_silver(spark, root, t) for t in STAR_TABLES}


def upsert_star_increment(spark: SparkSession, root: str, landed: DataFrame,
                          increment: DataFrame) -> DataFrame:
    """Merge new events into an existing star so it equals a full rebuild.

    ``landed`` is the bronze the star was built from (it may already hold the
    increment); ``increment`` is the new batch. Dimensions are upserted by
    natural key, keeping their keys and the smallest description. Headers and
    details of every invoice the increment touches are rebuilt from all of
    that invoice's events, so split invoices keep their earliest header and
    applying the same increment again changes nothing.
    """
    star = load_star(spark, root)
    touched = increment.select("InvoiceNo").distinct()
    events = (landed.select(*warehouse.EVENT_COLUMNS)
              .join(touched, "InvoiceNo", "left_semi")
              .unionByName(increment.select(*warehouse.EVENT_COLUMNS)))
    fresh = warehouse.build_star(events)

    merged: dict[str, DataFrame] = {}
    prod = star["dim_product"].unionByName(fresh["dim_product"])
    merged["dim_product"] = (prod.groupBy("DimProductKey", "StockCode", "ProductModel",
                                          "ProductVersion", "IsSpecial", "SourceSystem")
                             .agg(F.min("Description").alias("Description"))
                             .select(*star["dim_product"].columns))
    merged["dim_customer"] = (star["dim_customer"].unionByName(fresh["dim_customer"]).distinct()
                              .select(*star["dim_customer"].columns))
    for name in ("fact_order", "fact_cancellation"):
        kept = star[name].join(touched, "InvoiceNo", "left_anti").select(*star[name].columns)
        merged[name] = kept.unionByName(fresh[name])
    touched_keys = fresh["fact_order"].select("DimOrderKey").unionByName(
        fresh["fact_cancellation"].select("DimOrderKey"))
    kept_detail = (star["fact_order_detail"].join(touched_keys, "DimOrderKey", "left_anti")
                   .select(*star["fact_order_detail"].columns))
    merged["fact_order_detail"] = kept_detail.unionByName(fresh["fact_order_detail"])

    replace_star(merged, root)
    return star_row_counts(spark, root)


def update_product_history(spark: SparkSession, root: str, landed: DataFrame,
                           increment: DataFrame | None = None) -> DataFrame:
    """Build silver/dim_product_history/v1 from landed events, or merge an increment into it."""
    table = "dim_product_history"
    if increment is None:
        rows = history.product_history(landed)
    else:
        rows = history.merge_history(read_silver(spark, root, table), landed, increment)
    replace_tables(root, {silver_path("", table).lstrip("/"): rows}, lambda df, path: df.write.parquet(path))
    return read_silver(spark, root, table)
