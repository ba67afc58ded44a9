"""Building blocks shared by the gold reports.

Reports read ledger rows (see ``warehouse.ledger``). The helpers here keep
the plans scalable: invoice-level pre-aggregation before any distinct count,
calendar spines that grow with the time range rather than the data, and a
global ranking that never funnels all rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.rules import UNKNOWN_CUSTOMER

ORDER = "Order"
CANCELLATION = "Cancellation"


def order_rows(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("OrderType") == ORDER)


def return_rows(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("OrderType") == CANCELLATION)


def invoice_totals(ledger: DataFrame) -> DataFrame:
    """One row per invoice: header fields, Value (sum of Amount), Units and Lines.

    The header fields are functions of InvoiceNo, so grouping by all of them
    is grouping by invoice; partial aggregation collapses a large invoice
    before the shuffle.
    """
    return (ledger.groupBy("InvoiceNo", "OrderType", "InvoiceDate", "Country", "CustomerId")
            .agg(F.sum("Amount").alias("Value"),
                 F.sum("Quantity").alias("Units"),
                 F.count(F.lit(1)).alias("Lines")))


def customer_orders(ledger: DataFrame) -> DataFrame:
    """Order invoices of identified customers (not 'Unknown')."""
    inv = invoice_totals(order_rows(ledger))
    return inv.filter(F.col("CustomerId") != UNKNOWN_CUSTOMER)


def month_index(year: Column, month: Column) -> Column:
    return year * 12 + month - 1


def month_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every month index from ``lo`` to ``hi`` (one-row ``bounds``), as Year, Month, M."""
    months = bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias("M"))
    return months.select((F.floor(F.col("M") / 12)).cast("int").alias("Year"),
                         (F.col("M") % 12 + 1).cast("int").alias("Month"), "M")


def day_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every calendar day from ``lo`` to ``hi`` (dates in a one-row ``bounds``)."""
    return bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias("Day"))


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row.

    The one-row side is broadcast through an equi-join on a constant, so the
    large side is neither shuffled nor paired with more than one row.
    """
    key = "__one"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
            .drop(key))


def ranked(df: DataFrame, order: list[Column], name: str = "Rank",
           sums: dict[str, Column] | None = None, partitions: int | None = None) -> DataFrame:
    """Global row number (1, 2, ...) in ``order``, plus running sums, at any scale.

    Rows are range-partitioned on the ordering, numbered and summed within
    each partition, then shifted by the totals of all earlier partitions (a
    table with one row per partition). No task ever holds more than its
    range of the data. ``order`` must be a total order for a stable result.
    """
    sums = sums or {}
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pid = "__pid"
    # The range assignment is checkpointed (written to the shared checkpoint
    # folder) so the per-partition counts and the rows see the same ranges.
    parted = df.repartitionByRange(n, *order).withColumn(pid, F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy(pid).orderBy(*order)
    running = Window.partitionBy(pid).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = parted.withColumn("__rn", F.row_number().over(local_w))
    for s, expr in sums.items():
        local = local.withColumn(f"__run_{s}", F.sum(expr).over(running))
    totals = parted.groupBy(pid).agg(
        F.count(F.lit(1)).alias("__cnt"),
        *[F.sum(expr).alias(f"__tot_{s}") for s, expr in sums.items()])
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        pid, F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off"),
        *[F.sum(f"__tot_{s}").over(before).alias(f"__off_{s}") for s in sums])
    out = local.join(F.broadcast(offsets), pid)
    out = out.withColumn(name, (F.col("__rn") + F.col("__off")).cast("int"))
    for s in sums:
        out = out.withColumn(s, F.col(f"__run_{s}") + F.coalesce(
            F.col(f"__off_{s}"), F.lit(0).cast(out.schema[f"__run_{s}"].dataType)))
    drop = [pid, "__rn", "__off"] + [c for s in sums for c in (f"__run_{s}", f"__off_{s}")]
    return out.drop(*drop)


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "Rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank (a distributed take-ordered)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def levels(grain: DataFrame, specs: list[tuple[int, list[str], list[Column]]],
           all_keys: list[str]) -> DataFrame:
    """Union of group-bys, one per drill-down level, with absent keys as NULL.

    Each spec is (level, keys, aggregates). Computing each level from a
    pre-aggregated grain avoids the row expansion a rollup with distinct
    counts would need.
    """
    out = None
    for level, keys, aggs in specs:
        g = grain.groupBy(*keys).agg(*aggs) if keys else grain.agg(*aggs)
        cols = [F.lit(level).cast("int").alias("Level")]
        for k in all_keys:
            cols.append(F.col(k) if k in keys else F.lit(None).cast(grain.schema[k].dataType).alias(k))
        agg_names = [c for c in g.columns if c not in keys]
        part = g.select(*cols, *agg_names)
        out = part if out is None else out.unionByName(part)
    return out


def sql_ratio(num: str, den: str, factor: int = 1, scale: int = 3) -> str:
    """DuckDB text for round(factor * num / den, 2), half away from zero, in
    scaled integers (num and den exact with at most ``scale`` decimals); NULL if den is 0."""
    n = f"(CAST(({num}) * {10 ** scale} AS HUGEINT) * {factor})"
    d = f"CAST(({den}) * {10 ** scale} AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 OR {d} IS NULL THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
            f"((abs({n}) * 200 + abs({d})) // (2 * abs({d}))) AS DOUBLE) / 100 END)")
