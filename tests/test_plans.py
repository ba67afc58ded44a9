"""Plan shape: JVM-side expressions, pruned scans and partition pruning."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from tillroll.plans import catalog
from tillroll.plans import ingest as ingest_jobs
from tillroll.session import run_dir
from tillroll.sources.storage import write_bronze


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_reports_stay_in_the_jvm(spark, small_dir):
    for query in (catalog.sales_summary_from_events, catalog.customer_lifetime_value,
                  catalog.product_performance, catalog.sales_drilldown):
        plan = _plan(query(spark, small_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(catalog.invoice_prefixes(spark, small_dir))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("OrderList" not in line for line in scan)


def test_range_read_prunes_year_partitions(spark, small_dir):
    path = f"{run_dir(spark, 'test-range')}/bronze"
    write_bronze(catalog.events(spark, small_dir), path)
    df = ingest_jobs.bronze_range(spark, path, "2024-11-01 00:00:00", "2025-02-01 00:00:00")
    plan = _plan(df)
    assert "PartitionFilters" in plan and "year" in plan
    assert df.select("InvoiceDate").agg({"InvoiceDate": "min"}).first()[0].year == 2024
    assert df.filter("InvoiceDate >= '2025-02-01' OR InvoiceDate < '2024-11-01'").count() == 0
