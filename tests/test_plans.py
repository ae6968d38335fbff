"""Plan checks: every lazily built query stays on built-in JVM operators and
never pairs all rows (no Python UDF, cartesian product or nested-loop join)."""

import pytest

from ledgerhouse.plans import catalog

# queries that run the pipeline or write files while they are built
EAGER = {"bronze_load_run", "silver_transform_run", "gold_load_run", "etl_full_run",
         "etl_restart_after_stop", "screen_export_run", "invoice_screen_export", "shipment_screen_export",
         "purchase_screen_export", "stock_screen_export", "partner_clusters",
         "dead_letter_reprocess", "warehouse_repair"}
LAZY = sorted(n for n in dir(catalog) if not n.startswith("_") and callable(getattr(catalog, n))
              and getattr(getattr(catalog, n), "__module__", "") == catalog.__name__
              and n not in EAGER and n not in {"latest", "feed_clock", "run_clock"})
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF"]


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_pairing_or_python(spark, sf0001, name):
    plan = getattr(catalog, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} uses {bad}"


def test_feed_scan_is_pruned_and_filtered(spark, sf0001):
    plan = catalog.cdc_extract(spark, sf0001)._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().apply(0)
    assert scan.requiredSchema().simpleString() == (
        "struct<OrderID:string,CustomerID:string,TotalAmount:decimal(18,4),Status:string,"
        "LastModified:timestamp_ntz>")
    pushed = scan.metadata().apply("PushedFilters")
    assert "GreaterThan(LastModified" in pushed and "LessThanOrEqual(LastModified" in pushed
