"""End to end: two loads, reruns that change nothing, and stable dimension keys."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from ledgerhouse.plans import catalog, gold, pipeline, silver
from ledgerhouse.plans.star import Star
from ledgerhouse.session import new_run_dir
from ledgerhouse.sources.feeds import Feeds
from ledgerhouse.sources.registry import BRONZE_FEEDS
from ledgerhouse.sources.schemas import FEED_SCHEMAS
from ledgerhouse.sources.sinks import Warehouse


def _split_feeds(spark, src, first, second):
    """Two landing roots: rows landed before the middle of the feed's landing
    period, then every row (the later delivery)."""
    for name in FEED_SCHEMAS:
        df = spark.read.schema(FEED_SCHEMAS[name]).parquet(os.path.join(src, f"{name}.parquet"))
        if "landed_at" in df.columns:
            mid = df.agg(F.expr("min(landed_at) + (max(landed_at) - min(landed_at)) / 2")).first()[0]
            df.filter(F.col("landed_at") < mid).write.parquet(os.path.join(first, f"{name}.parquet"))
        else:
            df.write.parquet(os.path.join(first, f"{name}.parquet"))
        df.write.parquet(os.path.join(second, f"{name}.parquet"))


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_sales_fact_load_records_undated_orders_and_repeats_nothing(spark, sf0001):
    star, wh, now = Star(spark, sf0001), Warehouse(spark, new_run_dir(spark, "sales-fact")), datetime(2025, 6, 30)
    # One order in seven loses its date for the test.
    orders = star.silver_orders.withColumn("order_date", F.when(F.crc32("order_number") % 7 > 0, F.col("order_date")))
    load = lambda: pipeline.load_sales_fact(wh, orders, star.silver_order_lines, star.dim_customer, star.dim_product,
                                            star.dim_location, star.dim_currency, star.order_calendar, now)
    written = load()
    rows = gold.sales_fact_rows(orders, star.silver_order_lines)
    undated = rows.filter("OrderDate IS NULL").count()
    letters = lambda: wh.read("etl", "dead_letter").filter("source_table = 'FactSalesOrder'").count()
    assert undated > 0 and letters() == undated and written == rows.count() - undated
    assert load() == 0 and letters() == undated
    fact = pipeline.stored_table(wh, "gold", "FactSalesOrder")
    assert fact.count() == written == fact.select("SalesOrderKey").distinct().count()


def test_two_loads_and_reruns(spark, sf0001):
    run = tempfile.mkdtemp(prefix="pipeline-test-")
    first, second = f"{run}/land1", f"{run}/land2"
    _split_feeds(spark, sf0001, first, second)
    wh = Warehouse(spark, f"{run}/wh")
    f1, f2 = Feeds(spark, first), Feeds(spark, second)
    now = spark.range(1).select(F.expr("TIMESTAMP_NTZ '2025-06-30 00:00:00'")).first()[0]

    b1 = {(r.source_system, r.source_table): r for r in pipeline.run_bronze_load(wh, f1, "L1", 1, now).collect()}
    pipeline.run_silver_transform(wh, f1, now)
    g1 = _counts(pipeline.run_gold_load(wh, f1, now))
    keys1 = {(r.NaturalKey, r.VersionNumber): r.CustomerKey for r in wh.current("gold", "DimCustomer").collect()}

    b2 = {(r.source_system, r.source_table): r for r in pipeline.run_bronze_load(wh, f2, "L2", 2, now).collect()}
    for k, r in b2.items():
        assert r.new_watermark >= b1[k].new_watermark  # cursors never go back
    s2 = {r.table_name: r for r in pipeline.run_silver_transform(wh, f2, now).collect()}
    g2 = _counts(pipeline.run_gold_load(wh, f2, now))
    assert all(g2[t] >= g1[t] for t in g1)
    keys2 = {(r.NaturalKey, r.VersionNumber): r.CustomerKey for r in wh.current("gold", "DimCustomer").collect()}
    assert all(keys2[k] == v for k, v in keys1.items())  # existing versions keep their keys
    assert len(set(keys2.values())) == len(keys2)

    # staged rows of load 2 are exactly the changes after load 1's cursors
    for spec in BRONZE_FEEDS:
        feed = f2(spec.name)
        cut = b1[(spec.source_system, spec.source_table)].new_watermark
        want = feed.filter(F.col(spec.cursor) > F.lit(cut)).count() if cut else feed.count()
        assert b2[(spec.source_system, spec.source_table)].rows_staged == want

    # reruns change nothing
    again = pipeline.run_bronze_load(wh, f2, "L2", 2, now).collect()
    assert all(r.rows_staged == 0 for r in again)
    s3 = {r.table_name: r.rows_written for r in pipeline.run_silver_transform(wh, f2, now).collect()}
    assert s3 == {t: 0 for t in s3}
    assert _counts(pipeline.run_gold_load(wh, f2, now)) == g2
    fact = pipeline.stored_table(wh, "gold", "FactSalesOrder")
    assert fact.select("OrderNumber", "OrderLineNumber").distinct().count() == fact.count()
    assert fact.select("SalesOrderKey").distinct().count() == fact.count()
    assert s2["silver_sales_order"].rows_written >= 0

    log = wh.read("etl", "pipeline_log")
    assert log.filter("status = 'Failed'").count() == 0
    assert log.filter("status = 'Success'").count() == log.filter("status = 'Running'").count()


class StopAfter(Warehouse):
    """A warehouse whose run dies right after the first write to one table."""

    def __init__(self, spark, root, table):
        super().__init__(spark, root)
        self.table = table

    def append(self, layer, table, df, partition_by=None):
        super().append(layer, table, df, partition_by)
        if table == self.table:
            raise pipeline.RunStopped(table)


def _deliver(spark, src, root, parts=3):
    """Disjoint deliveries. Feeds with a cursor arrive in cursor order; the
    others are dealt by a hash of the row, so first order lines, early master
    versions and parts of the catalogue arrive late. The last delivery moves
    every site to another region (made up for the test)."""
    cursors = {s.name: s.cursor for s in BRONZE_FEEDS}
    for name, schema in FEED_SCHEMAS.items():
        df = spark.read.schema(schema).parquet(os.path.join(src, f"{name}.parquet"))
        if name in cursors:
            c = F.col(cursors[name]).cast("timestamp").cast("double")
            cuts = df.select(F.percentile_approx(c, [1 / parts, 2 / parts])).first()[0]
            part = F.when(c <= cuts[0], 0).when(c <= cuts[1], 1).otherwise(2)
        elif name == "sites":
            part = F.lit(0)
        else:
            part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
        for i in range(parts):
            rows = df.filter(part == i)
            if name == "sites" and i == parts - 1:
                rows = df.withColumn("region", F.lit("Elsewhere")).withColumn(
                    "modified_at", F.expr("TIMESTAMP_NTZ '2026-01-01 00:00:00'"))
            rows.write.parquet(f"{root}/{i}/{name}.parquet")


def _rows(df, drop=()):
    return sorted(map(repr, df.drop(*drop).select(*sorted(set(df.columns) - set(drop))).collect()))


def test_partial_deliveries_equal_one_build_over_all_rows(spark, sf0001):
    run = tempfile.mkdtemp(prefix="pipeline-test-")
    _deliver(spark, sf0001, run)
    wh = Warehouse(spark, f"{run}/wh")
    now = spark.range(1).select(F.expr("TIMESTAMP_NTZ '2026-01-01 00:00:00'")).first()[0]
    dims = {"DimProduct": "ProductKey", "DimCustomer": "CustomerKey", "DimVendor": "VendorKey",
            "DimLocation": "LocationKey"}
    meaning = {d: {} for d in dims}
    sites = None
    for i in range(3):
        feeds = Feeds(spark, f"{run}/{i}")
        pipeline.run_bronze_load(wh, feeds, f"L{i}", i + 1, now)
        for step, table in [(pipeline.run_silver_transform, "silver_invoice"),
                            (pipeline.run_gold_load, "FactSalesOrder")]:
            if i == 1:  # die after the data is written, then start again
                try:
                    step(StopAfter(spark, wh.root, table), feeds, now)
                except pipeline.RunStopped:
                    pass
            step(wh, feeds, now)
        for d, key in dims.items():
            now_means = {r[key]: (r.NaturalKey, r.VersionNumber, r.ValidFrom)
                         for r in wh.current("gold", d).collect()}
            assert len(now_means) == wh.current("gold", d).count()
            assert meaning[d].items() <= now_means.items()  # no key is lost or changes its meaning
            meaning[d] = now_means
        sites = sites or _rows(wh.current("gold", "DimLocation"))
    assert _rows(wh.current("gold", "DimLocation")) == sites

    every = Feeds(spark, sf0001)
    orders = pipeline.stored_table(wh, "silver", "silver_sales_order")
    lines = silver.silver_order_lines(every("order_lines"), orders)
    assert {r[0] for r in orders.select("order_number").collect()} == {
        r[0] for r in silver.silver_orders(every("sage_orders").filter("LastModified IS NOT NULL"),
                                           every("sap_orders").filter("MODIFIED_TS IS NOT NULL"))
        .select("order_number").collect()}
    expected = {
        "silver_invoice": silver.silver_invoices(
            every("sage_invoices").filter("LastModified IS NOT NULL"),
            every("sap_invoices").filter("MODIFIED_TS IS NOT NULL"), orders),
        "silver_order_line": lines,
        "silver_shipment": silver.silver_shipments(every("shipments")),
        "silver_inventory": silver.silver_inventory(every("stock_readings")),
        "silver_purchase_order": silver.silver_purchase_orders(every("po_lines")),
        "silver_customer": silver.silver_customers(every("partner_feed")),
        "silver_product": silver.silver_products(every("product_feed")),
    }
    for table, want in expected.items():
        assert _rows(pipeline.stored_table(wh, "silver", table)) == _rows(want), table

    g = {d: wh.current("gold", d) for d in [*dims, "DimCurrency", "DimDate"]}
    facts = {
        "FactSalesOrder": gold.fact_sales_order(orders, lines, g["DimCustomer"], g["DimProduct"],
                                                g["DimLocation"], g["DimCurrency"], g["DimDate"]),
        "FactShipment": gold.fact_shipment(expected["silver_shipment"], orders, lines, g["DimCustomer"],
                                           g["DimProduct"], g["DimLocation"]),
        "FactInventory": gold.fact_inventory(expected["silver_inventory"], g["DimProduct"],
                                             g["DimLocation"]),
        "FactProcurement": gold.fact_procurement(expected["silver_purchase_order"], g["DimVendor"],
                                                 g["DimProduct"], g["DimCurrency"]),
    }
    for table, want in facts.items():
        key = want.columns[0]
        have = pipeline.stored_table(wh, "gold", table)
        assert _rows(have, [key, "DateMonth"]) == _rows(want, [key]), table
        assert have.select(key).distinct().count() == have.count()

    letters = wh.read("etl", "dead_letter").count()
    written = wh.read("gold", "FactSalesOrder").count()
    pipeline.run_gold_load(wh, Feeds(spark, f"{run}/2"), now)
    assert wh.read("etl", "dead_letter").count() == letters
    assert wh.read("gold", "FactSalesOrder").count() == written


def test_restart_equals_a_clean_run(spark, sf0001):
    run = tempfile.mkdtemp(prefix="pipeline-test-")
    now = spark.range(1).select(F.expr("TIMESTAMP_NTZ '2026-01-01 00:00:00'")).first()[0]
    rows = pipeline.restart_check(spark, Feeds(spark, sf0001), f"{run}/a", f"{run}/b", "L1", 1, now).collect()
    assert {r.table_name for r in rows} == {s.bronze_table for s in BRONZE_FEEDS} | {
        "silver_sales_order", "silver_invoice", "silver_customer", "silver_product", "silver_order_line"}
    assert all(r.matches_clean_run and r.row_count > 0 for r in rows)


def test_one_feed_is_appended_logged_and_its_cursor_advanced(spark, sf0001):
    wh, feeds = Warehouse(spark, tempfile.mkdtemp(prefix="one-feed-")), Feeds(spark, sf0001)
    spec, now = BRONZE_FEEDS[0], datetime(2025, 6, 30)
    pipeline.run_bronze_load(wh, feeds, "L1", 1, now, specs=[spec])
    feed = feeds(spec.name).filter(F.col(spec.cursor).isNotNull())
    assert wh.read("bronze", spec.bronze_table).count() == feed.count()
    marks = wh.current("etl", "watermarks").collect()
    assert [(m.source_system, m.source_table, m.last_watermark_value) for m in marks] == [
        (spec.source_system, spec.source_table, feed.agg(F.max(spec.cursor)).first()[0])]
    assert {r.status for r in wh.read("etl", "pipeline_log").collect()} == {"Running", "Success"}


def test_feed_without_rows_loads_nothing(spark, sf0001):
    wh, feeds = Warehouse(spark, tempfile.mkdtemp(prefix="no-rows-")), Feeds(spark, sf0001)
    spec = BRONZE_FEEDS[0]
    got = pipeline.run_bronze_load(wh, lambda name: feeds(name).limit(0), "L1", 1, datetime(2025, 6, 30), specs=[spec])
    assert [r.rows_staged for r in got.collect()] == [0]


def test_full_run_ends_with_the_views(spark, sf0001):
    wh, feeds = Warehouse(spark, new_run_dir(spark, "full")), Feeds(spark, sf0001)
    steps = pipeline.run_full(wh, feeds, "load-00001", 1, catalog.run_clock(feeds))
    rows = {r.table_name: r.rows for r in steps.filter("step = 'views'").collect()}
    assert len(rows) == 6
    for name in ("sales_orders_list", "invoices_list", "shipment_tracking"):
        want = getattr(catalog, name)(spark, sf0001)
        got = wh.current("views", name)
        fields = [c for c in want.columns if c != "RowCreatedDate"]
        assert rows[name] == want.count()
        assert got.select(fields).exceptAll(want.select(fields)).isEmpty()
