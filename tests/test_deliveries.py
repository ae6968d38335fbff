"""Successive deliveries leave every table as one build over everything landed would."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerhouse.plans import catalog, deliveries, gold, silver
from ledgerhouse.plans.star import Star
from ledgerhouse.sources.feeds import Feeds
from ledgerhouse.sources.schemas import FEED_SCHEMAS
from ledgerhouse.sources.sinks import Warehouse

NOW = datetime(2025, 6, 30)


def rows(df, columns=None):
    return sorted(map(tuple, df.select(*(columns or sorted(df.columns))).collect()), key=str)


class Landed(Feeds):
    """The feeds as they were before a date."""

    def __init__(self, feeds, until):
        super().__init__(feeds.spark, feeds.root)
        self.feeds, self.until = feeds, until

    def __call__(self, name):
        df = self.feeds(name)
        return df.filter(F.col("landed_at") < F.lit(self.until).cast("timestamp_ntz")) if "landed_at" in df.columns else df


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_second_masters_are_spliced_in(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    if not os.path.isdir(root):
        pytest.skip("no odd-row tables next to the scale folders")
    feeds = Feeds(spark, root)
    got = catalog.scd2_second_load(spark, root).cache()
    partners, products = (feeds(n).unionByName(feeds(f"{n}_second")) for n in ("partner_feed", "product_feed"))
    columns = ["NaturalKey", "VersionNumber", "ValidFrom", "ValidTo", "IsCurrent"]
    for table, built in [("DimCustomer", gold.dim_customer(silver.silver_customers(partners))),
                         ("DimVendor", gold.dim_vendor(silver.silver_vendors(partners))),
                         ("DimProduct", gold.dim_product(silver.silver_products(products)))]:
        part = got.filter(F.col("dimension") == table)
        assert rows(part, columns) == rows(built.filter("NaturalKey <> '-1'"), columns)
        keys = [r.KeyAfter for r in part.collect()]
        assert len(set(keys)) == len(keys)
        assert part.filter("ExistedBefore AND KeyAfter <> KeyBefore").count() == 0
        old = part.agg(F.max("KeyBefore")).first()[0]
        assert part.filter(~F.col("ExistedBefore") & (F.col("KeyAfter") <= old)).count() == 0


def test_deliveries_equal_one_build_over_everything_landed(spark, sf0001):
    feeds, wh = Feeds(spark, sf0001), Warehouse(spark, tempfile.mkdtemp(prefix="deliveries-test-"))
    dates = ["2024-01-01", "2024-07-01", "2030-01-01"]
    used = {}
    for seq, until in enumerate(dates, 1):
        start = dates[seq - 2] if seq > 1 else "1900-01-01"
        part = lambda n: Landed(feeds, until)(n).filter(
            F.col("landed_at") >= F.lit(start).cast("timestamp_ntz") if "landed_at" in feeds(n).columns else F.lit(seq == 1))
        if seq == 2:  # a run that stops after the documents is repeated whole
            deliveries.Delivery(wh, part, seq, NOW).load_documents()
        deliveries.Delivery(wh, part, seq, NOW).load()

        star = Star(spark, Landed(feeds, until))
        for table in ("silver_orders", "silver_order_lines", "silver_invoices", "silver_shipments", "silver_purchase_orders",
                      "silver_inventory"):
            want = getattr(star, table)
            assert rows(deliveries.stored(wh, table), sorted(want.columns)) == rows(want), (seq, table)
        dims = {t: deliveries.stored(wh, t) for t in deliveries.SURROGATES if t.startswith("Dim")}
        for table, build in [
                ("FactSalesOrder", lambda: gold.fact_sales_order(
                    star.silver_orders, star.silver_order_lines, dims["DimCustomer"], dims["DimProduct"], dims["DimLocation"],
                    dims["DimCurrency"], star.order_calendar)),
                ("FactShipment", lambda: gold.fact_shipment(
                    star.silver_shipments, star.silver_orders, star.silver_order_lines, dims["DimCustomer"], dims["DimProduct"],
                    dims["DimLocation"])),
                ("FactProcurement", lambda: gold.fact_procurement(
                    star.silver_purchase_orders, dims["DimVendor"], dims["DimProduct"], dims["DimCurrency"])),
                ("FactInventory", lambda: gold.fact_inventory(star.silver_inventory, dims["DimProduct"], dims["DimLocation"]))]:
            want, key = build(), deliveries.SURROGATES[table]  # facts hold the keys that are current now
            assert rows(deliveries.stored(wh, table).drop(key)) == rows(want.drop(key)), (seq, table)
            for k, r in {(tuple(r[g] for g in deliveries.GRAINS[table])): r[key] for r in deliveries.stored(wh, table).collect()}.items():
                assert used.setdefault((table, r), k) == k  # a surrogate key never changes its meaning

    # the last delivery again, under a new number
    letters = wh.read("etl", "dead_letter").count()
    deliveries.Delivery(wh, part, 4, NOW).load()
    assert wh.read("etl", "dead_letter").count() == letters
    for table in deliveries.GRAINS.keys() - {"OrderToCash"}:
        assert wh.read(deliveries.layer_of(table), table).filter("change_seq = 4").count() == 0, table
    assert wh.read("etl", "pipeline_log").filter("status = 'Success'").count() == 4


def test_loads_record_dead_letters_once(spark, sf0001):
    feeds, wh = Feeds(spark, sf0001), Warehouse(spark, tempfile.mkdtemp(prefix="letters-test-"))
    for _ in range(2):  # a rerun adds nothing
        load = deliveries.Delivery(wh, feeds, 1, NOW)
        load.load_orders()
        load.load_shipments()
    bad = [feeds(f).filter(F.col(k).isNull()).distinct().count() for f, k in [
        ("sage_orders", "OrderID"), ("sap_orders", "VBELN"), ("shipments", "order_id")]]
    assert wh.read("etl", "dead_letter").select("source_system", "source_table", "payload").distinct().count() == sum(bad)
    assert wh.read("silver", "silver_orders").count() == load.table("silver_orders").count()


def test_role_filter_keeps_all_columns(spark, sf0001):
    assert catalog.role_filter(spark, sf0001).columns == catalog.state_transitions(spark, sf0001).columns


def test_shipment_tasks_sort_only_their_share(spark):
    wh, at = Warehouse(spark, tempfile.mkdtemp(prefix="shipments-test-")), datetime(2024, 1, 5)
    rows = [("S1", "sage", "1", 1, sku, *[None] * 10, changed, at) for sku, changed in (("old", datetime(2024, 1, 1)), ("new", at))]
    feed = spark.createDataFrame(rows, FEED_SCHEMAS["shipments"])
    load = deliveries.Delivery(wh, lambda _: feed, 1, at)
    load.load_shipments()
    assert [r.product_sku for r in load.table("silver_shipments").collect()] == ["new"]
    assert not [f for f in os.listdir(wh.path("landing", "shipments")) if "=" in f]  # such folders are written in sorted order
    for built in (silver.silver_shipments(feed), load.table("silver_shipments")):
        plan = built._jdf.queryExecution().executedPlan().toString()
        assert plan.rindex("Aggregate") < plan.index("Exchange")  # read upwards: first dealt out, then sorted and compared
