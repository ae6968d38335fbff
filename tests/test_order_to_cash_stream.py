"""The streamed order-to-cash table equals the batch report, in any order of arrival and after a stop."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerhouse.plans import catalog
from ledgerhouse.plans.deliveries import Delivery
from ledgerhouse.sources.feeds import Feeds
from ledgerhouse.sources.sinks import Warehouse
from ledgerhouse.streaming import order_to_cash


def test_any_order_of_arrival_and_a_restart(spark, sf0001, monkeypatch):
    run, feeds = tempfile.mkdtemp(prefix="order-to-cash-test-"), Feeds(spark, sf0001)
    folders = {name: f"{run}/{name}" for name in order_to_cash.FEEDS}
    shuffled = {name: feeds(name).withColumn("_part", F.pmod(F.xxhash64(*feeds(name).columns), F.lit(3))) for name in folders}

    def land(part):
        for name, rows in shuffled.items():
            if part != 0 or name not in ("sage_orders", "sap_orders"):  # the first batch has no order at all
                take = F.col("_part") <= 1 if part == 1 and name.endswith("_orders") else F.col("_part") == part
                rows.filter(take).drop("_part").coalesce(1).write.mode("append").parquet(folders[name])
            else:
                rows.limit(0).drop("_part").coalesce(1).write.mode("append").parquet(folders[name])

    wh, now = Warehouse(spark, f"{run}/warehouse"), datetime(2025, 6, 30)
    follow = lambda: order_to_cash.follow(spark, folders, wh, f"{run}/checkpoint", now)
    land(0)
    follow()
    assert order_to_cash.current(wh).count() == 0
    land(1)
    whole = Delivery.load_shipments
    monkeypatch.setattr(Delivery, "load_shipments", lambda self: 1 / 0)  # the batch stops half-way
    with pytest.raises(Exception):
        follow()
    monkeypatch.setattr(Delivery, "load_shipments", whole)
    land(2)
    follow()
    got, want = order_to_cash.current(wh), catalog.order_to_cash(spark, sf0001)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
