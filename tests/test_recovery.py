"""Parked documents, repairs and stored duration summaries keep their promises."""

import random
from datetime import date, datetime

from pyspark.sql import functions as F
from ledgerhouse.plans import parking, repair, silver
from ledgerhouse.plans.deliveries import stored
from ledgerhouse.plans.star import Star
from ledgerhouse.session import new_run_dir
from ledgerhouse.sources.sinks import Warehouse


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_parked_documents_reach_silver_as_if_in_time(spark, sf0001):
    feeds = Star(spark, sf0001).feeds
    # A third of the orders is made to land two months late, so that many documents wait and are released.
    def late(name):
        rows = feeds(name)
        if name not in parking.ORDERS:
            return rows
        delayed = F.crc32(parking.ORDERS[name][1]) % 3 == 0
        return rows.withColumn("landed_at", F.when(delayed, F.col("landed_at") + F.expr("INTERVAL 60 DAYS")).otherwise(F.col("landed_at")))

    wh = Warehouse(spark, new_run_dir(spark, "parking"))
    half = lambda name: late(name).filter("landed_at < TIMESTAMP_NTZ '2024-03-01 00:00:00'")
    parking.catch_up(wh, half)
    found = parking.catch_up(wh, late).select(*parking.LETTER)
    states = {r.state for r in found.select("state").distinct().collect()}
    assert {"loaded", "given_up"} <= states

    once = parking.catch_up(Warehouse(spark, new_run_dir(spark, "parking")), late)
    assert same(found, once.select(*parking.LETTER))
    logged = wh.read("etl", "document_loads")
    before = logged.count()
    assert same(parking.catch_up(wh, late).select(*parking.LETTER), found) and wh.read("etl", "document_loads").count() == before
    assert logged.agg(F.sum("loaded")).first()[0] == found.filter("state = 'loaded'").count()

    held = once.filter("state IN ('open', 'given_up')")
    lost = held.filter("source_table = 'order_lines'").select("raw_payload")
    lines = late("order_lines").distinct()
    lines = lines.withColumn("raw_payload", parking.payload(lines)).join(lost, "raw_payload", "left_anti").drop("raw_payload")
    orders = silver.silver_orders(late("sage_orders"), late("sap_orders"))
    want = silver.silver_order_lines(lines, orders).select(*silver.LINE_COLUMNS)
    assert same(stored(wh, "silver_order_lines").select(*silver.LINE_COLUMNS), want) and not want.isEmpty()


def test_repair_stores_every_document_that_the_cursor_passed_over(spark):
    at = lambda month, day: datetime(2024, month, day)
    rows = [("A", "old", at(1, 2), at(1, 3)), ("A", "new", at(1, 20), at(3, 3)),   # newest row landed behind the cursor
            ("B", "only", at(1, 5), at(2, 7)),                                     # never fetched
            ("C", "one", at(1, 30), at(1, 31)), ("C", "one", at(1, 30), at(4, 1)),  # a copy that lands again is no change
            ("D", "x", at(2, 9), at(2, 9)), (None, "y", at(1, 1), at(4, 2))]
    feed = spark.createDataFrame(rows, "OrderID string, Status string, LastModified timestamp_ntz, landed_at timestamp_ntz")
    wh = Warehouse(spark, new_run_dir(spark, "repair"))
    found = repair.load_and_repair(wh, feed, "sage_orders", "LastModified")
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("A", "outdated", at(1, 20), at(1, 2)), ("B", "missing", at(1, 5), None)]
    assert {r[0] for r in wh.read("bronze", "lookback_sage_orders").select("OrderID").collect()} >= {"A", "B", "C", "D"}
    assert repair.load_and_repair(wh, feed, "sage_orders", "LastModified").isEmpty()
