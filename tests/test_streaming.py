"""Streams restart from their checkpoints and replaying a batch adds nothing."""

import tempfile
from datetime import datetime
from decimal import Decimal

from ledgerhouse.plans import silver
from ledgerhouse.sources.schemas import FEED_SCHEMAS
from ledgerhouse.sources.sinks import Warehouse
from ledgerhouse.streaming import ingest


def _sage(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS["sage_orders"])


def _sap(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS["sap_orders"])


def d(day, h=0):
    return datetime(2024, 1, day, h)


def test_order_stream_restarts_and_merges_late_rows(spark):
    run = tempfile.mkdtemp(prefix="stream-test-")
    sage_dir, sap_dir = f"{run}/land/sage", f"{run}/land/sap"
    batches_sage = [
        [("1", "C1", d(1), Decimal(10), "Draft", None, "WH001", d(2), False, d(2)),
         (None, "C9", d(1), Decimal(1), "Draft", None, None, d(2), False, d(2))],
        [("1", "C1", d(1), Decimal(12), "Submitted", None, "WH001", d(5), False, d(6))],
        # a late row: older change landing after the newer one
        [("1", "C1", d(1), Decimal(11), "Draft", None, "WH001", d(3), False, d(8))],
    ]
    batches_sap = [
        [("1", "K1", d(1), Decimal(99), "1.0", "USD", None, "A", d(9), None, d(2)),
         ("0000000002", "K2", d(1), Decimal(5), "1.0", "USD", None, "A", d(2), None, d(2))],
        [("0000000002", "K2", d(1), Decimal(6), "1.0", "USD", None, "B", d(4), None, d(6))],
        [],
    ]
    wh = Warehouse(spark, f"{run}/wh")
    ck = f"{run}/ck"
    for i in range(2):
        _sage(spark, batches_sage[i]).coalesce(1).write.mode("append").parquet(sage_dir)
        _sap(spark, batches_sap[i]).coalesce(1).write.mode("append").parquet(sap_dir)
    ingest.ingest_orders(spark, sage_dir, sap_dir, wh, ck, d(10), files_per_batch=1)
    # more files land; the restart resumes from the checkpoint
    _sage(spark, batches_sage[2]).coalesce(1).write.mode("append").parquet(sage_dir)
    ingest.ingest_orders(spark, sage_dir, sap_dir, wh, ck, d(10), files_per_batch=1)
    got = {r.natural_key: r for r in ingest.stream_orders_table(wh).collect()}
    all_sage = _sage(spark, [r for b in batches_sage for r in b])
    all_sap = _sap(spark, [r for b in batches_sap for r in b])
    want = {r.natural_key: r for r in silver.silver_orders(all_sage, all_sap).collect()}
    assert set(got) == set(want) == {"1", "0000000002"}
    assert got["1"].source_system == "sage" and got["1"].total_amount == Decimal(12)
    assert got["0000000002"].order_status == "B"
    staged = wh.read("bronze", "stage_sage_sales_orders").count()
    assert staged == 4
    # replaying a finished batch changes nothing
    from pyspark.sql import functions as F
    before = ingest.stream_orders_table(wh).collect()
    ingest.ingest_orders(spark, sage_dir, sap_dir, wh, f"{run}/ck-replay", d(10), files_per_batch=1)
    assert sorted(map(tuple, ingest.stream_orders_table(wh).collect())) == sorted(map(tuple, before))
    # the same batches come back under the same load ids, so nothing is staged twice
    assert wh.read("bronze", "stage_sage_sales_orders").count() == staged
    rejects = ingest.order_dead_letter_table(wh).filter(F.col("source_system") == "sage")
    assert rejects.count() == 1


def test_stock_stream_keeps_latest_reading(spark):
    run = tempfile.mkdtemp(prefix="stock-test-")
    folder = f"{run}/land"
    schema = FEED_SCHEMAS["stock_readings"]
    first = [("INV1", "SKU1", "WH1", Decimal(5), Decimal(0), Decimal(5), Decimal(1), d(5), d(5), d(5))]
    late = [("INV0", "SKU1", "WH1", Decimal(9), Decimal(0), Decimal(9), Decimal(1), d(3), d(3), d(6)),
            ("INV2", "SKU2", "WH1", Decimal(1), Decimal(0), Decimal(1), Decimal(1), d(4), d(4), d(6))]
    wh = Warehouse(spark, f"{run}/wh")
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(folder)
    ingest.stock_levels(spark, folder, wh, f"{run}/ck")
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(folder)
    ingest.stock_levels(spark, folder, wh, f"{run}/ck")
    got = {(r.product_sku, r.warehouse_code): r.inventory_id for r in ingest.current_stock(wh).collect()}
    assert got == {("SKU1", "WH1"): "INV1", ("SKU2", "WH1"): "INV2"}
