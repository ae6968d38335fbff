"""The order-to-cash table, kept up to date while orders, invoices and shipments stream in.

All feeds form one stream, and each micro-batch is one delivery
(``plans.deliveries``): its rows are stored, the documents they touch are rebuilt
from everything stored, and so are the totals of the orders behind them. The
order of arrival does not matter: an invoice that comes before its order waits
among the stored invoices, and its order finds it there. No state is held in
memory, and none expires, however late a row is.

A batch that was cut off is repeated by the stream under its number, finds what
it has written and goes on, so a restart neither loses nor doubles a row. Batch
numbers come from the checkpoint: keep it together with the warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators.replay import replay
from ledgerhouse.operators.staging import payload
from ledgerhouse.plans.deliveries import Delivery, stored
from ledgerhouse.sources.schemas import FEED_SCHEMAS
from ledgerhouse.sources.sinks import Warehouse

FEEDS = ["sage_orders", "sap_orders", "sage_invoices", "sap_invoices", "shipments"]


def follow(spark: SparkSession, folders: dict[str, str], wh: Warehouse, checkpoint: str, now: datetime,
           files_per_batch: int = 1) -> None:
    """Work through the files that have landed in the folder of each feed since the last call."""
    stream = None
    for name in FEEDS:
        rows = spark.readStream.schema(FEED_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(folders[name])
        rows = rows.select(F.lit(name).alias("feed"), payload(rows).alias("raw_payload"))
        stream = rows if stream is None else stream.unionByName(rows)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        # not cached: each feed is read from its own files, in pieces that do not grow with the batch
        delivery = Delivery(wh, lambda name: replay(batch.filter(F.col("feed") == name), FEED_SCHEMAS[name], keep=()),
                            batch_id + 1, now)
        delivery.load_orders()
        delivery.load_invoices()
        delivery.load_shipments()
        delivery.load_order_to_cash()

    query = stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def current(wh: Warehouse) -> DataFrame:
    """One row per order with its invoiced and shipped totals, as of the last batch."""
    return stored(wh, "OrderToCash").withColumns({
        c: F.col(c).cast("decimal(38,4)") for c in ("invoiced_amount", "shipped_quantity")})
