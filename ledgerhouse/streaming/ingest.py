"""Incremental ingestion with Structured Streaming.

Newly landed feed files are read with a file ``readStream`` and processed
with ``trigger(availableNow=True)``, so a scheduled run drains whatever has
landed and stops; the checkpoint records which files were done, so a restart
resumes where it left off. Sinks are idempotent per micro-batch:

* ``ingest_orders`` stages each batch into bronze under load id
  ``stream-<batch id>`` (a replayed batch stages nothing new) and merges the
  staged rows into the silver order table;
* ``stock_levels`` and ``run_monitor`` keep one row per key in the streaming
  state store (an aggregation in update mode) and upsert the changed keys;
* sinks only append: each micro-batch appends the rows it changed, tagged with
  its batch id, and readers merge on read (newest row per key). A replayed
  batch appends identical rows, which the merge absorbs, so a restart never
  doubles a row and no file is ever rewritten or removed;
* ``dead_letters`` appends rejects into a folder per batch id, overwriting it
  on replay.

Late rows are merged by their cursor on arrival, never dropped: there is no
event-time watermark, because the feeds' cursor is an extraction cursor, not
an event time after which rows may be discarded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators.dedup import first_by_priority, latest_per_key
from ledgerhouse.operators.deadletters import to_dead_letters
from ledgerhouse.operators.replay import replay
from ledgerhouse.operators.runs import END_STATES
from ledgerhouse.operators.staging import payload, stage
from ledgerhouse.functions.dates import millis_between
from ledgerhouse.functions.quality import quality_score
from ledgerhouse.plans.silver import SOURCE_PRIORITY, conform_sage_orders, conform_sap_orders
from ledgerhouse.sources import registry
from ledgerhouse.sources.schemas import FEED_SCHEMAS
from ledgerhouse.operators.keys import assign_keys
from ledgerhouse.sources.sinks import Warehouse


def _file_stream(spark: SparkSession, folder: str, feed: str, files_per_batch: int | None):
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str, wait: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if wait:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


# ---------------------------------------------------------------- orders

SILVER_STREAM_TABLE = "silver_sales_order_stream"
ORDER_DEAD_LETTERS = "dead_letter_order_stream"
STREAM_ORDER_COLUMNS = ["natural_key", "source_system", "customer_natural_key", "order_date",
                        "total_amount", "order_status", "data_quality_score"]


def _conform_with_order(rows: DataFrame, spec) -> DataFrame:
    """Canonical order columns plus the merge order (_cursor, _seq, _sid)."""
    conform = conform_sage_orders if spec.source_system == "sage" else conform_sap_orders
    return conform(rows, keep=("_cursor", "_seq", "_sid"))


def merge_orders(current: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Next silver snapshot: per order number, Sage before SAP, then the newest
    cursor, then the latest staging (load, stage id)."""
    allrows = candidates if current is None else current.select(*candidates.columns).unionByName(candidates)
    prio = -first_by_priority(SOURCE_PRIORITY, "source_system")
    best = latest_per_key(allrows, ["order_number"], [prio, "_cursor", "_seq", "_sid"])
    return best


def ingest_orders(spark: SparkSession, sage_folder: str, sap_folder: str, wh: Warehouse,
                  checkpoint: str, now: datetime, files_per_batch: int | None = 1):
    """Stream newly landed Sage and SAP order files through bronze into silver orders."""
    sage = _file_stream(spark, sage_folder, "sage_orders", files_per_batch)
    sap = _file_stream(spark, sap_folder, "sap_orders", files_per_batch)
    unified = sage.select(F.lit("sage").alias("_src"), payload(sage).alias("_json")).unionByName(
        sap.select(F.lit("sap").alias("_src"), payload(sap).alias("_json")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_id, load_seq = f"stream-{batch_id:06d}", batch_id + 1
        batch = batch.persist()
        candidates = []
        for spec in (registry.SAGE_ORDERS, registry.SAP_ORDERS):
            rows = replay(batch.filter(F.col("_src") == spec.source_system)
                          .withColumnRenamed("_json", "raw_payload"), FEED_SCHEMAS[spec.name], keep=())
            existing = wh.read("bronze", spec.bronze_table)
            staged = stage(rows, spec, load_id, load_seq, now, None, existing)
            wh.append("bronze", spec.bronze_table, staged, ["load_seq"])
            this_load = wh.read("bronze", spec.bronze_table).filter(
                (F.col("load_seq") == load_seq) & (F.col("load_id") == load_id))
            rejects = this_load.filter(F.col("natural_key").isNull())
            dl = to_dead_letters(rejects, spec.source_system, "sales_orders",
                                 f"{spec.primary_key} is null", now, payload_json=F.col("raw_payload"))
            wh.append("etl", ORDER_DEAD_LETTERS, _numbered(dl, batch_id))
            feed_rows = replay(this_load, FEED_SCHEMAS[spec.name], keep=("stage_id", "load_seq"))
            feed_rows = (feed_rows.filter(F.col(spec.primary_key).isNotNull())
                         .withColumn("_cursor", F.col(spec.cursor))
                         .withColumn("_seq", F.col("load_seq")).withColumn("_sid", F.col("stage_id")))
            candidates.append(_conform_with_order(feed_rows, spec))
        changes = candidates[0].unionByName(candidates[1]).withColumn("_batch", F.lit(batch_id))
        wh.append("silver", SILVER_STREAM_TABLE, changes)
        batch.unpersist()

    return _run(unified.writeStream.foreachBatch(handle), checkpoint)


def _numbered(dead: DataFrame, batch_id: int) -> DataFrame:
    """Tag dead letters with their batch and an id that a replay of the batch
    reproduces (copies get distinct ids), so reads can drop replayed rows."""
    keyed = assign_keys(dead, ["source_system", "source_table", "payload"], "_dl", 1, dense=True)
    return keyed.withColumn("_batch", F.lit(batch_id))


def _unreplayed(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["_batch", "source_system", "source_table", "_dl"])


def stream_orders_table(wh: Warehouse) -> DataFrame:
    """Silver orders merged on read from every appended micro-batch change."""
    changes = wh.read("silver", SILVER_STREAM_TABLE).drop("_batch")
    cur = merge_orders(None, changes).withColumn("data_quality_score",
                                                 quality_score("customer_natural_key"))
    return cur.select(F.col("order_number").alias("natural_key"), "source_system",
                      "customer_natural_key", "order_date", "total_amount", "order_status",
                      "data_quality_score")


# ---------------------------------------------------------------- stateful folds

def _append_changes(wh: Warehouse, layer: str, table: str):
    """Sink for an update-mode aggregation: the batch holds the latest row of
    every changed key; it is appended with its batch id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        wh.append(layer, table, batch.withColumn("_batch", F.lit(batch_id)))
    return handle


def latest_state(wh: Warehouse, layer: str, table: str, keys: list[str]) -> DataFrame | None:
    """Current rows of an appended state table: per key, the row of the latest batch."""
    changes = wh.read(layer, table)
    if changes is None:
        return None
    return latest_per_key(changes, keys, ["_batch"]).drop("_batch")


def current_stock(wh: Warehouse) -> DataFrame | None:
    return latest_state(wh, "gold", "current_stock", ["product_sku", "warehouse_code"])


def run_state(wh: Warehouse) -> DataFrame | None:
    return latest_state(wh, "etl", "run_state", ["job_id"])


STOCK_COLUMNS = ["product_sku", "warehouse_code", "inventory_id", "last_updated",
                 "quantity_on_hand", "quantity_available"]


def stock_levels(spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str,
                 files_per_batch: int | None = 1):
    """Keep the latest reading per SKU and warehouse in streaming state; an
    older reading arriving late never replaces the one held."""
    readings = _file_stream(spark, folder, "stock_readings", files_per_batch)
    best = (readings.filter(F.col("product_sku").isNotNull() & F.col("warehouse_code").isNotNull())
            .groupBy("product_sku", "warehouse_code")
            .agg(F.max(F.struct("last_updated", "updated_at", "inventory_id", "quantity_on_hand",
                                "quantity_available")).alias("_b"))
            .select("product_sku", "warehouse_code", "_b.inventory_id", "_b.last_updated",
                    "_b.quantity_on_hand", "_b.quantity_available"))
    sink = _append_changes(wh, "gold", "current_stock")
    return _run(best.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


RUN_MONITOR_COLUMNS = ["job_id", "job_name", "start_time", "end_time", "status", "rows_processed"]


def run_monitor(spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str,
                files_per_batch: int | None = 1):
    """Fold run events into the latest state of each run as they stream in.
    Redelivered events change neither the earliest start nor the latest end."""
    events = _file_stream(spark, folder, "job_runs", files_per_batch)
    is_end = F.col("status").isin(*END_STATES)
    folded = events.groupBy("job_id").agg(
        F.max("job_name").alias("job_name"),
        F.min(F.when(F.col("status") == "Running", F.col("event_time"))).alias("start_time"),
        F.max(F.when(is_end, F.struct(
            F.col("event_time").alias("t"), (F.col("status") == "Failed").alias("failed"),
            F.col("status").alias("status"), F.col("rows_processed").alias("rows"),
            F.col("error_message").alias("error")))).alias("_end"))
    out = folded.select(
        "job_id", "job_name", "start_time", F.col("_end.t").alias("end_time"),
        F.coalesce(F.col("_end.status"), F.lit("Running")).alias("status"),
        F.coalesce(F.col("_end.rows"), F.lit(0)).cast("int").alias("rows_processed"),
        F.col("_end.error").alias("error_message"),
        millis_between(F.col("start_time"), F.col("_end.t")).alias("duration_ms"))
    sink = _append_changes(wh, "etl", "run_state")
    return _run(out.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


# ---------------------------------------------------------------- dead letters

def dead_letters(spark: SparkSession, sage_folder: str, sap_folder: str, wh: Warehouse,
                 checkpoint: str, now: datetime, files_per_batch: int | None = 1):
    """Quarantine order rows with a null order number as they arrive; good rows
    are left for the silver stream."""
    sage = _file_stream(spark, sage_folder, "sage_orders", files_per_batch)
    sap = _file_stream(spark, sap_folder, "sap_orders", files_per_batch)
    bad = (to_dead_letters(sage.filter(F.col("OrderID").isNull()), "sage", "sales_orders",
                           "OrderID is null", now)
           .unionByName(to_dead_letters(sap.filter(F.col("VBELN").isNull()), "sap", "sales_orders",
                                        "VBELN is null", now)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        wh.append("etl", "dead_letter_stream", _numbered(batch, batch_id))

    return _run(bad.writeStream.foreachBatch(handle), checkpoint)


def stream_dead_letter_table(wh: Warehouse) -> DataFrame | None:
    """Dead letters of the stream, with rows appended again by a replayed batch dropped."""
    table = wh.read("etl", "dead_letter_stream")
    return None if table is None else _unreplayed(table).drop("_batch", "_dl")


def order_dead_letter_table(wh: Warehouse) -> DataFrame | None:
    table = wh.read("etl", ORDER_DEAD_LETTERS)
    return None if table is None else _unreplayed(table).drop("_batch", "_dl")
