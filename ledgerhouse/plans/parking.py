"""Documents that arrive before their order: parked as dead letters, tried again at every later load.

Loads run at the start of every month. Order lines, invoices and shipments whose
order has not landed by then are stored as dead letters with their payload.
Each later load looks for the order again. Once it is there, the document is
rebuilt from its payload and loaded as if it had come in time; after the third
try in vain it is given up.

All loads that are due are worked through in one pass, which gives the same
tables as one job a month: how many tries a letter needs follows from the month
its order landed in. Silver is written before the letters and the letters before
the log, so a job that stops half-way finds the same loads due when it is repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.dates import ts_ntz
from ledgerhouse.operators.dedup import latest_per_key
from ledgerhouse.operators.replay import replay
from ledgerhouse.operators.staging import payload
from ledgerhouse.plans.deliveries import Delivery
from ledgerhouse.sources.schemas import FEED_SCHEMAS
from ledgerhouse.sources.sinks import Warehouse

TRIES = 3
ORDERS = {"sage_orders": ("'sage'", "OrderID"), "sap_orders": ("'sap'", "VBELN")}
# Feed: source system, the order it names, document number, line number.
DOCUMENTS = {
    "order_lines": ("source_system", "order_id", "CAST(NULL AS STRING)", "line_number"),
    "sage_invoices": ("'sage'", "OrderID", "InvoiceID", "CAST(NULL AS INT)"),
    "sap_invoices": ("'sap'", "VBELN", "INVNUM", "CAST(NULL AS INT)"),
    "shipments": ("source_system", "order_id", "shipment_number", "line_number"),
}
LETTER = ["source_table", "source_system", "order_number", "document_number", "line_number", "created_at",
          "retry_count", "resolved_at", "state"]
LETTER_SCHEMA = ("source_table string, source_system string, order_number string, document_number string, line_number int, "
                 "created_at timestamp_ntz, retry_count int, resolved_at timestamp_ntz, state string")


def next_load(landed: str = "landed_at") -> Column:
    """The first load after a row landed: the start of the next month."""
    return F.add_months(F.trunc(landed, "month"), 1).cast("timestamp_ntz")


def letters(wh: Warehouse) -> DataFrame | None:
    """Every dead letter in its newest state."""
    states = wh.read("etl", "parked_documents")
    return None if states is None else latest_per_key(states, ["source_table", "row_digest"], ["as_of"])


def settle(rows: DataFrame, known: DataFrame, last_load) -> DataFrame:
    """Add the state of each document after ``last_load``; null if its order was there in time.

    ``rows`` name their order in (_source, _order) and their first load in
    ``created_at``; ``known`` gives the first load of each order.
    """
    month = lambda c: F.year(c) * 12 + F.month(c)
    found = rows.join(known, (F.col("_source") == F.col("_in")) & (F.col("_order") == F.col("_number")), "left")
    wait, since = month("_known_at") - month("created_at"), month(ts_ntz(last_load)) - month("created_at")
    late = F.col("_parkable") & (wait.isNull() | (wait > 0))
    state = F.when(wait <= TRIES, "loaded").when(since >= TRIES, "given_up").otherwise("open")
    tries = F.least(wait, since, F.lit(TRIES))
    return (found.withColumn("state", F.when(late, state)).withColumn("retry_count", F.when(late, tries))
            .withColumn("resolved_at", F.when(F.col("state") != "open", F.add_months("created_at", tries).cast("timestamp_ntz")))
            .drop("_in", "_number", "_known_at"))


def catch_up(wh: Warehouse, feeds: Callable[[str], DataFrame]) -> DataFrame | None:
    """Work through all due loads; returns every dead letter in its newest state."""
    log = wh.read("etl", "document_loads")
    done = None if log is None else log.agg(F.max("run_at"), F.max("pass")).first()
    ends = reduce(DataFrame.unionAll, [feeds(n).select(next_load().alias("at")) for n in (*ORDERS, *DOCUMENTS)])
    first, last = ends.agg(F.min("at"), F.max("at")).first()
    if last is None or (done and last <= done[0]):
        return letters(wh)
    due = F.lit(True) if done is None else next_load() > ts_ntz(done[0])
    known = reduce(DataFrame.unionAll, [
        feeds(n).selectExpr(f"{source} AS _in", f"{key} AS _number", "landed_at") for n, (source, key) in ORDERS.items()]
    ).filter("_number IS NOT NULL").groupBy("_in", "_number").agg(F.min(next_load()).alias("_known_at"))

    parked, placed = letters(wh), {}
    for name, (source, order, number, _) in DOCUMENTS.items():
        # dealt out by order once, to drop copies and to find the order
        rows = feeds(name).filter(due).repartition(*[c for c in (source, order) if "'" not in c]).distinct()
        rows = rows.withColumn("created_at", next_load())
        if parked is not None:
            waiting = parked.filter((F.col("state") == "open") & (F.col("source_table") == name))
            rows = rows.unionByName(replay(waiting, FEED_SCHEMAS[name], ["created_at"]))
        parkable = f"{order} IS NOT NULL" + (f" AND {number} IS NOT NULL" if "invoices" in name else "")
        settled = settle(rows.selectExpr("*", f"{source} AS _source", f"{order} AS _order", f"{parkable} AS _parkable"), known, last)
        # stored, because both the delivery and the letters read it
        wh.publish("etl", f"settled_{name}", settled.drop("_source", "_order", "_parkable"))
        placed[name] = wh.current("etl", f"settled_{name}")

    def accepted(name: str) -> DataFrame:
        if name in ORDERS:
            return feeds(name).filter(due)
        return placed[name].filter("state IS NULL OR state = 'loaded'").select(*feeds(name).columns)

    this_pass = 1 if done is None else done[1] + 1
    delivery = Delivery(wh, accepted, this_pass, last)
    for step in (delivery.load_orders, delivery.load_order_lines, delivery.load_invoices, delivery.load_shipments):
        step()

    for name, (source, order, number, line) in DOCUMENTS.items():
        late = placed[name].filter("state IS NOT NULL")
        late = late.withColumn("raw_payload", payload(late.select(*feeds(name).columns)))
        wh.append("etl", "parked_documents", late.select(
            F.lit(name).alias("source_table"), F.expr(source).alias("source_system"), F.expr(order).alias("order_number"),
            F.expr(number).alias("document_number"), F.expr(line).alias("line_number"), *LETTER[5:], "raw_payload",
            F.md5("raw_payload").alias("row_digest"), ts_ntz(last).alias("as_of")))

    found = letters(wh)
    events = found.select("state", F.explode(F.array(
        F.struct(F.col("created_at").alias("_at"), F.lit("parked").alias("event")),
        F.struct(F.col("resolved_at").alias("_at"), F.col("state").alias("event")))).alias("_e")).select("_e.*")
    counts = events.groupBy("_at").agg(*[F.count_if(F.col("event") == e).alias(e) for e in ("parked", "loaded", "given_up")])
    start = ts_ntz(first) if done is None else F.add_months(ts_ntz(done[0]), 1).cast("timestamp_ntz")
    runs = wh.spark.range(1).select(F.explode(F.sequence(start, ts_ntz(last), F.expr("INTERVAL 1 MONTH"))).alias("run_at"))
    wh.append("etl", "document_loads", runs.join(counts, F.col("run_at") == F.col("_at"), "left").select(
        "run_at", F.lit(this_pass).alias("pass"), *[F.coalesce(e, F.lit(0)).alias(e) for e in ("parked", "loaded", "given_up")]))
    return found
