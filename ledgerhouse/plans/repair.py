"""Find what cursor loads left missing or outdated in stored tables, and reload it.

A load that fetches only rows above its cursor never sees a row that landed
late. Here the stored rows are compared with the whole source: one digest for
each row and one aggregation per document, without joining the two sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators.conform import new_rows
from ledgerhouse.operators.staging import payload
from ledgerhouse.plans import lookback
from ledgerhouse.sources.sinks import Warehouse

# Columns that name a document in each feed.
DOCUMENT_KEYS = {
    "sage_orders": ["OrderID"], "sap_orders": ["VBELN"], "order_lines": ["source_system", "order_id", "line_number"],
    "sage_invoices": ["InvoiceID"], "sap_invoices": ["INVNUM"], "shipments": ["shipment_number", "line_number"],
    "po_lines": ["po_number", "po_line"],
}


def described(rows: DataFrame, columns: list[str], keys: list[str], cursor: str) -> DataFrame:
    """Rows with their document, change time and a digest of ``columns`` but for the landing time."""
    parts = [p for k in keys for p in (F.lit("/"), F.col(k).cast("string"))][1:]
    content = payload(rows.select(*[c for c in columns if c != "landed_at"]))
    return rows.withColumns({"document_key": F.concat(*parts), "_changed": F.col(cursor), "_content": F.unhex(F.md5(content))})


def compare(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Documents whose newest rows are not all stored. Both sides as ``described``."""
    brief = ["document_key", "_changed", "_content"]
    rows = source.select(*brief, F.lit(False).alias("_stored")).unionAll(stored.select(*brief, F.lit(True)))
    # dealt out by document once, for both aggregations
    distinct = rows.filter("document_key IS NOT NULL").repartition("document_key").groupBy(*brief).agg(F.max("_stored").alias("_stored"))
    newest = F.max(F.struct("_changed", (~F.col("_stored")).alias("lacking")))
    return distinct.groupBy("document_key").agg(
        newest.alias("_newest"), F.max(F.when(F.col("_stored"), F.col("_changed"))).alias("stored_changed_at"),
        F.max("_stored").alias("_any")).filter("_newest.lacking").select(
        "document_key", F.when(F.col("_any"), "outdated").otherwise("missing").alias("finding"),
        F.col("_newest._changed").alias("source_changed_at"), "stored_changed_at")


def load_and_repair(wh: Warehouse, feed: DataFrame, name: str, cursor: str) -> DataFrame:
    """Run the due monthly cursor loads of a feed, then reload every document they left missing or outdated.

    Returns the findings. Fails if a second comparison still finds any.
    """
    keys, table = DOCUMENT_KEYS[name], f"lookback_{name}"
    lookback.catch_up(wh, feed, name, cursor, days=0)
    source, fetched = described(feed, feed.columns, keys, cursor), wh.read("bronze", table)
    if fetched is None:
        fetched = feed.limit(0)
    stored = described(fetched, feed.columns, keys, cursor)
    findings = f"repair_findings_{name}"
    wh.publish("etl", findings, compare(source, stored).select(F.lit(name).alias("source_table"), "*"))
    found = wh.current("etl", findings)

    again = new_rows(source.join(found, "document_key", "left_semi"), stored, ["document_key", "_content"])
    again = again.select(*feed.columns, F.lit("repaired").alias("arrival"),
                         F.date_format(F.add_months("landed_at", 1), "yyyyMM").cast("int").alias("run_month"))
    wh.append("bronze", table, again.withColumn("row_digest", F.md5(payload(again))), ["run_month"])
    repaired = wh.read("bronze", table)
    if repaired is not None and not compare(source, described(repaired, feed.columns, keys, cursor)).isEmpty():
        raise RuntimeError(f"{name}: documents are still missing or outdated after the repair")
    return found
