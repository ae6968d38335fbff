"""The pipeline: bronze load, silver transform, gold load and the full run.

Each step reads its inputs from the warehouse, computes the next state as a
lazy plan and writes it with one action per table. Data is always published
before the control state that depends on it (bronze rows before cursors,
silver rows before the processed-load marker), so a crash between the two
repeats work on restart and never loses or doubles rows: bronze skips rows
already staged under the same load id, silver orders insert only numbers they
do not hold yet, invoices and facts append a new version of each changed row
(``operators.versions``), and dimensions merge the current masters into their
stored versions, so a surrogate key never changes its meaning.

A delivery may hold only part of a feed. Feeds without a bronze stage are kept
whole under ``landing``, and the tables built from them read every row
delivered so far.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.dates import ts_ntz
from ledgerhouse.operators import cdc
from ledgerhouse.operators.conform import new_rows
from ledgerhouse.operators.deadletters import to_dead_letters
from ledgerhouse.operators.scd import scd2_merge
from ledgerhouse.operators.staging import payload, stage
from ledgerhouse.operators.versions import BOOKKEEPING, changed_rows, current_rows
from ledgerhouse.plans import gold, silver, views
from ledgerhouse.plans.star import BUSINESS_DATES
from ledgerhouse.sources import registry
from ledgerhouse.sources.feeds import Feeds
from ledgerhouse.sources.sinks import Warehouse

LOG_DDL = ("job_id string, job_name string, event_time timestamp_ntz, status string, "
           "rows_processed int, error_message string, load_id string")


class RunStopped(Exception):
    """Raised by the stop hook to simulate a crash at a fixed point."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def log_event(wh: Warehouse, job_id: str, job_name: str, status: str, now: datetime,
              load_id: str | None, rows: int = 0, error: str | None = None) -> None:
    row = wh.spark.createDataFrame([(job_id, job_name, now, status, rows, error, load_id)], LOG_DDL)
    wh.append("etl", "pipeline_log", row)


def _write_counted(df: DataFrame, write) -> int:
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def record_rejects(wh: Warehouse, letters: DataFrame) -> int:
    """Append the dead letters whose payload is not recorded yet for their table."""
    known = wh.read("etl", "dead_letter")
    if known is not None:
        letters = new_rows(letters, known, ["source_system", "source_table", "payload"])
    return _write_counted(letters, lambda d: wh.append("etl", "dead_letter", d))


def _dead_letter(wh: Warehouse, rows: DataFrame, source_system, source_table: str,
                 error: str, now: datetime) -> int:
    """Dead-letter staged rows, keeping the landed payload so they can be replayed."""
    return record_rejects(wh, to_dead_letters(rows, source_system, source_table, error, now,
                                               payload_json=F.col("raw_payload")))


class Logged:
    """Context manager logging Running, then Success or Failed (with a dead letter)."""

    def __init__(self, wh: Warehouse, job_name: str, now: datetime, load_id: str | None):
        self.wh, self.job_name, self.now, self.load_id = wh, job_name, now, load_id
        self.job_id = f"run-{uuid.uuid4().hex[:12]}"
        self.rows = 0

    def __enter__(self):
        log_event(self.wh, self.job_id, self.job_name, "Running", self.now, self.load_id)
        return self

    def __exit__(self, exc_type, exc, tb):
        if exc_type is None:
            log_event(self.wh, self.job_id, self.job_name, "Success", self.now, self.load_id,
                      self.rows)
        elif not issubclass(exc_type, RunStopped):
            msg = f"{exc_type.__name__}: {exc}"
            log_event(self.wh, self.job_id, self.job_name, "Failed", self.now, self.load_id, 0, msg)
            spark = self.wh.spark
            failure = spark.createDataFrame([(self.job_name, msg)], "job string, error string")
            self.wh.append("etl", "dead_letter", to_dead_letters(
                failure, "pipeline", self.job_name, msg, self.now))
        return False


# ---------------------------------------------------------------- bronze

def run_bronze_load(wh: Warehouse, feeds: Feeds, load_id: str, load_seq: int, now: datetime,
                    stop_before_cursors: bool = False, specs=registry.BRONZE_FEEDS) -> DataFrame:
    """Stage the feeds (all five by default) under one load id, then advance each cursor.

    Returns (source_system, source_table, rows_staged, new_watermark).
    """
    with Logged(wh, "bronze_load", now, load_id) as run:
        marks = wh.current("etl", "watermarks")
        counts: dict[str, int] = {}
        loads: dict[str, DataFrame] = {}
        for spec in specs:
            stored = None
            if marks is not None:
                stored = marks.filter((F.col("source_system") == spec.source_system)
                                      & (F.col("source_table") == spec.source_table)).agg(
                    F.max("last_watermark_value")).scalar()
            existing = wh.read("bronze", spec.bronze_table)
            batch = stage(feeds(spec.name), spec, load_id, load_seq, now, stored, existing)
            loads[spec.bronze_table] = batch
            counts[spec.bronze_table] = _write_counted(
                batch, lambda d, s=spec: wh.append("bronze", s.bronze_table, d, ["load_seq"]))
        if stop_before_cursors:
            raise RunStopped("stopped after staging, before cursors moved")
        batches = []
        for spec in specs:
            staged = wh.read("bronze", spec.bronze_table)
            # a feed that never had a row has no bronze table yet
            this_load = loads[spec.bronze_table] if staged is None else staged.filter(
                (F.col("load_seq") == load_seq) & (F.col("load_id") == load_id))
            batches.append(cdc.batch_watermarks(this_load, spec.source_system, spec.source_table,
                                                spec.cursor))
        wh.publish("etl", "watermarks", cdc.advance_watermarks(marks, _union(batches), now))
        run.rows = sum(counts.values())
    marks = wh.current("etl", "watermarks")
    summary = wh.spark.createDataFrame(
        [(s.source_system, s.source_table, counts[s.bronze_table]) for s in specs],
        "source_system string, source_table string, rows_staged bigint")
    return summary.join(marks, ["source_system", "source_table"], "left").select(
        "source_system", "source_table", "rows_staged",
        F.col("last_watermark_value").alias("new_watermark"))


# ---------------------------------------------------------------- silver

def _bronze_as_feed(wh: Warehouse, spec, upto: int) -> DataFrame | None:
    """Every staged row of the loads up to ``upto``, under its feed's column names."""
    b = wh.read("bronze", spec.bronze_table)
    if b is None:
        return None
    return b.filter(F.col("load_seq") <= upto).select(
        "stage_id", "load_seq", "raw_payload", *spec.staged_columns,
        F.col("last_modified").alias(spec.cursor))


def _load_range(wh: Warehouse) -> tuple[int, int]:
    """(last load processed, newest load staged), fixed once at the start of a
    run so that a load staged meanwhile is left to the next run."""
    progress = wh.current("etl", "silver_progress")
    after = 0 if progress is None else progress.agg(F.max("last_load_seq")).first()[0] or 0
    staged = [wh.read("bronze", s.bronze_table) for s in registry.BRONZE_FEEDS]
    staged = [s.select("load_seq") for s in staged if s is not None]
    upto = _union(staged).agg(F.max("load_seq")).first()[0] if staged else None
    return after, max(after, upto or 0)


def _landed(wh: Warehouse, feeds: Feeds, name: str) -> DataFrame:
    """Add the feed's rows that were not delivered before to its landing table
    and return every row delivered so far. Rows are told apart by a digest of
    their whole content, so only digests of the landing table are shuffled. They
    are not stored, because they would take up half as much as the rows."""
    rows, known = feeds(name), wh.read("landing", name)
    if known is not None:
        digest = F.unhex(F.md5(payload(rows))).alias("row_digest")
        rows = new_rows(rows.select("*", digest), known.select(digest), ["row_digest"]).drop("row_digest")
    wh.append("landing", name, rows)
    return wh.read("landing", name).select(*rows.columns)


# Grain of the tables stored as row versions. The month is part of a fact's
# grain, so filters on it prune files; a row that moves to another month is
# removed from the old one and gets a new key.
GRAINS = {
    "silver_invoice": ["invoice_number"],
    "FactSalesOrder": ["DateMonth", "OrderNumber", "OrderLineNumber"],
    "FactInventory": ["DateMonth", "ProductSKU", "WarehouseID", "DateKey"],
    "FactProcurement": ["DateMonth", "PONumber", "POLineNumber"],
    "FactShipment": ["DateMonth", "ShipmentNumber", "ShipmentLineNumber"],
}
SNAPSHOTS = ("silver_customer", "silver_product", "silver_vendor", "silver_location",
             "silver_shipment", "silver_inventory", "silver_purchase_order", "silver_order_line")


def stored_table(wh: Warehouse, layer: str, table: str, columns: list[str] | None = None) -> DataFrame | None:
    """The current rows of a silver, gold or bronze table (None when never written).
    Tables of row versions can be read with some ``columns`` beside their grain only."""
    if table in SNAPSHOTS or table.startswith("Dim"):
        return wh.current(layer, table)
    rows = wh.read(layer, table)
    if rows is None or table not in GRAINS:
        return rows
    writes = rows.agg(F.min("change_seq"), F.max("change_seq")).first()
    if writes[0] == writes[1]:  # each write has its own number, so no row has a second version yet
        return rows.filter("NOT is_removed").drop(*BOOKKEEPING)
    return current_rows(rows, GRAINS[table], columns)


def _replace_if_changed(wh: Warehouse, layer: str, table: str, new: DataFrame) -> int:
    """Publish ``new`` as the next snapshot when it differs from the current one;
    return the number of rows added or changed."""
    old = wh.current(layer, table)
    if old is None:
        # first snapshot: write once, then count the written files (footers only)
        return wh.spark.read.parquet(wh.publish(layer, table, new)).count()
    n = new.exceptAll(old.select(*new.columns)).count()
    if n:
        wh.publish(layer, table, new)
    return n


def _merge_rows(wh: Warehouse, layer: str, table: str, new: DataFrame, surrogate: str | None = None,
                complete: bool = True, partition_by=None) -> int:
    """Append a new version of every row that differs from the stored one;
    return how many."""
    rows = changed_rows(new, wh.read(layer, table), GRAINS[table], surrogate, complete, in_place=True)
    return _write_counted(rows, lambda d: wh.append(layer, table, d, partition_by))


def run_silver_transform(wh: Warehouse, feeds: Feeds, now: datetime,
                         load_id: str | None = None) -> DataFrame:
    """Silver orders, invoices, customers and products over every unprocessed load.

    Orders are inserted once; a later change of an invoice replaces its row.

    Returns (table_name, rows_written, rows_rejected).
    """
    with Logged(wh, "silver_transform", now, load_id) as run:
        after, upto = _load_range(wh)
        sage_o, sap_o, sage_i, sap_i = [
            _bronze_as_feed(wh, s, upto) for s in (registry.SAGE_ORDERS, registry.SAP_ORDERS,
                                                   registry.SAGE_INVOICES, registry.SAP_INVOICES)]
        fresh = F.col("load_seq") > after
        out = {}
        rejected = {}
        if sage_o is not None and sap_o is not None:
            sage_new, sap_new = sage_o.filter(fresh), sap_o.filter(fresh)
            rejected["silver_sales_order"] = (
                _dead_letter(wh, sage_new.filter(F.col("OrderID").isNull()), "sage", "sales_orders",
                             "OrderID is null", now)
                + _dead_letter(wh, sap_new.filter(F.col("VBELN").isNull()), "sap", "sales_orders",
                               "VBELN is null", now))
            orders = new_rows(silver.silver_orders(sage_new, sap_new, "stage_id"),
                              wh.read("silver", "silver_sales_order"), ["order_number"])
            out["silver_sales_order"] = _write_counted(
                orders, lambda d: wh.append("silver", "silver_sales_order", d))
        all_orders = wh.read("silver", "silver_sales_order")
        if sage_i is not None and sap_i is not None and all_orders is not None:
            rejected["silver_invoice"] = _dead_letter(
                wh, sage_i.filter(fresh & F.col("InvoiceID").isNull()), "sage", "invoices",
                "InvoiceID is null", now) + _dead_letter(
                wh, sap_i.filter(fresh & F.col("INVNUM").isNull()), "sap", "invoices",
                "INVNUM is null", now)
            # invoices staged by the new loads, and those whose order they brought
            brought = sage_new.select(F.col("OrderID").alias("_order")).union(sap_new.select("VBELN"))
            touched = _union([
                sage_i.filter(fresh).select(F.col("InvoiceID").alias("_invoice")),
                sap_i.filter(fresh).select(F.col("INVNUM").alias("_invoice")),
                sage_i.join(brought, F.col("OrderID") == F.col("_order"), "left_semi")
                      .select(F.col("InvoiceID").alias("_invoice")),
                sap_i.join(brought, F.col("VBELN") == F.col("_order"), "left_semi")
                     .select(F.col("INVNUM").alias("_invoice"))])
            inv = silver.silver_invoices(
                sage_i.join(touched, F.col("InvoiceID") == F.col("_invoice"), "left_semi"),
                sap_i.join(touched, F.col("INVNUM") == F.col("_invoice"), "left_semi"),
                all_orders, "stage_id")
            out["silver_invoice"] = _merge_rows(wh, "silver", "silver_invoice", inv, complete=False)
        out["silver_customer"] = _replace_if_changed(
            wh, "silver", "silver_customer", silver.silver_customers(_landed(wh, feeds, "partner_feed")))
        out["silver_product"] = _replace_if_changed(
            wh, "silver", "silver_product", silver.silver_products(_landed(wh, feeds, "product_feed")))
        if upto > after:
            wh.publish("etl", "silver_progress",
                       wh.spark.range(1).select(F.lit(upto).cast("long").alias("last_load_seq")))
        run.rows = sum(out.values())
    names = ["silver_sales_order", "silver_invoice", "silver_customer", "silver_product"]
    return wh.spark.createDataFrame(
        [(n, out.get(n, 0), rejected.get(n, 0)) for n in names],
        "table_name string, rows_written bigint, rows_rejected bigint")


# ---------------------------------------------------------------- gold

def _merge_dimension(wh: Warehouse, table: str, surrogate: str, built: DataFrame, tracked,
                     now: datetime) -> None:
    """Load a Type 2 dimension. ``built`` is the dimension made from the whole
    silver history: the first load stores it; later loads merge only its current
    rows, so stored versions keep their keys and only close or gain successors."""
    stored = wh.current("gold", table)
    if stored is not None:
        carry = [c for c in built.columns if c not in {
            surrogate, "NaturalKey", "VersionNumber", "IsCurrent", "ValidFrom", "ValidTo"}]
        # a version never closes before it opened
        as_of = F.greatest(ts_ntz(now), F.col("ValidFrom"))
        built = scd2_merge(stored, built.filter(F.col("IsCurrent") & (F.col(surrogate) > 0)),
                           "NaturalKey", tracked, as_of, surrogate, carry)
    _replace_if_changed(wh, "gold", table, built)


def _merge_fact(wh: Warehouse, table: str, rows: DataFrame, surrogate: str) -> int:
    month = F.coalesce((F.col("DateKey") / 100).cast("int"), F.lit(0))
    return _merge_rows(wh, "gold", table, rows.withColumn("DateMonth", month), surrogate,
                       partition_by=["DateMonth"])


def load_sales_fact(wh: Warehouse, orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame,
                    locations: DataFrame, currencies: DataFrame, calendar: DataFrame, now: datetime) -> int:
    """Store the sales fact; rows without a date in the calendar become dead
    letters. A rerun adds neither twice. Returns the number of rows written."""
    # stored, so that Spark knows how few they are and leaves the lines of all other orders where they are
    undated = wh.spark.read.parquet(wh.publish("etl", "undated_orders", gold.undated_orders(orders, calendar)))
    record_rejects(wh, to_dead_letters(gold.sales_fact_rejects(undated, lines, calendar), "gold", "FactSalesOrder",
                                       "OrderDate is null or outside the calendar", now))
    return _merge_fact(wh, "FactSalesOrder", gold.fact_sales_order(
        orders, lines, customers, products, locations, currencies, calendar), "SalesOrderKey")


def load_order_lines(wh: Warehouse, feeds: Feeds) -> None:
    """Silver order lines of the stored orders, over every line delivered so far."""
    orders = wh.read("silver", "silver_sales_order")
    if orders is not None:
        _replace_if_changed(wh, "silver", "silver_order_line",
                            silver.silver_order_lines(_landed(wh, feeds, "order_lines"), orders))


GOLD_TABLES = ["DimDate", "DimCurrency", "DimProduct", "DimCustomer", "DimVendor", "DimLocation",
               "FactSalesOrder", "FactInventory", "FactProcurement", "FactShipment"]


def run_gold_load(wh: Warehouse, feeds: Feeds, now: datetime, load_id: str | None = None) -> DataFrame:
    """Calendar, currency and the Type 2 dimensions, then the four facts.

    After the run each fact holds exactly the rows that its silver tables give,
    with current dimension keys. Returns (table_name, row_count) after the run.
    """
    spark = wh.spark
    with Logged(wh, "gold_load", now, load_id) as run:
        orders = wh.read("silver", "silver_sales_order")
        # silver tables without a bronze stage are conformed from their landed rows
        shipments = _landed(wh, feeds, "shipments")
        record_rejects(wh, to_dead_letters(shipments.filter(F.col("order_id").isNull()),
                                            F.col("source_system"), "shipments",
                                            "order_id is null", now))
        for table, df in [
                ("silver_vendor", silver.silver_vendors(_landed(wh, feeds, "partner_feed"))),
                ("silver_location", silver.silver_locations(_landed(wh, feeds, "sites"))),
                ("silver_shipment", silver.silver_shipments(shipments)),
                ("silver_inventory", silver.silver_inventory(_landed(wh, feeds, "stock_readings"))),
                ("silver_purchase_order", silver.silver_purchase_orders(_landed(wh, feeds, "po_lines")))]:
            _replace_if_changed(wh, "silver", table, df)
        load_order_lines(wh, feeds)

        dated = [(feeds(t), c) for t, c in BUSINESS_DATES.items()]
        calendar = wh.current("gold", "DimDate")
        if calendar is not None:
            dated.append((calendar, ["FullDate"]))  # a calendar only grows
        _replace_if_changed(wh, "gold", "DimDate", gold.dim_date(spark, *gold.business_years(dated)))
        calendar = wh.current("gold", "DimDate")
        rates, currencies = gold.currency_rates(feeds("sap_orders")), wh.current("gold", "DimCurrency")
        if currencies is not None:
            newer = currencies.select(F.col("CurrencyCode").alias("_code"), F.col("RateDate").alias("_at"))
            rates = rates.join(newer, (F.col("CurrencyCode") == F.col("_code"))
                               & (F.col("_at") > F.col("RateDate")), "left_anti")
        _replace_if_changed(wh, "gold", "DimCurrency", gold.dim_currency(rates, currencies))
        silver_rows = {t: wh.current("silver", t) for t in SNAPSHOTS}
        for table, key, built, tracked in [
                ("DimProduct", "ProductKey", gold.dim_product(silver_rows["silver_product"]),
                 gold.PRODUCT_TRACKED),
                ("DimCustomer", "CustomerKey", gold.dim_customer(silver_rows["silver_customer"]),
                 gold.CUSTOMER_TRACKED),
                ("DimVendor", "VendorKey", gold.dim_vendor(silver_rows["silver_vendor"]),
                 gold.VENDOR_TRACKED),
                ("DimLocation", "LocationKey", gold.dim_location(silver_rows["silver_location"]), [])]:
            _merge_dimension(wh, table, key, built, tracked, now)

        cur = {n: wh.current("gold", n) for n in GOLD_TABLES[:6]}
        lines = silver_rows["silver_order_line"]
        written = 0
        if orders is not None:
            written += load_sales_fact(wh, orders, lines, cur["DimCustomer"], cur["DimProduct"],
                                       cur["DimLocation"], cur["DimCurrency"], calendar, now)
            written += _merge_fact(wh, "FactShipment", gold.fact_shipment(
                silver_rows["silver_shipment"], orders, lines, cur["DimCustomer"],
                cur["DimProduct"], cur["DimLocation"]), "ShipmentKey")
        written += _merge_fact(wh, "FactInventory", gold.fact_inventory(
            silver_rows["silver_inventory"], cur["DimProduct"], cur["DimLocation"]), "InventoryKey")
        written += _merge_fact(wh, "FactProcurement", gold.fact_procurement(
            silver_rows["silver_purchase_order"], cur["DimVendor"], cur["DimProduct"],
            cur["DimCurrency"]), "ProcurementKey")
        run.rows = written
    return gold_counts(wh)


def gold_counts(wh: Warehouse) -> DataFrame:
    counts = []
    for name in GOLD_TABLES:
        t = stored_table(wh, "gold", name, [])
        counts.append((name, 0 if t is None else t.count()))
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------- views

def publish_views(wh: Warehouse) -> DataFrame:
    """Store the serving views of the present warehouse as new snapshots; returns (table_name, row_count)."""
    table = lambda name: stored_table(wh, "gold", name)
    customers, products, places = table("DimCustomer"), table("DimProduct"), table("DimLocation")
    built = {
        "sales_orders_list": views.sales_orders_list(table("FactSalesOrder"), customers, products, places),
        "invoices_list": views.invoices_list(stored_table(wh, "silver", "silver_invoice"), customers),
        "inventory_summary": views.inventory_summary(table("FactInventory"), products, places, table("DimDate")),
        "customer_orders": views.customer_orders(table("FactSalesOrder"), customers, products),
        "procurement_summary": views.procurement_summary(table("FactProcurement"), table("DimVendor"), products, table("DimCurrency")),
        "shipment_tracking": views.shipment_tracking(table("FactShipment"), customers, products, places),
    }
    counts = [(name, wh.spark.read.parquet(wh.publish("views", name, view)).count()) for name, view in built.items()]
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------- whole chain

def run_full(wh: Warehouse, feeds: Feeds, load_id: str, load_seq: int, now: datetime) -> DataFrame:
    """Raw feeds to gold and the serving views under one load id; returns (step, table_name, rows)."""
    with Logged(wh, "full_run", now, load_id) as run:
        b = run_bronze_load(wh, feeds, load_id, load_seq, now)
        s = run_silver_transform(wh, feeds, now, load_id)
        g = run_gold_load(wh, feeds, now, load_id)
        v = publish_views(wh)
        run.rows = int(b.agg(F.sum("rows_staged")).first()[0] or 0)
    return _union([
        b.select(F.lit("bronze").alias("step"),
                 F.concat("source_system", F.lit("."), "source_table").alias("table_name"),
                 F.col("rows_staged").alias("rows")),
        s.select(F.lit("silver").alias("step"), "table_name", F.col("rows_written").alias("rows")),
        g.select(F.lit("gold").alias("step"), "table_name", F.col("row_count").alias("rows")),
        v.select(F.lit("views").alias("step"), "table_name", F.col("row_count").alias("rows")),
    ])


RESTART_TABLES = ["silver_sales_order", "silver_invoice", "silver_customer", "silver_product",
                  "silver_order_line"]


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often; only digests of the rows are shuffled."""
    digests = [rows.select(F.unhex(F.md5(payload(a))).alias("row"), F.lit(side).alias("side")) for rows, side in ((a, 1), (b, -1))]
    return digests[0].unionAll(digests[1]).groupBy("row").agg(F.sum("side").alias("more")).filter("more <> 0").isEmpty()


def restart_check(spark: SparkSession, feeds: Feeds, clean_root: str, crash_root: str,
                  load_id: str, load_seq: int, now: datetime) -> DataFrame:
    """Run once cleanly; run again with a stop between staging and cursors and
    restart with the same load id; compare every bronze and silver table. A
    bronze table matches when its rows and its cursor do."""
    clean, crash = Warehouse(spark, clean_root), Warehouse(spark, crash_root)
    try:
        run_bronze_load(crash, feeds, load_id, load_seq, now, stop_before_cursors=True)
    except RunStopped:
        pass
    for wh in (clean, crash):
        run_bronze_load(wh, feeds, load_id, load_seq, now)
        run_silver_transform(wh, feeds, now, load_id)
        load_order_lines(wh, feeds)

    def cursor(wh: Warehouse, spec):
        marks = wh.current("etl", "watermarks").filter(
            (F.col("source_system") == spec.source_system) & (F.col("source_table") == spec.source_table))
        return [tuple(r) for r in marks.select("watermark_column", "last_watermark_value").collect()]

    rows = []
    for spec in registry.BRONZE_FEEDS:
        a, b = [stored_table(w, "bronze", spec.bronze_table).drop("created_at") for w in (clean, crash)]
        rows.append((spec.bronze_table, b.count(),
                     _same_rows(a, b) and cursor(clean, spec) == cursor(crash, spec)))
    for table in RESTART_TABLES:
        a, b = [stored_table(w, "silver", table) for w in (clean, crash)]
        rows.append((table, b.count(), _same_rows(a, b)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, matches_clean_run boolean")
