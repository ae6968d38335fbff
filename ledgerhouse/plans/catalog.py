"""Named queries: each takes (spark, feed root) and returns a lazy DataFrame
with the documented columns. They read the raw feeds under the root and build
whatever silver and gold tables they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.plans import views
from ledgerhouse.plans.silver import (INVENTORY_COLUMNS, INVOICE_COLUMNS, LINE_COLUMNS,
                                      ORDER_COLUMNS, PO_COLUMNS, SHIPMENT_COLUMNS)
from ledgerhouse.plans.star import Star
from ledgerhouse.plans import accounts, deliveries, lookback, mapping, parking, pipeline, repair, trends
from ledgerhouse.plans.gold import readable_rates
from ledgerhouse.session import new_run_dir
from ledgerhouse.sources.sinks import Warehouse, export_screen
from ledgerhouse.functions.dates import ts_ntz
from ledgerhouse.functions.text import normalized_email, normalized_name
from ledgerhouse.operators import cdc, deadletters, diagnostics, entities, runs, validate
from ledgerhouse.operators.access import visible_to
from ledgerhouse.operators.dedup import dedup_latest as _dedup_latest
from ledgerhouse.operators.dedup import first_by_priority, latest_per_key
from ledgerhouse.operators.keys import assign_keys
from ledgerhouse.operators.lookup import point_in_time_lookup as _pit
from ledgerhouse.operators.replay import replay
from ledgerhouse.operators.retention import purge
from ledgerhouse.operators.staging import stage
from ledgerhouse.plans import reports
from ledgerhouse.plans.silver import SOURCE_PRIORITY
from ledgerhouse.sources import registry
from ledgerhouse.sources.schemas import FEED_SCHEMAS


def _star(spark: SparkSession, root: str) -> Star:
    return Star(spark, root)


# ---------------------------------------------------------------- silver

def _loaded(spark: SparkSession, root: str, table: str, feed: str, *steps: str) -> DataFrame:
    """Run the steps of a delivery into a new warehouse, dead letters included; returns the stored table."""
    wh, feeds = Warehouse(spark, new_run_dir(spark, table)), _star(spark, root).feeds
    delivery = deliveries.Delivery(wh, feeds, DEFAULT_LOAD_SEQ, run_clock(feeds, [feed]))
    for step in steps:
        getattr(delivery, step)()
    return delivery.table(table)


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "silver_orders", "sage_orders", "load_orders").select(*ORDER_COLUMNS)


def silver_invoices(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "silver_invoices", "sage_invoices", "load_orders", "load_invoices").select(*INVOICE_COLUMNS)


def silver_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).silver_order_lines.select(*LINE_COLUMNS)


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).silver_customers


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).silver_products


def silver_vendors(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).silver_vendors.drop("source_system")


def silver_locations(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).silver_locations.select(
        "natural_key", "warehouse_id", "location_name", "location_type", "city", "country",
        "region", "version_number", "is_current")


def silver_shipments(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "silver_shipments", "shipments", "load_shipments").select(*SHIPMENT_COLUMNS)


def silver_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).silver_inventory.select(*INVENTORY_COLUMNS)


def silver_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).silver_purchase_orders.select(*PO_COLUMNS)


# ---------------------------------------------------------------- gold

def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_date


def dim_currency(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_currency.drop("CurrencyKey")


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_customer.select(
        "NaturalKey", "VersionNumber", "CustomerName", "Region", "Segment", "CustomerAddress",
        "CustomerCity", "CustomerPostalCode", "IsCurrent", "ValidFrom", "ValidTo")


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_product.select(
        "NaturalKey", "VersionNumber", "Name", "Category", "Subcategory", "UnitOfMeasure",
        "StandardCost", "SupplierID", "IsCurrent", "ValidFrom", "ValidTo")


def dim_vendor(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_vendor.select(
        "NaturalKey", "VersionNumber", "VendorName", "Category", "PaymentTerms", "IsCurrent",
        "ValidFrom", "ValidTo")


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_location.select(
        "NaturalKey", "WarehouseID", "WarehouseName", "Region", "Country", "VersionNumber",
        "IsCurrent")


def fact_sales_order(spark: SparkSession, root: str) -> DataFrame:
    """Load the sales fact into a new warehouse, dead letters included; returns the stored rows."""
    s, wh = _star(spark, root), Warehouse(spark, new_run_dir(spark, "fact_sales_order"))
    pipeline.load_sales_fact(wh, s.silver_orders, s.silver_order_lines, s.dim_customer, s.dim_product, s.dim_location,
                             s.dim_currency, s.order_calendar, run_clock(s.feeds, ["sage_orders", "sap_orders"]))
    stored = pipeline.stored_table(wh, "gold", "FactSalesOrder")
    return (s.fact_sales_order if stored is None else stored).select(
        "OrderNumber", "OrderLineNumber", "DateKey", "OrderDate", "CustomerNaturalKey",
        "ProductSKU", "QuantityOrdered", "UnitPrice", "TotalAmount", "DiscountAmount", "Loading",
        "CurrencyCode")


def fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_inventory.select(
        "ProductSKU", "WarehouseID", "DateKey", "QuantityOnHand", "QuantityReserved",
        "QuantityAvailable", "UnitCost", "InventoryValue")


def fact_procurement(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_procurement.select(
        "PONumber", "POLineNumber", "DateKey", "VendorID", "ProductSKU", "QuantityOrdered",
        "QuantityReceived", "UnitCost", "TotalAmount", "Status")


def fact_shipment(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_shipment.select(
        "ShipmentNumber", "ShipmentLineNumber", "DateKey", "OrderNumber", "QuantityShipped",
        "UnitPrice", "TotalAmount", "Carrier", "TrackingNumber")


# ---------------------------------------------------------------- views

def sales_orders_list(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    v = views.sales_orders_list(s.fact_sales_order, s.dim_customer, s.dim_product, s.dim_location)
    return v.select("OrderNumber", "OrderLineNumber", "OrderDate", "CustomerName", "Region", "ProductName",
                    "Category", "WarehouseName", "CurrencyCode", "QuantityOrdered", "UnitPrice", "TotalAmount",
                    "TaxAmount", "OrderStatus", "RowCreatedDate")


def invoices_list(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return views.invoices_list(s.silver_invoices, s.dim_customer).select(
        "InvoiceNumber", "OrderNumber", "InvoiceDate", "Amount", "PaidAmount", "OutstandingAmount",
        "PaymentStatus", "CustomerName")


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return views.inventory_summary(s.fact_inventory, s.dim_product, s.dim_location, s.dim_date).select(
        "FullDate", "ProductSKU", "WarehouseID", "ProductName", "WarehouseName", "QuantityOnHand",
        "QuantityAvailable", "InventoryValue")


def customer_orders(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return views.customer_orders(s.fact_sales_order, s.dim_customer, s.dim_product).select(
        "OrderNumber", "OrderLineNumber", "CustomerName", "Region", "Segment", "ProductName",
        "OrderDate", "TotalAmount")


def procurement_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return views.procurement_summary(s.fact_procurement, s.dim_vendor, s.dim_product,
                                     s.dim_currency).select(
        "PONumber", "POLineNumber", "PODate", "VendorName", "ProductName", "QuantityReceived",
        "TotalAmount", "Status")


def shipment_tracking(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return views.shipment_tracking(s.fact_shipment, s.dim_customer, s.dim_product,
                                   s.dim_location).select(
        "ShipmentNumber", "ShipmentLineNumber", "ShipDate", "CustomerName", "WarehouseName",
        "Carrier", "TrackingNumber", "TotalAmount")


# ---------------------------------------------------------------- parameters
# Query parameters that the feeds do not carry. Clocks default to the latest
# time recorded in the data read, so reruns over the same data repeat exactly.

DEFAULT_LOAD_ID = "load-00001"
DEFAULT_LOAD_SEQ = 1
EXTRACT_FROM = "2024-01-01 00:00:00"            # cdc_extract lower bound (exclusive)
EXTRACT_TO = "2024-12-31 23:59:59.999999"       # cdc_extract upper bound (inclusive)
BATCH_ROWS = 10_000                              # batch_limit cap
REPORTING_ROLE = "sales"                         # role_filter role


def latest(df: DataFrame, column: str):
    """Scalar subquery: the largest value of ``column``."""
    return df.agg(F.max(column)).scalar()


def feed_clock(feeds, names) -> "F.Column":
    """Latest landing time over the named feeds: the moment the run happens."""
    parts = [feeds(n).select(F.col("landed_at").alias("t")) for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(F.max("t")).scalar()


# ---------------------------------------------------------------- bronze and CDC

BRONZE_OUT = ["stage_id", "source_system", "load_id", "last_modified", "is_deleted", "natural_key",
              "raw_payload"]


def _bronze(spark: SparkSession, root: str, spec) -> DataFrame:
    """Load one feed into a new warehouse: append its bronze table, advance the
    cursor, log the run. Returns the rows of the table."""
    feeds = _star(spark, root).feeds
    wh, now = Warehouse(spark, new_run_dir(spark, spec.bronze_table)), run_clock(feeds, [spec.name])
    pipeline.run_bronze_load(wh, feeds, DEFAULT_LOAD_ID, DEFAULT_LOAD_SEQ, now, specs=[spec])
    staged = wh.read("bronze", spec.bronze_table)
    if staged is None:  # the feed has no rows
        staged = stage(feeds(spec.name), spec, DEFAULT_LOAD_ID, DEFAULT_LOAD_SEQ, now)
    return staged.select(*BRONZE_OUT, *spec.staged_columns)


def bronze_sage_orders(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, registry.SAGE_ORDERS)


def bronze_sage_invoices(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, registry.SAGE_INVOICES)


def bronze_sap_orders(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, registry.SAP_ORDERS)


def bronze_sap_invoices(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, registry.SAP_INVOICES)


def bronze_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, registry.CUSTOM_INVENTORY)


def cdc_extract(spark: SparkSession, root: str) -> DataFrame:
    feed = _star(spark, root).feeds("sage_orders")
    return cdc.extract_changes(feed, "LastModified", ts_ntz(EXTRACT_FROM), ts_ntz(EXTRACT_TO)).select(
        "OrderID", "CustomerID", "TotalAmount", "Status", "LastModified")


def batch_limit(spark: SparkSession, root: str) -> DataFrame:
    feed = _star(spark, root).feeds("sage_orders")
    return cdc.take_batch(feed, "LastModified", "OrderID", BATCH_ROWS).select("OrderID", "LastModified")


def watermark_advance(spark: SparkSession, root: str) -> DataFrame:
    """Cursor table after two loads: everything landed before the midpoint of the
    landing period, then the changes after the stored cursors."""
    feeds = _star(spark, root).feeds
    now = feed_clock(feeds, [f.name for f in registry.BRONZE_FEEDS])
    marks = None
    first, second = [], []
    for spec in registry.BRONZE_FEEDS:
        feed = feeds(spec.name)
        span = feed.agg(F.min("landed_at").alias("a"), F.max("landed_at").alias("b"))
        mid = span.select(F.timestamp_add(
            "SECOND", (F.timestamp_diff("SECOND", "a", "b") / 2).cast("long"), F.col("a"))).scalar()
        early = cdc.extract_changes(feed.filter(F.col("landed_at") < mid), spec.cursor)
        first.append(cdc.batch_watermarks(early, spec.source_system, spec.source_table, spec.cursor,
                                          spec.cursor))
    marks = cdc.advance_watermarks(None, _union(first), mid)
    for spec in registry.BRONZE_FEEDS:
        stored = marks.filter((F.col("source_system") == spec.source_system)
                              & (F.col("source_table") == spec.source_table)).select(
            F.max("last_watermark_value")).scalar()
        batch = cdc.extract_changes(feeds(spec.name), spec.cursor, stored)
        second.append(cdc.batch_watermarks(batch, spec.source_system, spec.source_table, spec.cursor,
                                           spec.cursor))
    return cdc.advance_watermarks(marks, _union(second), now).select(*cdc.WATERMARK_COLUMNS)


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def payload_replay(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    bronze = stage(s.feeds("sage_orders"), registry.SAGE_ORDERS, DEFAULT_LOAD_ID, DEFAULT_LOAD_SEQ)
    return replay(bronze, FEED_SCHEMAS["sage_orders"]).select(
        "stage_id", "OrderID", "CustomerID", "OrderDate", "TotalAmount", "Status", "ShipDate",
        "WarehouseCode", "LastModified", "IsDeleted")


LATE_FEEDS = ["sage_orders", "sap_orders", "order_lines", "sage_invoices", "sap_invoices",
              "shipments", "po_lines", "stock_readings"]


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    feeds = _star(spark, root).feeds
    return cdc.lateness_report({n: (feeds(n), registry.FEEDS_BY_NAME[n].cursor) for n in LATE_FEEDS})


# ---------------------------------------------------------------- run log

def _runs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    events = _star(spark, root).feeds("job_runs")
    return events, runs.fold_run_log(events)


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return _runs(spark, root)[1].drop("duration_ms")


def slow_jobs(spark: SparkSession, root: str) -> DataFrame:
    events, folded = _runs(spark, root)
    return runs.slow_jobs(folded, latest(events, "event_time"))


def job_run_stats(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_stats(_runs(spark, root)[1], exact=True)


def approx_job_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_stats(_runs(spark, root)[1], exact=False).select(
        "job_name", "run_date", "run_count", "p50_duration_ms", "p95_duration_ms", "p99_duration_ms",
        "total_rows")


def retention_purge(spark: SparkSession, root: str) -> DataFrame:
    events = _star(spark, root).feeds("job_runs")
    return purge(events, "event_time", latest(events, "event_time"), 30).select("event_id", "event_time")


# ---------------------------------------------------------------- diagnostics

def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.calendar_gaps(_star(spark, root).dim_date)


def _fact_dates(s: Star) -> dict[str, DataFrame]:
    return {"FactSalesOrder": s.fact_sales_order, "FactInventory": s.fact_inventory,
            "FactProcurement": s.fact_procurement, "FactShipment": s.fact_shipment}


def fact_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return diagnostics.fact_date_gaps(_fact_dates(s), s.dim_date)


def _integrity(s: Star) -> DataFrame:
    cal = (s.dim_date, "DateKey", True)
    parts = [
        diagnostics.orphan_counts(s.fact_sales_order, "FactSalesOrder", {
            "CustomerKey": (s.dim_customer, "CustomerKey", False),
            "ProductKey": (s.dim_product, "ProductKey", False),
            "LocationKey": (s.dim_location, "LocationKey", False)}),
        diagnostics.orphan_counts(s.fact_inventory, "FactInventory", {"DateKey": cal}),
        diagnostics.orphan_counts(s.fact_procurement, "FactProcurement", {"DateKey": cal}),
        diagnostics.orphan_counts(s.fact_shipment, "FactShipment", {"DateKey": cal}),
    ]
    return _union(parts)


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    return _integrity(_star(spark, root))


def _cursor_table(s: Star) -> tuple[DataFrame, "F.Column"]:
    """Cursors after each feed was loaded up to its last arrival, and the time of a check once all were."""
    marks = [cdc.advance_watermarks(None, cdc.batch_watermarks(
        cdc.extract_changes(s.feeds(f.name), f.cursor), f.source_system, f.source_table, f.cursor, f.cursor),
        feed_clock(s.feeds, [f.name])) for f in registry.BRONZE_FEEDS]
    return _union(marks), feed_clock(s.feeds, [f.name for f in registry.BRONZE_FEEDS])


def watermark_staleness(spark: SparkSession, root: str) -> DataFrame:
    marks, now = _cursor_table(_star(spark, root))
    return diagnostics.watermark_staleness(marks, now, 24)


def health_report(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    events = s.feeds("job_runs")
    marks, now = _cursor_table(s)
    return diagnostics.health_report(
        runs.slow_jobs(runs.fold_run_log(events), latest(events, "event_time")),
        diagnostics.calendar_gaps(s.dim_date),
        diagnostics.fact_date_gaps(_fact_dates(s), s.dim_date),
        _integrity(s),
        diagnostics.watermark_staleness(marks, now, 24))


# ---------------------------------------------------------------- dead letters

def _dead_letters(s: Star) -> DataFrame:
    now = feed_clock(s.feeds, ["sage_orders", "sap_orders", "sage_invoices", "shipments"])
    sh = s.feeds("shipments")
    parts = [
        deadletters.to_dead_letters(deadletters.null_key_rejects(s.feeds("sage_orders"), "OrderID"),
                                    "sage", "sales_orders", "OrderID is null", now),
        deadletters.to_dead_letters(deadletters.null_key_rejects(s.feeds("sap_orders"), "VBELN"),
                                    "sap", "sales_orders", "VBELN is null", now),
        deadletters.to_dead_letters(deadletters.null_key_rejects(s.feeds("sage_invoices"), "InvoiceID"),
                                    "sage", "invoices", "InvoiceID is null", now),
        deadletters.to_dead_letters(deadletters.null_key_rejects(sh, "order_id"),
                                    F.col("source_system"), "shipments", "order_id is null", now),
    ]
    return _union(parts)


def dead_letter_capture(spark: SparkSession, root: str) -> DataFrame:
    return _dead_letters(_star(spark, root)).select(
        "source_system", "source_table", "error_message", "retry_count", "created_at", "resolved_at")


def dead_letter_retry(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    dl = assign_keys(_dead_letters(s), ["source_system", "source_table", "payload"], "dead_letter_id")
    now = feed_clock(s.feeds, ["sage_orders", "sap_orders", "sage_invoices", "shipments"])
    return deadletters.retry(dl, now, 3).select("dead_letter_id", "retry_count", "last_retry_at",
                                                "resolved_at")


# ---------------------------------------------------------------- quality

ORDER_STATES = ["Draft", "Submitted", "Confirmed", "Shipped", "Invoiced", "Closed"]
ORDER_EDGES = {"Draft": ["Submitted"], "Submitted": ["Confirmed"], "Confirmed": ["Shipped"],
               "Shipped": ["Invoiced"], "Invoiced": ["Closed"]}
PO_STATES = ["Draft", "Submitted", "Approved", "Received", "Closed"]
PO_EDGES = {"Draft": ["Submitted"], "Submitted": ["Approved"], "Approved": ["Received"],
            "Received": ["Closed"]}
LEGACY_ORDER_STATES = ["Active"]


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    feeds = _star(spark, root).feeds
    checks = [
        ("sage_orders", "OrderID", "LastModified", {
            "nonneg_total": F.col("TotalAmount") >= 0,
            "status_known": F.col("Status").isin(*ORDER_STATES, *LEGACY_ORDER_STATES)}),
        ("stock_readings", "inventory_id", "updated_at", {
            "nonneg_qty": (F.col("quantity_on_hand") >= 0) & (F.col("quantity_reserved") >= 0)
            & (F.col("quantity_available") >= 0)}),
        ("po_lines", "po_number", "modified_at", {
            "over_receipt": F.col("quantity_received") <= F.col("quantity_ordered")}),
    ]
    parts = [validate.validate(feeds(t), rules).select(
        F.lit(t).alias("table_name"), F.col(k).cast("string").alias("row_key"),
        F.col(c).alias("row_cursor"), "failed_rules") for t, k, c, rules in checks]
    return _union(parts)


def unique_keys(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    parts = [
        validate.duplicate_keys(s.silver_customers, ["natural_key"]).select(
            F.lit("silver_customer").alias("table_name"), "natural_key", "current_rows"),
        validate.duplicate_keys(s.silver_products, ["natural_key"]).select(
            F.lit("silver_product").alias("table_name"), "natural_key", "current_rows"),
        validate.duplicate_keys(s.dim_customer, ["NaturalKey"], "IsCurrent").select(
            F.lit("DimCustomer").alias("table_name"), F.col("NaturalKey").alias("natural_key"),
            "current_rows"),
        validate.duplicate_keys(s.dim_product, ["NaturalKey"], "IsCurrent").select(
            F.lit("DimProduct").alias("table_name"), F.col("NaturalKey").alias("natural_key"),
            "current_rows"),
    ]
    return _union(parts).withColumn("current_rows", F.col("current_rows").cast("long"))


def foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    feeds = _star(spark, root).feeds
    orders = feeds("sage_orders").select(F.lit("sage").alias("src"), F.col("OrderID").alias("ono")).unionByName(
        feeds("sap_orders").select(F.lit("sap").alias("src"), F.col("VBELN").alias("ono")))
    lines, inv, sh = feeds("order_lines"), feeds("sage_invoices"), feeds("shipments")
    parts = [
        validate.orphans(lines, orders, ["source_system", "order_id"], ["src", "ono"]).select(
            F.lit("order_lines.order_id").alias("relation"), F.col("order_id").alias("child_key")),
        validate.orphans(inv, feeds("sage_orders"), ["OrderID"], ["OrderID"]).select(
            F.lit("sage_invoices.OrderID").alias("relation"), F.col("OrderID").alias("child_key")),
        validate.orphans(sh, orders, ["source_system", "order_id"], ["src", "ono"]).select(
            F.lit("shipments.order_id").alias("relation"), F.col("order_id").alias("child_key")),
        validate.orphans(sh, feeds("sites"), ["warehouse_code"], ["warehouse_code"]).select(
            F.lit("shipments.warehouse_code").alias("relation"),
            F.col("warehouse_code").alias("child_key")),
    ]
    return _union(parts)


def _transitions(s: Star) -> DataFrame:
    orders = validate.check_transitions(s.feeds("sage_orders"), ["OrderID"], "LastModified", "Status",
                                        ORDER_STATES, ORDER_EDGES, "order_to_cash")
    pos = validate.check_transitions(s.feeds("po_lines"), ["po_number", "po_line"], "modified_at",
                                     "status", PO_STATES, PO_EDGES, "procurement")
    return orders.unionByName(pos)


def state_transitions(spark: SparkSession, root: str) -> DataFrame:
    return _transitions(_star(spark, root))


def role_filter(spark: SparkSession, root: str) -> DataFrame:
    """The status steps that the reporting role may see, with all their columns."""
    return visible_to(_transitions(_star(spark, root)), REPORTING_ROLE)


# ---------------------------------------------------------------- dedup and entities

def dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    feed = _star(spark, root).feeds("sage_orders")
    return _dedup_latest(feed, "OrderID", "LastModified", latest(feed, "LastModified"), 30).select(
        "OrderID", "LastModified", "Status", "TotalAmount")


def _current_partners(partners: DataFrame) -> DataFrame:
    return latest_per_key(partners, ["source_system", "partner_id"],
                          ["modified_at"] + [c for c in partners.columns
                                             if c not in ("source_system", "partner_id", "modified_at")])


def cross_source_dedup(spark: SparkSession, root: str) -> DataFrame:
    partners = _star(spark, root).feeds("partner_feed")
    current = _current_partners(partners.filter(F.col("partner_role") == "customer"))
    current = current.filter(~F.col("is_deleted") & F.col("partner_name").isNotNull())
    out = entities.resolve_entities(current, ["source_system", "partner_id"],
                                    normalized_name(F.col("partner_name")),
                                    first_by_priority(SOURCE_PRIORITY, "source_system"))
    return out.select("source_system", "partner_id", "match_key",
                      F.col("survivor_source_system").alias("survivor_source"),
                      F.col("survivor_partner_id").alias("survivor_id"))


def partner_clusters(spark: SparkSession, root: str) -> DataFrame:
    partners = _star(spark, root).feeds("partner_feed")
    node = F.concat("source_system", F.lit(":"), "partner_id")
    phone = F.trim("phone")
    contacts = partners.select(node.alias("node"), F.lit("email").alias("kind"),
                               normalized_email(F.col("email")).alias("value")).unionByName(
        partners.select(node.alias("node"), F.lit("phone").alias("kind"),
                        F.when(phone != "", phone).alias("value")))
    contacts = contacts.select("node", F.concat("kind", F.lit(":"), "value").alias("value"))
    nodes = partners.select("source_system", "partner_id", node.alias("node")).distinct()
    labels = entities.connected_components(nodes.select("node"),
                                           entities.star_edges(contacts, "node", "value"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return (nodes.join(labels, "node").join(sizes, "label")
            .select("source_system", "partner_id", F.col("label").alias("cluster_id"), "cluster_size"))


# ---------------------------------------------------------------- reports

def point_in_time_lookup(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    at = F.col("order_date").cast("timestamp_ntz")
    j = _pit(s.silver_orders, s.dim_customer, "customer_natural_key", at,
             take=("VersionNumber",))
    return j.select("order_number", "customer_natural_key", "order_date",
                    F.col("VersionNumber").alias("CustomerVersion"))


def revenue_by_month_region(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return reports.revenue_by_month_region(s.fact_sales_order, s.dim_customer)


def inventory_value_by_site(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_value_by_site(_star(spark, root).silver_inventory)


def vendor_receipt_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.vendor_receipt_rate(_star(spark, root).silver_purchase_orders)


def ar_outstanding_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return reports.ar_outstanding_by_customer(_star(spark, root).silver_invoices)


def stock_below_reorder(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return reports.stock_below_reorder(s.silver_inventory, s.silver_products)


def order_to_cash(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return reports.order_to_cash(s.silver_orders, s.silver_invoices, s.silver_shipments)


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    bronze = stage(s.feeds("sage_orders"), registry.SAGE_ORDERS, DEFAULT_LOAD_ID, DEFAULT_LOAD_SEQ
                   ).unionByName(stage(s.feeds("sap_orders"), registry.SAP_ORDERS, DEFAULT_LOAD_ID,
                                       DEFAULT_LOAD_SEQ), allowMissingColumns=True)
    return reports.layer_reconciliation(bronze, s.silver_orders, s.fact_sales_order)


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return reports.approx_distinct_customers(s.feeds("sage_orders"), s.feeds("sap_orders"))


# ---------------------------------------------------------------- pipeline runs
# These queries run the pipeline into a fresh warehouse under the shared
# checkpoint folder and return its summary tables.


# Fields and labels of each screen.
SALES_SCREEN = [("OrderNumber", "Order #"), ("CustomerName", "Customer"),
                ("OrderDate", "Order Date"), ("TotalAmount", "Total")]
INVOICE_SCREEN = [("InvoiceNumber", "Invoice #"), ("CustomerName", "Customer"),
                  ("InvoiceDate", "Date"), ("Amount", "Amount")]
SHIPMENT_SCREEN = [("ShipmentNumber", "Shipment #"), ("CustomerName", "Customer"),
                   ("ShipDate", "Ship Date"), ("Carrier", "Carrier")]
PURCHASE_SCREEN = [("PONumber", "PO #"), ("VendorName", "Vendor"), ("PODate", "Date"),
                   ("TotalAmount", "Total"), ("Status", "Status")]
STOCK_SCREEN = [("ProductName", "Product"), ("WarehouseName", "Warehouse"),
                ("QuantityOnHand", "On Hand"), ("QuantityAvailable", "Available")]


def run_clock(feeds, names=None):
    """The run's clock: the latest landing time over the feeds (a single value)."""
    names = names or [f.name for f in registry.BRONZE_FEEDS]
    return feeds(names[0]).sparkSession.range(1).select(feed_clock(feeds, names)).first()[0]


def _fresh(spark: SparkSession, root: str, purpose: str):
    s = _star(spark, root)
    return Warehouse(spark, new_run_dir(spark, purpose)), s.feeds, run_clock(s.feeds)


def bronze_load_run(spark: SparkSession, root: str) -> DataFrame:
    wh, feeds, now = _fresh(spark, root, "bronze-load")
    return pipeline.run_bronze_load(wh, feeds, DEFAULT_LOAD_ID, DEFAULT_LOAD_SEQ, now)


def silver_transform_run(spark: SparkSession, root: str) -> DataFrame:
    wh, feeds, now = _fresh(spark, root, "silver-transform")
    pipeline.run_bronze_load(wh, feeds, DEFAULT_LOAD_ID, DEFAULT_LOAD_SEQ, now)
    return pipeline.run_silver_transform(wh, feeds, now)


def gold_load_run(spark: SparkSession, root: str) -> DataFrame:
    wh, feeds, now = _fresh(spark, root, "gold-load")
    pipeline.run_bronze_load(wh, feeds, DEFAULT_LOAD_ID, DEFAULT_LOAD_SEQ, now)
    pipeline.run_silver_transform(wh, feeds, now)
    return pipeline.run_gold_load(wh, feeds, now)


def etl_full_run(spark: SparkSession, root: str) -> DataFrame:
    wh, feeds, now = _fresh(spark, root, "full-run")
    return pipeline.run_full(wh, feeds, DEFAULT_LOAD_ID, DEFAULT_LOAD_SEQ, now)


def etl_restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return pipeline.restart_check(spark, s.feeds, new_run_dir(spark, "clean-run"),
                                  new_run_dir(spark, "stopped-run"), DEFAULT_LOAD_ID,
                                  DEFAULT_LOAD_SEQ, run_clock(s.feeds))


def screen_export_run(spark: SparkSession, root: str) -> DataFrame:
    view = sales_orders_list(spark, root)
    return export_screen(view, SALES_SCREEN, new_run_dir(spark, "sales-orders-screen"), "csv")


def invoice_screen_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the invoices screen as CSV and return its rows."""
    return export_screen(invoices_list(spark, root), INVOICE_SCREEN, new_run_dir(spark, "invoices-screen"))


def shipment_screen_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the shipments screen as CSV and return its rows."""
    return export_screen(shipment_tracking(spark, root), SHIPMENT_SCREEN, new_run_dir(spark, "shipments-screen"))


def purchase_screen_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the purchase-orders screen as CSV and return its rows."""
    return export_screen(procurement_summary(spark, root), PURCHASE_SCREEN, new_run_dir(spark, "purchases-screen"))


def stock_screen_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the inventory-levels screen as CSV and return its rows."""
    return export_screen(inventory_summary(spark, root), STOCK_SCREEN, new_run_dir(spark, "stock-screen"))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Conformed order lines whose order is not a silver order of the same source."""
    from ledgerhouse.plans.silver import orphan_order_lines as _orphans
    s = _star(spark, root)
    return _orphans(s.feeds("order_lines"), s.silver_orders).select(*LINE_COLUMNS)


def invoice_aging(spark: SparkSession, root: str) -> DataFrame:
    """Open Sage receivables per customer by age at the latest invoice landing time."""
    s = _star(spark, root)
    return reports.invoice_aging(s.silver_invoices, feed_clock(s.feeds, ["sage_invoices"]))


def shipment_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Shipment lead time and early shipments per carrier."""
    s = _star(spark, root)
    return reports.shipment_lead_time(s.silver_shipments, s.silver_orders)


# ---------------------------------------------------------------- later deliveries

DELIVERY_DATES = ["2024-01-01", "2024-07-01"]  # rows landed from each date on belong to the next delivery


def etl_successive_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Rows and amounts of the stored tables after each of three deliveries of all feeds."""
    feeds = _star(spark, root).feeds
    wh, now = Warehouse(spark, new_run_dir(spark, "deliveries")), run_clock(feeds)
    place = F.lit(1)
    for date in DELIVERY_DATES:
        place = place + (F.col("landed_at") >= ts_ntz(f"{date} 00:00:00")).cast("int")
    for seq in range(1, len(DELIVERY_DATES) + 2):
        def part(name: str, seq: int = seq) -> DataFrame:
            rows = feeds(name)  # a feed without landing times comes whole with the first delivery
            return rows.filter(place == seq) if "landed_at" in rows.columns else rows.filter(F.lit(seq == 1))
        deliveries.Delivery(wh, part, seq, now).load()
    return _union([deliveries.totals(wh, seq) for seq in range(1, len(DELIVERY_DATES) + 2)])


def scd2_second_load(spark: SparkSession, root: str) -> DataFrame:
    """Versions of customers, vendors and products after a second delivery, with their keys before and after."""
    wh, feeds = Warehouse(spark, new_run_dir(spark, "masters")), _star(spark, root).feeds
    now = run_clock(feeds, ["partner_feed_second", "product_feed_second"])
    deliveries.Delivery(wh, feeds, 1, now).load_masters()
    deliveries.Delivery(wh, lambda name: feeds(f"{name}_second"), 2, now).load_masters()
    return deliveries.compare_masters(wh, before=1)


def lookback_load(spark: SparkSession, root: str) -> DataFrame:
    """New, late and missed rows of every monthly run over the cursor feeds."""
    wh, feeds = Warehouse(spark, new_run_dir(spark, "lookback")), _star(spark, root).feeds
    return _union([lookback.catch_up(wh, feeds(spec.name), spec.name, spec.cursor) for spec in registry.BRONZE_FEEDS]).select(
        "source_table", "run_at", "cursor_before", "rows_new", "rows_late", "rows_missed")


def config_source_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the configured source tables in canonical columns."""
    return mapping.map_sources(_star(spark, root).feeds, mapping.read_mapping())


# ---------------------------------------------------------------- more reports

def revenue_in_usd(spark: SparkSession, root: str) -> DataFrame:
    """Monthly order value per source in US dollars, at the rate known on each order's date."""
    s = _star(spark, root)
    return reports.revenue_in_usd(s.silver_orders, readable_rates(s.feeds("sap_orders")))


def order_tax_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Tax on each order's lines beside the tax invoiced for it."""
    s = _star(spark, root)
    return reports.order_tax_reconciliation(s.silver_orders, s.silver_order_lines, s.silver_invoices)


def stock_allocation(spark: SparkSession, root: str) -> DataFrame:
    """What the available stock covers of each open order line, oldest orders first."""
    s = _star(spark, root)
    return reports.stock_allocation(s.silver_orders, s.silver_order_lines, s.silver_shipments, s.feeds("stock_readings"))


def screen_export_all(spark: SparkSession, root: str) -> DataFrame:
    """Write every screen as CSV under its labels, and return the cells of all rows as text."""
    screens = {"sales_orders": (sales_orders_list, SALES_SCREEN), "invoices": (invoices_list, INVOICE_SCREEN),
               "shipments": (shipment_tracking, SHIPMENT_SCREEN), "purchase_orders": (procurement_summary, PURCHASE_SCREEN),
               "inventory_levels": (inventory_summary, STOCK_SCREEN)}
    folder = new_run_dir(spark, "screens")
    return _union([export_screen(view(spark, root), fields, f"{folder}/{name}").select(
        F.lit(name).alias("screen_id"), F.array(*[F.col(f).cast("string") for f, _ in fields]).alias("cells"))
        for name, (view, fields) in screens.items()])


def sales_margin(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gross margin per product category in US dollars."""
    s = _star(spark, root)
    return accounts.sales_margin(s.silver_orders, s.silver_order_lines, s.silver_products, readable_rates(s.feeds("sap_orders")))


def company_accounts(spark: SparkSession, root: str) -> DataFrame:
    """One account per company across both ERPs: orders, their value and open receivables."""
    s = _star(spark, root)
    return accounts.company_accounts(s.feeds("partner_feed"), s.silver_orders, s.silver_invoices,
                                     readable_rates(s.feeds("sap_orders")))


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Orders and their value in each status at every month's end."""
    feeds = _star(spark, root).feeds
    return trends.order_status_history(feeds("sage_orders"), feeds("sap_orders"))


def stock_movement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Monthly stock changes that receipts and shipments explain, and the rest."""
    s = _star(spark, root)
    return trends.stock_movement_audit(s.feeds("stock_readings"), s.feeds("shipments"), s.feeds("po_lines"), s.silver_purchase_orders)


def gold_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Order changes that reached gold within four hours, later, or not yet."""
    feeds = _star(spark, root).feeds
    return trends.gold_freshness(feeds("sage_orders"), feeds("sap_orders"), runs.fold_run_log(feeds("job_runs")))


def job_duration_trend(spark: SparkSession, root: str) -> DataFrame:
    """Duration percentiles of each job over the last 30 days, from stored daily summaries."""
    wh = Warehouse(spark, new_run_dir(spark, "durations"))
    wh.publish("etl", "job_durations", runs.summarise_durations(_runs(spark, root)[1]))
    return runs.duration_trend(wh.current("etl", "job_durations"))


def dead_letter_reprocess(spark: SparkSession, root: str) -> DataFrame:
    """Documents that came before their order, and what became of them at later loads."""
    found = parking.catch_up(Warehouse(spark, new_run_dir(spark, "parking")), _star(spark, root).feeds)
    if found is None:  # the feeds have no rows
        return spark.createDataFrame([], parking.LETTER_SCHEMA)
    return found.select(*parking.LETTER)


def warehouse_repair(spark: SparkSession, root: str) -> DataFrame:
    """Documents that cursor loads left missing or outdated; all are reloaded."""
    wh, feeds = Warehouse(spark, new_run_dir(spark, "repair")), _star(spark, root).feeds
    return _union([repair.load_and_repair(wh, feeds(name), name, registry.FEEDS_BY_NAME[name].cursor) for name in repair.DOCUMENT_KEYS])
