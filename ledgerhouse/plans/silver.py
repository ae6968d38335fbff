"""Silver: canonical entities conformed from staged (or raw) feed rows.

Functions take feed-shaped DataFrames, so the same code serves the one-shot
queries over raw feeds and the pipeline over bronze loads. ``stage_order``
names the column that breaks ties between changes with equal cursors (the
bronze ``stage_id``); without it the landing time and then the row itself
decide, which keeps results reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.dates import FIRST_VALID_FROM, OPEN_END, ts_ntz
from ledgerhouse.functions.quality import quality_score
from ledgerhouse.operators._util import project, quote
from ledgerhouse.operators.dedup import latest_per_key, priority_sql
from ledgerhouse.operators.keys import deal_by_range, rank_within
from ledgerhouse.operators.scd import version_history

SOURCE_PRIORITY = {"sage": 0, "sap": 1}


def _tiebreak(df: DataFrame, stage_order: str | None, exclude=()) -> list:
    first = [stage_order] if stage_order else (["landed_at"] if "landed_at" in df.columns else [])
    rest = [c for c in df.columns if c not in set(first) | set(exclude)]
    return first + rest


# ---------------------------------------------------------------- orders

ORDER_COLUMNS = ["natural_key", "source_system", "source_id", "order_number",
                 "customer_natural_key", "order_date", "ship_date", "total_amount",
                 "order_status", "source_status", "warehouse_code", "currency_code",
                 "data_quality_score"]


# Canonical order columns from each ERP's header fields (SQL expressions).
SAGE_ORDER_MAP = {
    "source_system": "'sage'", "order_number": "OrderID", "customer_natural_key": "CustomerID",
    "order_date": "to_date(OrderDate)", "ship_date": "to_date(ShipDate)",
    "total_amount": "TotalAmount", "order_status": "Status", "source_status": "Status",
    "warehouse_code": "WarehouseCode", "currency_code": "CAST(NULL AS STRING)",
}
SAP_ORDER_MAP = {
    "source_system": "'sap'", "order_number": "VBELN", "customer_natural_key": "KUNNR",
    "order_date": "to_date(AUDAT)", "ship_date": "CAST(NULL AS DATE)",
    "total_amount": "NETWR", "order_status": "STATU", "source_status": "STATU",
    "warehouse_code": "CAST(NULL AS STRING)", "currency_code": "WAERS",
}


def _mapped(rows: DataFrame, mapping: dict[str, str], keep=()) -> DataFrame:
    return project(rows, [*mapping.items(), *[(k, quote(k)) for k in keep]])


def conform_sage_orders(rows: DataFrame, keep=()) -> DataFrame:
    return _mapped(rows, SAGE_ORDER_MAP, keep)


def conform_sap_orders(rows: DataFrame, keep=()) -> DataFrame:
    return _mapped(rows, SAP_ORDER_MAP, keep)


def _by_priority(frames: list[DataFrame], key: str, stage_order: str | None) -> DataFrame:
    """Newest change per key within a source, earlier sources first on equal keys.

    Both rules are one lexicographic maximum over (-priority, cursor, stage
    order, row), so a single aggregation (one shuffle, combined map-side)
    replaces a per-source pass followed by a priority pass."""
    tie = [stage_order] if stage_order else ["landed_at"]
    tagged = [f.withColumn("_prio", F.lit(-i)) for i, f in enumerate(frames)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    union = union.filter(F.col(key).isNotNull())
    rest = [c for c in union.columns if c not in {"_prio", "_cursor", key, *tie}]
    best = latest_per_key(union, [key], ["_prio", "_cursor", *tie, *rest])
    return best.drop("_prio", "_cursor", *[t for t in tie if t != key])


def order_changes(sage: DataFrame, sap: DataFrame, tie=("landed_at",)) -> list[DataFrame]:
    """Every landed change of an order in canonical columns, its change time as ``_cursor``: Sage rows, then SAP rows."""
    extra = [(t, quote(t)) for t in tie]
    return [project(sage, [*SAGE_ORDER_MAP.items(), ("_cursor", "LastModified"), *extra]),
            project(sap, [*SAP_ORDER_MAP.items(), ("_cursor", "MODIFIED_TS"), *extra])]


def silver_orders(sage: DataFrame, sap: DataFrame, stage_order: str | None = None) -> DataFrame:
    """One canonical row per non-null order number: newest change per source,
    Sage over SAP on equal numbers. Values are not trimmed; deletions are kept."""
    changes = order_changes(sage, sap, [stage_order] if stage_order else ["landed_at"])
    merged = _by_priority(changes, "order_number", stage_order)
    return merged.select(
        F.col("order_number").alias("natural_key"), "source_system",
        F.col("order_number").alias("source_id"), "order_number", "customer_natural_key",
        "order_date", "ship_date", "total_amount", "order_status", "source_status",
        "warehouse_code", "currency_code",
        quality_score("customer_natural_key").alias("data_quality_score"))


# ---------------------------------------------------------------- invoices

INVOICE_COLUMNS = ["invoice_number", "source_system", "order_natural_key", "invoice_date",
                   "invoice_amount", "tax_amount", "paid_amount", "outstanding_amount",
                   "payment_status", "currency_code", "customer_natural_key",
                   "data_quality_score"]


def with_balance(inv: DataFrame) -> DataFrame:
    """Sage rows: payment status and open balance; other sources: both null."""
    sage = F.col("source_system") == "sage"
    paid = F.col("paid_amount") >= F.col("invoice_amount")
    status = F.when(paid, "Paid").otherwise("Outstanding")
    balance = (F.col("invoice_amount") - F.coalesce(F.col("paid_amount"), F.lit(0))).cast("decimal(18,4)")
    return (inv.withColumn("payment_status", F.when(sage, status))
            .withColumn("outstanding_amount", F.when(sage, balance)))


SAGE_INVOICE_MAP = {
    "source_system": "'sage'", "invoice_number": "InvoiceID", "order_natural_key": "OrderID",
    "invoice_date": "to_date(InvoiceDate)", "invoice_amount": "InvoiceAmount",
    "tax_amount": "TaxAmount", "paid_amount": "PaidAmount", "currency_code": "CAST(NULL AS STRING)",
}
SAP_INVOICE_MAP = {
    "source_system": "'sap'", "invoice_number": "INVNUM", "order_natural_key": "VBELN",
    "invoice_date": "to_date(FKDAT)", "invoice_amount": "NETWR", "tax_amount": "MWSBK",
    "paid_amount": "CAST(NULL AS DECIMAL(18,4))", "currency_code": "WAERS",
}


def silver_invoices(sage: DataFrame, sap: DataFrame, orders: DataFrame,
                    stage_order: str | None = None) -> DataFrame:
    """One row per non-null invoice number, Sage first, with the order's customer."""
    tie = [stage_order] if stage_order else ["landed_at"]
    extra = [(t, quote(t)) for t in tie]
    s = project(sage, [("_cursor", "LastModified"), *extra, *SAGE_INVOICE_MAP.items()])
    p = project(sap, [("_cursor", "MODIFIED_TS"), *extra, *SAP_INVOICE_MAP.items()])
    merged = with_balance(_by_priority([s, p], "invoice_number", stage_order))
    customers = orders.select(F.col("order_number").alias("_on"),
                              F.col("customer_natural_key"))
    joined = merged.join(customers, merged["order_natural_key"] == customers["_on"], "left")
    return joined.select(*INVOICE_COLUMNS[:-1],
                         F.lit(100).cast("decimal(5,2)").alias("data_quality_score"))


# ---------------------------------------------------------------- order lines

LINE_COLUMNS = ["source_system", "order_id", "line_number", "source_line_number",
                "product_sku", "quantity", "unit_price", "discount_amount", "line_net"]


def _conformed_lines(lines: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Newest change per source line, renumbered 1, 2, 3... per order; ``known`` names the orders to keep, if not all."""
    order, keys = ["source_system", "order_id"], ["source_system", "order_id", "line_number"]
    if known is not None:
        # one shuffle of whole lines serves the newest change, the numbering and the choice of orders
        lines, keys = deal_by_range(lines.dropna(subset=order), order, "line_number"), ["_rk", "line_number"]
    # exact copies tie in every column and collapse inside the same aggregation
    newest = latest_per_key(lines, keys,
                            ["modified_at"] + [c for c in lines.columns if c not in keys + ["modified_at"]])
    # bounded windows keep a huge order off one task
    numbered = rank_within(newest, order, "line_number", "_new_line", among=known)
    net = (F.col("quantity") * F.col("unit_price")
           - F.coalesce(F.col("discount_amount"), F.lit(0))).cast("decimal(18,4)")
    return numbered.select(
        "source_system", "order_id", F.col("_new_line").alias("line_number"),
        F.col("line_number").alias("source_line_number"), "product_sku", "quantity",
        "unit_price", "discount_amount", net.alias("line_net"), "tax_amount")


def silver_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Newest change per source line, renumbered 1.. per order, only for known orders."""
    known = orders.select("source_system", F.col("order_number").alias("order_id"))
    return _conformed_lines(lines, known).select(*LINE_COLUMNS, "tax_amount")


def orphan_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Conformed lines whose order is not a silver order of the same source."""
    conformed = _conformed_lines(lines)
    known = orders.select("source_system", F.col("order_number").alias("order_id"))
    return conformed.join(known, ["source_system", "order_id"], "left_anti")


# ---------------------------------------------------------------- masters

# Master-data columns each version table carries; reading only these keeps the
# scans pruned, and ordering ties on them keeps the result deterministic.
# ``keep`` names further columns of each version's opening row.
CUSTOMER_FIELDS = ["source_system", "partner_id", "partner_name", "region", "segment", "address",
                   "city", "postal_code", "country", "modified_at", "is_deleted"]
VENDOR_FIELDS = ["source_system", "partner_id", "partner_name", "partner_type", "category",
                 "payment_terms", "contact_name", "phone", "email", "modified_at", "is_deleted"]
PRODUCT_FIELDS = ["source_system", "product_code", "product_name", "category", "subcategory",
                  "unit_of_measure", "standard_cost", "list_price", "supplier_id", "reorder_point",
                  "modified_at", "is_deleted"]


def _versions(df: DataFrame, keys, tracked, extra_order=()) -> DataFrame:
    order = ["modified_at", *extra_order] + [c for c in df.columns
                                             if c not in set(keys) | {"modified_at"}]
    # Exact copies sit next to each other in this order and can neither open nor
    # close a version, so no separate de-duplication pass is needed.
    return version_history(df, keys, order, tracked, "modified_at", "is_deleted")


CUSTOMER_TRACKED = ["address", "city", "postal_code", "region"]


def silver_customers(partners: DataFrame, keep=()) -> DataFrame:
    """Customer versions per (source_system, partner_id); address, city, postal code
    and region open versions, a deletion closes the open one."""
    rows = partners.filter(F.col("partner_role") == "customer").select(*CUSTOMER_FIELDS)
    v = _versions(rows, ["source_system", "partner_id"], CUSTOMER_TRACKED)
    return v.select(
        "source_system", F.col("partner_id").alias("natural_key"), "version_number",
        F.col("partner_name").alias("customer_name"), "region", "segment",
        F.col("address").alias("customer_address"), F.col("city").alias("customer_city"),
        F.col("postal_code").alias("customer_postal_code"),
        F.col("country").alias("customer_country"), "valid_from", "valid_to", "is_current", *keep)


def silver_vendors(partners: DataFrame, keep=()) -> DataFrame:
    """Vendor versions per partner_id; name and payment terms open versions."""
    rows = partners.filter(F.col("partner_role") == "vendor").select(*VENDOR_FIELDS)
    v = _versions(rows, ["partner_id"], ["partner_name", "payment_terms"],
                  [priority_sql(SOURCE_PRIORITY, "source_system")])
    return v.select(
        F.col("partner_id").alias("natural_key"), "version_number", "source_system",
        F.col("partner_name").alias("vendor_name"), F.col("partner_type").alias("vendor_type"),
        "category", "payment_terms", "contact_name", F.col("phone").alias("contact_phone"),
        F.col("email").alias("contact_email"), "valid_from", "valid_to", "is_current", *keep)


def silver_products(products: DataFrame, keep=()) -> DataFrame:
    """Product versions per product_code across sources (Sage first on equal times);
    standard cost and list price open versions, a deletion closes the open one."""
    prio = priority_sql(SOURCE_PRIORITY, "source_system")
    v = _versions(products.select(*PRODUCT_FIELDS), ["product_code"], ["standard_cost", "list_price"],
                  [prio])
    return v.select(
        F.col("product_code").alias("natural_key"), "version_number", "source_system",
        "product_name", "category", "subcategory", "unit_of_measure", "standard_cost",
        "list_price", "supplier_id", "reorder_point", "valid_from", "valid_to", "is_current", *keep)


def silver_locations(sites: DataFrame) -> DataFrame:
    """One current version per warehouse code, attributes as given."""
    newest = latest_per_key(sites.filter(F.col("warehouse_code").isNotNull()),
                            ["warehouse_code"], ["modified_at"] + sites.columns)
    return newest.select(
        F.col("warehouse_code").alias("natural_key"), F.col("warehouse_code").alias("warehouse_id"),
        F.col("warehouse_name").alias("location_name"), "location_type", "address", "city",
        "state_province", "postal_code", "country", "region",
        F.lit(1).alias("version_number"), ts_ntz(FIRST_VALID_FROM).alias("valid_from"),
        ts_ntz(OPEN_END).alias("valid_to"), F.lit(True).alias("is_current"))


# ---------------------------------------------------------------- shipments, stock, POs

SHIPMENT_COLUMNS = ["shipment_number", "line_number", "source_system", "order_natural_key",
                    "product_sku", "warehouse_code", "ship_date", "quantity_shipped", "carrier",
                    "tracking_number", "ship_to_city", "ship_to_country"]


def silver_shipments(shipments: DataFrame, whole: bool = True) -> DataFrame:
    """Newest change per (shipment_number, line_number); null order ids are rejected.

    Few shipments ever change, so the rows of a ``whole`` table are dealt out before they are
    compared: combining them first would sort all that a task reads and merge next to nothing."""
    rows = shipments.filter(F.col("order_id").isNotNull())
    keys = ["shipment_number", "line_number"]
    if whole:
        rows = rows.repartition(*keys)
    newest = latest_per_key(rows, keys, ["modified_at"] + [c for c in rows.columns
                                                           if c not in keys + ["modified_at"]])
    return newest.select(
        "shipment_number", "line_number", "source_system",
        F.col("order_id").alias("order_natural_key"), "product_sku", "warehouse_code",
        F.to_date("ship_date").alias("ship_date"), "quantity_shipped", "carrier",
        "tracking_number", "ship_to_name", "ship_to_address", "ship_to_city",
        "ship_to_postal_code", "ship_to_country")


INVENTORY_COLUMNS = ["natural_key", "product_sku", "warehouse_code", "snapshot_date",
                     "inventory_id", "quantity_on_hand", "quantity_reserved",
                     "quantity_available", "unit_cost"]


def silver_inventory(readings: DataFrame) -> DataFrame:
    """One snapshot per SKU, warehouse and day: the latest reading of the day."""
    rows = (readings.filter(F.col("product_sku").isNotNull() & F.col("warehouse_code").isNotNull())
            .withColumn("snapshot_date", F.to_date("last_updated")))
    newest = latest_per_key(rows, ["product_sku", "warehouse_code", "snapshot_date"],
                            ["last_updated", "updated_at", "inventory_id"])
    return newest.select(
        F.concat("product_sku", F.lit("_"), "warehouse_code").alias("natural_key"),
        *INVENTORY_COLUMNS[1:])


PO_COLUMNS = ["po_number", "po_line", "vendor_id", "product_sku", "po_date", "quantity_ordered",
              "quantity_received", "unit_cost", "currency_code", "status", "data_quality_score"]


def silver_purchase_orders(po_lines: DataFrame) -> DataFrame:
    """Newest state per (po_number, po_line); ties go to the greatest status text."""
    keys = ["po_number", "po_line"]
    rows = po_lines
    newest = latest_per_key(rows, keys, ["modified_at", "status"]
                            + [c for c in rows.columns if c not in keys + ["modified_at", "status"]])
    return newest.select(
        "po_number", "po_line", "vendor_id", "product_sku", F.to_date("po_date").alias("po_date"),
        "quantity_ordered", "quantity_received", "unit_cost", "currency_code", "status",
        quality_score("vendor_id").alias("data_quality_score"))
