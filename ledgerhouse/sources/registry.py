"""The source registry: one spec per raw feed.

A new source needs only a spec: its table, primary key, extraction cursor,
natural key and deletion flag. The five feeds staged into bronze carry the
staging names used by the control tables (source_system, source_table).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeedSpec:
    name: str                      # raw feed table name
    cursor: str                    # extraction cursor column
    primary_key: str | None = None
    source_system: str | None = None
    source_table: str | None = None
    bronze_table: str | None = None
    natural_key: tuple[str, ...] = ()   # joined with '_' (null if any part is null)
    deleted: str | None = None          # SQL expression for the deletion flag
    staged_columns: tuple[str, ...] = field(default_factory=tuple)

    def natural_key_col(self) -> Column:
        parts = [F.col(c) for c in self.natural_key]
        if len(parts) == 1:
            return parts[0]
        out = parts[0]
        for p in parts[1:]:
            out = F.concat(out, F.lit("_"), p)
        return out

    def deleted_col(self) -> Column:
        return F.expr(self.deleted) if self.deleted else F.lit(False)


SAGE_ORDERS = FeedSpec(
    "sage_orders", "LastModified", "OrderID", "sage", "sales_orders",
    "stage_sage_sales_orders", ("OrderID",), "coalesce(IsDeleted, false)",
    ("OrderID", "CustomerID", "OrderDate", "TotalAmount", "Status", "ShipDate", "WarehouseCode"))
SAGE_INVOICES = FeedSpec(
    "sage_invoices", "LastModified", "InvoiceID", "sage", "invoices",
    "stage_sage_invoices", ("InvoiceID",), None,
    ("InvoiceID", "OrderID", "InvoiceDate", "InvoiceAmount", "TaxAmount", "PaidAmount",
     "PaymentDate"))
SAP_ORDERS = FeedSpec(
    "sap_orders", "MODIFIED_TS", "VBELN", "sap", "sales_orders",
    "stage_sap_sales_orders", ("VBELN",), "coalesce(LOEKZ = 'X', false)",
    ("VBELN", "KUNNR", "AUDAT", "NETWR", "WKURS", "WAERS", "BSTNK", "STATU"))
SAP_INVOICES = FeedSpec(
    "sap_invoices", "MODIFIED_TS", "INVNUM", "sap", "invoices",
    "stage_sap_invoices", ("INVNUM",), None,
    ("INVNUM", "VBELN", "FKDAT", "NETWR", "MWSBK", "KUNRG", "WAERS"))
CUSTOM_INVENTORY = FeedSpec(
    "stock_readings", "updated_at", "inventory_id", "custom", "inventory",
    "stage_custom_inventory", ("product_sku", "warehouse_code"), None,
    ("inventory_id", "product_sku", "warehouse_code", "quantity_on_hand",
     "quantity_reserved", "quantity_available", "unit_cost", "last_updated"))

# Feeds staged into bronze, in load order.
BRONZE_FEEDS: tuple[FeedSpec, ...] = (
    SAGE_ORDERS, SAGE_INVOICES, SAP_ORDERS, SAP_INVOICES, CUSTOM_INVENTORY)

# Every change feed with its cursor column (used by lateness and CDC reports).
CHANGE_FEEDS: tuple[FeedSpec, ...] = BRONZE_FEEDS + (
    FeedSpec("order_lines", "modified_at"),
    FeedSpec("shipments", "modified_at"),
    FeedSpec("po_lines", "modified_at"),
)

FEEDS_BY_NAME = {f.name: f for f in CHANGE_FEEDS}
