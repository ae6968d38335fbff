"""Explicit schemas of the raw feeds as they land (never inferred)."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TS = T.TimestampNTZType()
S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "sage_orders": _schema(
        ("OrderID", S), ("CustomerID", S), ("OrderDate", TS), ("TotalAmount", MONEY),
        ("Status", S), ("ShipDate", TS), ("WarehouseCode", S), ("LastModified", TS),
        ("IsDeleted", T.BooleanType()), ("landed_at", TS)),
    "sap_orders": _schema(
        ("VBELN", S), ("KUNNR", S), ("AUDAT", TS), ("NETWR", MONEY), ("WKURS", S),
        ("WAERS", S), ("BSTNK", S), ("STATU", S), ("MODIFIED_TS", TS), ("LOEKZ", S),
        ("landed_at", TS)),
    "order_lines": _schema(
        ("source_system", S), ("order_id", S), ("line_number", T.IntegerType()),
        ("product_sku", S), ("quantity", MONEY), ("unit_price", MONEY),
        ("discount_amount", MONEY), ("tax_amount", MONEY), ("modified_at", TS),
        ("landed_at", TS)),
    "sage_invoices": _schema(
        ("InvoiceID", S), ("OrderID", S), ("InvoiceDate", TS), ("InvoiceAmount", MONEY),
        ("TaxAmount", MONEY), ("PaidAmount", MONEY), ("PaymentDate", TS),
        ("LastModified", TS), ("landed_at", TS)),
    "sap_invoices": _schema(
        ("INVNUM", S), ("VBELN", S), ("FKDAT", TS), ("NETWR", MONEY), ("MWSBK", MONEY),
        ("KUNRG", S), ("WAERS", S), ("MODIFIED_TS", TS), ("landed_at", TS)),
    "shipments": _schema(
        ("shipment_number", S), ("source_system", S), ("order_id", S),
        ("line_number", T.IntegerType()), ("product_sku", S), ("warehouse_code", S),
        ("ship_date", TS), ("quantity_shipped", MONEY), ("carrier", S),
        ("tracking_number", S), ("ship_to_name", S), ("ship_to_address", S),
        ("ship_to_city", S), ("ship_to_postal_code", S), ("ship_to_country", S),
        ("modified_at", TS), ("landed_at", TS)),
    "po_lines": _schema(
        ("po_number", S), ("po_line", T.IntegerType()), ("vendor_id", S), ("product_sku", S),
        ("po_date", TS), ("quantity_ordered", MONEY), ("quantity_received", MONEY),
        ("unit_cost", MONEY), ("currency_code", S), ("status", S), ("modified_at", TS),
        ("landed_at", TS)),
    "stock_readings": _schema(
        ("inventory_id", S), ("product_sku", S), ("warehouse_code", S),
        ("quantity_on_hand", MONEY), ("quantity_reserved", MONEY),
        ("quantity_available", MONEY), ("unit_cost", MONEY), ("last_updated", TS),
        ("updated_at", TS), ("landed_at", TS)),
    "partner_feed": _schema(
        ("source_system", S), ("partner_id", S), ("partner_role", S), ("partner_name", S),
        ("partner_type", S), ("region", S), ("segment", S), ("category", S),
        ("payment_terms", S), ("address", S), ("city", S), ("state", S),
        ("postal_code", S), ("country", S), ("phone", S), ("email", S),
        ("contact_name", S), ("modified_at", TS), ("is_deleted", T.BooleanType()),
        ("landed_at", TS)),
    "product_feed": _schema(
        ("source_system", S), ("product_code", S), ("product_name", S), ("category", S),
        ("subcategory", S), ("unit_of_measure", S), ("standard_cost", MONEY),
        ("list_price", MONEY), ("supplier_id", S), ("supplier_name", S),
        ("reorder_point", MONEY), ("minimum_stock", MONEY), ("modified_at", TS),
        ("is_deleted", T.BooleanType()), ("landed_at", TS)),
    "sites": _schema(
        ("warehouse_code", S), ("warehouse_name", S), ("location_type", S), ("address", S),
        ("city", S), ("state_province", S), ("postal_code", S), ("country", S),
        ("region", S), ("modified_at", TS)),
    "job_runs": _schema(
        ("event_id", T.LongType()), ("job_id", S), ("job_name", S), ("event_time", TS),
        ("status", S), ("rows_processed", T.IntegerType()), ("error_message", S),
        ("load_id", S)),
}
