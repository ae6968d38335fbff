"""Successive deliveries into one stored warehouse.

A delivery brings the rows that landed since the last one, however old their
changes are. Only what they touch is worked out again: changed documents are
rebuilt from all their landed rows, and a change is handed on from silver to the
gold rows that depend on it, so after each delivery every table holds what one
build over everything landed would give.

Tables are stored as row versions (``operators.versions``), numbered by
delivery. What a delivery changed in one table is therefore read back from that
table, and tells the next ones what to rebuild. A delivery that stopped half-way
is repeated under its number: it finds the rows it has written, and goes on. The
same rows delivered again under a later number are recognised and change nothing.

Type 2 dimensions are spliced: the history of a touched master is derived from
its whole change log, so a change that arrives late takes its place in time. A
version keeps its surrogate key as long as the same master row opens it, and keys
of versions that vanish are never given again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.dates import date_key
from ledgerhouse.operators.conform import new_rows
from ledgerhouse.operators.deadletters import to_dead_letters
from ledgerhouse.operators.staging import payload
from ledgerhouse.operators.versions import changed_rows, current_rows
from ledgerhouse.plans import gold, reports, silver
from ledgerhouse.plans.pipeline import Logged, record_rejects
from ledgerhouse.sources.sinks import Warehouse

# Key columns of each table; a version of a master is known by the row that opened it.
VERSION = ["NaturalKey", "OpenedAt", "OpenedNth"]
GRAINS = {
    "silver_orders": ["order_number"],
    "silver_order_lines": ["order_id", "source_system", "line_number"],
    "silver_invoices": ["invoice_number"],
    "silver_shipments": ["shipment_number", "line_number"],
    "silver_purchase_orders": ["po_number", "po_line"],
    "silver_inventory": ["product_sku", "warehouse_code", "snapshot_date"],
    "DimCustomer": VERSION, "DimVendor": VERSION, "DimProduct": VERSION,
    "DimLocation": ["NaturalKey"], "DimCurrency": ["CurrencyCode"],
    "FactSalesOrder": ["OrderNumber", "OrderLineNumber"],
    "FactShipment": ["ShipmentNumber", "ShipmentLineNumber"],
    "FactProcurement": ["PONumber", "POLineNumber"],
    "FactInventory": ["ProductSKU", "WarehouseID", "DateKey"],
    "OrderToCash": ["order_number"],
}
SURROGATES = {
    "DimCustomer": "CustomerKey", "DimVendor": "VendorKey", "DimProduct": "ProductKey", "DimLocation": "LocationKey",
    "DimCurrency": "CurrencyKey", "FactSalesOrder": "SalesOrderKey", "FactShipment": "ShipmentKey",
    "FactProcurement": "ProcurementKey", "FactInventory": "InventoryKey",
}


def values(*columns: DataFrame) -> DataFrame:
    """The distinct values of several frames with the names of the first; rows with a null are left out."""
    out = columns[0]
    for more in columns[1:]:
        out = out.union(more)
    return out.dropna().distinct()


def within(df: DataFrame, scope: DataFrame, *on: str) -> DataFrame:
    """The rows of ``df`` whose columns ``on`` hold values of ``scope``."""
    named = scope.toDF(*[f"_s{i}" for i in range(len(on))])
    return df.join(named, [df[c] == named[f"_s{i}"] for i, c in enumerate(on)], "left_semi")


@dataclass
class Delivery:
    """One delivery: ``feeds`` gives its rows of each feed, ``seq`` counts up from delivery to delivery."""

    wh: Warehouse
    feeds: Callable[[str], DataFrame]
    seq: int
    now: datetime

    # ------------------------------------------------------------ landing and storage
    def land(self, name: str) -> None:
        """Keep the rows of a feed that are not stored yet. Equal rows landed in the
        same month, so only the months of this delivery are compared."""
        rows = self.feeds(name)
        month = F.date_format("landed_at", "yyyyMM").cast("int") if "landed_at" in rows.columns else F.lit(0)
        rows = rows.withColumns({"row_digest": F.md5(payload(rows)), "landed_month": month, "delivery": F.lit(self.seq)})
        known = self.wh.read("landing", name)
        if known is not None:
            span = rows.agg(F.min("landed_month"), F.max("landed_month")).first()
            if span[0] is None:
                return
            known = known.filter(F.col("landed_month").between(*span))
            if not known.isEmpty():
                rows = new_rows(rows, known, ["row_digest"])
        # not one folder for each month: a task would have to sort all its rows to write them
        self.wh.append("landing", name, rows)

    def landed(self, name: str, fresh: bool = False) -> DataFrame:
        """Every row landed so far, or only the rows this delivery brought."""
        rows, columns = self.wh.read("landing", name), self.feeds(name).columns
        if rows is None:
            return self.feeds(name).limit(0)
        return (rows.filter(F.col("delivery") == self.seq) if fresh else rows).select(*columns)

    def store(self, table: str, new: DataFrame, scope: DataFrame) -> None:
        """Append the versions that make the rows in ``scope`` equal ``new``."""
        layer, key = layer_of(table), SURROGATES.get(table)
        self.wh.append(layer, table, changed_rows(new.drop(key) if key else new, self.wh.read(layer, table), GRAINS[table],
                                                  key, scope=scope, seq=self.seq, in_place=table.startswith("Fact")))

    def changed(self, table: str, *columns: str) -> DataFrame:
        """Values of the rows that this delivery added, altered or removed."""
        return self.wh.read(layer_of(table), table).filter(F.col("change_seq") == self.seq).select(*columns)

    def table(self, table: str, *only: str) -> DataFrame:
        """Current rows; ``only`` names the columns to read beside the key columns."""
        return stored(self.wh, table, only=only or None)

    def part(self, table: str, scope: DataFrame, column: str) -> DataFrame:
        """Current rows whose key column holds values of ``scope``, picked before their versions are compared."""
        return current_rows(within(self.wh.read(layer_of(table), table), scope, column), GRAINS[table])

    def once(self, name: str, scope: DataFrame) -> DataFrame:
        """Store what a load has to rebuild, so that it is worked out once."""
        return self.wh.spark.read.schema(scope.schema).parquet(self.wh.publish("etl", f"scope_{name}", scope))

    # ------------------------------------------------------------ silver
    def load_orders(self) -> None:
        self.land("sage_orders")
        self.land("sap_orders")
        touched = values(self.landed("sage_orders", True).select(F.col("OrderID").alias("order_number")),
                         self.landed("sap_orders", True).select("VBELN"))
        self.store("silver_orders", silver.silver_orders(
            within(self.landed("sage_orders"), touched, "OrderID"), within(self.landed("sap_orders"), touched, "VBELN")), touched)
        self.reject("sage_orders", "OrderID", F.lit("sage"), "sales_orders")
        self.reject("sap_orders", "VBELN", F.lit("sap"), "sales_orders")

    def load_order_lines(self) -> None:
        """Lines wait for their order, and leave with it when the other source takes over its number."""
        self.land("order_lines")
        touched = values(self.landed("order_lines", True).select("order_id"), self.changed("silver_orders", "order_number"))
        self.store("silver_order_lines", silver.silver_order_lines(
            within(self.landed("order_lines"), touched, "order_id"),
            within(self.table("silver_orders"), touched, "order_number")), touched)

    def load_invoices(self) -> None:
        """Invoices carry their order's customer, so they follow changed orders too."""
        self.land("sage_invoices")
        self.land("sap_invoices")
        sage, sap, moved = self.landed("sage_invoices"), self.landed("sap_invoices"), self.changed("silver_orders", "order_number")
        touched = values(self.landed("sage_invoices", True).select(F.col("InvoiceID").alias("invoice_number")),
                         self.landed("sap_invoices", True).select("INVNUM"),
                         within(sage, moved, "OrderID").select("InvoiceID"), within(sap, moved, "VBELN").select("INVNUM"))
        self.store("silver_invoices", silver.silver_invoices(
            within(sage, touched, "InvoiceID"), within(sap, touched, "INVNUM"), self.table("silver_orders")), touched)
        self.reject("sage_invoices", "InvoiceID", F.lit("sage"), "invoices")

    def load_shipments(self) -> None:
        self.land("shipments")
        rows, touched = self.landed("shipments"), values(self.landed("shipments", True).select("shipment_number"))
        first = self.wh.read("silver", "silver_shipments") is None  # then all shipments are built, not only some
        rows = rows.dropna(subset=["shipment_number"]) if first else within(rows, touched, "shipment_number")
        self.store("silver_shipments", silver.silver_shipments(rows, whole=first), touched)
        self.reject("shipments", "order_id", F.col("source_system"), "shipments")

    def load_purchases_and_stock(self) -> None:
        self.land("po_lines")
        touched = values(self.landed("po_lines", True).select("po_number"))
        self.store("silver_purchase_orders", silver.silver_purchase_orders(
            within(self.landed("po_lines"), touched, "po_number")), touched)

        self.land("stock_readings")
        day = F.to_date("last_updated").alias("snapshot_date")
        touched = values(self.landed("stock_readings", True).select("product_sku", "warehouse_code", day))
        readings = self.landed("stock_readings").select("*", day)
        self.store("silver_inventory", silver.silver_inventory(
            within(readings, touched, *touched.columns).drop("snapshot_date")), touched)

    def reject(self, feed: str, key: str, source: Column, table: str) -> None:
        """Record the rows of this delivery that lack their key."""
        record_rejects(self.wh, to_dead_letters(self.landed(feed, True).filter(F.col(key).isNull()), source, table,
                                                f"{key} is null", self.now))

    def load_documents(self) -> None:
        """All silver documents; lines and invoices after their orders."""
        self.load_orders()
        self.load_order_lines()
        self.load_invoices()
        self.load_shipments()
        self.load_purchases_and_stock()

    # ------------------------------------------------------------ dimensions
    def load_masters(self) -> None:
        """Splice the masters of this delivery into the customer, vendor and product dimensions."""
        self.land("partner_feed")
        self.land("product_feed")
        opened, carry = ["modified_at"], {"modified_at": "OpenedAt"}
        for table, feed, key, rows, build in [
                ("DimCustomer", "partner_feed", "partner_id", silver.silver_customers, gold.dim_customer),
                ("DimVendor", "partner_feed", "partner_id", silver.silver_vendors, gold.dim_vendor),
                ("DimProduct", "product_feed", "product_code", silver.silver_products, gold.dim_product)]:
            touched = values(self.landed(feed, True).select(F.col(key).alias("NaturalKey")))
            versions = build(rows(within(self.landed(feed), touched, key), opened), carry).filter(F.col(SURROGATES[table]) > 0)
            nth = F.row_number().over(Window.partitionBy("NaturalKey", "OpenedAt").orderBy("VersionNumber"))
            self.store(table, versions.withColumn("OpenedNth", nth), touched)

    def load_small_dimensions(self) -> None:
        """Warehouses stay as first seen; currencies take the newest rate."""
        self.land("sites")
        known, sites = self.wh.read("gold", "DimLocation"), gold.dim_location(
            silver.silver_locations(self.landed("sites"))).filter("LocationKey > 0")
        fresh = new_rows(sites, known, ["NaturalKey"])
        self.store("DimLocation", fresh, fresh.select("NaturalKey"))

        sap = self.landed("sap_orders").withColumn("_code", F.upper("WAERS"))
        codes = values(self.landed("sap_orders", True).select(F.upper("WAERS").alias("CurrencyCode")),
                       self.wh.spark.range(1).select(F.lit("USD")))
        rates = gold.currency_rates(within(sap, codes, "_code"))
        self.store("DimCurrency", gold.dim_currency(rates).filter("CurrencyKey > 0"), codes)

    # ------------------------------------------------------------ facts
    def load_facts(self) -> None:
        """Fact rows of changed documents, and of those whose current dimension rows changed."""
        orders = self.table("silver_orders", "customer_natural_key", "warehouse_code", "currency_code", "order_date")
        lines, shipments = self.table("silver_order_lines", "product_sku"), self.table(
            "silver_shipments", "order_natural_key", "product_sku", "warehouse_code")
        customers, products, places, vendors, currencies = (
            self.table(t) for t in ("DimCustomer", "DimProduct", "DimLocation", "DimVendor", "DimCurrency"))
        moved = {t: self.changed(t, GRAINS[t][0]).distinct() for t in GRAINS if t.startswith("Dim")}

        scope = self.once("FactSalesOrder", values(self.changed("silver_orders", F.col("order_number").alias("OrderNumber")),
                       self.changed("silver_order_lines", "order_id"),
                       within(orders, moved["DimCustomer"], "customer_natural_key").select("order_number"),
                       within(orders, moved["DimLocation"], "warehouse_code").select("order_number"),
                       within(orders, moved["DimCurrency"], "currency_code").select("order_number"),
                       within(lines, moved["DimProduct"], "product_sku").select("order_id")))
        calendar = gold.dim_date(self.wh.spark, *gold.business_years([(orders, ["order_date"])]))
        sold, parts = self.part("silver_orders", scope, "order_number"), self.part("silver_order_lines", scope, "order_id")
        self.store("FactSalesOrder", gold.fact_sales_order(sold, parts, customers, products, places, currencies, calendar), scope)
        record_rejects(self.wh, to_dead_letters(gold.sales_fact_rejects(sold, parts, calendar), "gold", "FactSalesOrder",
                                                "OrderDate is null or outside the calendar", self.now))

        sent = self.once("FactShipment", values(self.changed("silver_shipments", F.col("shipment_number").alias("ShipmentNumber")),
                      within(shipments, scope, "order_natural_key").select("shipment_number"),
                      within(shipments, moved["DimProduct"], "product_sku").select("shipment_number"),
                      within(shipments, moved["DimLocation"], "warehouse_code").select("shipment_number")))
        self.store("FactShipment", gold.fact_shipment(
            self.part("silver_shipments", sent, "shipment_number"), self.table("silver_orders", "source_system", "customer_natural_key"),
            self.table("silver_order_lines", "source_line_number", "unit_price"), customers, products, places), sent)

        bought = self.table("silver_purchase_orders")
        scope = values(self.changed("silver_purchase_orders", F.col("po_number").alias("PONumber")),
                       within(bought, moved["DimVendor"], "vendor_id").select("po_number"),
                       within(bought, moved["DimProduct"], "product_sku").select("po_number"),
                       within(bought, moved["DimCurrency"], "currency_code").select("po_number"))
        self.store("FactProcurement", gold.fact_procurement(within(bought, scope, "po_number"), vendors, products, currencies), scope)

        stock, grain = self.table("silver_inventory"), GRAINS["silver_inventory"]
        scope = values(self.changed("silver_inventory", *grain), within(stock, moved["DimProduct"], "product_sku").select(*grain),
                       within(stock, moved["DimLocation"], "warehouse_code").select(*grain))
        self.store("FactInventory", gold.fact_inventory(within(stock, scope, *grain), products, places), scope.select(
            F.col("product_sku").alias("ProductSKU"), F.col("warehouse_code").alias("WarehouseID"),
            date_key(F.col("snapshot_date")).alias("DateKey")))

    def load_order_to_cash(self) -> None:
        """Totals of the orders that changed, or whose invoices or shipments did.

        A document that moved to another order changes both: the versions of
        its table name the old order as well as the new one."""
        scope = [self.changed("silver_orders", "order_number")]
        for table in ("silver_invoices", "silver_shipments"):
            key, versions = GRAINS[table][0], self.wh.read("silver", table)
            scope.append(within(versions, self.changed(table, key).distinct(), key).select("order_natural_key"))
        touched = values(*scope)
        self.store("OrderToCash", reports.order_to_cash(
            within(self.table("silver_orders"), touched, "order_number"),
            within(self.table("silver_invoices"), touched, "order_natural_key"),
            within(self.table("silver_shipments"), touched, "order_natural_key")), touched)

    def load(self) -> None:
        """Load everything, silver first and facts last, and log the run."""
        with Logged(self.wh, "delivery", self.now, f"delivery-{self.seq:05d}"):
            self.load_documents()
            self.load_masters()
            self.load_small_dimensions()
            self.load_facts()


def layer_of(table: str) -> str:
    return "silver" if table.startswith("silver") else "gold"


def stored(wh: Warehouse, table: str, upto: int | None = None, only=None) -> DataFrame:
    """Current rows of a table, or its rows as they were after delivery ``upto``."""
    # versions of a row lie in different files: they are dealt out first, as a task has nothing to combine before
    versions = wh.read(layer_of(table), table).repartition(*GRAINS[table])
    return current_rows(versions if upto is None else versions.filter(F.col("change_seq") <= upto), GRAINS[table], only)


# What to add up in each table when deliveries are compared.
AMOUNTS = {
    "silver_orders": "total_amount", "silver_order_lines": "line_net", "silver_invoices": "outstanding_amount",
    "silver_shipments": "quantity_shipped", "silver_purchase_orders": "quantity_received", "silver_inventory": "quantity_on_hand",
    "FactSalesOrder": "TotalAmount", "FactProcurement": "TotalAmount", "FactShipment": "TotalAmount",
    "FactInventory": "InventoryValue",
}
REPORTED = {"FactSalesOrder": "fact_sales_order", "FactProcurement": "fact_procurement", "FactShipment": "fact_shipment",
            "FactInventory": "fact_inventory"}


def totals(wh: Warehouse, delivery: int) -> DataFrame:
    """Rows and amount of every document table as they were after a delivery."""
    parts = [stored(wh, table, delivery, [amount]).agg(
        F.count("*").alias("row_count"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)").alias("amount")
    ).select(F.lit(delivery).alias("delivery"), F.lit(REPORTED.get(table, table)).alias("table_name"), "row_count", "amount")
        for table, amount in AMOUNTS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


def compare_masters(wh: Warehouse, before: int) -> DataFrame:
    """Every current version of the three master dimensions, with its key now and after delivery ``before``."""
    out = None
    for table in ("DimCustomer", "DimVendor", "DimProduct"):
        key = SURROGATES[table]
        then = stored(wh, table, before).select(*VERSION, F.col(key).alias("KeyBefore"))
        rows = stored(wh, table).join(then, VERSION, "left").select(
            F.lit(table).alias("dimension"), "NaturalKey", "VersionNumber", "ValidFrom", "ValidTo", "IsCurrent",
            F.col("KeyBefore").isNotNull().alias("ExistedBefore"), "KeyBefore", F.col(key).alias("KeyAfter"))
        out = rows if out is None else out.unionAll(rows)
    return out
