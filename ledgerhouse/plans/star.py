"""The whole warehouse as one lazy plan over a feed root.

``Star`` builds every silver and gold table on demand from the raw feeds and
memoises the DataFrames, so a query touching several tables shares their
subplans (Spark reuses identical exchanges). Nothing is written or collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.plans import gold, silver
from ledgerhouse.sources.feeds import Feeds

# Business date columns of each feed; the calendar spans their years.
BUSINESS_DATES = {
    "sage_orders": ["OrderDate"], "sap_orders": ["AUDAT"], "sage_invoices": ["InvoiceDate"],
    "sap_invoices": ["FKDAT"], "shipments": ["ship_date"], "po_lines": ["po_date"],
    "stock_readings": ["last_updated"],
}


class Star:
    def __init__(self, spark: SparkSession, root: str | Feeds):
        self.spark = spark
        self.feeds = root if isinstance(root, Feeds) else Feeds(spark, root)

    # ------------------------------------------------------------ silver
    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.silver_orders(self.feeds("sage_orders"), self.feeds("sap_orders"))

    @cached_property
    def silver_invoices(self) -> DataFrame:
        return silver.silver_invoices(self.feeds("sage_invoices"), self.feeds("sap_invoices"),
                                      self.silver_orders)

    @cached_property
    def silver_order_lines(self) -> DataFrame:
        return silver.silver_order_lines(self.feeds("order_lines"), self.silver_orders)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.feeds("partner_feed"))

    @cached_property
    def silver_vendors(self) -> DataFrame:
        return silver.silver_vendors(self.feeds("partner_feed"))

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.feeds("product_feed"))

    @cached_property
    def silver_locations(self) -> DataFrame:
        return silver.silver_locations(self.feeds("sites"))

    @cached_property
    def silver_shipments(self) -> DataFrame:
        return silver.silver_shipments(self.feeds("shipments"))

    @cached_property
    def silver_inventory(self) -> DataFrame:
        return silver.silver_inventory(self.feeds("stock_readings"))

    @cached_property
    def silver_purchase_orders(self) -> DataFrame:
        return silver.silver_purchase_orders(self.feeds("po_lines"))

    # ------------------------------------------------------------ dimensions
    @cached_property
    def order_calendar(self) -> DataFrame:
        """The years that orders span: all the sales fact needs, without reading other feeds."""
        start, end = gold.business_years([(self.feeds(t), BUSINESS_DATES[t]) for t in ("sage_orders", "sap_orders")])
        return gold.dim_date(self.spark, start, end)

    @cached_property
    def dim_date(self) -> DataFrame:
        start, end = gold.business_years([(self.feeds(t), c) for t, c in BUSINESS_DATES.items()])
        return gold.dim_date(self.spark, start, end)

    @cached_property
    def dim_currency(self) -> DataFrame:
        return gold.dim_currency(gold.currency_rates(self.feeds("sap_orders")))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.silver_customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.silver_products)

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return gold.dim_vendor(self.silver_vendors)

    @cached_property
    def dim_location(self) -> DataFrame:
        return gold.dim_location(self.silver_locations)

    # ------------------------------------------------------------ facts
    @cached_property
    def fact_sales_order(self) -> DataFrame:
        return gold.fact_sales_order(self.silver_orders, self.silver_order_lines, self.dim_customer,
                                     self.dim_product, self.dim_location, self.dim_currency,
                                     self.order_calendar)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return gold.fact_inventory(self.silver_inventory, self.dim_product, self.dim_location)

    @cached_property
    def fact_procurement(self) -> DataFrame:
        return gold.fact_procurement(self.silver_purchase_orders, self.dim_vendor, self.dim_product,
                                     self.dim_currency)

    @cached_property
    def fact_shipment(self) -> DataFrame:
        return gold.fact_shipment(self.silver_shipments, self.silver_orders, self.silver_order_lines,
                                  self.dim_customer, self.dim_product, self.dim_location)
