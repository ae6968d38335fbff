"""Margins and customer accounts across both ERPs, in US dollars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.text import normalized_name
from ledgerhouse.operators.dedup import priority_sql
from ledgerhouse.operators.lookup import point_in_time_lookup
from ledgerhouse.plans.reports import with_usd_rate
from ledgerhouse.plans.silver import SOURCE_PRIORITY


def _total(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)")


def sales_margin(orders: DataFrame, lines: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly gross margin per product category, at the cost and exchange rate of each order's date.

    The category is that of the product version valid then. Lines without a
    known cost or rate are counted, and left out of both sums.
    """
    dated = with_usd_rate(orders.filter("order_date IS NOT NULL"), rates).select(
        "source_system", F.col("order_number").alias("order_id"), "order_date", "usd_rate")
    versions = products.select("natural_key", F.col("valid_from").alias("ValidFrom"), F.col("valid_to").alias("ValidTo"),
                               "category", "standard_cost")
    sold = point_in_time_lookup(lines.join(dated, ["source_system", "order_id"]), versions, "product_sku",
                                F.col("order_date").cast("timestamp_ntz"), "natural_key", ["category", "standard_cost"])
    priced = sold.select(F.trunc("order_date", "month").alias("order_month"), "category",
                         F.round(F.col("line_net") * F.col("usd_rate"), 4).alias("revenue"),
                         F.round(F.col("quantity") * F.col("standard_cost"), 4).alias("cost"))
    costed = F.col("revenue").isNotNull() & F.col("cost").isNotNull()
    return priced.groupBy("order_month", "category").agg(
        F.count("*").alias("line_count"), F.count_if(~costed).alias("uncosted_count"),
        _total(F.when(costed, F.col("revenue"))).alias("revenue_usd"), _total(F.when(costed, F.col("cost"))).alias("cost_usd"),
    ).withColumn("margin_usd", (F.col("revenue_usd") - F.col("cost_usd")).cast("decimal(38,4)"))


def companies(partners: DataFrame) -> DataFrame:
    """Each customer (source_system, customer) with the company it belongs to.

    Customers with equal names are one company, named after its first member,
    Sage before SAP. One without a name is a company of its own.
    """
    newest = partners.filter("partner_role = 'customer'").groupBy(
        "source_system", F.trim("partner_id").alias("customer"), "modified_at").agg(F.min("partner_name").alias("_name"))
    named = newest.groupBy("source_system", "customer").agg(F.max(F.struct("modified_at", "_name")).alias("_last")).select(
        "source_system", "customer", F.trim(normalized_name(F.col("_last._name"))).alias("_name"))
    own = F.concat_ws(":", "source_system", "customer")
    first = named.filter("_name <> ''").groupBy("_name").agg(F.min(F.struct(
        F.expr(priority_sql(SOURCE_PRIORITY, "source_system")), "source_system", "customer", own.alias("id"))).alias("_first"))
    return named.join(first, "_name", "left").select("source_system", "customer", F.coalesce("_first.id", own).alias("company_id"))


def company_accounts(partners: DataFrame, orders: DataFrame, invoices: DataFrame, rates: DataFrame) -> DataFrame:
    """Orders, their value in US dollars and open receivables of each company.

    Everything is added up per customer before it meets the companies, so a
    customer with a third of all orders is one row there. Orders and open
    invoices of no known customer form one row without a company.
    """
    due = invoices.filter("payment_status = 'Outstanding'").groupBy(F.col("order_natural_key").alias("_ordered")).agg(
        F.sum("outstanding_amount").alias("_due"))
    billed = with_usd_rate(orders, rates).join(due, F.col("order_number") == F.col("_ordered"), "full_outer")
    per_customer = billed.groupBy(F.col("source_system").alias("_source"), F.trim("customer_natural_key").alias("_customer")).agg(
        F.count("order_number").alias("_orders"), F.max("order_date").alias("_last"),
        F.sum(F.round(F.col("total_amount") * F.col("usd_rate"), 4)).alias("_value"), F.sum("_due").alias("_due"))
    members = companies(partners)
    return members.join(per_customer, (F.col("source_system") == F.col("_source")) & (F.col("customer") == F.col("_customer")),
                        "full_outer").groupBy("company_id").agg(
        F.count("company_id").alias("partner_count"), F.coalesce(F.sum("_orders"), F.lit(0)).alias("order_count"),
        F.max("_last").alias("last_order_date"), _total(F.col("_value")).alias("order_value_usd"),
        _total(F.col("_due")).alias("outstanding"))
