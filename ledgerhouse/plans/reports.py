"""Business reports over silver and gold.

Every report aggregates each child table by its join key before joining, so
one order with many invoices or shipments never multiplies rows, and the
partial aggregates are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.dedup import latest_per_key
from ledgerhouse.operators.running import total_before


def revenue_by_month_region(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly totals by the current region of each fact row's customer and by
    order currency; different currencies are never added."""
    version = customers.select(F.col("CustomerKey").alias("_ck"), F.col("NaturalKey").alias("_nk"))
    current = customers.filter("IsCurrent").select(F.col("NaturalKey").alias("_cnk"),
                                                   F.col("Region").alias("region"))
    j = (fact.join(version, fact["CustomerKey"] == version["_ck"], "left")
         .join(current, F.col("_nk") == current["_cnk"], "left"))
    return (j.groupBy(F.trunc("OrderDate", "month").alias("order_month"), "region",
                      F.col("CurrencyCode").alias("currency_code"))
            .agg(F.count_distinct("OrderNumber").cast("long").alias("order_count"),
                 F.sum("TotalAmount").cast("decimal(38,4)").alias("total_amount")))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot date of each (product_sku, warehouse_code)."""
    last = snapshots.groupBy("product_sku", "warehouse_code").agg(
        F.max("snapshot_date").alias("snapshot_date"))
    return snapshots.join(last, ["product_sku", "warehouse_code", "snapshot_date"], "left_semi")


def inventory_value_by_site(snapshots: DataFrame) -> DataFrame:
    latest = latest_snapshot(snapshots)
    value = F.when(F.col("quantity_on_hand").isNotNull() & F.col("unit_cost").isNotNull(),
                   F.col("quantity_on_hand") * F.col("unit_cost"))
    return latest.groupBy("warehouse_code").agg(
        F.count(F.lit(1)).cast("long").alias("sku_count"),
        F.sum("quantity_on_hand").cast("decimal(38,4)").alias("on_hand"),
        F.sum(value).cast("decimal(38,4)").alias("value"))


def vendor_receipt_rate(pos: DataFrame) -> DataFrame:
    agg = pos.filter(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.count(F.lit(1)).cast("long").alias("po_lines"),
        F.sum("quantity_ordered").cast("decimal(38,4)").alias("ordered"),
        F.sum("quantity_received").cast("decimal(38,4)").alias("received"))
    rate = F.when(F.col("ordered") != 0, F.col("received").cast("double") / F.col("ordered").cast("double"))
    return agg.withColumn("receipt_rate", rate)


def ar_outstanding_by_customer(invoices: DataFrame) -> DataFrame:
    open_ = invoices.filter((F.col("source_system") == "sage")
                            & (F.col("payment_status") == "Outstanding"))
    return open_.groupBy("customer_natural_key").agg(
        F.count(F.lit(1)).cast("long").alias("open_invoices"),
        F.sum("outstanding_amount").cast("decimal(38,4)").alias("outstanding"),
        F.min("invoice_date").alias("oldest_invoice_date"))


def stock_below_reorder(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    latest = latest_snapshot(snapshots)
    points = products.filter("is_current").select(F.col("natural_key").alias("product_sku"),
                                                  "reorder_point")
    j = latest.join(points, "product_sku")
    return j.filter(F.col("quantity_available") < F.col("reorder_point")).select(
        "product_sku", "warehouse_code", "snapshot_date", "quantity_available", "reorder_point")


def order_to_cash(orders: DataFrame, invoices: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per order with invoiced and shipped totals and missing-step flags."""
    inv = invoices.groupBy(F.col("order_natural_key").alias("order_number")).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("invoice_amount").alias("_inv"))
    per_shipment = shipments.groupBy(F.col("order_natural_key").alias("order_number"),
                                     "shipment_number").agg(F.sum("quantity_shipped").alias("_q"))
    shp = per_shipment.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("shipment_count"), F.sum("_q").alias("_shp"))
    j = orders.select("order_number", "total_amount").join(inv, "order_number", "left").join(
        shp, "order_number", "left")
    return j.select(
        "order_number", "total_amount",
        F.coalesce("invoice_count", F.lit(0)).cast("long").alias("invoice_count"),
        F.coalesce("_inv", F.lit(0)).cast("decimal(18,4)").alias("invoiced_amount"),
        F.coalesce("shipment_count", F.lit(0)).cast("long").alias("shipment_count"),
        F.coalesce("_shp", F.lit(0)).cast("decimal(18,4)").alias("shipped_quantity"),
        (F.coalesce("invoice_count", F.lit(0)) == 0).alias("missing_invoice"),
        (F.coalesce("shipment_count", F.lit(0)) == 0).alias("missing_shipment"))


def layer_reconciliation(bronze_orders: DataFrame, orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Per source: keys staged, staged keys missing from silver, silver orders
    missing from gold, and silver totals that differ from the fact lines' sum."""
    staged = (bronze_orders.filter(F.col("natural_key").isNotNull())
              .select("source_system", F.col("natural_key").alias("order_number")).distinct())
    in_silver = orders.select("order_number").distinct().withColumn("_s", F.lit(True))
    b = staged.join(in_silver, "order_number", "left").groupBy("source_system").agg(
        F.count(F.lit(1)).alias("bronze_keys"), F.count_if(F.col("_s").isNull()).alias("missing_in_silver"))
    sums = fact.groupBy(F.col("OrderNumber").alias("order_number")).agg(
        F.sum("TotalAmount").alias("_fact_total"), F.count(F.lit(1)).alias("_lines"))
    s = orders.select("source_system", "order_number", "total_amount").join(sums, "order_number", "left")
    g = s.groupBy("source_system").agg(
        F.count_if(F.col("_lines").isNull()).alias("missing_in_gold"),
        F.count_if(F.col("_lines").isNotNull()
                   & ~F.col("total_amount").eqNullSafe(F.col("_fact_total"))).alias("amount_mismatch"))
    systems = bronze_orders.select("source_system").union(orders.select("source_system")).distinct()
    return systems.join(b, "source_system", "left").join(g, "source_system", "left").select(
        "source_system", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                           for c in ["bronze_keys", "missing_in_silver", "missing_in_gold",
                                     "amount_mismatch"]])


def approx_distinct_customers(sage: DataFrame, sap: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers (HyperLogLog++) and exact distinct
    orders per source and order month."""
    rows = sage.select(F.lit("sage").alias("source_system"), F.col("CustomerID").alias("c"),
                       F.col("OrderDate").alias("d"), F.col("OrderID").alias("o")).unionByName(
        sap.select(F.lit("sap").alias("source_system"), F.col("KUNNR").alias("c"),
                   F.col("AUDAT").alias("d"), F.col("VBELN").alias("o")))
    rows = rows.filter(F.col("c").isNotNull() & F.col("d").isNotNull())
    return rows.groupBy("source_system", F.trunc(F.to_date("d"), "month").alias("order_month")).agg(
        F.approx_count_distinct("c", rsd).cast("long").alias("customers"),
        F.count_distinct("o").cast("long").alias("orders"))


AGING_BUCKETS = [("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None)]


def invoice_aging(invoices: DataFrame, as_of) -> DataFrame:
    """Open Sage receivables per customer by days since the invoice date at
    ``as_of``: one row per customer with the balance in each age bucket."""
    from ledgerhouse.operators._util import as_col

    open_ = invoices.filter((F.col("source_system") == "sage")
                            & (F.col("payment_status") == "Outstanding"))
    age = F.datediff(F.to_date(as_col(as_of)), F.col("invoice_date"))
    sums = []
    for name, lo, hi in AGING_BUCKETS:
        cond = (age >= lo) if hi is None else age.between(lo, hi)
        sums.append(F.sum(F.when(cond, F.col("outstanding_amount"))).cast("decimal(38,4)")
                    .alias(f"due_{name.replace('-', '_').replace('+', '_plus')}"))
    return open_.groupBy("customer_natural_key").agg(
        F.count(F.lit(1)).cast("long").alias("open_invoices"),
        F.sum(F.when(age < 0, F.col("outstanding_amount"))).cast("decimal(38,4)").alias("not_yet_due"),
        *sums)


def shipment_lead_time(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per carrier (case and spacing ignored): shipment lines, distinct orders,
    average days from order date to ship date, and lines shipped before the
    order date. Orders are matched on source and order number."""
    from ledgerhouse.functions.text import normalized_name

    o = orders.select(F.col("source_system").alias("_src"), F.col("order_number").alias("_ono"),
                      "order_date")
    j = shipments.join(o, (shipments["source_system"] == o["_src"])
                       & (shipments["order_natural_key"] == o["_ono"]), "left")
    days = F.datediff(F.col("ship_date"), F.col("order_date"))
    return j.groupBy(normalized_name(F.col("carrier")).alias("carrier")).agg(
        F.count(F.lit(1)).cast("long").alias("shipment_lines"),
        F.count_distinct("source_system", "order_natural_key").cast("long").alias("orders"),
        F.avg(days).cast("double").alias("avg_days_to_ship"),
        F.count_if(days < 0).cast("long").alias("early_shipments"))


def with_usd_rate(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``usd_rate``: the rate into US dollars known on each order's date, null if there was none.

    A rate holds for a whole day, so the history is worked out for distinct days
    and currencies: one running maximum over (date, change time, rate) per
    currency. Orders then find their rate by an equality join.
    """
    asking = orders.withColumn("_currency", F.coalesce(F.upper("currency_code"), F.lit("USD")))
    days = rates.filter("RateDate IS NOT NULL").groupBy(F.col("CurrencyCode").alias("_code"), F.col("RateDate").alias("_day")).agg(
        F.max(F.struct("AUDAT", "MODIFIED_TS", "ExchangeRate")).alias("_rate"))
    asked = asking.filter("_currency <> 'USD' AND order_date IS NOT NULL").select(
        F.col("_currency").alias("_code"), F.col("order_date").alias("_day")).distinct()
    known = F.max("_rate").over(Window.partitionBy("_code").orderBy("_day"))
    history = days.unionByName(asked, allowMissingColumns=True).select("_code", "_day", known["ExchangeRate"].alias("_found")).distinct()
    rate = F.when(F.col("_currency") == "USD", F.lit(1).cast("decimal(18,8)")).otherwise(F.col("_found"))
    return asking.join(history, (F.col("_currency") == F.col("_code")) & (F.col("order_date") == F.col("_day")), "left").select(
        *orders.columns, rate.alias("usd_rate"))


def revenue_in_usd(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly order value per source in US dollars, at the rate known on each order's date."""
    value = F.round(F.col("total_amount") * F.col("usd_rate"), 4)
    return with_usd_rate(orders.filter("order_date IS NOT NULL"), rates).groupBy(
        F.trunc("order_date", "month").alias("order_month"), "source_system").agg(
        F.count("*").alias("order_count"), F.count_if(value.isNull()).alias("unconverted_count"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,4)").alias("amount_usd"))


def order_tax_reconciliation(orders: DataFrame, lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Tax on the lines of each order beside the tax invoiced for it."""
    taxed = lines.groupBy("source_system", F.col("order_id").alias("order_number")).agg(F.sum("tax_amount").alias("_lines"))
    billed = invoices.groupBy("source_system", F.col("order_natural_key").alias("order_number")).agg(
        F.count("*").alias("_count"), F.sum("tax_amount").alias("_billed"))
    keys = ["source_system", "order_number"]
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(38,4)")
    out = orders.select(*keys).join(taxed, keys, "left").join(billed, keys, "left").select(
        "order_number", "source_system", money("_lines").alias("line_tax"),
        F.coalesce("_count", F.lit(0)).alias("invoice_count"), money("_billed").alias("invoiced_tax"))
    gap = (F.col("line_tax") - F.col("invoiced_tax")).cast("decimal(38,4)")
    return out.withColumn("difference", gap).withColumn(
        "status", F.when(F.col("invoice_count") == 0, "not_invoiced").when(gap == 0, "equal").otherwise("different"))


def stock_allocation(orders: DataFrame, lines: DataFrame, shipments: DataFrame, readings: DataFrame) -> DataFrame:
    """What the available stock covers of each order line that is not fully shipped, oldest orders first."""
    plain = lambda c: F.upper(F.trim(c))
    latest = latest_per_key(
        readings.select(plain("product_sku").alias("sku"), plain("warehouse_code").alias("site"), "last_updated", "updated_at",
                        "inventory_id", "quantity_available").filter("sku IS NOT NULL AND site IS NOT NULL"),
        ["sku", "site"], ["last_updated", "updated_at", "inventory_id"])
    stock = latest.groupBy(F.col("sku").alias("_sku")).agg(F.sum(F.coalesce("quantity_available", F.lit(0))).alias("_stock"))
    line = ["source_system", "order_id", "source_line_number"]
    sent = shipments.groupBy("source_system", F.col("order_natural_key").alias("order_id"),
                             F.col("line_number").alias("source_line_number")).agg(F.sum("quantity_shipped").alias("_sent"))
    dates = orders.select("source_system", F.col("order_number").alias("order_id"), "order_date")
    waiting = lines.join(sent, line, "left").join(dates, ["source_system", "order_id"], "left").select(
        "source_system", "order_id", "line_number", plain("product_sku").alias("product_sku"), "order_date",
        (F.col("quantity") - F.coalesce("_sent", F.lit(0))).cast("decimal(18,4)").alias("open_quantity")
    ).filter("open_quantity > 0 AND product_sku <> ''")
    turn = [F.asc_nulls_last("order_date"), F.asc("source_system"), F.asc("order_id"), F.asc("line_number")]
    served = total_before(waiting, "product_sku", turn, "open_quantity", "_earlier")
    left = F.coalesce("_stock", F.lit(0)) - F.col("_earlier")
    return served.join(stock, F.col("product_sku") == F.col("_sku"), "left").select(
        "source_system", "order_id", "line_number", "product_sku", "open_quantity",
        F.greatest(F.lit(0), F.least("open_quantity", left)).cast("decimal(18,4)").alias("allocated_quantity"))
