"""Gold: a Kimball star built from silver.

Type 2 dimensions are rebuilt from the silver version history with their own
tracked columns (a gold version opens only when a gold-tracked attribute
changes), surrogate keys come from ``assign_keys``, and every dimension has a
current −1 'Unknown' member so fact lookups never point nowhere. Calendar and
currency are bounded tables and are broadcast; every other join is left to
adaptive execution (broadcast when small at run time, sort-merge with skew
splitting otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.dates import (FIRST_VALID_FROM, OPEN_END, date_key, fiscal_quarter,
                                         fiscal_year, ts_ntz, us_week_of_year)
from ledgerhouse.functions.text import parse_rate
from ledgerhouse.operators._util import literal_rows, project
from ledgerhouse.operators.dedup import latest_per_key, priority_sql
from ledgerhouse.operators.keys import assign_keys
from ledgerhouse.operators.lookup import UNKNOWN_KEY, lookup_key
from ledgerhouse.operators.scd import type1_upsert, version_history
from ledgerhouse.plans.silver import SOURCE_PRIORITY

UNKNOWN = "Unknown"

# ---------------------------------------------------------------- calendar


def dim_date(spark: SparkSession, start_year, end_year) -> DataFrame:
    """One row per day from 1 January ``start_year`` to 31 December ``end_year``.

    US weeks (Sunday first, 1 January in week 1) and a fiscal year starting
    1 July named for the year it ends. Years may be Columns (scalar subqueries).
    """
    sy = start_year if isinstance(start_year, Column) else F.lit(start_year)
    ey = end_year if isinstance(end_year, Column) else F.lit(end_year)
    days = spark.range(1).select(
        F.explode(F.sequence(F.make_date(sy, F.lit(1), F.lit(1)),
                             F.make_date(ey, F.lit(12), F.lit(31)))).alias("FullDate"))
    d = F.col("FullDate")
    return days.select(
        date_key(d).alias("DateKey"), d,
        F.dayofweek(d).cast("int").alias("DayOfWeek"), F.date_format(d, "EEEE").alias("DayName"),
        F.month(d).cast("int").alias("Month"), F.date_format(d, "MMMM").alias("MonthName"),
        F.quarter(d).cast("int").alias("Quarter"), F.year(d).cast("int").alias("Year"),
        us_week_of_year(d).alias("WeekOfYear"), fiscal_year(d).alias("FiscalYear"),
        fiscal_quarter(d).alias("FiscalQuarter"))


def business_years(frames: list[tuple[DataFrame, list[str]]]) -> tuple[Column, Column]:
    """Smallest and largest year among the business date columns of the frames,
    as scalar subqueries (no driver round trip)."""
    years = None
    for df, columns in frames:
        for c in columns:
            y = df.select(F.year(c).alias("y"))
            years = y if years is None else years.unionByName(y)
    span = years.agg(F.struct(F.min("y").alias("lo"), F.max("y").alias("hi"))).scalar()
    return span.getField("lo"), span.getField("hi")


# ---------------------------------------------------------------- currency

# ISO 4217 names for the codes the ERPs are known to use; others keep their code.
CURRENCY_NAMES = {"USD": "US Dollar", "EUR": "Euro", "GBP": "Pound Sterling",
                  "CAD": "Canadian Dollar", "MXN": "Mexican Peso"}
CURRENCY_COLUMNS = ["CurrencyKey", "CurrencyCode", "CurrencyName", "ExchangeRate", "RateDate",
                    "IsCurrent"]


def readable_rates(sap_orders: DataFrame) -> DataFrame:
    """The rates that SAP orders carry under their upper-cased code, without unreadable ones."""
    rows = sap_orders.filter((F.trim("WAERS") != "") & (F.trim("WKURS") != "")).select(
        F.upper("WAERS").alias("CurrencyCode"), parse_rate(F.col("WKURS")).alias("ExchangeRate"),
        F.to_date("AUDAT").alias("RateDate"), "AUDAT", "MODIFIED_TS")
    return rows.filter(F.col("ExchangeRate").isNotNull())


def currency_rates(sap_orders: DataFrame) -> DataFrame:
    """Latest readable rate per code."""
    best = latest_per_key(readable_rates(sap_orders), ["CurrencyCode"], ["AUDAT", "MODIFIED_TS", "ExchangeRate"])
    return best.select("CurrencyCode", "ExchangeRate", "RateDate")


def seed_currency(spark: SparkSession) -> DataFrame:
    """US dollars, and the Unknown member that facts with an unmatched currency refer to."""
    return literal_rows(spark, [(1, "USD", "US Dollar", 1, None, True),
                                (UNKNOWN_KEY, UNKNOWN, UNKNOWN, None, None, True)],
                        "CurrencyKey long, CurrencyCode string, CurrencyName string, "
                        "ExchangeRate decimal(18,8), RateDate date, IsCurrent boolean")


def dim_currency(rates: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Type 1 upsert on code: rate and rate date change, the name never does."""
    spark = rates.sparkSession
    target = existing if existing is not None else seed_currency(spark)
    names = F.lit(None).cast("string")
    for code, name in CURRENCY_NAMES.items():
        names = F.when(F.col("CurrencyCode") == code, F.lit(name)).otherwise(names)
    source = rates.select("CurrencyCode", F.coalesce(names, F.col("CurrencyCode")).alias("CurrencyName"),
                          "ExchangeRate", "RateDate", F.lit(True).alias("IsCurrent"),
                          F.lit(None).cast("long").alias("CurrencyKey"))
    merged = type1_upsert(target, source, "CurrencyCode", ["ExchangeRate", "RateDate"],
                          ["CurrencyName", "IsCurrent"])
    known = merged.filter(F.col("CurrencyKey").isNotNull())
    new = assign_keys(merged.filter(F.col("CurrencyKey").isNull()).drop("CurrencyKey"),
                      ["CurrencyCode"], "CurrencyKey",
                      (F.coalesce(target.select(F.max("CurrencyKey")).scalar(), F.lit(0)) + 1))
    return known.unionByName(new).select(*CURRENCY_COLUMNS)


# ---------------------------------------------------------------- Type 2 dimensions

def _unknown_member(spark: SparkSession, columns: dict[str, str], key: str,
                    labels: dict[str, str]) -> DataFrame:
    ddl = ", ".join(f"`{c}` {t}" for c, t in columns.items())
    row = []
    for c in columns:
        if c == key:
            row.append(UNKNOWN_KEY)
        elif c == "NaturalKey":
            row.append(str(UNKNOWN_KEY))
        elif c == "VersionNumber":
            row.append(1)
        elif c == "IsCurrent":
            row.append(True)
        elif c == "ValidFrom":
            row.append(FIRST_VALID_FROM)
        elif c == "ValidTo":
            row.append(OPEN_END)
        else:
            row.append(labels.get(c))
    return literal_rows(spark, [tuple(row)], ddl)


def type2_dimension(history: DataFrame, surrogate: str, mapping: dict[str, str],
                    tracked: list[str], order_extra=(), unknown_labels=None,
                    types: dict[str, str] | None = None, buckets: int | None = None) -> DataFrame:
    """Gold Type 2 dimension from silver versions.

    ``history`` is a silver table with natural_key, valid_from and
    version_number; ``mapping`` renames silver columns to gold names.
    Versions open where a gold ``tracked`` column changes; attributes come from
    the opening silver row; the -1 Unknown member is added.

    Rows are hash-partitioned once on a bucket of the natural key. That one
    shuffle serves the per-key history windows and the per-bucket surrogate
    key ranking (a hash partitioning on a subset of the window keys satisfies
    both), so the dimension costs a single exchange.
    """
    spark = history.sparkSession
    nb = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    extra = [(f"_o{i + 1}", e) for i, e in enumerate(order_extra)]
    renamed = project(history, [("NaturalKey", "natural_key"), ("_from", "valid_from"),
                                ("_sv", "version_number"), *[(g, s) for s, g in mapping.items()],
                                *extra, ("_kb", f"pmod(xxhash64(natural_key), {nb})")])
    extra_names = [n for n, _ in extra]
    gold_cols = list(mapping.values())
    renamed = renamed.repartition(nb, "_kb")
    if tracked:
        v = version_history(renamed, ["_kb", "NaturalKey"], ["_from", *extra_names, "_sv"], tracked,
                            "_from", None, FIRST_VALID_FROM)
    else:
        # nothing tracked: each key keeps its first version, which never closes
        v = renamed.filter(F.col("_sv") == 1).select(
            "*", F.lit(1).alias("version_number"), ts_ntz(FIRST_VALID_FROM).alias("valid_from"),
            ts_ntz(OPEN_END).alias("valid_to"), F.lit(True).alias("is_current"))
    rank = F.row_number().over(Window.partitionBy("_kb").orderBy("NaturalKey", "version_number"))
    key = (F.lit(1) + (rank - 1) * F.lit(nb) + F.col("_kb")).cast("long")
    dim = v.select(key.alias(surrogate), "NaturalKey", F.col("version_number").alias("VersionNumber"),
                   *gold_cols, F.col("is_current").alias("IsCurrent"),
                   F.col("valid_from").alias("ValidFrom"), F.col("valid_to").alias("ValidTo"))
    columns = {surrogate: "long", "NaturalKey": "string", "VersionNumber": "int"}
    for c in gold_cols:
        columns[c] = (types or {}).get(c, "string")
    columns.update({"IsCurrent": "boolean", "ValidFrom": "timestamp_ntz", "ValidTo": "timestamp_ntz"})
    unknown = _unknown_member(spark, columns, surrogate, unknown_labels or {})
    return dim.select(*columns).unionByName(unknown.select(*columns))


# ``carry`` adds silver columns to a dimension; these are the ones that are not strings.
CARRIED_TYPES = {"OpenedAt": "timestamp_ntz"}

CUSTOMER_MAP = {"customer_name": "CustomerName", "region": "Region", "segment": "Segment",
                "customer_address": "CustomerAddress", "customer_city": "CustomerCity",
                "customer_postal_code": "CustomerPostalCode"}
CUSTOMER_TRACKED = ["CustomerAddress", "CustomerCity", "CustomerPostalCode", "Region"]


def dim_customer(silver_customers: DataFrame, carry: dict[str, str] | None = None) -> DataFrame:
    """Type 2 customers: address, city, postal code and region are tracked."""
    prio = priority_sql(SOURCE_PRIORITY, "source_system")
    return type2_dimension(silver_customers, "CustomerKey", CUSTOMER_MAP | (carry or {}), CUSTOMER_TRACKED,
                           [prio], {"CustomerName": UNKNOWN, "Region": UNKNOWN,
                                    "Segment": UNKNOWN}, CARRIED_TYPES)


PRODUCT_MAP = {"product_name": "Name", "category": "Category", "subcategory": "Subcategory",
               "unit_of_measure": "UnitOfMeasure", "standard_cost": "StandardCost",
               "supplier_id": "SupplierID"}
PRODUCT_TRACKED = ["Name", "StandardCost", "Category"]


def dim_product(silver_products: DataFrame, carry: dict[str, str] | None = None) -> DataFrame:
    """Type 2 products: name, standard cost and category are tracked."""
    return type2_dimension(silver_products, "ProductKey", PRODUCT_MAP | (carry or {}), PRODUCT_TRACKED, [],
                           {"Name": UNKNOWN, "Category": UNKNOWN},
                           {"StandardCost": "decimal(18,4)"} | CARRIED_TYPES)


VENDOR_MAP = {"vendor_name": "VendorName", "category": "Category",
              "payment_terms": "PaymentTerms"}
VENDOR_TRACKED = ["VendorName", "PaymentTerms"]


def dim_vendor(silver_vendors: DataFrame, carry: dict[str, str] | None = None) -> DataFrame:
    """Type 2 vendors: name and payment terms are tracked."""
    return type2_dimension(silver_vendors, "VendorKey", VENDOR_MAP | (carry or {}), VENDOR_TRACKED, [],
                           {"VendorName": UNKNOWN}, CARRIED_TYPES)


LOCATION_MAP = {"warehouse_id": "WarehouseID", "location_name": "WarehouseName",
                "region": "Region", "country": "Country"}


def dim_location(silver_locations: DataFrame) -> DataFrame:
    """Locations: unseen warehouses are inserted; nothing is tracked, so no
    version ever closes and attributes stay as first seen."""
    return type2_dimension(silver_locations, "LocationKey", LOCATION_MAP, [], [],
                           {"WarehouseID": UNKNOWN, "WarehouseName": UNKNOWN, "Region": UNKNOWN,
                            "Country": UNKNOWN})


# ---------------------------------------------------------------- facts

def in_calendar(df: DataFrame, calendar: DataFrame, key: str = "DateKey") -> DataFrame:
    keys = F.broadcast(calendar.select(F.col("DateKey").alias("_dk")))
    return df.join(keys, df[key] == keys["_dk"], "left_semi")


def outside_calendar(df: DataFrame, calendar: DataFrame, key: str = "DateKey") -> DataFrame:
    keys = F.broadcast(calendar.select(F.col("DateKey").alias("_dk")))
    return df.join(keys, df[key] == keys["_dk"], "left_anti")


SALES_COLUMNS = ["SalesOrderKey", "OrderNumber", "OrderLineNumber", "DateKey", "OrderDate",
                 "CustomerKey", "ProductKey", "LocationKey", "CurrencyKey", "CustomerNaturalKey",
                 "ProductSKU", "WarehouseCode", "QuantityOrdered", "UnitPrice", "TotalAmount",
                 "DiscountAmount", "TaxAmount", "Loading", "CurrencyCode"]


def sales_fact_rows(orders: DataFrame, lines: DataFrame, order_keys=(), line_keys=()) -> DataFrame:
    """Order-line rows for the sales fact; an order without lines gives one
    header row (line 1, quantity 1, price = total, discount 0, no tax, no product).
    ``order_keys`` and ``line_keys`` are dimension keys that the rows carry along."""
    o = orders.select(F.col("source_system").alias("_src"), F.col("order_number").alias("OrderNumber"),
                      F.col("order_date").alias("OrderDate"),
                      F.col("customer_natural_key").alias("CustomerNaturalKey"),
                      F.col("warehouse_code").alias("WarehouseCode"),
                      F.col("order_status").alias("Loading"),
                      F.coalesce(F.col("currency_code"), F.lit("USD")).alias("CurrencyCode"),
                      F.col("total_amount").alias("_total"), *order_keys)
    l = lines.select(F.col("source_system").alias("_src"), F.col("order_id").alias("OrderNumber"),
                     F.col("line_number").alias("OrderLineNumber"),
                     F.col("product_sku").alias("ProductSKU"),
                     F.col("quantity").alias("QuantityOrdered"), F.col("unit_price").alias("UnitPrice"),
                     F.col("line_net").alias("TotalAmount"),
                     F.col("discount_amount").alias("DiscountAmount"),
                     F.col("tax_amount").alias("TaxAmount"), *line_keys)
    # one left join: an order without lines comes back once with null line
    # columns and becomes the header row
    j = o.join(l.withColumn("_has_line", F.lit(True)), ["_src", "OrderNumber"], "left")
    header = F.col("_has_line").isNull()
    rows = j.select(
        "OrderNumber", "OrderDate", "CustomerNaturalKey", "WarehouseCode", "Loading", "CurrencyCode",
        F.when(header, F.lit(1)).otherwise(F.col("OrderLineNumber")).alias("OrderLineNumber"),
        F.when(header, F.lit(None).cast("string")).otherwise(F.col("ProductSKU")).alias("ProductSKU"),
        F.when(header, F.lit(1).cast("decimal(18,4)")).otherwise(F.col("QuantityOrdered"))
         .alias("QuantityOrdered"),
        F.when(header, F.col("_total")).otherwise(F.col("UnitPrice")).alias("UnitPrice"),
        F.when(header, F.col("_total")).otherwise(F.col("TotalAmount")).alias("TotalAmount"),
        F.when(header, F.lit(0).cast("decimal(18,4)")).otherwise(F.col("DiscountAmount"))
         .alias("DiscountAmount"), "TaxAmount",
        date_key(F.col("OrderDate")).alias("DateKey"), *order_keys,
        *[F.coalesce(k, F.lit(UNKNOWN_KEY)).cast("long").alias(k) for k in line_keys])
    return rows


def fact_sales_order(orders: DataFrame, lines: DataFrame, customers: DataFrame,
                     products: DataFrame, locations: DataFrame, currencies: DataFrame,
                     calendar: DataFrame, start_key=1) -> DataFrame:
    """Sales fact at order-line grain with current keys (−1 on a miss).
    Rows with a null or out-of-calendar date are left out (see ``sales_fact_rejects``)."""
    # keys are looked up for orders and for lines, before the join repeats an order for each of its lines
    orders = lookup_key(orders, customers, "customer_natural_key", "NaturalKey", "CustomerKey", "CustomerKey")
    orders = lookup_key(orders, locations, "warehouse_code", "NaturalKey", "LocationKey", "LocationKey")
    orders = lookup_key(orders, currencies.withColumn("IsCurrent", F.lit(True)),
                        F.coalesce("currency_code", F.lit("USD")), "CurrencyCode", "CurrencyKey", "CurrencyKey")
    lines = lookup_key(lines, products, "product_sku", "NaturalKey", "ProductKey", "ProductKey")
    rows = in_calendar(sales_fact_rows(orders, lines, ["CustomerKey", "LocationKey", "CurrencyKey"], ["ProductKey"]), calendar)
    rows = assign_keys(rows, ["OrderNumber", "OrderLineNumber"], "SalesOrderKey", start_key)
    return rows.select(*SALES_COLUMNS)


def undated_orders(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders whose date is null or outside the calendar."""
    return outside_calendar(orders.withColumn("_day", date_key(F.col("order_date"))), calendar, "_day").drop("_day")


def sales_fact_rejects(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales fact rows whose order date is null or outside the calendar."""
    orders = undated_orders(orders, calendar)
    keys = orders.select("source_system", F.col("order_number").alias("order_id"))
    return sales_fact_rows(orders, lines.join(keys, keys.columns, "left_semi"))


INVENTORY_COLUMNS = ["InventoryKey", "ProductSKU", "WarehouseID", "DateKey", "ProductKey",
                     "LocationKey", "QuantityOnHand", "QuantityReserved", "QuantityAvailable",
                     "UnitCost", "InventoryValue"]


def fact_inventory(snapshots: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Daily snapshot per product and warehouse with value = on hand × unit cost."""
    rows = snapshots.select(
        F.col("product_sku").alias("ProductSKU"), F.col("warehouse_code").alias("WarehouseID"),
        date_key(F.col("snapshot_date")).alias("DateKey"),
        F.col("quantity_on_hand").alias("QuantityOnHand"),
        F.col("quantity_reserved").alias("QuantityReserved"),
        F.col("quantity_available").alias("QuantityAvailable"), F.col("unit_cost").alias("UnitCost"),
        (F.col("quantity_on_hand") * F.col("unit_cost")).cast("decimal(18,4)").alias("InventoryValue"))
    rows = lookup_key(rows, products, "ProductSKU", "NaturalKey", "ProductKey", "ProductKey")
    rows = lookup_key(rows, locations, "WarehouseID", "NaturalKey", "LocationKey", "LocationKey")
    rows = assign_keys(rows, ["ProductSKU", "WarehouseID", "DateKey"], "InventoryKey", 1)
    return rows.select(*INVENTORY_COLUMNS)


PROCUREMENT_COLUMNS = ["ProcurementKey", "PONumber", "POLineNumber", "DateKey", "PODate",
                       "VendorKey", "ProductKey", "CurrencyKey", "VendorID", "ProductSKU",
                       "QuantityOrdered", "QuantityReceived", "UnitCost", "TotalAmount", "Status"]


def fact_procurement(pos: DataFrame, vendors: DataFrame, products: DataFrame,
                     currencies: DataFrame) -> DataFrame:
    """PO line fact: total = ordered × unit cost; vendor, product and currency keys."""
    rows = pos.select(
        F.col("po_number").alias("PONumber"), F.col("po_line").alias("POLineNumber"),
        date_key(F.col("po_date")).alias("DateKey"), F.col("po_date").alias("PODate"),
        F.col("vendor_id").alias("VendorID"), F.col("product_sku").alias("ProductSKU"),
        F.col("quantity_ordered").alias("QuantityOrdered"),
        F.col("quantity_received").alias("QuantityReceived"), F.col("unit_cost").alias("UnitCost"),
        (F.col("quantity_ordered") * F.col("unit_cost")).cast("decimal(18,4)").alias("TotalAmount"),
        F.col("status").alias("Status"),
        F.coalesce(F.col("currency_code"), F.lit("USD")).alias("_cur"))
    rows = lookup_key(rows, vendors, "VendorID", "NaturalKey", "VendorKey", "VendorKey")
    rows = lookup_key(rows, products, "ProductSKU", "NaturalKey", "ProductKey", "ProductKey")
    rows = lookup_key(rows, currencies.withColumn("IsCurrent", F.lit(True)), "_cur", "CurrencyCode",
                      "CurrencyKey", "CurrencyKey", broadcast=True)
    rows = assign_keys(rows, ["PONumber", "POLineNumber"], "ProcurementKey", 1)
    return rows.select(*PROCUREMENT_COLUMNS)


SHIPMENT_COLUMNS = ["ShipmentKey", "ShipmentNumber", "ShipmentLineNumber", "DateKey", "ShipDate",
                    "OrderNumber", "CustomerKey", "ProductKey", "LocationKey", "QuantityShipped",
                    "UnitPrice", "TotalAmount", "Carrier", "TrackingNumber"]


def fact_shipment(shipments: DataFrame, orders: DataFrame, lines: DataFrame,
                  customers: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Shipment line fact; customer and unit price come from the order and its
    original line, product and warehouse from the shipment."""
    s = shipments.alias("s")
    o = orders.select(F.col("source_system").alias("_osrc"), F.col("order_number").alias("_ono"),
                      F.col("customer_natural_key").alias("_cust"))
    o = lookup_key(o, customers, "_cust", "NaturalKey", "CustomerKey", "CustomerKey").drop("_cust")
    ln = lines.select(F.col("source_system").alias("_lsrc"), F.col("order_id").alias("_lno"),
                      F.col("source_line_number").alias("_lline"), F.col("unit_price").alias("UnitPrice"))
    j = (s.join(o, (F.col("s.source_system") == o["_osrc"]) & (F.col("s.order_natural_key") == o["_ono"]), "left")
         .join(ln, (F.col("s.source_system") == ln["_lsrc"]) & (F.col("s.order_natural_key") == ln["_lno"])
               & (F.col("s.line_number") == ln["_lline"]), "left"))
    rows = j.select(
        F.col("shipment_number").alias("ShipmentNumber"), F.col("line_number").alias("ShipmentLineNumber"),
        date_key(F.col("ship_date")).alias("DateKey"), F.col("ship_date").alias("ShipDate"),
        F.col("order_natural_key").alias("OrderNumber"),
        F.coalesce("CustomerKey", F.lit(UNKNOWN_KEY)).cast("long").alias("CustomerKey"),
        F.col("product_sku").alias("_sku"), F.col("warehouse_code").alias("_wh"),
        F.col("quantity_shipped").alias("QuantityShipped"), "UnitPrice",
        (F.col("quantity_shipped") * F.col("UnitPrice")).cast("decimal(18,4)").alias("TotalAmount"),
        F.col("carrier").alias("Carrier"), F.col("tracking_number").alias("TrackingNumber"))
    rows = lookup_key(rows, products, "_sku", "NaturalKey", "ProductKey", "ProductKey")
    rows = lookup_key(rows, locations, "_wh", "NaturalKey", "LocationKey", "LocationKey")
    rows = assign_keys(rows, ["ShipmentNumber", "ShipmentLineNumber"], "ShipmentKey", 1)
    return rows.select(*SHIPMENT_COLUMNS)
