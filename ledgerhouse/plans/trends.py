"""What stocks, orders and loads looked like over time, worked out from change logs.

Histories are kept as changes per month, added up once, and carried forward with
running sums over months. No past month is rebuilt from all rows before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.dedup import latest_per_key
from ledgerhouse.plans.silver import order_changes


def order_status_history(sage: DataFrame, sap: DataFrame) -> DataFrame:
    """Number and value of the orders in each status at the end of every month with a change.

    An order enters a status in the month of a change and leaves it in the month
    of the next one. A Sage order takes over an SAP order of the same number.
    """
    first, second = order_changes(sage, sap)
    changes = first.unionByName(second).filter("_cursor IS NOT NULL").withColumn("month", F.trunc("_cursor", "month"))
    months = changes.select("month").distinct()
    key = ["order_number", "source_system", "month"]
    rest = [c for c in changes.columns if c not in (*key, "_cursor", "landed_at")]
    last = latest_per_key(changes.filter("order_number IS NOT NULL"), key, ["_cursor", "landed_at", *rest])

    order = Window.partitionBy("order_number")
    taken = F.min(F.when(F.col("source_system") == "sage", F.col("month"))).over(order)
    states = last.withColumn("_taken", taken).filter("source_system = 'sage' OR _taken IS NULL OR month < _taken").select(
        "source_system", F.upper(F.trim("order_status")).alias("order_status"), "month",
        F.lead("month").over(order.orderBy("month")).alias("_left"), F.coalesce("total_amount", F.lit(0)).alias("_amount"))
    moves = states.select("source_system", "order_status", F.explode(F.array(
        F.struct("month", F.lit(1).alias("orders"), F.col("_amount").alias("amount")),
        F.struct(F.col("_left").alias("month"), F.lit(-1).alias("orders"), (-F.col("_amount")).alias("amount")))).alias("_m")
    ).select("source_system", "order_status", "_m.*").filter("month IS NOT NULL")

    group = Window.partitionBy("source_system", "order_status").orderBy("month")
    levels = moves.groupBy("source_system", "order_status", "month").agg(
        F.sum("orders").alias("_orders"), F.sum("amount").alias("_amount")).select(
        "source_system", "order_status", "month", F.sum("_orders").over(group).alias("order_count"),
        F.sum("_amount").over(group).cast("decimal(38,4)").alias("total_amount"),
        F.coalesce(F.add_months(F.lead("month").over(group), -1), months.agg(F.max("month")).scalar()).alias("_until"))
    held = levels.filter("order_count > 0").withColumn("month", F.explode(F.expr("sequence(month, _until, INTERVAL 1 MONTH)")))
    return held.join(months, "month", "left_semi").select("month", "source_system", "order_status", "order_count", "total_amount")


def stock_movement_audit(readings: DataFrame, shipments: DataFrame, po_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Monthly change of each product's stock beside what was received and shipped.

    ``unexplained_quantity`` is the part of the change that neither explains. A
    purchase-order line counts under the product it names now.
    """
    plain, amount = lambda c: F.upper(F.trim(c)), "decimal(38,4)"
    counts = latest_per_key(
        readings.select(plain("product_sku").alias("product_sku"), plain("warehouse_code").alias("site"),
                        F.trunc("last_updated", "month").alias("month"), "last_updated", "updated_at", "inventory_id",
                        F.coalesce("quantity_on_hand", F.lit(0)).alias("q")).filter("product_sku IS NOT NULL AND site IS NOT NULL"),
        ["product_sku", "site", "month"], ["last_updated", "updated_at", "inventory_id", "q"])
    before = lambda *keys: F.coalesce(F.lag("q").over(Window.partitionBy(*keys).orderBy("month")), F.lit(0))
    counted = counts.select("product_sku", "month", (F.col("q") - before("product_sku", "site")).alias("counted"))

    sent = latest_per_key(shipments.select("shipment_number", "line_number", "modified_at", "ship_date", "product_sku", "quantity_shipped"),
                          ["shipment_number", "line_number"], ["modified_at", "ship_date", "product_sku", "quantity_shipped"])
    shipped = sent.select(plain("product_sku").alias("product_sku"), F.trunc("ship_date", "month").alias("month"),
                          F.coalesce("quantity_shipped", F.lit(0)).alias("shipped"))

    line = ["po_number", "po_line"]
    totals = po_lines.filter("quantity_received IS NOT NULL").groupBy(*line, F.trunc("modified_at", "month").alias("month")).agg(
        F.max(F.struct("modified_at", "quantity_received"))["quantity_received"].alias("q"))
    received = totals.select(*line, "month", (F.col("q") - before(*line)).alias("received")).join(
        purchase_orders.select(*line, plain("product_sku").alias("product_sku")), line).select("product_sku", "month", "received")

    parts = counted.unionByName(shipped, True).unionByName(received, True).filter("product_sku IS NOT NULL AND month IS NOT NULL")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(amount)
    months = parts.groupBy("product_sku", "month").agg(
        total("counted").alias("_change"), total("received").alias("received_quantity"), total("shipped").alias("shipped_quantity"),
        (F.count("counted") + F.count("shipped")).alias("_seen")).filter("_seen > 0 OR received_quantity <> 0")
    closing = F.sum("_change").over(Window.partitionBy("product_sku").orderBy("month")).cast(amount)
    return months.withColumn("closing_quantity", closing).select(
        "product_sku", "month", (F.col("closing_quantity") - F.col("_change")).cast(amount).alias("opening_quantity"),
        "received_quantity", "shipped_quantity", "closing_quantity",
        (F.col("_change") - F.col("received_quantity") + F.col("shipped_quantity")).cast(amount).alias("unexplained_quantity"))


def first_end_after(times: DataFrame, runs: DataFrame) -> DataFrame:
    """For each ``landed_at``, ``loaded_at``: the earliest end of a run that started then or later.

    Runs after a time are searched in two levels, within its day and over the
    later days, so that no task holds more than the times of one day.
    """
    events = times.select(F.col("landed_at").alias("_at"), F.lit(None).cast("timestamp_ntz").alias("_end"), F.lit(True).alias("_asked")
                          ).unionAll(runs.select("start_time", "end_time", F.lit(False))).withColumn("_day", F.to_date("_at"))
    later = Window.orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = events.groupBy("_day").agg(F.min("_end").alias("_end")).select("_day", F.min("_end").over(later).alias("_later"))
    rest = Window.partitionBy("_day").orderBy("_at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return events.withColumn("_today", F.min("_end").over(rest)).filter("_asked").join(days, "_day").select(
        F.col("_at").alias("landed_at"), F.least("_today", "_later").alias("loaded_at"))


def gold_freshness(sage: DataFrame, sap: DataFrame, runs: DataFrame, promised_hours: int = 4) -> DataFrame:
    """Order changes per day and source that reached gold in time, late, or not yet.

    A change is in gold once a successful full run that started after it landed has ended.
    """
    changes = sage.filter("OrderID IS NOT NULL").distinct().select(
        F.lit("sage").alias("source_system"), F.col("LastModified").alias("changed_at"), "landed_at").unionAll(
        sap.filter("VBELN IS NOT NULL").distinct().select(F.lit("sap"), "MODIFIED_TS", "landed_at"))
    full = runs.filter("job_name = 'full_run' AND status = 'Success' AND start_time IS NOT NULL")
    loads = first_end_after(changes.select("landed_at").distinct().filter("landed_at IS NOT NULL"), full)
    delay = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("loaded_at"))
    seen = changes.join(loads, "landed_at", "left").withColumn("_delay", delay)
    limit = promised_hours * 3_600_000_000
    return seen.groupBy(F.to_date("changed_at").alias("change_date"), "source_system").agg(
        F.count("*").alias("change_count"), F.count_if(F.col("_delay") <= limit).alias("on_time_count"),
        F.count_if(F.col("_delay") > limit).alias("late_count"), F.count_if(F.col("_delay").isNull()).alias("waiting_count"),
        F.max("_delay").alias("_longest")).withColumn(
        "max_delay_minutes", F.expr("(_longest - pmod(_longest, 60000000)) div 60000000")).drop("_longest")
