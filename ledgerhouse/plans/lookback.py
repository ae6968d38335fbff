"""Monthly cursor loads that look back behind the cursor for rows that landed late.

A run at the start of a month sees the rows that landed since the run before.
Rows above the cursor are new; rows up to 30 days behind it are late, and are
loaded too; older ones are missed, and only counted. Each row is loaded once:
exact copies land at the same time, so they meet in the same run.

All runs that are due are worked through in one pass over the rows, which gives
the same tables as one job a month. Data is written before the cursors. If a job
stops in between, the next one finds the same runs due and skips the rows that
are there already; it compares only the rows of these runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.conform import new_rows
from ledgerhouse.operators.staging import payload
from ledgerhouse.sources.sinks import Warehouse

LOOKBACK_DAYS = 30


def catch_up(wh: Warehouse, rows: DataFrame, source_table: str, cursor: str, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Work through all due runs of one feed; returns the log of all its runs.

    The log has one row for each run that saw any row: (source_table, run_at,
    cursor_before, rows_new, rows_late, rows_missed, cursor_after).
    """
    log, target = wh.read("etl", "lookback_runs"), f"lookback_{source_table}"
    done = None if log is None else log.filter(F.col("source_table") == source_table)
    last = None if done is None else done.agg(F.max("run_at"), F.max("cursor_after")).first()
    run_at = F.add_months(F.trunc("landed_at", "month"), 1).cast("timestamp_ntz")
    due = rows.withColumn("run_at", run_at)
    if last is not None and last[0] is not None:
        due = due.filter(F.col("run_at") > F.lit(last[0]))

    # One row for each month: the cursor after a run is the largest value seen up to then, so it never falls.
    months = due.groupBy("run_at").agg(F.max(cursor).alias("_top"))
    stored = F.lit(None if last is None else last[1]).cast("timestamp_ntz")
    upto = Window.partitionBy(F.lit(0)).orderBy("run_at")
    months = months.select(
        F.col("run_at").alias("_run"),
        F.greatest(stored, F.max("_top").over(upto.rowsBetween(Window.unboundedPreceding, -1))).alias("cursor_before"),
        F.greatest(stored, F.max("_top").over(upto)).alias("cursor_after"))
    behind = F.col("cursor_before") - F.make_dt_interval(F.lit(days))
    seen = due.join(F.broadcast(months), F.col("run_at") == F.col("_run")).drop("_run").withColumn("arrival", F.when(
        F.col("cursor_before").isNull() | (F.col(cursor) > F.col("cursor_before")), "new").when(
        F.col(cursor) > behind, "late").otherwise("missed"))

    run_month = F.date_format("run_at", "yyyyMM").cast("int").alias("run_month")
    loaded = seen.filter("arrival <> 'missed'").select(*rows.columns, "arrival", run_month).distinct()
    loaded = loaded.withColumn("row_digest", F.md5(payload(loaded)))
    present, first = wh.read("bronze", target), F.lit(0 if last is None or last[0] is None else int(last[0].strftime("%Y%m")))
    if present is not None:
        loaded = new_rows(loaded, present.filter(F.col("run_month") > first), ["row_digest"])
    wh.append("bronze", target, loaded, ["run_month"])

    # loaded rows are counted where they are stored, so only the missed ones are compared again
    counted = seen.filter("arrival = 'missed'").select(*rows.columns, "arrival", run_month).distinct().select("run_month", "arrival")
    present = wh.read("bronze", target)
    if present is not None:
        counted = counted.unionAll(present.filter(F.col("run_month") > first).select("run_month", "arrival"))
    arrivals = ("new", "late", "missed")
    counts = counted.groupBy("run_month").agg(*[F.count_if(F.col("arrival") == a).alias(f"rows_{a}") for a in arrivals])
    runs = months.filter("_run IS NOT NULL").select(F.col("_run").alias("run_at"), "cursor_before", "cursor_after")
    wh.append("etl", "lookback_runs", runs.withColumn("run_month", run_month).join(counts, "run_month", "left").select(
        "run_at", "cursor_before", "cursor_after", *[F.coalesce(f"rows_{a}", F.lit(0)).alias(f"rows_{a}") for a in arrivals],
        F.lit(source_table).alias("source_table")))
    return wh.read("etl", "lookback_runs").filter(F.col("source_table") == source_table)
