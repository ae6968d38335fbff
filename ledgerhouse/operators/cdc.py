"""Change-data capture: cursor extracts, capped batches, cursor advance, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators._util import as_col

WATERMARK_COLUMNS = ["source_system", "source_table", "watermark_column",
                     "last_watermark_value", "updated_at"]


def extract_changes(df: DataFrame, cursor: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo < cursor <= hi``; a null bound is open, a null cursor never matches.

    Consecutive ranges (a, b], (b, c] together give exactly (a, c].
    """
    c = F.col(cursor)
    cond = c.isNotNull()
    if lo is not None:
        lo_c = as_col(lo)
        cond = cond & (lo_c.isNull() | (c > lo_c))
    if hi is not None:
        cond = cond & (c <= as_col(hi))
    return df.filter(cond)


def take_batch(df: DataFrame, cursor: str, key: str, n: int = 10_000, lo=None) -> DataFrame:
    """The oldest ``n`` changes after ``lo`` plus every row tied with the n-th cursor.

    The n-th cursor is found with a top-n (``TakeOrderedAndProject``), which
    keeps only ``n`` rows per task, then the batch is a plain range filter, so
    advancing the cursor to the batch maximum never splits a tie.
    """
    eligible = extract_changes(df, cursor, lo)
    head = eligible.orderBy(F.col(cursor).asc(), F.col(key).asc_nulls_last()).limit(n)
    cutoff = head.select(F.max(cursor)).scalar()
    return eligible.filter(F.col(cursor) <= cutoff)


def batch_watermarks(batch: DataFrame, source_system: str, source_table: str,
                     cursor: str, cursor_alias: str = "last_modified") -> DataFrame:
    """One row (source_system, source_table, watermark_column, batch_max) for a staged batch."""
    return batch.agg(F.max(cursor_alias).alias("batch_max")).select(
        F.lit(source_system).alias("source_system"), F.lit(source_table).alias("source_table"),
        F.lit(cursor).alias("watermark_column"), "batch_max")


def advance_watermarks(marks: DataFrame | None, batches: DataFrame, now) -> DataFrame:
    """Upsert one cursor per (source_system, source_table).

    ``batches`` has (source_system, source_table, watermark_column, batch_max).
    The stored value only grows; nulls are ignored; tables in the batch get
    ``updated_at = now``, the others keep their row.
    """
    if marks is None:
        # nothing stored yet: the batch's maxima are the first cursors
        return batches.select(
            "source_system", "source_table", "watermark_column",
            F.col("batch_max").alias("last_watermark_value"),
            as_col(now).cast("timestamp_ntz").alias("updated_at"))
    k = ["source_system", "source_table"]
    m = marks.alias("m")
    b = batches.alias("b")
    joined = m.join(b, k, "full_outer")
    return joined.select(
        *k,
        F.coalesce(F.col("b.watermark_column"), F.col("m.watermark_column")).alias("watermark_column"),
        F.greatest(F.col("m.last_watermark_value"), F.col("b.batch_max")).alias("last_watermark_value"),
        F.when(F.col("b.source_table").isNotNull(), as_col(now).cast("timestamp_ntz"))
         .otherwise(F.col("m.updated_at")).alias("updated_at"))


def late_rows(df: DataFrame, cursor: str, landed: str = "landed_at") -> DataFrame:
    """Flag rows that landed after a row with a later cursor had already landed.

    A row is late when some row has ``landed`` strictly earlier and ``cursor``
    strictly greater. That prior maximum depends only on the landing time, so
    rows are first reduced to one row per distinct landing time (a grouped
    ``max``, combined map-side, so a bulk landing of a third of the rows costs
    nothing extra). The running maximum over distinct landing times is taken in
    two levels, per landing hour and within each hour, and joined back on the
    landing time.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    # a row with no landing time is never "earlier" than another
    per_time = (df.filter(F.col(landed).isNotNull())
                .groupBy(F.col(landed).alias("_l")).agg(F.max(cursor).alias("_m")))
    per_time = (per_time.withColumn("_lus", F.timestamp_diff("MICROSECOND", epoch, F.col("_l")))
                .withColumn("_hour", F.floor(F.col("_lus") / 3_600_000_000)))
    per_hour = per_time.groupBy("_hour").agg(F.max("_m").alias("_hmax"))
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_hour.select("_hour", F.max("_hmax").over(before).alias("_carry"))
    within = Window.partitionBy("_hour").orderBy("_lus").rowsBetween(Window.unboundedPreceding, -1)
    prior = (per_time.withColumn("_inmax", F.max("_m").over(within))
             .join(F.broadcast(carry), "_hour")
             .select("_l", F.greatest("_carry", "_inmax").alias("_prior")))
    flagged = df.join(prior, df[landed].eqNullSafe(prior["_l"]), "left")
    late = F.col(cursor).isNotNull() & F.coalesce(F.col("_prior") > F.col(cursor), F.lit(False))
    return flagged.withColumn("is_late", late).drop("_l", "_prior")


def lateness_report(frames: dict[str, tuple[DataFrame, str]], landed: str = "landed_at") -> DataFrame:
    """One row per feed: total rows, late rows and the largest delay (whole hours) of late rows."""
    out = None
    for name, (df, cursor) in frames.items():
        flagged = late_rows(df.select(cursor, landed), cursor, landed)
        delay = F.timestamp_diff("HOUR", F.col(cursor), F.col(landed))
        one = flagged.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if("is_late").alias("late_rows"),
            F.coalesce(F.max(F.when(F.col("is_late"), delay)), F.lit(0)).alias("max_delay_hours"),
        ).select(F.lit(name).alias("table_name"), F.col("total_rows").cast("long"),
                 F.col("late_rows").cast("long"), F.col("max_delay_hours").cast("long"))
        out = one if out is None else out.unionByName(one)
    return out


__all__ = ["extract_changes", "take_batch", "advance_watermarks", "batch_watermarks",
           "late_rows", "lateness_report", "WATERMARK_COLUMNS"]
