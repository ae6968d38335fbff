"""Running totals that no single task has to add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.session import new_run_dir


def total_before(df: DataFrame, key: str, order_by: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same ``key``; 0 for the first.

    Rows are dealt out by ranges of (key, order), so a key that holds a third of
    all rows fills many ranges. Each range adds up its own rows, and is raised by
    the totals of the key's earlier ranges: one row for each key and range. The
    ranges are stored, so that a task that is repeated finds the same ones.
    ``order_by`` should order the rows of a key totally.
    """
    spark, folder = df.sparkSession, new_run_dir(df.sparkSession, "ranges")
    df.repartitionByRange(F.col(key), *order_by).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(F.col(key).alias("_key"), F.col("_range").alias("_at")).agg(F.sum(value).alias("_sum")).select(
        "_key", "_at", F.sum("_sum").over(earlier.partitionBy("_key").orderBy("_at")).alias("_before"))
    inside = F.sum(value).over(earlier.partitionBy(key, "_range").orderBy(*order_by))
    return rows.withColumn("_inside", inside).join(
        ranges, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_at"))).select(
        *df.columns, (F.coalesce("_before", F.lit(0)) + F.coalesce("_inside", F.lit(0))).alias(out))
