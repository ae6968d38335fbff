"""Surrogate keys without a single-partition sort.

A global ``row_number()`` moves every row to one task, and
``monotonically_increasing_id`` changes with partitioning. Rows are hashed
into ``buckets`` on their ordering columns and ranked inside each bucket:

* default (sparse): ``key = start + (rank - 1) * buckets + bucket``. Unique by
  construction, one shuffle, no second pass, and pruned away by Catalyst when
  the key is not selected.
* ``dense=True``: ``key = start + (rows in earlier buckets) + rank - 1``, i.e.
  exactly ``start, start+1, ...``. This needs the bucket sizes (a table of one
  row per bucket, always safe to broadcast) and therefore a second pass.

Either way keys are deterministic for a given input and never collide with
keys below ``start``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators._util import as_col, cols


def _buckets(df: DataFrame, buckets: int | None) -> int:
    return buckets or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def assign_keys(df: DataFrame, order_by, key_col: str, start=1,
                buckets: int | None = None, dense: bool = False, spread_by=None) -> DataFrame:
    """Add ``key_col``: unique positive longs at or above ``start``.

    ``order_by`` should identify rows (up to exact copies) so keys are
    reproducible. ``start`` may be a Column, e.g. ``next_key(existing, col)``.
    ``spread_by`` names what the bucket is taken from, if not ``order_by``; it
    is not shuffled.
    """
    nb = _buckets(df, buckets)
    order = cols(order_by)
    bucket = F.pmod(F.xxhash64(*(cols(spread_by) if spread_by else order)), F.lit(nb))
    ranked = (df.withColumn("_kb", bucket)
              .withColumn("_kr", F.row_number().over(Window.partitionBy("_kb").orderBy(*order))))
    base = as_col(start).cast("long")
    if not dense:
        key = base + (F.col("_kr") - 1) * F.lit(nb) + F.col("_kb")
        return ranked.withColumn(key_col, key.cast("long")).drop("_kb", "_kr")
    sizes = df.groupBy(bucket.alias("_kb")).agg(F.count(F.lit(1)).alias("_kn"))
    before = Window.orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_kb", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_ko"))
    return (ranked.join(F.broadcast(offsets), "_kb")
            .withColumn(key_col, (base + F.col("_ko") + F.col("_kr") - 1).cast("long"))
            .drop("_kb", "_kr", "_ko"))


def next_key(existing: DataFrame | None, key_col: str) -> Column:
    """``max(key_col) + 1`` over positive keys of an existing table (1 when empty)."""
    if existing is None:
        return F.lit(1).cast("long")
    mx = existing.select(F.max(F.when(F.col(key_col) > 0, F.col(key_col)))).scalar()
    return (F.coalesce(mx, F.lit(0)) + 1).cast("long")


def deal_by_range(df: DataFrame, keys, order_col: str, span: int = 1024) -> DataFrame:
    """Deal rows out by ``_rk``, which takes the place of ``keys``: a struct of them and of the range
    of ``span`` values that ``order_col`` falls into. Grouping by ``_rk`` and more leaves rows in place."""
    others = [c for c in df.columns if c not in keys]
    return df.select(F.struct(*keys, F.floor(F.col(order_col) / F.lit(span)).alias("_rb")).alias("_rk"), *others).repartition("_rk")


def rank_within(df: DataFrame, keys, order_col: str, out: str, span: int = 1024, among: DataFrame | None = None) -> DataFrame:
    """``row_number()`` over ``keys`` ordered by the integer column ``order_col``,
    without sorting a whole key in one task.

    Values are cut into fixed ranges of ``span`` (``floor(value / span)``). The
    ranking window runs per (key, range), so it never holds more than ``span``
    distinct values, and each range is shifted by the number of rows in the
    key's earlier ranges, taken from a per-(key, range) count table (a grouped
    count, combined map-side). A key holding a third of all rows is spread
    over many small windows.

    ``df`` may come from ``deal_by_range`` with the same keys and column; its rows are
    not moved again. ``among`` has columns named like ``keys``: only rows with keys found
    there are returned. It meets the counts, so that the rows stay where they are.
    """
    keys = list(keys)
    if "_rk" in df.columns:
        ranges, columns = df, [*keys, *[c for c in df.columns if c != "_rk"]]
    else:
        # A struct of the key and the range deals rows out once: for the window and for
        # the join with the shifts. Structs compare null fields as equal.
        columns = df.columns
        others = [c for c in columns if c not in keys]
        ranges = df.select(F.struct(*keys, F.floor(F.col(order_col) / F.lit(span)).alias("_rb")).alias("_rk"), *others)
    if order_col in keys:
        ranges = ranges.withColumn(order_col, F.col(f"_rk.{order_col}"))
    counts = ranges.groupBy("_rk").agg(F.count(F.lit(1)).alias("_rn_c")).select("_rk.*", "_rk", "_rn_c")
    if among is not None:
        counts = counts.join(among, keys, "left_semi")
    before = Window.partitionBy(*keys).orderBy(F.col("_rb").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_rk").alias("_ok"), F.sum("_rn_c").over(before).alias("_ro"))
    local = Window.partitionBy("_rk").orderBy(F.col(order_col).asc_nulls_first())
    ranked = ranges.withColumn("_rl", F.row_number().over(local))
    same = F.col("_rk") == F.col("_ok")
    j = ranked.join(offsets.filter("_ro IS NOT NULL"), same, "left") if among is None else ranked.join(offsets, same)
    return j.select(*[F.col(f"_rk.{c}").alias(c) if c in keys else F.col(c) for c in columns],
                    (F.coalesce("_ro", F.lit(0)) + F.col("_rl")).cast("int").alias(out))
