"""Newest-row-per-key, look-back deduplication and source-priority unions.

"Newest per key" is an aggregation (``max`` of a struct whose leading fields
are the ordering), not a window: Spark combines map-side before the shuffle,
so a key holding a third of the rows costs one partial aggregate per task
instead of one huge sorted partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators._util import as_col, cols, project, quote, sql_of


def latest_per_key(df: DataFrame, keys, order_by) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` tuple.

    ``order_by`` items are column names, SQL expression strings or Columns,
    compared left to right (negate one to prefer small values). The whole row
    is kept; each of its values is shuffled once, as a key, as an ordering or
    behind them.
    """
    fields, keys = df.columns, list(keys)
    found = {k: quote(k) for k in keys if isinstance(k, str) and k in fields}
    packed = []
    for o in [*order_by, *fields]:
        if isinstance(o, str) and o in found:
            continue  # the same for all rows that are still compared
        name = f"_v{len(packed)}"
        if isinstance(o, str):
            packed.append(F.expr(sql_of(o, fields)).alias(name))
            found |= {o: f"_m.{name}"} if o in fields else {}
        else:
            packed.append(o.alias(name))
    newest = F.max(F.struct(*packed or [F.lit(True)]))
    return project(df.groupBy(*cols(keys)).agg(newest.alias("_m")), [(c, found[c]) for c in fields])


def dedup_latest(df: DataFrame, key: str, cursor: str, as_of, days: int = 30) -> DataFrame:
    """Newest change per key among rows modified in ``[as_of - days, as_of]``.

    Rows with a null key are not considered. Exact copies collapse to one row.
    """
    clock = as_col(as_of)
    c = F.col(cursor)
    window = (c >= clock - F.make_interval(days=F.lit(days))) & (c <= clock)
    eligible = df.filter(F.col(key).isNotNull() & window)
    rest = [x for x in df.columns if x not in (key, cursor)]
    return latest_per_key(eligible, [key], [cursor] + rest)


def merge_sources(frames: list[DataFrame], key: str, order_by=()) -> DataFrame:
    """Union frames (earlier frames have priority) keeping one row per key.

    Within one frame the largest ``order_by`` wins; across frames the earliest
    frame wins. Null keys are dropped.
    """
    tagged = [f.withColumn("_prio", F.lit(-i)) for i, f in enumerate(frames)]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    union = union.filter(F.col(key).isNotNull())
    best = latest_per_key(union, [key], [F.col("_prio")] + list(cols(order_by)))
    return best.drop("_prio")


def priority_sql(priority: dict[str, int], col: str) -> str:
    """SQL rank of a column's value from a value->priority mapping (unknown values last)."""
    cases = " ".join(f"WHEN '{v}' THEN {r}" for v, r in sorted(priority.items(), key=lambda kv: kv[1]))
    return f"(CASE `{col}` {cases} ELSE {len(priority)} END)"


def first_by_priority(priority: dict[str, int], col: str) -> Column:
    """Rank expression from a value->priority mapping (unknown values last)."""
    return F.expr(priority_sql(priority, col))
