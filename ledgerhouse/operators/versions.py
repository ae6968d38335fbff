"""Tables that change without rewriting their files: appended row versions.

Each change to a row is appended as a new version of it (``change_seq`` rises
by one per write, ``is_removed`` marks a row that is gone), and readers take
the newest version per grain. A load therefore writes only the rows it
changes, and a load that is repeated after a crash finds its rows in place and
writes nothing. Reading costs one aggregation, combined map-side; filters on
grain columns, a partition column among them, reach the files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators.keys import assign_keys, next_key

BOOKKEEPING = ("change_seq", "is_removed")


def current_rows(versions: DataFrame, grain, only=None) -> DataFrame:
    """The newest version of every row that has not been removed. ``only`` names
    the columns to return beside the grain; the others are not shuffled."""
    columns = [c for c in versions.columns if c not in BOOKKEEPING and (only is None or c in grain or c in only)]
    rest = [c for c in columns if c not in grain]
    newest = versions.groupBy(*grain).agg(
        F.max(F.struct("change_seq", "is_removed", *rest)).alias("_v"))
    return newest.filter("NOT _v.is_removed").select(
        *[F.col(c) if c in grain else F.col(f"_v.{c}").alias(c) for c in columns])


def changed_rows(new: DataFrame, versions: DataFrame | None, grain, surrogate: str | None = None,
                 complete: bool = True, scope: DataFrame | None = None, seq: int | None = None,
                 in_place: bool = False) -> DataFrame:
    """Versions to append so that the current rows of the table equal ``new``.

    ``new`` has one row per ``grain`` (nulls compare equal). With ``complete``
    a stored row missing from ``new`` is removed; without it ``new`` holds only
    some rows and the others stay. A changed row keeps its ``surrogate`` key;
    rows without one get keys above every key ever stored.

    ``scope`` lists the values of some grain columns that ``new`` covers: only
    stored rows with these values are compared, and removed if missing. ``seq``
    numbers the versions, so that the rows of one load can be read back; it must
    not fall from load to load. ``in_place`` numbers new rows where they are,
    without a shuffle: their keys are unique, but differ if they are worked out
    again, so it is for rows that are written once and read back.
    """
    columns = [c for c in new.columns if c != surrogate]
    values = [c for c in columns if c not in grain]
    if versions is None:
        out = new.select(*columns, F.lit(seq or 1).cast("long").alias("change_seq"),
                         F.lit(False).alias("is_removed"))
        if in_place and surrogate:
            return out.withColumn(surrogate, F.monotonically_increasing_id() + 1)
        return out if surrogate is None else assign_keys(out, grain, surrogate)
    stored = current_rows(versions if scope is None else versions.join(scope, scope.columns, "left_semi"), grain)
    n = new.select(*grain, F.struct(*values).alias("_new"))
    o = stored.select(*[F.col(g).alias(f"_o_{g}") for g in grain], F.struct(*values).alias("_old"),
                      *([F.col(surrogate).alias("_key")] if surrogate else []))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in grain])
    changed = n.join(o, same, "full_outer" if complete else "left").filter("NOT (_new <=> _old)")
    row = F.coalesce("_new", "_old")
    number = F.lit(seq) if seq else F.coalesce(versions.select(F.max("change_seq")).scalar(), F.lit(0)) + 1
    out = changed.select(
        *[F.when(F.col("_new").isNull(), F.col(f"_o_{g}")).otherwise(F.col(g)).alias(g) for g in grain],
        *[row.getField(v).alias(v) for v in values], number.cast("long").alias("change_seq"),
        F.col("_new").isNull().alias("is_removed"), *(["_key"] if surrogate else []))
    if surrogate is None:
        return out
    start = next_key(versions, surrogate)
    keyed = out.withColumn("_fresh", F.monotonically_increasing_id() + start) if in_place else assign_keys(out, grain, "_fresh", start)
    return keyed.withColumn(surrogate, F.coalesce("_key", "_fresh")).drop("_key", "_fresh")
