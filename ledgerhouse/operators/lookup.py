"""Dimension lookups: natural key to surrogate key, current or as of a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators._util import project

UNKNOWN_KEY = -1


def lookup_key(fact: DataFrame, dim: DataFrame, on: Column | str, dim_key: str,
               surrogate: str, out: str, broadcast: bool = False) -> DataFrame:
    """Add ``out`` = the current surrogate key whose ``dim_key`` equals ``on``; −1 on a miss.

    Only current, known (positive key) rows are candidates, so there is one
    candidate per natural key and the left join never fans out.
    """
    cur = project(dim.filter(f"IsCurrent AND `{surrogate}` > 0"),
                  [(f"_lk_{out}", f"`{dim_key}`"), (f"_lv_{out}", f"`{surrogate}`")])
    if broadcast:
        cur = F.broadcast(cur)
    on_col = F.col(on) if isinstance(on, str) else on
    joined = fact.join(cur, on_col == cur[f"_lk_{out}"], "left")
    keep = [c for c in fact.columns if c != out]
    return project(joined, [*[(c, f"`{c}`") for c in keep],
                            (out, f"CAST(coalesce(`_lv_{out}`, {UNKNOWN_KEY}) AS BIGINT)")])


def point_in_time_lookup(fact: DataFrame, dim: DataFrame, on: str, at: Column,
                         dim_key: str = "NaturalKey", take=("VersionNumber",)) -> DataFrame:
    """Add the columns ``take`` of the version valid at ``at``: ValidFrom <= at < ValidTo.

    An equi-join on the natural key with the range as a residual condition, so
    Spark can sort-merge (or broadcast) on the key; ranges do not overlap, so at
    most one version matches.
    """
    d = dim.filter(F.col(surrogate_col(dim)) > 0) if surrogate_col(dim) else dim
    d = d.select(F.col(dim_key).alias("_pk"), "ValidFrom", "ValidTo", *take)
    f = fact.withColumn("_at", at)
    cond = ((f[on] == d["_pk"]) & (d["ValidFrom"] <= f["_at"]) & (f["_at"] < d["ValidTo"]))
    return f.join(d, cond, "left").drop("_pk", "ValidFrom", "ValidTo", "_at")


def surrogate_col(dim: DataFrame) -> str | None:
    for c in dim.columns:
        if c.endswith("Key") and c not in ("NaturalKey", "DateKey"):
            return c
    return None
