"""Config-driven mapping of source columns onto a canonical schema, and the
load selection and insert-if-absent steps that feed canonical tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, mapping: dict[str, str | Column | None], schema: T.StructType,
            defaults: dict[str, object] | None = None) -> DataFrame:
    """One ``select`` producing exactly ``schema``.

    ``mapping`` gives, per target column, a source column name, a SQL
    expression or a Column; unmapped targets get their default or a typed
    null. Casts use ``try_cast``, so unreadable values become null instead of
    failing the load under ANSI mode.
    """
    defaults = defaults or {}
    out = []
    for field in schema.fields:
        src = mapping.get(field.name)
        if src is None:
            value = F.lit(defaults.get(field.name))
        elif isinstance(src, Column):
            value = src
        elif src in df.columns:
            value = F.col(f"`{src}`")
        else:
            value = F.expr(src)
        out.append(value.try_cast(field.dataType).alias(field.name))
    return df.select(*out)


def select_loads(bronze: DataFrame, after=None, seq_col: str = "load_seq") -> DataFrame:
    """The newest load only (``after=None``), or every load after ``after``.

    Loads are ordered by their increasing sequence number, never by load id.
    The filter is on the partition column, so only those loads are read.
    """
    if after is None:
        newest = bronze.agg(F.max(seq_col)).scalar()
        return bronze.filter(F.col(seq_col) == newest)
    return bronze.filter(F.col(seq_col) > (after if isinstance(after, Column) else F.lit(after)))


def new_rows(source: DataFrame, target: DataFrame | None, keys, current_col: str | None = None
             ) -> DataFrame:
    """Source rows whose key has no (current) target row; null keys never match."""
    if target is None:
        return source
    t = target.filter(F.col(current_col)) if current_col else target
    return source.join(t.select(*keys).distinct(), list(keys), "left_anti")
