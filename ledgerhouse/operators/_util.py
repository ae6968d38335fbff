"""Small helpers for building expressions."""

from __future__ import annotations

from datetime import date, datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhouse.functions.dates import ts_ntz


def as_col(value: Any) -> Column:
    """Turn a Python value or a column name-free literal into a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (datetime, date)):
        return ts_ntz(value)
    return F.lit(value)


def cols(names) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def literal_rows(spark, rows, ddl: str):
    """A small constant table built inside the JVM (no Python RDD): ``inline`` of
    an array of struct literals over a one-row range."""
    from pyspark.sql import types as T

    schema = T._parse_datatype_string(ddl)
    fields = schema.fields
    if not rows:
        return project(spark.range(0), [(f.name, f"CAST(NULL AS {f.dataType.simpleString()})")
                                        for f in fields])
    structs = ", ".join(
        "named_struct(" + ", ".join(f"'{f.name}', CAST({sql_literal(v)} AS {f.dataType.simpleString()})"
                                    for v, f in zip(row, fields)) + ")" for row in rows)
    return spark.range(1).select(F.expr(f"inline(array({structs}))"))


def sql_literal(v) -> str:
    """A Python value as SQL literal text."""
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, datetime):
        return f"TIMESTAMP_NTZ '{v.strftime('%Y-%m-%d %H:%M:%S.%f')}'"
    if isinstance(v, date):
        return f"DATE '{v.isoformat()}'"
    if isinstance(v, (int, float)):
        return repr(v)
    text = str(v).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_of(item, columns) -> str | None:
    """SQL text for an ordering item: a column name (quoted) or an expression string."""
    if isinstance(item, str):
        return quote(item) if item in columns else item
    return None


def project(df, pairs):
    """Select ``(name, sql expression)`` pairs in one expression.

    The whole projection travels to the JVM as one ``named_struct`` string
    (a few gateway calls however many columns), and the optimizer removes the
    struct again, so the physical plan is a plain projection.
    """
    body = ", ".join(f"'{name}', {expr}" for name, expr in pairs)
    return df.select(F.expr(f"named_struct({body}) AS `__p`")).select("__p.*")
