"""Row quality score."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quality_score(*required: str) -> Column:
    """50 when any required column is null, else 100, as decimal(5,2)."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return F.when(any_null, F.lit(50)).otherwise(F.lit(100)).cast("decimal(5,2)")
