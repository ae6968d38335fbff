"""Retention: drop rows older than a window before a clock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators._util import as_col


def purge(df: DataFrame, ts_col: str, as_of, days: int = 30) -> DataFrame:
    """Rows with ``ts_col >= as_of - days`` or a null timestamp, unchanged.

    Never call this on extraction cursors automatically: purging an idle
    cursor would force a full reload.
    """
    cutoff = as_col(as_of) - F.make_interval(days=F.lit(days))
    return df.filter(F.col(ts_col).isNull() | (F.col(ts_col) >= cutoff))
