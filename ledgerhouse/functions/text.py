"""Text normalisation used for matching and for reading text-typed numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_name(c: Column) -> Column:
    """Lower-cased, trimmed, inner white space collapsed to one space."""
    return F.regexp_replace(F.lower(F.trim(c)), r"\s+", " ")


def normalized_email(c: Column) -> Column:
    """Lower-cased and trimmed; empty text is treated as missing."""
    v = F.lower(F.trim(c))
    return F.when(v != "", v)


def parse_rate(c: Column, precision: int = 18, scale: int = 8) -> Column:
    """Read a rate held as text; a decimal comma reads as a point; junk is null."""
    v = F.regexp_replace(F.trim(c), ",", ".")
    return F.when(v != "", v).try_cast(f"decimal({precision},{scale})")
