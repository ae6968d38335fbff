"""Rebuild typed source rows from the JSON payload kept in bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhouse.operators.staging import PAYLOAD_OPTIONS


def replay(bronze: DataFrame, schema: T.StructType, keep=("stage_id",)) -> DataFrame:
    """One row per bronze row with the feed columns parsed back from ``raw_payload``.

    Decimals keep their scale and timestamps their microseconds; a key missing
    from the payload gives null.
    """
    parsed = F.from_json(F.col("raw_payload"), schema, PAYLOAD_OPTIONS)
    return bronze.select(*keep, parsed.alias("_p")).select(*keep, "_p.*")
