"""Dead letters: rejected rows with their payload, and the retry counter rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators._util import as_col
from ledgerhouse.operators.staging import payload

DEAD_LETTER_COLUMNS = ["source_system", "source_table", "source_id", "payload", "error_message",
                       "created_at", "retry_count", "last_retry_at", "resolved_at"]


def to_dead_letters(rejects: DataFrame, source_system: str | Column, source_table: str,
                    error_message: str | Column, now, source_id: Column | None = None,
                    payload_json: Column | None = None) -> DataFrame:
    """One dead letter per rejected row (copies included), retry count 0, unresolved.

    The payload is the row as JSON, or ``payload_json`` when the row already
    carries its landed payload (bronze ``raw_payload``)."""
    return rejects.select(
        (source_system if isinstance(source_system, Column) else F.lit(source_system)).alias("source_system"),
        F.lit(source_table).alias("source_table"),
        (source_id if source_id is not None else F.lit(None)).cast("string").alias("source_id"),
        (payload_json if payload_json is not None else payload(rejects)).alias("payload"),
        (error_message if isinstance(error_message, Column) else F.lit(error_message)).alias("error_message"),
        as_col(now).cast("timestamp_ntz").alias("created_at"),
        F.lit(0).alias("retry_count"),
        F.lit(None).cast("timestamp_ntz").alias("last_retry_at"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_at"))


def null_key_rejects(df: DataFrame, key: str) -> DataFrame:
    return df.filter(F.col(key).isNull())


def retry(dead: DataFrame, now, max_retries: int = 3) -> DataFrame:
    """Count one retry on open rows with an error below the limit, then resolve
    every open row at or above the limit, including those just raised."""
    clock = as_col(now).cast("timestamp_ntz")
    open_ = F.col("resolved_at").isNull()
    raise_ = open_ & F.col("error_message").isNotNull() & (F.col("retry_count") < max_retries)
    step1 = dead.withColumns({
        "retry_count": F.when(raise_, F.col("retry_count") + 1).otherwise(F.col("retry_count")).cast("int"),
        "last_retry_at": F.when(raise_, clock).otherwise(F.col("last_retry_at")),
    })
    done = F.col("resolved_at").isNull() & (F.col("retry_count") >= max_retries)
    return step1.withColumn("resolved_at", F.when(done, clock).otherwise(F.col("resolved_at")))
