"""Bronze staging: extract changes after the stored cursor and wrap them in the envelope.

Envelope per staged row: stage_id, source_system, load_id, load_seq,
last_modified (the cursor), is_deleted, natural_key and raw_payload (the
landed row as JSON, nulls kept) followed by the source columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators._util import as_col
from ledgerhouse.operators.cdc import extract_changes
from ledgerhouse.operators.keys import assign_keys, next_key
from ledgerhouse.sources.registry import FeedSpec

# Bits of a stage id left for rows within one load (about 10**12 rows per load).
LOAD_KEY_BITS = 40

ENVELOPE = ["stage_id", "source_system", "load_id", "load_seq", "last_modified",
            "is_deleted", "natural_key", "raw_payload"]

# JSON options that keep every field (nulls included) and full microseconds.
PAYLOAD_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def payload(df: DataFrame) -> "F.Column":
    """The whole row as JSON text with null fields kept."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), PAYLOAD_OPTIONS)


def stage(feed: DataFrame, spec: FeedSpec, load_id: str, load_seq: int, now=None,
          last_watermark=None, staged: DataFrame | None = None) -> DataFrame:
    """Bronze rows for one load of one feed.

    * rows with cursor strictly above ``last_watermark`` (all when it is null);
      a null cursor is never staged; exact copies are all staged;
    * rows whose primary key is already staged under ``load_id`` in ``staged``
      are skipped (null-safe), so rerunning a load adds nothing;
    * ``stage_id`` lives in the load's own key range ``load_seq * 2**40 ...``,
      continuing above the ids this load already has; a load that outgrows
      its range fails. Only the load's own
      partition of ``staged`` is read (``load_seq`` is the partition column),
      never the whole bronze history.
    """
    rows = extract_changes(feed, spec.cursor, last_watermark)
    this_load = None
    if staged is not None:
        this_load = staged.filter((F.col("load_seq") == F.lit(load_seq))
                                  & (F.col("load_id") == F.lit(load_id)))
        done = this_load.select(F.col(spec.primary_key).alias("_pk")).distinct()
        rows = rows.join(done, rows[spec.primary_key].eqNullSafe(done["_pk"]), "left_anti")
    base = F.lit(int(load_seq) << LOAD_KEY_BITS).cast("long")
    start = base if this_load is None else F.greatest(base, next_key(this_load, "stage_id"))
    # Rows are shuffled as they landed; their much longer JSON text is made afterwards.
    rows = assign_keys(rows.withColumn("_tie", F.xxhash64(*feed.columns)), [spec.cursor, spec.primary_key, "_tie"],
                       "stage_id", start, spread_by=[spec.cursor, spec.primary_key, payload(feed)])
    keyed = rows.select(
        "stage_id",
        F.lit(spec.source_system).alias("source_system"),
        F.lit(load_id).alias("load_id"),
        F.lit(load_seq).cast("long").alias("load_seq"),
        F.col(spec.cursor).alias("last_modified"),
        spec.deleted_col().cast("boolean").alias("is_deleted"),
        spec.natural_key_col().alias("natural_key"),
        payload(feed).alias("raw_payload"),
        *[F.col(c) for c in spec.staged_columns],
        (as_col(now).cast("timestamp_ntz") if now is not None
         else F.lit(None).cast("timestamp_ntz")).alias("created_at"),
    )
    last = ((int(load_seq) + 1) << LOAD_KEY_BITS) - 1
    checked = F.when(F.col("stage_id") <= last, F.col("stage_id")).otherwise(
        F.raise_error(F.lit(f"load {load_id} has more rows than its range of stage ids")).cast("long"))
    return keyed.select(checked.alias("stage_id"), *[c for c in keyed.columns if c != "stage_id"])
