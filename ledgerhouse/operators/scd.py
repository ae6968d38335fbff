"""Slowly changing dimensions.

``version_history`` turns a change log into Type 2 versions: per key, in time
order, a version opens at the first row and at every row whose tracked columns
differ null-safely from the open version; a deletion closes the open version
and opens none. Because a row that opens nothing carries the same tracked
values as the open version, "differs from the open version" equals "differs
from the previous row", which a single ``lag`` window computes.

``scd2_merge`` applies a snapshot of current source rows to an existing
dimension (close changed rows at ``as_of``, open version + 1, insert new keys,
leave missing keys open). ``type1_upsert`` overwrites in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.dates import FIRST_VALID_FROM, OPEN_END, ts_ntz
from ledgerhouse.operators._util import as_col, project, quote, sql_of
from ledgerhouse.operators.keys import assign_keys, next_key


def version_history(df: DataFrame, keys, order_by, tracked, time_col: str,
                    deleted_col: str | None = None, first_valid_from=FIRST_VALID_FROM
                    ) -> DataFrame:
    """Versions of each key from its change log.

    Returns the opening row of each version plus ``version_number`` (1, 2, ...),
    ``valid_from`` (the opening row's ``time_col``; the first version opens at
    ``first_valid_from``), ``valid_to`` (the next boundary, or the open end) and
    ``is_current``. ``order_by`` (column names or SQL expressions) must order
    the rows of one key totally. All window expressions share one window
    specification, so Spark evaluates them in one sort of each key's rows.
    """
    columns = df.columns
    part = ", ".join(sql_of(k, columns) for k in keys)
    order = ", ".join(f"{sql_of(o, columns)} ASC NULLS FIRST" for o in order_by)
    w = f"PARTITION BY {part} ORDER BY {order}"
    deleted = f"coalesce({quote(deleted_col)}, false)" if deleted_col else "false"
    marked = df.select("*", F.expr(deleted).alias("_del"))
    prev = f"lag(_del) OVER ({w})"
    change = " OR ".join(f"NOT ({quote(t)} <=> lag({quote(t)}) OVER ({w}))" for t in tracked) or "false"
    marked = marked.select(
        "*", F.expr(f"NOT _del AND ({prev} IS NULL OR {prev} OR {change})").alias("_opens"),
        F.expr(f"_del AND {prev} IS NOT NULL AND NOT {prev}").alias("_closes"))
    bounds = marked.filter("_opens OR _closes").select(
        "*", F.expr(f"lead({quote(time_col)}) OVER ({w})").alias("_next"),
        F.expr(f"sum(CAST(_opens AS INT)) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
         .alias("_vn"))
    first = ts_literal_sql(first_valid_from)
    return project(bounds.filter("_opens"), [
        *[(c, quote(c)) for c in columns],
        ("version_number", "CAST(_vn AS INT)"),
        ("valid_from", f"CASE WHEN _vn = 1 THEN {first} ELSE CAST({quote(time_col)} AS TIMESTAMP_NTZ) END"),
        ("valid_to", f"coalesce(CAST(_next AS TIMESTAMP_NTZ), {ts_literal_sql(OPEN_END)})"),
        ("is_current", "_next IS NULL"),
    ])


def ts_literal_sql(value) -> str:
    return f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'"


def scd2_merge(dim: DataFrame, source: DataFrame, key: str, tracked, as_of,
               surrogate: str, carry=(), first_valid_from=FIRST_VALID_FROM) -> DataFrame:
    """Next snapshot of a Type 2 dimension after merging current source rows.

    ``dim`` columns: surrogate, key, tracked, carry, VersionNumber, IsCurrent,
    ValidFrom, ValidTo. ``source`` has one row per key (run ``latest_per_key``
    first). Changed keys close at ``as_of`` and open version + 1; unseen keys
    open version 1 at ``first_valid_from``; untracked changes and keys missing
    from the source leave the dimension unchanged.
    """
    clock = as_col(as_of).cast("timestamp_ntz")
    attrs = list(tracked) + [c for c in carry if c not in tracked]
    current = dim.filter("IsCurrent")
    history = dim.filter(~F.col("IsCurrent"))
    s = source.select(F.col(key).alias("_k"), *[F.col(a).alias(f"_s_{a}") for a in attrs])
    j = current.join(s, current[key] == s["_k"], "full_outer")
    differs = reduce(lambda a, b: a | b,
                     [~F.col(t).eqNullSafe(F.col(f"_s_{t}")) for t in tracked], F.lit(False))
    matched = F.col(key).isNotNull() & F.col("_k").isNotNull()
    changed = matched & differs
    # rows kept as they are (unchanged, or missing from the source)
    kept = j.filter(F.col(key).isNotNull() & ~changed).select(*dim.columns)
    closed = (j.filter(changed).select(*dim.columns)
              .withColumn("IsCurrent", F.lit(False)).withColumn("ValidTo", clock))
    opened_changed = j.filter(changed).select(
        F.col(key), *[F.col(f"_s_{a}").alias(a) for a in attrs],
        (F.col("VersionNumber") + 1).cast("int").alias("VersionNumber"),
        clock.alias("ValidFrom"))
    opened_new = j.filter(F.col(key).isNull()).select(
        F.col("_k").alias(key), *[F.col(f"_s_{a}").alias(a) for a in attrs],
        F.lit(1).alias("VersionNumber"), ts_ntz(first_valid_from).alias("ValidFrom"))
    fresh = (opened_changed.unionByName(opened_new)
             .withColumn("IsCurrent", F.lit(True))
             .withColumn("ValidTo", ts_ntz(OPEN_END)))
    fresh = assign_keys(fresh, [key, "VersionNumber"], surrogate, next_key(dim, surrogate))
    return history.unionByName(kept).unionByName(closed).unionByName(
        fresh.select(*dim.columns))


def type1_upsert(target: DataFrame, source: DataFrame, key: str, update_cols,
                 insert_cols=()) -> DataFrame:
    """Type 1 upsert: matched keys take the source's ``update_cols``; others keep
    theirs; new keys are inserted with ``update_cols`` and ``insert_cols``."""
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns])
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns if c in target.columns])
    j = t.join(s, t[f"t_{key}"] == s[f"s_{key}"], "full_outer")
    pairs = [(key, f"coalesce(t_{key}, s_{key})")]
    for c in target.columns:
        if c == key:
            continue
        if c in update_cols:
            pairs.append((c, f"CASE WHEN s_{key} IS NOT NULL THEN s_{c} ELSE t_{c} END"))
        elif c in insert_cols:
            pairs.append((c, f"coalesce(t_{c}, s_{c})"))
        else:
            pairs.append((c, f"t_{c}"))
    return project(j, pairs)
