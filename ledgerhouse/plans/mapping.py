"""Source tables mapped to canonical columns by a configuration file alone.

The file lists the canonical columns with their types, and for each source table
its feed and which of its columns become which canonical ones. A further source
needs only a further entry.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerhouse.operators.conform import conform


def read_mapping(path: str | None = None) -> dict:
    """The configuration in a JSON file; by default the one for both ERPs and the stock system."""
    if path is None:
        return json.loads((resources.files("ledgerhouse.sources") / "source_tables.json").read_text())
    with open(path) as f:
        return json.load(f)


def map_sources(feeds: Callable[[str], DataFrame], config: dict) -> DataFrame:
    """One row per row of every configured table, with (source_system, source_table) and the canonical columns.

    Columns that an entry does not map are null. An entry that names a column
    its feed or the canonical list lacks raises a ValueError that names it.
    """
    schema = StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in config["canonical_columns"].items()))
    head = StructType.fromDDL("source_system string, source_table string")
    out = None
    for entry in config["tables"]:
        rows, name = feeds(entry["feed"]), f"{entry['source_system']}.{entry['source_table']}"
        if missing := [c for c in entry["columns"] if c not in rows.columns]:
            raise ValueError(f"{name}: {entry['feed']} has no column {', '.join(missing)}")
        if unknown := [c for c in entry["columns"].values() if c not in schema.names]:
            raise ValueError(f"{name}: {', '.join(unknown)} is not a canonical column")
        mapped = conform(rows, {to: source for source, to in entry["columns"].items()}, StructType([*head, *schema]),
                         {c: entry[c] for c in head.names})
        out = mapped if out is None else out.unionAll(mapped)
    return out
