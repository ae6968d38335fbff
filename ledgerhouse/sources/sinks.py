"""Table storage for the pipeline: append-only tables and snapshot tables.

Parquet cannot be updated in place, so a table that changes (a merged
dimension, the cursor table) is written as a new snapshot directory and
readers take the newest completed one (a snapshot is complete once Spark's
commit marker ``_SUCCESS`` exists). Append-only tables (bronze, facts, logs,
dead letters) get new files per batch, partitioned so that a load can be read
back by partition pruning. Folders are created only under the warehouse root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landed rows, payloads and digests take about half the space they take under Snappy.
COMPRESSION = "zstd"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ helpers
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._Path(path)))

    # ------------------------------------------------------------ append-only tables
    def append(self, layer: str, table: str, df: DataFrame, partition_by=None) -> None:
        w = df.write.mode("append").option("compression", COMPRESSION)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(layer, table))

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        p = self.path(layer, table)
        # a write that was cut off before its first commit leaves only hidden names
        if not any(not c.startswith(("_", ".")) for c in self._children(p)):
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(p)

    # ------------------------------------------------------------ snapshot tables
    def snapshots(self, layer: str, table: str) -> list[str]:
        base = self.path(layer, table)
        done = [c for c in self._children(base) if c.startswith("snap-")
                and self._exists(f"{base}/{c}/_SUCCESS")]
        return done

    def publish(self, layer: str, table: str, df: DataFrame) -> str:
        """Write ``df`` as the next snapshot of the table and return its path."""
        existing = [c for c in self._children(self.path(layer, table)) if c.startswith("snap-")]
        seq = 1 + max([int(c.split("-")[1]) for c in existing] or [0])
        target = f"{self.path(layer, table)}/snap-{seq:06d}"
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(target)
        return target

    def current(self, layer: str, table: str) -> DataFrame | None:
        snaps = self.snapshots(layer, table)
        if not snaps:
            return None
        return self.spark.read.parquet(f"{self.path(layer, table)}/{snaps[-1]}")


def write_layer(df: DataFrame, path: str, partition_by=None) -> None:
    """Append a batch to a layer table. Tables are never rewritten in place: a
    changed table is published as a new snapshot (``Warehouse.publish``)."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def export_screen(view: DataFrame, fields: list[tuple[str, str]], path: str,
                  fmt: str = "csv") -> DataFrame:
    """Project a view to a screen's fields, write the rows headed by the labels,
    and return the projected rows (field names, values unchanged).

    The view is computed once: its rows are stored beside the export, under
    ``<path>-rows``, and both the files and the result are read from there."""
    view.select(*[f for f, _ in fields]).write.mode("errorifexists").parquet(f"{path}-rows")
    projected = view.sparkSession.read.parquet(f"{path}-rows")
    labelled = projected.select(*[projected[f].alias(label) for f, label in fields])
    if fmt == "csv":
        labelled.write.mode("errorifexists").option("header", "true").csv(path)
    else:
        labelled.write.mode("errorifexists").json(path)
    return projected
