"""Readers for the landing zone and for external sources.

``Feeds`` reads raw feed tables under one root with their declared schemas, so
column pruning and predicate pushdown reach the Parquet scan. ``read_source``
reads any registered source (Parquet, CSV, JSON or a partitioned JDBC table).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.sources.schemas import FEED_SCHEMAS


class Feeds:
    """Raw feed tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, layout: str = "{root}/{name}.parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.layout.format(root=self.root, name=name)

    def __call__(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read
            if name in FEED_SCHEMAS:
                reader = reader.schema(FEED_SCHEMAS[name])
            self._cache[name] = reader.parquet(self.path(name))
        return self._cache[name]


@dataclass(frozen=True)
class SourceSpec:
    """How to read one source table: format, location and options."""
    name: str
    format: str = "parquet"          # parquet | csv | json | jdbc
    path: str | None = None
    options: tuple[tuple[str, str], ...] = ()
    # JDBC only: table and the numeric column/bounds used to split the read
    table: str | None = None
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None


def read_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Read a registered source with its declared schema (when one is registered)."""
    schema = FEED_SCHEMAS.get(spec.name)
    opts = dict(spec.options)
    if spec.format == "jdbc":
        reader = spark.read.format("jdbc").options(**opts).option("dbtable", spec.table or spec.name)
        if spec.partition_column:
            reader = (reader.option("partitionColumn", spec.partition_column)
                      .option("lowerBound", str(spec.lower_bound))
                      .option("upperBound", str(spec.upper_bound))
                      .option("numPartitions", str(spec.num_partitions or 8)))
        return reader.load()
    reader = spark.read.format(spec.format).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(spec.path)
