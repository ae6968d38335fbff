"""Entity resolution across ERPs.

``resolve_entities`` links partners with an equal normalised attribute and
picks a survivor by source priority. ``connected_components`` closes links
transitively by turning every component into a star; each round is two joins and
two grouped ``min``, and lineage is cut every round with a reliable checkpoint so
long chains stay cheap to plan and recover.
Links are built as stars (every member to the smallest member of its group),
never as all pairs, so a group holding a third of the rows adds a linear
number of edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.session import shared_dir


def resolve_entities(df: DataFrame, id_cols, match_key: Column, priority: Column) -> DataFrame:
    """Crosswalk to one survivor per match key: smallest (priority, ids) wins."""
    keyed = df.withColumn("match_key", match_key).withColumn("_prio", priority)
    best = keyed.groupBy("match_key").agg(
        F.min(F.struct("_prio", *id_cols)).alias("_s"))
    out = keyed.join(best, "match_key").select(
        *id_cols, "match_key", *[F.col(f"_s.{c}").alias(f"survivor_{c}") for c in id_cols])
    return out


def star_edges(members: DataFrame, node: str, value: str) -> DataFrame:
    """Edges from every node to the smallest node sharing the same value."""
    m = members.filter(F.col(value).isNotNull()).select(node, value).distinct()
    anchor = m.groupBy(value).agg(F.min(node).alias("_anchor"))
    return (m.join(anchor, value).filter(F.col(node) != F.col("_anchor"))
            .select(F.col(node).alias("src"), F.col("_anchor").alias("dst")))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has (src, dst), read as undirected.
    Each round first links every larger neighbour of a node to the smallest
    node around it, then every smaller one. Links never grow in number, and
    rounds go on until they form one star per component, however long its
    chains are.
    """
    shared_dir(nodes.sparkSession)
    stars = (edges.select(F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("root"))
             .filter("v != root").distinct().checkpoint())
    state, seen = (F.count("*"), F.bit_xor(F.xxhash64("v", "root"))), None
    while (now := stars.agg(*state).first()) != seen:
        seen = now
        ends = stars.unionByName(stars.select(F.col("root").alias("v"), F.col("v").alias("root")))
        around = ends.groupBy(F.col("v").alias("_u")).agg(F.min("root").alias("_low"))
        larger = (stars.join(around, F.col("root") == F.col("_u"))
                  .select("v", F.least("root", "_low").alias("root")).distinct())
        lowest = larger.groupBy("v").agg(F.min("root").alias("_low"))
        smaller = larger.join(lowest, "v").select(F.col("root").alias("v"), F.col("_low").alias("root"))
        stars = (smaller.filter("v != root").unionByName(lowest.withColumnRenamed("_low", "root"))
                 .distinct().checkpoint())
    names = nodes.select(F.col(node).alias("v")).distinct()
    return names.join(stars, "v", "left").select(F.col("v").alias(node), F.coalesce("root", "v").alias("label"))
