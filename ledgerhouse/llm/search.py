"""Exact search for the largest inner products, by columnar branch and bound.

Queries and candidates are dealt into cells of bounded size. In a cell the
vectors lie dimension by dimension, those with the most mass first. Inner
products grow block by block; after each block the norms of what is left bound
how far a score can still rise or fall. Candidates that no longer can reach the
best of any query at hand are dropped, and the others move up. Scores are
integers, so results are exact, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERIES_IN_CELL = 4096
CANDIDATES_IN_CELL = 8192
LEAST_SLICES = 24  # for parallel work on small tables
TILE = 64  # queries that share one list of surviving candidates
BLOCK = 16  # dimensions added between two looks at the bounds


def whole_steps(vector: Column, scale: int = 64) -> Column:
    """A vector in whole steps of 1/scale, rounded down; null if it is null or holds a null or non-finite value."""
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(fine, steps)


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """List column as rows of a matrix; shorter vectors are filled up with zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def best_in_cell(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query (by position): ids and scores of its ``k`` best rows other than itself."""
    by_mass = np.argsort(-(np.abs(queries).sum(0).astype(float) * np.abs(rows).sum(0)))
    queries, columns = queries[:, by_mass], np.ascontiguousarray(rows[:, by_mass].T)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(columns).max(initial=0)) * len(columns)
    kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64  # exact in any case
    queries, columns = queries.astype(kind), columns.astype(kind)
    norms = lambda m, axis: np.sqrt(np.flip(np.cumsum(np.flip(m.astype(float) ** 2, axis), axis), axis))
    query_rest, column_rest = norms(queries, 1), norms(columns, 0)
    for start in range(0, len(queries), TILE):
        tile = slice(start, start + TILE)
        left, scores = np.arange(columns.shape[1]), np.zeros((len(queries[tile]), columns.shape[1]), kind)
        for at in range(0, len(columns), BLOCK):
            part = columns[at:at + BLOCK] if len(left) == columns.shape[1] else columns[at:at + BLOCK, left]
            scores += queries[tile, at:at + BLOCK] @ part
            if at + BLOCK < len(columns) and len(left) > k + 1:
                slack = query_rest[tile, at + BLOCK, None] * column_rest[at + BLOCK, left] * (1 + 1e-9) + 1e-3
                # One more than k, as the query itself may be among them.
                floor = np.partition(scores - slack, len(left) - k - 1, 1)[:, len(left) - k - 1]
                keep = (scores + slack >= floor[:, None]).any(0)
                if keep.mean() < 0.8:
                    left, scores = left[keep], scores[:, keep]
        for i, row in enumerate(scores):
            row, names = row[other := ids[left] != own[start + i]], ids[left][other]
            if len(row) > k:
                near = row >= np.partition(row, len(row) - k)[len(row) - k]
                row, names = row[near], names[near]
            order = np.lexsort((names, -row))[:k]
            yield start + i, names[order], row[order].astype(np.int64)


def top_products(rows: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows of largest inner product for each query row: (query_id, rank, vec_id, score).

    ``vector`` is an array of whole numbers. Rows with a null key or vector take
    no part; a repeated key counts once, with its smallest vector; a row is no
    candidate for itself. Queries with fewer than ``k`` candidates get them all.
    Each cell holds a bounded number of queries and candidates, so the work
    spreads over any number of tasks; it grows with queries times rows.
    """
    rows = (rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"),
                        is_query.alias("asks")).dropna(subset=["id", "v"])
            .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")))
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q"), F.max(F.size("v")).alias("width")).first()
    groups = max(1, -(-size["q"] // QUERIES_IN_CELL))
    slices = max(LEAST_SLICES, -(-size["n"] // CANDIDATES_IN_CELL))
    width = size["width"] or 1
    part = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = rows.filter("asks").select("id", "v", part(groups, 1).alias("g"), every(slices).alias("s"))
    asked = rows.select("id", "v", every(groups).alias("g"), part(slices, 2).alias("s"))

    def search(queries: pa.Table, found: pa.Table) -> pa.Table:
        own, ids = queries["id"].to_numpy(), found["id"].to_numpy()
        out = [(np.full(len(names), own[i]), names, scores) for i, names, scores in best_in_cell(
            matrix(queries["v"], width), own, matrix(found["v"], width), ids, k)] if len(own) and len(ids) else []
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    cells = asking.groupBy("g", "s").cogroup(asked.groupBy("g", "s")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (cells.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
