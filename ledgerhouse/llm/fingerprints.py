"""SimHash fingerprints of documents, and the search for all within a Hamming radius.

Pairs of neighbouring words are hashed to ``BITS`` bits. Each term votes on
every bit, for or against, with a weight that grows slower than its count; the
signs of the sums are the fingerprint. The share of equal bits estimates the
angle between the weighted term vectors of two texts.

To find fingerprints within a radius r, the bits are cut into r + 1 blocks. Two
fingerprints that differ in at most r bits agree in one block at least, so one
table per block, keyed by it, holds every pair that counts.

Defined results: null and texts without a word share one fingerprint, texts of
any length are read whole, and equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerhouse.llm.texts import gram_hashes, mix, model_column, word_hashes

BITS = 256
BUCKET_ROWS = 1000


def fingerprint(text: str | None) -> bytes:
    terms, counts = np.unique(gram_hashes(word_hashes(text), 2), return_counts=True)
    if not len(terms):
        return bytes(BITS // 8)
    hashes = np.stack([mix(terms, i) for i in range(BITS // 64)], 1)
    votes = np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.float32)
    weights = np.sqrt(counts).astype(np.float32)
    return np.packbits(2 * (weights @ votes) > weights.sum()).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Cosine of the estimated angle between two texts' term vectors, 0 where it is obtuse."""
    apart = (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    return max(0.0, math.cos(math.pi * apart / BITS))


class Fingerprints:
    """Batches of texts to fingerprints, and pairs of neighbours to comparisons."""

    def prints(self, texts: list[str | None]) -> tuple[list[bytes]]:
        return ([fingerprint(t) for t in texts],)

    def splices(self, pairs: list[dict]) -> tuple[list, ...]:
        """Compare each text with its neighbour and with a splice of both.

        The splice replaces the second half of the text by as many characters
        from the start of the neighbour, or by all of it if it is shorter.
        """
        rows, last, last_print = [], None, b""
        for pair in pairs:
            text, after = pair["text"] or "", pair["after"] or ""
            half = len(text) // 2
            edited = text[:len(text) - half] + after[:half]
            own = last_print if text == last else fingerprint(text)
            last, last_print = after, fingerprint(after)
            other = fingerprint(edited)
            rows.append((len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), own.hex(),
                         other.hex(), likeness(own, other), likeness(own, last_print)))
        return tuple(zip(*rows)) if rows else ([],) * 6


def add_fingerprint(df: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column as binary."""
    return df.withColumn(to, model_column(df.sparkSession, Fingerprints(), "prints", "bits binary")(F.col(text))["bits"])


def with_following(df: DataFrame, key: str, value: str, to: str) -> DataFrame:
    """(key, value, to): each row's value beside that of the next row by ascending key; the last gets the first's.

    Rows are dealt into key ranges of about ``BUCKET_ROWS``, found by approximate
    percentiles, and each range also gets a copy of the first row of the next
    one. So no task sees the whole order. Rows that share a key follow each
    other in the order of their values; null keys come first.
    """
    rows = df.select(F.col(key).cast("long").alias("_k"), F.col(value).alias("_v"))
    count = rows.count()
    ranges = max(1, min(10_000, count // BUCKET_ROWS))
    cuts = rows.agg(F.percentile_approx("_k", [i / ranges for i in range(1, ranges)] or [0.5], 100_000)).first()[0]
    edges = np.unique(np.array(cuts or [0], np.int64))

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, keys.to_numpy(zero_copy_only=False), "right"), pa.int32())

    # Null keys join the smallest range.
    ranged = rows.withColumn("_r", range_of(F.coalesce("_k", F.lit(-(1 << 63)))))
    firsts = sorted((r["_r"], r["_k"]) for r in ranged.groupBy("_r").agg(
        F.min(F.coalesce("_k", F.lit(-(1 << 63)))).alias("_k")).collect())
    before = {k: firsts[i - 1][0] for i, (_, k) in enumerate(firsts)}
    if not before:
        return df.select(key, value, F.col(value).alias(to)).limit(0)
    lead = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    known = F.coalesce("_k", F.lit(-(1 << 63)))
    copies = ranged.filter(known.isin(list(before))).select("_k", "_v", lead[known].alias("_r"), F.lit(1).alias("_copy"))
    both = ranged.select("_k", "_v", "_r", F.lit(0).alias("_copy")).unionByName(copies)
    order = Window.partitionBy("_r").orderBy("_copy", F.col("_k").asc_nulls_first(), F.col("_v").asc_nulls_first())
    return (both.withColumn("_next", F.lead("_v").over(order)).filter("_copy = 0")
            .select(F.col("_k").alias(key), F.col("_v").alias(value), F.col("_next").alias(to)))


def within_radius(prints: DataFrame, queries: DataFrame, radius: int, key: str = "doc_id",
                  bits: str = "fingerprint") -> DataFrame:
    """All (query, match, distance) with at most ``radius`` differing bits, apart from a row's own key.

    Both inputs have a key and a binary fingerprint column; rows with a null in
    either take no part. Equal fingerprints are compared once and expanded at
    the end, so copies cost no comparisons.
    """
    if not 0 <= radius < BITS // 8:
        raise ValueError(f"the radius must be from 0 to {BITS // 8 - 1}")
    cuts = [round(i * BITS / 8 / (radius + 1)) for i in range(radius + 2)]
    blocks = F.array(*[F.substring("_b", a + 1, b - a) for a, b in zip(cuts, cuts[1:])])

    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col(bits).alias("_b")).dropna().distinct()
        return distinct.select(F.col("_b").alias(name), F.posexplode(blocks).alias("_table", "_block"))

    words = range(BITS // 64)
    part = lambda c, i: F.conv(F.hex(F.substring(c, 8 * i + 1, 8)), 16, -10).cast("long")
    apart = sum((F.bit_count(part("_q", i).bitwiseXOR(part("_m", i))) for i in words[1:]),
                F.bit_count(part("_q", 0).bitwiseXOR(part("_m", 0))))
    near = (tables(queries, "_q").join(tables(prints, "_m"), ["_table", "_block"]).select("_q", "_m").distinct()
            .withColumn("distance", apart).filter(F.col("distance") <= radius))
    own = lambda df, name, b: df.select(F.col(key).alias(name), F.col(bits).alias(b)).dropna().distinct()
    return (near.join(own(queries, "query", "_q"), "_q").join(own(prints, "match", "_m"), "_m")
            .filter("query != match").select("query", "match", "distance"))
