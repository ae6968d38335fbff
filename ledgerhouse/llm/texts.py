"""What the text operators share: Arrow column functions, word hashes and training samples."""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Scripts written without spaces, as ranges of characters: Thai and Lao, Burmese, Khmer, Kana, Chinese characters.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF),
            (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x323AF)]


def model_column(spark: SparkSession, model, method: str, fields: str) -> Callable[..., Column]:
    """A column function that calls ``model.method(list of texts)`` on Arrow batches.

    The method returns one list for each field of ``fields`` (DDL), and the
    column is a struct of them. The model travels as a broadcast variable, so a
    Python worker holds one copy and whatever it caches stays warm between
    tasks. Models are bounded: a vocabulary, or weights whose size a parameter
    fixes. The function counts as non-deterministic, which stops the optimizer
    from evaluating it twice when a filter and a projection use its result.
    """
    held = spark.sparkContext.broadcast(model)
    kind = StructType.fromDDL(fields)
    arrow = list(to_arrow_schema(kind))

    @F.arrow_udf(kind)
    def apply(texts: pa.Array) -> pa.Array:
        columns = getattr(held.value, method)(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], names=[f.name for f in arrow])

    return apply.asNondeterministic()


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit keys evenly (the finaliser of the SplitMix64 generator)."""
    h = h + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def word_characters() -> tuple[np.ndarray, np.ndarray]:
    """For every character, whether it is a letter or digit, and whether it is one that makes a word by itself."""
    inside = np.fromiter((chr(c).isalnum() for c in range(sys.maxunicode + 1)), bool)
    alone = np.zeros_like(inside)
    for first, last in UNSPACED:
        alone[first:last + 1] = inside[first:last + 1]
    return inside, alone


def span_hashes(data: np.ndarray, inside: np.ndarray, alone: np.ndarray | None = None) -> np.ndarray:
    """One 64-bit hash for each maximal run of characters where ``inside`` holds, in order.

    Characters where ``alone`` holds too are runs of their own.
    """
    edge = np.diff(inside, prepend=False, append=False)
    if alone is not None:
        edge[:-1] |= alone
        edge[1:] |= alone
    starts = np.flatnonzero(edge[:-1] & inside)
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.cumsum(inside)[starts], append=np.count_nonzero(inside) + 1)
    powers = np.cumprod(np.full(lengths.max(), 0x100000001B3, np.uint64))
    kept = data[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(kept)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(kept * powers[place], first) + lengths.astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words of a text: runs of letters and digits of any script.

    Everything else only separates. In scripts without spaces each character is a word.
    """
    low, (inside, alone) = (text or "").lower(), word_characters()
    if low.isascii():
        data = np.frombuffer(low.encode(), np.uint8)
        return span_hashes(data, inside[data])
    data = np.frombuffer(low.encode("utf-32-le", "replace"), np.uint32)
    return span_hashes(data, inside[data], alone[data])


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; a shorter text has one gram of all its words."""
    n = min(n, len(words))
    if n == 0:
        return words
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(31) + words[k:len(words) - n + 1 + k], k)
    return out


def labelled_sample(texts: DataFrame, key: str, text: str, labels: DataFrame, label: str,
                    per_class: int, max_chars: int = 20_000, seed: int = 0) -> list[tuple[str, object]]:
    """About ``per_class`` (text, label) pairs of every label value, for training on the driver.

    ``labels`` has (``key``, ``label``). Rows are chosen by a hash of the key,
    so a rerun picks the same ones, and the share taken shrinks as the tables
    grow: what reaches the driver stays within ``per_class`` texts a class
    (give or take chance) of at most ``max_chars`` characters each. Longer
    texts are passed over whole, never cut. The chosen keys have the same bound
    and are broadcast, so no text is shuffled. Nulls in any column take no part;
    a key that is labelled twice counts once, with its larger label.
    """
    known = (labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).dropna()
             .groupBy("_key").agg(F.max("_label").alias("_label")))
    sizes = {r["_label"]: r["n"] for r in known.groupBy("_label").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return []
    draw = F.pmod(F.xxhash64("_key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_class / n))])
    chosen = known.filter(draw < share[F.col("_label")])
    rows = (texts.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
            .filter(F.length("_text") <= max_chars).join(F.broadcast(chosen), "_key")
            .select("_key", "_text", "_label").collect())
    return [(r["_text"], r["_label"]) for r in sorted(rows, key=lambda r: (r["_key"], r["_text"]))]
