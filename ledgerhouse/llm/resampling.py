"""Draw documents that read like a target text collection, by importance weights of their word n-grams.

Features are all runs of one to three words, counted in hashed buckets. A bucket
is worth the log-ratio of its share in the target to its share in the documents,
and a document weighs what its features add up to. A fixed part of the documents
is drawn by weight plus Gumbel noise, which is a draw without replacement by
probability.

Most work is saved on repeated text: texts are cut at line breaks, and equal
lines are grouped over the whole table. The features of a distinct line are
counted once and multiplied by its occurrences. The n-grams that run over a line
break belong to no line, and are counted for themselves.

Words are runs of digits, of letters a to z (A to Z in lower case) and of all
other characters beyond ASCII; everything else separates them.

Defined results: a null text, and one without words, has no features and weight
0. Texts and lines of any length count whole. Each row is drawn for itself, also
under equal or null keys; a null key draws its noise as an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.texts import model_column
from ledgerhouse.session import new_run_dir

BUCKETS = 10_000
SCALE = 1000  # weights are whole thousandths
AT_ONCE = 1 << 16  # bytes of text whose features are held at the same time

# What stays of each byte: 0-9, a-z and all beyond ASCII; A-Z become a-z, the rest turns into spaces.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _pieces(line: bytes) -> Iterator[bytes]:
    """A line in parts of bounded size, cut between words."""
    at = 0
    while at < len(line):
        end = line.find(b" ", at + AT_ONCE)
        end = len(line) if end < 0 else end
        yield line[at:end]
        at = end


def line_features(line: bytes) -> Iterator[list[int]]:
    """Checksums of the n-grams inside one line of separated words, a bounded number at a time."""
    tail: list[bytes] = []
    for piece in _pieces(line):
        words = tail + piece.split()
        spaced, old = [b" " + w for w in words], len(tail)
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))  # a checksum goes on from that of the words before
        three = list(map(crc32, spaced[2:], two))
        yield one[old:] + two[max(old - 1, 0):] + three
        tail = words[-2:]


def crossing_features(lines: list[bytes]) -> list[int]:
    """Checksums of the n-grams that begin in one line and end in a later one."""
    out, tail = [], []
    for line in lines:
        head = line.split(None, 2)[:2]
        if not head:
            continue
        if tail:
            out.append(crc32(b" ".join([tail[-1], head[0]])))
            if len(tail) == 2:
                out.append(crc32(b" ".join([*tail, head[0]])))
            if len(head) == 2:
                out.append(crc32(b" ".join([tail[-1], *head])))
        tail = [*tail, *head][-2:] if len(head) < 2 else line.rsplit(None, 2)[-2:]
    return out


def _lines(text: str | None) -> list[bytes]:
    return [line.translate(WORD_BYTES) for line in (text or "").encode("utf-8", "replace").split(b"\n")]


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of distinct lines (line, n), each times its occurrences."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for line, n in zip(batch[0], batch[1].to_pylist()):
            for found in line_features(_lines(line.as_py())[0]):
                np.add.at(total, np.array(found, np.int64) % BUCKETS, n)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])


def _count_crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of the n-grams over the line breaks of whole texts."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        found = chain.from_iterable(crossing_features(_lines(text.as_py())) for text in batch[0])
        total += np.bincount(np.fromiter(found, np.int64) % BUCKETS, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    whole = texts.select(F.col(text).alias("text"))
    lines = whole.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").count()
    rows = lines.mapInArrow(_count_lines, "bucket long, n long").unionAll(
        whole.filter(F.contains("text", F.lit("\n"))).mapInArrow(_count_crossings, "bucket long, n long")
    ).groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    for r in rows:
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Log-ratio of the shares of every bucket in target and source, each count raised by one, in whole thousandths."""
    all_target, all_source = int(target.sum()) + BUCKETS, int(source.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((int(t) + 1) * all_source / ((int(s) + 1) * all_target)))
                     for t, s in zip(target, source)], np.int64)


class FeatureWeights:
    """Number of words, number of features and weight of texts, for given gains of the buckets."""

    def __init__(self, gains: np.ndarray):
        self.gains = gains

    def weigh(self, texts: list[str | None]) -> tuple[list, ...]:
        rows, seen = [], {}
        for text in texts:
            lines = _lines(text)
            over = crossing_features(lines)
            size, weight = len(over), self._sum(over)
            words = 0
            for line in lines:
                known = seen.get(line)
                if known is None:
                    parts = [(len(found), self._sum(found)) for found in line_features(line)]
                    known = len(line.split()), sum(n for n, _ in parts), sum(w for _, w in parts)
                    if len(seen) < 10_000 and len(line) < 1000:  # the same lines often stand close together
                        seen[line] = known
                words, size, weight = words + known[0], size + known[1], weight + known[2]
            rows.append((words, size, weight))
        return tuple(zip(*rows)) if rows else ([],) * 3

    def _sum(self, found: list[int]) -> int:
        return int(self.gains[np.array(found, np.int64) % BUCKETS].sum())


def gumbel_noise(key: Column, seed: int) -> Column:
    """Gumbel noise of each key in whole thousandths, from a digest of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(share)))


def resample(df: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5,
             least_words: int = 20, seed: int = 42) -> DataFrame:
    """(``key``, n_features, weight, score, rank) of every row; ``rank`` is null unless the row is drawn.

    ``target`` has texts in a column of the same name. Of the rows with
    ``least_words`` words, ``percent`` in a hundred are drawn, rounded down:
    those of highest score, ties to the smaller key.
    """
    spark = df.sparkSession
    weigh = model_column(spark, FeatureWeights(bucket_gains(bucket_counts(target, text), bucket_counts(df, text))), "weigh",
                         "n_words long, n_features long, weight long")
    scored = df.select(F.col(key).alias("key"), weigh(F.col(text)).alias("w")).select(
        "key", (F.col("w.n_words") >= least_words).alias("fit"), "w.n_features", "w.weight",
        (F.col("w.weight") + gumbel_noise(F.col("key"), seed)).alias("score"))
    # Ranks without one task for all rows: dealt out by ranges of the order, and stored so that a rerun finds the same ranges.
    order = [F.desc("fit"), F.desc("score"), F.asc_nulls_last("key")]
    folder = new_run_dir(spark, "scored")
    scored.write.parquet(f"{folder}/rows")
    spark.read.parquet(f"{folder}/rows").repartitionByRange(*order).withColumn("part", F.spark_partition_id()
                                                                              ).write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")
    sizes = {r["part"]: r for r in ranges.groupBy("part").agg(F.count("*").alias("n"), F.count_if("fit").alias("fit")).collect()}
    drawn = percent * sum(r["fit"] for r in sizes.values()) // 100
    starts, at = [], 0
    for part in sorted(sizes):
        starts.append((part, at))
        at += sizes[part]["n"]
    before = F.broadcast(spark.createDataFrame(starts, "part int, before long"))  # a row for each shuffle partition
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return ranges.join(before, "part").withColumn("place", place).select(
        F.col("key").alias(key), "n_features", "weight", "score",
        F.when(F.col("place") <= drawn, F.col("place")).cast("long").alias("rank"))
