"""Near-duplicate documents: all pairs whose word n-gram sets are alike, as classes and link counts.

Texts with the same n-grams are one class from the start, so exact copies cost
nothing further. Candidates come from several MinHash signatures of each class:
classes that share the beginning of one are compared. How long that beginning
is follows from the threshold and the target recall, and is the same for all
classes. Groups of candidates are then verified with their whole n-gram sets.

No pair is ever written out. Large buckets and large groups are cut into blocks
and compared block against block, so each task holds a bounded number of texts,
and every comparison passes on link counts and a spanning set of links only. In
a group of n different near copies that comes to n * n / ``BLOCK`` moved rows.

Defined results: documents without a word have no links and are their own
class; texts shorter than n words have one n-gram of all their words; repeated
rows of one id are copies of each other, and documents without an id are linked
like all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.texts import gram_hashes, mix, model_column, word_hashes
from ledgerhouse.operators.entities import connected_components
from ledgerhouse.session import shared_dir

TREES = 16
DEPTH = 8  # hashes in a tree's full signature
BLOCK = 256  # classes in a block
BLOCK_GRAMS = 1_000_000  # n-grams in a block
ODD = (mix(np.arange(TREES * DEPTH, dtype=np.uint64), 1) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
TURN = (mix(np.arange(TREES * DEPTH, dtype=np.uint64), 2) >> np.uint64(32)).astype(np.uint32)


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix at which the forest finds a pair at the threshold with the wanted recall."""
    length = DEPTH
    while length > 1 and 1 - (1 - threshold ** length) ** TREES < recall:
        length -= 1
    return length


class Signatures:
    """N-gram sets of texts and their MinHash signatures."""

    def __init__(self, words: int, prefix: int):
        self.words, self.prefix = words, prefix

    def grams(self, text: str | None) -> np.ndarray:
        return np.unique(gram_hashes(word_hashes(text), self.words))

    def sign(self, texts: list[str | None]) -> tuple[list, list, list, list]:
        """Digest and size of the n-gram set, the prefix in each tree, and one byte of each hash."""
        rows = []
        for grams in map(self.grams, texts):
            if not len(grams):
                rows.append((None, 0, None, None))
                continue
            small = (grams >> np.uint64(32)).astype(np.uint32)
            least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
            for i in range(0, len(small), 1024):
                np.minimum(least, ((small[i:i + 1024, None] ^ TURN) * ODD).min(0), out=least)
            tree = mix(least.astype(np.uint64).reshape(TREES, DEPTH))
            key = np.zeros(TREES, np.uint64)
            for k in range(self.prefix):
                key = mix(key ^ tree[:, k], k)
            digest = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
            rows.append((digest, len(grams), key.view(np.int64), (tree >> np.uint64(56)).astype(np.uint8).tobytes()))
        return tuple(zip(*rows)) if rows else ([],) * 4

    def digest(self, texts: list[str | None]) -> tuple[list]:
        sets = map(self.grams, texts)
        return ([hashlib.blake2b(g.tobytes(), digest_size=16).digest() if len(g) else None for g in sets],)


def tiles(df: DataFrame, blocks: Column, name: Column) -> DataFrame:
    """Deal each group's rows into blocks and send every row to all tiles (low, high) of its block.

    Two rows of a group meet in the tile of their blocks; rows of one block meet in (b, b).
    """
    own = F.pmod(F.xxhash64(name), blocks).cast("int")
    df = df.withColumn("block", own).withColumn("_other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
    return df.withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other")).drop("_other")


def spanning(alike: np.ndarray) -> np.ndarray:
    """For each row the smallest row it is linked to, directly or through others."""
    root = np.arange(len(alike))
    for i in range(len(alike)):
        linked = np.unique(np.append(root[alike[i]], root[i]))
        if len(linked) > 1:
            root[np.isin(root, linked)] = linked[0]
    return root


def candidate_links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Spanning links inside each bucket, between classes whose signatures agree in a share ``least`` or more.

    Rows arrive sorted by bucket; a bucket that runs over the end of a batch is kept for the next.
    """
    kept = []
    for batch in chain(batches, [None]):
        rows = pa.Table.from_batches(kept + [batch] * (batch is not None)) if kept or batch else None
        if rows is None or not rows.num_rows:
            continue
        keys = np.stack([rows[c].to_numpy() for c in ("tree", "prefix", "low", "high")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        cuts = np.concatenate([[0], cuts, [rows.num_rows]])
        kept = rows.slice(cuts[-2]).to_batches() if batch is not None else []
        cuts = cuts[:-1] if kept else cuts
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
        names, ends = rows["digest"], [[], []]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                own = marks[a:b]
                alike = np.stack([(own == row).mean(1) >= least for row in own])
                root = spanning(alike)
                for i in np.flatnonzero(root != np.arange(b - a)):
                    ends[0].append(names[int(a + i)].as_py())
                    ends[1].append(names[int(a + root[i])].as_py())
        yield pa.record_batch([pa.array(e, pa.binary()) for e in ends], names=["src", "dst"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from the incidence of the n-grams that more than one set has."""
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    number = np.cumsum(np.concatenate([[0], grams[1:] != grams[:-1]]))
    shared = np.bincount(number)[number] > 1
    number, owner = np.unique(number[shared], return_inverse=True)[1], owner[shared]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(number.max(initial=-1)) + 1, 8192):
        a, b = np.searchsorted(number, [start, start + 8192])
        has = np.zeros((len(sets), 8192), np.float32)
        has[owner[a:b], number[a:b] - start] = 1
        out += has @ has.T
    return out


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8,
                    recall: float = 0.99) -> DataFrame:
    """One row per document: (key, class_id, n_links).

    Two documents are linked if the Jaccard similarity of their word n-gram sets
    is at least ``threshold``. ``n_links`` counts the documents a document is
    linked to, copies included. ``class_id`` is the smallest key among all
    documents reached over links.
    """
    spark = df.sparkSession
    shared_dir(spark)
    signatures = Signatures(words, prefix_length(threshold, recall))
    sign = model_column(spark, signatures, "sign", "digest binary, size int, prefixes array<long>, marks binary")
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = rows.withColumn("place", F.coalesce("id", F.xxhash64("text")))  # where to find the text of a class again
    signed = rows.select("id", "place", sign("text").alias("s")).select("id", "place", "s.*").checkpoint()
    classes = signed.filter("digest is not null").groupBy("digest").agg(
        F.min("id").alias("first"), F.min("place").alias("place"), F.count("*").alias("copies"), F.any_value("size").alias("size"),
        F.any_value("prefixes").alias("prefixes"), F.any_value("marks").alias("marks")).checkpoint()

    # Candidates: classes that share a prefix and whose whole signatures agree well enough.
    bucket = ["tree", "prefix"]
    entries = classes.select("digest", "marks", F.posexplode("prefixes").alias(*bucket))
    busy = entries.groupBy(*bucket).agg(F.count("*").alias("n")).filter("n > 1")
    dealt = tiles(entries.join(busy, bucket), F.ceil(F.col("n") / (4 * BLOCK)), F.col("digest"))
    spread = (threshold * (1 - threshold) / (TREES * DEPTH)) ** 0.5
    links = (dealt.select(*bucket, "low", "high", "digest", "marks").repartition(*bucket, "low", "high")
             .sortWithinPartitions(*bucket, "low", "high")
             .mapInArrow(lambda b: candidate_links(b, threshold - 4 * spread), "src binary, dst binary")
             .distinct().checkpoint())
    ends = links.select(F.col("src").alias("digest")).union(links.select("dst")).distinct()
    groups = connected_components(ends, links, "digest").withColumnRenamed("label", "group")

    # Verification with whole n-gram sets, one text for each class.
    members = groups.join(classes.select("digest", "first", "place", "copies", "size"), "digest").checkpoint()
    sizes = members.groupBy("group").agg(F.count("*").alias("n"), F.sum("size").alias("grams"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("grams") / BLOCK_GRAMS))
    digest = model_column(spark, signatures, "digest", "digest binary")
    texts = (rows.join(members.select("place").distinct(), "place", "left_semi")
             .select("place", "text", digest("text")["digest"].alias("digest")).dropDuplicates(["place", "digest"]))
    whole = (members.join(sizes.select("group", blocks.alias("blocks")), "group")
             .join(texts, ["place", "digest"]))

    def verify(table: pa.Table) -> pa.Table:
        sets = [signatures.grams(t) for t in table["text"].to_pylist()]
        block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
        size, common = np.array([len(s) for s in sets], np.float32), overlaps(sets)
        alike = common >= threshold * (size[:, None] + size - common) - 1e-3
        np.fill_diagonal(alike, False)
        if table["low"][0] != table["high"][0]:  # pairs inside a block have a tile of their own
            alike &= block[:, None] != block
        names = table["digest"]
        return pa.table({"digest": names, "links": alike @ copies, "root": names.take(pa.array(spanning(alike))),
                         "cut": pa.array([table["blocks"][0].as_py() > 1] * len(sets))})

    verified = (tiles(whole, F.col("blocks"), F.col("digest")).groupBy("group", "low", "high")
                .applyInArrow(verify, "digest binary, links long, root binary, cut boolean").checkpoint())
    # Groups that fit one tile are settled there; the links of the others are closed over their tiles.
    cut = verified.filter("cut")
    closed = connected_components(cut.select("digest").distinct(), cut.filter("digest != root").select(
        F.col("digest").alias("src"), F.col("root").alias("dst")), "digest")
    roots = verified.filter("not cut").select("digest", F.col("root").alias("label")).unionByName(closed)
    counts = verified.groupBy("digest").agg(F.sum("links").alias("links"))
    linked = roots.join(counts, "digest").join(members.select("digest", "first"), "digest")
    heads = linked.groupBy("label").agg(F.min("first").alias("class_id"))
    known = (classes.select("digest", "first", "copies")
             .join(linked.join(heads, "label").select("digest", "class_id", "links"), "digest", "left")
             .select("digest", F.coalesce("class_id", "first").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return signed.select("id", "digest").join(known, "digest", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
