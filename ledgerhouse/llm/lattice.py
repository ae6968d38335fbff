"""How likely a text is: words seen before, and for all others every way to spell them in pieces.

The model is learned from word counts of training texts. A word that they hold
gets its share of all words, less a discount; what the discounts leave over is
for new words, by the likelihood of their spelling. A spelling is a row of
pieces from the vocabulary of an existing tokenizer, each with a weight, and the
likelihood of a word is the sum over all rows of pieces that write it: a forward
recursion over the lattice of pieces, in log space. The weights are fitted to
the distinct training words in a few rounds of expectation and maximisation that
Spark runs over the stored words; one number for each piece comes back.

Training texts may belong to groups, such as languages. A text is then as likely
as the groups together make it, each with its own counts above the common ones;
the group of a text that is scored is not looked at. Over all texts the
likelihoods sum to one at most.

Words are what white space separates, with A to Z in lower case. The end of a
text counts as one more word, written as the empty word.

Defined results: a null text is an empty one, of which only the end is scored.
Texts and words of any length are scored whole. Repeated rows count as often as
they occur in training, and each is scored for itself, also under equal or null
keys. Without any training text all words are scored by their spelling.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.texts import model_column
from ledgerhouse.session import new_run_dir

SPACE = "▁"           # how pieces write a space
CELLS = 1 << 18       # bytes of words that one step of the recursion covers
ROUNDS = 3            # rounds that fit the weights
COMMON = 50_000       # a word with at least this fraction of all words is sent to every executor: at most as many words
GROUPS = 15           # groups with counts of their own; all smaller ones share one more


def load_pieces(path: str | None = None) -> list[bytes]:
    """Pieces that can stand in lower-cased words, from a model file; by default the 32k model in ``TOKENIZER_DIR``."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    names = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
    return [n for n in names if n == n.lower() and len(n.split()) <= 1 and b" " not in n[1:]]


class PieceLattice:
    """Pieces with weights, and the likelihood of words under all their spellings.

    Every single byte is a piece, so every word has a spelling.
    """

    def __init__(self, pieces: list[bytes], weights: np.ndarray | None = None):
        """``weights`` are natural logarithms, in the order of the sorted pieces; without them all weigh the same."""
        self.pieces = sorted({*pieces, *(bytes([b]) for b in range(256))})
        self.weights = np.full(len(self.pieces), -np.log(len(self.pieces))) if weights is None else weights
        self._build()

    def __getstate__(self):
        return self.pieces, self.weights

    def __setstate__(self, state):
        self.pieces, self.weights = state
        self._build()

    def _build(self) -> None:
        """The tree of pieces: which state follows on each byte, and which piece ends in each state."""
        follow, ends = [{}], [-1]
        for i, piece in enumerate(self.pieces):
            at = 0
            for byte in piece:
                if byte not in follow[at]:
                    follow[at][byte] = len(follow)
                    follow.append({})
                    ends.append(-1)
                at = follow[at][byte]
            ends[at] = i
        self.follow = np.full((len(follow) + 1, 256), len(follow), np.int32)  # the last state has no way on
        for at, row in enumerate(follow):
            self.follow[at, list(row)] = list(row.values())
        self.ends = np.array([*ends, -1], np.int32)
        self.longest = max(map(len, self.pieces))

    def _blocks(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words of similar length as matrices of bytes, with their places in the list and their lengths."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order, at = np.argsort(lengths, kind="stable"), 0
        while at < len(words):
            widths = np.maximum(lengths[order[at:at + CELLS]], 1)
            fit = np.searchsorted(widths * np.arange(1, len(widths) + 1), CELLS, "right")
            rows = order[at:at + max(1, min(fit, np.searchsorted(widths, widths[0] * 1.1, "right")))]
            size = max(1, int(lengths[rows[-1]]))
            data = np.frombuffer(b"".join(words[i].ljust(size, b"\0") for i in rows), np.uint8).reshape(-1, size)
            yield rows, data, lengths[rows]
            at += len(rows)

    def _forward(self, data: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Log-likelihood of the beginnings of every word, and for each length the pieces at every position."""
        state, arcs, width = np.zeros(data.shape, np.int32), [], data.shape[1]
        for k in range(min(self.longest, width)):
            state = self.follow[state[:, :width - k], data[:, k:]]
            arcs.append(self.ends[state])
        known = np.append(self.weights, -np.inf)
        weights = [known[a].T for a in arcs]
        alpha = np.full((width + 1, len(data)), -np.inf)
        alpha[0] = 0
        for end in range(1, width + 1):
            alpha[end] = log_sum([alpha[end - k] + weights[k - 1][end - k] for k in range(1, min(end, len(arcs)) + 1)])
        return alpha, arcs, weights

    def score(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of the likelihood of each word."""
        out = np.zeros(len(words))
        for rows, data, lengths in self._blocks(words):
            out[rows] = self._forward(data)[0][lengths, np.arange(len(rows))]
        return out

    def expected(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in the spellings of the words."""
        total = np.zeros(len(self.pieces) + 1)
        for rows, data, lengths in self._blocks(words):
            alpha, arcs, weights = self._forward(data)
            whole, width = alpha[lengths, np.arange(len(rows))], data.shape[1]
            beta = np.full_like(alpha, -np.inf)  # log-likelihood of what follows each position
            for at in range(width, -1, -1):
                ways = [beta[at + k] + weights[k - 1][at] for k in range(1, min(width - at, len(arcs)) + 1)]
                beta[at] = log_sum([np.where(lengths == at, 0.0, -np.inf), *ways])
            for k, (arc, weight) in enumerate(zip(arcs, weights), 1):
                share = np.exp(alpha[:-k] + weight + beta[k:] - whole)
                total += np.bincount(arc.T.ravel() % len(total), share.ravel(), len(total))  # no piece: the last place
        return total[:-1]


def log_sum(ways: list[np.ndarray]) -> np.ndarray:
    """Logarithm of the sum of numbers given by their logarithms."""
    top = np.maximum.reduce(ways)
    base = np.where(np.isfinite(top), top, 0.0)
    with np.errstate(divide="ignore"):
        return base + np.log(sum(np.exp(w - base) for w in ways))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, with the empty word for its end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), b""]


@dataclass
class TextModel:
    """``words`` is a stored table of (word, n, scores), where ``scores`` has a number for each group.

    ``left`` and ``shares`` say how the groups score a word without counts: by
    the common likelihood times ``left``. ``common`` does the same for all groups together.
    """

    lattice: PieceLattice
    words: DataFrame
    total: int
    distinct: int
    priors: np.ndarray
    left: np.ndarray
    common: float


def _larger(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches: the recursion is quicker over many words of one length."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(place, text) to (word, place, n), summed up over as many texts as fit."""
    counts: dict[int, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for place, found in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array([place] * len(found), pa.int32()),
                                              pa.array(found.values(), pa.int64())], names=["word", "place", "n"])
        counts.clear()

    for batch in batches:
        for place, text in zip(batch[0], batch[1]):
            counts.setdefault(place.as_py(), Counter()).update(words_of(text.as_py()))
            if sum(map(len, counts.values())) > 300_000:
                yield from rows()
    yield from rows()


def train_text_model(texts: DataFrame, pieces: list[bytes], text: str = "text", group: str | None = None) -> TextModel:
    """Learn from all rows of ``texts``. Word counts stay in a table under the shared folder."""
    spark = texts.sparkSession
    groups = [] if group is None else [r[0] for r in texts.groupBy(group).count().orderBy(F.desc("count"), group)
                                       .limit(GROUPS).collect()]
    place = F.lit(len(groups))
    for i, name in enumerate(groups):
        place = F.when(F.col(group).eqNullSafe(F.lit(name)), i).otherwise(place)
    ids = range(len(groups) + 1)
    folder = new_run_dir(spark, "words")
    counted = texts.select(place.alias("place"), F.col(text).alias("text")).mapInArrow(
        _count_words, "word binary, place int, n long")
    counted.groupBy("word").agg(F.sum("n").alias("n"), F.array(*[
        F.coalesce(F.sum(F.when(F.col("place") == i, F.col("n"))), F.lit(0)) for i in ids]).alias("by")
    ).repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))  # few bytes, but much work on each word
                  ).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    columns = [F.col("n"), *[F.col("by")[i] for i in ids]]
    sums = counts.agg(*[f.alias(f"{name}{i}") for i, c in enumerate(columns) for name, f in {
        "n": F.coalesce(F.sum(c), F.lit(0)), "v": F.count_if(c > 0), "once": F.count_if(c == 1), "twice": F.count_if(c == 2),
        "texts": F.coalesce(F.sum(F.when(F.col("word") == F.lit(b""), c)), F.lit(0))}.items()]).first()
    n, v, once, twice, ends = (np.array([sums[f"{name}{i}"] for i in range(len(columns))], float)
                               for name in ("n", "v", "once", "twice", "texts"))
    discount = (once + 1) / (once + 2 * twice + 2)
    left = np.where(n > 0, discount * v / np.maximum(n, 1), 1.0)
    used = ends[1:] > 0  # groups with texts
    if not used.any():
        used[0] = ends[1] = ends[0] = 1

    lattice = PieceLattice(pieces)
    for _ in range(ROUNDS if n[0] else 0):
        lattice = _refit(lattice, counts)

    held, per = spark.sparkContext.broadcast(lattice), np.flatnonzero(used) + 1

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _larger(batches):
            seen = np.column_stack([batch["n"].to_numpy(), batch["by"].flatten().to_numpy().reshape(len(batch), -1)])
            own = np.maximum(seen - discount, 0) / np.maximum(n, 1)
            whole = own[:, 0] + left[0] * np.exp(held.value.score([b" " + w for w in batch["word"].to_pylist()]))
            scores = np.log10(own[:, per] + left[per] * whole[:, None])
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.FixedSizeListArray.from_arrays(
                scores.ravel(), len(per)).cast(pa.list_(pa.float64()))], names=["word", "n", "scores"])

    counts.mapInArrow(likelihoods, "word binary, n long, scores array<double>").write.parquet(f"{folder}/scores")
    return TextModel(lattice, spark.read.parquet(f"{folder}/scores"), int(n[0]), int(v[0]),
                     np.log10(ends[per] / ends[0]), left[per], float(left[0]))


def _refit(lattice: PieceLattice, counts: DataFrame) -> PieceLattice:
    """The same pieces with weights as often as they are expected in the distinct words."""
    held = counts.sparkSession.sparkContext.broadcast(lattice)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(held.value.expected([b" " + w for w in batch["word"].to_pylist()]) for batch in _larger(batches))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                             names=["piece", "times"])

    rows = counts.select("word").mapInArrow(expected, "piece int, times double").groupBy("piece").agg(
        F.sum("times").alias("times")).collect()
    times = np.full(len(lattice.pieces), 1e-3)  # no piece becomes impossible
    for r in rows:
        times[r["piece"]] += r["times"]
    return PieceLattice(lattice.pieces, np.log(times / times.sum()))


class CommonWords:
    """Sums over the frequent words of a text; the others are handed back."""

    def __init__(self, words: list[bytes], values: np.ndarray):
        self.places, self.values = {w: i for i, w in enumerate(words)}, values

    def look_up(self, texts: list[str | None]) -> tuple[list, ...]:
        out = []
        for text in texts:
            counts = Counter(words_of(text))
            places = np.fromiter(map(self.places.get, counts, repeat(-1)), np.int64, len(counts))
            times, known = np.fromiter(counts.values(), np.int64, len(counts)), places >= 0
            out.append((int(times.sum()), int(times[known].sum()), times[known] @ self.values[places[known]],
                        list(compress(counts, ~known)), times[~known]))
        return tuple(zip(*out)) if out else ([],) * 5


class Spelling:
    """The common likelihood of words that training texts don't hold."""

    def __init__(self, model: TextModel):
        self.lattice, self.common = model.lattice, model.common

    def unseen(self, words: list[bytes | None]) -> tuple[list]:
        out, asked = np.full(len(words), np.nan), [i for i, w in enumerate(words) if w is not None]
        out[asked] = np.log10(self.common) + self.lattice.score([b" " + words[i] for i in asked]) / np.log(10)
        return (out,)


def score_texts(df: DataFrame, model: TextModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_tokens, n_known, base_score, score) of every row.

    ``score`` is the log10 likelihood of the text. ``base_score`` is what plain
    word counts give, each raised by 0.1. Frequent words are looked up where
    the text is; only the others are joined with the stored words.
    """
    spark, k = df.sparkSession, len(model.priors)
    frequent = model.words.filter(F.col("n") * COMMON >= model.total).collect()
    table = np.array([[np.log10(r["n"] + 0.1), *r["scores"]] for r in frequent]).reshape(-1, k + 1)
    look_up = model_column(spark, CommonWords([bytes(r["word"]) for r in frequent], table), "look_up",
                           "n_tokens long, n_known long, sums array<double>, words array<binary>, times array<long>")
    folder = new_run_dir(spark, "looked-up")
    df.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), look_up(F.col(text)).alias("t")
              ).select("key", "row", "t.*").write.parquet(folder)
    texts = spark.read.parquet(folder)

    rare = texts.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", "w.words", "w.times").join(
        model.words.select(F.col("word").alias("words"), "n", "scores"), "words", "left")
    unseen = model_column(spark, Spelling(model), "unseen", "score double")
    rare = rare.select("row", "times", "n", "scores", unseen(F.when(F.col("n").isNull(), F.col("words")))["score"].alias("new"))
    values = [F.log10(F.coalesce("n", F.lit(0)) + 0.1), *[
        F.when(F.col("n").isNull(), F.col("new") + float(np.log10(model.left[i]))).otherwise(F.col("scores")[i]) for i in range(k)]]
    found = rare.groupBy("row").agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("more"),
                                    F.array(*[F.sum(F.col("times") * v) for v in values]).alias("rest"))

    both = [F.col("sums")[i] + F.coalesce(F.col("rest")[i], F.lit(0.0)) for i in range(k + 1)]
    ways = F.array(*[both[i + 1] + float(p) for i, p in enumerate(model.priors)])
    out = texts.drop("words", "times").join(found, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (both[0] - F.col("n_tokens") * float(np.log10(model.total + 0.1 * (model.distinct + 1)))).alias("base_score"),
        ways.alias("_ways"))
    top = F.array_max("_ways")
    return out.withColumn("score", top + F.log10(F.aggregate(
        "_ways", F.lit(0.0), lambda total, way: total + F.pow(F.lit(10.0), way - top)))).drop("_ways")
