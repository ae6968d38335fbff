"""Quality scores: logistic regression over hashed word n-grams.

Words are separated by white space; in scripts written without spaces each
character is a word. Single words and pairs of neighbours count as written. All
words also count as shapes, which keep case, digits and punctuation but not the
letters (``Hello!!`` is ``Aa!``), alone and in runs of two and three; a word that
repeats the one before has a shape of its own. All are hashed into a fixed
number of slots. Weights are learned one text at a time by
follow-the-regularised-leader updates, which leave most of them at exactly zero,
and a text's score is a sparse dot product.

Defined results: null and empty texts get the score of no evidence at all, texts
of any length are read whole, and equal texts get equal scores. A column that
has the name of the result is replaced; all others stay.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.texts import labelled_sample, model_column, span_hashes, word_characters

SLOTS = 1 << 20
SHIFT = np.uint64(64 - 20)
KINDS = 5
SCALE = 4.0  # what a text's shares of the slots add up to, for each kind of n-gram


@cache
def shapes() -> tuple[np.ndarray, np.ndarray]:
    """For every character its shape, and whether it is part of a word.

    Letters and their marks are ``a``, capitals ``A``, digits ``0``, and the rest stands for itself.
    """
    kinds = [unicodedata.category(chr(c)) for c in range(sys.maxunicode + 1)]
    stands = {"Lu": "A", "Lt": "A"}
    shape = np.fromiter((ord(stands.get(k) or {"L": "a", "M": "a", "N": "0"}.get(k[0]) or chr(c))
                         for c, k in enumerate(kinds)), np.uint32)
    return shape, np.fromiter((k[0] != "Z" and k != "Cc" for k in kinds), bool)


def runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of two and of three words that begin at each word."""
    after = np.append(words[1:], np.uint64(0))
    pairs = words * np.uint64(31) + after
    return pairs, pairs * np.uint64(31) + np.append(after[1:], np.uint64(0))


def features(text: str | None) -> np.ndarray:
    """Slots of a text's n-grams, one row for each kind: words, their pairs, shapes, pairs and triples of shapes."""
    text, (shape_of, inside), alone = text or "", shapes(), None
    if text.isascii():
        data = np.frombuffer(text.encode(), np.uint8)
    else:
        data = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        alone = word_characters()[1][data]
    word = inside[data]
    words = span_hashes(data, word, alone)
    if not len(words):
        return np.zeros((KINDS, 0), np.int64)
    shape = shape_of[data]
    kept = np.ones(len(data), bool)
    kept[1:] = shape[1:] != shape[:-1]  # runs of one kind count once
    if alone is not None:
        kept[1:] |= alone[1:] | alone[:-1]
        alone = alone[kept]
    forms = span_hashes(shape[kept], word[kept], alone)
    forms[1:][words[1:] == words[:-1]] ^= np.uint64(1)
    rows = np.stack([words, runs(words)[0], forms, *runs(forms)])
    kinds = np.arange(1, KINDS + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    return ((rows ^ kinds) * np.uint64(0x94D049BB133111EB) >> SHIFT).astype(np.int64)


class FollowTheLeader:
    """Weights of the regression, learned online with per-slot rates and an L1 and L2 penalty."""

    def __init__(self, rate: float = 0.5, sparse: float = 0.05, ridge: float = 0.01):
        self.rate, self.sparse, self.ridge = rate, sparse, ridge
        self.gradients, self.squares = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)  # the last slot is the constant
        self.weights = np.zeros(SLOTS + 1, np.float32)

    def __getstate__(self):
        at = np.flatnonzero(self.weights)
        return at, self.weights[at]

    def __setstate__(self, state):
        self.weights = np.zeros(SLOTS + 1, np.float32)
        self.weights[state[0]] = state[1]

    def _current(self, slots: np.ndarray) -> np.ndarray:
        z = self.gradients[slots]
        sparse = np.where(slots == SLOTS, 0, self.sparse)
        shrunk = np.sign(z) * np.maximum(np.abs(z) - sparse, 0)
        return -shrunk / ((1 + np.sqrt(self.squares[slots])) / self.rate + self.ridge)

    def learn(self, texts: list[str], labels: list[int], epochs: int = 3, seed: int = 0) -> None:
        order = np.random.default_rng(seed)
        rows = []
        for found in map(features, texts):
            slots, counts = np.unique(found, return_counts=True)
            rows.append((np.append(slots, SLOTS), np.append(counts * (SCALE / max(1, found.shape[1])), 1.0)))
        for i in np.concatenate([order.permutation(len(rows)) for _ in range(epochs)]):
            slots, values = rows[i]
            w = self._current(slots)
            g = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - labels[i]) * values
            step = (np.sqrt(self.squares[slots] + g * g) - np.sqrt(self.squares[slots])) / self.rate
            self.gradients[slots] += g - step * w
            self.squares[slots] += g * g
        self.weights[:] = self._current(np.arange(SLOTS + 1))

    def score(self, texts: list[str | None]) -> tuple[list[float]]:
        sums = [self.weights[SLOTS] + SCALE * self.weights[f].sum(dtype=float) / max(1, f.shape[1])
                for f in map(features, texts)]
        return ((1 / (1 + np.exp(-np.clip(sums, -30, 30)))).tolist(),)


def train_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                        label: str = "quality", per_class: int = 3000, seed: int = 0) -> FollowTheLeader:
    """Learn from about ``per_class`` labelled texts of each class; without any, every score is 0.5."""
    sample = labelled_sample(docs, key, text, labels, label, per_class, seed=seed)
    model = FollowTheLeader()
    if sample:
        model.learn([t for t, _ in sample], [int(y > 0) for _, y in sample], seed=seed)
    return model


def score_quality(df: DataFrame, model: FollowTheLeader, text: str = "text", to: str = "quality") -> DataFrame:
    """Add the probability (0 to 1) that a text is of good quality."""
    score = model_column(df.sparkSession, model, "score", "score double")
    return df.withColumn(to, score(F.col(text))["score"])
