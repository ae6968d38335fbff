"""Language identification with a small convolutional network over bytes.

A text is cut into windows of a fixed number of bytes. Every byte becomes a
short vector, filters of several widths slide over the window, each filter
keeps its largest response, and a softmax layer turns these into language
probabilities. The probabilities of all windows of a text, weighted by their
length, are averaged. Training runs in numpy on a bounded sample.

Defined results: texts that are null or have no letter get ``und`` with score
0; texts of any length are read whole; equal texts get equal answers.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.texts import labelled_sample, model_column

WINDOW = 256
WIDTHS = (2, 3, 4)
VECTOR = 8
FILTERS = 12  # of each width
UNKNOWN = "und"
BATCH = 128
LETTER = regex.compile(r"\p{L}")


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text in rows of ``WINDOW``, the last padded with zeros, and the bytes used in each."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    rows = max(1, -(-len(data) // WINDOW))
    out = np.zeros((rows, WINDOW), np.uint8)
    out.ravel()[:len(data)] = data
    return out, np.minimum(WINDOW, len(data) - WINDOW * np.arange(rows))


class ByteNetwork:
    """Weights of the network and its training."""

    def __init__(self, languages: list[str], seed: int = 0):
        r = np.random.default_rng(seed)
        self.languages = languages
        # One kernel holds the filters of all widths; a narrow filter has zeros where it doesn't reach.
        reach = np.repeat(WIDTHS, FILTERS) * VECTOR
        self.reached = np.arange(max(reach))[:, None] < reach
        self.weights = {"bytes": r.normal(0, 0.5, (256, VECTOR)), "bias": np.zeros(len(reach)),
                        "kernel": r.normal(0, 1, self.reached.shape) / np.sqrt(reach) * self.reached,
                        "out": r.normal(0, 0.1, (len(reach), len(languages))), "out_bias": np.zeros(len(languages))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _responses(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Response of each filter at each byte of each window, and the byte vectors it covers."""
        width = max(WIDTHS)
        vectors = self.weights["bytes"][np.pad(data, ((0, 0), (0, width - 1)))]
        seen = np.lib.stride_tricks.sliding_window_view(vectors.reshape(len(data), -1), width * VECTOR, 1)[:, ::VECTOR]
        seen = np.ascontiguousarray(seen)
        return (seen.reshape(-1, width * VECTOR) @ self.weights["kernel"]).reshape(*data.shape, -1), seen

    def _softmax(self, top: np.ndarray) -> np.ndarray:
        scores = np.maximum(top + self.weights["bias"], 0) @ self.weights["out"] + self.weights["out_bias"]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        return self._softmax(self._responses(data)[0].max(1))

    def _gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the cross entropy; only the winning position of a filter passes any on."""
        responses, seen = self._responses(data)
        place, rows = responses.argmax(1), np.arange(len(data))[:, None]
        top = responses.max(1)
        error = self._softmax(top)
        error[np.arange(len(data)), labels] -= 1
        error /= len(data)
        active = np.maximum(top + self.weights["bias"], 0)
        back = (error @ self.weights["out"].T) * (active > 0)
        won = seen[rows, place]
        out = {"out": active.T @ error, "out_bias": error.sum(0), "bias": back.sum(0),
               "kernel": np.einsum("nf,nfv->vf", back, won) * self.reached, "bytes": np.zeros((256, VECTOR), np.float32)}
        width = max(WIDTHS)
        covered = np.pad(data, ((0, 0), (0, width - 1)))[rows[:, :, None], place[:, :, None] + np.arange(width)]
        np.add.at(out["bytes"], covered.ravel(), (back[:, :, None] * self.weights["kernel"].T).reshape(-1, VECTOR))
        return out

    def train(self, data: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 0.01, seed: int = 0) -> None:
        """Adam over shuffled batches; the rate falls to zero."""
        r = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        steps = epochs * -(-len(data) // 128)
        order = np.concatenate([r.permutation(len(data)) for _ in range(epochs)])
        for t, chosen in enumerate(np.array_split(order, steps), 1):
            for k, g in self._gradients(data[chosen], labels[chosen]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                step = first[k] / (1 - 0.9 ** t) / (np.sqrt(second[k] / (1 - 0.99 ** t)) + 1e-8)
                self.weights[k] -= (rate * (1 - (t - 1) / steps) * step).astype(np.float32)

    def identify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text, from all of its windows."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        waiting, held = [], 0

        def settle() -> None:
            data = np.concatenate([rows for _, rows, _ in waiting])
            p = np.concatenate([self.probabilities(data[i:i + BATCH]) for i in range(0, len(data), BATCH)])
            at = 0
            for i, rows, used in waiting:
                mean = np.average(p[at:at + len(rows)].astype(float), axis=0, weights=used)
                at += len(rows)
                best = int(mean.argmax())
                names[i], scores[i] = self.languages[best], min(1.0, float(mean[best]))
            waiting.clear()

        for i, text in enumerate(texts):
            if text and LETTER.search(text):
                waiting.append((i, *windows(text)))
                held += len(waiting[-1][1])
                if held >= BATCH:
                    settle()
                    held = 0
        if waiting:
            settle()
        return names, scores


def train_language_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                         label: str = "lang", per_language: int = 1000, seed: int = 0) -> ByteNetwork | None:
    """Learn the languages named in ``labels`` (key, label) from at most about 1,000 texts of each.

    Up to four windows of a sampled text, evenly spread over it, are used.
    Without any usable row there is nothing to learn, and the result is None.
    """
    sample = [(t, y) for t, y in labelled_sample(docs, key, text, labels, label, per_language, seed=seed)
              if LETTER.search(t)]
    if not sample:
        return None
    languages = sorted({y for _, y in sample})
    data, known = [], []
    for t, y in sample:
        rows = windows(t)[0]
        rows = rows[np.unique(np.linspace(0, len(rows) - 1, 4).astype(int))]
        data.append(rows)
        known += [languages.index(y)] * len(rows)
    model = ByteNetwork(languages, seed)
    model.train(np.concatenate(data), np.array(known), seed=seed)
    return model


def identify_language(df: DataFrame, model: ByteNetwork | None, text: str = "text", to: str = "language") -> DataFrame:
    """Add a struct column: ``lang`` and ``score`` (0 to 1). Without a model every text is ``und``."""
    if model is None:
        return df.withColumn(to, F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))
    named = model_column(df.sparkSession, model, "identify", "lang string, score double")
    return df.withColumn(to, named(F.col(text)))
