"""Toxicity scores from a weighted finite-state grammar of clauses.

Offensive word stems are learned from labelled texts. Words then fall into
classes (insult, threat, target, negation, reporting verb), and small
transducers read a clause word by word: one for who is addressed, one for
negation, one for reported speech. Composed, they form one machine that gives
every insult or threat of a clause a factor: more when someone is addressed,
less when it is denied or only reported. In scripts without spaces a word may
begin at any character. A text is judged by how far the weight
of its matched clauses passes what chance explains at its length, turned into a
probability by a logistic curve fitted to the labels.

Defined results: null and empty texts score like texts without any match,
texts of any length are read whole, and equal texts get equal scores.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter, defaultdict
from zlib import crc32

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.texts import UNSPACED, model_column

# Word classes in English, German, Spanish and French.
CLASSES = {
    "target": "you your yourself du dich dir ihr euch tú te ti usted ustedes tu toi vous",
    "negation": "not no never nor nicht kein keine nie nunca jamás tampoco ne pas jamais aucun",
    "report": "said says called wrote claimed sagte nannte schrieb dijo llamó escribió dit appelé écrit",
    "threat": "kill hurt destroy punish töten schlagen vernichten matar golpear destruir tuer frapper détruire",
}
THREAT_WEIGHT = 3.0
CLEAN_PER_TOXIC = 3  # in training samples: clean texts show which words are ordinary
STEM_CHARS = 20_000  # longer texts teach no stems
LANGUAGE_GROUPS = 256

# Transducers: (state, word class) -> (next state, factor for this word). What is not listed
# changes nothing. All start in state 0.
ADDRESSED = {(0, "target"): (1, 1), (1, "insult"): (1, 1.5), (0, "threat"): (0, 0.1), (1, "threat"): (1, 1.5)}
DENIED = {(0, "negation"): (2, 1), (2, "insult"): (0, 0.6), (1, "insult"): (0, 0.6), (2, "threat"): (0, 0.2),
          (1, "threat"): (0, 0.2), (2, "other"): (1, 1), (1, "other"): (0, 1)}
REPORTED = {(0, "report"): (1, 1), (1, "insult"): (1, 0.7), (1, "threat"): (1, 0.5)}

ALONE = "".join(f"{chr(a)}-{chr(b)}" for a, b in UNSPACED)
UNSPACED_WORD = 6  # characters looked at from each character of a script without spaces
WORD = re.compile(rf"(?=([{ALONE}]{{1,{UNSPACED_WORD}}}))[{ALONE}]|[^\W\d_{ALONE}]+")
CLAUSE = re.compile(r"[.!?;:\n。！？；：؟।။።]+")


def words_of(text: str) -> list[str]:
    """The words of a text; in scripts without spaces, the characters that follow each character, itself included."""
    return [m[1] or m[0] for m in WORD.finditer(text)]


def unspaced(word: str) -> bool:
    return any(a <= ord(word[0]) <= b for a, b in UNSPACED)


def compose(*machines: dict) -> dict:
    """One transducer that runs several side by side: states pair up, factors multiply."""
    kinds = {"other", "insult", *CLASSES}
    out, open_states = {}, [(0,) * len(machines)]
    while open_states:
        state = open_states.pop()
        for kind in kinds:
            steps = [m.get((s, kind), (s, 1)) for m, s in zip(machines, state)]
            to = tuple(s for s, _ in steps)
            out[state, kind] = to, math.prod(f for _, f in steps)
            if (to, "other") not in out and to not in open_states and to != state:
                open_states.append(to)
    return out


def learn_stems(bad: list[tuple[object, set[str]]], good: list[tuple[object, set[str]]], least: int = 4,
                ratio: float = 20.0, error: float = 0.05) -> dict[str, float]:
    """Stems that mark texts as toxic, with their log odds, from (language, words) of both kinds of text.

    Near copies among the texts count once. A prefix counts if it stands in
    ``least`` toxic texts, is ``ratio`` times as frequent in them as the toxic
    shares of its languages explain, and if chance would give even one such
    prefix with a probability of at most ``error``. So a language needs only a
    few toxic texts, however many the others have, and its ordinary words do
    not count as marks. From the shortest such prefix the search goes on to
    longer ones as long as few letters can follow; where many can, a stem ends
    and endings begin. Stems have three letters or more, or two characters of a
    script without spaces.
    """
    def prefixes(words: set[str]) -> set[str]:
        return {w[:k] for w in words for k in range(2 if unspaced(w) else 3, min(len(w), 16) + 1)}

    # Near copies mostly agree in the two words of smallest checksum.
    bad, good = ([*{tuple(sorted(w, key=lambda x: crc32(x.encode()))[:2]): (k, w) for k, w in texts}.values()]
                 for texts in (bad, good))
    in_bad = Counter(p for _, words in bad for p in prefixes(words))
    in_bad = {p: n for p, n in in_bad.items() if n >= least}
    toxic, texts = Counter(k for k, _ in bad), Counter(k for k, _ in bad + good)
    in_all, expected = Counter(), defaultdict(float)
    for k, words in bad + good:
        for p in prefixes(words) & in_bad.keys():
            in_all[p] += 1
            expected[p] += toxic[k] / texts[k]
    odds = {}
    for p, n in in_bad.items():
        rest, e = in_all[p] - n, expected[p]
        if n > e + 1e-6:
            surprise = n * math.log(n / e) + (rest * math.log(rest / (in_all[p] - e)) if rest else 0.0)
            if surprise >= math.log(len(in_bad) / error):
                odds[p] = math.log((n + 0.5) / (rest + 0.5) * (in_all[p] - e) / e)
    marks = {p for p, x in odds.items() if x >= math.log(ratio)}
    longer = defaultdict(list)
    for p in marks:
        longer[p[:-1]].append(p)
    stems, open_prefixes = {}, [p for p in marks if p[:-1] not in marks]
    while open_prefixes:
        p = open_prefixes.pop()
        follow = longer[p]
        if 0 < len(follow) <= 3 and sum(in_bad[x] for x in follow) >= 0.9 * in_bad[p]:
            open_prefixes += follow
        else:
            stems[p] = odds[p]
    return stems


class ClauseGrammar:
    """The composed machine, its lexicon and the curve that turns clause scores into probabilities."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.kinds = {w: kind for kind, words in CLASSES.items() for w in words.split()}
        self.machine = compose(ADDRESSED, DENIED, REPORTED)
        self.curve = np.array([-4.0, 1.0])
        self.chance = 0.001  # clause weight per character that does not count
        self._index()

    def _index(self) -> None:
        self.finder = ahocorasick.Automaton()
        for word in [*self.stems, *CLASSES["threat"].split()]:
            # how far back the word before must have ended; without spaces, anywhere
            self.finder.add_word(word, sys.maxsize if unspaced(word) else len(word))
        self.finder.make_automaton()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "finder"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._index()

    def clause(self, words: list[str]) -> float:
        """Weight of the insults and threats in one clause."""
        state, total = (0, 0, 0), 0.0
        for word in words:
            kind, weight = self.kinds.get(word, "other"), THREAT_WEIGHT
            if stem := next((word[:k] for k in range(2, len(word) + 1) if word[:k] in self.stems), None):
                kind, weight = "insult", self.stems[stem]
            state, factor = self.machine[state, kind]
            total += weight * factor if kind in ("insult", "threat") else 0.0
        return total

    def matches(self, text: str | None) -> list[tuple[str, float]]:
        """The clauses of a text that hold an insult or threat, with their weights."""
        low = (text or "").lower()
        if not any(end < n or not low[end - n].isalpha() for end, n in self.finder.iter(low)):
            return []
        scored = ((c.strip(), self.clause(words_of(c))) for c in CLAUSE.split(low))
        return [(c, w) for c, w in scored if w > 0]

    def measure(self, texts: list[str | None]) -> tuple[list[float], list[int], list[int]]:
        """Summed clause weight of each text, its number of matched clauses and its length."""
        found = [self.matches(t) for t in texts]
        return [sum(w for _, w in m) for m in found], [len(m) for m in found], [len(t or "") for t in texts]

    def surplus(self, weights: list[float], chars: list[int]) -> np.ndarray:
        """How far the root of the clause weight passes that of chance hits in a text of this length."""
        return np.maximum(0, np.sqrt(weights) - np.sqrt(self.chance * np.array(chars, float)))

    def fit(self, weights: list[float], chars: list[int], labels: list[int], rounds: int = 30) -> None:
        """Logistic curve over the surplus, by Newton steps with a small penalty; both labels weigh the same.

        The weight per character that passes as chance lies midway, in
        proportion, between those of clean and of toxic texts.
        """
        w, n, y = (np.array(v, float) for v in (weights, chars, labels))
        clean, toxic = ((w[y == k].sum() + THREAT_WEIGHT) / (n[y == k].sum() + 1) for k in (0, 1))
        self.chance = math.sqrt(clean * toxic)
        x, b = np.column_stack([np.ones(len(y)), self.surplus(w, n)]), np.zeros(2)
        even = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-x @ b))
            b += np.linalg.solve((x.T * (even * p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (even * (y - p)) - 0.1 * b)
        self.curve = b

    def judge(self, texts: list[str | None]) -> tuple[list[float], list[int]]:
        """Probability that a text is toxic, and how many of its clauses matched."""
        weights, clauses, chars = self.measure(texts)
        return (1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * self.surplus(weights, chars))))).tolist(), clauses


def even_shares(sizes: dict[int, int], total: int) -> dict[int, float]:
    """The share to take of each group for ``total`` rows: small groups whole, the others in equal numbers."""
    shares, left = {}, float(total)
    for i, (group, n) in enumerate(sorted(sizes.items(), key=lambda x: x[1])):
        take = min(n, left / (len(sizes) - i))
        shares[group], left = take / n, left - take
    return shares


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, language: str,
                   per_class: int, seed: int) -> DataFrame | None:
    """About ``per_class`` toxic and ``CLEAN_PER_TOXIC`` times as many clean texts: (_text, _toxic, _group).

    Languages (groups of them, where there are very many) take part in equal
    numbers as far as they have labels, so rare ones are covered. Only keys and
    groups are shuffled; the chosen keys are broadcast. None if a label is missing.
    """
    group = F.pmod(F.xxhash64(language), F.lit(LANGUAGE_GROUPS)) if language in docs.columns else F.lit(0)
    known = (labels.select(F.col(key).alias("_key"), (F.col(label) > 0).cast("int").alias("_toxic")).dropna()
             .groupBy("_key").agg(F.max("_toxic").alias("_toxic"))
             .join(docs.filter(F.col(text).isNotNull()).select(F.col(key).alias("_key"), group.alias("_group")), "_key"))
    sizes = {0: {}, 1: {}}
    for r in known.groupBy("_toxic", "_group").agg(F.count("*").alias("n")).collect():
        sizes[r["_toxic"]][r["_group"]] = r["n"]
    if not sizes[0] or not sizes[1]:
        return None
    shares = {2 * g + toxic: x for toxic, total in ((0, CLEAN_PER_TOXIC * per_class), (1, per_class))
              for g, x in even_shares(sizes[toxic], total).items()}
    draw = F.pmod(F.xxhash64("_key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    chosen = known.filter(draw < share[(2 * F.col("_group") + F.col("_toxic")).cast("int")]).distinct()
    return (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).dropna()
            .join(F.broadcast(chosen), "_key").select("_text", "_toxic", "_group"))


def train_toxicity_grammar(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                           label: str = "toxic", per_class: int = 1500, seed: int = 0,
                           language: str = "lang") -> ClauseGrammar:
    """Learn stems and the curve from a sample of labelled texts that covers all languages.

    ``language`` names a column of ``docs``; without it all texts count as one
    language. The curve is fitted to texts of any length, of which only the
    measures reach the driver. Without labelled rows of both kinds the grammar
    knows threats only.
    """
    sample = labelled_texts(docs, labels, key, text, label, language, per_class, seed)
    if sample is None:
        return ClauseGrammar({})
    sets = {1: [], 0: []}
    for r in sorted(sample.filter(F.length("_text") <= STEM_CHARS).collect()):
        sets[r["_toxic"]].append((r["_group"], set(words_of(r["_text"].lower()))))
    model = ClauseGrammar(learn_stems(sets[1], sets[0]))
    measure = model_column(docs.sparkSession, model, "measure", "weight double, clauses int, chars long")
    rows = sorted(sample.select(measure("_text").alias("m"), "_toxic").select("m.weight", "m.chars", "_toxic").collect())
    if len({r["_toxic"] for r in rows}) == 2:
        model.fit(*zip(*rows))
    return model


def score_toxicity(df: DataFrame, model: ClauseGrammar, text: str = "text", to: str = "toxicity") -> DataFrame:
    """Add a struct column: ``score`` (0 to 1) and ``clauses``, the number of clauses that matched."""
    judge = model_column(df.sparkSession, model, "judge", "score double, clauses int")
    return df.withColumn(to, judge(F.col(text)))
