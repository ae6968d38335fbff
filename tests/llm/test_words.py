"""Spelling groups, text likelihoods and resampling against plain versions on small rows."""

import hashlib
import itertools
import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhouse.llm import lattice, queries, resampling, spelling


def one_edit(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def spelt(counts):
    """What grouping should return, by comparing every word with every other."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w
    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


@pytest.mark.parametrize("largest", [20_000, 5])  # with 5, nearly every range is halved again
def test_spelling_groups_equal_comparing_all_pairs(spark, monkeypatch, largest):
    monkeypatch.setattr(spelling, "LARGEST_RANGE", largest)
    r = random.Random(largest)
    words = {"".join(r.choices("abß", k=r.randint(3, 8))): r.choice([2, 3, 25, 30, 400]) for _ in range(400)}
    words |= {"x" * 3000: 2, "x" * 3001: 40, "naïveté": 3, "naivete": 50, "😀aaaa": 2, "😀aaab": 20}
    rows = spark.createDataFrame([*words.items(), (None, 5)], "w string, n int").selectExpr("w", "explode(sequence(1, n)) AS word")
    found = spelling.group_spellings(rows, "w", least_letters=3)
    assert sorted(map(tuple, found.collect()), key=lambda t: t[0]) == spelt(words)


def test_spelling_groups_of_odd_tables(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling.group_spellings(empty).count() == 0
    once = spark.createDataFrame([("letters",), ("letters",), ("letter",), ("lettersx",)], "word string")
    assert [tuple(r) for r in spelling.group_spellings(once).collect()] == [("letters", None, "letters", 2, 0, None)]


def test_letter_runs(spark):
    rows = spark.createDataFrame([("Élan VITAL, o'Ålesund_x 12",), (None,), ("",)], "t string")
    runs = [r[0] for r in rows.select(spelling.letter_runs(F.col("t"), 2)).collect()]
    assert runs == [["Élan", "vital", "Ålesund"], None, []]


# ---------------------------------------------------------------- likelihood

def spellings(word, pieces):
    """Likelihood of a word by writing out all rows of pieces."""
    if not word:
        return 1.0
    return sum(p * spellings(word[len(k):], pieces) for k, p in pieces.items() if word.startswith(k))


def test_the_lattice_sums_over_all_spellings():
    model = lattice.PieceLattice([b"a", b"ab", b"ba", b"aba", b" a"])
    r = np.random.default_rng(1)
    share = r.dirichlet(np.ones(len(model.pieces)))
    model = lattice.PieceLattice(model.pieces, np.log(share))
    pieces = dict(zip(model.pieces, share))
    words = [b"", b"a", b" abab", b"ababaabbaaba", b"\xc3\xa9", b"b" * 40]
    assert np.allclose(np.exp(model.score(words)), [spellings(w, pieces) for w in words])


def test_expected_pieces_come_from_all_spellings():
    model = lattice.PieceLattice([b"a", b"ab", b"b"])
    pieces, place = dict(zip(model.pieces, np.exp(model.weights))), model.pieces.index
    both, whole = pieces[b"a"] * pieces[b"b"], pieces[b"ab"]
    times = model.expected([b"ab", b"b"])
    assert np.isclose(times[place(b"ab")], whole / (both + whole))
    assert np.isclose(times[place(b"b")], 1 + both / (both + whole)) and np.isclose(times.sum(), 2 + both / (both + whole))


def test_likelihoods_of_texts(spark, make_docs):
    texts = ["the cat sat", "The cat\tran ", "le chat", None, "", "the cat sat", "the " * 3000]
    docs = make_docs(texts).withColumn("score", F.lit("a clashing name"))
    learned = docs.filter("doc_id < 6").withColumn("lang", F.when(F.col("doc_id") == 2, "fr").when(F.col("doc_id") != 3, "en"))
    model = lattice.train_text_model(learned, [b" the", b"at", b" c"], group="lang")
    counts = Counter(w for t in texts[:6] for w in lattice.words_of(t))
    new = docs.unionByName(make_docs([(7, "the unseen cat"), (7, "le chat"), (None, "chat")]).withColumn("score", F.lit("")))
    rows = lattice.score_texts(new, model).collect()
    assert model.total == sum(counts.values()) and len(rows) == 10
    by_text = dict(zip([*texts, "the unseen cat", "le chat", "chat"], sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.n_tokens == 3))))
    for text, row in by_text.items():
        words = lattice.words_of(text)
        assert row.n_tokens == len(words) and row.n_known == sum(counts[w] > 0 for w in words)
        base = sum(math.log10((counts[w] + 0.1) / (model.total + 0.1 * (len(counts) + 1))) for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
    assert by_text[None].score == by_text[""].score
    # the groups tell the languages apart: a text of one language is likelier than a mixed one of the same words
    mixed = {r.doc_id: r.score for r in lattice.score_texts(make_docs(["the cat", "le chat", "the chat", "le cat"]), model).collect()}
    assert mixed[0] + mixed[1] > mixed[2] + mixed[3]


def test_likelihoods_of_all_texts_sum_to_at_most_one(spark, make_docs):
    model = lattice.train_text_model(make_docs(["a b", "b", "a a c"]), [])
    texts = [" ".join(w) for n in range(5) for w in itertools.product("abcd", repeat=n)]
    total = sum(10 ** r.score for r in lattice.score_texts(make_docs(texts), model).collect())
    assert 0.3 < total <= 1


def test_likelihoods_without_training_texts(spark, make_docs):
    model = lattice.train_text_model(make_docs(["a"]).limit(0), [b"ab"], group="lang")
    first, second = lattice.score_texts(make_docs(["ab", "ab ab"]), model).orderBy("doc_id").collect()
    assert second.score < first.score < 0 and first.n_known == 0
    assert lattice.score_texts(make_docs(["a"]).limit(0), model).count() == 0


def test_documents_are_scored_by_what_other_folds_hold(spark, sf001):
    rows = queries.document_likelihoods(spark, sf001).toPandas()
    assert (rows.held_out == [crc32(str(i).encode()) % 10 == 0 for i in rows.doc_id]).all()
    known = rows[rows.n_known == rows.n_tokens]
    assert known.score.sum() > known.base_score.sum()  # better than plain counts where no spelling is needed
    assert rows.train_tokens.nunique() == 1 and (rows.score < 0).all()


# ---------------------------------------------------------------- resampling

def ngrams(text):
    words = "".join(c if c.isdigit() or "a" <= c <= "z" or c > "\x7f" else " " for c in "".join(
        c.lower() if c < "\x80" else c for c in text or "")).split()
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def drawn(docs, target, percent, least):
    """What resampling should return, from the features of each whole text."""
    found, source = [ngrams(t) for _, t in docs], Counter()
    for _, f in found:
        source.update(f)
    wanted = Counter(k for t in target for k in ngrams(t)[1])
    a, b = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda k: math.floor(1000 * math.log((wanted[k] + 1) * a / ((source[k] + 1) * b)))
    rows = []
    for (i, _), (n, f) in zip(docs, found):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, n >= least])
    fit = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(fit[:percent * len(fit) // 100], 1):
        r[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def test_resampling_equals_whole_text_features(spark, make_docs, monkeypatch):
    monkeypatch.setattr(resampling, "AT_ONCE", 40)  # long lines are counted in several parts
    r = random.Random(3)
    bits = ["a", "B", "cé", "12", "\n", "\n\n", " ", "-", "x\ny", "_", "the same line of text\n"]
    texts = ["".join(b + r.choice([" ", " ", ""]) for b in r.choices(bits, k=r.randint(0, 60))) for _ in range(150)]
    docs = list(enumerate([*texts, None, "", "word " * 500, texts[0], texts[0]]))
    target = ["a b cé", "12 the same line", None, "a\nb 12"]
    got = resampling.resample(make_docs(docs).withColumn("rank", F.lit(1)), make_docs(target), percent=30, least_words=5)
    assert sorted(map(tuple, got.collect())) == drawn(docs, target, 30, 5)


def test_resampling_odd_tables(spark, make_docs):
    docs = make_docs([(None, "one two three"), (1, "one two"), (1, "one two"), (2, "one two")])
    rows = resampling.resample(docs, make_docs(["two"]), percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4]
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).count() == 4
