"""Similarity, search, fingerprints, URL rules and mixing against brute-force versions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerhouse.llm import fingerprints, mixing, search, similar, urls


def grams(text):
    w = "".join(f" {c} " if "\u3040" <= c <= "\u9fff" else c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_classes(rows, threshold=0.8):
    """Smallest id over links and number of links, by comparing all pairs."""
    sets = [grams(t) for _, t in rows]
    linked = [[j for j in range(len(rows)) if i != j and sets[i] and sets[j]
               and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])] for i in range(len(rows))]
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            for j in linked[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out.append((rows[i][0], min(rows[j][0] for j in seen), len(linked[i])))
    return sorted(out)


@pytest.mark.parametrize("block", [256, 96, 7])
def test_near_duplicates_equal_brute_force(make_docs, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK", block)  # small blocks make groups span several tiles
    r, rows = random.Random(4), []
    for _ in range(12):
        base = [f"w{r.randint(0, 5000)}" for _ in range(r.randint(30, 200))]
        for _ in range(r.choice([1, 2, 25])):
            text = list(base)
            for _ in range(r.randint(0, 3)):
                text[r.randrange(len(text))] = f"x{r.randint(0, 10 ** 6)}"
            rows.append(" ".join(text))
    rows += [rows[0].upper() + "!", rows[0], None, "", " . ", "one two", "One, two", "one", "long " * 30_000]
    rows = [*enumerate(rows)]
    got = sorted(map(tuple, similar.near_duplicates(make_docs(rows)).collect()))
    assert got == brute_classes(rows)


def test_marks_beyond_ascii_separate_words(make_docs):
    """Copies that differ only in no-break spaces, quotes and dashes are linked, and so are edited Chinese texts."""
    r = random.Random(10)
    plain = [f"été{r.randint(0, 5000)}" for _ in range(120)]
    marked = [w + ("\u00a0»" if i % 12 == 0 else "\u2014" if i % 12 == 6 else " ") for i, w in enumerate(plain)]
    signs = [chr(r.randint(0x4E00, 0x9FFF)) for _ in range(400)]
    edited = [*signs[:200], "\uff0c", *signs[200:390], *signs[:10]]
    rows = [*enumerate([" ".join(plain), "\u201c" + "".join(marked), "".join(signs),
                        "".join(edited), "été", "ete"])]
    got = sorted(map(tuple, similar.near_duplicates(make_docs(rows)).collect()))
    assert got == brute_classes(rows) == [(0, 0, 1), (1, 0, 1), (2, 2, 1), (3, 2, 1), (4, 4, 0), (5, 5, 0)]


def test_near_duplicates_of_odd_tables(make_docs):
    assert similar.near_duplicates(make_docs([(0, "x")]).limit(0)).count() == 0
    rows = similar.near_duplicates(make_docs([(5, "same text"), (5, "same text"), (None, "other words")])).collect()
    assert sorted(map(tuple, rows), key=str) == [(5, 5, 1), (5, 5, 1), (None, None, 0)]


def test_prefixes_shorten_until_the_recall_is_met():
    assert similar.prefix_length(0.95, 0.99) == similar.DEPTH
    length = similar.prefix_length(0.8, 0.99)
    assert 1 - (1 - 0.8 ** length) ** similar.TREES >= 0.99 > 1 - (1 - 0.8 ** (length + 1)) ** similar.TREES


@pytest.mark.parametrize("spread", [1.0, 1e4])
def test_top_products_equal_brute_force(spark, spread):
    r = random.Random(5)
    vectors = {i: [r.gauss(0, spread) * (3 if k < 4 else 0.2) for k in range(40)] for i in range(300)}
    vectors[7] = vectors[8] = vectors[9]  # ties
    rows = [*vectors.items(), (400, None), (401, [1.0, None]), (402, [float("nan")]), (403, [float("inf")]), (None, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.select("vec_id", search.whole_steps(F.col("embedding")).alias("vector"), F.lit(1).alias("score"))
    got = search.top_products(df, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect()
    steps = {i: [int(x * 64 // 1) for x in v] for i, v in vectors.items()}
    want = []
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(steps[q], v)), i) for i, v in steps.items() if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert [tuple(x) for x in got] == want


def test_top_products_of_few_or_no_rows(spark):
    rows = spark.createDataFrame([(0, [1]), (1, [2]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(x) for x in search.top_products(rows, F.col("vec_id") == 0, 20).collect()] == [(0, 1, 1, 2)]
    assert search.top_products(rows.limit(0), F.col("vec_id") == 0, 20).count() == 0


def test_following_rows_cross_the_ranges(spark, make_docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET_ROWS", 10)
    ids = random.Random(6).sample(range(10 ** 9), 200)
    docs = make_docs([(i, f"t{i}") for i in ids])
    got = {r.doc_id: r.after for r in fingerprints.with_following(docs, "doc_id", "text", "after").collect()}
    order = sorted(ids)
    assert got == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}
    odd = fingerprints.with_following(make_docs([(2, "b"), (2, "a"), (None, "n"), (3, None)]), "doc_id", "text", "after")
    assert {(r.text, r.after) for r in odd.collect()} == {("n", "a"), ("a", "b"), ("b", None), (None, "n")}
    assert fingerprints.with_following(docs.limit(0), "doc_id", "text", "after").count() == 0


def test_fingerprints_follow_likeness():
    r = random.Random(7)
    a, b = (" ".join(f"w{r.randint(0, 10 ** 6)}" for _ in range(400)) for _ in range(2))
    half = a[:len(a) // 2] + b[:len(b) // 2]
    same, near, far = (fingerprints.likeness(*map(fingerprints.fingerprint, p)) for p in ((a, a), (a, half), (a, b)))
    assert same == 1 and 0.3 < near < 0.9 and far < 0.25
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") == fingerprints.fingerprint("?!")


def test_search_within_a_radius_equals_brute_force(spark):
    r, rows = random.Random(8), []
    for i in range(60):
        base = r.getrandbits(256)
        for k in range(4):
            rows.append((len(rows), bytearray((base ^ sum(1 << b for b in r.sample(range(256), 3 * k))).to_bytes(32))))
    rows += [(len(rows), rows[0][1]), (None, rows[0][1]), (999, None)]
    df = spark.createDataFrame(rows, "doc_id long, fingerprint binary")
    got = {tuple(x) for x in fingerprints.within_radius(df, df.filter("doc_id % 5 = 0"), 6).collect()}
    known = [(i, int.from_bytes(b)) for i, b in rows if i is not None and b is not None]
    assert got == {(i, j, (a ^ b).bit_count()) for i, a in known if i % 5 == 0 for j, b in known
                   if i != j and (a ^ b).bit_count() <= 6}


def test_url_rules(spark):
    rules = urls.UrlFilter([("allow", "org", "/"), ("block", "Example.org", "/es/"), ("block", "com", "/de/"),
                            ("allow", "a.com", "/"), ("allow", "com", "/de/")])
    cases = {
        "https://blog.EXAMPLE.org/es/1?x": ("blog.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org": ("notexample.org", "", None, "allow"),
        "http://a.com/de/#x": ("a.com", "/de/", "a.com/", "allow") if len("a.com/") > len("com/de/") else
                              ("a.com", "/de/", "com/de/", "block"),
        "http://x.com#/de/": ("x.com", "", None, "allow"),
        "x.com/de/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "ftp://": ("", "", None, "allow"), "http://x.org?a=://y.com/de/": ("x.org", "", None, "allow"),
    }
    df = spark.createDataFrame([(k, "clash") for k in cases], "url string, host string")
    assert {r.url: tuple(r.judged) for r in urls.filter_urls(df, rules).collect()} == cases
    assert urls.filter_urls(df.limit(0), rules).count() == 0
    assert urls.UrlFilter([]).judge(["http://a.b/c"])[3] == ["allow"]


def test_equal_digests_are_told_apart_by_their_text(monkeypatch):
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda t: 7)
    rules = urls.UrlFilter([("block", "a.com", "/"), ("allow", "b.com", "/")])
    assert rules.judge(["http://a.com/x", "http://b.com/", "http://c.com/"])[2:] == (
        ["a.com/", "b.com/", None], ["block", "allow", "allow"])


def test_raked_cells_meet_all_targets(spark):
    cells = spark.createDataFrame([(a, b, n) for a, b, n in zip("xxxyyz", "pqrpqr", (900, 20, 5, 40, 60, 7))],
                                  "a string, b string, tokens long")
    targets = {"a": {"x": 0.5, "y": 0.3, "z": 0.2}, "b": {"p": 0.4, "q": 0.3, "r": 0.3}}
    frames = {k: spark.createDataFrame([*v.items()], f"{k} string, share double") for k, v in targets.items()}
    rows = mixing.rake(cells, frames).collect()
    for k, want in targets.items():
        got = Counter()
        for r in rows:
            got[r[k]] += r.share
        assert got == pytest.approx(want, abs=1e-5)


def test_mixing_draws_by_probability_and_runs_in_the_jvm(spark, make_docs):
    r = random.Random(9)
    docs = make_docs(["word " * r.randint(1, 30) for _ in range(3000)] + [None, ""])
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 10 > 0, "big").otherwise(F.lit(None)))
    even = {"source": spark.createDataFrame([("big", 0.5), ("", 0.5)], "source string, share double")}
    out = mixing.mix_documents(docs, {"source": F.col("source")}, mixing.word_count(F.col("text")), targets=even)
    drawn = {x.source: x.n for x in out.filter("mix.drawn").groupBy("source").agg(F.sum("mix.tokens").alias("n")).collect()}
    assert out.count() == 3002 and 0.8 < drawn["big"] / drawn[None] < 1.25
    assert out.filter("mix.tokens = 0 and mix.drawn").count() == 0
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()
    assert mixing.mix_documents(docs.limit(0), {"source": F.col("source")}, F.lit(1)).count() == 0


def test_a_tiny_source_does_not_thin_out_the_others(spark, make_docs):
    docs = make_docs(["word " * 50] * 2000 + ["three short words"])
    source = F.when(F.col("doc_id") == 2000, "tiny").when(F.col("doc_id") % 4 == 0, "small").otherwise("big")
    mixed = mixing.mix_documents(docs, {"source": source}, mixing.word_count(F.col("text")), power=0.5, keep=0.6)
    shares = {r.source: (r.p, r.n) for r in mixed.groupBy("mix.source").agg(
        F.avg("mix.probability").alias("p"), F.sum("mix.tokens").alias("n")).collect()}
    assert shares["tiny"][0] == 1 and shares["big"][0] < shares["small"][0] <= 1
    assert sum(p * n for p, n in shares.values()) == pytest.approx(0.6 * sum(n for _, n in shares.values()))
    whole = mixing.mix_documents(docs, {"source": source}, F.lit(5), keep=1.0)
    assert whole.filter("mix.drawn").count() == 2001


def test_words_are_counted_between_any_white_space(make_docs):
    texts = ["one two", "one\ntwo\tthree", " one  two ", "one\u00a0two", "\u4e2d\u6587 abc", "", " \n", None]
    counts = make_docs(texts).select("doc_id", mixing.word_count(F.col("text"))).orderBy("doc_id").collect()
    assert [n for _, n in counts] == [2, 3, 2, 2, 3, 0, 0, 0]


def test_near_copies_without_an_id_are_linked(spark, make_docs):
    words = [f"w{i}" for i in range(200)]
    docs = make_docs([(None, " ".join(words)), (5, " ".join(words[1:])), (6, "something else")])
    assert sorted((r.doc_id or 0, r.class_id, r.n_links) for r in similar.near_duplicates(docs).collect()) == [
        (0, 5, 1), (5, 5, 1), (6, 6, 0)]
