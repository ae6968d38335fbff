"""The queries over whole tables: their result columns against plain versions of the same rules."""

import hashlib
import os
import random
import re
import zlib

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerhouse.llm import queries
from ledgerhouse.session import new_run_dir

VOICES = {"aa": "ka lo mi ra su ten".split(), "bb": "sch ung ver zw ich ß".split()}


def fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


@pytest.fixture(scope="module")
def documents():
    """Made-up texts in two invented languages; ``grobl...`` marks toxic ones, shouted repeats poor ones."""
    r, rows = random.Random(5), []
    for i in range(600):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(r.choices(VOICES[lang], k=r.randint(1, 3))) for _ in range(r.randint(20, 90))]
        if i % 5 == 0:
            words[3] = "grobl" + r.choice(["a", "en", "is"])
        text = " ".join(words)
        rows.append((i, text.upper().replace(" ", "!! ") if i % 3 == 0 else text, lang, int(i % 5 == 0), int(i % 3 != 0)))
    odd = [None, "", "12 !?", "<|endoftext|> é 中文 😀", "word " * 3000]
    return rows + [(600 + i, t, None, None, None) for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def root(spark, documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = new_run_dir(spark, "llm-queries")
    rows = spark.createDataFrame(documents, "doc_id long, text string, lang string, toxic int, quality int").repartition(3)
    rows.select("doc_id", "text", "lang").write.parquet(f"{folder}/documents.parquet")
    rows.filter("toxic IS NOT NULL").select("doc_id", "toxic", "quality").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(df, documents):
    """Result rows by document; every document has exactly one."""
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == [d[0] for d in documents]
    return {r.doc_id: r for r in rows}


def test_piece_digests_equal_the_library(spark, root, documents):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    got = by_id(queries.encoded_documents(spark, root), documents)
    for key, text, *_ in documents:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert got[key].n_tokens == len(ids)
        assert got[key].ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert got[key].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_token_counts_equal_the_library(spark, root, documents):
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    got = by_id(queries.document_token_counts(spark, root), documents)
    for key, text, *_ in documents:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[key].n_bytes, got[key].n_tokens, got[key].over_limit) == (len((text or "").encode()), n, n > 512)


def test_edited_texts_and_equal_fingerprints(spark, root, documents):
    got = by_id(queries.document_fingerprints(spark, root), documents)
    for (key, text, *_), (_, after, *_) in zip(documents, documents[1:] + documents[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = got[key]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint == row.edited_fingerprint) or text != edited
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert got[600].fingerprint == got[601].fingerprint and got[600].near_next == 1


def test_languages_of_held_out_documents(spark, root, documents):
    got, right = by_id(queries.document_languages(spark, root), documents), []
    for key, text, lang, *_ in documents:
        row = got[key]
        assert row.held_out == (fold(key, 3) == 1) and 0 <= row.score <= 1 and row.lang_pred in {"aa", "bb", "und"}
        assert (row.lang_pred == "und") == (not re.search(r"[^\W\d_]", text or ""))
        if row.held_out and lang:
            right.append(row.lang_pred == lang)
    assert sum(right) >= 0.95 * len(right)


@pytest.mark.parametrize("query, folds, held, limit, label", [
    (queries.document_toxicity, 5, 0, 0.5, 3), (queries.document_quality, 4, 2, 0.7, 4)])
def test_scores_of_held_out_documents(spark, root, documents, query, folds, held, limit, label):
    got, right = by_id(query(spark, root), documents), []
    for d in documents:
        row = got[d[0]]
        assert row.held_out == (fold(d[0], folds) == held) and 0 <= row.score <= 1
        assert row.predicted == int(row.score >= limit)
        if row.held_out and d[label] is not None:
            right.append(row.predicted == d[label])
    assert sum(right) >= 0.9 * len(right)
    assert got[600].score == got[601].score
