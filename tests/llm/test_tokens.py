"""Piece encoding and prefix counts against the tokenizer libraries themselves."""

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerhouse.llm import counts, pieces

ODD = ["", " ", "   ", "▁", " ▁ a", "\n\n", "a\0b", "é ß 中文 😀", "</s><s>", "don't  you'll 'r", "x" * 3000, "<|endoftext|>",
       "a.<|endoftext|> b", "\t tab", " non breaking"]
BITS = ["a", "b", " ", "  ", "'", "re", "'ll", "\n", "é", "中", "😀", "the ", "<|endoftext|>", "<|", "▁", "12", "!!", "ation"]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(1)
    return ODD + ["".join(r.choices(BITS, k=r.randint(0, 14))) for _ in range(1500)]


def test_pieces_equal_the_library_and_spans_cover_the_text(folder, texts):
    codec = pieces.load_codec()
    library = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    for text in texts:
        ids, starts, stops = codec.encode_one(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert codec.decode_one(ids) == library.decode(ids.tolist())
        assert starts[0] == 0 and stops[-1] == len(text.encode()) and (starts[1:] == stops[:-1]).all()


def test_a_piece_spans_the_bytes_it_stands_for(folder):
    ids, starts, stops = pieces.load_codec().encode_one("The größte house")
    names = pieces.load_codec().library.id_to_piece(ids.tolist())
    data = "The größte house".encode()
    for name, a, b in zip(names, starts, stops):
        if name[0] != "<":
            assert data[a:b].decode().strip() == name.replace("▁", "")


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_character_maps_are_applied_like_the_library_does(rule, squeeze):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=True, remove_extra_whitespaces=squeeze, escape_whitespaces=False)
    own, r = pieces.Normalizer(library.serialized_normalizer_spec()), random.Random(2)
    for _ in range(800):
        text = "".join(r.choices(["a", " ", "  ", "ｶﾞ", "ﬁ", "①", "Å", "㍿", "　", "B", "é", "\n"], k=r.randint(0, 9)))
        normal, source = own(text)
        assert normal.decode() == library.normalize(text)
        assert len(source) == len(normal) + 1 and (source[1:] >= source[:-1]).all()


def test_encoding_and_decoding_columns(spark, folder, make_docs):
    codec = pieces.load_codec()
    docs = make_docs([None, "", "two words", "two words"]).withColumnRenamed("lang", "ids")  # a clashing name
    rows = pieces.decode(pieces.encode(docs, codec), codec, "pieces.ids", "back").orderBy("doc_id").collect()
    assert [r.back for r in rows] == ["", "", "two words", "two words"]
    assert rows[0].pieces == rows[1].pieces and rows[0].pieces.ids == [1, 2] and rows[2].pieces == rows[3].pieces
    assert pieces.encode(docs.limit(0), codec).count() == 0


def test_counts_at_every_prefix_equal_fresh_encodings(folder, texts):
    counter, library = counts.load_counter(), Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for text in texts:
        if len(text) < 100:
            fresh = [count(text[:k]) for k in range(len(text) + 1)]
            assert counter.every_prefix(text) == fresh, text
            for budget in (0, 1, 3):
                assert counter.fit(text, budget) == (fresh[-1], max(k for k, n in enumerate(fresh) if n <= budget))
        else:
            assert counter.fit(text, 0)[0] == count(text)


def test_count_columns(spark, folder, make_docs):
    counter = counts.load_counter()
    rows = counts.count_tokens(make_docs([None, "", "one two three four"]), counter, 2).orderBy("doc_id").collect()
    assert [tuple(r.tokens) for r in rows] == [(0, 0), (0, 0), (4, 7)]
    every = counts.prefix_counts(make_docs(["ab c"]), counter).first().counts
    assert len(every) == 5 and every[0] == 0


def test_other_tokenizer_kinds_are_refused(folder):
    with pytest.raises(ValueError):
        counts.load_counter(f"{folder}/word_bpe_49k.json")
