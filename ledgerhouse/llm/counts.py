"""Exact token counts at every prefix of a text, for byte-level pair-merge tokenizers.

The encoding of a prefix ends in exactly one token, and what comes before it
is again the encoding of a shorter prefix. So one pass over a word settles all
its prefixes: the token that ends at a byte is the longest one whose start is
the end of a prefix and that keeps apart from that prefix's last token when the
two are merged on their own. Running totals over words extend the table to the
whole text. Truncation ("how many tokens are the first k characters") and budget
questions ("how much fits into 512 tokens") are then look-ups.

Defined results: null counts as an empty text (0 tokens), texts of any length
are counted whole, and special tokens written inside a text count as one token
each, as the tokenizer file asks.
"""

from __future__ import annotations

import json
import os
from itertools import accumulate

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.texts import model_column

# How byte-level tokenizers cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_WORDS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter:
    """Counts tokens at every prefix, from the content of a tokenizer's JSON file."""

    def __init__(self, spec: str):
        self.spec = spec
        self._load()

    def __getstate__(self):
        return self.spec

    def __setstate__(self, spec):
        self.spec = spec
        self._load()

    def _load(self) -> None:
        spec = json.loads(self.spec)
        cut, model = spec["pre_tokenizer"], spec["model"]
        if (spec["normalizer"] or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or model["type"] != "BPE"
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
            raise ValueError("only plain byte-level pair-merge tokenizers are supported")
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        special = [t["content"] for t in spec["added_tokens"]]
        self.tokens = {raw(t) for t in model["vocab"] if t not in special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        self.longest = max(map(len, self.tokens))
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.words = regex.compile(WORDS)
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.totals: dict[str, int] = {}

    def _merge(self, data: bytes) -> list[bytes]:
        """Tokens of a short byte string, by merging the pair of lowest rank until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, 1 << 30), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, last: bytes, token: bytes) -> bool:
        """Whether ``token`` can come right after ``last`` in an encoding (or first, after nothing)."""
        key = last, token
        if (known := self.apart.get(key)) is None:
            if len(self.apart) > 2 * KNOWN_WORDS:
                self.apart.clear()
            known = self.apart[key] = self._merge(last + token) == ([last, token] if last else [token])
        return known

    def word_prefixes(self, word: str) -> list[int]:
        """Token counts of the first 0, 1, 2, ... bytes of one word."""
        data = word.encode("utf-8", "replace")
        tokens, apart = self.tokens, self.apart
        last, count = [b""], [0]
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in tokens and (apart.get((last[start], token)) or self._follows(last[start], token)):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        return count

    def _total(self, word: str) -> int:
        total = self.word_prefixes(word)[-1]
        if len(self.totals) < KNOWN_WORDS:
            self.totals[word] = total
        return total

    def _table(self, text: str) -> tuple[list[str], list[int], list[bool]]:
        """Words, the token count before each of them (and at the end), and which ones are special."""
        words, fixed, at = [], set(), 0
        for m in self.special.finditer(text):
            words += self.words.findall(text[at:m.start()])
            fixed.add(len(words))
            words.append(m[0])
            at = m.end()
        words += self.words.findall(text[at:] if at else text)
        known = self.totals.get
        counts = [known(w) or self._total(w) for w in words]
        for i in fixed:
            counts[i] = 1
        return words, [0, *accumulate(counts)], fixed

    def _inside(self, words: list[str], before: list[int], fixed: set[int], i: int) -> list[int]:
        """Token counts of the text's prefixes that end after 1, 2, ... characters of word ``i``."""
        word = words[i]
        ends = list(accumulate(len(c.encode("utf-8", "replace")) for c in word))
        table = self.word_prefixes(word)
        out = [before[i] + table[e] for e in ends]
        if i in fixed or word[0] == "'":  # cut short, these fall into other words, or join the one before
            lead = words[i - 1] if i in fixed and i and i - 1 not in fixed else ""
            start = before[i - 1] if lead else before[i]
            out = [start + sum(map(self._total, self.words.findall(lead + word[:k]))) for k in range(1, len(word))]
            out.append(before[i + 1])
        elif i and i - 1 not in fixed and word[0].isspace() and words[i - 1].isspace():
            # A text that ends in white space keeps it together, also what would lead the next word.
            out[0] = before[i - 1] + self._total(words[i - 1] + word[0])
        return out

    def every_prefix(self, text: str | None) -> list[int]:
        """Exact token counts of the first 0, 1, 2, ... characters."""
        words, before, fixed = self._table(text or "")
        return [0, *(n for i in range(len(words)) for n in self._inside(words, before, fixed, i))]

    def fit(self, text: str | None, budget: int) -> tuple[int, int]:
        """The token count of a text, and the characters of its longest prefix within a budget."""
        words, before, fixed = self._table(text or "")
        if before[-1] <= budget:
            return before[-1], len(text or "")
        i = int(np.searchsorted(before, budget, "right")) - 1
        inside = [k for k, n in enumerate(self._inside(words, before, fixed, i), 1) if n <= budget]
        return before[-1], sum(map(len, words[:i])) + max(inside, default=0)


class Budget:
    """``PrefixCounter.fit`` for a fixed budget, over a batch of texts."""

    def __init__(self, counter: PrefixCounter, budget: int):
        self.counter, self.budget = counter, budget

    def fit(self, texts: list[str | None]) -> tuple[list[int], list[int]]:
        return tuple(zip(*(self.counter.fit(t, self.budget) for t in texts))) if texts else ([], [])

    def prefixes(self, texts: list[str | None]) -> tuple[list[list[int]]]:
        return ([self.counter.every_prefix(t) for t in texts],)


def load_counter(path: str | None = None) -> PrefixCounter:
    """The counter of a tokenizer file; by default the 50k one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return PrefixCounter(f.read())


def count_tokens(df: DataFrame, counter: PrefixCounter, budget: int, text: str = "text",
                 to: str = "tokens") -> DataFrame:
    """Add a struct column: ``n_tokens``, and ``fit_chars``, the longest prefix within the budget."""
    fit = model_column(df.sparkSession, Budget(counter, budget), "fit", "n_tokens long, fit_chars long")
    return df.withColumn(to, fit(F.col(text)))


def prefix_counts(df: DataFrame, counter: PrefixCounter, text: str = "text", to: str = "counts") -> DataFrame:
    """Add the token count of every prefix, as an array over its length in characters (from 0)."""
    every = model_column(df.sparkSession, Budget(counter, 0), "prefixes", "counts array<int>")
    return df.withColumn(to, every(F.col(text))["counts"])
