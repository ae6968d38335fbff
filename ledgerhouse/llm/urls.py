"""URL filtering against a sorted array of rule digests.

A rule names a host and the start of a path, and covers all subdomains. The
64-bit digests of all rules lie sorted in a memory-mapped file. For a URL, every
suffix of its host is joined with every start of its path that is as long as
some rule's; one vectorised binary search looks all of them up, and the stored
rule text confirms each hit, so two texts with one digest are never confused.

Defined results: a null URL or one without ``://`` has an empty host and path,
fits no rule and gets the default verdict. Repeated rules count once; if they
contradict each other, ``block`` wins.
"""

from __future__ import annotations

import tempfile

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.texts import model_column

VERDICTS = ("allow", "block")
# A-Z only: other letters of a host keep their case.
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MOST_RULES = 50_000_000


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path: the host ends at ``/``, ``?`` or ``#``, the path at ``?`` or ``#``."""
    rest = (url or "").partition("://")[2]
    rest = rest[:min(i for i in (rest.find("?"), rest.find("#"), len(rest)) if i >= 0)]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


class UrlFilter:
    """Digest array of (verdict, host, path) rules; the longest rule that fits a URL decides."""

    def __init__(self, rules: list[tuple[str, str, str]], default: str = "allow"):
        if len(rules) > MOST_RULES:
            raise ValueError(f"at most {MOST_RULES} rules fit on every executor")
        verdicts = {}
        for verdict, host, path in rules:
            rule = host.translate(LOWER) + path
            verdicts[rule] = max(VERDICTS.index(verdict), verdicts.get(rule, 0))
        texts = [r.encode() for r in verdicts]
        digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
        order = np.argsort(digests, kind="stable")
        texts = [texts[i] for i in order]
        self.default = default
        self.lengths = sorted({len(path) for _, _, path in rules})
        self.ends = np.cumsum([0, *map(len, texts)])
        self.blocks = np.array([*verdicts.values()], np.uint8)[order]
        self.stored = digests[order].tobytes() + b"".join(texts)
        self._map()

    def _map(self) -> None:
        """Spool digests and rule texts to an unnamed scratch file and map it into memory."""
        with tempfile.TemporaryFile() as f:
            f.write(self.stored or b"\0")
            f.flush()
            data = np.memmap(f, np.uint8, "r")
        size = 8 * len(self.blocks)
        self.digests, self.texts = data[:size].view(np.uint64), data[size:]

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("digests", "texts")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._map()

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule text that would fit, longest first."""
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(len(labels))] if host else []
        found = {h + path[:n] for h in hosts for n in self.lengths if n <= len(path)}
        return sorted(found, key=lambda t: (-len(t), t))

    def judge(self, urls: list[str | None]) -> tuple[list, list, list, list]:
        """Host, path, deciding rule (or null) and verdict of each URL."""
        parts = [split_url(u) for u in urls]
        probes = [(i, t.encode("utf-8", "replace")) for i, (host, path) in enumerate(parts)
                  for t in self.candidates(host, path)]
        wanted = np.array([xxhash.xxh64_intdigest(t) for _, t in probes], np.uint64)
        first, last = (np.searchsorted(self.digests, wanted, side) for side in ("left", "right"))
        rules, verdicts = [None] * len(urls), [self.default] * len(urls)
        for k in np.flatnonzero(last > first):
            i, text = probes[k]
            for at in range(first[k], last[k]):
                if rules[i] is None and self.texts[self.ends[at]:self.ends[at + 1]].tobytes() == text:
                    rules[i], verdicts[i] = text.decode(), VERDICTS[self.blocks[at]]
        return [h for h, _ in parts], [p for _, p in parts], rules, verdicts


def filter_urls(df: DataFrame, rules: UrlFilter, url: str = "url", to: str = "judged") -> DataFrame:
    """Add a struct column: ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``)."""
    judge = model_column(df.sparkSession, rules, "judge", "host string, path string, rule string, verdict string")
    return df.withColumn(to, judge(F.col(url)))
