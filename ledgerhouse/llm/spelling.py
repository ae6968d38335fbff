"""Group spelling variants: words one edit apart, each led to its much more frequent form.

The vocabulary is sorted, and every word walks through the sorted list with a
banded edit matrix. Neighbours in the list begin alike, so the matrix rows of a
shared beginning are computed once for all of them, and a range of words is left
as soon as its shared beginning is more than one edit away.

To spread the list over tasks, a word is looked up only where a partner can be.
An edit lies in one half of a word, and the other half stays as it is: two words
one edit apart have equal first or equal last halves. So the list is dealt out by
half words, and sorted by the open part within each. Where many words share a
half, its open part is halved again, until every range is small: no range of the
list depends on how common a beginning is, and no partner is lost.

Defined results: null words take no part, repeated rows count as occurrences,
words of any length and any characters are compared whole, by code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.session import new_run_dir

LARGEST_RANGE = 20_000  # words that one range of the list may hold while it can still be halved

RANGE = ["short", "first", "last", "fixed"]


def letter_runs(text: Column, least: int = 1) -> Column:
    """All maximal runs of at least ``least`` Latin letters, with A to Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-z\\x{{C0}}-\\x{{FF}}]{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda r: F.translate(r, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _halved(words: DataFrame) -> DataFrame:
    """Each word in its two ranges: one keeps the first half of the open part, one the last half.

    ``short`` is the length of the shorter word of a pair; ``first`` and ``last``
    say how many characters at both ends are equal in the whole range. Partners
    with equal first halves are found in the first range alone: in the other one
    they are passed over, by ``differ``, the length within which partners differ.
    """
    ranges = F.expr("""explode(array(
        struct(first + cast(ceil((short - first - last) / 2) AS int) AS first, last, differ),
        struct(first, last + cast(floor((short - first - last) / 2) AS int) AS last,
               first + cast(ceil((short - first - last) / 2) AS int) AS differ)))""")
    return words.select("word", "n", "short", ranges.alias("r")).select("word", "n", "short", "r.*").withColumn(
        "fixed", F.expr("concat(left(word, first), ' ', right(word, last))"))


def _ranges(words: DataFrame) -> DataFrame:
    """The sorted list in ranges of bounded size that hold every pair of words one edit apart."""
    # A word is the shorter one of a pair, or the longer one, or both are equally long.
    whole = words.select("word", "n", F.explode(F.expr("array(length(word), length(word) - 1)")).alias("short")).filter(
        "short > 0").selectExpr("*", "0 AS first", "0 AS last", "0 AS differ")
    out, todo = None, _halved(whole)
    while True:
        large = todo.groupBy(*RANGE).count().filter(f"count > {LARGEST_RANGE} AND short - first - last > 2").select(*RANGE)
        folder = new_run_dir(words.sparkSession, "large-ranges")
        large.write.parquet(folder)
        large = words.sparkSession.read.parquet(folder)
        if large.isEmpty():
            return todo if out is None else out.unionByName(todo)
        kept = todo.join(large, RANGE, "left_anti")
        out, todo = kept if out is None else out.unionByName(kept), _halved(todo.join(large, RANGE, "left_semi"))


def near_pairs(letters: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of rows exactly one edit apart, in both orders, within each range of a sorted list.

    ``letters`` has the code points of each row, zero behind its end; ``starts``
    are the first rows of the ranges. Rows of one range are distinct and sorted.
    """
    count, width = letters.shape
    none = np.zeros(0, np.int64)
    if count == 0:
        return none, none
    # shared beginning of each row with the row before, -1 at the start of a range
    lcp = np.full(count, -1)
    lcp[1:] = (np.column_stack([letters[1:] != letters[:-1], np.ones(count - 1, bool)])).argmax(axis=1)
    lcp[starts] = -1
    padded = np.pad(letters, ((0, 0), (1, 2)))
    sizes = np.diff(starts, append=count)
    # Every word starts with the whole range, at row 0 of its matrix: edits 0 at the diagonal, 1 to its right.
    word = np.arange(count)
    low, high = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)
    left, mid, right = np.full(count, 2, np.int8), np.zeros(count, np.int8), np.ones(count, np.int8)
    found = []
    for depth in range(width + 1):
        # parts of each range that share one more character
        fresh = np.flatnonzero(lcp <= depth)
        number = np.cumsum(lcp <= depth) - 1
        first = number[low]
        parts = number[high - 1] - first + 1
        at = np.repeat(np.arange(len(word)), parts)
        part = np.arange(len(at)) - np.repeat(np.cumsum(parts) - parts, parts) + first[at]
        word, high, left, mid, right = word[at], high[at], left[at], mid[at], right[at]
        low = fresh[part]
        high = np.minimum(np.append(fresh, count)[part + 1], high)
        letter = padded[low, depth + 1]
        # a row that ends here: its distance stands where the word ends too
        ended, over = letter == 0, lengths[word] - depth
        edits = np.select([over == -1, over == 0, over == 1], [left, mid, right], 2)
        hit = ended & (edits == 1)
        found.append((word[hit], low[hit]))
        # the next row of the band
        new_left = np.minimum(left + (letter != padded[word, depth]), mid + 1)
        new_mid = np.minimum(np.minimum(mid + (letter != padded[word, depth + 1]), right + 1), new_left + 1)
        new_right = np.minimum(right + (letter != padded[word, depth + 2]), new_mid + 1)
        alive = ~ended & (np.minimum(np.minimum(new_left, new_mid), new_right) <= 1)
        word, low, high = word[alive], low[alive], high[alive]
        left, mid, right = (np.minimum(x[alive], 2).astype(np.int8) for x in (new_left, new_mid, new_right))
        if not len(word):
            break
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _scan(rows: pa.Table) -> pa.RecordBatch:
    """(word, n_near, form, form_n) of the words with partners, from whole ranges of one ``short``, sorted."""
    marks = np.ones(len(rows), bool)
    keys = [rows[c].combine_chunks() for c in RANGE[1:]]
    marks[1:] = np.logical_or.reduce([
        np.asarray(k[1:].to_numpy(zero_copy_only=False) != k[:-1].to_numpy(zero_copy_only=False), bool) for k in keys])
    starts = np.flatnonzero(marks)
    sizes = np.diff(starts, append=len(rows))
    rows = rows.filter(pa.array(np.repeat(sizes > 1, sizes)))  # most words are alone in their range
    sizes = sizes[sizes > 1]
    open_part = np.array(rows["open"].to_pylist(), dtype=np.str_)
    width = max(open_part.dtype.itemsize // 4, 1)
    letters = open_part.view(np.uint32).reshape(len(rows), -1) if len(rows) else np.zeros((0, width), np.uint32)
    short, first, last, differ = (rows[c].to_numpy() for c in ("short", "first", "last", "differ"))
    lengths = np.char.str_len(open_part) if len(rows) else np.zeros(0, np.int64)
    a, b = near_pairs(letters, lengths, np.cumsum(sizes) - sizes)
    # one of both has the short length, and pairs with equal first halves belong to the other range
    good = np.minimum(lengths[a], lengths[b]) == (short - first - last)[a]
    within = (differ - first)[a]
    alike = np.column_stack([letters[a] != letters[b], np.ones(len(a), bool)]).argmax(axis=1)
    good &= (within <= 0) | (alike < within)
    a, b = a[good], b[good]
    words, n = np.array(rows["word"].to_pylist(), dtype=np.str_), rows["n"].to_numpy()
    order = np.lexsort((words[b], -n[b], a)) if len(a) else a
    a, b = a[order], b[order]
    best, near = np.unique(a, return_index=True)[1], np.unique(a, return_counts=True)[1]
    return pa.RecordBatch.from_arrays([
        pa.array(words[a[best]].tolist(), pa.string()), pa.array(near.astype(np.int64)),
        pa.array(words[b[best]].tolist(), pa.string()), pa.array(n[b[best]].astype(np.int64))],
        names=["word", "n_near", "form", "form_n"])


def _scan_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan whole ranges; one that goes on in the next batch waits for it."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
        short = rows["short"].to_numpy()
        key = [rows[c] for c in RANGE]
        last = len(rows) - 1
        while last > 0 and all(k[last - 1] == k[len(rows) - 1] for k in key):
            last -= 1
        held = rows.slice(last)
        for part in np.split(np.arange(last), np.flatnonzero(np.diff(short[:last])) + 1):
            if len(part) > 1:
                yield _scan(rows.slice(part[0], len(part)))
    if held is not None and len(held) > 1:
        yield _scan(held)


def group_spellings(occurrences: DataFrame, word: str = "word", least_letters: int = 7, least_count: int = 2,
                    factor: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word with enough letters and occurrences.

    ``n_near`` is the number of words one edit away. The most frequent of them
    (ties: the smallest) is the word's ``form`` if it has ``factor`` times its
    count. ``root`` is where the forms lead, from form to form.
    """
    spark = occurrences.sparkSession
    folder = new_run_dir(spark, "spellings")
    occurrences.select(F.col(word).alias("word")).filter(F.length("word") >= least_letters).groupBy("word").agg(
        F.count("*").alias("n")).filter(F.col("n") >= least_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    listed = _ranges(words).withColumn("open", F.expr("substring(word, first + 1, length(word) - first - last)"))
    near = listed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *RANGE).sortWithinPartitions(
        *RANGE, "open").mapInArrow(_scan_sorted, "word string, n_near long, form string, form_n long")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
    lead = -F.col("best.col1") >= factor * F.col("n")
    words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(lead, F.col("best.form")).alias("form"),
        F.when(lead, -F.col("best.col1")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Each round doubles the steps from a word towards its root, until none leads further.
    steps, round_ = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col(
            "further").isNotNull().alias("moved")).write.parquet(f"{folder}/roots-{round_}")
        found = spark.read.parquet(f"{folder}/roots-{round_}")
        steps, round_ = found.select("word", "root"), round_ + 1
        if found.filter("moved").isEmpty():
            break
    return forms.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
