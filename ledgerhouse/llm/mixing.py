"""Mixing documents to target weights by iterative proportional fitting.

Token counts are summed over cells, the combinations of source, language and
topic. The cell weights are then raked: scaled to meet the target shares of one
attribute after the other, again and again, until all are met at once. A cell's
raked share over its observed one gives the probability with which its
documents are drawn. With a stated share of tokens to keep, no cell is asked for
more than it has: a rare one is kept whole and the others make up for it.
Everything is DataFrame work; only cells are iterated.

Defined results: nulls of an attribute form one category with the empty string;
a text that is null or without a word has no tokens and is never drawn; the draw depends
on the key and seed alone, so repeated rows share their fate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerhouse.llm.texts import UNSPACED
from ledgerhouse.session import shared_dir

CELLS_PER_TASK = 100_000
CELLS_TO_BROADCAST = 100_000
SWEEPS = 4  # between two looks at the error


def word_count(text: Column) -> Column:
    """Words between white space of any kind, as a cheap measure of tokens.

    In scripts without spaces each character counts.
    """
    signs = "".join(f"\\x{{{first:X}}}-\\x{{{last:X}}}" for first, last in UNSPACED)
    return F.coalesce(F.regexp_count(text, F.lit(rf"[^\s\p{{Z}}{signs}]+|[{signs}]")), F.lit(0))


def tempered(cells: DataFrame, attribute: str, power: float) -> DataFrame:
    """Target shares (attribute, share) proportional to the observed weights to a power below 1.

    Small categories gain, large ones lose, none vanishes.
    """
    sums = cells.groupBy(attribute).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("_w"))
    total = sums.agg(F.sum("_w")).first()[0] or 1.0
    return sums.select(attribute, (F.col("_w") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-6,
         most: Column | None = None) -> DataFrame:
    """Add ``share``: cell weights that meet every target, starting from the observed tokens.

    No weight passes ``most``; the other cells of a category make up for what
    that takes away, and a category is full when all its cells are.

    ``targets`` has a table (attribute, share) for each attribute; shares that
    are missing count as 0. Sweeps go on until no attribute is off by more than
    ``tolerance``, or until the error stops falling because the targets cannot
    be met at once.
    """
    shared_dir(cells.sparkSession)
    cells = reduce(lambda df, a: df.join(targets[a].withColumnRenamed("share", f"_to_{a}"), a, "left"), targets, cells)
    tasks = max(1, -(-cells.count() // CELLS_PER_TASK))
    cells = cells.na.fill(0.0, [f"_to_{a}" for a in targets]).withColumn("share", F.col("tokens").cast("double"))
    cells = cells.withColumn("_most", F.lit(float("inf")) if most is None else most)
    cells, error = cells.coalesce(tasks).checkpoint(), float("inf")
    while True:
        for a in [*targets] * SWEEPS:
            held = F.sum("share").over(Window.partitionBy(a))
            scaled = F.when(held > 0, F.col("share") * F.col(f"_to_{a}") / held).otherwise(0.0)
            cells = cells.withColumn("share", F.least(scaled, "_most"))
        cells = cells.coalesce(tasks).checkpoint()
        over = lambda c, a: F.sum(c).over(Window.partitionBy(a))
        gaps = [F.abs(over("share", a) - F.least(f"_to_{a}", over("_most", a))).alias(f"_off_{a}") for a in targets]
        worst = cells.select(F.greatest(*gaps, F.lit(0.0)).alias("_off")).agg(F.max("_off")).first()[0]
        last, error = error, worst or 0.0
        if error <= tolerance or error > 0.9 * last:
            return cells.drop("_most", *[f"_to_{a}" for a in targets])


def keeping_scale(cells: DataFrame, wanted: float) -> float:
    """The factor for ``share`` at which cells give ``wanted`` tokens, none of them more than it has.

    Each step takes the cells that are full at the last factor as given and
    spreads the rest over the others, so the factor only rises, up to the answer.
    """
    scale, full = 0.0, -1
    while True:
        is_full = F.col("share") * scale >= F.col("tokens")
        row = cells.agg(F.count_if(is_full).alias("full"), F.sum(F.when(is_full, F.col("tokens")).otherwise(0)).alias("given"),
                        F.sum(F.when(is_full, 0.0).otherwise(F.col("share"))).alias("open")).first()
        if row["full"] == full or not row["open"]:
            return scale
        scale, full = max(scale, (wanted - row["given"]) / row["open"]), row["full"]


def mix_documents(df: DataFrame, attributes: dict[str, Column], tokens: Column, key: str = "doc_id",
                  targets: dict[str, DataFrame] | None = None, power: float = 0.7, keep: float | None = None,
                  seed: int = 0, to: str = "mix") -> DataFrame:
    """Add a struct column: ``tokens``, the attributes, ``probability`` and ``drawn``.

    Without ``targets``, the observed shares are tempered with ``power``.
    ``keep`` is the share of all tokens to draw (above 0, up to 1). Cells too
    small for their target are then drawn whole, and the others make up for them.
    Without ``keep``, the expected mix meets the targets exactly, with
    probabilities as large as that allows: the cell that is scarcest for its
    target then decides how much of everything is drawn.
    """
    if keep is not None and not 0 < keep <= 1:
        raise ValueError("keep must be above 0 and at most 1")
    names = [*attributes]
    kinds = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in attributes.items()]
    df = df.withColumn("_cell", F.struct(*kinds, tokens.cast("long").alias("tokens")))
    shared_dir(df.sparkSession)
    cells = df.select("_cell.*").groupBy(*names).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0").checkpoint()
    targets = targets or {a: tempered(cells, a, power) for a in names}
    if keep is None:
        raked = rake(cells, targets)
        top = raked.agg(F.max(F.col("share") / F.col("tokens")).alias("top"), F.count("*").alias("n")).first()
        scale, n = 1 / (top["top"] or 1.0), top["n"]
    else:
        total = cells.agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")).first()
        wanted, n = keep * (total["tokens"] or 0), total["n"]
        raked = rake(cells, targets, most=F.col("tokens") / (wanted or 1.0))
        scale = keeping_scale(raked, wanted)
    rates = raked.select(F.struct(*names).alias("_key"), F.least(F.lit(1.0), F.col("share") / F.col("tokens") * scale).alias("_p"))
    rates = F.broadcast(rates) if n <= CELLS_TO_BROADCAST else rates
    chance = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    probability = F.when(F.col("_cell.tokens") > 0, F.coalesce("_p", F.lit(0.0))).otherwise(0.0)
    drawn = df.withColumn("_key", F.struct(*[F.col(f"_cell.{n}").alias(n) for n in names])).join(rates, "_key", "left")
    return drawn.withColumn(to, F.struct("_cell.*", probability.alias("probability"), (chance < probability).alias("drawn"))
                            ).drop("_key", "_cell", "_p")
