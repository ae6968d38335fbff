"""A training corpus from raw documents, in stages that each read what the last one wrote.

Every stage takes (spark, docs, root), where ``docs`` has the columns of the
``documents`` table and ``root`` is the folder with the labelled tables that
models learn from. All stages but the last return documents with the columns
they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm import language, pieces, queries, similar, toxicity
from ledgerhouse.session import new_run_dir

LEAST_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter, and those that no known language explains."""
    known = queries.table(spark, root, "documents")
    model = language.train_language_model(known, known.select("doc_id", "lang"))
    found = language.identify_language(docs, model, to="_found")
    return found.filter((F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)
                        ).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.train_toxicity_grammar(queries.table(spark, root, "documents"), queries.table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model, to="_found").filter("_found.score < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates, the one of smallest id.

    Rows are told apart by their whole content: different texts under one id are
    different documents, and copies without an id are copies.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    found = similar.near_duplicates(rows, "_row").join(rows.select("_row", "doc_id").distinct(), "_row")
    heads = found.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("head"))
    return rows.join(heads.select("head._row"), "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def draw_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target shares of tokens."""
    return queries.mixed(docs).filter("mix.drawn").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document with the source bytes each token covers."""
    return pieces.encode(docs.select("doc_id", "lang", "source", "text"), pieces.load_codec()).select(
        "doc_id", "lang", "source", "pieces.*")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("mix", draw_mix),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the ``documents`` table; each writes Parquet to the cluster's shared folder."""
    docs = queries.table(spark, root, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
