"""The operators applied to whole tables under a folder: ``documents``, ``embeddings``, ``pages`` and ``labels``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm import (counts, fingerprints, language, lattice, mixing, pieces, quality, resampling, search, similar,
                             toxicity, urls)
from ledgerhouse.llm.texts import model_column

# Allow and block rules for crawled pages: (verdict, host, start of the path).
PAGE_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
              ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold by the checksum of its key, written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


class PieceDigests:
    """Encodes texts, decodes them again, and returns digests of both."""

    def __init__(self, codec: pieces.PieceCodec):
        self.codec = codec

    def digests(self, texts: list[str | None]) -> tuple[list, ...]:
        rows = []
        for text in texts:
            ids, starts, stops = self.codec.encode_one(text)
            decoded = self.codec.decode_one(ids).encode("utf-8", "replace")
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                         hashlib.sha256(decoded).hexdigest(), int((stops - starts).sum()), int((stops - starts).max())))
        return tuple(zip(*rows)) if rows else ([],) * 5


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's piece ids and their decoded text as digests, with the source bytes its pieces cover."""
    digests = model_column(spark, PieceDigests(pieces.load_codec()), "digests",
                           "n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long, widest_piece long")
    return table(spark, root, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from two of three folds; ``held_out`` marks the third."""
    docs = table(spark, root, "documents")
    model = language.train_language_model(docs, docs.filter(~in_fold("doc_id", 3, 1)).select("doc_id", "lang"))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of each document, for a similarity of 0.8 over runs of five words."""
    return similar.near_duplicates(table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 rows of largest inner product, in steps of 1/64, for every twentieth embedding."""
    rows = table(spark, root, "embeddings").select("vec_id", search.whole_steps(F.col("embedding")).alias("vector"))
    return search.top_products(rows, F.col("vec_id") % 20 == 0, 20)


def form_of(text: Column) -> Column:
    """What a document mostly is, as a topic for mixing: contact details, tables, legal notices or prose."""
    return (F.when(F.contains(text, F.lit("@")), "contact").when(F.contains(text, F.lit(" | ")), "table")
            .when(F.contains(text, F.lit("icense")), "notice").otherwise("prose"))


def mixed(docs: DataFrame) -> DataFrame:
    """Documents with their probability in a mix of tempered source, language and topic shares, of 60 % of all tokens."""
    return mixing.mix_documents(docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": form_of(F.col("text"))},
                                mixing.word_count(F.col("text")), power=0.9, keep=0.6)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Probability and draw of each document under the target mix."""
    return mixed(table(spark, root, "documents")).select("doc_id", "mix.*")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document, compared with a half-edited version of it and with the next document."""
    pairs = fingerprints.with_following(table(spark, root, "documents"), "doc_id", "text", "after")
    compare = model_column(spark, fingerprints.Fingerprints(), "splices",
                           "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                           "near_edited double, near_next double")
    return pairs.select("doc_id", compare(F.struct("text", "after")).alias("c")).select("doc_id", "c.*")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page."""
    return urls.filter_urls(table(spark, root, "pages").select("page_id", "url"), urls.UrlFilter(PAGE_RULES)).select(
        "page_id", "judged.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from four of five folds; ``held_out`` marks the fifth."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = toxicity.train_toxicity_grammar(docs, labels.filter(~in_fold("doc_id", 5, 0)))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.clauses")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document, learned from three of four folds; ``held_out`` marks the fourth."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = quality.train_quality_model(docs, labels.filter(~in_fold("doc_id", 4, 2)))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.7).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, whether it is over 512, and how many characters fit into 512 tokens."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return counts.count_tokens(docs, counts.load_counter(), budget=512).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "tokens.n_tokens",
        (F.col("tokens.n_tokens") > 512).alias("over_limit"), "tokens.fit_chars")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of each document, learned from nine of ten folds with languages as groups; ``held_out`` marks the tenth."""
    docs = table(spark, root, "documents")
    model = lattice.train_text_model(docs.filter(~in_fold("doc_id", 10, 0)), lattice.load_pieces(), group="lang")
    return lattice.score_texts(docs, model).select(
        "doc_id", in_fold("doc_id", 10, 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weight of each document for reading like the benchmark texts, and a draw of one in twenty by it."""
    return resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
