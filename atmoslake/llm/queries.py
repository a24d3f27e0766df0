"""The operators applied, with production settings, to a folder of stored tables.

Each function takes a session and the folder and returns its whole result.
Two documents in three are there to learn from; the rest are held out, so that
a model's quality can be measured on them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoslake.llm import (
    contamination, language, lexical_search, masked_lm, mixture, near_duplicates, personal_data, pieces, repeated_lines, toxicity, whitening,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from two thirds of them."""
    documents = _documents(spark, data_dir)
    profiles = language.fit_languages(documents.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    found = documents.select("doc_id", language.language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a model that predicts each word from its neighbours."""
    documents = _documents(spark, data_dir)
    return masked_lm.masked_scores(documents, masked_lm.fit_network(documents))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    mixed = mixture.mix_sources(_documents(spark, data_dir).select("doc_id", "source", "text"))
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card and phone numbers."""
    found = _documents(spark, data_dir).select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["plain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its number of edits."""
    return contamination.contaminated(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of two thirds of them."""
    documents = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = toxicity.fit_toxicity(documents, labels)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, on two-word shingles at 80 per cent."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir), shingle_words=2, percent=80)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of three lines or more that an earlier one has."""
    return repeated_lines.without_repeated_lines(_documents(spark, data_dir)).select("doc_id", "text", "lines_removed")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by rare terms."""
    return lexical_search.best_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whitened(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    The model is by default the 32,000-piece one in the folder that TOKENIZER_DIR names.
    """
    documents = _documents(spark, data_dir)
    table = pieces.fit_pieces(documents, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = documents.select("doc_id", pieces.encoded_and_decoded(F.col("text"), table).alias("found"))
    return found.select("doc_id", (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"), F.sha2("found.ids", 256).alias("ids_sha256"),
                        F.sha2("found.text", 256).alias("decoded_sha256"))
