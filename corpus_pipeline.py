"""From raw documents to a training mix, in five stages.

Toxic documents go, passages repeated across documents go, one document of
each group of near duplicates stays, documents with benchmark passages go, and
what is left is mixed by source weights.  Every stage is written as Parquet and
read again by the next.  A stage takes (spark, docs, data folder); all but the
last return the columns of the documents.

Defined cases: a null text counts as empty and passes all filters; rows
without a doc_id stay, as no decision can name them; of equal documents the
one with the smallest doc_id stays; an empty table gives an empty mix; further
columns are carried along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoslake.llm.contamination import contaminated
from atmoslake.llm.mixture import mix_sources
from atmoslake.llm.near_duplicates import near_duplicates
from atmoslake.llm.repeated_lines import without_repeated_lines
from atmoslake.llm.staging import stored, unused_name
from atmoslake.llm.toxicity import fit_threshold, fit_toxicity, toxicity_score

#: Characters from which a benchmark item makes its document go: about four words.
SHORTEST_ITEM = 20


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below a threshold chosen on a fifth of the labels, kept from training."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("doc_id is not null")
    kept_back = F.pmod(F.xxhash64(F.lit("threshold"), "doc_id"), F.lit(5)) == 0
    model = fit_toxicity(docs, labels.where(~kept_back))
    return docs.where(toxicity_score(F.col("text"), model) < fit_threshold(docs, labels.where(kept_back), model))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left blank by it go."""
    cut = without_repeated_lines(docs)
    kept = cut.where((F.col(cut.columns[-1]) == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, but for items so short that clean texts hold them by chance."""
    found = contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where(F.col("item_chars") >= SHORTEST_ITEM)
    found = stored(found.select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks, numbered in a last column `copy`."""
    taken = mix_sources(docs).where("copies > 0")
    numbers = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return taken.select("document.*", numbers.alias(unused_name(docs.columns, "copy")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
