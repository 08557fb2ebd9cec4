"""From raw documents to training tokens in five steps, each a Spark job.

Every stage takes (spark, docs, folder) and returns what it keeps; ``run``
writes each result to the shared folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import bpe, mixing, neardup, pii, quality
from ordermill.llm.common import documents, saved
from ordermill.llm.jobs import rank_file

#: Documents at least this likely to be good stay.
GOOD = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the compression classifier rejects; it learns from this folder's labels."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_score(model, F.col("text")) >= GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return neardup.keep_one(docs, words=5, threshold=80)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and bring ``n_chars`` up to date."""
    # The documents stay together in one column: they may have a column ``spans`` of their own.
    found = pii.find_pii(docs.select("text", F.struct("*").alias("doc")))
    clean = found.select("doc.*", pii.redact(F.col("text"), F.col("spans")).alias("_clean"))
    clean = clean.withColumn("text", F.col("_clean")).drop("_clean")
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source by its weight; documents can repeat."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.with_tokens(docs, bpe.read_ranks(spark, rank_file())).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
