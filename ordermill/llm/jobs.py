"""The corpus jobs: each takes a session and the folder of the tables, and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import backoff, blocks, bpe, capfilters, covertree, langid, mixing, neardup, negatives, pii, quality, spelling, substrings, syncmers
from ordermill.llm.common import documents, id_remainder


def rank_file(tokenizers: str | None = None) -> str:
    return f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document, with counts per kind."""
    found = pii.find_pii(documents(spark, folder).select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    counts = [
        F.size(F.filter("spans", pii.is_kind(k))).cast("bigint").alias(f"n_{k}") for k in pii.BASE_KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(pii.span_text(base), 256).alias("base_sha256"), pii.span_text(F.col("spans")).alias("spans")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    mixed = mixing.mix(documents(spark, folder))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("bigint").alias("taken")
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document; a fifth of the labels is held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = quality.train(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out."""
    docs = documents(spark, folder)
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    profiles = langid.learn_profiles(docs.where(~held_out))
    guessed = langid.with_language(docs.select("doc_id", "text", held_out.alias("held_out")), profiles)
    return guessed.select("doc_id", "held_out", "lang_pred", "score")


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they and the next document are."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = syncmers.with_next_text(docs)
    docs = docs.withColumn("edited", syncmers.spliced(F.col("text"), F.col("next_text")))
    for text, anchors in (("text", "_own"), ("edited", "_edited"), ("next_text", "_next")):
        docs = syncmers.with_anchors(docs, text, anchors)
    return docs.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.fingerprint(F.col("_own")).alias("fingerprint"),
        syncmers.fingerprint(F.col("_edited")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("_own"), F.col("_edited")).alias("near_edited"),
        syncmers.likeness(F.col("_own"), F.col("_next")).alias("near_next"),
    )


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them, as hashes.

    ``tokenizers`` is the folder of the rank files (default: TOKENIZER_DIR).
    """
    ranks = bpe.read_ranks(spark, rank_file(tokenizers))
    coded = documents(spark, folder).select("doc_id", bpe.round_trip(ranks, F.col("text")).alias("c"))
    return coded.select("doc_id", "c.n_tokens", "c.ids_sha256", "c.decoded_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector."""
    vectors = blocks.whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 64)
    return covertree.top_k(vectors, F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and which one to keep."""
    return neardup.near_duplicates(documents(spark, folder), words=4, threshold=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    return substrings.without_repeats(documents(spark, folder), size=20)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a backoff model of nine tenths of them."""
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    scored = backoff.score_texts(documents(spark, folder).select("doc_id", "text", held_out.alias("held_out")))
    return scored.withColumn("held_out", id_remainder(F.col("doc_id"), 10) == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between vectors at a cosine of 0.9 or more, their groups, and which vector of each to keep."""
    return capfilters.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def hard_negatives_of(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth vector."""
    return negatives.hard_negatives(blocks.whole_vectors(vectors, 256, "label"), F.col("vec_id") % 50 == 0)


def spelling_variants_of(docs: DataFrame) -> DataFrame:
    """Every frequent word of the texts with its usual form."""
    return spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n")
