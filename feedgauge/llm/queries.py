"""Named queries that run the corpus operators with production settings on the full tables in a data directory.

Where an operator returns token ids or payloads, its query returns their checksums, which are cheap to compare.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from feedgauge.cluster import new_scratch_path
from feedgauge.llm import (
    archives,
    exact,
    infilling,
    jaccard,
    language,
    mixing,
    packing,
    quality,
    repeats,
    toxicity,
)
from feedgauge.llm.text import assign_fold
from feedgauge.llm.token_store import TokenStore
from feedgauge.llm.tokens import Vocabulary
from feedgauge.llm.toxicity_model import ToxicityModel

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)

NEAR_DUPLICATE_CONFIG = jaccard.SimilarityConfig(words=3, percent=90)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids"))


def _is_toxicity_holdout() -> Column:
    return assign_fold("doc_id", 3) == 1


def _is_language_holdout() -> Column:
    return assign_fold("doc_id", 4) == 2


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_toxicity_holdout())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each chunk."""
    chunks = with_checksum(
        packing.pack_documents(
            read_table(spark, data_dir, "documents"), Vocabulary.load(spark)
        )
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document and report their positions."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to ZIP-packaged web archives with deduplicated payloads, then read them back."""
    pages = read_table(spark, data_dir, "pages")
    packages = archives.write_archives(
        pages, new_scratch_path(spark, "archives"), datetime.now(UTC)
    )
    records = archives.read_records(archives.list_record_ranges(packages))
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    resolved = archives.resolve_revisits(
        records.withColumns(payload_cols).drop("payload", "url"), payload_cols
    )
    return resolved.select(
        "page_id",
        *payload_cols,
        "record_type",
        col("original_page_id").alias("refers_to"),
    )


def quality_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the cutoffs certified for its language."""
    results = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "level")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scores = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"),
        train_toxicity_classifier(spark, data_dir),
    )
    return scores.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return exact.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def language_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language spans, training on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~_is_language_holdout()))
    )
    return predictions.select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "spans",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates."""
    return jaccard.jaccard_components(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.build_mix_plan(
        docs,
        mixing.compute_source_targets(docs, mixing.round_robin_weights(SOURCE_WEIGHTS)),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's tokens to wavelet matrix shards, then read them back and checksum them."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(read_table(spark, data_dir, "documents"), Vocabulary.load(spark))
    return with_checksum(store.documents()).drop("ids")


def fill_in_middle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split, with digests of the example and its restored text."""
    return infilling.fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(infilling.restore_text(), 256).alias("restored_sha256"),
    )
