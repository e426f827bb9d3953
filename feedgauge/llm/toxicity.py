"""Score and filter documents for toxicity.

Spark draws a bounded sample of the labelled documents and a small recurrent network is trained on it. The network
is broadcast to score every window of every document within its partition, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    octet_length,
)

from feedgauge.cluster import Spill
from feedgauge.functions.distributions import seeded_hash
from feedgauge.llm.arrays import SLICE_BYTES, chunk_by_size
from feedgauge.llm.tasks import lean_memory, ship_library
from feedgauge.llm.text import select_id_and_text, sanitize_text
from feedgauge.llm.toxicity_model import ModelConfig, ToxicityModel, train

THRESHOLD = 0.7
LABELS = (0, 1)


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of ``documents`` and ``text_bytes`` per label in the training sample."""

    documents: int = 2500
    text_bytes: int = 10 << 20


def _sample_training_data(
    docs: DataFrame, doc_labels: DataFrame, limits: SampleLimits, seed: int
) -> pa.Table:
    """Return distinct texts with their ``toxic`` label, sampled and sorted by hash for reproducibility."""
    sort_keys = (seeded_hash(seed, "doc_id"), "doc_id")
    clean, toxic = (
        doc_labels.where(col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(limits.documents)
        for label in LABELS
    )
    labelled = (
        select_id_and_text(docs)
        .join(broadcast(clean.union(toxic)), "doc_id")
        .select("toxic", "text")
        .distinct()
    )
    candidates = Spill(
        labelled.withColumn("draw", seeded_hash(seed, "toxic", "text"))
    ).rows
    sample_keys = []
    for label in LABELS:
        remaining_bytes = limits.text_bytes
        sizes = candidates.where(col("toxic") == label).select(
            "draw", octet_length("text")
        )
        for sample_key, size in sizes.orderBy("draw").take(limits.documents):
            if size <= remaining_bytes:
                remaining_bytes -= size
                sample_keys.append(sample_key)
    sample_keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sample_keys, pa.int64())})
    )
    return candidates.join(broadcast(sample_keys_df), "draw").toArrow().sort_by("draw")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: ModelConfig = ModelConfig(),
) -> ToxicityModel:
    """Fit a classifier to the texts whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null labels and ids are skipped, a document with conflicting labels counts as toxic, and duplicate texts count
    once. If either class has no examples, every text with words is scored with the smoothed fraction of toxic labels.
    """
    valid_labels = labels.where(col("toxic").isin(*LABELS) & col("doc_id").isNotNull())
    doc_labels = Spill(
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "doc_id", "left_semi")
    ).rows
    (toxic_prior,) = doc_labels.agg(
        (count_if(col("toxic") == 1) + 1) / (count("*") + 2)
    ).first()
    with lean_memory():
        sample = _sample_training_data(docs, doc_labels, limits, config.seed)
        return train(
            sample["text"].combine_chunks(),
            sample["toxic"].to_numpy(),
            toxic_prior,
            config,
        )


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        with lean_memory():
            for start, stop in chunk_by_size(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                scores[start:stop] = broadcast_model.value.score(texts[start:stop])
        return pa.array(scores)

    return toxicity(sanitize_text("text"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    Texts are never truncated, and a null or blank text scores 0. Each row is scored on its text alone, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select("doc_id", _score(docs, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts as toxic, returning the rest unchanged with all columns."""
    return docs.where(_score(docs, model) < threshold)
