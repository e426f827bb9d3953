"""Preprocessing pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents`` and
``labels``, and processes the full output of the previous stage. All stages but the last preserve the input columns.
In every stage, null text is treated as empty, long text is never truncated, unreferenced columns pass through
regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.cluster import Spill
from feedgauge.llm.exact import drop_exact_duplicates
from feedgauge.llm.jaccard import SimilarityConfig, drop_near_duplicates
from feedgauge.llm.mixing import (
    round_robin_weights,
    mix_sources,
    compute_source_targets,
)
from feedgauge.llm.packing import pack_documents
from feedgauge.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    train_toxicity_classifier,
    with_checksum,
)
from feedgauge.llm.tasks import configure_arrow_batch_size
from feedgauge.llm.tokens import Vocabulary
from feedgauge.llm.toxicity import drop_toxic

NEAR_DUPLICATE_CONFIG = SimilarityConfig(words=5, percent=80)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``.

    Each row is scored on its text alone, including duplicates and rows with a null id. Documents with no words are
    kept, and nothing is dropped if there are no labels. A score equal to the threshold counts as toxic.
    """
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity_classifier(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the row with the smallest id.

    Null and empty texts form one group. Null ids sort last, ties on id are broken by the text hash,
    and identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster found by the n-gram Jaccard join.

    Documents with no words never match and are kept. Null ids, tied ids and identical rows are handled as in
    ``exact_dedup``.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, NEAR_DUPLICATE_CONFIG)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies of a document keep its id.

    Null is treated as a separate source and sorts last. Duplicate rows share the same random draw, and sources with
    no words are dropped.
    """
    return mix_sources(
        docs, compute_source_targets(docs, round_robin_weights(SOURCE_WEIGHTS))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every document into chunks, each with its token ids, their checksum, and its position in a sequence.

    Empty text yields only the end token. Rows with a null id are also packed, and copies go to different sequences.
    """
    configure_arrow_batch_size(spark)
    return with_checksum(pack_documents(docs, Vocabulary.load(spark)))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = Spill(stage(spark, docs, sf_dir))
        if previous_output is not None:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
