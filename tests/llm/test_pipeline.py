"""Tests for the corpus pipeline, stage by stage and end to end."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    labels,
    generate_text,
)

# The toxic terms are synthetic.
TOXIC = {
    n: f"{generate_text(n, 30)} grumphax {generate_text(-n - 0.5, 9)} grumphel"
    for n in range(0, 200, 5)
}
CLEAN = {n: generate_text(n, 150) for n in range(200) if n not in TOXIC} | {
    200: generate_text(200, 9000)
}
EXACT_COPIES = {300 + n: CLEAN[1].replace(" ", " " * (1 + n)) for n in range(60)}
NEAR_COPIES = {400 + n: f"{CLEAN[2]} {n}" for n in range(5)}
TEXTS = TOXIC | CLEAN | EXACT_COPIES | NEAR_COPIES


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, text, "en", "books" if n % 4 == 1 else "web") for n, text in TEXTS.items()
    ]
    documents(spark, [*rows, *EDGE_CASE_ROWS]).write.parquet(
        str(data_dir / "documents.parquet")
    )
    label_columns = {
        "doc_id": range(150),
        "toxic": [int(n in TOXIC) for n in range(150)],
    }
    pq.write_table(pa.table(label_columns), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, folder, ids_of, monkeypatch
):
    stage_inputs = {}
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, data_dir):
            assert docs.columns == columns and docs.inputFiles()
            stage_inputs[name] = row_multiset(docs, "doc_id", "text")
            return stage(spark, docs, data_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, folder)
    raw, non_toxic, exact_deduped, near_deduped, mixed = stage_inputs.values()
    assert raw - non_toxic == Counter(TOXIC.items())
    assert non_toxic - exact_deduped == Counter(
        [*EXACT_COPIES.items(), (9002, ""), EDGE_CASE_ROWS[4][:2], (None, "one")]
    )
    assert exact_deduped - near_deduped == Counter(NEAR_COPIES.items())
    assert mixed.keys() <= near_deduped.keys() and {1, 2} <= set(mixed.values()) <= {
        1,
        2,
        3,
    }
    doc_lengths = Counter()
    for (doc_id, text), copies in mixed.items():
        doc_lengths[doc_id, len(ids_of(text))] += copies
    assert (
        row_multiset(packed_df.where("start = 0"), "doc_id", "doc_tokens")
        == doc_lengths
    )
    assert packed_df.selectExpr("sum(length)").first()[0] == sum(
        num_tokens for _, num_tokens in doc_lengths.elements()
    )
    assert set(
        row_multiset(packed_df, "sequence_id", "doc_id", "start", "ids").values()
    ) == {1}


def test_empty_dataset_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    labels(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).count() == 0
