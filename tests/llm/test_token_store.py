"""Test wavelet matrix shards against uncompressed token arrays."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.cluster import setting
from feedgauge.llm import queries
from feedgauge.llm.token_store import TokenStore
from feedgauge.llm.wavelet import Shard, write_shard
from tests.llm.corpus import EDGE_CASE_ROWS, id_sort_key, documents, generate_text
from tests.support import read_rows, sorted_tuples

ROWS = [
    *((n * 37 % 101, generate_text(n, n)) for n in range(101)),
    (500, generate_text(1, 9000)),
    *EDGE_CASE_ROWS,
]


def serialize_shard(ids, block_bits):
    stream = pa.BufferOutputStream()
    write_shard(
        stream, ids, pa.array([5, None]), np.array([1, len(ids) - 1]), block_bits
    )
    return stream.getvalue()


@pytest.mark.parametrize(
    ("size", "largest"),
    [(1, 0), (64, 1), (128, 6), (1000, 300), (777, 49_407), (300, 2**20)],
)
def test_access_rank_and_select(size, largest):
    rng = np.random.default_rng(size)
    ids = rng.choice([0, largest, *rng.integers(0, largest + 1, 20)], size).astype(
        np.uint32
    )
    shard = Shard(pa.BufferReader(serialize_shard(ids, block_bits=64)))
    positions = rng.permutation(size)
    assert shard.decode().tolist() == ids.tolist()
    assert shard.access(positions).tolist() == ids[positions].tolist()
    assert shard.documents()[0].to_pylist() == [5, None]
    for token in {*ids.tolist(), largest // 3, 2**31, -1}:
        assert (
            shard.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert shard.count(token, size // 3, size - 1) == np.count_nonzero(
            ids[size // 3 : size - 1] == token
        )


def test_compresses_bit_planes_and_rejects_truncated_file():
    ids = np.random.default_rng(0).choice([3, 900, 40_000], 100_000).astype(np.uint32)
    content = serialize_shard(ids, 1 << 18)
    assert len(content) < len(ids) / 3
    with pytest.raises(ValueError, match="not a complete"):
        Shard(pa.BufferReader(content[:-1]))


def test_multi_shard_queries_match_uncompressed_tokens(
    spark, vocabulary, ids_of, tmp_path
):
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(documents(spark, ROWS), vocabulary, shard_tokens=2000)
    (tmp_path / "a store" / "shards" / "left-by-a-lost-executor.wavelet").write_bytes(
        b"half a file"
    )
    expected, token_stream = [], []
    for doc_id, text, *_ in sorted(
        ROWS, key=lambda row: (id_sort_key(row[0]), (row[1] or "").encode())
    ):
        ids = ids_of(text)
        expected.append(
            (len(token_stream), doc_id, len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += [(token, doc_id, offset) for offset, token in enumerate(ids)]
    assert len(list((tmp_path / "a store" / "shards").iterdir())) > 5
    assert (
        sorted(sorted_tuples(store.documents(), "start", "doc_id", "n_tokens", "ids"))
        == expected
    )
    common_token = token_stream[700][0]
    query_tokens = [common_token, 1, 49_000]
    tokens = [entry[0] for entry in token_stream]
    assert dict(sorted_tuples(store.counts(query_tokens))) == {
        token: tokens.count(token) for token in query_tokens
    }
    expected_occurrences = [
        (position, *entry[1:])
        for position, entry in enumerate(token_stream)
        if entry[0] == common_token
    ]
    assert (
        sorted(sorted_tuples(store.occurrences(common_token))) == expected_occurrences
    )
    assert sorted(sorted_tuples(store.tokens_between(1500, 4500))) == [
        (i, token_stream[i][0]) for i in range(1500, 4500)
    ]
    with pytest.raises(FileExistsError):
        store.write(documents(spark, ROWS), vocabulary)


def test_null_id_rows_are_distributed_across_tasks_in_sorted_order(
    spark, vocabulary, ids_of, tmp_path
):
    texts = [generate_text(seed, 20) for seed in range(400)]
    store = TokenStore(spark, str(tmp_path / "store"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        store.write(documents(spark, [(None, text) for text in texts]), vocabulary)
    assert len(list((tmp_path / "store" / "shards").iterdir())) > 4
    stored_ids = [
        ids for _, ids in sorted(sorted_tuples(store.documents(), "start", "ids"))
    ]
    assert stored_ids == [
        np.array(ids_of(text), "<u4").tobytes() for text in sorted(texts)
    ]


def test_empty_store_has_no_documents(spark, vocabulary, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, []), vocabulary)
    assert store.documents().count() == 0


def test_sample_corpus_round_trip(spark, sample, ids_of):
    expected, start = [], 0
    for row in sorted(read_rows(sample, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), crc32(ids)))
        start += len(ids)
    assert (
        sorted(sorted_tuples(queries.token_store_round_trip(spark, sample))) == expected
    )
