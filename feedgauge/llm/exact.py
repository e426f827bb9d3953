"""Exact deduplication that avoids data skew when a single text dominates the corpus.

Texts are duplicates if they are identical after collapsing each run of whitespace to one space. They are aggregated
in three stages, always by both digest and full content, so a hash collision can never merge different texts:

1. within each input partition, before the shuffle;
2. within salted groups, each of which merges the partial results of a subset of the partitions;
3. globally, over only the canonical rows of the salted groups.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
)

from feedgauge.cluster import Spill, salted_join
from feedgauge.llm.text import (
    id_sort_key,
    filter_by_row_keys,
    row_key,
    normalize_whitespace,
)

# With a million input partitions, neither a salted group nor the global one gets more than about 1,000 rows.
SALTED_GROUPS = 1024

Digest = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def _hash_contents(docs: DataFrame, digest: Digest) -> DataFrame:
    contents = docs.select(
        row_key().alias("key"), normalize_whitespace("text").alias("content")
    )
    return contents.withColumn("digest", digest(col("content")))


def _select_canonical_rows(contents: DataFrame, salts: int) -> DataFrame:
    """Return each distinct ``content`` with its ``digest``, ``keep_id`` (min id), ``group_size`` and ``winner`` row."""
    # Each partition has a single salt, so map-side partial aggregation removes its local duplicates before the shuffle.
    salted = (
        contents.withColumn("salt", spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(
            F.min("key.doc_id").alias("keep_id"),
            count("*").alias("group_size"),
            F.min(id_sort_key("key")).alias("winner"),
        )
    )
    return salted.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.min("winner").alias("winner"),
    )


def _assign_duplicate_groups(docs: DataFrame, salts: int, digest: Digest) -> DataFrame:
    """Return each row's ``key`` and ``kept`` flag, with its group's ``digest``, ``keep_id`` and ``group_size``.

    If comparing the contents finds no hash collisions, rows are joined to their groups on the digest, which keeps the
    texts out of the join. Otherwise the join key falls back to the full content.
    """
    contents = _hash_contents(docs, digest)
    canonical_rows = _select_canonical_rows(contents, salts).drop("winner")
    groups = Spill(canonical_rows.drop("content")).rows
    if groups.groupBy("digest").count().where(col("count") > 1).isEmpty():
        join_key = "digest"
    else:
        join_key = "content"
        groups = Spill(canonical_rows).rows
    # Row ids break ties between identical rows. Materializing them keeps them stable across retries.
    members = Spill(
        contents.select("key", join_key, monotonically_increasing_id().alias("row"))
    ).rows
    first_rows = members.groupBy(join_key).agg(
        F.min(struct(id_sort_key("key"), "row")).row.alias("first")
    )
    joined = salted_join(
        members, groups.join(first_rows, join_key), join_key, spread_by="row"
    )
    return joined.select(
        "key",
        "keep_id",
        "group_size",
        (col("row") == col("first")).alias("kept"),
        "digest",
    )


def find_exact_duplicates(
    docs: DataFrame, salts: int = SALTED_GROUPS, digest: Digest = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content ``digest`` for each input row.

    Each duplicate group keeps the row with the smallest id. Null text is treated as empty. Identical rows are all
    counted, but at most one is kept. A row with a null id is kept only if every id in its group is null, in which case
    ``keep_id`` is null. Very long texts are compared in full. Other columns are ignored. Empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, salts, digest).select(
        "key.doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = SALTED_GROUPS) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns unchanged."""
    return filter_by_row_keys(
        docs,
        Spill(
            _select_canonical_rows(_hash_contents(docs, sha256), salts).select(
                "winner.key"
            )
        ).rows,
    )
