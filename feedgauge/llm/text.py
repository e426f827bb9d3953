"""Column expressions shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    crc32,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    xxhash64,
)

from feedgauge.cluster import Spill, broadcast_if_small

# A word is a sequence of any characters except the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches any whitespace other than a single space.
IRREGULAR_SPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a 64-bit integer and the sanitized, non-null ``text``."""
    return docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))


def words(text: Column | str) -> Column:
    """Split text into words. Null text gives an empty array."""
    return regexp_extract_all(sanitize_text(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space. Null text gives an empty string."""
    return regexp_replace(sanitize_text(text), IRREGULAR_SPACE_PATTERN, " ")


def assign_fold(doc_id: Column | str, num_folds: int) -> Column:
    """Assign a document to a holdout fold. Other tools can reproduce it from the CRC32 of the id's digits."""
    return crc32(concat_ws("", doc_id).cast("binary")) % num_folds


def row_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_text("text")).alias("text_hash"),
    )


def id_sort_key(key_col: str) -> Column:
    """Wrap a ``row_key`` in a struct that sorts by id, with nulls last."""
    return struct(
        col(key_col).doc_id.isNull().alias("lacks_id"), col(key_col).alias("key")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for each array element."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_row_keys(
    docs: DataFrame, keys_to_keep: DataFrame, all_keys: DataFrame | None = None
) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``row_key`` in the single-column ``keys_to_keep``.

    Most rows are kept, so this anti-joins on the dropped keys. Passing precomputed ``all_keys`` saves a scan.
    """
    key_col = unique_column_name(docs, "row_key")
    all_keys = docs.select(row_key()) if all_keys is None else all_keys
    flagged = (
        all_keys.toDF(key_col)
        .withColumn("stays", lit(False))
        .union(keys_to_keep.withColumn("stays", lit(True)))
    )
    key_stats = flagged.groupBy(key_col).agg(
        bool_or("stays").alias("stays"), count_if(~col("stays")).alias("rows")
    )
    affected_keys = Spill(key_stats.where("NOT stays OR rows > 1"))
    keyed_docs = docs.withColumn(key_col, row_key())
    if not affected_keys.rows.where("rows > 1").isEmpty():
        keyed_docs = keyed_docs.dropDuplicates([key_col])
    keys_to_drop = broadcast_if_small(
        affected_keys.rows.where("NOT stays").select(key_col), affected_keys.count
    )
    return keyed_docs.join(keys_to_drop, key_col, "left_anti").drop(key_col)
