"""Small test corpora. All texts here are synthetic."""

import random
import re
from collections import Counter
from functools import reduce

import duckdb
import pyarrow as pa

from feedgauge.llm.arrays import GOLDEN_GAMMA

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row_key",
    "digest",
    "size",
    "score",
    "copies",
    "carried",
    "count",
    "salt",
    "_salt",
    "level",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "web"),
    (9003, " \t\r\n\x0b\x0c ", "en", None),
    (9004, "one", None, "web"),
    (
        9005,
        "Twice the  same row,\nword for word, and long enough to count.",
        "en",
        "web",
    ),
    (
        9005,
        "Twice the  same row,\nword for word, and long enough to count.",
        "en",
        "web",
    ),
    (9005, "Another text under an id that is taken.", "en", "books"),
    (None, "A row that has no id at all, but a text of some length.", "en", "books"),
    (None, "one", "en", "books"),
    (
        -(2**62),
        "Ünï cödé 日本語 🙂 é İ \x00 it's <|endoftext|> 12,5% x\x85y\x1cz",
        "de",
        "ünï",
    ),
    (2**62, "12 34 !!", "de", ""),
]


def documents(spark, rows, partitions=3, clashing=True):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding conflicting columns if ``clashing``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    docs = spark.createDataFrame(table).repartition(partitions)
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES if clashing)
    )


def labels(spark, rows):
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def generate_text(
    seed,
    num_words,
    syllables=("ba", "de", "ki", "lo", "mu", "ra", "si", "to", "ve", "zu"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngram_hashes(word, orders):
    """Hash the character n-grams of a word after padding it with a space on each side."""
    padded = f" {word} "
    ngrams = (
        padded[i : i + order]
        for order in orders
        for i in range(len(padded) - order + 1)
    )
    return [
        reduce(lambda acc, char: (acc + ord(char)) * GOLDEN_GAMMA % 2**64, ngram, 1)
        for ngram in ngrams
    ]


def id_sort_key(doc_id):
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


def row_multiset(df, *column_names):
    return Counter(
        tuple(row[name] for name in column_names) for row in df.toArrow().to_pylist()
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))
