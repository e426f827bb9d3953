"""Tests for the fill-in-the-middle (FIM) transform and its inverse."""

import hashlib
import random
import re
from collections import Counter

import pytest

from feedgauge.llm import queries, queries_sql
from feedgauge.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, physical_plan

COLUMNS = (
    "doc_id",
    "units",
    "form",
    "prefix_chars",
    "middle_chars",
    "text",
    "restored",
)


def expected_infilling_row(doc_id, text, config):
    delimiter = re.escape(config.unit_end)
    units = re.findall(f".*?{delimiter}|.+" if delimiter else ".", text, re.DOTALL)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.marks)
        or draws[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = {
        "p": "".join(units[:start]),
        "s": "".join(units[end:]),
        "m": "".join(units[start:end]),
    }
    form = "spm" if draws[3] % 100 < config.suffix_first_percent else "psm"
    sentinels = dict(zip("psm", config.marks))
    example = "".join(sentinels[role] + parts[role] for role in form)
    return doc_id, len(units), form, len(parts["p"]), len(parts["m"]), example, text


@pytest.mark.parametrize(
    "settings",
    [
        InfillingConfig(),
        InfillingConfig(seed=1, percent=60, suffix_first_percent=20, unit_end=""),
        InfillingConfig(
            unit_end="\n\n",
            prefix_mark="«pre»",
            suffix_mark="«suf»",
            middle_mark="«mid»",
        ),
    ],
    ids=["lines", "code points", "paragraphs"],
)
def test_examples_match_reference_and_round_trip(spark, settings):
    rng = random.Random(3)
    fragments = [
        "\n",
        "\n",
        "\n\n",
        "\r\n",
        "word",
        " ",
        "é",
        "🙂",
        "<",
        "P>",
        "<S",
        ">",
        "<M",
        "«",
        " ",
        "\x00",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(1500)]
    rows += [row[:2] for row in EDGE_CASE_ROWS] + [
        (-1, "a «mid» b\n"),
        (-2, f"{generate_text(1, 9)} é\n" * 80_000),
    ]
    examples = fill_in_middle(documents(spark, rows), settings).withColumn(
        "restored", restore_text(settings)
    )
    expected = Counter(
        expected_infilling_row(doc_id, text or "", settings) for doc_id, text in rows
    )
    assert row_multiset(examples, *COLUMNS) == expected
    assert {row[2] for row in expected} == {"plain", "psm", "spm"} and any(
        row[4] == 0 for row in expected
    )


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<M>"), ("", "b", "c"), ("ab", "bc", "d"), ("##", "<S>", "<M>")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="can overlap"):
        InfillingConfig(7, 100, 50, "\n", *marks)


def test_empty_input(spark):
    assert fill_in_middle(documents(spark, [])).count() == 0


def test_query_matches_reference_sql_without_shuffle(spark, sample):
    result = queries.fill_in_middle_round_trip(spark, sample)
    assert "Exchange" not in physical_plan(result)
    assert_same_rows(result, run_sql(sample, queries_sql.FILL_IN_MIDDLE_ROUND_TRIP_SQL))
