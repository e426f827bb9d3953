"""Test the export loads against a line-by-line reference validator in plain Python."""

import json
import re
from datetime import datetime

import pytest

from feedgauge.jobs.logs import load_feed_export, load_message_export
from feedgauge.plans.logs import feed_export_load, message_export_load
from feedgauge.sources.readers import scan_feed_actions
from feedgauge.sources.schemas import (
    BIGINT,
    FEED_EVENT_SCHEMA,
    MESSAGE_EVENT_SCHEMA,
    STRING,
    TIMESTAMP,
    SchemaMismatchError,
)
from tests.support import (
    failing_write,
    log_paths,
    read_rows,
    records,
    sorted_tuples,
    write_dataset,
)

# All lines below are synthetic test data, and most are deliberately malformed.
FEED_FIELDS = ["7", "2022-11-16 08:40:05", "view", "iOS", "1", "25", "2", "99"]
MESSAGE_FIELDS = {
    "user_id": "7",
    "reciever_id": "8",
    "time": '"2022-11-16 08:40:05"',
    "os": '"iOS"',
    "age": "25",
}
EDGE_CASE_TEXTS = [
    *(
        "",
        " 1",
        "1 ",
        "+1",
        "-0",
        "-",
        "007",
        "0" * 30 + "1",
        "1.0",
        "1e2",
        "١",
        "1\n",
        "1L",
        "\\N",
        "\\n",
        "null",
    ),
    *(
        str(sign * 2**bits + offset)
        for sign in (1, -1)
        for bits in (31, 63)
        for offset in (-1, 0)
    ),
    *(
        "2022-02-29 00:00:00",
        "2024-02-29 23:59:59",
        "2022-11-16 24:00:00",
        "2022-11-16 08:40:60",
        "2022-11-16",
    ),
    *(
        "2022-11-16T08:40:05",
        "2022-11-16 08:40:05.0",
        "2022-11-16 8:40:05",
        "0000-01-01 00:00:00",
    ),
    *(
        "2022-03-13 02:30:00",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
    ),
    *("like", "Like", "true", "{}", '"view"', "Télé \U0001f4f1"),
]
EDGE_CASE_JSON = [
    *("null", "true", "1.0", "1e2", "1e999", "-0", "01", "NaN", "9" * 50),
    *("[]", "[1]", "{}", '{"a":1,"a":2}', "'x'", '"\\u0031"'),
]


def make_feed_lines():
    valid_line = "\t".join(FEED_FIELDS)
    mutated_lines = [
        "\t".join([*FEED_FIELDS[:i], value, *FEED_FIELDS[i + 1 :]])
        for i in range(8)
        for value in EDGE_CASE_TEXTS
    ]
    return [
        valid_line,
        valid_line,
        None,
        "",
        valid_line + "\t",
        "\t" * 7,
        "\t".join(["\\N"] * 8),
        valid_line.replace("\t", ","),
        *mutated_lines,
    ]


def format_json_object(fields):
    return "{" + ",".join(f'"{key}":{value}' for key, value in fields.items()) + "}"


def make_message_lines():
    valid_line = format_json_object(MESSAGE_FIELDS)
    values = EDGE_CASE_JSON + [
        json.dumps(text, ensure_ascii=False) for text in EDGE_CASE_TEXTS
    ]
    mutated_lines = [
        format_json_object(MESSAGE_FIELDS | {key: value})
        for key in [*MESSAGE_FIELDS, "seal", "AGE"]
        for value in values
    ]
    suffixed_lines = [
        valid_line + suffix
        for suffix in (
            " \t\r\n",
            " x",
            "}",
            "]",
            ",",
            valid_line,
            "," + valid_line,
            ",null",
            ',{"seal":"1"}]',
        )
    ]
    truncated_lines = [valid_line[:length] for length in range(len(valid_line))]
    other_lines = [
        None,
        " ",
        "{}",
        "null",
        "7",
        '"text"',
        f"[{valid_line}]",
        f" {valid_line}",
        valid_line.upper(),
        valid_line[:-1] + ",}",
    ]
    return [
        valid_line,
        valid_line,
        *mutated_lines,
        *suffixed_lines,
        *truncated_lines,
        *other_lines,
    ]


def parse_value(value, data_type):
    if value is None:
        return None
    if data_type in (STRING, TIMESTAMP):
        if not isinstance(value, str):
            raise ValueError(value)
        if (
            data_type == TIMESTAMP
            and str(datetime.strptime(value, "%Y-%m-%d %H:%M:%S")) != value
        ):
            raise ValueError(value)
        return value if data_type == STRING else datetime.fromisoformat(value)
    limit = 2**63 if data_type == BIGINT else 2**31
    if not re.fullmatch("-?[0-9]+", str(value)) or not -limit <= int(value) < limit:
        raise ValueError(value)
    return int(value)


def outcome(values, schema, required_columns):
    null_row = dict.fromkeys(schema.names)
    if values is None:
        return null_row | {"reason": "shape"}
    try:
        row = {
            field.name: parse_value(value, field.dataType)
            for field, value in zip(schema, values)
        }
    except ValueError:
        return null_row | {"reason": "type"}
    if any(row[name] is None for name in required_columns):
        return null_row | {"reason": "missing"}
    if row.get("action", "view") not in ("view", "like"):
        return null_row | {"reason": "action"}
    return row | {"reason": None}


def feed_outcome(line):
    fields = [None if field == "\\N" else field for field in (line or "").split("\t")]
    return outcome(
        fields if len(fields) == 8 else None, FEED_EVENT_SCHEMA, ["user_id", "time"]
    )


def message_outcome(line):
    try:
        record = json.loads(line or "", parse_constant=int)
    except ValueError:
        record = None
    keys = ["user_id", "reciever_id", "time", "os", "gender", "age"]
    values = [record.get(key) for key in keys] if isinstance(record, dict) else None
    return outcome(values, MESSAGE_EVENT_SCHEMA, ["user_id", "receiver_id", "time"])


@pytest.fixture(scope="module")
def damaged(tmp_path_factory):
    exports = {
        "feed_export": enumerate(make_feed_lines()),
        "message_export": enumerate(make_message_lines()),
    }
    return write_dataset(tmp_path_factory.mktemp("exports"), **exports)


@pytest.mark.parametrize("folder", ["sample", "damaged"])
@pytest.mark.parametrize(
    ("load", "table", "expected"),
    [
        (feed_export_load, "feed_export", feed_outcome),
        (message_export_load, "message_export", message_outcome),
    ],
)
def test_every_line_matches_reference_validation(
    spark, request, folder, load, table, expected
):
    data_dir = request.getfixturevalue(folder)
    lines_by_id = {row["line_id"]: row["line"] for row in read_rows(data_dir, table)}
    loaded_rows = records(load(spark, data_dir))
    assert sorted(row["line_id"] for row in loaded_rows) == sorted(lines_by_id)
    results = [(lines_by_id[row.pop("line_id")], row) for row in loaded_rows]
    assert [(line, row) for line, row in results if row != expected(line)] == []


def test_text_load_is_idempotent_and_writes_readable_log(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target_path = str(tmp_path / "target")
    valid_line = "\t".join(FEED_FIELDS)
    landing_dir.mkdir()
    (landing_dir / "first.tsv").write_text(f"{valid_line}\n{valid_line}\nbroken\n")
    assert [
        load_feed_export(spark, str(landing_dir), target_path, text=True).count()
        for _ in range(2)
    ] == [3, 3]
    (landing_dir / "second.tsv").write_text(valid_line.replace("11-16", "11-17"))
    assert (
        load_feed_export(
            spark, str(landing_dir), target_path, text=True, now=datetime(2022, 11, 18)
        ).count()
        == 4
    )
    log_df = scan_feed_actions(spark, f"{target_path}/lines/to=log")
    assert [log_date.day for (log_date,) in sorted_tuples(log_df, "log_date")] == [
        16,
        16,
        17,
    ]
    assert sorted_tuples(log_df.where("log_date = '2022-11-17'"), "received_at") == [
        (datetime(2022, 11, 18),)
    ]
    (rejected_row,) = records(spark.read.parquet(f"{target_path}/lines/to=quarantine"))
    assert (rejected_row["line"], rejected_row["reason"]) == ("broken", "shape")
    assert rejected_row["source_file"].endswith("first.tsv")


def test_retry_after_post_write_failure_creates_no_duplicates(spark, damaged, tmp_path):
    export_path = f"{damaged}/message_export.parquet"
    with failing_write(1, after_writing=True):
        load_message_export(spark, export_path, str(tmp_path))
    result_df = load_message_export(spark, export_path, str(tmp_path))
    assert sorted(sorted_tuples(result_df, "line_id")) == [
        (line_id,) for line_id in range(len(make_message_lines()))
    ]


def test_load_raises_on_schema_mismatch(spark, awkward, tmp_path):
    with pytest.raises(SchemaMismatchError, match="line is missing"):
        load_message_export(spark, log_paths(awkward)[1], str(tmp_path))
