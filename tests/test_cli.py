from datetime import date

import pytest

from feedgauge import cli
from feedgauge.functions.clock import DateRange
from tests.support import log_paths, sorted_tuples


def test_job_runs_with_cli_options(spark, four_users, tmp_path, capsys):
    feed_path, _ = log_paths(four_users)
    cli.main(
        [
            "feed-report",
            "--feed",
            feed_path,
            "--outbox",
            str(tmp_path),
            "--run-date",
            "2022-11-15",
            "--chat",
            "team",
        ]
    )
    assert "Feed report for 2022-11-14" in capsys.readouterr().out
    assert sorted_tuples(spark.read.parquet(f"{tmp_path}/texts"), "recipient") == [
        ("team",)
    ]


def test_named_query_result_can_be_saved(spark, four_users, tmp_path):
    cli.main(
        [
            "query",
            "--query",
            "daily_message_totals",
            "--data",
            four_users,
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == [
        (date(2022, 11, 14), 5)
    ]


def test_stream_without_interval_processes_available_data_and_stops(
    spark, four_users, tmp_path
):
    cli.main(
        ["stream-kpis", "--feed", log_paths(four_users)[0], "--target", str(tmp_path)]
    )
    assert sorted_tuples(spark.read.parquet(f"{tmp_path}/kpis"), "users") == [(3,)]


def test_periods_and_pairs_are_parsed():
    arguments = "linearized-test --feed f --output o --period 2022-11-02..2022-11-08 --pairs 1,2 0,3"
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.period, options.pairs) == (
        DateRange(date(2022, 11, 2), date(2022, 11, 8)),
        [(1, 2), (0, 3)],
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_fails_without_required_arguments(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command])
    assert "the following arguments are required" in capsys.readouterr().err


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in cli.QUERIES.items()
    )
