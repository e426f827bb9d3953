"""Test rollout decisions on synthetic experiments with known outcomes."""

from datetime import date, datetime

from feedgauge.jobs.experiments import decide_rollouts
from feedgauge.plans.experiments_sql import ROLLOUT_DECISIONS_SQL
from feedgauge.plans.inputs import RUN_DATE
from feedgauge.sources.outbox import Outbox
from tests.support import (
    assert_same_rows,
    failing_write,
    feed_row,
    log_paths,
    message_row,
    run_sql,
    sorted_tuples,
    write_dataset,
)

BEFORE = datetime(2022, 11, 1)
DURING = datetime(2022, 11, 2)

# Per arm: (user count, pre-period like delta, experiment like delta, message delta, expected decision).
ARMS = [
    (40, 0, 0, 0, None),
    (40, 0, 2, 0, "roll_out"),
    (40, 0, -2, 0, "reject"),
    (40, 0, 2, -2, "reject"),
    (40, 0, 0, 2, "inconclusive"),
    (80, 0, 2, 0, "suspect_split"),
    (40, 2, 2, 0, "suspect_split"),
    (1, 0, 0, 0, "no_data"),
]


def test_rollout_decisions_match_expected_and_retry_is_idempotent(spark, tmp_path):
    feed, messages = [], []
    for arm, (user_count, pre_like_delta, like_delta, message_delta, _) in enumerate(
        ARMS
    ):
        for user_id in range(300 * arm, 300 * arm + user_count):
            baseline = 2 + user_id % 3
            for time, delta in ((BEFORE, pre_like_delta), (DURING, like_delta)):
                actions = ["view"] * 8 + ["like"] * (baseline + delta)
                feed += [
                    feed_row(user_id, action, time, exp_group=arm) for action in actions
                ]
            messages += [message_row(user_id, 1, DURING)] * (baseline + message_delta)
    feed += [feed_row(0, "like", datetime(2022, 11, 15), exp_group=0)] * 100
    registry = [
        (arm, None, DURING.date(), date(2022, 11, 13 + arm % 2), 0, arm)
        for arm in range(1, len(ARMS))
    ]
    registry.append((9, "ends today", DURING.date(), RUN_DATE, 0, 1))
    data_dir = write_dataset(
        tmp_path / "data",
        feed_actions=feed,
        message_actions=messages,
        experiments=registry,
    )

    def run_job():
        return decide_rollouts(
            spark,
            *log_paths(data_dir),
            f"{data_dir}/experiments.parquet",
            outbox,
            RUN_DATE,
            "product",
        )

    outbox = f"{tmp_path}/outbox"
    with failing_write(1, after_writing=True):
        run_job()
    decisions_df = run_job()
    assert [
        decision
        for _, decision in sorted_tuples(decisions_df, "experiment_id", "decision")
    ] == [
        *(arm[-1] for arm in ARMS[1:]),
        "unfinished",
    ]
    assert_same_rows(decisions_df, run_sql(data_dir, ROLLOUT_DECISIONS_SQL))
    expected = [
        ("product", text) for (text,) in sorted_tuples(decisions_df, "message") if text
    ]
    assert (
        len(expected) == 7
        and sorted_tuples(Outbox(spark, outbox).texts.read(), "recipient", "message")
        == expected
    )
