import random
from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

from feedgauge.jobs.alerts import check_alerts, correct_alerts
from feedgauge.operators import buckets, detectors
from feedgauge.operators.detectors import DetectorConfig
from feedgauge.operators.diagnosis import alert_root_causes
from feedgauge.plans import alerts as queries
from feedgauge.plans.alerts_sql import ALERT_BACKTEST_SQL
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.schemas import DOUBLE, STRING, TIMESTAMP, columns
from tests.support import (
    assert_same_rows,
    failing_write,
    make_feed_df,
    feed_row,
    make_df,
    log_paths,
    make_message_df,
    message_row,
    records,
    run_sql,
    sorted_tuples,
    write_dataset,
)


def bucket(number):
    return datetime(2022, 11, 14) + timedelta(minutes=15 * number)


def make_series_df(spark, values):
    rows = [("views", bucket(i), value) for i, value in enumerate(values)]
    return make_df(spark, rows, columns(metric=STRING, ts=TIMESTAMP, value=DOUBLE))


def collect_ordered(df, *column_names):
    return [
        tuple(row[name] for name in column_names)
        for row in records(buckets.order_series(df))
    ]


SPIKE = [10, 12, 11, 13, 12, 11, 40]
OSCILLATING_SERIES = [10] * 92 + [8, 12, 8, 12, 8, 12]


def test_spike_exceeds_trailing_iqr_fences(spark):
    assert collect_ordered(
        detectors.detect_iqr(make_series_df(spark, SPIKE)),
        "q25",
        "q75",
        "low",
        "up",
        "is_anomaly",
    ) == [
        *[(None, None, None, None, 0)] * 4,
        *[(11, 12, 8, 15, 0)] * 2,
        (11, 13, 7, pytest.approx(49 / 3), 1),
    ]


def test_chart_fences_use_centered_window(spark):
    smoothed_df = detectors.smooth_fences(
        detectors.iqr_fences(make_series_df(spark, SPIKE))
    )
    assert (
        collect_ordered(smoothed_df, "low") == [(None,)] * 2 + [(8,)] * 2 + [(7,)] * 3
    )


@pytest.mark.parametrize("length", [4, 6, 7])
def test_rolling_quartiles_interpolate_for_custom_window_lengths(spark, length):
    values = [None if i == 12 else random.Random(i).random() for i in range(30)]
    actual = collect_ordered(
        detectors.rolling_quartiles(
            make_series_df(spark, values), DetectorConfig(length=length)
        ),
        "q25",
        "q75",
    )
    for i, fraction in enumerate((0.25, 0.75)):
        expected = pd.Series(values).rolling(length).quantile(fraction)
        pd.testing.assert_series_equal(pd.Series([row[i] for row in actual]), expected)


@pytest.mark.parametrize(
    ("values", "verdict"),
    [
        ([*OSCILLATING_SERIES, 14.5], ("seasonal", 10, pytest.approx(0.45))),
        ([*OSCILLATING_SERIES, 14.4], (None, None, None)),
        ([*OSCILLATING_SERIES[1:], 14.5], (None, None, None)),
        ([None, *OSCILLATING_SERIES[1:], 14.5], (None, None, None)),
        ([*OSCILLATING_SERIES, 42], ("iqr", 12, 2.5)),
        ([*OSCILLATING_SERIES, None], (None, None, None)),
        ([0] * 9 + [1], ("iqr", 0, None)),
    ],
    ids=[
        "beyond the band",
        "on the band",
        "short history",
        "null in the window",
        "both fire",
        "null",
        "from zero",
    ],
)
def test_detector_cascade(spark, values, verdict):
    assert (
        collect_ordered(
            detectors.evaluate_detectors(make_series_df(spark, values)),
            "detector",
            "baseline",
            "deviation",
        )[-1]
        == verdict
    )


def test_constant_series_never_alerts(spark):
    assert detectors.alert_cascade(make_series_df(spark, [0.1] * 120)).isEmpty()


@pytest.mark.parametrize(
    "tuning", [DetectorConfig(1), DetectorConfig(0.5, 8, 30), DetectorConfig(0.5, 5, 7)]
)
def test_latest_bucket_evaluation_matches_full_evaluation(spark, tuning):
    rng = random.Random(3)
    rows = [
        (f"run {length}", bucket(i), *(rng.gauss(10, 1) for _ in buckets.METRICS))
        for length in range(1, 130, 2)
        for i in range(length)
    ]
    wide_df = make_df(
        spark,
        rows,
        columns(run=STRING, ts=TIMESTAMP, **dict.fromkeys(buckets.METRICS, DOUBLE)),
    )
    keys = ["run", "metric"]
    expected_df = buckets.latest_point(
        detectors.evaluate_detectors(buckets.unpivot_metrics(wide_df), tuning, keys),
        keys,
    )
    assert set(sorted_tuples(expected_df, "detector")) == {
        ("iqr",),
        ("seasonal",),
        (None,),
    }
    assert_same_rows(
        detectors.evaluate_latest_bucket(wide_df, tuning, ["run"]), expected_df
    )


def test_far_future_timestamp_produces_single_gap(spark):
    future_ts = datetime(9000, 1, 1)
    feed_df = make_feed_df(
        spark, [feed_row(1, time=time) for time in (*map(bucket, range(9)), future_ts)]
    )
    messages_df = make_message_df(spark, [])
    alerts_df = detectors.alert_cascade(
        buckets.gap_filled_series(feed_df, messages_df, DetectorConfig().memory)
    )
    assert sorted_tuples(alerts_df.where("metric = 'views'"), "ts", "value") == [
        (bucket(9), 0),
        (future_ts, 1),
    ]
    gaps = sorted_tuples(
        buckets.bucket_gaps(feed_df, messages_df),
        "log_name",
        "gap_start",
        "gap_end",
        "other_log_rows",
    )
    assert gaps == [
        ("feed", bucket(9), future_ts, 0),
        ("messages", bucket(0), future_ts + timedelta(minutes=15), 10),
    ]


def test_check_alerts_stores_each_alert_and_chart_once(spark, tmp_path):
    feed = [
        feed_row(1, time=bucket(i))
        for i, views in enumerate([*OSCILLATING_SERIES, 15, 99])
        for _ in range(views)
    ]
    messages = [
        message_row(1, 2, bucket(i))
        for i, sent in enumerate([1] * 98 + [3])
        for _ in range(sent)
    ]
    input_paths = log_paths(
        write_dataset(tmp_path / "data", feed_actions=feed, message_actions=messages)
    )
    outbox_path = str(tmp_path / "outbox")
    with failing_write(2, after_writing=True):
        check_alerts(
            spark,
            *input_paths,
            outbox_path,
            bucket(99),
            chat="on-call",
            dashboard="LINK",
        )
    results_df = check_alerts(
        spark,
        *input_paths,
        outbox_path,
        bucket(99) + timedelta(minutes=5),
        "on-call",
        "LINK",
    )
    assert results_df.count() == 6
    outbox = Outbox(spark, outbox_path)
    assert set(sorted_tuples(outbox.texts.read(), "kind", "run", "recipient")) == {
        ("alert", "20221115T003000", "on-call")
    }
    assert [
        text.split("\n")[1:]
        for (text,) in sorted(sorted_tuples(outbox.texts.read(), "message"))
    ] == [
        [
            "Current value: 3.00",
            "Deviation from the previous value: 200.00%",
            "Dashboard: LINK",
        ],
        [
            "Current value: 15.00",
            "Deviation from yesterday's value: 50.00%",
            "Dashboard: LINK",
        ],
    ]
    assert sorted_tuples(
        outbox.charts.read().groupBy("run", "chart", "series").count()
    ) == [
        *(
            ("20221115T003000", "messages", series, 99)
            for series in ("actual", "low", "up")
        ),
        *(
            ("20221115T003000", "views", series, 99)
            for series in ("today", "yesterday")
        ),
    ]


def test_root_causes_identify_injected_anomalies(spark):
    """Sixty users have identical activity, with anomalies injected in buckets 10, 20, 30, 40, 50 and 60."""
    feed = []
    messages = [message_row(7, 1, bucket(10), os="Android", gender=1, age=22)] * 500
    for i in range(65):
        for user in range(60):
            profile = {
                "os": ["iOS", "Android", "Web"][user % 3],
                "gender": user % 2,
                "age": 20 + user % 5,
            }
            likes = (
                0
                if i == 30 and profile["os"] == "iOS" and profile["gender"] == 1
                else 1
            )
            actions = ["view"] * (8 if i == 40 else 4) + ["like"] * likes
            if not (i == 20 and profile["os"] == "Web"):
                feed += [
                    feed_row(user, action, bucket(i), **profile) for action in actions
                ]
            num_messages = (
                5 if (i, profile["os"]) == (50, "Web") else 2 if i == 60 else 1
            )
            messages += [message_row(user, 1, bucket(i), **profile)] * num_messages
    messages += [
        message_row(7, 1, bucket(i), os="Android", gender=1, age=22) for i in (50, 60)
    ] * 70
    causes_df = alert_root_causes(
        make_feed_df(spark, feed), make_message_df(spark, messages)
    )
    assert sorted(
        sorted_tuples(causes_df, "ts", "metric", "cause", "contribution")
    ) == [
        (bucket(10), "messages", "user_id=7", 500),
        (bucket(20), "feed_users", "os=Web", -20),
        (bucket(20), "likes", "os=Web", -20),
        (bucket(20), "views", "os=Web", -80),
        (bucket(30), "ctr", "os=iOS, gender=male", pytest.approx(-10 / 240)),
        (bucket(30), "likes", "os=iOS, gender=male", -10),
        (bucket(40), "ctr", "everyone", -0.125),
        (bucket(40), "views", "everyone", 240),
        (bucket(50), "messages", "os=Web", 80),
        (bucket(50), "messages", "user_id=7", 70),
        (bucket(60), "messages", "unexplained", 130),
    ]


def test_every_alert_has_one_minimal_sufficient_set_of_causes(spark, data_dir):
    alerts = {
        (row["metric"], row["ts"]): row
        for row in records(run_sql(data_dir, ALERT_BACKTEST_SQL))
    }
    causes_by_alert = defaultdict(list)
    for row in sorted(
        records(queries.alert_root_causes(spark, data_dir)),
        key=lambda row: row["place"],
    ):
        causes_by_alert[row["metric"], row["ts"]].append(row)
    assert causes_by_alert.keys() == alerts.keys()
    for key, causes in causes_by_alert.items():
        assert len({row["cut"] for row in causes}) == causes[0]["place"] == 1
        assert len({row["cause"] for row in causes}) == len(causes)
        if alerts[key]["baseline"] not in (None, alerts[key]["value"]):
            shares = [
                row["contribution"] / (alerts[key]["value"] - alerts[key]["baseline"])
                for row in causes
            ]
            assert shares == pytest.approx(
                [row["explained_share"] for row in causes], abs=1e-8
            )
            assert sum(shares) > 0.8 - 1e-8 > sum(shares) - min(shares)


def test_root_causes_list_minimal_set_of_spammers_but_no_ordinary_new_users(spark):
    """Each bucket has different senders. Bucket 10 adds 40 spammers, and bucket 20 doubles the ordinary senders."""
    feed = [feed_row(1, time=bucket(i)) for i in range(25)]
    messages = []

    def add_messages(user, bucket_index, count):
        messages.extend(
            [
                message_row(
                    user, 1, bucket(bucket_index), gender=user % 2, age=20 + user % 5
                )
            ]
            * count
        )

    for i in range(25):
        for user in range(1000 * i, 1000 * i + (60 if i == 20 else 30)):
            add_messages(user, i, 1 + user % 3)
    for spammer in range(-40, 0):
        add_messages(spammer, 10, 20)
    causes_df = alert_root_causes(
        make_feed_df(spark, feed), make_message_df(spark, messages)
    ).where("metric = 'messages'")
    spammers = {(bucket(10), f"user_id={spammer}") for spammer in range(-40, 0)}
    reported_causes = set(sorted_tuples(causes_df, "ts", "cause"))
    assert (
        reported_causes - spammers == {(bucket(20), "everyone")}
        and len(reported_causes & spammers) == 32
    )


def test_retry_stores_each_correction_once(spark, awkward, tmp_path):
    def run_corrections():
        return correct_alerts(
            spark,
            f"{awkward}/job_runs.parquet",
            *log_paths(awkward),
            str(tmp_path),
            "on-call",
        )

    with failing_write(1, after_writing=True):
        run_corrections()
    corrections = sorted_tuples(
        run_corrections().where("status != 'confirmed'"), "recipient", "message"
    )
    assert (
        sorted_tuples(Outbox(spark, str(tmp_path)).texts.read(), "recipient", "message")
        == corrections
    )
    assert "on-call" in dict(corrections)
