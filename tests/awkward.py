"""A small synthetic dataset of edge cases that rarely appear in realistic logs."""

import random
from datetime import date, datetime, timedelta

from tests.support import feed_row, message_row, write_dataset

START = datetime(2022, 10, 19)
BUSY_FROM = datetime(2022, 11, 13, 18)
END = datetime(2022, 11, 15, 21)
FEED_OUTAGE = (datetime(2022, 11, 15, 9), datetime(2022, 11, 15, 10, 10))
FULL_OUTAGE = (datetime(2022, 11, 9, 20), datetime(2022, 11, 11, 3))

HOT_USER = 2**63 - 1
USERS = [None, 0, -7, -(2**63), 2**53 + 1, *range(1, 70)]
OS_VALUES = [
    None,
    "",
    "ios",
    "iOS ",
    "Télé",
    "Télé",
    "\U0001f4f1" * 10,
    "￮",
    "x" * 300,
]
ARRIVAL_DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (-3000, -0.5, 900, 900.000001, 1800, 5000, 150_000, 300_000)
]

EXPERIMENTS = [
    (1, "ordinary", date(2022, 11, 2), date(2022, 11, 8), 1, 2),
    (2, "shares an arm", date(2022, 11, 5), date(2022, 11, 20), 2, 3),
    (3, "no treated users", date(2022, 11, 1), date(2022, 11, 3), 0, 9),
    (4, "no control users", date(2022, 11, 1), date(2022, 11, 3), 9, 0),
    (5, None, date(2023, 1, 1), date(2023, 1, 2), 0, 1),
    (6, "ends before it starts", date(2022, 11, 8), date(2022, 11, 2), 0, 1),
    (
        7,
        "control of one user without views",
        date(2022, 11, 3),
        date(2022, 11, 3),
        7,
        1,
    ),
    (8, "no variance", date(2022, 11, 3), date(2022, 11, 4), 5, 6),
]


def write_edge_case_dataset(folder):
    rng = random.Random(11)
    return write_dataset(
        folder,
        feed_actions=_feed(rng),
        message_actions=_generate_messages(rng),
        experiments=EXPERIMENTS,
        job_runs=_generate_job_runs(rng),
        stored_slices=_generate_stored_slices(),
    )


def _random_time(rng):
    start = BUSY_FROM if rng.random() < 0.5 else START
    time = start + (END - start) * rng.random()
    if rng.random() < 0.2:
        time = time.replace(minute=time.minute // 15 * 15, second=0, microsecond=0)
    return _random_time(rng) if FULL_OUTAGE[0] <= time < FULL_OUTAGE[1] else time


def _random_event(rng):
    user_id = HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)
    seed, time = abs(user_id or 0), _random_time(rng)

    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    return {
        "user_id": user_id,
        "time": maybe_edge_case(time, time, time, None),
        "received_at": time + maybe_edge_case(timedelta(seconds=1), *ARRIVAL_DELAYS),
        "os": maybe_edge_case(["iOS", "Android"][seed % 3 % 2], *OS_VALUES),
        "gender": maybe_edge_case(seed // 4 % 2, None, 2),
        "age": maybe_edge_case(18 + seed % 7, None, -1, 122),
        "exp_group": maybe_edge_case(seed % 4, None, 0, 1, 2),
    }


def _add_redeliveries(rng, rows):
    redeliveries = [
        row | {"received_at": row["received_at"] + rng.choice(ARRIVAL_DELAYS[2:])}
        for row in rng.sample(rows, 150)
    ]
    rows = rows + redeliveries + rng.sample(rows, 150)
    rng.shuffle(rows)
    return rows


def _feed(rng):
    actions = ["view"] * 12 + ["like"] * 4 + [None, "View", "like "]
    rows = [
        feed_row(
            action=rng.choice(actions),
            post_id=rng.choice([None, 1, 2, 3]),
            **_random_event(rng),
        )
        for _ in range(6000)
    ]
    rows = [
        row
        for row in rows
        if not (row["time"] and FEED_OUTAGE[0] <= row["time"] < FEED_OUTAGE[1])
    ]
    day = datetime(2022, 11, 3)
    rows += [feed_row(500, "like", day, exp_group=7)]
    rows += [
        feed_row(600 + user, action, day, exp_group=5 + user % 2)
        for user in range(14)
        for action in ["view"] * 10 + ["like"]
    ]
    rows += [feed_row(3, "view", datetime(2022, 11, 15, 19, 50))] * 400
    return _add_redeliveries(rng, rows)


def _generate_messages(rng):
    receivers = [*USERS, *[HOT_USER] * 30, 1000, 1001]
    rows = [
        message_row(receiver_id=rng.choice(receivers), **_random_event(rng))
        for _ in range(3000)
    ]
    return _add_redeliveries(rng, rows)


def _generate_job_runs(rng):
    alert_schedule = [
        datetime(2022, 11, 15) + timedelta(minutes=15 * step)
        for step in range(0, 90, 2)
    ]
    alert_schedule += [START, datetime(2022, 11, 11, 1), datetime(2023, 3, 12, 2, 30)]
    report_schedule = [START + timedelta(days=day, hours=11) for day in range(40)]
    attempts = [
        (
            job,
            scheduled_at,
            attempt,
            scheduled_at + timedelta(minutes=rng.choice([0, 0, 0.3, 5, 16])),
        )
        for job, schedule in (
            ("alerts", alert_schedule),
            ("feed_report", report_schedule),
        )
        for scheduled_at in schedule
        for attempt in range(1, rng.randint(1, 3) + 1)
    ]
    return [
        (
            1000 - i,
            *attempt,
            rng.choice(["success", "success", "failed"]),
            rng.choice([None, "", " ", "team"]),
        )
        for i, attempt in enumerate(attempts)
    ]


def _generate_stored_slices():
    def make_day_rows(day, *slices):
        return [
            (day, dimension, value, amount, 1, 2, 3, 4, 5)
            for dimension, value, amount in slices
        ]

    int32_max = 2**31 - 1
    return [
        *make_day_rows(
            date(2022, 10, 1),
            ("os", "iOS", 5),
            ("gender", None, 5),
            ("age", "25.0", 5),
            ("age", "25", 4),
        )
        * 2,
        *make_day_rows(
            date(2022, 10, 2),
            ("os", "1.0", 5),
            ("age", "25.0.0", 5),
            ("age", "2.0\n", 5),
        ),
        *make_day_rows(
            date(2022, 10, 3),
            ("os", "a", int32_max),
            ("os", "b", int32_max),
            ("gender", "male", 1),
            ("age", "1", 1),
        ),
        *make_day_rows(date(2022, 10, 4), ("city", "Rome", 1)),
        *make_day_rows(
            date(2022, 10, 20),
            ("os", "iOS", 1),
            ("gender", "male", 1),
            ("age", "1", 1),
            ("Age", "1.0", 9),
        ),
        *make_day_rows(date(2022, 11, 14), ("os", "retired", 9)),
    ]
