"""Sketch-based approximate aggregations, for when an exact result does not justify shuffling every user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from feedgauge.cluster import Spill, broadcast_if_small, checkpoint
from feedgauge.functions.clock import date_sequence, seconds_between
from feedgauge.functions.distributions import seeded_hash
from feedgauge.functions.labels import (
    PROFILE_COLUMNS,
    SLICE_COLUMNS,
    dimension_value,
    explode_slices,
    explode_cases,
)
from feedgauge.functions.measures import safe_divide, total, totals
from feedgauge.functions.sketches import estimate, sketch
from feedgauge.operators.audience import SERVICES, visits
from feedgauge.operators.calendar import date_spine
from feedgauge.operators.engagement import (
    USER_DAY_KEY,
    USER_PROFILE_DAY_KEY,
    drop_unknown_profiles,
    to_feed_counts,
    explode_message_participants,
)
from feedgauge.operators.events import with_date, union_logs
from feedgauge.operators.filters import filter_attributed
from feedgauge.operators.units import FEED_METRICS

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Target number of sampled contacts per account, which gives a standard error of about 0.55%.
SAMPLED_CONTACTS = 2**15

# The pilot pass samples one in this many contacts, enough to find accounts that exceed SAMPLED_CONTACTS.
PILOT_SAMPLE_MODULUS = 2**10


def approx_daily_users(feed: DataFrame) -> DataFrame:
    """Compute approximate ``users`` and exact ``actions`` per day, for each slice and for ``all``.

    Each event updates only the HLL sketch for its day and profile, so no user ids are shuffled. Slices are built by
    merging those sketches, which is much cheaper than updating four slice sketches per event.
    """
    events = with_date(filter_attributed(feed))
    profile_sketches = events.groupBy("date", *PROFILE_COLUMNS).agg(
        sketch("user_id").alias("sketch"), count("*").alias("actions")
    )
    dimension_values = {"all": lit("all")} | {
        name: dimension_value(name) for name in PROFILE_COLUMNS
    }
    slices = explode_cases(
        "dimension",
        {name: {"dimension_value": value} for name, value in dimension_values.items()},
    )
    return (
        profile_sketches.select("date", slices, "sketch", "actions")
        .where(col("dimension_value").isNotNull())
        .groupBy("date", *SLICE_COLUMNS)
        .agg(
            estimate(hll_union_agg("sketch")).alias("users"),
            F.sum("actions").alias("actions"),
        )
    )


def approx_user_contacts(messages: DataFrame) -> DataFrame:
    """Count each user's daily messages and estimate their distinct contacts by distinct sampling (Gibbons, 2001).

    Nearly all users have too few contacts to justify a sketch, so they are counted exactly. A pilot sample finds
    the high-cardinality accounts, whose contacts are then sampled at a rate of 1 / ``every``. Both samples are based
    on contact hashes, so duplicate rows do not affect them, and no account retains many more than
    ``SAMPLED_CONTACTS`` contacts.
    """
    participants = explode_message_participants(messages)
    account_key = [*USER_DAY_KEY, "is_sender"]
    contact = col("contact")
    pilot_sample = participants.where(
        seeded_hash(0, contact) % PILOT_SAMPLE_MODULUS == 0
    ).groupBy(*account_key)
    sample_modulus = ceil(
        count_distinct(contact) * PILOT_SAMPLE_MODULUS / SAMPLED_CONTACTS
    )
    high_cardinality_accounts = Spill(
        pilot_sample.agg(sample_modulus.alias("every")).where(col("every") > 1)
    )
    sample = (
        participants.join(
            broadcast_if_small(
                high_cardinality_accounts.rows, high_cardinality_accounts.count
            ),
            account_key,
            "left",
        )
        .fillna(1, ["every"])
        .groupBy(
            *account_key,
            "every",
            when(seeded_hash(1, contact) % col("every") == 0, contact).alias("contact"),
        )
        .agg(count("*").alias("messages"))
        .withColumn("users", when(contact.isNotNull(), col("every")))
    )
    direction_filters = {"sent": col("is_sender"), "received": ~col("is_sender")}
    aggregates = (
        total(when(condition, col(measure))).alias(f"{measure}_{direction}")
        for measure in ("messages", "users")
        for direction, condition in direction_filters.items()
    )
    return sample.groupBy("event_date", "user_id").agg(*aggregates)


def daily_estimate_audit(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare ``exact`` and ``estimate`` for each distinct count published by the daily load and the feed report.

    Both are computed from the same deduplicated ids, since duplicates do not affect a sketch.
    """
    count_columns = ("exact", "estimate")
    is_sender = col("is_sender")

    def count_distinct_ids(
        df: DataFrame, keys: Sequence[str], id_column: str
    ) -> DataFrame:
        grouped_ids = df.select(*keys, id_column).distinct().groupBy(*keys)
        return grouped_ids.agg(
            count(id_column).alias("exact"),
            estimate(sketch(id_column)).alias("estimate"),
        )

    received_counts = F.max(when(~is_sender, struct(*count_columns))).over(
        Window.partitionBy(*USER_DAY_KEY)
    )
    contact_counts = count_distinct_ids(
        explode_message_participants(messages),
        [*USER_PROFILE_DAY_KEY, "is_sender"],
        "contact",
    )
    senders = contact_counts.withColumns(
        {"users_sent": struct(*count_columns), "users_received": received_counts}
    ).where(is_sender)
    # Feed rows add no contacts; they only ensure that slices without contacts appear in the output.
    slice_counts = (
        senders.unionByName(
            to_feed_counts(feed).select("event_date", *PROFILE_COLUMNS),
            allowMissingColumns=True,
        )
        .transform(drop_unknown_profiles)
        .unpivot(
            ["event_date", *PROFILE_COLUMNS],
            ["users_sent", "users_received"],
            "measure",
            "counts",
        )
        .groupBy(col("event_date").alias("date"), *PROFILE_COLUMNS, "measure")
        .agg(*(total(f"counts.{name}").alias(name) for name in count_columns))
        .select("date", explode_slices(), "measure", *count_columns)
        .groupBy("date", *SLICE_COLUMNS, "measure")
        .agg(*totals(count_columns))
    )
    user_counts = count_distinct_ids(with_date(feed), ["date"], "user_id").select(
        "date", *map(lit, ("all", "all", "users")), *count_columns
    )
    return slice_counts.union(user_counts).withColumn(
        "relative_error", safe_divide(col("estimate") - col("exact"), "exact")
    )


def audience_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of user ids per ``date`` and ``service``."""
    all_visits = union_logs(visits(feed), visits(messages), "service")
    return all_visits.groupBy("date", "service").agg(sketch("user_id").alias("sketch"))


def rolling_users(
    sketches: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct ``users`` over the ``window_days`` ending on each date, using only ``audience_sketches``."""
    keys = ["service", "window_days", "date"]
    window_days = explode(lit(list(windows)))
    estimates = (
        sketches.withColumn("service", explode(array("service", lit("any"))))
        .withColumn("window_days", window_days)
        .withColumn(
            "date",
            explode(
                date_sequence(col("date"), date_add("date", col("window_days") - 1))
            ),
        )
        .groupBy(*keys)
        .agg(estimate(hll_union_agg("sketch")).alias("users"))
    )
    calendar = date_spine(sketches).withColumn("service", explode(lit(list(SERVICES))))
    return (
        calendar.withColumn("window_days", window_days)
        .join(estimates, keys, "left")
        .fillna(0, ["users"])
    )


def audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of every pair of daily audiences from ``audience_sketches``.

    There are two audiences per day, so the number of pairs depends on the number of days, not the number of users.
    """
    audiences = checkpoint(sketches.withColumn("users", estimate("sketch")))
    left, right = (
        audiences.select(
            *(col(name).alias(f"{name}_{suffix}") for name in audiences.columns)
        )
        for suffix in "ab"
    )
    union_size = estimate(hll_union("sketch_a", "sketch_b"))
    intersection_size = col("users_a") + col("users_b") - col("users_either")
    return (
        left.withColumn(
            "date_b", explode(audiences.select(collect_set("date")).scalar())
        )
        .join(right, "date_b")
        .where(struct("date_a", "service_a") < struct("date_b", "service_b"))
        .withColumn("users_either", union_size)
        .withColumn(
            "users_both",
            greatest(
                least(intersection_size, "users_a", "users_b", "users_either"), lit(0)
            ),
        )
        .select(
            "date_a", "service_a", "date_b", "service_b", "users_either", "users_both"
        )
    )


def _percentiles(
    df: DataFrame, by: Sequence[str], levels: Sequence[int], denominator: int
) -> DataFrame:
    """Return the approximate percentile of ``value`` per group and ``level``, with the group's non-null count ``n``."""
    quantiles = percentile_approx(
        "value", [level / denominator for level in levels], PERCENTILE_ACCURACY
    )
    return (
        df.where(col("value").isNotNull())
        .groupBy(*by)
        .agg(count("*").alias("n"), quantiles.alias("value"))
        .select(*by, "n", inline(arrays_zip(lit(list(levels)).alias("level"), "value")))
    )


def unit_quantiles(
    units: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of views, likes and CTR per arm."""
    metric_values = units.unpivot("exp_group", list(FEED_METRICS), "metric", "value")
    return _percentiles(
        metric_values, ["exp_group", "metric"], percentiles, 100
    ).select(
        "exp_group",
        "metric",
        col("level").alias("percentile"),
        col("n").alias("users"),
        "value",
    )


def arrival_delays(
    feed: DataFrame,
    messages: DataFrame,
    permilles: Sequence[int] = (500, 950, 990, 999),
) -> DataFrame:
    """Compute approximate percentiles of ingestion delay (seconds from event time to arrival) per log and day."""
    delay = seconds_between(col("time"), col("received_at")).alias("value")
    delays = union_logs(
        *(with_date(log).select("date", delay) for log in (feed, messages)),
        label="log_name",
    )
    return _percentiles(delays, ["log_name", "date"], permilles, 1000).select(
        "log_name",
        "date",
        col("level").alias("permille"),
        col("n").alias("events"),
        col("value").alias("delay_seconds"),
    )
