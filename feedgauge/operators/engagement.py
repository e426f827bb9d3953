"""Daily engagement metrics per user.

A user can have multiple profiles on one day, so the grain is user, day and profile. Messages do not include
the receiver's profile, so received counts are computed per user and day and repeated on each profile row.

Every step aggregates before joining to avoid skew: even an account with a third of all events becomes a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, when

from feedgauge.functions.clock import event_day
from feedgauge.functions.labels import PROFILE_COLUMNS
from feedgauge.functions.measures import action_flags, total, totals
from feedgauge.functions.sketches import distinct_count
from feedgauge.operators.filters import filter_attributed
from feedgauge.sources.schemas import MEASURES

USER_DAY_KEY = ("user_id", "event_date")
USER_PROFILE_DAY_KEY = (*USER_DAY_KEY, *PROFILE_COLUMNS)
FEED_MEASURES = ("views", "likes")
SENT_MEASURES = ("messages_sent", "users_sent")
RECEIVED_MEASURES = ("messages_received", "users_received")


def to_feed_counts(feed: DataFrame) -> DataFrame:
    """Convert feed events with a user and timestamp to additive ``views`` and ``likes`` with an event date."""
    events = filter_attributed(feed).withColumn("event_date", event_day())
    return events.select(*USER_PROFILE_DAY_KEY, *action_flags())


def to_message_counts(messages: DataFrame) -> DataFrame:
    """Convert messages with a sender and timestamp to additive ``messages`` counts with a receiver and event date."""
    events = filter_attributed(messages).withColumn("event_date", event_day())
    return events.select(
        *USER_PROFILE_DAY_KEY, "receiver_id", lit(1).cast("long").alias("messages")
    )


def explode_message_participants(messages: DataFrame) -> DataFrame:
    """Explode each message into sender and receiver rows, with ``is_sender`` and the other party as ``contact``.

    Profile columns are populated only for the sender.
    """
    participants = array("user_id", "receiver_id")
    exploded = to_message_counts(messages).select(
        "*", posexplode(participants).alias("end", "party")
    )
    is_sender = col("end") == 0
    return exploded.where(col("party").isNotNull()).select(
        col("party").alias("user_id"),
        "event_date",
        *(when(is_sender, col(name)).alias(name) for name in PROFILE_COLUMNS),
        is_sender.alias("is_sender"),
        when(is_sender, col("receiver_id")).otherwise(col("user_id")).alias("contact"),
    )


def drop_unknown_profiles(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``os``, including those of users who only received messages."""
    return rows.where(col("os").isNotNull())


def fill_missing_measures(rows: DataFrame) -> DataFrame:
    """Fill null measures left by an outer join with 0. Null keys stay null."""
    return rows.fillna(0, subset=[name for name in MEASURES if name in rows.columns])


def user_feed_daily(feed: DataFrame) -> DataFrame:
    """Aggregate ``views`` and ``likes`` per user, day and profile."""
    return (
        to_feed_counts(feed).groupBy(*USER_PROFILE_DAY_KEY).agg(*totals(FEED_MEASURES))
    )


def user_sent_daily(messages: DataFrame, approximate: bool = False) -> DataFrame:
    """Count ``messages_sent`` and distinct receivers (``users_sent``) per sender, day and profile."""
    return sent_counts(to_message_counts(messages), approximate)


def user_received_daily(messages: DataFrame, approximate: bool = False) -> DataFrame:
    """Count ``messages_received`` and distinct senders (``users_received``) per receiver and day."""
    return received_counts(to_message_counts(messages), approximate)


def sent_counts(message_counts: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute ``user_sent_daily`` from raw or pre-aggregated ``to_message_counts`` output."""
    return message_counts.groupBy(*USER_PROFILE_DAY_KEY).agg(
        total("messages").alias("messages_sent"),
        distinct_count("receiver_id", approximate).alias("users_sent"),
    )


def received_counts(message_counts: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute ``user_received_daily`` from raw or pre-aggregated ``to_message_counts`` output."""
    delivered = message_counts.where(col("receiver_id").isNotNull())
    received = delivered.groupBy("receiver_id", "event_date").agg(
        total("messages").alias("messages_received"),
        distinct_count("user_id", approximate).alias("users_received"),
    )
    return received.withColumnRenamed("receiver_id", "user_id")


def join_sent_received(
    sent: DataFrame, received: DataFrame, how: str = "full"
) -> DataFrame:
    """Join sent and received counts on user and day. In a full join, users who only received get a null profile."""
    return fill_missing_measures(sent.join(received, list(USER_DAY_KEY), how))


def user_message_daily(messages: DataFrame) -> DataFrame:
    """Count daily sent and received messages and distinct contacts for every sender or receiver."""
    return join_sent_received(user_sent_daily(messages), user_received_daily(messages))


def sender_days(message_counts: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute the four message measures per sender, day and profile from raw or pre-aggregated message counts."""
    return join_sent_received(
        sent_counts(message_counts, approximate),
        received_counts(message_counts, approximate),
        how="left",
    )


def join_feed_messages(feed_days: DataFrame, message_days: DataFrame) -> DataFrame:
    """Merge the measures of both services per user, day and known profile.

    This is a full outer join, null-safe on gender and age, implemented as a union and a sum. Either input
    may therefore have multiple rows per key.
    """
    combined = drop_unknown_profiles(
        feed_days.unionByName(message_days, allowMissingColumns=True)
    )
    return combined.groupBy(*USER_PROFILE_DAY_KEY).agg(
        *totals(name for name in MEASURES if name in combined.columns)
    )


def user_day_facts(
    feed: DataFrame, messages: DataFrame, keep_feed_receipts: bool = False
) -> DataFrame:
    """Compute the six measures per user, day and known profile.

    By default, received counts appear only on rows with a sent message, as in the slice table, so messages received
    by feed-only users are dropped. With ``keep_feed_receipts``, every row includes its user's received counts.
    """
    if not keep_feed_receipts:
        return join_feed_messages(
            to_feed_counts(feed), sender_days(to_message_counts(messages))
        )
    activity = join_feed_messages(to_feed_counts(feed), user_sent_daily(messages))
    facts = join_sent_received(activity, user_received_daily(messages), how="left")
    return facts.select(*USER_PROFILE_DAY_KEY, *MEASURES)


def receipt_loss_audit(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile the messages ``delivered`` each day with those ``counted`` in the slice table.

    A message is counted once per known profile its receiver sent from that day. Counts beyond the first are
    reported as ``overcounted``. With no such profile, the message is ``lost_feed_user`` if the receiver has
    feed events with a known profile that day, and ``lost_unknown`` otherwise.
    """
    message_counts = to_message_counts(messages)
    receipts = message_counts.where(col("receiver_id").isNotNull()).select(
        col("receiver_id").alias("user_id"), "event_date", "messages"
    )
    sender_profiles = (
        drop_unknown_profiles(message_counts).select(*USER_PROFILE_DAY_KEY).distinct()
    )
    feed_counts = drop_unknown_profiles(to_feed_counts(feed))
    receivers = (
        receipts.unionByName(
            sender_profiles.select(*USER_DAY_KEY, lit(1).alias("profiles")),
            allowMissingColumns=True,
        )
        .unionByName(
            feed_counts.select(*USER_DAY_KEY, lit(1).alias("feed_rows")),
            allowMissingColumns=True,
        )
        .groupBy(*USER_DAY_KEY)
        .agg(*totals(("messages", "profiles", "feed_rows")))
        .where(col("messages") > 0)
    )
    received = col("messages")
    profile_count = col("profiles")
    in_feed = col("feed_rows") > 0
    return receivers.groupBy("event_date").agg(
        total(received).alias("delivered"),
        total(received * profile_count).alias("counted"),
        total(when(profile_count > 1, received * (profile_count - 1))).alias(
            "overcounted"
        ),
        total(when((profile_count == 0) & in_feed, received)).alias("lost_feed_user"),
        total(when((profile_count == 0) & ~in_feed, received)).alias("lost_unknown"),
    )
