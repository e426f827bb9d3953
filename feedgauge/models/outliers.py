"""Detection of bots and shared accounts by iterative sigma clipping (the three-sigma rule)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from feedgauge.cluster import broadcast_if_small, checkpoint
from feedgauge.functions.measures import TOLERANCE
from feedgauge.operators.events import union_logs


def outlier_user_trim(
    feed: DataFrame, messages: DataFrame, sigmas: float = 3
) -> DataFrame:
    """Return each user's ``actions`` per ``service`` and the iteration they were ``removed_in`` (null for inliers).

    Each iteration removes users whose log count is more than ``sigmas`` standard deviations above the mean of the
    remaining users. All iterations run on the histogram of counts, whose length is at most the square root of twice
    the number of events, so the user data is scanned once regardless of the number of iterations.
    """
    events = union_logs(
        feed.select("user_id"), messages.select("user_id"), "service"
    ).dropna()
    users = checkpoint(
        events.groupBy("service", "user_id").agg(count("*").alias("actions"))
    )

    def find_outliers(histogram: pd.DataFrame) -> pd.DataFrame:
        log_counts = np.log(histogram["actions"].to_numpy())
        weights = histogram["users"].to_numpy()
        removed_in = np.zeros(len(histogram), dtype=np.int32)
        while True:
            is_inlier = removed_in == 0
            mean = np.average(log_counts[is_inlier], weights=weights[is_inlier])
            sigma = np.sqrt(
                np.average(
                    (log_counts[is_inlier] - mean) ** 2, weights=weights[is_inlier]
                )
            )
            is_outlier = is_inlier & (log_counts - (mean + sigmas * sigma) > TOLERANCE)
            if not is_outlier.any():
                return histogram[["service", "actions"]].assign(removed_in=removed_in)[
                    ~is_inlier
                ]
            removed_in[is_outlier] = removed_in.max() + 1

    histograms = (
        users.groupBy("service", "actions")
        .agg(count("*").alias("users"))
        .groupBy("service")
    )
    outliers = checkpoint(
        histograms.applyInPandas(
            find_outliers, "service string, actions bigint, removed_in int"
        )
    )
    labeled_users = users.join(
        broadcast_if_small(outliers, outliers.count()), ["service", "actions"], "left"
    )
    return labeled_users.select("service", "user_id", "actions", "removed_in")
