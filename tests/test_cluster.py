"""Tests for joins on skewed keys."""

import pytest
from pyspark.sql.functions import col, explode, lit, when

from feedgauge import cluster
from tests.support import assert_same_rows, track_shuffled_rows, sorted_tuples


@pytest.mark.parametrize("broadcast_rows", [0, cluster.COUNTED_BROADCAST_ROWS])
def test_join_with_counts_matches_plain_join_when_broadcast_or_salted(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(cluster, "COUNTED_BROADCAST_ROWS", broadcast_rows)
    id_col = col("id")
    skewed_df = spark.range(3000).withColumn(
        "key", when(id_col % 3 == 0, -1).when(id_col % 7 > 0, id_col % 1100)
    )
    counts_df = skewed_df.groupBy("key").count().where(col("count") > 1)
    joined_df = cluster.salted_join_with_counts(
        skewed_df, counts_df, "key", "count", spread_by="id"
    )
    assert sorted(sorted_tuples(joined_df)) == sorted(
        sorted_tuples(skewed_df.join(counts_df, "key"))
    )
    assert cluster.salted_join_with_counts(
        skewed_df, counts_df.where(lit(False)), "key", "count", spread_by="id"
    ).isEmpty()


def test_only_hot_keys_are_salted_and_all_rows_are_preserved(spark):
    skewed_df = spark.range(6000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 50)
    )
    groups = sorted_tuples(
        cluster.salt_hot_keys(skewed_df, 6000, "key", spread_by="id")
        .groupBy("key", "share")
        .count()
    )
    assert {key for key, salt, _ in groups if salt is not None} == {-1}
    assert (
        sum(size for *_, size in groups) == 6000
        and max(size for *_, size in groups) < 1.3 * cluster.UNSPLIT_ROWS
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_replicates_only_hot_key_rows(spark, monkeypatch, how):
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", 0)
    id_col = col("id")
    skewed_df = spark.range(30_000).withColumn(
        "key", when(id_col % 3 == 0, -1).when(id_col % 7 > 0, id_col % 200)
    )
    lookup_df = spark.range(-1, 150).select(
        id_col.cast("int").alias("key"), explode(lit([1, 2])).alias("fact")
    )
    with track_shuffled_rows(spark) as shuffled_rows:
        joined = cluster.lookup_join(
            skewed_df, lookup_df, 302, "key", spread_by="id", how=how
        ).toArrow()
    assert_same_rows(joined, skewed_df.join(lookup_df, "key", how))
    assert 0 < sum(shuffled_rows) < 33_000
