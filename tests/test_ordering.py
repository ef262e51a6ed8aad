"""Test running totals, ranks, order statistics and lookups, and that skewed groups are spread across tasks."""

import random
from itertools import accumulate

import pytest

from pulsegate.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    iter_chunks,
    salted_join,
)
from pulsegate.operators.ordering import Ordering, order_statistics, range_boundaries
from pulsegate.sources.tables import create_small_table


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("borders", [[], [-5, 3, 4, 17, 50, 51, 90, 400]])
def test_running_totals_and_lead_values_are_independent_of_range_boundaries(
    spark, borders, descending
):
    rng = random.Random(1)
    keys_per_team = [rng.sample(range(99), size) for size in (60, 7, 1)]
    rows = [
        (team, key, rng.randint(0, 9))
        for team, keys in enumerate(keys_per_team)
        for key in keys
    ]
    ordering = Ordering(["team"], "key", borders, descending)
    partitioned_df = ordering.arrange(
        create_small_table(spark, rows, "team INT, key INT, amount INT")
    )
    actual = ordering.running_totals(
        ordering.with_neighbours(partitioned_df, ["amount"]), ["amount"]
    ).collect()
    for team in range(3):
        team_rows = sorted(
            (row for row in actual if row.team == team),
            key=lambda row: row.key,
            reverse=descending,
        )
        amounts = [
            amount
            for group, _, amount in sorted(rows, reverse=descending)
            if group == team
        ]
        assert [row.running_amount for row in team_rows] == list(accumulate(amounts))
        assert {row.total_amount for row in team_rows} == {sum(amounts)}
        assert [row.next_amount for row in team_rows] == [*amounts[1:], None]
        assert [row.is_first for row in team_rows] == [True] + [False] * (
            len(team_rows) - 1
        )


def test_skewed_group_with_clustered_scores_is_split_into_small_ranges(spark):
    scores_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 40) AS run_id", "0.4D + id * 1e-15 AS score"
    )
    partitioned_df = Ordering(
        ["run_id"], "score", range_boundaries(scores_df, "score")
    ).arrange(scores_df)
    max_window_rows = (
        partitioned_df.groupBy("run_id", "_range")
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )
    assert max_window_rows < 100_000 / 20


def test_order_statistics_use_tiebreaker_for_equal_keys(spark):
    df = spark.range(10).selectExpr(
        "0 AS group_no", "id DIV 5 AS key", "-id AS other", "1 AS weight"
    )
    assert tuple(
        order_statistics(df, 1, ["6"], tie="other").select("key", "tie").first()
    ) == (1, -8)


@pytest.mark.parametrize(
    ("limit", "join"), [("1000", "BroadcastHashJoin"), ("100", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, configure, limit, join):
    configure(BROADCAST_LIMIT_SETTING, limit)
    joined_df = Lookup(spark.range(3).selectExpr("id", "'x' AS note"), ["id"]).attach(
        spark.range(2, 4)
    )
    assert dict(joined_df.collect()) == {2: "x", 3: None}
    assert join in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(60_000).selectExpr(
        "id AS row_no", "IF(id % 4 = 0, id, 7) AS id"
    )
    lookup_df = spark.range(50_000).selectExpr("id", "-id AS note")
    joined_df = salted_join(skewed_df, lookup_df, "id")
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "id").collect()
    )
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(count for _, count in partition_sizes) < 45_000 / 3


def test_iter_chunks_yields_all_rows(spark):
    for row_count, expected_sizes in ((0, [0]), (3, [3]), (7, [3, 3, 1])):
        assert [
            len(chunk) for chunk in iter_chunks(spark.range(row_count), 3)
        ] == expected_sizes


def test_shuffled_lookup_distributes_skewed_key_without_aqe(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 800, numPartitions=8).selectExpr("id DIV 800 AS id")
    joined_df = Lookup(spark.range(3).selectExpr("id", "'x' AS note"), ["id"]).attach(
        skewed_df
    )
    partition_sizes = (
        joined_df.selectExpr("note", "spark_partition_id() AS task")
        .toPandas()
        .value_counts()
    )
    assert sum(partition_sizes) == 800 and max(partition_sizes) <= 400
