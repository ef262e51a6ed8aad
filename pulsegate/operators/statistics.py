"""Training set statistics for feature preprocessing: medians, moments, modes and category levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegate.functions.numbers import finite_or_null
from pulsegate.functions.sql import array, quoted, string, string_literals
from pulsegate.operators.ordering import (
    Ordering,
    asc_sort_keys,
    order_statistics,
    range_boundaries,
    with_row_number,
)
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.sources.storage import materialize

# The approximate median has a relative rank error of at most 1 / accuracy.
MEDIAN_SKETCH_ACCURACY = 4000

# Up to this many binary or categorical columns have low enough joint cardinality to group by as a composite key.
MAX_JOINT_COLUMNS = 8


def value_counts(
    df: DataFrame, columns: Sequence[str], weight_expr: str = "1L"
) -> DataFrame:
    """Compute the frequency (`weight`) of each numeric value (`key`, null if missing) per column (`group_no`).

    All columns are counted in a single scan. Each gets a row for missing values, even if the input is empty.
    """
    values_df = df.selectExpr(
        f"posexplode({array(finite_or_null(quoted(name)) for name in columns)})",
        weight_expr,
    )
    placeholders_df = df.sparkSession.range(
        0, len(columns), numPartitions=1
    ).selectExpr("int(id)", "double(NULL)", "0L")
    return aggregate_by(
        values_df.union(placeholders_df).toDF("group_no", "key", "weight"),
        ["group_no", "key"],
        weight="sum(weight)",
    )


def numeric_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact median, and its mean and population standard deviation after median imputation.

    Moments are centered on the median, which keeps the sums small and makes the standard deviation
    of a constant column exactly 0. Deviations are scaled by a power of two near the column's range, so
    their squares cannot overflow for any finite value.
    """
    counts_df = materialize(value_counts(df, columns))
    positions = ["(total - 1) DIV 2", "total DIV 2", "0", "total - 1"]
    scaling_df = aggregate_by(
        order_statistics(counts_df.filter("key IS NOT NULL"), len(columns), positions),
        ["group_no"],
        median_value="sum(key / 2) FILTER (WHERE pick < 2)",
        unit="pow(2, least(nvl(floor(log2(max(key / 2) - min(key / 2))), 0), 1023))",
    )
    # The scaling parameters have one row per column, so they are safe to broadcast regardless of input size.
    centered_df = with_expressions(
        counts_df.join(F.broadcast(scaling_df), "group_no", "left"),
        gap="key / unit - median_value / unit",
    )
    moments_df = aggregate_by(
        centered_df,
        ["group_no", "median_value", "unit"],
        observed_count="sum(IF(key IS NULL, 0, weight))",
        missing_count="sum(IF(key IS NULL, weight, 0))",
        mean_gap="try_divide(sum(weight * gap), sum(weight))",
        mean_square="try_divide(sum(weight * gap * gap), sum(weight))",
    )
    return with_expressions(
        moments_df, std_value="unit * sqrt(mean_square - mean_gap * mean_gap)"
    ).selectExpr(
        f"array({string_literals(columns)})[group_no] AS feature_name",
        "observed_count",
        "missing_count",
        "median_value",
        "(median_value / unit + mean_gap) * unit AS mean_value",
        "std_value",
        "IF(std_value = 0, 1D, std_value) AS divisor",
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> list[list[float]]:
    """Return the `num_bins - 1` observed values that split each column into equal-frequency bins, in ascending order."""
    if not columns:
        return []
    counts_df = materialize(value_counts(df, columns).filter("key IS NOT NULL"))
    ordering = Ordering(["group_no"], "key", range_boundaries(counts_df, "key"))
    totals_df = ordering.running_totals(ordering.arrange(counts_df), ["weight"])

    def count_cuts_before(rank_expr: str) -> str:
        return f"greatest(({rank_expr}) * {num_bins} - 1, 0) DIV total_weight"

    cuts_df = with_expressions(
        totals_df,
        cuts=f"{count_cuts_before('running_weight')} - {count_cuts_before('running_weight - weight')}",
    )
    cut_points = sorted(
        cuts_df.filter("cuts > 0").select("key", "group_no", "cuts").collect()
    )
    return [
        [
            value
            for value, col_index, num_cuts in cut_points
            if col_index == i
            for _ in range(num_cuts)
        ]
        for i in range(len(columns))
    ]


def approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate each column's median in a single scan, merging one quantile sketch per core."""
    values_df = df.selectExpr(
        *(f"{finite_or_null(quoted(name))} AS {quoted(name)}" for name in columns)
    )
    stats_expr = array(
        f"""struct({string(name)} AS feature_name, count({quoted(name)}) AS observed_count,
        percentile_approx({quoted(name)}, 0.5, {MEDIAN_SKETCH_ACCURACY}) AS median_value)"""
        for name in columns
    )
    coalesced_df = values_df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    return aggregate_by(coalesced_df, [], features=stats_expr).selectExpr(
        "inline(features)"
    )


def modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the mode of each numeric column, breaking ties by the smallest value."""
    modes_df = aggregate_by(
        value_counts(_count_combinations(df, columns), columns, "_rows"),
        ["group_no"],
        best="min(struct(-weight AS rarity, key)) FILTER (WHERE key IS NOT NULL)",
        missing_count="sum(IF(key IS NULL, weight, 0))",
    )
    return modes_df.selectExpr(
        f"array({string_literals(columns)})[group_no] AS feature_name",
        "best.key AS mode_value",
        "coalesce(-best.rarity, 0) AS mode_count",
        "missing_count",
    )


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values as strings, including null, with their `patient_count`."""
    pairs_expr = array(
        f"struct({string(name)} AS field_name, string({quoted(name)}) AS level_value)"
        for name in columns
    )
    levels_df = _count_combinations(df, columns).selectExpr(
        f"inline({pairs_expr})", "_rows"
    )
    return aggregate_by(
        levels_df, ["field_name", "level_value"], patient_count="sum(_rows)"
    )


def index_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the level counts with a zero-based `level_no`, assigned in code point order with nulls last."""
    indexed_df = with_row_number(
        level_counts(df, columns),
        ["field_name"],
        asc_sort_keys("level_value", "''"),
        "place",
    )
    return indexed_df.selectExpr(
        "field_name", "int(place - 1) AS level_no", "level_value", "patient_count"
    )


def _count_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pre-aggregate by `columns` with counts in `_rows`, using one hash lookup per row instead of one per value.

    With more than `MAX_JOINT_COLUMNS` columns, skip the aggregation and set `_rows` to 1.
    """
    if len(columns) > MAX_JOINT_COLUMNS:
        return with_expressions(df, _rows="1L")
    return aggregate_by(df, [quoted(name) for name in columns], _rows="count(*)")
