"""Running totals, ranks and order statistics within groups of any size.

A window partitioned by group sends the whole group to one task. To avoid this, the sort key is
first split into ranges of similar size. Windows run within each range, and offsets for the preceding
ranges are added from a summary with one row per group and range. Range boundaries are sampled,
but they only affect partitioning: all results are exact.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pulsegate.functions.sql import array, quoted
from pulsegate.operators.shaping import with_expressions, with_column_once, aggregate_by
from pulsegate.policy import SEED
from pulsegate.session import num_shuffle_partitions
from pulsegate.sources.storage import materialize
from pulsegate.sources.tables import create_small_table

MIN_ROWS_PER_RANGE = 2048
RANGES_PER_PARTITION = 8
SAMPLES_PER_RANGE = 16

# Up to this many rows, a full sort is faster than locating the ranges that contain an order statistic.
MAX_ROWS_TO_SORT = 100_000

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def max_ranges(spark: SparkSession) -> int:
    """Return the maximum number of ranges to split a table into."""
    return RANGES_PER_PARTITION * num_shuffle_partitions(spark)


def range_boundaries(
    df: DataFrame,
    key: str,
    row_count: int | None = None,
    add_key: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list:
    """Return ascending boundaries that split a non-null key into similar-sized ranges (empty for small inputs).

    If the key is expensive to compute, pass `add_key` to derive it for the sampled rows only.
    """
    row_count = df.count() if row_count is None else row_count
    num_ranges = min(
        math.ceil(row_count / MIN_ROWS_PER_RANGE), max_ranges(df.sparkSession)
    )
    if num_ranges <= 1:
        return []
    sample_df = add_key(
        df.sample(min(1.0, num_ranges * SAMPLES_PER_RANGE / row_count), SEED)
    ).select(key)
    sampled_keys = sorted({row[0] for row in sample_df.collect()})
    return sampled_keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE][: num_ranges - 1]


def hash_boundaries(spark: SparkSession) -> list[int]:
    """Return range boundaries for a 64-bit hash, which is uniformly distributed and needs no sampling."""
    width = 2**64 // max_ranges(spark) + 1
    return list(range(width - 2**63, 2**63, width))


def with_search_position(
    df: DataFrame, output_col: str, key: str, sorted_values: Column, max_values: int
) -> DataFrame:
    """Add the count of ascending `sorted_values` at or below the key, using a binary search in generated code."""
    df = df.withColumns({"_passed": F.lit(0), "_values": sorted_values})
    for bit in reversed(range(max_values.bit_length())):
        stride = 1 << bit
        df = with_expressions(
            df,
            _passed=f"_passed | IF(get(_values, _passed | {stride - 1}) <= {key}, {stride}, 0)",
        )
    # Keep the optimizer from inlining the steps for a join or filter; the expression would double in size per step.
    return with_column_once(df.drop("_values"), output_col, "_passed").drop("_passed")


def with_range_no(
    df: DataFrame, output_col: str, key: str, boundaries: Sequence
) -> DataFrame:
    """Add the index of the range that contains each row's key. Lower bounds are inclusive."""
    boundary_values = [
        boundary.asDict() if isinstance(boundary, Row) else boundary
        for boundary in boundaries
    ]
    boundaries_df = create_small_table(
        df.sparkSession,
        [(boundary_values,)],
        f"borders ARRAY<{df.schema[key].dataType.simpleString()}>",
    )
    # Use a scalar subquery: large clusters have many boundaries, and a literal would be copied into every plan step.
    return with_search_position(
        df, output_col, key, boundaries_df.scalar(), len(boundaries)
    )


@dataclass(frozen=True)
class Ordering:
    """A sort order by `key` within `groups`. Both must be non-null, and keys must be unique within a group."""

    groups: Sequence[str]
    key: str
    borders: Sequence
    descending: bool = False

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add `_range` and repartition by range and group, so the methods below share a single shuffle."""
        if not self.borders:
            return df
        return with_range_no(df, "_range", self.key, self.borders).repartition(
            *self._cell
        )

    def running_totals(
        self, partitioned_df: DataFrame, value_cols: Sequence[str]
    ) -> DataFrame:
        """Add `running_<col>`, the cumulative sum including the current row, and `total_<col>`, the group total."""
        running_exprs = {
            f"running_{name}": f"sum({name}) OVER ({self._within} {_RUNNING_FRAME})"
            for name in value_cols
        }
        if not self.borders:
            total_exprs = {
                f"total_{name}": f"sum({name}) OVER ({self._within} {_UNBOUNDED_FRAME})"
                for name in value_cols
            }
            return with_expressions(partitioned_df, running_exprs | total_exprs)
        offsets_df = self._ranges(
            partitioned_df, {name: f"sum({name})" for name in value_cols}
        ).selectExpr(
            *map(quoted, self._cell),
            *(
                f"sum({name}) OVER ({self._across} {_RUNNING_FRAME}) - {name} AS _before_{name}"
                for name in value_cols
            ),
            *(
                f"sum({name}) OVER ({self._across} {_UNBOUNDED_FRAME}) AS total_{name}"
                for name in value_cols
            ),
        )
        joined_df = with_expressions(partitioned_df, running_exprs).join(
            offsets_df, self._cell
        )
        adjusted_df = with_expressions(
            joined_df,
            {
                f"running_{name}": f"running_{name} + _before_{name}"
                for name in value_cols
            },
        )
        return adjusted_df.drop(*(f"_before_{name}" for name in value_cols))

    def with_neighbours(
        self, partitioned_df: DataFrame, value_cols: Sequence[str]
    ) -> DataFrame:
        """Add `is_first` and the next row's values as `next_<col>`. The value columns must be non-null."""
        lead_exprs = {
            f"next_{name}": f"lead({name}) OVER ({self._within})" for name in value_cols
        }
        windowed_df = with_expressions(
            partitioned_df,
            lead_exprs,
            is_first=f"row_number() OVER ({self._within}) = 1",
        )
        if not self.borders:
            return windowed_df
        first_by = "max_by" if self.descending else "min_by"
        range_edges_df = self._ranges(
            partitioned_df,
            {name: f"{first_by}({name}, {self.key})" for name in value_cols},
        ).selectExpr(
            *map(quoted, self._cell),
            f"row_number() OVER ({self._across}) = 1 AS _opens",
            *(
                f"lead({name}) OVER ({self._across}) AS _after_{name}"
                for name in value_cols
            ),
        )
        cross_range_exprs = {
            f"next_{name}": f"coalesce(next_{name}, _after_{name})"
            for name in value_cols
        }
        joined_df = with_expressions(
            windowed_df.join(range_edges_df, self._cell),
            cross_range_exprs,
            is_first="is_first AND _opens",
        )
        return joined_df.drop("_opens", *(f"_after_{name}" for name in value_cols))

    def _ranges(
        self, partitioned_df: DataFrame, agg_exprs: dict[str, str]
    ) -> DataFrame:
        # Ordering ranges by their minimum key makes this branch of the plan read the same columns as
        # the window branch, so both reuse one shuffle.
        return aggregate_by(
            partitioned_df, self._cell, **agg_exprs, **{self.key: f"min({self.key})"}
        )

    @property
    def _cell(self) -> list[str]:
        return ["_range", *self.groups] if self.borders else list(self.groups)

    @property
    def _within(self) -> str:
        return self._window(self._cell)

    @property
    def _across(self) -> str:
        return self._window(self.groups)

    def _window(self, partition_cols: Sequence[str]) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(map(quoted, partition_cols))}"
            if partition_cols
            else ""
        )
        return f"{partition_clause} ORDER BY {self.key} {'DESC' if self.descending else 'ASC'}"


def desc_sort_keys(numeric_expr: str) -> list[str]:
    """Build descending, nulls-last sort keys for `with_row_number`."""
    return [f"{numeric_expr} IS NULL", f"coalesce(-{numeric_expr}, 0)"]


def asc_sort_keys(expr: str, placeholder: str = "0") -> list[str]:
    """Build ascending, nulls-last sort keys for `with_row_number`. `placeholder` is any literal of `expr`'s type."""
    return [f"{expr} IS NULL", f"coalesce({expr}, {placeholder})"]


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ascending sort keys that must be non-null and have no ties."""
    fields = ", ".join(f"{key} AS key_{index}" for index, key in enumerate(sort_keys))
    keyed_df = with_expressions(materialize(df), _place=f"struct({fields})")
    ordering = Ordering(group_cols, "_place", range_boundaries(keyed_df, "_place"))
    numbered_df = ordering.running_totals(
        with_expressions(ordering.arrange(keyed_df), _one="1"), ["_one"]
    )
    return numbered_df.selectExpr(
        *map(quoted, df.columns), f"running__one AS {output_col}"
    )


def order_statistics(
    df: DataFrame,
    group_count: int,
    positions: Sequence[str],
    boundaries: Sequence | None = None,
    tie: str = "key",
) -> DataFrame:
    """Find the keys at the given positions in each group's ascending order, without a full sort.

    `df` must have a `group_no` below `group_count`, a `key` and a `weight` (the number of rows represented).
    Keys must be unique within a group, or nearly unique with `tie` as the tie-breaker column. Each
    position is a 0-based SQL expression over the group's `total` weight. Only ranges that contain a
    requested position are shuffled.

    Returns `group_no`, `total`, `pick` (the index in `positions`), `key` and `tie`. Positions
    past the end of a group produce no row.
    """
    df = df.filter(f"group_no BETWEEN 0 AND {group_count - 1}")
    if boundaries is None:
        row_count = df.count()
        boundaries = (
            range_boundaries(df, "key", row_count)
            if row_count > MAX_ROWS_TO_SORT
            else []
        )
    if boundaries:
        window_spec = f"PARTITION BY group_no, range_no ORDER BY key, {tie}"
        candidates_df = _filter_target_ranges(
            with_range_no(df, "range_no", "key", boundaries), positions
        )
    else:
        window_spec = f"PARTITION BY group_no ORDER BY key, {tie}"
        candidates_df = with_expressions(
            df,
            earlier="0",
            total=f"sum(weight) OVER ({window_spec} {_UNBOUNDED_FRAME})",
        )
    return (
        with_expressions(
            candidates_df,
            reached=f"earlier + sum(weight) OVER ({window_spec} {_RUNNING_FRAME})",
        )
        .selectExpr("*", f"posexplode({array(positions)}) AS (pick, place)")
        .filter("place >= reached - weight AND place < reached")
        .selectExpr("group_no", "total", "pick", "key", f"{tie} AS tie")
    )


def _filter_target_ranges(df: DataFrame, positions: Sequence[str]) -> DataFrame:
    """Keep ranges containing a requested position, adding the preceding weight (`earlier`) and group `total`."""
    window_spec = "PARTITION BY group_no ORDER BY range_no"
    ranges_df = with_expressions(
        aggregate_by(df, ["group_no", "range_no"], inside="sum(weight)"),
        earlier=f"sum(inside) OVER ({window_spec} {_RUNNING_FRAME}) - inside",
        total=f"sum(inside) OVER ({window_spec} {_UNBOUNDED_FRAME})",
    )
    target_ranges_df = ranges_df.filter(
        f"exists({array(positions)}, place -> place >= earlier AND place < earlier + inside)"
    )
    # Safe to broadcast: there is at most one range per group and position, regardless of table size.
    return df.join(F.broadcast(target_ranges_df), ["group_no", "range_no"])
