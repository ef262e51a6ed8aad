"""General-purpose DataFrame transformations shared across jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_expressions(
    df: DataFrame, expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return df.withColumns(
        {
            name: F.expr(sql)
            for name, sql in {**(expressions or {}), **named_exprs}.items()
        }
    )


def aggregate_by(
    df: DataFrame, group_cols: Sequence[str], /, **agg_exprs: str
) -> DataFrame:
    """Group by `group_cols` and compute each named SQL aggregate expression."""
    return df.groupBy(*group_cols).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items())
    )


def with_column_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter that references it. Wrapping
    the expression in a generator prevents this.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def with_mapped_columns(
    df: DataFrame, source_exprs: Mapping[str, str], transform_fn: Callable[[str], str]
) -> DataFrame:
    """Add one column per entry in `source_exprs` by applying `transform_fn` to its expression.

    Uses a single SQL `transform` loop. Inlining the logic for dozens of columns would generate a method
    too large for the JVM to compile, which is several times slower.
    """
    if not source_exprs:
        return df
    transformed_df = with_expressions(
        df,
        _results=f"transform(array({', '.join(source_exprs.values())}), item -> {transform_fn('item')})",
    )
    return with_expressions(
        transformed_df,
        {name: f"get(_results, {i})" for i, name in enumerate(source_exprs)},
    ).drop("_results")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame with too few partitions so that expensive per-row work uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `version_cols`, treating nulls as oldest.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles only one row per task.
    """
    window = Window.partitionBy(*key_cols).orderBy(
        *map(F.desc_nulls_last, version_cols)
    )
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def deduplicate(df: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows that share a key are identical.

    Streaming state stores only the keys. Streaming deduplication has no map-side step, so each Arrow
    batch is deduplicated first; otherwise all duplicates of a hot key would be shuffled to one task.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_table = pa.table(batch.select(key_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            yield batch.take(
                key_table.group_by(key_cols, use_threads=False)
                .aggregate([("row", "min")])["row_min"]
                .to_numpy()
            )

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key_cols))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
