"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegate.llm.arrays import iter_text_slices
from pulsegate.llm.texts import TextBatch
from pulsegate.llm.worker import evict_unused
from pulsegate.operators.lookup import broadcast_limit
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.session import ship_package

# A group's salts are tracked in a 64-bit mask, one bit per salt.
NUM_SALTS = 64

# Spark's 64 MiB default is costly because the JVM and each Python worker hold several copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's internal columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of a value. A 64-bit hash would collide in a corpus of billions of texts."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def text_hash(documents: DataFrame) -> Column:
    """Hash `text` to distinguish rows with a duplicate or null `doc_id`."""
    return F.xxhash64(documents["text"].cast("string"))


def document_join_condition(documents: DataFrame, results: DataFrame) -> Column:
    """Build the condition for joining documents to results keyed by `doc_id` (null-safe) and `text_hash`."""
    return documents["doc_id"].eqNullSafe(results["doc_id"]) & (
        text_hash(documents) == results["text_hash"]
    )


def broadcast_if_small(df: DataFrame, row_bytes_expr: str = "64") -> DataFrame:
    """Mark a materialized DataFrame for broadcast if the sum of the SQL expression `row_bytes_expr` is under the limit."""
    estimated_bytes = df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0]
    return (
        F.broadcast(df)
        if estimated_bytes < broadcast_limit(df.sparkSession)
        else df.hint("merge")
    )


def aggregate_with_salts(
    input_df: DataFrame, key: str, salt_col: str, **aggregates: str
) -> DataFrame:
    """Aggregate by key, adding a bitmask of the salts present in each group for use by `salted_join`."""
    return aggregate_by(
        input_df,
        [key],
        _salts=f"bit_or(shiftleft(1L, {_salt_expr(salt_col)}))",
        **aggregates,
    )


def salted_join(
    input_df: DataFrame,
    summary_df: DataFrame,
    key: str,
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to per-key summaries, salting the join key to spread hot keys across tasks.

    Each summary is replicated only for the salts present in its group, so rare keys add no overhead.
    """
    replicated_df = with_expressions(
        summary_df,
        _salt=f"explode(filter(sequence(0, {NUM_SALTS - 1}), salt -> bit_get(_salts, salt) = 1))",
    )
    return (
        with_expressions(input_df, _salt=_salt_expr(salt_col))
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt", "_salts")
    )


def with_group_aggregates(
    input_df: DataFrame,
    key: str,
    salt_col: str,
    having: str = "true",
    **aggregates: str,
) -> DataFrame:
    """Add group aggregates to each row, keeping groups that satisfy `having`. Salting splits large groups across tasks."""
    return salted_join(
        input_df,
        aggregate_with_salts(input_df, key, salt_col, **aggregates).filter(having),
        key,
        salt_col,
    )


def configure_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set a small Arrow batch size unless one is already configured."""
    ship_package(spark)
    if not spark.conf.get(BATCH_SETTING, None):
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a function from this package with `mapInArrow`, handling worker setup and cleanup."""

    def run_with_cleanup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        evict_unused()

    configure_workers(df.sparkSession)
    return df.mapInArrow(run_with_cleanup, schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[TextBatch], pa.Array], return_type: str
) -> Column:
    """Apply `func` to `text` as an Arrow UDF, in chunks of whole texts. Other columns stay in the JVM."""

    def apply_in_chunks(column: pa.Array) -> pa.Array:
        results = [
            func(TextBatch(column[chunk_slice]))
            for chunk_slice in iter_text_slices(column)
        ]
        evict_unused()
        return pa.concat_arrays(results)

    configure_workers(spark)
    return F.arrow_udf(apply_in_chunks, return_type)(F.col("text").cast("string"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by id hash, returning `doc_id`, `label` and `text`.

    Labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the maximum label
    and the first text in sort order.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = (
        aggregate_by(valid_labels, ["doc_id"], label="CAST(max(label) AS INT)")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_df = select_id_and_text(documents).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return aggregate_by(labelled_df, ["doc_id", "label"], text="min(text)")


def _salt_expr(column: str) -> str:
    return f"CAST(pmod(xxhash64({column}), {NUM_SALTS}) AS INT)"
