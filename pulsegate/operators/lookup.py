"""Size-aware and skew-aware joins against lookup tables."""

from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.policy import SEED
from pulsegate.session import num_shuffle_partitions
from pulsegate.sources.tables import create_small_table

BROADCAST_LIMIT_SETTING = "spark.pulsegate.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_ROW_OVERHEAD = 64

# Replication limits for tables too large to broadcast: number of salts and bytes per task.
MAX_SALTS = 64
SALTED_BYTES_PER_TASK = 64 * 1024 * 1024

# Hot keys are split into parts of about a quarter of a task, each represented by SAMPLES_PER_PART sampled rows.
PARTS_PER_TASK = 4
SAMPLES_PER_PART = 20


def estimated_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size on the executors, erring on the high side."""
    return (
        table.selectExpr(
            f"sum(octet_length(to_json(struct(*))) + {_ROW_OVERHEAD})"
        ).first()[0]
        or 0
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def iter_chunks(table: DataFrame, chunk_size: int) -> Iterator[Sequence[Row]]:
    """Iterate over a table in chunks of up to `chunk_size` rows. An empty table yields one empty chunk."""
    head = table.take(chunk_size + 1)
    return (
        iter([head])
        if len(head) <= chunk_size
        else batched(table.toLocalIterator(), chunk_size)
    )


class Lookup:
    """A lookup table that uses a broadcast join if it is small and a salted shuffle join otherwise.

    The shuffle join replicates the table across salts to spread hot keys over multiple tasks. This
    also works in streaming queries, where adaptive query execution cannot handle skew. The size is
    estimated once by scanning the table, so materialize it first if it is expensive to compute.
    """

    def __init__(
        self, table: DataFrame, join_keys: Sequence[str], max_salts: int = MAX_SALTS
    ):
        self.table = table
        self.keys = list(join_keys)
        size_bytes = estimated_bytes(table)
        num_partitions = num_shuffle_partitions(table.sparkSession)
        self._is_small = size_bytes <= broadcast_limit(table.sparkSession)
        self._salts = max(
            1,
            min(
                max_salts,
                num_partitions,
                num_partitions * SALTED_BYTES_PER_TASK // max(size_bytes, 1),
            ),
        )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join a batch or streaming DataFrame to the lookup table on its join keys."""
        if self._is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        replicated_df = with_expressions(
            self.table, _salt=f"explode(sequence(0, {self._salts - 1}))"
        ).hint("merge")
        salted_df = with_expressions(df, _salt=f"spark_partition_id() % {self._salts}")
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def salted_join(df: DataFrame, table: DataFrame, join_key: str) -> DataFrame:
    """Inner-join `df` to a large table with unique keys, salting hot keys detected by sampling.

    Only the rows of `table` with hot keys are replicated, once per salt.
    """
    sample_size = (
        SAMPLES_PER_PART * PARTS_PER_TASK * num_shuffle_partitions(df.sparkSession)
    )
    sample_df = df.select(join_key).sample(
        min(1.0, sample_size / max(1, df.count())), SEED
    )
    hot_keys_df = aggregate_by(
        sample_df, [join_key], _parts=f"count(*) DIV {SAMPLES_PER_PART}"
    ).filter("_parts > 1")
    # Collect the hot keys so both sides of the join see the same set. The sample size bounds their number.
    hot_keys = hot_keys_df.collect()
    if not hot_keys:
        return df.join(table, join_key)
    salt_counts_df = F.broadcast(
        create_small_table(df.sparkSession, hot_keys, hot_keys_df.schema.toDDL())
    )
    row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
    salted_df = df.join(salt_counts_df, join_key, "left").withColumn(
        "_salt", F.pmod(row_hash, F.nvl("_parts", F.lit(1)))
    )
    replicated_df = with_expressions(
        table.join(salt_counts_df, join_key, "left"),
        _salt="explode(sequence(0L, nvl(_parts, 1) - 1))",
    )
    return (
        salted_df.drop("_parts")
        .join(replicated_df.drop("_parts"), [join_key, "_salt"])
        .drop("_salt")
    )
