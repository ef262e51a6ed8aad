"""Helpers for running file-source streaming queries and persisting their results."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from pulsegate.session import num_shuffle_partitions
from pulsegate.sources.published import Published
from pulsegate.sources.storage import is_file, make_folder, output_folder
from pulsegate.sources.tables import SCHEMAS, table_path

# Process a backlog in batches of this size per task, so that an interruption loses little work.
BATCH_BYTES_PER_TASK = 512 * 1024 * 1024


@dataclass(frozen=True)
class TriggerOptions:
    """Maximum files per micro-batch and the processing-time trigger interval (such as `1 minute`)."""

    files_per_batch: int | None = None
    interval: str | None = None


DEFAULT_TRIGGER = TriggerOptions()


class StreamJob:
    """A streaming job that stores its result table `name` and its checkpoint under one output directory."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        pace: TriggerOptions,
    ):
        self.spark = spark
        self.output_dir = output_folder(spark, output_dir)
        self.name = name
        self.pace = pace
        self.target = Published(spark, self.output_dir, name)

    def reader(self) -> DataStreamReader:
        """Return a stream reader configured with the job's per-trigger rate limit."""
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.pace.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        return reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_TASK * num_shuffle_partitions(self.spark),
        )

    def read(self, data_dir: str, table_name: str) -> DataFrame:
        """Read one of the service's tables as a stream, using its declared schema."""
        path = table_path(data_dir, table_name)
        if is_file(self.spark, path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return self.reader().schema(SCHEMAS[table_name]).parquet(path)

    def with_supplement(
        self, stream_df: DataFrame, backfill_df: DataFrame | None
    ) -> DataFrame:
        """Union the stream with backfill rows of the same schema supplied in this or an earlier run."""
        backfill_dir = f"{self.output_dir}/_supplements/{self.name}"
        make_folder(self.spark, backfill_dir)
        if backfill_df is not None:
            backfill_df.write.mode("append").parquet(backfill_dir)
        return stream_df.unionByName(
            self.reader().schema(stream_df.schema).parquet(backfill_dir)
        )

    def memory(self, name: str) -> Published:
        """Return a state table that persists across job restarts."""
        return Published(self.spark, f"{self.output_dir}/_memory/{self.name}", name)

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append a stream's rows exactly once to a Parquet table, and return the table."""
        path = table_path(self.output_dir, self.name)
        self._run(stream_df.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream_df.schema).parquet(path)

    def keep_current(
        self,
        aggregated_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Transform and publish a small streaming aggregate after each batch, and return the latest version."""

        def publish(batch_df: DataFrame, _: int) -> None:
            self.target.replace(transform(batch_df))

        self._run(
            aggregated_df.writeStream.outputMode("complete").foreachBatch(publish)
        )
        return self.target.read_like(transform(aggregated_df))

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `process_batch` on each micro-batch. The last batch may be replayed after a restart."""
        self._run(stream_df.writeStream.foreachBatch(process_batch))

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.output_dir}/_progress/{self.name}"
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
