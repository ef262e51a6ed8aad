"""Versioned outputs that are replaced atomically.

Spark's overwrite mode deletes the old table before the new one exists, and cannot replace two
tables atomically. Instead, a job writes each version to its own subdirectory and commits it by
creating a marker file; readers use the latest marker. A failure at any point leaves the previous
version intact. Nothing is deleted. Each output directory has a single writer at a time, so the
writer lists the markers only once, regardless of how many versions it publishes.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pulsegate.sources.storage import list_names, output_folder, write_file

log = logging.getLogger(__name__)


class Published:
    """A versioned output stored under `name` in a job's output directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self.spark = spark
        self.folder = f"{output_folder(spark, output_dir)}/{name}"
        self._markers = f"{self.folder}/_published"
        self._written_up_to: list[str] | None = None

    def versions(self, last: int = 0) -> list[str]:
        """Return the paths of the `last` most recent committed versions (all by default), oldest first."""
        return [f"{self.folder}/{name}" for name in self._names()[-last:]]

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions(last=1)
        if not versions:
            raise FileNotFoundError(
                f"Nothing is published in {self.folder}. Run the job that writes it first."
            )
        return versions[-1]

    @contextmanager
    def new_version(self, suffix: str = "") -> Iterator[str]:
        """Yield a new version path and commit it as the current version if the block exits without error."""
        version_names = self._names()
        version_number = (
            int(version_names[-1].partition("-")[0]) + 1 if version_names else 1
        )
        name = f"{version_number:010d}-{uuid.uuid4().hex[:8]}{suffix}"
        yield f"{self.folder}/{name}"
        write_file(self.spark, f"{self._markers}/{name}", b"")
        version_names.append(name)
        self._written_up_to = version_names
        log.info("Published %s/%s", self.folder, name)

    def replace(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Publish the DataFrame as a new Parquet version and read it back."""
        with self.new_version() as version_dir:
            df.write.partitionBy(*partition_by).parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def read(self) -> DataFrame:
        """Read the latest version published by `replace`."""
        return self.spark.read.parquet(self.current())

    def read_like(self, template_df: DataFrame) -> DataFrame:
        """Read the latest version with the schema of `template_df`; the result is empty if nothing is published."""
        return self.spark.read.schema(template_df.schema).parquet(
            *self.versions(last=1)
        )

    def _names(self) -> list[str]:
        return self._written_up_to or list_names(self.spark, self._markers)


def write_ranked_csv(summary_df: DataFrame, rank_column: str, path: str) -> None:
    """Write a summary as CSV with a header; reading the part files in name order preserves rank order."""
    summary_df.orderBy(rank_column).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
