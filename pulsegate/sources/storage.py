"""Shared storage: working directories, checkpoints and small files on any Hadoop-compatible file system."""

import json
import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="pulsegate-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path in shared storage."""
    if output_dir:
        return str(output_dir).rstrip("/")
    fallback_dir = f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
    log.warning(
        "No output folder was given, so results go to %s and a later run cannot continue them.",
        fallback_dir,
    )
    return fallback_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet for compression, column pruning and size statistics."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.options(
        compression="zstd", **{"parquet.compression.codec.zstd.level": "1"}
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file; an existing file is never overwritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write an indented JSON document to a new file."""
    write_file(spark, path, json.dumps(document, indent=2, allow_nan=False).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by `write_json`."""
    return json.loads(spark.read.text(path, wholetext=True).first().value)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
