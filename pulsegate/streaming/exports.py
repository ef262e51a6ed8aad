"""Streaming ingestion of clinic exports.

Each batch commits one version to `export_intake`, so its accepted rows, quarantined rows and ledger
entries are published atomically. The ledger stores every file's header. A line that arrives before its
header is written once to the `waiting` partition and counted as rejected; it is reprocessed only if that
header arrives.

Each batch compacts its own ledger entries with those of the previous 1, 3, 7, ... batches, following the
carries of a binary counter. After n batches the ledger therefore spans at most log2(n) + 1 segments, and
no entry has been rewritten more often than that.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pulsegate.fields import LABEL
from pulsegate.operators.exports import (
    FILE_STATUS,
    RECORD_SCHEMA,
    validate_lines,
    parse_headers,
    route_lines,
)
from pulsegate.operators.lookup import Lookup
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.sources.csv_exports import (
    read_csv_lines,
    has_export_lines_table,
    with_line_numbers,
    resolve_source,
)
from pulsegate.sources.published import Published
from pulsegate.sources.storage import materialize
from pulsegate.sources.tables import SCHEMAS
from pulsegate.streaming.runner import DEFAULT_TRIGGER, TriggerOptions, StreamJob

_INTAKE = "export_intake"
_ENTRY_TOTALS = {
    "column_names": "first(column_names, true)",
    "status": "max(status)",
    **{
        name: f"nvl(sum({name}), 0)"
        for name in ("data_lines", "accepted_lines", "positives")
    },
}
# `waiting_in` is the number of a version containing lines that arrived before the file's header.
_LEDGER_SCHEMA = (
    "file_id BIGINT, waiting_in INT, column_names ARRAY<STRING>, status STRING, "
    "data_lines BIGINT, accepted_lines BIGINT, positives BIGINT"
)


def stream_load_exports(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Ingest exports from CSV files or the `export_lines` table and return a ledger with one row per file."""
    source = resolve_source(spark, data_dir)
    job = StreamJob(spark, output_dir, _INTAKE, pace)
    has_lines_table = has_export_lines_table(spark, source)
    versions = job.target.versions()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        suffix = f"-batch{batch_id}"
        if not (versions and versions[-1].endswith(suffix)):
            with job.target.new_version(suffix) as version_dir:
                _load_batch(
                    batch_df if has_lines_table else with_line_numbers(batch_df),
                    versions,
                    version_dir,
                    whole_files=not has_lines_table,
                )
            versions.append(version_dir)

    job.for_each_batch(
        (
            job.read(source, "export_lines")
            if has_lines_table
            else read_csv_lines(job.reader(), source)
        ),
        process_batch,
    )
    return aggregate_by(
        _read_ledger(spark, versions), ["file_id"], **_ENTRY_TOTALS
    ).selectExpr(
        "file_id",
        f"{FILE_STATUS} AS status",
        "accepted_lines",
        "positives",
        "data_lines - accepted_lines AS rejected_lines",
    )


def read_loaded_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all typed records accepted by `stream_load_exports` so far."""
    versions = Published(spark, output_dir, _INTAKE).versions()
    return _read_route(
        spark, versions, "accepted", f"file_id BIGINT, line_no BIGINT, {RECORD_SCHEMA}"
    )


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all lines rejected by `stream_load_exports` so far, including those still waiting for a header."""
    versions = Published(spark, output_dir, _INTAKE).versions()
    schema = "file_id BIGINT, file_path STRING, line_no BIGINT, reason STRING, line_text STRING"
    files_with_header = Lookup(
        _read_ledger(spark, versions).filter("status IS NOT NULL").select("file_id"),
        ["file_id"],
    )
    waiting_df = files_with_header.attach(
        _read_route(spark, versions, "waiting", schema), "anti"
    )
    return _read_route(spark, versions, "quarantine", schema).union(waiting_df)


def _load_batch(
    lines_df: DataFrame, earlier: Sequence[str], version_dir: str, whole_files: bool
) -> None:
    spark = lines_df.sparkSession
    version_no = len(earlier) + 1
    batch_files_df = aggregate_by(
        lines_df, ["file_id"], data_lines="count_if(line_no > 1)"
    )
    batch_files_df = materialize(
        batch_files_df.join(parse_headers(lines_df), "file_id", "left")
    )
    headers_df = batch_files_df
    resumed_df = _read_route(spark, [], "waiting", SCHEMAS["export_lines"])
    if earlier and not whole_files:
        file_lookup = Lookup(batch_files_df.select("file_id"), ["file_id"])
        prior_entries_df = materialize(
            file_lookup.attach(_read_ledger(spark, earlier), "semi")
        )
        headers_df = batch_files_df.union(
            prior_entries_df.select(batch_files_df.columns)
        )
        resumed_df = _lines_to_resume(batch_files_df, prior_entries_df, earlier)
    headers_df = headers_df.filter("status IS NOT NULL").drop("data_lines")
    routed_df = with_expressions(
        route_lines(
            validate_lines(
                lines_df.unionByName(resumed_df, allowMissingColumns=True), headers_df
            )
        ),
        route="CASE WHEN reason IS NULL THEN 'accepted' WHEN reason = 'no_header' THEN 'waiting' ELSE 'quarantine' END",
    )
    routed_df.write.partitionBy("route").parquet(f"{version_dir}/lines")

    accepted_df = _read_route(
        spark, [version_dir], "accepted", f"file_id BIGINT, {LABEL} INT"
    )
    entries_df = _read_ledger(spark, earlier, after=version_no & (version_no - 1))
    for new_entries_df in (
        batch_files_df,
        accepted_df.selectExpr(
            "file_id", "1L AS accepted_lines", f"bigint({LABEL}) AS positives"
        ),
        batch_files_df.join(headers_df, "file_id", "anti").selectExpr(
            "file_id", f"{version_no} AS waiting_in"
        ),
    ):
        entries_df = entries_df.unionByName(new_entries_df, allowMissingColumns=True)
    aggregate_by(entries_df, ["file_id", "waiting_in"], **_ENTRY_TOTALS).write.parquet(
        f"{version_dir}/ledger"
    )


def _lines_to_resume(
    batch_files_df: DataFrame, prior_entries_df: DataFrame, earlier: Sequence[str]
) -> DataFrame:
    """Read the waiting lines of files whose headers arrived in this batch."""
    files_with_header = Lookup(
        batch_files_df.filter("status IS NOT NULL").select("file_id"), ["file_id"]
    )
    waiting_versions = (
        files_with_header.attach(prior_entries_df, "semi")
        .select("waiting_in")
        .dropna()
        .distinct()
        .collect()
    )
    version_dirs = [earlier[version_no - 1] for (version_no,) in waiting_versions]
    return files_with_header.attach(
        _read_route(
            batch_files_df.sparkSession,
            version_dirs,
            "waiting",
            SCHEMAS["export_lines"],
        ),
        "semi",
    )


def _read_ledger(
    spark: SparkSession, versions: Sequence[str], after: int = 0
) -> DataFrame:
    """Read the ledger entries added after version `after`. Version n stores those after version `n & (n - 1)`."""
    segment_paths, version_no = [], len(versions)
    while version_no > after:
        segment_paths.append(f"{versions[version_no - 1]}/ledger")
        version_no &= version_no - 1
    return spark.read.schema(_LEDGER_SCHEMA).parquet(*segment_paths)


def _read_route(
    spark: SparkSession, versions: Sequence[str], route: str, schema: str
) -> DataFrame:
    lines_df = spark.read.schema(schema).parquet(
        *(f"{version_dir}/lines" for version_dir in versions), recursiveFileLookup=True
    )
    return lines_df.filter(f"_metadata.file_path RLIKE '/route={route}/[^/]*$'").select(
        lines_df.columns
    )
