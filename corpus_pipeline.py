"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except
the last preserve the input schema. See the operator docstrings for how nulls, ties and duplicate rows
are handled. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from pulsegate.llm.decontamination import drop_contaminated
from pulsegate.llm.language import LanguageFilters, filter_by_language_score
from pulsegate.llm.line_dedup import drop_repeated_lines
from pulsegate.llm.near_duplicates import drop_near_duplicates
from pulsegate.llm.packing import tokenize_into_pieces, pack_pieces
from pulsegate.llm.queries import SEQUENCE_TOKENIZER_SPEC, read_corpus_table
from pulsegate.llm.tokenizing import Encoding
from pulsegate.operators.shaping import ensure_parallelism
from pulsegate.sources.published import Published
from pulsegate.sources.storage import output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the `lang` labels and drop documents with no letters or no matching language."""
    return filter_by_language_score(docs, LanguageFilters.fit(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each in the first document that contains it. Emptied documents are retained."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of an item in the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its `token_ids`, sequence ID and offset."""
    pieces_df = tokenize_into_pieces(docs, Encoding.load(*SEQUENCE_TOKENIZER_SPEC))
    return pack_pieces(pieces_df).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_documents),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table, publishing each output as Parquet for the next stage to read.

    Rerunning with the same `output_dir` overwrites the outputs. An interrupted stage keeps its previous output.
    """
    output_path = output_folder(spark, output_dir)
    docs = ensure_parallelism(read_corpus_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = Published(spark, output_path, name).replace(stage(spark, docs, sf_dir))
    return docs
