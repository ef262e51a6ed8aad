"""Jobs that run the corpus operators on a data directory with production parameters.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`embeddings` (vec_id, embedding), `pages` (page_id, url, html) and `benchmark` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegate.llm.decontamination import build_contamination_report
from pulsegate.llm.embedding_duplicates import cluster_embeddings
from pulsegate.llm.html_text import with_main_text
from pulsegate.llm.language import LanguageFilters, with_language
from pulsegate.llm.line_dedup import drop_repeated_lines
from pulsegate.llm.near_duplicates import cluster_near_duplicates
from pulsegate.llm.packing import tokenize_into_pieces, pack_pieces
from pulsegate.llm.quality import QualityModel
from pulsegate.llm.token_files import read_token_files, write_token_files
from pulsegate.llm.tokenizing import Encoding
from pulsegate.llm.toxicity import ToxicityModel
from pulsegate.operators.shaping import ensure_parallelism
from pulsegate.sources.published import Published
from pulsegate.sources.tables import table_path

# (tokenizer file, end-of-document token id) for each output format.
FILE_TOKENIZER_SPEC = ("word_bpe_49k.json", 1)
SEQUENCE_TOKENIZER_SPEC = ("byte_bpe_50k.json", 2)

# Minimum scores for classifying a document as toxic or as good quality.
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score` and `predicted` label, with 20% `held_out` for evaluation."""
    model = ToxicityModel.fit(*_read_training_data(spark, data_dir, "toxic"))
    return _select_predictions(
        model.with_score(_read_documents(spark, data_dir)), TOXICITY_THRESHOLD
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score` and `predicted` label, with 20% `held_out` for evaluation."""
    model = QualityModel.fit(*_read_training_data(spark, data_dir, "quality"))
    return _select_predictions(
        model.with_score(_read_documents(spark, data_dir)), QUALITY_THRESHOLD
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, with 25% `held_out` for evaluation."""
    held_out = _in_fold(2, 4)
    filters = LanguageFilters.fit(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = with_language(_read_documents(spark, data_dir), filters)
    return predictions.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, its connected component, and whether it is kept."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the best alignment and its span."""
    return build_contamination_report(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def encode_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Publish all documents as compressed `tokens`, then read them back to report each one's location and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    with Published(spark, output_dir, "tokens").new_version() as version_dir:
        write_token_files(
            documents, Encoding.load(*FILE_TOKENIZER_SPEC, tokenizer_dir), version_dir
        )
    return (
        read_token_files(spark, version_dir)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and report each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, data_dir),
        Encoding.load(*SEQUENCE_TOKENIZER_SPEC, tokenizer_dir),
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document, and report per-document line counts and a hash of the remaining text."""
    text = F.coalesce("text", F.lit(""))
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        text.alias("text"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
    )
    deduplicated = drop_repeated_lines(documents, count_column="n_dropped")
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each HTML page as plain text."""
    pages = with_main_text(
        ensure_parallelism(read_corpus_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _read_training_data(
    spark: SparkSession, data_dir: str, label_column: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return read_corpus_table(spark, data_dir, "documents"), labels.select(
        "doc_id", F.col(label_column).alias("label")
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    held_out = F.coalesce(_in_fold(0, 5), F.lit(False))
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
