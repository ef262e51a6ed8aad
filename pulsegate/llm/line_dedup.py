"""Cross-document line deduplication using only DataFrame functions.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position, so the
first row for each hash identifies the document that keeps the line. The result is one compressed
bitmap per document, which can be stored and applied to the texts later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegate.functions.sql import quoted
from pulsegate.llm.frames import (
    broadcast_if_small,
    fingerprint,
    select_id_and_text,
    document_join_condition,
    text_hash,
)
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.policy import SEED
from pulsegate.session import num_shuffle_partitions
from pulsegate.sources.storage import stored

MIN_KEY_CHARS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A line is a hot key, and is salted across tasks, when it would fill about a tenth of one task.
SAMPLES_PER_TASK = 200
HOT_SAMPLES = 20


def compute_keep_bitmaps(
    documents: DataFrame, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Return `doc_id`, `text_hash` and a `keep` bitmap for each document that has lines to remove.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed
    and A-Z lowercased. A key of at least `min_chars` code points is kept only in the smallest `doc_id`
    that contains it, where all its occurrences are retained.

    `keep` maps n to a 64-bit word whose bit b is set if line 64 * n + b is kept. All-ones words are omitted.

    Rows that share an id count as one document and are not deduplicated against each other; `text_hash`
    distinguishes their bitmaps. Null ids sort last. Null and empty texts count as one empty line, which is kept.
    """
    lines = stored(_hash_lines(select_id_and_text(documents), min_chars))
    duplicate_lines = _with_first_doc_id(lines).filter("NOT doc_id <=> first_holder")
    bitmap_words = aggregate_by(
        with_expressions(
            duplicate_lines, word_no="shiftright(position, 6)"
        ).repartition("doc_id", "text_hash"),
        ["doc_id", "text_hash", "word_no"],
        word="~bit_or(shiftleft(1L, position & 63))",
    )
    entries_expr = "sort_array(collect_list(struct(word_no, word)))"
    return aggregate_by(
        bitmap_words, ["doc_id", "text_hash"], keep=f"map_from_entries({entries_expr})"
    )


def apply_bitmaps(
    documents: DataFrame, bitmaps: DataFrame, count_column: str | None = None
) -> DataFrame:
    """Filter each row's lines using stored `bitmaps`, optionally counting removed lines in `count_column`.

    A text with all lines removed becomes empty, and a null text stays null. If present, `n_chars` is
    recomputed for changed texts. All other columns pass through.
    """
    keep = bitmaps["keep"]
    joined = documents.join(
        broadcast_if_small(bitmaps, "96 + 12 * size(keep)"),
        document_join_condition(documents, bitmaps),
        "left",
    )
    filtered_text = _filter_lines_by_bitmap(documents["text"].cast("string"), keep)
    updates = {"text": filtered_text, "n_chars": F.char_length(filtered_text)}
    columns = {name: documents[quoted(name)] for name in documents.columns}
    for name in updates.keys() & columns.keys():
        updated_column = updates[name].cast(
            "string" if name == "text" else documents.schema[name].dataType
        )
        columns[name] = F.when(keep.isNull(), columns[name]).otherwise(updated_column)
    if count_column:
        removed_count = F.aggregate(
            F.map_values(keep),
            F.lit(0).cast("long"),
            lambda acc, word: acc + 64 - F.bit_count(word),
        )
        columns[count_column] = F.coalesce(removed_count, F.lit(0))
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def drop_repeated_lines(
    documents: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    count_column: str | None = None,
) -> DataFrame:
    """Remove lines that appear in an earlier document. See `compute_keep_bitmaps` and `apply_bitmaps`."""
    return apply_bitmaps(
        documents, stored(compute_keep_bitmaps(documents, min_chars)), count_column
    )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    hashed_documents = documents.select(
        "doc_id", text_hash(documents).alias("text_hash"), "text"
    )
    lines = hashed_documents.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = F.octet_length(trimmed) == F.char_length(trimmed)
    key = F.when(is_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, CAPITALS, CAPITALS.lower())
    )
    keyed_lines = lines.filter(F.char_length(trimmed) >= min_chars).withColumn(
        "key", key
    )
    return keyed_lines.withColumn("hash", fingerprint(F.col("key"))).select(
        "hash.*", "doc_id", "text_hash", "position"
    )


def _with_first_doc_id(lines: DataFrame) -> DataFrame:
    """Add `first_holder`, the smallest `doc_id` for each line hash."""
    num_partitions = num_shuffle_partitions(lines.sparkSession)
    flagged = lines.join(
        F.broadcast(_find_hot_lines(lines, num_partitions)), ["high", "low"], "left"
    )
    salted = with_expressions(
        flagged,
        salt=f"IF(is_hot, pmod(hash(doc_id, text_hash, position), {num_partitions}), 0)",
    )
    partition_keys = ["high", "low", "salt"]
    sort_keys = [F.asc_nulls_last("doc_id"), "position"]
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sorted_lines = salted.repartitionByRange(*partition_keys).sortWithinPartitions(
        *partition_keys, *sort_keys
    )
    return sorted_lines.withColumn(
        "first_holder", F.coalesce("hot_holder", F.first("doc_id").over(window))
    )


def _find_hot_lines(lines: DataFrame, width: int) -> DataFrame:
    """Return the few line hashes frequent enough to cause skew, each with its smallest `doc_id` overall.

    Sampling only determines which hashes are salted; it does not affect the deduplication result.
    """
    sample_size = SAMPLES_PER_TASK * width
    sample_counts = (
        lines.sample(min(1.0, sample_size / max(lines.count(), 1)), SEED)
        .groupBy("high", "low")
        .count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") >= HOT_SAMPLES)
        .orderBy(F.desc("count"))
        .limit(sample_size // HOT_SAMPLES)
    )
    occurrences = lines.join(F.broadcast(hot_keys), ["high", "low"], "left_semi")
    return aggregate_by(
        occurrences, ["high", "low"], hot_holder="min(doc_id)"
    ).withColumn("is_hot", F.lit(True))


def _filter_lines_by_bitmap(text: Column, keep: Column) -> Column:
    def filter_lines(words: Column) -> Column:
        def should_keep(_line: Column, position: Column) -> Column:
            word = F.coalesce(F.get(words, F.shiftright(position, 6)), F.lit(-1))
            return F.bit_get(word, position.bitwiseAND(63)) == 1

        return F.filter(F.split(text, "\n"), should_keep)

    # Map lookups are linear scans, so convert the map to an array once instead of searching it for every line.
    bitmap_words = F.transform(
        F.sequence(F.lit(0), F.array_max(F.map_keys(keep))),
        lambda index: F.try_element_at(keep, index),
    )
    return F.array_join(F.transform(F.array(bitmap_words), filter_lines)[0], "\n")
