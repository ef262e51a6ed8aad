"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

1. Compute a signature for each text and collapse exact duplicates into one node.
2. Nodes that match on a whole band share a bucket and become candidates.
3. Group candidates by `family`, the smallest node in any of their buckets, and split each group into
   blocks of bounded size. A text is sent once to each block that contains one of its candidates, not
   once per pair. A task holds one block in memory (the build side), streams the other texts against it
   (the probe side), and returns only enough edges to span the clusters.
4. A group with many blocks is first compared against its first block only. This connects most of a large
   set of duplicates in linear time, and texts known to be in the same cluster need not be compared again.

No candidate is skipped: each pair is either verified or already connected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegate.functions.sql import quoted
from pulsegate.llm.arrays import to_list_array, sizes_to_offsets, iter_text_chunks
from pulsegate.llm.components import deduplicate_by_digest, assign_cluster_ids
from pulsegate.llm.frames import (
    broadcast_if_small,
    fingerprint,
    select_id_and_text,
    map_batches,
    apply_text_udf,
    document_join_condition,
    with_group_aggregates,
)
from pulsegate.llm.probminhash import (
    ShingleBag,
    ShingleBatch,
    compute_band_keys,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
)
from pulsegate.llm.texts import TextBatch
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.session import num_shuffle_partitions
from pulsegate.sources.storage import stored

# Target text size per block. Each text counts as at least `MIN_TEXT_BYTES`, which bounds the texts per block.
BLOCK_BYTES = 2 << 20
MIN_TEXT_BYTES = 2 << 10
GUEST_BLOCKS_PER_TILE = 4

# Minimum size for a cluster found in the first pass to become its own candidate group.
MIN_SETTLED_TEXTS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. The default bands miss a pair at the threshold with probability 3e-6."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    slots_per_band: int = 5


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `text_hash`, `class_id` and `kept` for each row.

    `class_id` is the smallest id in the row's connected component, and `kept` marks rows with that id.
    Texts match when the probability Jaccard similarity of their weighted shingles reaches the threshold.
    A text shorter than one shingle matches texts with the same words, and a text without words matches
    only its exact duplicates; null counts as empty. Each row is compared by its own text, even if its id
    is duplicated or null. A cluster with only null ids has a null `class_id`. Other columns are ignored,
    and empty input gives an empty result.
    """
    texts = select_id_and_text(documents)
    text = F.coalesce("text", F.lit(""))
    hashed_documents = stored(
        texts.select(
            F.col("doc_id").alias("id"),
            F.xxhash64("text").alias("text_hash"),
            fingerprint(text).alias("digest"),
            F.octet_length(text).alias("bytes"),
            apply_text_udf(
                documents.sparkSession, partial(_buckets, similarity), "array<bigint>"
            ).alias("buckets"),
        )
    )
    nodes = deduplicate_by_digest(
        hashed_documents, bytes="first(bytes)", buckets="first(buckets)"
    )
    edges = _find_verified_edges(texts, nodes, similarity)
    clusters = assign_cluster_ids(
        hashed_documents.select("id", "text_hash", "digest"), nodes, edges
    )
    return clusters.selectExpr(
        "id AS doc_id", "text_hash", "class_id", "id <=> class_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows marked `kept` by `cluster_near_duplicates`, deduplicated by id and text."""
    clusters = cluster_near_duplicates(documents, similarity)
    dedup_status = aggregate_by(
        clusters, ["doc_id", "text_hash"], kept="bool_or(kept)", copies="count(1)"
    )
    duplicate_keys = stored(dedup_status.filter("NOT kept OR copies > 1"))
    unique_rows = documents.join(
        broadcast_if_small(duplicate_keys),
        document_join_condition(documents, duplicate_keys),
        "left_anti",
    )
    retained_keys = duplicate_keys.filter("kept")
    if retained_keys.isEmpty():
        return unique_rows
    exact_duplicates = documents.join(
        broadcast_if_small(retained_keys),
        document_join_condition(documents, retained_keys),
        "left_semi",
    )
    row_structs = exact_duplicates.select(
        F.struct(*map(quoted, documents.columns)).alias("row")
    )
    dedup_window = Window.partitionBy("row.doc_id", F.xxhash64("row.text")).orderBy(
        F.col("row").cast("string")
    )
    return unique_rows.union(
        row_structs.withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )


def _buckets(similarity: SimilarityConfig, texts: TextBatch) -> pa.Array:
    shingles = ShingleBatch.of(texts, similarity.shingle_words)
    band_keys = compute_band_keys(
        compute_signatures(shingles, similarity.bands * similarity.slots_per_band),
        similarity.bands,
    )
    has_words = np.diff(shingles.bounds) > 0
    return to_list_array(
        band_keys[has_words].ravel(), sizes_to_offsets(has_words * similarity.bands)
    )


def _find_verified_edges(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    members = stored(
        with_group_aggregates(
            node_buckets,
            "bucket",
            "node",
            "size > 1",
            size="count(1)",
            head="min(node)",
        )
    )
    candidates = aggregate_by(members, ["node"], family="min(head)").join(nodes, "node")
    labelled = with_expressions(
        candidates,
        label="node",
        settled="false",
        doc_id="first_id",
        text_hash="digest.high",
    )
    placed = _assign_blocks(
        labelled.select(
            "node", "label", "family", "settled", "bytes", "doc_id", "text_hash"
        )
    )
    candidate_texts = texts.join(
        broadcast_if_small(placed), document_join_condition(texts, placed)
    )
    verify = partial(
        _verify_candidates,
        stored(candidate_texts.select("node", "text").dropDuplicates(["node"])),
        similarity,
    )

    later_blocks = placed.filter("part > 0")
    if later_blocks.isEmpty():
        return verify(placed, _assign_probes(members, placed))
    first_block_probes = later_blocks.selectExpr(
        "node", "label", "xxhash64(family, 0L) AS block", "lane"
    )
    first_pass_edges = stored(
        verify(placed.filter("part = 0 AND parts > 1"), first_block_probes)
    )
    placed = _assign_blocks(_isolate_large_clusters(placed, first_pass_edges))
    return first_pass_edges.unionByName(verify(placed, _assign_probes(members, placed)))


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Split each candidate group into `parts` blocks and assign each node a `part`, `block` and probe-side `lane`."""
    size_expr = f"sum(greatest(bytes, {MIN_TEXT_BYTES}))"
    sized = with_group_aggregates(
        nodes.drop("family_bytes"), "family", "node", family_bytes=size_expr
    )
    partitioned = with_expressions(
        with_expressions(sized, parts=f"family_bytes DIV {BLOCK_BYTES} + 1"),
        part="pmod(xxhash64(node, 1), parts)",
    )
    return stored(
        with_expressions(
            partitioned,
            block="xxhash64(family, part)",
            lane=f"part DIV {GUEST_BLOCKS_PER_TILE}",
        )
    )


def _isolate_large_clusters(placed: DataFrame, edges: DataFrame) -> DataFrame:
    """Move each large cluster in `edges` into its own `settled` candidate group, whose members share one label."""
    roots = aggregate_by(edges, ["node"], root="min(other)")
    large_clusters = with_group_aggregates(
        roots, "root", "node", f"size >= {MIN_SETTLED_TEXTS}", size="count(1)"
    )
    return with_expressions(
        placed.join(large_clusters.select("node", "root"), "node", "left"),
        settled="root IS NOT NULL",
        label="coalesce(root, node)",
        family="coalesce(-1 - root, family)",
    )


def _assign_probes(members: DataFrame, placed: DataFrame) -> DataFrame:
    """Assign each node the other blocks to probe, so that every unconnected candidate pair is compared.

    Nodes probe the larger of two candidate groups, and earlier blocks within their own group. Joining on
    groups before blocks avoids pairing every member of a `settled` group with each of its blocks. A block
    bitmap makes it cheap to merge the many buckets that point to the same blocks.
    """
    member_blocks = stored(
        members.select("bucket", "node").join(
            placed.drop("doc_id", "text_hash"), "node"
        )
    )
    block_bitmaps = aggregate_by(
        with_expressions(
            member_blocks,
            host="family",
            host_bytes="family_bytes",
            first_part="part - part % 64",
        ),
        ["bucket", "host", "host_bytes", "first_part"],
        bitmap="bit_or(shiftleft(1L, int(part % 64)))",
    )
    group_probes = member_blocks.join(
        block_bitmaps.select("bucket", "host", "host_bytes").distinct(), "bucket"
    ).filter(
        "IF(host = family, NOT settled AND part > 0, array(host_bytes, host) > array(family_bytes, family))"
    )
    merged_bitmaps = aggregate_by(
        group_probes.join(block_bitmaps.drop("host_bytes"), ["bucket", "host"]),
        ["node", "label", "family", "part", "lane", "host", "first_part"],
        bitmap="bit_or(bitmap)",
    )
    block_probes = with_expressions(
        merged_bitmaps,
        bit="explode(filter(sequence(0, 63), bit -> bit_get(bitmap, bit) = 1))",
    )
    required_probes = block_probes.filter("host != family OR first_part + bit < part")
    return required_probes.selectExpr(
        "node", "label", "xxhash64(host, first_part + bit) AS block", "lane"
    )


def _verify_candidates(
    texts: DataFrame, similarity: SimilarityConfig, placed: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return edges spanning the similar pairs within each block of `placed` and with its probes in `visits`."""
    intra_block_tiles = placed.filter("NOT settled").selectExpr("block", "0L AS lane")
    tiles = visits.select("block", "lane").union(intra_block_tiles).distinct()
    build_side = placed.select("node", "label", "block").join(tiles, "block")
    tile_nodes = with_expressions(build_side, is_guest="false").unionByName(
        with_expressions(visits, is_guest="true")
    )
    tile_rows = tile_nodes.join(texts, "node").selectExpr(
        "xxhash64(block, lane) AS tile", "is_guest", "label", "text"
    )
    partitioned = tile_rows.repartition(
        num_shuffle_partitions(texts.sparkSession), "tile"
    ).sortWithinPartitions("tile", "is_guest")
    return map_batches(
        partitioned, partial(_find_tile_edges, similarity), "node BIGINT, other BIGINT"
    )


class _TileRecord(NamedTuple):
    tile: int
    is_guest: bool
    label: int
    bag: ShingleBag


def _find_tile_edges(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges: list[tuple[int, int]] = []
    for (_, is_probe_side), records in groupby(
        _iter_tile_records(batches, similarity.shingle_words),
        attrgetter("tile", "is_guest"),
    ):
        for batch in _batch_probes(records) if is_probe_side else [list(records)]:
            if not is_probe_side:
                block = _Block(batch, similarity.threshold)
            edges += block.link(batch)
            if len(edges) >= 10_000:
                yield _edges_to_batch(edges)
                edges = []
    yield _edges_to_batch(edges)


def _iter_tile_records(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[_TileRecord]:
    for chunk in iter_text_chunks(batches):
        bags = ShingleBatch.of(TextBatch(chunk["text"]), shingle_words).bags()
        yield from map(
            _TileRecord,
            chunk["tile"].tolist(),
            chunk["is_guest"].tolist(),
            chunk["label"].tolist(),
            bags,
        )


def _batch_probes(probes: Iterable[_TileRecord]) -> Iterator[list[_TileRecord]]:
    """Yield probe records in batches of about `BLOCK_BYTES`."""
    batch, batch_bytes = [], 0
    for probe in probes:
        if batch_bytes >= BLOCK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(probe)
        batch_bytes += max(probe.bag.hashes.nbytes, MIN_TEXT_BYTES)
    yield batch


def _edges_to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": src, "other": dst})


class _Block:
    """The build-side records that a task holds in memory (`hosts`), with their current cluster labels."""

    def __init__(self, records: list[_TileRecord], threshold: float):
        self.hosts, self.threshold = records, threshold
        self.bags = [record.bag for record in records]
        self.labels = np.array([record.label for record in records])

    def link(self, probes: list[_TileRecord]) -> set[tuple[int, int]]:
        """Compare the block with a batch of probes, or with itself, and return the new edges."""
        is_self_join = probes is self.hosts
        old_labels = self.labels.copy()
        if is_self_join and old_labels.min() == old_labels.max():
            return set()
        upper_bounds = similarity_upper_bounds(
            self.bags if is_self_join else [probe.bag for probe in probes], self.bags
        )
        # Allow for rounding error, since the upper bounds are single-precision sums.
        candidate_mask = upper_bounds >= self.threshold - 1e-3
        candidate_mask = np.tril(candidate_mask, -1) if is_self_join else candidate_mask
        matches = [
            (
                probes[row].label,
                self._join(
                    probes[row].bag,
                    np.flatnonzero(candidate_mask[row]),
                    row if is_self_join else None,
                ),
            )
            for row in np.flatnonzero(candidate_mask.any(axis=1))
        ]
        edges = {
            (label, int(self.labels[match_index]))
            for label, match_index in matches
            if match_index is not None
        }
        changed = old_labels != self.labels
        return edges | set(
            zip(
                old_labels[changed].tolist(), self.labels[changed].tolist(), strict=True
            )
        )

    def _join(
        self, bag: ShingleBag, candidates: np.ndarray, match_index: int | None
    ) -> int | None:
        """Merge the clusters of `candidates` similar to `bag`. Return the index of a record in its cluster, if any."""
        while len(
            candidates := (
                candidates
                if match_index is None
                else candidates[self.labels[candidates] != self.labels[match_index]]
            )
        ):
            candidate = candidates[0]
            candidates = candidates[1:]
            if probability_jaccard(bag, self.bags[candidate]) >= self.threshold - 1e-12:
                match_index = candidate if match_index is None else match_index
                min_label, max_label = sorted(self.labels[[candidate, match_index]])
                self.labels[self.labels == max_label] = min_label
        return match_index
