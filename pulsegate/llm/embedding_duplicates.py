"""Cluster near-duplicate embeddings by cosine similarity using a product-quantised inverted file (IVF-PQ).

Each distinct vector is indexed in one inverted list and probes its nearest lists. Distance table lookups
prune candidates with a margin for each vector's quantisation error, so quantisation causes no false
negatives. The remaining candidates are verified by exact cosine similarity. Large lists are split into
size-bounded tiles, and each tile returns match counts and spanning edges rather than all matching pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegate.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    list_array_to_matrix,
    matrix_to_list_array,
)
from pulsegate.llm.components import deduplicate_by_digest, assign_cluster_ids
from pulsegate.llm.frames import fingerprint, map_batches
from pulsegate.llm.quantization import (
    NUM_CODEWORDS,
    SAMPLES_PER_CENTROID,
    Quantizer,
    choose_num_lists,
    l2_normalize,
)
from pulsegate.operators.shaping import with_expressions, aggregate_by, union_all
from pulsegate.session import num_shuffle_partitions
from pulsegate.sources.storage import stored
from pulsegate.sources.tables import create_small_table

INDEXED_PER_TILE = 2048
QUERIES_PER_TILE = 16384
QUERIES_AT_ONCE = 512

_FINDINGS_SCHEMA = "node BIGINT, n_links BIGINT, other BIGINT"
# Spark orders NaN above infinity, so this comparison also rejects NaN.
_USABLE = "forall(vector, x -> coalesce(abs(x) < double('infinity'), false)) AND exists(vector, x -> x != 0)"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and accuracy settings for the approximate search.

    `recall` is the target for pairs exactly at the threshold; more similar pairs have higher recall. The
    quantizer is trained on at most `max_sample_values` vector components, and then every row is indexed.
    """

    threshold: float = 0.9
    recall: float = 0.99
    max_sample_values: int = 1 << 23


def cluster_embeddings(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster rows of `vec_id` and `embedding`, returning `vec_id`, `n_links`, `component_id` and `kept` for each.

    Two rows match if the search finds them and their double-precision cosine similarity meets the threshold.
    `component_id` is the minimum id in the connected component, and `kept` marks the rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match. Neither do
    vectors of different dimensions. Rows with duplicate or null ids still count as separate vectors.
    Other columns are ignored, and empty input gives an empty result.
    """
    is_float = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        F.col("embedding") if is_float else F.col("embedding").cast("array<double>")
    )
    df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        vector.alias("vector"),
        fingerprint(vector).alias("digest"),
    )
    df = with_expressions(df, digest=f"IF({_USABLE}, digest, NULL)")
    distinct_df = deduplicate_by_digest(
        df.filter("digest IS NOT NULL"),
        vector="first(vector)",
        width="first(size(vector))",
    )

    match_dfs = [
        _find_similar_vectors(
            distinct_df.filter(F.col("width") == width), width, num_vectors, config
        )
        for width, num_vectors in distinct_df.groupBy("width")
        .count()
        .filter("count > 1")
        .collect()
    ]
    matches = stored(
        union_all(
            match_dfs
            or [create_small_table(embeddings.sparkSession, [], _FINDINGS_SCHEMA)]
        )
    )
    counts_df = distinct_df.join(
        aggregate_by(matches, ["node"], n_links="sum(n_links)"), "node", "left"
    )
    return assign_cluster_ids(df.drop("vector"), counts_df, matches).selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "class_id AS component_id",
        "id <=> class_id AS kept",
    )


def _find_similar_vectors(
    vectors: DataFrame, width: int, num_vectors: int, config: SearchConfig
) -> DataFrame:
    """Return one row per matched node and tile, with its match count `n_links` and local component root `other`."""
    quantizer = _fit_quantizer(vectors, width, num_vectors, config)
    input_df = vectors.select("node", "copies", "vector")
    schema = f"{input_df.schema.toDDL()}, lists ARRAY<INT>, codes BINARY, error FLOAT"
    encoded_df = stored(
        map_batches(input_df, partial(_encode_vectors, quantizer), schema)
    )

    probes_df = encoded_df.selectExpr("*", "posexplode(lists) AS (probe, list_no)")
    tile_counts = aggregate_by(
        probes_df,
        ["list_no"],
        parts=f"ceil(count_if(probe = 0) / {INDEXED_PER_TILE})",
        lanes=f"ceil(count(1) / {QUERIES_PER_TILE})",
    )
    # Safe to broadcast: the sample size limit bounds the number of lists.
    joined_df = probes_df.join(F.broadcast(tile_counts.filter("parts > 0")), "list_no")
    sharded_df = with_expressions(
        joined_df,
        own_part="pmod(xxhash64(node), parts)",
        own_lane="pmod(xxhash64(node, 1), lanes)",
    )
    # Replicate each query to every index shard (`part`), and each indexed vector to every query shard (`lane`).
    replicated_df = with_expressions(
        with_expressions(sharded_df, part="explode(sequence(0, parts - 1))"),
        answers="probe = 0 AND part = own_part",
    )
    tiled_df = with_expressions(
        replicated_df,
        lane="explode(IF(answers, sequence(0, lanes - 1), array(own_lane)))",
    )
    tile_keys = ["list_no", "part", "lane"]
    # Most rows are query-only. Keeping their lists would make the shuffle size quadratic in the number of probes.
    index_exprs = (
        f"IF(answers, {name}, NULL) AS {name}" for name in ("lists", "codes", "error")
    )
    role_exprs = ("answers", "lane = own_lane AS asks")
    search_df = tiled_df.selectExpr(
        *tile_keys, *input_df.columns, "lists[0] AS own_list", *index_exprs, *role_exprs
    )
    tiles = search_df.repartition(
        num_shuffle_partitions(vectors.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(
        lambda table: _search_tile(quantizer, config.threshold, table), _FINDINGS_SCHEMA
    )


def _fit_quantizer(
    vectors: DataFrame, width: int, num_vectors: int, config: SearchConfig
) -> Quantizer:
    max_samples = max(config.max_sample_values // width, 1)
    num_lists = choose_num_lists(num_vectors, max_samples)
    sample_size = min(max(num_lists, NUM_CODEWORDS) * SAMPLES_PER_CENTROID, max_samples)
    # Prefilter by digest so that each partition does not contribute `sample_size` rows to the global limit.
    prefiltered_df = vectors.filter(
        F.pmod("digest.low", F.lit(num_vectors)) < sample_size + 64
    )
    sample = (
        prefiltered_df.orderBy("digest").limit(sample_size).select("vector").toArrow()
    )
    return Quantizer.fit(
        list_array_to_matrix(sample["vector"]),
        num_lists,
        config.threshold,
        config.recall,
    )


def _encode_vectors(
    quantizer: Quantizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probe_lists, codes, errors = quantizer.encode(
            l2_normalize(list_array_to_matrix(batch["vector"]))
        )
        encoded_cols = [
            matrix_to_list_array(probe_lists),
            to_binary_array(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]),
            errors,
        ]
        yield pa.record_batch(
            [*batch.columns, *encoded_cols],
            [*batch.column_names, "lists", "codes", "error"],
        )


def _search_tile(quantizer: Quantizer, threshold: float, tile: pa.Table) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = list_array_to_matrix(tile["vector"])
    assigned_lists = tile["own_list"].to_numpy()
    indexed_rows, query_rows = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("answers", "asks")
    )
    probe_lists = (
        pc.list_flatten(tile["lists"])
        .to_numpy()
        .reshape(len(indexed_rows), quantizer.probes)
    )
    codes = get_bytes_and_offsets(tile["codes"].combine_chunks())[0].reshape(
        len(indexed_rows), len(quantizer.codebooks)
    )
    max_sq_distances = (
        np.square(math.sqrt(2 - 2 * threshold) + tile["error"].drop_null().to_numpy())
        + 1e-4
    )

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(0, len(query_rows), QUERIES_AT_ONCE):
        queries = query_rows[start : start + QUERIES_AT_ONCE]
        unit_queries = l2_normalize(vectors[queries])
        is_candidate = (
            quantizer.squared_distances(tile["list_no"][0].as_py(), codes, unit_queries)
            <= max_sq_distances[:, None]
        )
        is_candidate &= indexed_rows[:, None] != queries
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        similarities = (
            l2_normalize(vectors[indexed_rows[rows]]) @ unit_queries[columns].T
        )
        hit_rows, hit_columns = np.nonzero(
            is_candidate[np.ix_(rows, columns)] & (similarities >= threshold)
        )
        neighbours = indexed_rows[rows[hit_rows]]
        matched_queries = queries[columns[hit_columns]]
        # Vectors that probe each other's lists match twice, so count the pair in one direction only.
        is_mutual = (
            probe_lists[rows[hit_rows]] == assigned_lists[matched_queries, None]
        ).any(axis=1)
        should_count = ~is_mutual | (nodes[matched_queries] < nodes[neighbours])
        np.add.at(
            n_links, neighbours[should_count], copies[matched_queries[should_count]]
        )
        np.add.at(
            n_links, matched_queries[should_count], copies[neighbours[should_count]]
        )
        roots = _union_components(roots, neighbours, matched_queries)

    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    is_linked = (n_links > 0) | (min_nodes[roots] != nodes)
    return pa.table(
        {
            "node": nodes[is_linked],
            "n_links": n_links[is_linked],
            "other": min_nodes[roots][is_linked],
        }
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components of each (`src`, `dst`) pair with union-find and return each node's root."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
