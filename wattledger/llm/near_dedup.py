"""Near-duplicate clustering with weighted MinHash LSH over TF-IDF shingles.

Two texts share an edge if their signatures match in at least one band and their exact weighted
Jaccard similarity meets the threshold. A cluster is a connected component of this graph.

Candidate pairs are never materialized. LSH buckets with the same minimum fingerprint form a
candidate group, which a single task reduces to a spanning forest. A group that is too large for one
task is split into tiles, and components that remain disconnected are then compared across tiles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns_evaluated_once, exprs
from wattledger.llm.components import connected_components
from wattledger.llm.shingle_weights import ShingleWeighting, build_shingle_vectors
from wattledger.llm.tables import (
    DOCUMENT_KEY,
    TEXT_KEY,
    select_with_row_struct,
    materialize_as_parquet,
    utf8_bytes_expr,
    exclude_documents,
)
from wattledger.llm.text_arrays import to_list_array, from_list_array
from wattledger.llm.weighted_minhash import (
    compute_band_keys,
    merge_similar,
    compute_signature,
)
from wattledger.operators.keyed import broadcast_if_small, keep_first_per_key, match
from wattledger.session import checkpoint, checkpoint_with_metrics

# Ensures a similarity exactly at the threshold passes despite floating-point rounding.
_FLOAT_TOLERANCE = 1e-9
# Fixed load per vector, added to its shingle count. This caps the number of vectors per tile.
_VECTOR_OVERHEAD = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The default bands miss one in 17,000 pairs whose similarity equals the default threshold.
    `tile_load` is the approximate number of shingles per task and does not affect the result.
    """

    threshold: float = 0.8
    weighting: ShingleWeighting = ShingleWeighting()
    n_bands: int = 32
    band_size: int = 6
    tile_load: int = 400_000


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, class_id, class_size and kept for each row of `docs` (doc_id, text).

    `class_id` is the smallest doc_id in the cluster, and that document is marked as kept. Null ids
    sort last, and ties on id are broken by a hash of the text. Duplicate rows are all returned,
    with the same result.

    Words are case-insensitive runs of letters and digits. Exact duplicates count once in the
    weights and always share a cluster. Null text is treated as empty, and a text without words has
    no near duplicates. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    return _assign_clusters(docs, similarity).drop("text_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row of `docs`, with all its columns, per cluster from `cluster_near_duplicates`.

    If several rows have the kept id and text, keep the one that sorts first when cast to a string.
    """
    key_counts = (
        _assign_clusters(docs, similarity).groupBy(*DOCUMENT_KEY, "kept").count()
    )
    duplicate_keys = checkpoint(key_counts.filter("NOT kept OR count > 1"))
    repeated_kept_keys = broadcast_if_small(duplicate_keys.filter("kept"))
    repeated_rows = match(
        select_with_row_struct(docs, "doc_id", TEXT_KEY),
        repeated_kept_keys,
        DOCUMENT_KEY,
        "left_semi",
    )
    first_rows = keep_first_per_key(repeated_rows, DOCUMENT_KEY, "string(row)").select(
        "row.*"
    )
    return exclude_documents(docs, duplicate_keys).union(first_rows)


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = with_columns_evaluated_once(
        docs.selectExpr("doc_id", TEXT_KEY, f"{utf8_bytes_expr('text')} AS text"),
        fingerprint="unhex(left(sha2(text, 256), 32))",
    )
    doc_metadata = materialize_as_parquet(
        texts.selectExpr("* EXCEPT (text)", "length(text) AS n_bytes")
    )
    components = _find_connected_components(
        _build_banded_vectors(texts, doc_metadata, similarity), similarity
    )
    labelled = _with_component_labels(doc_metadata, broadcast_if_small(components))
    clusters = labelled.groupBy("label").agg(
        *exprs(
            "min(struct(doc_id IS NULL, doc_id, text_key)) AS head",
            "count(*) AS class_size",
        )
    )
    return match(labelled, clusters, ["label"]).selectExpr(
        "doc_id",
        "text_key",
        "head.doc_id AS class_id",
        "class_size",
        "doc_id <=> head.doc_id AND text_key = head.text_key AS kept",
    )


def _build_banded_vectors(
    texts: DataFrame, doc_metadata: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the vector and LSH `bands` of each distinct text that could have a near duplicate."""
    fingerprint_counts, metrics = checkpoint_with_metrics(
        doc_metadata.groupBy("fingerprint", "n_bytes").count(),
        n_texts="count(*)",
        n_bytes="coalesce(sum(n_bytes), 0)",
    )
    duplicate_fingerprints = broadcast_if_small(
        fingerprint_counts.filter("count > 1").select("fingerprint")
    )
    keyed_texts = texts.select("fingerprint", "text")
    distinct_texts = match(
        keyed_texts, duplicate_fingerprints, ["fingerprint"], "left_anti"
    ).union(
        match(
            keyed_texts, duplicate_fingerprints, ["fingerprint"], "left_semi"
        ).distinct()
    )
    vectors = build_shingle_vectors(
        distinct_texts,
        metrics["n_texts"],
        metrics["n_bytes"],
        similarity.weighting,
        min_shared=similarity.threshold - _FLOAT_TOLERANCE,
        sign=partial(_compute_lsh_bands, similarity),
    )
    return checkpoint(vectors)


def _find_connected_components(
    vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the similarity graph over text fingerprints."""
    candidates, metrics = checkpoint_with_metrics(
        _build_candidate_groups(vectors, similarity.tile_load),
        most_tiles="coalesce(max(n_tiles), 0)",
    )
    # Two independent hash partitionings connect a large cluster across its tiles.
    tiles = candidates.selectExpr(
        "*", "explode(sequence(1L, least(n_tiles, 2))) AS cut"
    ).selectExpr(
        "fingerprint",
        "fingerprint AS label",
        "xxhash64(leader, cut, pmod(xxhash64(leader, cut, fingerprint), n_tiles)) AS task",
    )
    components = connected_components(_find_verified_edges(tiles, vectors, similarity))
    if metrics["most_tiles"] <= 1:
        return components
    oversized_groups = checkpoint(
        _with_component_labels(candidates.filter("n_tiles > 1"), components)
    )
    cross_tile_edges = _find_verified_edges(
        _build_comparison_tasks(oversized_groups, similarity.tile_load),
        vectors,
        similarity,
    )
    return connected_components(components.unionByName(cross_tile_edges))


def _build_candidate_groups(vectors: DataFrame, tile_load: int) -> DataFrame:
    """Assign each text to the `leader` of every bucket it shares, with that group's `n_tiles`."""
    bucket_members = vectors.selectExpr(
        "fingerprint", f"size(shingles) + {_VECTOR_OVERHEAD} AS load", "bands"
    ).selectExpr("fingerprint", "load", "explode(bands) AS bucket")
    leaders = (
        bucket_members.groupBy("bucket")
        .agg(*exprs("min(fingerprint) AS leader", "count(*) AS size"))
        .filter("size > 1")
    )
    candidates = checkpoint(
        match(bucket_members, leaders, ["bucket"])
        .select("leader", "fingerprint", "load")
        .distinct()
    )
    tile_counts = candidates.groupBy("leader").agg(
        *exprs(f"{_tile_count_expr(tile_load)} AS n_tiles")
    )
    return match(candidates, tile_counts, ["leader"])


def _build_comparison_tasks(oversized_groups: DataFrame, tile_load: int) -> DataFrame:
    """Build tasks that compare each text outside its group's largest cluster to the whole group."""
    largest_clusters = (
        oversized_groups.groupBy("leader", "label")
        .count()
        .groupBy("leader")
        .agg(*exprs("max(struct(count, label)).label AS label"))
    )
    unmerged = match(
        oversized_groups, largest_clusters, ["leader", "label"], "left_anti"
    )
    tile_counts = unmerged.groupBy("leader").agg(
        *exprs(f"{_tile_count_expr(tile_load)} AS n_stray_tiles")
    )

    def assign_tasks(
        df: DataFrame, partition_col: str, replicate_col: str
    ) -> DataFrame:
        replicated = match(df, tile_counts, ["leader"]).selectExpr(
            "*",
            f"pmod(xxhash64('{partition_col}', fingerprint), n_{partition_col}s) AS {partition_col}",
            f"explode(sequence(0L, n_{replicate_col}s - 1)) AS {replicate_col}",
        )
        task_expr = "xxhash64(leader, tile, stray_tile) AS task"
        return replicated.selectExpr("fingerprint", "label", task_expr)

    unmerged_tasks = assign_tasks(unmerged, "stray_tile", "tile")
    group_tasks = assign_tasks(oversized_groups, "tile", "stray_tile")
    return unmerged_tasks.union(group_tasks).distinct()


def _tile_count_expr(tile_load: int) -> str:
    return f"least(ceil(sum(load) / {tile_load}), count(*))"


def _find_verified_edges(
    tasks: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between labels that are verified to be in the same cluster within a `task`."""
    threshold = similarity.threshold - _FLOAT_TOLERANCE

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        unique_labels, label_ids = np.unique(
            tile["label"].to_numpy(), return_inverse=True
        )
        root_ids = np.arange(len(unique_labels))
        root_ids[label_ids] = merge_similar(tile, label_ids, threshold)
        merged_ids = np.flatnonzero(root_ids != np.arange(len(unique_labels)))
        edges = {
            "node": unique_labels[merged_ids],
            "other": unique_labels[root_ids[merged_ids]],
        }
        return pa.table(
            {name: pa.array(values, pa.binary()) for name, values in edges.items()}
        )

    task_vectors = match(tasks, vectors, ["fingerprint"])
    return task_vectors.groupBy("task").applyInArrow(
        find_tile_edges, "node binary, other binary"
    )


def _with_component_labels(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Add each fingerprint's component `label`, defaulting to the fingerprint itself."""
    joined = match(
        texts,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    return joined.selectExpr(*texts.columns, "coalesce(other, fingerprint) AS label")


def _compute_lsh_bands(similarity: SimilarityConfig, vectors: pa.Table) -> pa.Array:
    """Compute each vector's LSH band keys, with its unshared shingles as one combined feature."""
    shingles, offsets = from_list_array(vectors["shingles"])
    weights = from_list_array(vectors["weights"])[0]
    totals = vectors["total"].to_numpy()
    bands = np.empty((len(vectors), similarity.n_bands), np.uint64)
    for row, fingerprint in enumerate(vectors["fingerprint"].to_pylist()):
        row_slice = slice(offsets[row], offsets[row + 1])
        features = np.append(
            shingles[row_slice], np.frombuffer(fingerprint, np.int64, 1)
        )
        unshared_weight = max(totals[row] - weights[row_slice].sum(), _FLOAT_TOLERANCE)
        signature = compute_signature(
            features.view(np.uint64),
            np.append(weights[row_slice], unshared_weight),
            similarity.n_bands * similarity.band_size,
        )
        bands[row] = compute_band_keys(signature, similarity.band_size)
    return to_list_array(
        bands.ravel(), np.arange(len(vectors) + 1) * similarity.n_bands
    )
