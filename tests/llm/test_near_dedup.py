import math
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
import regex

from tests.builders import make_df, read_landed_rows
from tests.compare import assert_rows_equal, collect_sorted_tuples
from tests.llm.corpus import DOCS_SCHEMA, random_words, table, random_text
from wattledger.llm import jobs, shingle_weights
from wattledger.llm.components import connected_components
from wattledger.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from wattledger.llm.weighted_minhash import compute_signature


def brute_force_clusters(rows):
    """Yield (doc id, cluster id, cluster size) per row by comparing all texts that share a shingle."""
    counts, texts_by_shingle = {}, defaultdict(list)
    for text in {text or "" for _, text in rows}:
        words = regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text.lower())
        starts = range(max(len(words) - 4, 1) if words else 0)
        counts[text] = Counter(tuple(words[start : start + 5]) for start in starts)
        for shingle in counts[text]:
            texts_by_shingle[shingle].append(text)

    def total_weight(shingles):
        idf = (
            math.sqrt(1 + math.log(len(counts) / len(texts_by_shingle[key])))
            for key in shingles
        )
        return math.sumprod(idf, shingles.values())

    clusters = {text: {text} for text in counts}
    shared_counts = Counter(
        pair for texts in texts_by_shingle.values() for pair in combinations(texts, 2)
    )
    for (a, b), n_shared in shared_counts.items():
        is_candidate = 8 * n_shared >= min(len(counts[a]), len(counts[b]))
        if is_candidate and total_weight(counts[a] & counts[b]) >= 0.8 * total_weight(
            counts[a] | counts[b]
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    ids_by_cluster = defaultdict(list)
    for doc_id, text in rows:
        ids_by_cluster[min(clusters[text or ""])].append(doc_id)
    for ids in ids_by_cluster.values():
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, min_id, len(ids)) for doc_id in ids)


def apply_random_edits(words, seed, n_edits):
    rng, edited = Random(seed), list(words)
    for word in random_words(seed, n_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def test_clusters_match_brute_force_with_small_tiles_and_blocks(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(shingle_weights, "BLOCK_BYTES", 8000)
    monkeypatch.setattr(shingle_weights, "SHARD_BYTES", 8000)
    variants = [
        apply_random_edits(random_words(1, 150), 100 + n, 1 + n % 5) for n in range(90)
    ]
    chain = [random_words(2, 150)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 200 + step, 2))
    texts = [
        " ".join(words)
        for words in [*variants, *chain, *(random_words(n, 80) for n in range(3, 40))]
    ]
    Random(0).shuffle(texts)
    rows = list(enumerate(texts + texts[:20]))

    clusters_df = cluster_near_duplicates(
        table(spark, DOCS_SCHEMA, rows), SimilarityConfig(tile_load=2000)
    )
    expected = list(brute_force_clusters(rows))
    assert_rows_equal(
        collect_sorted_tuples(clusters_df, "doc_id", "class_id", "class_size"), expected
    )
    assert max(size for *_, size in expected) > 25


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    long_doc_words = random_words(1, 50_000)
    expected = [
        (1, None),
        (3, "?!"),
        (4, "..."),
        (5, "Two words"),
        (7, "two more words"),
    ]
    expected += [
        (8, " ".join(long_doc_words)),
        (8, random_text(2, 30)),
        (None, random_text(3, 30)),
        (10, "again"),
    ]
    duplicates = [
        (2, ""),
        (6, "two, WORDS!"),
        (9, " ".join(apply_random_edits(long_doc_words, 4, 200))),
        (None, "again"),
    ]
    docs = table(spark, DOCS_SCHEMA, expected + duplicates + expected[-2:])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        collect_sorted_tuples(deduplicated_df, "doc_id", "text"), expected
    )


def test_near_copies_job_matches_brute_force(spark, fleet_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_landed_rows(fleet_dir, "documents")
    ]
    expected = [(*row, row[0] == row[1]) for row in brute_force_clusters(rows)]
    assert_rows_equal(
        collect_sorted_tuples(jobs.near_copies(spark, fleet_dir)), expected
    )


@pytest.mark.parametrize("noise", [0.05, 0.4, 2.0])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(noise):
    rng = np.random.default_rng(0)
    features = np.arange(300, dtype=np.uint64)
    weights_a = rng.lognormal(size=300)
    weights_b = weights_a * rng.lognormal(sigma=noise, size=300)
    similarity = np.minimum(weights_a, weights_b)[20:].sum() / (
        weights_a[:20].sum() + np.maximum(weights_a, weights_b)[20:].sum()
    )
    matches = compute_signature(features, weights_a, 4000) == compute_signature(
        features[20:], weights_b[20:], 4000
    )
    assert matches.mean() == pytest.approx(similarity, abs=0.025)


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 120)), (300, 300)]
    components_df = connected_components(
        make_df(spark, "node bigint, other bigint", edges + edges)
    )
    star = [(node, 100) for node in [*range(101, 120), 199]]
    assert collect_sorted_tuples(components_df) == [
        *((node, 0) for node in range(1, 40)),
        *star,
    ]
