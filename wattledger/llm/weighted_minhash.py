"""Improved consistent weighted sampling (Ioffe, 2010), with exact checks of candidate pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from wattledger.llm.text_arrays import (
    from_list_array,
    mix_bits,
    concat_ranges,
    hash_windows,
)

# Features sampled per chunk. Chunking keeps the random numbers for a long text in the CPU cache.
_CHUNK_SIZE = 64


def compute_signature(
    features: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute the weighted MinHash signature of a vector.

    Two vectors agree on each sample with probability equal to their weighted Jaccard similarity.
    """
    seeds = mix_bits(np.arange(math.ceil(5 * n_samples / 4), dtype=np.uint64) + 1)
    sample_idx = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(features), _CHUNK_SIZE):
        chunk = features[start : start + _CHUNK_SIZE]
        log_weights = np.log(weights[start : start + _CHUNK_SIZE, None]).astype(
            np.float32
        )
        bits = mix_bits(chunk[:, None] ^ seeds).view(np.uint16)[:, : 5 * n_samples]
        uniform = bits.astype(np.float32).reshape(len(chunk), 5, n_samples)
        uniform += 0.5
        uniform *= 2**-16
        # Two Gamma(2, 1) variates and one uniform, deterministic per feature and sample index.
        r = -np.log(uniform[:, 0] * uniform[:, 1])
        c = -np.log(uniform[:, 2] * uniform[:, 3])
        beta = uniform[:, 4]
        t = np.floor(log_weights / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=0)
        chunk_samples = mix_bits(chunk[min_idx]) + t[min_idx, sample_idx].astype(
            np.int64
        ).view(np.uint64)
        signature = np.where(
            log_a[min_idx, sample_idx] < min_log_a, chunk_samples, signature
        )
        min_log_a = np.minimum(min_log_a, log_a[min_idx, sample_idx])
    return signature


def compute_band_keys(signature: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each `band_size` consecutive samples into an LSH band key, salted by band index."""
    band_hashes = hash_windows(signature, band_size)[::band_size]
    return mix_bits(band_hashes + np.arange(len(band_hashes), dtype=np.uint64))


def merge_similar(
    vectors: pa.Table, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the cluster `labels` of vectors that share a band and meet the similarity `threshold`.

    Each label becomes the minimum label in its connected component. Pairs already in the same
    cluster are skipped, so a cluster of near-duplicates costs about one comparison per member.
    """
    shingles, offsets = from_list_array(vectors["shingles"])
    weights = from_list_array(vectors["weights"])[0]
    totals = vectors["total"].to_numpy()
    bands = from_list_array(vectors["bands"])[0].reshape(len(vectors), -1).T.copy()
    vocabulary, vocab_idx = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    dense_weights = np.zeros(len(vocabulary))
    labels = labels.copy()
    for row in range(1, len(vectors)):
        row_slice = slice(offsets[row], offsets[row + 1])
        dense_weights[vocab_idx[row_slice]] = weights[row_slice]
        candidates = np.flatnonzero((bands[:, :row] == bands[:, row, None]).any(axis=0))
        batch_size = 4
        while len(candidates := candidates[labels[candidates] != labels[row]]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            batch_idx = concat_ranges(offsets[batch], sizes[batch])
            min_weights = np.minimum(
                weights[batch_idx], dense_weights[vocab_idx[batch_idx]]
            )
            intersection = np.add.reduceat(
                min_weights, np.cumsum(sizes[batch]) - sizes[batch]
            )
            similar_rows = batch[
                intersection >= threshold * (totals[batch] + totals[row] - intersection)
            ]
            if len(similar_rows):
                labels_to_merge = np.append(labels[similar_rows], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        dense_weights[vocab_idx[row_slice]] = 0
    return labels
