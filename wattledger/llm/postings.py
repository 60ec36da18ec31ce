"""Compressed posting lists with skip data, and Block-Max MaxScore search within a shard.

A posting list stores a varint-encoded doc id gap and term frequency for each document that
contains the term. Each block of postings can be decompressed independently.
See Turtle and Flood (1995) for MaxScore and Dimopoulos et al. (2013) for the block-max variant.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattledger.llm.text_arrays import (
    to_string_array,
    counts_to_offsets,
    concat_ranges,
    mark_run_starts,
)

POSTINGS_PER_BLOCK = 64
# `last_doc` and the byte offset `end` locate a block. `max_tf` and `min_spacing` bound its scores
# independently of corpus statistics. Spacing is document length divided by term frequency.
BLOCK_TYPE = "struct<last_doc: int, end: int, max_tf: int, min_spacing: int>"

_CONTINUATION_BIT = 0x80


def compress_posting_lists(
    term_ids: np.ndarray, doc_lengths: np.ndarray
) -> dict[str, pa.Array]:
    """Build `df`, `blocks` and `postings` for term ids 0, 1, ... from concatenated documents."""
    pairs = term_ids.astype(np.int64) << 32 | np.repeat(
        np.arange(len(doc_lengths)), doc_lengths
    )
    pairs.sort()
    run_starts = np.flatnonzero(mark_run_starts(pairs))
    tfs = np.diff(run_starts, append=len(pairs)).astype(np.int32)
    pairs = pairs[run_starts]
    doc_ids = pairs.astype(np.int32)
    is_list_start = mark_run_starts(pairs >> 32)
    list_starts = np.flatnonzero(is_list_start)
    doc_freqs = np.diff(list_starts, append=len(doc_ids))

    gaps = np.where(is_list_start, doc_ids, doc_ids - np.roll(doc_ids, 1))
    data, byte_offsets = _encode_varints(np.column_stack([gaps, tfs]).ravel())
    byte_offsets = byte_offsets[::2]

    n_blocks = -(-doc_freqs // POSTINGS_PER_BLOCK)
    block_list_starts = np.repeat(list_starts, n_blocks)
    starts = block_list_starts + POSTINGS_PER_BLOCK * concat_ranges(
        np.zeros_like(n_blocks), n_blocks
    )
    ends = np.append(starts[1:], len(doc_ids))
    fields = {
        "last_doc": doc_ids[ends - 1],
        "end": (byte_offsets[ends] - byte_offsets[block_list_starts]).astype(np.int32),
        "max_tf": np.maximum.reduceat(tfs, starts),
        "min_spacing": np.minimum.reduceat(doc_lengths[doc_ids] // tfs, starts).astype(
            np.int32
        ),
    }
    blocks = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        "df": pa.array(doc_freqs, pa.int32()),
        "blocks": pa.ListArray.from_arrays(
            pa.array(counts_to_offsets(n_blocks), pa.int32()), blocks
        ),
        "postings": to_string_array(
            data, byte_offsets[counts_to_offsets(doc_freqs)]
        ).view(pa.binary()),
    }


@dataclass
class PostingList:
    """A term's posting list within a shard. `maxima` holds per-block upper bounds on its impact."""

    data: np.ndarray
    last_docs: np.ndarray
    ends: np.ndarray
    maxima: np.ndarray

    def __post_init__(self) -> None:
        self.bound = int(self.maxima.max())
        # Add a zero-score sentinel block for doc ids past the last block.
        self.maxima = np.append(self.maxima, 0)
        self._starts = np.append(0, self.ends[:-1])

    def decompress(
        self, blocks: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode doc ids and term frequencies from the ascending `blocks` (default: all blocks)."""
        if blocks is None:
            values = _decode_varints(self.data)
            return values[::2].cumsum(), values[1::2]
        starts = self._starts[blocks]
        values = _decode_varints(
            self.data[concat_ranges(starts, self.ends[blocks] - starts)]
        )
        gap_sums = values[::2].cumsum()
        last_indices = (
            np.minimum(
                np.arange(1, len(blocks) + 1) * POSTINGS_PER_BLOCK, len(gap_sums)
            )
            - 1
        )
        doc_id_offsets = np.repeat(
            self.last_docs[blocks] - gap_sums[last_indices], POSTINGS_PER_BLOCK
        )
        return gap_sums + doc_id_offsets[: len(gap_sums)], values[1::2]


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in 64-bit integers, so that scores do not depend on summation order.

    `k1` is in tenths and `b` in hundredths. A score is the sum of weight times impact over terms.
    """

    n_docs: int
    n_terms: int
    k1: int
    b: int

    def weight(self, doc_freq: str) -> str:
        """Return a SQL expression for the IDF weight of a term found in `doc_freq` documents."""
        return f"floor(1000 * ln({2 * self.n_docs + 2}D / (2 * {doc_freq} + 1)))"

    def norms(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Compute document length normalization factors, using Python ints to avoid overflow."""
        relative_lengths = (
            self.b * self.n_docs * doc_lengths.astype(object) // self.n_terms
        )
        return self.k1 * (100 - self.b + relative_lengths.astype(np.int64))

    def impact_bounds(
        self, max_tfs: np.ndarray, min_spacings: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the impact in each block, allowing for rounding in `norms`."""
        norm_per_tf = (
            99 - self.b
        ) / max_tfs + self.b * self.n_docs / self.n_terms * min_spacings
        return (1e9 / (1000 + self.k1 * norm_per_tf)).astype(np.int64) + 1

    @staticmethod
    def impacts(tfs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * tfs // (1000 * tfs + norms)


def find_top_k_documents(
    weighted_postings: list[tuple[int, PostingList]], norms: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of the top `k` documents scoring above 0. Lower ids win ties.

    Lists are fully decoded in descending order of upper bound until the remaining bounds sum to
    less than the current k-th score. Only documents in these essential lists are candidates. In
    non-essential lists, a block is decoded only for candidates that the block maxima cannot prune.
    """
    remaining_lists = sorted(
        weighted_postings, key=lambda term: term[0] * term[1].bound
    )
    scores = np.zeros(len(norms), np.int64)
    threshold = 1
    remaining_bound = sum(
        weight * postings.bound for weight, postings in remaining_lists
    )
    while remaining_bound >= threshold:
        weight, postings = remaining_lists.pop()
        doc_ids, tfs = postings.decompress()
        scores[doc_ids] += weight * Bm25.impacts(tfs, norms[doc_ids])
        threshold = _update_threshold(threshold, scores, k)
        remaining_bound -= weight * postings.bound

    candidates = np.flatnonzero(scores >= threshold - remaining_bound)
    scores = scores[candidates]
    upper_bounds = np.zeros(len(candidates), np.int64)
    for weight, postings in remaining_lists:
        upper_bounds += (
            weight * postings.maxima[postings.last_docs.searchsorted(candidates)]
        )
    for weight, postings in reversed(remaining_lists):
        is_competitive = scores + upper_bounds >= threshold
        candidates = candidates[is_competitive]
        scores = scores[is_competitive]
        upper_bounds = upper_bounds[is_competitive]
        blocks = postings.last_docs.searchsorted(candidates)
        upper_bounds -= weight * postings.maxima[blocks]
        blocks_to_decode = blocks[
            mark_run_starts(blocks) & (blocks < len(postings.last_docs))
        ]
        if len(blocks_to_decode):
            doc_ids, tfs = postings.decompress(blocks_to_decode)
            positions = doc_ids.searchsorted(candidates) % len(doc_ids)
            candidate_tfs = tfs[positions] * (doc_ids[positions] == candidates)
            scores += weight * Bm25.impacts(candidate_tfs, norms[candidates])
            threshold = _update_threshold(threshold, scores, k)
    top_k = np.argsort(-scores, kind="stable")[:k]
    return candidates[top_k], scores[top_k]


def _update_threshold(threshold: int, scores: np.ndarray, k: int) -> int:
    """Return the k-th highest score or the current `threshold`, whichever is greater."""
    higher_scores = scores[scores > threshold]
    return (
        int(np.partition(higher_scores, -k)[-k])
        if len(higher_scores) >= k
        else threshold
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as varints (7 bits per byte, low bits first). Return bytes and offsets."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, 32, 7):
        sizes += values >= 1 << bits
    offsets = counts_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | has_more * np.uint8(
            _CONTINUATION_BIT
        )
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def _decode_varints(data: np.ndarray) -> np.ndarray:
    last_indices = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[last_indices].astype(np.int64)
    pending = np.flatnonzero(data[last_indices - 1] >= _CONTINUATION_BIT)
    lookback = 1
    while len(pending):
        values[pending] = (
            values[pending] << 7
            | data[last_indices[pending] - lookback] & _CONTINUATION_BIT - 1
        )
        lookback += 1
        pending = pending[data[last_indices[pending] - lookback] >= _CONTINUATION_BIT]
    return values
