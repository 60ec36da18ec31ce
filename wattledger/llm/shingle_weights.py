"""TF-IDF vectors over word shingles, with exact corpus-wide document frequencies.

A corpus has about as many shingles as words, so they are shuffled as arrays rather than as rows:

1. Texts are packed into blocks. Each block emits every distinct shingle once, with its local
   document frequency, to the shard that owns that hash range.
2. Each shard sums the counts and responds only for shingles that occur in more than one text.
3. Each block computes the weights for its texts from the responses.

This pre-aggregation limits skew: a shingle in a third of all texts costs its shard one entry per
block. Shingles unique to one text cannot be in any intersection, so only their total weight is kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.llm.text_arrays import (
    TextReader,
    to_list_array,
    from_list_array,
    counts_to_offsets,
    concat_ranges,
    mark_run_starts,
    hash_windows,
)

# Target bytes of corpus text per block and per shard.
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20

# An entry packs a 48-bit shingle hash (high bits) with the text's index in its block (low bits).
_TEXT_INDEX_BITS = 16
_TEXT_INDEX_MASK = (1 << _TEXT_INDEX_BITS) - 1

# Each block also emits a pass-through metadata row with its text fingerprints, shingle counts, and
# every shingle occurrence after the first in `entries`. Only it has `texts` and a negative shard.
_MESSAGE_SCHEMA = """
    shard bigint, block bigint, entries array<bigint>, counts array<bigint>, texts array<binary>"""
VECTOR_SCHEMA = """
    fingerprint binary, total double, shingles array<bigint>, weights array<double>,
    bands array<bigint>"""


@dataclass(frozen=True)
class ShingleWeighting:
    """TF-IDF weighting for shingles: `tf * (1 + ln(n_texts / doc_freq)) ** idf_power`.

    Shingles in a large near-duplicate cluster are frequent only because they were copied, while
    each member's edits are rare. Undamped IDF would split the cluster, hence the square root.
    """

    shingle_words: int = 5
    idf_power: float = 0.5

    def idf(self, n_texts: int, doc_freq: np.ndarray | int) -> np.ndarray:
        return (1 + np.log(n_texts / doc_freq)) ** self.idf_power


def build_shingle_vectors(
    texts: DataFrame,
    n_texts: int,
    n_bytes: int,
    weighting: ShingleWeighting,
    min_shared: float,
    sign: Callable[[pa.Table], pa.Array],
) -> DataFrame:
    """Build vectors for the distinct `texts` (fingerprint, text) that could have a near duplicate.

    Rows follow `VECTOR_SCHEMA`. A vector lists the shingles shared with another text, and the
    `total` weight of all its shingles. It is returned only if the shared fraction of that weight is
    at least `min_shared`, since this fraction is an upper bound on weighted Jaccard similarity.
    A text shorter than the shingle width is treated as a single shingle.

    `sign` computes the LSH `bands` in the task that builds the vectors, which avoids a second
    Python worker per task.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, math.ceil(n_bytes / SHARD_BYTES))
    emit_messages = partial(
        _emit_shard_messages, weighting.shingle_words, n_shards, BLOCK_BYTES
    )

    def build_block_vectors(parcels: pa.Table) -> pa.Table:
        vectors = _compute_block_weights(parcels, n_texts, weighting, min_shared)
        return vectors.append_column("bands", sign(vectors))

    # Sort so that a retried task produces the same blocks.
    return (
        texts.sortWithinPartitions("fingerprint")
        .mapInArrow(emit_messages, _MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_count_shard_shingles, _MESSAGE_SCHEMA)
        .groupBy("block")
        .applyInArrow(build_block_vectors, VECTOR_SCHEMA)
    )


def _emit_shard_messages(
    width: int, n_shards: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reader = TextReader()
    for block in _blocks(batches, block_bytes):
        block_id = int.from_bytes(next(iter(block))[-8:]) >> 1
        entries, n_shingles = _extract_shingle_entries(
            reader, list(block.values()), width
        )
        is_first = mark_run_starts(entries >> _TEXT_INDEX_BITS)
        run_starts = np.flatnonzero(is_first)
        doc_freqs = np.add.reduceat(
            mark_run_starts(entries), run_starts, dtype=np.int64
        )
        first_entries = entries[run_starts]
        repeat_entries = entries[~is_first]
        shards = ((first_entries >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
        shard_starts = np.flatnonzero(mark_run_starts(shards))
        offsets = np.append(shard_starts, len(first_entries))
        yield _build_message_batch(
            shards[shard_starts],
            block_id,
            to_list_array(first_entries, offsets),
            to_list_array(doc_freqs, offsets),
        )
        yield _build_message_batch(
            np.array([~block_id]),
            block_id,
            to_list_array(repeat_entries, counts_to_offsets([len(repeat_entries)])),
            to_list_array(n_shingles, counts_to_offsets([len(block)])),
            pa.array([list(block)]),
        )


def _blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[dict[bytes, bytes]]:
    block, size = {}, 0
    for batch in batches:
        for fingerprint, text in zip(
            batch["fingerprint"].to_pylist(), batch["text"].to_pylist()
        ):
            block[fingerprint] = text
            size += len(text)
            if size >= block_bytes or len(block) > _TEXT_INDEX_MASK:
                yield block
                block, size = {}, 0
    if block:
        yield block


def _extract_shingle_entries(
    reader: TextReader, texts: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted entries for all shingles in `texts`, and the shingle count per text."""
    words = reader.words(texts)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(np.cumsum(words.counts), padding), 0)
    lengths = words.counts + padding
    n_shingles = np.maximum(lengths - width + 1, 0)
    hashes = hash_windows(padded, width)[
        concat_ranges(counts_to_offsets(lengths)[:-1], n_shingles)
    ]
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), n_shingles)
    return np.sort(hashes << _TEXT_INDEX_BITS | text_indices), n_shingles


def _build_message_batch(
    shards: np.ndarray,
    blocks: np.ndarray | int,
    entries: pa.Array,
    counts: pa.Array,
    texts: pa.Array | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": shards,
            "block": np.full(len(shards), blocks, np.int64),
            "entries": entries,
            "counts": counts,
            "texts": (
                pa.nulls(len(shards), pa.list_(pa.binary())) if texts is None else texts
            ),
        }
    )


def _count_shard_shingles(parcels: pa.Table) -> pa.Table:
    """Return each block's entries for shared shingles, with corpus-wide document frequencies."""
    if parcels["shard"][0].as_py() < 0:
        return parcels
    entries, offsets = from_list_array(parcels["entries"])
    counts, _ = from_list_array(parcels["counts"])
    order = np.argsort(entries)
    run_starts = np.flatnonzero(mark_run_starts(entries[order] >> _TEXT_INDEX_BITS))
    doc_freqs = np.empty_like(counts)
    doc_freqs[order] = np.repeat(
        np.add.reduceat(counts[order], run_starts),
        np.diff(run_starts, append=len(order)),
    )
    shared_indices = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    responses = _build_message_batch(
        parcels["shard"].to_numpy(),
        parcels["block"].to_numpy(),
        to_list_array(entries[shared_indices], offsets),
        to_list_array(doc_freqs[shared_indices], offsets),
    )
    return pa.table(responses.filter(np.diff(offsets) > 0))


def _compute_block_weights(
    parcels: pa.Table, n_texts: int, weighting: ShingleWeighting, min_shared: float
) -> pa.Table:
    metadata = parcels.filter(parcels["texts"].is_valid())
    responses = parcels.filter(parcels["texts"].is_null())
    shared_entries = from_list_array(responses["entries"])[0]
    doc_freqs = from_list_array(responses["counts"])[0]
    repeat_entries = from_list_array(metadata["entries"])[0]
    n_shingles = from_list_array(metadata["counts"])[0]
    order = np.argsort(shared_entries)
    shared_shingles = shared_entries[order] >> _TEXT_INDEX_BITS
    idf = weighting.idf(n_texts, doc_freqs[order])

    occurrences = np.concatenate(
        [
            shared_entries,
            repeat_entries[
                np.isin(repeat_entries >> _TEXT_INDEX_BITS, shared_shingles)
            ],
        ]
    )
    entries, counts = np.unique(occurrences, return_counts=True)
    shingles = entries >> _TEXT_INDEX_BITS
    text_indices = entries & _TEXT_INDEX_MASK
    weights = counts * idf[np.searchsorted(shared_shingles, shingles)]

    shared_weight = np.bincount(text_indices, weights, len(n_shingles))
    n_unshared = n_shingles - np.bincount(text_indices, counts, len(n_shingles))
    totals = shared_weight + n_unshared * weighting.idf(n_texts, 1)
    is_candidate = (shared_weight > 0) & (shared_weight >= min_shared * totals)

    selected_indices = np.flatnonzero(is_candidate[text_indices])
    selected_indices = selected_indices[
        np.argsort(text_indices[selected_indices], kind="stable")
    ]
    offsets = counts_to_offsets(
        np.bincount(text_indices, minlength=len(totals))[is_candidate]
    )
    return pa.table(
        {
            "fingerprint": metadata["texts"][0].values.filter(is_candidate),
            "total": totals[is_candidate],
            "shingles": to_list_array(shingles[selected_indices], offsets),
            "weights": to_list_array(weights[selected_indices], offsets),
        }
    )
