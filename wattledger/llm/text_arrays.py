"""Vectorized text utilities for Arrow tasks, using NumPy arrays of code points and word hashes."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. Each ideograph counts as one word, since its scripts use no spaces.
SEPARATOR, DIGIT, MARK, LETTER, CAPITAL, IDEOGRAPH = range(1, 7)
_KIND_BITS = 3
_IDEOGRAPH_PATTERN = re.compile("[\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")

# Gap types between consecutive words: punctuation, a space, or a connector (or no gap at all).
APART, SPACED, TIED = range(3)
_CONNECTOR_CODE_POINTS = [ord(character) for character in "-'’/:"]

# Texts are processed in chunks of about this many characters, regardless of their length.
STRETCH_CHARS = 1 << 17
_WHITESPACE_PATTERN = re.compile(r"\s")

# Odd multipliers from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class TextBuffer(NamedTuple):
    """Concatenated text segments, each padded with a space on both sides."""

    folded: np.ndarray  # Lowercased code points.
    kinds: np.ndarray
    offsets: np.ndarray  # Start offset of each segment.
    owners: np.ndarray  # Index of each segment's source text.


class WordBatch(NamedTuple):
    """The words of a batch of texts, in order."""

    hashes: np.ndarray
    kinds: np.ndarray  # Character class of each word's first character.
    joints: np.ndarray  # Gap type before each word, even across text boundaries.
    # Only with `split_numbers`: the hash without a trailing "s", and whether a sign is attached.
    stems: np.ndarray
    signed: np.ndarray
    counts: np.ndarray  # Word count per text.


class TextReader:
    """Decodes UTF-8 texts, caching the lowercase form and character class of each code point."""

    def __init__(self) -> None:
        self._table = np.zeros(sys.maxunicode + 1, np.uint32)

    def stretches(self, texts: Iterable[bytes]) -> Iterator[TextBuffer]:
        """Yield `texts` in chunks. Long texts are split at whitespace to keep words intact."""
        segments, text_indices, n_chars = [], [], 0
        for text_index, raw in enumerate(texts):
            text, start = raw.decode("utf-8", "replace"), 0
            while start < len(text):
                boundary = _WHITESPACE_PATTERN.search(text, start + STRETCH_CHARS)
                end = boundary.start() if boundary else len(text)
                segments.append(text[start:end])
                text_indices.append(text_index)
                n_chars, start = n_chars + end - start, end
                if n_chars >= STRETCH_CHARS:
                    yield self._stretch(segments, text_indices)
                    segments, text_indices, n_chars = [], [], 0
        if segments:
            yield self._stretch(segments, text_indices)

    def words(self, texts: Sequence[bytes], split_numbers: bool = False) -> WordBatch:
        """Tokenize `texts` into runs of letters and digits, and hash them case-insensitively.

        With `split_numbers`, `1,250.5km` becomes the two words `1,250.5` and `km`, and a currency,
        percent or degree sign is not treated as punctuation.
        """
        hashes = [np.empty(0, np.uint64)]
        kinds = [np.empty(0, np.uint8)]
        gap_types = [np.empty(0, np.uint8)]
        trailing_chars = np.zeros(1, np.uint32)
        stems = [np.empty(0, np.uint64)]
        sign_flags = [np.empty(0, bool)]
        counts = np.zeros(len(texts), np.int64)
        for chunk in self.stretches(texts):
            code_points, (starts, ends) = chunk.folded, _find_word_bounds(
                chunk, split_numbers
            )
            kinds.append(chunk.kinds[starts])
            span_ends = [ends]
            if split_numbers:
                span_ends.append(
                    np.maximum(ends - (code_points[ends - 1] == ord("s")), starts + 1)
                )
            for output, span_hashes in zip(
                (hashes, stems), _hash_spans(code_points, starts, np.array(span_ends))
            ):
                output.append(span_hashes)
            if split_numbers:
                has_sign, ends = _attach_number_signs(
                    code_points, starts, ends, kinds[-1] == DIGIT
                )
                sign_flags.append(has_sign)
            trailing_chars = np.append(trailing_chars[-1], code_points[ends])
            gap_types.append(
                _classify_gaps(trailing_chars[:-1], code_points[starts - 1])
            )
            gap_types[-1][1:][starts[1:] == ends[:-1]] = TIED
            word_offsets = np.searchsorted(starts, chunk.offsets)
            np.add.at(counts, chunk.owners, np.diff(word_offsets, append=len(starts)))
        return WordBatch(
            *map(np.concatenate, (hashes, kinds, gap_types, stems, sign_flags)), counts
        )

    def _stretch(self, segments: list[str], text_indices: list[int]) -> TextBuffer:
        code_points = np.frombuffer(
            f" {'  '.join(segments)} ".encode("utf-32-le"), np.uint32
        )
        entries = self._table.take(code_points)
        if not entries.all():
            for code_point in np.unique(code_points[entries == 0]).tolist():
                folded = ord(chr(code_point).lower()[0])
                self._table[code_point] = folded << _KIND_BITS | _classify_character(
                    chr(code_point)
                )
            entries = self._table.take(code_points)
        kinds = entries.astype(np.uint8) & (1 << _KIND_BITS) - 1
        offsets = counts_to_offsets([len(segment) + 2 for segment in segments])[:-1]
        return TextBuffer(entries >> _KIND_BITS, kinds, offsets, np.array(text_indices))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values ^= values >> 27
    values *= np.uint64(_MIX_2)
    values ^= values >> 31
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, indexed by the window's start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= np.uint64(_GOLDEN)
        combined += hashes[shift : shift + n_windows]
    return mix_bits(combined)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[starts[i], starts[i] + counts[i])`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array. Hashes are viewed as int64, since Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed))


def from_list_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list column."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from bytes and offsets, without copying `data`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def from_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and row offsets of an Arrow string array."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables, ending each at the row where total `text` size reaches `n_bytes`."""
    pending, remaining_bytes = [], n_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
            n_rows = min(
                int(cumulative_bytes.searchsorted(remaining_bytes)) + 1, len(batch)
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining_bytes = [], n_bytes
    if pending:
        yield pa.Table.from_batches(pending)


def _classify_character(character: str) -> int:
    if character.isalpha():
        if _IDEOGRAPH_PATTERN.match(character):
            return IDEOGRAPH
        return CAPITAL if character.isupper() else LETTER
    if character.isdecimal():
        return DIGIT
    return MARK if unicodedata.category(character).startswith("M") else SEPARATOR


def _find_word_bounds(
    chunk: TextBuffer, split_numbers: bool
) -> tuple[np.ndarray, np.ndarray]:
    is_word_char = chunk.kinds != SEPARATOR
    is_ideograph = chunk.kinds == IDEOGRAPH
    is_boundary = is_ideograph[1:] | is_ideograph[:-1]
    if split_numbers:
        is_number = chunk.kinds == DIGIT
        between_digits = np.flatnonzero(is_number[:-2] & is_number[2:]) + 1
        is_number[
            between_digits[np.isin(chunk.folded[between_digits], (ord("."), ord(",")))]
        ] = True
        is_word_char |= is_number
        is_boundary |= is_number[1:] != is_number[:-1]
    boundaries = (
        np.flatnonzero(is_boundary | (is_word_char[1:] != is_word_char[:-1])) + 1
    )
    return (
        boundaries[is_word_char[boundaries]],
        boundaries[is_word_char[boundaries - 1]],
    )


def _attach_number_signs(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray, is_number: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of numbers with an adjacent sign, and word ends extended over trailing signs."""
    number_indices = np.flatnonzero(is_number)
    neighbors = code_points.take(
        [starts[number_indices] - 1, ends[number_indices], ends[number_indices] + 1],
        mode="clip",
    )
    characters = map(chr, np.unique(neighbors).tolist())
    signs = [
        ord(c) for c in characters if c in "%‰°" or unicodedata.category(c) == "Sc"
    ]
    sign_before, sign_after, sign_after_next = np.isin(neighbors, signs)
    sign_after_space = sign_after_next & (neighbors[1] == ord(" ")) & ~sign_before
    has_sign = np.zeros(len(ends), bool)
    ends = ends.copy()
    has_sign[number_indices] = sign_before | sign_after | sign_after_space
    ends[number_indices] += sign_after + 2 * sign_after_space
    return has_sign, ends


def _classify_gaps(first_chars: np.ndarray, last_chars: np.ndarray) -> np.ndarray:
    """Classify each gap between words by its first and last character."""
    gap_types = np.full(len(first_chars), APART, np.uint8)
    gap_types[first_chars == ord(" ")] = SPACED
    gap_types[np.isin(first_chars, _CONNECTOR_CODE_POINTS, kind="sort")] = TIED
    gap_types[first_chars != last_chars] = APART
    return gap_types


def _hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes from prefix sums, normalized to be independent of span position."""
    powers = np.cumprod(np.full(len(code_points), _GOLDEN, np.uint64))
    prefix_sums = np.cumsum(code_points * powers)
    inverse_power = np.uint64(pow(_GOLDEN, -len(code_points), 1 << 64))
    return mix_bits(
        (prefix_sums[ends - 1] - prefix_sums[starts - 1])
        * powers[::-1][starts]
        * inverse_power
    )
