"""Batch tokenization that deduplicates pieces of text and encodes each distinct piece once.

Byte-level BPE pre-tokenizes text with a fixed regex, and no token spans two matches. A text can
therefore be split at any guaranteed match boundary and its pieces encoded independently. Most
pieces are frequently repeated words. For other tokenizer types, texts are encoded whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattledger.llm.text_arrays import (
    to_list_array,
    to_string_array,
    from_strings,
    counts_to_offsets,
)

_PIECES_PER_CALL = 100

# Latin and Cyrillic letters with an optional leading space. The pre-tokenizer never splits these.
_WORD_PATTERN = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}]+$"
# Byte-level models map printable bytes to themselves and the rest to code points from 256 up.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_CHAR = np.where(
    _IS_PRINTABLE, range(256), 255 + (~_IS_PRINTABLE).cumsum()
).astype("<u2")
# This byte never occurs in valid UTF-8, so no BPE merge includes it.
_SENTINEL_BYTE = 0xFF

_ASCII_SPACES = b" \t\n\v\f\r"
# Bytes other than control characters that can start a whitespace character in UTF-8.
_OTHER_SPACE_LEAD_BYTES = b"\x20\xc2\xe1\xe2\xe3"
_PUNCTUATION = b".,;:!?"
# UTF-8 lead byte of a Latin letter, unless the next byte makes it a multiplication or division sign.
_LATIN_LEAD, _LATIN_SIGNS = 0xC3, (0x97, 0xB7)
_SPACE, _SOLID, _ALPHANUMERIC, _STOP = (1 << bit for bit in range(4))


class PieceEncoder:
    """Encodes texts piece by piece, producing exactly the same ids as encoding each text whole."""

    def __init__(
        self, tokenizer_json: str, special_tokens_as_text: bool = False
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        config = json.loads(tokenizer_json)
        self._classes = _build_byte_classes(config)
        self._model = Tokenizer(self._tokenizer.model)
        self._fence_id = _fence_id(config["model"]) if any(self._classes) else None

    def encode(
        self, batches: Sequence[pa.Array], end_id: int
    ) -> Iterator[pa.ListArray]:
        """Yield token ids for each batch of non-null texts, appending `end_id` to every text."""
        pieces, batch_offsets = self._coded_pieces(batches)
        distinct_piece_ids = self._encode_distinct(pieces.chunk(0).dictionary)
        indices = pa.chunked_array(chunk.indices for chunk in pieces.chunks)
        for starts in batch_offsets:
            piece_ids = distinct_piece_ids.take(indices[: starts[-1]].combine_chunks())
            indices = indices[starts[-1] :]
            offsets = piece_ids.offsets.to_numpy()[starts]
            ids = np.insert(piece_ids.flatten().to_numpy(), offsets[1:], end_id)
            yield to_list_array(ids, offsets + np.arange(len(offsets)))

    def _coded_pieces(
        self, batches: Sequence[pa.Array]
    ) -> tuple[pa.ChunkedArray, list]:
        """Return the dictionary-encoded pieces (plus an empty one) and each batch's text offsets."""
        pieces, batch_offsets = [], []
        for data, text_offsets in map(from_strings, batches):
            piece_offsets = self._cuts(data, text_offsets)
            pieces.append(to_string_array(data, piece_offsets))
            batch_offsets.append(piece_offsets.searchsorted(text_offsets))
        return pa.chunked_array([*pieces, [""]]).dictionary_encode(), batch_offsets

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each piece, followed by the end offset of the last one.

        The last whitespace character before a word is part of that word if it is a space, and a
        separate piece otherwise. Punctuation after a letter or digit starts a new regex match.
        """
        classes = np.frombuffer(data.tobytes().translate(self._classes), np.uint8)
        next_classes = np.roll(classes, -1)
        next_classes[text_offsets[text_offsets > 0] - 1] = 0
        is_last_space = (classes & _SPACE > 0) & (next_classes & _SOLID > 0)
        is_boundary = np.append(is_last_space, True)
        is_boundary[1:] |= is_last_space & (data != ord(" "))
        before_punct = np.flatnonzero(next_classes & _STOP > 0)
        is_accented = (data[before_punct - 1] == _LATIN_LEAD) & ~np.isin(
            data[before_punct], _LATIN_SIGNS
        )
        is_boundary[
            before_punct[is_accented | (classes[before_punct] & _ALPHANUMERIC > 0)] + 1
        ] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        if self._fence_id is None:
            return self._encode_each(pieces)
        is_word = pc.match_substring_regex(pieces, _WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = pieces.filter(is_word)
        non_words = pieces.filter(~is_word)
        indices = (
            np.where(is_word, is_word.cumsum(), len(words) + (~is_word).cumsum()) - 1
        )
        return pa.concat_arrays(
            [self._encode_words(words), self._encode_each(non_words)]
        ).take(indices)

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        ids, lengths = [np.empty(0, np.int32)], []
        for batch in batched(pieces.to_pylist(), _PIECES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.int32,
                )
            )
            lengths += map(len, encodings)
        return to_list_array(np.concatenate(ids), counts_to_offsets(lengths))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode sentinel-delimited words in bulk with the model; they need no pre-tokenization."""
        data, offsets = from_strings(words)
        delimited = (
            _BYTE_TO_CHAR[np.insert(data, offsets[1:], _SENTINEL_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[::_PIECES_PER_CALL]
        id_chunks = []
        for start, end in pairwise([*starts, len(delimited)]):
            (encoding,) = self._model.encode_batch_fast([delimited[start:end]])
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        sentinel_indices = np.flatnonzero(ids == self._fence_id)
        return to_list_array(
            np.delete(ids, sentinel_indices),
            np.append(0, sentinel_indices - np.arange(len(sentinel_indices))),
        )


def _fence_id(model_config: dict) -> int | None:
    """Return the sentinel's token id, or None if delimiting a word could change its encoding."""
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if model_config.get("type") != "BPE" or any(
        map(model_config.get, unsupported_options)
    ):
        return None
    sentinel_tokens = [
        token for token in model_config["vocab"] if chr(_SENTINEL_BYTE) in token
    ]
    return (
        model_config["vocab"][chr(_SENTINEL_BYTE)]
        if sentinel_tokens == [chr(_SENTINEL_BYTE)]
        else None
    )


def _build_byte_classes(config: dict) -> bytes:
    """Build the per-byte flag table for finding piece boundaries; all zeros if splitting is unsafe."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    contents = [token["content"].encode() for token in added_tokens]
    can_split = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and set(_ASCII_SPACES + _PUNCTUATION).isdisjoint(b"".join(contents))
    )
    if not can_split:
        return bytes(256)
    # An added token terminates the preceding text, so whitespace before it is not followed by a word.
    ambiguous_bytes = {
        *range(0x20),
        *_OTHER_SPACE_LEAD_BYTES,
        *(content[0] for content in contents),
    }
    return bytes(
        _SPACE * (byte in _ASCII_SPACES)
        | _SOLID * (byte not in ambiguous_bytes)
        | _ALPHANUMERIC * bytes([byte]).isalnum()
        | _STOP * (byte in _PUNCTUATION)
        for byte in range(256)
    )
