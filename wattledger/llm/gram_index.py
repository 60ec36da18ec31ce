"""Find all word pairs at edit distance 1 using variable-length grams (Li, Wang and Yang, 2007).

A dictionary holds the frequent grams for each word length. At each position, a word is indexed by
its shortest infrequent gram, so posting lists stay short where fixed-length grams would be common.
An edit changes only the grams that span it. If a word has `n` grams and one edit affects at most
`a` of them, it shares `n - a` with every neighbor (a word one edit away), so any `a + 1` of its
posting lists together contain all its neighbors.

Each word probes only words of the same length or one shorter, so each pair is found from one side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from os.path import commonprefix

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.sql import exprs
from wattledger.operators.keyed import match

SHORTEST_GRAM, LONGEST_GRAM = 2, 8

_POSTINGS_SCHEMA = """id bigint, length int, letters bigint,
    grams array<struct<gram: string, position: int, n_parts: int>>"""
_PROBES_SCHEMA = f"{_POSTINGS_SCHEMA}, needed int, deleted int"


@dataclass(frozen=True)
class GramOptions:
    """Tuning options for the index. They do not affect the result.

    A gram is frequent if it occurs more than `max_list` times in the words of one length. Only the
    `max_dictionary` most frequent are kept, which bounds the broadcast size. A posting list that
    is still longer than `part_size` is split into parts, which are merged by different tasks.
    """

    max_list: int = 32
    max_dictionary: int = 500_000
    part_size: int = 2000


@dataclass(frozen=True)
class GramDictionary:
    """Counts of the frequent grams, keyed by word length."""

    counts: dict[int, dict[str, int]]
    part_size: int

    def decompose(self, word: str, length: int) -> list[tuple[str, int, int]]:
        """Return (gram, position, n_parts) at each position, using the counts for words of `length`."""
        padded = _pad_word(word)
        frequent_grams = self.counts.get(length, {})
        max_gram_length = _max_gram_length(length)
        grams = []
        for start in range(len(padded) - 1):
            end = start + SHORTEST_GRAM
            max_end = min(start + max_gram_length, len(padded))
            while (
                count := frequent_grams.get(gram := padded[start:end], 0)
            ) and end < max_end:
                end += 1
            grams.append((gram, start, 1 + count // self.part_size))
        return grams

    def lists_to_merge(
        self, word: str, length: int
    ) -> tuple[list[tuple[str, int, int]], int]:
        """Return the grams to probe and how many of them a neighbor of `length` must share.

        Grams contained in the previous gram are redundant and skipped. Grams that are still
        frequent are also dropped, longest posting list first, as far as the count bound allows.
        """
        frequent_grams = self.counts.get(length, {})
        grams = []
        covered_end = 0
        for gram, start, n_parts in self.decompose(word, length):
            if start + len(gram) > covered_end:
                grams.append((gram, start, n_parts))
                covered_end = start + len(gram)
        grams.sort(key=lambda entry: frequent_grams.get(entry[0], 0))
        n_merged = max(2, sum(gram not in frequent_grams for gram, _, _ in grams))
        while (
            max_affected := _max_affected_grams(grams[:n_merged], len(word))
        ) == n_merged:
            n_merged += 1
        return grams[:n_merged], n_merged - max_affected


def find_near_pairs(
    words: DataFrame, options: GramOptions = GramOptions()
) -> DataFrame:
    """Return each pair of `words` at edit distance 1 once, as the row structs `one` and `other`.

    `words` must contain distinct words of at least two code points, each with a unique `id`, and
    must be deterministic, since it is read more than once.
    """
    spark = words.sparkSession
    broadcast_dictionary = spark.sparkContext.broadcast(
        vars(build_dictionary(words, options))
    )
    words_with_ids = words.select("id", "word")
    postings = (
        words_with_ids.mapInArrow(
            partial(_generate_postings, broadcast_dictionary), _POSTINGS_SCHEMA
        )
        .selectExpr("*", "inline(grams)")
        .selectExpr(
            "xxhash64(length, gram, position, int(pmod(xxhash64(id), n_parts))) AS list",
            "id AS other_id",
            "letters AS other_letters",
        )
    )
    # Grams after a deleted letter shift left by one position.
    probes = (
        words_with_ids.mapInArrow(
            partial(_generate_probes, broadcast_dictionary), _PROBES_SCHEMA
        )
        .selectExpr("*", "inline(grams)")
        .selectExpr(
            "*", "explode(sequence(greatest(position - deleted, 0), position)) AS moved"
        )
        .selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
        .selectExpr("*", "xxhash64(length, gram, moved, part) AS list")
    )
    # A substitution flips at most two bits of the letter parity mask, and a deletion flips one.
    parity_filter = "bit_count(letters ^ other_letters) <= 2 - deleted"
    candidates = (
        probes.join(postings, "list")
        .filter(f"{parity_filter} AND (deleted = 1 OR id < other_id)")
        .groupBy("id", "other_id")
        .agg(*exprs("count(*) >= min(needed) AS has_enough"))
        .filter("has_enough")
    )
    left_words = words.selectExpr("id", "struct(*) AS one")
    right_words = words.selectExpr("id AS other_id", "struct(*) AS other")
    pairs = match(
        match(candidates, left_words, ["id"]), right_words, ["other_id"]
    ).select("one", "other")
    return pairs.filter(
        F.arrow_udf(_is_one_edit_apart, "boolean")("one.word", "other.word")
    )


def build_dictionary(words: DataFrame, options: GramOptions) -> GramDictionary:
    """Count the grams of all `words` and keep the frequent ones."""
    frequent_grams = (
        words.select("word")
        .mapInArrow(_count_grams, "length int, gram string, count bigint")
        .groupBy("length", "gram")
        .agg(*exprs("sum(count) AS count"))
        .filter(f"count > {int(options.max_list)}")
        .orderBy(F.desc("count"), F.length("gram"), "length", "gram")
        .limit(options.max_dictionary)
        .toArrow()
    )
    counts: dict[int, dict[str, int]] = {}
    for length, gram, count in zip(*frequent_grams.to_pydict().values()):
        counts.setdefault(length, {})[gram] = count
    return GramDictionary(counts, options.part_size)


def _pad_word(word: str) -> str:
    return f"^{word}$"


def _max_gram_length(word_length: int) -> int:
    """Cap gram length at half the padded word, so no edit affects both the first and last gram."""
    return min(LONGEST_GRAM, word_length // 2 + 1)


def _max_affected_grams(grams: list[tuple[str, int, int]], word_length: int) -> int:
    """Return the maximum number of `grams` that span a single position."""
    deltas = [0] * (word_length + 3)
    for gram, start, _ in grams:
        deltas[start] += 1
        deltas[start + len(gram)] -= 1
    return max(accumulate(deltas))


def _letter_parity_mask(word: str) -> int:
    """Hash the letters into 63 buckets and return a bitmask of the buckets with an odd count."""
    mask = 0
    for letter in word:
        mask ^= 1 << ord(letter) % 63
    return mask


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words_by_length: dict[int, list[str]] = {}
        for word in batch["word"].to_pylist():
            words_by_length.setdefault(len(word), []).append(_pad_word(word))
        for length, padded_words in words_by_length.items():
            counts: Counter[str] = Counter()
            for size in range(SHORTEST_GRAM, _max_gram_length(length) + 1):
                starts = range(length + 3 - size)
                counts.update(
                    [
                        word[start : start + size]
                        for word in padded_words
                        for start in starts
                    ]
                )
            lengths = pa.repeat(pa.scalar(length, pa.int32()), len(counts))
            grams = list(counts)
            totals = list(counts.values())
            yield pa.record_batch({"length": lengths, "gram": grams, "count": totals})


def _generate_postings(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dictionary = GramDictionary(**shared.value)
    for batch in filter(len, batches):
        yield _to_record_batch(
            (
                word_id,
                len(word),
                _letter_parity_mask(word),
                dictionary.decompose(word, len(word)),
            )
            for word_id, word in zip(*batch.to_pydict().values())
        )


def _generate_probes(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dictionary = GramDictionary(**shared.value)
    for batch in filter(len, batches):
        yield _to_record_batch(
            (
                word_id,
                length,
                _letter_parity_mask(word),
                *dictionary.lists_to_merge(word, length),
                len(word) - length,
            )
            for word_id, word in zip(*batch.to_pydict().values())
            for length in range(max(len(word) - 1, SHORTEST_GRAM), len(word) + 1)
        )


def _to_record_batch(rows: Iterator[tuple]) -> pa.RecordBatch:
    gram_type = pa.struct(
        {"gram": pa.string(), "position": pa.int32(), "n_parts": pa.int32()}
    )
    column_types = {
        "id": pa.int64(),
        "length": pa.int32(),
        "letters": pa.int64(),
        "grams": pa.list_(gram_type),
    }
    column_types |= {"needed": pa.int32(), "deleted": pa.int32()}
    return pa.record_batch(
        {
            name: pa.array(column, column_types[name])
            for name, column in zip(column_types, zip(*rows))
        }
    )


def _is_one_edit_apart(longer: pa.Array, others: pa.Array) -> pa.Array:
    """Check in linear time whether substituting or deleting one code point of each word gives the other."""

    def is_neighbor(word: str, other: str) -> bool:
        prefix_length = len(commonprefix([word, other]))
        n_deleted = len(word) - len(other)
        return (
            n_deleted in (0, 1)
            and word[prefix_length + 1 :] == other[prefix_length + 1 - n_deleted :]
        )

    return pa.array(
        map(is_neighbor, longer.to_pylist(), others.to_pylist()), pa.bool_()
    )
