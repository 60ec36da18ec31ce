"""Detect benchmark items in documents, even when their numbers, names and units were changed.

Items and documents are converted to templates, and their token windows (n-grams) are joined by
hash. The windows of one alignment then show which name or unit the document has in each of the
item's slots. A re-parameterized question substitutes those one-to-one; a text with coincidentally
similar phrasing does not. Numbers are not used as evidence, since they are often equal by chance.

Items with the same template and slot repetition pattern form a class, which is searched for once.
Texts are also matched verbatim, since a change of case hides which words are names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wattledger.functions.sql import exprs
from wattledger.llm.bits import build_bit_array
from wattledger.llm.tables import (
    DOCUMENT_KEY,
    TEXT_KEY,
    materialize_as_parquet,
    utf8_bytes_expr,
    exclude_documents,
)
from wattledger.llm.templates import (
    LITERAL,
    NAME,
    QUANTITY,
    TokenizedTexts,
    TemplateExtractor,
)
from wattledger.llm.text_arrays import (
    to_list_array,
    rebatch_by_bytes,
    counts_to_offsets,
    concat_ranges,
    hash_windows,
)
from wattledger.operators.keyed import broadcast_if_small, keep_first_per_key, match
from wattledger.session import checkpoint, checkpoint_with_metrics

# Cap the broadcast Bloom filter at 32 MB. Extra false positives only add work to the join.
_MAX_BLOOM_BITS = 1 << 28
_BLOOM_BITS_PER_WINDOW = 256
# Bytes of text a task processes at a time. The derived arrays take many times as much memory.
_CHUNK_BYTES = 1 << 19

# Each class is searched for twice: as a template and verbatim.
_ITEM_KEY = ("item_class", "is_template", "item_words")
_WINDOWS_SCHEMA = """
    id bigint, text_key bigint, n_words bigint, position bigint, window bigint,
    words array<bigint>, referents array<bigint>, types array<tinyint>, is_template boolean"""
_WORDING_HASH_EXPR = "xxhash64(sort_array(collect_set(window))) AS wording"


@dataclass(frozen=True)
class OverlapConfig:
    """Leak thresholds: a document must match `min_words` words of an item, or all of a shorter one.

    Words count if they lie in a shared run of `window` words. An item of fewer than `shortest_item`
    words is matched verbatim and reported separately, since an item like `yes` matches everywhere.
    `min_consistency` is the fraction of repeated names and units that must be replaced consistently.
    In a template, a slot counts as one word however many words fill it. Slots alone would match any
    table of figures or list of names, so a template needs `shortest_item` words, at least one of
    them literal, and a partial match needs half a `window` of literal words.
    """

    window: int = 8
    min_words: int = 13
    shortest_item: int = 5
    min_consistency: float = 0.75


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document (doc_id, text) and leaked class of `benchmark` (item_id, text).

    Each row has the document key, the class's `n_items`, `matched_words` and `item_words`, whether
    any slot was `reparameterized`, and whether the item `is_short`. `item_id` is the smallest id
    among the class's fully quoted items, falling back to the smallest in the class. Null and empty
    texts never match. Duplicate rows count once, null ids are allowed and sort last, and other
    columns are ignored. Texts are never truncated. If either input is empty, so is the result.
    """
    item_windows = build_item_windows(benchmark, overlap)
    shared_windows = find_shared_windows(docs, item_windows, overlap)
    leaks = (
        _merge_alignments(_filter_anchored_windows(shared_windows))
        .filter(f"{_slot_consistency('slots')} >= {overlap.min_consistency}")
        .join(
            broadcast_if_small(_find_full_quotations(item_windows)),
            ["item_class", "wording"],
            "left",
        )
        .groupBy(*DOCUMENT_KEY, *_ITEM_KEY)
        .agg(
            *exprs(
                f"size({_union_arrays('places')}) AS matched_words",
                f"size({_union_arrays('array_except(places, slots.place)')}) AS literal_words",
                "bool_or(array_contains(slots.is_changed, true)) AS reparameterized",
                "min(quoted_id) AS quoted_id",
            )
        )
        .filter(f"matched_words >= least(item_words, {overlap.min_words})")
        .filter(f"matched_words = item_words OR 2 * literal_words >= {overlap.window}")
    )
    coverage_order = (
        "matched_words / item_words DESC, quoted_id NULLS LAST, is_template, item_words"
    )
    class_stats = (
        item_windows.select("item_class", "id", "text_key")
        .distinct()
        .groupBy("item_class")
        .agg(*exprs("min(id) AS first_id", "count(*) AS n_items"))
    )
    best_matches = keep_first_per_key(
        leaks, [*DOCUMENT_KEY, "item_class"], coverage_order
    )
    return match(best_matches, class_stats, ["item_class"]).selectExpr(
        *DOCUMENT_KEY,
        "coalesce(quoted_id, first_id) AS item_id",
        "n_items",
        "item_words",
        "matched_words",
        "reparameterized",
        f"item_words < {overlap.shortest_item} AS is_short",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return a `contaminated` flag and a summary of `find_leaks` for each row of `docs`.

    `n_items` counts the leaked items, and `item_id` is the one with the most matched words, with
    ties broken by smallest id. Short items count only in `n_short_items`: a document that matches
    only short items is not contaminated, but has the `leak_kind` 'short_item'.
    """
    leaks = (
        find_leaks(docs, benchmark, overlap)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *exprs(
                "sum(n_items) FILTER (WHERE NOT is_short) AS n_items",
                "sum(n_items) FILTER (WHERE is_short) AS n_short_items",
                "max(matched_words / item_words) FILTER (WHERE NOT is_short) AS coverage",
                "bool_or(reparameterized) AS reparameterized",
                "min(struct(-matched_words, item_id)).item_id AS item_id",
            )
        )
    )
    doc_keys = docs.selectExpr("doc_id", TEXT_KEY)
    return match(doc_keys, broadcast_if_small(leaks), DOCUMENT_KEY, "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(coverage, 0) AS coverage",
        "item_id",
        """CASE
            WHEN reparameterized THEN 'reparameterized'
            WHEN n_items > 0 THEN 'verbatim'
            WHEN n_short_items > 0 THEN 'short_item'
        END AS leak_kind""",
        "coalesce(n_short_items, 0) AS n_short_items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of `docs` that `flag_contaminated` does not flag, with all their columns."""
    return exclude_documents(
        docs, find_leaks(docs, benchmark, overlap).filter("NOT is_short")
    )


def build_item_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the windows of all benchmark items, each tagged with its `item_class`."""
    texts = _texts(benchmark, "item_id")
    schema = f"item_class bigint, {_WINDOWS_SCHEMA}"
    return checkpoint(
        texts.mapInArrow(partial(_generate_item_windows, overlap), schema)
    )


def find_shared_windows(
    docs: DataFrame, item_windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the windows each document shares with an item class, with their `places` and `slots`.

    A boilerplate phrase may start thousands of items and appear in a third of all documents. Such
    windows (`is_stock`) are joined only for (document, class) pairs that already match on another
    window, which misses no leaks. Slot-only windows are handled the same way.
    """
    class_windows, metrics = checkpoint_with_metrics(
        _build_class_windows(item_windows, overlap.min_words),
        n_windows="count(*)",
        widths="array_join(collect_set(size(places)), ' ')",
    )
    widths = [int(width) for width in metrics["widths"].split()]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(class_windows, metrics["n_windows"])
    )
    candidates = materialize_as_parquet(
        _texts(docs, "doc_id")
        .mapInArrow(
            partial(_generate_candidate_windows, widths, bloom_filter), _WINDOWS_SCHEMA
        )
        .withColumnRenamed("id", "doc_id")
        .drop("n_words", "types", "is_template")
    )
    specific_matches = match(
        candidates, broadcast_if_small(class_windows.filter("NOT is_stock")), ["window"]
    )
    boilerplate = broadcast_if_small(class_windows.filter("is_stock"))
    boilerplate_lookups = match(
        specific_matches.select(*DOCUMENT_KEY, *_ITEM_KEY).distinct(),
        boilerplate,
        _ITEM_KEY,
    )
    slots_expr = f"""array_compact(transform(old_types, (type, i) -> IF(type < {QUANTITY}, NULL, struct(
        place + i AS place,
        old_referents[i] AS old,
        referents[i] AS new,
        old_words[i] != words[i] AS is_changed))))"""
    return (
        specific_matches.unionByName(
            match(candidates, boilerplate_lookups, [*DOCUMENT_KEY, "window"])
        )
        .filter(f"old_types[0] != {LITERAL} OR old_referents[0] = referents[0]")
        .selectExpr(
            *DOCUMENT_KEY,
            *_ITEM_KEY,
            "position - place AS shift",
            "window",
            "places",
            f"{slots_expr} AS slots",
        )
    )


def _texts(df: DataFrame, id_column: str) -> DataFrame:
    return df.selectExpr(
        f"bigint({id_column}) AS id", TEXT_KEY, f"{utf8_bytes_expr('text')} AS text"
    )


def _build_class_windows(item_windows: DataFrame, min_words: int) -> DataFrame:
    """Return each class's windows, with the values of its first item and an `is_stock` flag.

    The flag marks boilerplate: the class's most frequent windows in the benchmark, as long as
    together they cover too few of its words to count as a leak. Slot-only windows rank as the most
    frequent and are always flagged, since every leak has a window with a literal word.
    """
    dedup_key = ["item_class", "is_template", "n_words", "position", "window"]
    class_windows = keep_first_per_key(
        item_windows, dedup_key, "id NULLS LAST, text_key"
    ).selectExpr(
        "window",
        "item_class",
        "is_template",
        "n_words AS item_words",
        "position AS place",
        "sequence(position, position + size(words) - 1) AS places",
        "words AS old_words",
        "referents AS old_referents",
        "types AS old_types",
    )
    with_counts = match(
        class_windows,
        class_windows.groupBy("window").agg(*exprs("count(*) AS uses")),
        ["window"],
    )
    required_words = f"int(least(item_words, {min_words}))"
    is_all_slots = f"array_min(old_types) >= {QUANTITY}"
    uses_expr = f"IF({is_all_slots}, double('infinity'), uses) AS uses"
    thresholds = (
        with_counts.selectExpr(*_ITEM_KEY, uses_expr, "explode(places) AS place")
        .groupBy(*_ITEM_KEY, "place")
        .agg(*exprs("max(uses) AS uses"))
        .groupBy(*_ITEM_KEY)
        .agg(
            *exprs(
                f"try_element_at(sort_array(collect_list(uses), false), {required_words}) AS bar"
            )
        )
    )
    is_boilerplate = f"{is_all_slots} OR uses > bar AS is_stock"
    return match(with_counts, thresholds, _ITEM_KEY).selectExpr(
        *class_windows.columns, is_boilerplate
    )


def _filter_anchored_windows(windows: DataFrame) -> DataFrame:
    """Keep the `windows` that lie in a contiguous run of shared text containing a literal word."""
    partition_spec = f"PARTITION BY {', '.join([*DOCUMENT_KEY, *_ITEM_KEY])}, shift"
    ordered_spec = f"{partition_spec} ORDER BY place"
    follows_gap = f"place > lag(place) OVER ({ordered_spec}) + size(places)"
    has_literal = (
        f"bool_or(size(slots) < size(places)) OVER ({partition_spec}, stretch)"
    )
    return (
        windows.selectExpr("*", "places[0] AS place")
        .selectExpr("*", f"{follows_gap} AS follows_gap")
        .selectExpr("*", f"count_if(follows_gap) OVER ({ordered_spec}) AS stretch")
        .selectExpr("*", f"{has_literal} AS has_words")
        .filter("has_words")
        .select(*windows.columns)
    )


def _merge_alignments(windows: DataFrame) -> DataFrame:
    """Merge the windows that align an item with a document at the same offset (`shift`).

    The collected arrays hold positions within the item, so their size is bounded by its length.
    """
    return windows.groupBy(*DOCUMENT_KEY, *_ITEM_KEY, "shift").agg(
        *exprs(
            f"{_union_arrays('places')} AS places",
            f"{_union_arrays('slots')} AS slots",
            _WORDING_HASH_EXPR,
        )
    )


def _find_full_quotations(item_windows: DataFrame) -> DataFrame:
    """Return the `wording` hash that a full quotation of each item produces, with its `quoted_id`."""
    return (
        item_windows.filter("NOT is_template")
        .groupBy("item_class", "id", "text_key")
        .agg(*exprs(_WORDING_HASH_EXPR))
        .groupBy("item_class", "wording")
        .agg(*exprs("min(id) AS quoted_id"))
    )


def _union_arrays(array_expr: str) -> str:
    return f"sort_array(array_distinct(flatten(collect_set({array_expr}))))"


def _slot_consistency(slots_column: str) -> str:
    """Return SQL for the fraction of name and unit repeats that occur in both item and document."""
    # Skip a slot at the start of an item: it may include the preceding word, as in `Question Tom buys`.
    comparable_slots = f"filter({slots_column}, slot -> slot.place > 0 AND slot.old != 0 AND slot.new != 0)"

    def count_repeats(value_expr: str) -> str:
        return f"(size({comparable_slots}) - size(array_distinct(transform({comparable_slots}, slot -> {value_expr}))))"

    shared_repeats = count_repeats("xxhash64(slot.old, slot.new)")
    return f"coalesce(try_divide(2 * {shared_repeats}, {count_repeats('slot.old')} + {count_repeats('slot.new')}), 1)"


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter of `windows`, using the two halves of each hash as bit positions."""
    n_bits = min(
        _MAX_BLOOM_BITS, 1 << (_BLOOM_BITS_PER_WINDOW * (n_windows + 1)).bit_length()
    )
    hash_halves = f"array(window & {n_bits - 1}, shiftright(window, 32) & {n_bits - 1})"
    positions = windows.selectExpr(f"explode({hash_halves}) AS position")
    return np.frombuffer(build_bit_array(positions, n_bits // 8), np.uint8)


def _probe_bloom_filter(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the `hashes` that may be in the Bloom filter `sieve`."""

    def is_bit_set(hash_halves: np.ndarray) -> np.ndarray:
        bit_positions = hash_halves.view(np.int64) & 8 * len(sieve) - 1
        return (
            sieve.take(bit_positions >> 3) >> (bit_positions.astype(np.uint8) & 7) & 1
        ).view(bool)

    candidates = np.flatnonzero(is_bit_set(hashes))
    return candidates[is_bit_set(hashes[candidates] >> 32)]


def _generate_item_windows(
    overlap: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    extractor = TemplateExtractor()
    for batch in filter(len, batches):
        verbatim, template = extractor.read(batch["text"].to_pylist())
        n_literals = np.diff(
            counts_to_offsets(template.types < QUANTITY)[template.offsets]
        )
        is_specific = (np.diff(template.offsets) >= overlap.shortest_item) & (
            n_literals > 0
        )
        classes = [
            _hash_item_class(template if use_template else verbatim, i)
            for i, use_template in enumerate(is_specific)
        ]
        keys = batch.select(["id", "text_key"]).add_column(
            0, "item_class", pa.array(classes)
        )
        for tokenized, is_included in [(verbatim, True), (template, is_specific)]:
            lengths = np.diff(tokenized.offsets)
            widths = np.minimum(lengths, overlap.window) * is_included
            for width in np.unique(widths[widths > 0]).tolist():
                item_starts = tokenized.offsets[:-1][widths == width]
                starts = concat_ranges(
                    item_starts, lengths[widths == width] - width + 1
                )
                hashes = hash_windows(tokenized.tokens, width)
                yield _build_window_batch(keys, tokenized, width, starts, hashes)
                if tokenized.is_template:
                    yield from _generate_opening_variants(
                        keys, tokenized, width, item_starts
                    )


def _hash_item_class(tokenized: TokenizedTexts, item_index: int) -> int:
    """Hash an item's tokens together with the pattern of which slots share a referent."""
    span = slice(*tokenized.offsets[item_index : item_index + 2])
    first_seen = {}
    referents = enumerate(
        tokenized.referents[span][tokenized.types[span] >= QUANTITY].tolist()
    )
    pattern = np.array(
        [
            first_seen.setdefault(referent, i) if referent else i
            for i, referent in referents
        ]
    )
    digest = hashlib.blake2b(
        tokenized.tokens[span].tobytes() + pattern.tobytes(), digest_size=8
    )
    return int.from_bytes(digest.digest(), signed=True)


def _generate_opening_variants(
    keys: pa.RecordBatch, tokenized: TokenizedTexts, width: int, item_starts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield variants of each item's first window with the first token as a name or a quantity.

    When an item is quoted mid-sentence, its first word is parsed as a name, or as a unit if it
    follows a number.
    """
    for slot_type in (NAME, QUANTITY):
        tokens = tokenized.tokens.copy()
        tokens[item_starts] = slot_type
        changed_starts = item_starts[tokenized.types[item_starts] != slot_type]
        yield _build_window_batch(
            keys, tokenized, width, changed_starts, hash_windows(tokens, width)
        )


def _generate_candidate_windows(
    widths: Sequence[int], sieve: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document windows that pass the Bloom filter. The rest cannot match in the join."""
    extractor = TemplateExtractor()
    for chunk in rebatch_by_bytes(batches, _CHUNK_BYTES):
        (batch,) = chunk.combine_chunks().to_batches()
        keys = batch.select(["id", "text_key"])
        for tokenized, width in product(
            extractor.read(batch["text"].to_pylist()), widths
        ):
            hashes = hash_windows(tokenized.tokens, width)
            yield _build_window_batch(
                keys, tokenized, width, _probe_bloom_filter(sieve.value, hashes), hashes
            )


def _build_window_batch(
    keys: pa.RecordBatch,
    tokenized: TokenizedTexts,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per window at `starts` that ends within its text, with that text's `keys`."""
    text_indices = np.searchsorted(tokenized.offsets, starts, side="right") - 1
    in_bounds = starts + width <= tokenized.offsets[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    offsets = np.arange(len(starts) + 1) * width
    return pa.record_batch(
        {
            **dict(zip(keys.column_names, keys.take(text_indices).columns)),
            "n_words": np.diff(tokenized.offsets)[text_indices],
            "position": starts - tokenized.offsets[text_indices],
            "window": hashes[starts].view(np.int64),
            "words": to_list_array(tokenized.values[token_indices], offsets),
            "referents": to_list_array(tokenized.referents[token_indices], offsets),
            "types": to_list_array(
                tokenized.types[token_indices].astype(np.int8), offsets
            ),
            "is_template": np.full(len(starts), tokenized.is_template),
        }
    )
