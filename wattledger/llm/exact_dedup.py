"""Exact deduplication using an extendible hash index stored in shared Parquet files.

A text's key is a prefix of its SHA-256. The directory maps the leading bits of a key to a bucket,
which is a range of keys, and is doubled until no bucket overflows. Records are partitioned by
bucket, and those that share a key are compared byte by byte and chained. The result is therefore
correct even when hashes collide.

Texts are written without a shuffle. Their bytes are fetched only once a second text has their key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from wattledger.folders import Location
from wattledger.functions.sql import with_columns_evaluated_once, exprs, is_in, literal
from wattledger.operators.keyed import broadcast_if_small, match
from wattledger.session import checkpoint, checkpoint_with_metrics, new_shared_path
from wattledger.sinks.tables import AppendTable, FileFormat, SnapshotTable

MAX_KEY_BITS = 60

# Matches runs of ASCII whitespace, except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# To limit skew, copies of a text are pre-aggregated into at most this many rows before they are
# partitioned by bucket.
_ROWS_PER_TEXT = 64

_TEXTS_SCHEMA = (
    "doc_id bigint, bytes binary, text_sha256 string, key bigint, batch string"
)
_ENTRIES_SCHEMA = """
    bucket bigint, key bigint, bytes binary, keep_id bigint, group_size bigint, chain_no int,
    chain_length bigint, batch string"""
_LOCATION_COLUMNS = ["bucket", "batch"]


@dataclass(frozen=True)
class HashDirectory:
    """An extendible hash directory, with one `slots` row per key prefix of `global_depth` bits.

    A `bucket` of `local_depth` d holds the keys that share a d-bit prefix, and is identified by the
    smallest key in that range. Its current entries are the ones written by its `batch`.
    """

    slots: DataFrame
    global_depth: int
    key_bits: int

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the `bucket` and `batch` under which each row's `key` is stored."""
        slot_expr = f"shiftright(key, {self.key_bits - self.global_depth}) AS slot"
        locations = broadcast_if_small(self.slots.select("slot", *_LOCATION_COLUMNS))
        return match(df.selectExpr("*", slot_expr), locations, ["slot"]).drop("slot")

    def split(self, overflowing_buckets: DataFrame) -> HashDirectory:
        """Return a new directory with `overflowing_buckets` split, doubling it as often as needed."""
        splits, metrics = checkpoint_with_metrics(
            overflowing_buckets, depth="coalesce(max(depth) + 1, 0)"
        )
        depth = max(metrics["depth"], self.global_depth)
        expanded_slots = splits.sparkSession.range(1 << depth).selectExpr(
            "id AS slot", f"shiftright(id, {depth - self.global_depth}) AS was"
        )
        prefixes = (
            match(
                expanded_slots,
                self.slots.selectExpr("slot AS was", "local_depth", "batch"),
                ["was"],
            )
            .selectExpr("*", f"explode(sequence(0, {depth})) AS depth")
            .selectExpr("*", f"shiftright(slot, {depth} - depth) AS prefix")
        )
        prefix_expr = f"shiftright(slot, {depth} - local_depth)"
        slots = (
            match(prefixes, splits, ["depth", "prefix"], "left")
            .groupBy("slot", "batch")
            .agg(
                *exprs("greatest(max(local_depth), int(count(n_keys))) AS local_depth")
            )
            .selectExpr(
                "*",
                f"shiftleft({prefix_expr}, {self.key_bits} - local_depth) AS bucket",
            )
        )
        return HashDirectory(checkpoint(slots), depth, self.key_bits)


class HashIndex:
    """A persistent index of texts under `index_dir`, which can be reopened and extended."""

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        bucket_capacity: int = 512,
        key_bits: int = MAX_KEY_BITS,
    ) -> None:
        if not 1 <= key_bits <= MAX_KEY_BITS:
            raise ValueError(f"key_bits must be from 1 to {MAX_KEY_BITS}")
        root = Location(spark, index_dir)
        self._spark = spark
        self._capacity = bucket_capacity
        self._key_bits = key_bits
        self._texts = AppendTable(
            root / "texts", FileFormat("parquet", {"compression": "zstd"})
        )
        self._entries = AppendTable(root / "entries")
        self._directories = SnapshotTable(root / "directory")

    def directory(self) -> HashDirectory:
        """Return the directory as of the last committed insert. The first insert fixes `key_bits`."""
        if not self._directories.versions():
            initial_slot_sql = (
                "SELECT 0L AS slot, 0 AS local_depth, 0L AS bucket, '' AS batch"
            )
            return HashDirectory(self._spark.sql(initial_slot_sql), 0, self._key_bits)
        slots = self._directories.read()
        return HashDirectory(
            slots, *slots.selectExpr("max(local_depth)", "max(key_bits)").first()
        )

    def entries(self) -> DataFrame:
        """Return one row per distinct text. `bytes` is null unless the text has been compared."""
        return self._entries_at(self.directory().slots)

    def insert(self, docs: DataFrame, batch: str) -> None:
        """Insert `docs` (doc_id, text), rewriting only the affected buckets.

        The directory is written last and acts as the commit. An interrupted insert has no effect
        until it is retried under the same `batch` name, and repeating a committed one is a no-op.
        """
        if self._directories.version_of(batch):
            return
        old_directory = self.directory()
        batch_expr = f"{literal(batch)} AS batch"
        self._texts.write(
            _normalize_and_hash(docs, old_directory.key_bits).selectExpr(
                "*", batch_expr
            ),
            batch,
        )
        new_records = self._texts.read_label(batch, _TEXTS_SCHEMA).drop("batch")
        affected_buckets = checkpoint(
            old_directory.locate(new_records.select("key"))
            .select(_LOCATION_COLUMNS)
            .distinct()
        )
        existing_entries = self._entries_at(affected_buckets).select(
            "key", "bytes", "keep_id", "group_size"
        )
        key_summary, metrics = checkpoint_with_metrics(
            _summarize_keys(new_records, existing_entries), n_keys="count(*)"
        )

        flagged_slots = match(
            old_directory.slots,
            affected_buckets.selectExpr("bucket", "1 AS hit"),
            ["bucket"],
            "left",
        )
        slots = flagged_slots.withColumn(
            "batch", *exprs(f"IF(hit = 1, {literal(batch)}, batch)")
        )
        new_directory = replace(old_directory, slots=slots).split(
            _find_overflowing_buckets(
                key_summary, metrics["n_keys"], self._capacity, old_directory.key_bits
            )
        )
        pending_entries = new_directory.locate(
            self._arrivals(new_records, existing_entries, key_summary)
        )
        self._entries.write(
            _build_bucket_chains(pending_entries).selectExpr("*", batch_expr), batch
        )
        self._directories.write(
            new_directory.slots.selectExpr(
                "*", f"{new_directory.key_bits} AS key_bits"
            ),
            batch,
        )

    def duplicates(self) -> DataFrame:
        """Join each inserted row to its index entry; see `find_exact_duplicates` for the output."""
        records = self.directory().locate(self._records())
        entries = self.entries()
        join_keys = [*_LOCATION_COLUMNS, "key"]
        chained_entries = entries.filter("chain_length > 1")
        matched_by_key = match(
            records.drop("bytes"),
            entries.filter("chain_length = 1").drop("bytes"),
            join_keys,
        )
        colliding_records = match(
            records,
            broadcast_if_small(chained_entries.select("key")),
            ["key"],
            "left_semi",
        )
        matched_by_bytes = match(
            colliding_records, chained_entries, [*join_keys, "bytes"]
        ).drop("bytes")
        return matched_by_key.unionByName(matched_by_bytes).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )

    def _records(self) -> DataFrame:
        committed_batches = (
            version.split("-", 1)[1] for version in self._directories.versions()
        )
        return (
            self._texts.read(_TEXTS_SCHEMA)
            .filter(is_in("batch", committed_batches))
            .drop("batch")
        )

    def _entries_at(self, buckets: DataFrame) -> DataFrame:
        locations = broadcast_if_small(buckets.select(_LOCATION_COLUMNS).distinct())
        return match(
            self._entries.read(_ENTRIES_SCHEMA),
            locations,
            _LOCATION_COLUMNS,
            "left_semi",
        )

    def _arrivals(
        self,
        new_records: DataFrame,
        existing_entries: DataFrame,
        key_summary: DataFrame,
    ) -> DataFrame:
        """Return the entries to merge into the affected buckets. Only shared keys carry bytes."""
        shared_keys = broadcast_if_small(key_summary.filter("is_contested"))
        unique_entries = new_records.selectExpr(
            "key", "binary(NULL) AS bytes", "doc_id", "1L"
        )
        unique_entries = match(
            existing_entries.filter("bytes IS NULL").union(unique_entries),
            shared_keys,
            ["key"],
            "left_anti",
        )
        fetched_records = match(
            self._records(), shared_keys.filter("lacks_bytes"), ["key"], "left_semi"
        )
        shared_key_entries = (
            match(new_records, shared_keys, ["key"], "left_semi")
            .union(fetched_records)
            .selectExpr("*", f"spark_partition_id() % {_ROWS_PER_TEXT} AS sender")
            .groupBy("key", "bytes", "sender")
            .agg(*exprs("min(doc_id)", "count(*)"))
        )
        return unique_entries.union(existing_entries.filter("bytes IS NOT NULL")).union(
            shared_key_entries.drop("sender")
        )


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_capacity: int = 512,
    key_bits: int = MAX_KEY_BITS,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each row of `docs` (doc_id, text).

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; null is treated as empty. The smallest id in each group is kept. A null id is kept only
    if its group has no other id, and repeated rows are each counted and returned. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.

    The `HashIndex` is persisted to `index_dir`, which must not exist yet and defaults to a new
    shared path.
    """
    spark = docs.sparkSession
    if index_dir and Location(spark, index_dir).exists():
        raise ValueError(f"{index_dir} exists; open it as a HashIndex to extend it")
    index = HashIndex(
        spark, index_dir or new_shared_path(spark), bucket_capacity, key_bits
    )
    index.insert(docs, "all")
    return index.duplicates()


def _normalize_and_hash(docs: DataFrame, key_bits: int) -> DataFrame:
    normalized = f"binary(regexp_replace(coalesce(text, ''), {literal(_IRREGULAR_WHITESPACE_PATTERN)}, ' '))"
    leading_bits = f"bigint(conv(left(text_sha256, {MAX_KEY_BITS // 4}), 16, 10))"
    return (
        with_columns_evaluated_once(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text"), bytes=normalized
        )
        .selectExpr("doc_id", "bytes", "sha2(bytes, 256) AS text_sha256")
        .selectExpr(
            "*", f"shiftright({leading_bits}, {MAX_KEY_BITS - key_bits}) AS key"
        )
    )


def _summarize_keys(new_records: DataFrame, existing_entries: DataFrame) -> DataFrame:
    """Flag, per key, whether a new record shares it and whether its existing entry `lacks_bytes`."""
    return (
        new_records.selectExpr("key", "true AS is_new", "false AS is_lone")
        .union(existing_entries.selectExpr("key", "false", "bytes IS NULL"))
        .groupBy("key")
        .agg(
            *exprs(
                "any(is_new) AND count(*) > 1 AS is_contested",
                "any(is_lone) AS lacks_bytes",
            )
        )
    )


def _find_overflowing_buckets(
    keys: DataFrame, n_keys: int, capacity: int, key_bits: int
) -> DataFrame:
    """Return the `depth`, `prefix` and `n_keys` of each bucket that overflows as the directory grows.

    Which buckets split does not depend on insertion order, so all doublings are derived from one
    histogram instead of one pass each.
    """
    histogram_depth, max_count = 0, n_keys
    while True:
        histogram_depth = min(
            key_bits,
            histogram_depth + 1 + math.ceil(math.log2(max(max_count / capacity, 1))),
        )
        histogram, metrics = checkpoint_with_metrics(
            keys.groupBy(
                *exprs(f"shiftright(key, {key_bits - histogram_depth}) AS slot")
            ).count(),
            fullest="coalesce(max(count), 0)",
        )
        max_count = metrics["fullest"]
        if max_count <= capacity or histogram_depth == key_bits:
            break
    return (
        histogram.selectExpr(
            "*", f"explode(sequence(0, {histogram_depth - 1})) AS depth"
        )
        .groupBy(
            "depth", *exprs(f"shiftright(slot, {histogram_depth} - depth) AS prefix")
        )
        .agg(*exprs("sum(count) AS n_keys"))
        .filter(f"n_keys > {capacity}")
    )


def _build_bucket_chains(entries: DataFrame) -> DataFrame:
    """Range-partition by bucket, merge identical texts, and chain distinct texts that share a key."""
    partition_spec = "PARTITION BY bucket, key"
    return (
        entries.repartitionByRange("bucket")
        .groupBy("bucket", "key", "bytes")
        .agg(*exprs("min(keep_id) AS keep_id", "sum(group_size) AS group_size"))
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_spec} ORDER BY bytes) AS chain_no",
            f"count(*) OVER ({partition_spec}) AS chain_length",
        )
    )
