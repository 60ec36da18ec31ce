"""Store token ids as Parquet list columns, laid out for row group and page pruning.

Documents are sorted by id and range-partitioned into shards. Row group and page sizes are fixed,
and the page index covers `doc_id` and each document's `first` and `until` token offsets within its
shard. A manifest records each shard's start offset in the global token stream.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.folders import Location
from wattledger.functions.sql import exprs
from wattledger.llm.tables import valid_text_expr
from wattledger.llm.text_arrays import rebatch_by_bytes, counts_to_offsets
from wattledger.llm.token_encoding import PieceEncoder
from wattledger.operators.keyed import broadcast_if_small
from wattledger.session import new_shared_path

# Bytes of text that a task buffers and encodes at a time.
_CHUNK_BYTES = 72 << 20

_TOKENS_SCHEMA = "doc_id bigint, shard int, first bigint, until bigint, ids array<int>"
_MANIFEST_SCHEMA = """
    shard int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint,
    shard_start bigint"""


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout: the id encoding ('dictionary' or 'delta') and sizes that control data skipping.

    Each shard is one file, holding the token ids for about `shard_text_bytes` of text.
    """

    encoding: str = "dictionary"
    shard_text_bytes: int = 64 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "snappy"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be 'dictionary' or 'delta'")

    def options(self) -> dict[str, object]:
        """Return the Parquet writer options. The v2 writer delta-encodes non-dictionary integers."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 8 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary too much for the writer to estimate when a page will be full.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 8,
        }


class TokenFiles:
    """A token dataset created by `write`. The `start` column is a document's global token offset."""

    def __init__(self, spark: SparkSession, token_dir: str) -> None:
        self._folder = Location(spark, token_dir)
        self._rows = spark.read.schema(_TOKENS_SCHEMA).parquet(
            (self._folder / "tokens").pattern
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        tokenizer_file: str | Path,
        end_id: int,
        token_dir: str | None = None,
        layout: TokenFileLayout = TokenFileLayout(),
        special_tokens_as_text: bool = False,
    ) -> TokenFiles:
        """Tokenize each row of `docs` (doc_id, text), append `end_id`, and write a new `token_dir`.

        Only the driver needs access to `tokenizer_file`. The tokenizer adds no special tokens, but
        parses any that appear in a text unless `special_tokens_as_text` is set. Texts are never
        truncated; a null or empty text produces only `end_id`. Null ids sort last, ties on id are
        broken by a hash of the text, and duplicate rows are kept. Other columns are ignored, and
        empty input produces files with no rows.
        """
        spark = docs.sparkSession
        token_dir = token_dir or new_shared_path(spark)
        tokenizer = spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        (n_bytes,) = docs.selectExpr(
            "nvl(sum(nvl(octet_length(text), 0) + 1), 1)"
        ).first()
        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
        (
            docs.selectExpr("bigint(doc_id) AS doc_id", "text")
            .repartitionByRange(
                math.ceil(n_bytes / layout.shard_text_bytes), *sort_keys
            )
            .sortWithinPartitions(*sort_keys)
            .selectExpr("doc_id", f"{valid_text_expr('text')} AS text")
            .mapInArrow(
                partial(_encode_batches, tokenizer, end_id, special_tokens_as_text),
                _TOKENS_SCHEMA,
            )
            .write.options(**layout.options())
            .parquet(f"{token_dir}/tokens")
        )
        files = cls(spark, token_dir)
        files._write_manifest()
        return files

    def manifest(self) -> DataFrame:
        """Return one row per shard: its doc_id range, document and token counts, and start offset."""
        return self._folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            (self._folder / "shards").pattern
        )

    def documents(self) -> DataFrame:
        """Return doc_id, start, n_tokens and ids for every document.

        A filter on doc_id is pushed down to skip pages, and the ids column is read only if selected.
        """
        return self._placed(self._rows)

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the `documents` that overlap the token range `[start, end)`, sliced to that range."""
        overlapping_shards = self.manifest().filter(
            f"shard_start < {end} AND shard_start + n_tokens > {start}"
        )
        first_shard, last_shard = overlapping_shards.selectExpr(
            "min(struct(shard, shard_start))", "max(struct(shard, shard_start))"
        ).first()
        if first_shard is None or start >= end:
            return self.documents().limit(0)
        tokens = self._rows.filter(
            f"""shard BETWEEN {first_shard.shard} AND {last_shard.shard}
            AND (shard > {first_shard.shard} OR until > {start - first_shard.shard_start})
            AND (shard < {last_shard.shard} OR first < {end - last_shard.shard_start})"""
        )
        slice_start = f"greatest(start, {start})"
        slice_end = f"least(start + n_tokens, {end})"
        return self._placed(tokens).selectExpr(
            "doc_id",
            f"{slice_start} AS start",
            f"{slice_end} - {slice_start} AS n_tokens",
            f"slice(ids, int({slice_start} - start) + 1, int({slice_end} - {slice_start})) AS ids",
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        shards = broadcast_if_small(self.manifest().select("shard", "shard_start"))
        return tokens.join(shards, "shard").selectExpr(
            "doc_id", "shard_start + first AS start", "until - first AS n_tokens", "ids"
        )

    def _write_manifest(self) -> None:
        """Write the shard manifest. The unpartitioned window processes only one row per shard."""
        (
            self._rows.groupBy("shard")
            .agg(
                *exprs(
                    "min(doc_id) AS first_doc_id",
                    "max(doc_id) AS last_doc_id",
                    "count(*) AS n_docs",
                    "max(until) AS n_tokens",
                )
            )
            .selectExpr(
                "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS shard_start"
            )
            .write.parquet((self._folder / "shards").path)
        )


def compute_ids_checksum(ids_col: str) -> Column:
    """Compute the unsigned CRC-32 of each list of ids, serialized as little-endian 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<u4")
        spans = pairwise(
            counts_to_offsets(id_lists.value_lengths().to_numpy()).tolist()
        )
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in spans], pa.int64()
        )

    return checksums(ids_col)


def _encode_batches(
    tokenizer: Broadcast, end_id: int, as_text: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer multithreading, since Spark allocates one core to the task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder, n_tokens_written = None, 0
    shard = pa.scalar(TaskContext.get().partitionId(), pa.int32())
    for table in rebatch_by_bytes(batches, _CHUNK_BYTES):
        encoder = encoder or PieceEncoder(tokenizer.value, as_text)
        for doc_ids, ids in zip(
            table["doc_id"].chunks, encoder.encode(table["text"].chunks, end_id)
        ):
            offsets = n_tokens_written + counts_to_offsets(
                ids.value_lengths().to_numpy()
            )
            n_tokens_written = offsets[-1]
            position_cols = {
                "shard": pa.repeat(shard, len(ids)),
                "first": offsets[:-1],
                "until": offsets[1:],
            }
            yield pa.record_batch({"doc_id": doc_ids, **position_cols, "ids": ids})
    # The Python worker is reused, and Arrow's allocator would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()
