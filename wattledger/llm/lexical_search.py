"""BM25 ranked search over an inverted index that is sharded by document.

Each task splits its partition into shards of bounded size and indexes them locally, so no text is
shuffled and no posting list outgrows a shard, however frequent its term. A search selects only the
posting lists of its query terms. One task runs Block-Max MaxScore for a shard and a block of
queries, and the per-shard top-k results are merged.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wattledger.folders import Location
from wattledger.functions.sql import exprs, literal
from wattledger.llm.postings import (
    BLOCK_TYPE,
    Bm25,
    PostingList,
    find_top_k_documents,
    compress_posting_lists,
)
from wattledger.llm.tables import valid_text_expr
from wattledger.llm.text_arrays import (
    to_string_array,
    from_strings,
    rebatch_by_bytes,
    counts_to_offsets,
)
from wattledger.operators.keyed import broadcast_if_small, match, filter_by_keys
from wattledger.session import checkpoint_with_metrics, new_shared_path

# A term is a run of any characters except ASCII control characters, spaces and punctuation.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CASE_FOLD_TABLE = bytes(
    ord(bytes([byte]).lower()) if byte > 0x7F or chr(byte).isalnum() else 0
    for byte in range(256)
)

# Terms are never empty, so the empty string can key the row with a shard's document metadata.
_DOCUMENTS_SENTINEL_TERM = ""
_INDEX_SCHEMA = f"""
    shard bigint, term string, df int, blocks array<{BLOCK_TYPE}>, postings binary,
    doc_ids array<bigint>, lengths array<int>, n_terms bigint"""
_HITS_SCHEMA = "item_id bigint, item_key bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class SearchIndex:
    """A persisted index. Each shard has one row per term, sorted, and a document metadata row."""

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, index_dir: str | None = None, shard_bytes: int = 12 << 20
    ) -> SearchIndex:
        """Index `docs` (doc_id, text) in a new directory, about `shard_bytes` of text per shard.

        Only A-Z is lowercased. Texts that are null or have no terms are skipped. Every other row
        is indexed as a document regardless of its id or length, including duplicate rows. Other
        columns are ignored.
        """
        index_dir = index_dir or new_shared_path(docs.sparkSession)
        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id", f"{valid_text_expr('text')} AS text"
        )
        shards = texts.mapInArrow(
            partial(_build_index_shards, shard_bytes), _INDEX_SCHEMA
        )
        shards.write.parquet(index_dir, compression="zstd")
        return cls.open(docs.sparkSession, index_dir)

    @classmethod
    def open(cls, spark: SparkSession, *index_dirs: str) -> SearchIndex:
        """Open one or more persisted indexes to be searched as a single corpus."""
        path_patterns = (Location(spark, path).pattern for path in index_dirs)
        rows = spark.read.schema(_INDEX_SCHEMA).parquet(*path_patterns)
        shard_id_expr = "xxhash64(_metadata.file_path, shard) AS shard"
        return cls(rows.selectExpr(shard_id_expr, "* EXCEPT (shard)"))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: int = 8,
        b: int = 75,
        block_terms: int = 50_000,
    ) -> DataFrame:
        """Return the top `k` documents for each of `queries` (item_id, text) by exact `Bm25` score.

        The output columns are item_id, rank, doc_id and score. Terms are weighted by their
        frequency in the query. Only positive scores are returned, with ties broken by ascending
        doc_id, nulls last. Queries that are null or have no terms return no hits. Duplicate rows
        count as one query, while different texts with the same id, which may be null, are separate
        queries. Other columns are ignored, and the result is empty if the index or `queries` is.
        Each task processes a block of queries with about `block_terms` terms in total.
        """
        if k < 1 or k1 < 1 or not 0 <= b < 100:
            raise ValueError("k and k1 must be at least 1, and b from 0 to 99")
        shard_stats = self.rows.filter(f"term = {literal(_DOCUMENTS_SENTINEL_TERM)}")
        bm25 = Bm25(
            *shard_stats.selectExpr("nvl(sum(df), 0)", "sum(n_terms)").first(), k1, b
        )

        query_terms = _group_query_terms(queries, block_terms)
        postings = filter_by_keys(self.rows, query_terms, ["term"])
        weights = postings.groupBy("term").agg(
            *exprs(f"{bm25.weight('sum(df)')} AS weight")
        )
        shard_hits = (
            match(
                postings,
                broadcast_if_small(match(query_terms, weights, ["term"])),
                ["term"],
            )
            .groupBy("shard", "query_block")
            .applyInArrow(lambda shard: _search_shard(shard, bm25, k), _HITS_SCHEMA)
        )
        window = "PARTITION BY item_id, item_key ORDER BY score DESC, doc_id NULLS LAST"
        rank = f"row_number() OVER ({window}) AS rank"
        return shard_hits.selectExpr("item_id", rank, "doc_id", "score").filter(
            f"rank <= {int(k)}"
        )


def _group_query_terms(queries: DataFrame, block_terms: int) -> DataFrame:
    """Collect the queries containing each term into `askers`, per `query_block`.

    Every block also includes the sentinel term, so it joins to each shard's document metadata.
    """
    lowercased = f"translate({valid_text_expr('text')}, '{ascii_uppercase}', '{ascii_lowercase}')"
    tokenized, metrics = checkpoint_with_metrics(
        queries.selectExpr(
            "bigint(item_id) AS item_id",
            "xxhash64(text) AS item_key",
            f"regexp_extract_all({lowercased}, {literal(TERM_PATTERN)}, 0) AS terms",
        ).distinct(),
        n_terms="nvl(sum(size(terms) + 1), 1)",
    )
    n_blocks = math.ceil(metrics["n_terms"] / block_terms)
    return (
        tokenized.selectExpr(
            "*",
            f"explode(array_append(terms, {literal(_DOCUMENTS_SENTINEL_TERM)})) AS term",
        )
        .groupBy("item_id", "item_key", "term")
        .count()
        .groupBy(
            "term",
            *exprs(f"pmod(xxhash64(item_id, item_key), {n_blocks}) AS query_block"),
        )
        .agg(*exprs("collect_list(struct(item_id, item_key, count)) AS askers"))
    )


def _build_index_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_no, shard in enumerate(rebatch_by_bytes(batches, shard_bytes)):
        rows = _build_shard_rows(shard.sort_by("doc_id"))
        if rows is not None:
            shard_ids = pa.repeat(
                TaskContext.get().partitionId() << 32 | shard_no, len(rows)
            )
            yield from rows.add_column(0, "shard", shard_ids).to_batches()


def _build_shard_rows(docs: pa.Table) -> pa.Table | None:
    """Build the index rows for one shard, or return None if it has no terms."""
    terms, lengths = _tokenize(docs["text"].combine_chunks())
    if not len(terms):
        return None
    doc_ids = docs["doc_id"].filter(lengths > 0)
    lengths = lengths[lengths > 0].astype(np.int32)
    encoded = terms.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    term_ids = np.argsort(order.to_numpy())[encoded.indices.to_numpy()]
    term_rows = pa.table(
        {
            "term": encoded.dictionary.take(order),
            **compress_posting_lists(term_ids, lengths),
        }
    )
    doc_metadata = {
        "term": [_DOCUMENTS_SENTINEL_TERM],
        "df": pa.array([len(lengths)], pa.int32()),
        "doc_ids": pa.array([doc_ids.to_pylist()], pa.list_(pa.int64())),
        "lengths": [lengths],
        "n_terms": [len(terms)],
    }
    return pa.concat_tables(
        [term_rows, pa.table(doc_metadata)], promote_options="default"
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms in `texts` in order, and the number of terms in each text."""
    data, offsets = from_strings(pc.binary_join_element_wise(texts, "", " "))
    lowercased = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    is_term_byte = lowercased != 0
    boundaries = np.flatnonzero(np.diff(is_term_byte, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    terms = to_string_array(lowercased[is_term_byte], counts_to_offsets(ends - starts))
    return terms, np.diff(starts.searchsorted(offsets))


def _search_shard(shard: pa.Table, bm25: Bm25, k: int) -> pa.Table:
    """Return the top `k` documents in the shard for each query."""
    is_term_row = pc.not_equal(shard["term"], _DOCUMENTS_SENTINEL_TERM)
    doc_metadata = shard.filter(pc.invert(is_term_row))
    term_rows = shard.filter(is_term_row)
    norms = bm25.norms(doc_metadata["lengths"][0].values.to_numpy())
    postings_by_query = defaultdict(list)
    for postings, term in zip(
        _read_posting_lists(term_rows, bm25),
        term_rows.select(["weight", "askers"]).to_pylist(),
    ):
        for query in term["askers"]:
            query_postings = postings_by_query[query["item_id"], query["item_key"]]
            query_postings.append((query["count"] * term["weight"], postings))
    hits = [
        (*query_key, doc_index, score)
        for query_key, weighted_postings in postings_by_query.items()
        for doc_index, score in zip(*find_top_k_documents(weighted_postings, norms, k))
    ]
    ids, keys, doc_indices, scores = (
        pa.array([hit[n] for hit in hits], pa.int64()) for n in range(4)
    )
    doc_ids = doc_metadata["doc_ids"][0].values.take(doc_indices)
    return pa.table(
        {"item_id": ids, "item_key": keys, "doc_id": doc_ids, "score": scores}
    )


def _read_posting_lists(rows: pa.Table, bm25: Bm25) -> Iterator[PostingList]:
    fields = pc.list_flatten(rows["blocks"]).flatten()
    last_docs, ends, max_tfs, min_spacings = (field.to_numpy() for field in fields)
    max_impacts = bm25.impact_bounds(max_tfs, min_spacings)
    offsets = counts_to_offsets(pc.list_value_length(rows["blocks"]).to_numpy())
    for row, data in enumerate(rows["postings"].to_pylist()):
        blocks = slice(offsets[row], offsets[row + 1])
        yield PostingList(
            np.frombuffer(data, np.uint8),
            last_docs[blocks],
            ends[blocks],
            max_impacts[blocks],
        )
