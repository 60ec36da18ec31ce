import os
import struct
import zlib
from itertools import accumulate, chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import read_landed_rows
from tests.compare import count_rows_scanned, collect_sorted_tuples
from tests.llm.corpus import DOCS_SCHEMA, table, random_text
from wattledger.llm import jobs
from wattledger.llm.token_encoding import PieceEncoder
from wattledger.llm.token_files import TokenFileLayout, TokenFiles

BYTE_BPE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = BYTE_BPE.with_name("word_bpe_49k.json")
SMALL_PAGE_OPTIONS = {
    "shard_text_bytes": 300_000,
    "row_group_bytes": 40_000,
    "page_rows": 10,
}
WHITESPACE_CHARS = "  \n\n\t\r\x0b\x1c\x85\xa0\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
FRAGMENTS = [*WHITESPACE_CHARS, *"As'.,!?1é×я語😀<\x00", "the", "'ll", "<|endoftext|>"]


def encode_unchunked(texts, tokenizer):
    return [
        [*encoded.ids, 2]
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(BYTE_BPE))


@pytest.mark.parametrize(
    ("file", "as_text"), [(BYTE_BPE, False), (BYTE_BPE, True), (WORD_BPE, False)]
)
def test_chunked_encoding_matches_unchunked_encoding(file, as_text):
    encoder = PieceEncoder(file.read_text(), as_text)
    reference_tokenizer = Tokenizer.from_file(str(file))
    reference_tokenizer.encode_special_tokens = as_text

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        first, rest = encoder.encode([pa.array(texts)[:1], pa.array(texts)[1:]], 2)
        assert first.to_pylist() + rest.to_pylist() == encode_unchunked(
            texts, reference_tokenizer
        )

    assert_encodings_match()


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tokenizer, no_broadcasts):
    sorted_rows = [
        (-5, "first"),
        (1, None),
        (2, ""),
        *[(3, "twice")] * 2,
        (4, random_text(4, 60_000)),
    ]
    sorted_rows += [(2**62, "x" * 5000), (None, "no id")]
    files = TokenFiles.write(
        table(spark, DOCS_SCHEMA, sorted_rows[::-1]), BYTE_BPE, end_id=2
    )
    ids = encode_unchunked([text or "" for _, text in sorted_rows], tokenizer)
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(sorted_rows, starts, ids)
    ]
    assert [
        tuple(row) for row in files.documents().orderBy("start").collect()
    ] == expected


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_reads_prune_parquet_pages_and_columns(
    spark, tmp_path, conf, tokenizer, encoding, stored_as
):
    conf({"spark.sql.adaptive.enabled": "false"})
    texts = [random_text(n % 5, 10 + n % 7) * 3 for n in range(3000)]
    docs = table(spark, DOCS_SCHEMA, enumerate(texts))
    output_dir = tmp_path / "out"
    TokenFiles.write(
        docs,
        BYTE_BPE,
        2,
        str(output_dir),
        TokenFileLayout(encoding, **SMALL_PAGE_OPTIONS),
    )
    for path in (output_dir / "tokens").glob("*.parquet"):
        footer = pq.read_metadata(path)
        column = footer.row_group(0).column(4)
        assert footer.num_row_groups > 1 and stored_as in column.encodings
        assert (
            column.has_offset_index and footer.row_group(0).column(0).has_column_index
        )

    files = TokenFiles(spark, str(output_dir))
    ids = encode_unchunked(texts, tokenizer)
    single_doc_df = files.documents().filter("doc_id = 1234")
    assert (
        collect_sorted_tuples(single_doc_df, "ids") == [(ids[1234],)]
        and count_rows_scanned(single_doc_df) <= 10
    )
    token_counts_df = files.documents().select("doc_id", "n_tokens")
    assert "ids" not in token_counts_df._jdf.queryExecution().executedPlan().toString()

    stream = list(chain(*ids))
    shard_boundary = collect_sorted_tuples(files.manifest(), "shard_start")[1][0]
    for start, end in [
        (shard_boundary - 500, shard_boundary + 501),
        (3, 4),
        (len(stream) - 2, 10**12),
        (7, 7),
    ]:
        range_df = files.token_range(start, end)
        assert [
            n
            for _, tokens in collect_sorted_tuples(range_df, "start", "ids")
            for n in tokens
        ] == stream[start:end]
        assert count_rows_scanned(range_df) <= 40


def test_token_checksums_job_matches_tokenizer_output(spark, fleet_dir, tokenizer):
    docs = sorted(
        read_landed_rows(fleet_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    ids = encode_unchunked([doc["text"] for doc in docs], tokenizer)
    expected = [
        (
            doc["doc_id"],
            start,
            len(tokens),
            zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens)),
        )
        for doc, start, tokens in zip(docs, accumulate(map(len, ids), initial=0), ids)
    ]
    assert collect_sorted_tuples(jobs.token_checksums(spark, fleet_dir)) == expected
