import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from tests.builders import make_df, read_landed_rows
from tests.compare import assert_rows_equal, collect_sorted_tuples
from tests.llm.corpus import PAGES_SCHEMA, table, random_text
from wattledger.llm import jobs, warc_reader
from wattledger.llm.warc_writer import write_packages
from wattledger.llm.zip_directory import ArchiveError, list_members, read_member_lines

JUST_ENOUGH = "é" * 500
TOO_SMALL = "é" * 499 + "x"
# Each case is (page_id, url, html, expected original_page_id); the last is set only for revisit records.
CASES = [
    (1, "http://a.test/1", JUST_ENOUGH, 9),
    (9, "http://a.test/9", JUST_ENOUGH, None),
    (None, None, JUST_ENOUGH, 9),
    *[(2, "http://a.test/2", JUST_ENOUGH, 9)] * 2,
    (3, "no scheme", TOO_SMALL, None),
    (4, "", TOO_SMALL, None),
    (5, "http://a.test/ü\r\nWARC-Type: revisit", None, None),
    (6, None, "", None),
    (7, "http://b.test", "\r\n\r\nWARC/1.1\r\n\r\nPK\x05\x06\0", None),
    (8, "http://b.test", random_text(1, 1000) * 800, None),
]
ENCODED_URLS = {
    "no scheme": "no%20scheme",
    "http://a.test/ü\r\nWARC-Type: revisit": "http://a.test/%C3%BC%0D%0AWARC-Type:%20revisit",
}
RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 5\r\n%s\r\nhello\r\n\r\n"


def make_external_package(
    record=RECORD % b"", method=zipfile.ZIP_STORED, comment=b""
) -> bytes:
    """Build a WACZ package as another tool might, with a plain WARC file and a gzipped index."""
    index_entry = {
        "url": "u",
        "filename": "ä.warc",
        "offset": "3",
        "length": str(len(record)),
    }
    index = gzip.compress(b"!meta 0 {}\n") + gzip.compress(
        f"u 0 {json.dumps(index_entry)}".encode()
    )
    with zipfile.ZipFile(sink := io.BytesIO(), "w") as zip_file:
        zip_file.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
        zip_file.writestr("archive/ä.warc", b"..." + record, method)
        zip_file.comment = comment
    return sink.getvalue()


def read(spark, tmp_path, content):
    (tmp_path / "foreign.wacz").write_bytes(content)
    packages_df = make_df(
        spark, "package string", [((tmp_path / "foreign.wacz").as_uri(),)]
    )
    return collect_sorted_tuples(
        warc_reader.read_packages(packages_df), "record_type", "payload"
    )


def test_pages_round_trip_through_packages(spark, tmp_path, no_broadcasts):
    output_dir = tmp_path / "odd [name]"
    pages_df = table(spark, PAGES_SCHEMA, [case[:3] for case in CASES])
    manifest_df = write_packages(pages_df, str(output_dir), package_bytes=900)
    (output_dir / "left by a lost executor.wacz").write_bytes(b"PK")

    records_df = warc_reader.resolve_revisits(
        warc_reader.read_packages(manifest_df), "payload"
    )
    expected = [
        (
            page_id,
            ENCODED_URLS.get(url, url),
            (html or "").encode(),
            original_id is not None,
            original_id,
        )
        for page_id, url, html, original_id in CASES
    ]
    columns = [
        "page_id",
        "url",
        "payload",
        "record_type = 'revisit'",
        "original_page_id",
    ]
    assert_rows_equal(collect_sorted_tuples(records_df, *columns), expected)

    warc_bytes = b""
    for (path,) in collect_sorted_tuples(manifest_df, "package"):
        with zipfile.ZipFile(Path(path)) as zip_file:
            assert zip_file.testzip() is None
            warc_bytes += gzip.decompress(zip_file.read("archive/data.warc.gz"))
    assert warc_bytes.count(JUST_ENOUGH.encode()) == 1


def test_fetches_only_records_in_filtered_index(spark, tmp_path):
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, f"http://a.test/{n}", f"page {n}") for n in range(30)]
    )
    members_df = warc_reader.list_package_members(
        write_packages(pages_df, str(tmp_path / "out"))
    )
    filtered_index_df = warc_reader.read_index_entries(members_df).filter(
        "url LIKE '%7'"
    )
    fetched = collect_sorted_tuples(
        warc_reader.fetch_records(filtered_index_df), "page_id", "string(payload)"
    )
    assert fetched == [(n, f"page {n}") for n in (7, 17, 27)]


def test_reads_zip64_directory_with_eocd_signature_in_comment(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patched:
        patched.setattr(zipfile, "ZIP64_LIMIT", 10)
        content = bytearray(make_external_package(comment=b"PK\x05\x06" + b"x" * 30))
    eocd_offset = content.index(b"PK\x05\x06")
    content[eocd_offset + 8 : eocd_offset + 20] = b"\xff" * 12

    source = pa.BufferReader(bytes(content))
    index, archive = list_members(source)
    assert (
        content[archive.data_offset :][: archive.stored_size] == b"..." + RECORD % b""
    )
    assert sum(read_member_lines(source, index), [])[0] == b"!meta 0 {}"
    assert read(spark, tmp_path, content) == [("resource", b"hello")]


# These synthetic packages are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [b"", b"PK\x05\x06", make_external_package()[:-1], make_external_package()[40:]],
    ids=len,
)
def test_corrupt_zip_directory_raises_archive_error(content):
    with pytest.raises(ArchiveError):
        list(list_members(pa.BufferReader(content)))


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"method": zipfile.ZIP_DEFLATED}, "no stored archive member"),
        ({"record": RECORD % b"WARC-Payload-Digest: sha1:AAAA\r\n"}, "is damaged"),
        ({"record": (RECORD % b"")[:-6]}, "whole WARC record"),
    ],
)
def test_unreadable_record_raises_instead_of_being_skipped(
    spark, tmp_path, options, message
):
    with pytest.raises(Exception, match=message):
        read(spark, tmp_path, make_external_package(**options))


def test_archived_pages_job_matches_brute_force(spark, fleet_dir):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_landed_rows(fleet_dir, "pages")
    }
    expected = []
    for page_id, payload in payloads.items():
        original_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        record_fields = (
            ("revisit", original_id)
            if len(payload) >= 1000 and original_id != page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert_rows_equal(
        collect_sorted_tuples(jobs.archived_pages(spark, fleet_dir)), expected
    )
