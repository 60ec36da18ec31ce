"""Read WARC records from ZIP packages by byte range, without extracting the packages.

There are three steps, each producing a DataFrame: the package members, their CDXJ index entries,
and the records themselves. Filter the index entries to fetch a subset. Records are
range-partitioned by package and offset, so a very large package is read by many tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns_evaluated_once, exprs, literal
from wattledger.llm.warc_writer import PLACEHOLDER_URL, PAGE_ID_HEADER
from wattledger.llm.zip_directory import (
    STORED,
    ArchiveError,
    ZipMember,
    list_members,
    read_member_lines,
    open_package,
    read_range,
)
from wattledger.operators.keyed import broadcast_if_small, match
from wattledger.session import checkpoint

_TASK_BYTES = 32 << 20
_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"

_MEMBERS_SCHEMA = (
    "package string, name string, method bigint, data_offset bigint, stored_size bigint"
)
_INDEX_NAME_PATTERN = literal(r"^indexes/.*\.cdxj?(\.gz)?$")
# Parse offset and length as strings, since some writers quote them.
_INDEX_ENTRY_SCHEMA = literal(
    "url string, filename string, offset string, length string"
)
_RECORD_FIELDS = {
    "record_id": "string",
    "record_type": "string",
    "refers_to": "string",
    "page_id": "string",
    "url": "string",
    "payload": "binary",
}


def list_package_members(packages: DataFrame) -> DataFrame:
    """List the members of each distinct `package`: name, method, data_offset and stored_size."""
    paths = packages.select("package").dropna().distinct()
    return checkpoint(
        _repartition_files(paths).mapInArrow(_list_members_task, _MEMBERS_SCHEMA)
    )


def read_index_entries(members: DataFrame) -> DataFrame:
    """Return each indexed record's `url`, and its byte `offset` and `length` within its `package`.

    Raises an error if an entry does not lie within an uncompressed archive member.
    """
    lines = _repartition_files(
        members.filter(f"name RLIKE {_INDEX_NAME_PATTERN}")
    ).mapInArrow(_read_index_task, "package string, line string")
    parsed = with_columns_evaluated_once(
        lines, entry=f"from_json(get(split(line, ' ', 3), 2), {_INDEX_ENTRY_SCHEMA})"
    )
    entries = parsed.selectExpr(
        "package",
        "'archive/' || entry.filename AS name",
        "entry.url",
        "bigint(entry.offset) AS offset",
        "bigint(entry.length) AS length",
    )
    archives = broadcast_if_small(
        members.filter(f"method = {STORED} AND name LIKE 'archive/%'")
    )
    error_expr = "raise_error('An index entry of ' || package || ' is in no stored archive member')"
    offset_expr = f"IF(offset >= 0 AND offset + length <= stored_size, data_offset + offset, {error_expr})"
    joined = match(entries, archives, ["package", "name"], "left")
    return checkpoint(
        joined.selectExpr("package", "url", f"{offset_expr} AS offset", "length")
    )


def fetch_records(index: DataFrame) -> DataFrame:
    """Fetch the records listed by `read_index_entries`.

    Returns record_id, record_type, refers_to, page_id, url and payload. The payload is the content
    after the HTTP headers, validated against the record's digest. Revisit records have a null
    payload; see `resolve_revisits`. A corrupt record raises an error and is never skipped.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_FIELDS.items()
    )
    page_id, url = exprs(
        "try_cast(page_id AS bigint)", f"nullif(url, {literal(PLACEHOLDER_URL)})"
    )
    # Size partitions by the bytes to fetch, since Spark only sees the size of the index.
    (n_bytes,) = index.selectExpr("coalesce(sum(length), 0)").first()
    n_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism, n_bytes // _TASK_BYTES
    )
    return (
        index.select("package", "offset", "length")
        .repartitionByRange(n_partitions, "package", "offset")
        .sortWithinPartitions("package", "offset")
        .mapInArrow(_fetch_records_task, schema)
        .withColumns({"page_id": page_id, "url": url})
    )


def read_packages(packages: DataFrame) -> DataFrame:
    """Read all indexed records from the ZIP files in the `package` column; see `fetch_records`."""
    return fetch_records(read_index_entries(list_package_members(packages)))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit record's `columns`, such as the payload, from the response it refers to.

    Adds `original_page_id`, which is null for non-revisit records. If a revisit's response is not
    in `records`, both `original_page_id` and `columns` are null.
    """
    records = checkpoint(records)
    is_revisit = "record_type <=> 'revisit'"
    responses = records.filter(
        "record_type = 'response' AND record_id IS NOT NULL"
    ).selectExpr("record_id AS refers_to", "page_id AS original_page_id", *columns)
    revisits = records.filter(is_revisit).drop(*columns)
    referenced_ids = broadcast_if_small(revisits.select("refers_to").distinct())
    originals = match(responses, referenced_ids, ["refers_to"], "left_semi").distinct()
    resolved = match(revisits, originals, ["refers_to"], "left")
    return records.filter(f"NOT {is_revisit}").unionByName(
        resolved, allowMissingColumns=True
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce these tiny but expensive rows."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism)


def _list_members_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["package"].to_pylist()):
        with open_package(uri) as package:
            members = [
                {"package": uri, **member._asdict()} for member in list_members(package)
            ]
        if not any(member["name"].startswith("indexes/") for member in members):
            raise ArchiveError(f"{uri} has no index")
        yield pa.RecordBatch.from_pylist(members)


def _read_index_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for member in (member for batch in batches for member in batch.to_pylist()):
        uri = member.pop("package")
        with open_package(uri) as package:
            for lines in read_member_lines(package, ZipMember(**member)):
                entries = [
                    line for line in lines if line.strip() and line[:6] != b"!meta "
                ]
                columns = [pa.repeat(uri, len(entries)), pa.array(entries, pa.string())]
                yield pa.record_batch(columns, ["package", "line"])


def _fetch_records_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(_RECORD_FIELDS.items())
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for uri, package_entries in itertools.groupby(entries, itemgetter("package")):
        with open_package(uri) as package:
            for data in _read_byte_ranges(package, package_entries):
                record = gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
                records.append(_parse_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _read_byte_ranges(
    package: pa.NativeFile, entries: Iterator[dict]
) -> Iterator[bytes]:
    """Yield each entry's bytes. Adjacent ranges are read together, since remote reads are slow."""
    for offsets in _coalesce_adjacent_ranges(entries):
        data = read_range(package, offsets[0], offsets[-1] - offsets[0])
        for start, end in itertools.pairwise(offsets):
            yield data[start - offsets[0] : end - offsets[0]]


def _coalesce_adjacent_ranges(entries: Iterator[dict]) -> Iterator[list[int]]:
    """Group contiguous byte ranges, yielding the record boundary offsets of each group."""
    offsets: list[int] = []
    for entry in entries:
        if offsets and (
            entry["offset"] != offsets[-1] or offsets[-1] - offsets[0] >= _BATCH_BYTES
        ):
            yield offsets
            offsets = []
        offsets = offsets or [entry["offset"]]
        offsets.append(entry["offset"] + entry["length"])
    yield offsets


def _parse_record(record: bytes) -> dict:
    header_block, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_block.decode("utf-8", "replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ArchiveError("An index entry does not point to a whole WARC record")
    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    if headers.get("warc-type") == "revisit":
        payload = None
    elif not _matches_digest(payload, headers.get("warc-payload-digest", "")):
        raise ArchiveError(f"The payload of {headers.get('warc-record-id')} is damaged")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "refers_to": headers.get("warc-refers-to"),
        "page_id": headers.get(PAGE_ID_HEADER.lower()),
        "url": headers.get("warc-target-uri"),
        "payload": payload,
    }


def _matches_digest(payload: bytes, expected_digest: str) -> bool:
    """Check the payload against its SHA-1 or SHA-256 digest. Missing or unsupported digests pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("sha1", "sha256"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))
