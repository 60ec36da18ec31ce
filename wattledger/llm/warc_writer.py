"""Write pages as WARC records to indexed ZIP packages that follow the WACZ layout.

Each record is gzipped separately and the archive member is stored without ZIP compression, so a
reader can fetch a single record by offset. Each task writes its own packages to the shared folder.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import json
import re
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns_evaluated_once, exprs
from wattledger.llm.tables import materialize_as_parquet, utf8_bytes_expr
from wattledger.llm.zip_directory import resolve_file_system
from wattledger.operators.keyed import broadcast_if_small, match

ARCHIVE_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
PAGE_ID_HEADER = "WARC-Page-ID"
PLACEHOLDER_URL = "about:invalid"

# Cap the records per package because its index is sorted in memory.
_MAX_PACKAGE_RECORDS = 200_000
_GZIP_LEVEL = 4
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HOST_AND_REST_PATTERN = re.compile(r"[^:]*://([^/?#]*)([^#]*)")


def write_packages(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of `pages_df` (page_id, url, html) and return the package manifest.

    The payload is the full html in UTF-8, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response record and
    the others become revisit records. Null ids sort lowest, and duplicate rows are all written. A
    null URL is written as `about:invalid`, and characters not allowed in a header are
    percent-encoded. Other columns are ignored, and empty input produces no packages.

    The manifest (package, n_records) is stored in `folder/manifest`. It lists only packages from
    completed tasks, so orphaned files from a lost executor are never read.
    """
    records_df = with_columns_evaluated_once(
        pages_df.selectExpr(
            "page_id", "binary(url) AS url", f"{utf8_bytes_expr('html')} AS payload"
        ),
        digest="sha2(payload, 256)",
    ).selectExpr(
        "*", "md5(concat_ws(' ', digest, page_id, 'at', hex(url))) AS record_id"
    )
    originals_df = (
        records_df.filter(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(
            *exprs(
                "max(struct(page_id, record_id, url)) AS original",
                "count(*) AS n_copies",
            )
        )
        .filter("n_copies > 1")
    )
    output_df = match(
        records_df, broadcast_if_small(originals_df), ["digest"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "record_id",
        "nullif(original.record_id, record_id) AS original_id",
        "original.url AS original_url",
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write_partition = partial(
        _write_packages_task,
        folder,
        f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
        package_bytes,
    )
    manifest_df = output_df.mapInArrow(
        write_partition, "package string, n_records bigint"
    )
    return materialize_as_parquet(manifest_df, f"{folder}/manifest")


def _write_packages_task(
    folder: str, date: str, package_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_file_system(folder)
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.wacz"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{filename}", buffer_size=1 << 20
        ) as sink:
            with zipfile.ZipFile(sink, "w") as package:
                n_records = _fill_package(
                    package, itertools.chain([first_page], pages), date, package_bytes
                )
        yield pa.record_batch(
            {"package": [f"{folder}/{filename}"], "n_records": [n_records]}
        )


def _fill_package(
    package: zipfile.ZipFile, pages: Iterator[dict], date: str, package_bytes: int
) -> int:
    """Write until `pages` is exhausted or the package is full, and return the record count."""
    index_lines, archive_size, checksum = [], 0, hashlib.sha256()
    timestamp = re.sub(r"\D", "", date)
    filename = ARCHIVE_MEMBER.rpartition("/")[2]
    with package.open(ARCHIVE_MEMBER, "w", force_zip64=True) as archive:
        for page in pages:
            url = _format_target_uri(page["url"])
            record = zlib.compress(
                _build_record(page, url, date), _GZIP_LEVEL, zlib.MAX_WBITS | 16
            )
            index_entry = {
                "url": url,
                "filename": filename,
                "offset": archive_size,
                "length": len(record),
            }
            index_lines.append(
                f"{_to_surt_key(url)} {timestamp} {json.dumps(index_entry)}\n"
            )
            archive_size += archive.write(record)
            checksum.update(record)
            if (
                archive_size >= package_bytes
                or len(index_lines) == _MAX_PACKAGE_RECORDS
            ):
                break
    index = "".join(sorted(index_lines)).encode()
    package.writestr(INDEX_MEMBER, index, zipfile.ZIP_DEFLATED)
    resources = [
        {
            "name": path.rpartition("/")[2],
            "path": path,
            "bytes": length,
            "hash": f"sha256:{digest}",
        }
        for path, length, digest in (
            (ARCHIVE_MEMBER, archive_size, checksum.hexdigest()),
            (INDEX_MEMBER, len(index), hashlib.sha256(index).hexdigest()),
        )
    ]
    descriptor = {"profile": "data-package", "created": date, "resources": resources}
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _build_record(page: dict, url: str, date: str) -> bytes:
    """Build a response record with its payload, or a revisit record with only the HTTP headers."""
    payload = page["payload"]
    is_revisit = page["original_id"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_uri(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["page_id"] is not None:
        warc_headers[PAGE_ID_HEADER] = page["page_id"]
    if is_revisit:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _format_record_uri(page["original_id"])
        warc_headers["WARC-Refers-To-Target-URI"] = _format_target_uri(
            page["original_url"]
        )
        warc_headers["WARC-Refers-To-Date"] = date
    return _format_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _format_headers(first_line: str, headers: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _format_record_uri(digest: str) -> str:
    return f"<{uuid.UUID(digest, version=3).urn}>"


def _format_target_uri(url: bytes | None) -> str:
    return PLACEHOLDER_URL if url is None else quote(url, safe=string.punctuation)


def _to_surt_key(url: str) -> str:
    """Return the URL's SURT key: host labels are reversed so a site's index lines sort together."""
    parts = _HOST_AND_REST_PATTERN.match(url.lower())
    return (
        f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
        if parts
        else url or "-"
    )
