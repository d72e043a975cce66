"""Write and scan WARC 1.1 files with one gzip member per record, which allows random access to records."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.expressions import identifier, string_literal
from somnigrid.llm.batches import sanitize_text
from somnigrid.operators.salted import join_salted_summary, salt_expr, aggregate_salted
from somnigrid.operators.stack import union_by_name
from somnigrid.session import get_task_count
from somnigrid.sinks.named_files import whole_file
from somnigrid.sources.file_listing import list_files
from somnigrid.storage import Materializer, resolve_arrow_path

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 << 20
PLACEHOLDER_URL = "about:invalid"

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4
_READ_BUFFER_BYTES = 1 << 16
_HEADER_BATCH_SIZE = 5000
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LOCATION_ARROW_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
LOCATION_TYPE = "STRUCT<file: STRING, offset: BIGINT, length: BIGINT>"
_WRITE_RESULT_SCHEMA = f"page_id BIGINT, url STRING, digest STRING, revisit BOOLEAN, is_original BOOLEAN, location {LOCATION_TYPE}"


def compress_gzip_member(data: bytes) -> bytes:
    """Compress data into a single gzip member. Concatenated members form a valid gzip file."""
    return zlib.compress(data, _COMPRESSION_LEVEL, _GZIP_WBITS)


def read_gzip_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Fetch one gzip member with a range read and decompress it."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields, keyed by lowercase name, and its HTTP message body."""
    header, _, content = record.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    if not header.startswith(b"WARC/") or len(content) < (
        length := int(fields["content-length"])
    ):
        raise ValueError("not a whole WARC record")
    return fields, content[:length].partition(_BLANK_LINE)[2]


def target_uri_expr(url: str) -> str:
    """Build a SQL expression for the target URI, percent-encoding whitespace that would break headers or the index."""
    for char in " \t\r\n":
        url = f"replace({url}, chr({ord(char)}), '%{ord(char):02X}')"
    return f"coalesce({url}, '{PLACEHOLDER_URL}')"


def _record_id_expr(page: str) -> str:
    """Build a SQL expression for a name-based UUID, so that task retries write identical records."""
    hash_expr = f"md5(concat_ws(' ', {page}.page_id, {page}.url, digest))"
    return f"regexp_replace({hash_expr}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _record_expr(date: str) -> str:
    """Build a SQL expression that serialises a page as a WARC record."""
    http_header = (
        r"concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ', "
        r"octet_length(html), '\r\n\r\n')"
    )
    payload = "IF(revisit, '', html)"
    fields = {
        "WARC-Type": "IF(revisit, 'revisit', 'response')",
        "WARC-Record-ID": _record_id_expr("page"),
        "WARC-Date": string_literal(date),
        "WARC-Target-URI": "page.url",
        "WARC-Payload-Digest": "concat('sha1:', digest)",
        "WARC-Page-ID": "page.page_id",
        "WARC-Profile": f"IF(revisit, '{_REVISIT_PROFILE}', NULL)",
        "WARC-Refers-To": f"IF(revisit, {_record_id_expr('original')}, NULL)",
        "WARC-Refers-To-Target-URI": "IF(revisit, original.url, NULL)",
        "WARC-Refers-To-Date": f"IF(revisit, {string_literal(date)}, NULL)",
        "Content-Type": "'application/http;msgtype=response'",
        "Content-Length": f"length({http_header}) + octet_length({payload})",
    }
    header_lines = ", ".join(
        f"concat('{name}: ', {value})" for name, value in fields.items()
    )
    return rf"concat(concat_ws('\r\n', 'WARC/1.1', {header_lines}), '\r\n\r\n', {http_header}, {payload}, '\r\n\r\n')"


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write each ``record`` and replace it with its ``location``. Content-hash file names make retries idempotent."""
    buffer, byte_ranges, pending_metadata = bytearray(), [], []

    def flush() -> pa.RecordBatch:
        file_name = f"{sha1(buffer).hexdigest()[:24]}.warc.gz"
        with whole_file(f"{folder}/{file_name}") as stream:
            stream.write(buffer)
        locations = pa.array(
            [(file_name, *byte_range) for byte_range in byte_ranges],
            _LOCATION_ARROW_TYPE,
        )
        return pa.concat_batches(pending_metadata).append_column("location", locations)

    for batch in batches:
        # Copy the metadata columns, since a view would prevent the record buffers from being freed.
        metadata = pa.concat_batches([batch.drop_columns("record")])
        start_row = 0
        for end_row, record in enumerate(batch["record"], 1):
            member = compress_gzip_member(record.as_buffer())
            byte_ranges.append((len(buffer), len(member)))
            buffer += member
            if len(buffer) >= archive_bytes:
                pending_metadata.append(metadata[start_row:end_row])
                yield flush()
                buffer, byte_ranges, pending_metadata, start_row = (
                    bytearray(),
                    [],
                    [],
                    end_row,
                )
        pending_metadata.append(metadata[start_row:])
    if byte_ranges:
        yield flush()


def write_records(
    pages: DataFrame,
    folder: str,
    materialize: Materializer,
    columns: tuple[str, str, str],
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row under a fully qualified ``folder``; ``columns`` names the id, URL and HTML columns.

    Returns ``page_id``, ``url``, the record's ``location`` and, for revisits, the location of the ``original``.
    """
    page_id = identifier(columns[0])
    url = target_uri_expr(identifier(columns[1]))
    html = sanitize_text(columns[2])
    page_rows = pages.selectExpr(
        f"struct(CAST({page_id} AS BIGINT) AS page_id, {url} AS url) AS page",
        f"{html} AS html",
    )
    page_rows = page_rows.selectExpr("*", "sha1(html) AS digest", salt_expr("page"))
    originals = aggregate_salted(
        page_rows.filter(f"octet_length(html) >= {min_revisit_bytes}"),
        "digest",
        "max(page) AS original",
        "count(*) AS copies",
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = (
        join_salted_summary(
            page_rows, materialize(originals.filter("copies > 1")), "digest", "left"
        )
        .selectExpr(
            "*",
            "copies IS NOT NULL AND NOT page.page_id <=> original.page_id AS revisit",
        )
        .selectExpr(
            "page.*",
            "digest",
            "revisit",
            "page <=> original AS is_original",
            f"{_record_expr(date)} AS record",
        )
    )
    written_records = materialize(
        records.mapInArrow(
            lambda batches: _write_files(batches, folder, archive_bytes),
            _WRITE_RESULT_SCHEMA,
        )
    )
    return _resolve_revisits(written_records)


def _resolve_revisits(records: DataFrame) -> DataFrame:
    salted_records = records.filter("revisit OR is_original").selectExpr(
        "*", salt_expr("location")
    )
    original_locations = aggregate_salted(
        salted_records, "digest", "min(IF(is_original, location, NULL)) AS original"
    )
    revisits = join_salted_summary(
        salted_records.filter("revisit"), original_locations, "digest", "left"
    )
    return union_by_name([revisits, records.filter("NOT revisit")]).select(
        "page_id", "url", "location", "original"
    )


def _iter_record_headers(
    stream: pa.NativeFile, file_name: str
) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Yield the offset, compressed length and header fields of each record in a file."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BUFFER_BYTES):
        if not buffer.startswith(b"\x1f"):
            raise ValueError(
                f"{file_name} cannot be indexed: the record at byte {offset} is not compressed"
            )
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        header = b""
        length = 0
        decompressed_length = 0
        while not decompressor.eof:
            if not (chunk := buffer or stream.read(_READ_BUFFER_BYTES)):
                raise ValueError(
                    f"{file_name} cannot be indexed: the record at byte {offset} is cut off"
                )
            content = decompressor.decompress(chunk)
            header = header if _BLANK_LINE in header else header + content
            buffer = decompressor.unused_data
            length = length + len(chunk) - len(buffer)
            decompressed_length = decompressed_length + len(content)
        fields = _parse_header_fields(header := header.partition(_BLANK_LINE)[0])
        if decompressed_length > len(header) + int(fields["content-length"]) + 3 * len(
            _BLANK_LINE
        ):
            raise ValueError(
                f"{file_name} cannot be indexed: several records share the gzip member at byte {offset}"
            )
        yield offset, length, fields
        offset += length


def _scan_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_arrow_path(folder)
    for file_name in (name for batch in batches for name in batch["file"].to_pylist()):
        with file_system.open_input_stream(
            f"{base_path}/{file_name}", compression=None
        ) as stream:
            for headers in batched(
                _iter_record_headers(stream, file_name), _HEADER_BATCH_SIZE
            ):
                fields = pa.array(
                    [header[2] for header in headers], pa.map_(pa.string(), pa.string())
                )
                locations = pa.array(
                    [(file_name, *header[:2]) for header in headers],
                    _LOCATION_ARROW_TYPE,
                )
                yield pa.record_batch({"fields": fields, "location": locations})


def scan_records(
    spark: SparkSession, folder: str, materialize: Materializer
) -> DataFrame:
    """Scan ``.warc.gz`` files under a folder for responses and revisits. The schema matches ``write_records``."""
    files = list_files(spark, folder).selectExpr(
        "substr(source_file, instr(source_file, '/') + 1) AS file"
    )
    records = (
        files.filter("endswith(file, '.warc.gz') OR endswith(file, '.warc')")
        .repartition(get_task_count(spark))
        .mapInArrow(
            lambda batches: _scan_files(batches, folder),
            f"fields MAP<STRING, STRING>, location {LOCATION_TYPE}",
        )
        .filter("fields['warc-type'] IN ('response', 'revisit')")
        .selectExpr(
            "bigint(fields['warc-page-id']) AS page_id",
            "fields['warc-target-uri'] AS url",
            "fields['warc-payload-digest'] AS digest",
            "fields['warc-type'] = 'revisit' AS revisit",
            "NOT revisit AS is_original",
            "location",
        )
    )
    return _resolve_revisits(materialize(records))
