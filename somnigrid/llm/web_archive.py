"""Write pages to a folder of WARC files with a capture index, and read them back by URL or domain."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from somnigrid.functions.expressions import exprs, identifier
from somnigrid.llm import capture_index, warc
from somnigrid.session import get_task_count
from somnigrid.storage import resolve_arrow_path, exists, qualify_path, scratch_tables

_RANGE_READ_BYTES = 1 << 18
_FETCH_BATCH_BYTES = 8 << 20
_MAX_OPEN_FILES = 16
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def _parse_page_id(fields: dict[str, str]) -> int | None:
    return int(fields["warc-page-id"]) if "warc-page-id" in fields else None


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_arrow_path(folder)
    open_file = lru_cache(_MAX_OPEN_FILES)(
        lambda file_name: file_system.open_input_file(f"{base_path}/{file_name}")
    )

    @lru_cache(maxsize=4)
    def read_record(
        file: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        return warc.parse_record(warc.read_gzip_member(open_file(file), offset, length))

    records, batch_bytes = [], 0
    for capture in (capture for batch in batches for capture in batch.to_pylist()):
        fields, payload = read_record(**capture["location"])
        original_fields = {}
        if fields["warc-type"] == "revisit":
            original_fields, payload = (
                read_record(**capture["original"])
                if capture["original"]
                else ({}, None)
            )
        url = (
            None
            if fields["warc-target-uri"] == warc.PLACEHOLDER_URL
            else fields["warc-target-uri"]
        )
        values = (
            _parse_page_id(fields),
            url,
            fields["warc-type"],
            _parse_page_id(original_fields),
            payload,
        )
        records.append(dict(zip(_RECORD_SCHEMA.names, values)))
        if (
            batch_bytes := batch_bytes
            + len(payload or b"")
            + capture["location"]["length"]
        ) >= _FETCH_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


class WebArchive:
    """The files ``records/*.warc.gz`` and the ``index`` in a folder that all executors share.

    Reading gives ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``, all from the records themselves.
    A revisit has the payload, and in ``refers_to`` the id, of the response that it points to; both are null if
    the archive lacks that response.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._records, self._index = (
            f"{qualify_path(spark, folder)}/{name}" for name in ("records", "index")
        )

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        columns: tuple[str, str, str] = ("page_id", "url", "html"),
        captured_at: datetime | None = None,
        min_revisit_bytes: int = warc.MIN_REVISIT_BYTES,
        archive_bytes: int = warc.ARCHIVE_BYTES,
        lines_per_block: int = capture_index.LINES_PER_BLOCK,
    ) -> WebArchive:
        """Write and index a new archive with one record per row and a target file size of ``archive_bytes``.

        Pages with identical HTML of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
        stored as a response and the rest as revisits. Rows tied for that id, such as duplicate rows, are all responses,
        and null ids sort lowest. Null HTML is stored as empty, and HTML is never truncated. Null URLs are recorded as
        ``about:invalid``, and whitespace in URLs is percent-encoded. Other columns are ignored. Empty input produces
        an empty archive.
        """
        archive = cls._new(pages.sparkSession, folder)
        capture_time = captured_at or datetime.now(UTC)
        with scratch_tables(pages.sparkSession) as materialize:
            captures = warc.write_records(
                pages,
                archive._records,
                materialize,
                columns,
                capture_time,
                min_revisit_bytes,
                archive_bytes,
            )
            capture_index.write_index(
                materialize(captures), archive._index, lines_per_block
            )
        return archive

    @classmethod
    def index(cls, spark: SparkSession, folder: str) -> WebArchive:
        """Index externally written WARC files in ``records`` and open the archive.

        Range reads require one gzip member per record. Any other WARC file raises an error naming the file before the
        index is written. If there are no files, the archive is empty.
        """
        archive = cls._new(spark, folder)
        with scratch_tables(spark) as materialize:
            capture_index.write_index(
                materialize(warc.scan_records(spark, archive._records, materialize)),
                archive._index,
            )
        return archive

    @classmethod
    def _new(cls, spark: SparkSession, folder: str) -> WebArchive:
        if exists(spark, f"{folder}/index"):
            raise FileExistsError(f"{folder} already holds an archive")
        return cls(spark, folder)

    def fetch(self, urls: DataFrame, url_column: str = "url") -> DataFrame:
        """Return each record for these URLs once, ignoring scheme, case, ``www``, fragment and query parameter order."""
        return self._read(
            urls.selectExpr(
                f"concat({capture_index.url_key(identifier(url_column))}, ' ') AS prefix"
            )
        )

    def fetch_domains(
        self, domains: DataFrame, domain_column: str = "domain"
    ) -> DataFrame:
        """Return the records for these domains and their subdomains, once per distinct matching domain."""
        host = capture_index.host_key(identifier(domain_column))
        return self._read(
            domains.selectExpr(
                f"stack(3, {host} || ')', {host} || ':', {host} || ',') AS (prefix)"
            )
        )

    def _read(self, prefixes: DataFrame) -> DataFrame:
        """Range-read matching records in file order, partitioned so that each file block is read by one task."""
        folder = self._records
        partition_keys = exprs(
            "location.file", f"location.offset div {_RANGE_READ_BYTES}"
        )
        return (
            capture_index.find_captures(prefixes, self._index)
            .repartition(get_task_count(prefixes.sparkSession), *partition_keys)
            .sortWithinPartitions("location")
            .mapInArrow(
                lambda batches: _read_records(batches, folder),
                from_arrow_schema(_RECORD_SCHEMA),
            )
        )
