"""A two-level index from URLs to record locations in WARC files.

Lines prefixed with a reversed-host URL key are range-partitioned and sorted into part files. Each part consists of gzip
blocks with a fixed number of lines, and has a sparse index of each block's first key. A lookup prunes parts by key
range, binary-searches their block indexes, and reads only the blocks that may contain the requested keys.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched as in_tuples
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from somnigrid.llm.batches import apply_in_batches
from somnigrid.llm.warc import (
    LOCATION_TYPE,
    compress_gzip_member,
    read_gzip_member,
    target_uri_expr,
)
from somnigrid.session import get_task_count
from somnigrid.sinks.named_files import whole_file
from somnigrid.storage import resolve_arrow_path

LINES_PER_BLOCK = 1000

_ENTRY_TYPE = f"page_id BIGINT, location {LOCATION_TYPE}, original {LOCATION_TYPE}"
_PARTS_TYPE = "part STRING, first_key STRING, last_key STRING"
_SEARCH_BATCH_SIZE = 10_000

# Skips the scheme, user info and a leading www, then captures the host, non-default port, path and query.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www[0-9]*[.])?"
    r"([^/?#:]*?)[.]?(?::80|:443|(:[^/?#]*))?(?![^/?#])([^?#]*)[?]?([^#]*)"
)


def _url_part(url: str, group_index: int) -> str:
    return f"regexp_extract(lower({target_uri_expr(url)}), '{_URL_PATTERN}', {group_index})"


def host_key(url: str) -> str:
    """Build a SQL expression that reverses the host's labels, so a domain and its subdomains sort together."""
    return f"array_join(reverse(split({_url_part(url, 1)}, '[.]')), ',')"


def url_key(url: str) -> str:
    """Expression for a URL's sort key: ``https://www.Example.org/a?y=1&x=2#top`` gives ``org,example)/a?x=2&y=1``."""
    port, path, query = (_url_part(url, group_index) for group_index in (2, 3, 4))
    sorted_query = (
        f"concat('?', array_join(sort_array(split(nullif({query}, ''), '&')), '&'))"
    )
    return f"concat_ws('', {host_key(url)}, {port}, ')', coalesce(nullif({path}, ''), '/'), {sorted_query})"


def _extract_key(line: str) -> str:
    """Return a line's key, including the trailing space delimiter."""
    return line[: line.index(" ") + 1]


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, lines_per_block: int
) -> Iterator[pa.RecordBatch]:
    blocks = in_tuples(
        (line for batch in batches for line in batch["line"].to_pylist()),
        lines_per_block,
    )
    if not (first_block := next(blocks, None)):
        return
    part, sparse_index = uuid.uuid4().hex, []
    with whole_file(f"{folder}/{part}.cdxj.gz") as stream:
        for lines in chain([first_block], blocks):
            block = compress_gzip_member(("\n".join(lines) + "\n").encode())
            sparse_index.append(
                {
                    "first_key": _extract_key(lines[0]),
                    "offset": stream.tell(),
                    "length": len(block),
                }
            )
            stream.write(block)
    with whole_file(f"{folder}/{part}.blocks.parquet") as stream:
        pq.write_table(pa.Table.from_pylist(sparse_index), stream)
    yield pa.record_batch(
        {
            "part": [part],
            "first_key": [sparse_index[0]["first_key"]],
            "last_key": [_extract_key(lines[-1])],
        }
    )


def write_index(
    captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Write the capture index under a fully qualified ``folder``. Sorting whole lines lets one URL span many parts.

    Only parts listed in the ``parts`` table belong to the index, which excludes orphan files from failed tasks.
    """
    lines = captures.selectExpr(
        f"concat({url_key('url')}, ' ', to_json(struct(page_id, location, original))) AS line"
    )
    sorted_lines = lines.repartitionByRange(
        get_task_count(captures.sparkSession), "line"
    ).sortWithinPartitions("line")
    parts = sorted_lines.mapInArrow(
        lambda batches: _write_part(batches, folder, lines_per_block), _PARTS_TYPE
    )
    parts.write.parquet(f"{folder}/parts")


def _find_prefix_range(keys: list[str], prefix: str) -> range:
    """Return the index range of the sorted ``keys`` that start with ``prefix``."""
    start = bisect_left(keys, prefix)
    return range(
        start,
        bisect_left(keys, True, start, key=lambda key: not key.startswith(prefix)),
    )


def _search_part(path: str, prefixes: Iterator[str]) -> Iterator[str]:
    file_system, base_path = resolve_arrow_path(path)
    with file_system.open_input_file(f"{base_path}.blocks.parquet") as file:
        sparse_index = pq.ParquetFile(file).read(use_threads=False).to_pydict()
    with file_system.open_input_file(f"{base_path}.cdxj.gz") as file:

        @lru_cache(maxsize=4)
        def read_block_lines(block: int) -> list[str]:
            return (
                read_gzip_member(
                    file, sparse_index["offset"][block], sparse_index["length"][block]
                )
                .decode()
                .split("\n")[:-1]
            )

        for prefix in prefixes:
            block_range = _find_prefix_range(sparse_index["first_key"], prefix)
            for lines in map(
                read_block_lines, range(max(block_range.start - 1, 0), block_range.stop)
            ):
                yield from (lines[i] for i in _find_prefix_range(lines, prefix))


def _search_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    lookups = (
        pair
        for batch in batches
        for pair in zip(batch["part"].to_pylist(), batch["prefix"].to_pylist())
    )
    for part, pairs in groupby(lookups, key=itemgetter(0)):
        for lines in in_tuples(
            _search_part(f"{folder}/{part}", map(itemgetter(1), pairs)),
            _SEARCH_BATCH_SIZE,
        ):
            yield pa.record_batch({"line": pa.array(lines, pa.string())})


def find_captures(prefixes: DataFrame, folder: str) -> DataFrame:
    """Return the index entries matching each distinct ``prefix``. For an exact key match, end the prefix with a space."""
    spark = prefixes.sparkSession
    # Small enough to collect: one row per sort task.
    parts = (
        spark.read.schema(_PARTS_TYPE)
        .parquet(f"{folder}/parts")
        .select("first_key", "last_key", "part")
        .collect()
    )
    first_keys, last_keys, part_names = (
        [part[field] for part in sorted(parts)] for field in range(3)
    )

    def find_candidate_parts(prefix_batch: pa.Array) -> pa.ListArray:
        spans = [
            (bisect_left(last_keys, key), _find_prefix_range(first_keys, key).stop)
            for key in prefix_batch.to_pylist()
        ]
        return pa.array(
            [part_names[start:stop] for start, stop in spans], pa.list_(pa.string())
        )

    return (
        prefixes.select("prefix")
        .distinct()
        .withColumn(
            "parts", apply_in_batches(find_candidate_parts, "prefix", "ARRAY<STRING>")
        )
        .selectExpr("explode(parts) AS part", "prefix")
        .hint("rebalance", "part")
        .sortWithinPartitions("part", "prefix")
        .mapInArrow(lambda batches: _search_batches(batches, folder), "line STRING")
        .selectExpr(
            f"from_json(substr(line, instr(line, ' ') + 1), '{_ENTRY_TYPE}') AS entry"
        )
        .select("entry.*")
    )
