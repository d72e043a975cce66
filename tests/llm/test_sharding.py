"""Test extendible hashing against a reference implementation that splits buckets recursively."""

import pytest
from pyspark.errors import AnalysisException

from somnigrid.llm.sharding import write_shards
from tests.llm.support import make_documents_df
from tests.support import collect_sorted_tuples


def reference_shard_ids(rows, max_bytes, prefix=""):
    """Return (doc_id, shard_id) pairs for rows of (doc_id, hash bits, size in bytes)."""
    if (
        sum(size for _, _, size in rows) <= max_bytes
        or len({bits for _, bits, _ in rows}) == 1
    ):
        return [(doc_id, int("1" + prefix, 2)) for doc_id, _, _ in rows]
    buckets = {
        child_prefix: [row for row in rows if row[1].startswith(child_prefix)]
        for child_prefix in (prefix + "0", prefix + "1")
    }
    return sorted(
        row
        for child_prefix, bucket in buckets.items()
        for row in reference_shard_ids(bucket, max_bytes, child_prefix)
    )


def test_only_oversized_buckets_are_split(spark, tmp_path):
    texts = [
        None,
        "",
        "x" * 100_000,
        *["copy " * 10] * 100,
        *("é" * (size * 7 % 400) for size in range(60)),
    ]
    docs_df = make_documents_df(spark, texts, "shard_id", "hash", "row", "slot", "a.b")
    docs_df = docs_df.union(
        docs_df.filter("doc_id = 3")
        .selectExpr("*", "explode(sequence(1, 29))")
        .drop("col")
    )
    shards = write_shards(docs_df, str(tmp_path), max_bytes=1000)

    hashed_df = docs_df.fillna("").selectExpr(
        "doc_id", "lpad(bin(xxhash64(doc_id, text)), 64, '0')", "octet_length(text)"
    )
    assert collect_sorted_tuples(
        shards.rows.select("doc_id", "shard_id")
    ) == reference_shard_ids(collect_sorted_tuples(hashed_df), 1000)
    assert collect_sorted_tuples(shards.rows.drop("shard_id")) == collect_sorted_tuples(
        docs_df.drop("shard_id")
    )
    manifest_df = shards.manifest()
    oversized_df = manifest_df.filter("oversized OR n_bytes > 1000").select(
        "n_rows", "n_bytes"
    )
    assert collect_sorted_tuples(oversized_df) == [(1, 100_000), (30, 1500)]
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == manifest_df.count()


def test_shard_at_size_limit_is_not_split_and_overwrite_is_rejected(spark, tmp_path):
    docs_df = make_documents_df(spark, ["abc", "de"])
    assert collect_sorted_tuples(
        write_shards(docs_df, str(tmp_path), max_bytes=5).manifest()
    ) == [(1, 0, 0, 2, 5, False)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(docs_df, str(tmp_path))


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_shards(make_documents_df(spark, []), str(tmp_path))
    assert shards.rows.collect() == shards.directory.collect() == []
