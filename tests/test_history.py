"""Tests for a streaming job's partial result store across many micro-batches."""

import pytest

from somnigrid.functions.clocks import DAY, MINUTE
from somnigrid.sinks import history
from tests.support import make_df, collect_sorted_tuples


def test_compaction_limits_files_read_per_batch_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    def fail_move(*paths):
        raise OSError("lost before the merged files were put aside")

    store = history.PartialResultStore(
        spark, str(tmp_path / "history"), MINUTE, merged_at_once=3
    )
    file_counts = []
    for batch_id in range(29):
        batch_df = make_df(
            spark, [("S", 0, batch_id)], "subject_id STRING, cell BIGINT, value BIGINT"
        )
        if batch_id == 6:
            with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
                patched.setattr(history, "move", fail_move)
                store.completing(batch_df, batch_id)
        combined_df = store.completing(batch_df, batch_id)
        file_counts.append(len(combined_df.inputFiles()))
        if batch_id in (6, 9, 28):
            assert collect_sorted_tuples(combined_df.select("value")) == [
                (n,) for n in range(batch_id + 1)
            ]
        store.append(batch_df, batch_id)
    assert max(file_counts) == 6 and file_counts[-2:] == [1, 2]


def test_many_subjects_are_written_to_one_file_and_read_back(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "concat('S', id) AS subject_id", "0L AS cell", "id AS value"
    )
    store = history.PartialResultStore(spark, str(tmp_path), MINUTE, buckets=1 << 16)
    store.append(df, 0)
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    assert collect_sorted_tuples(
        store.completing(df.limit(0), 1, cells=df).select("value")
    ) == [(n,) for n in range(20_000)]


def test_large_day_is_partitioned_and_subject_lookup_reads_one_partition(
    spark, tmp_path
):
    df = spark.range(600).selectExpr(
        "concat('S', id % 200) AS subject_id", "id div 200 AS cell", "id AS value"
    )
    store = history.PartialResultStore(spark, str(tmp_path), MINUTE, rows_per_part=150)
    store.append(df, 0)
    actual_df = store.completing(df.limit(0), 1, cells=df.filter("subject_id = 'S7'"))
    assert (
        len(list(tmp_path.rglob("*.parquet"))) == 4 and len(actual_df.inputFiles()) == 1
    )
    assert collect_sorted_tuples(actual_df.select("value")) == [(7,), (207,), (407,)]


def test_reads_single_bucket_partitions_across_multiple_days(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "_DAYS_PER_PATTERN", 2)
    df = spark.range(5).selectExpr("'S' AS subject_id", "id AS cell")
    stored_df = df.selectExpr(
        "*", "0L AS batch", "concat(cell, '-', pmod(xxhash64(subject_id), 64)) AS part"
    )
    stored_df.write.partitionBy("part").parquet(str(tmp_path / "level-0/0"))
    actual_df = history.PartialResultStore(spark, str(tmp_path), DAY).completing(
        df.limit(0), 1, cells=df
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(df)
