"""Test that Spark tasks write per-subject files directly to local disk. All rows are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq

from somnigrid.sinks import partitioned_files
from somnigrid.sinks.partitioned_files import write_partitioned
from somnigrid.sinks.subject_table import SubjectTable
from tests.support import add_seconds, make_df, collect_sorted_tuples

SCHEMA = "subject_id STRING, ts TIMESTAMP_NTZ, hr DOUBLE"
START = datetime(2021, 3, 14, 1, 59)


def list_partition_folders(root):
    return {path.parent.relative_to(root) for path in root.rglob("*.parquet")}


def test_local_table_is_written_with_pyarrow_instead_of_hadoop(spark, tmp_path):
    df = make_df(
        spark,
        [(f"Subject{number}", START, 60.0 + number) for number in range(5)],
        SCHEMA,
    )
    table = SubjectTable(spark, str(tmp_path), in_days=True)
    table.replace(df)
    files = [path for path in (tmp_path / "rows").rglob("*") if path.is_file()]
    assert [path.suffix for path in files] == [".parquet"] * 5
    assert all(
        pq.read_metadata(path).created_by.startswith("parquet-cpp") for path in files
    )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)


def test_partition_folders_and_rows_match_spark_writer(spark, tmp_path):
    names = [
        None,
        "",
        "..",
        "007",
        "a b",
        "a/b",
        "a%2Fb",
        "x=y:z",
        "\"'#*?\\{}[]^",
        "tab\tline\n",
    ]
    df = make_df(
        spark,
        [
            (name, add_seconds(START, day * 86400), None)
            for name in names
            for day in range(2)
        ],
        SCHEMA,
    )
    partition_cols = ["subject_id", "day"]
    input_df = df.selectExpr(
        "*", "date(ts) AS day", "map('k', subject_id) AS further"
    ).coalesce(1)
    write_partitioned(
        input_df.sortWithinPartitions(*partition_cols),
        str(tmp_path / "found"),
        partition_cols,
    )
    input_df.write.partitionBy(partition_cols).parquet(str(tmp_path / "expected"))
    assert list_partition_folders(tmp_path / "found") == list_partition_folders(
        tmp_path / "expected"
    )
    actual, expected = (
        spark.read.parquet(str(tmp_path / name)) for name in ("found", "expected")
    )
    assert actual.schema == expected.schema
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_large_partition_write_is_ordered_and_idempotent_with_bounded_row_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned_files, "ROWS_PER_GROUP", 10_000)
    df = spark.range(0, 25_001, numPartitions=1).selectExpr(
        "IF(id < 25000, 'long', 'short') AS subject_id", "id"
    )
    for _ in range(2):
        write_partitioned(df, str(tmp_path), ["subject_id"])
    (path,) = (tmp_path / "subject_id=long").iterdir()
    assert pq.read_metadata(path).num_row_groups == 3
    assert pq.ParquetFile(path).read()["id"].to_pylist() == list(range(25_000))
