"""Tests for file pruning and line numbering in explicitly listed file sets. All exports are synthetic."""

from somnigrid.session import scoped_settings
from somnigrid.sources import csv_inventory
from somnigrid.sources.csv_records import (
    FileSet,
    number_single_line_records,
    numbered_records,
    read_physical_lines,
)
from somnigrid.sources.headed_csv import CsvWithHeader
from somnigrid.storage import checkpoint_to_shared_storage
from tests.support import collect_sorted_tuples, write_tree


def test_paths_are_combined_into_globs_matching_only_listed_files(spark, tmp_path):
    names = [f"a/b/{number} (copy).csv" for number in range(30)] + [
        "a/b/x,y.csv",
        "a/b/[1]*.csv",
        "a/{b}/50%+.csv",
    ]
    root = write_tree(
        tmp_path, {name: f"{name}\n" for name in [*names, "a/b/1x.csv", "a/b/y.csv"]}
    )
    files = FileSet.named(spark, root, names)
    assert len(files.paths) == len(names) and len(files.patterns) == 4
    assert collect_sorted_tuples(files.scan("text").select("line")) == [
        (name,) for name in sorted(names)
    ]


def test_passes_after_prescan_read_only_required_files(spark, tmp_path, monkeypatch):
    texts = {
        "a/b/plain.csv": "n\n1\n",
        "a/b/wide 50%+.csv": "n\n2,2\n3\n",
        "a/b/quoted.csv": 'n\n"4\n5"\n',
    }
    files = FileSet.named(spark, write_tree(tmp_path, texts), texts)
    captured_dfs, original_fn = [], numbered_records
    monkeypatch.setattr(
        csv_inventory,
        "numbered_records",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )
    inventory = csv_inventory.take_inventory(files)
    lines_df = CsvWithHeader(files, [], inventory=inventory).lines()
    assert [
        path.rpartition("/")[2] for df in captured_dfs for path in df.inputFiles()
    ] == ["quoted.csv"]
    assert len(lines_df.inputFiles()) == 2
    assert collect_sorted_tuples(lines_df.select("record")) == [
        ('"4\n5"',),
        ("1",),
        ("3",),
    ]
    assert collect_sorted_tuples(
        inventory.records.filter("fault IS NOT NULL").select("line_no", "record")
    ) == [(2, "2,2")]


def test_single_line_numbering_matches_multiline_numbering_across_splits(
    spark, tmp_path
):
    text = "".join(
        f'{n},"a,b"' + ("\n", "\r\n", "\r", "\n \n")[n % 4] for n in range(80)
    )
    files = FileSet(
        spark, [write_tree(tmp_path, {"one.csv": text, "two.csv": "\nx\ny"})]
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        lines_df = checkpoint_to_shared_storage(read_physical_lines(files))
    assert lines_df.select("block").distinct().count() > 3
    assert collect_sorted_tuples(
        number_single_line_records(lines_df)
    ) == collect_sorted_tuples(numbered_records(lines_df))
