"""Compare CSV parsing across input splits with pandas and the csv module. All files and corruption are synthetic."""

import csv
import io
import random

import pandas as pd
import pytest

from somnigrid.audits.exports import copied_recordings
from somnigrid.audits.file_contents import emfit_column_profile, polar_recordings
from somnigrid.audits.quarantine import quarantine_unreadable_rows
from somnigrid.devices import polar
from somnigrid.devices.ticwatch import normalize_ticwatch
from somnigrid.session import scoped_settings
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sources.csv_records import FileSet, numbered_records, read_physical_lines
from somnigrid.sources.headed_csv import CsvWithHeader
from somnigrid.sources.study import open_study
from tests.support import assert_same_rows, collect_sorted_tuples, write_tree

START_EPOCH_MS = 1_700_000_000_000
PREAMBLE = (
    'Notes,Date,Start time\n"warm, then hard",14-11-2023,22:13:10\nTime,HR (bpm)\n'
)


def scoped_split_size(spark, size):
    return scoped_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": size,
            "spark.sql.files.maxPartitionNum": 12,
        },
    )


def test_records_match_csv_module_across_split_boundaries(spark, tmp_path):
    fragments = ['"', '"', '""', ",", ',"', "a", "é", "\n", "\n", "\r\n", "\r", " "]
    texts = {
        f"{seed}.csv": "".join(random.Random(seed).choices(fragments, k=150)) + 'x"x\n'
        for seed in range(40)
    }
    expected = []
    for name, text in texts.items():
        lines = io.StringIO(text, newline="").readlines()
        lines_read = 0
        for _ in (reader := csv.reader(lines)):
            if (record := "".join(lines[lines_read : reader.line_num])).strip():
                expected.append((name, lines_read + 1, record.rstrip("\r\n"), False))
            lines_read = reader.line_num
    with scoped_split_size(spark, 11):
        records_df = numbered_records(
            read_physical_lines(FileSet(spark, [write_tree(tmp_path, texts)]))
        )
    actual_df = records_df.selectExpr(
        "substring_index(file_uri, '/', -1)", "line_no", "record", "is_unclosed"
    )
    assert collect_sorted_tuples(actual_df) == sorted(expected)


def test_multiline_fields_match_pandas_when_read_in_multiple_partitions(
    spark, tmp_path
):
    remarks = [
        '"two\nlines"',
        '"a ""quote"",\r\n\r\n1,2,3"',
        '5" tall',
        "",
        '"' + "long\n" * 300 + '"',
        '"a"b',
    ]
    text = '\ufeffn,"the\nremark",value\n' + "".join(
        f"{n},{remarks[n % 6]},{n % 7}\n" for n in range(60)
    )
    files = FileSet(spark, [write_tree(tmp_path, {"one.csv": text})])
    with scoped_split_size(spark, 500):
        assert (
            read_physical_lines(files)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 5
        )
        fields = {
            "n": ("n", "BIGINT"),
            "remark": ("the\nremark", "STRING"),
            "value": ("value", "DOUBLE"),
        }
        actual_df = CsvWithHeader(files, []).read(fields).fillna("")
    assert_same_rows(
        actual_df,
        pd.read_csv(tmp_path / "one.csv").fillna("").set_axis(list(fields), axis=1),
    )


@pytest.mark.parametrize("split_bytes", [4, 1000])
def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path, split_bytes):
    texts = {
        "never": 'a\n"b\nc\n\nd',
        "late": '"a\nb\nc\nd"\n"e\nf\ng"',
        "cut": 'a\n"b',
    }
    with scoped_split_size(spark, split_bytes):
        records_df = numbered_records(
            read_physical_lines(FileSet(spark, [write_tree(tmp_path, texts)])),
            most_lines=3,
        )
    actual = collect_sorted_tuples(
        records_df.selectExpr(
            "substring_index(file_uri, '/', -1)", "line_no", "record", "is_unclosed"
        )
    )
    assert [row[2] for row in actual] == [
        "a",
        '"b',
        '"a',
        "b",
        "c",
        'd"',
        '"e\nf\ng"',
        "a",
        '"b',
        "c",
        "d",
    ]
    assert [row[:2] for row in actual if row[3]] == [("late", 1), ("never", 2)]


def test_malformed_lines_are_quarantined_without_failing_the_job(spark, tmp_path):
    files = {
        "Subject1/Ticwatch/subject.csv": f"start,value\n{START_EPOCH_MS},61\n{START_EPOCH_MS},199{',' * 100_000}\n{START_EPOCH_MS},62\n"
        + "\0" * 50_000,
        "Subject2/Ticwatch/subject [ü].csv": f'start,value\n{START_EPOCH_MS},"199\n{START_EPOCH_MS},63\n',
        "Subject3/Ticwatch/subject.csv": f"start,value,note\n{START_EPOCH_MS},64,caf".encode()
        + b"\xe9\n",
        "Subject3/PolarH10/subject.csv": f"{PREAMBLE}0,100\n1,199,surplus\n2,102\n",
    }
    root = write_tree(tmp_path / "tree", files)
    outputs = OutputStore(spark, str(tmp_path))
    assert collect_sorted_tuples(
        normalize_ticwatch(spark, root, outputs.folder).select("hr_ticwatch")
    ) == [(61,), (62,), (63,), (64,)]
    assert collect_sorted_tuples(
        outputs.exports.quarantine().selectExpr(
            "source_file", "line_no", "reason", "length(record)"
        )
    ) == [
        ("Subject1/Ticwatch/subject.csv", 3, "too_many_fields", 100_017),
        ("Subject2/Ticwatch/subject [ü].csv", 2, "unclosed_quote", 18),
    ]
    polar_df = polar.lines(open_study(spark, root)["polar_files"])
    assert collect_sorted_tuples(polar_df.select("line_no", "hr")) == [
        (1, 100),
        (2, None),
        (3, 102),
    ]
    counts_df = quarantine_unreadable_rows(spark, root, outputs.folder)
    assert collect_sorted_tuples(counts_df.select("subject_id", "rejected_count")) == [
        ("Subject1", 1),
        ("Subject2", 1),
        ("Subject3", 1),
    ]
