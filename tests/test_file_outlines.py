"""Tests for the CSV prescan. All inputs, including the corrupt ones, are synthetic."""

from somnigrid.sources import csv_inventory
from somnigrid.sources.csv_records import FileSet
from tests.support import collect_sorted_tuples, write_tree

CSV_FILES = {
    "marked.csv": "﻿\r\n \t\n a,b\r\n1,2,3",
    "returns.csv": 'a,"b,c"\r1,"2"\r\r3,5" tall\r',
    "open.csv": 'a,b\n1,"two\nlines"\n',
    "broken.csv": b"a\xff,\xe2\x82\n1,\xc3,\n",
    "blank.csv": "﻿ \n\x00\n",
    "empty.csv": "",
}


def test_whole_file_prescan_of_small_files_matches_line_based_prescan(
    spark, tmp_path, monkeypatch
):
    files = FileSet(spark, [write_tree(tmp_path, CSV_FILES)])
    line_scans = []
    prescan_lines = csv_inventory._outlines_of_lines
    monkeypatch.setattr(
        csv_inventory,
        "_outlines_of_lines",
        lambda subset: line_scans.append(prescan_lines(subset)) or line_scans[-1],
    )
    whole_file_rows = collect_sorted_tuples(
        csv_inventory._prescan_files(files, {}).drop("header_place")
    )
    assert line_scans[0].isEmpty()
    assert [row[1:] for row in whole_file_rows] == [
        (3, False, ["a�", "�"], False),
        (3, False, [" a", "b"], False),
        (2, True, ["a", "b"], True),
        (2, False, ["a", "b,c"], False),
    ]
    for limit in (0, 18):
        monkeypatch.setattr(csv_inventory, "SMALL_FILE_BYTES", limit)
        assert (
            collect_sorted_tuples(
                csv_inventory._prescan_files(files, {}).drop("header_place")
            )
            == whole_file_rows
        )
