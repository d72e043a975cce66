"""Test that path filters are evaluated once per file rather than per row. All exports are synthetic."""

from somnigrid.sources.export_tree import ExportTree
from tests.support import get_physical_plan, collect_sorted_tuples, write_tree


def test_file_paths_are_not_decoded_or_matched_per_row(spark, tmp_path):
    text = "start,end,value\n1000,2000,70\n"
    root = write_tree(
        tmp_path,
        {f"Subject{number}_a/Ticwatch/subject{number}.csv": text for number in (1, 10)},
    )
    df = (
        ExportTree(spark, root, ["Subject1"])
        .table("ticwatch_rows")
        .select("subject_id", "start_ms", "hr")
    )
    assert "UrlCodec.decode" not in get_physical_plan(df)
    assert collect_sorted_tuples(df) == [("Subject1", 1000, 70.0)]
