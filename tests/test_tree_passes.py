"""Tests for how often an export directory tree is listed and parsed. All exports are synthetic."""

from somnigrid import storage
from somnigrid.devices import empatica
from somnigrid.sources.csv_records import FileSet
from somnigrid.sources.study import open_study
from tests.support import get_physical_plan, collect_sorted_tuples, write_tree

EXPORTS = {
    "Subject1_a/Empatica/subject1_Acc.csv": "TS_Machine,TS_Empt,ax,ay,az\n1600000000,1,64,0,0\n",
    "Subject1_a/Empatica/subject1_Hr_Gsr.csv": "gsr,TS_Machine,hr,lag\n0.5,1600000000,70,3\n",
    "Subject2_a/Empatica/subject2_Hr.csv": "TS_Machine,TS_Empt,hr\n1600000001,2,80\n",
}


def test_missing_device_needs_one_glob_regardless_of_subject_count(
    spark, tmp_path, monkeypatch
):
    write_tree(
        tmp_path,
        {f"Subject{i}_a/Ticwatch/subject.csv": "start,end,value\n" for i in range(20)},
    )
    glob_calls, original_glob = [], storage._glob
    monkeypatch.setattr(
        storage,
        "_glob",
        lambda spark, pattern: glob_calls.append(pattern)
        or original_glob(spark, pattern),
    )
    assert not FileSet.at(spark, f"{tmp_path}/Subject*", "Fitbit", "*").paths
    assert len(glob_calls) == 1
    assert FileSet.at(spark, f"{tmp_path}/Subject*", "Tic*", "*").paths


def test_wristband_normalization_parses_files_once(spark, tmp_path):
    write_tree(tmp_path, EXPORTS)
    columns = (
        "subject_id",
        "ax_empatica",
        "gsr_empatica",
        "hr_empatica",
        "further['lag']",
    )
    with open_study(spark, str(tmp_path)).parsed_once() as study:
        normalized_df = empatica.normalize(study).selectExpr(*columns)
        assert "FileScan csv" not in get_physical_plan(normalized_df)
        assert collect_sorted_tuples(normalized_df) == [
            ("Subject1", 0.5, 0.5, 70.0, "3"),
            ("Subject2", None, None, 80.0, None),
        ]
        assert collect_sorted_tuples(
            study.choosing(["Subject2"])["empatica_channels"].select(
                "channel", "reading"
            )
        ) == [("Hr", 80.0)]
