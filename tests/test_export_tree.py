"""End-to-end CLI tests from a directory tree of synthetic vendor CSV files to the training set."""

from datetime import datetime

import pandas as pd
import pytest

from somnigrid.cli import main
from somnigrid.devices import polar
from somnigrid.operators.lookup import LookupTable
from somnigrid.session import scoped_settings
from somnigrid.sinks.named_files import write_named_files
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sources.catalog import catalog_export_files
from somnigrid.sources.schemas import RECORDING_TABLES, InvalidStudyError
from somnigrid.sources.study import open_study
from tests.support import make_df, collect_sorted_tuples, write_tree

# 09:00:00 in Bangkok.
E = 1547604000
START = datetime(2019, 1, 16, 9)
VISIT_FOLDER = "Subject01_2019-1-16"

FILES = {
    f"{VISIT_FOLDER}/Empatica/subject01_Acc.csv": f"TS_Machine,TS_Empt,ax,ay,az\n{E}.5,0,32,-64,64\n,0,1,1,1\n",
    f"{VISIT_FOLDER}/Empatica/subject01_2_Acc.csv": f"\r\naz,ay,ax,TS_Machine\r\n0,0,128,{E + 1}\r\n  \r\n0,0",
    f"{VISIT_FOLDER}/Empatica/subject01_Hr_Ibi.csv": f"TS_Machine,TS_Empt,hr,ibi\n{E + 1},0,61,0.75\n",
    f"{VISIT_FOLDER}/Empatica/subject01_info.txt": "TS_Machine\n1\n",
    f"{VISIT_FOLDER}/EmfitQS/subject01 bed+1": f"HR,timestamp_from_machine,quality\n55,{E + 2200},95\n",
    f"{VISIT_FOLDER}/Ticwatch/subject01.csv": f"start,end,value\n{E + 1}999,0,62\nstart,end,value\n",
    f"{VISIT_FOLDER}/Ticwatch/subject01.csv.bak": f"start,end,value\n{E + 1}999,0,199\n",
    f"{VISIT_FOLDER}/PolarH10/subject01.csv": "Date,Start time\n16-01-2019,11:10:00\nTime,HR (bpm)\n0,120\n1,130\n2,140\n",
    f"{VISIT_FOLDER}/Fitbit/subject01.csv": (
        ",Timestamp,Sedentary_fitbit,LightlyActive_fitbit,FairlyActive_fitbit,VeryActive_fitbit,HR_fitbit,Steps\n"
        '0,"2019-1-16_9:0:1",0,1,0,0,63,12\n'
    ),
    f"{VISIT_FOLDER}/Fitbit/old/subject01.csv": ",Timestamp,HR_fitbit\n0,2019-1-16_9:0:1,199\n",
    f"{VISIT_FOLDER}/Apple Watch/subject01_a.csv": "date,time,timezone,hr\n2019-01-16,09:00:01,+0700,64\n",
    f"{VISIT_FOLDER}/Apple Watch/subject01_b.csv": "date,time,timezone,hr\n2019-01-16,09:00:01,+0700,199\n",
    f"{VISIT_FOLDER}/All_Device_Preprocess/biosignalsplux.csv": ",Timestamp,HR_biosignalsplux\n0,2019-01-16 09:00:01.9,65\n",
    f"{VISIT_FOLDER}/All_Device_Preprocess/biosignalsplux_raw.csv": ",Timestamp,HR_biosignalsplux\n0,2019-1-16 9:0:1,199\n",
    f"{VISIT_FOLDER}/All_Device_Preprocess/oximeter.csv": ",Timestamp,SpO2,note\n0,2019-01-16 09:00:01,97,fine\n",
    "Subject010_2019-1-17/Ticwatch/subject.csv": f"value,start\n70,{E}000\n",
    "backup/Ticwatch/subject.csv": f"start,value\n{E}000,199\n",
}


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    return write_tree(tmp_path_factory.mktemp("tree"), FILES)


def test_pipeline_builds_training_files_from_export_tree(spark, tree, tmp_path):
    main(["preprocess", tree, str(tmp_path), "--zone", "Asia/Bangkok"])
    main(["segment", tree, str(tmp_path)])
    main(["publish", str(tmp_path)])
    main(["export-csv", str(tmp_path)])
    for name in ("training", "device"):
        main(
            ["hand-over", str(tmp_path / f"{name}_csv"), str(tmp_path / f"{name}_out")]
        )

    published_df = OutputStore(spark, str(tmp_path)).training_set.read()
    assert collect_sorted_tuples(
        published_df.groupBy("folder", "subject_id").count()
    ) == [
        ("AllStates", "Subject01", 6),
        ("AllStates", "Subject010", 1),
        ("Intensity", "Subject01", 1),
        ("Resting", "Subject01", 1),
        ("Sleeping", "Subject01", 1),
    ]
    (resting,) = pd.read_csv(
        tmp_path / "training_out/Resting/Subject01_grouped_resting.csv"
    ).to_dict("records")
    sources = [
        "empatica",
        "ticwatch",
        "fitbit",
        "applewatch",
        "biosignalsplux",
        "IBI_empatica",
    ]
    assert [resting[f"HR_{source}"] for source in sources] == [61, 62, 63, 64, 65, 80]
    assert (resting["Timestamp"], resting["AX_empatica"]) == (
        "2019-01-16 09:00:01.000000",
        1,
    )
    assert (resting["PA_lvl_fitbit_encoded"], resting["Steps"]) == (2, 12)
    assert (
        pd.read_csv(tmp_path / "training_out/Sleeping/Subject01_grouped_sleeping.csv")[
            "quality_emfitqs"
        ].item()
        == 95
    )
    assert resting["SpO2"] == 97
    assert (
        pd.read_csv(tmp_path / "training_out/Intensity/Subject01_grouped_activity.csv")[
            "HR_polarh10"
        ].item()
        == 130
    )
    assert pd.read_csv(
        tmp_path / "training_out/Resting/Subject010_grouped_resting.csv"
    ).empty
    watch_file = tmp_path / "device_out/Subject01_ticwatch.csv"
    assert (
        watch_file.read_text()
        == ",Timestamp,HR_ticwatch\n0,2019-01-16 09:00:01.999000,62.0\n"
    )


def test_header_applies_to_all_splits_of_large_file(spark, tmp_path):
    text = "az,TS_Machine,ax\n" + "".join(f"0,{E + n},{n}\n" for n in range(5000))
    root = write_tree(tmp_path, {f"{VISIT_FOLDER}/Empatica/subject_Acc.csv": text})
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        df = open_study(spark, root)["empatica_acc"]
        assert df.rdd.getNumPartitions() > 5
        assert collect_sorted_tuples(
            df.selectExpr("count(*)", "sum(ax)", "sum(az)")
        ) == [(5000, sum(range(5000)), 0)]


def test_converted_tree_is_valid_job_input(spark, tree, tmp_path):
    main(["convert", tree, str(tmp_path / "tables")])
    main(
        [
            "run",
            "catalog_export_files",
            str(tmp_path / "tables"),
            "--save",
            str(tmp_path / "catalog"),
        ]
    )
    kind_counts_df = (
        spark.read.parquet(str(tmp_path / "catalog")).groupBy("kind").count()
    )
    assert collect_sorted_tuples(kind_counts_df) == [
        ("excluded", 1),
        ("external", 2),
        ("ignored", 3),
        ("raw", 10),
    ]
    converted = open_study(spark, str(tmp_path / "tables"))
    assert converted.with_extras("fitbit_rows")[0].first()["further"] == {"Steps": "12"}
    assert collect_sorted_tuples(polar.normalize(converted).select("hr_polarh10")) == [
        (120,),
        (130,),
        (140,),
    ]


def test_input_files_are_pruned_by_subject_and_channel(spark, tree):
    def get_input_file_names(subject, tables):
        study = open_study(spark, tree, [subject])
        return [
            path.split("/")[-1]
            for table in tables
            for path in study[table].inputFiles()
        ]

    assert get_input_file_names("Subject010", RECORDING_TABLES) == ["subject.csv"]
    assert get_input_file_names(
        "Subject01", ["empatica_channels", "ticwatch_rows"]
    ) == ["subject01_Hr_Ibi.csv", "subject01.csv"]


def test_incremental_read_scans_only_affected_subject_folders(spark, tree):
    new_files_df = make_df(
        spark,
        [("Subject010_2019-1-17/Ticwatch/subject.csv",), ("notes.txt",)],
        "source_file STRING",
    )
    incremental_study = open_study(spark, tree).of_files(
        LookupTable(new_files_df, ["source_file"])
    )
    assert len(incremental_study["ticwatch_rows"].inputFiles()) == 1
    assert incremental_study.subjects_with_rows().listed_keys == ["Subject010"]


def test_empty_and_hidden_files_are_listed(spark, tmp_path):
    root = write_tree(
        tmp_path,
        {f"{VISIT_FOLDER}/Fitbit/subject.csv": "", f"{VISIT_FOLDER}/.notes": "x"},
    )
    actual = collect_sorted_tuples(
        catalog_export_files(spark, root).select("source_file", "kind")
    )
    assert actual == [
        (f"{VISIT_FOLDER}/.notes", "ignored"),
        (f"{VISIT_FOLDER}/Fitbit/subject.csv", "raw"),
    ]


def test_changed_export_schema_fails_validation(spark, tmp_path):
    root = write_tree(
        tmp_path, {f"{VISIT_FOLDER}/Ticwatch/subject.csv": "begin,value\n1,70\n"}
    )
    with pytest.raises(InvalidStudyError, match="Ticwatch has the field start"):
        open_study(spark, root).validate()


def test_write_named_files_rejects_path_traversal(spark, tmp_path):
    chunks_df = make_df(
        spark, [("../outside.csv", 0, "x")], "path STRING, chunk_no BIGINT, text STRING"
    )
    with pytest.raises(Exception, match="not a path inside"):
        write_named_files(chunks_df, str(tmp_path / "inside"))
    assert not (tmp_path / "outside.csv").exists()
