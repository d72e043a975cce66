"""Tests for stored tables after reruns, restarts and upserts. All recordings are synthetic."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from somnigrid import storage
from somnigrid.audits.quarantine import quarantine_unreadable_rows
from somnigrid.devices.emfit import normalize_emfit
from somnigrid.devices.empatica import normalize_empatica
from somnigrid.devices.ticwatch import normalize_ticwatch
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sources.study import open_study
from tests.support import (
    to_pandas,
    get_file_mtimes,
    make_df,
    collect_sorted_tuples,
    write_study,
)

START_EPOCH_MS = 1_700_000_000_000
CHEST_STRAP_CSV = "Date,Start time\n14-11-2023,22:13:10\nHR (bpm)\n" + "100\n" * 20


def watch(subject, *heart_rates, file="first"):
    return [
        (subject, f"{subject}/{file}", START_EPOCH_MS + 1000 * i, float(bpm))
        for i, bpm in enumerate(heart_rates)
    ]


@pytest.mark.parametrize(
    ("job", "device"),
    [(normalize_empatica, "empatica"), (normalize_ticwatch, "ticwatch")],
)
def test_subject_files_are_sorted_by_timestamp(
    spark, awkward_study, tmp_path, job, device
):
    job(spark, awkward_study, str(tmp_path))
    files = sorted(get_file_mtimes(tmp_path / "devices" / device, "Subject10"))
    assert len(files) > 1
    assert pd.concat(
        pq.read_table(path).to_pandas()["ts"] for path in files
    ).is_monotonic_increasing


@pytest.mark.parametrize("device", ["emfitqs", "polarh10"])
def test_sorted_write_evaluates_whole_file_sources_once(
    spark, awkward_study, tmp_path, device
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    lines_df = spark.range(100).mapInArrow(count_rows, "id BIGINT")
    device_df = lines_df.selectExpr(
        "'A' AS subject_id",
        "timestampadd(SECOND, -id, TIMESTAMP_NTZ'2024-05-01') AS ts",
    )
    OutputStore(spark, str(tmp_path)).write_device(
        device, device_df, open_study(spark, awkward_study)
    )
    timestamps = pd.concat(
        pq.read_table(path).to_pandas()["ts"]
        for path in sorted(get_file_mtimes(tmp_path))
    )
    assert (
        row_counter.value == len(timestamps) == 100
        and timestamps.is_monotonic_increasing
    )


def test_corrupt_parquet_page_is_detected_without_checksum_files(spark, tmp_path):
    stored_df = normalize_ticwatch(
        spark,
        write_study(tmp_path / "in", ticwatch_rows=watch("A", 61.7)),
        str(tmp_path),
    )
    (path,) = tmp_path.glob("devices/ticwatch/rows/*/subject_id=A/*/*")
    hr_chunk = pq.read_metadata(path).row_group(0).column(1)
    # Simulate corruption by flipping one bit in the last byte of the heart rate column chunk.
    content = bytearray(path.read_bytes())
    content[
        (hr_chunk.dictionary_page_offset or hr_chunk.data_page_offset)
        + hr_chunk.total_compressed_size
        - 1
    ] ^= 1
    path.write_bytes(content)
    with pytest.raises(Py4JJavaError, match="checksum"):
        stored_df.collect()


def test_rerun_overwrites_only_selected_subjects(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_rows = watch("A", 60, 61) + watch("B", 70) + watch("C", 80) + watch("D", 90)
    normalize_ticwatch(
        spark, write_study(tmp_path / "first", ticwatch_rows=initial_rows), output_dir
    )
    original_mtimes = get_file_mtimes(output_dir, "C")

    rerun_dir = write_study(
        tmp_path / "second",
        ticwatch_rows=[*watch("A", 65), ("B", "f", None, 70.0), *watch("C", 1)],
    )
    stored_df = normalize_ticwatch(spark, rerun_dir, output_dir, subjects=["A", "B"])
    assert collect_sorted_tuples(stored_df.select("subject_id", "hr_ticwatch")) == [
        ("A", 65),
        ("C", 80),
        ("D", 90),
    ]
    assert get_file_mtimes(output_dir, "C") == original_mtimes != {}
    assert OutputStore(spark, output_dir).device("ticwatch").read().count() == 3


def make_bed_sensor_file(subject, *fields):
    return (
        subject,
        f"{subject}/bed",
        f"timestamp_from_machine,{','.join(fields)}\n5{',1' * len(fields)}",
    )


def test_wide_bed_sensor_file_is_stored_with_all_fields(spark, tmp_path):
    files = [
        make_bed_sensor_file("A", *(f"f{i}" for i in range(1001))),
        make_bed_sensor_file("B", "HR"),
    ]
    assert (
        normalize_emfit(
            spark, write_study(tmp_path / "study", emfit_files=files), str(tmp_path)
        ).count()
        == 2
    )
    (row,) = pq.read_table(
        *get_file_mtimes(tmp_path / "devices/emfitqs", "A")
    ).to_pylist()
    assert row["further"] == [(f"f{i}_emfitqs", "1") for i in range(1001)]


def test_rerun_preserves_extra_field_names_per_subject(spark, tmp_path):
    study_dir = write_study(
        tmp_path / "study",
        emfit_files=[
            make_bed_sensor_file("A", "Temp"),
            make_bed_sensor_file("B", "temp", "x_emfitqs"),
        ],
    )
    for subjects in (None, ["B"]):
        normalize_emfit(spark, study_dir, str(tmp_path), subjects=subjects)
        stored_df = (
            OutputStore(spark, str(tmp_path))
            .device("emfitqs")
            .read()
            .selectExpr("subject_id", "map_keys(further)")
        )
        assert collect_sorted_tuples(stored_df) == [
            ("A", ["Temp_emfitqs"]),
            ("B", ["temp_emfitqs", "x_emfitqs_emfitqs"]),
        ]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with storage.scratch_tables(spark) as materialize:
        (path,) = materialize(spark.range(0, 1, numPartitions=1)).inputFiles()
        assert storage.exists(spark, path)
    assert not storage.exists(spark, path)


def test_numeric_empty_and_special_character_subject_ids_round_trip(spark, tmp_path):
    table = OutputStore(spark, str(tmp_path)).grid
    ts = datetime(2024, 1, 1)
    for subjects in (["007", "7"], ["", "007", "7", "a/b=c%"]):
        table.replace(
            make_df(
                spark,
                [(subject, ts) for subject in subjects],
                "subject_id STRING, ts TIMESTAMP_NTZ",
            )
        )
        assert collect_sorted_tuples(table.read()) == [
            (subject, ts) for subject in subjects
        ]


def test_quarantine_stores_every_rejected_record_with_reason(
    spark, awkward_study, tmp_path
):
    counts_pdf = to_pandas(
        quarantine_unreadable_rows(spark, awkward_study, str(tmp_path))
    )
    quarantine_pdf = to_pandas(spark.read.parquet(str(tmp_path / "quarantine")))
    assert len(quarantine_pdf) == counts_pdf["rejected_count"].sum()
    assert quarantine_pdf["record"].notna().all()
    assert {
        ("emfit_files", "later", "malformed"),
        ("emfit_files", None, "missing"),
        ("fitbit_rows", "2024-02-30_10:00:00", "no_such_time"),
        ("ticwatch_rows", "-1", "out_of_range"),
        ("empatica_acc", "NaN", "missing"),
    } <= set(
        zip(
            quarantine_pdf["table_name"],
            quarantine_pdf["raw_clock"],
            quarantine_pdf["reason"],
        )
    )


def test_output_store_defaults_to_session_shared_folder(spark):
    assert Path(OutputStore(spark).folder).parent == Path(
        spark.conf.get(storage.CHECKPOINT_SETTING)
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
