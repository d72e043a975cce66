"""Test named file outputs under failures, reruns and corruption. All contents and corruption are synthetic."""

from datetime import datetime
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest

from somnigrid.cli import main
from somnigrid.sinks import named_files
from somnigrid.sinks.released_files import CorruptReleaseError, VersionedFileStore
from tests.support import make_df, collect_sorted_tuples

INITIAL_FILES = {
    "Resting/a.csv": "one\n",
    "Resting/b %+é.csv": "twö\n",
    "Sleeping/a.csv": "",
}

# The last path fails validation after its task has already written its other files.
FAILING_FILES = {
    **dict.fromkeys(
        [*INITIAL_FILES, *(f"Resting/{number}.csv" for number in range(30))], "new\n"
    ),
    "z/../z.csv": "",
}


def make_chunks_df(spark, text_by_path):
    rows = [
        (path, chunk_no, chunk)
        for path, text in text_by_path.items()
        for chunk_no, chunk in enumerate([text[:2], text[2:]])
    ]
    return make_df(spark, rows[::-1], "path STRING, chunk_no BIGINT, text STRING")


def read_folder_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_text()
        for path in folder.rglob("*")
        if path.is_file()
    }


def read_release_contents(store, release_number=None):
    entries = collect_sorted_tuples(
        store.catalogue(release_number).select("path", "location")
    )
    return {
        path: Path(location.removeprefix("file:")).read_text()
        for path, location in entries
    }


def make_heart_rates_df(spark, device, **rate_by_subject):
    rows = [
        (subject, datetime(2024, 5, 1), float(rate))
        for subject, rate in rate_by_subject.items()
    ]
    return make_df(
        spark, rows, f"subject_id STRING, ts TIMESTAMP_NTZ, hr_{device} DOUBLE"
    )


@pytest.fixture
def files(spark, tmp_path):
    store = VersionedFileStore(spark, str(tmp_path / "stored files"))
    assert store.publish(make_chunks_df(spark, INITIAL_FILES)) == len(INITIAL_FILES)
    return store


def test_catalogue_records_file_sizes_and_checksums(files):
    expected = sorted(
        (path, len(text.encode()), sha256(text.encode()).hexdigest())
        for path, text in INITIAL_FILES.items()
    )
    assert (
        collect_sorted_tuples(files.catalogue().select("path", "size_bytes", "sha256"))
        == expected
    )
    assert files.releases.get().details == {"file_count": 3, "size_bytes": 9}


def test_failed_publish_leaves_current_release_unchanged(spark, files):
    with pytest.raises(Exception, match="not a path inside"):
        files.publish(make_chunks_df(spark, FAILING_FILES))
    assert (files.releases.count(), read_release_contents(files)) == (1, INITIAL_FILES)
    (orphaned_folder,) = files.releases.unused_folders()
    assert any(Path(orphaned_folder.removeprefix("file:")).rglob("*.csv"))


def test_rerun_replaces_matching_files_and_can_be_rolled_back(spark, files, tmp_path):
    files.publish(
        make_chunks_df(spark, {"Resting/a.csv": "new\n"}), "endswith(path, '/a.csv')"
    )
    files.copy_to(str(tmp_path / "copy"))
    assert read_folder_contents(tmp_path / "copy") == {
        "Resting/a.csv": "new\n",
        "Resting/b %+é.csv": "twö\n",
    }
    assert files.location("Resting/b %+é.csv") == files.location("Resting/b %+é.csv", 1)
    with pytest.raises(FileNotFoundError):
        files.location("Sleeping/a.csv")
    with pytest.raises(FileExistsError):
        files.copy_to(str(tmp_path / "copy"), 1)
    assert (files.publish(make_chunks_df(spark, {})), read_release_contents(files)) == (
        0,
        {},
    )
    files.releases.restore(1)
    assert read_release_contents(files) == INITIAL_FILES


def test_corrupt_release_is_detected_and_not_copied(files, tmp_path):
    main(["verify", str(tmp_path / "stored files")])
    Path(files.location("Resting/a.csv")).write_text("ONE\n")
    Path(files.location("Sleeping/a.csv")).unlink()
    assert collect_sorted_tuples(files.faults()) == [
        ("Resting/a.csv", "altered"),
        ("Sleeping/a.csv", "missing"),
    ]
    with pytest.raises(SystemExit, match="damaged files: 2"):
        main(["verify", str(tmp_path / "stored files")])
    with pytest.raises(CorruptReleaseError):
        files.copy_to(str(tmp_path / "copy"))
    with pytest.raises(LookupError):
        main(["verify", str(tmp_path / "mistyped")])
    assert [path.name for path in tmp_path.iterdir()] == ["stored files"]


def test_failed_write_leaves_existing_named_files_unchanged(spark, tmp_path):
    assert named_files.write_named_files(
        make_chunks_df(spark, INITIAL_FILES), str(tmp_path)
    ) == len(INITIAL_FILES)
    assert read_folder_contents(tmp_path) == INITIAL_FILES
    with pytest.raises(Exception, match="not a path inside"):
        named_files.write_named_files(
            make_chunks_df(spark, FAILING_FILES), str(tmp_path)
        )
    assert read_folder_contents(tmp_path / "Resting") == {
        "a.csv": "one\n",
        "b %+é.csv": "twö\n",
    }
    assert read_folder_contents(tmp_path / "Sleeping") == {"a.csv": ""}


def test_move_files_is_idempotent_and_raises_on_missing_file(tmp_path):
    def move_file(name):
        list(
            named_files._move_files(
                [pa.record_batch({"path": [name]})],
                f"file:{tmp_path}",
                f"file:{tmp_path}/final",
            )
        )

    (tmp_path / "a.csv").write_text("one\n")
    move_file("a.csv")
    move_file("a.csv")
    assert read_folder_contents(tmp_path) == {"final/a.csv": "one\n"}
    with pytest.raises(FileNotFoundError):
        move_file("lost.csv")
