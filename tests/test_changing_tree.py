"""Test syncing a changing directory tree and preparing one in place. All files and corruption are synthetic."""

import os
from datetime import datetime

import pandas as pd
import pytest
from somnigrid.devices.ticwatch import normalize_ticwatch
from somnigrid.session import scoped_settings
from somnigrid.sources import headed_csv, tree_manifest
from somnigrid.sources.csv_inventory import take_inventory
from somnigrid.sources.study import open_study
from somnigrid.sources.tree_manifest import MANIFESTS_SETTING, TreeManifest
from tests.support import collect_sorted_tuples, write_tree

E = 1547629200
START = datetime(2019, 1, 16, 9)
VISIT_FOLDER = "Subject01_2019-1-16"


@pytest.fixture
def opened(monkeypatch):
    """Record the names of the files opened by a manifest."""
    filenames = []

    def spy_take_inventory(files, *args):
        filenames.extend(path.split("/")[-1] for path in files.paths)
        return take_inventory(files, *args)

    monkeypatch.setattr(tree_manifest, "take_inventory", spy_take_inventory)
    return filenames


def test_job_with_output_dir_reuses_manifest_headers_for_unchanged_files(
    spark, tmp_path, opened
):
    files = {
        f"Subject{n}/Ticwatch/subject{n}.csv": f"start,value\n{E}000,6{n}\n"
        for n in (1, 2)
    }
    root = write_tree(
        tmp_path / "tree", {**files, "Subject1/Fitbit/subject.csv": ",Timestamp\n"}
    )
    normalize_ticwatch(spark, root, str(tmp_path))
    write_tree(
        tmp_path / "tree",
        {"Subject2/Ticwatch/subject2.csv": f"value,start\n70,{E}000\n"},
    )
    assert collect_sorted_tuples(
        normalize_ticwatch(spark, root, str(tmp_path)).select("hr_ticwatch")
    ) == [(61,), (70,)]
    assert sorted(opened) == ["subject1.csv", "subject2.csv", "subject2.csv"]


def test_jobs_without_output_dir_share_one_manifest_per_tree(
    spark, tmp_path, opened, monkeypatch
):
    def read_heart_rates(root):
        return collect_sorted_tuples(
            open_study(spark, root)["ticwatch_rows"].select("hr")
        )

    files = [
        {f"{VISIT_FOLDER}/Ticwatch/subject.csv": f"start,value\n{E}000,{heart_rate}\n"}
        for heart_rate in (61, 62, 100)
    ]
    root = write_tree(tmp_path / "tree", files[0])
    other_root = write_tree(tmp_path / "other", files[1])
    monkeypatch.delattr(headed_csv, "take_inventory")
    with scoped_settings(spark, {MANIFESTS_SETTING: tmp_path / "manifests"}):
        assert [
            read_heart_rates(tree) for tree in (root, other_root, f"{root}/", root)
        ] == [[(61,)], [(62,)], [(61,)], [(61,)]]
        assert (
            len(opened) == 2 and TreeManifest.shared(spark, root).releases.count() == 2
        )
        assert (
            read_heart_rates(write_tree(tmp_path / "tree", files[2])) == [(100,)]
            and len(opened) == 3
        )
