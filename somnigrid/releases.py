"""Versioned dataset releases with atomic commits and snapshot isolation.

Each run writes only to its own new folders, ``<part>/stored_run=<name>/``. It then commits by atomically creating a
small manifest, ``releases/<number>.json``, that lists the active runs. The highest number is the current release.
A failed run therefore has no visible effect, and readers keep the release they opened even if new ones are published.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from somnigrid.sources.folders import read_stored_table
from somnigrid.storage import (
    count_glob_matches,
    exists,
    list_matching_paths,
    read_text,
    write_text,
)

RUN_COLUMN = "stored_run"


@dataclass(frozen=True)
class Release:
    """Release manifest: the ``runs`` that make up each part of a dataset, plus publisher metadata in ``details``."""

    number: int
    runs: dict[str, list[str]]
    details: dict[str, Any]


EMPTY_RELEASE = Release(0, {}, {})


def generate_run_id() -> str:
    """Return a unique run ID."""
    return uuid.uuid4().hex


class ReleaseLog:
    """Commit log of releases for the dataset stored in one folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def count(self) -> int:
        """Return the current release number, or 0 if nothing has been published."""
        return count_glob_matches(self._spark, f"{self._path}/releases/*.json")

    def get(self, number: int | None = None) -> Release:
        """Return the release with the given number, defaulting to the current release."""
        count = self.count()
        if number is not None and not 1 <= number <= count:
            raise LookupError(f"{self._path} has no release {number}")
        return (
            Release(**json.loads(read_text(self._spark, self._file(number or count))))
            if count
            else EMPTY_RELEASE
        )

    def publish(self, build_next_release: Callable[[Release], Release]) -> Release:
        """Commit ``build_next_release(current)``, retrying on the new current release if another run commits first.

        Nothing is written if the callback returns the current release itself.
        """
        while True:
            release = build_next_release(current := self.get())
            if release is current:
                return current
            try:
                write_text(
                    self._spark, self._file(release.number), json.dumps(asdict(release))
                )
                return release
            except FileExistsError:
                if self.count() < release.number:
                    raise

    def restore(self, number: int) -> Release:
        """Republish an earlier release under a new number. No data is copied, and later releases stay readable."""
        target = self.get(number)
        for folder in (
            self.folder(part, run) for part, runs in target.runs.items() for run in runs
        ):
            if not exists(self._spark, folder):
                raise FileNotFoundError(
                    f"release {number} needs {folder}, which has been cleared"
                )
        details = target.details | {"restored_from": number}
        return self.publish(
            lambda current: Release(current.number + 1, target.runs, details)
        )

    def folder(self, part: str, run: str) -> str:
        """Return the output folder for the given part and run."""
        return f"{self._path}/{part}/{RUN_COLUMN}={run}"

    def read(
        self, part: str, runs: Sequence[str], schema: str | StructType
    ) -> DataFrame:
        """Read the rows that ``runs`` wrote to ``part``, including the ``stored_run`` partition column."""
        read_schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else StructType(list(schema))
        )
        partitions = [f"{RUN_COLUMN}={run}" for run in runs]
        return read_stored_table(
            self._spark,
            f"{self._path}/{part}",
            read_schema.add(RUN_COLUMN, "string"),
            partitions,
        )

    def unused_folders(self, releases_to_keep: int = 1) -> list[str]:
        """List folders of failed or unfinished runs and those referenced only by older releases. Deletes nothing."""
        count = self.count()
        retained = (
            self.get(number)
            for number in range(max(count - releases_to_keep, 0) + 1, count + 1)
        )
        used_suffixes = tuple(
            f"/{part}/{RUN_COLUMN}={run}"
            for release in retained
            for part, runs in release.runs.items()
            for run in runs
        )
        return [
            path
            for path in list_matching_paths(self._spark, self.folder("*", "*"))
            if not path.endswith(used_suffixes)
        ]

    def _file(self, number: int) -> str:
        return f"{self._path}/releases/{number:06}.json"
