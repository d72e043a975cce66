"""Count records dropped for invalid timestamps as part of a job's existing pass over the data."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession

from somnigrid.functions.clocks import DropObserver
from somnigrid.functions.expressions import exprs
from somnigrid.sources.schemas import InvalidStudyError

STRICT_SETTING = "spark.somnigrid.failOnMalformedTime"

# Reasons a timestamp can be rejected. The first two mean that text is present but is not a valid time.
_MALFORMED_REASONS = ("malformed", "no_such_time")
_DROP_REASONS = (*_MALFORMED_REASONS, "missing", "out_of_range")
_COUNT_EXPRS = (
    "sum(record_count) AS records",
    *(
        f"sum(IF(dropped_for = '{reason}', record_count, 0)) AS {reason}"
        for reason in _DROP_REASONS
    ),
)

_LOG = logging.getLogger(__name__)


class MalformedTimeError(InvalidStudyError):
    """Raised when a timestamp is malformed and the session has strict mode enabled."""


def _get_observed_counts(observation: Observation, df: DataFrame) -> dict[str, int]:
    """Return the non-zero counts, rescanning ``df`` only if the observation has none.

    Spark discards a plan step that produces no rows, along with its metrics.
    """
    try:
        counts = observation.get
    except Py4JJavaError:
        counts = {}
    if not counts.get("records"):
        counts = df.selectExpr(*_COUNT_EXPRS).first().asDict()
    return {name: count for name, count in counts.items() if count}


class DroppedRowMetrics:
    """Tracks, per raw table, how many ``records`` a job read and how many it dropped for each reason."""

    def __init__(self, spark: SparkSession) -> None:
        self._is_strict = spark.conf.get(STRICT_SETTING, "false").lower() == "true"
        self._watched: dict[str, tuple[Observation, DataFrame]] = {}

    def watch(self, table: str) -> DropObserver:
        """Return an observer for the query that reads ``table``. Run the query before calling ``report`` on it."""

        def observe_drops(
            df: DataFrame, reason: str, record_count: str = "1"
        ) -> DataFrame:
            tagged = df.selectExpr(
                "*", f"{reason} AS dropped_for", f"{record_count} AS record_count"
            )
            self._watched[table] = (observation := Observation()), tagged
            return tagged.observe(observation, *exprs(*_COUNT_EXPRS)).drop(
                "dropped_for", "record_count"
            )

        return observe_drops

    def report(self, tables: Iterable[str] | None = None) -> dict[str, dict[str, int]]:
        """Log and return the non-zero counts observed since the last report, for ``tables`` or all by default."""
        tables = sorted(self._watched) if tables is None else tables
        report = {
            table: _get_observed_counts(*self._watched.pop(table))
            for table in tables
            if table in self._watched
        }
        for table, counts in report.items():
            _LOG.info("%s: %s", table, counts)
            if self._is_strict and (
                malformed_count := sum(
                    counts.get(reason, 0) for reason in _MALFORMED_REASONS
                )
            ):
                raise MalformedTimeError(
                    f"{malformed_count} of {counts['records']} records of {table} have a malformed time"
                )
        return report
