"""Lab protocol definition and per-subject phase boundaries.

The resting phase starts at the first wristband sample and is followed by a transition and the sleeping phase. The chest
strap is worn only during exercise, so its first and last valid heart rate readings bound the activity phase. These
three timestamps are a subject's anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import accelerometer, polar
from somnigrid.functions.clocks import (
    DAY,
    MINUTE,
    SECOND,
    UTC,
    floor_to_bucket,
    truncate_to_second,
    timestamp,
)
from somnigrid.functions.expressions import exprs
from somnigrid.functions.measures import finite_or_null, is_valid_bpm
from somnigrid.operators.lookup import LookupTable
from somnigrid.operators.stack import union_by_name
from somnigrid.sources.schemas import empty_table
from somnigrid.sources.study import Study, open_study

ALL_STATES = "all_states"


class PhaseMatchMode(Enum):
    """How timestamps are compared with phase bounds. Both bounds are always exclusive."""

    ABSOLUTE = "absolute"
    """Compare the full date and time."""

    TIME_OF_DAY = "time_of_day"
    """Compare the time of day only: the same hours on other days also match, and a phase spanning midnight is empty."""

    def inside(self, time_expr: str, lo: str, hi: str) -> str:
        """Return a SQL predicate that checks whether ``time_expr`` is strictly between the bounds."""
        if self is PhaseMatchMode.TIME_OF_DAY:
            time_expr, lo, hi = (
                f"pmod({value}, {DAY})" for value in (time_expr, lo, hi)
            )
        return f"({time_expr} > {lo} AND {time_expr} < {hi})"


@dataclass(frozen=True)
class Protocol:
    """Durations of the fixed-length protocol phases."""

    rest_minutes: int = 30
    transition_minutes: int = 5
    sleep_minutes: int = 90

    @property
    def total_minutes(self) -> int:
        """Minutes from the start of rest to the end of sleep."""
        return self.rest_minutes + self.transition_minutes + self.sleep_minutes

    @property
    def limits(self) -> dict[str, tuple[str, str]]:
        """Lower and upper bound of each phase, as SQL expressions over the anchor columns."""
        sleep_start_minutes = self.rest_minutes + self.transition_minutes
        return {
            "resting": ("t0", f"t0 + {self.rest_minutes * MINUTE}"),
            "sleeping": (
                f"t0 + {sleep_start_minutes * MINUTE}",
                f"t0 + {self.total_minutes * MINUTE}",
            ),
            "activity": ("strap_first", "strap_last"),
        }

    def bounds(self, anchors_df: DataFrame) -> DataFrame:
        """Return ``lo`` and ``hi`` for each anchor row and ``phase``, omitting phases whose signal is missing."""
        stack_args = ", ".join(
            f"'{phase}', {lo}, {hi}" for phase, (lo, hi) in self.limits.items()
        )
        return anchors_df.selectExpr(
            "* EXCEPT (t0, strap_first, strap_last)",
            f"stack({len(self.limits)}, {stack_args}) AS (phase, lo, hi)",
        ).filter("lo IS NOT NULL")

    def assign(
        self,
        rows: DataFrame,
        anchors: LookupTable,
        matching: PhaseMatchMode = PhaseMatchMode.ABSOLUTE,
        time_expr: str = "t",
        with_all_states: bool = False,
        sized_by: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Explode each row into one row per matching ``phase``. A row may match zero or more phases."""
        phase_exprs = [
            f"IF({matching.inside(time_expr, lo, hi)}, '{phase}', NULL)"
            for phase, (lo, hi) in self.limits.items()
        ]
        phase_exprs += [f"'{ALL_STATES}'"] if with_all_states else []
        return (
            anchors.join(rows, "left", sized_by)
            .selectExpr(
                f"explode(array({', '.join(phase_exprs)})) AS phase",
                "* EXCEPT (t0, strap_first, strap_last)",
            )
            .filter("phase IS NOT NULL")
        )


def extract_wrist_times(raw_acc_df: DataFrame, zone: str = UTC) -> DataFrame:
    """Return as ``wrist_t`` the seconds in which the wristband's first accelerometer axis is non-null."""
    second_expr = (
        floor_to_bucket(SECOND)
        if zone == UTC
        else truncate_to_second(timestamp("t", zone))
    )
    valid_df = accelerometer.samples(raw_acc_df).filter("ax IS NOT NULL")
    return valid_df.selectExpr(
        "subject_id", f"{second_expr} AS wrist_t", "bigint(NULL) AS strap_t"
    )


def extract_strap_times(polar_files_df: DataFrame) -> DataFrame:
    """Return as ``strap_t`` the seconds in which the chest strap has a valid heart rate."""
    return polar.get_valid_samples(polar_files_df).selectExpr(
        "subject_id", "bigint(NULL) AS wrist_t", "t AS strap_t"
    )


def build_anchors_from_times(*time_dfs: DataFrame) -> LookupTable:
    """Aggregate wristband and/or chest strap times into ``t0``, ``strap_first`` and ``strap_last`` per subject."""
    agg_exprs = exprs(
        "min(wrist_t) AS t0",
        "min(strap_t) AS strap_first",
        "max(strap_t) AS strap_last",
    )
    return LookupTable(
        union_by_name(time_dfs).groupBy("subject_id").agg(*agg_exprs), ["subject_id"]
    )


def _extract_signal_times(tables: Iterable[DataFrame]) -> list[DataFrame]:
    signals = {
        "ax_empatica": ("wrist_t", f"{finite_or_null('ax_empatica')} IS NOT NULL"),
        "hr_polarh10": ("strap_t", is_valid_bpm("hr_polarh10")),
    }
    return [
        df.filter(predicate).selectExpr(
            "subject_id", f"{truncate_to_second('ts')} AS {alias}"
        )
        for df in tables
        for column, (alias, predicate) in signals.items()
        if column in map(str.lower, df.columns)
    ]


def build_anchors_from_study(study: Study, zone: str = UTC) -> LookupTable:
    """Build the anchors from two narrow scans of the raw tables."""
    return build_anchors_from_times(
        extract_wrist_times(study["empatica_acc"], zone),
        extract_strap_times(study["polar_files"]),
    )


def build_anchors_from_tables(
    spark: SparkSession, tables: Iterable[DataFrame], *time_dfs: DataFrame
) -> LookupTable:
    """Build the anchors from ``time_dfs`` and any device tables or grids with ``ax_empatica`` or ``hr_polarh10``."""
    empty_df = empty_table(spark, "subject_id STRING, wrist_t BIGINT, strap_t BIGINT")
    return build_anchors_from_times(empty_df, *_extract_signal_times(tables), *time_dfs)


INNER_SECONDS_EXPR = f"greatest((hi - lo) div {SECOND} - 1, 0)"


def phase_bounds(
    spark: SparkSession, study_dir: str, protocol: Protocol = Protocol()
) -> DataFrame:
    """Return each subject's resting, sleeping and activity intervals, with the number of seconds strictly inside."""
    return protocol.bounds(
        build_anchors_from_study(open_study(spark, study_dir)).table
    ).selectExpr(
        "subject_id",
        "phase",
        f"{timestamp('lo')} AS lo",
        f"{timestamp('hi')} AS hi",
        f"{INNER_SECONDS_EXPR} AS inner_seconds",
    )
