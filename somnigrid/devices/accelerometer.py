"""Wristband accelerometer features: scaled axes, magnitude, and activity level per epoch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.activity import CUT_POINTS, code_to_label, level_code
from somnigrid.functions.clocks import EpochSeconds, DropObserver, timestamp, unwatched
from somnigrid.functions.expressions import double, exprs
from somnigrid.functions.measures import finite_or_null, norm
from somnigrid.operators.blocks import (
    BLOCK_DURATION,
    SKEWED_BLOCK_ROWS,
    BLOCK_ID_EXPR,
    over_preceding_blocks,
    block_window_spec,
    repartition_by_block,
    with_duplicate_counts,
)
from somnigrid.operators.lookup import LookupTable
from somnigrid.sources.schemas import FILE_KEYS
from somnigrid.sources.study import open_study
from somnigrid.storage import checkpoint_to_shared_storage

CLOCK = EpochSeconds("ts_machine")
COUNTS_PER_G = 128
AXES = ("ax", "ay", "az")
SIGNALS = {**{axis: axis for axis in AXES}, "vectora": norm(AXES)}
LEVEL_COLUMNS = tuple(f"level_{signal}" for signal in SIGNALS)

# Feature table columns, derived from the axes and level codes.
FEATURES = (
    *(f"{axis} AS {axis}_empatica" for axis in AXES),
    *(f"abs({axis}) AS {axis}_empatica_abs" for axis in AXES),
    f"{SIGNALS['vectora']} AS vectora_empatica",
    *(
        f"{code_to_label(f'level_{signal}')} AS pa_lvl_{signal}_empatica"
        for signal in SIGNALS
    ),
    *(f"level_{signal} AS pa_lvl_{signal}_empatica_encoded" for signal in SIGNALS),
)


@dataclass(frozen=True)
class EpochRule:
    """Settings for deriving activity levels from samples.

    An epoch is ``hz * seconds`` consecutive samples from one file, regardless of time gaps; a partial final epoch
    is kept. Its activity count is ``gain`` times the sum of a signal's absolute values.
    """

    hz: int = 32
    seconds: int = 60
    gain: float = 1.0
    cut_points: tuple[float, ...] = CUT_POINTS

    @property
    def length(self) -> int:
        """Number of samples in a full epoch."""
        return self.hz * self.seconds


@dataclass(frozen=True)
class FileHourCounts:
    """Sample count ``n`` per file and ``block``, and whether any block is skewed by a stuck clock or duplicates."""

    counts: DataFrame
    is_crowded: bool

    @classmethod
    def of(
        cls, samples_df: DataFrame, crowded_above: int = SKEWED_BLOCK_ROWS
    ) -> FileHourCounts:
        """Compute the counts in a single column-pruned scan of the samples."""
        counts_df = checkpoint_to_shared_storage(
            samples_df.groupBy(*exprs(f"{BLOCK_ID_EXPR} AS block", *FILE_KEYS)).agg(
                *exprs("count(*) AS n")
            )
        )
        return cls(counts_df, not counts_df.filter(f"n > {crowded_above}").isEmpty())

    @cached_property
    def sample_count(self) -> int:
        """Total number of samples across all files."""
        return self.counts.selectExpr("coalesce(sum(n), 0)").first()[0]


def samples(
    raw_df: DataFrame, extras: Sequence[str] = (), watch: DropObserver = unwatched
) -> DataFrame:
    """Return rows with a valid timestamp, with axes scaled to g and missing values set to null."""
    scaled_axes = (
        f"{finite_or_null(axis)} / {COUNTS_PER_G} AS {axis}" for axis in AXES
    )
    return CLOCK.place(raw_df, watch).selectExpr(
        *FILE_KEYS, "ts_machine", "t", *scaled_axes, *extras
    )


def get_complete_samples(raw_df: DataFrame) -> DataFrame:
    """Return samples where all three axes are non-null, adding their ``magnitude``."""
    complete_df = samples(raw_df).filter(
        " AND ".join(f"{axis} IS NOT NULL" for axis in AXES)
    )
    return complete_df.selectExpr("*", f"{norm(AXES)} AS magnitude")


def aggregate_epochs(
    samples_df: DataFrame,
    rule: EpochRule = EpochRule(),
    hours: FileHourCounts | None = None,
) -> DataFrame:
    """Return one row per file and epoch, with ``count_<signal>`` and ``level_<signal>`` for the axes and magnitude.

    Each file's samples are sorted within hourly blocks, and row numbers are offset by the preceding blocks' counts.
    """
    order_by = ", ".join(["ts_machine", *(f"{axis} NULLS LAST" for axis in AXES)])
    offset_expr = (
        f"coalesce(sum(n) {over_preceding_blocks(FILE_KEYS)}, 0) AS rows_before"
    )
    running_count_expr = f"sum(copies) OVER ({block_window_spec(FILE_KEYS, order_by)} ROWS UNBOUNDED PRECEDING)"
    length = rule.length
    hours = hours or FileHourCounts.of(samples_df)
    weighted_df = with_duplicate_counts(
        samples_df.selectExpr("*", f"{BLOCK_ID_EXPR} AS block"), hours.is_crowded
    )
    return (
        repartition_by_block(weighted_df, FILE_KEYS, hours.sample_count)
        .join(
            hours.counts.selectExpr("block", *FILE_KEYS, offset_expr).hint("merge"),
            ["block", *FILE_KEYS],
            "left",
        )
        .selectExpr("*", f"rows_before + {running_count_expr} AS until")
        .selectExpr(
            "*",
            f"explode(sequence((until - copies) div {length}, (until - 1) div {length})) AS epoch_no",
        )
        .selectExpr(
            "*",
            f"least(until, (epoch_no + 1) * {length}) - greatest(until - copies, epoch_no * {length}) AS n",
        )
        .groupBy(*FILE_KEYS, "epoch_no")
        .agg(
            *exprs(
                "min(ts_machine) AS ts_machine",
                "min(t) AS first_t",
                "max(t) AS last_t",
                "sum(n) AS sample_count",
                *(
                    f"{double(rule.gain)} * sum(n * abs({value})) AS count_{name}"
                    for name, value in SIGNALS.items()
                ),
            )
        )
        .selectExpr(
            "*",
            *(
                f"{level_code(f'count_{name}', rule.cut_points)} AS level_{name}"
                for name in SIGNALS
            ),
        )
    )


def label_samples(
    raw_df: DataFrame,
    rule: EpochRule = EpochRule(),
    hours: FileHourCounts | None = None,
    extras: Sequence[str] = (),
) -> DataFrame:
    """Add each epoch's level codes to the samples at its first timestamp; all other samples get nulls.

    Each hour's labels are collected into one small map and joined on the partition key used to sort the samples,
    so both steps share a shuffle. With skewed data that would overload a single task, so a lookup join is used instead.
    """
    # Spark infers this filter only on the labels side, and reuses an exchange only if both sides have the same plan.
    samples_df = samples(raw_df, extras).filter(
        "subject_id IS NOT NULL AND source_file IS NOT NULL"
    )
    hours = hours or FileHourCounts.of(samples_df)
    join_keys = ["block", *FILE_KEYS]
    epochs_df = aggregate_epochs(samples_df.drop(*extras), rule, hours).selectExpr(
        "*", f"first_t div {BLOCK_DURATION} AS block"
    )
    labels_df = (
        repartition_by_block(
            epochs_df.repartition(*join_keys), FILE_KEYS, hours.sample_count
        )
        .groupBy("block", *FILE_KEYS, "ts_machine")
        .agg(*exprs(f"min_by(struct({', '.join(LEVEL_COLUMNS)}), epoch_no) AS levels"))
        .groupBy("block", *FILE_KEYS)
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(ts_machine, levels))) AS labels"
            )
        )
    )
    with_block_df = samples_df.selectExpr("*", f"{BLOCK_ID_EXPR} AS block")
    if hours.is_crowded:
        joined_df = LookupTable(labels_df, join_keys).join(with_block_df, "left")
    else:
        joined_df = repartition_by_block(
            with_block_df, FILE_KEYS, hours.sample_count
        ).join(labels_df.hint("merge"), join_keys, "left")
    labeled_df = joined_df.selectExpr(
        "* EXCEPT (block, labels)", "try_element_at(labels, ts_machine) AS levels"
    )
    return labeled_df.selectExpr("* EXCEPT (levels)", "levels.*")


def accelerometer_features(
    spark: SparkSession, study_dir: str, rule: EpochRule = EpochRule()
) -> DataFrame:
    """Return each sample's scaled axes, absolute values and magnitude, plus activity levels at each epoch start."""
    labeled_df = label_samples(open_study(spark, study_dir)["empatica_acc"], rule)
    return labeled_df.selectExpr(*FILE_KEYS, f"{timestamp()} AS ts", *FEATURES)


def activity_epochs(
    spark: SparkSession, study_dir: str, rule: EpochRule = EpochRule()
) -> DataFrame:
    """Return the activity count and level per file, epoch and signal, from which the sample labels are derived."""
    stack_args = ", ".join(f"'{name}', count_{name}, level_{name}" for name in SIGNALS)
    return (
        aggregate_epochs(samples(open_study(spark, study_dir)["empatica_acc"]), rule)
        .selectExpr(
            "*",
            f"stack({len(SIGNALS)}, {stack_args}) AS (signal_name, activity_count, level_code)",
        )
        .selectExpr(
            *FILE_KEYS,
            "epoch_no",
            "signal_name",
            f"{timestamp('first_t')} AS first_ts",
            f"{timestamp('last_t')} AS last_ts",
            "sample_count",
            "activity_count",
            f"{code_to_label('level_code')} AS level_name",
            "level_code",
        )
    )
