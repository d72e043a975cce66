"""Heart-rate audits for out-of-range values, recording gaps, stuck sensors and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.clocks import SECOND, timestamp
from somnigrid.functions.expressions import evaluated_once, exprs, strings
from somnigrid.functions.measures import (
    MAX_BPM,
    MIN_BPM,
    is_valid_bpm,
    median_of_sorted,
)
from somnigrid.heart_rate.seconds import (
    SOURCES,
    WATCHES,
    readings,
    seconds,
    get_valid_readings,
)
from somnigrid.operators.blocks import (
    BLOCK_ID_EXPR,
    between,
    over_preceding_blocks,
    lag_expr,
    with_bounded_window_columns,
    with_lag,
)
from somnigrid.operators.runs import summarize_runs
from somnigrid.plans.protocol import (
    INNER_SECONDS_EXPR,
    Protocol,
    build_anchors_from_study,
)
from somnigrid.plans.visits import VISIT_GAP
from somnigrid.sources.schemas import DEVICE_TABLES
from somnigrid.sources.study import open_study

_SERIES_KEYS = ["subject_id", "source"]


def heart_rate_mask_audit(spark: SparkSession, study_dir: str) -> DataFrame:
    """Count records per subject and source by range mask outcome: missing, too low, too high or valid."""
    return (
        readings(open_study(spark, study_dir))
        .groupBy(*_SERIES_KEYS)
        .agg(
            *exprs(
                "count(*) AS record_count",
                "count_if(bpm IS NULL) AS missing_count",
                f"count_if(bpm < {MIN_BPM}) AS low_count",
                f"count_if(bpm > {MAX_BPM}) AS high_count",
                f"count_if({is_valid_bpm('bpm')}) AS valid_count",
            )
        )
    )


def recording_gaps(
    spark: SparkSession, study_dir: str, longer_than_seconds: int = 120
) -> DataFrame:
    """Find gaps of more than ``longer_than_seconds`` between a source's valid readings.

    No such gap fits inside a bucket of that width, so only each bucket's first and last timestamps are shuffled.
    """
    buckets_df = (
        get_valid_readings(open_study(spark, study_dir))
        .selectExpr("*", f"t div {longer_than_seconds * SECOND} AS bucket")
        .groupBy("bucket", *_SERIES_KEYS)
        .agg(*exprs("min(t) AS t", "max(t) AS last_t"))
    )
    return (
        with_lag(buckets_df, _SERIES_KEYS, "last_t", "before")
        .filter(f"t - before > {longer_than_seconds * SECOND}")
        .selectExpr(
            *_SERIES_KEYS,
            f"{timestamp('before')} AS last_before",
            f"{timestamp()} AS first_after",
            f"(t - before) div {SECOND} AS gap_seconds",
            f"t - before > {VISIT_GAP} AS between_visits",
        )
    )


def phase_coverage(
    spark: SparkSession, study_dir: str, protocol: Protocol = Protocol()
) -> DataFrame:
    """Compute the coverage and longest gap per subject, phase and source, including sources with no data."""
    study = open_study(spark, study_dir)
    keys = ["subject_id", "phase", "source"]
    anchors = build_anchors_from_study(study)
    covered_df = (
        protocol.assign(get_valid_readings(study), anchors)
        .selectExpr(*keys, "t", "true AS is_covered")
        .distinct()
    )
    # Add the phase bounds as sentinel rows, so leading and trailing gaps are measured and every source gets a row.
    bounds_df = (
        protocol.bounds(anchors.table)
        .selectExpr("*", f"explode(array({strings(SOURCES)})) AS source")
        .selectExpr(*keys, "explode(array(lo, hi)) AS t", "false AS is_covered")
    )
    hourly_df = (
        covered_df.unionByName(bounds_df)
        .selectExpr("*", f"{BLOCK_ID_EXPR} AS block")
        .selectExpr("*", f"t - {lag_expr('t', keys)} AS step")
        .groupBy("block", *keys)
        .agg(
            *exprs(
                "count_if(is_covered) AS n",
                "min(t) AS first_t",
                "max(t) AS last_t",
                "max(step) AS step",
            )
        )
    )
    return (
        hourly_df.selectExpr(
            "*",
            f"first_t - max(last_t) {over_preceding_blocks(keys)} AS step_into_hour",
        )
        .groupBy(*keys)
        .agg(
            *exprs(
                "min(first_t) AS lo",
                "max(last_t) AS hi",
                "sum(n) AS n",
                "max(greatest(step, step_into_hour)) AS step",
            )
        )
        .selectExpr(
            *keys,
            f"{INNER_SECONDS_EXPR} AS inner_seconds",
            "n AS covered_seconds",
            f"try_divide(n, {INNER_SECONDS_EXPR}) AS coverage",
            f"greatest(step div {SECOND} - 1, 0) AS longest_gap_s",
        )
    )


def stuck_sensor_runs(
    spark: SparkSession,
    study_dir: str,
    min_rows: int = 15,
    min_span_seconds: int = 120,
    max_gap_seconds: int = 120,
) -> DataFrame:
    """Find runs in which a watch reported a constant heart rate, a fault that the range mask does not catch."""
    study = open_study(spark, study_dir)
    runs_df = summarize_runs(
        seconds(study, WATCHES),
        _SERIES_KEYS,
        max_gap_seconds * SECOND,
        {"second_count": ("sum", "1"), "bpm": ("min", "bpm")},
        continues=f"bpm = {lag_expr('bpm', _SERIES_KEYS)}",
        keep=f"second_count >= {min_rows} AND last_t - first_t >= {min_span_seconds * SECOND}",
        row_count=sum(
            study[table].count() for watch in WATCHES for table in DEVICE_TABLES[watch]
        ),
    )
    return runs_df.selectExpr(
        *_SERIES_KEYS,
        f"{timestamp('first_t')} AS first_ts",
        f"{timestamp('last_t')} AS last_ts",
        "second_count",
        "bpm",
    )


def heart_rate_spikes(
    spark: SparkSession,
    study_dir: str,
    reach_seconds: int = 60,
    min_neighbours: int = 5,
    jump_bpm: float = 25,
) -> DataFrame:
    """Find in-range watch heart rates that deviate from the centred rolling median by more than ``jump_bpm``."""
    half_window = reach_seconds * SECOND
    window_expr = f"collect_list(bpm) {between(_SERIES_KEYS, -half_window, half_window)} AS around"
    windowed_df = (
        with_bounded_window_columns(
            seconds(open_study(spark, study_dir), WATCHES),
            [window_expr],
            half_window,
            half_window,
        )
        .filter(f"size(around) >= {min_neighbours}")
        .selectExpr(*_SERIES_KEYS, "t", "bpm", "sort_array(around) AS ranked")
    )
    return (
        evaluated_once(windowed_df, "ranked")
        .selectExpr(
            *_SERIES_KEYS,
            f"{timestamp()} AS ts",
            "bpm",
            f"{median_of_sorted('ranked')} AS local_median",
            "bigint(size(ranked)) AS neighbour_count",
        )
        .filter(f"abs(bpm - local_median) > {jump_bpm}")
    )
