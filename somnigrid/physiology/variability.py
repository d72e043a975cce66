"""Heart-rate variability from the wristband's beat intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import empatica
from somnigrid.functions.clocks import HOUR, MINUTE, SECOND, floor_to_bucket, timestamp
from somnigrid.functions.expressions import exprs
from somnigrid.operators.blocks import lag_expr
from somnigrid.operators.runs import with_run_start
from somnigrid.sources.study import Study, open_study

# Intervals of 0.3 to 1.5 s correspond to the valid heart-rate range.
_VALID_INTERVAL_CONDITION = "reading BETWEEN 0.3D AND 1.5D"
# Two beats are successive if the time between them matches the later beat's interval within this many seconds.
_SUCCESSIVE_BEAT_TOLERANCE_S = "0.05D"

# The spectrum is evaluated at k cycles per 200 s. The LF band starts at 0.04 Hz; the HF band spans 0.15 to 0.4 Hz.
_BASE_PERIOD_S = 200
_LOW_BAND_FROM = 8
_HIGH_BAND_FROM = 30
_HIGH_BAND_TO = 80
_EPSILON = "1e-12"

_SUBJECT_KEYS = ["subject_id"]


def get_beat_intervals(study: Study) -> DataFrame:
    """Return one valid inter-beat interval, in seconds, per subject and time."""
    return empatica.get_channel_series(
        study["empatica_channels"], "Ibi", _VALID_INTERVAL_CONDITION
    )


def heart_rate_variability(
    spark: SparkSession, study_dir: str, minutes: int = 5, min_beats: int = 30
) -> DataFrame:
    """Compute mean interval, SDNN, RMSSD and pNN50 per bucket. Beat pairs that span a dropout are excluded."""
    is_successive = f"abs((t - {lag_expr('t', _SUBJECT_KEYS)}) / {SECOND} - reading) <= {_SUCCESSIVE_BEAT_TOLERANCE_S}"
    return (
        get_beat_intervals(open_study(spark, study_dir))
        .selectExpr("*", f"{floor_to_bucket(minutes * MINUTE)} AS block")
        .selectExpr(
            "*",
            f"IF({is_successive}, 1000 * (reading - {lag_expr('reading', _SUBJECT_KEYS)}), NULL) AS change_ms",
        )
        .groupBy("block", "subject_id")
        .agg(
            *exprs(
                "count(*) AS beat_count",
                "1000 * avg(reading) AS mean_ibi_ms",
                "1000 * stddev_samp(reading) AS sdnn_ms",
                "count(change_ms) AS pair_count",
                "sqrt(avg(change_ms * change_ms)) AS rmssd_ms",
                "avg(int(abs(change_ms) > 50)) AS pnn50",
            )
        )
        .filter(f"beat_count >= {min_beats}")
        .selectExpr(
            "subject_id",
            f"{timestamp('block')} AS bucket_ts",
            "* EXCEPT (subject_id, block)",
        )
    )


def lomb_scargle(series_df: DataFrame) -> DataFrame:
    """Compute the classical Lomb-Scargle ``power`` of each run's mean-centred readings at every frequency ``k``.

    The periodogram is a function of seven sums, so it is a standard aggregation and supports runs of any length.
    """
    period = _BASE_PERIOD_S * SECOND
    sums_df = (
        series_df.selectExpr(
            "*", f"explode(sequence({_LOW_BAND_FROM}, {_HIGH_BAND_TO})) AS k"
        )
        .selectExpr(
            "*", f"2 * pi() * ((t - run_start) * k % {period}) / {period} AS angle"
        )
        .selectExpr("*", "cos(angle) AS c", "sin(angle) AS s")
        .groupBy("run_start", "subject_id", "k")
        .agg(
            *exprs(
                "count(*) AS n",
                "max(t) AS last_t",
                "min(reading) < max(reading) AS varies",
                "sum(reading * c) - avg(reading) * sum(c) AS with_cos",
                "sum(reading * s) - avg(reading) * sum(s) AS with_sin",
                "atan2(sum(2 * s * c), sum(c * c - s * s)) / 2 AS shift",
                "hypot(sum(2 * s * c), sum(c * c - s * s)) AS imbalance",
            )
        )
    )
    in_phase_expr = (
        "pow(with_cos * cos(shift) + with_sin * sin(shift), 2) / (n + imbalance)"
    )
    quadrature_expr = (
        "pow(with_sin * cos(shift) - with_cos * sin(shift), 2) / (n - imbalance)"
    )
    return sums_df.selectExpr(
        "*",
        f"{in_phase_expr} + IF(n - imbalance > n * {_EPSILON}, {quadrature_expr}, 0) AS power",
    )


def _drop_short_runs(runs_df: DataFrame, max_gap: int, min_span: int) -> DataFrame:
    """Drop runs that are provably short within an hourly partition, before beats are exploded by frequency."""
    last_t_expr = (
        f"max(t) OVER (PARTITION BY t div {HOUR}, run_start, subject_id) AS last_t"
    )
    may_cross_hour = f"(last_t + {max_gap}) div {HOUR} > t div {HOUR}"
    return (
        runs_df.selectExpr("*", last_t_expr)
        .filter(f"last_t - run_start >= {min_span} OR {may_cross_hour}")
        .drop("last_t")
    )


def variability_spectrum(
    spark: SparkSession,
    study_dir: str,
    max_gap_seconds: int = 5,
    min_span_seconds: int = 120,
) -> DataFrame:
    """Compute the LF/HF power ratio and estimated respiratory rate for each run of at least ``min_span_seconds``."""
    runs_df = with_run_start(
        get_beat_intervals(open_study(spark, study_dir)),
        _SUBJECT_KEYS,
        max_gap_seconds * SECOND,
    )
    is_high_band = f"k >= {_HIGH_BAND_FROM}"
    return (
        lomb_scargle(
            _drop_short_runs(
                runs_df, max_gap_seconds * SECOND, min_span_seconds * SECOND
            )
        )
        .filter(f"varies AND last_t - run_start >= {min_span_seconds * SECOND}")
        .groupBy("run_start", "subject_id", "last_t", "n")
        .agg(
            *exprs(
                f"try_divide(sum(IF({is_high_band}, 0, power)), sum(IF({is_high_band}, power, 0))) AS lf_hf_ratio",
                f"max_by(k, struct({is_high_band}, power, -k)) AS strongest",
            )
        )
        .selectExpr(
            "subject_id",
            f"{timestamp('run_start')} AS first_ts",
            f"{timestamp('last_t')} AS last_ts",
            "n AS beat_count",
            "lf_hf_ratio",
            f"60 * strongest / {_BASE_PERIOD_S} AS breaths_per_minute",
        )
    )
