"""Streaming jobs for heart-rate data."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import applewatch, ecg, fitbit, ticwatch
from somnigrid.functions.clocks import HOUR, SECOND, floor_to_bucket, timestamp
from somnigrid.functions.expressions import exprs
from somnigrid.functions.measures import is_valid_bpm, valid_bpm
from somnigrid.operators.blocks import lag_expr
from somnigrid.operators.stack import union_by_name
from somnigrid.operators.time_joins import band_join
from somnigrid.plans.protocol import PhaseMatchMode, Protocol, extract_wrist_times
from somnigrid.session import run_concurrently
from somnigrid.sinks.history import CELL_KEYS, PartialResultStore
from somnigrid.streaming.live_job import LiveCells, LiveRuns
from somnigrid.streaming.replay import replay


class FusedHeartRates(LiveCells):
    """Per-second median heart rates from three devices, one column each, updated as that device's data arrives."""

    tables = ("ticwatch_rows", "fitbit_rows", "ecg_rows")
    keys = ("ts", "subject_id")

    _COLUMNS = ("hr_ticwatch", "hr_fitbit", "hr_biosignalsplux")

    def readings(
        self, watch: DataFrame, tracker: DataFrame, reference_ecg: DataFrame
    ) -> DataFrame:
        device_samples = (
            ticwatch.samples(watch),
            fitbit.samples(tracker),
            ecg.samples(reference_ecg),
        )
        return union_by_name(
            samples.selectExpr(
                "subject_id",
                f"{floor_to_bucket(SECOND)} AS t",
                f"{valid_bpm('hr')} AS {column}",
            )
            for column, samples in zip(self._COLUMNS, device_samples)
        )

    def derive(self, readings: DataFrame) -> DataFrame:
        median_exprs = (
            f"percentile({column}, 0.5, copies) AS {column}" for column in self._COLUMNS
        )
        return readings.groupBy(*exprs("subject_id", f"{timestamp()} AS ts")).agg(
            *exprs(*median_exprs)
        )


class HighHeartRateAlerts(LiveRuns):
    """One alert per episode of sustained high heart rate. Late-arriving rows may extend, split or retract an alert."""

    tables = ("applewatch_rows",)
    measures = {"second_count": ("sum", "1"), "peak_bpm": ("max", "bpm")}
    continues = f"is_high AND {lag_expr('is_high', CELL_KEYS)}"
    ignores_repeats = True

    high_bpm = 140
    longest_step = 30 * SECOND
    shortest_episode = 60 * SECOND

    @property
    def keep(self) -> str:
        """SQL predicate that selects the runs that qualify as alerts."""
        return f"peak_bpm >= {self.high_bpm} AND last_t - first_t >= {self.shortest_episode}"

    def readings(self, raw_df: DataFrame) -> DataFrame:
        return (
            applewatch.samples(raw_df)
            .filter(is_valid_bpm("hr"))
            .selectExpr("subject_id", "t", "hr AS bpm")
        )

    def condense(self, readings: DataFrame) -> DataFrame:
        return self.points(self.with_cells(readings)).drop("is_high")

    def points(self, readings: DataFrame) -> DataFrame:
        agg_exprs = exprs("max(bpm) AS bpm", f"max(bpm) >= {self.high_bpm} AS is_high")
        return readings.groupBy("t", *CELL_KEYS).agg(*agg_exprs)


class PhaseHeartRate(LiveCells):
    """Mean tracker heart rate in the rest and sleep phases, recomputed when a late wristband row shifts their start.

    Each micro-batch looks up its subjects' start times (``t0``), then reads only the hourly cells of tracker readings
    that overlap the phases.
    """

    tables = ("empatica_acc", "fitbit_rows")
    keys = ("subject_id", "phase")
    cell_width = HOUR

    protocol = Protocol()

    @cached_property
    def _starts(self) -> PartialResultStore:
        """Store of start times. They are all in cell 0, so many buckets are needed to separate the subjects."""
        return PartialResultStore(
            self.spark, f"{self.folder}/starts", self.cell_width, buckets=1 << 16
        )

    def readings(self, wristband: DataFrame, tracker: DataFrame) -> DataFrame:
        heart_rates = (
            fitbit.samples(tracker)
            .filter(is_valid_bpm("hr"))
            .select("subject_id", "t", "hr")
        )
        return union_by_name([heart_rates, extract_wrist_times(wristband)])

    def condense(self, readings: DataFrame) -> DataFrame:
        """Pre-aggregate to one row per tracker second, plus a row with a null ``t`` for the wristband start time."""
        return (
            readings.groupBy("subject_id", "t")
            .agg(
                *exprs("min(wrist_t) AS t0", "count(hr) AS copies", "sum(hr) AS total")
            )
            .selectExpr("*", f"coalesce(t div {self.cell_width}, 0) AS cell")
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        heart_rates = batch_df.filter("t IS NOT NULL")
        candidate_starts = batch_df.filter("t IS NULL").selectExpr(
            "*", f"{batch_id}L AS since"
        )
        starts = self._starts.completing(
            candidate_starts, batch_id, batch_df.selectExpr("subject_id", "0L AS cell")
        )
        agg_exprs = exprs("min_by(struct(*), struct(t0, since)) AS row")
        earliest_starts = starts.groupBy("subject_id").agg(*agg_exprs).select("row.*")
        updates = self.derive(
            union_by_name(
                [
                    earliest_starts,
                    self.history.completing(
                        heart_rates, batch_id, self._phase_cells(earliest_starts)
                    ),
                ]
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.history.append(heart_rates, batch_id),
            lambda: self._starts.append(
                earliest_starts.filter(f"since = {batch_id}"), batch_id
            ),
            lambda: self.table.upsert(updates, batch_id),
        )

    def _phase_cells(self, starts: DataFrame) -> DataFrame:
        anchors = starts.selectExpr(
            "subject_id",
            "t0",
            "bigint(NULL) AS strap_first",
            "bigint(NULL) AS strap_last",
        )
        cells_expr = f"explode(sequence(lo div {self.cell_width}, hi div {self.cell_width})) AS cell"
        return self.protocol.bounds(anchors).selectExpr("*", cells_expr)

    def derive(self, readings: DataFrame) -> DataFrame:
        phase_filter = (
            f"FILTER (WHERE {PhaseMatchMode.ABSOLUTE.inside('t', 'lo', 'hi')})"
        )
        return (
            self._phase_cells(readings.filter("t IS NULL"))
            .join(readings.filter("t IS NOT NULL"), CELL_KEYS, "left")
            .groupBy("subject_id", "phase", "lo", "hi")
            .agg(
                *exprs(
                    f"sum(copies) {phase_filter} AS n",
                    f"sum(total) {phase_filter} AS total",
                )
            )
            .selectExpr(
                *self.keys,
                f"{timestamp('lo')} AS lo",
                f"{timestamp('hi')} AS hi",
                "coalesce(n, 0) AS reading_count",
                "total / n AS mean_bpm",
            )
        )


class WatchReferencePairs(LiveCells):
    """Band join of distinct watch readings to distinct ECG readings close in time, regardless of arrival order."""

    tables = ("ticwatch_rows", "ecg_rows")
    keys = ("watch_ts", "subject_id", "ecg_ts", "watch_bpm", "ecg_bpm")

    reach = 5 * SECOND

    def readings(self, watch: DataFrame, reference_ecg: DataFrame) -> DataFrame:
        return union_by_name(
            samples.filter(is_valid_bpm("hr")).selectExpr(
                "subject_id", "t", "hr", f"{is_watch} AS is_watch"
            )
            for is_watch, samples in (
                (True, ticwatch.samples(watch)),
                (False, ecg.samples(reference_ecg)),
            )
        )

    def condense(self, readings: DataFrame) -> DataFrame:
        """Replicate ECG readings to every cell within ``reach``, since a pair belongs to its watch reading's cell."""
        first_cell, last_cell = (
            f"(t {sign} IF(is_watch, 0, {self.reach})) div {self.cell_width}"
            for sign in "-+"
        )
        return readings.distinct().selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell"
        )

    def derive(self, readings: DataFrame) -> DataFrame:
        watch_rates, ecg_rates = (
            readings.filter(predicate)
            .selectExpr(*CELL_KEYS, "t", f"hr AS {column}")
            .distinct()
            for predicate, column in (
                ("is_watch", "watch_bpm"),
                ("NOT is_watch", "ecg_bpm"),
            )
        )
        return band_join(watch_rates, ecg_rates, CELL_KEYS, self.reach).selectExpr(
            "subject_id",
            f"{timestamp()} AS watch_ts",
            f"{timestamp('other_t')} AS ecg_ts",
            "watch_bpm",
            "ecg_bpm",
            "watch_bpm - ecg_bpm AS error_bpm",
        )


def stream_fused_heart_rates(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay a study through ``FusedHeartRates`` and return per-second watch, tracker and ECG heart rates."""
    return replay(FusedHeartRates(spark, output_dir), study_dir)


def stream_high_heart_rate_alerts(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay a study through ``HighHeartRateAlerts`` and return the final set of alerts."""
    return replay(HighHeartRateAlerts(spark, output_dir), study_dir)


def stream_phase_heart_rate(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay a study through ``PhaseHeartRate`` and return the mean tracker heart rate during rest and sleep."""
    return replay(PhaseHeartRate(spark, output_dir), study_dir)


def stream_watch_reference_pairs(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay a study through ``WatchReferencePairs`` and return the watch's error against each nearby ECG reading."""
    return replay(WatchReferencePairs(spark, output_dir), study_dir)
