"""Finalized per-second medians for consumers that cannot handle updates.

Spark's built-in watermark would silently drop late rows, and one outlier timestamp would advance it too far. These jobs
never measure the grace period in event time, so a bad timestamp cannot shorten it and an idle subject's windows still
close normally.
"""

from __future__ import annotations

import json
import time
import uuid
from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from somnigrid.devices import empatica
from somnigrid.functions.clocks import (
    MINUTE,
    SECOND,
    floor_to_bucket,
    truncate_to_second,
    timestamp,
)
from somnigrid.functions.expressions import exprs
from somnigrid.operators.stack import union_by_name
from somnigrid.sinks.history import CELL_KEYS, PartialResultStore
from somnigrid.sources.folders import read_stored_table
from somnigrid.sources.schemas import RAW_SCHEMAS, empty_table
from somnigrid.storage import exists, make_folder, list_matching_paths, write_text
from somnigrid.streaming.live_job import LiveJob
from somnigrid.streaming.replay import replay

_SAMPLE_COLUMNS = ("subject_id", "channel", "t", "reading")
_ROUTED_SCHEMA = "subject_id STRING, channel STRING, t BIGINT, reading DOUBLE, arrival BIGINT, row_count BIGINT, route STRING"
_TICK_SCHEMA = "silent_since DOUBLE, is_overdue BOOLEAN"


class LateRowRouter(LiveJob):
    """Finalizes each one-second window after a bounded grace period and routes late rows to a side table.

    Each step routes the rows of open windows and the new rows in a single write, which is overwritten on retry.
    Micro-batches use the even step numbers, reserving the odd ones for a flush after each batch.

    Spark only runs a micro-batch when a new file arrives. While the job runs continuously, a batch that leaves a window
    open therefore writes a tick: a small heartbeat file that the query reads alongside the inbox. If no rows have arrived
    for ``longest_silence`` seconds, the tick is marked overdue and its batch closes all windows. A retried batch reads
    the same tick, so the decision is deterministic.
    """

    reasons: tuple[str, ...] = ("late",)
    longest_silence = 60.0

    _keeps_running = False

    @abstractmethod
    def route(self, batch_df: DataFrame, step: int, is_flush: bool = False) -> None:
        """Run one routing step on newly arrived raw rows. A flush closes all open windows."""

    def start(
        self,
        inbox_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        make_folder(self.spark, f"{self.folder}/ticks")
        self._keeps_running = bool(every)
        self._tick_if_open(self._last_step(), time.time())
        return super().start(inbox_dir, every, files_per_batch, state_partitions)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        reader = self.spark.readStream.options(
            cleanSource="archive", sourceArchiveDir=f"{self.folder}/spent_ticks"
        )
        return union_by_name(
            [stream, reader.json(f"{self.folder}/ticks", _TICK_SCHEMA)]
        ).writeStream.foreachBatch(self._take_in)

    def flush(self) -> None:
        """Close all open windows as if their grace period had expired."""
        if (last_step := self._last_step()) % 2 == 0:
            self.route(
                empty_table(self.spark, RAW_SCHEMAS[self.tables[0]]),
                last_step + 1,
                is_flush=True,
            )

    def closed_seconds(self) -> DataFrame:
        """Return the median for each closed window and channel. These rows are final and never updated."""
        closed_df = self._routed().filter("route = 'closed'")
        return closed_df.selectExpr(
            "subject_id",
            "channel",
            f"{timestamp()} AS ts",
            "row_count",
            "reading AS median_value",
        )

    def diverted_rows(self) -> DataFrame:
        """Return the side table of rows excluded from the medians, with their ``copies``, ``arrival`` and ``reason``."""
        columns = (
            "subject_id",
            "channel",
            f"{timestamp()} AS ts",
            "reading",
            "row_count AS copies",
            "arrival",
        )
        routed_df = self._routed()
        return routed_df.filter(routed_df["route"].isin(*self.reasons)).selectExpr(
            *columns, "route AS reason"
        )

    def result(self) -> DataFrame:
        """Return the final median, its row count and the diverted row counts per subject, channel and second."""
        second_expr = f"{timestamp(truncate_to_second('ts'))} AS ts"
        diverted_df = self.diverted_rows().selectExpr(
            "subject_id", "channel", second_expr, "copies", "reason"
        )
        count_exprs = (
            f"sum(IF(reason = '{reason}', copies, 0)) AS {reason}_count"
            for reason in self.reasons
        )
        return (
            union_by_name([self.closed_seconds(), diverted_df])
            .groupBy("subject_id", "channel", "ts")
            .agg(
                *exprs(
                    "coalesce(max(row_count), 0) AS row_count",
                    "max(median_value) AS median_value",
                    *count_exprs,
                )
            )
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Data rows that arrive with a tick reset the idle timer."""
        idle_exprs = (
            "IF(count(*) = count(silent_since), max(silent_since), NULL)",
            "bool_and(is_overdue IS TRUE)",
        )
        idle_since, is_overdue = batch_df.selectExpr(*idle_exprs).first()
        data_df = batch_df.filter("silent_since IS NULL").drop(
            "silent_since", "is_overdue"
        )
        self.route(data_df, 2 * batch_id, is_flush=bool(is_overdue))
        self._tick_if_open(2 * batch_id, idle_since or time.time())

    def _tick_if_open(self, step: int, idle_since: float) -> None:
        if self._keeps_running and exists(
            self.spark, f"{self.folder}/routed/step={step}/route=open"
        ):
            tick = {
                "silent_since": idle_since,
                "is_overdue": time.time() - idle_since >= self.longest_silence,
            }
            write_text(
                self.spark,
                f"{self.folder}/ticks/{uuid.uuid4().hex}.json",
                json.dumps(tick),
            )

    def _last_step(self) -> int:
        """Return the last completed step. Before the first batch, default to a flush step, as no windows are open."""
        success_paths = list_matching_paths(
            self.spark, f"{self.folder}/routed/step=*/_SUCCESS"
        )
        return max(
            (int(path.split("/")[-2].removeprefix("step=")) for path in success_paths),
            default=1,
        )

    def _before(self, step: int) -> DataFrame:
        """Read the output of the previous step, whether it was a batch or a flush."""
        has_adjacent_step = exists(
            self.spark, f"{self.folder}/routed/step={step - 1}/_SUCCESS"
        )
        return self._routed(step - 1 if has_adjacent_step else step - 2)

    def _store(self, routed_df: DataFrame, step: int) -> None:
        """Write a step's rows partitioned by ``route``, aggregating closed windows to their medians."""
        median_expr = (
            f"percentile({empatica.MASKED_READING}, 0.5, row_count) AS reading"
        )
        closed_df = (
            routed_df.filter("route = 'closed'")
            .groupBy(
                *exprs(
                    f"{floor_to_bucket(SECOND)} AS t", "subject_id", "channel", "route"
                )
            )
            .agg(*exprs(median_expr, "sum(row_count) AS row_count"))
        )
        writer = union_by_name(
            [routed_df.filter("route != 'closed'"), closed_df]
        ).write.partitionBy("route")
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{self.folder}/routed/step={step}", mode="overwrite"
        )

    def _routed(self, step: int | None = None) -> DataFrame:
        partition_suffix = "" if step is None else f"/step={step}"
        return read_stored_table(
            self.spark, f"{self.folder}/routed{partition_suffix}", _ROUTED_SCHEMA
        ).drop("step")


class UploadRouter(LateRowRouter):
    """Routes exported rows, which have no arrival time. A window closes ``wait`` batches after its first row.

    A row's ``arrival`` is its batch ID. A window closes for all of a subject's channels at once. The history stores one
    bit per closed second, and a batch reads only the minutes it affects.
    """

    tables = ("empatica_channels",)

    wait = 1

    @cached_property
    def history(self) -> PartialResultStore:
        """Bitmasks of the ``seconds`` closed by each step, per subject and minute."""
        return PartialResultStore(
            self.spark, f"{self.folder}/history", MINUTE, ignores_repeats=True
        )

    def in_deliveries(self, df: DataFrame, num_deliveries: int) -> DataFrame:
        """Assign whole files to deliveries by path hash, independent of event time."""
        return df.selectExpr(
            "*",
            f"int(conv(left(md5(source_file), 4), 16, 10)) % {num_deliveries} AS delivery",
        )

    def route(self, batch_df: DataFrame, step: int, is_flush: bool = False) -> None:
        counts_df = (
            empatica.samples(batch_df)
            .groupBy(*_SAMPLE_COLUMNS)
            .agg(*exprs("count(*) AS row_count"))
        )
        new_df = counts_df.selectExpr("*", f"{step // 2}L AS arrival", "'new' AS route")
        pending_df = union_by_name(
            [self._before(step).filter("route = 'open'"), new_df]
        ).selectExpr(
            "*",
            f"t div {MINUTE} AS cell",
            f"shiftleft(1L, int(t div {SECOND} % 60)) AS own_bit",
        )
        pending_df.persist()
        try:
            self._close_due_seconds(
                pending_df,
                step,
                "true" if is_flush else f"arrival + {self.wait} <= {step // 2}",
            )
        finally:
            pending_df.unpersist()

    def _close_due_seconds(self, df: DataFrame, step: int, due_condition: str) -> None:
        """Close expired windows. The history is written first; if a flush fails after that, the next batch completes it."""
        closing_df = (
            df.filter(due_condition)
            .groupBy(*CELL_KEYS)
            .agg(*exprs("bit_or(own_bit) AS seconds"))
        )
        history_df = self.history.completing(closing_df.limit(0), step, cells=df)
        self.history.append(closing_df, step)
        masks_df = (
            union_by_name(
                [closing_df, history_df.selectExpr("*", "seconds AS closed_before")]
            )
            .groupBy(*CELL_KEYS)
            .agg(
                *exprs(
                    "bit_or(closed_before) AS closed_before",
                    "bit_or(seconds) AS closed_now",
                )
            )
        )
        route_expr = """CASE WHEN route = 'new' AND own_bit & closed_before != 0 THEN 'late'
                        WHEN own_bit & closed_now != 0 THEN 'closed' ELSE 'open' END AS route"""
        self._store(
            df.join(masks_df, CELL_KEYS, "left").selectExpr(
                *_SAMPLE_COLUMNS, "arrival", "row_count", route_expr
            ),
            step,
        )


class FeedRouter(LateRowRouter):
    """Routes the live feed. A window closes ``wait`` after its end in server time, taken as the latest arrival time.

    A row's ``arrival`` is server time in microseconds. A row whose event time is more than ``wait`` after its arrival is
    diverted as ``early``. The only state is the server clock and the rows of open windows.
    """

    tables = ("empatica_feed",)
    reasons = ("late", "early")

    wait = 30 * SECOND

    def in_deliveries(self, df: DataFrame, num_deliveries: int) -> DataFrame:
        """Split rows into deliveries of roughly equal size, in arrival order."""
        arrival_expr = truncate_to_second("arrived_at")
        quantiles = ", ".join(str(i / num_deliveries) for i in range(1, num_deliveries))
        (boundaries,) = df.selectExpr(
            f"approx_percentile({arrival_expr}, array({quantiles}))"
        ).first()
        indicator_exprs = [
            f"int({arrival_expr} > {boundary})" for boundary in boundaries or []
        ]
        return df.selectExpr("*", f"{' + '.join(['0', *indicator_exprs])} AS delivery")

    def route(self, batch_df: DataFrame, step: int, is_flush: bool = False) -> None:
        new_df = empatica.parse_feed_samples(batch_df).selectExpr(
            *_SAMPLE_COLUMNS, "arrived_t AS arrival", "1L AS row_count"
        )
        df = union_by_name(
            [
                self._before(step).filter("route IN ('open', 'clock')"),
                new_df.selectExpr("*", "'new' AS route"),
            ]
        )
        closes_at = f"{floor_to_bucket(SECOND)} + {SECOND + self.wait}"
        latest_expr = f"greatest(arrival, {closes_at})" if is_flush else "arrival"
        clock_exprs = (
            f"coalesce(max({expr}), 0)"
            for expr in ("IF(route = 'clock', arrival, NULL)", latest_expr)
        )
        previous_clock, current_clock = df.selectExpr(*clock_exprs).first()
        route_expr = f"""CASE WHEN {closes_at} <= greatest(arrival, {previous_clock}) THEN 'late'
                         WHEN t > arrival + {self.wait} THEN 'early'
                         WHEN {closes_at} <= {current_clock} THEN 'closed' ELSE 'open' END AS route"""
        routed_df = df.filter("route != 'clock'").selectExpr(
            "* EXCEPT (route)", route_expr
        )
        self._store(
            union_by_name(
                [
                    routed_df,
                    self.spark.sql(
                        f"SELECT 'clock' AS route, {current_clock}L AS arrival"
                    ),
                ]
            ),
            step,
        )


def stream_late_row_routing(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the wristband's exports through ``UploadRouter`` and return the final medians and diverted row counts."""
    return replay(UploadRouter(spark, output_dir), study_dir)


def stream_feed_routing(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the wristband's live feed through ``FeedRouter`` and return the final medians and diverted row counts."""
    return replay(FeedRouter(spark, output_dir), study_dir)
