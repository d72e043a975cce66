"""Base classes for streaming jobs that read an inbox directory, resume from a checkpoint and update stored tables.

Recordings arrive days late and out of order, and late rows must still be included, so these jobs set no watermark.
State that grows over time is persisted in a ``PartialResultStore``, from which each batch reads only the parts it
affects. Spark's state store holds at most a few values per subject.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from somnigrid.functions.clocks import DAY, MINUTE, timestamp
from somnigrid.functions.expressions import exprs
from somnigrid.operators.blocks import with_block_overlap
from somnigrid.operators.runs import summarize_runs
from somnigrid.operators.stack import union_by_name
from somnigrid.session import get_core_count, scoped_settings, run_concurrently
from somnigrid.sinks.history import CELL_KEYS, PartialResultStore
from somnigrid.sinks.revised_table import MergeOnReadTable
from somnigrid.sources.schemas import RAW_SCHEMAS, empty_table
from somnigrid.storage import resolve_output_folder, qualify_path

# Defaults for each query. Values already set on the session take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, Spark's default checkpoint file manager spawns several shell commands for every rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class LiveJob(ABC):
    """A streaming query over Parquet files that arrive anywhere under ``<inbox_dir>/<raw table>/``."""

    tables: tuple[str, ...]

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir, "live")

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer, given one input stream for each of ``tables``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def in_deliveries(self, df: DataFrame, num_deliveries: int) -> DataFrame:
        """Add a ``delivery`` column for replay. Rows are assigned round-robin, so late rows update nearly every key."""
        return df.selectExpr(
            "*",
            f"pmod(monotonically_increasing_id() + spark_partition_id(), {num_deliveries}) AS delivery",
        )

    def flush(self) -> None:
        """Write any results still waiting for more rows. Call only while the query is stopped. A no-op for most jobs."""

    def start(
        self,
        inbox_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint.

        ``every`` is the trigger interval, such as ``"10 seconds"``. Without it, the query stops once it has caught up.
        If the job uses the state store, the first start permanently fixes its partition count (default: one per core).
        """
        streams = [
            self._stream(inbox_dir, table, files_per_batch) for table in self.tables
        ]
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        triggered_writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with scoped_settings(
            self.spark, self._settings(state_partitions or get_core_count(self.spark))
        ):
            return triggered_writer.start()

    def _stream(
        self, inbox_dir: str, table: str, files_per_batch: int | None
    ) -> DataFrame:
        reader = self.spark.readStream.schema(RAW_SCHEMAS[table]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{inbox_dir}/{table}")

    def _settings(self, state_partitions: int) -> dict[str, object]:
        is_local = qualify_path(self.spark, self.folder).startswith("file:")
        defaults = {**_STATE_DEFAULTS, **(_LOCAL_DISK_DEFAULTS if is_local else {})}
        unset_defaults = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        return {**unset_defaults, "spark.sql.shuffle.partitions": state_partitions}


class LiveAggregate(LiveJob):
    """A streaming aggregation with a few state store keys per subject. Each batch upserts its changes into ``totals``."""

    keys: tuple[str, ...]

    @abstractmethod
    def aggregate(self, *streams: DataFrame) -> DataFrame:
        """Aggregate the input streams by ``keys``."""

    @cached_property
    def totals(self) -> MergeOnReadTable:
        """The table that stores the aggregate."""
        template_df = self.aggregate(
            *(empty_table(self.spark, RAW_SCHEMAS[table]) for table in self.tables)
        )
        return MergeOnReadTable(
            self.spark, f"{self.folder}/totals", template_df.schema, self.keys
        )

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store_batch)
        )

    def store_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows updated by one batch. This is idempotent."""
        self.totals.upsert(updates_df, batch_id)


class LiveCells(LiveJob):
    """A job whose result can be computed independently for each subject and time bucket (``cell``).

    Each batch appends its readings to the history, recomputes the affected cells and upserts the results.
    Set ``ignores_repeats`` if duplicates among the pre-aggregated readings do not change the result.
    """

    keys: tuple[str, ...]
    cell_width = MINUTE
    ignores_repeats = False

    @abstractmethod
    def readings(self, *streams: DataFrame) -> DataFrame:
        """Select the columns the result needs, including ``subject_id`` and the event time ``t``."""

    @abstractmethod
    def derive(self, readings_df: DataFrame) -> DataFrame:
        """Compute the result for a set of cells from all their pre-aggregated readings. Rows are unique by ``keys``."""

    def condense(self, readings_df: DataFrame) -> DataFrame:
        """Pre-aggregate a batch's readings into distinct rows, each with its ``cell`` and row count (``copies``)."""
        bucketed_df = readings_df.selectExpr("*", f"t div {self.cell_width} AS cell")
        return bucketed_df.groupBy(*bucketed_df.columns).agg(
            *exprs("count(*) AS copies")
        )

    @cached_property
    def history(self) -> PartialResultStore:
        """The store of pre-aggregated readings from all batches."""
        return PartialResultStore(
            self.spark,
            f"{self.folder}/history",
            self.cell_width,
            ignores_repeats=self.ignores_repeats,
        )

    @cached_property
    def table(self) -> MergeOnReadTable:
        """The table that stores the result."""
        template_df = self.derive(self.condense(self._no_readings))
        return MergeOnReadTable(
            self.spark, f"{self.folder}/result", template_df.schema, self.keys
        )

    @cached_property
    def _no_readings(self) -> DataFrame:
        return self.readings(
            *(empty_table(self.spark, RAW_SCHEMAS[table]) for table in self.tables)
        )

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The union rebinds the batch to the job's own session, whose config is not pinned by the checkpoint.
            partials_df = self.condense(self._no_readings.union(batch_df)).persist()
            try:
                self.store_batch(partials_df, batch_id)
            finally:
                partials_df.unpersist()

        return self.readings(*streams).writeStream.foreachBatch(process_batch)

    def store_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's pre-aggregated readings to the history and upsert the affected results. This is idempotent."""
        updates_df = self.derive(self.history.completing(df, batch_id))
        run_concurrently(
            self.spark,
            lambda: self.history.append(df, batch_id),
            lambda: self.table.upsert(updates_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class LiveRuns(LiveCells):
    """Groups each subject's rows into runs, such as sessions or episodes, which late rows can extend, merge, split or retract.

    The table stores runs per subject and day. Each day overlaps the previous one by ``longest_step``, so its first run
    can be flagged as ``continued``. Continued runs are merged with the preceding run on read.
    """

    keys = ("cell", "subject_id")
    cell_width = DAY

    longest_step: int
    measures: Mapping[str, tuple[str, str]]
    continues = "true"
    keep = "true"

    @abstractmethod
    def points(self, readings_df: DataFrame) -> DataFrame:
        """Return one row per cell, subject and time, with the columns used by ``measures`` and ``continues``."""

    def with_cells(self, readings_df: DataFrame) -> DataFrame:
        """Add the ``cell`` column and replicate readings from just before midnight into the next day."""
        return with_block_overlap(
            readings_df, before=self.longest_step, width=DAY
        ).withColumnRenamed("block", "cell")

    def derive(self, readings_df: DataFrame) -> DataFrame:
        day_start = f"cell * {DAY}"
        day_measures = {
            name: (agg, f"IF(t >= {day_start}, {expr}, NULL)")
            for name, (agg, expr) in self.measures.items()
        }
        at_boundary = f"first_t < {day_start} OR last_t + {self.longest_step} >= {day_start} + {DAY}"
        run_filter = f"last_t >= {day_start} AND ({at_boundary} OR {self.keep})"
        runs_df = summarize_runs(
            self.points(readings_df),
            CELL_KEYS,
            self.longest_step,
            day_measures,
            self.continues,
            run_filter,
        )
        fields = f"first_t, last_t, {', '.join(day_measures)}, first_t < {day_start} AS continued, {at_boundary} AS at_midnight"
        cells_df = union_by_name(
            [
                runs_df.selectExpr(*CELL_KEYS, f"struct({fields}) AS run"),
                readings_df.select(*CELL_KEYS),
            ]
        )
        return cells_df.groupBy(*CELL_KEYS).agg(
            *exprs("sort_array(collect_list(run)) AS runs")
        )

    def result(self) -> DataFrame:
        lane_window = (
            "PARTITION BY lane, subject_id ORDER BY last_t ROWS UNBOUNDED PRECEDING"
        )
        agg_exprs = [
            f"{agg}({name}) AS {name}" for name, (agg, _) in self.measures.items()
        ]
        return (
            self.table.read()
            .selectExpr(*CELL_KEYS, "inline(runs)")
            .selectExpr("*", "IF(at_midnight, NULL, cell) AS lane")
            .selectExpr("*", f"count_if(NOT continued) OVER ({lane_window}) AS run")
            .groupBy("lane", "subject_id", "run")
            .agg(*exprs("min(first_t) AS first_t", "max(last_t) AS last_t", *agg_exprs))
            .filter(self.keep)
            .selectExpr(
                "subject_id",
                f"{timestamp('first_t')} AS first_ts",
                f"{timestamp('last_t')} AS last_ts",
                *self.measures,
            )
        )
