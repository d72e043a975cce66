"""Streaming ingestion of uploaded chest-strap files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from somnigrid.devices import polar
from somnigrid.functions.clocks import timestamp
from somnigrid.sources.folders import read_stored_table
from somnigrid.sources.schemas import FILE_KEYS
from somnigrid.streaming.live_job import LiveJob
from somnigrid.streaming.replay import replay


class StrapIngest(LiveJob):
    """Appends every sample to a stored table and quarantines files whose start time cannot be parsed.

    Each batch writes to its own partitions and overwrites them on retry, so every row is stored exactly once.
    """

    tables = ("polar_files",)

    _SAMPLES = "source_file STRING, sample_no BIGINT, subject_id STRING, ts TIMESTAMP_NTZ, hr_polarh10 DOUBLE"
    _SET_ASIDE = "subject_id STRING, source_file STRING, raw_clock STRING, reason STRING, line_count INT"

    def writer(self, files_df: DataFrame) -> DataStreamWriter:
        return files_df.writeStream.foreachBatch(self.store_batch)

    def store_batch(self, files_df: DataFrame, batch_id: int) -> None:
        """Write the samples and quarantine records for one batch."""
        samples_df = polar.lines(files_df).selectExpr(
            "source_file",
            "line_no AS sample_no",
            "subject_id",
            f"{timestamp()} AS ts",
            "hr AS hr_polarh10",
        )
        clock = polar.START_CLOCK
        quarantined_df = (
            polar.parse_recordings(files_df)
            .filter("start_t IS NULL")
            .selectExpr(
                *FILE_KEYS,
                f"{clock.written} AS raw_clock",
                f"{clock.fault} AS reason",
                "size(body) AS line_count",
            )
        )
        samples_df.write.parquet(
            f"{self.folder}/samples/batch={batch_id}", mode="overwrite"
        )
        quarantined_df.write.parquet(
            f"{self.folder}/set_aside/batch={batch_id}", mode="overwrite"
        )

    def result(self) -> DataFrame:
        return read_stored_table(
            self.spark, f"{self.folder}/samples", self._SAMPLES
        ).drop("batch")

    def set_aside(self) -> DataFrame:
        """Return the quarantined files, which produced no samples, with the reason each start time failed to parse."""
        return read_stored_table(
            self.spark, f"{self.folder}/set_aside", self._SET_ASIDE
        ).drop("batch")


def stream_polar_ingest(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay a study through ``StrapIngest`` and return every stored chest-strap sample."""
    return replay(StrapIngest(spark, output_dir), study_dir)
