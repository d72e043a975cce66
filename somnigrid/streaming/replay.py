"""Replay a stored study through a streaming job to backfill its tables or test it before deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from somnigrid.session import map_concurrently
from somnigrid.sources.study import open_study
from somnigrid.sources.whole_files import reassemble_files
from somnigrid.storage import exists, make_folder, move
from somnigrid.streaming.live_job import LiveJob

NUM_DELIVERIES = 3


def replay(job: LiveJob, study_dir: str) -> DataFrame:
    """Feed the job's input tables into ``<job folder>/inbox`` in several deliveries and return the final result.

    The job stops after each delivery and restarts from its checkpoint. Calling this again on the same folder makes
    only the remaining deliveries.
    """
    spark = job.spark
    study = open_study(job.spark, study_dir)
    staging_dir = f"{job.folder}/waiting"
    inbox_dir = f"{job.folder}/inbox"

    def stage_table(table: str) -> None:
        if not exists(spark, f"{inbox_dir}/{table}"):
            deliveries_df = job.in_deliveries(
                reassemble_files(study[table]), NUM_DELIVERIES
            )
            writer = deliveries_df.write.option("partitionOverwriteMode", "static")
            writer.partitionBy("delivery").parquet(
                f"{staging_dir}/{table}", mode="overwrite"
            )
            make_folder(spark, f"{inbox_dir}/{table}")

    map_concurrently(spark, stage_table, job.tables)
    for delivery in range(NUM_DELIVERIES):
        for partition_path in (f"{table}/delivery={delivery}" for table in job.tables):
            if exists(spark, f"{staging_dir}/{partition_path}"):
                move(
                    spark,
                    f"{staging_dir}/{partition_path}",
                    f"{inbox_dir}/{partition_path}",
                )
        job.start(inbox_dir).awaitTermination()
    job.flush()
    return job.result()
