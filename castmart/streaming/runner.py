"""Helpers for starting micro-batch jobs and replaying stored tables through them."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from castmart.operators.batching import time_quantile_bucket
from castmart.runtime import scratch_folder
from castmart.sources.folders import Folder
from castmart.sources.warehouse import BatchId, Warehouse


class Job(NamedTuple):
    """A streaming job definition: `follows` names the source table and `step` writes each micro-batch."""

    name: str
    follows: str
    step: Callable[[DataFrame, Warehouse, BatchId | None], None]


def start_job(
    job: Job, stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a job with trigger interval `every` (e.g. "1 minute"), or an available-now trigger if omitted.

    The checkpoint is stored in the warehouse under the job's name, so a restarted job resumes from it. Spark
    retries an interrupted batch with the same batch id, which lets tables skip batches already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        job.step(batch_df, warehouse, BatchId(query_id, batch_id))

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.option(
        "checkpointLocation", f"{warehouse.root}/stream_progress/{job.name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def replay(
    job: Job, df: DataFrame, time_col: str, warehouse: Warehouse, num_buckets: int = 3
) -> None:
    """Backfill a job's tables by streaming historical rows through it in `time_col` order.

    The rows are split into consecutive time buckets. Each bucket is moved as a whole into the stream's source
    directory, then the job resumes until it has processed all available data, as it would under a scheduler.
    """
    spark = df.sparkSession
    folder = Folder(spark, scratch_folder(spark, "replay"))
    bucketed = df.withColumn(
        "delivery", time_quantile_bucket(df, time_col, num_buckets)
    )
    bucketed.write.partitionBy("delivery").parquet(f"{folder.path}/waiting")
    stream = spark.readStream.schema(df.schema).parquet(f"{folder.path}/arrived/*")
    for bucket_id in sorted(
        int(name.partition("=")[2]) for name in folder.names("waiting")
    ):
        folder.rename(f"waiting/delivery={bucket_id}", f"arrived/{bucket_id}")
        start_job(job, stream, warehouse).awaitTermination()
