"""Replay a stored change log through a streaming job to backfill or rebuild its state."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.session import run_concurrently
from tallydesk.sources.files import Files, join
from tallydesk.sources.workspace import new_scratch_path
from tallydesk.streaming.job import StreamJob
from tallydesk.streaming.sources import read_text_stream

Job = TypeVar("Job", bound=StreamJob)


def hash_batch_number(num_batches: int = 3) -> Column:
    """Assign batch numbers by row hash, so files are split across batches and arrive out of order."""
    return F.expr(f"pmod(xxhash64(*), {num_batches:d})")


def replay_log_in_batches(
    change_log: DataFrame, create_job: Callable[[str], Job], batch_number: Column
) -> Job:
    """Create a job in a new directory, replay ``change_log`` through it in batches, and return it.

    The job stops after each batch and resumes from its checkpoint for the next, as it would on a
    schedule. Later changes can be added to the same ``inbox`` in the job's directory.
    """
    spark = change_log.sparkSession
    job_dir = new_scratch_path(spark, "stream")
    files = Files(spark, job_dir)
    staging_dir = join(job_dir, "waiting")
    inbox_dir = join(job_dir, "inbox")
    batched_df = change_log.withColumn(
        "batch", F.lpad(batch_number.cast("string"), 6, "0")
    )
    job, _ = run_concurrently(
        spark,
        lambda: create_job(job_dir),
        lambda: batched_df.write.partitionBy("batch").parquet(staging_dir),
    )
    for partition in files.entries(staging_dir):
        files.move(
            partition.path, join(inbox_dir, partition.name.removeprefix("batch="))
        )
        job.catch_up(read_text_stream(spark, inbox_dir, change_log.columns))
    return job
