"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallydesk.sources.files import Files, join, literal_path

LOCAL_FOLDER_VARIABLE = "TALLYDESK_LOCAL_DIR"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors.

    A checkpoint directory is required except in local mode, which falls back to the environment
    variable named by `LOCAL_FOLDER_VARIABLE` and then to the warehouse directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the output of one run."""
    return join(get_shared_folder(spark), "tallydesk", f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table that is kept until the application exits.

    This truncates the lineage, makes the result resilient to executor loss, and gives Spark
    accurate size statistics for deciding whether to broadcast it.
    """
    spark = df.sparkSession
    parent_dir = join(get_shared_folder(spark), "tallydesk", "intermediate")
    files = Files(spark, parent_dir)
    temp_dir = files.make_transient_folder(parent_dir)
    if stack := _cleanup_stack.get():
        stack.callback(files.remove_transient_folder, temp_dir)
    path = join(temp_dir, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))


@contextmanager
def short_lived_results() -> Iterator[None]:
    """On exit, delete the tables that this thread wrote with `materialize` inside the block.

    Long-running jobs must wrap each batch in this so that temporary files do not accumulate.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
