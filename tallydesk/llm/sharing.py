"""Broadcast models with their code and limit the size of text batches sent to Python workers."""

from __future__ import annotations

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")

_BATCH_SIZES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}


class _PickleByValue:
    """Unpickles to the wrapped value. A plain broadcast would pickle its classes by reference."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast ``value`` together with its class definitions."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def limit_batch_sizes(spark: SparkSession) -> None:
    """Limit Parquet reader and Arrow batches to roughly 1-2 MB of text.

    A default batch of documents is tens of megabytes, and each task holds several copies on and
    off the heap. Values already set on the session are preserved. Batch sizes do not affect results.
    """
    for config_key, size in _BATCH_SIZES.items():
        if spark.conf.get(config_key, None) is None:
            spark.conf.set(config_key, size)
