"""Arrow batch sizing and broadcast helpers for Spark's Python workers."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size for Python workers, unless the session already configures it.

    Several copies of each batch are held off-heap, so with long texts Spark's default can use
    hundreds of megabytes per task. This setting does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, str(_ARROW_BATCH_BYTES))


def broadcast_with_code(spark: SparkSession, obj: object) -> Broadcast:
    """Broadcast an object with its code, so that executors don't need this package installed.

    Each worker deserializes the object once and reuses it, including any caches, across tasks.
    """
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(obj)))


class _PickledByValue(bytes):
    def __reduce_ex__(self, protocol: int) -> tuple:
        return pickle.loads, (bytes(self),)
