"""Read-only access to the Spark session settings that operators use to size their work."""

import re

from pyspark.sql import SparkSession


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution sizes tasks by input, so such a stage needs an explicit count.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, negative if auto-broadcast is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
