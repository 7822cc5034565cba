"""Store intermediate results on shared storage so they survive executor loss."""

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from marketlens.sources import filesystem


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, made ready for checkpoints.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = _create_temp_folder(spark, tempfile.gettempdir())
    if not f"{active_dir}/".startswith(
        f"{filesystem.qualify_path(spark, checkpoint_dir)}/"
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint folder, deleted when the application exits."""
    return _create_temp_folder(spark, ensure_checkpoint_folder(spark))


def _create_temp_folder(spark: SparkSession, parent_dir: str) -> str:
    temp_dir = filesystem.make_unique_path(spark, parent_dir, "marketlens")
    filesystem.make_folder(spark, temp_dir.path)
    temp_dir.remove_at_exit()
    return temp_dir.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a summary DataFrame to avoid recomputation and truncate its lineage."""
    ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and return it with the named aggregate metrics, without an extra pass."""
    observed_df, observation = observe_metrics(df, **metrics)
    return checkpoint(observed_df), observation.get


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return `df` with an Observation that collects the named aggregates on its next action."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_exprs), observation


def materialise_to_parquet(
    df: DataFrame, path: str | None = None, **options
) -> DataFrame:
    """Materialise a large DataFrame as Parquet to avoid recomputation and allow column pruning.

    If given, `path` must not exist yet, and the data is kept there after the application exits.
    Options such as `compression` are passed to the DataFrameWriter.
    """
    path = path or f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
