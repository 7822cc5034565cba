"""Add Laplace noise to market cap.

This applies the Laplace mechanism to a single value and is not a privacy guarantee: repeated polls
of a coin do not share a privacy budget, and correlated fields are left unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import json_text
from marketlens.functions.hashing import fresh_seed, laplace_noise
from marketlens.functions.numbers import finite_or_null, is_finite
from marketlens.operators.records import get_position_columns, with_parsed_fields
from marketlens.operators.totals import TOTAL
from marketlens.schemas import CAP, build_record_schema


@dataclass(frozen=True)
class NoiseConfig:
    """Laplace noise with scale `sensitivity` / `epsilon`. Anyone with the seed can remove it."""

    epsilon: float = 1.0
    sensitivity: float = 1.0
    seed: int = field(default_factory=fresh_seed, repr=False)

    def __post_init__(self):
        if self.epsilon <= 0 or self.sensitivity <= 0:
            raise ValueError("epsilon and sensitivity must be positive")

    def draw(self, key: Sequence[str]) -> Column:
        """Return a deterministic noise sample per key, so retries leak no extra information."""
        return laplace_noise(key, self.seed, self.sensitivity / self.epsilon)


def add_noise_to_rows(
    df: DataFrame, key: Sequence[str], config: NoiseConfig
) -> DataFrame:
    """Add noise to finite market caps without rounding or clipping. Non-finite caps become null."""
    return df.withColumn(CAP, finite_or_null(CAP) + config.draw(key))


def add_noise_to_records(records: DataFrame, config: NoiseConfig) -> DataFrame:
    """Add noise to the market cap in each JSON record, leaving other fields unchanged.

    Non-numeric caps become null, since a string like "1,250,000" would leak the true value.
    For a given seed and scale, the noise is determined by the record's position and market cap.
    """
    position_cols = get_position_columns(records)
    noised = add_noise_to_rows(
        with_parsed_fields(records, build_record_schema(CAP)),
        [*position_cols, CAP],
        config,
    )
    record = json_text.replace_number("record", CAP, F.col(CAP))
    return noised.select(*position_cols, record.alias("record"))


def compute_noised_totals(
    df: DataFrame, key: Sequence[str], config: NoiseConfig
) -> DataFrame:
    """Return the true total of finite market caps, total noise and noised total for each name."""
    finite_df = df.filter(is_finite(CAP))
    totals = finite_df.groupBy("name").agg(
        F.count("*").alias("records"),
        F.sum(CAP).alias(TOTAL),
        F.sum(config.draw(key)).alias("total_noise"),
    )
    return totals.withColumn("noised_total", F.col(TOTAL) + F.col("total_noise"))
