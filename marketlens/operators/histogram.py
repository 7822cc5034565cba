"""Equal-width histograms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import create_literal_table

# Number of bins in the market cap histogram.
BINS = 20

_SCHEMA = "bin int, lower_edge double, upper_edge double, records bigint"


def histogram(df: DataFrame, value_col: str, bins: int = BINS) -> DataFrame:
    """Count finite values in equal-width bins from their minimum to maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all values are
    equal, the range is extended by 0.5 on each side. Empty input returns no bins.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    low, high = df.agg(F.min(value_col), F.max(value_col)).first()
    if low is None:
        return create_literal_table(df.sparkSession, [], _SCHEMA)
    if low == high:
        low, high = low - 0.5, high + 0.5

    def bin_edge(bin_index: Column) -> Column:
        return low + bin_index * ((high - low) / bins)

    # Dividing by the bin width can round a value into the wrong bin. Use a binary search so that
    # values are compared against the exact edges reported in the output.
    binned = df.select(value_col, F.lit(0).alias("bin"))
    for bit in reversed(range((bins - 1).bit_length())):
        candidate_bin = F.col("bin") + (1 << bit)
        can_advance = (candidate_bin < bins) & (
            bin_edge(candidate_bin) <= F.col(value_col)
        )
        binned = binned.withColumn(
            "bin", F.when(can_advance, candidate_bin).otherwise(F.col("bin"))
        )

    all_bins = create_literal_table(
        df.sparkSession, [(n, 0) for n in range(bins)], "bin int, records int"
    )
    partial_counts = binned.select("bin", F.lit(1).alias("records")).union(all_bins)
    counts = partial_counts.groupBy("bin").agg(F.sum("records").alias("records"))
    upper_edge = F.when(F.col("bin") == bins - 1, high).otherwise(
        bin_edge(F.col("bin") + 1)
    )
    return counts.select(
        "bin",
        bin_edge(F.col("bin")).alias("lower_edge"),
        upper_edge.alias("upper_edge"),
        "records",
    )
