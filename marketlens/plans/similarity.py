"""Similarity queries that compare observations and coins by market cap and volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import neighbours, similarity
from marketlens.operators.linked_groups import find_linked_groups
from marketlens.plans.inputs import observations
from marketlens.schemas import SIMILARITY_AXES


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations(spark, data_dir, SIMILARITY_AXES).select(
        "seq", "id", *SIMILARITY_AXES
    )


def similarity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign LSH buckets using one random projection. Close observations tend to share a bucket."""
    [direction] = similarity.generate_random_directions(1)
    direction_columns = dict(
        zip(("direction_cap", "direction_volume"), map(F.lit, direction))
    )
    return similarity.with_lsh_bucket(
        _read_points(spark, data_dir).drop("id").withColumns(direction_columns),
        direction,
    )


def similar_pairs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ordered pairs of observations with a Euclidean distance below $0.50."""
    pairs_df = similarity.close_pairs(_read_points(spark, data_dir), ["seq"])
    return pairs_df.select("seq_a", "seq_b", "id_a", "id_b", "distance")


SIMILAR_PAIRS_EXACT_SQL = """
WITH points AS (
    SELECT seq, id, market_cap AS x, total_volume AS y FROM observations
    WHERE isfinite(market_cap) AND isfinite(total_volume)
)
SELECT a.seq AS seq_a, b.seq AS seq_b, a.id AS id_a, b.id AS id_b,
    sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS distance
FROM points a JOIN points b ON b.x BETWEEN a.x - 1 AND a.x + 1
WHERE distance < 0.5
"""


def similar_point_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close pairs of deduplicated points with record counts, avoiding a join explosion."""
    return similarity.find_close_distinct_pairs(_read_points(spark, data_dir))


SIMILAR_POINT_PAIRS_SQL = """
WITH points AS (
    SELECT market_cap AS x, total_volume AS y, count(*) AS records FROM observations
    WHERE isfinite(market_cap) AND isfinite(total_volume) GROUP BY x, y
)
SELECT a.x AS market_cap_a, a.y AS total_volume_a, a.records AS records_a,
    b.x AS market_cap_b, b.y AS total_volume_b, b.records AS records_b,
    sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS distance
FROM points a JOIN points b ON b.x BETWEEN a.x - 1 AND a.x + 1
WHERE distance < 0.5
"""


def similar_pair_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the LSH recall of close pairs with one, two and four random projections."""
    return similarity.compute_lsh_recall(_read_points(spark, data_dir))


def similar_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group observations into connected components of close pairs to expose stale quotes."""
    return find_linked_groups(_read_points(spark, data_dir))


SIMILAR_RECORD_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({SIMILAR_PAIRS_EXACT_SQL}),
reached(seq, origin) AS (
    SELECT seq_a, seq_a FROM links GROUP BY seq_a HAVING seq_a = min(seq_b)
    UNION SELECT seq_b, origin FROM reached JOIN links ON seq_a = seq WHERE origin < seq_b
)
SELECT seq, min(origin) AS group_seq, count(*) OVER (PARTITION BY group_seq) AS group_size
FROM reached GROUP BY seq
"""


def nearest_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's five nearest neighbours by latest market cap and volume."""
    return neighbours.find_nearest_coins(observations(spark, data_dir))
