"""Candidate pair verification and exact search for similarity links that merge components."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.hashing import salt
from marketlens.llm.alignment import is_within_edit_distance
from marketlens.llm.frames import fits_broadcast, materialize, with_join_hint
from marketlens.llm.order_minhash import OrderMinHash, label_occurrences
from marketlens.llm.word_arrays import from_lists, slice_by_size, to_lists
from marketlens.operators.components import connected_components
from marketlens.operators.skew import tiled_join
from marketlens.settings import get_task_count
from marketlens.sources.scratch import checkpoint

# Target pivots per group in the first pass of the exact search, and the growth factor per pass.
_PIVOTS = 8

_BLOCK_WORDS = 200_000


class LinkSearch:
    """Tracks verified similarity links and the connected `component` of each linked `node`.

    `sequences` has one row per `node`, with its word `codes`.
    """

    def __init__(self, sequences: DataFrame, similarity: float, sketch: OrderMinHash):
        self._sequences, self._sketch = sequences, sketch
        self._similarity = Fraction(similarity).limit_denominator(1_000_000)
        self._links = sequences.select("node", F.col("node").alias("pivot")).limit(0)
        self._link_count = 0
        self.components = self._links.toDF("node", "component")

    def link(self, pairs: DataFrame) -> None:
        """Align each distinct (`node`, `pivot`) pair and merge the components of similar pairs.

        Salting spreads a pivot's candidates across tasks, with one copy of the pivot per salt.
        """
        num_tasks = get_task_count(pairs.sparkSession)
        endpoint = F.explode(F.array("pivot", "node")).alias("node")
        salted = pairs.withColumn("share", salt(["node"], num_tasks))
        requests = materialize(salted.select("pivot", "share", endpoint).distinct())
        if not requests.rows:
            return
        with_codes = self._sequences.join(with_join_hint(requests), "node")
        ordered = with_codes.repartition(
            num_tasks, "pivot", "share"
        ).sortWithinPartitions("pivot", F.col("node") != F.col("pivot"))
        align = partial(
            _filter_similar_pairs, similarity=self._similarity, sketch=self._sketch
        )
        links = materialize(ordered.mapInArrow(align, "node bigint, pivot bigint"))
        if links.rows:
            self._links = self._links.union(links.table)
            self._link_count += links.rows
            merged = connected_components(self._links, edge_count=self._link_count)
            self.components = with_join_hint(merged)

    def undecided(self, members: DataFrame) -> DataFrame:
        """Return `node` and `component` for members of buckets that span multiple components."""
        labelled = self._labelled(members)
        mixed_buckets = (
            labelled.groupBy("bucket")
            .agg(_has_multiple_components())
            .filter("mixed")
            .select("bucket")
        )
        undecided = labelled.join(with_join_hint(mixed_buckets), "bucket", "semi")
        return undecided.select("node", "component").distinct()

    def link_exactly(self, nodes: DataFrame) -> None:
        """Merge all components connected by any similar pair of the given nodes.

        Each pass samples pivots from outside the largest component of each `_rare_shingles` group,
        compares them with members of other components and removes them, until one component
        remains. Groups of similar texts merge in the first pass; only groups of dissimilar texts
        need further passes.
        """
        nodes = materialize(nodes)
        if not nodes.rows:
            return
        members = self._rare_shingles(
            self._sequences.join(with_join_hint(nodes), "node")
        )
        for iteration in count(1):
            labelled = self._labelled(members)
            target_pivots = _PIVOTS**iteration
            groups = materialize(_multi_component_groups(labelled))
            if not groups.rows:
                return
            # A node gets the same random value in every group, so candidate pairs largely overlap.
            random_value = salt(["node"], 1 << 52, f"pivot {iteration}") / (1 << 52)
            is_pivot = (random_value * F.col("outsiders") < target_pivots) & (
                F.col("component") != F.col("largest")
            )
            flagged = labelled.join(with_join_hint(groups), "shingle").withColumn(
                "is_pivot", is_pivot
            )
            flagged = checkpoint(flagged)
            self.link(self._possible_pairs(flagged))
            remaining = flagged.filter(
                (F.col("outsiders") > target_pivots) & ~F.col("is_pivot")
            )
            members = remaining.select(members.columns)
            if members.isEmpty():
                return

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Add the `component` of each row's `node`. An unlinked node is its own component."""
        joined = df.join(self.components, "node", "left")
        return joined.withColumn("component", F.coalesce("component", "node"))

    def _rare_shingles(self, sequences: DataFrame) -> DataFrame:
        """Return each node's shingles that could be the rarest one shared with a similar text.

        Shingles found in multiple components are ranked per node by descending frequency. A pair's
        overlap is at most the `rank` of its rarest shared shingle, so low-ranked shingles such as
        boilerplate can be pruned (prefix filtering; Xiao et al., 2008).
        """
        shingled = sequences.mapInArrow(
            partial(_list_shingles, sketch=self._sketch),
            "node bigint, component bigint, shingles array<bigint>",
        )
        length = F.size("shingles").alias("length")
        shingle = F.explode("shingles").alias("shingle")
        exploded = checkpoint(shingled.select("*", length)).select(
            "node", "component", "length", shingle
        )
        counts = exploded.groupBy("shingle").agg(
            F.count("*").alias("count"), _has_multiple_components()
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("count"), "shingle"
        )
        ranked = exploded.join(
            with_join_hint(counts.filter("mixed").drop("mixed")), "shingle"
        ).select(
            "shingle",
            "node",
            "length",
            F.row_number().over(frequency_window).alias("rank"),
        )
        return materialize(
            ranked.filter(self._suffices(F.col("rank"), F.col("length")))
        ).table

    def _possible_pairs(self, flagged: DataFrame) -> DataFrame:
        """Return cross-component (`pivot`, `node`) pairs whose overlap could meet the threshold."""
        member = F.struct("node", "component", "length", "rank", "is_pivot")
        pivots = materialize(
            flagged.filter("is_pivot").select("shingle", member.alias("a"))
        )
        members = flagged.select("shingle", member.alias("b"))
        if fits_broadcast(pivots):
            joined = members.join(F.broadcast(pivots.table), "shingle")
        else:
            joined = tiled_join(pivots.table, members, "shingle", ["a"], ["b"])
        may_link = self._suffices(
            F.least("a.rank", "b.rank"), F.greatest("a.length", "b.length")
        )
        is_reverse_pair = F.col("b.is_pivot") & (F.col("b.node") < F.col("a.node"))
        candidates = joined.filter(
            may_link & ~is_reverse_pair & (F.col("a.component") != F.col("b.component"))
        )
        return candidates.select(F.col("a.node").alias("pivot"), "b.node")

    def _suffices(self, overlap: Column, length: Column) -> Column:
        numerator, denominator = self._similarity.as_integer_ratio()
        return overlap.cast("bigint") * denominator >= length.cast("bigint") * numerator


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("mixed")


def _multi_component_groups(members: DataFrame) -> DataFrame:
    """Return each multi-component shingle's `largest` component and the node count outside it."""
    component_sizes = members.groupBy("shingle", "component").count()
    groups = component_sizes.groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return groups.filter(F.col("outsiders") > 0)


def _iter_shingle_blocks(
    batches: Iterator[pa.RecordBatch], sketch: OrderMinHash
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield blocks of rows with the shingle hashes of their `codes` and the per-row bounds."""
    for batch in batches:
        for row_slice in slice_by_size(
            batch["codes"].value_lengths().to_numpy(), _BLOCK_WORDS
        ):
            yield batch[row_slice], *sketch.shingles(
                *from_lists(batch["codes"][row_slice])
            )


def _list_shingles(
    batches: Iterator[pa.RecordBatch], sketch: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for block, shingles, bounds in _iter_shingle_blocks(batches, sketch):
        shingle_lists = to_lists(
            label_occurrences(shingles, bounds).view(np.int64), bounds
        )
        yield block.select(["node", "component"]).append_column(
            "shingles", shingle_lists
        )


def _filter_similar_pairs(
    batches: Iterator[pa.RecordBatch], similarity: Fraction, sketch: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    """Keep rows that are similar to their pivot. Each pivot's row must precede its candidates."""
    pivot_shingles = None
    for block, shingles, bounds in _iter_shingle_blocks(batches, sketch):
        is_pivot = block["node"].to_numpy() == block["pivot"].to_numpy()
        is_similar = np.zeros(len(block), bool)
        for i, node_shingles in enumerate(np.split(shingles, bounds[1:-1])):
            if is_pivot[i]:
                pivot_shingles = node_shingles
            else:
                max_edits = int(
                    (1 - similarity) * max(len(node_shingles), len(pivot_shingles))
                )
                is_similar[i] = is_within_edit_distance(
                    node_shingles, pivot_shingles, max_edits
                )
        yield block.select(["node", "pivot"]).filter(is_similar)
