"""Near-duplicate detection using Order MinHash, with verification by banded alignment.

Two texts are linked if the edit similarity of their shingle sequences (1 - edit distance / longer
length) meets the threshold. A duplicate class is a connected component of the resulting graph.

Exact duplicates are first collapsed into one node. Each bucket's members are then aligned only with
its most central member, which resolves a cluster of near-duplicates in linear time. For buckets
that still span multiple classes, an exact search over their nodes finds all remaining links, so no
bucket is ever capped or expanded into all pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import (
    stashed_columns,
    materialize,
    restore_columns,
    stash_columns,
    with_join_hint,
)
from marketlens.llm.link_search import LinkSearch
from marketlens.llm.order_minhash import OrderMinHash, word_sequences
from marketlens.llm.word_arrays import text_blocks, to_lists
from marketlens.llm.workers import limit_arrow_batch_size
from marketlens.sources.scratch import materialise_to_parquet


def near_duplicate_classes(
    docs: DataFrame, similarity: float = 0.8, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its duplicate class.

    Full texts are lowercased and compared word by word. Texts shorter than a shingle are linked
    only if their words are identical, so null and empty texts form one class. Returns one row per
    input row, assigned by text alone, even for null or duplicate ids. `class_id` is null if all
    ids in the class are null. Other columns are ignored.
    """
    class_id = F.coalesce("first.doc_id", "key.doc_id").alias("class_id")
    return _assign_classes(docs, similarity, sketch).select("key.doc_id", class_id)


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each class from `near_duplicate_classes`.

    Null ids sort last and ties are broken by hash. All columns are preserved.
    """
    duplicates = _assign_classes(docs, similarity, sketch).dropna(subset=["first"])
    is_canonical = F.col("key") == F.col("first")
    key_counts = duplicates.groupBy("key", is_canonical.alias("is_first")).count()
    keys_to_drop = materialize(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1)).drop("count")
    )
    keyed = stash_columns(docs, key=_row_key())
    repeated_canonical_keys = keys_to_drop.table.filter("is_first")
    deduplicated = keyed.join(with_join_hint(keys_to_drop), "key", "anti")
    if not repeated_canonical_keys.isEmpty():
        row = F.struct(*stashed_columns(keyed))
        min_hash_row = F.min_by(row, F.xxhash64(row.cast("string"))).alias("row")
        canonical_rows = (
            keyed.join(with_join_hint(repeated_canonical_keys), "key", "semi")
            .groupBy("key")
            .agg(min_hash_row)
        )
        deduplicated = deduplicated.unionByName(canonical_rows.select("key", "row.*"))
    return restore_columns(deduplicated)


def _row_key() -> Column:
    """Build a null-safe struct join key that distinguishes different texts with the same id."""
    version = F.xxhash64(F.col("text").cast("string")).alias("version")
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), version)


def _canonical_key() -> Column:
    return F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))


def _assign_classes(
    docs: DataFrame, similarity: float, sketch: OrderMinHash
) -> DataFrame:
    """Return each row's `key` and its class's canonical key as `first` (null for singletons)."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    limit_arrow_batch_size(docs.sparkSession)
    text = F.make_valid_utf8(F.col("text").cast("string"))
    texts = docs.select(_row_key().alias("key"), text.alias("text"))
    sketched = materialise_to_parquet(
        texts.mapInArrow(
            partial(_sketch_texts, sketch=sketch),
            "key struct<doc_id: bigint, version: bigint>, digest binary, buckets array<bigint>",
        )
    )
    distinct_texts = sketched.groupBy("digest").agg(
        _canonical_key().alias("key"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    ).table
    members = _members_with_pivots(nodes)
    search = LinkSearch(_sequences(texts, nodes, members), similarity, sketch)
    non_pivots = members.filter(F.col("node") != F.col("pivot"))
    search.link(non_pivots)
    search.link_exactly(search.undecided(non_pivots))

    labelled = nodes.join(search.components, "node", "left")
    duplicates = labelled.filter(
        F.col("component").isNotNull() | (F.col("copies") > 1)
    ).select("digest", "key", F.coalesce("component", "node").alias("component"))
    canonical_keys = with_join_hint(
        duplicates.groupBy("component").agg(_canonical_key().alias("first"))
    )
    classes = with_join_hint(
        duplicates.join(canonical_keys, "component").select("digest", "first")
    )
    return sketched.join(classes, "digest", "left").select("key", "first")


def _members_with_pivots(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and the bucket's `pivot` for buckets with more than one node.

    The pivot is the member with the most collisions across all its buckets. In a cluster of edited
    copies, this tends to be the original.
    """
    members = nodes.select("node", "key.version", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
    collision_count = F.sum("count").over(Window.partitionBy("node"))
    colliding = members.join(with_join_hint(bucket_sizes), "bucket").withColumn(
        "meetings", collision_count
    )
    pivot = F.max_by("node", F.struct("meetings", "version")).alias("pivot")
    pivots = with_join_hint(colliding.groupBy("bucket").agg(pivot))
    return materialize(
        members.join(pivots, "bucket").select("bucket", "node", "pivot")
    ).table


def _sequences(texts: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Return word `codes` for nodes that share a bucket. Only their texts are re-read in Python."""
    candidate_nodes = nodes.join(
        with_join_hint(members.select("node").distinct()), "node", "semi"
    )
    candidate_texts = texts.join(
        with_join_hint(candidate_nodes.select("key", "node", "digest")), "key"
    ).drop("key")
    encoded = candidate_texts.mapInArrow(_encode_words, "node bigint, codes array<int>")
    return materialize(encoded.dropDuplicates(["node"])).table


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], sketch: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        codes, bounds, digests = word_sequences(block["text"])
        buckets = sketch.buckets(codes, bounds).ravel()
        bucket_lists = to_lists(buckets, sketch.hashes * np.arange(len(block) + 1))
        yield pa.record_batch(
            {"key": block["key"], "digest": digests, "buckets": bucket_lists}
        )


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        codes, bounds, digests = word_sequences(block["text"])
        encoded = pa.record_batch(
            {"node": block["node"], "codes": to_lists(codes, bounds)}
        )
        yield encoded.filter(pc.equal(digests, block["digest"]))
