"""Packing documents into training sequences that need no padding and never mix documents.

Each document is split into pieces with power-of-two lengths. Pieces of the same length form a
bucket from which batches are sampled (Pouransari et al., "Dataset Decomposition", 2024). Tokens
are written once and never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import with_join_hint
from marketlens.llm.tokenizer import TextTokenizer
from marketlens.llm.word_arrays import counts_to_bounds, from_lists, text_blocks
from marketlens.llm.workers import limit_arrow_batch_size, broadcast_with_code
from marketlens.sources.scratch import checkpoint, materialise_to_parquet

_BLOCK_BYTES = 4 << 20

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary, place bigint"


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and return one row per piece.

    A document is split into as many `max_length` pieces as fit, then one per set bit of the
    remaining length, longest first. Each row has `doc_id`, `start`, `length`, `doc_tokens`, and
    `token_ids` encoded as little-endian uint32. Each piece is its own sequence, so `offset` is
    always 0. `sequence_id` is contiguous from 0, ordered by descending bucket length and then by
    input order.

    A null or empty text yields the single token `end_id`. Every input row is packed, even if its
    id is null or duplicated. Other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = TextTokenizer(Path(tokenizer_file).read_text("utf-8"))
    broadcast_tokenizer = broadcast_with_code(docs.sparkSession, tokenizer)
    split_docs = partial(
        _split_into_pieces,
        tokenizer=broadcast_tokenizer,
        end_id=end_id,
        max_length=max_length,
    )
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    texts = docs.select(F.col("doc_id").cast("bigint"), text)
    pieces = materialise_to_parquet(
        texts.mapInArrow(split_docs, _PIECE_SCHEMA).withColumn(
            "task", F.spark_partition_id()
        )
    )
    return pieces.join(
        with_join_hint(_task_id_offsets(pieces)), ["length", "task"]
    ).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        (F.col("first_id") + F.col("place")).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
        "token_ids",
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces as Parquet, partitioned by `length`. The path must not already exist."""
    pieces.write.partitionBy("length").parquet(path)


def _task_id_offsets(pieces: DataFrame) -> DataFrame:
    """Compute the first sequence id per (`length`, `task`) as a running total of piece counts."""
    counts = checkpoint(pieces.groupBy("length", "task").count())
    bucket_sizes = counts.groupBy("length").sum("count").collect()
    bucket_offset = sum(
        (F.col("length") < length).cast("bigint") * size
        for length, size in bucket_sizes
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    return counts.select(
        "length",
        "task",
        (running_total - F.col("count") + bucket_offset).alias("first_id"),
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    max_length: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one task's pieces. `place` is a piece's task-local index within its length bucket."""
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    next_position = np.zeros(len(bucket_lengths), np.int64)
    for block in text_blocks(batches, _BLOCK_BYTES):
        token_ids, bounds = from_lists(tokenizer.value.encode(block["text"]))
        token_ids = np.insert(token_ids, bounds[1:], end_id)
        doc_lengths = np.diff(bounds) + 1
        piece_counts = doc_lengths[:, None] // bucket_lengths
        piece_counts[:, 1:] %= 2
        doc_idx, bucket_idx = np.divmod(
            np.repeat(np.arange(piece_counts.size), piece_counts.ravel()),
            len(bucket_lengths),
        )
        piece_bounds = counts_to_bounds(bucket_lengths[bucket_idx])
        positions = np.empty(len(doc_idx), np.int64)
        for bucket, num_pieces in enumerate(piece_counts.sum(axis=0)):
            positions[bucket_idx == bucket] = next_position[bucket] + np.arange(
                num_pieces
            )
            next_position[bucket] += num_pieces
        buffers = [
            None,
            pa.py_buffer((4 * piece_bounds).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "start": piece_bounds[:-1] - counts_to_bounds(doc_lengths)[doc_idx],
                "length": bucket_lengths[bucket_idx],
                "doc_tokens": doc_lengths[doc_idx],
                "token_ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
                "place": positions,
            }
        )
