"""Byte-level byte-pair encoding (BPE) with ranked merges, and the matching decoder.

Encoding runs as three steps in a single stage, with no shuffle. An Arrow step splits the texts into
words and dictionary-encodes them. Spark higher-order functions then apply the merges to the bytes
of each new word, looking up ranks in a literal map. A second Arrow step expands each dictionary
index into that word's token ids.
"""

import base64
import heapq
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.expressions import large_literal, let
from marketlens.llm.word_arrays import text_blocks, to_lists
from marketlens.llm.word_numbers import TokenIdCache, WordDictionary
from marketlens.llm.word_split import SPLIT_PATTERN, WordSplitter
from marketlens.llm.workers import limit_arrow_batch_size, broadcast_with_code

Ranks = dict[bytes, int]

# Each task encodes a distinct word only once, so small partitions are coalesced up to this size.
_TASK_BYTES = 128 << 20
_BLOCK_BYTES = 4 << 20

# The fold in `_word_ids` is quadratic in word length, so longer words use a heap-based merge.
_LONGEST_FOLDED = 250

# Spark map lookups are linear scans, so the rank map is sharded by token hash.
_RANK_SHARDS = 1 << 14

# Each part of a word is bit-packed into one integer. The lowest byte is its 1-based start position,
# the next byte is its index among the parts, and the upper bits are the rank of its merge with the
# next part. The minimum packed value therefore identifies the next merge.
_START_MASK = 0xFF
_INDEX_SHIFT = 8
_RANK_SHIFT = 16
_NO_RANK = 2**31 << _RANK_SHIFT


def read_ranks(path: str) -> Ranks:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is its id."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize each full `text` and return `doc_id` and `token_ids`, without special tokens.

    A match of `pattern` that is already a token is emitted as is. Otherwise the lowest-ranked
    adjacent pair is merged until no merge applies, with ties going to the leftmost pair. Null or
    empty text yields no ids. Each input row produces one output row, even if its `doc_id` is null
    or duplicated. Other columns are dropped.
    """
    if not all(bytes([byte]) in ranks for byte in range(256)) or b"" in ranks:
        raise ValueError("the ranks must hold every single byte and no empty token")
    if not all(0 <= rank < 2**31 for rank in ranks.values()):
        raise ValueError("ranks must be non-negative ints")
    spark = docs.sparkSession
    text = F.make_valid_utf8(F.col("text").cast("string"))
    limit_arrow_batch_size(spark)
    estimated_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_partitions = min(
        max(spark.sparkContext.defaultParallelism, estimated_bytes // _TASK_BYTES),
        2**31 - 1,
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), text.alias("text")).coalesce(
        num_partitions
    )
    splitter = broadcast_with_code(spark, WordSplitter.of(pattern))
    blocks = texts.mapInArrow(
        partial(
            _dictionary_encode_words,
            splitter=splitter,
            ranks=broadcast_with_code(spark, ranks),
        ),
        "doc_ids array<bigint>, bounds array<int>, numbers binary, known int, "
        "new_words array<binary>, new_ids array<array<int>>",
    )

    def encode_new_words(rank_map: Column) -> Column:
        return F.zip_with(
            "new_words",
            "new_ids",
            lambda word, ids: F.coalesce(ids, _word_ids(word, rank_map)),
        )

    encoded_blocks = blocks.withColumn(
        "new_ids", let(_rank_map(ranks), encode_new_words)
    ).drop("new_words")
    return encoded_blocks.mapInArrow(
        _expand_to_token_ids, "doc_id bigint, token_ids array<int>"
    )


def decode(token_ids: Column, ranks: Ranks) -> Column:
    """Decode token ids to bytes. Null input returns null, and unknown ids are skipped."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return _concat_pieces(token_ids, pieces)


def to_little_endian(token_ids: Column, ranks: Ranks) -> Column:
    """Serialize token ids as little-endian uint32, the format that training loaders memory-map."""
    pieces = [struct.pack("<I", rank) for rank in range(max(ranks.values()) + 1)]
    return _concat_pieces(token_ids, pieces)


def _concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    # Cast to string: Spark only concatenates strings in linear time, and they can hold any bytes.
    lookup = large_literal(
        [_encode_base64(piece) for piece in pieces], "array<binary>"
    ).cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(lookup, token_id)), ""
    ).cast("binary")


def _encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def _rank_map(ranks: Ranks) -> Column:
    """Build the sharded map from token bytes to rank, with ranks pre-shifted by `_RANK_SHIFT`."""
    shards = [[] for _ in range(_RANK_SHARDS)]
    for token, rank in ranks.items():
        entry = {"t": _encode_base64(token), "r": rank << _RANK_SHIFT}
        shards[zlib.crc32(token) % _RANK_SHARDS].append(entry)
    entries = large_literal(shards, "array<array<struct<t: binary, r: bigint>>>")
    return F.transform(entries, lambda shard: F.map_from_entries(shard))


def _word_ids(word: Column, rank_map: Column) -> Column:
    """Encode a word by folding BPE merges over its parts: initially its bytes and an end marker."""
    word_length = F.length(word)
    index_unit = 1 << _INDEX_SHIFT

    def lookup_rank(token: Column) -> Column:
        return rank_map[F.crc32(token).bitwiseAND(_RANK_SHARDS - 1)][token]

    def get_low_byte(part: Column) -> Column:
        return part.bitwiseAND(_START_MASK).cast("int")

    def lookup_span_rank(first: Column, end: Column) -> Column:
        return let(
            F.substring(word, get_low_byte(first), get_low_byte(end - first)),
            lookup_rank,
        )

    def with_rank(part: Column, pair_rank: Column) -> Column:
        position_bits = part.bitwiseAND((1 << _RANK_SHIFT) - 1)
        return F.coalesce(pair_rank, F.lit(_NO_RANK)).bitwiseOR(position_bits)

    def merge_at(parts: Column, index: Column) -> Column:
        def update_part(part: Column, i: Column) -> Column:
            reranked = with_rank(part, lookup_span_rank(part, F.get(parts, i + 3)))
            reindexed = F.when(i > index, part - index_unit).when(i < index - 1, part)
            return reindexed.otherwise(reranked)

        return F.transform(F.array_remove(parts, parts[index + 1]), update_part)

    def merge_best_pair(parts: Column, _: Column) -> Column:
        def merge(min_part: Column) -> Column:
            merged = let(
                get_low_byte(F.shiftright(min_part, _INDEX_SHIFT)),
                partial(merge_at, parts),
            )
            return F.when(min_part < _NO_RANK, merged).otherwise(parts)

        return let(F.array_min(parts), merge)

    def to_token_ids(parts: Column) -> Column:
        def to_token_id(part: Column, i: Column) -> Column:
            return F.shiftright(lookup_span_rank(part, parts[i + 1]), _RANK_SHIFT).cast(
                "int"
            )

        return F.transform(F.slice(parts, 1, F.size(parts) - 1), to_token_id)

    def rank_byte_pair(part: Column, i: Column) -> Column:
        return with_rank(
            part,
            F.when(i + 1 < word_length, let(F.substring(word, i + 1, 2), lookup_rank)),
        )

    step = F.lit(index_unit + 1).cast("bigint")
    initial_parts = F.transform(
        F.sequence(F.lit(1), word_length * step + 1, step), rank_byte_pair
    )
    merged_ids = F.aggregate(
        F.sequence(F.lit(2), word_length), initial_parts, merge_best_pair, to_token_ids
    )
    whole_word_ids = F.array(F.shiftright(lookup_rank(word), _RANK_SHIFT).cast("int"))
    return F.when(lookup_rank(word).isNull(), merged_ids).otherwise(whole_word_ids)


def _merge_by_heap(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a long word using a heap, with the same merge order as `_word_ids`."""
    if word in ranks:
        return [ranks[word]]
    next_start = list(range(1, len(word) + 3))
    prev_start = list(range(-1, len(word)))
    heap = []

    def push_candidate(start: int) -> None:
        end = next_start[next_start[start]]
        if end <= len(word) and (rank := ranks.get(word[start:end])) is not None:
            heapq.heappush(heap, (rank, start, end))

    for start in range(len(word)):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_start[start]
        if middle and next_start[middle] == end:
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            push_candidate(start)
            if start:
                push_candidate(prev_start[start])
    return [
        ranks[word[start:end]]
        for start, end in enumerate(next_start[: len(word)])
        if end
    ]


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch], splitter: Broadcast, ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of texts, with word indices (`numbers`) and text offsets (`bounds`).

    Indices below `known` refer to the same dictionary entries as in the previous row; the rest
    refer to `new_words`. Their `new_ids` are null, except for words longer than `_LONGEST_FOLDED`.
    """
    dictionary = WordDictionary()
    for block in text_blocks(batches, _BLOCK_BYTES):
        words = splitter.value.split(block["text"])
        word_indices, num_known, new_words = dictionary.number(words.values)
        new_ids = [None] * len(new_words)
        for i in np.flatnonzero(
            pc.binary_length(new_words).to_numpy() > _LONGEST_FOLDED
        ):
            new_ids[i] = _merge_by_heap(new_words[i].as_py(), ranks.value)
        yield pa.record_batch(
            {
                "doc_ids": _to_single_row(block["doc_id"]),
                "bounds": _to_single_row(words.offsets),
                "numbers": [word_indices.tobytes()],
                "known": pa.array([num_known], pa.int32()),
                "new_words": _to_single_row(new_words.cast(pa.binary())),
                "new_ids": _to_single_row(pa.array(new_ids, pa.list_(pa.int32()))),
            }
        )


def _to_single_row(values: pa.Array) -> pa.ListArray:
    return to_lists(values, [0, len(values)])


def _expand_to_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand word indices to token ids. Rows must come from the same task, in original order."""
    cache = TokenIdCache()
    for batch in batches:
        for doc_ids, bounds, word_indices, num_known, new_ids in zip(*batch.columns):
            cache.learn(num_known.as_py(), new_ids.values)
            ids = cache.spell_out(
                np.frombuffer(word_indices.as_py(), np.int32), bounds.values
            )
            yield pa.record_batch({"doc_id": doc_ids.values, "token_ids": ids})
