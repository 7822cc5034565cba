"""Compact MinHash document fingerprints for estimating the Jaccard similarity of word shingles.

A single hash function assigns shingles to bins, and each bin keeps its minimum (Li, Owen and Zhang,
"One Permutation Hashing", 2012). An empty bin copies the first non-empty bin in its own random
probe order (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only
the lowest bits of each bin are stored (Li and König, "b-Bit Minwise Hashing", 2010). Every step
is a per-row column expression, so no shuffle is needed.
"""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.expressions import large_literal, let, total, extract_words
from marketlens.llm.frames import (
    with_columns_evaluated_once,
    stashed_columns,
    restore_columns,
    stash_columns,
)

# Number of probes to try before scanning the full probe order. These almost always find a value.
_DIRECT_PROBES = 6


@dataclass(frozen=True)
class OnePermutationMinHash:
    """A MinHash configuration. Fingerprints are comparable only if their configurations match."""

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.bins.bit_count() != 1:
            raise ValueError("bits must be 1, 2, 4, 8 or 16, and bins a power of two")
        if self.bins * self.bits < 64 or self.shingle_words < 1:
            raise ValueError(
                "a fingerprint needs at least 64 bits, and a shingle at least a word"
            )

    def add_to(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of each full text as `output_col`, an array of bigints.

        Texts with the same word sequence get the same fingerprint. A text shorter than a shingle
        counts as one shingle, and null is treated as empty. Rows are independent, so null or
        duplicate ids have no effect. Other columns are preserved unless `output_col` replaces one.
        """
        shifted_cols = {
            f"from_{offset}": F.slice("words", offset + 1, F.size("words"))
            for offset in range(self.shingle_words)
        }
        df = with_columns_evaluated_once(
            stash_columns(docs, text=F.col(text_col)), words=extract_words("text")
        )
        df = with_columns_evaluated_once(df, **shifted_cols)
        df = with_columns_evaluated_once(df, hashes=_shingle_hashes(list(shifted_cols)))
        df = with_columns_evaluated_once(df, ordered=F.sort_array("hashes"))
        df = with_columns_evaluated_once(
            df, bins=let(self._bin_minima(F.col("ordered")), self._by_bin)
        )
        df = with_columns_evaluated_once(df, samples=self._densified(F.col("bins")))
        df = with_columns_evaluated_once(df, packed=self._packed(F.col("samples")))
        return restore_columns(
            df.select(*stashed_columns(df), F.col("packed").alias(output_col)),
            output_col,
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints; null if either is null.

        Corrects for chance collisions in the stored bits, which have probability `2 ** -bits`.
        """
        low_bit_mask = _to_signed_int64(
            sum(1 << shift for shift in range(0, 64, self.bits))
        )

        def count_differing_bins(a: Column, b: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(_bitwise_or_all(shifted).bitwiseAND(low_bit_mask))

        match_rate = (
            1 - total(F.zip_with(left, right, count_differing_bins)) / self.bins
        )
        collision_prob = 2.0**-self.bits
        estimate = (match_rate - collision_prob) / (1 - collision_prob)
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _bin(self, shingle_hash: Column) -> Column:
        """Return the hash's high bits as its bin index, so sorting hashes groups them by bin."""
        return F.shiftrightunsigned(shingle_hash, 65 - self.bins.bit_length())

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        def is_first_in_bin(shingle_hash: Column, i: Column) -> Column:
            return ~self._bin(shingle_hash).eqNullSafe(
                self._bin(F.get(sorted_hashes, i - 1))
            )

        return F.filter(sorted_hashes, is_first_in_bin)

    def _by_bin(self, minima: Column) -> Column:
        """Return an array of minimum hashes indexed by bin, with null for empty bins."""
        bin_indices = large_literal(list(range(self.bins)), "array<bigint>")
        min_by_bin = F.map_from_arrays(
            F.transform(minima, lambda min_hash: self._bin(min_hash)), minima
        )
        return let(
            min_by_bin,
            lambda min_by_bin: F.transform(bin_indices, lambda i: min_by_bin[i]),
        )

    def _densified(self, bins: Column) -> Column:
        def sample_bin(probes: Column, bin_index: Column) -> Column:
            direct_lookups = (
                bins[probes[attempt]]
                for attempt in range(min(_DIRECT_PROBES, self.bins))
            )
            fallback = bins[F.filter(probes, lambda probe: bins[probe].isNotNull())[0]]
            # Salt with the bin index so that copies of a sample have independent chance collisions.
            hashed = F.xxhash64(F.coalesce(*direct_lookups, fallback), bin_index)
            return hashed.bitwiseAND((1 << self.bits) - 1)

        probe_orders = [self.probe_order(bin_index) for bin_index in range(self.bins)]
        return F.transform(large_literal(probe_orders, "array<array<int>>"), sample_bin)

    def probe_order(self, bin_index: int) -> list[int]:
        """Return the bins to probe when sampling `bin_index`, starting with that bin itself."""

        def sort_key(other: int) -> bytes:
            return (
                b""
                if other == bin_index
                else hashlib.sha256(b"%d:%d" % (bin_index, other)).digest()
            )

        return sorted(range(self.bins), key=sort_key)

    def _packed(self, samples: Column) -> Column:
        samples_per_word = 64 // self.bits
        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(samples_per_word)),
            lambda start: _bitwise_or_all(
                F.shiftleft(samples[start + i], i * self.bits)
                for i in range(samples_per_word)
            ),
        )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    digits = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def _shingle_hashes(shifted_cols: list[str]) -> Column:
    """Hash each shingle. Column `shifted_cols[i]` holds the words from offset `i` onwards."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(shifted_cols[-1]) - 1, F.lit(0)))
    return F.transform(
        starts, lambda start: F.xxhash64(*(F.get(col, start) for col in shifted_cols))
    )


def _bitwise_or_all(columns: Iterable[Column]) -> Column:
    return reduce(lambda acc, x: acc.bitwiseOR(x), columns)


def _to_signed_int64(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
