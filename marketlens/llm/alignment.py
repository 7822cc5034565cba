"""Banded, bit-parallel edit distance (Ukkonen, 1985; Myers, 1999)."""

import numpy as np

# Number of columns to process before sliding the band down.
_STRIP_SIZE = 1024


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between `a` and `b` is at most `limit`."""
    shorter, longer = (a, b) if len(a) <= len(b) else (b, a)
    if len(longer) - len(shorter) > limit:
        return False
    # Lower bound: each symbol of the longer sequence that is absent from the shorter costs an edit.
    alphabet = set(shorter.tolist())
    num_missing = len(longer) - sum(map(alphabet.__contains__, longer.tolist()))
    if num_missing > limit:
        return False
    # For very long texts the distance is usually far below the limit, so try a narrow band first.
    narrow_limit = max(2 * num_missing, len(longer) - len(shorter), _STRIP_SIZE)
    if (
        2 * narrow_limit < limit
        and banded_distance(shorter, longer, narrow_limit) <= limit
    ):
        return True
    return banded_distance(shorter, longer, limit) <= limit


def banded_distance(
    shorter: np.ndarray, longer: np.ndarray, limit: int, strip_size: int = _STRIP_SIZE
) -> int:
    """Return the edit distance if it is at most `limit`, otherwise some value above `limit`.

    Only the DP matrix rows reachable by an alignment within the limit are stored. Bit `i` of the
    vertical delta vector `vp` (or `vn`) is set if the cost increases (or decreases) by one from
    row `top + i` to the next.
    """
    length_diff = len(longer) - len(shorter)
    if length_diff > limit or not len(shorter):
        return length_diff
    margin = (limit - length_diff) // 2
    top = bottom = cost_at_top = vp = vn = 0
    for start in range(0, len(shorter), strip_size):
        symbols = shorter[start : start + strip_size].tolist()
        new_bottom = min(len(longer), start + len(symbols) + length_diff + margin)
        vp |= _low_bits_mask(new_bottom - bottom) << (bottom - top)
        shift = max(0, start - margin) - top
        cost_at_top += (vp & _low_bits_mask(shift)).bit_count() - (
            vn & _low_bits_mask(shift)
        ).bit_count()
        top = top + shift
        bottom = new_bottom
        vp = vp >> shift
        vn = vn >> shift

        match_masks = dict.fromkeys(symbols, 0)
        band_mask = _low_bits_mask(bottom - top)
        for row, symbol in enumerate(longer[top:bottom].tolist()):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << row
        for symbol in symbols:
            match_mask = match_masks[symbol]
            diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp = (vn | ~(diagonal_zero | vp)) << 1 | 1
            vp = ((vp & diagonal_zero) << 1 | ~(diagonal_zero | hp)) & band_mask
            vn = hp & diagonal_zero & band_mask
        cost_at_top += len(symbols)
    return cost_at_top + vp.bit_count() - vn.bit_count()


def _low_bits_mask(num_bits: int) -> int:
    return (1 << num_bits) - 1
