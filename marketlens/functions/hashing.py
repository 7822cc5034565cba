"""Hash functions and deterministic, hash-based random values.

`rand()` depends on how rows are partitioned and can change when a task is retried. These values
depend only on a seed and the row's key, so they are stable across repartitioning and retries.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The number of trailing zero bits in each non-zero hexadecimal digit.
_HEX_DIGITS = "123456789abcdef"
_ZERO_BITS = "010201030102010"

# Thirteen hexadecimal digits are 52 bits, which a double represents exactly even after adding 0.5.
_UNIFORM_DIGITS = 13


def fresh_seed() -> int:
    """Generate a cryptographically secure random seed."""
    return secrets.randbits(128)


def trailing_zeros(text: Column | str) -> Column:
    """Count the trailing zero bits in the SHA-256 digest of the text's UTF-8 bytes."""
    trimmed_digest = F.rtrim(F.sha2(text, 256), F.lit("0"))
    last_digit_zeros = F.translate(
        F.substring(trimmed_digest, -1, 1), _HEX_DIGITS, _ZERO_BITS
    ).cast("int")
    return 4 * (64 - F.octet_length(trimmed_digest)) + last_digit_zeros


def random_priority(key: Sequence[Column | str], seed: int, namespace: str) -> Column:
    """Return a uniform random bigint per key. Different namespaces give independent values."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *key)


def salt(
    key: Sequence[str], num_salts: Column | int, namespace: str = "salt"
) -> Column:
    """Return a uniform random salt in [0, `num_salts`) per key."""
    return F.pmod(random_priority(key, 0, namespace), F.lit(num_salts))


def laplace_noise(key: Sequence[str], seed: int, scale: float) -> Column:
    """Sample zero-mean Laplace noise for each key.

    The hash is cryptographic, so knowing some samples doesn't reveal the seed or other samples.
    Different scales give independent samples, since two multiples of one sample would reveal it.
    """
    secret = F.lit(f"noise:{seed}:{float(scale)}:")
    digest = F.sha2(F.concat(secret, F.xxhash64(*key).cast("string")), 256)
    bits = F.conv(F.substring(digest, 1, _UNIFORM_DIGITS), 16, 10).cast("bigint")
    centred_uniform = (bits + 0.5) / 16.0**_UNIFORM_DIGITS - 0.5
    return -scale * F.signum(centred_uniform) * F.log1p(-2 * F.abs(centred_uniform))
