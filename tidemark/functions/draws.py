"""Seeded pseudo-random draws as column expressions.

Every draw is a hash of the seed, a purpose tag and the row's own key, so results do not depend
on partitioning, task order or retries, and a lost executor recomputes exactly the same values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_53 = (1 << 53) - 1


def bits(seed: int, purpose: str, *keys: Column) -> Column:
    """A 64-bit hash of (seed, purpose, keys)."""
    return F.xxhash64(F.lit(seed), F.lit(purpose), *keys)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A double in [0, 1) from 53 hash bits."""
    return bits(seed, purpose, *keys).bitwiseAND(F.lit(_MASK_53)).cast("double") / F.lit(
        float(1 << 53)
    )


def integer(seed: int, purpose: str, low: Column | int, high: Column | int, *keys: Column) -> Column:
    """An integer in [low, high], both inclusive."""
    low = F.lit(low) if isinstance(low, int) else low
    high = F.lit(high) if isinstance(high, int) else high
    span = (high - low + 1).cast("double")
    return (low + F.floor(uniform(seed, purpose, *keys) * span)).cast("long")


def uuid4(seed: int, purpose: str, *keys: Column) -> Column:
    """A version-4 UUID in lower-case 8-4-4-4-12 form, from 128 hash bits."""
    first = F.lpad(F.lower(F.hex(bits(seed, purpose + "/hi", *keys))), 16, "0")
    second = F.lpad(F.lower(F.hex(bits(seed, purpose + "/lo", *keys))), 16, "0")
    variant = F.lit("89ab").substr((F.conv(second.substr(1, 1), 16, 10).cast("int") % 4) + 1, F.lit(1))
    return F.concat_ws(
        "-",
        first.substr(1, 8),
        first.substr(9, 4),
        F.concat(F.lit("4"), first.substr(14, 3)),
        F.concat(variant, second.substr(2, 3)),
        second.substr(5, 12),
    )
