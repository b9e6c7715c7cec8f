"""Keyed, seeded selection that does not depend on partitioning or file layout.

A row is chosen when the lowercase hex md5 of ``"<seed>:<key>"`` sorts below a
threshold. The threshold for a fraction f is f * 2^32 rounded to the nearest
integer, written as 8 hex digits (0.1 gives 1999999a, 0.2 gives 33333333), so rows chosen at fraction f are also chosen at any larger fraction
with the same seed, and every row with the same key falls on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fraction_threshold(fraction: float) -> str:
    """Eight hex digits t such that md5 prefixes below t cover ``fraction`` of the hash space."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    value = min(round(fraction * 2**32), 2**32)
    if value == 2**32:
        return "g"  # sorts above every hex digit, so every row is chosen
    return f"{value:08x}"


def key_hash(key: str | Column, seed: int) -> Column:
    """Lowercase hex md5 of the seed, a colon and the key in decimal text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def hash_below(key: str | Column, seed: int, fraction: float) -> Column:
    """True for the keys whose seeded hash falls in the first ``fraction`` of the hash space."""
    return key_hash(key, seed) < F.lit(fraction_threshold(fraction))
