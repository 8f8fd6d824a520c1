"""Repeatable uniform draws keyed by a column value.

A draw must not depend on partitioning, row order or the number of tasks, so it is a pure
function of (salt, seed, key): the first eight hex digits of md5('<salt>:<seed>:<key>') read
as an unsigned 32-bit integer and divided by 2^32, giving a double in [0, 1).
The salts used by the library keep independent draws apart:
'anchor' (negative anchor line), 'keep' (negative downsampling), 'split' (train/validation)
and 'fold' (cross-validation fold).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def uniform_draw(salt: str, key: Column | str, seed: int = 42) -> Column:
    """Uniform double in [0, 1) determined by salt, seed and the key's text."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:{seed}:"), key_col.cast("string"))
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("double") / F.lit(TWO_TO_32)
