"""Seeded random draws that do not depend on partitioning.

``rand(seed)`` gives different values when the data is split differently, so a
rerun or a retried task could change a generated table. Here a draw is a pure
function of (seed, purpose, row key): the 64-bit xxHash of those values, its top
53 bits scaled to [0, 1). The hash is a built-in expression, so draws stay in
generated code and cost no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """An independent uniform draw in [0, 1) for each distinct (seed, purpose, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def index_below(u: Column, n: Column | int) -> Column:
    """``floor(u * n)``: a uniform index in [0, n) from a draw ``u``."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.floor(u * n_col).cast("long")
