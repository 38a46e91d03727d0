"""Joins that stay balanced when one key holds a large share of the rows.

A placeholder person id left by scrubbing can carry a third of all sign-ups.
Adaptive execution splits the partition of such a key, by the sizes it measures, so no
list of heavy keys is needed.  It does so only in left and inner joins, and only if
both sides are shuffled for the join itself.  So an anti join is written as a left join
whose matched rows are dropped, and a hash of the keys is joined on as well: a side that
was grouped by the keys before would otherwise come without a shuffle of its own.  One bit
of that hash is enough, and unlike a whole one it hardly makes the moved rows longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """``big.join(small, keys, how)`` for ``left``, ``inner`` and ``left_anti``,
    in a form that adaptive execution can split.  NULL keys match nothing."""
    if how == "left_anti":
        marked = small.select(*keys).distinct().withColumn("_matched", F.lit(True))
        return skew_safe_join(big, marked, keys).where(F.col("_matched").isNull()).select(*big.columns)
    hashed = F.xxhash64(*keys) > 0
    return big.withColumn("_keys", hashed).join(small.withColumn("_keys", hashed), [*keys, "_keys"], how).drop("_keys")
