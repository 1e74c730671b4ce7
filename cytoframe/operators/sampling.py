"""Reproducible uniform subsamples per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group: str, identity: Sequence[str], size: int, seed: int) -> DataFrame:
    """At most `size` distinct rows per group, chosen uniformly without replacement.

    Every row gets a pseudo-random key hashed from (seed, identity), so copies
    of one row share a key and the pick does not depend on partitioning.  The
    rows with the `size` smallest keys form the sample: a uniformly random
    subset.  The rank filter is planned with a partial per-task limit before
    the shuffle, so a huge group sends at most `size` rows per task.
    """
    identity = list(identity)
    keyed = df.withColumn("_key", F.xxhash64(F.lit(seed), *identity))
    w = Window.partitionBy(group).orderBy("_key", *identity)
    return (keyed.withColumn("_rank", F.dense_rank().over(w))
            .where(F.col("_rank") <= size)
            .dropDuplicates(identity)
            .drop("_key", "_rank"))
