"""Reproducible uniform draws from a seed, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(seed: Column, index: Column, coordinate: Column) -> Column:
    """u in [0, 1): the first 8 hex digits of md5('seed:index:coordinate') / 2^32."""
    text = F.concat_ws(":", seed.cast("string"), index.cast("string"), coordinate.cast("string"))
    digits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return digits / F.lit(4294967296.0)
