"""Exact medians of many columns at once, per group or over all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytoframe.functions.geometry import is_finite
from cytoframe.session import run_folder

# A sketch of this size is off by at most 0.24 % of the ranks with 99 % certainty; the band reaches four times as far to both sides.
SKETCH_SIZE = 2048
BAND = (0.49, 0.51)


def _bands(columns: Sequence[str], name: str) -> list[Column]:
    """<name>_<c> for every column's sketch: two values that enclose its median, or null if it holds no value."""
    return [F.when(F.kll_sketch_get_n_double(c) > 0, F.kll_sketch_get_quantile_double(c, F.array(*map(F.lit, BAND)))).alias(f"{name}_{c}")
            for c in columns]


def _counted(cells: DataFrame, columns: Sequence[str], keys: Sequence[str], bands: Sequence[str]) -> DataFrame:
    """keys, marker, bands, c: the finite values, counted by where they lie.

    A column named as a band holds the value if that band does, else the infinity on the value's side.
    """
    values = [F.struct(F.lit(c).alias("marker"), F.col(c).alias("value"), *[F.col(f"{b}_{c}").alias(b) for b in bands])
              for c in columns]
    value = F.col("value")
    placed = [F.when(value < F.col(b)[0], float("-inf")).when(value > F.col(b)[1], float("inf")).otherwise(value).alias(b)
              for b in bands]
    return (cells.select(*keys, F.inline(F.array(*values))).where(is_finite(value))
            .groupBy(*keys, "marker", *placed).agg(F.count(F.lit(1)).alias("c")))


def _middles(counted: DataFrame, keys: Sequence[str], band: str) -> DataFrame:
    """keys, n, median, from values counted by where they lie."""
    low, high = F.lit(float("-inf")), F.lit(float("inf"))
    counts = counted.groupBy(*keys, F.col(band).alias("value")).agg(F.sum("c").alias("c"))
    group = Window.partitionBy(*keys)
    ranked = counts.select(*keys, "value", F.sum("c").over(group).alias("n"),
                           F.sum("c").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))
    middle = ranked.groupBy(*keys).agg(
        F.max("n").alias("n"), F.min(F.when(F.expr("2 * upto >= n"), F.col("value"))).alias("lower"),
        F.min(F.when(F.expr("2 * upto > n"), F.col("value"))).alias("upper"))
    outside = (F.col("lower") == low) | (F.col("upper") == high)
    median = F.when(outside, F.raise_error(F.lit("the band missed a median")).cast("double")).otherwise(
        (F.col("lower") + F.col("upper")) / 2)
    return middle.select(*keys, "n", median.alias("median"))


def column_medians(cells: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), few: bool = False,
                   overall: bool = False) -> DataFrame:
    """keys, marker, n, median: exact median of the finite values of each column in each group.

    An even number of values gives the mean of the middle two; a column
    without finite values in a group has no row, nor has a group with a null
    key.  A sketch encloses each median in a narrow band; values outside it
    are only counted, which happens before the shuffle, so a group of any size
    sends on about a fiftieth of its values.  With `few` groups, the bands are
    broadcast, so that a large group stays spread over many tasks.

    With `overall`, column overall is the column's median over all rows, those
    with a null key too.  It needs no scan of its own: the groups' sketches
    are merged, and values are counted once by where they lie in both bands.
    These counts are written to the shared folder.
    """
    cells = cells.select(*keys, *columns)
    sketches = cells.groupBy(*keys).agg(*[
        F.kll_sketch_agg_double(F.when(is_finite(F.col(c)), F.col(c)), F.lit(SKETCH_SIZE)).alias(c) for c in columns])
    if not keys:
        banded = cells.crossJoin(F.broadcast(sketches.select(_bands(columns, "all"))))
        return _middles(_counted(banded, columns, [], ["all"]), ["marker"], "all")
    own = sketches.select(*[F.col(k).alias(f"own_{k}") for k in keys], *_bands(columns, "own"))
    # Rows with a null key find their band too, because they count overall.
    banded = cells.join(F.broadcast(own) if few else own, [F.col(k).eqNullSafe(F.col(f"own_{k}")) for k in keys])
    if not overall:
        return _middles(_counted(banded.dropna(subset=list(keys)), columns, keys, ["own"]), [*keys, "marker"], "own")
    merged = sketches.agg(*[F.kll_merge_agg_double(c).alias(c) for c in columns])
    banded = banded.crossJoin(F.broadcast(merged.select(_bands(columns, "all"))))
    folder = run_folder(cells.sparkSession, "median-counts")
    _counted(banded, columns, keys, ["own", "all"]).write.parquet(folder)
    counted = cells.sparkSession.read.parquet(folder)
    everywhere = _middles(counted, ["marker"], "all").select("marker", F.col("median").alias("overall"))
    return _middles(counted.dropna(subset=list(keys)), [*keys, "marker"], "own").join(F.broadcast(everywhere), "marker").select(
        *keys, "marker", "n", "median", "overall")
