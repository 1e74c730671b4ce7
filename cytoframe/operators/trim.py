"""Scoring cells against a saved model and trimming each cluster to a quota.

The trim keeps, per cluster, the floor(keep * stored size) cells nearest to
the centroid, ties broken by x, y, z.  The quota comes from the size stored
in the model, not from the cells now in the cluster.

A window partitioned by cluster would put every cell of a cluster (a third
of the data or more) in one task.  Instead the boundary is located in two steps:

1. cells are counted by cluster and narrow range of distance, before the
   shuffle, which tells the range that the quota ends in;
2. only the cells in that range are grouped into distinct (distance, x, y, z)
   tuples and ranked, which gives the tuple that the quota ends at.

Cells before that tuple are kept and cells behind it are dropped by comparing
them with it, without any shuffle.  Copies of the tuple itself are identical in
the output columns, so the right number of them is emitted from a distributed
range.  Nothing is capped or sampled: the result equals the window form row for row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytoframe.functions.geometry import distance, nearest_centroid
from cytoframe.operators.kmeans import Model
from cytoframe.schema import KEEP_FRACTION
from cytoframe.session import run_folder

TUPLE_COLS = ["distance", "x", "y", "z"]
ACCURACY = 4096  # ranges of distance for every doubling
COPIES = 1 << 20  # copies of one cell that a task emits


def score(points: DataFrame, model: Model, keep: Sequence[str] = ()) -> DataFrame:
    """Label points with their nearest centroid, its stored size and the distance.

    Output: keep..., x, y, z, cluster_id, n_points, distance.  A point with no
    finite distance gets cluster -1, size 0 and the largest double.
    """
    nc = nearest_centroid("x", "y", "z", model)
    return points.select(*keep, "x", "y", "z", nc.alias("nearest")).select(
        *keep, "x", "y", "z",
        F.col("nearest.cluster_id").alias("cluster_id"),
        F.col("nearest.n_points").alias("n_points"),
        F.col("nearest.distance").alias("distance"))


def centroid_distances(points: DataFrame, model: Model, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (point, centroid): keep..., cluster_id, distance.

    The centroids are literals in an array that each point explodes, so the
    pairs are produced inside one task per point partition with no join.
    """
    pairs = [F.struct(F.lit(int(cid)).alias("cluster_id"),
                      distance(F.col("x"), F.col("y"), F.col("z"), cx, cy, cz).alias("distance"))
             for cid, _n, cx, cy, cz in sorted(model, key=lambda c: c[0])]
    if not pairs:
        return points.select(*keep, F.lit(None).cast("int").alias("cluster_id"),
                             F.lit(None).cast("double").alias("distance")).limit(0)
    return points.select(*keep, F.explode(F.array(*pairs)).alias("p")).select(
        *keep, "p.cluster_id", "p.distance")


def quota_of(stored: int, keep: float = KEEP_FRACTION) -> int:
    """floor(keep * stored) in double arithmetic; never negative."""
    return max(0, int(math.floor(float(keep) * float(stored))))


@dataclass
class TrimPlan:
    """Where each group's quota ends."""
    limits: list  # (*group key, distance, x, y, z): cells before it are kept, cells behind it dropped
    ends: list  # (*group key, distance, x, y, z, copies to keep, copies to drop) of the limits that are cells
    partitions: int = 1  # partitions of the scored cells


def _range_of(accuracy: int) -> Column:
    """Number of the distance's range, `accuracy` of them for every doubling; a distance of 0 has one of its own."""
    return F.coalesce(F.floor(F.log2("distance") * accuracy), F.lit(-1 << 40))


def _keyed(spark: SparkSession, scored: DataFrame, group_cols: Sequence[str], rows: list, more: str) -> DataFrame:
    """A small table with one row for each group, for a broadcast join."""
    keys = ", ".join(f"{c} {scored.schema[c].dataType.simpleString()}" for c in group_cols)
    return F.broadcast(spark.createDataFrame(rows, f"{keys}, {more}"))


def plan_trim(scored: DataFrame, group_cols: Sequence[str], keep: float = KEEP_FRACTION,
              accuracy: int = ACCURACY) -> TrimPlan:
    """Locate each group's quota boundary; `scored` is read twice."""
    group_cols, spark = list(group_cols), scored.sparkSession
    group = Window.partitionBy(*group_cols)
    quota = F.when(F.col("cluster_id") == -1, 0).otherwise(F.greatest(F.lit(0), F.floor(F.lit(float(keep)) * F.col("stored").cast("double"))))
    ranges = (scored.groupBy(*group_cols, _range_of(accuracy).alias("range")).agg(F.count(F.lit(1)).alias("n"), F.max("n_points").alias("stored"))
              .select(*group_cols, "range", "n", F.max("stored").over(group).alias("stored"), F.sum("n").over(group).alias("live"),
                      F.sum("n").over(group.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))
              .withColumn("quota", quota.cast("bigint")))
    last = ranges.where("upto = live OR (upto >= quota AND upto - n < quota)").groupBy(*group_cols).agg(
        F.min(F.struct("range", (F.col("quota") - F.col("upto") + F.col("n")).alias("need"))).alias("at"),
        F.max("quota").alias("quota"), F.max("live").alias("live")).collect()
    limits, partial = [], []
    for r in last:
        key = tuple(r[c] for c in group_cols)
        if 0 < r["quota"] < r["live"]:
            partial.append((*key, r["at"]["range"], r["at"]["need"]))
        else:
            limits.append((*key, math.inf if r["quota"] else -1.0, 0.0, 0.0, 0.0))
    if not partial:
        return TrimPlan(limits, [])
    before = group.orderBy(*TUPLE_COLS).rowsBetween(Window.unboundedPreceding, -1)
    ends = (scored.join(_keyed(spark, scored, group_cols, partial, "range bigint, need bigint"), group_cols)
            .where(_range_of(accuracy) == F.col("range")).groupBy(*group_cols, "need", *TUPLE_COLS).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("take", F.col("need") - F.coalesce(F.sum("copies").over(before), F.lit(0)))
            .where("take BETWEEN 1 AND copies").select(*group_cols, *TUPLE_COLS, "take", F.col("copies") - F.col("take")))
    found = [tuple(r) for r in ends.collect()]
    return TrimPlan([*limits, *(r[:-2] for r in found)], found)


def split_by_quota(spark: SparkSession, scored: DataFrame, plan: TrimPlan,
                   group_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(kept, dropped) cells as group_cols + distance, x, y, z, following `plan`."""
    group_cols = list(group_cols)
    out_cols = [*group_cols, *TUPLE_COLS]
    limits = _keyed(spark, scored, group_cols, plan.limits, ", ".join(f"to_{c} double" for c in TUPLE_COLS))
    placed = scored.select(*out_cols).join(limits, group_cols)
    own, limit = F.struct(*TUPLE_COLS), F.struct(*[F.col(f"to_{c}").alias(c) for c in TUPLE_COLS])
    sides = [placed.where(own < limit).select(*out_cols), placed.where(own > limit).select(*out_cols)]
    for *values, take, leave in plan.ends:
        literals = [F.lit(v).cast(scored.schema[c].dataType).alias(c) for c, v in zip(out_cols, values, strict=True)]
        for i, copies in enumerate((take, leave)):
            if copies:
                sides[i] = sides[i].unionByName(spark.range(0, copies, 1, 1 + copies // COPIES).select(*literals))
    return sides[0], sides[1]


def trimmed_then(spark: SparkSession, scored: DataFrame, group_cols: Sequence[str], keep: float,
                 use, accuracy: int = ACCURACY):
    """Trim, persist the kept cells and call use(kept); the kept cells are released afterwards.

    The kept cells are coalesced (no shuffle) back to the partition count of the
    scored cells, so that copies added at a boundary take no tasks of their own.
    """
    kept, _, plan = trim(spark, scored, group_cols, keep, accuracy)
    kept_cached = kept.coalesce(plan.partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return use(kept_cached)
    finally:
        kept_cached.unpersist()


def trim(spark: SparkSession, scored: DataFrame, group_cols: Sequence[str] = ("cluster_id",),
         keep: float = KEEP_FRACTION, accuracy: int = ACCURACY) -> tuple[DataFrame, DataFrame, TrimPlan]:
    """Split scored cells into (kept, dropped) by each group's quota.

    `scored` needs group_cols, n_points (stored size), distance, x, y, z.
    Cluster -1 (no finite distance) keeps nothing.  The scored cells are
    written once to the shared folder; the statistics passes and both returned
    frames read that copy, so scoring runs once and the returned frames carry no
    lineage back to the scan.
    """
    folder = run_folder(spark, "scored-cells")
    scored.write.parquet(folder)
    saved = spark.read.schema(scored.schema).parquet(folder)
    plan = plan_trim(saved, group_cols, keep, accuracy)
    plan.partitions = max(1, saved.rdd.getNumPartitions())
    kept, dropped = split_by_quota(spark, saved, plan, group_cols)
    return kept, dropped, plan
