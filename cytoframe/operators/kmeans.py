"""Lloyd's k-means over DataFrames, with the model kept on the Spark driver.

A model is a short list of (cluster_id, n_points, x, y, z) tuples.  Points
stay on the executors: each round is one scan of the persisted points that
labels every point with its nearest centroid (a literal expression, no join)
and one aggregate whose partial sums are combined map-side, so only k sums
per task cross the network and only k centroids reach the Spark driver.

Rules kept from the fit job: empty clusters vanish for good and ids are never
renumbered; a round's n_points is the count of that round's assignment; ties
go to the lowest id; a point with no finite distance joins no cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.functions.draws import seeded_uniform
from cytoframe.functions.geometry import nearest_centroid
from cytoframe.schema import MODEL_SCHEMA

Model = list  # list of (cluster_id, n_points, x, y, z)
AT_ONCE = 1 << 14  # points compared together, few enough to stay in cache
SUMS = pa.schema([("model_key", pa.string()), ("cluster_id", pa.int32()), ("n_points", pa.int64()),
                  *((c, pa.float64()) for c in ("sum_x", "sum_y", "sum_z", "squares"))])
SMALL = 12  # clusters of a model whose sums fit into one aggregate without groups


def feature_bounds(points: DataFrame) -> DataFrame:
    """One row: min and max of x, y, z and the number of points, in one pass."""
    return points.agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"),
        F.min("y").alias("y_min"), F.max("y").alias("y_max"),
        F.min("z").alias("z_min"), F.max("z").alias("z_max"),
        F.count(F.lit(1)).alias("n_points"),
    )


def init_centroids_frame(spark: SparkSession, bounds: Sequence[float | None], k: int, seed: int) -> DataFrame:
    """Centroids 1..k drawn uniformly in the bounding box, reproducibly from `seed`.

    `bounds` is (x_min, x_max, y_min, y_max, z_min, z_max).  Coordinate j of
    centroid i is lo_j + u * (hi_j - lo_j) with u from md5('seed:i:j').
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if bounds[0] is None:
        return spark.createDataFrame([], MODEL_SCHEMA)
    ids = spark.range(1, k + 1, numPartitions=1).select(F.col("id").cast("int").alias("cluster_id"))
    coords = []
    for j, name in enumerate("xyz"):
        lo, hi = F.lit(float(bounds[2 * j])), F.lit(float(bounds[2 * j + 1]))
        u = seeded_uniform(F.lit(seed), F.col("cluster_id"), F.lit(j))
        coords.append((lo + u * (hi - lo)).alias(name))
    return ids.select("cluster_id", F.lit(0).cast("bigint").alias("n_points"), *coords)


def seeded_start(bounds: Sequence[float | None], k: int, seed: int) -> Model:
    """The start of init_centroids_frame computed from the six bounds alone.

    The draw depends only on the seed, so once the bounds are known the k
    centroids follow on the Spark driver with the same md5 rule and the same
    double arithmetic (lo + u * (hi - lo)), without another Spark job.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if bounds[0] is None:
        return []
    model = []
    for i in range(1, k + 1):
        coords = []
        for j in range(3):
            u = int(hashlib.md5(f"{seed}:{i}:{j}".encode()).hexdigest()[:8], 16) / 4294967296.0
            lo, hi = float(bounds[2 * j]), float(bounds[2 * j + 1])
            coords.append(lo + u * (hi - lo))
        model.append((i, 0, *coords))
    return model


def init_centroids(spark: SparkSession, points: DataFrame, k: int, seed: int) -> Model:
    """Seeded start for a fit: bounds of the points, then the md5 draw."""
    return seeded_start(list(feature_bounds(points).first())[:6], k, seed)


def random_centroids(spark: SparkSession, points: DataFrame, k: int) -> Model:
    """Unseeded start: k centroids uniform in the bounding box from Spark's rand()."""
    if k < 1:
        raise ValueError("k must be at least 1")
    b = feature_bounds(points).first()
    if b[0] is None:
        return []
    ids = spark.range(1, k + 1, numPartitions=1).select(F.col("id").cast("int").alias("cluster_id"))
    coords = [(F.lit(float(b[2 * j])) + F.rand() * F.lit(float(b[2 * j + 1]) - float(b[2 * j]))).alias(n)
              for j, n in enumerate("xyz")]
    frame = ids.select("cluster_id", F.lit(0).cast("bigint").alias("n_points"), *coords)
    return [tuple(r) for r in frame.orderBy("cluster_id").collect()]


def assign(points: DataFrame, model: Model) -> DataFrame:
    """Add struct column `nearest` (distance, rank, cluster_id, n_points) to every point."""
    return points.withColumn("nearest", nearest_centroid("x", "y", "z", model))


def cluster_sums(assigned: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per cluster with at least one point: count, coordinate sums and means.

    Points with no finite distance (cluster -1) are left out.
    """
    return (assigned.where(F.col("nearest.cluster_id") != -1)
            .groupBy(*keys, F.col("nearest.cluster_id").alias("cluster_id"))
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"), F.sum("z").alias("sum_z"))
            .select(*keys, "cluster_id", "n_points", "sum_x", "sum_y", "sum_z",
                    (F.col("sum_x") / F.col("n_points")).alias("x"),
                    (F.col("sum_y") / F.col("n_points")).alias("y"),
                    (F.col("sum_z") / F.col("n_points")).alias("z")))


def kmeans_round(points: DataFrame, model: Model) -> DataFrame:
    """One round from `model` as a DataFrame of sums, counts and new centroids."""
    return cluster_sums(assign(points, model))


def _model_from_rows(rows) -> Model:
    return sorted(((int(r["cluster_id"]), int(r["n_points"]), float(r["x"]), float(r["y"]), float(r["z"]))
                   for r in rows), key=lambda c: c[0])


def next_model(points: DataFrame, model: Model) -> Model:
    """The centroids after one round.

    A model of up to SMALL clusters takes one aggregate without groups, with a few sums
    for each cluster.  More sums than that would no longer be compiled, so a larger
    model groups the points by cluster.  Both give equal models.
    """
    if not model:
        return []
    if len(model) > SMALL:
        return _model_from_rows(kmeans_round(points, model).collect())
    sums = [text for cluster, *_ in model for text in (
        f"count_if(own = {cluster})", *(f"sum(CASE WHEN own = {cluster} THEN {axis} END)" for axis in "xyz"))]
    row = iter(assign(points, model).selectExpr("x", "y", "z", "nearest.cluster_id AS own").selectExpr(*sums).first())
    rounds = [(cluster, next(row), [next(row) for _ in "xyz"]) for cluster, *_ in model]
    return sorted((cluster, n, *(total / n for total in totals)) for cluster, n, totals in rounds if n)


def iterate(points: DataFrame, model: Model, rounds: int, until_stable: bool = False) -> tuple[Model, int]:
    """Run k-means rounds from `model`; returns (final model, rounds run).

    With `until_stable`, stop after the first round whose output equals its
    input exactly; otherwise run exactly `rounds` rounds.  The caller persists
    `points`.
    """
    if rounds < 1:
        raise ValueError("the number of rounds must be at least 1")
    done = 0
    for _ in range(rounds):
        new = next_model(points, model)
        done += 1
        if until_stable and new == model:
            model = new
            break
        model = new
    return model, done


def fit(points: DataFrame, model: Model, rounds: int, until_stable: bool = False) -> tuple[Model, int]:
    """Persist `points` (x, y, z), iterate, and release them."""
    cached = points.select("x", "y", "z").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return iterate(cached, model, rounds, until_stable)
    finally:
        cached.unpersist()


def nearest_of_points(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each point's nearest centre and its distance; ties go to the first, and without a finite distance to none, one past the last."""
    least, nearest = np.full(x.shape[1], np.inf), np.full(x.shape[1], len(centres))
    for i, centre in enumerate(centres):
        a, b, c = (own - at for own, at in zip(x, centre, strict=True))
        away = np.sqrt(a * a + b * b + c * c)
        nearest[away < least] = i
        np.fmin(least, away, out=least)
    return nearest, least


def _sums_of(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each centre, the count, coordinate sums and squared distances of the points nearest to it."""
    nearest, least = nearest_of_points(x, centres)
    some = [None, *x, least * least]  # points without a finite distance come last and are left out
    return np.stack([np.bincount(nearest, v, len(centres) + 1)[:-1] for v in some], axis=1)


def sums_of_many(points: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """One row for each cluster of each model with points: model_key, cluster_id, n_points, sum_x, sum_y, sum_z and squared distances.

    Points with a `model_key` count for that model only, others for every model.  A task reads its
    points once, whatever the number of models, and returns one row for each cluster.
    """
    keyed = "model_key" in points.columns
    centres = {key: np.array([c[2:] for c in sorted(model)], float) for key, model in models.items() if model}
    ids = {key: sorted(int(c[0]) for c in model) for key, model in models.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {key: np.zeros((len(c), 5)) for key, c in centres.items()}
        for batch in batches:
            x = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in "xyz"])
            name = batch.column("model_key").dictionary_encode() if keyed else None
            of = {key: i for i, key in enumerate(name.dictionary.to_pylist())} if keyed else {}
            for key, centre in centres.items():
                if not keyed or key in of:
                    own = x[:, name.indices.to_numpy(zero_copy_only=False) == of[key]] if keyed else x
                    for at in range(0, own.shape[1], AT_ONCE):
                        sums[key] += _sums_of(own[:, at:at + AT_ONCE], centre)
        rows = [(key, cluster, int(s[0]), *s[1:].tolist()) for key, part in sums.items() for cluster, s in zip(ids[key], part, strict=True) if s[0]]
        yield pa.RecordBatch.from_pylist([dict(zip(SUMS.names, row, strict=True)) for row in rows], SUMS)

    totals = [F.sum(c).alias(c) for c in SUMS.names[2:]]
    return (points.select(*(["model_key"] if keyed else []), "x", "y", "z")
            .mapInArrow(run, "model_key string, cluster_id int, n_points bigint, sum_x double, sum_y double, sum_z double, squares double")
            .groupBy("model_key", "cluster_id").agg(*totals))


def iterate_many(points: DataFrame, models: Mapping[str, Model], rounds: int) -> dict[str, Model]:
    """Advance several models at once, each over the points with its `model_key`, or all over the same points.

    Every round is a single scan for all models.  A model that has lost every cluster stays empty.
    """
    if rounds < 1:
        raise ValueError("the number of rounds must be at least 1")
    models = dict(models)
    for _ in range(rounds):
        if not any(models.values()):
            break
        new = {key: [] for key in models}
        for r in sums_of_many(points, models).collect():
            new[r["model_key"]].append((r["cluster_id"], r["n_points"], *(r[f"sum_{c}"] / r["n_points"] for c in "xyz")))
        models = {key: sorted(model) for key, model in new.items()}
    return models


def model_frame(spark: SparkSession, model: Model) -> DataFrame:
    """A model as a DataFrame ordered by cluster_id, in one partition."""
    return spark.createDataFrame(model, MODEL_SCHEMA).coalesce(1).sortWithinPartitions("cluster_id")


def inertia(points: DataFrame, model: Model) -> DataFrame:
    """Sum over points of the squared distance to the nearest centroid of `model`."""
    d = assign(points, model).where(F.col("nearest.cluster_id") != -1).select(F.col("nearest.distance").alias("d"))
    return d.agg(F.sum(F.col("d") * F.col("d")).alias("inertia"))
