"""Scoring cells against many saved models in one scan.

Spark compiles one expression over all centroids of all models into a method that
is too large for the JVM to optimise, so the distances are computed by array
operations on batches of cells.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytoframe.operators.kmeans import nearest_of_points
from cytoframe.operators.trim import quota_of
from cytoframe.schema import KEEP_FRACTION, MAX_DOUBLE

SCORED = pa.schema([("model_key", pa.string()), *((c, pa.float64()) for c in "xyz"), ("cluster_id", pa.int32()),
                    ("n_points", pa.int64()), ("distance", pa.float64())])
LEVELS = pa.schema([("model_key", pa.string()), ("cluster_id", pa.int32()), ("level", pa.int64()), ("n", pa.int64())])
LOW_BITS = 44  # left out of a distance's level, which leaves 256 levels for every doubling
AT_ONCE = 1 << 20  # distances counted together


def _prepared(models: Mapping) -> dict:
    """Per model: its markers, centres, and cluster ids and sizes with those of cells without a finite distance last."""
    out = {}
    for key, (model, markers) in models.items():
        model = sorted(model)
        out[key] = (markers, np.array([c[2:] for c in model], float).reshape(-1, 3),
                    np.array([*(c[0] for c in model), -1], np.int32), np.array([*(c[1] for c in model), 0], np.int64))
    return out


def _scored(batch: pa.RecordBatch, markers, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coordinates of the cells that have all three markers, the place of their nearest centre, and its distance."""
    columns = [batch.column(m) for m in markers]
    x = np.stack([c.to_numpy(zero_copy_only=False) for c in columns]).astype(float)
    if any(c.null_count for c in columns):
        x = x[:, np.all([c.is_valid().to_numpy(zero_copy_only=False) for c in columns], axis=0)]
    with np.errstate(invalid="ignore", over="ignore"):
        place, distance = nearest_of_points(x, centres)
    return x, place, np.where(place == len(centres), MAX_DOUBLE, distance)


def _markers(cells: DataFrame, models: Mapping) -> DataFrame:
    return cells.select(*sorted({m for _, markers in models.values() for m in markers}))


def score_all_models(cells: DataFrame, models: Mapping, within: Mapping | None = None) -> DataFrame:
    """model_key, x, y, z, cluster_id, n_points, distance of every cell under every model, in one scan.

    `models` has (model, markers) by key.  Cells with a null marker are left out.  With `within`, so are
    cells at or beyond the distance that it has for their (model_key, cluster_id).
    """
    known = _prepared(models)
    limits = None if within is None else {key: np.array([within.get((key, int(c)), np.inf) for c in v[2]]) for key, v in known.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, (markers, centres, ids, sizes) in known.items():
                x, place, distance = _scored(batch, markers, centres)
                if limits is not None:
                    near = distance < limits[key][place]
                    x, place, distance = x[:, near], place[near], distance[near]
                if len(place):
                    yield pa.RecordBatch.from_arrays([pa.repeat(key, len(place)), *map(pa.array, x), pa.array(ids[place]), pa.array(sizes[place]), pa.array(distance)], schema=SCORED)

    return _markers(cells, models).mapInArrow(
        run, "model_key string, x double, y double, z double, cluster_id int, n_points bigint, distance double")


def quota_distances(cells: DataFrame, models: Mapping, keep: float = KEEP_FRACTION) -> dict[tuple[str, int], float]:
    """For each (model_key, cluster_id), a distance that its quota of nearest cells lies within.

    Cells are counted by the leading bits of their distance.  Clusters with fewer cells than their quota
    have no entry, and cells without a finite distance, which are never kept, have 0.
    """
    known = _prepared(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {key: [] for key in known}

        def counted(key: str) -> pa.RecordBatch:
            code, n = np.unique(np.concatenate(held[key]), return_counts=True)
            held[key] = []
            return pa.RecordBatch.from_arrays([pa.repeat(key, len(code)), pa.array(known[key][2][code >> 20]), pa.array(code & (1 << 20) - 1), pa.array(n, pa.int64())], schema=LEVELS)

        for batch in batches:
            for key, (markers, centres, _, _) in known.items():
                _, place, distance = _scored(batch, markers, centres)
                held[key].append((place.astype(np.int64) << 20) | (distance.view(np.int64) >> LOW_BITS))
                if sum(map(len, held[key])) > AT_ONCE:
                    yield counted(key)
        yield from (counted(key) for key in known if held[key])

    levels = (_markers(cells, models).mapInArrow(run, "model_key string, cluster_id int, level bigint, n bigint")
              .groupBy("model_key", "cluster_id", "level").agg(F.sum("n").alias("n")))
    quotas = [(key, int(c), quota_of(int(n), keep)) for key, (_, _, ids, sizes) in known.items() for c, n in zip(ids, sizes, strict=True)]
    upto = F.sum("n").over(Window.partitionBy("model_key", "cluster_id").orderBy("level"))
    ends = (levels.select("model_key", "cluster_id", "level", upto.alias("upto"))
            .join(F.broadcast(cells.sparkSession.createDataFrame(quotas, "model_key string, cluster_id int, quota bigint")), ["model_key", "cluster_id"])
            .where("upto >= quota").groupBy("model_key", "cluster_id").agg(F.min("level").alias("level")).collect())
    beyond = {(r["model_key"], r["cluster_id"]): float(np.int64((r["level"] + 1) << LOW_BITS).view(np.float64)) for r in ends}
    return beyond | {(key, -1): 0.0 for key in known}
