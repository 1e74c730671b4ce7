"""Scoring under many models at once against the single-model form, over cells made up for the test."""

import math
import random

from cytoframe.operators.scoring import quota_distances, score_all_models
from cytoframe.operators.trim import score

MODELS = {"one": ([(1, 40, 1.0, 1.0, 1.0), (2, 900, 4.0, 4.0, 1.0)], ("x", "y", "z")),
          "turned": ([(5, 10, 0.0, 5.0, 2.0), (3, 0, 0.0, 5.0, 2.0), (4, 60, 2.0, 2.0, 2.0)], ("z", "x", "y"))}


def _cells(spark):
    rng = random.Random(4)
    rows = [tuple(rng.randint(0, 20) / 4 for _ in "xyz") for _ in range(500)]
    rows += [(math.nan, 1.0, 1.0), (math.inf, 0.0, 0.0), (1.0, None, 1.0)]
    return spark.createDataFrame(rows, "x double, y double, z double")


def _rows(frame):
    return sorted(str(tuple(r)) for r in frame.select("x", "y", "z", "cluster_id", "n_points", "distance").collect())


def test_all_models_in_one_scan(spark):
    cells = _cells(spark)
    got = score_all_models(cells, MODELS)
    for key, (model, markers) in MODELS.items():
        single = score(cells.where("y IS NOT NULL").selectExpr(*(f"{m} AS {a}" for m, a in zip(markers, "xyz", strict=True))), model)
        assert _rows(got.where(f"model_key = '{key}'")) == _rows(single)


def test_only_cells_that_can_be_kept_are_written(spark):
    """The cells within the quota are all there, and few others."""
    cells = _cells(spark)
    near = score_all_models(cells, MODELS, quota_distances(cells, MODELS))
    every = score_all_models(cells, MODELS).collect()
    for key, (model, _) in MODELS.items():
        for cluster, size, *_ in model:
            own = sorted(r.distance for r in every if (r.model_key, r.cluster_id) == (key, cluster))
            got = sorted(r.distance for r in near.where(f"model_key = '{key}' AND cluster_id = {cluster}").collect())
            quota = math.floor(.9 * size)
            assert got == own[:len(got)] and len(got) >= min(quota, len(own))
            assert all(d <= own[quota - 1] * (1 + 1 / 128) for d in got) if 0 < quota < len(own) else True
    assert near.where("cluster_id = -1").count() == 0
