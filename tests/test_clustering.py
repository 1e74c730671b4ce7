"""Multi-model fits against the single-model fit run one model at a time."""

import pytest
from pyspark.sql import functions as F

from cytoframe.operators import kmeans
from cytoframe.plans import clustering


def flat(models):
    return [v for c in models for v in c]


def test_per_sample_fit_equals_separate_fits(spark, sf0001):
    got = {}
    for r in clustering.kmeans_fit_per_sample(spark, sf0001).collect():
        got.setdefault(r["sample_id"], []).append((r["cluster_id"], r["n_points"], r["x"], r["y"], r["z"]))
    pts = clustering.clustering_points(spark, sf0001, keep=("sample_id",))
    samples = sorted(r[0] for r in pts.select("sample_id").distinct().collect())
    assert sorted(got) == samples
    sizes = dict(pts.groupBy("sample_id").count().collect())
    by_size = sorted(samples, key=lambda s: (sizes[s], s))
    for s in {by_size[0], by_size[1], by_size[len(by_size) // 2], by_size[-1]}:
        model, _ = clustering.fit_points(spark, pts.where(F.col("sample_id") == s), 3, 10, 42)
        assert flat(sorted(got[s])) == pytest.approx(flat(model))


def test_k_sweep_and_marker_sets_equal_separate_fits(spark, sf0001):
    pts = clustering.clustering_points(spark, sf0001)
    sweep = {r["k"]: r for r in clustering.kmeans_k_sweep(spark, sf0001, ks=(2, 4)).collect()}
    for k in (2, 4):
        model, _ = clustering.fit_points(spark, pts, k, 10, 42)
        assert sweep[k]["n_clusters"] == len(model)
        assert sweep[k]["inertia"] == pytest.approx(kmeans.inertia(pts, model).first()[0])
    sets = [("ly6c", "cd11b", "sca1"), ("cd117", "sca1", "cd150")]
    fitted = clustering.kmeans_fit_marker_sets(spark, sf0001, marker_sets=sets).collect()
    for t in sets:
        model, _ = clustering.fit_points(spark, clustering.clustering_points(spark, sf0001, t), 3, 10, 42)
        mine = sorted((r["cluster_id"], r["n_points"], r["x"], r["y"], r["z"]) for r in fitted
                      if r["markers"] == ",".join(t))
        assert flat(mine) == pytest.approx(flat(model))


def test_downsample_takes_min_of_size_and_distinct_cells(spark, sf0001):
    sample = clustering.downsample_cells_per_sample(spark, sf0001, size=50)
    pts = clustering.clustering_points(spark, sf0001, keep=("sample_id", "source_file", "event_no"))
    distinct = pts.dropDuplicates(["source_file", "event_no"]).groupBy("sample_id").count()
    got = dict(sample.groupBy("sample_id").count().collect())
    for sample_id, m in distinct.collect():
        assert got[sample_id] == min(m, 50)
    assert sample.select("source_file", "event_no").distinct().count() == sample.count()
    again = clustering.downsample_cells_per_sample(spark, sf0001, size=50)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
