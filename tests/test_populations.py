"""Mixtures, maps and polygon gates against plain versions, over small tables made up for the tests."""

import datetime
import math
import random

import numpy as np
import pytest

from cytoframe.operators import mixture, som
from cytoframe.operators.polygons import PolygonGate, apply_gates
from cytoframe.plans import sheet
from cytoframe.schema import MEASUREMENT_SCHEMA
from tests.builders import T0, points


def _normal(p, mean, spread):
    apart = p - mean
    return math.exp(-0.5 * apart @ np.linalg.inv(spread) @ apart) / math.sqrt((2 * math.pi) ** 3 * np.linalg.det(spread))


def test_mixture_equals_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    xyz = np.concatenate([rng.normal(0, 1, (60, 3)), rng.multivariate_normal([4, 4, 1000], [[2, 1, 0], [1, 1, 0], [0, 0, .1]], 40)])
    means = np.array([[1.0, 0, 500], [3, 5, 700]])
    got, likelihood = mixture.fit(points(spark, xyz), means, 4)
    weight, spread = np.full(2, .5), np.array([np.cov(xyz.T, bias=True) + 1e-6 * np.eye(3)] * 2)

    def densities():
        return np.array([[w * _normal(p, m, s) for w, m, s in zip(weight, means, spread, strict=True)] for p in xyz])

    for _ in range(4):
        part = densities()
        part /= part.sum(axis=1, keepdims=True)
        weight, means = part.mean(axis=0), (part.T @ xyz) / part.sum(axis=0)[:, None]
        spread = np.array([np.cov(xyz.T, aweights=a, bias=True) + 1e-6 * np.eye(3) for a in part.T])
    assert got.weight == pytest.approx(weight) and got.mean == pytest.approx(means)
    assert got.covariance == pytest.approx(spread, rel=1e-6, abs=1e-8)
    assert likelihood == pytest.approx(np.log(densities().sum(axis=1)).mean())


def test_mixture_of_odd_points(spark):
    """No points, one repeated point, and a point so far away that every density is 0."""
    assert mixture.fit(points(spark, [(1, 1, 1)]).limit(0), np.zeros((2, 3)), 3) == (None, 0.0)
    same, _ = mixture.fit(points(spark, [(1, 2, 3)] * 5), np.array([[0.0, 0, 0], [1, 2, 3]]), 3)
    assert same.mean[1].tolist() == [1, 2, 3] and same.weight.sum() == pytest.approx(1)
    far, _ = mixture.fit(points(spark, [(0, 0, 0), (.1, 0, 0), (0, .1, 0)] * 40 + [(1e6, 0, 0)]), np.array([[0.0, 0, 0], [.1, .1, 0]]), 5)
    assert np.isfinite(far.mean).all() and far.weight.sum() == pytest.approx(1)


def test_map_equals_a_plain_loop(spark):
    rng = random.Random(4)
    rows = [[rng.gauss(4 * (i % 3), 1) for _ in range(3)] for i in range(90)]
    df = points(spark, rows).repartition(3)
    nodes, count = som.fit(df, side=3, rounds=3)
    plain = som.start_nodes(df, 9, 42)
    grid = [divmod(i, 3) for i in range(9)]

    def nearest(p):
        return min(range(9), key=lambda i: (sum((a - b) ** 2 for a, b in zip(p, plain[i], strict=True)), i))

    for t in (1, 2, 3):
        own = [nearest(p) for p in rows]
        pull = [[math.exp(-math.dist(grid[i], grid[j]) ** 2 / (2 * (5 / t) ** 2)) for j in own] for i in range(9)]
        plain = np.array([[sum(w * p[c] for w, p in zip(ws, rows, strict=True)) / sum(ws) for c in range(3)] for ws in pull])
    assert nodes == pytest.approx(plain)
    assert count.tolist() == [sum(nearest(p) == i for p in rows) for i in range(9)]
    assert som.fit(df.limit(0))[0].shape == (0, 3)


def test_nodes_merge_by_mean_distance():
    nodes = np.array([[9.0], [0], [1], [10], [3.5], [20]])
    assert som.merge_nodes(nodes, 3) == [1, 2, 2, 1, 2, 3]
    assert som.merge_nodes(nodes, 6) == [1, 2, 3, 4, 5, 6] and som.merge_nodes(nodes[:0], 3) == []


def test_polygons_hold_their_edges(spark):
    notched = ((0, 0), (4, 0), (4, 4), (2, 2), (0, 4))  # concave
    gates = [PolygonGate("small", "all", "a", "b", ((0, 0), (2, 0), (2, 2))), PolygonGate("all", None, "a", "b", notched)]
    rows = [(0.0, 0.0), (2.0, 2.0), (2.0, 3.0), (1.0, 3.0), (4.0, 1.0), (4.1, 1.0), (1.0, 0.5), (3.0, 0.0), (-1.0, 0.0), (5.0, 0.0), (None, 1.0), (math.nan, 1.0), (1.0, math.inf)]
    got = {(r.a, r.b): sorted(r.gates) for r in apply_gates(spark.createDataFrame(rows, "a double, b double"), gates, ["a", "b"]).collect()}
    assert got == {(0, 0): ["all", "small"], (2, 2): ["all", "small"], (1, 3): ["all"], (4, 1): ["all"], (1, .5): ["all", "small"], (3, 0): ["all"]}


@pytest.mark.parametrize("gates", [
    [("a", "nowhere", "x")], [("a", None, "unknown")], [("a", "b", "x"), ("b", "a", "x")], [("a", None, "x"), ("a", None, "x")]])
def test_gates_that_cannot_be_applied(spark, gates):
    with pytest.raises(ValueError):
        apply_gates(points(spark, [(1, 1, 1)]), [PolygonGate(n, p, x, "y", ((0, 0), (1, 0), (1, 1))) for n, p, x in gates], ["x"])


def test_typed_samples_and_rejected_rows(spark, tmp_path):
    """Made-up sheet rows: two spellings that agree, a contradiction, a sample never measured and one without rows."""
    cell = [1, 1, *[1.0] * 14, "i/f.csv", 1, T0]
    spark.createDataFrame([(s, *cell) for s in ("S1", "S2", "S3", None, "S4")], MEASUREMENT_SCHEMA).write.parquet(f"{tmp_path}/measurements.parquet")
    rows = [(" s1\t", " pilot ", "", "NSG", "07", "05/02/2026", "n", "Zoé; ann;;Ann "), ("S1", "pilot", None, "NSG ", "7", "20260205", "", "ANN;Zoé"),
            ("S2", "a", "", "", "1", "", "", ""), ("S2", "b", "", "", "1", "", "", ""), ("S9", "", "", "", "", "", "", None), (None, *[None] * 7),
            ("S4", "x", "", "", "99999999999", "2026-02-30", "", "; ")]
    spark.createDataFrame(rows, "sample_id string, study string, tissue string, strain string, age_weeks string, run_date string, notes string, "
                                "researchers string").write.parquet(f"{tmp_path}/experiments.parquet")
    got = {r[0]: tuple(r)[1:] for r in sheet.typed_sample_table(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    nothing = (None,) * 6
    assert got == {"S1": ("ok", 2, "pilot", None, "NSG", 7, datetime.date(2026, 2, 5), ["ann", "zoé"]), "S2": ("conflict", 2, *nothing),
                   "S3": ("missing", 0, *nothing), None: ("missing", 0, *nothing), "S4": ("ok", 1, "x", None, None, None, None, [])}
    rejected = [(r.sample_id, r.study, r.reason) for r in spark.read.parquet(f"{tmp_path}/out/rejected").collect()]
    assert sorted(rejected, key=str) == sorted([("S2", "a", "conflict"), ("S2", "b", "conflict"), ("S9", "", "not measured"), (None, None, "not measured")], key=str)
