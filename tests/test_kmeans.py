"""k-means rounds, nearest-centroid rules and the quota trim."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cytoframe.operators import kmeans
from cytoframe.operators.markers import resolve_markers
from cytoframe.operators.ranking import rank_within
from cytoframe.operators.trim import score, trim
from cytoframe.schema import MAX_DOUBLE
from tests.builders import points

WORKED = [(0, 0, 0), (2, 0, 0), (0, 2, 0), (2, 2, 8), (20, 10, 5), (22, 10, 5), (30, 13, 5)]


def test_worked_example_fit_and_empty_cluster_vanishes(spark):
    start = [(1, 0, 1.0, 1.0, 1.0), (2, 0, 20.0, 10.0, 5.0), (3, 0, 30.0, 0.0, 8.0)]
    model, rounds = kmeans.fit(points(spark, WORKED), start, 10)
    assert rounds == 10
    assert model == [(1, 4, 1.0, 1.0, 2.0), (2, 3, 24.0, 11.0, 5.0)]


def test_worked_example_trim_and_refit(spark):
    model = [(1, 4, 1.0, 1.0, 2.0), (2, 3, 24.0, 11.0, 5.0)]
    kept, dropped, _ = trim(spark, score(points(spark, WORKED), model))
    assert sorted(tuple(r) for r in dropped.select("x", "y", "z").collect()) == [(2.0, 2.0, 8.0), (30.0, 13.0, 5.0)]
    final, _ = kmeans.fit(kept, model, 10)
    assert [(c, n) for c, n, *_ in final] == [(1, 3), (2, 2)]
    assert final[0][2:] == pytest.approx((2 / 3, 2 / 3, 0.0)) and final[1][2:] == (21.0, 10.0, 5.0)


def test_distance_tie_goes_to_lowest_id(spark):
    model = [(2, 5, 0.0, 0.0, 0.0), (1, 7, 2.0, 0.0, 0.0)]
    row = score(points(spark, [(1, 0, 0)]), model).first()
    assert (row["cluster_id"], row["n_points"], row["distance"]) == (1, 7, 1.0)


def test_no_finite_distance_gets_minus_one(spark):
    model = [(1, 5, 0.0, 0.0, 0.0), (2, 5, float("nan"), 0.0, 0.0)]
    rows = score(points(spark, [(float("nan"), 0, 0), (float("inf"), 0, 0), (3, 4, 0)]), model).collect()
    got = [(r["cluster_id"], r["n_points"], r["distance"]) for r in rows]
    assert got == [(-1, 0, MAX_DOUBLE), (-1, 0, MAX_DOUBLE), (1, 5, 5.0)]
    empty = score(points(spark, [(1, 1, 1)]), []).first()
    assert (empty["cluster_id"], empty["distance"]) == (-1, MAX_DOUBLE)


def test_sizes_lag_one_round_and_stale_sizes_drive_the_trim(spark):
    pts = points(spark, [(0, 0, 0), (1, 0, 0), (2, 0, 0), (10, 0, 0)])
    model, _ = kmeans.fit(pts, [(1, 0, 0.0, 0.0, 0.0), (2, 0, 1.0, 0.0, 0.0)], 1)
    assert model[0] == (1, 1, 0.0, 0.0, 0.0) and model[1][:2] == (2, 3)
    assert model[1][2] == pytest.approx(13 / 3)
    kept, _, _ = trim(spark, score(pts, model))
    final, _ = kmeans.fit(kept, model, 10)
    assert final == [(2, 1, 10.0, 0.0, 0.0)]


def test_identical_copies_keep_exactly_the_quota(spark):
    pts = points(spark, [(1, 1, 1)] * 10)
    kept, dropped, _ = trim(spark, score(pts, [(1, 10, 0.0, 0.0, 0.0)]))
    assert kept.count() == 9 and dropped.count() == 1


def _window_trim(scored, keep=0.9):
    w = Window.partitionBy("cluster_id").orderBy("distance", "x", "y", "z")
    quota = F.when(F.col("cluster_id") == -1, 0).otherwise(F.floor(F.lit(keep) * F.col("n_points")))
    ranked = scored.withColumn("r", F.row_number().over(w))
    return (ranked.where(F.col("r") <= quota).select("cluster_id", "distance", "x", "y", "z"),
            ranked.where(F.col("r") > quota).select("cluster_id", "distance", "x", "y", "z"))


@pytest.mark.parametrize("accuracy", [100000, 50, 4])
def test_trim_equals_window_form(spark, accuracy):
    rnd = random.Random(7)
    raw = []
    for _ in range(3000):
        p = (rnd.randint(0, 20) / 4, rnd.randint(0, 20) / 4, rnd.randint(0, 8) / 4)
        raw.extend([p] * rnd.choice([1, 1, 1, 2, 5]))
    raw.extend([(float("nan"), 1.0, 1.0)] * 3)
    model = [(1, 900, 1.0, 1.0, 1.0), (2, 5000, 4.0, 4.0, 1.0), (3, 1, 2.0, 4.0, 0.0), (4, 3, 0.0, 5.0, 2.0)]
    scored = score(points(spark, raw), model)
    kept, dropped, _ = trim(spark, scored, accuracy=accuracy)
    wkept, wdropped = _window_trim(scored)
    cols = ["cluster_id", "distance", "x", "y", "z"]
    norm = lambda df: sorted(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                             for r in df.select(*cols).collect())
    assert norm(kept) == norm(wkept)
    assert norm(dropped) == norm(wdropped)


def test_rank_within_equals_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 3), float(rnd.randint(0, 30)), float(rnd.randint(0, 3))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g int, d double, x double").repartition(7)
    mine = rank_within(df, ["g"], ["d", "x"])
    w = Window.partitionBy("g").orderBy("d", "x")
    ref = df.withColumn("rank", F.row_number().over(w).cast("bigint"))
    assert sorted(map(tuple, mine.select("g", "rank", "d", "x").collect())) == \
        sorted(map(tuple, ref.select("g", "rank", "d", "x").collect()))


def test_seeded_start_is_reproducible_and_constant_coordinates_stay(spark):
    frame = kmeans.init_centroids_frame(spark, [0.0, 10.0, 5.0, 5.0, -1.0, 1.0], 3, 42)
    rows = frame.orderBy("cluster_id").collect()
    assert [r["y"] for r in rows] == [5.0, 5.0, 5.0]
    assert all(0.0 <= r["x"] <= 10.0 for r in rows)
    import hashlib
    u = int(hashlib.md5(b"42:1:0").hexdigest()[:8], 16) / 2 ** 32
    assert rows[0]["x"] == 0.0 + u * 10.0


def test_marker_validation():
    assert resolve_markers(["sca1", "ly6c", "cd11b"]) == ("sca1", "ly6c", "cd11b")
    with pytest.warns(UserWarning):
        assert resolve_markers(["ly6c", "cd11b"]) == ("ly6c", "cd11b", "sca1")
    with pytest.raises(ValueError):
        resolve_markers(["ly6c", "Ly6C", "sca1"])
    with pytest.raises(ValueError):
        resolve_markers(["ly6c", "ly6c", "sca1"])


def test_rounds_and_k_must_be_positive(spark):
    with pytest.raises(ValueError):
        kmeans.fit(points(spark, WORKED), [(1, 0, 0.0, 0.0, 0.0)], 0)
    with pytest.raises(ValueError):
        kmeans.init_centroids_frame(spark, [0.0, 1.0, 0.0, 1.0, 0.0, 1.0], 0, 42)


def test_grouped_and_ungrouped_rounds_give_equal_models(spark, monkeypatch):
    draw = random.Random(3)
    cells = points(spark, [[draw.gauss(c, 2) for _ in "xyz"] for c in (0, 5, 9) for _ in range(200)] + [(float("nan"), 0, 0)]).coalesce(2).cache()
    start = [(i, 0, draw.gauss(4, 4), draw.gauss(4, 4), 3.5) for i in (7, 2, 4)] + [(9, 0, 900.0, 900.0, 900.0)]
    ungrouped = kmeans.iterate(cells, start, 5)
    monkeypatch.setattr(kmeans, "SMALL", 0)
    assert kmeans.iterate(cells, start, 5) == ungrouped and len(ungrouped[0]) == 3


def test_sums_of_many_models_in_one_pass(spark):
    """Points without a model key count for every model; ties go to the lowest id and infinite distances to none."""
    points = spark.createDataFrame([(0.0, 0.0, 0.0), (1.0, 0.0, 0.0), (2.0, 0.0, 0.0), (float("inf"), 0.0, 0.0)], "x double, y double, z double")
    models = {"a": [(2, 0, 2.0, 0.0, 0.0), (1, 0, 0.0, 0.0, 0.0)], "b": [(7, 0, 0.0, 3.0, 4.0), (8, 0, 900.0, 0.0, 0.0)], "c": []}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in kmeans.sums_of_many(points, models).collect()}
    assert got == {("a", 1): (2, 1.0, 0.0, 0.0, 1.0), ("a", 2): (1, 2.0, 0.0, 0.0, 0.0), ("b", 7): (3, 3.0, 0.0, 0.0, pytest.approx(80.0))}


def test_kept_cells_need_no_shuffle(spark):
    """Cells at the boundary are told by comparison, so a task holds no sorted cells or hash tables for them."""
    cells = points(spark, [(i % 50, i % 7, 0) for i in range(400)])
    kept, dropped, _ = trim(spark, score(cells, [(1, 200, 0.0, 0.0, 0.0)]))
    for side in (kept, dropped):
        plan = side._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert kept.count() == 180 and dropped.count() == 220
