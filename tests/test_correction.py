"""Medians, dye compensation and fading stream models against plain versions on small rows made up for the tests."""

import datetime
import math
import random
import statistics

import numpy as np
import pytest

from cytoframe.operators.medians import column_medians
from cytoframe.plans import correction, profiling
from cytoframe.plans.clustering import fit_points
from cytoframe.schema import DEFAULT_MODEL_ID, MARKER_COLUMNS, MEASUREMENT_SCHEMA
from cytoframe.sources import tables
from cytoframe.sources.models import read_model_tsv
from cytoframe.streaming import jobs

MONDAY = datetime.datetime(2026, 3, 2)


def _cell(markers, file, event, at, fsc=100):
    return ("s", fsc, 100, *markers, file, event, at)


def test_medians_with_ties_odd_values_and_a_large_group(spark):
    rng = random.Random(5)
    values = {"a": [rng.choice([1.0, 2.0, rng.random()]) for _ in range(30001)], "b": [3.0, 4.0], "c": [7.5]}
    rows = [(k, v, None) for k, vs in values.items() for v in vs]
    rows += [("a", math.nan, None), ("b", math.inf, None), ("c", None, None), ("d", None, None)]
    got = column_medians(spark.createDataFrame(rows, "k string, v double, w double"), ["v", "w"], ["k"]).collect()
    assert {tuple(r) for r in got} == {(k, "v", len(vs), statistics.median(vs)) for k, vs in values.items()}
    everything = column_medians(spark.createDataFrame(rows, "k string, v double, w double"), ["v", "w"]).collect()
    assert [tuple(r) for r in everything] == [("v", 30004, statistics.median(sum(values.values(), [])))]


def _read_counter(spark, cells):
    """The same cells, and an accumulator of how many of their rows were read."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    return cells.mapInArrow(count, cells.schema), read


def test_overall_medians_beside_those_of_groups(spark):
    rng = random.Random(7)
    values = {k: [rng.choice([1.0, 2.0, 4 * rng.random()]) for _ in range(n)] for k, n in (("a", 20001), ("b", 2), ("c", 1), (None, 9000))}
    rows = [(k, v, -v) for k, vs in values.items() for v in vs] + [("b", math.nan, math.inf), ("d", None, math.nan), (None, None, None)]
    cells = spark.createDataFrame(rows, "k string, v double, w double")
    everything = statistics.median(sum(values.values(), []))
    for few in (False, True):
        got = column_medians(cells, ["v", "w"], ["k"], few=few, overall=True).collect()
        expected = {(k, "v", len(vs), statistics.median(vs), everything) for k, vs in values.items() if k}
        assert sorted(map(tuple, got)) == sorted(expected | {(k, "w", n, -m, -o) for k, _, n, m, o in expected})
    assert column_medians(cells.where("k = 'z'"), ["v", "w"], ["k"], overall=True).collect() == []


@pytest.mark.parametrize("job", [profiling.sample_marker_drift, correction.align_markers_to_control])
def test_cells_are_read_twice(spark, sf0001, monkeypatch, job):
    """Drift needs sketches, then counts for samples and panel together; alignment needs the control, then all cells."""
    cells, read = _read_counter(spark, tables.measurements(spark, sf0001))
    monkeypatch.setattr(tables, "measurements", lambda *_: cells)
    assert job(spark, sf0001).collect()
    assert read.value == 2 * tables.read_table(spark, sf0001, "measurements").count()


def test_alignment_of_odd_events(spark, tmp_path):
    """Copies count once, instruments may lack the control or its values, and a file may be unknown."""
    def event(sample, file, number, value):
        return (sample, 100, 100, *[value] * 14, file, number, MONDAY)

    pool = correction.CONTROL_SAMPLE
    rows = [event(pool, "i1/f", 1, 1.0), event(pool, "i1/f", 1, 1.0), event(pool, "i1/f", 2, 2.0), event(pool, "i2/f", 1, 7.0),
            event(pool, "i3/f", 1, None), event(pool, "i3/f", 2, math.inf), event(pool, None, 1, 9.0),
            event("s", "i1/f", 3, 5.0), event("s", "i2/f", 2, None), event("s", "i3/f", 3, 5.0), event("s", "i4/f", 1, 5.0)]
    for name, cells in (("some", rows), ("none", [])):
        spark.createDataFrame(cells, MEASUREMENT_SCHEMA).write.parquet(f"{tmp_path}/{name}/measurements.parquet")
    got = {(r.source_file, r.event_no): (r.aligned, r.cd48) for r in correction.align_markers_to_control(spark, f"{tmp_path}/some").collect()}
    # The control's median is 4.5 everywhere, 1.5 on i1 and 7.0 on i2.
    assert got == {("i1/f", 1): (True, 4.0), ("i1/f", 2): (True, 5.0), ("i1/f", 3): (True, 8.0), ("i2/f", 1): (True, 4.5), ("i2/f", 2): (True, None),
                   ("i3/f", 1): (True, None), ("i3/f", 2): (True, math.inf), ("i3/f", 3): (True, 5.0), ("i4/f", 1): (False, 5.0), (None, 1): (False, 9.0)}
    assert correction.align_markers_to_control(spark, f"{tmp_path}/none").collect() == []


def test_compensation_undoes_mixing(spark, tmp_path):
    pure = np.arange(14.0) - 3
    mix = np.eye(14)
    mix[0, 3], mix[5, 1] = 0.25, 0.5
    later = MONDAY + datetime.timedelta(days=1)
    broken = [math.nan] + [1.0] * 13
    cells = [_cell((pure @ mix).tolist(), "i1/f", 1, later), _cell((pure @ mix).tolist(), "i1/f", 1, later),
             _cell(pure.tolist(), "i1/f", 2, MONDAY - datetime.timedelta(days=1)), _cell(broken, "i1/f", 3, later),
             _cell(pure.tolist(), "i2/f", 1, later), _cell(pure.tolist(), "i3/f", 1, later)]
    spark.createDataFrame(cells, MEASUREMENT_SCHEMA).write.parquet(f"{tmp_path}/measurements.parquet")
    m = MARKER_COLUMNS
    spill = [("i1", MONDAY, m[0], m[3], 0.25), ("i1", MONDAY, m[5], m[1], 0.5), ("i2", MONDAY, m[0], m[1], 0.0),
             ("i3", MONDAY, m[0], m[1], 1.0), ("i3", MONDAY, m[1], m[0], 1.0)]
    spark.createDataFrame(spill, "instrument string, valid_from timestamp, from_marker string, into_marker string, "
                                 "fraction double").write.parquet(f"{tmp_path}/spillover.parquet")
    got = {tuple(r)[:2]: tuple(r)[3:] for r in correction.compensate_markers(spark, str(tmp_path)).collect()}
    nothing = (None,) * 14
    assert len(got) == 5
    assert got["i1/f", 1][0] is not None and got["i1/f", 1][1:] == pytest.approx(pure.tolist())
    assert got["i1/f", 2] == (None, *nothing)
    assert got["i1/f", 3][0] is not None and got["i1/f", 3][1:] == nothing
    assert got["i2/f", 1][1:] == tuple(pure.tolist())
    assert got["i3/f", 1][0] is not None and got["i3/f", 1][1:] == nothing


def test_fading_model_does_not_depend_on_arrival(spark, tmp_path):
    def cell(x, week, event):
        markers = dict.fromkeys(MARKER_COLUMNS, 0.0) | {"ly6c": x}
        return _cell(markers.values(), "i/f", event, MONDAY + datetime.timedelta(weeks=week))

    weeks = {0: [1.0, 9.0], 1: [2.0, 2.5], 3: [8.0]}
    rows = {w: [cell(x, w, 10 * w + i) for i, x in enumerate(xs)] for w, xs in weeks.items()}
    start = [(1, 10, 0.0), (2, 5, 10.0)]
    spark.createDataFrame([(DEFAULT_MODEL_ID, c, n, x, 0.0, 0.0, "ly6c,cd11b,sca1") for c, n, x in start],
                          "model_id string, cluster_id int, n_points bigint, x double, y double, z double, markers string"
                          ).write.parquet(f"{tmp_path}/saved_models.parquet")
    spark.createDataFrame(sum(rows.values(), []), MEASUREMENT_SCHEMA).write.parquet(f"{tmp_path}/measurements.parquet")
    model = {c: (float(n), x) for c, n, x in start}
    for xs in weeks.values():
        near = {c: [x for x in xs if min(model, key=lambda k: abs(x - model[k][1])) == c] for c in model}
        model = {c: (0.9 * w + len(near[c]), (0.9 * w * x + sum(near[c])) / (0.9 * w + len(near[c])))
                 for c, (w, x) in model.items()}
    expected = [(c, pytest.approx(w), pytest.approx(x), 0.0, 0.0) for c, (w, x) in model.items()]
    assert sorted(map(tuple, jobs.streaming_kmeans_decay(spark, str(tmp_path)).collect())) == expected
    for week in (3, 0, 1):
        spark.createDataFrame(rows[week], MEASUREMENT_SCHEMA).write.mode("append").parquet(f"{tmp_path}/landing")
        got = jobs.streaming_kmeans_decay(spark, str(tmp_path), state=f"{tmp_path}/state", landing=f"{tmp_path}/landing")
    assert sorted(map(tuple, got.collect())) == expected


def test_clusters_of_cleaned_cells(spark, sf0001, tmp_path):
    """The corrections, put together in plain Python from the single jobs' results."""
    got = correction.cluster_cleaned_cells(spark, sf0001, output=f"{tmp_path}/model").collect()
    single = {(r.source_file, r.event_no) for r in correction.singlet_gate(spark, sf0001).collect() if r.is_singlet}
    kept = [r for r in correction.compensate_markers(spark, sf0001).collect() if r.ly6c is not None and (r.source_file, r.event_no) in single]
    markers, instrument = ("ly6c", "cd11b", "sca1"), {r: r.source_file.split("/")[0] for r in kept}
    control = [r for r in kept if r.sample_id == correction.CONTROL_SAMPLE]

    def offset(name, m):
        own = [r[m] for r in control if instrument[r] == name]
        return statistics.median(own) - statistics.median([r[m] for r in control]) if own else 0.0

    offsets = {name: [offset(name, m) for m in markers] for name in set(instrument.values())}
    cells = [(r.sample_id, *(r[m] - o for m, o in zip(markers, offsets[instrument[r]], strict=True))) for r in kept]
    model, _ = fit_points(spark, spark.createDataFrame(cells, "sample_id string, x double, y double, z double"), 3, 10, 42)
    nearest = [(c[0], min(model, key=lambda m: (math.dist(m[2:], c[1:]), m[0]))[0]) for c in cells]
    assert {(r.sample_id, r.cluster_id): r.n_cells for r in got} == {(s, m[0]): nearest.count((s, m[0])) for s in {c[0] for c in cells} for m in model}
    assert sum(r.share for r in got) == pytest.approx(len({c[0] for c in cells}))
    assert [tuple(r)[:2] for r in read_model_tsv(spark, f"{tmp_path}/model").orderBy("cluster_id").collect()] == [m[:2] for m in model]


def test_events_do_not_carry_matrices(spark, sf0001):
    """The numbers of a matrix stay out of the rows and their expressions; a batch is multiplied by it at once."""
    plan = correction.compensate_markers(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "inverse" not in plan and "MapInArrow" in plan


def test_instruments_do_not_gather_in_one_task(spark, sf0001):
    """Also with tables too large for Spark to broadcast them by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = correction.align_markers_to_control(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin [instrument" not in plan
