"""Jobs checked against brute-force versions built from other jobs."""

import math


from cytoframe.plans import clustering, profiling, refitting
from cytoframe.sources import tables
from cytoframe.sources.models import load_all_models


def test_refit_all_models_equals_one_refit_per_model(spark, sf0001):
    together = {}
    for r in refitting.refit_all_models(spark, sf0001).collect():
        together.setdefault(r["model_id"], []).append(tuple(r)[1:])
    for model_id in load_all_models(tables.saved_models(spark, sf0001)):
        alone = sorted(tuple(r) for r in refitting.kmeans_trim_refit(spark, sf0001, model_id=model_id).collect())
        mine = sorted(together.get(model_id, []))
        assert len(mine) == len(alone)
        for a, b in zip(mine, alone):
            assert a[:2] == b[:2] and all(math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-12) for u, v in zip(a[2:], b[2:]))


def test_export_reads_back_the_clustering_points(spark, sf0001, tmp_path):
    out = str(tmp_path / "export")
    written = clustering.export_gated_points(spark, sf0001, output=out)
    expected = clustering.clustering_points(spark, sf0001, keep=("sample_id", "source_file", "event_no")).select(
        "sample_id", "source_file", "event_no", "x", "y", "z")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
    again = clustering.export_gated_points(spark, sf0001, output=out)
    assert again.count() == expected.count()


def test_quantiles_are_values_within_the_rank_bound(spark, sf0001):
    got = profiling.marker_quantiles_by_sample(spark, sf0001).collect()
    gated = tables.measurements(spark, sf0001).where("fsc_a between 1 and 150000 and ssc_a between 1 and 150000")
    values = {}
    for r in gated.select("sample_id", "ly6c", "cd11b", "sca1").collect():
        for m in ("ly6c", "cd11b", "sca1"):
            v = r[m]
            if v is not None and math.isfinite(v):
                values.setdefault((r["sample_id"], m), []).append(v)
    assert {(r["sample_id"], r["marker"]) for r in got} == set(values)
    for r in got:
        vs = sorted(values[(r["sample_id"], r["marker"])])
        n = len(vs)
        assert r["n"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_pair_moments_merge_to_exact_correlation(spark):
    import numpy as np
    import pandas as pd
    from itertools import combinations
    from cytoframe.plans.profiling import _pair_moments

    rng = np.random.default_rng(5)
    a = rng.normal(size=500)
    b = 0.5 * a + rng.normal(size=500)
    c = np.full(500, 2.0)
    a[::37] = np.nan
    b[::41] = np.inf
    pdf = pd.DataFrame({"a": a, "b": b, "c": c})
    batches = [pdf.iloc[i:i + 64] for i in range(0, 500, 64)]
    parts = pd.concat(list(_pair_moments(["a", "b", "c"])(iter(batches))))
    ab = parts[parts.pair == 0]
    n = ab.n.sum()
    ma = (ab.n * ab.mean_a).sum() / n
    mb = (ab.n * ab.mean_b).sum() / n
    m2a = (ab.m2_a + ab.n * (ab.mean_a - ma) ** 2).sum()
    m2b = (ab.m2_b + ab.n * (ab.mean_b - mb) ** 2).sum()
    cab = (ab.c_ab + ab.n * (ab.mean_a - ma) * (ab.mean_b - mb)).sum()
    keep = np.isfinite(a) & np.isfinite(b)
    assert n == keep.sum()
    assert abs(cab / np.sqrt(m2a * m2b) - np.corrcoef(a[keep], b[keep])[0, 1]) < 1e-12
    constant = parts[parts.pair == 1]
    assert (constant.lo_b == constant.hi_b).all()
    assert list(combinations(range(3), 2)) == [(0, 1), (0, 2), (1, 2)]
