"""Ids that look like numbers or dates come back from written folders as they were."""

from cytoframe.plans import clustering
from tests.builders import cells

IDS = ["007", "2026-01-05", "", "1e3", "a b/c=d%"]


def test_exported_points_keep_sample_ids(spark, tmp_path):
    cells(spark, [(i, 5000, 5000, k, 1, 1) for k, i in enumerate(IDS)]).write.parquet(f"{tmp_path}/measurements.parquet")
    for _ in range(2):  # the second export replaces the first
        got = clustering.export_gated_points(spark, str(tmp_path), output=f"{tmp_path}/out")
        assert got.schema["sample_id"].dataType.simpleString() == "string"
        assert {(r.sample_id, r.x) for r in got.collect()} == {(i, float(k)) for k, i in enumerate(IDS)} and got.count() == len(IDS)
