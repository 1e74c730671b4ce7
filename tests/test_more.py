"""More jobs against brute-force or round-trip versions."""

import math

import pytest
from pyspark.sql import functions as F

from cytoframe.operators import kmeans
from cytoframe.plans import clustering, quality, refitting
from cytoframe.sources import tables
from cytoframe.sources.models import checked_model_frame
from cytoframe.streaming import jobs


def test_converge_reports_the_rounds_that_reproduce_the_model(spark, sf0001):
    rows = clustering.kmeans_converge(spark, sf0001).collect()
    rounds = rows[0]["rounds"]
    assert all(r["rounds"] == rounds for r in rows)
    model = [tuple(r)[:5] for r in rows]
    pts = clustering.clustering_points(spark, sf0001)
    again, _ = clustering.fit_points(spark, pts, 3, rounds, 42)
    assert again == model
    if rounds < 100:
        one_more, _ = kmeans.fit(pts, model, 1)
        assert one_more == model


def test_load_model_fails_on_a_null_field(spark):
    rows = spark.createDataFrame([("m", 1, 5, 1.0, 2.0, 3.0), ("m", 2, None, 1.0, 2.0, 3.0)],
                                 "model_id string, cluster_id int, n_points bigint, x double, y double, z double")
    with pytest.raises(Exception, match="malformed centroid"):
        checked_model_frame(rows).collect()
    ok = checked_model_frame(rows.where("cluster_id = 1")).collect()
    assert [tuple(r) for r in ok] == [(1, 5, 1.0, 2.0, 3.0, 1)]


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_streams_equal_their_batch_versions(spark, sf0001, tmp_path):
    labels = jobs.stream_assign_clusters(spark, sf0001, str(tmp_path / "a"))
    assert _rows(labels) == _rows(refitting.assign_clusters(spark, sf0001))
    late = jobs.stream_late_deliveries(spark, sf0001, str(tmp_path / "l"))
    d = tables.acquisition_files(spark, sf0001)
    lat = (F.unix_micros("arrived_at") - F.unix_micros("acquired_at")) / 1e6
    expected = d.where(F.col("acquired_at").isNull() | (lat > 86400)).select(
        "delivery_id", "file_name", "instrument", lat.alias("latency_s"))
    assert _rows(late) == _rows(expected)
    alerts = jobs.stream_gate_alerts(spark, sf0001, str(tmp_path / "g"), threshold=0.95)
    batch = quality.instrument_daily_throughput(spark, sf0001).where(F.col("gated_share") < 0.95).select(
        "instrument", "day", "n_rows", "n_gated", F.col("gated_share").alias("share"))
    assert _rows(alerts) == _rows(batch)
