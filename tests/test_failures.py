"""Strict readers fail whichever columns are used, and ranks hold with extra columns."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cytoframe.operators.ranking import rank_within
from cytoframe.sources.models import checked_model_frame, read_model_tsv


def test_models_fail_on_any_use(spark, tmp_path):
    rows = spark.createDataFrame([("m", 1, None, 0.0, 0.0, 0.0)], "model_id string, cluster_id int, n_points long, x double, y double, z double")
    with pytest.raises(SparkRuntimeException, match="malformed centroid"):
        checked_model_frame(rows).count()
    (tmp_path / "model").write_text("1\t2\t3\n")
    with pytest.raises(SparkRuntimeException, match="malformed model line"):
        read_model_tsv(spark, str(tmp_path / "model")).count()


def test_ranks_with_extra_columns_and_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(5000).select((F.col("id") % 2).alias("g"), F.rand(3).alias("d"), F.uuid().alias("more"))
        got = rank_within(df, ["g"], ["d"]).groupBy("g").agg(F.countDistinct("rank").alias("n"), F.min("rank").alias("a"), F.max("rank").alias("b")).collect()
        assert all((r.n, r.a, r.b) == (2500, 1, 2500) for r in got)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
