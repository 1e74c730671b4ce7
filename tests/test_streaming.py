"""Streams restarted from their checkpoint end with the batch results."""

import pyspark.sql.functions as F
from cytoframe.plans.ingest import ingest_pending_files, committed
from cytoframe.streaming import jobs
from cytoframe.sources import tables


def _land(df, folder, parts):
    """Write `df` as `parts` Parquet files, one write per part, into `folder`."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64("source_file" if "source_file" in df.columns else "file_name"),
                                          F.lit(parts)))
    for p in range(parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_stream_ingest_equals_batch_ingest(spark, sf0001, tmp_path):
    lines = tables.measurement_lines(spark, sf0001)
    landing = str(tmp_path / "lines")
    _land(lines, landing, 3)
    streamed = jobs.stream_ingest_measurement_files(spark, sf0001, str(tmp_path / "s"), landing)
    state = str(tmp_path / "b")
    ingest_pending_files(spark, lines, tables.acquisition_files(spark, sf0001), state)
    batch = committed(spark, state, "measurements")
    assert _sorted(streamed) == _sorted(batch.select(*streamed.columns))
    _land(lines, landing, 2)  # every file lands again
    assert _sorted(jobs.stream_ingest_measurement_files(spark, sf0001, str(tmp_path / "s"), landing)) == _sorted(streamed)
