"""Stateful jobs: rerunning and resuming never loses or doubles rows."""

import pyspark.sql.functions as F

from cytoframe.operators.attribution import count_by_researcher
from cytoframe.operators.gate import scatter_gate
from cytoframe.plans import ingest
from cytoframe.sources import tables


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_merge_survives_stops_and_equals_dedup(spark, sf0001, tmp_path):
    state = str(tmp_path / "merge")
    m = tables.measurements(spark, sf0001)
    d = tables.acquisition_files(spark, sf0001)
    first = d.orderBy("arrived_at").limit(10)
    assert ingest.merge_deliveries(spark, m, first, state) == 0
    # A stop after part of the second merge was written, before its ledger entry.
    m.limit(500).withColumn("batch", F.lit(1)).write.mode("append").partitionBy("batch").parquet(f"{state}/rows")
    assert ingest.merged_rows(spark, state).join(first, F.col("source_file") == F.col("file_name"), "left_anti").count() == 0
    assert ingest.merge_deliveries(spark, m, d, state) == 1
    assert ingest.merge_deliveries(spark, m, d, state) == -1
    # A file delivered once more replaces its rows.
    again = d.where("landing = 'table'").limit(1).withColumn("delivery_id", F.lit(-5).cast("bigint"))
    name = again.first()["file_name"]
    assert ingest.merge_deliveries(spark, m.withColumn("fsc_a", F.lit(77)), again, state) == 2
    table = ingest.merged_rows(spark, state)
    files = d.where(F.col("landing") == "table").select(F.col("file_name").alias("source_file")).distinct()
    expected = m.join(files, "source_file", "left_semi").dropDuplicates(["source_file", "event_no"]).withColumn(
        "fsc_a", F.when(F.col("source_file") == name, 77).otherwise(F.col("fsc_a")))
    assert _rows(table.select(*m.columns)) == _rows(expected.select(*m.columns))


def test_incremental_counts_survive_stops_and_late_deliveries(spark, sf0001, tmp_path):
    state, root = str(tmp_path / "counts"), tmp_path / "tables"
    m = tables.measurements(spark, sf0001)
    d = tables.acquisition_files(spark, sf0001).where(F.col("landing") == "table")
    m.write.parquet(f"{root}/measurements.parquet")
    tables.experiments(spark, sf0001).write.parquet(f"{root}/experiments.parquet")
    # Every other delivery turns up in a second run, on days that the first one counted.
    for part in (0, 1):
        d.where(F.pmod("delivery_id", F.lit(2)) == part).write.mode("append").parquet(f"{root}/acquisition_files.parquet")
        spark.createDataFrame([(None, "someone", 5, part)], "run_day date, researcher string, n_measurements bigint, batch int") \
            .write.mode("append").partitionBy("batch").parquet(f"{state}/counts")  # left by a stopped run
        got = ingest.researcher_counts_incremental(spark, str(root), state)
        again = ingest.researcher_counts_incremental(spark, str(root), state)
        assert _rows(got) == _rows(again)
    events = m.dropDuplicates(["source_file", "event_no"])
    per_delivery = events.join(d.select(F.col("file_name").alias("source_file")), "source_file")
    expected = count_by_researcher(scatter_gate(per_delivery), tables.experiments(spark, sf0001))
    assert _rows(got) == _rows(expected)
