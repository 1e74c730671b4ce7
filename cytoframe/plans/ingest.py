"""Jobs that keep state between runs: ingest raw files, upsert deliveries, grow counts.

Each keeps its state in Parquet folders under a state folder (by default a
new folder under the shared spark.checkpoint.dir).  A run adds one numbered
partition to its tables and records what it holds in a ledger as its last step.
Readers take only recorded partitions, and stored ones are never changed.  A run
stopped at any point can simply be run again: it writes its own partition anew,
nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytoframe.functions.clock import utc_day
from cytoframe.operators.attribution import cells_per_sample, credit_names
from cytoframe.operators.dedupe import EVENT_KEY
from cytoframe.operators.gate import scatter_gate
from cytoframe.schema import MEASUREMENT_COLUMNS
from cytoframe.session import run_folder
from cytoframe.sources import rawtext, tables


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e) or "does not exist" in str(e):
            return None
        raise


def _overwrite_partition(df: DataFrame, path: str, column: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def _record(entries: DataFrame, state: str, batch: int) -> None:
    """Add a run to the ledger, in one file, which is there as a whole or not at all."""
    _overwrite_partition(entries.coalesce(1).withColumn("batch", F.lit(batch)), f"{state}/ledger", "batch")


def _next_batch(ledger: DataFrame | None) -> int:
    last = None if ledger is None else ledger.agg(F.max("batch")).first()[0]
    return 0 if last is None else int(last) + 1


# ---------------------------------------------------------------- ingest


def ingest_pending_files(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, state: str,
                         batch: int | None = None) -> int:
    """Parse raw files not yet ingested into typed rows and quarantined lines.

    Layout under `state`: measurements/ and quarantine/ partitioned by batch,
    and ledger/ (file_name, batch).  Files already in the ledger are skipped.
    A given `batch` number that is already recorded is written anew.
    Returns the batch number written, or -1 when nothing was pending.
    """
    ledger = _read_or_none(spark, f"{state}/ledger")
    files = lines.select("file_name").distinct()
    if ledger is not None:
        done = ledger if batch is None else ledger.where(F.col("batch") != batch)
        files = files.join(done.select("file_name"), "file_name", "left_anti")
    if batch is None:
        batch = _next_batch(ledger)
    pending = files.persist()
    try:
        if pending.limit(1).count() == 0:
            return -1
        classified = rawtext.classify_lines(lines.join(pending, "file_name", "left_semi")).persist()
        try:
            rows = rawtext.data_rows(classified, rawtext.file_acquisition_times(deliveries))
            _overwrite_partition(rows.withColumn("batch", F.lit(batch)), f"{state}/measurements", "batch")
            _overwrite_partition(rawtext.quarantined(classified).withColumn("batch", F.lit(batch)),
                                 f"{state}/quarantine", "batch")
        finally:
            classified.unpersist()
        _record(pending, state, batch)
        return batch
    finally:
        pending.unpersist()


def committed(spark: SparkSession, state: str, name: str) -> DataFrame:
    """Rows of table `name` from batches recorded in the ledger."""
    done = spark.read.parquet(f"{state}/ledger").select("batch").distinct()
    return spark.read.parquet(f"{state}/{name}").join(done, "batch", "left_semi").drop("batch")


def ingest_measurement_files(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Ingest every raw measurement file once; return the typed rows of the ingested files."""
    state = state or run_folder(spark, "ingest")
    ingest_pending_files(spark, tables.measurement_lines(spark, root), tables.acquisition_files(spark, root), state)
    return committed(spark, state, "measurements").select(*MEASUREMENT_COLUMNS)


# ---------------------------------------------------------------- upsert


def _pending_deliveries(deliveries: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Deliveries of table rows that are not in the ledger."""
    landed = deliveries.where(F.col("landing") == "table")
    if ledger is None:
        return landed
    done = ledger.select(F.col("delivery_id").alias("_id"), F.col("file_name").alias("_file"))
    return landed.join(done, F.col("delivery_id").eqNullSafe(F.col("_id")) & F.col("file_name").eqNullSafe(F.col("_file")),
                       "left_anti")


def merge_deliveries(spark: SparkSession, measurements: DataFrame, deliveries: DataFrame, state: str) -> int:
    """Add the rows of deliveries not yet merged to a table keyed by (source_file, event_no).

    A merge appends its rows to rows/; `merged_rows` reads the newest row of
    each key.  Returns the merge number, or -1 when nothing was pending.
    """
    ledger = _read_or_none(spark, f"{state}/ledger")
    number = _next_batch(ledger)
    pending = _pending_deliveries(deliveries, ledger).select("delivery_id", "file_name").persist()
    try:
        if pending.limit(1).count() == 0:
            return -1
        incoming = (measurements.join(pending.select(F.col("file_name").alias("source_file")).distinct(),
                                      "source_file", "left_semi").dropDuplicates(EVENT_KEY))
        _overwrite_partition(incoming.withColumn("batch", F.lit(number)), f"{state}/rows", "batch")
        _record(pending, state, number)
        return number
    finally:
        pending.unpersist()


def merged_rows(spark: SparkSession, state: str) -> DataFrame:
    """The merged table: of each (source_file, event_no), the row of the newest recorded merge.

    Only rows of files that several merges hold are compared.
    """
    files = (spark.read.parquet(f"{state}/ledger").groupBy(F.col("file_name").alias("source_file"))
             .agg(F.collect_set("batch").alias("batches")))
    rows = spark.read.parquet(f"{state}/rows").join(files, "source_file").where(F.array_contains("batches", F.col("batch")))
    once = rows.where(F.size("batches") == 1)
    newest = Window.partitionBy(*EVENT_KEY).orderBy(F.desc("batch"))
    several = rows.where(F.size("batches") > 1).withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")
    return once.unionByName(several).select(*MEASUREMENT_COLUMNS)


def merge_deliveries_into_measurements(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Merge all deliveries since the last run into a curated table; re-deliveries replace rather than add."""
    state = state or run_folder(spark, "merge")
    merge_deliveries(spark, tables.measurements(spark, root), tables.acquisition_files(spark, root), state)
    return merged_rows(spark, state)


# ---------------------------------------------------------------- counts


def researcher_counts_incremental(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Maintain researcher counts by adding the deliveries that arrived since the last run.

    counts/ holds each run's own counts per arrival day (UTC) and researcher.
    The current table is their sum over all recorded runs, so a delivery that
    turns up late for a day already counted adds to it.
    """
    state = state or run_folder(spark, "counts-incremental")
    ledger = _read_or_none(spark, f"{state}/ledger")
    number = _next_batch(ledger)
    pending = _pending_deliveries(tables.acquisition_files(spark, root), ledger).select(
        "delivery_id", "file_name", utc_day(F.col("arrived_at")).alias("run_day")).persist()
    try:
        if pending.limit(1).count():
            arrivals = pending.groupBy(F.col("file_name").alias("source_file"), "run_day").agg(F.count(F.lit(1)).alias("times"))
            events = (scatter_gate(tables.measurements(spark, root))
                      .join(arrivals.select("source_file").distinct(), "source_file", "left_semi").dropDuplicates(EVENT_KEY))
            per_sample = (cells_per_sample(events, extra_keys=("source_file",)).join(arrivals, "source_file")
                          .groupBy("sample_id", "run_day").agg(F.sum(F.col("n_cells") * F.col("times")).alias("n_cells")))
            counts = credit_names(per_sample, tables.experiments(spark, root), extra_keys=("run_day",))
            _overwrite_partition(counts.withColumn("batch", F.lit(number)), f"{state}/counts", "batch")
            _record(pending, state, number)
    finally:
        pending.unpersist()
    return committed(spark, state, "counts").groupBy("researcher").agg(F.sum("n_measurements").alias("n_measurements"))
