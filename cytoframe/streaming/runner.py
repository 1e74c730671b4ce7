"""Starting streams and keeping versioned tables written from foreachBatch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cytoframe.session import run_folder
from cytoframe.sources import tables

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_folder(spark: SparkSession, job: str, state: str | None) -> str:
    return state or run_folder(spark, job)


def source(spark: SparkSession, root: str, name: str, landing: str | None = None,
           max_files: int | None = None) -> DataFrame:
    """Table `name` as a stream: from `landing` (a folder new Parquet files land in) or the table itself.

    A micro-batch takes all files there are, or at most `max_files`.
    """
    if landing is None:
        return tables.stream_table(spark, root, name, max_files=max_files)
    reader = spark.readStream.schema(tables.read_table(spark, root, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, state_partitions: int | None = None) -> None:
    """Process everything available now, then stop; progress is kept in `checkpoint`.

    A new query keeps its state in `state_partitions` partitions (default:
    the cluster's cores), on the executors' disks rather than in their memory.
    A stream plans on a copy of the session taken when it starts, so the
    settings are applied just for the start and the session's own values are
    restored; a restarted query keeps those recorded in its checkpoint.
    """
    spark = SparkSession.getActiveSession()
    settings = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
                "spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest version (partition v) of a versioned table, optionally older than `before`."""
    try:
        table = spark.read.parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    versions = table.select("v").distinct()
    if before is not None:
        versions = versions.where(F.col("v") < before)
    top = versions.agg(F.max("v")).first()[0]
    if top is None:
        return None
    return table.where(F.col("v") == top).drop("v")


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write (or rewrite) version `version` of a versioned table."""
    (df.withColumn("v", F.lit(version)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(path))


def newest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest row of each key of a table whose versions hold only the rows that changed."""
    newest = Window.partitionBy(*keys).orderBy(F.desc("v"))
    rows = spark.read.schema(f"{schema}, v bigint").parquet(path)
    return rows.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "v")
