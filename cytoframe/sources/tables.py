"""Landed tables, one Parquet dataset per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession



def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from folder `root`; the scan prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table `name` as a file stream (new Parquet files become new rows).

    The path is given as a glob so that a table stored as a single file and a
    table stored as a folder of files are read the same way.
    """
    path = table_path(root, name)
    glob_path = path[:-1] + "[" + path[-1] + "]"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(glob_path)


def measurements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "measurements")


def experiments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "experiments")


def saved_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "saved_models")


def measurement_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "measurement_lines")


def acquisition_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "acquisition_files")


def panel_markers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "panel_markers")
