"""CSV files as instruments and sample sheets deliver them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_SCHEMA = ("sample_id string, study string, tissue string, strain string, age_weeks string, run_date string, "
                "notes string, researchers string")


def measurement_file_lines(spark: SparkSession, path: str, skip_first: bool = False) -> DataFrame:
    """file_name, line_no, line of the measurement files at `path`, for the readers of `rawtext`.

    A large file is read in parallel, so lines have no number: line_no is null.
    With `skip_first`, the first line of each file is left out.  Blank lines are.
    """
    # No line holds the separator, so each is one field.
    whole = spark.read.schema("line string").options(header=skip_first, sep="\u0001", quote="", maxCharsPerColumn=-1).csv(path)
    return whole.select(F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("int").alias("line_no"), "line")


def sample_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The sample sheet at `path`: eight text fields a line, no quoting, a header line kept as a row."""
    return spark.read.schema(SHEET_SCHEMA).options(quote="", maxCharsPerColumn=-1).csv(path)
