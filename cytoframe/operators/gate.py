"""The scatter gate: a cell is valid when both scatter channels are in range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoframe.schema import GATE_HIGH, GATE_LOW


def gate_condition(low: int = GATE_LOW, high: int = GATE_HIGH) -> Column:
    """fsc_a and ssc_a both non-null and within low..high, both ends included."""
    return F.col("fsc_a").between(low, high) & F.col("ssc_a").between(low, high)


def scatter_gate(measurements: DataFrame, low: int = GATE_LOW, high: int = GATE_HIGH) -> DataFrame:
    """Rows of valid cells.  The predicate reaches the Parquet scan as pushed filters."""
    return measurements.where(gate_condition(low, high))


def gate_counts_by_sample(measurements: DataFrame, low: int = GATE_LOW, high: int = GATE_HIGH) -> DataFrame:
    """Per sample: rows, rows passing, rows below or above range in either channel, rows with a null channel."""
    fsc, ssc = F.col("fsc_a"), F.col("ssc_a")
    low_c = (fsc < low) | (ssc < low)
    high_c = (fsc > high) | (ssc > high)
    null_c = fsc.isNull() | ssc.isNull()
    return measurements.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(gate_condition(low, high)).alias("n_pass"),
        F.count_if(F.coalesce(low_c, F.lit(False))).alias("n_low"),
        F.count_if(F.coalesce(high_c, F.lit(False))).alias("n_high"),
        F.count_if(null_c).alias("n_null"),
    )
