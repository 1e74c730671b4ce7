"""Dense 1-based ranks within groups without sending a group to one task.

A window partitioned by group puts a whole group in one task.  Here the
rows are range-partitioned by (group, order) instead, so a large group is
spread over many tasks; each row's position inside its task comes from
monotonically_increasing_id, and per-(task, group) counts give the offset of
each task's slice within its group.  The placed rows are written to the shared
folder once, and both sides read them from there: a second run of the sort
might place them differently.  Rows equal in every ordering column are
interchangeable in the output, so their order among themselves does not
matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytoframe.session import run_folder


def rank_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                rank_col: str = "rank") -> DataFrame:
    """Add `rank_col` = 1, 2, ... per group in ascending order of `order_cols`."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    # The last sort key separates rows equal in every ordering column, so the
    # range partitioner can split a huge run of copies over many tasks.
    salted = df.withColumn("_salt", F.monotonically_increasing_id())
    placed = (salted.orderBy(*group_cols, *order_cols, "_salt")
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    folder = run_folder(df.sparkSession, "ranked")
    placed.write.parquet(folder)
    placed = df.sparkSession.read.schema(placed.schema).parquet(folder)
    slices = placed.groupBy("_task", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (placed.join(slices.select("_task", *group_cols, "_offset", "_first"), ["_task", *group_cols])
            .withColumn(rank_col, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint"))
            .drop("_task", "_row", "_offset", "_first", "_salt"))
