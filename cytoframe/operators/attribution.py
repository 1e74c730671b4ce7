"""Crediting measurements to the researchers named on the sample sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoframe.functions.names import normalized_names, researcher_names


def scan_sheet(experiments: DataFrame) -> DataFrame:
    """(sample_id, researchers) of every sheet row, null researchers read as ''."""
    return experiments.select("sample_id", F.coalesce(F.col("researchers"), F.lit("")).alias("researchers"))


def explode_researchers(experiments: DataFrame) -> DataFrame:
    """One row per name occurrence: sample_id, 1-based position, researcher."""
    return experiments.select(
        "sample_id", F.posexplode(researcher_names(F.col("researchers"))).alias("pos", "researcher")
    ).select("sample_id", (F.col("pos") + 1).cast("int").alias("position"), "researcher")


def join_experiments(gated: DataFrame, experiments: DataFrame) -> DataFrame:
    """Inner join of cells with sheet rows on exactly equal sample_id.

    Repeated sheet rows multiply a cell; unmatched rows on either side vanish.
    """
    sheet = scan_sheet(experiments)
    return gated.join(sheet, "sample_id", "inner").select(
        "sample_id", "researchers", "fsc_a", "ssc_a", "source_file", "event_no")


def cells_per_sample(gated: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Cells per sample (and extra keys), aggregated map-side before any shuffle."""
    return gated.groupBy("sample_id", *extra_keys).agg(F.count(F.lit(1)).alias("n_cells"))


def credit_names(per_sample: DataFrame, experiments: DataFrame, extra_keys: tuple[str, ...] = (),
                 names=None) -> DataFrame:
    """Sum per-sample cell counts over the names each matching sheet row lists.

    Equal to joining every cell with the sheet and exploding names, but the
    join sees one row per sample instead of one per cell, so a hot sample
    costs nothing extra.  `names` maps the researchers column to an array.
    """
    name_fn = names or researcher_names
    credited = experiments.select("sample_id", F.explode(name_fn(F.col("researchers"))).alias("researcher"))
    return (per_sample.join(credited, "sample_id", "inner")
            .groupBy("researcher", *extra_keys)
            .agg(F.sum("n_cells").cast("bigint").alias("n_measurements")))


def count_by_researcher(gated: DataFrame, experiments: DataFrame) -> DataFrame:
    """(researcher, n_measurements): (cell, sheet row, name occurrence) triples per name."""
    return credit_names(cells_per_sample(gated), experiments)


def count_by_normalized_researcher(gated: DataFrame, experiments: DataFrame) -> DataFrame:
    """Counts per reconciled name key (trimmed, NFC, case-folded; ';' with or without space)."""
    return credit_names(cells_per_sample(gated), experiments, names=normalized_names)
