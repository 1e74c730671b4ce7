"""Preparing cells for clustering: dye spillover, doublets and differences between instruments."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytoframe.functions.names import instrument_of
from cytoframe.operators import kmeans
from cytoframe.operators.dedupe import EVENT_KEY, dedupe_events
from cytoframe.operators.gate import scatter_gate
from cytoframe.operators.medians import column_medians
from cytoframe.plans.clustering import fit_points
from cytoframe.schema import DEFAULT_MARKERS, MARKER_COLUMNS
from cytoframe.session import checkpoint_root, run_folder
from cytoframe.sources import tables
from cytoframe.sources.models import write_model_tsv

CONTROL_SAMPLE = "S-POOL-CTRL"


def _inverted(rows: pd.DataFrame) -> pd.DataFrame:
    """The inverse of one spillover matrix, row by row in a flat list; null if it has none."""
    matrix = np.eye(len(MARKER_COLUMNS))
    place = {m: i for i, m in enumerate(MARKER_COLUMNS)}
    matrix[rows["from_marker"].map(place), rows["into_marker"].map(place)] = rows["fraction"]
    full = np.linalg.matrix_rank(matrix) == len(matrix)
    return pd.DataFrame({"instrument": rows["instrument"].iloc[:1], "since": rows["since"].iloc[:1],
                         "inverse": [np.linalg.inv(matrix).ravel() if full else None]})


def compensation_matrices(spillover: DataFrame) -> DataFrame:
    """instrument, since, until (microseconds; null: still valid) and inverse of every spillover matrix."""
    since = spillover.withColumn("since", F.unix_micros("valid_from"))
    inverted = since.groupBy("instrument", "since").applyInPandas(
        _inverted, "instrument string, since bigint, inverse array<double>")
    later = F.lead("since").over(Window.partitionBy("instrument").orderBy("since"))
    return inverted.withColumn("until", later)


def compensate_markers(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded event with the spillover between dyes removed from its markers.

    An event takes the latest matrix of its instrument that is not younger
    than itself.  Markers are null without such a matrix, if one of them was
    not a finite number, or if the matrix cannot be inverted.  Every task gets
    all matrices: there is one for each calibration of an instrument, 196
    numbers, however many cells are measured.  Events of a batch with the same
    matrix are multiplied by it together.
    """
    events = dedupe_events(tables.measurements(spark, root)).withColumn("instrument", instrument_of(F.col("source_file")))
    at = F.unix_micros("acquired_at")
    rows = compensation_matrices(tables.read_table(spark, root, "spillover")).collect()
    size = len(MARKER_COLUMNS)
    inverses = {i: np.array(r["inverse"]).reshape(size, size) for i, r in enumerate(rows) if r["inverse"] is not None}
    matrices = F.broadcast(spark.createDataFrame([(i, r["instrument"], r["since"], r["until"]) for i, r in enumerate(rows)],
                                                 "matrix int, instrument string, since bigint, until bigint")).alias("m")
    valid = (F.col("m.instrument") == events["instrument"]) & (at >= F.col("since")) \
        & (F.col("until").isNull() | (at < F.col("until")))

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = np.stack([batch.column(m).to_numpy(zero_copy_only=False) for m in MARKER_COLUMNS], axis=1).astype(float)
            matrix = batch.column("matrix").fill_null(-1).to_numpy(zero_copy_only=False)
            usable = np.isfinite(measured).all(axis=1)
            done, corrected = np.zeros(len(measured), bool), np.zeros_like(measured)
            for number in np.unique(matrix):
                if number in inverses:
                    own = usable & (matrix == number)
                    corrected[own] = measured[own] @ inverses[number]
                    done |= own
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*EVENT_KEY, "sample_id", "since")),
                                              *(pa.array(column, mask=~done) for column in corrected.T)], names=[*EVENT_KEY, "sample_id", "since", *MARKER_COLUMNS])

    fields = ", ".join(["source_file string, event_no int, sample_id string, since bigint", *(f"{m} double" for m in MARKER_COLUMNS)])
    return (events.join(matrices, valid, "left").select(*EVENT_KEY, "sample_id", "since", "matrix", *MARKER_COLUMNS).mapInArrow(correct, fields)
            .select(*EVENT_KEY, "sample_id", F.timestamp_micros("since").alias("matrix_from"), *MARKER_COLUMNS))


def singlet_gate(spark: SparkSession, root: str, least: float = 0.85) -> DataFrame:
    """Every gated event with its height to area ratio and whether it is a single cell.

    Two cells stuck together show more area at the same height.  Instruments
    scale height differently, so a ratio is compared with the median of its
    file: single cells have at least `least` times as much.  Events without a
    height are neither.
    """
    checkpoint_root(spark)
    events = dedupe_events(scatter_gate(tables.measurements(spark, root)))
    heights = tables.read_table(spark, root, "scatter_heights").select(
        "source_file", F.col("event_no").try_cast("int").alias("event_no"), "fsc_h")
    ratios = events.join(heights, ["source_file", "event_no"], "left").select(
        "source_file", "event_no", "sample_id", (F.col("fsc_h") / F.col("fsc_a")).alias("ratio")).checkpoint()
    medians = column_medians(ratios, ["ratio"], ["source_file"]).select("source_file", "median")
    return ratios.join(medians, "source_file", "left").select(
        "source_file", "event_no", "sample_id", "ratio", (F.col("ratio") >= least * F.col("median")).alias("is_singlet"))


def control_offsets(control: DataFrame, markers: Sequence[str]) -> DataFrame:
    """Per instrument that ran the control, `offset_<marker>`: the control's median there minus its median everywhere.

    Broadcast it to the cells: a shuffle by instrument would give all cells of an instrument to one task.
    """
    shifts = column_medians(control, markers, ["instrument"], few=True, overall=True)
    return shifts.groupBy("instrument").agg(*[
        F.max(F.when(F.col("marker") == m, F.col("median") - F.col("overall"))).alias(f"offset_{m}") for m in markers])


def align_markers_to_control(spark: SparkSession, root: str, control_sample: str = CONTROL_SAMPLE) -> DataFrame:
    """Every gated event with its markers shifted so that the control sample agrees on all instruments.

    An instrument's offset is the control's median there minus its median
    over all instruments.  `aligned` is false where the control never ran.
    The control's events are written to the shared folder, so that the cells
    are searched for them once.
    """
    gated = scatter_gate(tables.measurements(spark, root)).withColumn("instrument", instrument_of(F.col("source_file")))
    folder = run_folder(spark, "control-events")
    dedupe_events(gated.where(F.col("sample_id") == control_sample)).select("instrument", *MARKER_COLUMNS).write.parquet(folder)
    control = spark.read.parquet(folder)
    offsets = control_offsets(control, MARKER_COLUMNS)
    ran = control.select("instrument", F.lit(True).alias("ran")).distinct().join(F.broadcast(offsets), "instrument", "left")
    return dedupe_events(gated).join(F.broadcast(ran), "instrument", "left").select(
        "source_file", "event_no", "sample_id", "instrument", F.col("ran").isNotNull().alias("aligned"),
        *[(F.col(m) - F.coalesce(f"offset_{m}", F.lit(0.0))).alias(m) for m in MARKER_COLUMNS])


def cleaned_cells(spark: SparkSession, root: str, markers: Sequence[str] = DEFAULT_MARKERS, control_sample: str = CONTROL_SAMPLE) -> DataFrame:
    """Single cells, each once, with x, y, z: markers without dye spillover, aligned to the control.

    Only events that pass the singlet gate and could be compensated are left, and only
    they decide the instruments' offsets.  They are written to the shared folder.
    """
    folder = run_folder(spark, "cleaned-cells")
    single = singlet_gate(spark, root).where("is_singlet").select(*EVENT_KEY)
    compensated = compensate_markers(spark, root).where(F.col(markers[0]).isNotNull()).select(*EVENT_KEY, "sample_id", *markers)
    compensated.join(single, EVENT_KEY).withColumn("instrument", instrument_of(F.col("source_file"))).write.parquet(folder)
    kept = spark.read.parquet(folder)
    offsets = control_offsets(kept.where(F.col("sample_id") == control_sample), markers)
    return kept.join(F.broadcast(offsets), "instrument", "left").select(
        *EVENT_KEY, "sample_id", *[(F.col(m) - F.coalesce(f"offset_{m}", F.lit(0.0))).alias(a) for m, a in zip(markers, "xyz", strict=True)])


def cluster_cleaned_cells(spark: SparkSession, root: str, k: int = 3, rounds: int = 10, seed: int = 42, output: str | None = None) -> DataFrame:
    """Each sample's share of cells in every cluster, after all corrections that a study needs.

    k-means is fitted on the cleaned cells, and its model written as headerless TSV to `output` or a new run folder.
    """
    cells = cleaned_cells(spark, root).select("sample_id", "x", "y", "z").persist(StorageLevel.MEMORY_AND_DISK)
    model, _ = fit_points(spark, cells, k, rounds, seed)
    write_model_tsv(kmeans.model_frame(spark, model), output or run_folder(spark, "model"))
    own = F.col("nearest.cluster_id")
    counts = [F.struct(F.lit(c[0]).alias("cluster_id"), F.count_if(own == c[0]).alias("n_cells")) for c in model]
    shares = kmeans.assign(cells, model).groupBy("sample_id").agg(F.count("*").alias("total"), F.array(*counts).cast(
        "array<struct<cluster_id: int, n_cells: bigint>>").alias("clusters"))
    folder = run_folder(spark, "cluster-shares")
    shares.select("sample_id", "total", F.inline("clusters")).select(
        "sample_id", "cluster_id", "n_cells", (F.col("n_cells") / F.col("total")).alias("share")).write.parquet(folder)
    cells.unpersist()
    return spark.read.parquet(folder)


# Expected results stated in DuckDB SQL over views named after the tables.
GATED_EVENTS_SQL = """
SELECT DISTINCT ON (source_file, event_no) *, split_part(source_file, '/', 1) AS instrument FROM measurements
WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
"""

SINGLET_GATE_SQL = f"""
WITH r AS (SELECT g.source_file, g.event_no, sample_id, fsc_h / fsc_a AS ratio
           FROM ({GATED_EVENTS_SQL}) g LEFT JOIN scatter_heights h
             ON h.source_file = g.source_file AND h.event_no = g.event_no)
SELECT *, ratio >= 0.85 * median(ratio) OVER (PARTITION BY source_file) AS is_singlet FROM r
"""

_MEDIANS = ", ".join(f"median({m}) FILTER (WHERE isfinite({m})) AS {m}" for m in MARKER_COLUMNS)

ALIGN_MARKERS_TO_CONTROL_SQL = f"""
WITH g AS MATERIALIZED ({GATED_EVENTS_SQL}),
c AS (SELECT * FROM g WHERE sample_id = '{CONTROL_SAMPLE}'),
i AS (SELECT instrument, {_MEDIANS} FROM c GROUP BY instrument),
o AS (SELECT {_MEDIANS} FROM c)
SELECT g.source_file, g.event_no, g.sample_id, g.instrument, i.instrument IS NOT NULL AS aligned,
       {", ".join(f"g.{m} - coalesce(i.{m} - o.{m}, 0) AS {m}" for m in MARKER_COLUMNS)}
FROM g LEFT JOIN i ON i.instrument = g.instrument CROSS JOIN o
"""
