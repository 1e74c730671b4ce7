"""The fit job and its variants: k-means on three markers of gated cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.functions.draws import seeded_uniform
from cytoframe.functions.geometry import nearest_of
from cytoframe.operators import kmeans
from cytoframe.operators.gate import scatter_gate
from cytoframe.operators.markers import finite_points, resolve_markers, select_markers
from cytoframe.operators.sampling import sample_per_group
from cytoframe.schema import GATE_HIGH, GATE_LOW, MODEL_SCHEMA
from cytoframe.session import checkpoint_root, run_folder
from cytoframe.sources import files, rawtext, tables
from cytoframe.sources.models import write_model_tsv

DEFAULT_MARKER_SETS = (("ly6c", "cd11b", "sca1"), ("cd117", "sca1", "cd150"), ("b220", "cd3_cd19_nk11", "cd11c"))


def _check(k: int, rounds: int) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")
    if rounds < 1:
        raise ValueError("the number of rounds must be at least 1")


def clustering_points(spark: SparkSession, root: str, markers: Sequence[str] | None = None,
                      keep: Sequence[str] = (), low: int = GATE_LOW, high: int = GATE_HIGH) -> DataFrame:
    """Gated cells with finite x, y, z on the chosen markers."""
    return finite_points(select_markers(scatter_gate(tables.measurements(spark, root), low, high), markers, keep))


def fit_points(spark: SparkSession, points: DataFrame, k: int = 3, rounds: int = 10, seed: int | None = 42,
               until_stable: bool = False) -> tuple[list, int]:
    """Seeded (or, with seed None, random) start in the bounding box, then k-means rounds."""
    _check(k, rounds)
    cached = points.select("x", "y", "z").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if seed is None:
            start = kmeans.random_centroids(spark, cached, k)
        else:
            start = kmeans.init_centroids(spark, cached, k, seed)
        if not start:
            return [], 0
        return kmeans.iterate(cached, start, rounds, until_stable)
    finally:
        cached.unpersist()


def _finish(spark: SparkSession, model: list, output: str | None) -> DataFrame:
    """The model as a frame, also written as headerless TSV to `output` or a new run folder."""
    frame = kmeans.model_frame(spark, model)
    write_model_tsv(frame, output or run_folder(spark, "model"))
    return frame


def kmeans_fit(spark: SparkSession, root: str, markers: Sequence[str] | None = None, k: int = 3,
               rounds: int = 10, seed: int = 42, output: str | None = None,
               low: int = GATE_LOW, high: int = GATE_HIGH) -> DataFrame:
    """Fit k-means on gated cells and write the model as headerless TSV (an existing path is an error)."""
    model, _ = fit_points(spark, clustering_points(spark, root, markers, low=low, high=high), k, rounds, seed)
    return _finish(spark, model, output)


def kmeans_fit_unseeded(spark: SparkSession, root: str, markers: Sequence[str] | None = None, k: int = 3,
                        rounds: int = 10, output: str | None = None) -> DataFrame:
    """The fit job with unseeded random starting centroids in the bounding box."""
    model, _ = fit_points(spark, clustering_points(spark, root, markers), k, rounds, seed=None)
    return _finish(spark, model, output)


def kmeans_converge(spark: SparkSession, root: str, markers: Sequence[str] | None = None, k: int = 3,
                    max_rounds: int = 100, seed: int = 42) -> DataFrame:
    """Fit until a round returns exactly its input model (or `max_rounds`); report rounds run."""
    model, done = fit_points(spark, clustering_points(spark, root, markers), k, max_rounds, seed, until_stable=True)
    return kmeans.model_frame(spark, model).withColumn("rounds", F.lit(done).cast("int"))


def kmeans_fit_from_files(spark: SparkSession, root: str, markers: Sequence[str] | None = None, k: int = 3,
                          rounds: int = 10, seed: int = 42, output: str | None = None) -> DataFrame:
    """The fit job on raw measurement text read leniently (unparsable lines dropped)."""
    scanned = rawtext.scan_lenient(tables.measurement_lines(spark, root), markers)
    points = finite_points(scatter_gate(scanned))
    model, _ = fit_points(spark, points, k, rounds, seed)
    return _finish(spark, model, output)


def fit_files(spark: SparkSession, measurements_path: str, markers: Sequence[str] | None = None, k: int = 3,
              rounds: int = 10, seed: int | None = 42, output: str | None = None,
              low: int = GATE_LOW, high: int = GATE_HIGH) -> DataFrame:
    """The fit job over measurement CSV files; lines that do not parse, headers too, are dropped."""
    scanned = rawtext.scan_lenient(files.measurement_file_lines(spark, measurements_path), markers)
    model, _ = fit_points(spark, finite_points(scatter_gate(scanned, low, high)), k, rounds, seed)
    return _finish(spark, model, output)


def kmeans_k_sweep(spark: SparkSession, root: str, markers: Sequence[str] | None = None,
                   ks: Sequence[int] = tuple(range(2, 11)), rounds: int = 10, seed: int = 42) -> DataFrame:
    """Fit every k in `ks` at once and report surviving clusters and squared error.

    All fits share one persisted copy of the points and advance together: a
    round is one scan that compares each point with the centroids of every k.
    """
    points = clustering_points(spark, root, markers).select("x", "y", "z")
    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = list(kmeans.feature_bounds(cached).first())[:6]
        for k in ks:
            _check(k, rounds)
        starts = {str(k): kmeans.seeded_start(bounds, k, seed) for k in ks}
        final = kmeans.iterate_many(cached, starts, rounds)
        errors = {r["model_key"]: r["inertia"] for r in kmeans.sums_of_many(cached, final).groupBy("model_key").agg(F.sum("squares").alias("inertia")).collect()}
    finally:
        cached.unpersist()
    rows = [(int(k), len(final[str(k)]), errors.get(str(k), 0.0 if not final[str(k)] else None)) for k in ks]
    return spark.createDataFrame(rows, "k int, n_clusters int, inertia double")


def kmeans_fit_marker_sets(spark: SparkSession, root: str,
                           marker_sets: Sequence[Sequence[str]] = DEFAULT_MARKER_SETS,
                           k: int = 3, rounds: int = 10, seed: int = 42) -> DataFrame:
    """Fit one model per marker triple in a single job; markers = the triple joined by commas."""
    _check(k, rounds)
    triples = [resolve_markers(t) for t in marker_sets]
    gated = scatter_gate(tables.measurements(spark, root))
    entries = [F.struct(F.lit(",".join(t)).alias("model_key"), *[F.col(m).alias(a) for m, a in zip(t, "xyz")])
               for t in triples]
    cached = finite_points(gated.select(F.inline(F.array(*entries)))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = {r["model_key"]: list(r)[1:7] for r in cached.groupBy("model_key").agg(
            F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.min("z"), F.max("z")).collect()}
        starts = {",".join(t): kmeans.seeded_start(bounds.get(",".join(t), [None] * 6), k, seed) for t in triples}
        final = kmeans.iterate_many(cached, starts, rounds)
    finally:
        cached.unpersist()
    rows = [(key, *c) for key, m in final.items() for c in m]
    return spark.createDataFrame(rows, "markers string, cluster_id int, n_points bigint, x double, y double, z double")


def _flat_centroids(centroids: DataFrame, k: int) -> DataFrame:
    """One row per sample with columns c{i}_x, c{i}_y, c{i}_z for cluster ids 1..k (null when gone)."""
    cols = []
    for i in range(1, k + 1):
        hit = F.col("cluster_id") == F.lit(i)
        cols += [F.max(F.when(hit, F.col(a))).alias(f"c{i}_{a}") for a in "xyz"]
    return centroids.groupBy("sample_id").agg(*cols)


def _nearest_of_flat(k: int):
    """Nearest centroid among the flattened columns; a vanished cluster (null columns) is never chosen."""
    candidates = []
    for i in range(1, k + 1):
        dx, dy, dz = (F.col(a) - F.col(f"c{i}_{a}") for a in "xyz")
        candidates.append((i, 0, F.sqrt(dx * dx + dy * dy + dz * dz)))
    return nearest_of(candidates)


def kmeans_fit_per_sample(spark: SparkSession, root: str, markers: Sequence[str] | None = None, k: int = 3,
                          rounds: int = 10, seed: int = 42, broadcast_bytes: int = 64 * 1024 * 1024,
                          checkpoint_every: int = 5) -> DataFrame:
    """A separate k-means model for every sample, each started in its own bounding box.

    The centroids of all samples form a DataFrame with one row per sample and
    one column per centroid coordinate, so the nearest-centroid choice is a
    codegen expression over joined columns.  It is broadcast to the points
    while its estimated size (samples x (3 k doubles + key)) is at most
    `broadcast_bytes`; beyond that the join is a shuffle join, with AQE
    splitting the partition of a hot sample.
    Every `checkpoint_every` rounds the centroids are checkpointed to the
    shared checkpoint folder, which bounds lineage and the work a lost
    executor replays.
    """
    _check(k, rounds)
    checkpoint_root(spark)
    points = clustering_points(spark, root, markers, keep=("sample_id",)).select("sample_id", "x", "y", "z")
    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = cached.groupBy("sample_id").agg(
            F.min("x").alias("x_lo"), F.max("x").alias("x_hi"), F.min("y").alias("y_lo"),
            F.max("y").alias("y_hi"), F.min("z").alias("z_lo"), F.max("z").alias("z_hi"))
        ids = bounds.select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("cluster_id"))
        coords = [(F.col(f"{a}_lo") + seeded_uniform(F.lit(seed), F.col("cluster_id"), F.lit(j))
                   * (F.col(f"{a}_hi") - F.col(f"{a}_lo"))).alias(a) for j, a in enumerate("xyz")]
        centroids = ids.select("sample_id", F.col("cluster_id").cast("int"),
                               F.lit(0).cast("bigint").alias("n_points"), *coords).checkpoint()
        n_samples = centroids.select("sample_id").distinct().count()
        small_enough = n_samples * (24 * k + 64) <= broadcast_bytes
        nearest = _nearest_of_flat(k).alias("nearest")
        for r in range(1, rounds + 1):
            table = _flat_centroids(centroids, k)
            if small_enough:
                table = F.broadcast(table)
            assigned = cached.join(table, "sample_id").select("sample_id", "x", "y", "z", nearest)
            centroids = (assigned.where(F.col("nearest.cluster_id") != -1)
                         .groupBy("sample_id", F.col("nearest.cluster_id").alias("cluster_id"))
                         .agg(F.count(F.lit(1)).alias("n_points"), F.sum("x").alias("sx"),
                              F.sum("y").alias("sy"), F.sum("z").alias("sz"))
                         .select("sample_id", "cluster_id", "n_points", (F.col("sx") / F.col("n_points")).alias("x"),
                                 (F.col("sy") / F.col("n_points")).alias("y"),
                                 (F.col("sz") / F.col("n_points")).alias("z")))
            if r % checkpoint_every == 0 or r == rounds:
                centroids = centroids.checkpoint()
    finally:
        cached.unpersist()
    return centroids


def downsample_cells_per_sample(spark: SparkSession, root: str, size: int = 1000, seed: int = 42,
                                markers: Sequence[str] | None = None) -> DataFrame:
    """At most `size` distinct gated cells per sample, uniformly at random, reproducible by seed.

    Copies of an event (same source_file, event_no) count once.
    """
    points = clustering_points(spark, root, markers, keep=("sample_id", "source_file", "event_no"))
    return sample_per_group(points, "sample_id", ["source_file", "event_no"], size, seed).select(
        "sample_id", "source_file", "event_no", "x", "y", "z")


def kmeans_fit_on_downsample(spark: SparkSession, root: str, size: int = 1000, k: int = 3, rounds: int = 10,
                             seed: int = 42) -> DataFrame:
    """Fit k-means on a per-sample random subsample of gated cells."""
    sample = downsample_cells_per_sample(spark, root, size, seed)
    model, _ = fit_points(spark, sample, k, rounds, seed)
    return kmeans.model_frame(spark, model)


def feature_bounds(spark: SparkSession, root: str, markers: Sequence[str] | None = None) -> DataFrame:
    """Global min and max of x, y, z over finite gated points, and their number."""
    return kmeans.feature_bounds(clustering_points(spark, root, markers))


def init_centroids(spark: SparkSession, root: str, markers: Sequence[str] | None = None, k: int = 3,
                   seed: int = 42) -> DataFrame:
    """The k seeded starting centroids drawn in the bounding box of finite gated points."""
    b = kmeans.feature_bounds(clustering_points(spark, root, markers)).first()
    if b[0] is None:
        return spark.createDataFrame([], MODEL_SCHEMA)
    return kmeans.init_centroids_frame(spark, list(b)[:6], k, seed)


def select_markers_query(spark: SparkSession, root: str, markers: Sequence[str] | None = None) -> DataFrame:
    """Gated cells projected onto the chosen markers, values as stored."""
    return select_markers(scatter_gate(tables.measurements(spark, root)), markers,
                          keep=("source_file", "event_no", "sample_id"))


def export_gated_points(spark: SparkSession, root: str, output: str | None = None,
                        markers: Sequence[str] | None = None) -> DataFrame:
    """Write finite gated points as Parquet partitioned by sample_id and return what was written.

    Re-exporting replaces the folders of the samples written again and leaves
    other samples alone (dynamic partition overwrite).  Cells are gathered by
    sample before writing, and only a large sample is split over several files.
    The files hold the id too, as `sample`: a folder name can't tell an empty id from a
    missing one, and readers that guess its type turn 007 into 7.
    """
    target = output or run_folder(spark, "gated-points")
    points = clustering_points(spark, root, markers, keep=("sample_id", "source_file", "event_no"))
    written = points.select("sample_id", F.col("sample_id").alias("sample"), "source_file", "event_no", "x", "y", "z")
    (written.hint("rebalance", "sample_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("sample_id").parquet(target))
    return (spark.read.schema(written.schema).parquet(target)
            .select(F.col("sample").alias("sample_id"), "source_file", "event_no", "x", "y", "z"))


# Expected results stated in DuckDB SQL over views named after the tables.
FINITE_POINTS_SQL = """
p AS (SELECT ly6c AS x, cd11b AS y, sca1 AS z FROM measurements
      WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
        AND isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1))
"""

FEATURE_BOUNDS_SQL = f"""
WITH {FINITE_POINTS_SQL}
SELECT min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max, min(z) AS z_min, max(z) AS z_max,
       count(*)::BIGINT AS n_points FROM p
"""

INIT_CENTROIDS_SQL = f"""
WITH {FINITE_POINTS_SQL},
b AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1, min(z) AS z0, max(z) AS z1 FROM p),
u AS (SELECT i, j, ('0x' || substr(md5('42:' || i || ':' || j), 1, 8))::BIGINT / 4294967296.0 AS u
      FROM range(1, 4) r(i), range(0, 3) c(j))
SELECT i::INT AS cluster_id, 0::BIGINT AS n_points,
       x0 + max(u) FILTER (WHERE j = 0) * (x1 - x0) AS x,
       y0 + max(u) FILTER (WHERE j = 1) * (y1 - y0) AS y,
       z0 + max(u) FILTER (WHERE j = 2) * (z1 - z0) AS z
FROM u, b GROUP BY i, x0, x1, y0, y1, z0, z1
"""

SELECT_MARKERS_SQL = """
SELECT source_file, event_no, sample_id, ly6c AS x, cd11b AS y, sca1 AS z FROM measurements
WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
"""

# k rounds of Lloyd's algorithm as a recursive query over a table `start`
# (cluster_id, n_points, x, y, z) and points `p` (pid, x, y, z).
KMEANS_ROUNDS_SQL = """
km(rnd, cluster_id, n_points, x, y, z) AS (
  SELECT 0, cluster_id, n_points, x, y, z FROM start
  UNION ALL
  SELECT rnd + 1, cluster_id, count(*)::BIGINT, sum(px) / count(*), sum(py) / count(*), sum(pz) / count(*)
  FROM (SELECT *, row_number() OVER (PARTITION BY rnd, pid ORDER BY d, cluster_id) AS pick
        FROM (SELECT k.rnd, k.cluster_id, p.pid, p.x AS px, p.y AS py, p.z AS pz,
                     sqrt((p.x - k.x) * (p.x - k.x) + (p.y - k.y) * (p.y - k.y)
                          + (p.z - k.z) * (p.z - k.z)) AS d
              FROM p CROSS JOIN km k WHERE k.rnd < 10)
        WHERE isfinite(d))
  WHERE pick = 1
  GROUP BY rnd, cluster_id)
"""

KMEANS_FIT_SQL = f"""
WITH RECURSIVE
p AS MATERIALIZED (SELECT row_number() OVER () AS pid, ly6c AS x, cd11b AS y, sca1 AS z FROM measurements
                   WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
                     AND isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1)),
b AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1, min(z) AS z0, max(z) AS z1 FROM p),
u AS (SELECT i, j, ('0x' || substr(md5('42:' || i || ':' || j), 1, 8))::BIGINT / 4294967296.0 AS u
      FROM range(1, 4) r(i), range(0, 3) c(j)),
start AS (SELECT i::INT AS cluster_id, 0::BIGINT AS n_points,
                 x0 + max(u) FILTER (WHERE j = 0) * (x1 - x0) AS x, y0 + max(u) FILTER (WHERE j = 1) * (y1 - y0) AS y,
                 z0 + max(u) FILTER (WHERE j = 2) * (z1 - z0) AS z
          FROM u, b GROUP BY i, x0, x1, y0, y1, z0, z1),
{KMEANS_ROUNDS_SQL}
SELECT cluster_id::INT AS cluster_id, n_points, x, y, z FROM km WHERE rnd = 10
"""
