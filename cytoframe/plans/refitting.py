"""Jobs that start from a saved model: scoring, trimming and the refit job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytoframe.functions.geometry import nearest_centroid
from cytoframe.operators import kmeans
from cytoframe.operators.attribution import credit_names
from cytoframe.operators.gate import scatter_gate
from cytoframe.operators.markers import finite_points, non_null_points, select_markers
from cytoframe.operators.ranking import rank_within
from cytoframe.operators.scoring import quota_distances, score_all_models
from cytoframe.operators.trim import centroid_distances, score, trim, trimmed_then
from cytoframe.functions.clock import utc_month
from cytoframe.schema import DEFAULT_MODEL_ID, GATE_HIGH, GATE_LOW, KEEP_FRACTION, MARKER_COLUMNS, MARKER_HEADERS
from cytoframe.session import run_folder
from cytoframe.sources import files, rawtext, tables
from cytoframe.sources.models import (
    checked_model_frame, collect_model, load_all_models, load_model, model_rows, read_model_tsv,
    write_model_tsv)
from cytoframe.plans.clustering import clustering_points, fit_points
from cytoframe.plans.profiling import wide_marker_stats

CELL_KEYS = ("source_file", "event_no", "sample_id")


def model_points(spark: SparkSession, root: str, markers: Sequence[str], keep: Sequence[str] = CELL_KEYS,
                 low: int = GATE_LOW, high: int = GATE_HIGH) -> DataFrame:
    """Gated cells with non-null x, y, z on a model's markers (NaN and infinities kept)."""
    return non_null_points(select_markers(scatter_gate(tables.measurements(spark, root), low, high), markers, keep))


def scored_cells(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID,
                 keep: Sequence[str] = CELL_KEYS) -> tuple[DataFrame, list]:
    """Cells scored against a saved model, and the model."""
    model, markers = load_model(tables.saved_models(spark, root), model_id)
    return score(model_points(spark, root, markers, keep), model, keep), model


def load_model_query(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """One saved model's centroids with k, its number of centroids; a null field fails the job."""
    return checked_model_frame(model_rows(tables.saved_models(spark, root), model_id))


def assign_clusters(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Every gated cell with the id of its nearest saved centroid (-1 when none is finite)."""
    scored, _ = scored_cells(spark, root, model_id)
    return scored.select("source_file", "event_no", "sample_id", "cluster_id")


def score_points(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Every gated cell with its nearest centroid, that centroid's stored size and the distance."""
    scored, _ = scored_cells(spark, root, model_id)
    return scored.select("source_file", "event_no", "x", "y", "z", "cluster_id", "n_points", "distance")


def centroid_distances_query(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Distance from every gated cell to every centroid of a saved model."""
    model, markers = load_model(tables.saved_models(spark, root), model_id)
    points = model_points(spark, root, markers, ("source_file", "event_no"))
    return centroid_distances(points, model, ("source_file", "event_no"))


def kmeans_round(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """One round from a saved model: per-cluster counts, sums and new centroids."""
    model, markers = load_model(tables.saved_models(spark, root), model_id)
    return kmeans.kmeans_round(model_points(spark, root, markers, ()), model)


def iterate_from_saved_model(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID,
                             rounds: int = 10) -> DataFrame:
    """Continue k-means for `rounds` rounds from a saved model on all gated cells, no trim."""
    model, markers = load_model(tables.saved_models(spark, root), model_id)
    final, _ = kmeans.fit(model_points(spark, root, markers, ()), model, rounds)
    return kmeans.model_frame(spark, final)


def rank_in_cluster(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Every scored cell numbered within its cluster, nearest first (ties by x, y, z)."""
    scored, _ = scored_cells(spark, root, model_id, keep=())
    ranked = rank_within(scored.select("cluster_id", "x", "y", "z", "distance"),
                         ["cluster_id"], ["distance", "x", "y", "z"])
    return ranked.select("cluster_id", "rank", "x", "y", "z", "distance")


def _trimmed(spark, root, model_id, keep_fraction):
    scored, model = scored_cells(spark, root, model_id, keep=())
    kept, dropped, plan = trim(spark, scored, ["cluster_id"], keep_fraction)
    return kept, dropped, model


def trim_outliers(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID,
                  keep_fraction: float = KEEP_FRACTION) -> DataFrame:
    """Cells kept by the trim: per cluster the floor(keep * stored size) nearest."""
    kept, _, _ = _trimmed(spark, root, model_id, keep_fraction)
    return kept.select("cluster_id", "x", "y", "z", "distance")


def outlier_cells(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID,
                  keep_fraction: float = KEEP_FRACTION) -> DataFrame:
    """Cells the trim removes, including cells with no usable distance."""
    _, dropped, _ = _trimmed(spark, root, model_id, keep_fraction)
    return dropped.select("cluster_id", "x", "y", "z", "distance")


def trim_report(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID,
                keep_fraction: float = KEEP_FRACTION) -> DataFrame:
    """Per centroid (and -1 if used): stored size, quota, live cells, kept and dropped."""
    scored, _ = scored_cells(spark, root, model_id, keep=())
    live = scored.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("live"))
    stored = model_rows(tables.saved_models(spark, root), model_id).select(
        "cluster_id", F.col("n_points").alias("stored"))
    both = stored.join(live, "cluster_id", "full_outer")
    quota = F.when(F.col("cluster_id") == -1, F.lit(0)).otherwise(
        F.floor(F.lit(float(keep_fraction)) * F.col("stored").cast("double"))).cast("bigint")
    return (both.select("cluster_id", F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
                        quota.alias("quota"), F.coalesce("live", F.lit(0)).cast("bigint").alias("live"))
            .withColumn("kept", F.least("live", "quota"))
            .withColumn("dropped", F.col("live") - F.col("kept")))


def refit_points(spark: SparkSession, points: DataFrame, model: list, rounds: int = 10,
                 keep_fraction: float = KEEP_FRACTION) -> list:
    """Score points (x, y, z) against `model`, trim each cluster, then iterate from all its centroids."""
    scored = score(points.select("x", "y", "z"), model)
    return trimmed_then(spark, scored, ["cluster_id"], keep_fraction,
                        lambda kept: kmeans.iterate(kept.select("x", "y", "z"), model, rounds)[0])


def kmeans_trim_refit(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID, rounds: int = 10,
                      keep_fraction: float = KEEP_FRACTION, output: str | None = None,
                      low: int = GATE_LOW, high: int = GATE_HIGH) -> DataFrame:
    """The refit job: trim each cluster of a saved model to its quota, then rerun k-means from it."""
    model, markers = load_model(tables.saved_models(spark, root), model_id)
    final = refit_points(spark, model_points(spark, root, markers, (), low, high), model, rounds, keep_fraction)
    frame = kmeans.model_frame(spark, final)
    write_model_tsv(frame, output or run_folder(spark, "refit-model"))
    return frame


def refit_files(spark: SparkSession, measurements_path: str, model_path: str, markers: Sequence[str] | None = None,
                rounds: int = 10, keep_fraction: float = KEEP_FRACTION, output: str | None = None,
                low: int = GATE_LOW, high: int = GATE_HIGH) -> DataFrame:
    """The refit job over measurement CSV files, from a TSV model file such as the fit job writes.

    Markers are header names in the model's x, y, z order.
    """
    model = collect_model(read_model_tsv(spark, model_path))
    points = scatter_gate(rawtext.scan_lenient(files.measurement_file_lines(spark, measurements_path), markers), low, high)
    frame = kmeans.model_frame(spark, refit_points(spark, points, model, rounds, keep_fraction))
    write_model_tsv(frame, output or run_folder(spark, "refit-model"))
    return frame


def kmeans_trim_refit_from_files(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID,
                                 rounds: int = 10, keep_fraction: float = KEEP_FRACTION) -> DataFrame:
    """The refit job over raw measurement text read leniently."""
    model, markers = load_model(tables.saved_models(spark, root), model_id)
    headers = [MARKER_HEADERS[MARKER_COLUMNS.index(m)] for m in markers]
    points = scatter_gate(rawtext.scan_lenient(tables.measurement_lines(spark, root), headers))
    final = refit_points(spark, points, model, rounds, keep_fraction)
    return kmeans.model_frame(spark, final)


def kmeans_fit_save_load_refit(spark: SparkSession, root: str, folder: str | None = None, k: int = 3,
                               rounds: int = 10, seed: int = 42, markers: Sequence[str] | None = None) -> DataFrame:
    """Fit, write the model as TSV, read it back, and run the refit job from the file."""
    folder = folder or run_folder(spark, "fit-save-refit")
    fitted, _ = fit_points(spark, clustering_points(spark, root, markers), k, rounds, seed)
    write_model_tsv(kmeans.model_frame(spark, fitted), f"{folder}/model")
    model = collect_model(read_model_tsv(spark, f"{folder}/model"))
    points = non_null_points(select_markers(scatter_gate(tables.measurements(spark, root)), markers))
    return kmeans.model_frame(spark, refit_points(spark, points, model, rounds))


def refit_all_models(spark: SparkSession, root: str, rounds: int = 10,
                     keep_fraction: float = KEEP_FRACTION) -> DataFrame:
    """The refit job once for every saved model, each on its own markers, advancing together.

    A first scan finds how far from its centroid a cell can be and still be kept, so that only
    such cells are written for the trim, not every cell once for each model.
    """
    models = load_all_models(tables.saved_models(spark, root))
    gated = scatter_gate(tables.measurements(spark, root))
    scored = score_all_models(gated, models, quota_distances(gated, models, keep_fraction))
    starts = {m: v[0] for m, v in models.items()}
    final = trimmed_then(spark, scored, ["model_key", "cluster_id"], keep_fraction,
                         lambda kept: kmeans.iterate_many(kept.select("model_key", "x", "y", "z"), starts, rounds))
    rows = [(m, *c) for m, model in final.items() for c in model]
    return spark.createDataFrame(rows, "model_id string, cluster_id int, n_points bigint, x double, y double, z double")


def cluster_inertia_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Every saved model evaluated on the current cells: assigned, unassigned, error, empty clusters."""
    models = load_all_models(tables.saved_models(spark, root))
    gated = scatter_gate(tables.measurements(spark, root))
    scored = score_all_models(gated, models).withColumnRenamed("model_key", "model_id")
    assigned = F.col("cluster_id") != -1
    stats = scored.groupBy("model_id").agg(
        F.count_if(assigned).alias("n_assigned"), F.count_if(~assigned).alias("n_unassigned"),
        F.sum(F.when(assigned, F.col("distance") * F.col("distance"))).alias("inertia"),
        F.avg(F.when(assigned, F.col("distance"))).alias("mean_distance"),
        F.count_distinct(F.when(assigned, F.col("cluster_id"))).alias("used"))
    sizes = tables.saved_models(spark, root).groupBy("model_id").agg(F.count(F.lit(1)).alias("k"))
    return sizes.join(stats, "model_id", "left").select(
        "model_id", "k", F.coalesce("n_assigned", F.lit(0)).alias("n_assigned"),
        F.coalesce("n_unassigned", F.lit(0)).alias("n_unassigned"),
        F.coalesce("inertia", F.lit(0.0)).alias("inertia"), "mean_distance",
        (F.col("k") - F.coalesce("used", F.lit(0))).alias("empty_clusters"))


def cluster_composition_by_sample(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Share of each sample's scored cells in each cluster (-1 included)."""
    scored, _ = scored_cells(spark, root, model_id, keep=("sample_id",))
    counts = scored.groupBy("sample_id", "cluster_id").agg(F.count(F.lit(1)).alias("n_cells"))
    w = Window.partitionBy("sample_id")
    return counts.withColumn("fraction", F.col("n_cells") / F.sum("n_cells").over(w))


def cluster_composition_by_researcher(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Share of each researcher's credited cells in each cluster of a saved model."""
    scored, _ = scored_cells(spark, root, model_id, keep=("sample_id",))
    per_sample = scored.groupBy("sample_id", "cluster_id").agg(F.count(F.lit(1)).alias("n_cells"))
    credited = credit_names(per_sample, tables.experiments(spark, root), extra_keys=("cluster_id",))
    w = Window.partitionBy("researcher")
    return credited.select("researcher", "cluster_id", F.col("n_measurements").alias("n_cells"),
                           (F.col("n_measurements") / F.sum("n_measurements").over(w)).alias("fraction"))


def cluster_share_by_month(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Monthly share of gated cells in each cluster of a saved model."""
    model, markers = load_model(tables.saved_models(spark, root), model_id)
    points = model_points(spark, root, markers, ("acquired_at",))
    scored = score(points.withColumn("month", utc_month(F.col("acquired_at"))), model, ("month",))
    counts = scored.groupBy("month", "cluster_id").agg(F.count(F.lit(1)).alias("n_cells"))
    w = Window.partitionBy("month")
    return counts.withColumn("share", F.col("n_cells") / F.sum("n_cells").over(w))


def cluster_transitions_between_models(spark: SparkSession, root: str, from_model: str = DEFAULT_MODEL_ID,
                                       to_model: str = "km8-default-2026w30") -> DataFrame:
    """How many cells move from each cluster of one saved model to each cluster of another.

    The models must be on the same three markers, in any order.  Cluster -1
    holds cells without a finite distance to any centroid.
    """
    saved = tables.saved_models(spark, root)
    sides = {"from_cluster": load_model(saved, from_model), "to_cluster": load_model(saved, to_model)}
    markers = sides["from_cluster"][1]
    if set(markers) != set(sides["to_cluster"][1]):
        raise ValueError(f"models {from_model!r} and {to_model!r} are not on the same markers")
    cells = scatter_gate(tables.measurements(spark, root))
    for m in markers:
        cells = cells.where(F.col(m).isNotNull())
    labelled = cells.select(*[nearest_centroid(*order, model)["cluster_id"].alias(side)
                              for side, (model, order) in sides.items()])
    counts = labelled.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("n_cells"))
    return counts.withColumn("share", F.col("n_cells") / F.sum("n_cells").over(Window.partitionBy("from_cluster")))


def sample_strains(experiments: DataFrame) -> DataFrame:
    """sample_id and strain of the samples whose sheet rows name exactly one strain."""
    return (experiments.where("strain <> ''").groupBy("sample_id")
            .agg(F.min("strain").alias("strain"), F.max("strain").alias("_last"))
            .where("strain = _last").drop("_last"))


def cluster_shares_between_strains(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Per strain and cluster: mean share of a sample's cells against that in all other strains, with Welch's t.

    Samples weigh the same.  The other strains' moments are sums over the
    strains before and after in name order, so that shares that are all zero
    stay exactly zero.
    """
    model, markers = load_model(tables.saved_models(spark, root), model_id)
    points = finite_points(select_markers(scatter_gate(tables.measurements(spark, root)), markers, ("sample_id",)))
    scored = score(points, model, ("sample_id",))
    per_sample = scored.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.col("cluster_id") == c[0]).alias(f"n{c[0]}") for c in model])
    shares = per_sample.join(sample_strains(tables.experiments(spark, root)), "sample_id").select(
        "strain", F.inline(F.array(*[F.struct(F.lit(c[0]).alias("cluster_id"), (F.col(f"n{c[0]}") / F.col("n")).alias("share"))
                                     for c in model])))
    moments = shares.groupBy("strain", "cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("share").alias("s"), F.sum(F.col("share") * F.col("share")).alias("q"),
        F.min("share").alias("lo"), F.max("share").alias("hi"))
    by_name = Window.partitionBy("cluster_id").orderBy("strain")
    sides = [by_name.rowsBetween(Window.unboundedPreceding, -1), by_name.rowsBetween(1, Window.unboundedFollowing)]

    def others(c: str):
        before, after = (F.coalesce(F.sum(c).over(w), F.lit(0)) for w in sides)
        return (before + after).alias(f"{c}2")

    both = moments.select(
        "*", others("n"), others("s"), others("q"),
        F.least(*[F.min("lo").over(w) for w in sides]).alias("lo2"),
        F.greatest(*[F.max("hi").over(w) for w in sides]).alias("hi2"))

    def variance(i: str):
        n, s, q = (F.col(c + i) for c in "nsq")
        return F.when(F.col("lo" + i) == F.col("hi" + i), 0.0).otherwise((q - s * s / n) / (n - 1))

    mean, others_mean = F.col("s") / F.col("n"), F.try_divide("s2", "n2")
    error = F.when((F.col("n") > 1) & (F.col("n2") > 1), F.sqrt(variance("") / F.col("n") + variance("2") / F.col("n2")))
    return both.select("strain", "cluster_id", F.col("n").alias("n_samples"), mean.alias("mean_share"),
                       others_mean.alias("others_mean_share"), F.try_divide(mean - others_mean, error).alias("t"))


def cluster_marker_profile(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Mean and spread of all fourteen markers within each cluster (-1 included)."""
    scored, _ = scored_cells(spark, root, model_id, keep=tuple(MARKER_COLUMNS))
    stats = wide_marker_stats(scored, ["cluster_id"])
    return stats.select("cluster_id", "marker", F.col("n").alias("n_finite"), "mean", "stddev")


# Expected results stated in DuckDB SQL over views named after the tables, for
# the default model (its markers are ly6c, cd11b, sca1 as x, y, z).
SCORED_CELLS_SQL = """
m AS (SELECT cluster_id, n_points, x AS cx, y AS cy, z AS cz FROM saved_models
      WHERE model_id = 'km3-default-2026w10'),
p AS MATERIALIZED (SELECT row_number() OVER () AS pid, *, ly6c AS x, cd11b AS y, sca1 AS z
                   FROM measurements
                   WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
                     AND ly6c IS NOT NULL AND cd11b IS NOT NULL AND sca1 IS NOT NULL),
d AS (SELECT pid, cluster_id, n_points,
             sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy) + (z - cz) * (z - cz)) AS distance
      FROM p CROSS JOIN m),
best AS (SELECT * FROM d WHERE isfinite(distance)
         QUALIFY row_number() OVER (PARTITION BY pid ORDER BY distance, cluster_id) = 1),
s AS MATERIALIZED (SELECT p.*, coalesce(best.cluster_id, -1)::INT AS cluster_id,
                          coalesce(best.n_points, 0)::BIGINT AS n_points,
                          coalesce(best.distance, 1.7976931348623157e308) AS distance
                   FROM p LEFT JOIN best USING (pid))
"""

ASSIGN_CLUSTERS_SQL = f"WITH {SCORED_CELLS_SQL} SELECT source_file, event_no, sample_id, cluster_id FROM s"

SCORE_POINTS_SQL = (f"WITH {SCORED_CELLS_SQL} "
                    "SELECT source_file, event_no, x, y, z, cluster_id, n_points, distance FROM s")

CENTROID_DISTANCES_SQL = f"""
WITH {SCORED_CELLS_SQL}
SELECT p.source_file, p.event_no, m.cluster_id,
       sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy) + (z - cz) * (z - cz)) AS distance
FROM p CROSS JOIN m
"""

KMEANS_ROUND_SQL = f"""
WITH {SCORED_CELLS_SQL}
SELECT cluster_id, count(*)::BIGINT AS n_points, sum(x) AS sum_x, sum(y) AS sum_y, sum(z) AS sum_z,
       sum(x) / count(*) AS x, sum(y) / count(*) AS y, sum(z) / count(*) AS z
FROM s WHERE cluster_id <> -1 GROUP BY cluster_id
"""

RANKED_CELLS_SQL = f"""
WITH {SCORED_CELLS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY distance, x, y, z) AS rank,
             CASE WHEN cluster_id = -1 THEN 0 ELSE floor(0.9::DOUBLE * n_points) END AS quota FROM s)
"""

RANK_IN_CLUSTER_SQL = f"{RANKED_CELLS_SQL} SELECT cluster_id, rank::BIGINT AS rank, x, y, z, distance FROM r"

TRIM_OUTLIERS_SQL = f"{RANKED_CELLS_SQL} SELECT cluster_id, x, y, z, distance FROM r WHERE rank <= quota"

OUTLIER_CELLS_SQL = f"{RANKED_CELLS_SQL} SELECT cluster_id, x, y, z, distance FROM r WHERE rank > quota"

TRIM_REPORT_SQL = f"""
WITH {SCORED_CELLS_SQL},
live AS (SELECT cluster_id, count(*) AS live FROM s GROUP BY cluster_id),
t AS (SELECT coalesce(m.cluster_id, live.cluster_id) AS cluster_id, coalesce(m.n_points, 0)::BIGINT AS stored,
             CASE WHEN coalesce(m.cluster_id, live.cluster_id) = -1 THEN 0
                  ELSE floor(0.9::DOUBLE * coalesce(m.n_points, 0)) END::BIGINT AS quota,
             coalesce(live.live, 0)::BIGINT AS live
      FROM m FULL OUTER JOIN live ON m.cluster_id = live.cluster_id)
SELECT cluster_id, stored, quota, live, least(live, quota) AS kept, live - least(live, quota) AS dropped FROM t
"""

CLUSTER_COMPOSITION_BY_SAMPLE_SQL = f"""
WITH {SCORED_CELLS_SQL}, c AS (SELECT sample_id, cluster_id, count(*)::BIGINT AS n_cells FROM s GROUP BY ALL)
SELECT *, n_cells / sum(n_cells) OVER (PARTITION BY sample_id) AS fraction FROM c
"""

LOAD_MODEL_SQL = """
SELECT cluster_id, n_points, x, y, z, count(*) OVER ()::BIGINT AS k
FROM saved_models WHERE model_id = 'km3-default-2026w10'
"""

KMEANS_TRIM_REFIT_SQL = f"""
WITH RECURSIVE {SCORED_CELLS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY distance, x, y, z) AS rank,
             floor(0.9::DOUBLE * n_points) AS quota FROM s WHERE cluster_id <> -1),
kept AS MATERIALIZED (SELECT row_number() OVER () AS pid2, x, y, z FROM r WHERE rank <= quota),
start AS (SELECT cluster_id, n_points, cx AS x, cy AS y, cz AS z FROM m),
km(rnd, cluster_id, n_points, x, y, z) AS (
  SELECT 0, cluster_id, n_points, x, y, z FROM start
  UNION ALL
  SELECT rnd + 1, cluster_id, count(*)::BIGINT, sum(px) / count(*), sum(py) / count(*), sum(pz) / count(*)
  FROM (SELECT *, row_number() OVER (PARTITION BY rnd, pid2 ORDER BY d, cluster_id) AS pick
        FROM (SELECT k.rnd, k.cluster_id, kept.pid2, kept.x AS px, kept.y AS py, kept.z AS pz,
                     sqrt((kept.x - k.x) * (kept.x - k.x) + (kept.y - k.y) * (kept.y - k.y)
                          + (kept.z - k.z) * (kept.z - k.z)) AS d
              FROM kept CROSS JOIN km k WHERE k.rnd < 10)
        WHERE isfinite(d))
  WHERE pick = 1
  GROUP BY rnd, cluster_id)
SELECT cluster_id::INT AS cluster_id, n_points, x, y, z FROM km WHERE rnd = 10
"""


def _marker_case(position: int) -> str:
    """SQL picking the measurement column named at `position` (1-based) of a model's markers text."""
    whens = " ".join(f"WHEN '{c}' THEN c.{c}" for c in MARKER_COLUMNS)
    return f"CASE split_part(sm.markers, ',', {position}) {whens} END"


# Every saved model scored on the current cells, each on its own markers.
ALL_MODELS_SCORED_SQL = f"""
mk AS (SELECT DISTINCT model_id, markers FROM saved_models),
c AS MATERIALIZED (SELECT row_number() OVER () AS pid, * FROM measurements
                   WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000),
p AS (SELECT sm.model_id, c.pid, {_marker_case(1)} AS x, {_marker_case(2)} AS y, {_marker_case(3)} AS z
      FROM c CROSS JOIN mk sm),
p2 AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL),
d AS (SELECT p2.model_id, p2.pid, s.cluster_id,
             sqrt((p2.x - s.x) * (p2.x - s.x) + (p2.y - s.y) * (p2.y - s.y) + (p2.z - s.z) * (p2.z - s.z)) AS dist
      FROM p2 JOIN saved_models s USING (model_id)),
best AS (SELECT * FROM d WHERE isfinite(dist)
         QUALIFY row_number() OVER (PARTITION BY model_id, pid ORDER BY dist, cluster_id) = 1),
sc AS (SELECT p2.model_id, p2.pid, best.cluster_id, best.dist FROM p2 LEFT JOIN best USING (model_id, pid))
"""

CLUSTER_INERTIA_BY_MODEL_SQL = f"""
WITH {ALL_MODELS_SCORED_SQL},
k AS (SELECT model_id, count(*)::BIGINT AS k FROM saved_models GROUP BY model_id),
a AS (SELECT model_id, count(cluster_id)::BIGINT AS n_assigned, count(*) FILTER (WHERE cluster_id IS NULL)::BIGINT AS n_unassigned,
             coalesce(sum(dist * dist), 0.0) AS inertia, avg(dist) AS mean_distance,
             count(DISTINCT cluster_id) AS used FROM sc GROUP BY model_id)
SELECT k.model_id, k.k, coalesce(a.n_assigned, 0)::BIGINT AS n_assigned, coalesce(a.n_unassigned, 0)::BIGINT AS n_unassigned,
       coalesce(a.inertia, 0.0) AS inertia, a.mean_distance, (k.k - coalesce(a.used, 0))::BIGINT AS empty_clusters
FROM k LEFT JOIN a USING (model_id)
"""

CLUSTER_MARKER_PROFILE_SQL = f"""
WITH {SCORED_CELLS_SQL},
w AS (SELECT cluster_id, {", ".join(MARKER_COLUMNS)} FROM s),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR marker IN ({", ".join(MARKER_COLUMNS)})))
SELECT cluster_id, marker, count(*) FILTER (WHERE isfinite(value))::BIGINT AS n_finite,
       avg(value) FILTER (WHERE isfinite(value)) AS mean, stddev_samp(value) FILTER (WHERE isfinite(value)) AS stddev
FROM l GROUP BY cluster_id, marker
"""

CLUSTER_COMPOSITION_BY_RESEARCHER_SQL = f"""
WITH {SCORED_CELLS_SQL},
e AS (SELECT sample_id, unnest(string_split(regexp_replace(coalesce(researchers, ''), '(; )+$', ''), '; ')) AS researcher
      FROM experiments),
c AS (SELECT researcher, cluster_id, count(*)::BIGINT AS n_cells FROM s JOIN e USING (sample_id) GROUP BY ALL)
SELECT researcher, cluster_id, n_cells, n_cells / sum(n_cells) OVER (PARTITION BY researcher) AS fraction FROM c
"""

CLUSTER_SHARE_BY_MONTH_SQL = f"""
WITH {SCORED_CELLS_SQL},
c AS (SELECT date_trunc('month', timezone('UTC', acquired_at))::DATE AS month, cluster_id, count(*)::BIGINT AS n_cells
      FROM s GROUP BY ALL)
SELECT month, cluster_id, n_cells, n_cells / sum(n_cells) OVER (PARTITION BY month) AS share FROM c
"""

ITERATE_FROM_SAVED_MODEL_SQL = f"""
WITH RECURSIVE {SCORED_CELLS_SQL},
start AS (SELECT cluster_id, n_points, cx AS x, cy AS y, cz AS z FROM m),
km(rnd, cluster_id, n_points, x, y, z) AS (
  SELECT 0, cluster_id, n_points, x, y, z FROM start
  UNION ALL
  SELECT rnd + 1, cluster_id, count(*)::BIGINT, sum(px) / count(*), sum(py) / count(*), sum(pz) / count(*)
  FROM (SELECT *, row_number() OVER (PARTITION BY rnd, pid ORDER BY d, cluster_id) AS pick
        FROM (SELECT k.rnd, k.cluster_id, p.pid, p.x AS px, p.y AS py, p.z AS pz,
                     sqrt((p.x - k.x) * (p.x - k.x) + (p.y - k.y) * (p.y - k.y) + (p.z - k.z) * (p.z - k.z)) AS d
              FROM p CROSS JOIN km k WHERE k.rnd < 10)
        WHERE isfinite(d))
  WHERE pick = 1
  GROUP BY rnd, cluster_id)
SELECT cluster_id::INT AS cluster_id, n_points, x, y, z FROM km WHERE rnd = 10
"""

# A cell's coordinates in the marker order that a saved model names.
_COORDINATE = "CASE split_part(markers, ',', {i}) WHEN 'ly6c' THEN ly6c WHEN 'cd11b' THEN cd11b ELSE sca1 END"
_SQUARES = " + ".join(f"pow({_COORDINATE.format(i=i)} - {a}, 2)" for i, a in enumerate("xyz", 1))

CLUSTER_TRANSITIONS_BETWEEN_MODELS_SQL = f"""
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS pid, ly6c, cd11b, sca1 FROM measurements
                        WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
                          AND ly6c IS NOT NULL AND cd11b IS NOT NULL AND sca1 IS NOT NULL),
d AS (SELECT pid, model_id, cluster_id, sqrt({_SQUARES}) AS d FROM p CROSS JOIN saved_models
      WHERE model_id IN ('km3-default-2026w10', 'km8-default-2026w30')),
c AS (SELECT pid, model_id, coalesce(arg_min(cluster_id, (d, cluster_id)) FILTER (WHERE isfinite(d)), -1)::INT AS c
      FROM d GROUP BY ALL),
t AS (SELECT a.c AS from_cluster, b.c AS to_cluster, count(*)::BIGINT AS n_cells FROM c a JOIN c b USING (pid)
      WHERE a.model_id = 'km3-default-2026w10' AND b.model_id = 'km8-default-2026w30' GROUP BY ALL)
SELECT *, n_cells / sum(n_cells) OVER (PARTITION BY from_cluster) AS share FROM t
"""

CLUSTER_SHARES_BETWEEN_STRAINS_SQL = f"""
WITH m AS (SELECT * FROM saved_models WHERE model_id = 'km3-default-2026w10'),
p AS MATERIALIZED (SELECT row_number() OVER () AS pid, sample_id, ly6c, cd11b, sca1 FROM measurements
                   WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
                     AND isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1)),
c AS (SELECT pid, sample_id, arg_min(cluster_id, (sqrt({_SQUARES}), cluster_id)) AS cluster_id
      FROM p CROSS JOIN m GROUP BY ALL),
n AS (SELECT sample_id, count(*) AS n FROM c GROUP BY ALL),
e AS (SELECT sample_id, min(strain) AS strain FROM experiments WHERE strain <> ''
      GROUP BY sample_id HAVING count(DISTINCT strain) = 1),
s AS MATERIALIZED (SELECT n.sample_id, strain, m.cluster_id, count(c.pid) / any_value(n) AS share
      FROM n JOIN e USING (sample_id) CROSS JOIN m
      LEFT JOIN c ON c.sample_id = n.sample_id AND c.cluster_id = m.cluster_id GROUP BY ALL),
k AS (SELECT DISTINCT strain FROM s),
g AS (SELECT k.strain, cluster_id, count(*) FILTER (WHERE s.strain = k.strain) AS n1,
             count(*) FILTER (WHERE s.strain <> k.strain) AS n2,
             avg(share) FILTER (WHERE s.strain = k.strain) AS m1, avg(share) FILTER (WHERE s.strain <> k.strain) AS m2,
             var_samp(share) FILTER (WHERE s.strain = k.strain) AS v1,
             var_samp(share) FILTER (WHERE s.strain <> k.strain) AS v2
      FROM k CROSS JOIN s GROUP BY ALL)
SELECT strain, cluster_id, n1::BIGINT AS n_samples, m1 AS mean_share, m2 AS others_mean_share,
       CASE WHEN n1 > 1 AND n2 > 1 AND v1 + v2 > 0 THEN (m1 - m2) / sqrt(v1 / n1 + v2 / n2) END AS t
FROM g
"""
