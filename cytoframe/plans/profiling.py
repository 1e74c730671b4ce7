"""Marker statistics over gated cells.

Per-group statistics of all fourteen markers are one wide aggregate (six
aggregates per marker, partial buffers combined map-side) whose small
result is then unpivoted to one row per marker, instead of multiplying
every cell by fourteen before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.functions.geometry import is_finite
from cytoframe.operators.gate import scatter_gate
from cytoframe.operators.markers import resolve_markers
from cytoframe.operators.medians import column_medians
from cytoframe.schema import MARKER_COLUMNS
from cytoframe.sources import tables


def wide_marker_stats(cells: DataFrame, keys: Sequence[str], markers: Sequence[str] = MARKER_COLUMNS) -> DataFrame:
    """keys..., marker, n, n_bad, mean, stddev, min, max over finite values per group and marker."""
    aggs = []
    for i, m in enumerate(markers):
        ok = is_finite(F.col(m))
        v = F.when(ok, F.col(m))
        aggs += [F.count_if(ok).alias(f"n{i}"), F.count_if(~ok | F.col(m).isNull()).alias(f"b{i}"),
                 F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = cells.groupBy(*keys).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("marker"), F.col(f"n{i}").alias("n"), F.col(f"b{i}").alias("n_bad"),
                              F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                              F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                     for i, m in enumerate(markers)])
    return wide.select(*keys, F.inline(rows))


def marker_stats_by_sample(spark: SparkSession, root: str) -> DataFrame:
    """Per sample and marker over gated cells: count, bad values, mean, spread and range."""
    gated = scatter_gate(tables.measurements(spark, root))
    return wide_marker_stats(gated, ["sample_id"]).select(
        "sample_id", "marker", "n", "n_bad", "mean", "stddev", "min", "max")


def _long_finite(cells: DataFrame, markers: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("marker"), F.col(m).alias("value")) for m in markers])
    return cells.select(*keep, F.inline(pairs)).where(is_finite(F.col("value")))


def marker_histogram(spark: SparkSession, root: str, width: float = 0.25) -> DataFrame:
    """Fixed-width histogram of every marker's finite values over gated cells."""
    gated = scatter_gate(tables.measurements(spark, root))
    long = _long_finite(gated, MARKER_COLUMNS)
    binned = long.select("marker", F.floor(F.col("value") / F.lit(width)).cast("bigint").alias("bin"))
    return (binned.groupBy("marker", "bin").agg(F.count(F.lit(1)).alias("n_cells"))
            .select("marker", "bin", (F.col("bin") * F.lit(width)).alias("lower"), "n_cells"))


PAIR_MOMENTS_SCHEMA = ("pair int, n long, mean_a double, mean_b double, m2_a double, m2_b double, "
                       "c_ab double, lo_a double, hi_a double, lo_b double, hi_b double")
PAIR_MOMENTS_SCHEMA_COLUMNS = [f.split()[0] for f in PAIR_MOMENTS_SCHEMA.split(", ")]


def _pair_moments(markers: Sequence[str]):
    """Per Arrow batch: count, means, centred sums of squares and co-moment of every marker pair."""
    pairs = list(combinations(range(len(markers)), 2))

    def moments(batches):
        for pdf in batches:
            values = pdf[list(markers)].to_numpy(dtype="float64", na_value=np.nan)
            finite = np.isfinite(values)
            rows = []
            for i, (a, b) in enumerate(pairs):
                keep = finite[:, a] & finite[:, b]
                n = int(keep.sum())
                if n == 0:
                    continue
                va, vb = values[keep, a], values[keep, b]
                ma, mb = va.mean(), vb.mean()
                da, db = va - ma, vb - mb
                rows.append((i, n, ma, mb, float(da @ da), float(db @ db), float(da @ db),
                             va.min(), va.max(), vb.min(), vb.max()))
            yield pd.DataFrame(rows, columns=PAIR_MOMENTS_SCHEMA_COLUMNS)
    return moments


def marker_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of markers over gated cells where both are finite.

    Each task reduces its Arrow batches to 91 rows of pairwise moments with
    numpy; Spark then merges the moments of all batches with the parallel
    variance formula (two small aggregates over 91 rows per batch).  r is
    null when fewer than two values exist or a marker is constant.
    """
    gated = scatter_gate(tables.measurements(spark, root)).select(*MARKER_COLUMNS)
    pairs = list(combinations(MARKER_COLUMNS, 2))
    parts = gated.mapInPandas(_pair_moments(MARKER_COLUMNS), PAIR_MOMENTS_SCHEMA)
    totals = parts.groupBy("pair").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean_a")) / F.sum("n")).alias("mean_a"),
        (F.sum(F.col("n") * F.col("mean_b")) / F.sum("n")).alias("mean_b"),
        F.min("lo_a").alias("lo_a"), F.max("hi_a").alias("hi_a"),
        F.min("lo_b").alias("lo_b"), F.max("hi_b").alias("hi_b"))
    p = parts.alias("p").join(totals.alias("t"), "pair")
    da = F.col("p.mean_a") - F.col("t.mean_a")
    db = F.col("p.mean_b") - F.col("t.mean_b")
    merged = p.groupBy("pair").agg(
        F.first("t.n").alias("n"),
        F.sum(F.col("p.m2_a") + F.col("p.n") * da * da).alias("m2_a"),
        F.sum(F.col("p.m2_b") + F.col("p.n") * db * db).alias("m2_b"),
        F.sum(F.col("p.c_ab") + F.col("p.n") * da * db).alias("c_ab"),
        F.first(F.col("t.lo_a") < F.col("t.hi_a")).alias("varies_a"),
        F.first(F.col("t.lo_b") < F.col("t.hi_b")).alias("varies_b"))
    r = F.when((F.col("n") >= 2) & F.col("varies_a") & F.col("varies_b"),
               F.col("c_ab") / F.sqrt(F.col("m2_a") * F.col("m2_b")))
    names = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                  "pair int, marker_a string, marker_b string")
    return names.join(F.broadcast(merged.select("pair", "n", r.alias("r"))), "pair", "left").select(
        "marker_a", "marker_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "r")


def marker_quantiles_by_sample(spark: SparkSession, root: str, markers: Sequence[str] | None = None,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of the clustering markers per sample.

    percentile_approx keeps a bounded sketch per group and task; its rank
    error is at most n / accuracy.
    """
    chosen = resolve_markers(markers)
    gated = scatter_gate(tables.measurements(spark, root))
    long = _long_finite(gated, chosen, keep=("sample_id",))
    q = F.percentile_approx("value", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)), accuracy)
    return (long.groupBy("sample_id", "marker").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("sample_id", "marker", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))


def sample_marker_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per sample and marker: the exact median and its shift against the median over all gated cells."""
    medians = column_medians(scatter_gate(tables.measurements(spark, root)), MARKER_COLUMNS, ["sample_id"], overall=True)
    return medians.select("sample_id", "marker", "n", "median", F.col("overall").alias("panel_median"),
                          (F.col("median") - F.col("overall")).alias("shift"))


def stem_cell_frequency_by_sample(spark: SparkSession, root: str, cut: float = 3.5) -> DataFrame:
    """Per sample, cells that pass each step of the stem-cell gating and their share of the step before.

    lineage_negative: CD3/CD19/NK11, B220, CD11b and Ly6G below the cut; progenitor: of
    these, SCA1 and CD117 above it; stem_cell: of these, CD48 below and CD150 above it.
    """
    def below(*markers: str) -> str:
        return " AND ".join(f"{m} < {cut}D" for m in markers)

    def above(*markers: str) -> str:
        return " AND ".join(f"{m} > {cut}D AND NOT isnan({m})" for m in markers)

    lineage = below("cd3_cd19_nk11", "b220", "cd11b", "ly6g")
    progenitor = f"{lineage} AND {above('sca1', 'cd117')}"
    stem = f"{progenitor} AND {below('cd48')} AND {above('cd150')}"
    counts = scatter_gate(tables.measurements(spark, root)).groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("gated"), F.count_if(F.expr(lineage)).alias("lineage_negative"),
        F.count_if(F.expr(progenitor)).alias("progenitor"), F.count_if(F.expr(stem)).alias("stem_cell"))
    steps = ["gated", "lineage_negative", "progenitor", "stem_cell"]
    rows = [F.struct(F.lit(step).alias("population"), F.col(step).alias("n_cells"), F.col(parent).alias("n_parent"))
            for parent, step in zip(steps, steps[1:])]
    return counts.select("sample_id", F.inline(F.array(*rows))).withColumn(
        "share_of_parent", F.try_divide("n_cells", "n_parent"))


def marker_values_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per gated cell and marker of the panel, tagged with the marker's dye.

    The panel describes the file layout (seventeen rows, does not grow with
    the data), so its marker rows are collected and written into the plan.
    """
    panel = (tables.panel_markers(spark, root).where(F.col("kind") == "marker")
             .orderBy("position").select("column_name", "fluorochrome").collect())
    gated = scatter_gate(tables.measurements(spark, root))
    rows = F.array(*[F.struct(F.lit(p["column_name"]).alias("marker"),
                              F.lit(p["fluorochrome"]).cast("string").alias("fluorochrome"),
                              F.col(p["column_name"].lower().replace("/", "_")).alias("value"))
                     for p in panel])
    return gated.select("source_file", "event_no", "sample_id", F.inline(rows))


# Expected results stated in DuckDB SQL over views named after the tables.
MARKER_HISTOGRAM_SQL = """
WITH g AS (SELECT * FROM measurements WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000),
l AS (UNPIVOT g ON cd48, ly6g, cd117, sca1, cd11b, cd150, cd11c, b220, ly6c, cd115, cd135, cd3_cd19_nk11,
      cd16_cd32, cd45 INTO NAME marker VALUE value)
SELECT marker, floor(value / 0.25)::BIGINT AS bin, floor(value / 0.25) * 0.25 AS lower, count(*)::BIGINT AS n_cells
FROM l WHERE isfinite(value) GROUP BY ALL
"""

_MARKERS = ("cd48, ly6g, cd117, sca1, cd11b, cd150, cd11c, b220, ly6c, cd115, cd135, cd3_cd19_nk11, "
            "cd16_cd32, cd45")

MARKER_STATS_BY_SAMPLE_SQL = f"""
WITH g AS (SELECT * FROM measurements WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000),
w AS (SELECT sample_id, {_MARKERS} FROM g),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR marker IN ({_MARKERS})))
SELECT sample_id, marker, count(*) FILTER (WHERE isfinite(value))::BIGINT AS n,
       count(*) FILTER (WHERE value IS NULL OR NOT isfinite(value))::BIGINT AS n_bad,
       avg(value) FILTER (WHERE isfinite(value)) AS mean, stddev_samp(value) FILTER (WHERE isfinite(value)) AS stddev,
       min(value) FILTER (WHERE isfinite(value)) AS min, max(value) FILTER (WHERE isfinite(value)) AS max
FROM l GROUP BY sample_id, marker
"""

MARKER_CORRELATION_SQL = f"""
WITH g AS (SELECT * FROM measurements WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000),
names AS (SELECT unnest(['cd48', 'ly6g', 'cd117', 'sca1', 'cd11b', 'cd150', 'cd11c', 'b220', 'ly6c', 'cd115',
                         'cd135', 'cd3_cd19_nk11', 'cd16_cd32', 'cd45']) AS marker,
                 generate_subscripts(['cd48', 'ly6g', 'cd117', 'sca1', 'cd11b', 'cd150', 'cd11c', 'b220', 'ly6c',
                                      'cd115', 'cd135', 'cd3_cd19_nk11', 'cd16_cd32', 'cd45'], 1) AS pos),
r AS MATERIALIZED (SELECT row_number() OVER () AS rid, {_MARKERS} FROM g),
l AS (SELECT * FROM r UNPIVOT INCLUDE NULLS (value FOR marker IN ({_MARKERS}))),
p AS (SELECT a.marker AS marker_a, b.marker AS marker_b, la.value AS va, lb.value AS vb
      FROM names a JOIN names b ON a.pos < b.pos
      JOIN l la ON la.marker = a.marker JOIN l lb ON lb.marker = b.marker AND lb.rid = la.rid
      WHERE isfinite(la.value) AND isfinite(lb.value))
SELECT a.marker AS marker_a, b.marker AS marker_b, count(p.va)::BIGINT AS n,
       CASE WHEN count(p.va) >= 2 AND var_pop(p.va) > 0 AND var_pop(p.vb) > 0 THEN corr(p.va, p.vb) END AS r
FROM names a JOIN names b ON a.pos < b.pos
LEFT JOIN p ON p.marker_a = a.marker AND p.marker_b = b.marker
GROUP BY a.marker, b.marker
"""

SAMPLE_MARKER_DRIFT_SQL = f"""
WITH g AS (SELECT sample_id, {_MARKERS} FROM measurements
           WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000),
l AS MATERIALIZED (SELECT * FROM (UNPIVOT g ON {_MARKERS} INTO NAME marker VALUE value) WHERE isfinite(value)),
p AS (SELECT marker, median(value) AS panel_median FROM l GROUP BY marker)
SELECT sample_id, marker, count(*)::BIGINT AS n, median(value) AS median, panel_median, median(value) - panel_median AS shift
FROM l JOIN p USING (marker) GROUP BY sample_id, marker, panel_median
"""

STEM_CELL_FREQUENCY_BY_SAMPLE_SQL = """
WITH g AS (SELECT *, cd3_cd19_nk11 < 3.5 AND b220 < 3.5 AND cd11b < 3.5 AND ly6g < 3.5 AS a,
                  sca1 > 3.5 AND NOT isnan(sca1) AND cd117 > 3.5 AND NOT isnan(cd117) AS b,
                  cd48 < 3.5 AND cd150 > 3.5 AND NOT isnan(cd150) AS c
           FROM measurements WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000),
s AS (SELECT sample_id, count(*)::BIGINT AS n0, count(*) FILTER (WHERE a)::BIGINT AS n1,
             count(*) FILTER (WHERE a AND b)::BIGINT AS n2, count(*) FILTER (WHERE a AND b AND c)::BIGINT AS n3
      FROM g GROUP BY sample_id)
SELECT sample_id, 'lineage_negative' AS population, n1, n0, n1 / nullif(n0, 0) FROM s
UNION ALL SELECT sample_id, 'progenitor', n2, n1, n2 / nullif(n1, 0) FROM s
UNION ALL SELECT sample_id, 'stem_cell', n3, n2, n3 / nullif(n2, 0) FROM s
"""

MARKER_VALUES_LONG_SQL = f"""
WITH g AS (SELECT * FROM measurements WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000),
w AS (SELECT source_file, event_no, sample_id, {_MARKERS} FROM g),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR col IN ({_MARKERS})))
SELECT l.source_file, l.event_no, l.sample_id, p.column_name AS marker, p.fluorochrome, l.value
FROM l JOIN panel_markers p ON p.kind = 'marker' AND replace(lower(p.column_name), '/', '_') = l.col
"""
