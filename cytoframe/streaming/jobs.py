"""The streaming jobs.

Each takes (spark, tables folder) plus an optional state folder and an
optional landing folder, processes what has arrived and returns its current
result as a DataFrame.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.functions.clock import seconds_between, utc_day
from cytoframe.operators.attribution import credit_names, explode_researchers
from cytoframe.operators.dedupe import EVENT_KEY
from cytoframe.operators.gate import gate_condition, scatter_gate
from cytoframe.operators.kmeans import assign, kmeans_round
from cytoframe.operators.markers import finite_points, non_null_points, select_markers
from cytoframe.operators.report import ordered_counts, with_tier
from cytoframe.operators.trim import score
from cytoframe.plans.ingest import committed, ingest_pending_files
from cytoframe.schema import DEFAULT_MODEL_ID, MEASUREMENT_COLUMNS, MODEL_SCHEMA
from cytoframe.sources import tables
from cytoframe.sources.models import load_model
from cytoframe.streaming.runner import (
    latest_version, newest_rows, run_until_caught_up, source, state_folder, write_version)


def stream_researcher_counts(spark: SparkSession, root: str, state: str | None = None,
                             landing: str | None = None) -> DataFrame:
    """Researcher counts kept current as measurement rows arrive.

    The stream keeps one running count per sample in Spark's state store.  After
    each batch the counts of the researchers whose samples changed are published.
    Cells never meet the sample sheet; only per-sample totals do.
    """
    state = state_folder(spark, "stream-counts", state)
    sheet = tables.experiments(spark, root)
    keys, values = "sample_id string", "n_cells bigint"

    def publish(updates: DataFrame, batch_id: int) -> None:
        changed = explode_researchers(sheet.join(updates, "sample_id", "left_semi")).select("researcher").distinct()
        totals = newest_rows(spark, f"{state}/table", ["sample_id"], f"{keys}, {values}")
        write_version(credit_names(totals, sheet).join(changed, "researcher", "left_semi"), f"{state}/published", batch_id)

    gated = scatter_gate(source(spark, root, "measurements", landing))
    _keyed_counts(spark, state, gated, keys, [F.count(F.lit(1)).alias("n_cells")], values, publish)
    schema = "researcher string, n_measurements bigint"
    published = (spark.createDataFrame([], schema) if latest_version(spark, f"{state}/published") is None
                 else newest_rows(spark, f"{state}/published", ["researcher"], schema))
    return ordered_counts(with_tier(published).select("researcher", "n_measurements", "tier"))


def _keyed_counts(spark: SparkSession, state: str, rows: DataFrame, keys: str, aggs: list, values: str,
                  after: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Aggregates of a stream per key; `keys` and `values` name columns and types.

    Each batch writes the keys it changed; `after` then gets these rows and the batch's number.
    """
    names = [column.split()[0] for column in keys.split(", ")]

    def write(updates: DataFrame, batch_id: int) -> None:
        write_version(updates, f"{state}/table", batch_id)
        if after:
            after(spark.read.schema(f"{keys}, {values}, v bigint").parquet(f"{state}/table").where(F.col("v") == batch_id).drop("v"), batch_id)

    run_until_caught_up(rows.groupBy(*names).agg(*aggs).writeStream.outputMode("update").foreachBatch(write), f"{state}/checkpoint")
    if latest_version(spark, f"{state}/table") is None:
        return spark.createDataFrame([], f"{keys}, {values}")
    return newest_rows(spark, f"{state}/table", names, f"{keys}, {values}")


def stream_hourly_sample_counts(spark: SparkSession, root: str, state: str | None = None,
                                landing: str | None = None) -> DataFrame:
    """Gated cells per sample and UTC hour of acquisition, late rows included."""
    state = state_folder(spark, "stream-hourly", state)
    gated = scatter_gate(source(spark, root, "measurements", landing))
    hourly = gated.select("sample_id", F.window("acquired_at", "1 hour").start.alias("hour"))
    return _keyed_counts(spark, state, hourly, "sample_id string, hour timestamp", [F.count(F.lit(1)).alias("n_gated")],
                         "n_gated bigint")


def stream_hourly_counts_watermarked(spark: SparkSession, root: str, state: str | None = None,
                                     landing: str | None = None, delay: str = "6 hours") -> DataFrame:
    """Hourly gated counts per sample, each hour closed once the watermark passes it.

    Rows arriving after their hour has closed are dropped; closed hours are
    appended to the output once, and state for them is released.
    """
    state = state_folder(spark, "stream-hourly-watermarked", state)
    gated = scatter_gate(source(spark, root, "measurements", landing)).withWatermark("acquired_at", delay)
    counts = (gated.groupBy("sample_id", F.window("acquired_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("n_gated"))
              .select("sample_id", F.col("window.start").alias("hour"), "n_gated"))
    run_until_caught_up(counts.writeStream.outputMode("append").format("parquet").option("path", f"{state}/out"),
                        f"{state}/checkpoint")
    return spark.read.schema("sample_id string, hour timestamp, n_gated bigint").parquet(f"{state}/out")


def stream_gate_alerts(spark: SparkSession, root: str, state: str | None = None,
                       landing: str | None = None, threshold: float = 0.8) -> DataFrame:
    """Instrument-days whose share of cells passing the scatter gate is below `threshold`."""
    state = state_folder(spark, "stream-gate-alerts", state)
    rows = source(spark, root, "measurements", landing).select(
        F.substring_index("source_file", "/", 1).alias("instrument"), utc_day(F.col("acquired_at")).alias("day"),
        gate_condition().alias("gated"))
    result = _keyed_counts(spark, state, rows, "instrument string, day date",
                           [F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("gated")).alias("n_gated")],
                           "n_rows bigint, n_gated bigint")
    return (result.withColumn("share", F.col("n_gated") / F.col("n_rows"))
            .where(F.col("share") < F.lit(threshold))
            .select("instrument", "day", "n_rows", "n_gated", "share"))


def stream_assign_clusters(spark: SparkSession, root: str, state: str | None = None, landing: str | None = None,
                           model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Arriving gated cells labelled with their nearest centroid, appended to a table."""
    state = state_folder(spark, "stream-assign", state)
    model, markers = load_model(tables.saved_models(spark, root), model_id)
    keep = ("source_file", "event_no", "sample_id")
    cells = non_null_points(select_markers(scatter_gate(source(spark, root, "measurements", landing)), markers, keep))
    labelled = score(cells, model, keep).select(*keep, "cluster_id")
    run_until_caught_up(labelled.writeStream.format("parquet").option("path", f"{state}/out"), f"{state}/checkpoint")
    return spark.read.schema("source_file string, event_no int, sample_id string, cluster_id int").parquet(
        f"{state}/out")


def stream_dedupe_measurements(spark: SparkSession, root: str, state: str | None = None,
                               landing: str | None = None, delay: str | None = None) -> DataFrame:
    """Arriving measurement rows without the copies of events already emitted.

    The state store remembers every emitted (source_file, event_no).  With
    `delay` (for example '40 days'), keys older than the acquired_at
    watermark are forgotten, bounding state at the price of passing a copy
    that arrives later than that.
    """
    state = state_folder(spark, "stream-dedupe", state)
    rows = source(spark, root, "measurements", landing)
    if delay is None:
        unique = rows.dropDuplicates(EVENT_KEY)
    else:
        unique = rows.withWatermark("acquired_at", delay).dropDuplicatesWithinWatermark(EVENT_KEY)
    run_until_caught_up(unique.writeStream.format("parquet").option("path", f"{state}/out"), f"{state}/checkpoint")
    schema = tables.read_table(spark, root, "measurements").schema
    return spark.read.schema(schema).parquet(f"{state}/out").select(*MEASUREMENT_COLUMNS)


def stream_late_deliveries(spark: SparkSession, root: str, state: str | None = None,
                           landing: str | None = None, limit_s: float = 86400.0) -> DataFrame:
    """Deliveries landing more than `limit_s` seconds after acquisition, or with no acquisition time."""
    state = state_folder(spark, "stream-late", state)
    d = source(spark, root, "acquisition_files", landing)
    lat = seconds_between(F.col("arrived_at"), F.col("acquired_at"))
    alerts = d.where(F.col("acquired_at").isNull() | (lat > F.lit(limit_s))).select(
        "delivery_id", "file_name", "instrument", lat.alias("latency_s"))
    run_until_caught_up(alerts.writeStream.format("parquet").option("path", f"{state}/out"), f"{state}/checkpoint")
    return spark.read.schema("delivery_id bigint, file_name string, instrument string, latency_s double").parquet(
        f"{state}/out")


def stream_ingest_measurement_files(spark: SparkSession, root: str, state: str | None = None,
                                    landing: str | None = None) -> DataFrame:
    """Parse raw measurement lines as they land into typed rows, quarantining bad lines.

    Each file counts once: a ledger names the files of earlier batches, and a
    replayed batch replaces its own output.  Files land whole; lines that a
    batch holds twice, from a file that landed twice, count once.
    """
    state = state_folder(spark, "stream-ingest", state)
    deliveries = tables.acquisition_files(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_pending_files(spark, batch.dropDuplicates(["file_name", "line_no", "line"]), deliveries, state, batch_id)

    lines = source(spark, root, "measurement_lines", landing)
    run_until_caught_up(lines.writeStream.foreachBatch(write), f"{state}/checkpoint")
    try:
        return committed(spark, state, "measurements").select(*MEASUREMENT_COLUMNS)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], tables.read_table(spark, root, "measurements").schema)


def streaming_kmeans(spark: SparkSession, root: str, state: str | None = None, landing: str | None = None,
                     model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Update a saved model's centroids as batches of gated cells arrive.

    Each batch assigns its finite points to the nearest current centroid and
    moves every centroid to the running mean of all points it has received
    (its stored size counts as earlier points).  The model after each batch
    is a version named by the batch id.
    """
    state = state_folder(spark, "streaming-kmeans", state)
    start, markers = load_model(tables.saved_models(spark, root), model_id)
    cells = finite_points(select_markers(scatter_gate(source(spark, root, "measurements", landing)), markers))

    def update(batch: DataFrame, batch_id: int) -> None:
        previous = latest_version(spark, f"{state}/model", before=batch_id)
        model = start if previous is None else sorted(tuple(r) for r in previous.collect())
        sums = {r["cluster_id"]: r for r in assign(batch, model).where(F.col("nearest.cluster_id") != -1)
                .groupBy(F.col("nearest.cluster_id").alias("cluster_id"))
                .agg(F.count(F.lit(1)).alias("m"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                     F.sum("z").alias("sz")).collect()}
        new = []
        for cid, n, x, y, z in model:
            s = sums.get(cid)
            if s is None:
                new.append((cid, n, x, y, z))
                continue
            total = n + s["m"]
            new.append((cid, total, (n * x + s["sx"]) / total, (n * y + s["sy"]) / total, (n * z + s["sz"]) / total))
        write_version(spark.createDataFrame(new, MODEL_SCHEMA), f"{state}/model", batch_id)

    run_until_caught_up(cells.writeStream.foreachBatch(update), f"{state}/checkpoint")
    model = latest_version(spark, f"{state}/model")
    return model if model is not None else spark.createDataFrame(start, MODEL_SCHEMA)


WEEK_POINTS = "x double, y double, z double, week date, v bigint"
WEEK_MODELS = "week date, cluster_id int, weight double, x double, y double, z double"
BEFORE_ALL = datetime.date(1970, 1, 1)


def _replay_weeks(spark: SparkSession, state: str, decay: float) -> None:
    """Bring the models stored after each week up to date with the stored points.

    Weeks before the first one with new points keep their models.  The models
    of a replay are written together, under the newest batch they include, so
    that a replay that was stopped is simply done again.
    """
    points = spark.read.schema(WEEK_POINTS).parquet(f"{state}/points")
    parts = [(r["week"], r["v"]) for r in points.select("week", "v").distinct().collect()]
    included = spark.read.schema(f"{WEEK_MODELS}, v bigint").parquet(f"{state}/models").agg(F.max("v")).first()[0]
    first = min((week for week, v in parts if v > included), default=None)
    if first is None:
        return
    earlier = newest_rows(spark, f"{state}/models", ["week", "cluster_id"], WEEK_MODELS).where(F.col("week") < first).collect()
    last = max(r["week"] for r in earlier)
    model = sorted(tuple(r)[1:] for r in earlier if r["week"] == last)
    rows = []
    for week in sorted({week for week, _ in parts if week >= first}):
        moved = kmeans_round(points.where(F.col("week") == week), [(c, 0, *centre) for c, _, *centre in model])
        sums = {r["cluster_id"]: r for r in moved.collect()}
        for i, (cluster, weight, *centre) in enumerate(model):
            weight *= decay
            s = sums.get(cluster)
            if s is not None:
                total = weight + s["n_points"]
                centre = [(weight * c + s[f"sum_{a}"]) / total for c, a in zip(centre, "xyz")]
                weight = total
            model[i] = (cluster, weight, *centre)
        rows += [(week, *c) for c in model]
    write_version(spark.createDataFrame(rows, WEEK_MODELS), f"{state}/models", max(v for _, v in parts))


def streaming_kmeans_decay(spark: SparkSession, root: str, state: str | None = None, landing: str | None = None,
                           model_id: str = DEFAULT_MODEL_ID, decay: float = 0.9) -> DataFrame:
    """Keep a saved model current with arriving cells while older weeks fade.

    Each UTC week of acquisition moves every centroid to the mean of its new
    points and its former place, which counts `decay` times its former weight.
    Arriving points are stored by week, and the weeks from the first changed
    one on are gone through again; so late cells count in their own week and
    the order of arrival does not matter.
    """
    state = state_folder(spark, "streaming-kmeans-decay", state)
    start, markers = load_model(tables.saved_models(spark, root), model_id)
    if latest_version(spark, f"{state}/models") is None:
        rows = [(BEFORE_ALL, c, float(n), *centre) for c, n, *centre in start]
        write_version(spark.createDataFrame(rows, WEEK_MODELS), f"{state}/models", -1)
        spark.createDataFrame([], WEEK_POINTS).write.mode("append").partitionBy("week", "v").parquet(f"{state}/points")
    gated = scatter_gate(source(spark, root, "measurements", landing))
    cells = finite_points(select_markers(gated, markers, ("acquired_at",))).select(
        "x", "y", "z", F.trunc(utc_day(F.col("acquired_at")), "week").alias("week"))

    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("v", F.lit(batch_id)).hint("rebalance", "week").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("week", "v").parquet(f"{state}/points"))

    run_until_caught_up(cells.writeStream.foreachBatch(store), f"{state}/checkpoint")
    _replay_weeks(spark, state, decay)
    models = newest_rows(spark, f"{state}/models", ["week", "cluster_id"], WEEK_MODELS)
    last = models.agg(F.max("week")).first()[0]
    return models.where(F.col("week") == last).drop("week")
