"""Saved k-means models: the saved_models table and headerless TSV model files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.functions.parsing import parse_double, parse_int, parse_long
from cytoframe.operators.kmeans import Model
from cytoframe.operators.markers import resolve_markers

MODEL_COLUMNS = ["cluster_id", "n_points", "x", "y", "z"]


def model_rows(saved_models: DataFrame, model_id: str) -> DataFrame:
    """The centroid rows of one saved model."""
    return saved_models.where(F.col("model_id") == F.lit(model_id))


def checked_model_frame(rows: DataFrame) -> DataFrame:
    """cluster_id, n_points, x, y, z, k for one model's rows; a null field fails the job.

    k is the number of rows of the model.  NaN coordinates are kept.
    """
    any_null = F.lit(False)
    for c in MODEL_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    message = F.concat(F.lit("malformed centroid in model "), F.coalesce(F.col("model_id"), F.lit("?")))
    checked = rows.where(F.when(any_null, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    sizes = rows.groupBy("model_id").agg(F.count(F.lit(1)).alias("k"))
    return checked.join(sizes, "model_id").select(*MODEL_COLUMNS, "k")


def load_model(saved_models: DataFrame, model_id: str) -> tuple[Model, tuple[str, str, str]]:
    """(centroids, markers) of one saved model, collected (k rows).

    Raises ValueError for an unknown model or a null field.
    """
    rows = model_rows(saved_models, model_id).select(*MODEL_COLUMNS, "markers").collect()
    if not rows:
        raise ValueError(f"no saved model {model_id!r}")
    if any(r[c] is None for r in rows for c in MODEL_COLUMNS + ["markers"]):
        raise ValueError(f"malformed centroid in model {model_id!r}")
    markers = {r["markers"] for r in rows}
    if len(markers) != 1:
        raise ValueError(f"model {model_id!r} names more than one marker order")
    model = sorted((int(r["cluster_id"]), int(r["n_points"]), float(r["x"]), float(r["y"]), float(r["z"]))
                   for r in rows)
    return model, resolve_markers(markers.pop().split(","))


def load_all_models(saved_models: DataFrame) -> dict[str, tuple[Model, tuple[str, str, str]]]:
    """Every saved model with its markers, keyed by model_id."""
    ids = [r["model_id"] for r in saved_models.select("model_id").distinct().collect()]
    return {m: load_model(saved_models, m) for m in sorted(ids)}


def model_lines(model: DataFrame) -> DataFrame:
    """One TSV line per centroid: cluster_id, n_points, x, y, z joined by tabs.

    Doubles are written in Spark's text form, which reads back to the
    identical value (NaN included).
    """
    return model.select(*[c for c in model.columns if c not in MODEL_COLUMNS],
                        F.concat_ws("\t", *[F.col(c).cast("string") for c in MODEL_COLUMNS]).alias("value"))


def write_model_tsv(model: DataFrame, path: str) -> None:
    """Write a model as headerless TSV, ascending cluster_id, in one file.

    An existing path is an error.
    """
    (model_lines(model.coalesce(1).sortWithinPartitions("cluster_id")).select("value")
     .write.mode("errorifexists").text(path))


def read_model_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless TSV model; a line that is not five valid fields fails the job."""
    raw = spark.read.text(path)
    f = F.split(F.col("value"), "\t", -1)
    typed = raw.select(
        F.size(f).alias("_n"),
        parse_int(F.get(f, 0)).alias("cluster_id"),
        parse_long(F.get(f, 1)).alias("n_points"),
        parse_double(F.get(f, 2)).alias("x"),
        parse_double(F.get(f, 3)).alias("y"),
        parse_double(F.get(f, 4)).alias("z"),
        F.col("value"))
    bad = (F.col("_n") != 5) | F.col("cluster_id").isNull() | F.col("n_points").isNull() \
        | F.col("x").isNull() | F.col("y").isNull() | F.col("z").isNull()
    message = F.concat(F.lit("malformed model line: "), F.col("value"))
    return typed.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))).select(*MODEL_COLUMNS)


def collect_model(frame: DataFrame) -> Model:
    """A model DataFrame (k rows) as a sorted list of tuples."""
    return sorted((int(r["cluster_id"]), int(r["n_points"]), float(r["x"]), float(r["y"]), float(r["z"]))
                  for r in frame.select(*MODEL_COLUMNS).collect())
