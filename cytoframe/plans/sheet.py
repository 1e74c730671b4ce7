"""The free-text sample sheet as typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.functions.names import listed_names
from cytoframe.session import run_folder
from cytoframe.sources import tables

TYPED = ["study", "tissue", "strain", "age_weeks", "run_date", "researchers"]


def trimmed(text: Column) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def sample_key(sample_id: Column) -> Column:
    """What the spellings of one sample id have in common."""
    return F.lower(trimmed(sample_id))


def sheet_date(text: Column) -> Column:
    """A real date written yyyy-mm-dd, dd/mm/yyyy or yyyymmdd; else null."""
    day_first, joined = r"\A(\d{2})/(\d{2})/(\d{4})\z", r"\A(\d{4})(\d{2})(\d{2})\z"
    iso = (F.when(text.rlike(day_first), F.regexp_replace(text, day_first, "$3-$2-$1"))
           .when(text.rlike(joined), F.regexp_replace(text, joined, "$1-$2-$3")).otherwise(text))
    return F.when(iso.rlike(r"\A\d{4}-\d{2}-\d{2}\z") & ~iso.startswith("0000"), iso.try_cast("date"))


def typed_rows(experiments: DataFrame) -> DataFrame:
    """Sheet rows with `key` and, in a struct `typed`, the six columns that samples are described by."""
    text = {c: F.nullif(trimmed(F.col(c)), F.lit("")) for c in ("study", "tissue", "strain", "age_weeks", "run_date")}
    return experiments.withColumn("names", listed_names("researchers")).select(
        *experiments.columns, sample_key(F.col("sample_id")).alias("key"),
        F.struct(text["study"].alias("study"), text["tissue"].alias("tissue"), text["strain"].alias("strain"),
                 F.when(text["age_weeks"].rlike(r"\A[0-9]+\z"), text["age_weeks"].try_cast("int")).alias("age_weeks"),
                 sheet_date(text["run_date"]).alias("run_date"), F.col("names").alias("researchers")).alias("typed"))


def typed_sample_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One typed row for every measured sample, and apart from it the sheet rows that can't be used.

    Sheet rows belong to a sample if the ids are equal but for case and surrounding
    white space.  A sample without rows is `missing`; rows that contradict each other
    make it a `conflict`; both have no values.  Two tables are written to `output`, or a
    new run folder: `samples`, which is returned, and `rejected`, the sheet rows as they
    were with the reason, `conflict` or `not measured`.
    """
    folder = output or run_folder(spark, "typed-samples")
    rows = typed_rows(tables.experiments(spark, root))
    agreed = rows.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.min("typed").eqNullSafe(F.max("typed")).alias("agree"), F.min("typed").alias("typed"))
    measured = tables.measurements(spark, root).select("sample_id").distinct().withColumn("key", sample_key(F.col("sample_id")))
    status = F.when(F.col("n_rows").isNull(), "missing").when(F.col("agree"), "ok").otherwise("conflict")
    (measured.join(agreed, "key", "left").withColumn("status", status).select(
        "sample_id", "status", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), *[F.when(F.col("status") == "ok", F.col(f"typed.{c}")).alias(c) for c in TYPED])
     .write.parquet(f"{folder}/samples"))

    found = measured.select("key").distinct().withColumn("measured", F.lit(True))
    reason = F.when(F.col("measured").isNull(), "not measured").when(~F.col("agree"), "conflict")
    (rows.drop("typed").join(found, "key", "left").join(agreed.select("key", "agree"), "key", "left").withColumn("reason", reason)
     .where("reason IS NOT NULL").drop("key", "measured", "agree").write.parquet(f"{folder}/rejected"))
    return spark.read.parquet(f"{folder}/samples")


# Expected result stated in DuckDB SQL over views named after the tables.
TYPED_SAMPLE_TABLE_SQL = r"""
WITH text AS (
  SELECT lower(regexp_replace(sample_id, '^\s+|\s+$', '', 'g')) AS key, nullif(trim(study), '') AS study, nullif(trim(tissue), '') AS tissue,
         nullif(trim(strain), '') AS strain, trim(age_weeks) AS age, trim(run_date) AS run,
         list_sort(list_distinct(list_filter([nfc_normalize(lower(nfc_normalize(trim(name)))) FOR name IN string_split(coalesce(researchers, ''), ';')],
                                             lambda name: name <> ''))) AS researchers
  FROM experiments),
typed AS (
  SELECT key, study, tissue, strain, CASE WHEN regexp_full_match(age, '[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS age_weeks,
         CASE WHEN regexp_full_match(run, '\d{4}-\d\d-\d\d') THEN try_strptime(run, '%Y-%m-%d')
              WHEN regexp_full_match(run, '\d\d/\d\d/\d{4}') THEN try_strptime(run, '%d/%m/%Y')
              WHEN regexp_full_match(run, '\d{8}') THEN try_strptime(run, '%Y%m%d') END::DATE AS run_date, researchers
  FROM text),
grouped AS (
  SELECT key, count(*) AS n_rows, count(DISTINCT {'a': study, 'b': tissue, 'c': strain, 'd': age_weeks, 'e': run_date, 'f': researchers}) = 1 AS agree,
         any_value({'study': study, 'tissue': tissue, 'strain': strain, 'age_weeks': age_weeks, 'run_date': run_date, 'researchers': researchers}) AS v
  FROM typed GROUP BY key),
joined AS (SELECT m.sample_id, coalesce(n_rows, 0) AS n_rows, CASE WHEN n_rows IS NULL THEN 'missing' WHEN agree THEN 'ok' ELSE 'conflict' END AS status, v
           FROM (SELECT DISTINCT sample_id FROM measurements) m LEFT JOIN grouped g ON g.key = lower(regexp_replace(m.sample_id, '^\s+|\s+$', '', 'g')))
SELECT sample_id, status, n_rows, CASE WHEN status = 'ok' THEN v.study END, CASE WHEN status = 'ok' THEN v.tissue END,
       CASE WHEN status = 'ok' THEN v.strain END, CASE WHEN status = 'ok' THEN v.age_weeks END, CASE WHEN status = 'ok' THEN v.run_date END,
       CASE WHEN status = 'ok' THEN v.researchers END
FROM joined
"""
