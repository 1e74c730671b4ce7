"""Data-quality reports on landed measurements, deliveries, raw files and the sample sheet.

Distinct counts per sample or instrument are rolled up in levels (event,
then file, then group), so a sample holding a third of all rows never sits
in one task: the first level is hashed on the event key, which has no hot
values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.functions.clock import seconds_between, utc_day
from cytoframe.functions.geometry import is_finite
from cytoframe.functions.parsing import is_header_line, strip_carriage_return
from cytoframe.operators.gate import gate_condition, gate_counts_by_sample
from cytoframe.schema import HEADER_LINE, MARKER_COLUMNS
from cytoframe.sources import rawtext, tables


def _bad_marker() -> F.Column:
    bad = F.lit(False)
    for m in MARKER_COLUMNS:
        bad = bad | ~F.coalesce(is_finite(F.col(m)), F.lit(False))
    return bad


def _event_rollup(measurements: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: rows, files, events, gated rows, rows with a bad marker, time span."""
    events = measurements.groupBy(*keys, "source_file", "event_no").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(gate_condition()).alias("gated"),
        F.count_if(_bad_marker()).alias("bad"), F.min("acquired_at").alias("first_at"),
        F.max("acquired_at").alias("last_at"))
    files = events.groupBy(*keys, "source_file").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("events"), F.sum("gated").alias("gated"),
        F.sum("bad").alias("bad"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    return files.groupBy(*keys).agg(
        F.sum("rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
        F.sum("events").cast("bigint").alias("n_events"), F.sum("gated").cast("bigint").alias("n_gated"),
        F.sum("bad").cast("bigint").alias("n_bad_marker"), F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"))


def scatter_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sample: rows, rows passing the gate, below, above and null scatter counts."""
    return gate_counts_by_sample(tables.measurements(spark, root))


def scatter_gate_by_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument and scatter channel: rows, and rows below range, above range or missing.

    instrument is the part of source_file before the first '/'.  Splitting
    gate failures by channel tells a dim or saturating detector from a
    failing one; every row counts once per channel, repeats included.
    """
    m = tables.measurements(spark, root).select(
        F.substring_index("source_file", "/", 1).alias("instrument"),
        F.inline(F.array(F.struct(F.lit("FSC-A").alias("channel"), F.col("fsc_a").alias("value")),
                         F.struct(F.lit("SSC-A").alias("channel"), F.col("ssc_a").alias("value")))))
    v = F.col("value")
    return m.groupBy("instrument", "channel").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(v < 1).alias("n_low"),
        F.count_if(v > 150000).alias("n_high"), F.count_if(v.isNull()).alias("n_null"))


def sample_qc_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sample: rows, files, events, repeated rows, gated rows, bad-marker rows, time span."""
    r = _event_rollup(tables.measurements(spark, root), ["sample_id"])
    return r.select("sample_id", "n_rows", "n_files", "n_events",
                    (F.col("n_rows") - F.col("n_events")).alias("n_repeated"), "n_gated", "n_bad_marker",
                    "first_at", "last_at")


def instrument_daily_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument and UTC acquisition day: files, events, rows, gated rows and gated share."""
    m = tables.measurements(spark, root).withColumn(
        "instrument", F.substring_index(F.col("source_file"), "/", 1)).withColumn(
        "day", utc_day(F.col("acquired_at")))
    r = _event_rollup(m, ["instrument", "day"])
    return r.select("instrument", "day", "n_files", "n_events", "n_rows", "n_gated",
                    (F.col("n_gated") / F.col("n_rows")).alias("gated_share"))


def delivery_latency_by_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Per lower-cased instrument: deliveries, timed deliveries, late ones (> 1 day), worst and mean delay."""
    d = tables.acquisition_files(spark, root)
    lat = seconds_between(F.col("arrived_at"), F.col("acquired_at"))
    return d.groupBy(F.lower("instrument").alias("instrument")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count(lat).alias("timed"),
        F.count_if(lat > 86400).alias("late"), F.max(lat).alias("max_latency_s"),
        F.avg(lat).alias("mean_latency_s"))


def _events_per_file(measurements: DataFrame) -> DataFrame:
    return (measurements.groupBy("source_file", "event_no").agg(F.count(F.lit(1)).alias("copies"))
            .groupBy("source_file").agg(F.sum("copies").cast("bigint").alias("rows"),
                                        F.count(F.lit(1)).alias("distinct_events")))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Files delivered more than once and the extra measurement rows the re-deliveries caused."""
    d = tables.acquisition_files(spark, root)
    repeated = d.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival")).where(F.col("deliveries") > 1)
    m = tables.measurements(spark, root).select("source_file", "event_no")
    m = m.join(repeated.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    per_file = _events_per_file(m).withColumnRenamed("source_file", "file_name")
    return repeated.join(per_file, "file_name", "left").select(
        "file_name", "deliveries", "first_arrival", "last_arrival",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_events", F.lit(0)).cast("bigint").alias("distinct_events"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_events", F.lit(0))).cast("bigint").alias("extra_rows"))


def file_event_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared event count of each delivered file against the rows it actually produced."""
    d = tables.acquisition_files(spark, root)
    first = F.struct("arrived_at", "delivery_id")
    files = d.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min_by("n_events", first).alias("declared"),
        F.min_by("landing", first).alias("landing"))
    table_actual = (tables.measurements(spark, root).groupBy("source_file")
                    .agg(F.count_distinct("event_no").alias("table_actual"))
                    .withColumnRenamed("source_file", "file_name"))
    text = strip_carriage_return(F.col("line"))
    csv_actual = (tables.measurement_lines(spark, root)
                  .where((text != "") & ~is_header_line(text, HEADER_LINE))
                  .groupBy("file_name").agg(F.count(F.lit(1)).alias("csv_actual")))
    joined = files.join(table_actual, "file_name", "left").join(csv_actual, "file_name", "left")
    actual = F.when(F.col("landing") == "table", F.coalesce("table_actual", F.lit(0))).otherwise(
        F.coalesce("csv_actual", F.lit(0))).cast("bigint")
    return joined.select("file_name", "landing", "deliveries", "declared", actual.alias("actual")).withColumn(
        "matches", F.col("declared") == F.col("actual"))


def orphan_measurement_samples(spark: SparkSession, root: str) -> DataFrame:
    """Measured samples with no exact sample-sheet row, and whether a near spelling exists."""
    per_sample = tables.measurements(spark, root).groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(gate_condition()).alias("n_gated"))
    sheet = tables.experiments(spark, root)
    ids = sheet.select("sample_id").distinct()
    near = sheet.select(F.lower(F.trim("sample_id")).alias("near_key")).distinct().withColumn("near_match", F.lit(True))
    orphans = per_sample.join(ids, "sample_id", "left_anti")
    return (orphans.withColumn("near_key", F.lower(F.trim("sample_id"))).join(near, "near_key", "left")
            .select("sample_id", "n_rows", "n_gated", F.coalesce("near_match", F.lit(False)).alias("near_match")))


def experiments_without_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Sheet sample ids that match no measured cell exactly, with their row counts."""
    sheet = tables.experiments(spark, root).groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_rows"))
    measured = tables.measurements(spark, root).select("sample_id").distinct()
    return sheet.join(measured, "sample_id", "left_anti")


def sample_sheet_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sample keys (trimmed, lower-cased) with more than one sheet row: rows, distinct rows, spellings."""
    sheet = tables.experiments(spark, root)
    cols = sheet.columns
    distinct_rows = sheet.withColumn("sample_key", F.lower(F.trim("sample_id"))).groupBy("sample_key", *cols).agg(
        F.count(F.lit(1)).alias("copies"))
    return (distinct_rows.groupBy("sample_key").agg(
        F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("sample_id").alias("n_spellings")).where(F.col("n_rows") > 1))


def file_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Each raw file's header line against the panel layout, and stray headers and empty lines inside."""
    panel = tables.panel_markers(spark, root)
    expected = panel.agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("position", "column_name"))), lambda s: s["column_name"]),
        ",").alias("h")).first()["h"]
    line = F.col("line")
    status = (F.when(line == F.lit(expected), F.lit("ok"))
              .when(F.regexp_replace(line, "^\\ufeff", "") == F.lit(expected), F.lit("bom"))
              .when(F.lower(line) == F.lit(expected.lower()), F.lit("case"))
              .otherwise(F.lit("other")))
    lines = tables.measurement_lines(spark, root)
    return lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, status)).alias("status"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if((F.col("line_no") > 1) & (line == F.lit(expected))).alias("n_repeated_headers"),
        F.count_if(line == "").alias("n_empty"))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that are neither header, empty nor a valid 17-field data line, with the first reason."""
    return rawtext.quarantined(rawtext.classify_lines(tables.measurement_lines(spark, root)))


# Expected results stated in DuckDB SQL over views named after the tables.
SCATTER_GATE_COUNTS_SQL = """
SELECT sample_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000)::BIGINT AS n_pass,
       count(*) FILTER (WHERE coalesce(fsc_a < 1 OR ssc_a < 1, false))::BIGINT AS n_low,
       count(*) FILTER (WHERE coalesce(fsc_a > 150000 OR ssc_a > 150000, false))::BIGINT AS n_high,
       count(*) FILTER (WHERE fsc_a IS NULL OR ssc_a IS NULL)::BIGINT AS n_null
FROM measurements GROUP BY sample_id
"""

SAMPLE_QC_SUMMARY_SQL = """
SELECT sample_id, count(*)::BIGINT AS n_rows, count(DISTINCT source_file)::BIGINT AS n_files,
       count(DISTINCT (source_file, event_no))::BIGINT AS n_events,
       (count(*) - count(DISTINCT (source_file, event_no)))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000)::BIGINT AS n_gated,
       count(*) FILTER (WHERE NOT (coalesce(isfinite(cd48), false) AND coalesce(isfinite(ly6g), false)
           AND coalesce(isfinite(cd117), false) AND coalesce(isfinite(sca1), false)
           AND coalesce(isfinite(cd11b), false) AND coalesce(isfinite(cd150), false)
           AND coalesce(isfinite(cd11c), false) AND coalesce(isfinite(b220), false)
           AND coalesce(isfinite(ly6c), false) AND coalesce(isfinite(cd115), false)
           AND coalesce(isfinite(cd135), false) AND coalesce(isfinite(cd3_cd19_nk11), false)
           AND coalesce(isfinite(cd16_cd32), false) AND coalesce(isfinite(cd45), false)))::BIGINT AS n_bad_marker,
       min(acquired_at) AS first_at, max(acquired_at) AS last_at
FROM measurements GROUP BY sample_id
"""

INSTRUMENT_DAILY_THROUGHPUT_SQL = """
SELECT split_part(source_file, '/', 1) AS instrument, timezone('UTC', acquired_at)::DATE AS day,
       count(DISTINCT source_file)::BIGINT AS n_files, count(DISTINCT (source_file, event_no))::BIGINT AS n_events,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000)::BIGINT AS n_gated,
       n_gated / n_rows AS gated_share
FROM measurements GROUP BY ALL
"""

DELIVERY_LATENCY_BY_INSTRUMENT_SQL = """
WITH d AS (SELECT lower(instrument) AS instrument,
                  (epoch_us(arrived_at) - epoch_us(acquired_at)) / 1000000.0 AS lat FROM acquisition_files)
SELECT instrument, count(*)::BIGINT AS deliveries, count(lat)::BIGINT AS timed,
       count(*) FILTER (WHERE lat > 86400)::BIGINT AS late, max(lat)::DOUBLE AS max_latency_s,
       avg(lat)::DOUBLE AS mean_latency_s
FROM d GROUP BY instrument
"""

DUPLICATE_DELIVERIES_SQL = """
WITH r AS (SELECT file_name, count(*)::BIGINT AS deliveries, min(arrived_at) AS first_arrival,
                  max(arrived_at) AS last_arrival FROM acquisition_files GROUP BY file_name HAVING count(*) > 1),
m AS (SELECT source_file AS file_name, count(*) AS rows, count(DISTINCT event_no) AS distinct_events
      FROM measurements GROUP BY source_file)
SELECT r.*, coalesce(m.rows, 0)::BIGINT AS rows, coalesce(m.distinct_events, 0)::BIGINT AS distinct_events,
       (coalesce(m.rows, 0) - coalesce(m.distinct_events, 0))::BIGINT AS extra_rows
FROM r LEFT JOIN m USING (file_name)
"""

ORPHAN_MEASUREMENT_SAMPLES_SQL = """
SELECT sample_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000)::BIGINT AS n_gated,
       EXISTS (SELECT 1 FROM experiments e WHERE lower(trim(e.sample_id)) = lower(trim(m.sample_id))) AS near_match
FROM measurements m WHERE sample_id NOT IN (SELECT sample_id FROM experiments)
GROUP BY sample_id
"""

EXPERIMENTS_WITHOUT_MEASUREMENTS_SQL = """
SELECT sample_id, count(*)::BIGINT AS n_rows FROM experiments
WHERE sample_id NOT IN (SELECT DISTINCT sample_id FROM measurements) GROUP BY sample_id
"""

SAMPLE_SHEET_CONFLICTS_SQL = """
WITH d AS (SELECT lower(trim(sample_id)) AS sample_key, sample_id, count(*) AS copies
           FROM experiments GROUP BY sample_id, study, tissue, strain, age_weeks, run_date, notes, researchers)
SELECT sample_key, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct,
       count(DISTINCT sample_id)::BIGINT AS n_spellings
FROM d GROUP BY sample_key HAVING sum(copies) > 1
"""

FILE_HEADER_CHECK_SQL = """
WITH h AS (SELECT string_agg(column_name, ',' ORDER BY position) AS expected FROM panel_markers)
SELECT file_name,
       max(CASE WHEN line_no = 1 THEN
             CASE WHEN line = expected THEN 'ok'
                  WHEN regexp_replace(line, '^\\x{FEFF}', '') = expected THEN 'bom'
                  WHEN lower(line) = lower(expected) THEN 'case' ELSE 'other' END END) AS status,
       count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE line_no > 1 AND line = expected)::BIGINT AS n_repeated_headers,
       count(*) FILTER (WHERE line = '')::BIGINT AS n_empty
FROM measurement_lines, h GROUP BY file_name
"""

FILE_EVENT_COUNT_CHECK_SQL = """
WITH f AS (SELECT file_name, count(*)::BIGINT AS deliveries,
                  arg_min(n_events, (arrived_at, delivery_id)) AS declared,
                  arg_min(landing, (arrived_at, delivery_id)) AS landing
           FROM acquisition_files GROUP BY file_name),
t AS (SELECT source_file AS file_name, count(DISTINCT event_no) AS n FROM measurements GROUP BY source_file),
c AS (SELECT file_name, count(*) AS n FROM measurement_lines
      WHERE regexp_replace(line, '\\r$', '') <> ''
        AND lower(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', ''))
            <> lower('sample,FSC-A,SSC-A,CD48,Ly6G,CD117,SCA1,CD11b,CD150,CD11c,B220,Ly6C,CD115,CD135,CD3/CD19/NK11,CD16/CD32,CD45')
      GROUP BY file_name)
SELECT f.file_name, f.landing, f.deliveries, f.declared,
       (CASE WHEN f.landing = 'table' THEN coalesce(t.n, 0) ELSE coalesce(c.n, 0) END)::BIGINT AS actual,
       f.declared = (CASE WHEN f.landing = 'table' THEN coalesce(t.n, 0) ELSE coalesce(c.n, 0) END) AS matches
FROM f LEFT JOIN t USING (file_name) LEFT JOIN c USING (file_name)
"""

QUARANTINE_BAD_LINES_SQL = r"""
WITH s AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM measurement_lines),
k AS (SELECT *, string_split(t, ',') AS f FROM s
      WHERE t <> '' AND lower(regexp_replace(t, '^\x{FEFF}', '')) <>
            lower('sample,FSC-A,SSC-A,CD48,Ly6G,CD117,SCA1,CD11b,CD150,CD11c,B220,Ly6C,CD115,CD135,CD3/CD19/NK11,CD16/CD32,CD45')),
v AS (SELECT *, [i FOR i IN range(2, 18)
                 IF NOT (CASE WHEN i <= 3
                              THEN regexp_full_match(f[i], ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(f[i]) AS INTEGER) IS NOT NULL
                              ELSE regexp_full_match(f[i], ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')
                         END)] AS bad FROM k)
SELECT file_name, line_no,
       CASE WHEN len(f) <> 17 THEN 'fields'
            ELSE ['sample', 'FSC-A', 'SSC-A', 'CD48', 'Ly6G', 'CD117', 'SCA1', 'CD11b', 'CD150', 'CD11c', 'B220',
                  'Ly6C', 'CD115', 'CD135', 'CD3/CD19/NK11', 'CD16/CD32', 'CD45'][bad[1]] END AS reason,
       line
FROM v WHERE len(f) <> 17 OR len(bad) > 0
"""

SCATTER_GATE_BY_INSTRUMENT_SQL = """
WITH c AS (SELECT split_part(source_file, '/', 1) AS instrument, 'FSC-A' AS channel, fsc_a AS value FROM measurements
           UNION ALL
           SELECT split_part(source_file, '/', 1), 'SSC-A', ssc_a FROM measurements)
SELECT instrument, channel, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE value < 1)::BIGINT AS n_low,
       count(*) FILTER (WHERE value > 150000)::BIGINT AS n_high, count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null
FROM c GROUP BY instrument, channel
"""
