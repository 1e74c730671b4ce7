"""Column layout of measurement files and the defaults the jobs use."""

from __future__ import annotations

from pyspark.sql import types as T

# Header names of a measurement CSV file, in file order.
HEADER_FIELDS = [
    "sample", "FSC-A", "SSC-A", "CD48", "Ly6G", "CD117", "SCA1", "CD11b", "CD150",
    "CD11c", "B220", "Ly6C", "CD115", "CD135", "CD3/CD19/NK11", "CD16/CD32", "CD45",
]
HEADER_LINE = ",".join(HEADER_FIELDS)

# Marker header names (file positions 3..16) and the typed column of each.
MARKER_HEADERS = HEADER_FIELDS[3:]


def column_for_header(name: str) -> str:
    """Typed column name of a header field: lower case, '/' written as '_'."""
    return name.lower().replace("/", "_")


MARKER_COLUMNS = [column_for_header(h) for h in MARKER_HEADERS]

# Default clustering markers as x, y, z.
DEFAULT_MARKERS = ("ly6c", "cd11b", "sca1")

# Valid scatter range, both ends included.
GATE_LOW = 1
GATE_HIGH = 150000

# Volume tier cut points: tier 2 up to the first, tier 1 up to the second, else 0.
TIER_CUTS = (1000000, 1500000)

# Share of a cluster's stored size kept by the trim.
KEEP_FRACTION = 0.9

# Distance given to a cell that has no finite distance to any centroid.
MAX_DOUBLE = 1.7976931348623157e308

DEFAULT_MODEL_ID = "km3-default-2026w10"

MEASUREMENT_SCHEMA = T.StructType(
    [T.StructField("sample_id", T.StringType()),
     T.StructField("fsc_a", T.IntegerType()),
     T.StructField("ssc_a", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in MARKER_COLUMNS]
    + [T.StructField("source_file", T.StringType()),
       T.StructField("event_no", T.IntegerType()),
       T.StructField("acquired_at", T.TimestampType())]
)
MEASUREMENT_COLUMNS = [f.name for f in MEASUREMENT_SCHEMA.fields]

MODEL_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])
MODEL_DDL = "cluster_id int, n_points bigint, x double, y double, z double"
