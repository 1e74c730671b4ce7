"""Small measurement and sheet tables built inside tests."""

import datetime

from cytoframe.schema import MARKER_COLUMNS, MEASUREMENT_SCHEMA

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)


def cells(spark, rows, source_file="inst/20260301/f.csv"):
    """rows: (sample_id, fsc_a, ssc_a, x, y, z) with x=ly6c, y=cd11b, z=sca1; other markers 9.0."""
    out = []
    for i, (sample, fsc, ssc, x, y, z) in enumerate(rows):
        markers = {m: 9.0 for m in MARKER_COLUMNS}
        markers.update(ly6c=None if x is None else float(x), cd11b=None if y is None else float(y),
                       sca1=None if z is None else float(z))
        out.append((sample, fsc, ssc, *[markers[m] for m in MARKER_COLUMNS], source_file, i + 1,
                    T0 + datetime.timedelta(minutes=i)))
    return spark.createDataFrame(out, MEASUREMENT_SCHEMA)


def sheet(spark, rows):
    """rows: (sample_id, researchers); the six other sheet columns are empty."""
    return spark.createDataFrame(
        [(s, "", "", "", "", "", "", r) for s, r in rows],
        "sample_id string, study string, tissue string, strain string, age_weeks string, run_date string, "
        "notes string, researchers string")


def points(spark, xyz):
    return spark.createDataFrame([tuple(float(v) for v in p) for p in xyz], "x double, y double, z double")
