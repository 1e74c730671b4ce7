"""Gating strategies: nested polygons that name the populations of a cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.operators.dedupe import EVENT_KEY, dedupe_events
from cytoframe.operators.polygons import PolygonGate, apply_gates
from cytoframe.sources import tables

MYELOID_STRATEGY = (
    PolygonGate("cells", None, "fsc_a", "ssc_a", ((20000, 1000), (140000, 1000), (140000, 60000), (100000, 120000), (30000, 90000))),
    PolygonGate("myeloid", "cells", "cd11b", "cd45", ((4, 5), (12, 5), (12, 12), (4, 12))),
    PolygonGate("neutrophils", "myeloid", "ly6g", "ly6c", ((4, -2), (12, -2), (12, 8), (7, 6))),
    PolygonGate("monocytes", "myeloid", "ly6g", "ly6c", ((-4, 5), (2, 5), (3, 7), (6, 8), (6, 13), (-4, 13))),
)


def polygon_gates(spark: SparkSession, root: str, gates: Sequence[PolygonGate] = MYELOID_STRATEGY) -> DataFrame:
    """One row for every recorded event and gate that it is in.

    Only the events inside a gate without parent are shuffled, to drop the copies of re-delivered files.
    """
    gated = dedupe_events(apply_gates(tables.measurements(spark, root), gates, [*EVENT_KEY, "sample_id"]))
    return gated.select(*EVENT_KEY, "sample_id", F.explode("gates").alias("gate"))


# The same gates by geometry in another form: the angles at which a point sees the corners add up to a full turn if it is inside.
def _inside_sql(gate: PolygonGate) -> str:
    edges = list(zip(gate.corners, [*gate.corners[1:], gate.corners[0]], strict=True))
    cross = [f"(({a} - {gate.x}) * ({d} - {gate.y}) - ({b} - {gate.y}) * ({c} - {gate.x}))" for (a, b), (c, d) in edges]
    dot = [f"(({a} - {gate.x}) * ({c} - {gate.x}) + ({b} - {gate.y}) * ({d} - {gate.y}))" for (a, b), (c, d) in edges]
    turn = " + ".join(f"atan2({s}, {t})" for s, t in zip(cross, dot, strict=True))
    on_edge = " OR ".join(f"({s} = 0 AND {t} <= 0)" for s, t in zip(cross, dot, strict=True))
    return f"isfinite({gate.x}) AND isfinite({gate.y}) AND ({on_edge} OR abs({turn}) > 3)"


POLYGON_GATES_SQL = f"""
WITH events AS (SELECT DISTINCT ON (source_file, event_no) * REPLACE (fsc_a::DOUBLE AS fsc_a, ssc_a::DOUBLE AS ssc_a) FROM measurements),
cells AS (SELECT * FROM events WHERE {_inside_sql(MYELOID_STRATEGY[0])}),
myeloid AS (SELECT * FROM cells WHERE {_inside_sql(MYELOID_STRATEGY[1])})
SELECT source_file, event_no, sample_id, 'cells' AS gate FROM cells UNION ALL
SELECT source_file, event_no, sample_id, 'myeloid' FROM myeloid UNION ALL
SELECT source_file, event_no, sample_id, 'neutrophils' FROM myeloid WHERE {_inside_sql(MYELOID_STRATEGY[2])} UNION ALL
SELECT source_file, event_no, sample_id, 'monocytes' FROM myeloid WHERE {_inside_sql(MYELOID_STRATEGY[3])}
"""
