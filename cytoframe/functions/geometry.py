"""Distances to centroids and the nearest-centroid choice.

Centroids of a model are few (k rows collected on the Spark driver), so they
are written into the plan as literals: the choice is one whole-stage-codegen
expression per point and needs no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytoframe.schema import MAX_DOUBLE


def distance(x: Column, y: Column, z: Column, cx: float, cy: float, cz: float) -> Column:
    """Unscaled Euclidean distance sqrt(dx*dx + dy*dy + dz*dz)."""
    dx = x - F.lit(float(cx))
    dy = y - F.lit(float(cy))
    dz = z - F.lit(float(cz))
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def nearest_of(distances: Sequence[tuple]) -> Column:
    """Struct (distance, rank, cluster_id, n_points) of the least of (cluster_id, n_points, distance) candidates.

    Ids and sizes are literals or columns.  The least distance wins and ties
    go to the lowest cluster_id.  Spark
    orders NaN above every number, so a NaN distance never wins; a null
    distance (a centroid that no longer exists) is no candidate.  When no
    distance is finite the fallback candidate (largest double, cluster -1,
    size 0) wins, and its rank field keeps it behind a real centroid at that
    same distance.  The choice is one `least` over structs: a single
    expression inside whole-stage codegen that later projections read
    without recomputing it.
    """
    def value(v, kind):
        return v.cast(kind) if isinstance(v, Column) else F.lit(int(v)).cast(kind)

    ordered = sorted(distances, key=lambda c: c[0]) if all(not isinstance(c[0], Column) for c in distances) \
        else list(distances)
    candidates = [
        F.when(d.isNotNull(), F.struct(d.alias("distance"), F.lit(0).alias("rank"),
                                       value(cid, "int").alias("cluster_id"),
                                       value(n, "bigint").alias("n_points")))
        for cid, n, d in ordered
    ]
    fallback = F.struct(
        F.lit(MAX_DOUBLE).alias("distance"),
        F.lit(1).alias("rank"),
        F.lit(-1).alias("cluster_id"),
        F.lit(0).cast("bigint").alias("n_points"),
    )
    if not candidates:
        return fallback
    return F.least(*candidates, fallback)


def _double(value: float) -> str:
    """A double as SQL text that reads back to the same value."""
    return f"double('{float(value)!r}')"


def nearest_centroid(x: str, y: str, z: str, centroids: Sequence) -> Column:
    """The struct of `nearest_of` for columns x, y, z and (cluster_id, n_points, cx, cy, cz) tuples.

    The expression is given to Spark as one text.  Building it column by column
    takes longer than a k-means round over a million points.
    """
    choices = []
    for cid, n, *centre in centroids:
        steps = [f"(`{name}` - {_double(at)})" for name, at in zip((x, y, z), centre, strict=True)]
        choices.append(f"named_struct('distance', sqrt({' + '.join(f'{d} * {d}' for d in steps)}), 'rank', 0, "
                       f"'cluster_id', {int(cid)}, 'n_points', {int(n)}L)")
    fallback = f"named_struct('distance', {_double(MAX_DOUBLE)}, 'rank', 1, 'cluster_id', -1, 'n_points', 0L)"
    known = " AND ".join(f"`{name}` IS NOT NULL" for name in (x, y, z))
    return F.expr(f"CASE WHEN {known} THEN least({', '.join([*choices, fallback])}) ELSE {fallback} END" if choices else fallback)


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
