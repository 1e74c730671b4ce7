"""Choosing three markers by name as point coordinates x, y, z."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoframe.functions.geometry import is_finite
from cytoframe.schema import DEFAULT_MARKERS, MARKER_COLUMNS


def resolve_markers(markers: Sequence[str] | None, known: Sequence[str] = MARKER_COLUMNS,
                    default: Sequence[str] = DEFAULT_MARKERS) -> tuple[str, str, str]:
    """Validate a marker triple.

    Names are case-sensitive and untrimmed.  A list that is not three long
    falls back to the default with a warning; an unknown or repeated name
    raises ValueError.
    """
    if markers is None:
        return tuple(default)
    if isinstance(markers, str):
        markers = markers.split(",")
    markers = list(markers)
    if len(markers) != 3:
        warnings.warn(f"expected three markers, got {len(markers)}; using {','.join(default)}")
        return tuple(default)
    unknown = [m for m in markers if m not in known]
    if unknown:
        raise ValueError(f"unknown marker(s): {unknown}; known: {list(known)}")
    if len(set(markers)) != 3:
        raise ValueError(f"repeated marker in {markers}")
    return tuple(markers)


def select_markers(cells: DataFrame, markers: Sequence[str] | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Project cells onto x, y, z = the three markers in the caller's order.

    Columns in `keep` pass through in front.  Values are kept as stored.
    """
    mx, my, mz = resolve_markers(markers)
    return cells.select(*keep, F.col(mx).alias("x"), F.col(my).alias("y"), F.col(mz).alias("z"))


def non_null_points(points: DataFrame) -> DataFrame:
    """Points whose three coordinates are non-null (NaN and infinities kept)."""
    return points.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())


def finite_points(points: DataFrame) -> DataFrame:
    """Points whose three coordinates are all finite."""
    return points.where(is_finite(F.col("x")) & is_finite(F.col("y")) & is_finite(F.col("z")))
