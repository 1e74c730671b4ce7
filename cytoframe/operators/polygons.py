"""Gates drawn as polygons on two channels, nested in one another."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import ne, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoframe.functions.geometry import is_finite


@dataclass(frozen=True)
class PolygonGate:
    """A named polygon on channels `x` and `y`, corners in drawing order; it applies to members of `parent`, if given."""

    name: str
    parent: str | None
    x: str
    y: str
    corners: Sequence[tuple[float, float]]


def inside(x: Column, y: Column, corners: Sequence[tuple[float, float]]) -> Column:
    """Whether (x, y) lies in the polygon or on its edge.  Concave polygons are fine; where edges cross, areas count by turns.

    A point is inside if a line from it to the right meets an odd number of edges.
    """
    crossed, on_edge = [], []
    for (ax, ay), (bx, by) in zip(corners, [*corners[1:], corners[0]], strict=True):
        if (ay, ax) > (by, bx):  # the same edge always gives the same rounding
            ax, ay, bx, by = bx, by, ax, ay
        side = F.lit(bx - ax) * (y - F.lit(ay)) - F.lit(by - ay) * (x - F.lit(ax))
        crossed.append((y >= F.lit(ay)) & (y < F.lit(by)) & (side > 0))
        on_edge.append((side == 0) & x.between(min(ax, bx), max(ax, bx)) & y.between(ay, by))
    odd = reduce(ne, crossed)
    return odd | reduce(or_, on_edge)


def in_order(gates: Sequence[PolygonGate], columns: Sequence[str]) -> list[PolygonGate]:
    """Gates with parents before their children; gates that can't be applied are an error."""
    names = [g.name for g in gates]
    if len(set(names)) < len(names):
        raise ValueError(f"repeated gate names in {names}")
    for gate in gates:
        if gate.parent is not None and gate.parent not in names:
            raise ValueError(f"gate {gate.name!r} has an unknown parent {gate.parent!r}")
        unknown = [c for c in (gate.x, gate.y) if c not in columns]
        if unknown:
            raise ValueError(f"gate {gate.name!r} uses unknown columns {unknown}")
        if len(gate.corners) < 3:
            raise ValueError(f"gate {gate.name!r} has fewer than three corners")
    done, waiting = [], list(gates)
    while waiting:
        ready = [g for g in waiting if g.parent is None or g.parent in {d.name for d in done}]
        if not ready:
            raise ValueError(f"the parents of gates {[g.name for g in waiting]} form a circle")
        done += ready
        waiting = [g for g in waiting if g not in ready]
    return done


def apply_gates(events: DataFrame, gates: Sequence[PolygonGate], keep: Sequence[str]) -> DataFrame:
    """Columns `keep` of every event in at least one gate, and `gates`, the names of all gates it is in.

    An event whose value is null, NaN or infinite on a gate's channel is not in it.
    """
    inner: dict[str, Column] = {}
    for gate in in_order(gates, events.columns):
        x, y = F.col(gate.x).cast("double"), F.col(gate.y).cast("double")
        own = is_finite(x) & is_finite(y) & inside(x, y, [(float(a), float(b)) for a, b in gate.corners])
        inner[gate.name] = own if gate.parent is None else inner[gate.parent] & own
    roots = [inner[g.name] for g in gates if g.parent is None]
    names = F.filter(F.array(*[F.when(inner[g.name], F.lit(g.name)) for g in gates]).cast("array<string>"), lambda name: name.isNotNull())
    return events.where(reduce(or_, roots, F.lit(False))).select(*keep, names.alias("gates"))
