"""Self-organising maps: a grid of nodes drawn over the points, neighbours pulling each other along.

A round sends each point to its nearest node and adds up the points of every
node, task by task.  The pull between nodes depends on the grid alone, so the
new nodes follow from these sums on the Spark driver: one row of sums a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = 4096


def start_nodes(points: DataFrame, n_nodes: int, seed: int) -> np.ndarray | None:
    """Nodes drawn uniformly between the points' bounds, reproducibly from `seed`; None without points."""
    bounds = points.agg(*[f(c) for c in points.columns for f in (F.min, F.max)]).first()
    if bounds[0] is None:
        return None
    low, high = np.array(bounds, float).reshape(-1, 2).T
    draws = [[int(hashlib.md5(f"{seed}:{i}:{j}".encode()).hexdigest()[:8], 16) / 2 ** 32 for j in range(len(low))]
             for i in range(1, n_nodes + 1)]
    return low + np.array(draws) * (high - low)


def nearest_nodes(points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Place of each point's nearest node; ties go to the first."""
    center = nodes.mean(axis=0)
    around = nodes - center
    size = np.square(around).sum(axis=1)
    return np.concatenate([(size - 2 * ((points[at:at + BATCH] - center) @ around.T)).argmin(axis=1) for at in range(0, len(points), BATCH)])


def node_sums(points: DataFrame, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of points and sum of their coordinates for every node."""
    names, width = points.columns, nodes.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(nodes), width + 1))
        for batch in batches:
            values = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            own = nearest_nodes(values, nodes)
            total[:, 0] += np.bincount(own, minlength=len(nodes))
            for j in range(width):
                total[:, j + 1] += np.bincount(own, values[:, j], len(nodes))
        some = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some, 0].astype(np.int64)), *map(pa.array, total[some, 1:].T)],
                                         ["node", "n", *names])

    rows = (points.mapInArrow(add, ", ".join(["node int, n bigint", *(f"{c} double" for c in names)]))
            .groupBy("node").agg(F.sum("n"), *[F.sum(c) for c in names]).collect())
    count, sums = np.zeros(len(nodes), np.int64), np.zeros(nodes.shape)
    for node, n, *values in rows:
        count[node], sums[node] = n, values
    return count, sums


def fit(points: DataFrame, side: int = 10, rounds: int = 10, seed: int = 42, reach: float = 5.0) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of a `side` by `side` grid, row by row, and the number of points nearest to each.

    In round t a node is the mean of all points, weighted by a bell curve of width
    `reach` / t over the grid distance between it and the point's node.  Without points
    there are no nodes.  The caller persists `points` (all columns finite doubles).
    """
    nodes = start_nodes(points, side * side, seed)
    if nodes is None:
        return np.zeros((0, len(points.columns))), np.zeros(0, np.int64)
    place = np.stack(np.divmod(np.arange(side * side), side), axis=1)
    apart = np.square(place[:, None] - place).sum(axis=2)
    for turn in range(1, rounds + 1):
        count, sums = node_sums(points, nodes)
        pull = np.exp(-apart / (2 * (reach / turn) ** 2))
        nodes = (pull @ sums) / (pull @ count)[:, None]
    return nodes, node_sums(points, nodes)[0]


def merge_nodes(nodes: np.ndarray, groups: int) -> list[int]:
    """The group of each node after the two groups with the smallest mean distance merge, until `groups` are left.

    Groups are numbered from 1 in the order of their first nodes.  Among equal distances the first pair merges.
    """
    apart = np.sqrt(np.square(nodes[:, None] - nodes).sum(axis=2))
    apart[np.tril_indices(len(nodes))] = np.inf
    members = {i: [i] for i in range(len(nodes))}
    while len(members) > groups:
        a, b = np.unravel_index(apart.argmin(), apart.shape)
        one, other = (np.minimum(apart[i], apart[:, i]) for i in (a, b))
        mean = (len(members[a]) * one + len(members[b]) * other) / (len(members[a]) + len(members[b]))
        apart[a, a + 1:], apart[:a, a] = mean[a + 1:], mean[:a]
        apart[b], apart[:, b] = np.inf, np.inf
        members[a] += members.pop(b)
    number = {node: i for i, (_, group) in enumerate(sorted(members.items()), 1) for node in group}
    return [number[i] for i in range(len(nodes))]
