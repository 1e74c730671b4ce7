"""Gaussian mixtures fitted by expectation and maximisation.

Points stay on the executors.  A round splits every point among the components
and adds up, task by task, the weight, the sum and the products that each
component got; only these sums reach the Spark driver, ten numbers a component.
Sums are taken around the mixture's last mean, so that covariances don't suffer
from large coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RIDGE = 1e-6  # added to each variance, so that no component collapses to a point
UPPER = np.triu_indices(3)


@dataclass
class Mixture:
    """Weights (k), means (k, 3) and covariances (k, 3, 3)."""

    weight: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray


def start_at(points: DataFrame, means: np.ndarray) -> Mixture | None:
    """Equal weights around the given means, each with the covariance of all points; None without points."""
    spread = points.agg(*[F.covar_pop("xyz"[i], "xyz"[j]) for i, j in zip(*UPPER, strict=True)]).first()
    if spread[0] is None:
        return None
    k = len(means)
    return Mixture(np.full(k, 1 / k), np.array(means, float), np.repeat(_symmetric(np.array([spread], float)), k, axis=0))


def _symmetric(upper: np.ndarray) -> np.ndarray:
    out = np.zeros((len(upper), 3, 3))
    out[:, UPPER[0], UPPER[1]] = out[:, UPPER[1], UPPER[0]] = upper
    return out + RIDGE * np.eye(3)


def log_densities(points: np.ndarray, mixture: Mixture) -> np.ndarray:
    """log(weight * normal density) of every point under every component."""
    k, center = len(mixture.weight), mixture.weight @ mixture.mean
    whiten = np.linalg.inv(np.linalg.cholesky(mixture.covariance))
    apart = (points - center) @ whiten.reshape(3 * k, 3).T - np.einsum("kij,kj->ki", whiten, mixture.mean - center).ravel()
    np.square(apart, out=apart)
    with np.errstate(divide="ignore"):
        scale = np.log(mixture.weight) + np.log(whiten[:, range(3), range(3)]).sum(axis=1) - 1.5 * np.log(2 * np.pi)
    return scale - 0.5 * (apart[:, 0::3] + apart[:, 1::3] + apart[:, 2::3])


def shares(logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's shares in the components, which add up to 1 however far it lies, and its log density."""
    most = logs.max(axis=1, keepdims=True)
    part = np.exp(logs - most)
    total = part.sum(axis=1, keepdims=True)
    return part / total, (most + np.log(total))[:, 0]


def _sums(points: DataFrame, mixture: Mixture) -> np.ndarray:
    """Per component: weight, three sums and six products around the mixture's mean; the points' log density and number come last."""
    k, center = len(mixture.weight), mixture.weight @ mixture.mean

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(10 * k + 2)
        for batch in batches:
            xyz = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            part, density = shares(log_densities(xyz, mixture))
            apart = xyz - center
            terms = np.concatenate([np.ones((len(xyz), 1)), apart, apart[:, UPPER[0]] * apart[:, UPPER[1]]], axis=1)
            total += np.append(part.T @ terms, [density.sum(), len(xyz)])
        yield pa.RecordBatch.from_pydict({"i": pa.array(np.arange(len(total)), pa.int32()), "total": pa.array(total)})

    rows = points.select("x", "y", "z").mapInArrow(add, "i int, total double").groupBy("i").agg(F.sum("total").alias("total")).collect()
    return np.array([r["total"] for r in sorted(rows)])


def next_mixture(points: DataFrame, mixture: Mixture) -> Mixture:
    """The mixture after one round.  A component that lies too far from every point to get a share keeps its place with weight 0."""
    sums = _sums(points, mixture)
    own = sums[:-2].reshape(-1, 10)
    weight = own[:, 0]
    some = weight > 0
    mean, covariance = mixture.mean.copy(), mixture.covariance.copy()
    moved = own[some, 1:4] / weight[some, None]
    mean[some] = mixture.weight @ mixture.mean + moved
    covariance[some] = _symmetric(own[some, 4:] / weight[some, None] - moved[:, UPPER[0]] * moved[:, UPPER[1]])
    return Mixture(weight / sums[-1], mean, covariance)


def fit(points: DataFrame, means: np.ndarray, rounds: int) -> tuple[Mixture | None, float]:
    """The mixture after `rounds` rounds from the given means and the points' mean log density under it.

    The caller persists `points` (x, y, z, all finite).
    """
    if rounds < 1:
        raise ValueError("the number of rounds must be at least 1")
    mixture = start_at(points, means)
    if mixture is None:
        return None, 0.0
    for _ in range(rounds):
        mixture = next_mixture(points, mixture)
    sums = _sums(points, mixture)
    return mixture, float(sums[-2] / sums[-1])
