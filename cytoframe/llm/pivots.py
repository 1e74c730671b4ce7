"""Near copies among vectors, found through the reference points they lie next to.

A few vectors that lie well apart serve as pivots.  Each vector is described by
its nearest pivots, and every pivot has a list of the vectors near it.  Two
vectors are compared if they share enough pivots, in the list of the first one
that they share, so each pair is counted once.  Equal vectors count as one with
a weight, and a long list is compared in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.llm.components import connect
from cytoframe.session import run_folder

PIVOTS = 512
SAMPLE = 4096  # vectors among which pivots are chosen
APART = 0.9  # no two pivots have a higher cosine
NEAREST, SHARED = 4, 2
TILE = 8192  # vectors of one list in one side of a tile
STRIPE = 256
FOUND = "node long, root long, links long"


def choose_pivots(sample: list[list[float]], pivots: int = PIVOTS) -> np.ndarray:
    """Unit vectors of the sample, in its order, that lie apart; shorter ones end in zeros."""
    out = np.zeros((0, max(map(len, sample), default=0)))
    for vector in sample:
        unit = np.zeros(out.shape[1])
        unit[:len(vector)] = np.array(vector) / np.abs(vector).max()
        unit /= np.linalg.norm(unit)
        if len(out) < pivots and (out @ unit < APART).all():
            out = np.vstack([out, unit])
    return out


def nearest(pivots: np.ndarray, count: int) -> Column:
    """The numbers of the `count` pivots nearest to each vector, ascending."""
    count = min(count, len(pivots))

    @F.arrow_udf("array<smallint>")
    def run(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in vectors:
            at = np.diff(column.offsets.to_numpy())
            own = np.arange(at.sum()) - np.repeat(np.cumsum(at) - at, at)
            inside = own < pivots.shape[1]
            dense = np.zeros((len(at), pivots.shape[1]))
            dense[np.repeat(np.arange(len(at)), at)[inside], own[inside]] = column.flatten().to_numpy()[inside]
            order = np.sort(np.argsort(-(dense @ pivots.T), axis=1, kind="stable")[:, :count], axis=1)
            ends = np.arange(len(at) + 1, dtype=np.int32) * count
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(order.ravel().astype(np.int16)))

    return run(F.col("vector"))


def _candidates(a: np.ndarray, b: np.ndarray, pivot: int, shared: int) -> np.ndarray:
    """Which pairs share enough pivots, `pivot` being the first of them."""
    count = np.ones((len(a), len(b)), np.int8)
    for x in a.T[:, :, None]:
        for y in b.T:
            same = (x == y) & (x != pivot)
            count += same
            count[same & (x < pivot)] = -100
    return count >= shared


def compare_tile(key: tuple, table: pa.Table, similarity: float, shared: int) -> pa.Table:
    """For each vector of a tile with a partner: the weight of its partners, and one vector of its group here."""
    pivot, left, right = (k.as_py() for k in key[-3:])
    number, weight, part = (table.column(c).to_numpy() for c in ("number", "weight", "part"))
    vectors = np.array(table.column("vector").to_pylist(), np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of very large and small values finite
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.array(table.column("near").to_pylist(), np.int16)
    rows, columns = np.flatnonzero(part == left), np.flatnonzero(part == right)
    links, group = np.zeros(len(number), np.int64), np.arange(len(number))
    for start in range(0, len(rows), STRIPE):
        own = rows[start:start + STRIPE]
        hit = _candidates(near[own], near[columns], pivot, shared) & (vectors[own] @ vectors[columns].T >= similarity)
        if left == right:
            hit[np.arange(len(own)), np.arange(start, start + len(own))] = False
        else:
            links[columns] += weight[own] @ hit
        links[own] += hit @ weight[columns]
        for i in np.flatnonzero(hit.any(axis=1)):
            joined = np.append(group[columns[hit[i]]], group[own[i]])
            if joined.min() != joined.max():
                group[np.isin(group, joined)] = joined.min()
    found = np.flatnonzero(links)
    return pa.table({"node": number[found], "root": number[group[found]], "links": links[found]})


def link_near_copies(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     similarity: float = 0.98, pivots: int = PIVOTS, tile: int = TILE) -> DataFrame:
    """One row per input row: id, n_links, component_id and kept.

    Vectors with equal labels whose cosine is at least `similarity` are linked;
    nearly all such pairs are found, and none below.  component_id is the smallest id
    reachable by links, and kept tells whether it is the row's own.  A row is linked
    with nothing if its label or vector is null, or the vector is empty, zero or has
    null or non-finite parts; vectors of unlike lengths are never linked.  Null ids
    count as larger than all others.  Other columns are not returned.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "near-vectors")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Two 64-bit codes name a labelled vector.
    coded = rows.where(usable).withColumns({"k1": F.xxhash64("label", "vector"), "k2": F.xxhash64(F.lit(1), "vector", "label")})
    (coded.groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("weight"), F.min("id").alias("least"), F.first("label").alias("label"), F.first("vector").alias("vector"))
     .withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    points = choose_pivots([r.vector for r in distinct.orderBy("k1", "k2").select("vector").limit(SAMPLE).collect()], pivots)
    nearby, shared = min(NEAREST, len(points)), min(SHARED, len(points))

    # The first shared pivot has SHARED - 1 others behind it, so the last ones need no list.
    of_list = ["label", "size", "pivot"]
    entries = (distinct.select("number", "weight", "label", "vector", F.size("vector").alias("size"), nearest(points, nearby).alias("near"))
               .withColumn("pivot", F.explode(F.slice("near", 1, max(1, nearby - shared + 1)))))
    lists = entries.groupBy(of_list).agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("parts", F.ceil(F.col("n") / tile))
    tiles = (entries.join(lists, of_list).withColumn("part", F.pmod("number", "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"left": F.least("part", "other"), "right": F.greatest("part", "other")}))
    found = tiles.groupBy(*of_list, "left", "right").applyInArrow(lambda key, table: compare_tile(key, table, similarity, shared), FOUND)
    found.write.parquet(f"{folder}/found")
    found = spark.read.schema(FOUND).parquet(f"{folder}/found")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = distinct.join(links, distinct.number == links.node, "left").drop("node")
    named = connect(found, "node", "root").withColumnRenamed("label", "component")
    groups = groups.join(named, groups.number == named.node, "left").withColumn("component", F.coalesce("component", "number"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = groups.join(least, "component").select("k1", "k2", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    linked = coded.select("id", "k1", "k2").join(groups, ["k1", "k2"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_copies_of_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of every embedding."""
    return link_near_copies(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
