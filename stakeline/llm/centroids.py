"""Centroid clustering with an equal-average, equal-variance nearest-centroid search in exact integers.

Centroids are kept in order of their component sums.  A vector's search starts beside its own sum and moves outward,
always to the side that is closer.  For vectors x and c of n components, with sums S and spreads
``V = sqrt(n * sum(x^2) - S^2)``, n times their squared distance is at least ``(S_x - S_c)^2 + (V_x - V_c)^2``.  The first
term ends the search once it exceeds the best distance, both terms together spare the full comparison of single
centroids, and only what passes is compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.sources.staging import staged

# Integer components beyond this could overflow a 64-bit squared distance.
LARGEST = 1 << 26
_BLOCK = 4096


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every integer vector, the smaller one of equals, and the squared distance."""
    n = vectors.shape[1]
    order = np.argsort(centroids.sum(1), kind="stable")
    ranked = centroids[order]

    def sums(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total, wide = x.sum(1), x.astype(float)
        return total, np.sqrt(np.maximum(n * (wide * wide).sum(1) - total.astype(float) ** 2, 0))

    (total, spread), (c_total, c_spread) = sums(vectors), sums(ranked)
    right = np.searchsorted(c_total, total)
    left = right - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    found = np.full(len(vectors), len(centroids))
    active = np.arange(len(vectors))
    bounds = np.concatenate(([-np.inf], c_total, [np.inf]))
    while len(active):
        below, above = total[active] - bounds[left[active] + 1], bounds[right[active] + 1] - total[active]
        down = below <= above
        gap = np.where(down, below, above)
        # Rounding of the square roots must never reject a centroid, so bounds are taken a little lower.
        limit = n * best[active].astype(float) * (1 + 1e-9) + 1
        open_ones = gap**2 <= limit
        open_ones &= np.isfinite(gap)
        active, down, gap, limit = active[open_ones], down[open_ones], gap[open_ones], limit[open_ones]
        at = np.where(down, left[active], right[active])
        left[active[down]] -= 1
        right[active[~down]] += 1
        spreads = np.abs(spread[active] - c_spread[at])
        slack = 1e-6 * (spread[active] + c_spread[at] + 1)
        near = gap**2 + np.maximum(spreads - slack, 0) ** 2 <= limit
        rows, at = active[near], at[near]
        difference = vectors[rows] - ranked[at]
        distance = np.einsum("ij,ij->i", difference, difference)
        number = order[at]
        better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
        best[rows[better]], found[rows[better]] = distance[better], number[better]
    return found, best


def _blocks(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for at in range(0, len(whole), _BLOCK):
            batch = whole.slice(at, _BLOCK)
            yield batch, batch.column(1).flatten().to_numpy().reshape(len(batch), n)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: floors of their vectors' means; those without vectors stay."""
    k, n = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, n), np.int64), np.zeros(k, np.int64)
        for _, block in _blocks(batches, n):
            cluster, _ = nearest(block, centroids)
            np.add.at(total, cluster, block)
            count += np.bincount(cluster, minlength=k)
        held = np.flatnonzero(count)
        sums = pa.ListArray.from_arrays(pa.array(np.arange(len(held) + 1) * n, pa.int32()), pa.array(total[held].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held]), sums], ["cluster", "n", "total"])

    # A task sends one row per cluster, and the result has k * n sums whatever the table's size.
    parts = vectors.mapInArrow(add_up, "cluster long, n long, total array<long>").select("cluster", "n", F.posexplode("total").alias("at", "x"))
    exact = parts.groupBy("cluster", "at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in exact.collect():
        moved[row["cluster"], row["at"]] = int(row["x"]) // row["n"]
    return moved


def cluster_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 64, clusters: int = 16,
                    rounds: int = 3, scale: int = 64, seed: str = "1") -> DataFrame:
    """Cluster, squared distance and inertia of every vector after ``rounds`` rounds, in integers ``floor(scale * x)``.

    The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<key>``.  Each round assigns all vectors and
    moves every centroid that has some to the floor of their mean.  Columns: key, ``cluster``, ``distance``,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all), ``centroid_sha256`` (of the final
    centroid's components, joined by commas).

    Null vectors, those of another length, with a null or non-finite component or with one beyond ``LARGEST`` after
    scaling give no row.  Rows with equal keys are clustered each.  With fewer vectors than ``clusters``, each is a first
    centroid, and equal centroids leave all but the first without vectors.  An empty table gives an empty one.
    """
    scaled = rows.select(F.col(key).alias("key"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"), F.col(vector).alias("raw"))
    whole = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) <= LARGEST))
    vectors = staged(scaled.where((F.size("raw") == components) & whole).select("key", F.col("v").cast("array<long>").alias("v")), "integer-vectors")
    ranked = vectors.withColumn("hash", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256))
    first = ranked.orderBy(F.col("hash").asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([x["v"] for x in first], np.int64).reshape(len(first), components)
    kind = rows.schema[key].dataType.simpleString()
    if not first:
        return rows.sparkSession.createDataFrame([], f"`{key}` {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in _blocks(batches, components):
            cluster, distance = nearest(block, centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["key", "cluster", "distance"])

    assigned = staged(vectors.mapInArrow(assign, f"key {kind}, cluster int, distance long"), "clustered-vectors")
    sums = {x["cluster"]: int(x["total"]) for x in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest() for x in centroids]
    of_cluster = F.array(*[F.lit(sums.get(i, 0)).cast("long") for i in range(len(centroids))])
    return assigned.select(
        F.col("key").alias(key), "cluster", "distance", of_cluster[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"), F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"),
    )
