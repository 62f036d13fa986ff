"""Near-duplicate vectors by lattice hashing.

In each table a vector is projected to eight random directions and decoded to the closest point of the E8 lattice, the
densest packing in eight dimensions.  It is stored under its own lattice cell and looked up under that cell and the
neighbouring cells closest to it.  What meets there is compared by a 64-bit sign sketch, and pairs that pass are
verified by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.llm.components import connected_components
from stakeline.sources.staging import staged

_STEPS = np.array(
    [[s * (k == i) + t * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    + [signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0]
)
_SKETCH_BITS = 20


def closest_point(x: np.ndarray) -> np.ndarray:
    """The closest point of the E8 lattice to each row of eight coordinates."""

    def even(y: np.ndarray) -> np.ndarray:
        rounded = np.round(y)
        odd = np.flatnonzero(rounded.sum(1) % 2)
        worst = np.abs(y[odd] - rounded[odd]).argmax(1)
        rounded[odd, worst] += np.where(y[odd, worst] >= rounded[odd, worst], 1, -1)
        return rounded

    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def cells(vectors: np.ndarray, table: int, scale: float, probes: int) -> np.ndarray:
    """Cell numbers of unit vectors in one table: the own cell first, then the ``probes`` neighbours closest to it."""
    random = np.random.default_rng((table, vectors.shape[1]))
    points = vectors @ random.normal(0, scale, (vectors.shape[1], 8)) + random.uniform(0, 1, 8)
    own = closest_point(points)
    away = -2 * (points - own) @ _STEPS.T
    nearest = np.argpartition(away, probes - 1, axis=1)[:, :probes]
    found = np.concatenate((own[:, None], own[:, None] + _STEPS[nearest]), axis=1)
    codes = random.integers(1, 1 << 62, 8) * 2 + 1
    return ((2 * found).astype(np.int64) * codes).sum(2)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1)


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98,
                 tables: int = 6, scale: float = 1.5, probes: int = 32) -> DataFrame:
    """Key, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows link if their labels are equal and not null and their cosine is at least ``cosine``.  ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest key reachable over links, and ``kept`` marks the row
    with that key.  Vectors that are null, empty or zero or hold a null or non-finite number link with nothing.
    Equal vectors of a label are merged first and counted, never paired.  More tables, more probes and a smaller
    scale find more links; the defaults miss about one in ten thousand of those right at 0.98.
    """
    broken = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (
        rows.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"))
        .where(F.col("label").isNotNull() & ~broken & F.exists("v", lambda x: x != 0))
    )
    copies = staged(
        usable.groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("n"))
        .select("id", "label", "n", "v", F.size("v").alias("size")), "vectors"
    )
    members = usable.groupBy("label", "v", "id").agg(F.count("*").alias("_")).join(
        copies.select("label", "v", F.col("id").alias("class")), ["label", "v"]
    ).select("id", "class")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = whole.column(3).to_numpy()
            for size in np.unique(sizes):
                of_size = whole.filter(pa.array(sizes == size))
                for at in range(0, len(of_size), 1024):
                    batch = of_size.slice(at, 1024)
                    vectors = _matrix(batch.column(2))
                    vectors /= np.abs(vectors).max(1, keepdims=True)
                    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                    signs = vectors @ np.random.default_rng(int(size)).normal(size=(size, 64)) > 0
                    sketch = np.packbits(signs, axis=1).view(np.int64).ravel()
                    for table in range(tables):
                        found = cells(vectors, table, scale, probes)
                        repeat = np.repeat(np.arange(len(batch)), found.shape[1])
                        own = np.zeros(found.shape, bool)
                        own[:, 0] = True
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(repeat)), batch.column(1).take(pa.array(repeat)), pa.array(sketch[repeat]),
                             pa.array(found.ravel() + table), pa.array(own.ravel())],
                            ["id", "label", "sketch", "cell", "own"],
                        )

    kind = {x: copies.schema[x].dataType.simpleString() for x in ("id", "label")}
    probed = copies.select("id", "label", "v", "size").mapInArrow(
        hashed, f"id {kind['id']}, label {kind['label']}, sketch long, cell long, own boolean"
    )
    homes = probed.where("own").select("label", "cell", F.col("id").alias("b"), F.col("sketch").alias("other"))
    near = F.bit_count(F.col("sketch").bitwiseXOR(F.col("other"))) <= _SKETCH_BITS
    pairs = (
        probed.join(homes, ["label", "cell"]).where((F.col("id") != F.col("b")) & near)
        .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()
    )

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 4096):
                batch = whole.slice(at, 4096)
                sizes = batch.column(4).to_numpy()
                for size in np.unique(sizes):
                    part = batch.filter(pa.array(sizes == size))
                    a, b = (_matrix(part.column(i)) for i in (2, 3))
                    a, b = (x / np.abs(x).max(1, keepdims=True) for x in (a, b))
                    cosines = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))
                    yield part.select([0, 1]).filter(pa.array(cosines >= cosine))

    one, two = (copies.select(F.col("id").alias(x), F.col("v").alias(f"v{x}"), F.col("size").alias(f"size{x}")) for x in "ab")
    links = staged(
        pairs.join(one, "a").join(two, "b").where("sizea = sizeb").select("a", "b", "va", "vb", "sizea")
        .mapInArrow(verified, f"a {kind['id']}, b {kind['id']}"), "vector-links"
    )
    both = links.union(links.select("b", "a"))
    counts = both.join(copies.select(F.col("id").alias("b"), "n"), "b").groupBy("a").agg(F.sum("n").alias("others"))
    classes = (
        copies.select(F.col("id").alias("class"), "n")
        .join(counts.withColumnRenamed("a", "class"), "class", "left")
        .join(connected_components(links).withColumnRenamed("node", "class"), "class", "left")
        .select("class", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "class").alias("component"))
    )
    found = members.join(classes, "class").groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return rows.select(F.col(key).alias("id")).join(found, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(False)).alias("kept"),
    )
