"""Hard negatives for training pairs, found with packed R-trees over integer inner products.

Vectors are dealt evenly over parts, and each part is packed into an R-tree by sort-tile-recurse: sorted into slabs by
label, each slab by the coordinate that varies most, and so on, then cut into full leaves.  A node's bounding box gives
every coordinate an interval, hence the inner product with a query a lower and an upper bound.  A search takes the box
with the highest upper bound first.  It skips boxes outside the wanted scores, and ends when no box reaches the k-th
best score; boxes that could tie with it are still read.

Queries travel to the parts, never to one place: a part's vectors and then its queries stream through one task, which
holds one tree at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeline.sources.staging import staged

# Integer components up to this give exact inner products in double precision for up to 8,192 components.
LARGEST = 1 << 20
_LEAF, _FAN = 256, 8


def _packed(keys: list[np.ndarray], rows: np.ndarray, leaves: int) -> np.ndarray:
    """``rows`` ordered by sort-tile-recurse over ``keys``, so that runs of equal length make compact leaves."""
    rows = rows[np.argsort(keys[0][rows], kind="stable")]
    if len(keys) == 1 or leaves <= 1:
        return rows
    slabs = int(np.ceil(leaves ** (1 / len(keys))))
    size = -(-leaves // slabs) * _LEAF
    return np.concatenate([_packed(keys[1:], rows[at : at + size], -(-leaves // slabs)) for at in range(0, len(rows), size)])


class RTree:
    """A packed R-tree over integer vectors with ids and labels."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        wide = np.argsort(-vectors.var(0), kind="stable")[:2]
        order = _packed([labels, *(vectors[:, i] for i in wide)], np.arange(len(ids)), -(-len(ids) // _LEAF))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        boxes = (self.vectors, self.vectors, self.labels, self.labels)
        levels, self.children, step, below = [], [], _LEAF, 0
        while not levels or len(levels[-1][2]) > 1:
            starts = np.arange(0, len(boxes[2]), step)
            self.children += [(below + a, below + min(a + step, len(boxes[2]))) for a in starts.tolist()]
            below += len(boxes[2]) if levels else 0
            boxes = tuple(f.reduceat(x, starts) for f, x in zip((np.minimum, np.maximum) * 2, boxes))
            levels.append(boxes)
            step = _FAN
        self.leaves = len(levels[0][2])
        self.low, self.high, self.first_label, self.last_label = (np.concatenate(x) for x in zip(*levels))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of each query with each node's box."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def search(self, query: np.ndarray, own: int, label: int, same: bool, k: int, low: float, high: float, least: np.ndarray, most: np.ndarray,
               scores: dict[int, np.ndarray]) -> list[tuple[float, int]]:
        """The first ``k`` of ``(-score, id)`` with a score in [low, high], of the query's label or of all others.

        ``least`` and ``most`` are the query's bounds; ``scores`` keeps its leaf scores from one search to the next.
        """
        found: list[tuple[float, int]] = []
        root = len(self.children) - 1
        queue = [(-most[root], root)]
        while queue:
            bound, node = heapq.heappop(queue)
            if len(found) == k and bound > found[-1][0]:
                break
            a, b = self.children[node]
            if node >= self.leaves:
                for child in range(a, b):
                    alike = self.first_label[child] <= label <= self.last_label[child]
                    only = self.first_label[child] == self.last_label[child] == label
                    beaten = len(found) == k and -most[child] > found[-1][0]
                    if (alike if same else not only) and most[child] >= low and least[child] <= high and not beaten:
                        heapq.heappush(queue, (-most[child], child))
                continue
            if node not in scores:
                scores[node] = self.vectors[a:b] @ query
            score = scores[node]
            fits = ((self.labels[a:b] == label) == same) & (score >= low) & (score <= high) & (self.ids[a:b] != own)
            if len(found) == k:
                fits &= score >= -found[-1][0]
            at = np.flatnonzero(fits)
            if len(at) > k:
                at = at[score[at] >= np.partition(score[at], -k)[-k]]
            found = heapq.nsmallest(k, found + list(zip((-score[at]).tolist(), self.ids[a:b][at].tolist())))
        return found


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), size)


def _best(vectors: DataFrame, queries: DataFrame, parts: int, same: bool, k: int, percents: tuple[int, int]) -> DataFrame:
    """``anchor, target, id, score``: each part's first ``k`` rows for every query and each of its target scores.

    ``queries`` has the columns of ``vectors`` and ``targets``, the scores of which ``percents`` bound the wanted ones;
    without targets every score fits.
    """
    indexed = vectors.withColumns({"part": F.pmod(F.xxhash64("id"), F.lit(parts)), "targets": F.lit(None).cast("array<long>"), "asks": F.lit(False)})
    asked = queries.withColumns({"part": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))), "asks": F.lit(True)})
    order = ["part", "size", "asks"]
    columns = [*order, "id", "label", "v", "targets"]
    stream = indexed.select(columns).union(asked.select(columns)).repartition("part").sortWithinPartitions(*order)

    def answers(tree: RTree, run: pa.RecordBatch, size: int) -> pa.RecordBatch:
        wanted = _matrix(run.column(5), size)
        least, most = tree.bounds(wanted)
        out = []
        for i, (own, label, targets) in enumerate(zip(*(run.column(x).to_pylist() for x in (3, 4, 6)))):
            scores: dict[int, np.ndarray] = {}
            for target in targets if targets is not None else [None]:
                low, high = (-np.inf, np.inf) if target is None else (-(-percents[0] * target // 100), percents[1] * target // 100)
                if low <= high:
                    found = tree.search(wanted[i], own, label, same, k, low, high, least[i], most[i], scores)
                    out += [(own, target, x, int(-score)) for score, x in found]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * 4)], ["anchor", "target", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, tree = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            part, size, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(size) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                run = batch.slice(a, b - a)
                if (part[a], size[a]) != place:
                    place, held, tree = (part[a], size[a]), [], None
                if not asks[a]:
                    held.append((run.column(3).to_numpy(), run.column(4).to_numpy(), _matrix(run.column(5), size[a])))
                elif held or tree:
                    tree = tree or RTree(*(np.concatenate(x) for x in zip(*held)))
                    held = []
                    yield answers(tree, run, size[a])

    return stream.mapInArrow(search, "anchor long, target long, id long, score long")


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
                   positives: int = 5, negatives: int = 5, percents: tuple[int, int] = (80, 100), part_rows: int = 4096) -> DataFrame:
    """For the rows that the condition ``anchors`` selects: their positives, and hard negatives of each.

    A score is the inner product in integers ``floor(scale * x)``; higher scores come first, then smaller keys.  An
    anchor's positives are its first rows of the same label.  A positive's negatives are the first rows of other labels
    that score between the two ``percents`` of the positive's score.  Columns: ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score``, ``negative_score``; a positive without negatives gives no row.

    Keys and labels are integers.  Rows with a null key or label, a null or empty vector, a null or non-finite component
    or one beyond ``LARGEST`` after scaling take no part.  A repeated key counts once, with its smallest label and
    vector.  Vectors of different lengths never meet.  Parts hold about ``part_rows`` vectors at any size of the table.
    """
    scaled = rows.where(anchors.isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("raw"), anchors.alias("anchor"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
    )
    whole = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) <= LARGEST))
    once = scaled.where(whole & (F.size("raw") > 0) & F.col("label").isNotNull() & F.col("id").isNotNull()).groupBy("id").agg(
        F.min(F.struct("label", "v")).alias("row"), F.max("anchor").alias("anchor")
    )
    found = staged(once.select("id", "row.*", F.size("row.v").alias("size"), "anchor"), "negative-vectors")
    vectors, asked = found.drop("anchor"), found.where("anchor").drop("anchor")
    parts = max(1, -(-found.count() // part_rows))

    def first(candidates: DataFrame, k: int, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
        return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = _best(vectors, asked.withColumn("targets", F.lit(None).cast("array<long>")), parts, True, positives, percents)
    pairs = staged(first(near, positives, "anchor").select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("target")), "positives")
    targets = pairs.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("target").alias("targets"))
    hard = first(_best(vectors, asked.join(targets, "id"), parts, False, negatives, percents), negatives, "anchor", "target")
    return pairs.join(hard, ["anchor", "target"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("target").alias("positive_score"), F.col("score").alias("negative_score"),
    )
