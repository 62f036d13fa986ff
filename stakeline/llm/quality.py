"""Quality classifier: ridge regression on random Fourier features of text statistics, calibrated isotonically.

The cosine features approximate a Gaussian kernel over the standardised statistics of a text.  Every task sums the
normal equations of its own rows, so fitting uses all labelled rows and moves one small matrix per task.  The raw
scores are then mapped to probabilities by the best non-decreasing curve over rows that the regression has not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.llm import spans
from stakeline.llm.measures import STATISTICS, text_statistics

BINS = 4096


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; all parts have a fixed size."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, x: np.ndarray) -> np.ndarray:
        """Fourier features and a constant for rows of statistics."""
        z = np.cos(np.clip((x - self.centre) / self.spread, -8, 8) @ self.directions + self.phases)
        return np.column_stack((z * np.sqrt(2 / len(self.phases)), np.ones(len(x))))

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, -1, 2)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1, between 0 and 1."""
        return np.clip(np.interp(self.raw(x), *self.curve), 0, 1)


def statistics_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and text statistics (``measures.STATISTICS``) of every row; other columns are not read."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in spans.slices(batch.column(1)):
                found = text_statistics(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], *map(pa.array, found.T)], [key, *STATISTICS])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, " + ", ".join(f"{x} double" for x in STATISTICS)
    return docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(measure, schema)


def _matrix(batch: pa.RecordBatch, at: int) -> np.ndarray:
    return np.column_stack([batch.column(at + i).to_numpy(zero_copy_only=False) for i in range(len(STATISTICS))])


def _summed(rows: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum of ``partial`` over all batches: one array per task, added up by a few tasks before the last sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += partial(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sum"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py()).reshape(shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sum"])

    sums = rows.mapInArrow(add, "sum binary").repartition(8).mapInArrow(merge, "sum binary").collect()
    return sum((np.frombuffer(row["sum"]).reshape(shape) for row in sums), np.zeros(shape))


def rising_curve(centres: np.ndarray, ones: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression by pooling neighbours that fall: the pools' centres and their shares of label 1."""
    pools: list[list[float]] = []
    for x, y, n in zip(centres, ones, counts, strict=True):
        if n:
            pools.append([x * n, y, n])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    if not pools:
        return np.array([0.0]), np.array([0.5])
    x, y, n = np.array(pools).T
    return x / n, y / n


def fit_quality(labelled: DataFrame, calibrating: Column, features: int = 256, ridge: float = 1e-3, width: float = 3.0,
                seed: int = 11) -> QualityModel:
    """Fit the classifier on rows of statistics with an int ``label`` of 0 or 1; other labels are left out.

    Rows where ``calibrating`` holds fit the calibration curve, the others the regression.  ``width`` is the
    kernel's width in standard deviations.  Without labelled rows every score is 0.5.
    """
    labelled = labelled.where("label in (0, 1)").withColumn("calibrating", F.coalesce(calibrating, F.lit(False)))
    moments = labelled.agg(*[f(x).alias(f"{k}_{x}") for x in STATISTICS for k, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    centre = np.array([moments[f"m_{x}"] or 0.0 for x in STATISTICS])
    spread = np.array([moments[f"s_{x}"] or 1.0 for x in STATISTICS])
    random = np.random.default_rng(seed)
    directions = random.normal(0, 1 / width, (len(STATISTICS), features))
    phases = random.uniform(0, 2 * np.pi, features)
    model = QualityModel(centre, spread, directions, phases, np.zeros(features + 1), (np.zeros(1), np.zeros(1)))
    chosen = ["label", *STATISTICS]

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        z = model.features(_matrix(batch, 1))
        return np.column_stack((z.T @ z, z.T @ batch.column(0).to_numpy()))

    sums = _summed(labelled.where("not calibrating").select(chosen), equations, (features + 1, features + 2))
    weights = np.linalg.solve(sums[:, :-1] + ridge * (1 + sums[-1, -2]) * np.eye(features + 1), sums[:, -1])
    model = QualityModel(centre, spread, directions, phases, weights, (np.zeros(1), np.zeros(1)))

    def histogram(batch: pa.RecordBatch) -> np.ndarray:
        at = ((model.raw(_matrix(batch, 1)) + 1) / 3 * (BINS - 1)).round().astype(int)
        return np.stack([np.bincount(at, w, BINS) for w in (batch.column(0).to_numpy(), None)])

    ones, counts = _summed(labelled.where("calibrating").select(chosen), histogram, (2, BINS))
    curve = rising_curve(np.arange(BINS) / (BINS - 1) * 3 - 1, ones, counts)
    return QualityModel(centre, spread, directions, phases, weights, curve)


def score_quality(statistics: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """Key and ``score`` of every row of statistics."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch, 1)))], [key, "score"])

    return statistics.select(key, *STATISTICS).mapInArrow(score, f"`{key}` {statistics.schema[key].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""

    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).cast(pa.string())
            for rows, data, offsets in spans.slices(texts):
                good = model.score(text_statistics(data, offsets)) >= least
                yield batch.slice(rows.start, rows.stop - rows.start).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)
