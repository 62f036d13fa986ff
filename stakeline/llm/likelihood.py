"""Quality rules: hashed n-gram log-likelihood ratio of a trusted corpus against the raw corpus.

Texts are cut into runs of letters and digits and runs of other signs; single tokens and pairs are hashed into a
fixed number of buckets.  Two multinomials over the buckets, one of the trusted texts and one of all texts, give
every text the mean of ``log(trusted / raw)`` over its n-grams.  A text is kept if that mean reaches a fixed
threshold, so the verdict depends on the corpus and the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.llm import spans
from stakeline.llm.measures import base_measures

BUCKETS = 10_000
THRESHOLD = -0.25

_LETTERS = np.zeros(256, bool)
_LETTERS[128:] = True
_LETTERS[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SIGNS = ~_LETTERS & ~spans.SPACE


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text index of every token and every pair of neighbouring tokens."""
    data = _LOWER[data]
    starts, ends = [], []
    for kind in (_LETTERS, _SIGNS):
        s, e = spans.spans_where(kind[data], offsets)
        starts.append(s)
        ends.append(e)
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    hashes = spans.span_hashes(data, starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    pairs = np.flatnonzero(text[1:] == text[:-1])
    both = spans.mix(hashes[pairs] * np.uint64(31) + hashes[pairs + 1])
    return (np.concatenate((hashes, both)) % np.uint64(buckets)).astype(np.int64), np.concatenate((text, text[pairs]))


def ngram_ratio(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """``log(trusted / raw)`` of every bucket, counted over all texts and over all trusted ones.

    ``trusted`` holds the keys of the trusted corpus, of any number, so texts and keys meet in a shuffled join whatever
    their sizes; the keys are the hashed side and texts are not sorted.  Each task adds up its own counts and sends one
    row per bucket; the result holds ``buckets`` numbers whatever the input's size.  Counts are smoothed towards the
    raw distribution, so that without trusted texts every ratio is zero.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets)
        for batch in batches:
            for _, data, offsets in spans.slices(batch.column(0)):
                total += np.bincount(ngram_buckets(data, offsets, buckets)[0], minlength=buckets)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    def counted(rows: DataFrame, name: str) -> DataFrame:
        found = rows.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket long, n double")
        return found.select("bucket", *[(F.col("n") if x == name else F.lit(0.0)).alias(x) for x in ("raw", "good")])

    both = counted(docs, "raw").union(counted(docs.select(key, text).join(trusted.select(key).hint("shuffle_hash"), key, "left_semi"), "good"))
    counts = both.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas()
    raw, good = np.zeros(buckets), np.zeros(buckets)
    raw[counts.bucket], good[counts.bucket] = counts.raw, counts.good
    share = (raw + 1) / (raw.sum() + buckets)
    return np.log((good + 5 * buckets * share / 10) / (good.sum() + 5 * buckets / 10) / share)


def judge_texts(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", buckets: int = BUCKETS,
                threshold: float = THRESHOLD, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Counts, base rule and verdict of every text.

    Columns: key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, ratio.  A text fails
    the base rule with under ``min_words`` words or with more than ``max_repeat_percent`` of its words in repeated
    three-word windows.  ``trusted`` holds the keys of the texts that set the standard.  Every row gives one row,
    repeated keys too; null and empty texts have no words and fail; other columns are not read.
    """
    ratio = ngram_ratio(docs, trusted, key, text, buckets)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in spans.slices(batch.column(1)):
                found = base_measures(data, offsets)
                bucket, of = ngram_buckets(data, offsets, buckets)
                n = len(offsets) - 1
                mean = np.bincount(of, ratio[bucket], n) / np.maximum(np.bincount(of, minlength=n), 1)
                failed = (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > max_repeat_percent * found["n_words"])
                columns = [batch.column(0)[rows], *(pa.array(x, pa.int64()) for x in found.values())]
                columns += [pa.array(failed), pa.array(~failed & (mean >= threshold)), pa.array(mean)]
                yield pa.RecordBatch.from_arrays(columns, [key, *found, "base_failed", "kept", "ratio"])

    schema = (
        f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, ratio double"
    )
    return docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(judge, schema)
