"""Repeated passages across documents by sparse suffix arrays.

Of all suffixes of the corpus only those are kept that start at a minimiser: the smallest hash of ``seed_words`` words
among all that start within a passage of the least reported length.  Two copies of a passage select the same places, so
each copy keeps a suffix that starts inside it.  Suffixes are sorted; neighbours from different documents are compared
and their match is extended word by word to the right and to the left.  Matches that overlap in a document are joined.
Suffixes of a very frequent seed are spread over all tasks, where equal surroundings are counted instead of sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stakeline.llm import spans
from stakeline.sources.staging import staged

CODE = np.dtype("<u2")  # a word beside a seed; 0 is beyond the text
SALTS = 64  # tasks that share the suffixes of a frequent seed


def minimisers(hashes: np.ndarray, first: np.ndarray, seed_words: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of the selected suffixes of a batch, and the hash of their first ``seed_words`` words.

    ``first`` holds the position of each text's first word.  Every run of ``least_words`` words within a text holds a
    selected start whose seed lies inside the run.
    """
    window = least_words - seed_words + 1
    n = len(hashes) - least_words + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    seeds = np.zeros(len(hashes) - seed_words + 1, np.uint64)
    for at in range(seed_words):
        seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(seeds)]
    seeds = spans.mix(seeds)
    text = np.searchsorted(first, np.arange(len(hashes)), "right")
    starts = np.flatnonzero(text[:n] == text[least_words - 1 :])
    best = np.empty(n, np.int64)
    for at in range(0, n, 1 << 16):
        view = np.lib.stride_tricks.sliding_window_view(seeds[at : at + (1 << 16) + window - 1], window)[: n - at]
        best[at : at + len(view)] = view.argmin(1) + np.arange(at, at + len(view))
    chosen = np.unique(best[starts])
    # A text that repeats itself selects the same seed again and again.  Within such a run all surroundings are equal but
    # for those near its ends, so one in half a window is enough there.
    new = np.ones(len(chosen), bool)
    new[1:] = (seeds[chosen[1:]] != seeds[chosen[:-1]]) | (np.diff(chosen) >= window // 2)
    run = np.cumsum(new) - 1
    begin, end = chosen[new][run], chosen[np.roll(new, -1)][run]
    step = (chosen - begin) // (window // 2)
    chosen = chosen[(chosen - begin <= window) | (end - chosen <= window) | (np.diff(step, prepend=0) != 0)]
    return chosen, seeds[chosen]


def _around(codes: np.ndarray, first: np.ndarray, at: np.ndarray, seed_words: int, width: int) -> np.ndarray:
    """Codes of the ``width`` words before each seed, nearest first, and of those after it; 0 beyond the text."""
    text = np.searchsorted(first, at, "right")
    low, high = first[text - 1], first[text]
    steps = np.arange(width)
    before, after = at[:, None] - 1 - steps, at[:, None] + seed_words + steps
    left = np.where(before >= low[:, None], codes[np.maximum(before, 0)], 0)
    right = np.where(after < high[:, None], codes[np.minimum(after, len(codes) - 1)], 0)
    return np.concatenate((right, left), axis=1).astype(CODE)


def _fixed_bytes(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1] * values.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())])


def _matching(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading codes are equal and inside both texts."""
    same = (a == b) & (a != 0)
    return np.where(same.all(1), same.shape[1], same.argmin(1))


def crowded_matches(suffixes: DataFrame, seed_words: int, width: int) -> DataFrame:
    """``id, start, end`` of the matches among ``suffixes``, found by grouping, so that no task holds a whole seed.

    A match of the least length has ``width - 1`` words around its seed, and so half of them on one side.  Only
    surroundings that share such a half with another document are then looked up at every split of left and right.
    """
    document = F.xxhash64("id")
    around = staged(suffixes.groupBy("seed", "around").agg(F.min(document).alias("least"), F.max(document).alias("most")), "surroundings")

    def in_several(rows: DataFrame) -> DataFrame:
        """The rows whose ``before`` and ``after`` words around the seed occur in another document too."""
        size = CODE.itemsize
        right = F.substring("around", F.lit(1), F.col("after") * size)
        left = F.substring("around", F.lit(width * size + 1), F.col("before") * size)
        beyond = F.lit(bytearray(size))
        rows = rows.where(~F.endswith(right, beyond) & ~F.endswith(left, beyond)).withColumn("key", F.xxhash64("seed", "before", right, left))
        keys = rows.groupBy("key").agg(F.min("least").alias("least"), F.max("most").alias("most")).where("least < most")
        return rows.join(keys.select("key"), "key", "left_semi")

    def split(rows: DataFrame, before: Column, words: int) -> DataFrame:
        return rows.withColumn("before", F.explode(before)).withColumn("after", F.lit(words) - F.col("before"))

    half = (width - 1) // 2
    halves = in_several(split(around, F.array(F.lit(0), F.lit(half)), half))
    near = staged(halves.select(around.columns).distinct(), "shared-surroundings")
    reach = in_several(split(near, F.sequence(F.lit(0), F.lit(width - 1)), width - 1)).groupBy("seed", "around").agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    return suffixes.join(reach, ["seed", "around"]).select(
        "id", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + seed_words + F.col("after")).alias("end")
    )


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50, seed_words: int = 20,
                      crowded: int = 50_000) -> DataFrame:
    """``key, start_word, end_word, n_words`` of every passage that another document holds too.

    Passages have at least ``least_words`` words; words are runs without ASCII white space and compared exactly as they
    are.  ``end_word`` is exclusive.  Each copy is reported, in every document.  Documents without such a passage, and
    null and empty texts, give no rows; rows with equal keys count as one document; other columns are not read.
    A task holds the suffixes of one seed at a time; those of a seed with over ``crowded`` suffixes are spread over all
    tasks, with the same result.
    A boundary can include a further word by a chance of 1 in 65,535, because the words around a seed are held as
    16-bit codes.
    """
    width = least_words - seed_words + 1
    kind = docs.schema[key].dataType.simpleString()

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in spans.slices(batch.column(1)):
                starts, ends, first = spans.words(data, offsets)
                hashes = spans.span_hashes(data, starts, ends)
                at, seeds = minimisers(hashes, first, seed_words, least_words)
                if len(at):
                    of = np.searchsorted(first, at, "right") - 1
                    around = _around((hashes % np.uint64(65_535) + np.uint64(1)).astype(CODE), first, at, seed_words, width)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seeds.view(np.int64)), _fixed_bytes(around), batch.column(0)[rows].take(pa.array(of)), pa.array((at - first[of]).astype(np.int32))],
                        ["seed", "around", "id", "at"],
                    )

    def compare(seed: np.ndarray, around: np.ndarray, ids: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Extents to the left and right of each suffix against its neighbours from other documents, if long enough."""
        seed, around, ids = seed[order], around[order], ids[order]
        n = len(seed)
        cut = np.flatnonzero((seed[1:] != seed[:-1]) | (ids[1:] != ids[:-1])) + 1
        bounds = np.concatenate(([0], cut, [n]))
        run = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        reach = np.full((n, 2), -1)
        for other in (bounds[run] - 1, bounds[run + 1]):
            here = np.flatnonzero((other >= 0) & (other < n))
            here = here[seed[other[here]] == seed[here]]
            there = other[here]
            right = _matching(around[here, :width], around[there, :width])
            left = _matching(around[here, width:], around[there, width:])
            long = left + right + seed_words >= least_words
            reach[here[long]] = np.maximum(reach[here[long]], np.column_stack((left, right))[long])
        out = np.empty_like(reach)
        out[order] = reach
        return out

    def covered(seed: np.ndarray, around: np.ndarray, ids: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Widen extents by matches with documents that are no neighbours in either order.

        That takes three suffixes or more under one seed, one of them not matched to its full width.  There every
        stretch of ``least_words`` words around the seed is looked up among those of the other documents.
        """
        group = np.cumsum(np.concatenate(([0], seed[1:] != seed[:-1])))
        partial = np.bincount(group, reach.sum(1) < 2 * width) > 0
        rows = np.flatnonzero((partial & (np.bincount(group) > 2))[group])
        if not len(rows):
            return reach
        powers = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, width, dtype=np.uint64)
        right, left = (
            np.concatenate((np.zeros((len(rows), 1), np.uint64), np.cumsum(part[:, : width - 1] * powers, axis=1, dtype=np.uint64)), axis=1)
            for part in (around[rows, :width], around[rows, width:])
        )
        reach = reach.copy()
        of = ids[rows]
        for before in range(width):
            after = width - 1 - before
            inside = np.ones(len(rows), bool)
            if before:
                inside &= around[rows, width + before - 1] != 0
            if after:
                inside &= around[rows, after - 1] != 0
            here = np.flatnonzero(inside)
            keys = spans.mix(seed[rows[here]].view(np.uint64) + spans.mix(left[here, before] + np.uint64(1)) * np.uint64(3) + right[here, after])
            order = np.lexsort((of[here], keys))
            bounds = np.flatnonzero(np.concatenate(([True], keys[order[1:]] != keys[order[:-1]], [True]))) if len(here) else np.zeros(1, int)
            several = of[here[order[bounds[:-1]]]] != of[here[order[bounds[1:] - 1]]]
            found = rows[here[order[np.repeat(several, np.diff(bounds))]]]
            reach[found] = np.maximum(reach[found], (before, after))
        return reach

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            whole = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
            seed = whole.column(0).to_numpy()
            cut = int(np.searchsorted(seed, seed[-1]))
            yield from matched(whole.slice(0, cut))
            kept = whole.slice(cut)
        if kept is not None:
            yield from matched(kept)

    def matched(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(rows) < 2:
            return
        seed = rows.column(0).to_numpy()
        shared = (seed == np.roll(seed, 1)) | (seed == np.roll(seed, -1))
        rows = rows.filter(pa.array(shared)).combine_chunks()
        if not len(rows):
            return
        seed, place = rows.column(0).to_numpy(), rows.column(3).to_numpy()
        around = np.frombuffer(b"".join(rows.column(1).to_pylist()), CODE).reshape(len(rows), 2 * width)
        keys = rows.column(2).combine_chunks()
        ids = keys.dictionary_encode().indices.fill_null(-1).to_numpy()
        backwards = np.lexsort((ids, *(around[:, width + i] for i in range(7, -1, -1)), seed))
        reach = np.maximum(*(compare(seed, around, ids, x) for x in (np.arange(len(rows)), backwards)))
        reach = covered(seed, around, ids, reach)
        found = np.flatnonzero(reach[:, 0] >= 0)
        if len(found):
            start, end = place[found] - reach[found, 0], place[found] + seed_words + reach[found, 1]
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(found)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["id", "start", "end"])

    # Selecting suffixes again costs less than storing them, which would take more room than the texts.
    chosen = docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(suffixes, f"seed long, around binary, id {kind}, at int")
    # The few frequent seeds are repeated once per salt, so that the suffixes of one seed are told apart in many tasks.
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt")
    frequent = staged(chosen.groupBy("seed").count().where(F.col("count") > crowded).select("seed"), "frequent-seeds").select("seed", salts)
    salted = chosen.withColumn("salt", F.pmod(F.xxhash64("id", "at"), F.lit(SALTS)))
    found = (
        salted.join(frequent, ["seed", "salt"], "left_anti").select(chosen.columns)
        .repartition("seed").sortWithinPartitions("seed", "around", "id")
        .mapInArrow(matches, f"id {kind}, start int, end int")
        .union(crowded_matches(staged(salted.join(frequent, ["seed", "salt"], "left_semi").select(chosen.columns), "frequent-suffixes"), seed_words, width)).distinct()
    )
    earlier = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    joined = found.withColumn("new", (F.col("start") > F.coalesce(reached, F.lit(-1))).cast("int")).withColumn("passage", F.sum("new").over(earlier))
    return (
        joined.groupBy("id", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"))
        .select(F.col("id").alias(key), "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"))
    )
