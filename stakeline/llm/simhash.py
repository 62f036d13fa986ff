"""SimHash near-duplicate detection with a pigeonring filter.

A fingerprint is cut into one segment more than the number of bits that may differ.  If two fingerprints differ in at
most ``d`` bits, then somewhere on the ring of segments a chain starts whose first ``l`` segments differ in at most
``l - 1`` bits, for every ``l``.  So both agree in one segment and in all but one bit of the next: they share one of
64 keys that hold those bits.  Only fingerprints under a common key are compared, first over three segments of the
chain and then in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.llm.components import connected_components
from stakeline.sources.staging import staged

BITS = 64
_BLOCK = 4096


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of a text's word shingles; a bit is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[min(shingle, len(words)) - 1 :] - 1
    first = np.concatenate(([0], ends))[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first.tolist(), last.tolist(), strict=True)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """Key and 64-bit ``fingerprint`` (as a signed long) of every row; null and empty texts give zero."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py() or "", shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], [key, "fingerprint"])

    return docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(
        hashed, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint long"
    )


def chain_masks(distance: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits of each key, and the bits of the three segments where its chain begins."""
    edges = np.linspace(0, BITS, distance + 2).round().astype(int)
    segments = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    keys, chains = [], []
    for i, segment in enumerate(segments):
        following, third = segments[(i + 1) % len(segments)], segments[(i + 2) % len(segments)]
        for bit in range(BITS):
            if following >> bit & 1:
                keys.append((segment | following) & ~(1 << bit))
                chains.append(segment | following | third)
    return np.array(keys, np.uint64), np.array(chains, np.uint64)


def _spanning(prints: np.ndarray, chain: np.uint64, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all connected fingerprints of one key; each found member is compared with those still apart."""
    left = prints
    while len(left) > 1:
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            member = reached.pop()
            differing = left ^ member[0]
            near = np.bitwise_count(differing & chain) <= 2
            near[near] = np.bitwise_count(differing[near]) <= distance
            if len(member) > 1:
                reached.append(member[1:])
            if near.any():
                found, left = left[near], left[~near]
                yield np.broadcast_to(member[0], len(found)), found
                reached.append(found)


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints, enough to join all that are connected over ``distance`` bits.

    Keys are spread over tasks and read in order.  A task holds the distinct fingerprints of one key at a time, eight
    bytes each; exact copies were merged before.
    """
    masks, chains = chain_masks(distance)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), _BLOCK):
                part = values[at : at + _BLOCK]
                kinds = np.repeat(np.arange(len(masks), dtype=np.int8), len(part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kinds), pa.array((part & masks[:, None]).ravel().view(np.int64)), pa.array(np.tile(part, len(masks)).view(np.int64))],
                    ["kind", "bits", "fingerprint"],
                )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.zeros(0, np.int8), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in batches:
            kind, bits, values = (
                np.concatenate((old, batch.column(i).to_numpy().view(old.dtype))) for i, old in enumerate(kept)
            )
            cuts = np.flatnonzero((kind[1:] != kind[:-1]) | (bits[1:] != bits[:-1])) + 1
            cut = cuts[-1] if len(cuts) else 0
            yield from joined(kind[:cut], cuts[:-1], values[:cut])
            kept = kind[cut:], bits[cut:], values[cut:]
        yield from joined(kept[0], np.zeros(0, np.int64), kept[2])

    def joined(kind: np.ndarray, cuts: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        bounds = np.concatenate(([0], cuts, [len(values)]))
        found = []
        for at in np.flatnonzero(np.diff(bounds) > 1):
            low, high = bounds[at], bounds[at + 1]
            found.extend(_spanning(values[low:high], chains[kind[low]], distance))
        if found:
            columns = [pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return (
        prints.select("fingerprint").mapInArrow(keyed, "kind byte, bits long, fingerprint long")
        .repartition("kind", "bits").sortWithinPartitions("kind", "bits")
        .mapInArrow(linked, "a long, b long")
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Key, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows link if their fingerprints differ in at most ``distance`` bits; the component is the smallest key reachable
    over links.  Null and empty texts have fingerprint zero and link like any other.  Rows with equal keys each keep
    their own fingerprint.  Columns other than key and text are not read.
    """
    prints = staged(fingerprints(docs, key, text, shingle), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min(key).alias("least")), "fingerprint-classes")
    found = connected_components(links(classes, distance)).withColumnRenamed("node", "fingerprint")
    classes = classes.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = classes.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
