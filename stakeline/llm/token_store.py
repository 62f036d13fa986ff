"""Token ids on disk as directly addressable codes: any token can be read without decoding those before it.

An id is cut into chunks of eight bits.  The lowest chunks of all ids form the first level; a bitmap tells which ids
have a further chunk, and those chunks, without gaps, form the next level.  A directory counts the set bits before
each 64-bit word of a bitmap, so the place of an id's chunk one level up is one lookup and one bit count.

A store is a Parquet table of records.  Records follow each other by ``shard`` and ``first``; one holds whole documents
and about ``RECORD_TOKENS`` ids, or a single longer document:

- ``shard``: number of the sorted run that the record belongs to
- ``first``: ids of the shard before this record
- ``keys``, ``counts``: key and number of ids of each of its documents
- ``codes``: number of ids and of levels as 64-bit integers, then per level its length as a 64-bit integer, its chunks
  padded to eight bytes, its bitmap as 64-bit words, and the directory as 64-bit integers; all little-endian
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stakeline.llm import spans

RECORD_TOKENS = 1 << 16


def pack_ids(ids: np.ndarray) -> bytes:
    """Non-negative ids below 2**32 as directly addressable codes."""
    rest = ids.astype(np.uint64)
    levels = []
    while len(rest) or not levels:
        more = rest > 255
        chunks = np.zeros(-len(rest) % 8 + len(rest), np.uint8)
        chunks[: len(rest)] = rest & np.uint64(255)
        bits = np.packbits(more, bitorder="little")
        words = np.zeros(-(-len(rest) // 64), "<u8")
        words.view(np.uint8)[: len(bits)] = bits
        before = np.cumsum(np.bitwise_count(words), dtype="<i8") - np.bitwise_count(words)
        levels += [np.array([len(rest)], "<i8"), chunks, words, before]
        rest = rest[more] >> np.uint64(8)
    head = np.array([len(ids), len(levels) // 4], "<i8")
    return b"".join(x.tobytes() for x in (head, *levels))


class PackedIds:
    """Reads ids out of packed codes: ``packed[places]`` for an array of places, in any order."""

    def __init__(self, codes: bytes):
        self.length, levels = (int(x) for x in np.frombuffer(codes, "<i8", 2))
        self.levels = []
        at = 16
        for _ in range(levels):
            n = int(np.frombuffer(codes, "<i8", 1, at)[0])
            words, at = -(-n // 64), at + 8
            chunks = np.frombuffer(codes, np.uint8, n, at)
            at += n + -n % 8
            self.levels.append((chunks, np.frombuffer(codes, "<u8", words, at), np.frombuffer(codes, "<i8", words, at + 8 * words)))
            at += 16 * words

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        found = np.zeros(len(places), np.uint32)
        open_ones, shift = np.arange(len(places)), 0
        for chunks, words, before in self.levels:
            found[open_ones] |= chunks[places].astype(np.uint32) << np.uint32(shift)
            word, bit = words[places >> 6], (places & 63).astype(np.uint64)
            more = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            places = (before[places >> 6] + below)[more]
            open_ones, shift = open_ones[more], shift + 8
            if not len(places):
                break
        return found


_LETTER, _POINT = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b"abcdefghijklmnopqrstuvwxyz0123456789")] = _LETTER
_KIND[list(b".,;:!?()\"")] = _POINT
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words, cut where a plain letter or digit and a punctuation mark meet.

    Other signs are never cut off: an apostrophe belongs to what follows it, and accents may join with the sign before.
    """
    inside = np.append(~spans.SPACE[data], False)
    kind = np.append(_KIND[data], 0)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (kind[1:] * kind[:-1] == _LETTER * _POINT)
    begins[offsets] = inside[offsets]
    return np.flatnonzero(begins[:-1]), np.flatnonzero(inside[:-1] & (~inside[1:] | begins[1:])) + 1


class WordEncoder:
    """Encodes texts with a ``tokenizers`` model that drops white space and case and splits words at punctuation marks.

    Every distinct part of a word is encoded once; up to ``most`` are remembered from one batch to the next.
    """

    def __init__(self, model: str, most: int = 1 << 21):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.most = Tokenizer.from_str(model), most
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words; ``hashes`` are in ascending order."""
        found = [x.ids for x in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        begin = np.cumsum(sizes) - sizes + len(self.ids)
        self.ids = np.concatenate((self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))))
        at = np.searchsorted(self.known, hashes)
        self.known, self.begin, self.size = (np.insert(a, at, b) for a, b in ((self.known, hashes), (self.begin, begin), (self.size, sizes)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and the n + 1 offsets of each text's ids."""
        if b"<|" not in data.tobytes():  # special tokens keep their case
            data = _LOWER[data]
        starts, ends = word_parts(data, offsets)
        first = np.searchsorted(starts, offsets)
        hashes, chosen, which = np.unique(spans.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > self.most:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, 0)[place] != hashes if len(self.known) else np.ones(len(hashes), bool))
        if len(new):
            raw = data.tobytes()
            spans_of = zip(starts[chosen[new]].tolist(), ends[chosen[new]].tolist())
            self._learn(hashes[new], [raw[a:b].decode() for a, b in spans_of])
        at = np.searchsorted(self.known, hashes)[which]
        counts = self.size[at]
        bounds = np.concatenate(([0], np.cumsum(counts)))
        return self.ids[np.repeat(self.begin[at] - bounds[:-1], counts) + np.arange(bounds[-1])], bounds[first]


@lru_cache(maxsize=2)
def encoder_of(model: str) -> WordEncoder:
    """The encoder of a serialized model, built once per process."""
    return WordEncoder(model)


def encode_ids(docs: DataFrame, model: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (little-endian unsigned 32-bit integers) of every row, with ``end_id`` after each text.

    Null and empty texts hold the end id alone.  Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            for rows, data, offsets in spans.slices(batch.column(1)):
                ids, bounds = encoder.encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                ends = (bounds + np.arange(len(bounds))) * 4
                found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], found.cast(pa.binary())], ["key", "ids"])

    return docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(encode, f"key {docs.schema[key].dataType.simpleString()}, ids binary")


def store_texts(docs: DataFrame, model: str, end_id: int, path: str, key: str = "doc_id", text: str = "text",
                record_tokens: int = RECORD_TOKENS) -> None:
    """Write the ids of all texts (see ``encode_ids``) to a store, in ascending order of keys.

    Rows without a key come first, and rows with equal keys follow each other by a hash of their texts.  Texts are put
    in order before they are encoded, because a sort reads its rows twice.  Sorted runs are written in parallel, so an
    interrupted task is repeated by itself.
    """
    order = [F.col(key), F.xxhash64(text)]
    encoded = encode_ids(docs.select(key, text).repartitionByRange(*order).sortWithinPartitions(*order), model, end_id, key, text)

    kind = encoded.schema["key"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, keys, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def record() -> pa.RecordBatch:
            of_record = pa.concat_arrays(keys)
            counts = [len(x) // 4 for x in held]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (of_record, pa.array(counts, pa.int64()))]
            codes = pack_ids(np.frombuffer(b"".join(held), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([first], pa.int64()), *lists, pa.array([codes], pa.binary())],
                ["shard", "first", "keys", "counts", "codes"],
            )

        for batch in batches:
            for i, ids in enumerate(batch.column(1)):
                keys.append(batch.column(0).slice(i, 1))
                held.append(ids.as_py())
                size += len(held[-1]) // 4
                if size >= record_tokens:
                    yield record()
                    first, keys, held, size = first + size, [], [], 0
        if held:
            yield record()

    packed = encoded.mapInArrow(pack, f"shard int, first long, keys array<{kind}>, counts array<long>, codes binary")
    packed.write.option("compression", "zstd").parquet(path)


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a store with ``start``, the number of ids in the store before each."""
    records = spark.read.parquet(path)
    # One row per shard, so the sums are few whatever the store's size.
    sizes = records.groupBy("shard").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return records.join(F.broadcast(offsets), "shard").withColumn("start", F.col("before") + F.col("first"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document of a store.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    records = _records(spark, path).select("start", "keys", "counts", "codes")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                start, counts = batch.column(0)[i].as_py(), batch.column(2)[i].values.to_numpy()
                packed = PackedIds(batch.column(3)[i].as_py())
                whole, ends = packed[np.arange(len(packed))].astype("<u4").tobytes(), np.cumsum(counts)
                ids = [whole[4 * a : 4 * b] for a, b in zip((ends - counts).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[i].values, pa.array(start + ends - counts), pa.array(counts), pa.array(ids, pa.binary())],
                    ["key", "start", "n_tokens", "ids"],
                )

    kind = records.schema["keys"].dataType.elementType.simpleString()
    return records.mapInArrow(read, f"key {kind}, start long, n_tokens long, ids binary")


def read_tokens(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """``key, place, id`` for every ``key, place`` of ``wanted``: single ids, read without decoding their documents.

    Places count from 0; places outside the document and unknown keys give no row, repeated rows one.
    """
    records = spark.read.parquet(path)
    documents = records.select("shard", "first", F.posexplode(F.arrays_zip("keys", "counts")).alias("i", "document"), "counts").select(
        "shard", "first", F.col("document.keys").alias("key"), F.col("document.counts").alias("size"),
        F.aggregate(F.slice("counts", 1, F.col("i")), F.lit(0).cast("long"), lambda x, y: x + y).alias("begin"),
    )
    asked = documents.join(wanted.select("key", F.col("place").cast("long").alias("place")), "key").where("place >= 0 and place < size")
    # A record's set of places is no longer than the record.
    places = asked.groupBy("shard", "first").agg(F.collect_set(F.struct("key", "place", (F.col("begin") + F.col("place")).alias("at"))).alias("asked"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                key, place, at = batch.column(0)[i].values.flatten()
                ids = PackedIds(batch.column(1)[i].as_py())[at.to_numpy()]
                yield pa.RecordBatch.from_arrays([key, place, pa.array(ids, pa.int64())], ["key", "place", "id"])

    kind = records.schema["keys"].dataType.elementType.simpleString()
    return records.join(places, ["shard", "first"]).select("asked", "codes").mapInArrow(read, f"key {kind}, place long, id long")
