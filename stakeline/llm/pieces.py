"""SentencePiece encoding and decoding: an Aho-Corasick automaton over the pieces drives a one-pass Viterbi search.

The automaton reads a text byte by byte.  At each position its output links list every piece that ends there, and
each piece relaxes the best score of the position.  All distinct words of a batch advance together, one byte per
step, so a step is a handful of array operations.  A word, with the spaces before it, never needs its neighbours,
because no piece holds a space after another sign; vocabularies that break this rule are searched over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.llm import spans

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_LOWEST = -1e6


class PieceCodec:
    """Encoder and decoder of one vocabulary, given as ``(piece bytes, score, is a single byte)`` by id.

    Scores that are merge ranks are turned into Zipf log-probabilities, which sum sensibly over a text.  Every byte
    can be coded by its own piece at a cost that only uncovered text pays, so each text decodes to itself.
    """

    def __init__(self, vocabulary: list[tuple[bytes, float, bool]]):
        self.pieces = [piece for piece, _, _ in vocabulary]
        self.lengths = np.array([len(x) for x in self.pieces], np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))
        self.bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.byte_ids = np.zeros(256, np.int32)
        for i, (piece, _, single) in enumerate(vocabulary):
            if single:
                self.byte_ids[piece[0]] = i
        usable = {piece: i for i, (piece, _, single) in enumerate(vocabulary) if piece and not single}
        self.scores = np.array([score for _, score, _ in vocabulary])
        if self.scores.min(initial=0) < -1000:
            self.scores = -np.log(2 - np.maximum(self.scores, _LOWEST))
        self.byte_score = 4 * self.scores.min(initial=-1) - 1
        self.by_word = not any(b" " in piece.lstrip(b" ") for piece in usable)
        self._build(usable)

    def _build(self, usable: dict[bytes, int]) -> None:
        children: list[dict[int, int]] = [{}]
        ends: list[int] = [-1]
        for piece, i in usable.items():
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = i
        self.goto = np.zeros((len(children), 256), np.int32)
        self.piece_at = np.array(ends, np.int32)
        self.output = np.zeros(len(children), np.int32)
        fail = [0] * len(children)
        queue = [0]
        for node in queue:
            if node:
                self.goto[node] = self.goto[fail[node]]
                suffix = fail[node]
                self.output[node] = suffix if ends[suffix] >= 0 else self.output[suffix]
            for byte, child in children[node].items():
                fail[child] = int(self.goto[node][byte]) if node else 0
                self.goto[node][byte] = child
                queue.append(child)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, end to end, and the n + 1 offsets of each text's ids."""
        n = len(offsets) - 1
        full = np.diff(offsets) > 0
        spaced = np.insert(data, offsets[:-1][full], 32)
        offsets = offsets + np.concatenate(([0], np.cumsum(full)))
        cut = np.zeros(len(spaced), bool)
        cut[offsets[:-1][full]] = True
        if self.by_word:
            cut[1:] |= (spaced[1:] == 32) & (spaced[:-1] != 32)
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(spaced))[: len(starts)]
        keys = spans.span_hashes(spaced, starts, ends)
        _, chosen, which = np.unique(keys, return_index=True, return_inverse=True)
        ids, bounds = self._best(spaced, starts[chosen], ends[chosen])
        counts = np.diff(bounds)[which]
        of_word = np.concatenate(([0], np.cumsum(counts)))
        found = ids[np.repeat(bounds[:-1][which] - of_word[:-1], counts) + np.arange(of_word[-1])]
        return found, of_word[np.searchsorted(starts, offsets)] if n else np.zeros(1, np.int64)

    def _best(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(starts - ends, kind="stable")
        begin, length = starts[order], (ends - starts)[order]
        room = np.concatenate(([0], np.cumsum(length + 1)))
        base = room[:-1]
        best, back, count = np.zeros(room[-1]), np.zeros(room[-1], np.int32), np.zeros(room[-1], np.int32)
        state = np.zeros(len(begin), np.int32)
        active = len(begin)
        for step in range(1, int(length.max(initial=0)) + 1):
            while active and length[active - 1] < step:
                active = int(np.searchsorted(-length, -step, "right"))
            byte = data[begin[:active] + step - 1]
            state = self.goto[state[:active], byte]
            here = base[:active] + step
            top, piece, size = best[here - 1] + self.byte_score, self.byte_ids[byte], count[here - 1] + 1
            node = np.where(self.piece_at[state] >= 0, state, self.output[state])
            at = np.flatnonzero(node)
            while len(at):
                ending = self.piece_at[node[at]]
                since = here[at] - self.lengths[ending]
                total = best[since] + self.scores[ending]
                better = total > top[at]
                to = at[better]
                top[to], piece[to], size[to] = total[better], ending[better], count[since[better]] + 1
                node[at] = self.output[node[at]]
                at = at[node[at] > 0]
            best[here], back[here], count[here] = top, piece, size
        totals = count[base + length]
        bounds = np.concatenate(([0], np.cumsum(totals)))
        ids = np.zeros(bounds[-1], np.int32)
        position, slot = length.copy(), bounds[1:] - 1
        at = np.flatnonzero(position)
        while len(at):
            piece = back[base[at] + position[at]]
            ids[slot[at]] = piece
            slot[at] -= 1
            position[at] -= self.lengths[piece]
            at = at[position[at] > 0]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        counts = totals[place]
        out = np.concatenate(([0], np.cumsum(counts)))
        return ids[np.repeat(bounds[:-1][place] - out[:-1], counts) + np.arange(out[-1])], out

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts' bytes, end to end, and their n + 1 offsets; drops the space that encoding puts first."""
        counts = self.lengths[ids]
        at = np.concatenate(([0], np.cumsum(counts)))
        data = self.bytes[np.repeat(self.starts[ids] - at[:-1], counts) + np.arange(at[-1])]
        offsets = at[bounds]
        first = offsets[:-1][np.diff(offsets) > 0]
        return np.delete(data, first), offsets - np.concatenate(([0], np.cumsum(np.diff(offsets) > 0)))


def read_vocabulary(model: bytes) -> list[tuple[bytes, float, bool]]:
    """The pieces of a serialized SentencePiece model; control and unknown pieces are empty."""
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = []
    for i in range(reader.get_piece_size()):
        piece = reader.id_to_piece(i)
        if reader.is_byte(i):
            found.append((bytes([int(piece[3:5], 16)]), 0.0, True))
        elif reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i):
            found.append((b"", 0.0, False))
        else:
            found.append((piece.replace(SPACE_MARK, " ").encode(), reader.get_score(i), False))
    if sum(single for _, _, single in found) < 256:
        raise ValueError("the model needs a piece for every byte, or texts could not be restored")
    return found


@lru_cache(maxsize=2)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of a serialized model, built once per process."""
    return PieceCodec(read_vocabulary(model))


def encode_pieces(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``ids`` (array of piece ids), ``n_pieces`` and ``restored`` of every row.

    ``restored`` tells whether decoding the ids gave exactly the text's bytes.  Null and empty texts have no ids.  Rows
    with equal keys are encoded each; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            for rows, data, offsets in spans.slices(batch.column(1)):
                ids, bounds = codec.encode(data, offsets)
                again, at = codec.decode(ids, bounds)
                whole = len(again) == len(data) and np.array_equal(at, offsets)
                differing = spans.per_text(again != data, offsets) if whole else np.ones(len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                     pa.array(np.diff(bounds)), pa.array(differing == 0)],
                    [key, "ids", "n_pieces", "restored"],
                )

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>, n_pieces long, restored boolean"
    return docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: bytes, key: str = "doc_id") -> DataFrame:
    """Key and ``text`` of every row of ``ids``; a null list gives an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = part.column(1).fill_null([])
                bounds = ids.offsets.to_numpy().astype(np.int64)
                data, offsets = codec.decode(ids.flatten().to_numpy(), bounds - bounds[0])
                texts = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes()))
                yield pa.RecordBatch.from_arrays([part.column(0), texts.cast(pa.string())], [key, "text"])

    return encoded.select(key, "ids").mapInArrow(decode, f"`{key}` {encoded.schema[key].dataType.simpleString()}, text string")
