"""Pack tokenized examples into training sequences by vector bin packing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.llm.wordbpe import rank_encoding


class Limits(NamedTuple):
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of an example, at ``offset`` of a sequence."""

    example: int
    start: int
    length: int
    sequence: int
    offset: int


class VectorPacker:
    """Places examples into sequences under all limits at once.

    Every example asks for tokens, one segment and loss-bearing tokens. The next
    one placed is the one whose demand has the largest dot product with the
    room that is left, each measured as a share of its limit. When none fits
    whole, the best one is cut to the room. A sequence that stays short is cut
    back to a power of two, a length that needs no padding, and the rest
    returns to the pool; so ``finish`` leaves nothing over.
    """

    def __init__(self, limits: Limits):
        if min(limits) < 1:
            raise ValueError("every limit must be at least 1")
        self._limits = np.array(limits, np.float64)
        self._names = np.zeros(0, np.int64)
        self._starts = np.zeros(0, np.int64)
        self._tokens = np.zeros(0, np.int64)
        self._silent = np.zeros(0, np.int64)  # leading tokens without loss
        self._next = 0

    def add(self, names: np.ndarray, tokens: np.ndarray, silent: np.ndarray) -> None:
        """Examples to place; the first ``silent`` tokens of each bear no loss."""
        self._names = np.concatenate((self._names, names))
        self._starts = np.concatenate((self._starts, np.zeros(len(names), np.int64)))
        self._tokens = np.concatenate((self._tokens, tokens))
        self._silent = np.concatenate((self._silent, silent))

    def pack(self, keep: int = 0) -> Iterator[Piece]:
        """Fill sequences until at most ``keep`` tokens wait; those join the next examples."""
        waiting = int(self._tokens.sum())
        while waiting > keep:
            pieces = self._fill()
            waiting -= sum(p.length for p in pieces)
            yield from pieces
        left = self._tokens > 0
        self._names, self._starts = self._names[left], self._starts[left]
        self._tokens, self._silent = self._tokens[left], self._silent[left]

    def finish(self) -> Iterator[Piece]:
        return self.pack()

    def waiting(self) -> np.ndarray:
        """Names of the examples that are not wholly placed."""
        return self._names

    def _fill(self) -> list[Piece]:
        room, placed = self._limits.copy(), []
        while room[0] and room[1]:
            silent = np.maximum(self._silent - self._starts, 0)
            loss = np.maximum(self._tokens - silent, 0)
            weight = room / self._limits**2
            score = self._tokens * weight[0] + weight[1] + loss * weight[2]
            fits = (self._tokens <= room[0]) & (loss <= room[2]) & (self._tokens > 0)
            if fits.any():
                k = int(np.where(fits, score, -1.0).argmax())
                length = int(self._tokens[k])
            else:
                k = int(np.where(self._tokens > 0, score, -1.0).argmax())
                length = int(min(self._tokens[k], room[0], silent[k] + room[2]))
            if not length:
                break
            placed.append((k, length))
            room -= (length, 1, max(length - int(silent[k]), 0))
            self._take(k, length)
        return self._close(placed)

    def _take(self, k: int, length: int) -> None:
        self._starts[k] += length
        self._tokens[k] -= length

    def _close(self, placed: list[tuple[int, int]]) -> list[Piece]:
        total = sum(length for _, length in placed)
        size = total if total == self._limits[0] else 1 << (total.bit_length() - 1)
        pieces, offset = [], 0
        for k, length in placed:  # an example is in a sequence once at most
            start = int(self._starts[k]) - length
            kept = min(length, size - offset)
            if kept < length:
                self._take(k, kept - length)
            if kept:
                pieces.append(Piece(int(self._names[k]), start, kept, self._next, offset))
                offset += kept
        self._next += 1
        return pieces


def pack_examples(examples: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                  prompt: str | None = None, limits: Limits = Limits()) -> DataFrame:
    """Pack whole texts into sequences; one row for each piece of an example.

    ``tokenizer`` is the text of a tokenizer's JSON file; ``end_id`` ends every
    example. For instruction data ``prompt`` names a column of text that comes
    first and bears no loss. Null texts count as empty, so every row has at
    least its end token. Rows are packed where they are read: nothing is
    shuffled, and sequence ids are unique over all partitions.

    Columns: the key, ``start`` (tokens of the example before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    """
    chosen = examples.select(F.col(key).alias("key"), F.col(text).alias("text"),
                             F.col(prompt).alias("prompt") if prompt else F.lit("").alias("prompt"))
    schema = T.StructType([T.StructField("key", chosen.schema["key"].dataType), *(
        T.StructField(n, T.BinaryType() if n == "ids" else T.LongType())
        for n in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset"))])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = rank_encoding(tokenizer).encode_to_numpy
        packer, base = VectorPacker(limits), TaskContext.get().partitionId() << 33
        held: dict[int, tuple] = {}  # key and ids of the examples that wait
        seen, arrow, last = 0, None, np.array([end_id])

        def rows(pieces: Iterable[Piece]) -> Iterator[pa.RecordBatch]:
            pieces = list(pieces)
            if pieces:
                keys, ids = zip(*(held[p.example] for p in pieces))
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, arrow), pa.array([p.start for p in pieces], pa.int64()),
                    pa.array([p.length for p in pieces], pa.int64()),
                    pa.array([i[p.start:p.start + p.length].tobytes() for i, p in zip(ids, pieces)], pa.binary()),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([base + p.sequence for p in pieces], pa.int64()),
                    pa.array([p.offset for p in pieces], pa.int64()),
                ], names=schema.names)

        for batch in batches:
            arrow = batch.schema.field("key").type
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts, prompts = ([encode(t or "", disallowed_special=()) for t in part.column(c).to_pylist()]
                                  for c in ("text", "prompt"))
                ids = [np.concatenate((p, t, last)).astype("<u4") for p, t in zip(prompts, texts)]
                held.update(enumerate(zip(part.column("key").to_pylist(), ids), seen))
                packer.add(np.arange(seen, seen + len(ids)), np.array([len(i) for i in ids]),
                           np.array([len(p) for p in prompts]))
                seen += len(ids)
                yield from rows(packer.pack(keep=64 * limits.tokens))
                held = {k: held[k] for k in packer.waiting().tolist()}
        yield from rows(packer.finish())

    return chosen.mapInArrow(pack, schema).withColumnRenamed("key", key)
