"""Encode many texts at once by encoding each distinct word once.

Subword tokenizers first cut a text by a pattern and then encode every cut
separately. Some cuts can be told from the bytes alone: a run of letters always
ends before a space, a digit or punctuation, and a single space always starts
what follows it. ``cut`` finds these places for a whole Arrow column, so a
tokenizer only has to encode the distinct pieces and the ids of the texts are
gathered from them. Pieces joined in order are the text, byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Cuts a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))
#: Bytes before the last one of every white-space character outside ASCII.
_SPACE_LEAD = np.isin(_BYTES, (0xC2, 0x9A, 0x80, 0x81))
#: For every byte value, one bit for each property that ``cut`` asks for.
_LETTERS, _ENDS_RUN, _PRINTED, _WIDE, _LEAD = 1, 2, 4, 8, 16
_KINDS = (_LETTERS * _LETTER + _ENDS_RUN * ((_BYTES < 128) & ~_LETTER) + _PRINTED * ((_BYTES > 32) & (_BYTES < 127))
          + _WIDE * (_BYTES > 127) + _LEAD * _SPACE_LEAD).astype(np.uint8)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each value, with the end; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def digests(names: pa.Array) -> np.ndarray:
    """The 64-bit xxHash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, names.cast(pa.large_binary()).to_pylist()), np.uint64, len(names))


def cut(data: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Pieces of the texts, and for each text the number of its first piece, with the end."""
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(ends), np.int64)
    kinds = _KINDS.take(data)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = ((kinds[:-1] & _LETTERS) != 0) & ((kinds[1:] & _ENDS_RUN) != 0)
    spaces = np.flatnonzero(data[1:] == 32) + 1
    before, second = kinds[spaces - 1], kinds[spaces - 2]
    starts[spaces[((before & _PRINTED) != 0) | (((before & _WIDE) != 0) & ((second & _LEAD) == 0))]] = True
    starts[ends] = True
    bounds = np.flatnonzero(starts)
    pieces = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    return pieces, np.searchsorted(bounds, ends)


def blocks(column: pa.Array, most_bytes: int = 8 << 20):
    """Slices of a column of about ``most_bytes`` each; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    total, start = 0, 0
    for k, size in enumerate(sizes.tolist()):
        if total and total + size > most_bytes:
            yield start, column.slice(start, k - start)
            total, start = 0, k
        total += size
    if start < len(column):
        yield start, column.slice(start)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + length]`` one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class PieceEncoder:
    """Ids of texts by way of their distinct pieces.

    ``encode`` takes a list of pieces and returns all their ids in order and the
    number of ids of each. Ids stay in
    memory for the next texts until ``most_pieces`` are held; then they are let
    go and encoded again when they recur, so memory is bounded and results are
    the same. ``lower`` also folds ASCII capitals first, for tokenizers that
    do so themselves.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], lower: bool = False,
                 most_pieces: int = 500_000):
        self._encode, self._lower, self._most = encode, lower, most_pieces
        self._clear()

    def _clear(self) -> None:
        self._slots: dict[str, int] = {}
        self._used = 0
        self._flat = np.zeros(1 << 16, np.uint32)
        self._starts = np.zeros(1 << 14, np.int64)
        self._lengths = np.zeros(1 << 14, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        ids, lengths = self._encode(pieces)
        first, used = len(self._slots), self._used
        need, rows = used + len(ids), first + len(pieces)
        while need > len(self._flat):
            self._flat = np.concatenate((self._flat, np.zeros_like(self._flat)))
        while rows > len(self._starts):
            self._starts = np.concatenate((self._starts, np.zeros_like(self._starts)))
            self._lengths = np.concatenate((self._lengths, np.zeros_like(self._lengths)))
        self._flat[used:need] = ids
        self._lengths[first:rows] = lengths
        self._starts[first:rows] = used + np.cumsum(lengths) - lengths
        self._slots.update(zip(pieces, range(first, rows)))
        self._used = need

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column, and the place of each value's first id, with the end."""
        data, ends = utf8(column)
        if self._lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        pieces, firsts = cut(data, ends)
        coded = pc.dictionary_encode(pieces)
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._slots) + len(words) > self._most:
            self._clear()
        new = [w for w in words if w not in self._slots]
        if new:
            self._learn(new)
        slots = np.fromiter(map(self._slots.__getitem__, words), np.int64, len(words))
        slots = slots[coded.indices.to_numpy()]
        lengths = self._lengths[slots]
        places = np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths)))
        return gather(self._flat, self._starts[slots], lengths), places[firsts]
