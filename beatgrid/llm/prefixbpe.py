"""Byte-pair encoding by dynamic programming over byte prefixes, and decoding.

A text has exactly one encoding in which no two neighbouring tokens could have
been merged differently. So each prefix of a text has one valid last token, and
the last token of a longer prefix follows from those before it. Keeping them
makes appending exact, and after an edit only the tokens near it change.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.llm.pieces import SPLIT_PATTERN, PieceEncoder, blocks, gather


def read_ranks(text: str) -> dict[bytes, int]:
    """Token bytes and ranks from the text of a rank file: base64 and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())}


class PrefixCoder:
    """Encodes byte strings by merge ranks; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._single = {i for t, i in ranks.items() if len(t) == 1}
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._live = {t: i for t, i in ranks.items() if len(t) == 1}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            for k in range(1, len(token)):
                left, right = self._live.get(token[:k]), self._live.get(token[k:])
                if left is not None and right is not None and self.separate(left, right):
                    self._merged[left, right], self._halves[rank] = rank, (left, right)
                    self._live[token] = rank
                    break
        self.longest = max(map(len, self._live))
        self._compatible = lru_cache(1 << 16)(self.separate)
        self._endings: dict = {}  # tokens by their bytes from last to first, with the id below None
        for token, rank in self._live.items():
            node = self._endings
            for byte in reversed(token):
                node = node.setdefault(byte, {})
            node[None] = rank

    def separate(self, left: int, right: int) -> bool:
        """Whether merging by rank can leave these two tokens side by side.

        Undoes the younger token again and again. If the two parts that then
        touch would have merged before that token was made, they can't.
        """
        before = 1 << 60
        while True:
            if self._merged.get((left, right), before) < before:
                return False
            if left in self._single and right in self._single:
                return True
            if right in self._single or left not in self._single and left > right:
                before, left = left, self._halves[left][1]
            else:  # of equal merges the left one comes first
                before, right = right + 1, self._halves[right][0]

    def _last_token(self, data: bytes, last: list[int]) -> int:
        """The last token of the first prefix that ``last`` doesn't have yet."""
        node, compatible = self._endings, self._compatible
        for start in range(len(last), -1, -1):
            node = node[data[start]]
            token = node.get(None)
            if token is not None and (not start or compatible(last[start - 1], token)):
                return token
        raise ValueError("the ranks lack some single bytes")

    def last_tokens(self, data: bytes) -> list[int]:
        """The last token of every prefix of ``data``."""
        last: list[int] = []
        for _ in data:
            last.append(self._last_token(data, last))
        return last

    def edit(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:end]``; appends when both are the length of ``data``.

        Prefixes up to ``start`` keep their tokens. Behind the edit, tokens are
        found anew until as many in a row as the longest token has bytes are
        as before; all later ones are then as before too.
        """
        text, moved = data[:start] + new + data[end:], len(new) - (end - start)
        tokens, same = last[:start], 0
        while len(tokens) < len(text):
            tokens.append(self._last_token(text, tokens))
            at = len(tokens)
            same = same + 1 if at > start + len(new) and last[at - moved - 1] == tokens[-1] else 0
            if same >= self.longest:
                return text, tokens + last[at - moved:]
        return text, tokens

    def tokens(self, data: bytes, last: list[int]) -> list[int]:
        """The encoding that ends with the last token of the whole text."""
        found, end = [], len(data)
        while end:
            found.append(last[end - 1])
            end -= len(self._bytes(last[end - 1]))
        return found[::-1]

    def _bytes(self, token: int) -> bytes:
        if not hasattr(self, "_by_id"):
            self._by_id = {i: t for t, i in self.ranks.items()}
        return self._by_id[token]

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split pattern; a piece that is a token is that token."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.tokens(piece, self.last_tokens(piece))


def encode_texts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Ids of every whole text: the key, and ``ids`` as little-endian unsigned 32-bit integers.

    ``ranks`` is the text of a rank file. A null text is empty and has no ids.
    Texts are encoded where they are read; memory holds a few megabytes of text
    at a time.
    """
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([chosen.schema["key"], T.StructField("ids", T.BinaryType())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, split = PrefixCoder(read_ranks(ranks)), regex.compile(pattern)

        def distinct(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = [[i for m in split.findall(p) for i in coder.encode(m.encode())] for p in pieces]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())), lengths

        encoder = PieceEncoder(distinct, most_pieces=200_000)
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                ids, ends = encoder(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, len(texts)), binary_runs(ids.astype("<u4"), ends * 4)],
                    names=schema.names)

    return chosen.mapInArrow(encode, schema).withColumnRenamed("key", key)


def binary_runs(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose values follow each other in ``data``; ``ends`` are byte offsets."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends) - 1,
        [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


class TokenStrings:
    """A byte string for each id, joined for whole columns of ids at a time."""

    def __init__(self, strings: dict[int, bytes]):
        size = max(strings) + 1
        self._lengths = np.zeros(size, np.int64)
        for i, s in strings.items():
            self._lengths[i] = len(s)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._flat = np.frombuffer(b"".join(strings[i] for i in sorted(strings)), np.uint8)

    def join(self, column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        """The strings of the ids in each value of a binary column, in blocks."""
        for first, values in blocks(column, 1 << 20):
            values = values.cast(pa.large_binary())
            _, offsets, data = values.buffers()
            ends = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
            ids = np.frombuffer(data or b"", "<u4")[ends[0] // 4:ends[-1] // 4]
            lengths = self._lengths[ids]
            places = np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths)))
            yield first, binary_runs(gather(self._flat, self._starts[ids], lengths), places[(ends - ends[0]) // 4])


def decode_ids(encoded: DataFrame, ranks: str, key: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for, to the result of ``encode_texts``."""
    schema = T.StructType([encoded.schema[key], encoded.schema["ids"], T.StructField("decoded", T.BinaryType())])

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = TokenStrings({i: t for t, i in read_ranks(ranks).items()})
        for batch in batches:
            for first, decoded in strings.join(batch.column("ids")):
                part = batch.slice(first, len(decoded))
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=schema.names)

    return encoded.select(key, "ids").mapInArrow(decode, schema)


def id_digests(encoded: DataFrame, largest: int, key: str = "doc_id") -> DataFrame:
    """``n_tokens`` and ``ids_sha256``, the SHA-256 of the decimal ids joined by commas, with other columns kept."""
    schema = T.StructType([*encoded.schema.fields, T.StructField("listed", T.BinaryType())])

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = TokenStrings({i: b"%d," % i for i in range(largest + 1)})
        for batch in batches:
            for first, lists in strings.join(batch.column("ids")):
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(lists)).columns, lists], names=schema.names)

    text = F.col("listed")
    return encoded.mapInArrow(listed, schema).withColumns({
        "n_tokens": (F.octet_length("ids") / 4).cast("bigint"),
        "ids_sha256": F.sha2(F.substring(text, F.lit(1), F.greatest(F.octet_length(text) - 1, F.lit(0))), 256),
    }).drop("listed", "ids")
