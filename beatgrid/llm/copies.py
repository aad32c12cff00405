"""Find documents with equal content by Grace hashing.

Rows are dealt to partitions by a hash of their content. A task puts contents
into an open-addressing table until its memory is used up; what is not in the
table by then goes to spill files by the next bits of the hash, and each file
is handled the same way until all fit. Contents count as equal only when every
byte agrees.

Copies within one input partition are brought together before the shuffle, so
a content that fills a third of the table travels once for each partition.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.llm.pieces import blocks
from beatgrid.llm.tokenfiles import open_store
from beatgrid.session import fresh_folder

#: Bytes that content leaves out: space, tab, line breaks, vertical tab and form feed.
WHITE_SPACE = b" \t\n\v\f\r"
_FANOUT_BITS = 4


class ContentTable:
    """An open-addressing table that numbers distinct byte strings."""

    def __init__(self):
        self._slots = np.full(1 << 10, -1, np.int64)
        self._hashes: list[int] = []
        self.contents: list[bytes] = []
        self.size = 0

    def find(self, key: int, content: bytes) -> tuple[int, int]:
        """The content's number, or -1, and the slot where the search ended."""
        mask = len(self._slots) - 1
        slot = key & mask
        while (number := int(self._slots[slot])) >= 0:
            if self._hashes[number] == key and self.contents[number] == content:
                return number, slot
            slot = (slot + 1) & mask
        return -1, slot

    def add(self, key: int, content: bytes, slot: int) -> int:
        number = len(self.contents)
        self._slots[slot] = number
        self._hashes.append(key)
        self.contents.append(content)
        self.size += len(content) + 150  # with what Python needs for it
        if 2 * len(self.contents) > len(self._slots):
            self._slots = np.full(4 * len(self._slots), -1, np.int64)
            mask = len(self._slots) - 1
            for n, h in enumerate(self._hashes):
                slot = h & mask
                while self._slots[slot] >= 0:
                    slot = (slot + 1) & mask
                self._slots[slot] = n
        return number


class SpillFiles:
    """Records on storage that all executors share, in files by some bits of their hash."""

    _schema = pa.schema([("ticket", pa.int64()), ("hash", pa.uint64()), ("content", pa.large_binary())])

    def __init__(self, folder: str, depth: int):
        self._store, root = open_store(folder)
        self._path, self._shift = f"{root}/{uuid.uuid4().hex}", 60 - _FANOUT_BITS * depth
        if self._shift < 0:
            raise RuntimeError("contents with one 64-bit hash exceed the memory of a task")
        self._store.create_dir(root)
        self._waiting: dict[int, list[tuple[int, int, bytes]]] = {}
        self._sizes: dict[int, int] = {}
        self._writers: dict[int, pa.RecordBatchStreamWriter] = {}

    def write(self, ticket: int, key: int, content: bytes) -> None:
        bucket = key >> self._shift & ((1 << _FANOUT_BITS) - 1)
        self._waiting.setdefault(bucket, []).append((ticket, key, content))
        self._sizes[bucket] = self._sizes.get(bucket, 0) + len(content)
        if self._sizes[bucket] > 1 << 20:
            self._flush(bucket)

    def _flush(self, bucket: int) -> None:
        if bucket not in self._writers:
            options = pa.ipc.IpcWriteOptions(compression="lz4")
            out = self._store.open_output_stream(f"{self._path}-{bucket}")
            self._writers[bucket] = pa.ipc.new_stream(out, self._schema, options=options)
            self._writers[bucket].out = out
        columns = zip(*self._waiting.pop(bucket))
        self._writers[bucket].write_batch(pa.record_batch(
            [pa.array(c, f.type) for c, f in zip(columns, self._schema)], schema=self._schema))
        self._sizes[bucket] = 0

    def read(self) -> Iterator[Iterator[tuple[int, int, bytes]]]:
        """The records of each file; a file goes once it has been read."""
        for bucket in list(self._waiting):
            self._flush(bucket)
        for writer in self._writers.values():
            writer.close()
            writer.out.close()
        for bucket in self._writers:
            yield self._records(f"{self._path}-{bucket}")
            self._store.delete_file(f"{self._path}-{bucket}")

    def _records(self, path: str) -> Iterator[tuple[int, int, bytes]]:
        with self._store.open_input_stream(path) as file:
            for batch in pa.ipc.open_stream(file):
                yield from zip(*(c.to_pylist() for c in batch.columns))


def settle(records: Iterable[tuple[int, int, bytes]], memory: int, folder: str,
           depth: int = 1) -> Iterator[tuple[int, int, bytes]]:
    """For each record of ticket, hash and content: its ticket, the first ticket of that content, and a digest.

    At most about ``memory`` bytes of contents are held; ``folder`` takes the spill files.
    """
    table, tickets, numbers, firsts, spilled = ContentTable(), [], [], [], None
    for ticket, key, content in records:
        number, slot = table.find(key, content)
        if number < 0:
            if spilled or table.size and table.size + len(content) > memory:
                spilled = spilled or SpillFiles(folder, depth)
                spilled.write(ticket, key, content)
                continue
            number = table.add(key, content, slot)
            firsts.append(ticket)
        tickets.append(ticket)
        numbers.append(number)
    digests = [hashlib.sha256(c).digest() for c in table.contents]
    del table
    yield from ((t, firsts[n], digests[n]) for t, n in zip(tickets, numbers))
    if spilled:
        for part in spilled.read():
            yield from settle(part, memory, folder, depth + 1)


def stage_contents(docs: DataFrame, text: str, memory: int) -> DataFrame:
    """The documents as a table with a ticket for each content of an input partition.

    Columns: ``doc`` (the whole row), ``row`` (unique), ``length`` in code
    points, ``ticket``, ``hash``, and ``first`` on the first row of a ticket.
    """
    chosen = docs.select(F.struct("*").alias("doc"))
    schema = T.StructType([*chosen.schema, *(T.StructField(n, T.LongType()) for n in ("row", "length", "ticket", "hash")),
                           T.StructField("first", T.BooleanType())])

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, base, rows = ContentTable(), TaskContext.get().partitionId() << 33, 0
        tickets: list[int] = []
        for batch in batches:
            column = pc.struct_field(batch.column("doc"), [batch.schema.field("doc").type.get_field_index(text)])
            for start, texts in blocks(column):
                found = []
                for content in texts.cast(pa.binary()).to_pylist():
                    content = (content or b"").translate(None, WHITE_SPACE)
                    key = xxhash.xxh3_64_intdigest(content)
                    known, slot = table.find(key, content)
                    if known < 0:
                        known = table.add(key, content, slot)
                        tickets.append(base + rows + len(found))
                        found.append((tickets[known], key, True))
                    else:
                        found.append((tickets[known], key, False))
                ticket, key, first = zip(*found)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc").slice(start, len(texts)), pa.array(base + rows + np.arange(len(texts))),
                    pc.fill_null(pc.utf8_length(texts), 0).cast(pa.int64()), pa.array(ticket, pa.int64()),
                    pa.array(np.array(key, np.uint64).view(np.int64)), pa.array(first)], names=schema.names)
                rows += len(texts)
                if table.size > memory:
                    table, tickets = ContentTable(), []

    folder = fresh_folder(docs.sparkSession, "contents")
    chosen.mapInArrow(number, schema).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", memory: int = 64 << 20) -> DataFrame:
    """Every document with the one that stays of all with equal content.

    Content is the text without white space; null counts as empty. The longest
    text by code points stays, then the smallest key; a null key comes last, and
    of rows that agree in all this any one stays. ``memory`` bounds the contents
    that a task holds.

    Columns: ``doc`` (the whole row), ``keep`` (the key that stays),
    ``group_size``, ``kept`` and ``content_sha256``.
    """
    staged = stage_contents(docs, text, memory)
    folder = fresh_folder(docs.sparkSession, "spill")

    def resolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[int, int, bytes]]:
            for batch in batches:
                for start, texts in blocks(batch.column("text")):
                    part = batch.slice(start, len(texts))
                    keys = part.column("hash").to_numpy().view(np.uint64).tolist()
                    for ticket, h, content in zip(part.column("ticket").to_pylist(), keys,
                                                  texts.cast(pa.binary()).to_pylist()):
                        yield ticket, h, (content or b"").translate(None, WHITE_SPACE)

        found = settle(records(), memory, folder)
        while rows := [x for _, x in zip(range(10_000), found)]:
            ticket, group, digest = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(ticket, pa.int64()), pa.array(group, pa.int64()),
                                              pa.array(digest, pa.binary())], names=["ticket", "group", "digest"])

    found = fresh_folder(docs.sparkSession, "content_groups")
    staged.where("first").select("ticket", "hash", F.col(f"doc.`{text}`").alias("text")).repartition(
        "hash").mapInArrow(resolve, "ticket long, group long, digest binary").write.parquet(found)
    groups = docs.sparkSession.read.parquet(found)  # which ticket names a group must not change between reads
    own = F.col(f"doc.`{key}`")
    best = F.min(F.struct((-F.col("length")).alias("length"), own.isNull().alias("unnamed"), own.alias("key"), "row"))
    tickets = groups.join(staged.groupBy("ticket").agg(F.count(F.lit(1)).alias("n"), best.alias("best")), "ticket")
    totals = tickets.groupBy("group").agg(F.sum("n").alias("group_size"), F.min("best").alias("best"))
    verdicts = tickets.select("ticket", "group", "digest").join(totals, "group")
    return staged.select("doc", "row", "ticket").join(verdicts, "ticket").select(
        "doc", F.col("best.key").alias("keep"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("content_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those whose content another one has; see ``group_copies``."""
    return group_copies(docs, key, text).where("kept").select("doc.*")
