"""Flat token files: the ids of many documents in one sequence, with their offsets.

A dataset is a folder with three files for each part and a table of the parts:

* ``<part>.ids``: token ids as unsigned little-endian integers, 16 bits wide
  where the vocabulary allows it and 32 bits otherwise;
* ``<part>.offsets``: 64-bit integers, the first id of each document within the
  part, and the end;
* ``<part>.keys``: 64-bit document ids, ascending over all parts; a null id
  comes first and is the smallest 64-bit integer;
* ``parts``: Parquet, one row for each part with its place in the order and
  ``base``, the number of ids in all parts before it.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.llm.pieces import PieceEncoder, blocks
from beatgrid.llm.prefixbpe import binary_runs
from beatgrid.llm.wordbpe import WordTokenizer
from beatgrid.session import full_path

_NO_KEY = -(1 << 63)
_PART = "name string, first long, documents long, tokens long, width int"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The storage of a folder and its path there.

    ``folder`` has a scheme (see ``session.full_path``). Hadoop may write
    ``file:/a`` for ``file:///a`` and has names of its own for S3.
    """
    known = re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", folder))
    try:
        return fs.FileSystem.from_uri(known)
    except pa.ArrowInvalid as error:
        raise ValueError(f"{folder} is on a kind of storage that can't be written outside of Spark's writers") from error


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending order of the key.

    ``folder`` must be new and within reach of all executors; ``tokenizer`` is
    the text of a tokenizer's JSON file. A null text is empty. Every attempt of
    a task writes files of its own, and the table of parts names those of the
    attempts that ended, so lost executors leave no wrong parts.
    """
    spark = docs.sparkSession

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        start = next((b for b in batches if len(b)), None)
        if start is None:
            return
        encode = WordTokenizer(tokenizer)
        width = 2 if max(encode.size, end_id + 1) <= 1 << 16 else 4
        encoder = PieceEncoder(encode, encode.lower)
        store, root = open_store(folder)
        name, keys, lengths = uuid.uuid4().hex, [], []
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in itertools.chain((start,), batches):
                keys.append(batch.column("key").to_numpy())
                for _, texts in blocks(batch.column("text")):
                    ids, ends = encoder(texts)
                    out.write(np.insert(ids, ends[1:], end_id).astype(f"<u{width}"))
                    lengths.append(np.diff(ends) + 1)
        keys, ends = np.concatenate(keys), np.cumsum(np.concatenate(lengths))
        for suffix, values in (("keys", keys), ("offsets", np.concatenate((np.zeros(1, np.int64), ends)))):
            with store.open_output_stream(f"{root}/{name}.{suffix}") as out:
                out.write(values.astype("<i8"))
        yield pa.RecordBatch.from_pylist([{"name": name, "first": int(keys[0]), "documents": len(keys),
                                           "tokens": int(ends[-1]), "width": width}],
                                         schema=pa.schema([("name", pa.string()), ("first", pa.int64()),
                                                           ("documents", pa.int64()), ("tokens", pa.int64()),
                                                           ("width", pa.int32())]))

    folder = full_path(spark, folder)
    store, root = open_store(folder)
    store.create_dir(root)
    chosen = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(_NO_KEY)).alias("key"), F.col(text).alias("text"))
    parts = chosen.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, _PART)
    # one row for each file, so the bases are summed in Spark's driver
    rows = sorted(parts.collect(), key=lambda r: (r["first"], r["name"]))
    bases = itertools.accumulate((r["tokens"] for r in rows), initial=0)
    spark.createDataFrame([(k, *r, base) for k, (r, base) in enumerate(zip(rows, bases))],
                          f"place long, {_PART}, base long").coalesce(1).write.parquet(f"{folder}/parts")


def open_part(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A part's file as an array, mapped into memory where the storage allows it."""
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(path) as file:
            return np.frombuffer(file.read_buffer(), kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_token_files(spark: SparkSession, folder: str, most_ids: int = 1 << 20) -> DataFrame:
    """The documents of a dataset: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Parts are read apart;
    about ``most_ids`` ids are in memory at a time.
    """
    folder = full_path(spark, folder)
    parts = spark.read.parquet(f"{folder}/parts")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for part in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            path = f"{root}/{part['name']}"
            ids = open_part(store, f"{path}.ids", f"<u{part['width']}")
            ends, keys = open_part(store, f"{path}.offsets", "<i8"), open_part(store, f"{path}.keys", "<i8")
            first = 0
            while first < len(keys):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + most_ids, "right")) - 1)
                own = ends[first:last + 1]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[first:last], mask=keys[first:last] == _NO_KEY), pa.array(part["base"] + own[:-1]),
                    pa.array(np.diff(own)), binary_runs(ids[own[0]:own[-1]].astype("<u4"), (own - own[0]) * 4),
                ], names=["key", "start", "n_tokens", "ids"])
                first = last

    files = max(1, parts.count())
    return parts.repartition(files, "place").mapInArrow(read, "key long, start long, n_tokens long, ids binary")
