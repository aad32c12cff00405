"""Link near-duplicate documents by SimHash fingerprints and covering masks.

A table of the search keeps the bits of a fingerprint under one mask. The masks
come from a code: each bit position has a vector of ``radius + 1`` bits, and a
mask leaves out the positions whose vector is orthogonal to the mask's own. Up
to ``radius`` vectors never span the whole space, so some mask leaves out all
positions in which two near fingerprints differ, and they meet in its table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.operators.network import connected_components
from beatgrid.session import fresh_folder

_BITS = 64


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer; 0 without words."""
    words = text.lower().split()  # bytes: ASCII capitals and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle, len(words))
    last = (ends[size - 1:] - 1).tolist()
    first = [0, *ends[:len(words) - size].tolist()]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in zip(first, last)]), np.uint8)
    bits = np.unpackbits(hashes).reshape(-1, _BITS)
    counts = np.zeros(_BITS, np.int64)
    for k in range(0, len(bits), 255):
        counts += np.add.reduce(bits[k:k + 255], axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(bits)).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The key and ``fingerprint`` of every whole text; null counts as empty. Nothing is shuffled."""
    chosen = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    schema = T.StructType([chosen.schema["key"], T.StructField("fingerprint", T.LongType())])

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.int64())], names=schema.names)

    return chosen.mapInArrow(compute, schema).withColumnRenamed("key", key)


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """Masks of which one leaves out any ``radius`` positions, as signed 64-bit integers.

    Each ``turn`` gives other masks with the same promise.
    """
    size = (1 << (radius + 1)) - 1
    vectors = (np.random.default_rng(turn).permutation(_BITS) % size + 1).tolist()
    masks = [sum(1 << i for i, v in enumerate(vectors) if (v & own).bit_count() % 2) for own in range(1, size + 1)]
    return [m - (1 << _BITS) if m >> (_BITS - 1) else m for m in masks]


def _forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links of at most ``radius`` bits that join all values which such links connect."""
    links, left = [], values
    while len(left):
        reached, left = [left[0]], left[1:]
        for a in reached:
            near = np.bitwise_count(left ^ a) <= radius
            if near.any():
                links.extend((int(a), int(b)) for b in left[near])
                reached.extend(left[near])
                left = left[~near]
    return links


def near_links(points: DataFrame, radius: int = 3, largest: int = 8192) -> DataFrame:
    """Links ``src``, ``dst`` between distinct fingerprints that connect all within ``radius`` bits.

    ``points`` has distinct values in ``fingerprint``. Within a bucket of a
    table, pairs are compared and just enough of them returned to connect it.
    Buckets of more than ``largest`` values are dealt to tables again by other
    masks, as often as it takes; each time fewer bits are left in which their
    values can differ, so the work for one value stays bounded.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            buckets, values = batch.column("bucket").to_numpy(), batch.column("fingerprint").to_numpy()
            if held is not None:
                buckets, values = np.concatenate((held[0], buckets)), np.concatenate((held[1], values))
            starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1]))) if len(buckets) else []
            if len(starts):
                yield links(values, [*starts])
                held = buckets[starts[-1]:], values[starts[-1]:]
        if held is not None:
            yield links(held[1], [0, len(held[1])])

    def links(values: np.ndarray, bounds: list[int]) -> pa.RecordBatch:
        found = [x for a, b in zip(bounds, bounds[1:]) if b - a > 1 for x in _forest(np.unique(values[a:b]), radius)]
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)],
                                          names=["src", "dst"])

    spark, found, turn = points.sparkSession, None, 0
    waiting = points.select("fingerprint", F.lit(0).cast("bigint").alias("bucket"))
    while waiting is not None:
        tables = F.array(*(F.xxhash64(F.col("bucket"), F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m)))
                           for k, m in enumerate(covering_masks(radius, turn))))
        folder = fresh_folder(spark, "simhash_tables")
        waiting.select("fingerprint", F.explode(tables).alias("bucket")).write.parquet(folder)
        dealt = spark.read.parquet(folder)
        sizes = dealt.groupBy("bucket").count()
        large = sizes.where(F.col("count") > largest).select("bucket")
        more = not large.isEmpty()
        small = dealt.join(large, "bucket", "left_anti") if more else dealt
        own = small.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "src long, dst long")
        found = own if found is None else found.unionByName(own)
        waiting = dealt.join(large, "bucket", "left_semi") if more else None
        turn += 1
    return found.distinct()


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                radius: int = 3) -> DataFrame:
    """Every document with its fingerprint and the smallest key that links reach from it.

    Fingerprints link when they differ in ``radius`` bits or fewer; documents
    without words share fingerprint 0. Equal fingerprints are one point of the
    search, so copies cost nothing there. ``component`` is null only where all
    keys of a group are null.

    Columns: the key, ``fingerprint`` and ``component``.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "fingerprints")
    fingerprints(docs, key, text, shingle).write.parquet(folder)
    marked = spark.read.parquet(folder)
    points = marked.groupBy("fingerprint").agg(F.min(key).alias("least"))
    links = near_links(points, radius).checkpoint()
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels = connected_components(ends, links).withColumnRenamed("id", "fingerprint")
    named = points.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    least = named.groupBy("label").agg(F.min("least").alias("component"))
    return marked.join(named.join(least, "label").select("fingerprint", "component"), "fingerprint").select(
        key, "fingerprint", "component")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents with one of each group of ``near_groups``: that of the smallest key, a null key last."""
    folder = fresh_folder(docs.sparkSession, "near_documents")
    own = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"),
                   F.monotonically_increasing_id().alias("row"))
    docs.select(F.struct("*").alias("doc"), own.alias("own")).write.option(
        "compression", "zstd").parquet(folder)  # row numbers must not change between the two reads
    staged = docs.sparkSession.read.parquet(folder)
    groups = near_groups(staged.select("own", F.col(f"doc.`{text}`").alias("text")), "own", "text", shingle, radius)
    kept = groups.where(F.col("own.row") == F.col("component.row")).select(F.col("own.row").alias("row"))
    return staged.select("doc", F.col("own.row").alias("row")).join(kept, "row", "left_semi").select("doc.*")
