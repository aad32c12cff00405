"""Find the phrases of each language by dynamic itemset counting.

The texts are dealt to shards that are scanned in a cycle. Single words are
counted from the start. A longer phrase is counted from the scan after which
both phrases that are one word shorter have reached the threshold, for one whole
cycle, so phrases of all lengths are under way in the same scans.

What has reached the threshold is a set of bits, one for each value of the
leading bits of a 64-bit digest. Its size is fixed, and a bit that two phrases
share only means that more phrases are counted. As every task of a scan sees the
same bits, all agree on when a phrase's cycle began. Counts below the threshold
travel as sorted digests, to partitions by their leading bits, and are let go at
the end of their cycle. In the end the phrases that are left get their exact
counts by their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatgrid.llm.katz import expand, squeeze
from beatgrid.llm.pieces import blocks, digests, utf8
from beatgrid.session import fresh_folder

#: The language of documents that name none.
UNKNOWN = "und"
_KINDS = np.zeros(256, np.uint8)
_KINDS[[32, 9]] = 1  # between words
_KINDS[[*b".,;:!?\n\v\f\r"]] = 2  # between pieces; no phrase goes over these
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = pa.scalar(" ", pa.large_string())
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Digests that a task holds before it sends them on.
_HELD = 4 << 20


class Words(NamedTuple):
    """The words of some texts, in order."""

    names: pa.Array       # distinct words
    codes: np.ndarray     # the place in names of each word
    owner: np.ndarray     # the text of each word
    joined: np.ndarray    # whether the next word is in the same piece


def read_words(texts: pa.Array) -> Words:
    data, ends = utf8(texts)
    data = _LOWER[data]
    kinds = _KINDS[data]
    solid = kinds == 0
    starts = np.concatenate(([True], ~solid[:-1]))[:len(data)]
    starts[ends[ends < len(data)]] = True
    starts = np.flatnonzero(starts & solid)
    offsets = np.append(np.cumsum(solid, dtype=np.int32)[starts] - 1, solid.sum()) if len(starts) else np.zeros(1, np.int64)
    coded = pc.dictionary_encode(pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[solid])))
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, ends)))
    piece = np.cumsum(kinds == 2, dtype=np.int32)[starts]
    joined = np.zeros(len(starts), bool)
    joined[:-1] = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
    return Words(coded.dictionary, coded.indices.to_numpy().astype(np.int64), owner, joined)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _ODD
    return values ^ (values >> np.uint64(29))


class Bits:
    """Which leading bits of a digest are in the set."""

    def __init__(self, size: int, data: bytes | None = None):
        self._shift = np.uint64(64 - size)
        self.data = np.frombuffer(zstandard.decompress(data), np.uint8) if data else np.zeros(1 << (size - 3), np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = keys >> self._shift
        return (self.data[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def phrase_digests(words: Words, languages: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1: where the phrases of that length start, and digests of what starts at each word."""
    own = _mixed(digests(words.names)[words.codes] + _mixed(digests(languages))[words.owner] * _ODD)
    there, keys = np.ones(len(own), bool), own
    for size in range(1, longest + 1):
        yield there, keys
        there = there & np.append(there[1:], False) & words.joined
        keys = _mixed(keys * _ODD + np.append(own[size:], np.zeros(min(size, len(own)), np.uint64)))


def _both(hits: np.ndarray) -> np.ndarray:
    """Whether a phrase's first and last part are hits."""
    return hits & np.append(hits[1:], False)


def due(words: Words, languages: pa.Array, longest: int, now: Bits, before: Bits, first_cycle: bool) -> np.ndarray:
    """Digests of all phrases whose cycle covers this scan, without those that reached the threshold already.

    ``now`` is what had reached it before this scan, ``before`` one cycle ago.
    """
    found, old = [], None
    for size, (there, keys) in enumerate(phrase_digests(words, languages, longest), 1):
        own = keys[there & (first_cycle if old is None else _both(new) & ~_both(old))]
        found.append(own[~now(own)])
        if size < longest:
            new, old = there & now(keys), there & before(keys)
    return np.concatenate(found)


def count_phrases(words: Words, languages: pa.Array, longest: int, reached: Bits) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the length, where each distinct phrase first starts, and its count; compared by the words themselves."""
    coded = pc.dictionary_encode(languages)
    base = coded.indices.to_numpy().astype(np.int64)[words.owner] * len(words.names) + words.codes
    own, _ = pd.factorize(base)
    number, names, hits = len(own) + 1, own, None
    for size, (there, keys) in enumerate(phrase_digests(words, languages, longest), 1):
        at = np.flatnonzero(there if hits is None else there & _both(hits))
        at = at[reached(keys[at])]
        if not len(at):
            return
        hits = np.zeros(len(own), bool)
        hits[at] = True
        place, distinct = pd.factorize(names[at] * number + own[at + size - 1])
        first = np.empty(len(distinct), np.int64)
        first[place[::-1]] = at[::-1]
        yield size, first, np.bincount(place)
        names = np.zeros_like(own)
        names[at] = place


def _scan(shard: DataFrame, longest: int, bits: int, shelves: int, step: int, now: bytes, before: bytes, first_cycle: bool) -> DataFrame:
    """The phrases that are due in a shard, counted, as one row for each task and shelf."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached, earlier, held, size = Bits(bits, now), Bits(bits, before), [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            shelf = (keys >> np.uint64(64 - shelves)).astype(np.int64) if shelves else np.zeros(len(keys), np.int64)
            bounds = np.flatnonzero(np.diff(shelf, prepend=-1, append=-1))
            for a, b in zip(bounds, bounds[1:]):
                yield pa.RecordBatch.from_arrays([
                    pa.array([shelf[a]]), pa.array([squeeze(np.diff(keys[a:b], prepend=np.uint64(0)))]),
                    pa.array([squeeze(counts[a:b])]), pa.array([squeeze(np.full(b - a, step))])],
                    names=["shelf", "keys", "counts", "firsts"])

        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                words = read_words(texts)
                held.append(due(words, batch.column("lang").slice(first, len(texts)), longest, reached, earlier, first_cycle))
                size += len(held[-1])
                if size > _HELD:
                    yield from rows()
                    held, size = [], 0
        if size:
            yield from rows()

    return shard.mapInArrow(count, "shelf long, keys binary, counts binary, firsts binary")


def _settle(counted: DataFrame, least: int, bits: int, shelves: int, cycle: int, step: int) -> DataFrame:
    """Add up the counts of each shelf; ``reached`` has its part of the bits, the rest goes on while its cycle lasts."""
    def settle(table: pa.Table) -> pa.Table:
        keys, place = np.unique(np.concatenate([np.cumsum(expand(k).view(np.uint64)) for k in table.column("keys").to_pylist()]),
                                return_inverse=True)
        counts = np.bincount(place, np.concatenate([expand(c) for c in table.column("counts").to_pylist()]))
        firsts = np.full(len(keys), step)
        np.minimum.at(firsts, place, np.concatenate([expand(f) for f in table.column("firsts").to_pylist()]))
        shelf, part = table.column("shelf")[0].as_py(), np.zeros(1 << (bits - shelves), np.uint8)
        part[(keys[counts >= least] >> np.uint64(64 - bits)).astype(np.int64) - (shelf << (bits - shelves))] = 1
        goes_on = (counts < least) & (firsts + cycle > step + 1)
        return pa.table({
            "shelf": [shelf], "keys": [squeeze(np.diff(keys[goes_on], prepend=np.uint64(0)))],
            "counts": [squeeze(counts[goes_on].astype(np.int64))], "firsts": [squeeze(firsts[goes_on])],
            "reached": [zstandard.compress(np.packbits(part, bitorder="little").tobytes(), 1)]})

    return counted.groupBy("shelf").applyInArrow(settle, "shelf long, keys binary, counts binary, firsts binary, reached binary")


def reaching(staged: DataFrame, longest: int, least: int, shards: int, bits: int = 27, shelf_bytes: int = 64 << 20) -> bytes:
    """The bits of all phrases that occur at least ``least`` times, compressed; see the module.

    ``staged`` has the columns ``lang``, ``text`` and ``shard``.
    """
    spark = staged.sparkSession
    volume = staged.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shelves = min((volume // shelf_bytes).bit_length(), bits - 3)
    whole, empty = np.zeros(1 << (bits - 3), np.uint8), zstandard.compress(bytes(1 << (bits - 3)), 1)
    history, waiting, step = [empty] * shards + [empty], None, 0
    # each length needs one cycle at most after the one before
    while step < shards or (step < shards * longest and history[-1] != history[-1 - shards]):
        counted = _scan(staged.where(F.col("shard") == step % shards), longest, bits, shelves, step, history[-1],
                        history[-1 - shards], step < shards)
        if waiting is not None:
            counted = counted.unionByName(waiting)
        folder = fresh_folder(spark, "phrase_counts")
        _settle(counted, least, bits, shelves, shards, step).write.parquet(folder)
        settled = spark.read.parquet(folder)
        waiting = settled.drop("reached")
        # all parts together are as large as the set of bits, whatever the data
        for row in settled.select("shelf", "reached").toLocalIterator():
            part = np.frombuffer(zstandard.decompress(row["reached"]), np.uint8)
            whole[row["shelf"] * len(part):(row["shelf"] + 1) * len(part)] |= part
        history.append(zstandard.compress(whole.tobytes(), 1))
        step += 1
    return history[-1]


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, shards: int = 3, lang: str = "lang", text: str = "text",
                     bits: int = 27) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least`` times in a language, stored.

    ASCII capitals are folded. White space ends a word, and a mark of
    ``.,;:!?`` or a line break ends a phrase. Columns: ``lang`` (null is
    ``und``), ``phrase``, ``size`` in words and ``count``. The row of a language
    with the empty phrase and size 0 has the number of all its words. A null
    text is empty.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "phrase_texts")
    docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"),
                F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard")).where(
        F.length("text") > 0).write.option("compression", "zstd").partitionBy("shard").parquet(folder)
    staged = spark.read.schema("lang string, text string, shard int").parquet(folder)
    found = reaching(staged, longest, least, shards, bits)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = Bits(bits, found)
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                words, languages = read_words(texts), batch.column("lang").slice(first, len(texts))
                named = pc.dictionary_encode(languages)
                totals = np.bincount(named.indices.to_numpy()[words.owner], minlength=len(named.dictionary))
                yield pa.RecordBatch.from_arrays([named.dictionary, pa.array([""] * len(totals)), pa.array(np.zeros(len(totals), np.int32)),
                                                  pa.array(totals)], names=["lang", "phrase", "size", "count"])
                for size, at, counts in count_phrases(words, languages, longest, reached):
                    parts = [words.names.take(pa.array(words.codes[at + k])) for k in range(size)]
                    yield pa.RecordBatch.from_arrays([
                        languages.take(pa.array(words.owner[at])), pc.binary_join_element_wise(*parts, _SPACE).cast(pa.string()),
                        pa.array(np.full(len(at), size, np.int32)), pa.array(counts)], names=["lang", "phrase", "size", "count"])

    counted = staged.select("lang", "text").mapInArrow(count, "lang string, phrase string, size int, count long").groupBy(
        "lang", "phrase", "size").agg(F.sum("count").alias("count"))
    stored = fresh_folder(spark, "phrases")
    counted.where((F.col("count") >= least) | (F.col("size") == 0)).write.parquet(stored)
    return spark.read.parquet(stored)


def collocations(phrases: DataFrame, top: int = 2000, percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language that say more than their parts, best first.

    ``phrases`` comes from ``frequent_phrases``. A phrase that occurs ``a``
    times and is cut into parts with ``l`` and ``r`` occurrences scores
    1000000 a a / (l r), rounded down; its lowest score counts, and of equal ones the
    first cut. A phrase is left out if a longer one that contains it has at
    least ``percent`` in 100 of its occurrences. Ties go to the more frequent
    phrase and then to the order of the bytes.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    """
    words = F.split("phrase", " ")

    def part(start, size):
        return F.array_join(F.slice("words", start, size), " ")

    several = phrases.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"), words.alias("words"))
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("size")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(14,0)") for c in "alr"}
    cuts = cuts.withColumn("above", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn(
        "below", exact["l"] * exact["r"]).withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = several.where("size > 2").withColumn("n", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("n") + 1)))
    inside = inner.groupBy("lang", part(F.col("start"), F.col("n")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a")))

    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)  # a language may have most rows
    few = kept.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    totals = phrases.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                                              F.col("cut.score").alias("score"))
