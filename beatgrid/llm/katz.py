"""Score texts with a word-pair model that backs off to single words (Katz).

Counts are discounted after Good and Turing, and what that frees goes to the
unseen: a pair that was not learned gets the weight of its first word times the
probability of its second, an unknown word gets what the known ones leave.
For every first word, and for the single words, probabilities sum to one over
all known words and one class of unknown ones.

Texts travel as blocks of a few megabytes, not as one row for each word:

1. each block lists its distinct words; partitions of the vocabulary number them
   and return numbers and counts;
2. each block lists its distinct pairs for the partitions of the pair table. A pair's
   partition depends on both words, so the pairs of a common word are spread over
   all of them. The table is stored, with what it tells each block;
3. each partition adds up what its pairs keep and cover for their first words. The
   vocabulary's partitions add these sums up to the weights of the first words;
4. each block looks its tokens up: the pair, or else the weight and the single word.

So all a task holds is a block or a partition, whose number grows with the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.llm.pieces import blocks, utf8
from beatgrid.session import fresh_folder

#: Stands for the end of a text, and for what comes before its first word. No word holds white space.
END = "\n"
#: Counts above this are trusted as they are.
_TRUSTED = 5
_WHITE = np.isin(np.arange(256), (32, 9, 10, 11, 12, 13))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def squeeze(values: np.ndarray) -> bytes:
    """Integers as compressed bytes; those of equal place value lie together."""
    return zstandard.compress(np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def expand(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """The share of a count that stays, for 0 to ``_TRUSTED`` + 1 and more; ``counts_of_counts[r]`` items were seen r times.

    Where a table is too small for the estimate to lie between 0 and 1, it is 1 - 1 / (r + 1).
    """
    n, r = counts_of_counts.astype(float), np.arange(1, _TRUSTED + 1)
    with np.errstate(all="ignore"):
        tail = (_TRUSTED + 1) * n[_TRUSTED + 1] / n[1]
        share = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
    share = np.where(np.isfinite(share) & (share > 0) & (share < 1), share, 1 - 1 / (r + 1))
    return np.concatenate(([0.0], share, [1.0]))


class WordModel:
    """Probabilities of single words by their counts; a count of 0 is the class of unknown words."""

    def __init__(self, counts_of_counts: np.ndarray, tokens: int):
        self._share, self._tokens = discounts(counts_of_counts), max(tokens, 1)
        seen = np.arange(1, _TRUSTED + 1)
        freed = float((counts_of_counts[seen] * seen * (1 - self._share[seen])).sum())
        self._unknown = max(freed, 0.5) / self._tokens if tokens else 1.0
        self._scale = (1 - self._unknown) * self._tokens / max(self._tokens - freed, 1e-9)

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        kept = self._share[np.minimum(counts, _TRUSTED + 1)] * counts * self._scale / self._tokens
        return np.where(counts > 0, kept, self._unknown)


class Pairs(NamedTuple):
    """The distinct pairs of known words in a block, in order of their partition, second word and first word."""

    first: np.ndarray    # the place of each pair's first word among the words of the block
    second: np.ndarray
    bounds: np.ndarray   # where the pairs of each partition begin, with the end
    tables: np.ndarray   # the partitions that have any
    place: np.ndarray    # the pair of each token, or -1


def list_pairs(tokens: np.ndarray, number: np.ndarray, tables: int) -> Pairs:
    """``tokens`` are places in ``number``, which is 0 for unknown words; the last one ends the block's texts."""
    before = np.concatenate((tokens[-1:], tokens[:-1]))  # a text follows an end
    known = np.flatnonzero((number[tokens] > 0) & (number[before] > 0))
    pairs, own = np.unique(before[known] * len(number) + tokens[known], return_inverse=True)
    first, second = np.divmod(pairs, len(number))
    mixed = number[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ number[second].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    table = ((mixed ^ mixed >> np.uint64(32)) % np.uint64(tables)).astype(np.int64)
    order = np.lexsort((number[first], number[second], table))
    rank, place = np.empty(len(order), np.int64), np.full(len(tokens), -1)
    rank[order] = np.arange(len(order))
    place[known] = rank[own]
    table = table[order]
    bounds = np.flatnonzero(np.diff(table, prepend=-1, append=-1))
    return Pairs(first[order], second[order], bounds, table[bounds[:-1]], place)


_COUNTED = "of string, block string, table long, first binary, second binary, seen binary, counts binary, tally array<long>"


def count_pairs(asked: pa.Table) -> pa.Table:
    """Add up the pairs of a partition: one row with all that were learned, and one for each block with the counts of its own.

    ``seen`` is how often the second word was learned, and ``tally`` how many pairs were learned 0, 1, 2, ... times.
    """
    firsts, seconds, seen, taken = ([expand(x) for x in asked.column(c).to_pylist()] for c in ("first", "second", "seen", "taken"))
    ends = np.cumsum([len(x) for x in firsts])[:-1]
    (names, f), (others, s) = (np.unique(np.concatenate([np.cumsum(x) for x in part]), return_inverse=True) for part in (firsts, seconds))
    pairs, at, place = np.unique(s * len(names) + f, return_index=True, return_inverse=True)
    counts = np.bincount(place, np.concatenate(taken), len(pairs)).astype(np.int64)
    learned = np.flatnonzero(counts)
    tally = np.bincount(np.minimum(counts, _TRUSTED + 2), minlength=_TRUSTED + 3)
    own, none = asked.column("block").to_pylist(), [None] * len(asked)
    second, first = np.divmod(pairs[learned], len(names))
    return pa.table({
        "of": ["table", *("block" for _ in own)], "block": pa.array([None, *own], pa.string()),
        "table": pa.array([asked.column("table")[0].as_py()] * (len(own) + 1), pa.int64()),
        "first": pa.array([_steps(names[first]), *none], pa.binary()), "second": pa.array([_steps(others[second]), *none], pa.binary()),
        "seen": pa.array([squeeze(np.concatenate(seen)[at[learned]]), *none], pa.binary()),
        "counts": [squeeze(counts[learned]), *(squeeze(x) for x in np.split(counts[place], ends))],
        "tally": pa.array([tally.tolist(), *none], pa.list_(pa.int64()))})


def backoff_weights(counts: np.ndarray, kept: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much more often than it was each first word counts as seen, and the weight of what never followed it.

    ``kept`` is what the discounts leave of its pairs, ``covered`` the probability of their second words alone.
    Where the discounts free nothing, the word counts as seen once more.
    """
    extra = (counts - kept < 1e-9).astype(np.int64)
    return extra, (1 - kept / np.maximum(counts + extra, 1)) / np.maximum(1 - covered, 1e-12)


def _steps(values: np.ndarray) -> bytes:
    return squeeze(np.diff(values, prepend=0))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and the number of words before each text, with the end."""
    data, ends = utf8(texts)
    data = _LOWER[data]
    solid = ~_WHITE[data]
    starts = np.concatenate(([True], ~solid[:-1]))[:len(data)]
    starts[ends[ends < len(data)]] = True
    starts = np.flatnonzero(starts & solid)
    offsets = np.append(np.cumsum(solid)[starts] - 1, solid.sum()) if len(starts) else np.zeros(1, np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[solid]))
    return words, np.searchsorted(starts, ends)


def _shelves(words: pa.Array, number: int) -> np.ndarray:
    """The vocabulary partition of each word."""
    return (pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(number)).astype(np.int64)


def _token_blocks(docs: DataFrame, learn: Column, key: str, text: str) -> DataFrame:
    chosen = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(True)).alias("learn"), F.col(text).alias("text"))
    schema = T.StructType([
        T.StructField("block", T.StringType()), T.StructField("keys", T.ArrayType(chosen.schema["key"].dataType)),
        T.StructField("learn", T.ArrayType(T.BooleanType())), T.StructField("sizes", T.BinaryType()),
        T.StructField("tokens", T.BinaryType()), T.StructField("n", T.LongType()),
        T.StructField("words", T.ArrayType(T.StringType())), T.StructField("learned", T.BinaryType())])

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                words, places = _words(texts)
                coded = pc.dictionary_encode(words)
                names = pa.concat_arrays([coded.dictionary, pa.array([END], pa.large_string())])
                tokens = np.insert(coded.indices.to_numpy().astype(np.int64), places[1:], len(names) - 1)
                sizes, learned = np.diff(places) + 1, batch.column("learn").slice(first, len(texts))
                taken = np.repeat(learned.to_numpy(zero_copy_only=False).astype(bool), sizes)
                row = (f"{TaskContext.get().partitionId()}-{made}", batch.column("key").slice(first, len(texts)), learned,
                       squeeze(sizes), squeeze(tokens), len(tokens), names,
                       squeeze(np.bincount(tokens[taken], minlength=len(names))))
                made += 1
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays([0, len(v)], v.cast(pa.string()) if pa.types.is_large_string(v.type) else v)
                    if isinstance(v, pa.Array) else pa.array([v]) for v in row], names=schema.names)

    return chosen.mapInArrow(tokenize, schema)


def _number_words(stored: DataFrame, shelves: int) -> DataFrame:
    """For each block and vocabulary partition, numbers and counts of the block's words there."""
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                words, learned = batch.column("words")[k].values, expand(batch.column("learned")[k].as_py())
                shelf = _shelves(words, shelves)
                for s in np.unique(shelf):
                    own = np.flatnonzero(shelf == s)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([s]), batch.column("block").slice(k, 1),
                        pa.ListArray.from_arrays([0, len(own)], words.take(pa.array(own))), pa.array([squeeze(learned[own])]),
                    ], names=["shelf", "block", "words", "learned"])

    def answer(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        words = pc.dictionary_encode(table.column("words").chunk(0).flatten())
        asked = words.indices.to_numpy()
        counts = np.bincount(asked, np.concatenate([expand(x) for x in table.column("learned").to_pylist()]),
                             len(words.dictionary)).astype(np.int64)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        number = np.where(counts > 0, rank * shelves + table.column("shelf")[0].as_py() + 1, 0)
        ends = np.cumsum(pc.list_value_length(table.column("words")).to_numpy())[:-1]
        totals = [counts.sum(), (counts > 0).sum(), *np.bincount(np.minimum(counts, _TRUSTED + 2), minlength=_TRUSTED + 3)]
        return pa.table({
            "block": table.column("block"), "shelf": table.column("shelf"),
            "numbers": [squeeze(x) for x in np.split(number[asked], ends)],
            "counts": [squeeze(x) for x in np.split(counts[asked], ends)],
            "totals": pa.array([totals, *[None] * (len(table) - 1)], pa.list_(pa.int64()))})

    return stored.select("block", "words", "learned").mapInArrow(
        ask, "shelf long, block string, words array<string>, learned binary").groupBy("shelf").applyInArrow(
        answer, "block string, shelf long, numbers binary, counts binary, totals array<long>")


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", block_tokens: int = 4 << 20) -> DataFrame:
    """Score every whole text by what the rows where ``learn`` is true or null teach.

    ASCII capitals are folded, words end at white space, and each text ends with
    a token of its own; a null text is empty. Columns: the key, ``learned``,
    ``n_tokens``, ``n_known`` (tokens that were learned), ``train_tokens``,
    ``base_score`` (log10 probability by single words with one added to each
    count) and ``score`` (that of the model). ``block_tokens`` is about what a
    partition of the pair table gets.
    """
    spark = docs.sparkSession

    def store(frame: DataFrame, name: str) -> DataFrame:
        folder = fresh_folder(spark, name)
        frame.write.option("compression", "zstd").parquet(folder)
        return spark.read.parquet(folder)

    stored = store(_token_blocks(docs, learn, key, text), "token_blocks")
    size = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    shelves, tables = size[0] // 8 + 1, size[1] // block_tokens + 1
    numbered = store(_number_words(stored, shelves), "word_numbers")
    totals = numbered.where("totals is not null").agg(*(
        F.coalesce(F.sum(F.get("totals", F.lit(k))), F.lit(0)) for k in range(_TRUSTED + 5))).first()
    tokens, distinct, single = totals[0], totals[1], WordModel(np.array(totals[2:]), totals[0])

    def read(batch: pa.RecordBatch, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The tokens of a block, and the partition, number and count of each of its words."""
        shelf = _shelves(batch.column("words")[k].values, shelves)
        number, count = np.zeros((2, len(shelf)), np.int64)
        for part in batch.column("found")[k].as_py():
            own = shelf == part["shelf"]
            number[own], count[own] = expand(part["numbers"]), expand(part["counts"])
        return expand(batch.column("tokens")[k].as_py()), shelf, number, count

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                words, _, number, count = read(batch, k)
                pairs = list_pairs(words, number, tables)
                taken = np.repeat(batch.column("learn")[k].values.to_numpy(zero_copy_only=False), expand(batch.column("sizes")[k].as_py()))
                learned = np.bincount(pairs.place[taken & (pairs.place >= 0)], minlength=len(pairs.first))
                for table, a, b in zip(pairs.tables, pairs.bounds, pairs.bounds[1:]):
                    first, second = pairs.first[a:b], pairs.second[a:b]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([table]), batch.column("block").slice(k, 1),
                        *(pa.array([v]) for v in (_steps(number[first]), _steps(number[second]), squeeze(count[second]), squeeze(learned[a:b])))],
                        names=["table", "block", "first", "second", "seen", "taken"])

    known = numbered.groupBy("block").agg(F.collect_list(F.struct("shelf", "numbers", "counts")).alias("found"))
    folder = fresh_folder(spark, "pair_counts")
    stored.select("block", "sizes", "tokens", "learn", "words").join(known, "block").mapInArrow(
        ask, "table long, block string, first binary, second binary, seen binary, taken binary").groupBy("table").applyInArrow(
        count_pairs, _COUNTED).write.partitionBy("of").parquet(folder)
    counted = spark.read.schema(_COUNTED).parquet(folder)
    model = counted.where("of = 'table'")
    share = discounts(np.array(model.agg(*(F.coalesce(F.sum(F.get("tally", F.lit(k))), F.lit(0)) for k in range(_TRUSTED + 3))).first()))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, seen, counts in zip(*(batch.column(c).to_pylist() for c in ("first", "seen", "counts"))):
                names, own = np.unique(np.cumsum(expand(first)), return_inverse=True)
                counts = expand(counts)
                kept = np.bincount(own, share[np.minimum(counts, _TRUSTED + 1)] * counts, len(names))
                covered, shelf = np.bincount(own, single(expand(seen)), len(names)), (names - 1) % shelves
                for s in np.unique(shelf):
                    part = shelf == s
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([s]), pa.nulls(1, pa.string()), *(pa.array([v]) for v in (
                            squeeze(names[part]), squeeze(kept[part].view(np.int64)), squeeze(covered[part].view(np.int64))))],
                        names=["shelf", "block", "numbers", "a", "b"])

    def weigh(table: pa.Table) -> pa.Table:
        rows, sums = table.to_pylist(), {}
        parts = [r for r in rows if r["block"] is None]
        asked = [(r, expand(r["numbers"]), expand(r["a"])) for r in rows if r["block"] is not None]
        names = np.unique(np.concatenate([n for _, n, _ in asked]))
        for column in "ab":
            sums[column] = np.zeros(len(names))
            for r in parts:
                sums[column][np.searchsorted(names, expand(r["numbers"]))] += expand(r[column]).view(np.float64)
        found = []
        for _, numbers, counts in asked:
            at = np.searchsorted(names, numbers)
            found.append(backoff_weights(counts, sums["a"][at], sums["b"][at]))
        return pa.table({"block": [r["block"] for r, _, _ in asked], "shelf": pa.array([r["shelf"] for r, _, _ in asked], pa.int64()),
                         "extra": [squeeze(e) for e, _ in found], "weights": [squeeze(w.view(np.int64)) for _, w in found]})

    sums = model.select("first", "seen", "counts").mapInArrow(add_up, "shelf long, block string, numbers binary, a binary, b binary")
    weights = sums.unionByName(numbered.select("shelf", "block", "numbers", F.col("counts").alias("a")), allowMissingColumns=True).groupBy(
        "shelf").applyInArrow(weigh, "block string, shelf long, extra binary, weights binary")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                words, shelf, number, count = read(batch, k)
                sizes = expand(batch.column("sizes")[k].as_py())
                extra, weight = np.zeros(len(shelf), np.int64), np.ones(len(shelf))
                for part in batch.column("weighed")[k].as_py():
                    own = shelf == part["shelf"]
                    extra[own], weight[own] = expand(part["extra"]), expand(part["weights"]).view(np.float64)
                weight[number == 0] = 1.0  # nothing is known of what follows an unknown word
                pairs = list_pairs(words, number, tables)
                answers = {p["table"]: p["counts"] for p in batch.column("pairs")[k].as_py() or ()}
                times = np.concatenate([np.zeros(0, np.int64), *(expand(answers[t]) for t in pairs.tables), [0]])[pairs.place]
                before, seen = np.concatenate((words[-1:], words[:-1])), count[words]
                with np.errstate(divide="ignore", invalid="ignore"):
                    logs = np.log10(np.where(times > 0, share[np.minimum(times, _TRUSTED + 1)] * times / (count + extra)[before],
                                             weight[before] * single(seen)))
                starts = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays([
                    batch.column("keys")[k].values, batch.column("learn")[k].values, pa.array(sizes),
                    pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)), pa.array(np.full(len(sizes), tokens)),
                    pa.array(np.add.reduceat(np.log10((seen + 1) / (tokens + distinct + 1)), starts)),
                    pa.array(np.add.reduceat(logs, starts))], names=schema.names)

    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("learned", T.BooleanType()),
        *(T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known", "train_tokens")),
        *(T.StructField(n, T.DoubleType()) for n in ("base_score", "score"))])
    answers = counted.where("of = 'block'").groupBy("block").agg(F.collect_list(F.struct("table", "counts")).alias("pairs"))
    weighed = weights.groupBy("block").agg(F.collect_list(F.struct("shelf", "extra", "weights")).alias("weighed"))
    return stored.drop("n", "learned").join(known, "block").join(weighed, "block").join(answers, "block", "left").mapInArrow(score, schema)
