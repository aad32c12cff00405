"""Tell the language of a text with a bidirectional recurrent network over bytes.

Two gated recurrent layers read each word with its spaces, one from either end,
and every byte gets a probability for each language. A document's probabilities
are pooled over all its bytes. As the network starts anew at each word, equal
words get equal labels; so each distinct word of a batch is read once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.llm.pieces import blocks, cut, utf8
from beatgrid.session import stored

#: Longer words are read in parts of this many bytes.
LONGEST = 32
UNKNOWN = "und"


class Network(NamedTuple):
    """Weights; the first axis of each layer's arrays is the direction."""

    inputs: np.ndarray   # 2 x 256 x 3H, what each byte adds to the gates
    hidden: np.ndarray   # 2 x H x 3H
    output: np.ndarray   # 2H x languages
    bias: np.ndarray     # languages

    @classmethod
    def new(cls, size: int, languages: int, seed: int) -> Network:
        draw = np.random.default_rng(seed).normal
        shapes = ((2, 256, 3 * size), 0.3), ((2, size, 3 * size), size**-0.5), ((2 * size, languages), size**-0.5)
        return cls(*(draw(0, s, shape).astype(np.float32) for shape, s in shapes), np.zeros(languages, np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _layer(words: np.ndarray, inputs: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction, words x steps x H, and what the backward pass needs."""
    size = hidden.shape[0]
    state, states, kept = np.zeros((len(words), size), np.float32), [], []
    for step in range(words.shape[1]):
        x, h = inputs[words[:, step]], state @ hidden
        gates = _sigmoid(x[:, :2 * size] + h[:, :2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        fresh = np.tanh(x[:, 2 * size:] + reset * h[:, 2 * size:])
        kept.append((state, update, reset, fresh, h[:, 2 * size:]))
        state = fresh + update * (state - fresh)
        states.append(state)
    return np.stack(states, axis=1), kept


def label_bytes(words: np.ndarray, net: Network) -> tuple[np.ndarray, tuple]:
    """Probabilities of each language for every byte of words of one length."""
    ahead, kept = _layer(words, net.inputs[0], net.hidden[0])
    back, kept_back = _layer(words[:, ::-1], net.inputs[1], net.hidden[1])
    states = np.concatenate((ahead, back[:, ::-1]), axis=2)
    scores = states @ net.output + net.bias
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True), (states, kept, kept_back)


def gradients(words: np.ndarray, languages: np.ndarray, net: Network) -> Network:
    """Backpropagation through time of the mean cross-entropy of all bytes."""
    chance, (states, *kept) = label_bytes(words, net)
    slope = chance.copy()
    slope[np.arange(len(words)), :, languages] -= 1
    slope /= words.size
    size, found = net.hidden.shape[1], Network(*map(np.zeros_like, net))
    found.output[:] = np.einsum("wsh,wsl->hl", states, slope)
    found.bias[:] = slope.sum(axis=(0, 1))
    inward = slope @ net.output.T
    for side, (order, memory) in enumerate(((words, kept[0]), (words[:, ::-1], kept[1]))):
        own = inward[..., :size] if side == 0 else inward[:, ::-1, size:]
        later = np.zeros((len(words), size), np.float32)
        for step in reversed(range(words.shape[1])):
            state, update, reset, fresh, mixed = memory[step]
            total = own[:, step] + later
            d_fresh = total * (1 - update) * (1 - fresh**2)
            d_update = total * (state - fresh) * update * (1 - update)
            d_reset = d_fresh * mixed * reset * (1 - reset)
            d_hidden = np.concatenate((d_update, d_reset, d_fresh * reset), axis=1)
            np.add.at(found.inputs[side], order[:, step], np.concatenate((d_update, d_reset, d_fresh), axis=1))
            found.hidden[side] += state.T @ d_hidden
            later = total * update + d_hidden @ net.hidden[side].T
    return found


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and bytes of the words of each length; longer ones come in parts of ``LONGEST`` bytes."""
    data, ends = utf8(words)
    sizes = np.diff(ends)
    parts = -(-sizes // LONGEST)
    places = np.repeat(np.arange(len(sizes)), parts)
    nth = np.arange(len(places)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, sizes = ends[places] + nth * LONGEST, np.minimum(LONGEST, sizes[places] - nth * LONGEST)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        yield places[own], data[starts[own, None] + np.arange(size)]


def train(texts: list[str], languages: list[int], number: int, size: int = 16, steps: int = 700, batch: int = 512,
          rate: float = 0.01, seed: int = 0) -> Network:
    """Fit a network to whole texts with a language each, by Adam on the words of one length at a time."""
    column = pa.array(texts, pa.large_string())
    words, firsts = cut(*utf8(column))
    label = np.repeat(np.asarray(languages), np.diff(firsts))
    groups = [(own, label[places]) for places, own in by_length(words)]
    net, rng = Network.new(size, number, seed), np.random.default_rng(seed)
    share = np.array([own.size for own, _ in groups], float)
    first, second = Network(*map(np.zeros_like, net)), Network(*map(np.zeros_like, net))
    for step in range(1, steps + 1):
        own, label = groups[rng.choice(len(groups), p=share / share.sum())]
        chosen = rng.integers(0, len(own), batch)
        pace = rate * (1 - step / (steps + 1))
        for weight, slope, m, v in zip(net, gradients(own[chosen], label[chosen], net), first, second):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            weight -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def fit(docs: DataFrame, label: str = "lang", text: str = "text", most_texts: int = 1500,
        most_chars: int = 4000) -> tuple[Network, list[str]]:
    """A network and its languages, from the labelled rows of ``docs``.

    Every language with a text is learned, from about ``most_texts`` texts that
    are shared evenly among the languages, at least one each: those of lowest
    hash. Of a longer text it reads ``most_chars`` characters from the middle.
    That bounds the time and what reaches Spark's driver.
    """
    own = F.col(text)
    middle = F.greatest(F.floor((F.length(own) - most_chars) / 2), F.lit(0)).cast("int") + 1
    usable = docs.where(F.col(label).isNotNull() & (F.length(own) > 0)).select(
        F.col(label).alias("label"), F.xxhash64(own).alias("hash"), own.substr(middle, F.lit(most_chars)).alias("text"))
    sizes = stored(usable.groupBy("label").agg(F.approx_count_distinct("hash").alias("texts")), "languages")
    share = -(-most_texts // max(sizes.count(), 1))
    # of a language with very many texts only some hashes can be among the lowest; those of all copies are equal
    low = F.col("hash") / 2.0**64 + 0.5 < 8.0 * share / F.greatest("texts", F.lit(1))
    order = Window.partitionBy("label").orderBy("hash")
    rows = usable.join(sizes, "label").where(low).select("label", "hash", "text").dropDuplicates(["label", "hash"]).withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= share).orderBy("label", "hash").collect()
    names = sorted({r.label for r in rows})
    if not names:
        return Network.new(1, 1, 0), []
    return train([r.text for r in rows], [names.index(r.label) for r in rows], len(names)), names


def predict(docs: DataFrame, net: Network, names: list[str], text: str = "text") -> DataFrame:
    """The documents, as the struct ``doc``, with ``language`` and its ``probability``.

    Each byte of the whole text counts, pooled by the mean logarithm. A text
    that is null or has no letter gets ``und`` and 0.
    """
    chosen = docs.select(F.struct("*").alias("doc"), F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"))
    schema = T.StructType([chosen.schema["doc"], T.StructField("language", T.StringType()), T.StructField("probability", T.DoubleType())])

    some = max(4096 * 16 // max(len(names), 16), 1)  # words at a time; their probabilities take memory for each language

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                words, firsts = cut(*utf8(texts))
                coded = pc.dictionary_encode(words)
                sums = np.zeros((len(coded.dictionary) + 1, len(names) or 1))
                for places, own in by_length(coded.dictionary):
                    for k in range(0, len(own), some):
                        chance, _ = label_bytes(own[k:k + some], net)
                        np.add.at(sums, places[k:k + some], np.log(chance + 1e-6).sum(axis=1))
                # one language at a time, as a text can have far more words than a block has distinct ones
                order = coded.indices.to_numpy()
                whole = (np.concatenate(([0.0], np.cumsum(own[order]))) for own in sums.T)
                pooled = np.stack([np.diff(w[firsts]) for w in whole], axis=1) / np.maximum(np.diff(utf8(texts)[1]), 1)[:, None]
                pooled = np.exp(pooled - pooled.max(axis=1, keepdims=True))
                pooled /= pooled.sum(axis=1, keepdims=True)
                sure = texts.is_valid().to_numpy(zero_copy_only=False) & bool(names)
                best = pooled.argmax(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc").slice(first, len(texts)),
                    pa.array([names[b] if s else UNKNOWN for b, s in zip(best, sure)], pa.string()),
                    pa.array(np.where(sure, pooled[np.arange(len(best)), best], 0.0))], names=schema.names)

    return chosen.mapInArrow(label, schema)

