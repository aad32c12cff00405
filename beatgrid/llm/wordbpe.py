"""Byte-pair encoding of many words at once, for tokenizer files of the ``tokenizers`` library.

``WordTokenizer`` gives the ids of that library. Plain words (Latin letters,
perhaps after a space) are merged together in numpy; every other piece goes
through the library itself.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from beatgrid.llm.pieces import SPLIT_PATTERN, utf8

_NEVER = np.int32(1 << 30)


def _byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def rank_encoding(text: str) -> tiktoken.Encoding:
    """A byte-level tokenizer of the ``tokenizers`` library as merge ranks, which encode the same and faster.

    ``text`` is its JSON file. This needs what such files have as a rule: no
    normalizer, the common split pattern, and ids in the order of the merges.
    """
    spec = json.loads(text)
    vocabulary, pairs = spec["model"]["vocab"], spec["model"]["merges"]
    made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in pairs]
    step = spec["pre_tokenizer"]
    if (spec["normalizer"] or spec["model"]["end_of_word_suffix"] or made != sorted(made)
            or (step["type"], step["add_prefix_space"], step["use_regex"]) != ("ByteLevel", False, True)):
        raise ValueError("this tokenizer can't be used by rank")
    byte_of = {s: b for b, s in enumerate(_byte_symbols())}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items() if t not in special}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class WordTokenizer:
    """Encodes string pieces with a byte-level tokenizer given as the text of its JSON file.

    ``longest`` is the size in bytes up to which words are merged together.
    """

    def __init__(self, text: str, longest: int = 48):
        self._library = Tokenizer.from_str(text)
        self._library.encode_special_tokens = True
        self._longest = longest
        self.size = self._library.get_vocab_size()
        spec = json.loads(text)
        model = spec["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        #: A tokenizer with a mark for the end of a word drops white space and folds capitals.
        self.lower = bool(suffix)
        symbols = _byte_symbols()
        self._inner = np.array([vocabulary[s] for s in symbols], np.int32)
        self._last = np.array([vocabulary[s + suffix] for s in symbols], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(vocabulary[a] << 20) + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self._made = np.array([vocabulary[a + b] for a, b in pairs], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 20) + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NEVER)

    def _plain(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which pieces hold letters only, after one space at most."""
        before = np.concatenate((np.zeros(1, np.uint8), data[:-1]))
        after = np.concatenate((data[1:], np.zeros(1, np.uint8)))
        small = (data >= 97) & (data <= 122)
        letter = small if self.lower else small | ((data >= 65) & (data <= 90))
        accented = (data >= (0x9F if self.lower else 0x80)) & (data <= 0xBF) & (data != 0x97) & (data != 0xB7)
        letter |= (before == 0xC3) & accented
        letter |= (data == 0xC3) & (after >= (0x9F if self.lower else 0x80)) & (after != 0x97) & (after != 0xB7)
        letter[starts[(data[starts] == 32)]] = True
        odd = np.concatenate((np.zeros(1, np.int64), np.cumsum(~letter)))
        size = ends - starts
        return (odd[ends] == odd[starts]) & (size > 1) & (size <= self._longest)

    def _merge(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in rows, filled up with -1, and their number.

        Each step handles all words that now have ``size`` symbols: the pair of
        lowest rank is merged, which leaves a word of one symbol less for the
        next step; a word without a known pair is done.
        """
        found = np.full((len(starts), int(sizes.max(initial=1))), -1, np.int32)
        counts = np.ones(len(starts), np.int64)
        words, symbols = np.zeros(0, np.int64), np.zeros((0, found.shape[1] + 1), np.int32)
        ranks = np.zeros((0, found.shape[1]), np.int32)
        for size in range(found.shape[1], 0, -1):
            new = np.flatnonzero(sizes == size)
            fresh = self._inner[data[starts[new, None] + np.arange(size)]]
            fresh[:, -1] = self._last[data[starts[new] + size - 1]]
            words = np.concatenate((words, new))
            symbols = np.concatenate((symbols[:, :size], fresh))
            ranks = np.concatenate((ranks[:, :size - 1], self._rank(fresh[:, :-1], fresh[:, 1:])))
            if size == 1:
                found[words, 0] = symbols[:, 0]
                break
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(at)), at]
            done = lowest == _NEVER
            found[words[done], :size] = symbols[done]
            counts[words[done]] = size
            go = ~done
            words, symbols, ranks, at, lowest = words[go], symbols[go], ranks[go], at[go], lowest[go]
            row = np.arange(len(at))
            symbols[row, at] = self._made[lowest]
            left = np.ones(symbols.shape, bool)
            left[row, at + 1] = False
            symbols = symbols[left].reshape(len(at), size - 1)
            ranks = ranks[left[:, 1:]].reshape(len(at), size - 2)
            inner = at > 0
            ranks[row[inner], at[inner] - 1] = self._rank(symbols[row[inner], at[inner] - 1], symbols[row[inner], at[inner]])
            inner = at < size - 2
            ranks[row[inner], at[inner]] = self._rank(symbols[row[inner], at[inner]], symbols[row[inner], at[inner] + 1])
        return found, counts

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in order, and the number of ids of each."""
        data, ends = utf8(pa.array(pieces, pa.large_string()))
        starts, ends = ends[:-1], ends[1:]
        lengths = np.zeros(len(pieces), np.int64)
        plain = self._plain(data, starts, ends) if len(data) else np.zeros(len(pieces), bool)
        rest = np.flatnonzero(~plain)
        others = [e.ids for e in self._library.encode_batch_fast([pieces[k] for k in rest], add_special_tokens=False)]
        lengths[rest] = [len(ids) for ids in others]
        first, last = starts[plain], ends[plain]
        if self.lower:
            first = first + (data[first] == 32)
        rows, lengths[plain] = self._merge(data, first, last - first)
        flat = np.zeros(int(lengths.sum()), np.uint32)
        from_rows = np.repeat(plain, lengths)
        flat[from_rows] = rows[rows >= 0]
        flat[~from_rows] = np.fromiter((i for ids in others for i in ids), np.uint32)
        return flat, lengths
