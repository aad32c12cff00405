"""The word-pair model: sums to one, equals a plain version, and beats single words on unseen texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatgrid.llm import katz


def tokens_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), katz.END]


def turing(counts):
    """What stays of each count from 1 to 5, by Good and Turing."""
    n, shares = Counter(counts.values()), {}
    for r in range(1, 6):
        try:
            tail = 6 * n[6] / n[1]
            share = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
        except ZeroDivisionError:
            share = 0
        shares[r] = share if 0 < share < 1 else 1 - 1 / (r + 1)
    return lambda count: count * shares.get(count, 1)


def plain_model(texts):
    single, pairs = Counter(), Counter()
    for text in texts:
        own = tokens_of(text)
        single.update(own)
        pairs.update(zip([katz.END, *own], own))
    left, total_words = turing(single), single.total()
    kept_words = sum(map(left, single.values()))
    unknown = max(total_words - kept_words, 0.5) / total_words
    alone = lambda w: left(single[w]) * (1 - unknown) / kept_words if w in single else unknown
    left_of_pair, after = turing(pairs), {}
    for (a, b), n in pairs.items():
        after.setdefault(a, {})[b] = n

    def probability(a, b):
        if a not in after:
            return alone(b)
        own = after[a]
        total, kept = sum(own.values()), sum(map(left_of_pair, own.values()))
        total += total - kept < 1e-9
        if b in own:
            return left_of_pair(own[b]) / total
        return (1 - kept / total) / (1 - sum(map(alone, own))) * alone(b)
    return single, probability


TEXTS = ["", None, "The cat sat", "the CAT sat on the mat", "the dog sat on the log\n\nthe end", "É é\x1fx", "a a a a a a a a"]


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choice("the cat dog sat on mat log a big red".split()) for _ in range(rng.randint(1, 30))) for _ in range(60)]
    rows = [(k, t, k % 4 != 1, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, use boolean, n_tokens string").repartition(3)
    single, probability = plain_model([t for _, t, use, _ in rows if use])
    found = katz.score_texts(docs, F.col("use")).collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens_of(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in single for t in own), single.total())
        assert r.base_score == pytest.approx(sum(math.log10((single[t] + 1) / (single.total() + len(single) + 1)) for t in own))
        assert r.score == pytest.approx(sum(math.log10(probability(a, b)) for a, b in zip([katz.END, *own], own)))


def test_probabilities_sum_to_one():
    single, probability = plain_model(TEXTS)
    for first in [*single, "unknown"]:
        assert sum(probability(first, w) for w in [*single, "unknown"]) == pytest.approx(1)


def test_results_do_not_depend_on_the_partitions(spark):
    docs = spark.createDataFrame([(k, " ".join(f"w{(k * j) % 23}" for j in range(40))) for k in range(80)], "doc_id long, text string")
    assert katz.score_texts(docs.where("false"), F.lit(True)).count() == 0
    nobody = katz.score_texts(docs, F.lit(False)).first()
    assert (nobody.train_tokens, nobody.n_known) == (0, 0)
    several = katz.score_texts(docs, F.lit(True), block_tokens=500).collect()
    single = {r.doc_id: r.score for r in katz.score_texts(docs, F.lit(True)).collect()}
    assert {r.doc_id: r.score for r in several} == pytest.approx(single)
    assert len(several) == 80 and all(math.isfinite(r.score) for r in several)
    assert sum(r.score for r in several) > sum(r.base_score for r in several)


def test_pairs_of_a_common_word_are_spread():
    """One word stands before every other token; no partition gets much more than its part."""
    tokens = np.stack([np.zeros(20000, np.int64), np.arange(20000) + 1]).T.ravel()
    pairs = katz.list_pairs(tokens, np.arange(20001) * 7 + 1, 16)
    assert len(pairs.first) == 40000 and len(pairs.tables) == 16
    assert np.diff(pairs.bounds).max() < 1.2 * 40000 / 16


def test_long_text_and_clashing_names(spark):
    long = "one two three two " * 300_000
    docs = spark.createDataFrame([(1, long, 0, "x"), (2, "two three", 1, "y")], "doc_id long, text string, block int, score string")
    found = {r.doc_id: r for r in katz.score_texts(docs, F.col("doc_id") == 1).collect()}
    assert (found[1].n_tokens, found[2].n_tokens, found[2].n_known) == (1_200_001, 3, 3)
    assert found[1].score > found[1].base_score
