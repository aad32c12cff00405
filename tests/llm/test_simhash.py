"""Fingerprints and groups equal a search over all pairs."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from beatgrid.llm import simhash


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_by_definition():
    for text in ["", " \n", "One", "one two", "ÀB c d E f\x0bg", "word " * 900, "a b c d e f g h"]:
        assert simhash.fingerprint(text.encode()) % (1 << 64) == slow_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 3])
def test_any_near_pair_meets_under_a_mask(radius):
    rng = random.Random(2)
    for turn in range(3):
        masks = simhash.covering_masks(radius, turn)
        for _ in range(500):
            flips = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(flips & m == 0 for m in masks)


@pytest.mark.parametrize("largest", [40, 8192])
def test_links_connect_what_all_pairs_connect(spark, largest):
    rng = random.Random(7)
    values = {rng.getrandbits(63) for _ in range(40)}
    for v in list(values):
        for _ in range(rng.randint(0, 12)):
            v ^= sum(1 << b for b in rng.sample(range(63), rng.randint(1, 4)))
            values.add(v)
    dense = rng.getrandbits(63)  # more values than a bucket may hold
    values |= {dense ^ 1 << b for b in range(63)}
    values = sorted(values)

    def groups(links):
        label = {v: v for v in values}
        changed = True
        while changed:
            changed = False
            for a, b in links:
                low = min(label[a], label[b])
                changed |= label[a] != low or label[b] != low
                label[a] = label[b] = low
        return label

    points = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [tuple(r) for r in simhash.near_links(points, 3, largest).collect()]
    pairs = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    assert all((a ^ b).bit_count() <= 3 for a, b in found)
    assert groups(found) == groups(pairs)


def test_groups_and_odd_rows(spark):
    base = " ".join(f"w{k}" for k in range(300))
    rows = [(5, base), (2, base + " more"), (9, "quite another text here"), (None, ""), (7, None), (8, " \n"), (8, "x")]
    docs = spark.createDataFrame([(*r, "e") for r in rows], "doc_id long, text string, fingerprint string")
    found = {(r.doc_id, r.fingerprint): r.component for r in simhash.near_groups(docs).collect()}
    assert {c for (k, _), c in found.items() if k in (2, 5)} == {2}
    assert {c for (_, f), c in found.items() if f == 0} == {7}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(2, base + " more"), (7, None), (8, "x"),
                                                                  (9, "quite another text here")]
    assert simhash.keep_one(docs.where(F.lit(False))).count() == 0
