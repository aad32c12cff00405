"""Phrases and scores equal those of plain counting."""

import random
import re
from collections import Counter

import pytest

from beatgrid.llm.phrases import collocations, frequent_phrases


def plain(rows, longest, least, top, percent):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang or "und", *words[k:k + n]) for k in range(len(words) - n + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(1_000_000 * a * a // (l * r), k, l, r) for k in range(1, len(words))
                    for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])]]
            longer = [b for (other, *more), b in counts.items() if other == lang and len(more) > len(words) and b >= least
                      and any(more[k:k + len(words)] == words for k in range(len(more)))]
            if not any(100 * b >= percent * a for b in longer):
                score, _, l, r = min(cuts)
                found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, k, p.decode(), -a, l, r, totals[lang], -score) for lang, own in found.items()
            for k, (score, a, p, l, r) in enumerate(sorted(own)[:top], 1)}


def texts(seed):
    draw = random.Random(seed)
    words = ["the", "The", "a", "of", "é", "New", "York", "city", "x-ray", " ", "z" * 90, "'s"]
    found = [(draw.choice(["en", "en", "en", "de", None]), "".join(
        draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", ""]) for _ in range(draw.randrange(40))))
        for _ in range(120)]
    return found + [("en", None), ("fr", ""), ("fr", " .\n"), (None, "one word"), ("en", "new york city " * 300), ("xx", "a b " * 7)] * 2


@pytest.mark.parametrize("longest, least, shards, bits", [(3, 10, 3, 16), (4, 5, 2, 9), (2, 3, 1, 20)])
def test_phrases_equal_plain_counting(spark, longest, least, shards, bits):
    docs = spark.createDataFrame(texts(least), "lang string, text string").repartition(5)
    found = collocations(frequent_phrases(docs, longest, least, shards, bits=bits), top=25, percent=50)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain(texts(least), longest, least, 25, 50)


def test_no_rows(spark):
    docs = spark.createDataFrame([(None, None)], "lang string, text string")
    assert collocations(frequent_phrases(docs)).count() == 0
    assert collocations(frequent_phrases(docs.where("false"))).count() == 0
