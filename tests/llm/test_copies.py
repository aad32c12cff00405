"""Grace hashing finds the same copies as a plain dictionary."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from beatgrid.llm.copies import drop_copies, group_copies

TEXTS = ["", None, " \n", "a b", "ab", "a\tb ", "é x", "éx", " ab", "long " * 400, "long" * 400, "A b", "other"]


def rows():
    return [(k, TEXTS[k % len(TEXTS)], k) for k in range(60)] + [(100 + k, f"text {k} " * 30, 0) for k in range(40)]


@pytest.mark.parametrize("memory", [300, 3000, 1 << 26])
def test_groups_equal_a_dictionary_whatever_the_memory(spark, memory):
    want = {}
    for k, text, _ in rows():
        want.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), k))
    docs = spark.createDataFrame(rows(), "doc_id long, text string, row long").repartition(3, "row")
    found = group_copies(docs, memory=memory).select("doc.doc_id", "keep", "group_size", "kept", "content_sha256").collect()
    assert len(found) == 100
    by_id = {r.doc_id: r for r in found}
    for content, group in want.items():
        for _, k in group:
            assert by_id[k][1:] == (min(group)[1], len(group), k == min(group)[1],
                                    hashlib.sha256(content.encode()).hexdigest())


def test_odd_rows_keep_all_columns(spark):
    docs = spark.createDataFrame([(1, "a", 1.5), (1, "a", 1.5), (None, "a", 2.0), (None, "b", None), (None, "b", None)],
                                 "doc_id long, text string, hash double")
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == [(1, "a", 1.5), (None, "b", None)]
    assert drop_copies(docs.where(F.lit(False))).count() == 0
