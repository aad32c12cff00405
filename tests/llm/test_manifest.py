"""Digests and proofs equal those of a tree that plain Python builds."""

import hashlib
import zlib

import pytest

from beatgrid.llm import queries
from beatgrid.llm.manifest import build_manifest, folded


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout):
    """The root of the nodes, and for each of them the siblings before and after it on every level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(own):
            first = k - k % fanout
            paths[leaf].append((nodes[first:k], nodes[k + 1:first + fanout]))
        nodes = [digest(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
        own = [k // fanout for k in own]
    return nodes[0], paths


def plain(rows, fanout=16):
    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    own, paths = {}, {}
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        own[name], found = climb([leaf(r) for r in ordered], fanout)
        for row, path in zip(ordered, found):
            paths.setdefault(row, path)
    root, tops = climb([own[n] for n in names], fanout)
    result = []
    for row in rows:
        path = paths[row] + tops[names.index(row[1])]
        text = row[4]
        if row[0] is not None and text and zlib.crc32(str(row[0]).encode()) % 5 == 0:
            text = "".join(c.lower() if c.isascii() else c for c in text)
        at = leaf((*row[:4], text))
        for before, after in path:
            at = digest(*before, at, *after)
        result.append((row[0], leaf(row), own[row[1]], root, digest(*(d for b, a in path for d in b + a)), at, at == root))
    return sorted(result, key=str)


def rows():
    texts = ["Some Text", "", None, "lower", "ÀB\n", "1:a"]
    found = [(k, "hot", "en", 3, texts[k % 6]) for k in range(300)]  # three levels
    found += [(1000 + k, f"site {k % 20}", None, None, texts[k % 5]) for k in range(45)]
    return found + [(5, None, "en", 0, "Null Source"), (None, "", "en", 0, "X"), (None, "", "en", 0, "X"), (7, "é", None, None, None)]


def test_manifest_equals_a_plain_tree(spark, tmp_path):
    columns = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows(), columns).repartition(7).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.document_manifest(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = [tuple(r) for r in found.collect()]
    assert sorted(found, key=str) == plain(rows())
    assert {r[-1] for r in found} == {True, False}


@pytest.mark.parametrize("count", [0, 1, 2, 9])
def test_binary_trees_and_few_rows(spark, count):
    docs = spark.createDataFrame([("g", k, digest(str(k)), "place") for k in range(count)], "g string, k long, d string, tree string")
    found = build_manifest(docs, "g", "k", "d", fanout=2)
    assert found.columns == ["g", "k", "d", "tree", "subroot", "root", "proof"]
    found = found.select("root", folded(found["d"], found["proof"])).collect()
    want = climb([digest(str(k)) for k in range(count)], 2)[0] if count else None
    assert [tuple(r) for r in found] == [(want, want)] * count
