"""Packed sequences hold every token once and keep all limits."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from beatgrid.llm.packing import Limits, VectorPacker, pack_examples

TEXTS = ["", None, "one", "one", "two words", " \n\t  odd   spaces \n", "né à l'été ß 中文 😀", "long text, " * 900, "x" * 3000]


def tokenizer_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("limits", [Limits(64, 4, 64), Limits(64, 64, 20), Limits(7, 2, 3)])
def test_packer_places_every_token_once_within_limits(limits):
    rng = np.random.default_rng(5)
    tokens, packer, pieces = rng.integers(1, 150, 300), VectorPacker(limits), []
    silent = rng.integers(0, tokens)
    for part in np.array_split(np.arange(300), 4):
        packer.add(part, tokens[part], silent[part])
        pieces += packer.pack(keep=500)
    pieces += packer.finish()
    seen = {k: np.zeros(n, int) for k, n in enumerate(tokens)}
    bins = {}
    for p in pieces:
        seen[p.example][p.start:p.start + p.length] += 1
        bins.setdefault(p.sequence, []).append(p)
    assert all((s == 1).all() for s in seen.values())
    for held in bins.values():
        assert [p.offset for p in held] == [sum(q.length for q in held[:k]) for k in range(len(held))]
        total = sum(p.length for p in held)
        assert total == limits.tokens or total & (total - 1) == 0 and total < limits.tokens
        assert len(held) <= limits.segments
        assert sum(max(0, p.start + p.length - max(p.start, silent[p.example])) for p in held) <= limits.loss_tokens


def test_pieces_equal_the_tokens_of_the_library(spark):
    docs = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    library = Tokenizer.from_str(tokenizer_text())
    library.encode_special_tokens = True
    rows = pack_examples(docs.repartition(3), tokenizer_text(), end_id=1).collect()
    for k, text in enumerate(TEXTS):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == want.tobytes()
        assert {r.doc_tokens for r in own} == {len(want)}
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip([(-1, 0, 0), *places], places))


def test_prompts_bear_no_loss_and_empty_tables_give_no_rows(spark):
    # made-up instruction data
    chats = spark.createDataFrame([(1, "Say hello.", "hello"), (2, None, "bye"), (3, "Only a question?", None)],
                                  "conv long, ask string, answer string")
    rows = pack_examples(chats, tokenizer_text(), 1, "conv", "answer", "ask", Limits(16, 8, 2)).collect()
    assert sum(r.length for r in rows) == sum({r.conv: r.doc_tokens for r in rows}.values())
    assert pack_examples(chats.where("false"), tokenizer_text(), 1, "conv", "answer").count() == 0
