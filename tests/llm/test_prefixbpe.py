"""Prefix encoding gives the ids of the rank file's own library."""

import base64
import hashlib
import os
import random

import tiktoken

from beatgrid.llm import prefixbpe
from beatgrid.llm.pieces import SPLIT_PATTERN

TEXTS = ["", None, "aaaaaaaaaaaaaaaaaaaaaaaa", "Größe, l'été déjà!  the  and\r\n\n x", "中文字符 и кириллица 😀😀", " " * 70, "ab" * 3000,
         "'s 'S don't 1234567 $$$***    end ", "the the the"]


def ranks_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="utf-8") as file:
        return file.read()


def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks_text().splitlines())}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_of_random_letters_equal_the_library():
    coder, want, rng = prefixbpe.PrefixCoder(prefixbpe.read_ranks(ranks_text())), library(), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("aeinorstéß ") for _ in range(rng.randint(1, 25))).replace(" ", "")
        assert not text or coder.encode(text.encode()) == want.encode_ordinary(text)


def test_appends_and_edits_equal_a_new_encoding():
    coder, rng = prefixbpe.PrefixCoder(prefixbpe.read_ranks(ranks_text())), random.Random(4)
    data = b"".join(rng.choice([b"tion", b"an", b"the", b"e", b"und"]) for _ in range(300))
    last = coder.last_tokens(data)
    for start, end, new in [(len(data), len(data), b"ing"), (40, 47, b"schen"), (0, 3, b""), (500, 500, b"x")]:
        data, last = coder.edit(data, last, start, end, new)
        assert last == coder.last_tokens(data)
    assert b"".join(coder._bytes(t) for t in coder.tokens(data, last)) == data


def test_whole_texts_round_trip(spark):
    docs = spark.createDataFrame([(k, t, b"x") for k, t in enumerate(TEXTS)], "doc_id long, text string, ids binary")
    encoded = prefixbpe.encode_texts(docs, ranks_text())
    decoded = {r.doc_id: bytes(r.decoded) for r in prefixbpe.decode_ids(encoded, ranks_text()).collect()}
    digests = {r.doc_id: r for r in prefixbpe.id_digests(encoded, 50_256).collect()}
    for k, text in enumerate(TEXTS):
        ids = library().encode_ordinary(text or "")
        assert decoded[k] == (text or "").encode()
        assert digests[k].n_tokens == len(ids)
        assert digests[k].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert prefixbpe.encode_texts(docs.where("false"), ranks_text()).count() == 0
