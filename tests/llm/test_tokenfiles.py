"""Token files read back as the library's ids, in order of the document ids."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from beatgrid.llm import tokenfiles
from beatgrid.session import fresh_folder

TEXTS = ["", None, "Two Words", "DON'T stop, it's 1234", "Größe ÉTÉ à l'été n̈ ſ K", "中文 😀\n\n\tend ", "Ab, " * 5000, "z" * 400]


def tokenizer_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_files_hold_all_documents_in_order(spark):
    keys = [k * 7 - 9 for k in range(len(TEXTS) * 3)]
    rows = [(k, TEXTS[n % len(TEXTS)], "extra") for n, k in enumerate(keys)]
    random.Random(1).shuffle(rows)
    folder = fresh_folder(spark, "test")
    tokenfiles.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5),
                                 folder, tokenizer_text(), end_id=2)
    library = Tokenizer.from_str(tokenizer_text())
    library.encode_special_tokens = True
    found = {r.key: r for r in tokenfiles.read_token_files(spark, folder, most_ids=100).collect()}
    assert sorted(found) == keys
    start, text_of = 0, {k: t for k, t, _ in rows}
    for k in keys:
        want = np.array([*library.encode(text_of[k] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[k].start, found[k].n_tokens, bytes(found[k].ids)) == (start, len(want), want.tobytes())
        start += len(want)


def test_null_and_repeated_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b"), (None, None)], "doc_id long, text string")
    for part, want in ((docs, [None, None, 3, 3]), (docs.where("false"), [])):
        folder = fresh_folder(spark, "test")
        tokenfiles.write_token_files(part, folder, tokenizer_text(), end_id=2)
        assert [r.key for r in tokenfiles.read_token_files(spark, folder).orderBy("start").collect()] == want
