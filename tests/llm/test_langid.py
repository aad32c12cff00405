"""The language network: exact gradients, and accuracy on texts it has not seen."""

import random

import numpy as np

from beatgrid.llm import langid

WORDS = {"en": "the and that with from have this were which their would about".split(),
         "de": "und nicht eine schön über werden größe auch sich zwischen durch für".split()}


def test_gradients_equal_small_changes():
    rng = np.random.default_rng(1)
    net = langid.Network(*(w.astype(float) for w in langid.Network.new(3, 2, 1)))
    words, languages = rng.integers(97, 102, (6, 5)), rng.integers(0, 2, 6)

    def loss():
        chance, _ = langid.label_bytes(words, net)
        return -np.log(chance[np.arange(6), :, languages]).mean()

    found = langid.gradients(words, languages, net)
    for weight, slope in zip(net, found):
        for place in [np.unravel_index(i, weight.shape) for i in np.argsort(-abs(slope), axis=None)[:5]]:
            old = weight[place]
            weight[place] = old + 1e-3
            more = loss()
            weight[place] = old - 1e-3
            less = loss()
            weight[place] = old
            assert abs((more - less) / 2e-3 - slope[place]) < 2e-4


def test_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    rows = [(k, lang, " ".join(rng.choices(WORDS[lang], k=rng.randint(4, 30)))) for k, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    net, names = langid.fit(docs.where("doc_id < 80"))
    unseen = docs.where("doc_id >= 80").unionByName(spark.createDataFrame(
        [(900, None, None), (901, "en", ""), (902, "en", "123 !?"), (903, "de", "größe " * 9000)], docs.schema))
    found = {r.doc.doc_id: (r.doc.lang, r.language, r.probability) for r in langid.predict(unseen, net, names).collect()}
    assert [found[k][1] for k in (900, 901, 902, 903)] == ["und"] * 3 + ["de"]
    assert all(0 <= p <= 1 for _, _, p in found.values())
    assert np.mean([a == b for k, (a, b, _) in found.items() if k < 900]) > 0.9
    nothing = langid.predict(unseen, *langid.fit(docs.where("false"))).collect()
    assert {r.language for r in nothing} == {"und"}


def test_every_language_is_learned(spark):
    rng = random.Random(5)
    # long texts only, then more languages than a sample of a few hundred texts has places for
    long = [(k, lang, " ".join(rng.choices(WORDS[lang], k=2000))) for k, lang in enumerate(["en", "de"] * 6)]
    docs = spark.createDataFrame(long, "doc_id long, lang string, text string")
    found = langid.predict(docs, *langid.fit(docs)).collect()
    assert all(r.language == r.doc.lang for r in found)
    many = spark.createDataFrame([(k, f"l{k % 230:03}", f"word{k}") for k in range(460)], docs.schema)
    net, names = langid.fit(many, most_texts=100)
    assert names == [f"l{k:03}" for k in range(230)] and net.bias.shape == (230,)
