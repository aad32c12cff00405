"""Line rules, line spread and secrets against plain Python versions."""

import random
import re

from pyspark.sql import functions as F

from beatgrid.llm import credentials, linerules, sitespread

PROSE = "\n".join(f"The {w} of a plain text says something about {w} again, and then it ends." for w in
                  ("sea", "hill", "road", "wind", "town"))


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    marked = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(marked))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(6)
    texts = ["", None, "\n \n", "a " * 40, PROSE, PROSE + "\n" + PROSE, "😀 é # | x\x0by\x1fz", "one two three four five six seven eight"]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randint(5, 60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lines", F.lit("clash"))
    for r in linerules.judge_lines(docs).collect():
        want = measures(texts[r.doc.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_rules_remove_junk_lines_and_keep_prose(spark):
    menu = "Home | News | Sport | Shop | Help"
    texts = {1: PROSE, 2: f"{PROSE}\n{menu}\nWe use it. All rights reserved.", 3: "\n".join([menu] * 3 + [PROSE[:80]]),
             4: "\n".join(f"wor{k}d$$$ lik{k}e### thi{k}s***" for k in range(20)), 5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in linerules.clean_documents(docs).collect()}
    assert kept == {1: PROSE, 2: PROSE}
    assert linerules.clean_documents(docs.where("false")).count() == 0


def test_a_paragraph_may_mention_a_boilerplate_phrase(spark):
    article = PROSE.replace("\n", " ") + " Then the town wrote a privacy policy of its own."
    notice = "We use cookies to make this site better. Read our cookie policy to learn more."
    docs = spark.createDataFrame([(1, article), (2, f"{notice}\n{article}\nAll rights reserved.")], "doc_id long, text string")
    assert [r.text for r in linerules.clean_documents(docs).collect()] == [article] * 2


def test_lines_of_many_sites_go(spark):
    line = "The same footer stands on a great many pages of the web."
    rows = [(k, f"text {k} is here and nowhere else\n{line}\nshort", f"site{k % 12}", k) for k in range(40)]
    rows += [(100 + k, f"A line that one site repeats all over its pages.\n{line} ", "one", k) for k in range(30)]
    rows += [(None, None, None, 0), (7, line, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row long").repartition(4)
    found = {(r.doc.doc_id, r.doc.source): r for r in sitespread.drop_spread_lines(docs, least_sites=12).collect()}
    assert len(found) == len(rows)
    assert found[3, "site3"].cleaned == "text 3 is here and nowhere else\nshort"
    assert found[101, "one"].cleaned == "A line that one site repeats all over its pages."
    assert (found[None, None].cleaned, found[7, None].cleaned, found[7, None].n_removed) == (None, "", 1)
    more = {(r.doc.doc_id, r.doc.source): r.n_removed for r in sitespread.drop_spread_lines(docs, least_sites=14).collect()}
    assert set(more.values()) == {0}


def test_spread_equals_a_plain_count(spark):
    """Lines far over, near and under the limit, one with a third of all copies on one site, and short ones."""
    rng, rows = random.Random(3), []
    for k in range(60):
        line = f"Line number {k} is long enough." if k % 3 else f"short {k}"
        rows += [(line, f"site{s}") for s in rng.sample(range(200), rng.choice((1, 7, 8, 9, 31, 32, 33, 150)))]
    rows += [("Only one site has this line.", "site1")] * len(rows)
    sites = {}
    for line, site in rows:
        sites.setdefault(line, set()).add(site)
    docs = spark.createDataFrame([(k, f"{line}\n\n  {line}\t", site) for k, (line, site) in enumerate(rows)],
                                 "doc_id long, text string, source string").repartition(5)
    for r in sitespread.drop_spread_lines(docs).collect():
        line = r.doc.text.split("\n")[0]
        assert r.n_removed == 2 * (len(sites[line]) >= (32 if len(line) < 20 else 8)), line
    assert sitespread.drop_spread_lines(docs.where("false")).count() == 0


def test_secrets_of_every_kind(spark):
    # all made up for this test
    key = "q7Rz" + "T2mKw9XbL4vNc8HdJ3sF"
    texts = ["", None, "password = short", 'Api_Key: "abcdefghijklm"', "token = secret: abcdefghijklmn", "AKIA" + "Z9" * 8,
             "x deadbeefdeadbeef0 y", f"é {key} end", "the antidisestablishmentarianismical thhaingndethereonndble",
             "0123456789abcdefghijklmnopqrstuvwxyz", "123e4567-e89b-12d3-a456-426614174000", f"see {key} and {key}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc.doc_id: [tuple(s)[::-1] for s in r.secrets] for r in credentials.find_secrets(docs).collect()}
    kinds = [[k for k, _, _ in found[n]] for n in range(len(texts))]
    assert kinds == [[], [], [], ["assign"], [], ["access"], ["hex"], ["entropy"], [], ["hex"], [], ["entropy"] * 2]
    assert found[7] == [("entropy", 2 + len(key), 2)]
    clean = {r.doc_id: r.text for r in credentials.redact(docs).collect()}
    assert clean[7] == "é [secret] end" and clean[11] == "see [secret] and [secret]" and clean[1] is None
    assert [clean[n] == texts[n] for n in (0, 2, 4, 8, 10)] == [True] * 5


def test_keys_joined_to_known_or_allowed_strings():
    # all made up for this test
    key, patterns = "q7RzT2mKw9XbL4vNc8HdJ3sFgY6pWe1uZk5tBa0Q", [re.compile(p) for p in credentials.ALLOWED]
    for before in ("AKIA" + "Z9" * 8 + "/", "deadbeef" * 4 + "-", "docs/example/", "placeholder_", "your-key=", "abcdefgh-"):
        for text in (before + key, key + before[-1] + before[:-1]):
            spans = [(a, b) for a, b, kind in credentials.secret_spans(text, patterns) if kind == "entropy"]
            at = text.index(key)
            assert len(spans) == 1 and spans[0][0] <= at and at + len(key) <= spans[0][1], text
    for text in ("wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "docs/example/of-a-path/with_many/plain-words",
                 "example/123e4567-e89b-12d3-a456-426614174000"):
        assert credentials.secret_spans(text, patterns) == []


def test_addresses_and_paths_are_no_secrets():
    # all made up for this test
    patterns = [re.compile(p) for p in credentials.ALLOWED]
    for text in ("https://news.example.com/2023/05/17/world/europe/ukraine-war-bakhmut-frontline.html",
                 "https://doi.example.org/10.1038/s41586-020-2649-2", "/usr/lib/python3.11/site-packages/numpy/core/_multiarray_umath.so",
                 "C:/Users/Maria/Documents/Reports2022/Q3_summary_final_v2.docx", "s3://bucket/year=2024/month=03/day=09/part-00012-snappy",
                 "https://shop.example.com/Some-Long-Product-Name-12-Pack/dp/B08N5WRWNW/ref=sr_1_3",
                 "https://example.com/questions/11227809/why-is-processing-a-sorted-array-faster"):
        assert credentials.secret_spans(text, patterns) == [], text
    rng, found = random.Random(6), 0
    for _ in range(500):
        key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=40))
        found += bool(credentials.secret_spans(f"https://example.com/config/2023/{key}", patterns))
    assert found > 490


def test_long_runs_take_time_in_proportion():
    patterns = [re.compile(p) for p in credentials.ALLOWED]
    for unit in ("a", "-", "aB", "ab-", "a1", "=/", "Ab"):
        text = "1" + unit * 100_000 + "_9x"
        assert [s for s in credentials.secret_spans(text, patterns) if s[2] == "entropy"] == []


def test_ordinary_lines_stay_and_menus_go(spark):
    good = ["Really?!", 'She said: "No."', "The price is $5 -- 20% off!!", "这是真的吗??我不相信他会这样做", "Wait... what?", "",
            "A long paragraph may use marks (some of them, anyway) -- and ask: is that so?! It is.", "Лев Толстой · Война и мир"]
    bad = ["Home | News | Sport | Contact", "首页|新闻|体育|联系我们", "BUY!!! NOW!!! CHEAP$$$ CLICK!!!", "*** $$$ ### *** $$$ ###",
           "All rights reserved. Privacy policy", "<<<>>> |||| #### %%%% &&&& **** <<<>>> |||| #### %%%%"]
    lines = spark.createDataFrame([(x, x in good) for x in good + bad], "line string, good boolean")
    assert lines.where(linerules.good_line(F.col("line")) != F.col("good")).collect() == []


def test_random_keys_of_letters_only():
    # made up at random for this test
    rng, patterns = random.Random(4), [re.compile(p) for p in credentials.ALLOWED]
    for _ in range(50):
        key = "".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 24))
        for text in (key, key.capitalize(), f"config/{key}"):
            assert [kind for *_, kind in credentials.secret_spans(text, patterns)] == ["entropy"]
    for word in ("Rechtsschutzversicherungsgesellschaften", "antidisestablishmentarianism", "Donaudampfschifffahrtsgesellschaft"):
        assert credentials.secret_spans(word, patterns) == []


def test_incremental_entropy_equals_a_new_count():
    import math
    rng = random.Random(8)
    for _ in range(50):
        text = "".join(rng.choice("abcdefXYZ0123456789") for _ in range(rng.randint(20, 60)))
        marked = set()
        for k in range(len(text) - 19):
            part = text[k:k + 20]
            bits = -sum(part.count(c) / 20 * math.log2(part.count(c) / 20) for c in set(part))
            if bits >= next(b for chars, b in credentials.CLASSES if set(part) <= chars) - 1e-12:
                marked |= set(range(k, k + 20))
        assert {i for a, b in credentials.entropy_spans(text, 0, len(text)) for i in range(a, b)} == marked
