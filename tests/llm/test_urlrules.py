"""URL rules decide as a plain comparison with every rule does."""

import re

import numpy as np
import pyarrow as pa

from beatgrid.llm import urlrules
from beatgrid.llm.tokenfiles import open_store
from beatgrid.llm.urlrules import judge_urls, write_rules
from beatgrid.session import fresh_folder

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
         ("a.b.example.org/x", "block"), ("a.b.example.org/xyz", "allow"), ("plain.test", "block"), ("plain.test", "allow"),
         ("é.test/ü", "block"), (None, "block"), ("com/", "other")]
URLS = ["http://example.net/en/1", "https://WWW.Example.NET/en/?q", "https://example.net/EN/", "http://example.net", "http://net/",
        "http://notnet/", "http://x.example.com/de/a#b", "http://example.com?x=/de/", "ftp://w.example.org/fr/", "http://a.b.example.org/xy",
        "http://c.a.b.example.org/xyz/1", "plain.test", "http://plain.test", "http://é.test/üa", "a\n://b.net/\n/c", "://net//", "", None,
        "http://net:80/", "http://.net/", "http://a//b://c.net/", "http://" + "a." * 3000 + "net/" + "p/" * 9000, "http://plain.test\n"]


def plain(url):
    found = re.match(r"([^/?#]*)([^?#]*)", url.partition("://")[2]) if url and "://" in url else None
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    best = (0, 0, None, "allow")
    for rule, verdict in RULES:
        if rule and verdict != "other" and not (rule == "plain.test" and verdict == "allow"):
            own, slash, rest = rule.partition("/")
            if (host == own or host.endswith("." + own)) and path.startswith(slash + rest):
                best = max(best, (len(rule), len(own), rule, verdict))
    return host, path, *best[2:]


def test_longest_rule_decides(spark):
    folder = fresh_folder(spark, "rules")
    write_rules(spark.createDataFrame(RULES, "rule string, verdict string"), folder)
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(URLS + URLS[:3])], "page_id long, url string, host string")
    found = {r[0]: r[1:] for r in judge_urls(pages, folder).select("doc.page_id", "host", "path", "rule", "verdict").collect()}
    assert found == {k: plain(u) for k, u in enumerate(URLS + URLS[:3])}
    assert judge_urls(pages.where("false"), folder).count() == 0


def test_names_with_one_digest_are_told_apart(spark, monkeypatch):
    folder = fresh_folder(spark, "rules")
    write_rules(spark.createDataFrame(RULES, "rule string, verdict string"), folder)
    (part,) = (r.part for r in spark.read.parquet(f"{folder}/parts").collect())
    store, root = open_store(folder)
    size = store.get_file_info(f"{root}/{part}.digests").size
    with store.open_output_stream(f"{root}/{part}.digests") as file:
        file.write(np.full(size // 8, 7, "<u8"))
    monkeypatch.setattr(urlrules, "digests", lambda names: np.full(len(names), 7, np.uint64))
    rules = urlrules.RuleFiles(folder, [part])
    assert rules.find(pa.array(["net/", "org/", "org/fr/", "plain.test"])).tolist() == [0, -1, 1, 0]
    assert rules.find(pa.array(["net\n", "de\n", "net/"]), hosts=True).tolist() == [2, -1, -1]


def test_no_rules(spark):
    folder = fresh_folder(spark, "rules")
    write_rules(spark.createDataFrame([], "rule string, verdict string"), folder)
    pages = spark.createDataFrame([("http://a.net/",)], "url string")
    assert [tuple(r) for r in judge_urls(pages, folder, default="block").select("rule", "verdict").collect()] == [(None, "block")]


def test_many_parts(spark):
    folder = fresh_folder(spark, "rules")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_rules(spark.range(500).selectExpr("concat('s', id, '.test/') AS rule", "'block' AS verdict"), folder)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert spark.read.parquet(f"{folder}/parts").count() > 1
    pages = spark.range(1000).selectExpr("concat('http://www.s', id, '.test/a') AS url")
    assert judge_urls(pages, folder).where("verdict = 'block' AND rule = concat(substring(host, 5), '/')").count() == 500
