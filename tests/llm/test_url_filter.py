"""URL verdicts against a plain version that tries every rule."""

import re

import numpy as np
import pyarrow as pa

from ordercraft.llm import url_filter as U

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"), ("b.net/é/x", "block"), ("net/é/xyz", "allow")]
WORDS = ["casino", "ads"]
URLS = [
    None, "", "no scheme", "HTTPS://Sub.Example.ORG/es/x", "x://org", "x://org/", "x://a.org?b/c", "://org/#", "a://b://c.org/x", "http://u@example.org:80/es/",
    "http://example.org./es/", "\n\nhttp://example.org/en/1\n/x", "http://example.org/en/2", "http://my-casino.info/", "http://casinos.info", "http://ads.org/", "http://ads.com/x",
    "http://éads.com/", "http://.com/de/x", "http://" + "a." * 20_000 + "com/de/", "http://notexample.org/es/", "http://example.org/ES/", "http://a.b.net/é/xyz", "http://b.com/" + "x" * 300_000,
]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest).group()
        path = re.match("[^?#]*", rest[len(host) :]).group()
        host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = []
    for rule, verdict in RULES:
        site, start = rule.split("/", 1)
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append((len(rule), len(site), rule, verdict))
    word = next((w for w in re.split(r"[\x00-/:-`{-\x7f]+", host) if w in WORDS), None)
    rule, verdict = max(fits)[2:] if fits else (None, "block" if word else "allow")
    return host, path, rule, verdict, word


def test_verdicts_match_a_plain_version(spark):
    rows = [(k, u, "h", "r") for k, u in enumerate(URLS)] * 2
    pages = spark.createDataFrame(rows, "page_id int, url string, host string, rule string").repartition(3)
    got = sorted(U.judge_urls(pages, RULES, WORDS).collect())
    assert [r.page_id for r in got] == sorted(r[0] for r in rows)
    for row in got:
        assert tuple(row)[1:] == plain_verdict(URLS[row.page_id])


def test_empty_tables_and_lists(spark):
    pages = spark.createDataFrame([(1, "http://casino.net/x")], "page_id int, url string")
    assert U.judge_urls(pages, []).first().verdict == "allow"
    assert U.judge_urls(pages, [], WORDS).first().verdict == "block"
    assert U.judge_urls(pages.limit(0), RULES, WORDS).count() == 0


def test_equal_hashes_are_told_apart_by_their_texts(tmp_path):
    content, size = U.UrlList.packed([("a/", "allow"), ("b/", "block"), ("c/", "block")])
    same = np.full(size, 7, np.uint64).tobytes()
    file = tmp_path / "list"
    file.write_bytes(same + content[8 * size :])
    found = list(U.UrlList(str(file), size).find(np.array([7, 7, 7, 8], np.uint64), pa.array(["b/", "x/", "a/", "c/"])))
    assert found == [(0, "b/", False), (2, "a/", True)]
