"""Web archives and URL filtering."""

import base64
import hashlib

from feedlake.llm import url_filter, warc
from feedlake.llm.url_filter import Rule, canonical_url, judge_urls

RECORD = warc.MAGIC + "WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def expected(pages):
    payloads = {i: (html or "").encode() for i, _, html in pages}
    first = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    return {
        i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[p] == i else "revisit", None if first[p] == i else first[p])
        for i, p in payloads.items()
    }


def test_pages_survive_the_round_trip(spark, tmp_path):
    """Payloads hold the magic string, whole records and record ends."""
    pages = [(1, "http://a/1", "x"), (2, None, "x"), (3, "http://a/\r\nb", None), (4, "u", ""), (5, "u", f"a {warc.MAGIC} b")]
    pages += [(6, "u", f"é{RECORD}{RECORD}end"), (7, "u", RECORD), (8, "u", "\r\n\r\n"), (9, "u", RECORD), (10, "u", warc.MAGIC), (11, "u", "y" * 300_000)]
    df = spark.createDataFrame([(*p, 1, "x") for p in pages], "page_id long, url string, html string, page int, digest string")
    warc.write_archive(df.coalesce(1), str(tmp_path / "a"))
    got = warc.page_records(warc.read_archive(spark, str(tmp_path / "a"))).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected(pages)
    assert len(got) == len(pages)


def test_repeated_and_missing_page_ids_keep_their_payloads(spark, tmp_path):
    pages = [(1, "same"), (5, "same"), (5, "own"), (5, "own"), (6, "own"), (None, "own"), (None, "lone"), (None, "lone"), (1, "other"), (7, "other")]
    warc.write_archive(spark.createDataFrame([(i, "u", t) for i, t in pages], "page_id long, url string, html string"), str(tmp_path / "a"))
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    got = warc.page_records(warc.read_archive(spark, str(tmp_path / "a"))).collect()
    original = {"same": 1, "own": 5, "other": 1, "lone": None}
    expected_rows = [(i, len(t), digest(t), *(("response", None) if i == original[t] else ("revisit", original[t]))) for i, t in pages]
    assert sorted(map(tuple, got), key=str) == sorted(expected_rows, key=str)


def test_small_payloads_are_stored_in_full_when_asked(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (3, "u", "longer"), (4, "u", "longer")], "page_id long, url string, html string")
    warc.write_archive(df, str(tmp_path / "a"), min_revisit_bytes=5)
    records = warc.read_archive(spark, str(tmp_path / "a")).collect()
    assert sorted((r.record_id, r.record_type, bytes(r.payload)) for r in records) == [
        ("<urn:page:1>", "response", b"same"), ("<urn:page:2>", "response", b"same"), ("<urn:page:3>", "response", b"longer"), ("<urn:page:4>", "revisit", b""),
    ]


def test_a_large_file_is_read_in_splits(spark, tmp_path):
    """One plain file, cut into many splits at any byte."""
    parts, pages = [], {}
    for i in range(300):
        payload = f"page {i} " + (RECORD if i % 7 == 0 else "text ") * (i % 11)
        pages[f"<urn:page:{i}>"] = payload.encode()
        parts.append(f"{warc.MAGIC}WARC-Type: resource\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {len(payload)}\r\n\r\n{payload}\r\n\r\n")
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "one.warc").write_bytes("".join(parts).encode())
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "3001")
        got = warc.read_archive(spark, str(tmp_path / "a")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(got) == 300 and {r.record_id: bytes(r.payload) for r in got} == pages


def test_empty_archive(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(df, str(tmp_path / "a"))
    assert warc.read_archive(spark, str(tmp_path / "a")).collect() == []


RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def test_rules_then_list(spark):
    cases = [
        ("http://a.example.net/en/1", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://Example.NET/de/?x", "example.net", "/de/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("x://m.example.com/de/a#b/c", "m.example.com", "/de/a", "example.com/de/", "block"),
        ("https://shop.example.com/sale?utm_source=a&id=3#top", "shop.example.com", "/sale", None, "block"),
        ("https://shop.example.com/sale?id=4", "shop.example.com", "/sale", None, "allow"),
        ("http://w.org/fr/listed", "w.org", "/fr/listed", "org/fr/", "allow"),
        ("http://ÉCOLE.com://x\ny?z", "École.com:".replace("É", "É").replace("cole", "cole"), "//x\ny", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x", True) for i, c in enumerate(cases)], "page_id long, url string, host string, possible boolean")
    listed = spark.createDataFrame([("http://SHOP.example.com:80/sale?id=3",), ("http://w.org/fr/listed",), (None,), ("junk",), ("http://w.org/fr/listed",)], "url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, listed, RULES).collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}
    assert judge_urls(pages.limit(0), listed.limit(0), []).collect() == []


def test_long_list_matches_an_exact_join(spark):
    pages = spark.range(5000).selectExpr("id as page_id", "concat('http://h', id % 90, '.com/', id % 2500) as url")
    listed = spark.range(0, 2500, 3).selectExpr("concat('http://h', id % 90, '.com/', id) as url")
    wanted = {r[0] for r in listed.select(canonical_url(listed.url)).collect()}
    keys = dict(pages.select("page_id", canonical_url(pages.url)).collect())
    for r in judge_urls(pages, listed, []).collect():
        assert (r.verdict == "block") == (keys[r.page_id] in wanted)


def test_a_full_filter_still_filters(spark):
    """As many keys for each block as 50 million URLs have in the largest filter."""
    blocks = 1000
    keys = lambda first, n: spark.range(first, first + n).selectExpr("xxhash64(id) as key")
    sieve = url_filter.bloom_filter(keys(0, 24 * blocks), blocks)
    rows = lambda df: df.withColumn("filter_block", url_filter._block(df.key, blocks)).join(sieve, "filter_block", "left")
    passed = lambda df: rows(df).where(url_filter.may_hold(df.key)).count()
    assert passed(keys(0, 24 * blocks)) == 24 * blocks
    assert passed(keys(10**9, 100_000)) < 2000
