"""Catalog column helpers: numbers, keys, URLs, archive paths and the HTML tree."""

from __future__ import annotations

import datetime as dt
import math
from urllib.parse import urljoin

import pytest

from pyspark.sql import functions as F

from tessera.functions.html import Selector, parse_html, select, to_xml
from tessera.functions.keys import unique_keys
from tessera.functions.numbers import parse_grouped_number, parse_number
from tessera.functions.urls import resolve_url
from tessera.operators import captures as cap


def test_parse_number_table(spark):
    cases = [(None, 0.0), ("", 0.0), ("   ", 0.0), ("abc", 0.0), (" 12.5\t", 12.5),
             ("12,5", 12.5), ("1,234", 1.234), ("1 299", 0.0), ("1,234.5", 0.0), ("1d", 0.0),
             ("0x1p3", 0.0), ("1e3", 1000.0), ("1_000", 1000.0), ("inf", math.inf),
             ("-Infinity", -math.inf), ("99 руб.", 0.0), (" 12.5", 12.5), (".5", 0.5)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_number(F.col("s"))).collect()]
    assert got == [v for _, v in cases]
    nan = spark.createDataFrame([("nan",)], "s string").select(parse_number(F.col("s"))).first()[0]
    assert math.isnan(nan)
    grouped = spark.createDataFrame([("1 299",), ("1 299,5",)], "s string")
    assert [r[0] for r in grouped.select(parse_grouped_number(F.col("s"))).collect()] == [1299.0,
                                                                                          1299.5]


def _keys(spark, keys, reserved=()):
    df = spark.createDataFrame([([(k, str(i)) for i, k in enumerate(keys)],)],
                               "e array<struct<key:string,value:string>>")
    out = df.select(unique_keys(F.col("e"), list(reserved)).alias("u")).first()["u"]
    return [r["final_key"] for r in out], [r["value"] for r in out]


def test_unique_keys_table(spark):
    assert _keys(spark, ["a", "a", "a"])[0] == ["a", "a_1", "a_2"]
    assert _keys(spark, ["a", "a", "a_1"])[0] == ["a", "a_1", "a_1_1"]
    assert _keys(spark, ["a_1", "a", "a"])[0] == ["a_1", "a", "a_2"]
    assert _keys(spark, ["price"], ["price"])[0] == ["price_1"]
    assert _keys(spark, ["", ""])[0] == ["", "_1"]
    keys, values = _keys(spark, ["A", "a", "A", "a"])
    assert keys == ["A", "a", "A_1", "a_1"] and values == ["0", "1", "2", "3"]


def test_unique_keys_keep_every_value_and_never_repeat(spark):
    import random
    rng = random.Random(7)
    for _ in range(20):
        keys = [rng.choice(["a", "a_1", "a_2", "b", "", "_1", "price"]) for _ in range(12)]
        final, values = _keys(spark, keys, ["price"])
        assert len(set(final)) == len(final) and values == [str(i) for i in range(len(keys))]


RFC_BASE = "http://a/b/c/d;p?q"
RFC_CASES = {"g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/",
             "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y",
             "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s", "": "http://a/b/c/d;p?q",
             ".": "http://a/b/c/", "..": "http://a/b/", "../..": "http://a/", "../../../g": "http://a/g",
             "/./g": "http://a/g", "g.": "http://a/b/c/g.", "./../g": "http://a/b/g",
             "g;x=1/../y": "http://a/b/c/y", "g?y/./x": "http://a/b/c/g?y/./x",
             "g#s/../x": "http://a/b/c/g#s/../x", " \n/x%20y ": "http://a/x%20y"}


def test_resolve_url_rfc_examples(spark):
    df = spark.createDataFrame([(RFC_BASE, r) for r in RFC_CASES], "b string, r string")
    got = {r["r"]: r["u"] for r in df.select("r", resolve_url(F.col("b"), F.col("r"))
                                            .alias("u")).collect()}
    assert got == RFC_CASES


def _captures(spark, rows):
    base = dt.datetime(2024, 1, 1)
    full = [(i, r.get("layout", "microdata"), r.get("kind", "list"), r["url"], r["url"],
             r.get("attempt", 1), r.get("status", 200), base + dt.timedelta(seconds=i),
             r.get("html", "<p>x</p>")) for i, r in enumerate(rows)]
    from tessera.sources.catalog import CAPTURE_SCHEMA
    return spark.createDataFrame(full, CAPTURE_SCHEMA)


def test_archive_paths_table(spark):
    urls = ["https://h/", "https://h/?p=2", "https://h/a/b", "https://h/a/b/",
            "https://h/fr/825?page=2&ref=x", "https://h/en/25#top", "https://h/en/4033.html",
            "https://h/a%20b+c", "https://h:8080/x"]
    caps = _captures(spark, [{"url": u} for u in urls])
    paths = {r["page_id"]: (r["host"], r["rel_path"]) for r in cap.archive_paths(caps).collect()}
    assert [paths[i][1] for i in range(len(urls))] == [
        "_.html", "_p=2.html", "a/b.html", "a/b.html", "fr/825_page=2_ref=x.html",
        "en/25_top.html", "en/4033.html.html", "a b+c.html", "x.html"]
    assert paths[8][0] == "h:8080"
    final = {r["page_id"]: r["final_path"] for r in
             cap.unique_archive_paths(cap.archive_paths(caps)).collect()}
    assert final[2] == "a/b.html" and final[3] == "a/b-1.html"


def test_unique_archive_paths_follow_capture_order(spark):
    caps = _captures(spark, [{"url": "https://h/a"}, {"url": "https://h/a"},
                             {"url": "https://h/a-1"}, {"url": "https://h/z"},
                             {"url": "https://h/z"}, {"url": "https://h/z"},
                             {"url": "https://h/q", "status": 404}])
    final = {r["page_id"]: r["final_path"] for r in
             cap.unique_archive_paths(cap.archive_paths(caps)).collect()}
    assert final == {0: "a.html", 1: "a-1.html", 2: "a-1-1.html",
                     3: "z.html", 4: "z-1.html", 5: "z-2.html"}


def test_html_tree_recovers_like_a_browser():
    # Made-up malformed page for the test.
    root = parse_html("<div><p>one<p>two<ul><li>a<li>b</ul><span>x</div>y</span>"
                      "<script>if (a < b) { s = '<div data-qa-error-block>'; }</script>"
                      "<img src=i alt=&quot;q&quot;><a href=1>l1<a href=2>l2</a>&amp; &mdash;")
    xml = to_xml(root)
    assert "<p>one</p><p>two</p><ul><li>a</li><li>b</li></ul>" in xml
    assert "<span>x</span></div>y<script>" in xml
    assert '<a href="1">l1</a><a href="2">l2</a>' in xml
    assert "&amp; —" in xml and '<img src="i" alt="&quot;q&quot;"></img>' in xml
    rows = select(root, {"err": Selector("*", (("data-qa-error-block", "has", None),)),
                         "a": Selector("a", (("href", "has", None),), climb=1)})
    assert [r[0] for r in rows] == ["a", "a"]
    assert 'data-self="1"' in rows[0][3]


def test_resolved_links_match_a_python_walk(spark, sf001):
    from tessera.plans import catalog
    got = {(r["page_id"], r["ord"]): (r["href"], r["absolute_url"])
           for r in catalog.resolve_links(spark, sf001).collect()}
    caps = spark.read.parquet(f"{sf001}/captures.parquet").select("page_id", "url", "html")
    want = {}
    for row in caps.toLocalIterator():
        if row["html"] is None:
            continue
        ords = 0
        for el in parse_html(row["html"]).iter():
            if el.tag == "a" and "href" in el.attrs:
                ords += 1
                want[(row["page_id"], ords)] = (el.attrs["href"], urljoin(
                    row["url"], el.attrs["href"].strip(" \t\n\r\f")))
    assert got.keys() == want.keys()
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    # Python's urljoin drops an empty fragment ("page#" -> "page"); RFC 3986 keeps it.
    differ = [k for k in got if got[k][1] != want[k][1]
              and not (got[k][1].endswith("#") and got[k][1][:-1] == want[k][1])]
    assert not differ, [(got[k], want[k]) for k in differ[:5]]


def _python_fold(paths):
    """Expected naming: capture order, first free '-<i>' suffix per host."""
    taken: dict[str, set] = {}
    out = {}
    for page_id, host, rel in paths:
        held = taken.setdefault(host, set())
        final = rel
        if final in held:
            stem = rel[: -len(".html")]
            i = 1
            while f"{stem}-{i}.html" in held:
                i += 1
            final = f"{stem}-{i}.html"
        held.add(final)
        out[page_id] = final
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_archive_paths_match_a_python_fold(spark, folder):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    caps = spark.read.parquet(f"{path}/captures.parquet")
    paths = cap.archive_paths(caps)
    ordered = [(r["page_id"], r["host"], r["rel_path"])
               for r in paths.orderBy("fetched_at", "page_id").collect()]
    got = {r["page_id"]: r["final_path"] for r in cap.unique_archive_paths(paths).collect()}
    assert got == _python_fold(ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_walk_matches_a_python_bfs(spark, folder):
    import os
    from collections import deque
    from tessera.plans import catalog
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    crawl = catalog.Crawl(spark, path, catalog.LISTS)
    got = {(r["seed_id"], r["list_url"]): (r["page_no"], r["page_id"])
           for r in crawl.walk.collect()}
    good = {(r["layout"], r["request_url"]): r["good_page_id"]
            for r in crawl.first_good.filter("kind = 'list' AND NOT exhausted").collect()}
    links: dict[int, list] = {}
    for r in (cap.pagination_links(crawl.good.filter("kind = 'list'"))
              .filter("direction = 'next'").collect()):
        links.setdefault(r["page_id"], []).append(r["target_url"])
    starts = {r["seed_id"]: r["abs_url"] for r in crawl.category_links.collect()}
    want = {}
    for s in crawl.seeds.collect():
        first = s["url"] if s["layout"] == "microdata" else starts.get(s["seed_id"])
        if first is None or (s["max_pages"] is not None and s["max_pages"] < 1):
            continue
        queue, seen = deque([(first, 1)]), {first}
        while queue:
            url, no = queue.popleft()
            page = good.get((s["layout"], url))
            want[(s["seed_id"], url)] = (no, page)
            if page is None:
                continue
            for nxt in links.get(page, []):
                if nxt is not None and nxt not in seen and (
                        s["max_pages"] is None or no + 1 <= s["max_pages"]):
                    seen.add(nxt)
                    queue.append((nxt, no + 1))
    assert got == want


def _bfs(starts, edges):
    from collections import deque
    out = {}
    for seed, url, limit in starts:
        queue, seen = deque([(url, 1)]), {url}
        while queue:
            u, no = queue.popleft()
            out[(seed, u)] = no
            for v in edges.get(u, []):
                if v not in seen and (limit is None or no + 1 <= limit):
                    seen.add(v)
                    queue.append((v, no + 1))
    return out


def _walk(spark, starts, edges):
    """The walk over made-up pages named by number; pages without links count as read too."""
    pages = sorted({u for u in edges} | {v for vs in edges.values() for v in vs} | {u for _, u, _ in starts})
    ids = {u: i for i, u in enumerate(pages)}
    good = spark.createDataFrame([("m", u, ids[u]) for u in pages], "layout string, request_url string, page_id bigint")
    links = spark.createDataFrame([(ids[u], v) for u, vs in edges.items() for v in vs], "page_id bigint, target_url string")
    first = spark.createDataFrame([(s, "m", u, m) for s, u, m in starts],
                                  "seed_id bigint, layout string, list_url string, max_pages int")
    rows = cap.walk_pagination(first, good, links).collect()
    found = {(r["seed_id"], r["list_url"]): r["page_no"] for r in rows}
    assert len(rows) == len(found)
    return found


@pytest.mark.parametrize("seed", range(4))
def test_walk_on_random_graphs(spark, seed):
    import random
    rng = random.Random(seed)
    pages = [f"p{i}" for i in range(60)]
    # Mostly one next page, some none or several, so runs, merges, circles and branches all occur.
    edges = {u: rng.sample(pages, rng.choice([0, 1, 1, 1, 1, 1, 2, 3])) for u in pages}
    edges |= {f"run{i}": [f"run{i + 1}"] for i in range(20)} | {"p0": ["run0", "p1"], "run20": ["p2"]}
    edges |= {"ring1": ["ring2"], "ring2": ["ring3"], "ring3": ["ring1"]}
    starts = [(1, "p0", None), (2, "run7", None), (3, "ring2", None), (4, "p0", 6), (5, rng.choice(pages), 9), (6, "p5", None)]
    assert _walk(spark, starts, edges) == _bfs(starts, edges)


def test_one_branching_page_does_not_slow_a_deep_walk(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame
    stored, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *args: stored.append(1) or checkpoint(df, *args))
    edges = {f"u{i}": [f"u{i + 1}"] for i in range(3000)} | {"u1500": ["u1501", "side"]}
    starts = [(1, "u0", None), (2, "u0", 2000)]
    assert _walk(spark, starts, edges) == _bfs(starts, edges)
    assert len(stored) < 30


@pytest.mark.parametrize("branching", [False, True])
def test_walk_on_small_graphs(spark, branching):
    # A chain with a cycle back to its start, a dead end, and (optionally)
    # a page with two next links.
    chain = {f"u{i}": [f"u{i + 1}"] for i in range(1, 30)}
    chain["u30"] = ["u1"]
    chain["x1"] = ["x2"]
    if branching:
        chain["u3"] = ["u4", "x1"]
    pages = sorted({u for u in chain} | {v for vs in chain.values() for v in vs})
    ids = {u: i for i, u in enumerate(pages)}
    good = spark.createDataFrame([("m", u, ids[u]) for u in pages if u != "x2"],
                                 "layout string, request_url string, page_id bigint")
    links = spark.createDataFrame([(ids[u], v) for u, vs in chain.items() for v in vs],
                                  "page_id bigint, target_url string")
    starts = [(1, "u1", None), (2, "u5", 7), (3, "x1", None), (4, "nowhere", None)]
    start_df = spark.createDataFrame([(s, "m", u, m) for s, u, m in starts],
                                     "seed_id bigint, layout string, list_url string, "
                                     "max_pages int")
    got = {(r["seed_id"], r["list_url"]): r["page_no"]
           for r in cap.walk_pagination(start_df, good, links).collect()}
    reachable = {u: vs for u, vs in chain.items() if u != "x2"}
    assert got == _bfs(starts, reachable)
