"""Reading pages: even tasks, each fragment read once for its fields, and texts cut with the page."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.functions.html import NO_PART, NODE_SEP, TEXT_SEP, TOP, Selector, parse_html, select, to_xml
from tessera.functions.keys import unique_keys
from tessera.functions.xpath import read_fields
from tessera.operators import captures as cap
from tessera.operators import microdata as md
from tessera.operators import tagged as tg
from tessera.operators.html_fragments import FRAGMENT_TYPE, html_fragments
from tessera.operators.records import ENTRIES
from tessera.plans import catalog
from tessera.sources.catalog import CAPTURE_SCHEMA, SEED_SCHEMA


def test_pages_stored_together_are_read_by_many_tasks(spark):
    pages = spark.range(0, 1600, 1, 16).filter("id < 100").select(F.col("id").alias("page_id"), F.lit("<p>x").alias("html"))
    tasks = html_fragments(pages, {"p": Selector("p")}).groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in tasks) == 100
    assert max(row["count"] for row in tasks) <= 25


def test_a_fragment_is_read_once_for_each_group_of_fields(spark):
    pages = spark.createDataFrame([], "page_id long, request_url string, url string, fetched_at timestamp, fragments "
                                  + FRAGMENT_TYPE.simpleString())
    for fields in (md.microdata_cards(pages), md.microdata_details(pages)):
        plan = fields._jdf.queryExecution().optimizedPlan().toString()
        reads = Counter(re.findall(r"XPathStringEvaluator\(.{150}", plan))
        assert reads and set(reads.values()) == {1}


def test_fields_of_a_fragment(spark):
    rows = spark.createDataFrame([("<r><a x='1'>one<b>two</b></a><c>3</c><c>4</c></r>",), (None,)], "xml string")
    found = rows.select(read_fields(F.col("xml"), {"x": "//a/@x", "none": "//z"},
                                    {"a": "//a", "c": "//c", "own": "//a/text()", "no": "//z"}).alias("f")).select("f.*")
    assert [tuple(row) for row in found.collect()] == [("1", None, "onetwo", "34", "one", ""), (None,) * 6]


def test_texts_of_parts():
    page = parse_html("<div class=row><span>a&amp;<b>b</b></span><i><span>in</span></i><span>c\x01</span></div><div class=row></div>")
    row = (("class", "eq", "row"),)
    found = select(page, {"all": Selector("div", row, texts=()), "second": Selector("div", row, texts=(
        Selector("span"), Selector("span", nth=2)))})
    assert [text for *_, text in found] == ["a&binc", "", f"a&binc{TEXT_SEP}c", TEXT_SEP]


def test_first_parts_attributes_and_separate_texts():
    page = parse_html("<div id=a><p>one<b>two</b></p><p>three</p><i x=1>in</i><i x=2></i></div><u></u>")
    found = select(page, {
        "parts": Selector("div", (("id", "eq", "a"),), texts=(
            Selector("i", first=True, attr="x"), Selector("i", first=True, attr="y"), Selector("s", first=True),
            Selector("p", leading=True, nodes=True), Selector("b", parent=TOP), Selector("b", ancestor=Selector("p")))),
        "above": Selector("b", climb=2, strict=True, texts=(Selector("i"),)),
        "too_high": Selector("u", climb=2, strict=True)})
    assert {name: text.split(TEXT_SEP) for name, _, _, text in found} == {
        "parts": ["1", NO_PART, NO_PART, f"one{NODE_SEP}two", "", "two"], "above": ["in"]}


def test_product_pages_are_not_stored_whole(spark):
    rows = spark.createDataFrame([(i, layout, "product", "u", "u", 1, 200, None, f"<p>{'long text ' * 100}</p>") for i, layout
                                  in enumerate((catalog.MD, catalog.TG))], CAPTURE_SCHEMA)
    stored = cap.parse_captures(rows, {pair: catalog.SELECTORS[pair] for pair in catalog.MD_PRODUCT + catalog.TG_PRODUCT})
    assert [row["kept"] for row in stored.select((F.length(F.to_json("fragments")) < 1000).alias("kept")).collect()] == [True] * 2


def test_list_pages_are_not_stored_whole(spark):
    rows = spark.createDataFrame([(i, layout, "list", "u", "u", 1, 200, None, f"<p>{'long text ' * 100}</p>") for i, layout
                                  in enumerate((catalog.MD, catalog.TG))], CAPTURE_SCHEMA)
    stored = cap.parse_captures(rows, {pair: catalog.SELECTORS[pair] for pair in catalog.MD_LIST + catalog.TG_LIST})
    assert [row["kept"] for row in stored.select((F.length(F.to_json("fragments")) < 1000).alias("kept")).collect()] == [True] * 2


def test_parts_above_and_below_a_match():
    page = parse_html("<div><i>far</i><p><b k=1>x</b><b k=2><u>a</u><u>b</u></b><a href='/y' href='/z'>link</a></p></div>")
    second = Selector("b", (("k", "in", ("2", "3")),), first=True, climb=1, down=(("u", 2),))
    found = select(page, {
        "a": Selector("a", texts=(TOP, second, Selector("b", first=True, climb=1, down=(("u", 1),)),
                                  Selector("i", first=True, climb=1), Selector("i", first=True, climb=2))),
        "href": Selector("a", attr="href"), "none": Selector("b", attr="href")})
    assert [(name, text.split(TEXT_SEP)) for name, _, _, text in found] == [
        ("a", ["link", "b", NO_PART, NO_PART, "far"]), ("href", ["/y"])]


def test_archive_path_splits_each_url_once(spark):
    pages = spark.createDataFrame([], "page_id long, fetched_at timestamp, status int, url string, html string")
    plan = cap.archive_paths(pages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("([^:/?#]+)") == 9


def test_plain_tags_read_like_any_other_spelling():
    # Both pages are made up for the test; the second writes the same tags in other ways.
    plain = '<div class="a" id=""><p>one<br>two</p><script>"</p>"</script><title>t</title><a href="/x" hidden>b</a></div>'
    other = "<DIV class='a' id=''  ><P >one<BR >two</P ><script >\"</p>\"</script ><title >t</title ><A href='/x' hidden=''>b</A ></DIV >"
    assert to_xml(parse_html(plain)) == to_xml(parse_html(other))


def test_reserved_names_are_worked_out_once(spark):
    rows = spark.createDataFrame([([("a", "1"), ("a", "2"), ("b", "3")], ["a_1", "b"])],
                                 f"entries {ENTRIES}, names array<string>")
    named = rows.select(unique_keys(F.col("entries"), F.reverse("names")).alias("e"))
    assert [e["final_key"] for e in named.first()["e"]] == ["a", "a_2", "b_1"]
    assert named._jdf.queryExecution().analyzed().toString().count("reverse(") == 1


def test_fields_are_read_before_captures_are_chosen(spark, tmp_path, monkeypatch):
    spark.createDataFrame([], CAPTURE_SCHEMA).write.parquet(f"{tmp_path}/captures.parquet")
    spark.createDataFrame([], SEED_SCHEMA).write.parquet(f"{tmp_path}/crawl_seeds.parquet")
    plans = {}

    def watch(module, name):
        read = getattr(module, name)

        def watched(pages, *args, **kwargs):
            plans[name] = pages._jdf.queryExecution().optimizedPlan().toString()
            return read(pages, *args, **kwargs)

        monkeypatch.setattr(module, name, watched)

    for module, name in ((md, "microdata_cards"), (md, "microdata_details"), (md, "breadcrumbs"), (tg, "tagged_cards"),
                         (tg, "with_page_fields"), (cap, "unique_archive_paths")):
        watch(module, name)
    crawl = catalog.Crawl(spark, str(tmp_path), catalog.ALL)
    assert crawl.md_records.isEmpty() and crawl.tg_records.isEmpty()
    assert len(plans) == 6
    assert not [name for name, plan in plans.items() if "Join" in plan or "regexp" in plan]
