"""Both shop layouts end to end on a small crawl built here (pages made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

import pytest

from tessera.plans import catalog
from tessera.sources.catalog import CAPTURE_SCHEMA, SEED_SCHEMA

MD = "https://m.example"
TG = "https://t.example"


def md_card(href, name, price, attr="", older="", labels=(), bottom=()):
    tops = "".join(f'<small class="sku">{t}</small>' for t in labels)
    bots = "".join(f'<small class="sku">{t}</small>' for t in bottom)
    return (f'<article class="card" itemscope itemtype="http://schema.org/Product">'
            f'<a itemprop="name" href="{href}">{name}</a>'
            f'<span class="price-list"><span data-repid_price="{attr}">{price}</span>'
            f'<span itemprop="price" hidden>{attr}</span></span>'
            + (f'<span class="price-older">{older}</span>' if older else "")
            + f'<span class="measure">шт</span><div itemprop="description">{tops}</div>'
            f'<div class="small-bottom">{bots}</div><span class="stock in-stock">есть</span>'
            f'<br><img src=x></article>')


def md_list(cards, next_href=None, error=False):
    nav = f'<a id="navigation_3_next_page test" href="{next_href}">next</a>' if next_href else ""
    err = "<div data-qa-error-block>oops</div>" if error else ""
    return (f'<html><body><a class="header-city city" href="/c/">Казань</a>'
            f'<h1>Каталог: <span>X</span></h1>{err}<div>{"".join(cards)}</div>{nav}</body></html>')


MD_PRODUCT = (
    '<html><body><a class="city">Казань</a>'
    '<ul itemscope itemtype="http://schema.org/BreadcrumbList">'
    '<li><a><span itemprop="name">A</span></a><li><a><span itemprop="name">B</span></a>'
    '<li><a><span itemprop="name">C</span></a></ul>'
    '<h2 itemprop="name">One &amp; only</h2>'
    '<div class="w"><div id="mnogo_prd_price" data-repid_price="10.50"> 10 <span>₽</span></div>'
    '<div class="price-old">12</div><div class="b_discount_amount">-5%</div></div>'
    '<span class="pack">1 шт</span>'
    '<div id="overview"><p>lead one<div class="wrap-param"><span class="param">Цвет: </span>'
    '<span class="value"> red </span></div><div class="wrap-param"><span class="param">Цвет'
    '</span><span class="value">blue</span></div><p>second</div>'
    '<section id="product-desc"><p>desc <b>bold</b></p></section>'
    '<section id="product-technicals"><div><span>price</span><span>100</span></div>'
    '<div><span>Артикул</span><span>777</span></div><div><span> Вес </span></div></section>'
    '</body></html>')


def tg_card(href, name, sku, regular=None, discount=None):
    if regular:
        price = f'<div data-qa="product-primary-price"><p>{regular}</p><p>₽/шт.</p></div>'
    else:
        new, old = discount
        price = (f'<div data-qa="product-old-new-price"><div>Цена</div><div><span>{new}</span>'
                 f'<span>₽</span></div><div><span>{old}</span><span>₽</span></div></div>')
    return (f'<div class="card"><div class="head"><a data-qa="product-name" href="{href}">'
            f'{name}</a><span data-qa-product-article>{sku}</span></div>{price}</div>')


def tg_list(cards, right=None):
    nav = f'<a data-qa-pagination-item="right" href="{right}">»</a>' if right else ""
    return ('<html><body><button data-qa="header-regions-button">Москва</button>'
            f'<h1 data-qa-title>Инструмент</h1><section>{"".join(cards)}</section>{nav}'
            '</body></html>')


def tg_product(name, regular=True, out_of_stock=False):
    if regular:
        price = ('<div data-testid="prices_mf-pdp"><showcase-price-view slot="primary-price">'
                 '<span slot="price">1299</span><span slot="currency">₽</span>'
                 '</showcase-price-view><div><meta itemprop="price" content="1299">'
                 '<meta itemprop="priceCurrency" content="RUB"></div></div>')
    else:
        price = ('<div data-testid="prices_mf-pdp"><div><div data-qa="oph-price">x</div>'
                 '<div><span>90</span><span>₽</span></div><div><span>100</span><span>₽</span>'
                 '</div></div><div><meta itemprop="price" content="90">'
                 '<meta itemprop="priceCurrency" content="RUB"></div></div>')
    oos = '<div data-qa="out-of-stock-lable">нет</div>' if out_of_stock else ""
    return ('<html><body><button data-qa="header-regions-button"> Москва </button>'
            '<a><span data-testid="breadcrumbItemName">Главная</span></a>'
            '<a><span data-testid="breadcrumbItemName"> Инструмент\n </span></a>'
            '<div data-testid="product-title_mf-pdp"><div><div><span>Арт. 1</span></div></div>'
            f'<h1><span>{name}</span></h1></div><meta itemprop="sku" content="1">'
            f'<div data-testid="availability_mf-pdp">В   наличии</div>{oos}{price}'
            '<dl><div><dt>Цвет</dt><dd>red</dd></div><div><dt>name</dt><dd>x</dd></div></dl>'
            '</body></html>')


def build_crawl(spark) -> str:
    md_p1 = md_list([
        md_card("/p/1/", "One", " 10,50 ", "10.50", "12",
                ["Size: 1:2", "New", "Артикул: 9"], ["RU", "2 kg", "x"]),
        md_card("/p/2/", "Two", "1 299", "1299"),
        md_card("/p/1/#again", "One again", "10", "10")], next_href="?PAGEN_1=2")
    md_p2 = md_list([md_card("/p/3/", "Three", "abc")], next_href="/cat/")
    home = ('<html><body><nav><a href="/all/">Все товары</a>'
            '<a href="/cat/k9/?sortby=price_asc"><span>Инстру</span>мент</a>'
            '<a href="/other/">Инструмент</a></nav></body></html>')
    tl1 = tg_list([tg_card("/t/1/", "Дрель", "Арт. 9", regular="1 299"),
                   tg_card("/t/2/", "Пила", "Арт. 10", discount=("90", "100")),
                   tg_card("/t/1/", "Дрель", "Арт. 9", regular="1 299")], right="?page=2")
    tl2 = tg_list([tg_card("/t/4/", "Шуруповёрт", "Арт. 11", regular="5")])
    rows = [  # (layout, kind, request_url, url, attempt, status, html)
        ("microdata", "list", f"{MD}/cat/", f"{MD}/cat/", 1, 200, md_p1),
        ("microdata", "list", f"{MD}/cat/?PAGEN_1=2", f"{MD}/cat/?PAGEN_1=2", 1, 200,
         md_list([], error=True)),
        ("microdata", "list", f"{MD}/cat/?PAGEN_1=2", f"{MD}/cat/?PAGEN_1=2", 2, 503, None),
        ("microdata", "list", f"{MD}/cat/?PAGEN_1=2", f"{MD}/cat/?PAGEN_1=2", 3, 200, md_p2),
        ("microdata", "product", f"{MD}/p/1/", f"{MD}/p/1-final/", 1, 200, MD_PRODUCT),
        ("microdata", "product", f"{MD}/p/3/", f"{MD}/p/3/", 1, 404, "<html>gone</html>"),
        ("tagged", "home", f"{TG}/?region=1", f"{TG}/?region=1", 1, 200, home),
        ("tagged", "list", f"{TG}/cat/k9/?sortby=price_asc", f"{TG}/cat/k9/?sortby=price_asc",
         1, 200, tl1),
        ("tagged", "list", f"{TG}/cat/k9/?page=2", f"{TG}/cat/k9/?page=2", 1, 200, tl2),
        ("tagged", "product", f"{TG}/t/1/", f"{TG}/t/1/", 1, 200, tg_product("Дрель")),
        ("tagged", "product", f"{TG}/t/2/", f"{TG}/t/2/", 1, 200,
         tg_product("Пила", out_of_stock=True)),
        ("tagged", "product", f"{TG}/t/2/", f"{TG}/t/2/", 2, 200,
         tg_product("Пила", regular=False)),
        ("tagged", "product", f"{TG}/t/4/", f"{TG}/t/4/", 1, 200,
         tg_product("Шуруповёрт", out_of_stock=True)),
    ]
    base = dt.datetime(2024, 5, 1)
    caps = [(100 + i, *r[:4], r[4], r[5], base + dt.timedelta(minutes=i), r[6])
            for i, r in enumerate(rows)]
    seeds = [(1, "microdata", f"{MD}/cat/", None, None),
             (2, "tagged", f"{TG}/?region=1", "Инструмент", None),
             (3, "tagged", f"{TG}/?region=1", "Нет такой", None),
             (4, "tagged", f"{TG}/?region=1", "Инструмент", 1)]
    folder = tempfile.mkdtemp(prefix="crawl-")
    spark.createDataFrame(caps, CAPTURE_SCHEMA).write.parquet(f"{folder}/captures.parquet")
    spark.createDataFrame(seeds, SEED_SCHEMA).write.parquet(f"{folder}/crawl_seeds.parquet")
    return folder


@pytest.fixture(scope="module")
def crawl(spark):
    return build_crawl(spark)


def rows_of(spark, crawl, name, key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r.asDict()
            for r in getattr(catalog, name)(spark, crawl).collect()}


def test_classification_and_first_good(spark, crawl):
    cls = rows_of(spark, crawl, "classify_pages", ["page_id"])
    assert cls[101]["page_class"] == "error" and cls[102]["page_class"] == "error"
    assert cls[110]["page_class"] == "out_of_stock" and cls[111]["page_class"] == "ok"
    fg = rows_of(spark, crawl, "first_good_capture", ["request_url"])
    assert fg[f"{MD}/cat/?PAGEN_1=2"]["good_attempt"] == 3
    assert fg[f"{MD}/cat/?PAGEN_1=2"]["captures"] == 3
    assert fg[f"{TG}/t/2/"]["good_page_id"] == 111
    assert fg[f"{TG}/t/4/"]["exhausted"] and fg[f"{MD}/p/3/"]["exhausted"]


def test_microdata_cards_and_labels(spark, crawl):
    cards = rows_of(spark, crawl, "microdata_cards", ["page_id", "card_pos"])
    c = cards[(100, 1)]
    assert c["list_title"] == "Каталог: X" and c["list_city"] == "Казань"
    assert c["product_url"] == f"{MD}/p/1/" and c["list_price_text"] == " 10,50 "
    assert c["list_price_attr"] == "10.50" and c["list_price_older"] == "12"
    assert c["list_instock"] == "есть"
    labels = rows_of(spark, crawl, "card_label_attrs", ["page_id", "card_pos", "ord"])
    assert (labels[(100, 1, 1)]["key"], labels[(100, 1, 1)]["value"]) == ("list_Size", "1:2")
    assert labels[(100, 1, 2)]["key"] == "list_sku_top_2"
    pos = rows_of(spark, crawl, "card_positional_attrs", ["page_id", "card_pos", "ord"])
    assert [pos[(100, 1, i)]["key"] for i in (1, 2, 3)] == [
        "list_country", "list_weight", "list_sku_bottom_3"]


def test_microdata_details_and_attributes(spark, crawl):
    d = rows_of(spark, crawl, "microdata_details", ["page_id"])[104]
    assert d["url"] == f"{MD}/p/1-final/" and d["name"] == "One & only"
    assert d["price"] == "10.50" and d["price_text"] == " 10 "
    assert (d["price_old"], d["price_discount"], d["meas"]) == ("12", "-5%", "1 шт")
    keys = rows_of(spark, crawl, "unique_attr_keys", ["page_id", "ord"])
    finals = [keys[(104, i)]["final_key"] for i in range(1, len(keys) + 1)]
    assert finals == ["Описание Цвет", "Описание Цвет_1", "Описание топ", "Описание текст",
                      "price_1", "Артикул", " Вес "]
    assert keys[(104, 3)]["value"] == "lead one"
    assert keys[(104, 4)]["value"] == "desc bold"
    crumbs = rows_of(spark, crawl, "breadcrumb_paths", ["page_id"])
    assert crumbs[104]["breadcrumbs"] == "A > B > C" and crumbs[104]["last_breadcrumb"] == "B"
    assert crumbs[109]["last_breadcrumb"] == "Инструмент"


def test_microdata_joins_and_sort(spark, crawl):
    distinct = rows_of(spark, crawl, "distinct_product_urls", ["product_url"])
    assert distinct[f"{MD}/p/1/"]["listings"] == 2 and distinct[f"{MD}/p/1/"]["card_pos"] == 1
    inner = rows_of(spark, crawl, "join_details_inner", ["product_url"])
    assert set(inner) == {f"{MD}/p/1/"}
    assert inner[f"{MD}/p/1/"]["url"] == f"{MD}/p/1-final/"
    srt = rows_of(spark, crawl, "sort_microdata_catalog", ["product_url"])
    assert srt[f"{MD}/p/1/"]["sku"] == "777" and srt[f"{MD}/p/1/"]["position"] == 0


def test_walk_and_pagination(spark, crawl):
    walk = rows_of(spark, crawl, "walk_pagination", ["seed_id", "list_url"])
    assert walk[(1, f"{MD}/cat/")]["page_no"] == 1
    assert walk[(1, f"{MD}/cat/?PAGEN_1=2")]["page_no"] == 2
    assert walk[(2, f"{TG}/cat/k9/?page=2")]["page_no"] == 2
    assert (4, f"{TG}/cat/k9/?page=2") not in walk
    assert not any(k[0] == 3 for k in walk)
    links = rows_of(spark, crawl, "category_links", ["seed_id"])
    assert links[2]["href"] == "/cat/k9/?sortby=price_asc" and links[3]["href"] is None


def test_tagged_cards_details_and_left_join(spark, crawl):
    cards = rows_of(spark, crawl, "tagged_cards", ["page_id", "card_pos"])
    assert cards[(107, 1)]["prod_list_price"] == "1 299"
    assert cards[(107, 2)]["prod_list_price"] == "90"
    assert cards[(107, 2)]["prod_list_old_price"] == "100"
    assert cards[(107, 1)]["prod_list_old_price"] == ""
    det = rows_of(spark, crawl, "tagged_details", ["page_id"])
    assert det[109]["availability"] == "В наличии" and det[109]["city"] == "Москва"
    prices = rows_of(spark, crawl, "tagged_prices", ["page_id"])
    assert prices[109]["price_kind"] == "regular" and prices[111]["price_kind"] == "discount"
    assert prices[111]["price_new"] == "90" and prices[111]["price"] == "90"
    valid = rows_of(spark, crawl, "validate_details", ["request_url"])
    assert valid[f"{TG}/t/4/"]["missing"] == ["page"] and valid[f"{TG}/t/1/"]["valid"]
    left = rows_of(spark, crawl, "join_details_left", ["page_id", "card_pos"])
    assert len(left) == 4 and left[(107, 3)]["detail_page_id"] == 109
    assert left[(108, 1)]["detail_page_id"] is None
    summary = catalog.extraction_summary(spark, crawl).first()
    assert (summary["done"], summary["total"], summary["percent_done"]) == (3, 4, 75)
    cheap = rows_of(spark, crawl, "cheapest_per_category", ["seed_id", "rank"])
    assert cheap[(2, 1)]["prod_abs_url"] == f"{TG}/t/4/" and cheap[(2, 3)]["price_value"] == 1299


def test_reports(spark, crawl):
    disc = rows_of(spark, crawl, "discounted_products", ["layout", "page_id", "card_pos"])
    assert disc[("tagged", 107, 2)]["discount"] == pytest.approx(0.1)
    rep = rows_of(spark, crawl, "repeated_product_listings", ["layout", "product_url"])
    assert rep[("microdata", f"{MD}/p/1/")]["listings"] == 2
    assert rep[("tagged", f"{TG}/t/1/")]["pages"] == 1
    cov = rows_of(spark, crawl, "crawl_coverage", ["seed_id"])
    assert (cov[1]["list_pages"], cov[1]["cards"], cov[1]["products"], cov[1]["products_read"]) \
        == (2, 4, 3, 1)
    assert cov[4]["list_pages"] == 1 and cov[3]["list_pages"] == 0
    stats = rows_of(spark, crawl, "capture_retry_stats", ["layout", "kind"])
    assert stats[("microdata", "list")]["retried"] == 1


def test_recrawl_list(spark, crawl):
    work = rows_of(spark, crawl, "recrawl_list", ["request_url"])
    assert {url: (r["kind"], r["reason"], r["fetches"], r["seeds"]) for url, r in work.items()} == {
        f"{MD}/p/2/": ("product", "never_fetched", 0, 1), f"{MD}/p/3/": ("product", "failed", 1, 1),
        f"{TG}/t/4/": ("product", "failed", 1, 1)}


def test_attribute_value_profile(spark, crawl):
    profile = rows_of(spark, crawl, "attribute_value_profile", ["source", "key"])
    assert profile[("label", "list_Size")]["products"] == 1
    assert profile[("specs", " Вес ")]["empty_share"] == 1
    assert {source for source, _ in profile} == {"label", "footer", "overview", "specs", "definition"}


def test_extraction_summary_rounds_half_even(spark):
    from pyspark.sql import functions as F
    from tessera.operators.tagged import extraction_summary
    for done, total, pct in ((1, 8, 12), (3, 8, 38), (0, 0, 100)):
        rows = [(i if i < done else None,) for i in range(total)]
        df = spark.createDataFrame(rows, "detail_page_id bigint") if rows else \
            spark.range(0).select(F.lit(None).cast("bigint").alias("detail_page_id"))
        assert extraction_summary(df).first()["percent_done"] == pct


def records_of(spark, crawl, name, ids):
    found = {}
    for row in sorted(getattr(catalog, name)(spark, crawl).collect(), key=lambda r: r["ord"]):
        record = found.setdefault(tuple(row[k] for k in ids), [])
        assert row["ord"] == len(record) + 1
        record.append((row["field"], row["value"]))
    return found


def test_microdata_product_records(spark, crawl):
    records = records_of(spark, crawl, "microdata_product_records", ["product_url"])
    assert records == {(f"{MD}/p/1/",): [
        ("list_url", f"{MD}/cat/"), ("list_title", "Каталог: X"), ("list_city", "Казань"), ("list_name", "One"),
        ("list_price_text", " 10,50 "), ("list_price_attr", "10.50"), ("list_price_hidden", "10.50"),
        ("list_price_older", "12"), ("list_discount", ""), ("list_meas", "шт"),
        ("list_Size", "1:2"), ("list_sku_top_2", "New"), ("list_Артикул", "9"),
        ("list_country", "RU"), ("list_weight", "2 kg"), ("list_sku_bottom_3", "x"), ("list_instock", "есть"),
        ("url", f"{MD}/p/1-final/"), ("filename", "p/1-final.html"), ("city", "Казань"), ("breadcrumbs", "A > B > C"),
        ("last_breadcrumb", "B"), ("name", "One & only"), ("price", "10.50"), ("price_text", " 10 "),
        ("price_old", "12"), ("price_discount", "-5%"), ("meas", "1 шт"),
        ("Описание Цвет", "red"), ("Описание Цвет_1", "blue"), ("Описание топ", "lead one"),
        ("Описание текст", "desc bold"), ("price_1", "100"), ("Артикул", "777"), (" Вес ", "")]}


def test_tagged_product_records(spark, crawl):
    records = records_of(spark, crawl, "tagged_product_records", ["page_id", "card_pos"])
    assert set(records) == {(107, 1), (107, 2), (107, 3), (108, 1)}
    card = [("list_url", f"{TG}/cat/k9/?sortby=price_asc"), ("list_title", "Инструмент"), ("list_city", "Москва"),
            ("prod_dom_url", "/t/1/"), ("prod_abs_url", f"{TG}/t/1/"), ("prod_list_name", "Дрель"),
            ("prod_list_sku", "Арт. 9"), ("prod_list_price", "1 299"), ("prod_list_unit", "₽/шт."),
            ("prod_list_old_price", ""), ("prod_list_old_unit", "")]
    assert records[(107, 1)] == records[(107, 3)] == card + [
        ("url", f"{TG}/t/1/"), ("filename", "t/1.html"), ("city", "Москва"), ("breadcrumbs", "Главная > Инструмент"),
        ("last_breadcrumb", "Инструмент"), ("sku_text", "Арт. 1"), ("sku", "1"), ("name", "Дрель"),
        ("availability", "В наличии"), ("price_view", "1299"), ("fract_view", ""), ("currency_view", "₽"),
        ("unit_view", ""), ("price_new", ""), ("unit_new", ""), ("price_old", ""), ("unit_old", ""),
        ("price", "1299"), ("priceCurrency", "RUB"), ("Цвет", "red"), ("name_1", "x")]
    assert [key for key, _ in records[(108, 1)]] == [key for key, _ in card]


def test_exports_of_both_layouts(spark, crawl):
    wide = {(r["layout"], r["position"]): r["values"] for r in catalog.widen_attributes(spark, crawl).collect()}
    records = records_of(spark, crawl, "microdata_product_records", ["product_url"])[(f"{MD}/p/1/",)]
    assert list(zip(wide[("microdata", -1)], wide[("microdata", 0)])) == records
    assert len(wide) == 2 + 1 + 4 and len({len(v) for k, v in wide.items() if k[0] == "tagged"}) == 1
    # The catalog is sorted by article text; only the last card has no product page.
    last = dict(zip(wide[("tagged", -1)], wide[("tagged", 1)]))
    assert last["prod_list_name"] == "Шуруповёрт" and last["name"] is None

    stages = [(r["layout"], r["stage"], json.loads(r["value"]))
              for r in catalog.write_json_snapshot(spark, crawl).collect()]
    assert Counter(stage[:2] for stage in stages) == {
        ("microdata", "unsorted"): 1, ("microdata", "sorted"): 1, ("tagged", "list"): 4, ("tagged", "details"): 4}
    assert all(record == dict(records) for layout, _, record in stages if layout == "microdata")


def test_jobs_follow_seeds_and_page_limits(spark, crawl):
    assert catalog.microdata_catalog(spark, crawl).count() == 2
    assert catalog.tagged_catalog(spark, crawl).count() == 5
    # Without the seed that has no page limit, only its first page counts.
    limited = tempfile.mkdtemp(prefix="crawl-")
    spark.read.parquet(f"{crawl}/captures.parquet").write.parquet(f"{limited}/captures.parquet")
    spark.read.parquet(f"{crawl}/crawl_seeds.parquet").where("seed_id IN (3, 4)") \
        .write.parquet(f"{limited}/crawl_seeds.parquet")
    assert catalog.tagged_catalog(spark, limited).count() == 4
    assert catalog.microdata_catalog(spark, limited).count() == 1
