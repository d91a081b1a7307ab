"""Microdata shop layout: schema.org product cards on list pages, product pages.

Cards, labels, overview and specification rows and most fields of a product
page come out of the single page parse as text.  The city of a list page and
the prices around a product page's price block are read with ``xpath`` in the
JVM.  Per-page attribute lists stay arrays inside the page row, so naming
attributes needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.html import NODE_SEP, SELF_MARK, TEXT_SEP, Selector
from tessera.functions.keys import unique_keys
from tessera.functions.numbers import parse_number
from tessera.functions.text import strip_unicode
from tessera.functions.urls import resolve_url, strip_fragment
from tessera.functions.xpath import read_fields
from tessera.operators.html_fragments import fragment_of, fragments_of, parts
from tessera.operators.ordering import add_row_index
from tessera.operators.records import ENTRIES, fields, keys

PRODUCT_TYPE = "http://schema.org/Product"
BREADCRUMB_TYPE = "http://schema.org/BreadcrumbList"
# Attribute key prefixes of the product-page overview block.
OVERVIEW_PREFIX = "Описание "
OVERVIEW_TOP = "Описание топ"
OVERVIEW_TEXT = "Описание текст"
# Fixed fields of a product card and of a product page, in the order of the export.
CARD_FIELDS = ["list_url", "list_title", "list_city", "list_name", "list_price_text", "list_price_attr",
               "list_price_hidden", "list_price_older", "list_discount", "list_meas"]
DETAIL_FIELDS = ["url", "filename", "city", "breadcrumbs", "last_breadcrumb", "name", "price",
                 "price_text", "price_old", "price_discount", "meas"]
SKU_KEY = "Артикул"
CODE_KEY = "Код товара"

_NAME_LINK = (("itemprop", "eq", "name"),)
_PRICE_LIST = Selector("span", (("class", "eq", "price-list"),))
_SHOWN_PRICE = (("data-repid_price", "has", None),)
CARD_PARTS = {
    "list_name": Selector("a", _NAME_LINK, first=True),
    "href": Selector("a", _NAME_LINK, first=True, attr="href"),
    "list_price_attr": Selector("span", _SHOWN_PRICE, ancestor=_PRICE_LIST, first=True, attr="data-repid_price"),
    "list_price_text": Selector("span", _SHOWN_PRICE, ancestor=_PRICE_LIST),
    "list_price_hidden": Selector("span", (("itemprop", "eq", "price"),), ancestor=_PRICE_LIST),
    "list_price_older": Selector("span", (("class", "eq", "price-older"),)),
    "list_discount": Selector("div", (("class", "eq", "b_discount_amount"),)),
    "list_meas": Selector("span", (("class", "eq", "measure"),)),
    "list_instock": Selector("span", (("class", "contains", "stock"),)),
}
LIST_SELECTORS = {
    "title": Selector("#document", texts=(Selector("h1"),)),
    "city": Selector("a", (("class", "contains", "city"),), first=True),
    "card": Selector("article", (("itemtype", "eq", PRODUCT_TYPE),), texts=tuple(CARD_PARTS.values())),
    "label_top": Selector("small", (("class", "eq", "sku"),),
                          ancestor=Selector("div", (("itemprop", "eq", "description"),)),
                          within="card", texts=()),
    "label_bottom": Selector("small", (("class", "eq", "sku"),),
                             ancestor=Selector("div", (("class", "eq", "small-bottom"),)),
                             within="card", texts=()),
}
PAGE_PARTS = {
    "city": Selector(attrs=(("class", "contains", "city"),), first=True),
    "name": Selector("h2", (("itemprop", "eq", "name"),)),
    "meas": Selector(attrs=(("class", "eq", "pack"),)),
    "lead": Selector("p", ancestor=Selector("div", (("id", "eq", "overview"),)), leading=True, nodes=True),
    "crumbs": Selector("span", (("itemprop", "eq", "name"),), nodes=True, ancestor=Selector(
        "li", ancestor=Selector(("ul", "ol"), (("itemtype", "eq", BREADCRUMB_TYPE),)))),
}
PRODUCT_SELECTORS = {
    "texts": Selector("#document", texts=tuple(PAGE_PARTS.values())),
    "price": Selector("div", (("id", "eq", "mnogo_prd_price"),), first=True, climb=1, strict=True),
    "wrap_param": Selector("div", (("class", "contains", "wrap-param"),),
                           ancestor=Selector("div", (("id", "eq", "overview"),)),
                           texts=(Selector("span", (("class", "word", "param"),)),
                                  Selector("span", (("class", "word", "value"),)))),
    "spec_row": Selector("div", parent=Selector("section", (("id", "eq", "product-technicals"),)),
                         texts=(Selector("span", nth=1), Selector("span", nth=2))),
    "description": Selector("section", (("id", "eq", "product-desc"),), texts=(Selector("p"),)),
}
SELECTORS = {**LIST_SELECTORS, **PRODUCT_SELECTORS}

# The fragment begins one level above the block.
_PRICE_BLOCK = f"/*/*[@{SELF_MARK}]"


def microdata_cards(good_lists: DataFrame) -> DataFrame:
    """One row per product card of each good microdata list page, page header copied on.

    Keeps ``fetched_at`` of the list capture for ordering.
    """
    pages = good_lists.withColumn("_p", read_fields(fragment_of("city"), {"city": "/*"})).select(
        "page_id", "url", "fetched_at", "fragments", fragment_of("title").alias("list_title"),
        F.coalesce("_p.city", F.lit("")).alias("list_city"))
    cards = fragments_of(pages, "card", "page_id", "url", "fetched_at", "list_title", "list_city")
    return cards.withColumn("_c", parts(F.col("xml"), *CARD_PARTS)).select(
        "page_id", F.col("pos").alias("card_pos"), F.col("url").alias("list_url"), "list_title",
        "list_city", F.coalesce("_c.list_name", F.lit("")).alias("list_name"),
        resolve_url(F.col("url"), F.col("_c.href")).alias("product_url"), "_c.list_price_text",
        "_c.list_price_attr", "_c.list_price_hidden", "_c.list_price_older", "_c.list_discount",
        "_c.list_meas", "_c.list_instock", "fetched_at")


def card_label_attrs(good_lists: DataFrame) -> DataFrame:
    """Description labels of each card split at the first ':' into key and value."""
    labels = (fragments_of(good_lists, "label_top", "page_id")
              .withColumnRenamed("xml", "_t"))
    t = F.col("_t")
    has_colon = t.contains(":")
    head = F.substring_index(t, ":", 1)
    rest = F.substring(t, F.instr(t, ":") + 1, 1 << 30)
    key = F.when(has_colon, F.concat(F.lit("list_"), strip_unicode(head))) \
        .otherwise(F.concat(F.lit("list_sku_top_"), F.col("pos").cast("string")))
    value = strip_unicode(F.when(has_colon, rest).otherwise(t))
    return labels.select("page_id", F.col("parent_pos").alias("card_pos"),
                         F.col("pos").alias("ord"), key.alias("key"), value.alias("value"))


def card_positional_attrs(good_lists: DataFrame) -> DataFrame:
    """Footer labels named by position: country, weight, then numbered extras."""
    labels = fragments_of(good_lists, "label_bottom", "page_id")
    key = (F.when(F.col("pos") == 1, "list_country").when(F.col("pos") == 2, "list_weight")
           .otherwise(F.concat(F.lit("list_sku_bottom_"), F.col("pos").cast("string"))))
    return labels.select("page_id", F.col("parent_pos").alias("card_pos"),
                         F.col("pos").alias("ord"), key.alias("key"),
                         strip_unicode(F.col("xml")).alias("value"))


def microdata_details(good_products: DataFrame, entries: bool = False) -> DataFrame:
    """Fixed fields of each good microdata product page; with ``entries`` also its attributes, see :func:`page_entries`."""
    prices = read_fields(fragment_of("price"), {"price": _PRICE_BLOCK + "/@data-repid_price"},
                         {"price_text": _PRICE_BLOCK + "/text()", "price_old": "/*//*[contains(@class, 'price-old')]",
                          "price_discount": "/*//*[contains(@class, 'b_discount_amount')]"})
    return good_products.withColumn("_p", _page_texts()).withColumn("_q", prices).select(
        "page_id", "request_url", "url", F.coalesce("_p.city", F.lit("")).alias("city"), "_p.name", "_q.price",
        *[F.coalesce(F.col("_q")[name], F.lit("")).alias(name) for name in ("price_text", "price_old", "price_discount")],
        "_p.meas", *([page_entries().alias("entries")] if entries else []))


def _page_texts() -> Column:
    return parts(fragment_of("texts"), *PAGE_PARTS)


def _param_entry(texts: Column) -> Column:
    k = strip_unicode(F.regexp_replace(strip_unicode(texts[0]), ":+$", ""))
    return F.struct(F.concat(F.lit(OVERVIEW_PREFIX), k).alias("key"), strip_unicode(texts[1]).alias("value"))


def _spec_entry(texts: Column) -> Column:
    return F.struct(texts[0].alias("key"), texts[1].alias("value"))


def _of(selector: str) -> Column:
    """The texts of each match's parts."""
    found = F.filter(F.col("fragments"), lambda f: f["selector"] == selector)
    return F.transform(found, lambda f: F.split(f["xml"], TEXT_SEP))


def overview_entries() -> Column:
    """Overview parameters, then the lead text and the description, as (key, value)."""
    params = F.transform(_of("wrap_param"), _param_entry)
    top = F.coalesce(F.replace(_page_texts()["lead"], F.lit(NODE_SEP), F.lit(" ")), F.lit(""))
    desc = F.array_join(F.transform(F.filter("fragments", lambda f: f["selector"] == "description"),
                                    lambda f: f["xml"]), "")
    return F.concat(params, F.array(
        F.struct(F.lit(OVERVIEW_TOP).alias("key"), top.alias("value")),
        F.struct(F.lit(OVERVIEW_TEXT).alias("key"), desc.alias("value"))))


def spec_entries() -> Column:
    """Rows of the technical characteristics section as raw (key, value)."""
    return F.transform(_of("spec_row"), _spec_entry)


def _explode_entries(df: DataFrame, entries: Column) -> DataFrame:
    return (df.select("page_id", F.posexplode(entries).alias("_i", "_e"))
            .select("page_id", (F.col("_i") + 1).cast("int").alias("ord"),
                    F.col("_e.key").alias("key"), F.col("_e.value").alias("value")))


def overview_attrs(good_products: DataFrame) -> DataFrame:
    return _explode_entries(good_products, overview_entries())


def spec_table_attrs(good_products: DataFrame) -> DataFrame:
    return _explode_entries(good_products, spec_entries())


def page_entries() -> Column:
    """Every attribute of a product page in page order, under the name that the page gives it."""
    return F.concat(overview_entries(), spec_entries())


def card_records(cards: DataFrame, good_lists: DataFrame) -> DataFrame:
    """(page_id, card_pos, card): each card's fields, then its labels under free names, then its stock note."""
    labels = card_label_attrs(good_lists).withColumn("part", F.lit(1)).unionByName(
        card_positional_attrs(good_lists).withColumn("part", F.lit(2))) \
        .groupBy("page_id", "card_pos").agg(
            F.sort_array(F.collect_list(F.struct("part", "ord", "key", "value"))).alias("labels"))
    entries = F.concat(F.coalesce(F.transform("labels", lambda x: F.struct(x["key"], x["value"])),
                                  F.array().cast(ENTRIES)), fields(["list_instock"]))
    return cards.join(labels, ["page_id", "card_pos"], "left").select(
        "page_id", "card_pos", F.concat(fields(CARD_FIELDS), _named(unique_keys(entries, CARD_FIELDS))).alias("card"))


def _named(attrs: Column) -> Column:
    return F.transform(attrs, lambda a: F.struct(a["final_key"].alias("key"), a["value"].alias("value")))


def with_attributes(pages: DataFrame) -> DataFrame:
    """Add ``attrs``, the array (raw_key, final_key, value) of each page's ``entries`` under free names.

    Taken are the fixed names, and those in ``card`` where the page belongs to one.
    """
    taken = F.concat(F.array(*map(F.lit, DETAIL_FIELDS)), F.coalesce(keys(F.col("card")), F.array().cast("array<string>")))
    return pages.withColumn("attrs", unique_keys(F.col("entries"), taken))


def unique_attr_keys(pages: DataFrame) -> DataFrame:
    return (pages.select("page_id", F.posexplode("attrs").alias("_i", "_a"))
            .select("page_id", (F.col("_i") + 1).cast("int").alias("ord"), "_a.raw_key", "_a.final_key", "_a.value"))


def product_records(products: DataFrame) -> DataFrame:
    """Add ``record``: the card's fields, the page's fixed fields and its attributes, all under distinct names."""
    return products.withColumn("record", F.concat("card", fields(DETAIL_FIELDS), _named(F.col("attrs"))))


def breadcrumbs(good_products: DataFrame) -> DataFrame:
    """Crumb text nodes (untrimmed); the category crumb is the second to last."""
    texts = _page_texts()["crumbs"]
    crumbs = F.col("_crumbs")
    n = F.size(crumbs)
    last = F.when(n > 1, F.element_at(crumbs, -2)).when(n == 1, F.element_at(crumbs, 1))
    return good_products.withColumn("_crumbs", F.array_remove(F.split(texts, NODE_SEP), "")).select("page_id", F.lit("microdata").alias("layout"),
                                n.cast("int").alias("crumbs"),
                                F.array_join(crumbs, " > ").alias("breadcrumbs"),
                                last.alias("last_breadcrumb"))


def distinct_product_urls(cards: DataFrame) -> DataFrame:
    """Each product URL (fragment removed) once: the first card by list fetch time wins.

    ``min_by`` in a grouped aggregate: partial aggregation keeps a product
    listed on very many cards from gathering in one task.
    """
    first = F.min_by(F.struct("page_id", "card_pos", "list_name", "fetched_at"),
                     F.struct("fetched_at", "page_id", "card_pos"))
    return (cards.filter(F.col("product_url").isNotNull())
            .groupBy(strip_fragment(F.col("product_url")).alias("product_url"))
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("listings"))
            .select("product_url", F.col("_first.page_id").alias("page_id"),
                    F.col("_first.card_pos").alias("card_pos"), "listings",
                    F.col("_first.list_name").alias("list_name"),
                    F.col("_first.fetched_at").alias("list_fetched_at")))


def join_details_inner(distinct_urls: DataFrame, details: DataFrame) -> DataFrame:
    """Products whose page was read: winning card fields, then detail fields.

    Joined on the requested URL, never the final one after redirects.
    """
    d = details.select(F.col("request_url").alias("product_url"),
                       F.col("page_id").alias("detail_page_id"), "url", "name", "price",
                       *[c for c in details.columns if c in ("entries",)])
    return (distinct_urls.join(d, "product_url")
            .withColumnRenamed("page_id", "card_page_id"))


def sort_microdata_catalog(products: DataFrame) -> DataFrame:
    """Catalog order with a 0-based ``position``.

    Keys: article number and product code (from the unique attribute keys,
    '' when absent), name, parsed price (0.0 when unparseable), final URL,
    then the winning card's list fetch time, page and position.  Strings
    compare by code point, untrimmed.
    """
    def attr(key: str) -> Column:
        found = F.filter(F.col("attrs"), lambda a: a["final_key"] == key)
        return F.coalesce(F.get(found, 0)["value"], F.lit(""))

    rows = products.select("*", attr(SKU_KEY).alias("sku"), attr(CODE_KEY).alias("code"),
                           parse_number(F.col("price")).alias("price_value"))
    order = [F.col("sku"), F.col("code"), F.coalesce(F.col("name"), F.lit("")),
             F.col("price_value"), F.coalesce(F.col("url"), F.lit("")),
             F.col("list_fetched_at"), F.col("card_page_id"), F.col("card_pos")]
    return add_row_index(rows, order)
