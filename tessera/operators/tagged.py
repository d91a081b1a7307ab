"""Tagged shop layout: pages marked up with ``data-qa`` / ``data-testid`` attributes.

Visible text is approximated by the DOM text with HTML white space collapsed.
Most fields come out of the page parse as text; discounted prices of a product
page and the links of a home page are read with one combined XPath evaluation
each (:func:`tessera.functions.xpath.read_fields`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.binding import bound
from tessera.functions.html import NO_PART, SELF_MARK, TOP, Selector
from tessera.functions.keys import unique_keys
from tessera.functions.numbers import parse_number, shown_amount
from tessera.functions.text import collapse_html_space
from tessera.functions.urls import resolve_url
from tessera.functions.xpath import read_fields
from tessera.operators.html_fragments import fragment_of, fragments_of, parts
from tessera.operators.ordering import add_row_index
from tessera.operators.records import ENTRIES, fields, overlay

HOME_SELECTORS = {"anchor": Selector("a")}
_REGIONS = Selector("button", (("data-qa", "eq", "header-regions-button"),), first=True)
HEAD_PARTS = {"title": Selector("h1", (("data-qa-title", "has", None),), first=True), "city": _REGIONS}


def _in_price(attr: str | None = None, *down: tuple[str, int]) -> Selector:
    """Part of a card's price block, which is looked for two levels above the product link."""
    return Selector("div", (("data-qa", "in", ("product-primary-price", "product-old-new-price")),), first=True, climb=2,
                    attr=attr, down=down)


CARD_PARTS = {
    "href": Selector(TOP.tag, first=True, attr="href"),
    "name": TOP,
    "sku": Selector("span", (("data-qa-product-article", "has", None),), first=True, climb=1),
    "kind": _in_price("data-qa"),
    "p1": _in_price(None, ("p", 1)), "p2": _in_price(None, ("p", 2)),
    "n1": _in_price(None, ("div", 2), ("span", 1)), "n2": _in_price(None, ("div", 2), ("span", 2)),
    "o1": _in_price(None, ("div", 3), ("span", 1)), "o2": _in_price(None, ("div", 3), ("span", 2)),
}
LIST_SELECTORS = {
    "head": Selector("#document", texts=tuple(HEAD_PARTS.values())),
    "card": Selector("a", (("data-qa", "eq", "product-name"),), texts=tuple(CARD_PARTS.values())),
}
SLOTS = ["price", "fract", "currency", "unit"]
PAGE_PARTS = {
    "city": _REGIONS,
    "sku": Selector("meta", (("itemprop", "eq", "sku"),), first=True, attr="content"),
    "availability": Selector("div", (("data-testid", "eq", "availability_mf-pdp"),), first=True),
}
TITLE_PARTS = {
    "sku_text": Selector("span", parent=Selector("div", parent=Selector("div", parent=TOP)), first=True),
    "name": Selector("span", ancestor=Selector("h1"), first=True),
}
SLOT_PARTS = {"slot_" + slot: Selector("span", (("slot", "eq", slot),), first=True) for slot in SLOTS}
META_PARTS = {key: Selector("meta", (("itemprop", "eq", key),), ancestor=Selector("div", parent=TOP), first=True,
                            attr="content") for key in ("price", "priceCurrency")}
_REGULAR = ("showcase-price-view", (("slot", "eq", "primary-price"),))
_DISCOUNT = ("div", (("data-qa", "eq", "oph-price"),))
PRODUCT_SELECTORS = {
    "crumb": Selector("span", (("data-testid", "eq", "breadcrumbItemName"),), texts=()),
    "dl_div": Selector("div", ancestor=Selector("dl"), texts=(Selector("dt", first=True), Selector("dd", first=True))),
    "texts": Selector("#document", texts=tuple(PAGE_PARTS.values())),
    "title": Selector("div", (("data-testid", "eq", "product-title_mf-pdp"),), first=True, texts=tuple(TITLE_PARTS.values())),
    "regular": Selector(*_REGULAR, first=True, texts=tuple(SLOT_PARTS.values())),
    "regular_meta": Selector(*_REGULAR, first=True, climb=1, strict=True, texts=tuple(META_PARTS.values())),
    "discount": Selector(*_DISCOUNT, first=True, climb=1, strict=True),
    "discount_meta": Selector(*_DISCOUNT, first=True, climb=2, strict=True, texts=tuple(META_PARTS.values())),
}
SELECTORS = {**HOME_SELECTORS, **LIST_SELECTORS, **PRODUCT_SELECTORS}

# Fixed fields of a product card and of a product page, in the order of the export.
CARD_FIELDS = ["list_url", "list_title", "list_city", "prod_dom_url", "prod_abs_url", "prod_list_name",
               "prod_list_sku", "prod_list_price", "prod_list_unit", "prod_list_old_price", "prod_list_old_unit"]
DETAIL_FIELDS = ["url", "filename", "city", "breadcrumbs", "last_breadcrumb", "sku_text", "sku", "name",
                 "availability", "price_view", "fract_view", "currency_view", "unit_view", "price_new", "unit_new",
                 "price_old", "unit_old", "price", "priceCurrency"]


def visible(c: Column) -> Column:
    return collapse_html_space(c)


def category_links(seeds: DataFrame, home_good: DataFrame) -> DataFrame:
    """For each tagged seed category, the first home-page link whose text contains it.

    Anchors are joined to the seeds on their home page (an equi-join), so the
    only pairs formed are one home page's anchors with the categories seeded
    on that page; containment is a filter and the first anchor in document
    order is kept per seed by ``min_by``.
    """
    cats = seeds.filter((F.col("layout") == "tagged") & F.col("category").isNotNull())
    homes = home_good.select(F.col("request_url").alias("url_key"),
                             F.col("page_id").alias("home_id"), F.col("url").alias("home_url"))
    anchors = fragments_of(home_good, "anchor", "page_id")
    anchors = anchors.withColumn("_a", read_fields(F.col("xml"), {"text": "/*", "href": "/*/@href"})) \
        .select(F.col("page_id").alias("home_id"), "pos", visible(F.col("_a.text")).alias("text"), "_a.href")
    found = (cats.join(homes, cats["url"] == homes["url_key"])
             .join(anchors, "home_id")
             .filter(F.col("text").contains(F.col("category")))
             .groupBy("seed_id")
             .agg(F.min_by(F.struct("href", "home_url"), F.col("pos")).alias("_a")))
    return (cats.join(found, "seed_id", "left")
            .select("seed_id", "category", F.col("_a.href").alias("href"),
                    resolve_url(F.col("_a.home_url"), F.col("_a.href")).alias("abs_url")))


def tagged_cards(good_lists: DataFrame) -> DataFrame:
    """One row per product link of each good tagged list page, with SKU and list prices."""
    pages = good_lists.withColumn("_p", parts(fragment_of("head"), *HEAD_PARTS)).select(
        "page_id", "url", "fetched_at", "fragments", visible(F.col("_p.title")).alias("list_title"),
        visible(F.col("_p.city")).alias("list_city"))
    cards = fragments_of(pages, "card", "page_id", "url", "fetched_at", "list_title",
                         "list_city")
    f = F.col("_c")
    primary = f["kind"] == "product-primary-price"
    has_block = f["kind"].isNotNull()

    def pick(regular: Column, discount: Column) -> Column:
        return F.when(primary, regular).when(has_block, discount)

    return cards.withColumn("_c", parts(F.col("xml"), *CARD_PARTS)).select(
        "page_id", F.col("pos").alias("card_pos"), F.col("url").alias("list_url"),
        "list_title", "list_city", f["href"].alias("prod_dom_url"),
        resolve_url(F.col("url"), f["href"]).alias("prod_abs_url"),
        visible(f["name"]).alias("prod_list_name"), visible(f["sku"]).alias("prod_list_sku"),
        pick(visible(f["p1"]), visible(f["n1"])).alias("prod_list_price"),
        pick(visible(f["p2"]), visible(f["n2"])).alias("prod_list_unit"),
        pick(F.lit(""), visible(f["o1"])).alias("prod_list_old_price"),
        pick(F.lit(""), visible(f["o2"])).alias("prod_list_old_unit"),
        "fetched_at")


def _page_fields() -> Column:
    # The fragment begins one level above the discounted price.
    beside = f"/*/*[@{SELF_MARK}]/following-sibling::div"
    prices = read_fields(fragment_of("discount"), {
        "new1": beside + "[1]/span[1]", "new2": beside + "[1]/span[2]",
        "old1": beside + "[2]/span[1]", "old2": beside + "[2]/span[2]"})
    read = {"texts": (parts(fragment_of("texts"), *PAGE_PARTS), list(PAGE_PARTS)),
            "title": (parts(fragment_of("title"), *TITLE_PARTS), list(TITLE_PARTS)),
            "regular": (parts(fragment_of("regular"), *SLOT_PARTS), list(SLOT_PARTS)),
            "r": (parts(fragment_of("regular_meta"), "r_price", "r_currency"), ["r_price", "r_currency"]),
            "discount": (prices, ["new1", "new2", "old1", "old2"]),
            "d": (parts(fragment_of("discount_meta"), "d_price", "d_currency"), ["d_price", "d_currency"])}
    half_pair = F.exists("fragments", lambda f: (f["selector"] == "dl_div") & f["xml"].contains(NO_PART))
    return bound(F.struct(*[fields.alias(part) for part, (fields, _) in read.items()]), lambda found: F.struct(
        *[fragment_of(part).alias(part) for part in ("title", "regular", "discount")],
        F.when(half_pair, True).alias("bad_dl"),
        *[found[part][name].alias(name) for part, (_, names) in read.items() for name in names]))


def with_page_fields(good_products: DataFrame) -> DataFrame:
    """Good product pages with all single-valued fields read together."""
    return good_products.withColumn("_f", _page_fields())


def tagged_details(pages: DataFrame) -> DataFrame:
    """Identity fields of each good tagged product page (input from :func:`with_page_fields`)."""
    f = F.col("_f")
    return pages.select("page_id", "request_url", "url", visible(f["city"]).alias("city"),
                        visible(f["sku_text"]).alias("sku_text"), f["sku"].alias("sku"),
                        visible(f["name"]).alias("name"),
                        visible(f["availability"]).alias("availability"))


def tagged_prices(pages: DataFrame) -> DataFrame:
    """Regular price slots, or discounted new and old price, with the price metas."""
    f = F.col("_f")
    regular = f["regular"].isNotNull()
    discount = ~regular & f["discount"].isNotNull()

    def when_regular(c: Column) -> Column:
        return F.when(regular, c).when(discount, F.lit(""))

    def when_discount(c: Column) -> Column:
        return F.when(discount, c).when(regular, F.lit(""))

    slots = {f"{s}_view": when_regular(F.coalesce(visible(f["slot_" + s]), F.lit("")))
             for s in SLOTS}
    return pages.select(
        "page_id", F.when(regular, "regular").when(discount, "discount").alias("price_kind"),
        *[c.alias(n) for n, c in slots.items()],
        when_discount(visible(f["new1"])).alias("price_new"),
        when_discount(visible(f["new2"])).alias("unit_new"),
        when_discount(visible(f["old1"])).alias("price_old"),
        when_discount(visible(f["old2"])).alias("unit_old"),
        F.when(regular, f["r_price"]).when(discount, f["d_price"]).alias("price"),
        F.when(regular, f["r_currency"]).when(discount, f["d_currency"]).alias("price_currency"))


def definition_list_attrs(good_products: DataFrame) -> DataFrame:
    """Every div inside a definition list: first dt as key, first dd as value."""
    rows = fragments_of(good_products, "dl_div", "page_id")
    f = F.col("_d")
    return rows.withColumn("_d", parts(F.col("xml"), "key", "value")).select(
        "page_id", F.col("pos").alias("ord"), visible(f["key"]).alias("key"), visible(f["value"]).alias("value"))


def tagged_breadcrumbs(good_products: DataFrame) -> DataFrame:
    """Crumb texts (collapsed); the category crumb is the last one."""
    crumbs = F.transform(F.filter(F.col("fragments"), lambda x: x["selector"] == "crumb"),
                         lambda x: visible(x["xml"]))
    n = F.size(crumbs)
    return good_products.select("page_id", F.lit("tagged").alias("layout"),
                                n.cast("int").alias("crumbs"),
                                F.array_join(crumbs, " > ").alias("breadcrumbs"),
                                F.when(n > 0, F.element_at(crumbs, -1)).alias("last_breadcrumb"))


def validate_details(product_urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Required items missing on each tagged product URL's first good capture.

    ``product_urls``: (request_url, good_page_id) for every tagged product
    URL; ``pages``: good pages from :func:`with_page_fields`.
    """
    f = F.col("_f")
    complete_discount = (f["discount"].isNotNull() & f["new2"].isNotNull()
                         & f["old2"].isNotNull())
    checks = [
        ("title", f["title"].isNull()), ("sku_text", f["sku_text"].isNull()),
        ("meta_sku", f["sku"].isNull()), ("name", f["name"].isNull()),
        ("city", f["city"].isNull()), ("availability", f["availability"].isNull()),
        ("price_block", f["regular"].isNull() & ~complete_discount),
        ("price_meta", F.when(f["regular"].isNotNull(),
                              f["r_price"].isNull() | f["r_currency"].isNull())
         .when(f["discount"].isNotNull(), f["d_price"].isNull() | f["d_currency"].isNull())
         .otherwise(F.lit(True))),
        ("dl_pair", f["bad_dl"].isNotNull()),
    ]
    missing = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))
    found = pages.select(F.col("page_id").alias("good_page_id"), missing.alias("_missing"))
    out = product_urls.join(found, "good_page_id", "left")
    missing = F.when(F.col("good_page_id").isNull(), F.array(F.lit("page"))) \
        .otherwise(F.col("_missing"))
    return out.select("request_url", "good_page_id", missing.alias("missing"),
                      (F.size(missing) == 0).alias("valid"))


def join_details_left(cards: DataFrame, valid: DataFrame, details: DataFrame,
                      prices: DataFrame) -> DataFrame:
    """Every card survives; valid detail fields overlay it (joined on the requested URL)."""
    d = (valid.filter(F.col("valid"))
         .select(F.col("request_url").alias("prod_abs_url"),
                 F.col("good_page_id").alias("detail_page_id"))
         .join(details.select(F.col("page_id").alias("detail_page_id"), "name", "sku"),
               "detail_page_id")
         .join(prices.select(F.col("page_id").alias("detail_page_id"), "price"),
               "detail_page_id"))
    return cards.join(d, "prod_abs_url", "left")


def extraction_summary(joined: DataFrame) -> DataFrame:
    """Done, failed and total cards and the percent done (half-even, 100 when empty)."""
    agg = joined.agg(F.count(F.lit(1)).alias("total"),
                     F.count("detail_page_id").alias("done"))
    pct = F.coalesce(F.bround(F.try_divide(F.col("done") * 100.0, F.col("total"))), F.lit(100.0))
    return agg.select("done", (F.col("total") - F.col("done")).alias("failed"), "total",
                      pct.cast("bigint").alias("percent_done"))


def tagged_sort_keys(joined: DataFrame) -> list[Column]:
    """Catalog order: list SKU, list name, parsed list price, raw link, then capture order."""
    return [F.coalesce(F.col("prod_list_sku"), F.lit("")),
            F.coalesce(F.col("prod_list_name"), F.lit("")),
            parse_number(F.col("prod_list_price")),
            F.coalesce(F.col("prod_dom_url"), F.lit("")),
            F.col("fetched_at"), F.col("page_id"), F.col("card_pos")]


def cheapest_per_category(cards_by_seed: DataFrame, k: int = 24) -> DataFrame:
    """The ``k`` cheapest distinct products per seed category; unreadable prices come last.

    Each product keeps its lowest price (grouped aggregate), then a
    per-seed ``row_number`` limited to ``k``; the planner pushes the limit
    below the shuffle, so a large category never sorts whole in one task.
    """
    price = shown_amount(F.col("prod_list_price"))
    best = (cards_by_seed.filter(F.col("prod_abs_url").isNotNull())
            .groupBy("seed_id", "category", "prod_abs_url")
            .agg(F.min(price).alias("price_value")))
    w = Window.partitionBy("seed_id").orderBy(F.asc_nulls_last("price_value"), "prod_abs_url")
    return (best.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("seed_id", "category", "rank", "prod_abs_url", "price_value"))


def detail_records(pages: DataFrame, filenames: DataFrame) -> DataFrame:
    """(page_id, detail): each product page's fixed fields, then its definition lists under free names.

    ``pages`` come from :func:`with_page_fields`; ``filenames`` are (page_id, filename).
    """
    attrs = definition_list_attrs(pages).groupBy("page_id").agg(
        F.sort_array(F.collect_list(F.struct("ord", "key", "value"))).alias("attrs"))
    rows = tagged_details(pages).join(tagged_prices(pages), "page_id") \
        .join(tagged_breadcrumbs(pages).select("page_id", "breadcrumbs", "last_breadcrumb"), "page_id") \
        .join(filenames, "page_id", "left").join(attrs, "page_id", "left") \
        .withColumnRenamed("price_currency", "priceCurrency")
    named = unique_keys(F.coalesce(F.transform("attrs", lambda x: F.struct(x["key"], x["value"])),
                                   F.array().cast(ENTRIES)), DETAIL_FIELDS)
    return rows.select("page_id", F.concat(fields(DETAIL_FIELDS), F.transform(
        named, lambda a: F.struct(a["final_key"].alias("key"), a["value"].alias("value")))).alias("detail"))


def product_records(joined: DataFrame, details: DataFrame) -> DataFrame:
    """Add ``record``: every card's fields, with those of its valid product page laid over them."""
    details = details.withColumnRenamed("page_id", "detail_page_id")
    return joined.join(details, "detail_page_id", "left").withColumn("record", overlay(
        fields(CARD_FIELDS), F.coalesce("detail", F.array().cast(ENTRIES)))).drop("detail")


def sort_tagged_catalog(joined: DataFrame) -> DataFrame:
    """Catalog order with a 0-based ``position`` (see :func:`tagged_sort_keys`)."""
    return add_row_index(joined, tagged_sort_keys(joined))
