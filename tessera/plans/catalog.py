"""Catalog jobs over a captured crawl: pages in, sorted product tables and exports out.

``captures.parquet`` holds every fetch of a crawl (both shop layouts) and
``crawl_seeds.parquet`` its start points.  :class:`Crawl` builds each stage
once per query (parse, first good capture per URL, cards, details, joins) and
each ``(spark, folder)`` function returns one table.  The two
end-to-end jobs, :func:`run_microdata_catalog` and :func:`run_tagged_catalog`,
also write the page archive, JSON Lines snapshots and CSV exports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import parse_grouped_number, parse_number, shown_amount
from tessera.functions.urls import strip_fragment
from tessera.operators import captures as cap
from tessera.operators import export, microdata as md, records, tagged as tg
from tessera.session import checkpoint_root, new_run_dir
from tessera.sources.catalog import read_captures, read_seeds

MD, TG = "microdata", "tagged"
SELECTORS = {
    (MD, "list"): md.LIST_SELECTORS, (MD, "product"): md.PRODUCT_SELECTORS,
    (TG, "home"): tg.HOME_SELECTORS, (TG, "list"): tg.LIST_SELECTORS,
    (TG, "product"): tg.PRODUCT_SELECTORS,
}
DEFAULT_RUN_TS = dt.datetime(2024, 1, 1)


class Crawl:
    """The stages of one crawl's catalog, each built lazily and at most once."""

    def __init__(self, spark: SparkSession, folder: str,
                 pairs: tuple[tuple[str, str], ...] | None = None, from_seeds: bool = False) -> None:
        """``pairs`` names the (layout, kind) of the pages to read, all by default.

        With ``from_seeds`` only list pages count that the seeds lead to within their page limits.
        """
        self.spark = spark
        checkpoint_root(spark)
        self.folder = folder.rstrip("/")
        self.captures = read_captures(spark, f"{self.folder}/captures.parquet")
        self.seeds = read_seeds(spark, f"{self.folder}/crawl_seeds.parquet")
        self.pairs = pairs
        self.from_seeds = from_seeds

    # -- parsing and first good captures -----------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        """Captures (of the requested layouts and kinds) parsed once and classified.

        Checkpointed: every later stage reads it, and the parse is the costly step.
        """
        caps = self.captures
        if self.pairs is not None:
            cond = F.lit(False)
            for layout, kind in self.pairs:
                cond = cond | ((F.col("layout") == layout) & (F.col("kind") == kind))
            caps = caps.filter(cond)
        wanted = {p: SELECTORS[p] for p in (self.pairs or ())}
        return cap.classify(cap.parse_captures(caps, wanted)).checkpoint()

    @cached_property
    def first_good(self) -> DataFrame:
        return cap.first_good_capture(self.classified).checkpoint()

    def of_good(self, rows: DataFrame) -> DataFrame:
        """The rows that come from good captures."""
        chosen = (self.first_good.filter(~F.col("exhausted"))
                  .select(F.col("good_page_id").alias("page_id")))
        return rows.join(chosen, "page_id", "left_semi")

    @cached_property
    def good(self) -> DataFrame:
        return self.of_good(self.classified)

    def good_of(self, layout: str, kind: str) -> DataFrame:
        return self.good.filter((F.col("layout") == layout) & (F.col("kind") == kind))

    def read_of(self, layout: str, kind: str) -> DataFrame:
        """Every usable capture of one kind, dealt out as the pages were parsed.

        Fields are read from these, and the rows of good captures chosen from the result: a join
        may gather whole pages in a few tasks, as they compress well, and all reading with them.
        """
        return self.classified.filter((F.col("layout") == layout) & (F.col("kind") == kind) & cap.usable(self.classified))

    def listed(self, cards: DataFrame) -> DataFrame:
        """The cards of good list pages that belong to the catalog."""
        cards = self.of_good(cards.checkpoint())
        return cards.join(self.walk.select("page_id"), "page_id", "left_semi") if self.from_seeds else cards

    @cached_property
    def paths(self) -> DataFrame:
        """(page_id, host, final_path): where the archive keeps each stored page."""
        return cap.unique_archive_paths(cap.archive_paths(self.captures).checkpoint()).checkpoint()

    @property
    def filenames(self) -> DataFrame:
        return self.paths.select("page_id", F.col("final_path").alias("filename"))

    # -- microdata ---------------------------------------------------------
    @cached_property
    def md_cards(self) -> DataFrame:
        return self.listed(md.microdata_cards(self.read_of(MD, "list"))).checkpoint()

    @cached_property
    def md_card_records(self) -> DataFrame:
        return md.card_records(self.md_cards, self.read_of(MD, "list")).checkpoint()

    @cached_property
    def md_details(self) -> DataFrame:
        return self.of_good(md.microdata_details(self.read_of(MD, "product"), entries=True).checkpoint())

    @cached_property
    def md_distinct(self) -> DataFrame:
        return md.distinct_product_urls(self.md_cards)

    @cached_property
    def md_inner(self) -> DataFrame:
        return md.join_details_inner(self.md_distinct, self.md_details)

    @cached_property
    def md_attributes(self) -> DataFrame:
        """(page_id, card, attrs) of every good product page; ``card`` is null where no card leads to it."""
        cards = self.md_inner.select("detail_page_id", "card_page_id", "card_pos").join(
            self.md_card_records.withColumnRenamed("page_id", "card_page_id"), ["card_page_id", "card_pos"]) \
            .select(F.col("detail_page_id").alias("page_id"), "card")
        return md.with_attributes(self.md_details.select("page_id", "entries").join(cards, "page_id", "left")) \
            .drop("entries").checkpoint()

    @cached_property
    def md_sorted(self) -> DataFrame:
        """Inner-joined products with their attributes in catalog order, with a 0-based position."""
        return md.sort_microdata_catalog(self.md_inner.drop("entries").join(
            self.md_attributes.withColumnRenamed("page_id", "detail_page_id"), "detail_page_id"))

    @cached_property
    def md_records(self) -> DataFrame:
        """(product_url, position, record): every product with all its fields."""
        pages = self.md_details.drop("request_url", "entries") \
            .join(md.breadcrumbs(self.read_of(MD, "product")).drop("layout", "crumbs"), "page_id") \
            .join(self.filenames, "page_id", "left").withColumnRenamed("page_id", "detail_page_id")
        products = self.md_sorted.select("product_url", "position", "detail_page_id", "card", "attrs")
        return md.product_records(products.join(pages, "detail_page_id")) \
            .select("product_url", "position", "record").checkpoint()

    # -- tagged ------------------------------------------------------------
    @cached_property
    def tg_cards(self) -> DataFrame:
        return self.listed(tg.tagged_cards(self.read_of(TG, "list"))).checkpoint()

    @cached_property
    def tg_pages(self) -> DataFrame:
        """Every usable capture of a tagged product page with its fields."""
        return tg.with_page_fields(self.read_of(TG, "product")).checkpoint()

    @cached_property
    def tg_valid(self) -> DataFrame:
        urls = (self.first_good.filter((F.col("layout") == TG) & (F.col("kind") == "product"))
                .select("request_url", "good_page_id"))
        return tg.validate_details(urls, self.tg_pages)

    @cached_property
    def tg_left(self) -> DataFrame:
        return tg.join_details_left(self.tg_cards, self.tg_valid,
                                    tg.tagged_details(self.tg_pages),
                                    tg.tagged_prices(self.tg_pages))

    @cached_property
    def tg_records(self) -> DataFrame:
        """(page_id, card_pos, position, record): every card with all its fields, in catalog order."""
        details = tg.detail_records(self.tg_pages, self.filenames).checkpoint()
        return tg.product_records(tg.sort_tagged_catalog(self.tg_left), details) \
            .select("page_id", "card_pos", "position", "record").checkpoint()

    @cached_property
    def category_links(self) -> DataFrame:
        return tg.category_links(self.seeds, self.good_of(TG, "home"))

    # -- crawl walk ----------------------------------------------------------
    @cached_property
    def walk(self) -> DataFrame:
        """Pages reached per seed, with each seed's page limit applied."""
        return self._walk(apply_limit=True)

    @cached_property
    def unlimited_walk(self) -> DataFrame:
        """Pages reached per seed if no seed had a page limit."""
        return self._walk(apply_limit=False)

    def _walk(self, apply_limit: bool) -> DataFrame:
        md_starts = self.seeds.filter(F.col("layout") == MD).select(
            "seed_id", "layout", F.col("url").alias("list_url"), "max_pages")
        tg_starts = (self.seeds.filter(F.col("layout") == TG)
                     .join(self.category_links.select("seed_id", "abs_url"), "seed_id")
                     .select("seed_id", "layout", F.col("abs_url").alias("list_url"),
                             "max_pages"))
        starts = md_starts.unionByName(tg_starts)
        if not apply_limit:
            starts = starts.withColumn("max_pages", F.lit(None).cast("int"))
        lists = (self.first_good.filter((F.col("kind") == "list") & ~F.col("exhausted"))
                 .select("layout", "request_url", F.col("good_page_id").alias("page_id")))
        # Links are followed only from the good captures in ``lists``.
        links = (cap.pagination_links(self.classified.filter((F.col("kind") == "list") & cap.usable(self.classified)))
                 .filter(F.col("direction") == "next").select("page_id", "target_url"))
        return cap.walk_pagination(starts, lists, links)

    # -- shared card views ----------------------------------------------------
    def all_cards(self) -> DataFrame:
        """Cards of both layouts: (layout, page_id, card_pos, product_url)."""
        a = self.md_cards.select(F.lit(MD).alias("layout"), "page_id", "card_pos",
                                 "product_url")
        b = self.tg_cards.select(F.lit(TG).alias("layout"), "page_id", "card_pos",
                                 F.col("prod_abs_url").alias("product_url"))
        return a.unionByName(b)


ALL = tuple(SELECTORS)
MD_LIST, MD_PRODUCT = ((MD, "list"),), ((MD, "product"),)
TG_LIST, TG_PRODUCT, TG_HOME = ((TG, "list"),), ((TG, "product"),), ((TG, "home"),)
MD_BOTH = ((MD, "list"), (MD, "product"))
TG_BOTH = ((TG, "list"), (TG, "product"))
LISTS = ((MD, "list"), (TG, "list"), (TG, "home"))


# ---------------------------------------------------------------------------
# Captures, links and the crawl walk
# ---------------------------------------------------------------------------

def classify_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture labelled ok, error or out_of_stock."""
    return cap.classify_pages(Crawl(spark, folder).classified)


def first_good_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested URL, the earliest usable capture within the retry budget."""
    return Crawl(spark, folder).first_good


def capture_retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Retry load per layout and page kind."""
    fg = Crawl(spark, folder).first_good
    return fg.groupBy("layout", "kind").agg(
        F.count(F.lit(1)).alias("urls"), F.sum("captures").alias("fetches"),
        F.count_if(F.col("good_attempt") > 1).alias("retried"),
        F.count_if(F.col("exhausted")).alias("exhausted"))


def pagination_links(spark: SparkSession, folder: str) -> DataFrame:
    """Next and previous links of every good list page."""
    crawl = Crawl(spark, folder, LISTS)
    return cap.pagination_links(crawl.good.filter(F.col("kind") == "list"))


def resolve_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every hyperlink of every capture, absolute."""
    return cap.resolve_links(Crawl(spark, folder).classified)


def category_links(spark: SparkSession, folder: str) -> DataFrame:
    """First home-page link per tagged seed category."""
    return Crawl(spark, folder, TG_HOME).category_links


def walk_pagination(spark: SparkSession, folder: str) -> DataFrame:
    """List pages reachable from each seed, numbered by distance."""
    return Crawl(spark, folder, LISTS).walk


def pagination_depth(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each seed's pagination goes and where reading stops, to size page limits."""
    crawl = Crawl(spark, folder, LISTS)
    return cap.pagination_depth(crawl.seeds, crawl.unlimited_walk)


def archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Archive host and relative path of every stored capture."""
    return cap.archive_paths(Crawl(spark, folder).captures).drop("fetched_at")


def unique_archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Collision-free archive path of every stored capture."""
    return cap.unique_archive_paths(cap.archive_paths(Crawl(spark, folder).captures))


def write_page_archive(spark: SparkSession, folder: str,
                       run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Store every page body under host, run and collision-free path."""
    crawl = Crawl(spark, folder)
    paths = cap.unique_archive_paths(cap.archive_paths(crawl.captures))
    pages = paths.join(crawl.captures.select("page_id", "html"), "page_id")
    return export.write_page_archive(pages, new_run_dir(spark, "page_archive"), run_ts)


def breadcrumb_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Breadcrumb trail and category crumb of every good product page."""
    crawl = Crawl(spark, folder, ((MD, "product"), (TG, "product")))
    return (md.breadcrumbs(crawl.good_of(MD, "product"))
            .unionByName(tg.tagged_breadcrumbs(crawl.good_of(TG, "product"))))


# ---------------------------------------------------------------------------
# Microdata layout
# ---------------------------------------------------------------------------

MD_CARD_COLUMNS = ["page_id", "card_pos", "list_url", "list_title", "list_city", "list_name",
                   "product_url", "list_price_text", "list_price_attr", "list_price_hidden",
                   "list_price_older", "list_discount", "list_meas", "list_instock"]


def microdata_cards(spark: SparkSession, folder: str) -> DataFrame:
    return Crawl(spark, folder, MD_LIST).md_cards.select(*MD_CARD_COLUMNS)


def card_label_attrs(spark: SparkSession, folder: str) -> DataFrame:
    return md.card_label_attrs(Crawl(spark, folder, MD_LIST).good_of(MD, "list"))


def card_positional_attrs(spark: SparkSession, folder: str) -> DataFrame:
    return md.card_positional_attrs(Crawl(spark, folder, MD_LIST).good_of(MD, "list"))


def microdata_details(spark: SparkSession, folder: str) -> DataFrame:
    return Crawl(spark, folder, MD_PRODUCT).md_details.drop("entries")


def overview_attrs(spark: SparkSession, folder: str) -> DataFrame:
    return md.overview_attrs(Crawl(spark, folder, MD_PRODUCT).good_of(MD, "product"))


def spec_table_attrs(spark: SparkSession, folder: str) -> DataFrame:
    return md.spec_table_attrs(Crawl(spark, folder, MD_PRODUCT).good_of(MD, "product"))


def unique_attr_keys(spark: SparkSession, folder: str) -> DataFrame:
    return md.unique_attr_keys(Crawl(spark, folder, MD_BOTH).md_attributes)


def distinct_product_urls(spark: SparkSession, folder: str) -> DataFrame:
    return Crawl(spark, folder, MD_LIST).md_distinct.select(
        "product_url", "page_id", "card_pos", "listings")


def join_details_inner(spark: SparkSession, folder: str) -> DataFrame:
    return Crawl(spark, folder, MD_BOTH).md_inner.select(
        "product_url", "card_page_id", "card_pos", "list_name", "detail_page_id", "url",
        "name", "price")


def sort_microdata_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return Crawl(spark, folder, MD_BOTH).md_sorted.select(
        "product_url", "position", "sku", "code", "name", "price_value", "url")


def attribute_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The attribute keys of the microdata product pages in the order in which the sorted catalog shows them."""
    products = Crawl(spark, folder, MD_BOTH).md_sorted.withColumn("record", F.transform(
        "attrs", lambda a: F.struct(a["final_key"].alias("key"))))
    return records.key_order(products).withColumnRenamed("key", "final_key")


def microdata_product_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every microdata product field by field, as the export holds it."""
    return records.explode_fields(Crawl(spark, folder, MD_BOTH).md_records, ["product_url"])


# ---------------------------------------------------------------------------
# Tagged layout
# ---------------------------------------------------------------------------

TG_CARD_COLUMNS = ["page_id", "card_pos", "list_url", "list_title", "list_city", "prod_dom_url",
                   "prod_abs_url", "prod_list_name", "prod_list_sku", "prod_list_price",
                   "prod_list_unit", "prod_list_old_price", "prod_list_old_unit"]


def tagged_cards(spark: SparkSession, folder: str) -> DataFrame:
    return Crawl(spark, folder, TG_LIST).tg_cards.select(*TG_CARD_COLUMNS)


def _good_products(spark: SparkSession, folder: str, read: Callable[[DataFrame], DataFrame]) -> DataFrame:
    crawl = Crawl(spark, folder, TG_PRODUCT)
    return crawl.of_good(read(crawl.tg_pages))


def tagged_details(spark: SparkSession, folder: str) -> DataFrame:
    return _good_products(spark, folder, tg.tagged_details)


def tagged_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _good_products(spark, folder, tg.tagged_prices)


def definition_list_attrs(spark: SparkSession, folder: str) -> DataFrame:
    return tg.definition_list_attrs(Crawl(spark, folder, TG_PRODUCT).good_of(TG, "product"))


def validate_details(spark: SparkSession, folder: str) -> DataFrame:
    """Check every tagged product URL; invalid ones go to a quarantine table too."""
    valid = Crawl(spark, folder, TG_PRODUCT).tg_valid.checkpoint()
    valid.filter(~F.col("valid")).write.parquet(new_run_dir(spark, "quarantine"))
    return valid


def join_details_left(spark: SparkSession, folder: str) -> DataFrame:
    return Crawl(spark, folder, TG_BOTH).tg_left.select(
        "page_id", "card_pos", "prod_abs_url", "prod_list_name", "detail_page_id", "name",
        "sku", "price")


def extraction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tg.extraction_summary(Crawl(spark, folder, TG_BOTH).tg_left)


def sort_tagged_catalog(spark: SparkSession, folder: str) -> DataFrame:
    rows = tg.sort_tagged_catalog(Crawl(spark, folder, TG_BOTH).tg_left)
    return rows.select("page_id", "card_pos", "position", "prod_list_sku", "prod_list_name",
                       parse_number(F.col("prod_list_price")).alias("price_value"),
                       "prod_dom_url")


def tagged_product_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every tagged card field by field, with the fields of its product page laid over it."""
    return records.explode_fields(Crawl(spark, folder, TG_BOTH).tg_records, ["page_id", "card_pos"])


def cheapest_per_category(spark: SparkSession, folder: str, k: int = 24) -> DataFrame:
    crawl = Crawl(spark, folder, LISTS)
    reached = crawl._walk(apply_limit=False).filter(F.col("page_id").isNotNull())
    cats = crawl.seeds.filter((F.col("layout") == TG) & F.col("category").isNotNull())
    cards = (reached.join(cats.select("seed_id", "category"), "seed_id")
             .join(crawl.tg_cards.select("page_id", "prod_abs_url", "prod_list_price"),
                   "page_id"))
    return tg.cheapest_per_category(cards, k)


# ---------------------------------------------------------------------------
# Both layouts
# ---------------------------------------------------------------------------

def parse_prices(spark: SparkSession, folder: str) -> DataFrame:
    crawl = Crawl(spark, folder, (MD_LIST[0], TG_LIST[0]))
    a = crawl.md_cards.select(F.lit(MD).alias("layout"), "page_id", "card_pos",
                              F.col("list_price_text").alias("price_text"))
    b = crawl.tg_cards.select(F.lit(TG).alias("layout"), "page_id", "card_pos",
                              F.col("prod_list_price").alias("price_text"))
    return a.unionByName(b).withColumn("price_value", parse_number(F.col("price_text")))


def discounted_products(spark: SparkSession, folder: str) -> DataFrame:
    crawl = Crawl(spark, folder, (MD_LIST[0], TG_LIST[0]))
    a = (crawl.md_cards.filter(F.col("list_price_older") != "")
         .select(F.lit(MD).alias("layout"), "page_id", "card_pos",
                 F.col("list_price_text").alias("p"), F.col("list_price_older").alias("o")))
    b = (crawl.tg_cards.filter(F.col("prod_list_old_price") != "")
         .select(F.lit(TG).alias("layout"), "page_id", "card_pos",
                 F.col("prod_list_price").alias("p"), F.col("prod_list_old_price").alias("o")))
    rows = a.unionByName(b).select("layout", "page_id", "card_pos",
                                   parse_grouped_number(F.col("p")).alias("price_value"),
                                   parse_grouped_number(F.col("o")).alias("old_value"))
    return rows.withColumn("discount", F.when(F.col("old_value") != 0,
                                              1 - F.col("price_value") / F.col("old_value")))


def repeated_product_listings(spark: SparkSession, folder: str) -> DataFrame:
    cards = Crawl(spark, folder, (MD_LIST[0], TG_LIST[0])).all_cards()
    return (cards.filter(F.col("product_url").isNotNull())
            .groupBy("layout", strip_fragment(F.col("product_url")).alias("product_url"))
            .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("page_id").alias("pages"))
            .filter(F.col("listings") >= 2))


def combined_catalog(spark: SparkSession, folder: str) -> DataFrame:
    crawl = Crawl(spark, folder, MD_BOTH + TG_BOTH)
    a = crawl.md_inner.select(F.lit(MD).alias("layout"), "card_page_id", "card_pos",
                              "product_url", "list_name", "name", "price")
    b = crawl.tg_left.select(F.lit(TG).alias("layout"), F.col("page_id").alias("card_page_id"),
                             "card_pos", F.col("prod_abs_url").alias("product_url"),
                             F.col("prod_list_name").alias("list_name"), "name", "price")
    return export.combine_catalogs(a, b)


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    crawl = Crawl(spark, folder, ALL)
    walk = crawl.walk.join(crawl.seeds.select("seed_id", "layout"), "seed_id")
    pages = walk.groupBy("seed_id").agg(
        F.count(F.lit(1)).alias("list_pages"),
        F.count_if(F.col("page_id").isNull()).alias("unread_list_pages"))
    cards = crawl.all_cards()
    seed_cards = walk.filter(F.col("page_id").isNotNull()).join(cards, ["layout", "page_id"])
    read_md = (crawl.first_good.filter((F.col("layout") == MD) & (F.col("kind") == "product")
                                       & ~F.col("exhausted"))
               .select(F.lit(MD).alias("layout"), F.col("request_url").alias("_url")))
    read_tg = (crawl.tg_valid.filter(F.col("valid"))
               .select(F.lit(TG).alias("layout"), F.col("request_url").alias("_url")))
    read = read_md.unionByName(read_tg).withColumn("_read", F.lit(True))
    products = (seed_cards.filter(F.col("product_url").isNotNull())
                .select("seed_id", "layout", strip_fragment(F.col("product_url")).alias("_url"))
                .distinct()
                .join(read, ["layout", "_url"], "left")
                .groupBy("seed_id").agg(F.count(F.lit(1)).alias("products"),
                                        F.count("_read").alias("products_read")))
    ncards = seed_cards.groupBy("seed_id").agg(F.count(F.lit(1)).alias("cards"))
    zero = F.lit(0).cast("bigint")
    return (crawl.seeds.select("seed_id", "layout")
            .join(pages, "seed_id", "left").join(ncards, "seed_id", "left")
            .join(products, "seed_id", "left")
            .select("seed_id", "layout",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in
                      ("list_pages", "unread_list_pages", "cards", "products", "products_read")]))


def recrawl_list(spark: SparkSession, folder: str) -> DataFrame:
    """Home, list and product pages that the seeds need and that were not read completely, with the reason."""
    crawl = Crawl(spark, folder, ALL)
    homes = crawl.seeds.filter(F.col("layout") == TG).select(
        "seed_id", "layout", F.lit("home").alias("kind"), F.col("url").alias("request_url"))
    walk = crawl.walk.checkpoint()
    lists = walk.join(crawl.seeds.select("seed_id", "layout"), "seed_id").select(
        "seed_id", "layout", F.lit("list").alias("kind"), F.col("list_url").alias("request_url"))
    linked = crawl.all_cards().select("page_id", "layout", F.lit("product").alias("kind"),
                                      strip_fragment(F.col("product_url")).alias("request_url")).distinct()
    products = walk.select("seed_id", "page_id").join(linked, "page_id").drop("page_id")
    incomplete = crawl.tg_valid.filter(~F.col("valid")).select(
        F.lit(TG).alias("layout"), F.lit("product").alias("kind"), "request_url")
    return cap.recrawl_list(homes.unionByName(lists).unionByName(products), crawl.first_good, incomplete)


def attribute_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many products have each attribute of either layout, and how often its value is missing."""
    crawl = Crawl(spark, folder, MD_BOTH + TG_PRODUCT)
    md_lists, md_products = crawl.good_of(MD, "list"), crawl.good_of(MD, "product")
    sources = {"label": md.card_label_attrs(md_lists), "footer": md.card_positional_attrs(md_lists),
               "overview": md.overview_attrs(md_products), "specs": md.spec_table_attrs(md_products),
               "definition": tg.definition_list_attrs(crawl.good_of(TG, "product"))}
    parts = [attrs.select(F.lit(source).alias("source"), "key", "value", "page_id",
                          F.col("card_pos") if "card_pos" in attrs.columns else F.lit(None).cast("int").alias("card_pos"))
             for source, attrs in sources.items()]
    return records.value_profile(export.combine_catalogs(*parts))


def product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each product of both layouts once, with its first card and the amount that its price shows."""
    first = F.min_by(F.struct("card_pos", "price"), F.struct("card_page_id", "card_pos"))
    return (combined_catalog(spark, folder).filter(F.col("product_url").isNotNull())
            .groupBy("layout", "product_url").agg(first.alias("first"))
            .select("layout", "product_url", "first.card_pos", shown_amount(F.col("first.price")).alias("price_value")))


def write_price_export(products: DataFrame, path: str, day: dt.date | None = None) -> None:
    """Store (layout, product_url, price_value) under the date of the export, for later comparison."""
    (export.stamp_export_date(products.select("layout", "product_url", "price_value"), day)
     .write.mode("errorifexists").parquet(path))


def compare_price_exports(spark: SparkSession, old: str, new: str) -> DataFrame:
    """What changed between two stored price exports."""
    return export.catalog_changes(spark.read.parquet(old), spark.read.parquet(new))


# ---------------------------------------------------------------------------
# End-to-end jobs with exports
# ---------------------------------------------------------------------------

def _archive_pages(crawl: Crawl, out: str, run_ts: dt.datetime, layout: str) -> DataFrame:
    pages = crawl.paths.join(crawl.captures.filter(F.col("layout") == layout).select("page_id", "html"), "page_id")
    return export.write_page_archive(pages, f"{out}/pages", run_ts)


def _microdata_snapshots(crawl: Crawl, out: str) -> None:
    """The product records as found, and again in catalog order."""
    export.write_json_snapshot(crawl.md_records, f"{out}/stage=unsorted")
    export.write_json_snapshot(crawl.md_records.orderBy("position"), f"{out}/stage=sorted")


def _tagged_snapshots(crawl: Crawl, out: str) -> None:
    """The cards before any product page is read, and again with what the pages add."""
    cards = crawl.tg_cards.select(records.fields(tg.CARD_FIELDS).alias("record"))
    export.write_json_snapshot(cards, f"{out}/stage=list")
    export.write_json_snapshot(crawl.tg_records, f"{out}/stage=details")


def _export_wide(products: DataFrame, out: str, export_day: dt.date | None = None) -> DataFrame:
    """Write the sorted records as CSV with one column per key, without and with the export date.

    Returns (position, values, export_date); the row at position -1 holds the keys.
    """
    order = records.key_order(products).checkpoint()
    wide = records.with_header(records.widen(products, order), order).checkpoint()
    export.write_csv_export(wide, f"{out}/plain")
    dated = export.stamp_export_date(wide, export_day)
    export.write_csv_export(dated, f"{out}/dated")
    return dated


def run_microdata_catalog(crawl: Crawl, out: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                          export_day: dt.date | None = None) -> DataFrame:
    """The whole microdata crawl: page archive, record snapshots, and the sorted wide catalog as CSV.

    Returns the wide catalog, see :func:`_export_wide`.
    """
    _archive_pages(crawl, out, run_ts, MD)
    _microdata_snapshots(crawl, f"{out}/json")
    return _export_wide(crawl.md_records, f"{out}/csv", export_day)


def run_tagged_catalog(crawl: Crawl, out: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                       export_day: dt.date | None = None) -> DataFrame:
    """The whole tagged crawl: page archive, record snapshots, validation, counts, and the wide catalog as CSV.

    Returns the wide catalog, see :func:`_export_wide`.
    """
    _archive_pages(crawl, out, run_ts, TG)
    _tagged_snapshots(crawl, f"{out}/json")
    crawl.tg_valid.filter(~F.col("valid")).write.mode("errorifexists").parquet(f"{out}/quarantine")
    tg.extraction_summary(crawl.tg_left).write.mode("errorifexists").parquet(f"{out}/summary")
    return _export_wide(crawl.tg_records, f"{out}/csv", export_day)


def microdata_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole microdata catalog job from its seeds; return the sorted wide table."""
    return run_microdata_catalog(Crawl(spark, folder, MD_BOTH, from_seeds=True), new_run_dir(spark, "microdata"))


def tagged_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole tagged catalog job from its home pages and categories; return the sorted wide table."""
    return run_tagged_catalog(Crawl(spark, folder, TG_BOTH + TG_HOME, from_seeds=True), new_run_dir(spark, "tagged"))


def widen_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Both sorted catalogs with a place for every key of their layout; position -1 holds the keys."""
    crawl = Crawl(spark, folder, MD_BOTH + TG_BOTH)
    wide = []
    for layout, products in ((MD, crawl.md_records), (TG, crawl.tg_records)):
        order = records.key_order(products).checkpoint()
        wide.append(records.with_header(records.widen(products, order), order)
                    .select(F.lit(layout).alias("layout"), "position", "values"))
    return wide[0].unionByName(wide[1])


def write_json_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the records of both layouts at each stage as JSON Lines; return the written lines."""
    crawl = Crawl(spark, folder, MD_BOTH + TG_BOTH)
    out = new_run_dir(spark, "json_snapshot")
    _microdata_snapshots(crawl, f"{out}/layout={MD}")
    _tagged_snapshots(crawl, f"{out}/layout={TG}")
    return spark.read.text(out).select("layout", "stage", "value")


def write_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export both sorted wide catalogs as CSV, without and with a date; return the written lines."""
    crawl = Crawl(spark, folder, MD_BOTH + TG_BOTH)
    out = new_run_dir(spark, "csv_export")
    for layout, products in ((MD, crawl.md_records), (TG, crawl.tg_records)):
        _export_wide(products, f"{out}/layout={layout}")
    return spark.read.text([f"{out}/layout={layout}/{kind}" for layout in (MD, TG) for kind in ("plain", "dated")])
