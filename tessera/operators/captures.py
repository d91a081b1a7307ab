"""Captured pages: parsing, classification, retry budgets, links, crawl walk and archive paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.html import Selector
from tessera.functions.urls import percent_decode, resolve_url, url_struct
from tessera.operators.html_fragments import fragment_of, has_fragment, html_fragments
from tessera.session import checkpoint_root

CAPTURE_KEYS = ("page_id", "layout", "kind", "request_url", "url", "attempt", "status",
                "fetched_at")

# Markers of a bad load: an error block anywhere, or the out-of-stock label.
FLAG_SELECTORS = {
    "error_block": Selector("*", (("data-qa-error-block", "has", None),), first=True),
    "out_of_stock": Selector("div", (("data-qa", "eq", "out-of-stock-lable"),), first=True),
}

# Links between list pages: every next link (microdata), or the first one each way (tagged).
LINK_SELECTORS = {
    "next_link": Selector("a", (("id", "eq", "navigation_3_next_page test"), ("href", "has", None)), attr="href"),
    "right_item": Selector("a", (("data-qa-pagination-item", "eq", "right"),), first=True, attr="href"),
    "left_item": Selector("a", (("data-qa-pagination-item", "eq", "left"),), first=True, attr="href"),
}

# Retry budgets: tagged product pages get 15 attempts; microdata list pages
# 100, the last of which is read whatever it shows unless the fetch failed.
TAGGED_PRODUCT_ATTEMPTS = 15
MICRODATA_LIST_ATTEMPTS = 100


def ok_status(status: Column) -> Column:
    return (status >= 200) & (status <= 299)


def parse_captures(captures: DataFrame,
                   selectors: dict[tuple[str, str], dict[str, Selector]] | None = None) -> DataFrame:
    """Capture columns plus ``fragments`` (one parse per capture).

    The flag selectors apply to every capture, the link selectors to list pages;
    ``selectors`` adds matches (cards, rows) per (layout, kind) of page.  Other
    pages are kept whole.
    """
    groups = {f"{layout}/{kind}": {**FLAG_SELECTORS, **(LINK_SELECTORS if kind == "list" else {}), **sels}
              for (layout, kind), sels in (selectors or {}).items()}
    groups["*"] = {**FLAG_SELECTORS, **LINK_SELECTORS, "page": Selector("#document")}
    known = F.concat_ws("/", "layout", "kind")
    group = F.when(known.isin(list(groups)), known).otherwise(F.lit("*"))
    return html_fragments(captures, groups, keep=CAPTURE_KEYS, group=group)


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``page_class``: error, out_of_stock or ok."""
    error = (~ok_status(F.col("status")) | F.col("fragments").isNull()
             | has_fragment("error_block"))
    return parsed.withColumn(
        "page_class", F.when(error, "error").when(has_fragment("out_of_stock"), "out_of_stock")
        .otherwise("ok"))


def classify_pages(parsed: DataFrame) -> DataFrame:
    """Every capture with its class: page id, layout, kind, requested URL, attempt, class."""
    return classify(parsed).select("page_id", "layout", "kind", "request_url", "attempt",
                                   "page_class")


def usable(classified: DataFrame) -> Column:
    """Whether a classified capture counts as a good read within its retry budget."""
    layout, kind, attempt = F.col("layout"), F.col("kind"), F.col("attempt")
    md_list = (layout == "microdata") & (kind == "list")
    tg_product = (layout == "tagged") & (kind == "product")
    in_budget = (F.when(md_list, attempt <= MICRODATA_LIST_ATTEMPTS)
                 .when(tg_product, attempt <= TAGGED_PRODUCT_ATTEMPTS).otherwise(F.lit(True)))
    last_try = (md_list & (attempt == MICRODATA_LIST_ATTEMPTS) & ok_status(F.col("status"))
                & F.col("fragments").isNotNull())
    return ((F.col("page_class") == "ok") & in_budget) | last_try


def first_good_capture(classified: DataFrame) -> DataFrame:
    """Per (layout, kind, request_url): capture count and the earliest usable capture.

    A grouped aggregate (partial aggregation first), so a URL fetched very
    many times never gathers its rows in one task.
    """
    best = F.min(F.when(usable(classified), F.struct("attempt", "page_id")))
    return (classified.groupBy("layout", "kind", "request_url")
            .agg(F.count(F.lit(1)).alias("captures"), best.alias("_best"))
            .select("layout", "kind", "request_url", "captures",
                    F.col("_best.page_id").alias("good_page_id"),
                    F.col("_best.attempt").alias("good_attempt"),
                    F.col("_best").isNull().alias("exhausted")))


def recrawl_list(needed: DataFrame, first_good: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Every needed page that was not read, or not completely, once: the work list of the next crawl.

    ``needed``: (seed_id, layout, kind, request_url), with repeats where several
    seeds or cards lead to a page; rows without a URL ask for nothing.
    ``first_good``: see :func:`first_good_capture`.  ``incomplete``: (layout,
    kind, request_url) of the pages whose good capture lacks required parts.
    """
    page = ["layout", "kind", "request_url"]
    reason = (F.when(F.col("captures").isNull(), "never_fetched").when(F.col("exhausted"), "failed")
              .when(F.col("lacking"), "incomplete"))
    return (needed.filter(F.col("request_url").isNotNull())
            .groupBy(*page).agg(F.count_distinct("seed_id").alias("seeds"))
            .join(first_good, page, "left")
            .join(incomplete.select(*page).distinct().withColumn("lacking", F.lit(True)), page, "left")
            .withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*page, "reason", F.coalesce("captures", F.lit(0).cast("bigint")).alias("fetches"), "seeds"))


def good_pages(classified: DataFrame) -> DataFrame:
    """The first good capture of every requested URL, with its parsed fragments.

    The per-URL choice is a small aggregate; the parsed rows are joined back
    on the unique page id, which cannot be skewed.
    """
    chosen = (first_good_capture(classified).filter(~F.col("exhausted"))
              .select(F.col("good_page_id").alias("page_id")))
    return classified.join(chosen, "page_id", "left_semi")


def pagination_links(good: DataFrame) -> DataFrame:
    """Next (and, tagged, previous) links of good list pages as absolute URLs."""
    wanted = F.when(F.col("layout") == "microdata", F.array(F.lit("next_link"))) \
        .when(F.col("layout") == "tagged", F.array(F.lit("right_item"), F.lit("left_item")))
    found = F.filter("fragments", lambda f: F.array_contains(wanted, f["selector"]))
    links = good.select("page_id", "layout", "request_url", "url", F.explode(found).alias("_f"))
    return links.select("page_id", "layout", "request_url",
                        F.when(F.col("_f.selector") == "left_item", "prev").otherwise("next").alias("direction"),
                        F.col("_f.pos").alias("ord"), F.col("_f.xml").alias("href"),
                        resolve_url(F.col("url"), F.col("_f.xml")).alias("target_url"))


def resolve_links(parsed: DataFrame) -> DataFrame:
    """Every ``a[href]`` of every capture with HTML, resolved against its final URL."""
    page = fragment_of("page")
    return (parsed.filter(F.col("fragments").isNotNull())
            .select("page_id", "url", F.posexplode(F.xpath(page, F.lit("//a/@href")))
                    .alias("_i", "href"))
            .select("page_id", (F.col("_i") + 1).cast("int").alias("ord"), "href",
                    resolve_url(F.col("url"), F.col("href")).alias("absolute_url")))


def walk_pagination(starts: DataFrame, good_lists: DataFrame, next_links: DataFrame) -> DataFrame:
    """List pages reachable from each seed by next links, numbered by distance.

    ``starts``: (seed_id, layout, list_url, max_pages) page 1 of each seed;
    ``good_lists``: (layout, request_url, page_id) first good list captures;
    ``next_links``: (page_id, target_url).  Every URL appears once per seed at
    its smallest page number, pages without a good capture appear with a null
    page_id and are not followed, cycles end, and a non-null ``max_pages``
    stops a seed at that page number; depth is unbounded.

    The link graph between good list pages is built once.  When no page has
    more than one distinct next link (the usual shape of pagination), every
    seed's pages lie on one path and :func:`_walk_by_doubling` finds them in
    about log2(depth) rounds; otherwise :func:`_walk_by_chains` searches the
    graph with its unbranched runs of pages drawn together.
    """
    checkpoint_root(starts.sparkSession)
    key = ["seed_id", "list_url"]
    first = (starts.filter(F.col("list_url").isNotNull()
                           & (F.col("max_pages").isNull() | (F.col("max_pages") >= 1)))
             .select("seed_id", "layout", "list_url", F.lit(1).alias("page_no"), "max_pages")
             .dropDuplicates(key).checkpoint())
    gl = good_lists.select("layout", F.col("request_url").alias("list_url"), "page_id")
    edges = (gl.join(next_links.select("page_id", F.col("target_url").alias("next_url")),
                     "page_id")
             .filter(F.col("next_url").isNotNull())
             .select("layout", "list_url", "next_url").distinct().checkpoint())
    branching = (edges.groupBy("layout", "list_url").count()
                 .filter(F.col("count") > 1).limit(1).count() > 0)
    visited = _walk_by_chains(first, edges) if branching else _walk_by_doubling(first, edges)
    return (visited.join(gl, ["layout", "list_url"], "left")
            .select("seed_id", "list_url", F.col("page_no").cast("int").alias("page_no"),
                    "page_id"))


def pagination_depth(seeds: DataFrame, walk: DataFrame) -> DataFrame:
    """Per seed: pages on its whole chain, and where reading under its page limit stops.

    ``walk`` is :func:`walk_pagination` without page limits.
    """
    pages = walk.join(seeds.select("seed_id", "max_pages"), "seed_id").withColumn(
        "read", F.col("page_id").isNotNull()
        & (F.col("max_pages").isNull() | (F.col("page_no") <= F.col("max_pages"))))
    found = pages.groupBy("seed_id").agg(
        F.count(F.lit(1)).alias("pages"), F.max("page_no").alias("depth"),
        F.min(F.when(F.col("read"), F.struct((-F.col("page_no")).alias("no"), "list_url"))).alias("last"),
        F.min(F.when(~F.col("read"), F.struct("page_no", "list_url"))).alias("next"))
    return seeds.join(found, "seed_id", "left").select(
        "seed_id", "layout", "max_pages", F.coalesce("pages", F.lit(0).cast("bigint")).alias("pages"), "depth",
        (-F.col("last.no")).alias("last_read_page"), F.col("last.list_url").alias("last_read_url"),
        F.col("next.page_no").alias("first_unread_page"), F.col("next.list_url").alias("first_unread_url"))


def _page_chains(first: DataFrame, edges: DataFrame) -> DataFrame:
    """(layout, list_url, head, offset): the pages that only continue an unbranched run, and where the run begins.

    Such a page has one page before it, at most one after it, and is no seed's
    first page.  Each points to the page before it; composing the pointers
    with themselves reaches the run's head in about log2(length) rounds.
    Closed circles have no head, and no seed leads into them.
    """
    page = ["layout", "list_url"]
    branching = edges.groupBy(*page).count().filter(F.col("count") > 1)
    chains = (edges.groupBy("layout", F.col("next_url").alias("page_url"))
              .agg(F.count(F.lit(1)).alias("ways"), F.min("list_url").alias("head"))
              .filter(F.col("ways") == 1)
              .select("layout", F.col("page_url").alias("list_url"), "head", F.lit(1).alias("offset"))
              .join(branching, page, "left_anti").join(first, page, "left_anti").checkpoint())
    open_before = None
    while True:
        before = chains.select("layout", F.col("list_url").alias("head"), F.col("head").alias("far"),
                               F.col("offset").alias("more"))
        moved = chains.join(before, ["layout", "head"], "left").select(
            *page, F.coalesce("far", "head").alias("head"),
            (F.col("offset") + F.coalesce("more", F.lit(0))).alias("offset"), F.col("far").isNotNull().alias("moved")) \
            .checkpoint()
        still_open = moved.filter("moved").count()
        # Only circles are left once a round brings no page to its head.
        if still_open in (0, open_before):
            return chains
        chains, open_before = moved.drop("moved"), still_open


def _walk_by_chains(first: DataFrame, edges: DataFrame) -> DataFrame:
    """Shortest walks where some pages have several next pages.

    Unbranched runs of pages shrink to single weighted steps, so the search
    takes a round per branching on the way, not one per page of depth.  Each
    round goes on only from pages that the last one reached sooner than
    before; at the end every reached head brings the pages of its run.
    """
    page = ["layout", "list_url"]
    chains = _page_chains(first, edges)
    steps = (edges.join(chains.select("layout", F.col("list_url").alias("next_url")), ["layout", "next_url"], "left_anti")
             .join(chains, page, "left")
             .groupBy("layout", F.coalesce("head", "list_url").alias("list_url"), "next_url")
             .agg((F.min(F.coalesce("offset", F.lit(0))) + 1).alias("step")).checkpoint())
    allowed = F.col("max_pages").isNull() | (F.col("page_no") <= F.col("max_pages"))
    known = first.select("seed_id", *page, "page_no", "max_pages")
    newest = known
    while not newest.isEmpty():
        ahead = newest.join(steps, page).select(
            "seed_id", "layout", F.col("next_url").alias("list_url"),
            (F.col("page_no") + F.col("step")).alias("page_no"), "max_pages").filter(allowed)
        merged = (known.withColumn("was", F.col("page_no"))
                  .unionByName(ahead.withColumn("was", F.lit(None).cast("int")))
                  .groupBy("seed_id", *page)
                  .agg(F.min("page_no").alias("page_no"), F.max("max_pages").alias("max_pages"), F.min("was").alias("was"))
                  .checkpoint())
        newest = merged.filter(F.col("was").isNull() | (F.col("page_no") < F.col("was"))).drop("was")
        known = merged.drop("was")
    inside = known.withColumnRenamed("list_url", "head").join(chains, ["layout", "head"]).select(
        "seed_id", *page, (F.col("page_no") + F.col("offset")).alias("page_no"), "max_pages").filter(allowed)
    return known.unionByName(inside)


def _walk_by_doubling(first: DataFrame, edges: DataFrame) -> DataFrame:
    """Pointer doubling for graphs where every page has at most one next page.

    ``jump`` maps a page to the page ``2^k`` steps further; the known pages of
    each seed (positions up to ``2^k``) jump by that much, which covers
    positions up to ``2^(k+1)``; then ``jump`` is composed with itself.  Only
    the first (smallest) position of every URL is kept: the positions a first
    occurrence is reached from are first occurrences too, so nothing is lost,
    and a cycle stops adding URLs.  The search ends when a round adds no URL.
    """
    known = first
    jump = edges.select("layout", "list_url", "next_url", F.lit(1).alias("step")).checkpoint()
    size = known.count()
    while True:
        ahead = (known.join(jump, ["layout", "list_url"])
                 .select("seed_id", "layout", F.col("next_url").alias("list_url"),
                         (F.col("page_no") + F.col("step")).alias("page_no"), "max_pages")
                 .filter(F.col("max_pages").isNull()
                         | (F.col("page_no") <= F.col("max_pages"))))
        merged = (known.unionByName(ahead).groupBy("seed_id", "layout", "list_url")
                  .agg(F.min("page_no").alias("page_no"), F.max("max_pages").alias("max_pages"))
                  .checkpoint())
        grown = merged.count()
        if grown == size:
            return merged
        known, size = merged, grown
        near = jump.select("layout", "list_url", F.col("next_url").alias("_mid"), "step")
        far = jump.select("layout", F.col("list_url").alias("_mid"),
                          F.col("next_url").alias("_far"))
        jump = (near.join(far, ["layout", "_mid"])
                .select("layout", "list_url", F.col("_far").alias("next_url"),
                        (F.col("step") * 2).alias("step"))
                .checkpoint())


def _split_last(path: Column) -> tuple[Column, Column]:
    """``os.path.split``: head without trailing slashes (unless all slashes), tail."""
    head = F.regexp_extract(path, r"(?s)^(.*/)", 1)
    head = F.when(head.rlike("^/*$"), head).otherwise(F.regexp_replace(head, "/+$", ""))
    tail = F.regexp_extract(path, r"(?s)([^/]*)$", 1)
    return head, tail


def archive_paths(captures: DataFrame) -> DataFrame:
    """Host folder and relative file path of every stored page (HTML present, status 2xx).

    The path is percent-decoded ('+' kept); after a trailing slash the last
    directory becomes the name; '_' + query ('&' as '_') and '_' + fragment
    are appended; an empty name is '_'; '.html' is always added.
    """
    stored = captures.filter(F.col("html").isNotNull() & ok_status(F.col("status")))
    stored = stored.select("page_id", "fetched_at", url_struct(F.col("url")).alias("_u")) \
        .withColumn("_path", percent_decode(F.col("_u.path")))
    u, path = F.col("_u"), F.col("_path")
    head, tail = _split_last(path)
    head2, tail2 = _split_last(head)
    head, name = (F.when(tail == "", head2).otherwise(head),
                  F.when(tail == "", tail2).otherwise(tail))
    name = F.concat(name, F.when(u["query"] != "", F.concat(
        F.lit("_"), percent_decode(F.replace(u["query"], F.lit("&"), F.lit("_"))))).otherwise(""))
    name = F.concat(name, F.when(u["frag"] != "", F.concat(
        F.lit("_"), percent_decode(u["frag"]))).otherwise(""))
    name = F.when(name == "", F.lit("_")).otherwise(name)
    folder = F.regexp_replace(head, "^/+", "")
    rel = F.when(folder == "", F.concat(name, F.lit(".html"))) \
        .otherwise(F.concat(folder, F.lit("/"), name, F.lit(".html")))
    return stored.select("page_id", "fetched_at", u["auth"].alias("host"), rel.alias("rel_path"))


def _naming_groups(paths: DataFrame) -> DataFrame:
    """(host, _stem, _root, _mixed) of the stems whose names depend on other captures.

    A stem is renamed only by repeats of itself or of a stem it extends by
    ``-<n>`` groups, so ``_root`` is the shortest of those that is repeated.
    ``_mixed`` marks roots that several stems share.
    """
    stems = paths.groupBy("host", "_stem").agg(F.count(F.lit(1)).alias("_copies"))
    repeated = stems.filter(F.col("_copies") > 1).select("host", F.col("_stem").alias("_root"))
    groups = F.regexp_extract_all(F.regexp_extract("_stem", "((?:-[0-9]+)*)$", 1), F.lit("-[0-9]+"), F.lit(0))
    base = F.regexp_replace("_stem", "(-[0-9]+)+$", "")
    shorter = F.transform(F.sequence(F.lit(0), F.size(groups)),
                          lambda k: F.concat(base, F.array_join(F.slice(groups, 1, k), "")))
    roots = (stems.select("host", "_stem", F.posexplode(shorter).alias("_k", "_root"))
             .join(repeated, ["host", "_root"])
             .groupBy("host", "_stem").agg(F.min_by("_root", "_k").alias("_root")))
    shared = roots.groupBy("host", "_root").agg((F.count(F.lit(1)) > 1).alias("_mixed"))
    return roots.join(shared, ["host", "_root"])


def unique_archive_paths(paths: DataFrame) -> DataFrame:
    """Collision-free archive paths: a taken path gets the first free ``-<i>`` suffix.

    Most paths are stored once and keep their name.  Repeats of one path are
    numbered with ``row_number``.  Only where a repeated path and paths that
    look like its numbered copies exist together are these folded in capture
    order.
    """
    p = paths.withColumn("_stem", F.regexp_replace(F.col("rel_path"), r"\.html$", ""))
    p = p.join(_naming_groups(p), ["host", "_stem"], "left")
    alone = p.filter(F.col("_root").isNull()).select("page_id", "host", F.col("rel_path").alias("final_path"))
    order = Window.partitionBy("host", "_stem").orderBy("fetched_at", "page_id")
    simple = (p.filter(~F.col("_mixed"))
              .withColumn("_n", F.row_number().over(order) - 1)
              .select("page_id", "host", F.when(F.col("_n") == 0, F.col("rel_path"))
                      .otherwise(F.concat(F.col("_stem"), F.lit("-"), F.col("_n").cast("string"),
                                          F.lit(".html"))).alias("final_path")))
    mixed = (p.filter(F.col("_mixed"))
             .groupBy("host", "_root")
             .agg(F.sort_array(F.collect_list(F.struct("fetched_at", "page_id", "rel_path",
                                                        "_stem"))).alias("_items")))

    def step(acc, item):
        taken = acc["taken"]
        cand = F.filter(F.sequence(F.lit(1), F.size(taken) + 1),
                        lambda i: ~F.array_contains(taken, F.concat(
                            item["_stem"], F.lit("-"), i.cast("string"), F.lit(".html"))))
        final = F.when(~F.array_contains(taken, item["rel_path"]), item["rel_path"]).otherwise(
            F.concat(item["_stem"], F.lit("-"), F.get(cand, 0).cast("string"), F.lit(".html")))
        return F.struct(F.concat(taken, F.array(final)).alias("taken"),
                        F.concat(acc["out"], F.array(F.struct(item["page_id"].alias("page_id"),
                                                              final.alias("final_path"))))
                        .alias("out"))

    init = F.struct(F.array().cast("array<string>").alias("taken"),
                    F.array().cast("array<struct<page_id:bigint,final_path:string>>").alias("out"))
    folded = (mixed.select("host", F.explode(F.aggregate("_items", init, step)["out"]).alias("o"))
              .select("o.page_id", "host", "o.final_path"))
    return alone.unionByName(simple).unionByName(folded)
