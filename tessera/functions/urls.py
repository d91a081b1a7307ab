"""URL helpers built from Spark expressions: RFC 3986 reference resolution and parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.binding import bound
from tessera.functions.text import strip_html_space

# RFC 3986 appendix B: scheme, authority, path, query and fragment, each
# with a flag group telling whether the component is present at all.
URI_PATTERN = r"(?s)^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"


def uri_parts(url: Column) -> dict[str, Column]:
    """The five components of a URI reference and whether each is defined."""
    def g(i: int) -> Column:
        return F.regexp_extract(url, URI_PATTERN, i)

    return {"has_scheme": g(1) != "", "scheme": g(2), "has_auth": g(3) != "", "auth": g(4),
            "path": g(5), "has_query": g(6) != "", "query": g(7),
            "has_frag": g(8) != "", "frag": g(9)}


def url_struct(url: Column) -> Column:
    """:func:`uri_parts` as one struct; kept in a column of its own, its fields cost nothing more."""
    return bound(url, lambda u: F.struct(*[value.alias(name) for name, value in uri_parts(u).items()]))


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 over the '/'-separated segments of ``path``."""
    return bound(path, lambda p: F.when(p.rlike(r"(^|/)\.\.?(/|$)"), _without_dots(p)).otherwise(p))


def _without_dots(path: Column) -> Column:
    absolute = path.startswith("/")
    segs = F.split(path, "/", -1)
    segs = F.when(absolute, F.slice(segs, 2, F.size(segs))).otherwise(segs)
    n = F.size(segs)
    items = F.zip_with(segs, F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                       lambda s, i: F.struct(s.alias("s"), (i == n).alias("last")))

    def step(acc, x):
        popped = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        trailing = F.array(F.lit(""))
        return (F.when(x["s"] == "..", F.when(x["last"], F.concat(popped, trailing))
                       .otherwise(popped))
                .when(x["s"] == ".", F.when(x["last"], F.concat(acc, trailing)).otherwise(acc))
                .otherwise(F.concat(acc, F.array(x["s"]))))

    out = F.aggregate(items, F.array().cast("array<string>"), step)
    return F.concat(F.when(absolute, F.lit("/")).otherwise(F.lit("")), F.array_join(out, "/"))


def _compose(has_scheme, scheme, has_auth, auth, path, has_query, query, has_frag, frag):
    def opt(flag: Column, prefix: str, value: Column) -> Column:
        return F.when(flag, F.concat(F.lit(prefix), value)).otherwise(F.lit(""))

    return F.concat(F.when(has_scheme, F.concat(scheme, F.lit(":"))).otherwise(F.lit("")),
                    opt(has_auth, "//", auth), path, opt(has_query, "?", query),
                    opt(has_frag, "#", frag))


def resolve_url(base: Column, ref: Column) -> Column:
    """Resolve ``ref`` against ``base`` (RFC 3986 section 5.2.2, strict).

    Surrounding HTML white space of ``ref`` is removed first; percent-escapes
    are kept as written; an empty reference gives the base without its
    fragment.  Null in, null out.
    """
    url = bound(F.struct(url_struct(strip_html_space(ref)).alias("ref"), url_struct(base).alias("base")),
                lambda both: _resolved(both["base"], both["ref"]))
    return F.when(base.isNotNull() & ref.isNotNull(), url)


def _resolved(b: Column, r: Column) -> Column:
    merged = F.when(b["has_auth"] & (b["path"] == ""), F.concat(F.lit("/"), r["path"])) \
        .otherwise(F.concat(F.regexp_replace(b["path"], "[^/]*$", ""), r["path"]))
    own_auth = r["has_scheme"] | r["has_auth"]
    path = (F.when(own_auth, remove_dot_segments(r["path"]))
            .when(r["path"] == "", b["path"])
            .when(r["path"].startswith("/"), remove_dot_segments(r["path"]))
            .otherwise(remove_dot_segments(merged)))
    keep_base_query = ~own_auth & (r["path"] == "") & ~r["has_query"]
    return _compose(
        r["has_scheme"] | b["has_scheme"],
        F.when(r["has_scheme"], r["scheme"]).otherwise(b["scheme"]),
        F.when(own_auth, r["has_auth"]).otherwise(b["has_auth"]),
        F.when(own_auth, r["auth"]).otherwise(b["auth"]),
        path,
        F.when(keep_base_query, b["has_query"]).otherwise(r["has_query"]),
        F.when(keep_base_query, b["query"]).otherwise(r["query"]),
        r["has_frag"], r["frag"])


def strip_fragment(url: Column) -> Column:
    """The URL without its ``#fragment``."""
    return F.regexp_replace(url, r"(?s)#.*$", "")


def percent_decode(s: Column) -> Column:
    """Decode %XX escapes as UTF-8; '+' and stray '%' stay as they are."""
    safe = F.regexp_replace(F.replace(s, F.lit("+"), F.lit("%2B")),
                            r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(safe)
