"""Reading fields from XML fragments with Spark's JVM-side ``xpath`` functions.

Every ``xpath*`` call parses its input again, so the fields of one fragment
are read together: :func:`read_fields` evaluates one XPath ``concat`` of many
of them and splits the result.  Put its struct into a column of its own before
using the fields; Spark would read the fragment again for each use otherwise.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.binding import bound

# Separator between fields in one combined XPath result; XML text cannot hold it.
SEP = "\u001f"


def _literal(s: str) -> str:
    return "'" + s + "'" if "'" not in s else '"' + s + '"'


# The JVM's secure XPath processing caps one expression at 10 groups and
# 100 operators; combined expressions are cut to stay well inside both.
MAX_GROUPS = 8
MAX_OPERATORS = 70


def _groups(expr: str) -> int:
    return len(re.findall(r"(?<![A-Za-z0-9_-])\(", expr))


def _operators(expr: str) -> int:
    return len(re.findall(r"//?|\[|=|\||,|::|@| or | and ", expr))


def _chunks(exprs: list[str]) -> list[list[str]]:
    chunks: list[list[str]] = [[]]
    groups = ops = 0
    for expr in exprs:
        g, o = _groups(expr), _operators(expr) + 4
        if chunks[-1] and (groups + g > MAX_GROUPS or ops + o > MAX_OPERATORS):
            chunks.append([])
            groups = ops = 0
        chunks[-1].append(expr)
        groups += g
        ops += o
    return chunks


def read_fields(xml: Column, values: dict[str, str], texts: dict[str, str] | None = None) -> Column:
    """A struct of the named fields of one fragment, each given by an XPath.

    ``values`` are the string value of the first match (for an element all
    its text, for an attribute its value), null when nothing matches.
    ``texts`` are the text of every match, concatenated, '' when nothing
    matches; only a fragment with several matches is read once more for them.
    """
    texts = texts or {}
    exprs = [f"boolean({p}), ':', string({p})" for p in values.values()] \
        + [f"count({p}), ':', string({p})" for p in texts.values()]
    raw = F.concat(*[F.split(F.xpath_string(xml, F.lit("concat(" + f", {_literal(SEP)}, ".join(chunk) + ", '')")), SEP)
                     for chunk in _chunks(exprs)])

    def fields(read: Column) -> Column:
        found = []
        for i, name in enumerate(values):
            v = F.get(read["raw"], i)
            found.append(F.when(v.startswith("true:"), F.substring(v, 6, 1 << 30)).alias(name))
        for i, (name, path) in enumerate(texts.items(), len(values)):
            v = F.get(read["raw"], i)
            found.append(F.when(v.startswith("0:"), "").when(v.startswith("1:"), F.substring(v, 3, 1 << 30))
                         .otherwise(all_text(read["xml"], path)).alias(name))
        return F.struct(*found)

    return bound(F.struct(xml.alias("xml"), raw.alias("raw")), fields)


def first_value(xml: Column, path: str) -> Column:
    """String value of the first node of one XPath (null when nothing matches)."""
    return read_fields(xml, {"v": path})["v"]


def all_text(xml: Column, path: str) -> Column:
    """All text nodes under every match of ``path``, or those that it names, concatenated ('' if none)."""
    nodes = text_nodes(xml, path) if not path.endswith("/text()") else F.xpath(xml, F.lit(path))
    return F.coalesce(F.array_join(nodes, ""), F.when(xml.isNotNull(), F.lit("")))


def text_nodes(xml: Column, path: str) -> Column:
    """The text nodes under every match of ``path``, in document order."""
    return F.xpath(xml, F.lit(f"({path})//text()"))


def exists(xml: Column, path: str) -> Column:
    return F.xpath_boolean(xml, F.lit(path))
