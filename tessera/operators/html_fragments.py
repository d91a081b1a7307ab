"""Explode raw HTML pages into well-formed XML fragments, one parse per page.

This is the only Python stage of the catalog jobs.  Each page is parsed once
(browser-like recovery, see :mod:`tessera.functions.html`) inside
``mapInArrow``, so rows cross between the JVM and Python in Arrow batches.
Parts of which only the text matters come as text at once; other fields are
read from the fragments by Spark's ``xpath`` functions.
Select and filter the pages before calling it: column pruning and filter
pushdown do not pass through a Python stage.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import html as html_mod
from tessera.functions.binding import bound
from tessera.functions.html import NO_PART, TEXT_SEP, parse_html, select

# Ship the parser with the task closures, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[html_mod.__name__])

FRAGMENT_TYPE = T.ArrayType(T.StructType([
    T.StructField("selector", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("parent_pos", T.IntegerType()),
    T.StructField("xml", T.StringType()),
]))
# Pages parsed per output batch.
SLICE_ROWS = 256
# Enough tasks that cores which finish early find more to do.
TASKS_PER_CORE = 3
_FRAGMENT = [pa.field("selector", pa.string()), pa.field("pos", pa.int32()),
             pa.field("parent_pos", pa.int32()), pa.field("xml", pa.string())]


def html_fragments(pages: DataFrame, selectors: dict, html_col: str = "html",
                   keep: tuple[str, ...] = ("page_id",), group: Column | None = None) -> DataFrame:
    """Parse every page once; return ``keep`` columns plus ``fragments``, the
    array of selector matches ``(selector, pos, parent_pos, xml)`` in selector
    then document order (``pos`` 1-based per selector).

    One output row per input row, so the stage is narrow (no shuffle) and the
    matches of one page stay together; :func:`fragments_of` explodes one
    selector's matches.  Pages whose HTML is null get a null array.

    With ``group`` (a string column), ``selectors`` maps each group value to
    its own selector dict, so different kinds of page are cut differently in
    the same pass; pages of an unlisted group get only an empty array.
    """
    keep = tuple(keep)
    in_schema = pages.select(*keep).schema
    out_schema = T.StructType([in_schema[c] for c in keep]
                              + [T.StructField("fragments", FRAGMENT_TYPE)])

    grouped = group is not None

    def run(batches):
        for whole in batches:
            # Work in slices so memory holds a few hundred pages, not a whole batch.
            for start in range(0, whole.num_rows, SLICE_ROWS):
                yield cut(whole.slice(start, SLICE_ROWS))

    def cut(batch):
        texts = batch.column(html_col).to_pylist()
        groups = batch.column("_group").to_pylist() if grouped else [None] * len(texts)
        starts, found = [], []
        for text, g in zip(texts, groups):
            starts.append(None if text is None else len(found))
            if text is not None:
                found.extend(select(parse_html(text), selectors.get(g, {}) if grouped else selectors))
        columns = zip(*found) if found else [()] * len(_FRAGMENT)
        fragments = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FRAGMENT)], fields=_FRAGMENT)
        arrays = [batch.column(k) for k in keep] \
            + [pa.ListArray.from_arrays(pa.array([*starts, len(found)], pa.int32()), fragments)]
        return pa.RecordBatch.from_arrays(arrays, names=[*keep, "fragments"])

    extra = [group.alias("_group")] if group is not None else []
    source = pages.select(*keep, html_col, *extra)
    # Reading pages is the costly step, here and later. Pages of a kind are stored together and
    # compress well, so they are dealt out evenly: a few input splits would hold most of the work.
    cores = pages.sparkSession.sparkContext.defaultParallelism
    source = source.repartition(max(source.rdd.getNumPartitions(), TASKS_PER_CORE * cores))
    return source.mapInArrow(run, out_schema)


def fragment_of(selector: str) -> Column:
    """XML of the first match of ``selector`` on each page (null if none)."""
    return F.get(F.filter(F.col("fragments"), lambda f: f["selector"] == selector), 0)["xml"]


def parts(texts: Column, *names: str) -> Column:
    """The texts of a match's parts as a struct of these names, null for a part that is not there."""
    return bound(F.split(texts, TEXT_SEP), lambda found: F.struct(*[
        F.nullif(F.get(found, i), F.lit(NO_PART)).alias(name) for i, name in enumerate(names)]))


def has_fragment(selector: str) -> Column:
    """Whether the page has any match of ``selector``."""
    return F.coalesce(F.exists(F.col("fragments"), lambda f: f["selector"] == selector),
                      F.lit(False))


def fragments_of(parsed: DataFrame, selector: str, *cols: str) -> DataFrame:
    """One row per match of ``selector``: ``cols`` plus pos, parent_pos and xml."""
    matches = F.filter(F.col("fragments"), lambda f: f["selector"] == selector)
    return (parsed.select(*cols, F.explode(matches).alias("_f"))
            .select(*cols, "_f.pos", "_f.parent_pos", "_f.xml"))
