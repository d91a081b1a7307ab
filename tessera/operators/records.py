"""Product records: each an ordered array of (key, value) fields, with keys of its own.

Attributes come from page text, so every record may hold other keys.  Keys
stay data throughout: no operator here turns them into columns of a plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import strip_unicode
from tessera.operators.ordering import add_row_index

ENTRIES = "array<struct<key:string,value:string>>"


def field(key: str, value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.struct(F.lit(key).alias("key"), value.cast("string").alias("value"))


def fields(names: list[str]) -> Column:
    """One field for each of the named columns, in this order."""
    return F.array(*[field(name, name) for name in names]).cast(ENTRIES)


def keys(record: Column) -> Column:
    return F.transform(record, lambda f: f["key"])


def overlay(below: Column, above: Column) -> Column:
    """Both records as one; a field of ``above`` replaces the value of one of the same key, which keeps its place."""
    def at(record: Column, key: Column) -> Column:
        return F.get(F.filter(record, lambda f: f["key"] == key), 0)

    kept = F.transform(below, lambda f: F.coalesce(at(above, f["key"]), f))
    return F.concat(kept, F.filter(above, lambda f: ~F.array_contains(keys(below), f["key"])))


def explode_fields(records: DataFrame, ids: list[str], record: str = "record") -> DataFrame:
    """One row per field: ``ids``, its 1-based ``ord`` in the record, ``field`` and ``value``."""
    return records.select(*ids, F.posexplode(record).alias("_i", "_f")) \
        .select(*ids, (F.col("_i") + 1).cast("int").alias("ord"), F.col("_f.key").alias("field"), "_f.value")


def key_order(records: DataFrame, record: str = "record", position: str = "position") -> DataFrame:
    """(key, column_order, products): distinct keys by their first appearance in the sorted records.

    ``column_order`` counts from 0, and ``products`` is how many records hold
    the key.  The ranking is a range-partitioned sort, not a single-task window.
    """
    found = records.select(position, F.posexplode(record).alias("_ord", "_f")) \
        .groupBy(F.col("_f.key").alias("key")).agg(
            F.min(F.struct(position, "_ord")).alias("_first"), F.count_distinct(position).alias("products"))
    return add_row_index(found, [F.col("_first"), F.col("key")], name="column_order") \
        .select("key", F.col("column_order").cast("int").alias("column_order"), "products")


def widen(records: DataFrame, order: DataFrame, record: str = "record", position: str = "position") -> DataFrame:
    """(position, values): each record's values in the places that ``key_order`` gives their keys.

    All arrays are as long as there are keys; a record's absent keys are null.
    However many keys there are, they stay rows: neither the driver nor the
    plan holds a list of them.  A record without fields has only nulls.
    """
    width = order.count()
    placed = records.select(position, F.explode_outer(record).alias("_f")).select(
        position, F.col("_f.key").alias("key"), F.col("_f.value").alias("value")) \
        .join(order.select("key", F.col("column_order").alias("place")), "key", "left") \
        .groupBy(position).agg(F.sort_array(F.collect_list(
            F.when(F.col("place").isNotNull(), F.struct("place", "value")))).alias("cells"))
    none = F.lit(None).cast("string")
    # Before each value as many nulls as there are places since the one before.
    filled = F.flatten(F.transform("cells", lambda cell, i: F.concat(
        F.array_repeat(none, cell["place"] - F.coalesce(F.get("cells", i - 1)["place"], F.lit(-1)) - 1),
        F.array(cell["value"]))))
    rest = F.lit(width) - 1 - F.coalesce(F.get("cells", F.size("cells") - 1)["place"], F.lit(-1))
    return placed.select(position, F.concat(filled, F.array_repeat(none, rest)).alias("values"))


def with_header(wide: DataFrame, order: DataFrame, position: str = "position") -> DataFrame:
    """Add the keys themselves as the row at position -1."""
    header = order.agg(F.sort_array(F.collect_list(F.struct("column_order", "key"))).alias("_keys")) \
        .select(F.lit(-1).cast("long").alias(position), F.col("_keys.key").alias("values"))
    return header.unionByName(wide.select(F.col(position).cast("long").alias(position), "values"))


def value_profile(attributes: DataFrame) -> DataFrame:
    """Per source and attribute key: products that have it, its distinct values, and how often it comes out empty.

    ``attributes``: (source, key, value, page_id, card_pos); a product is a card,
    or a page where ``card_pos`` is null.  It counts once for each key, and as
    empty if any of its values is null or only white space.  A high share of
    empty products shows an extraction that no longer fits the pages.
    """
    product = F.struct("page_id", "card_pos")
    empty = F.coalesce(strip_unicode(F.col("value")), F.lit("")) == ""
    return (attributes.groupBy("source", "key")
            .agg(F.count_distinct(product).alias("products"), F.count_distinct("value").alias("distinct_values"),
                 F.count_distinct(F.when(empty, product)).alias("empty_products"))
            .withColumn("empty_share", F.col("empty_products") / F.col("products")))
