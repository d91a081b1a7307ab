"""Catalog export: JSON Lines, CSV with one column per key, and the page archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_FORMAT = "yyyy-MM-dd-HHmm"


def combine_catalogs(*catalogs: DataFrame) -> DataFrame:
    """Append product records of several seeds or layouts; key sets may differ
    (missing columns become null) and repeated records stay."""
    out = catalogs[0]
    for df in catalogs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def stamp_export_date(df: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Add the run date as the last column (today by default)."""
    return df.withColumn("export_date", F.lit(day) if day else F.current_date())


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products that differ between two exports: new ones, vanished ones and changed prices.

    Both hold (layout, product_url, price_value).  Products are matched by
    layout and URL; rows without a URL are left out, and a product that an
    export lists several times counts once, at its lowest price.  A missing
    price differs from any number, but not from another missing one.
    """
    product = ["layout", "product_url"]

    def side(export: DataFrame, name: str) -> DataFrame:
        return (export.filter(F.col("product_url").isNotNull()).groupBy(*product)
                .agg(F.min("price_value").alias(f"{name}_price")).withColumn(f"in_{name}", F.lit(True)))

    change = (F.when(F.col("in_old").isNull(), "new").when(F.col("in_new").isNull(), "gone")
              .when(~F.col("old_price").eqNullSafe(F.col("new_price")), "price"))
    return (side(old, "old").join(side(new, "new"), product, "full").withColumn("change", change)
            .filter(F.col("change").isNotNull()).select(*product, "change", "old_price", "new_price"))


def write_json_snapshot(records: DataFrame, path: str, record: str = "record") -> None:
    """JSON Lines, one object per record holding only the keys it has, non-ASCII unescaped."""
    (records.select(F.to_json(F.map_from_entries(record), {"ignoreNullFields": "false"}).alias("value"))
     .write.mode("errorifexists").text(path))


def csv_line(values: Column) -> Column:
    """Values as one CSV line: a null or empty one is bare, and only those that need quotes have them."""
    def cell(value: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(value.rlike('[",\\r\\n]'), quoted).otherwise(F.coalesce(value, F.lit("")))

    return F.array_join(F.transform(values, cell), ",")


def csv_lines(wide: DataFrame, position: str = "position") -> DataFrame:
    """The catalog as CSV lines in order, with a header line first and a leading unnamed index column.

    ``wide`` holds a position, an array ``values``, the header as the row at
    position -1, and any further columns, which come last under their names.
    """
    def cells(column: str) -> Column:
        return F.when(F.col(position) < 0, F.lit(column)).otherwise(F.col(column).cast("string"))

    index = F.when(F.col(position) >= 0, F.col(position).cast("string"))
    extra = [cells(column) for column in wide.columns if column not in (position, "values")]
    # Sorting by range reads its input twice, so the lines are made after it.
    return wide.repartitionByRange(position).sortWithinPartitions(position) \
        .select(csv_line(F.concat(F.array(index), "values", F.array(*extra).cast("array<string>"))).alias("value"))


def write_csv_export(wide: DataFrame, path: str, position: str = "position") -> None:
    """Store the :func:`csv_lines` of a catalog as part files in order."""
    csv_lines(wide, position).write.mode("errorifexists").text(path)


def write_page_archive(pages: DataFrame, path: str, run_ts: dt.datetime) -> DataFrame:
    """Store page bodies under their host and run; an existing run is an error.

    ``pages``: (page_id, host, final_path, html).  Returns the stored rows.
    """
    run = run_ts.strftime("%Y-%m-%d-%H%M")
    rows = pages.select("page_id", "host", F.lit(run).alias("run"), "final_path",
                        F.octet_length("html").cast("bigint").alias("size"),
                        F.col("html").alias("body"))
    target = f"{path.rstrip('/')}/run={run}"
    rows.drop("run").write.mode("errorifexists").parquet(target)
    return (rows.sparkSession.read.option("basePath", path.rstrip("/")).parquet(target)
            .select("page_id", "host", "run", "final_path", "size", "body"))
