"""Reports that compare crawls and exports; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators import captures, export, records
from tessera.plans import catalog

PRICES = "layout string, product_url string, price_value double"


def test_work_list_names_each_page_once_with_its_reason(spark):
    needed = spark.createDataFrame(
        [(1, "t", "product", "a"), (2, "t", "product", "a"), (2, "t", "product", "a"), (1, "t", "product", "b"),
         (1, "t", "product", "c"), (1, "t", "product", "d"), (1, "t", "list", "a"), (1, "t", "list", None)],
        "seed_id bigint, layout string, kind string, request_url string")
    first_good = spark.createDataFrame(
        [("t", "product", "b", 3, None, True), ("t", "product", "c", 2, 7, False), ("t", "product", "d", 1, 8, False),
         ("t", "product", "unneeded", 1, None, True)],
        "layout string, kind string, request_url string, captures bigint, good_page_id bigint, exhausted boolean")
    incomplete = spark.createDataFrame([("t", "product", "b"), ("t", "product", "c"), ("t", "product", "c")],
                                       "layout string, kind string, request_url string")
    rows = captures.recrawl_list(needed, first_good, incomplete).collect()
    assert sorted(map(tuple, rows)) == [
        ("t", "list", "a", "never_fetched", 0, 1), ("t", "product", "a", "never_fetched", 0, 2),
        ("t", "product", "b", "failed", 3, 1), ("t", "product", "c", "incomplete", 2, 1)]


def test_changes_between_exports(spark, tmp_path):
    old = spark.createDataFrame([("m", "same", 1.0), ("m", "gone", 2.0), ("m", "dearer", 3.0), ("m", "unpriced", 4.0),
                                 ("m", "never priced", None), ("t", "new", 5.0), ("m", None, 6.0)], PRICES)
    new = spark.createDataFrame([("m", "same", 1.0), ("m", "new", None), ("m", "dearer", 3.5), ("m", "unpriced", None),
                                 ("m", "never priced", None), ("t", "new", 5.0), ("m", None, 7.0)], PRICES)
    assert sorted(map(tuple, export.catalog_changes(old, new).collect())) == [
        ("m", "dearer", "price", 3.0, 3.5), ("m", "gone", "gone", 2.0, None), ("m", "new", "new", None, None),
        ("m", "unpriced", "price", 4.0, None)]
    catalog.write_price_export(old, f"{tmp_path}/old", dt.date(2024, 5, 1))
    catalog.write_price_export(new, f"{tmp_path}/new", dt.date(2024, 5, 2))
    assert spark.read.parquet(f"{tmp_path}/old").first()["export_date"] == dt.date(2024, 5, 1)
    swapped = {"new": "gone", "gone": "new", "price": "price"}
    there = catalog.compare_price_exports(spark, f"{tmp_path}/old", f"{tmp_path}/new").collect()
    back = catalog.compare_price_exports(spark, f"{tmp_path}/new", f"{tmp_path}/old").collect()
    assert {(r[0], r[1], r[2], r[3], r[4]) for r in there} == {(r[0], r[1], swapped[r[2]], r[4], r[3]) for r in back}


def test_value_profile_counts_products_once(spark):
    rows = [("label", "k", "x", 1, 1), ("label", "k", "", 1, 1), ("label", "k", "x", 1, 2), ("label", "k", "X", 2, 1),
            ("label", "K", "  ", 1, 1), ("label", None, None, 1, 1), ("specs", "k", "x", 1, None),
            ("specs", "k", None, 2, None)]
    attributes = spark.createDataFrame(rows, "source string, key string, value string, page_id bigint, card_pos int")
    profile = {(r[0], r[1]): tuple(r[2:]) for r in records.value_profile(attributes).collect()}
    assert profile == {("label", "k"): (3, 3, 1, pytest.approx(1 / 3)), ("label", "K"): (1, 1, 1, 1.0),
                       ("label", None): (1, 0, 1, 1.0), ("specs", "k"): (2, 1, 1, 0.5)}
