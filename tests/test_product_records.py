"""Records with keys of their own, and their export; all records are made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io

import pandas as pd
from pyspark.sql import functions as F

from tessera.functions.numbers import shown_amount
from tessera.operators import records
from tessera.operators.export import csv_lines, stamp_export_date, write_csv_export

SCHEMA = f"position long, record {records.ENTRIES}"


def read_back(path: str) -> list[list[str]]:
    text = "".join(open(part, encoding="utf-8", newline="").read() for part in sorted(glob.glob(f"{path}/part-*")))
    return list(csv.reader(io.StringIO(text, newline="")))


def export(spark, rows, path):
    products = spark.createDataFrame(rows, SCHEMA).repartition(5)
    order = records.key_order(products).checkpoint()
    wide = records.with_header(records.widen(products, order), order)
    write_csv_export(wide, f"{path}/plain")
    write_csv_export(stamp_export_date(wide, dt.date(2024, 5, 1)), f"{path}/dated")
    return wide


def test_csv_is_what_pandas_writes(spark, tmp_path):
    rows = [(0, [("a", "1"), ("", 'say "hi", x'), ("B", None)]), (1, []), (2, [("b", "two\nlines\r\n"), ("a", "")]),
            (3, [("é.x", " 3 "), ("B", "z")])]
    export(spark, rows, str(tmp_path))
    frame = pd.DataFrame([dict(record) for _, record in rows], index=[p for p, _ in rows])
    frame = frame[["a", "", "B", "b", "é.x"]]
    assert read_back(f"{tmp_path}/plain") == list(csv.reader(io.StringIO(frame.to_csv(), newline="")))
    frame["export_date"] = dt.date(2024, 5, 1)
    assert read_back(f"{tmp_path}/dated") == list(csv.reader(io.StringIO(frame.to_csv(), newline="")))


def test_many_keys_need_no_larger_plan(spark, tmp_path):
    def rows(keys):
        return [(i, [(f"key {(i * 7 + k) % keys}", f"{i}/{k}") for k in range(60)] + [("name", str(i))])
                for i in range(keys // 7 + 10)]

    few, many = export(spark, rows(70), f"{tmp_path}/few"), export(spark, rows(12_000), f"{tmp_path}/many")
    assert len(many._jdf.queryExecution().toString()) < 1.2 * len(few._jdf.queryExecution().toString())
    header, *lines = read_back(f"{tmp_path}/many/plain")
    assert len(header) == 12_002 and {len(line) for line in lines} == {12_002}
    for line, (position, record) in zip(lines, rows(12_000), strict=True):
        assert line[0] == str(position)
        assert {key: value for key, value in zip(header[1:], line[1:]) if value} == dict(record)


def test_overlay_keeps_the_place_of_replaced_fields(spark):
    def overlay(below, above):
        df = spark.createDataFrame([(below, above)], f"below {records.ENTRIES}, above {records.ENTRIES}")
        return [tuple(f) for f in df.select(records.overlay(F.col("below"), F.col("above")).alias("r")).first()["r"]]

    assert overlay([("a", "1"), ("b", "2")], [("c", "3"), ("a", None), ("A", "4")]) == [
        ("a", None), ("b", "2"), ("c", "3"), ("A", "4")]
    assert overlay([("a", "1")], []) == [("a", "1")]


def test_shown_amounts(spark):
    cases = {"1079 руб.": 1079, "1 234": 1234, "1,234.50": 1234.5, "1.234,50": 1234.5, "12,5": 12.5, "от 7": 7,
             "1 299,00 ₽/шт.": 1299, "1,234,567.8": 1234567.8, "1,2,3": None, "10-20": None, "": None,
             "нет": None, None: None, "5": 5, "1.2.3": None, "٣": None}
    found = spark.createDataFrame([(text,) for text in cases], "text string").select("text", shown_amount(F.col("text")))
    assert dict(map(tuple, found.collect())) == cases


def test_csv_lines_are_made_after_sorting(spark):
    wide = spark.createDataFrame([(1, ["x", None]), (-1, ["a", "b,c"]), (0, ["1", "2"])], "position long, values array<string>")
    lines = csv_lines(wide)
    assert [row["value"] for row in lines.collect()] == [',a,"b,c"', "0,1,2", "1,x,"]
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("array_join") < plan.index("RepartitionByExpression")
