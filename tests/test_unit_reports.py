"""Reports on balance units, backfill runs and pagination, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from tessera.operators import captures, unit_reports
from tessera.operators.ledger import EXPENSE_CODE, trace_report
from tessera.plans import ledger as plans

DAY = dt.date(2024, 3, 5)


def as_set(df):
    return {tuple(row) for row in df.collect()}


def test_turnover_counts_both_sides(spark):
    postings = spark.createDataFrame(
        [(1, DAY, 10, 10, 2.0), (1, DAY, 10, None, None), (1, DAY, None, 11, 3.0)],
        "company bigint, operation_date date, balunit_debit bigint, balunit_credit bigint, amount double")
    month = dt.date(2024, 3, 1)
    assert as_set(unit_reports.unit_turnover(postings)) == {
        (1, 10, month, 2, 2.0, 1, 2.0), (1, None, month, 1, 3.0, 1, 0.0), (1, 11, month, 0, 0.0, 1, 3.0)}


def test_delivered_postings_have_the_links_of_the_input(spark, sf0001):
    broken = plans.posting_link_check(spark, sf0001)
    postings = spark.read.parquet(f"{sf0001}/postings.parquet")
    accounts = spark.read.parquet(f"{sf0001}/accounts.parquet")
    gone = postings.join(accounts, postings.account_debit == accounts.rn, "left_anti").select("rn", "account_debit")
    assert {(r.rn, r.target) for r in broken.where("link = 'account_debit'").collect()} == as_set(gone)
    assert broken.where("link = 'balunit_debit'").count() == 0


def test_key_repairs_name_the_slip(spark):
    matched = spark.createDataFrame(
        [(1, "1.2 3", "none"), (1, "1.2 3", "none"), (1, "9", "expense"), (2, "1.2 3", "none"), (1, None, "none")],
        "company bigint, lookup_key string, source string")
    values = [(1, 1, "ab 1.23", "1.23"), (1, 2, "ab 1.23.4", "1.23.4"), (1, 3, "1.23", "3"), (1, 4, "ab 7", "7"),
              (3, 5, "ab 1.23", "1.23")]
    props = spark.createDataFrame([(c, rn, rn * 10, text, EXPENSE_CODE, key) for c, rn, text, key in values],
                                  "company bigint, value_rn bigint, unit_rn bigint, str_value string, "
                                  "prop_code string, match_key string")
    assert {(r.company, r.value_rn, r.repair, r.postings) for r in
            unit_reports.unit_key_repairs(matched, props).collect()} == {
        (1, 1, "spaces", 2), (1, 2, "tail", 2), (1, 3, "no_head", 2)}


def test_history_splits_runs_at_headers(spark):
    lines = ["Сколько раз не удалось найти ПБЕ: 9.", "==A==", "ХО 1: x", "ХО 2: x",
             "Количество отобранных проводок с 01.01.2023: 5.", "Сколько раз не удалось найти ПБЕ: 2.",
             "Сколько раз ПБЕ записано в проводку: 3.", "==B==", None]
    rows = [(i, DAY, 7, "JOB", "nCOMPANY=4", text) for i, text in enumerate(lines)]
    rows += [(50, DAY, 7, "JOB2", "nCOMPANY=4", "==C=="), (51, DAY, 7, "JOB", "nCOMPANY=x", "==C==")]
    trace = spark.createDataFrame(rows[::-1], "rn bigint, date_stamp date, time_stamp int, data string, "
                                              "data1 string, data2 string")
    assert as_set(unit_reports.backfill_history(trace, "JOB")) == {
        (4, 1, DAY, 7, "A", 5, 2, 3, 2), (4, 2, DAY, 7, "B", None, None, None, 0)}


def test_trace_report_totals_and_order(spark):
    trace = spark.createDataFrame([(2, DAY, 1, "J", 1.5), (1, DAY, 1, "J", None), (3, DAY, 0, "J", 2.0), (4, DAY, 0, "K", 9.0)],
                                  "rn bigint, date_stamp date, time_stamp int, data string, elapsed_time double")
    assert [(r.rn, r.total_elapsed) for r in trace_report(trace, "J").collect()] == [(3, 3.5), (1, 3.5), (2, 3.5)]


def test_depth_ignores_the_limit_but_reading_stops_there(spark):
    seeds = spark.createDataFrame([(1, "m", 2), (2, "m", None), (3, "t", 5)], "seed_id bigint, layout string, max_pages int")
    walk = spark.createDataFrame([(1, "a", 1, 7), (1, "b", 2, 8), (1, "c", 3, 9), (2, "a", 1, 7), (2, "x", 2, None)],
                                 "seed_id bigint, list_url string, page_no int, page_id bigint")
    assert as_set(captures.pagination_depth(seeds, walk)) == {
        (1, "m", 2, 3, 3, 2, "b", 3, "c"), (2, "m", None, 2, 2, 1, "a", 2, "x"),
        (3, "t", 5, 0, None, None, None, None, None)}
