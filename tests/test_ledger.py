"""Ledger backfill: every report against its SQL statement, plus the job's laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import ledger as ops
from tessera.plans import ledger as plans
from tessera.session import new_run_dir
from tessera.sources.ledger import read_ledger, read_postings_snapshot

from .oracle import assert_same

CASES = [
    ("eligible_postings", plans.ELIGIBLE_POSTINGS_SQL),
    ("unit_properties", plans.UNIT_PROPERTIES_SQL),
    ("unit_lookup", plans.UNIT_LOOKUP_SQL),
    ("match_units", plans.MATCH_UNITS_SQL),
    ("unmatched_postings", plans.UNMATCHED_POSTINGS_SQL),
    ("backfill_summary", plans.BACKFILL_SUMMARY_SQL),
    ("unit_match_sources", plans.UNIT_MATCH_SOURCES_SQL),
    ("missing_parent_operations", plans.MISSING_PARENT_OPERATIONS_SQL),
    ("top_missing_unit_keys", plans.TOP_MISSING_UNIT_KEYS_SQL),
    ("ambiguous_unit_keys", plans.AMBIGUOUS_UNIT_KEYS_SQL),
    ("balance_unit_coverage", plans.BALANCE_UNIT_COVERAGE_SQL),
    ("backfill_balance_units", plans.BACKFILL_BALANCE_UNITS_SQL),
    ("backfill_trace", plans.BACKFILL_TRACE_SQL),
    ("backfill_rerun_summary", plans.BACKFILL_RERUN_SUMMARY_SQL),
    ("backfill_one_company", plans.BACKFILL_ONE_COMPANY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, sql):
    assert_same(getattr(plans, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, sql):
    assert_same(getattr(plans, name)(spark, odd), odd, sql)


def _tiny_ledger(spark, postings, prop_values, accounts=None, status=None):
    """A small ledger; companies, accounts and postings are made up for the test."""
    companies = spark.createDataFrame([(1, "A"), (2, "B")], "rn bigint, name string")
    prop_defs = spark.createDataFrame(
        [(10, ops.EXPENSE_CODE, None), (11, ops.INCOME_CODE, None),
         (12, ops.EXPENSE_CODE + " ", None)], "rn bigint, code string, name string")
    units = spark.createDataFrame([(20, 1, "", ""), (30, 1, "", ""), (10, 1, "", ""),
                                   (40, 2, "", "")],
                                  "rn bigint, company bigint, code string, name string")
    accounts = accounts or spark.createDataFrame(
        [(100, "1.101.11.111.1111.222", 1), (101, "", 1), (102, "1.101.11.111.1111", 0)],
        "rn bigint, acc_number string, acc_balance int")
    ops_df = spark.createDataFrame([(500, " ХО", " 12", dt.date(2023, 5, 1))],
                                   "rn bigint, operation_pref string, operation_numb string, "
                                   "operation_date date")
    p = spark.createDataFrame(postings, "rn bigint, prn bigint, company bigint, "
                              "account_debit bigint, account_credit bigint, operation_date date, "
                              "balunit_debit bigint, balunit_credit bigint, amount double")
    st = status or spark.createDataFrame([(r[0], 0) for r in postings], "rn bigint, status int")
    pv = spark.createDataFrame(prop_values, "rn bigint, unit_rn bigint, unitcode string, "
                               "docs_prop_rn bigint, str_value string")
    return ops.Ledger(companies=companies, prop_defs=prop_defs, accounts=accounts,
                      balance_units=units, prop_values=pv, operations=ops_df,
                      postings=p, posting_status=st)


def test_expense_beats_smaller_income_and_credit_is_overwritten(spark):
    day = dt.date(2023, 1, 1)
    postings = [(1, 500, 1, 100, 0, day, None, 77, 1.0),
                (2, 501, 1, 100, 0, day - dt.timedelta(days=1), None, None, 1.0),
                (3, 500, 1, 101, 0, day, None, None, 1.0),
                (4, 500, 2, 100, 0, day, None, None, 1.0)]
    values = [(1, 30, "BalanceUnits", 10, "Р011.101.11.111.1111"),
              (2, 20, "BalanceUnits", 10, "Р021.101.11.111.1111"),
              (3, 10, "BalanceUnits", 11, "Р031.101.11.111.1111"),
              (4, 40, "Other", 10, "Р041.101.11.111.1111"),
              (5, 40, "BalanceUnits", 10, "Р051.101.11.111.1111.222"),
              (6, 40, "BalanceUnits", 12, "Р061.101.11.111.1111")]
    ledger = _tiny_ledger(spark, postings, values)
    lookup = ops.unit_lookup(ops.unit_properties(ledger))
    after = {r["rn"]: (r["balunit_debit"], r["balunit_credit"]) for r in
             ops.apply_units(ops.flag_postings(ledger, lookup, day)).collect()}
    # Expense units 30 and 20 beat income unit 10; the credit unit is overwritten.
    assert after[1] == (20, 20)
    # The day before the cutoff is skipped; an empty account number has no key.
    assert after[2] == (None, None)
    assert after[3] == (None, None)
    # Company 2: other entity type, a longer value and a look-alike code never match.
    assert after[4] == (None, None)
    matched = ops.match_units(ops.eligible_postings(ledger, day), lookup)
    miss = ops.unmatched_postings(matched, ledger.operations).orderBy("rn").collect()
    assert [r["rn"] for r in miss] == [3, 4]
    assert miss[0]["document"] == "ХО-12, 01.05.2023"
    assert miss[1]["message"].endswith("???1.101.11.111.1111")


def test_rerun_changes_nothing(spark, sf0001):
    ledger = read_ledger(spark, sf0001)
    out = new_run_dir(spark, "test")
    first = plans.backfill_units(ledger, f"{out}/a")
    snap = read_postings_snapshot(spark, first.postings_path)
    second = plans.backfill_units(ledger.with_(postings=snap), f"{out}/b")
    again = read_postings_snapshot(spark, second.postings_path)
    assert snap.exceptAll(again).count() == 0 and again.exceptAll(snap).count() == 0
    s = spark.read.parquet(second.summary_path)
    assert s.filter(F.col("updated") != 0).count() == 0


def test_minimum_slice_counts(spark, sf0001):
    s = plans.backfill_summary(spark, sf0001)
    tot = s.agg(F.sum("selected"), F.sum("updated"), F.sum("not_found")).first()
    assert tot[0] == tot[1] + tot[2]
    assert s.count() == spark.read.parquet(f"{sf0001}/companies.parquet").count()
