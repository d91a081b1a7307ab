"""Ledger backfill operators: eligibility, unit lookup, matching, update and reports.

The backfill gives every eligible posting the balance unit whose property
value (from its 4th character on) equals the first 17 characters of the
posting's debit account number.  Expense-structure properties win; income
structure is the fallback; within one property the smallest unit id wins.

The per-row lookups of a procedural implementation become one pre-aggregated
lookup table (:func:`unit_lookup`) and one left join, so the whole ledger is
processed by a single set-based plan for all companies at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip_unicode
from tessera.sources.ledger import POSTING_COLUMNS, Ledger

# Property codes of the two unit properties that carry account keys.
EXPENSE_CODE = "Структура расходов"
INCOME_CODE = "Структура доходов"
# Entity type of balance units in the property-value table.
BALANCE_UNITS = "BalanceUnits"
# Number of leading account characters used as the lookup key, and the
# number of leading property-value characters skipped before the key.
KEY_LENGTH = 17
VALUE_HEAD = 3

DEFAULT_DATE_FROM = dt.date(2023, 1, 1)

# Audit texts of one backfill run (Russian, as the accounting users read them).
# A miss line reads MISS_PREFIX + document + MISS_MIDDLE + key.
MISS_PREFIX = "ХО "
MISS_MIDDLE = ": Не найдено ПБЕ со значением свойства Структура расходов или Структура доходов: ???"
SELECTED_TEXT = "Количество отобранных проводок с {date}: {count}."
NOT_FOUND_TEXT = "Сколько раз не удалось найти ПБЕ: {count}."
UPDATED_TEXT = "Сколько раз ПБЕ записано в проводку: {count}."
LINE_KINDS = ["header", "miss", "selected", "not_found", "updated"]


def account_key(acc_number: Column) -> Column:
    """First ``KEY_LENGTH`` characters of the account number; empty gives null."""
    return F.nullif(F.substring(acc_number, 1, KEY_LENGTH), F.lit(""))


def eligible_postings(ledger: Ledger, date_from: dt.date = DEFAULT_DATE_FROM) -> DataFrame:
    """Postings that still need a balance unit, with the account key to look up.

    Eligible: debit account on balance (``acc_balance = 1``), known company,
    dated on or after ``date_from``, status row with status exactly 0, and no
    debit unit yet.  The date and null filters reach the Parquet scan; the
    companies list is a tiny semi-join and the status check a semi-join on the
    posting id.
    """
    p = ledger.postings.filter(F.col("balunit_debit").isNull()
                               & (F.col("operation_date") >= F.lit(date_from)))
    companies = ledger.companies.select(F.col("rn").alias("company"))
    accounts = (ledger.accounts.filter(F.col("acc_balance") == 1)
                .select(F.col("rn").alias("account_debit"), "acc_number"))
    ok_status = ledger.posting_status.filter(F.col("status") == 0).select("rn")
    return (p.join(companies, "company", "left_semi")
            .join(accounts, "account_debit")
            .join(ok_status, "rn", "left_semi")
            .select("rn", "prn", "company", "acc_number",
                    account_key(F.col("acc_number")).alias("lookup_key")))


def unit_properties(ledger: Ledger) -> DataFrame:
    """Balance-unit property values with the key each offers for account matching."""
    units = ledger.balance_units.select(F.col("rn").alias("unit_rn"), "company")
    props = ledger.prop_defs.select(F.col("rn").alias("docs_prop_rn"),
                                    F.col("code").alias("prop_code"))
    values = ledger.prop_values.filter(F.col("unitcode") == BALANCE_UNITS)
    key = F.when(F.length("str_value") > VALUE_HEAD,
                 F.substring("str_value", VALUE_HEAD + 1, 1 << 30))
    return (values.join(units, "unit_rn").join(props, "docs_prop_rn")
            .select(F.col("rn").alias("value_rn"), "unit_rn", "company", "prop_code",
                    "str_value", key.alias("match_key")))


def unit_lookup(unit_props: DataFrame, expense_code: str = EXPENSE_CODE,
                income_code: str = INCOME_CODE) -> DataFrame:
    """Smallest expense and smallest income unit per company and account key.

    One grouped aggregate with partial (map-side) aggregation; its output has
    one row per distinct key and is what every posting is joined against.
    """
    code = F.col("prop_code")
    return (unit_props
            .filter(F.col("match_key").isNotNull() & code.isin(expense_code, income_code))
            .groupBy("company", "match_key")
            .agg(F.min(F.when(code == expense_code, F.col("unit_rn"))).alias("expense_unit"),
                 F.min(F.when(code == income_code, F.col("unit_rn"))).alias("income_unit")))


def _resolve(expense: Column, income: Column) -> tuple[Column, Column]:
    found = F.coalesce(expense, income)
    source = (F.when(expense.isNotNull(), "expense")
              .when(income.isNotNull(), "income").otherwise("none"))
    return found, source


def match_units(eligible: DataFrame, lookup: DataFrame) -> DataFrame:
    """The unit found for each eligible posting: expense first, income as fallback.

    A left join on (company, key) against the pre-aggregated lookup; the
    planner broadcasts the lookup when its measured size allows, otherwise
    both sides are shuffled on the key and skewed partitions are split by
    adaptive execution.
    """
    lk = lookup.withColumnRenamed("match_key", "_key")
    # Postings without a key get one of their own that matches nothing, so
    # they spread over all tasks instead of meeting as nulls.
    own = F.coalesce("lookup_key", F.concat(F.lit("\u0000"), F.col("rn").cast("string")))
    joined = eligible.withColumn("_key", own).join(lk, ["company", "_key"], "left")
    found, source = _resolve(F.col("expense_unit"), F.col("income_unit"))
    return joined.select("rn", "prn", "company", "lookup_key", "expense_unit",
                         "income_unit", found.alias("balunit_found"), source.alias("source"))


def document_label(operations: DataFrame) -> DataFrame:
    """Printable number of each business operation: ``<prefix>-<number>, dd.MM.yyyy``."""
    doc = F.concat(strip_unicode(F.col("operation_pref")), F.lit("-"),
                   strip_unicode(F.col("operation_numb")), F.lit(", "),
                   F.date_format("operation_date", "dd.MM.yyyy"))
    return operations.select(F.col("rn").alias("prn"), doc.alias("document"))


def unmatched_postings(matched: DataFrame, operations: DataFrame) -> DataFrame:
    """Eligible postings without a unit, with the parent document and audit message.

    A posting whose parent operation is gone is still listed, with a null
    document, instead of stopping the run.
    """
    miss = matched.filter(F.col("source") == "none")
    message = F.concat(F.lit(MISS_PREFIX), F.coalesce(F.col("document"), F.lit("")),
                       F.lit(MISS_MIDDLE), F.coalesce(F.col("lookup_key"), F.lit("")))
    return (miss.join(document_label(operations), "prn", "left")
            .select("rn", "prn", "company", "lookup_key", "document", message.alias("message")))


def flag_postings(ledger: Ledger, lookup: DataFrame,
                  date_from: dt.date = DEFAULT_DATE_FROM) -> DataFrame:
    """Every posting with its eligibility, account key and found unit, in one pass.

    Non-eligible rows get a unique, never-matching join key (the posting id),
    so they spread evenly over the join instead of piling up as null keys.
    """
    status = ledger.posting_status.select("rn", "status")
    accounts = ledger.accounts.select(F.col("rn").alias("account_debit"), "acc_number",
                                      "acc_balance")
    companies = ledger.companies.select(F.col("rn").alias("company"),
                                        F.lit(True).alias("_known"))
    p = (ledger.postings.join(status, "rn", "left")
         .join(accounts, "account_debit", "left")
         .join(companies, "company", "left"))
    eligible = (F.col("balunit_debit").isNull()
                & (F.col("operation_date") >= F.lit(date_from))
                & F.coalesce(F.col("status") == 0, F.lit(False))
                & F.coalesce(F.col("acc_balance") == 1, F.lit(False))
                & F.coalesce(F.col("_known"), F.lit(False)))
    p = p.withColumn("_eligible", eligible).withColumn(
        "lookup_key", F.when(F.col("_eligible"), account_key(F.col("acc_number"))))
    p = p.withColumn("_join_key", F.coalesce(
        F.col("lookup_key"), F.concat(F.lit("\u0000"), F.col("rn").cast("string"))))
    lk = lookup.select(F.col("company").alias("_lk_company"),
                       F.col("match_key").alias("_lk_key"), "expense_unit", "income_unit")
    cond = ((p["company"] == lk["_lk_company"]) & (p["_join_key"] == lk["_lk_key"])
            & p["_eligible"])
    joined = p.join(lk, cond, "left")
    found, source = _resolve(F.col("expense_unit"), F.col("income_unit"))
    return joined.select(*POSTING_COLUMNS, F.col("_eligible").alias("eligible"), "lookup_key",
                         "expense_unit", "income_unit", found.alias("balunit_found"),
                         F.when(F.col("_eligible"), source).alias("source"))


def apply_units(flagged: DataFrame) -> DataFrame:
    """New postings: a found unit goes into both debit and credit; all else unchanged."""
    found = F.col("balunit_found")
    cols = {c: F.col(c) for c in POSTING_COLUMNS}
    cols["balunit_debit"] = F.coalesce(found, F.col("balunit_debit"))
    cols["balunit_credit"] = F.when(found.isNotNull(), found).otherwise(F.col("balunit_credit"))
    return flagged.select(*[cols[c].alias(c) for c in POSTING_COLUMNS])


def backfill_summary(matched: DataFrame, companies: DataFrame) -> DataFrame:
    """Selected, updated and not-found counts per company, zeros included."""
    counts = matched.groupBy("company").agg(
        F.count(F.lit(1)).alias("selected"),
        F.count_if(F.col("source") != "none").alias("updated"),
        F.count_if(F.col("source") == "none").alias("not_found"))
    c = companies.select(F.col("rn").alias("company"), "name")
    return (c.join(counts, "company", "left")
            .select("company", "name",
                    *[F.coalesce(F.col(n), F.lit(0).cast("bigint")).alias(n)
                      for n in ("selected", "updated", "not_found")]))


def unit_match_sources(matched: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company: expense matches, income fallbacks, misses, and expense wins over a smaller income id."""
    src = F.col("source")
    counts = matched.groupBy("company").agg(
        F.count_if(src == "expense").alias("expense_match"),
        F.count_if(src == "income").alias("income_fallback"),
        F.count_if(src == "none").alias("not_found"),
        F.count_if((src == "expense") & (F.col("income_unit") < F.col("expense_unit")))
        .alias("expense_over_smaller_income"))
    names = ["expense_match", "income_fallback", "not_found", "expense_over_smaller_income"]
    c = companies.select(F.col("rn").alias("company"))
    return c.join(counts, "company", "left").select(
        "company", *[F.coalesce(F.col(n), F.lit(0).cast("bigint")).alias(n) for n in names])


def backfill_trace(summary: DataFrame, unmatched: DataFrame,
                   date_from: dt.date = DEFAULT_DATE_FROM) -> DataFrame:
    """Audit lines per company: a header, one line per miss, then three totals.

    ``name`` and ``kind_order`` are kept so readers can list the lines in the
    order a company-by-company run writes them (companies by name).
    """
    s = summary.select("company", "name", "selected", "updated", "not_found")
    data1 = F.concat(F.lit("nCOMPANY="), F.col("company").cast("string"))
    null_rn = F.lit(None).cast("bigint")

    def line(kind: str, text: Column, df: DataFrame = s, rn: Column = null_rn) -> DataFrame:
        return df.select("company", "name", data1.alias("data1"), F.lit(kind).alias("line_kind"),
                         rn.alias("posting_rn"), text.alias("text"))

    date_text = date_from.strftime("%d.%m.%Y")
    header = line("header", F.concat(F.lit("=="), F.col("name"), F.lit("==")))
    misses = line("miss", F.col("message"),
                  unmatched.join(s.select("company", "name"), "company"), F.col("rn"))
    selected = line("selected", F.format_string(
        SELECTED_TEXT.format(date=date_text, count="%d"), F.col("selected")))
    not_found = line("not_found", F.format_string(
        NOT_FOUND_TEXT.format(count="%d"), F.col("not_found")))
    updated = line("updated", F.format_string(UPDATED_TEXT.format(count="%d"), F.col("updated")))
    kind_order = F.array_position(F.array(*[F.lit(k) for k in LINE_KINDS]), F.col("line_kind"))
    return (header.unionByName(misses).unionByName(selected).unionByName(not_found)
            .unionByName(updated).withColumn("kind_order", kind_order.cast("int")))


def top_missing_unit_keys(unmatched: DataFrame, k: int = 10) -> DataFrame:
    """Per company, the ``k`` account keys that most often found no unit.

    Counting is a partial aggregate; the ranking window is partitioned by
    company and limited per group, so no company's keys meet in one task
    beyond its own distinct keys.
    """
    counts = (unmatched.filter(F.col("lookup_key").isNotNull())
              .groupBy("company", "lookup_key").agg(F.count(F.lit(1)).alias("postings")))
    w = Window.partitionBy("company").orderBy(F.col("postings").desc(),
                                              F.col("lookup_key").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def ambiguous_unit_keys(unit_props: DataFrame, expense_code: str = EXPENSE_CODE,
                        income_code: str = INCOME_CODE) -> DataFrame:
    """Account keys claimed by two or more units of one company under the same property."""
    return (unit_props
            .filter(F.col("match_key").isNotNull()
                    & F.col("prop_code").isin(expense_code, income_code))
            .groupBy("company", "prop_code", "match_key")
            .agg(F.count_distinct("unit_rn").alias("units"),
                 F.min("unit_rn").alias("chosen_unit"))
            .filter(F.col("units") >= 2))


def missing_parent_operations(postings: DataFrame, operations: DataFrame,
                              unmatched: DataFrame) -> DataFrame:
    """Postings whose parent operation is absent, marking those the miss report lists."""
    orphans = postings.join(operations.select(F.col("rn").alias("prn")), "prn", "left_anti")
    misses = unmatched.select("rn", F.lit(True).alias("_miss"))
    return (orphans.join(misses, "rn", "left")
            .select("rn", "prn", "company", "operation_date",
                    F.coalesce(F.col("_miss"), F.lit(False)).alias("in_miss_report")))


def balance_unit_coverage(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per company, the share of postings carrying a debit unit before and after a backfill.

    Both inputs are aggregated per company first, so only per-company counts
    meet in the join.
    """
    b = before.groupBy("company").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("balunit_debit").alias("with_unit_before"))
    a = after.groupBy("company").agg(F.count("balunit_debit").alias("with_unit_after"))
    return (b.join(a, "company", "left")
            .select("company", "postings", "with_unit_before",
                    F.coalesce(F.col("with_unit_after"), F.lit(0).cast("bigint"))
                    .alias("with_unit_after"))
            .withColumn("share_after", F.col("with_unit_after") / F.col("postings")))


def trace_report(trace: DataFrame, job: str) -> DataFrame:
    """One job's trace rows with the job's total elapsed time on each, in date, time, id order.

    The total is summed up where the rows lie and comes back as a single row,
    so the trace of a long run never gathers in one task.
    """
    rows = trace.filter(F.col("data") == job)
    total = rows.groupBy("data").agg(F.sum("elapsed_time").alias("total_elapsed"))
    return (rows.join(F.broadcast(total), "data").select(*trace.columns, "total_elapsed")
            .orderBy("date_stamp", "time_stamp", "rn"))
