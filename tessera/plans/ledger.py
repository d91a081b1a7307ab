"""Ledger backfill job and its reports, runnable against a folder of ledger tables.

Each ``(spark, folder)`` function reads the ledger tables of ``folder``
and returns one report or result table.  :func:`backfill_units` is the job
itself: it writes a new postings snapshot partitioned by company (never over
its input), appends audit lines to a trace table and writes per-company
counts.  The ``*_SQL`` constants state the same results in plain SQL over the
tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ledger as ops
from tessera.operators import unit_reports as reports
from tessera.session import checkpoint_root, new_run_dir
from tessera.sources.ledger import (Ledger, read_ledger, read_postings_snapshot,
                                    write_postings, write_trace)

JOB_NAME = "backfill_balance_units"
DATE_FROM = ops.DEFAULT_DATE_FROM


@dataclass(frozen=True)
class BackfillRun:
    """Where one backfill run left its outputs."""

    run_id: str
    postings_path: str
    trace_path: str
    summary_path: str


def _matched(ledger: Ledger, date_from: dt.date) -> DataFrame:
    lookup = ops.unit_lookup(ops.unit_properties(ledger))
    return ops.match_units(ops.eligible_postings(ledger, date_from), lookup)


def _trace_rows(lines: DataFrame, run_id: str, started: float) -> DataFrame:
    """Shape audit lines as trace-table rows, ids increasing in company-name order.

    The lines are range-sorted by (company name, company, line kind, posting)
    and numbered with ``monotonically_increasing_id``, which increases along
    that order without gathering the lines in one task.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_line = lines.sparkSession.createDataFrame(
        [(None, None, None, "run", None, "elapsed", None)],
        "company bigint, name string, data1 string, line_kind string, posting_rn bigint, "
        "text string, kind_order int")
    elapsed = time.time() - started
    ordered = (lines.unionByName(run_line)
               .orderBy(F.col("name").asc_nulls_last(), "company", "kind_order",
                        F.col("posting_rn").asc_nulls_first())
               .withColumn("line_no", F.monotonically_increasing_id()))
    return ordered.select(
        F.lit(run_id).alias("run_id"), F.col("line_no").alias("rn"),
        F.lit(now.date()).alias("date_stamp"),
        F.lit(now).cast("timestamp_ntz").alias("time_stamp"),
        F.lit(JOB_NAME).alias("data"), "data1", F.col("text").alias("data2"),
        F.when(F.col("line_kind") == "run", F.lit(elapsed)).cast("double").alias("elapsed_time"),
        "company", "name", "line_kind", "kind_order", "posting_rn")


def backfill_units(ledger: Ledger, out_dir: str, date_from: dt.date = DATE_FROM,
                   trace_path: str | None = None, run_id: str | None = None) -> BackfillRun:
    """Run the backfill for every company at once and persist its three outputs.

    * ``<out_dir>/postings``: every posting, units filled where found,
      partitioned by company;
    * ``trace_path`` (default ``<out_dir>/trace``): audit lines appended;
    * ``<out_dir>/summary``: selected / updated / not-found per company.

    The postings snapshot comes from one pass over all postings
    (:func:`flag_postings`); the counts and misses from the eligible rows
    only, checkpointed once because three outputs read them.
    """
    started = time.time()
    checkpoint_root(ledger.postings.sparkSession)
    run_id = run_id or out_dir.rstrip("/").rsplit("/", 1)[-1]
    trace_path = trace_path or f"{out_dir}/trace"
    lookup = ops.unit_lookup(ops.unit_properties(ledger))
    write_postings(ops.apply_units(ops.flag_postings(ledger, lookup, date_from)),
                   f"{out_dir}/postings")
    matched = ops.match_units(ops.eligible_postings(ledger, date_from), lookup).checkpoint()
    summary = ops.backfill_summary(matched, ledger.companies)
    summary.write.mode("errorifexists").parquet(f"{out_dir}/summary")
    summary = summary.sparkSession.read.parquet(f"{out_dir}/summary")
    lines = ops.backfill_trace(summary, ops.unmatched_postings(matched, ledger.operations),
                               date_from)
    write_trace(_trace_rows(lines, run_id, started), trace_path)
    return BackfillRun(run_id, f"{out_dir}/postings", trace_path, f"{out_dir}/summary")


def redo_company(ledger: Ledger, company: int, snapshot_path: str, trace_path: str,
                 date_from: dt.date = DATE_FROM, run_id: str = "redo") -> None:
    """Redo the backfill of one company and replace only its snapshot partition.

    The input postings are filtered to the company (pushed into the scan), so
    the redo reads one company's rows; dynamic partition overwrite replaces
    that company's folder and leaves every other company untouched.  Reading
    the original input makes a second redo produce the same partition.
    """
    started = time.time()
    one = ledger.with_(postings=ledger.postings.filter(F.col("company") == company),
                       companies=ledger.companies.filter(F.col("rn") == company))
    lookup = ops.unit_lookup(ops.unit_properties(one))
    write_postings(ops.apply_units(ops.flag_postings(one, lookup, date_from)),
                   snapshot_path, mode="overwrite")
    matched = ops.match_units(ops.eligible_postings(one, date_from), lookup)
    summary = ops.backfill_summary(matched, one.companies)
    lines = ops.backfill_trace(summary, ops.unmatched_postings(matched, one.operations),
                               date_from)
    write_trace(_trace_rows(lines, run_id, started), trace_path)


# ---------------------------------------------------------------------------
# Queries over a folder of ledger tables
# ---------------------------------------------------------------------------

def eligible_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings that still need a balance unit, with their lookup key."""
    return ops.eligible_postings(read_ledger(spark, folder), DATE_FROM)


def unit_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Balance-unit property values with the key each offers."""
    return ops.unit_properties(read_ledger(spark, folder))


def unit_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest expense and income unit per company and key."""
    return ops.unit_lookup(ops.unit_properties(read_ledger(spark, folder)))


def match_units(spark: SparkSession, folder: str) -> DataFrame:
    """Unit found for each eligible posting, and by which property."""
    return _matched(read_ledger(spark, folder), DATE_FROM).drop("prn")


def unmatched_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible postings without a unit, with parent document and audit message."""
    ledger = read_ledger(spark, folder)
    return ops.unmatched_postings(_matched(ledger, DATE_FROM), ledger.operations)


def backfill_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Selected / updated / not-found counts per company."""
    ledger = read_ledger(spark, folder)
    return ops.backfill_summary(_matched(ledger, DATE_FROM), ledger.companies)


def unit_match_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How each company's eligible postings were resolved."""
    ledger = read_ledger(spark, folder)
    return ops.unit_match_sources(_matched(ledger, DATE_FROM), ledger.companies)


def missing_parent_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Postings whose parent operation is missing, marked when also reported as misses."""
    ledger = read_ledger(spark, folder)
    unmatched = ops.unmatched_postings(_matched(ledger, DATE_FROM), ledger.operations)
    return ops.missing_parent_operations(ledger.postings, ledger.operations, unmatched)


def top_missing_unit_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per company, the account keys that most often found no unit."""
    ledger = read_ledger(spark, folder)
    misses = _matched(ledger, DATE_FROM).filter(F.col("source") == "none")
    return ops.top_missing_unit_keys(misses, k)


def ambiguous_unit_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Account keys several units of one company claim under one property."""
    return ops.ambiguous_unit_keys(ops.unit_properties(read_ledger(spark, folder)))


def balance_unit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of postings with a debit unit per company, before and after the backfill."""
    ledger = read_ledger(spark, folder)
    lookup = ops.unit_lookup(ops.unit_properties(ledger))
    after = ops.apply_units(ops.flag_postings(ledger, lookup, DATE_FROM))
    return ops.balance_unit_coverage(ledger.postings, after)


def backfill_balance_units(spark: SparkSession, folder: str) -> DataFrame:
    """Run the backfill job and return the postings snapshot it wrote."""
    run = backfill_units(read_ledger(spark, folder), new_run_dir(spark, JOB_NAME), DATE_FROM)
    return read_postings_snapshot(spark, run.postings_path)


def backfill_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Run the backfill job and return the audit lines it appended to the trace."""
    run = backfill_units(read_ledger(spark, folder), new_run_dir(spark, JOB_NAME), DATE_FROM)
    return (spark.read.parquet(run.trace_path)
            .filter((F.col("run_id") == run.run_id) & (F.col("line_kind") != "run"))
            .select("company", "data1", "line_kind", "posting_rn", F.col("data2").alias("text")))


def trace_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the backfill job twice into one trace and report the job's rows with total elapsed time."""
    ledger = read_ledger(spark, folder)
    out = new_run_dir(spark, JOB_NAME)
    backfill_units(ledger, f"{out}/first", DATE_FROM, trace_path=f"{out}/trace")
    backfill_units(ledger, f"{out}/second", DATE_FROM, trace_path=f"{out}/trace")
    return ops.trace_report(spark.read.parquet(f"{out}/trace"), JOB_NAME)


def backfill_rerun_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the backfill, then again on its own written snapshot; report the second run's counts."""
    ledger = read_ledger(spark, folder)
    out = new_run_dir(spark, JOB_NAME)
    first = backfill_units(ledger, f"{out}/first", DATE_FROM)
    rerun = ledger.with_(postings=read_postings_snapshot(spark, first.postings_path))
    second = backfill_units(rerun, f"{out}/second", DATE_FROM, trace_path=first.trace_path)
    return spark.read.parquet(second.summary_path).select(
        "company", "selected", "updated", "not_found")


def busiest_company(ledger: Ledger) -> int:
    """The known company holding the most postings (smallest id on ties)."""
    row = (ledger.postings.join(ledger.companies.select(F.col("rn").alias("company")),
                                "company", "left_semi")
           .groupBy("company").count()
           .orderBy(F.col("count").desc(), F.col("company")).first())
    return int(row["company"])


def backfill_one_company(spark: SparkSession, folder: str, company: int | None = None) -> DataFrame:
    """Redo one company (default: the busiest) after a full run, twice, and return its partition."""
    ledger = read_ledger(spark, folder)
    company = busiest_company(ledger) if company is None else company
    out = new_run_dir(spark, JOB_NAME)
    run = backfill_units(ledger, out, DATE_FROM)
    for attempt in ("redo-1", "redo-2"):
        redo_company(ledger, company, run.postings_path, run.trace_path, DATE_FROM, attempt)
    return (read_postings_snapshot(spark, run.postings_path)
            .filter(F.col("company") == company)
            .select("rn", "company", "balunit_debit", "balunit_credit"))


def _delivered_postings(spark: SparkSession, ledger: Ledger) -> DataFrame:
    """Every posting as the backfill job writes it."""
    run = backfill_units(ledger, new_run_dir(spark, JOB_NAME), DATE_FROM)
    return read_postings_snapshot(spark, run.postings_path)


def unit_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly debit and credit turnover of every balance unit after the backfill."""
    return reports.unit_turnover(_delivered_postings(spark, read_ledger(spark, folder)))


def posting_link_check(spark: SparkSession, folder: str) -> DataFrame:
    """References of the written postings snapshot that lead nowhere."""
    ledger = read_ledger(spark, folder)
    return reports.broken_links(_delivered_postings(spark, ledger), ledger)


def unit_key_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Property values that miss an unmatched account key only by a typing slip."""
    ledger = read_ledger(spark, folder)
    return reports.unit_key_repairs(_matched(ledger, DATE_FROM), ops.unit_properties(ledger))


def backfill_history(spark: SparkSession, folder: str, job: str = "FILL_BALUNIT") -> DataFrame:
    """Counts of every past backfill run of each company, read back from the trace table."""
    return reports.backfill_history(spark.read.parquet(f"{folder.rstrip('/')}/trace_log.parquet"), job)


# ---------------------------------------------------------------------------
# The same results in plain SQL (tables registered under their own names)
# ---------------------------------------------------------------------------

_ELIGIBLE = """
eligible AS (
  SELECT p.rn, p.prn, p.company, a.acc_number,
         NULLIF(substr(a.acc_number, 1, 17), '') AS lookup_key
  FROM postings p JOIN accounts a ON a.rn = p.account_debit AND a.acc_balance = 1
  WHERE p.company IN (SELECT rn FROM companies)
    AND p.operation_date >= DATE '2023-01-01'
    AND p.balunit_debit IS NULL
    AND EXISTS (SELECT 1 FROM posting_status s WHERE s.rn = p.rn AND s.status = 0))"""

_UNIT_PROPS = """
unit_props AS (
  SELECT v.rn AS value_rn, v.unit_rn, u.company, d.code AS prop_code, v.str_value,
         CASE WHEN length(v.str_value) > 3 THEN substr(v.str_value, 4) END AS match_key
  FROM prop_values v JOIN balance_units u ON u.rn = v.unit_rn
  JOIN prop_defs d ON d.rn = v.docs_prop_rn
  WHERE v.unitcode = 'BalanceUnits')"""

_MATCHED = _ELIGIBLE + "," + _UNIT_PROPS + """,
probe AS (
  SELECT e.*,
    (SELECT min(unit_rn) FROM unit_props x WHERE x.company = e.company
       AND x.match_key = e.lookup_key AND x.prop_code = 'Структура расходов') AS expense_unit,
    (SELECT min(unit_rn) FROM unit_props x WHERE x.company = e.company
       AND x.match_key = e.lookup_key AND x.prop_code = 'Структура доходов') AS income_unit
  FROM eligible e),
matched AS (
  SELECT *, coalesce(expense_unit, income_unit) AS balunit_found,
         CASE WHEN expense_unit IS NOT NULL THEN 'expense'
              WHEN income_unit IS NOT NULL THEN 'income' ELSE 'none' END AS source
  FROM probe)"""

_UNMATCHED = _MATCHED + """,
unmatched AS (
  SELECT m.rn, m.prn, m.company, m.lookup_key, d.document,
         'ХО ' || coalesce(d.document, '') || ': Не найдено ПБЕ со значением свойства '
         || 'Структура расходов или Структура доходов: ???' || coalesce(m.lookup_key, '') AS message
  FROM matched m LEFT JOIN (
    SELECT rn, regexp_replace(operation_pref, '^\\s+|\\s+$', '', 'g') || '-'
               || regexp_replace(operation_numb, '^\\s+|\\s+$', '', 'g') || ', '
               || strftime(operation_date, '%d.%m.%Y') AS document
    FROM operations) d ON d.rn = m.prn
  WHERE m.source = 'none')"""

_SUMMARY = _MATCHED + """,
summary AS (
  SELECT c.rn AS company, c.name,
         (SELECT count(*) FROM matched m WHERE m.company = c.rn) AS selected,
         (SELECT count(*) FROM matched m WHERE m.company = c.rn AND m.source <> 'none') AS updated,
         (SELECT count(*) FROM matched m WHERE m.company = c.rn AND m.source = 'none') AS not_found
  FROM companies c)"""

_AFTER = _MATCHED + """,
after AS (
  SELECT p.rn, p.prn, p.company, p.account_debit, p.account_credit, p.operation_date,
         coalesce(m.balunit_found, p.balunit_debit) AS balunit_debit,
         coalesce(m.balunit_found, p.balunit_credit) AS balunit_credit, p.amount
  FROM postings p LEFT JOIN matched m ON m.rn = p.rn)"""

ELIGIBLE_POSTINGS_SQL = ("WITH" + _ELIGIBLE +
                         "\nSELECT rn, prn, company, acc_number, lookup_key FROM eligible")

UNIT_PROPERTIES_SQL = "WITH" + _UNIT_PROPS + "\nSELECT * FROM unit_props"

UNIT_LOOKUP_SQL = "WITH" + _UNIT_PROPS + """
SELECT company, match_key,
       min(CASE WHEN prop_code = 'Структура расходов' THEN unit_rn END) AS expense_unit,
       min(CASE WHEN prop_code = 'Структура доходов' THEN unit_rn END) AS income_unit
FROM unit_props
WHERE match_key IS NOT NULL AND prop_code IN ('Структура расходов', 'Структура доходов')
GROUP BY company, match_key"""

MATCH_UNITS_SQL = "WITH" + _MATCHED + """
SELECT rn, company, lookup_key, expense_unit, income_unit, balunit_found, source FROM matched"""

UNMATCHED_POSTINGS_SQL = "WITH" + _UNMATCHED + "\nSELECT * FROM unmatched"

BACKFILL_SUMMARY_SQL = "WITH" + _SUMMARY + "\nSELECT * FROM summary"

BACKFILL_BALANCE_UNITS_SQL = "WITH" + _AFTER + "\nSELECT * FROM after"

BACKFILL_RERUN_SUMMARY_SQL = "WITH" + _SUMMARY + """
SELECT company, not_found AS selected, 0::BIGINT AS updated, not_found FROM summary"""

UNIT_MATCH_SOURCES_SQL = "WITH" + _MATCHED + """
SELECT c.rn AS company,
       count(*) FILTER (WHERE m.source = 'expense') AS expense_match,
       count(*) FILTER (WHERE m.source = 'income') AS income_fallback,
       count(*) FILTER (WHERE m.source = 'none') AS not_found,
       count(*) FILTER (WHERE m.source = 'expense' AND m.income_unit < m.expense_unit)
         AS expense_over_smaller_income
FROM companies c LEFT JOIN matched m ON m.company = c.rn
GROUP BY c.rn"""

MISSING_PARENT_OPERATIONS_SQL = "WITH" + _UNMATCHED + """
SELECT p.rn, p.prn, p.company, p.operation_date,
       p.rn IN (SELECT rn FROM unmatched) AS in_miss_report
FROM postings p
WHERE NOT EXISTS (SELECT 1 FROM operations o WHERE o.rn = p.prn)"""

TOP_MISSING_UNIT_KEYS_SQL = "WITH" + _MATCHED + """,
counts AS (
  SELECT company, lookup_key, count(*) AS postings FROM matched
  WHERE source = 'none' AND lookup_key IS NOT NULL GROUP BY company, lookup_key),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY company
         ORDER BY postings DESC, lookup_key COLLATE "C") AS INTEGER) AS rank FROM counts)
SELECT company, lookup_key, postings, rank FROM ranked WHERE rank <= 10"""

BALANCE_UNIT_COVERAGE_SQL = "WITH" + _AFTER + """
SELECT b.company, b.postings, b.with_unit_before, a.with_unit_after,
       a.with_unit_after / b.postings AS share_after
FROM (SELECT company, count(*) AS postings, count(balunit_debit) AS with_unit_before
      FROM postings GROUP BY company) b
JOIN (SELECT company, count(balunit_debit) AS with_unit_after FROM after GROUP BY company) a
  USING (company)"""

AMBIGUOUS_UNIT_KEYS_SQL = "WITH" + _UNIT_PROPS + """
SELECT company, prop_code, match_key, count(DISTINCT unit_rn) AS units,
       min(unit_rn) AS chosen_unit
FROM unit_props
WHERE match_key IS NOT NULL AND prop_code IN ('Структура расходов', 'Структура доходов')
GROUP BY company, prop_code, match_key
HAVING count(DISTINCT unit_rn) >= 2"""

BACKFILL_TRACE_SQL = "WITH" + _UNMATCHED + """,
summary AS (
  SELECT c.rn AS company, c.name,
         count(m.rn) AS selected,
         count(m.rn) FILTER (WHERE m.source <> 'none') AS updated,
         count(m.rn) FILTER (WHERE m.source = 'none') AS not_found
  FROM companies c LEFT JOIN matched m ON m.company = c.rn GROUP BY c.rn, c.name)
SELECT company, 'nCOMPANY=' || company AS data1, 'header' AS line_kind,
       NULL::BIGINT AS posting_rn, '==' || name || '==' AS text FROM summary
UNION ALL
SELECT company, 'nCOMPANY=' || company, 'miss', rn, message FROM unmatched
UNION ALL
SELECT company, 'nCOMPANY=' || company, 'selected', NULL,
       'Количество отобранных проводок с 01.01.2023: ' || selected || '.' FROM summary
UNION ALL
SELECT company, 'nCOMPANY=' || company, 'not_found', NULL,
       'Сколько раз не удалось найти ПБЕ: ' || not_found || '.' FROM summary
UNION ALL
SELECT company, 'nCOMPANY=' || company, 'updated', NULL,
       'Сколько раз ПБЕ записано в проводку: ' || updated || '.' FROM summary"""

BACKFILL_ONE_COMPANY_SQL = "WITH" + _AFTER + """,
busiest AS (
  SELECT company FROM postings WHERE company IN (SELECT rn FROM companies)
  GROUP BY company ORDER BY count(*) DESC, company LIMIT 1)
SELECT rn, company, balunit_debit, balunit_credit FROM after
WHERE company = (SELECT company FROM busiest)"""
