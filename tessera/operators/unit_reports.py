"""Reports on balance units and on the runs that fill them in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ledger import EXPENSE_CODE, INCOME_CODE, KEY_LENGTH, MISS_PREFIX
from tessera.sources.ledger import Ledger

# The fixed parts of the three total lines of a run, around a count (and a date).
SELECTED_LINE = r"^Количество отобранных проводок с .*: (\d+)\.$"
NOT_FOUND_LINE = r"^Сколько раз не удалось найти ПБЕ: (\d+)\.$"
UPDATED_LINE = r"^Сколько раз ПБЕ записано в проводку: (\d+)\.$"

# Everything that Unicode counts as white space.
_SPACES = r"[\s\u001c-\u001f\u0085\p{Z}]+"


def unit_turnover(postings: DataFrame) -> DataFrame:
    """Per company, unit and month: postings and amounts on the debit and the credit side.

    Both sides of a posting become rows of their own before one grouped sum,
    so postings without a unit are summed up where they lie.
    """
    sides = F.array(F.struct(F.col("balunit_debit").alias("unit_rn"), F.lit(True).alias("debit")),
                    F.struct(F.col("balunit_credit").alias("unit_rn"), F.lit(False).alias("debit")))
    rows = postings.select("company", F.trunc("operation_date", "month").alias("month"), "amount",
                           F.explode(sides).alias("side")).select("company", "month", "amount", "side.*")

    def total(debit: bool):
        amount = F.when(F.col("debit") == debit, F.col("amount"))
        return F.coalesce(F.sum(amount), F.lit(0.0))

    return rows.groupBy("company", "unit_rn", "month").agg(
        F.count_if(F.col("debit")).alias("debit_postings"), total(True).alias("debit_total"),
        F.count_if(~F.col("debit")).alias("credit_postings"), total(False).alias("credit_total"))


def broken_links(postings: DataFrame, ledger: Ledger) -> DataFrame:
    """(rn, link, target) for every reference of a posting that no row answers to.

    References are reduced to their distinct targets before they are looked
    up, so an account that half of all postings name is looked up once.
    """
    tables = {"prn": ledger.operations, "company": ledger.companies, "account_debit": ledger.accounts,
              "account_credit": ledger.accounts, "balunit_debit": ledger.balance_units,
              "balunit_credit": ledger.balance_units}
    missing = None
    for link, table in tables.items():
        gone = postings.select(F.col(link).alias("target")).where("target IS NOT NULL").distinct() \
            .join(table.select(F.col("rn").alias("target")), "target", "left_anti") \
            .select(F.lit(link).alias("link"), "target")
        missing = gone if missing is None else missing.unionByName(gone)
    links = F.array(*[F.struct(F.lit(link).alias("link"), F.col(link).alias("target")) for link in tables])
    return postings.select("rn", F.explode(links).alias("l")).select("rn", "l.*") \
        .join(missing, ["link", "target"]).select("rn", "link", "target")


def unit_key_repairs(matched: DataFrame, unit_props: DataFrame) -> DataFrame:
    """Property values that would match an account key but for white space, a tail or a missing head."""
    def bare(name: str):
        return F.regexp_replace(name, _SPACES, "")

    keys = matched.where("source = 'none' AND lookup_key IS NOT NULL") \
        .groupBy("company", "lookup_key").agg(F.count(F.lit(1)).alias("postings")) \
        .withColumn("l", bare("lookup_key")).where("l <> ''")
    # A value meets exactly the keys that it begins with or equals, so no key
    # is compared with all values of its company.
    begins = f"transform(sequence(0, least({KEY_LENGTH}, length(m))), i -> left(m, i))"
    values = unit_props.where(F.col("prop_code").isin(EXPENSE_CODE, INCOME_CODE)) \
        .select("company", "value_rn", "unit_rn", "str_value", F.coalesce(bare("match_key"), F.lit("")).alias("m"),
                F.coalesce(bare("str_value"), F.lit("")).alias("v")) \
        .withColumn("l", F.explode(F.expr(f"array_distinct(array_append({begins}, v))")))
    repair = F.expr("CASE WHEN m = l THEN 'spaces' WHEN startswith(m, l) THEN 'tail' ELSE 'no_head' END")
    return keys.join(values, ["company", "l"]).select(
        "company", "lookup_key", "value_rn", "unit_rn", "str_value", repair.alias("repair"), "postings")


def backfill_history(trace: DataFrame, job: str) -> DataFrame:
    """One row per company and run of ``job``: its header and the counts of its total lines.

    A run lasts from a company's header line to its next one; a stopped run has
    null counts.  Lines of other jobs, and before a first header, are ignored.
    """
    lines = trace.where((F.col("data") == job) & F.col("data1").rlike(r"^nCOMPANY=[0-9]{1,18}\z")) \
        .withColumn("company", F.substring("data1", 10, 18).cast("bigint")) \
        .withColumn("header", F.coalesce(F.expr("length(data2) >= 4 AND startswith(data2, '==') "
                                                "AND endswith(data2, '==')"), F.lit(False)))
    order = ["date_stamp", "time_stamp", "rn"]
    runs = lines.withColumn("run_no", F.count_if("header").over(
        Window.partitionBy("company").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)).cast("int")) \
        .where("run_no > 0")

    def last_count(pattern: str):
        found = F.regexp_extract("data2", pattern, 1)
        return F.max_by(F.when(found != "", found).cast("bigint"), F.when(found != "", F.struct(*order)))

    head = F.max(F.when(F.col("header"), F.struct("date_stamp", "time_stamp", "data2")))
    return runs.groupBy("company", "run_no").agg(
        head.alias("head"), last_count(SELECTED_LINE).alias("selected"), last_count(NOT_FOUND_LINE).alias("not_found"),
        last_count(UPDATED_LINE).alias("updated"),
        F.count_if(F.col("data2").startswith(MISS_PREFIX)).alias("misses")) \
        .select("company", "run_no", "head.date_stamp", "head.time_stamp",
                F.expr("substr(head.data2, 3, length(head.data2) - 4)").alias("name"),
                "selected", "not_found", "updated", "misses")
