"""Readers and writers of the ledger tables (postings, accounts, units, properties)."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, D, F = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(("rn", L), ("name", S)),
    "prop_defs": _schema(("rn", L), ("code", S), ("name", S)),
    "accounts": _schema(("rn", L), ("acc_number", S), ("acc_balance", I)),
    "balance_units": _schema(("rn", L), ("company", L), ("code", S), ("name", S)),
    "prop_values": _schema(("rn", L), ("unit_rn", L), ("unitcode", S),
                           ("docs_prop_rn", L), ("str_value", S)),
    "operations": _schema(("rn", L), ("operation_pref", S), ("operation_numb", S),
                          ("operation_date", D)),
    "postings": _schema(("rn", L), ("prn", L), ("company", L), ("account_debit", L),
                        ("account_credit", L), ("operation_date", D), ("balunit_debit", L),
                        ("balunit_credit", L), ("amount", F)),
    "posting_status": _schema(("rn", L), ("status", I)),
}

POSTING_COLUMNS = [f.name for f in SCHEMAS["postings"].fields]


@dataclass(frozen=True)
class Ledger:
    """The ledger tables one backfill reads; any of them may be swapped with ``with_``."""

    companies: DataFrame
    prop_defs: DataFrame
    accounts: DataFrame
    balance_units: DataFrame
    prop_values: DataFrame
    operations: DataFrame
    postings: DataFrame
    posting_status: DataFrame

    def with_(self, **tables: DataFrame) -> "Ledger":
        return replace(self, **tables)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_ledger(spark: SparkSession, folder: str) -> Ledger:
    """Scan every ledger table of ``folder`` (one Parquet dataset per table)."""
    return Ledger(**{name: read_table(spark, folder, name) for name in SCHEMAS})


def read_postings_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a postings snapshot written by :func:`write_postings` back in table column order."""
    return (spark.read.schema(SCHEMAS["postings"]).option("basePath", path)
            .parquet(path).select(*POSTING_COLUMNS))


def write_postings(postings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a postings snapshot partitioned by company.

    Each company is its own partition folder, so one company can be redone
    alone with a dynamic partition overwrite (``mode="overwrite"``).  Rows
    are range-partitioned on (company, rn) first: each task then holds one
    contiguous slice, so a company owning a large share of the postings is
    split over many tasks, and the file count stays near the task count
    instead of tasks times companies.
    """
    (postings.select(*POSTING_COLUMNS).repartitionByRange("company", "rn").write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("company").parquet(path))


def write_trace(trace: DataFrame, path: str) -> None:
    """Append audit rows to the trace table; earlier runs are never rewritten."""
    trace.write.mode("append").parquet(path)
