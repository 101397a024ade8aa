"""The nightly end-to-end build: load, stage, test, publish, then rebuild the marts from published models.

Order matters and each step only reads what the previous one published:

1. load the landing files the ledger does not show as loaded (continue mode) and record them;
2. build ``stg_loans`` (with its provenance columns) and ``dim_date`` as candidate versions;
3. run the declared tests on the stored candidates and publish only the passing ones;
4. rebuild the star schema from the published ``stg_loans`` and ``dim_date``, and the payment fact
   from the published ``dim_date``; a mart whose inputs are unpublished is skipped and keeps its
   earlier published version.

The report has one row per model: failed tests, whether it is published, and its published row count.
A rerun finds no new files, builds the same candidates and reports the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import publish
from loanbook.plans import calendar, marts, payments, quality, staging
from loanbook.schemas import SOURCE_LINE
from loanbook.sources import landing

STAR_MODELS = ("dim_grade", "dim_purpose", "dim_state", "dim_loan_status", "dim_borrower", "fct_loans")
REPORT_SCHEMA = "model string, tests_failed bigint, published boolean, row_count bigint"


def raw_table(spark: SparkSession, raw_path: str, ledger_path: str) -> DataFrame:
    """The raw loan table; rows loaded from files carry no line number, which ranks them lowest."""
    raw = landing.recorded_rows(spark, raw_path, ledger_path).drop(landing.LOAD_ID)
    if SOURCE_LINE not in raw.columns:
        raw = raw.withColumn(SOURCE_LINE, F.lit(None).cast("bigint"))
    return raw


def _count(df: DataFrame | None) -> int | None:
    return None if df is None else df.count()


def nightly_build(spark: SparkSession, landing_root: str, listing: DataFrame, ledger_path: str,
                  raw_path: str, payments_df: DataFrame, publish_root: str) -> DataFrame:
    landing.load_new_files(spark, landing_root, listing, ledger_path, raw_path)
    raw = raw_table(spark, raw_path, ledger_path)
    candidates = {
        "stg_loans": staging.stg_loans(raw, keep_source=True),
        "dim_date": calendar.dim_date(spark),
    }
    tested = {r["model"]: (r["failed_checks"], r["published"])
              for r in quality.publish_if_valid(spark, candidates, publish_root).collect()}

    stg = publish.read_published(spark, publish_root, "stg_loans")
    dim_date = publish.read_published(spark, publish_root, "dim_date")
    rows = []
    for model in ("stg_loans", "dim_date"):
        failed, ok = tested[model]
        rows.append((model, int(failed), bool(ok), _count(stg if model == "stg_loans" else dim_date) if ok else None))

    star_ready = tested["stg_loans"][1] and tested["dim_date"][1]
    basis = None
    if star_ready:
        basis = publish.materialize_table(staging.latest_staged(stg), f"{publish_root}/_loan_basis/{uuid.uuid4().hex}")
        star = {}
        for model in STAR_MODELS:
            df = marts.fct_loans(basis) if model == "fct_loans" else marts.dimension(basis, model)
            star[model], stored = publish.write_candidate(df, publish_root, model)
            rows.append((model, 0, True, stored.count()))
        publish.publish(spark, publish_root, star)
    else:
        rows += [(model, 0, False, None) for model in STAR_MODELS]

    if tested["dim_date"][1]:
        loans = basis if basis is not None else _published_basis(spark, publish_root)
        fact = payments.fct_payments(payments_df, loans, dim_date)
        path, stored = publish.write_candidate(fact, publish_root, "fct_payments")
        publish.publish(spark, publish_root, {"fct_payments": path})
        rows.append(("fct_payments", 0, True, stored.count()))
    else:
        rows.append(("fct_payments", 0, False, None))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _published_basis(spark: SparkSession, publish_root: str) -> DataFrame:
    """Loan keys for the payment fact's known-loan flag: the published loan fact, else none."""
    fct = publish.read_published(spark, publish_root, "fct_loans")
    if fct is not None:
        return fct.select("loan_id")
    return spark.createDataFrame([], "loan_id string")
