"""The loan book's declared data tests, publishing behind them, and the table-level quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import checks, publish
from loanbook.functions import cleaning as C
from loanbook.plans.marts import DIMENSIONS
from loanbook.plans.staging import STG_LOANS_SQL, raw_id
from loanbook.plans.calendar import DIM_DATE_SQL
from loanbook.schemas import DECLARED_TESTS, RAW_LOAN_COLUMNS, SOURCE_FILE


def run_data_tests(models: dict[str, DataFrame]) -> DataFrame:
    """The 17 declared tests on stg_loans and dim_date: one row per test with failures and passed."""
    return checks.run_declared_tests(models, DECLARED_TESTS)


def publish_if_valid(spark: SparkSession, candidates: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each model as a candidate version, test the stored candidates, publish the passing models at once.

    A failing candidate stays in its own version folder and is never logged, so readers keep the
    previous published version. Returns one row per model: failed_checks and published.
    """
    results, passing = [], {}
    for model, df in candidates.items():
        path, stored = publish.write_candidate(df, root, model)
        report = checks.run_declared_tests({model: stored}, DECLARED_TESTS)
        failed = report.agg(F.count_if(~F.col("passed")).alias("failed")).first()["failed"]
        if failed == 0:
            passing[model] = path
        results.append((model, int(failed), failed == 0))
    publish.publish(spark, root, passing)
    return spark.createDataFrame(results, "model string, failed_checks int, published boolean")


DATE_KEYS = ("issued_date_key", "last_payment_date_key", "last_credit_pull_date_key")
FACT_TOTALS = ("loan_amount", "funded_amount", "total_paid_to_date", "outstanding_principal")


def check_star_schema(loans: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Check the stored star schema against the loans it was built from: keys, row count and totals.

    A key passes when it names exactly one row of its dimension. Fact rows are counted per key before the
    join, so a status that most loans share moves as one row.
    """
    fact = tables["fct_loans"]
    references = [(key, tables[name], key) for name, (key, _) in DIMENSIONS.items()]
    references += [(key, tables["dim_date"], "date_key") for key in DATE_KEYS]
    parts = []
    for column, dimension, key in references:
        used = fact.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        once = dimension.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("copies")).where("copies = 1")
        parts.append(used.join(once, "k", "left").agg(
            F.sum("n").alias("expected"), F.sum(F.when(F.col("copies") == 1, F.col("n"))).alias("found")
        ).select(F.lit(column).alias("check_name"), "expected", "found"))
    measures = [F.count(F.lit(1)).alias("row_count"), *[F.sum(c).alias(c) for c in FACT_TOTALS]]
    stacked = ", ".join(f"'{c}', CAST({c} AS DECIMAL(26,2))" for c in ("row_count", *FACT_TOTALS))
    expected, found = (
        df.agg(*measures).selectExpr(f"stack({1 + len(FACT_TOTALS)}, {stacked}) AS (check_name, {name})")
        for df, name in ((loans, "expected"), (fact, "found"))
    )
    parts.append(expected.join(found, "check_name"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    value = {c: F.coalesce(c, F.lit(0)).cast("decimal(26,2)") for c in ("expected", "found")}
    return report.select(
        "check_name", *[v.alias(c) for c, v in value.items()], (value["expected"] == value["found"]).alias("passed")
    )


def raw_column_fill(raw: DataFrame) -> DataFrame:
    """How full each raw loan column is in every delivered file; missing-value tokens count as missing.

    One aggregate holds a counter per column and file, so a task ships one row per file it has seen.
    """
    missing = [F.count_if(C.null_tokens(F.col(c)).isNull()).alias(c) for c in RAW_LOAN_COLUMNS]
    per_file = raw.where(C.is_numeric(raw_id())).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("_records"), *missing)
    stacked = ", ".join(f"'{c}', `{c}`" for c in RAW_LOAN_COLUMNS)
    return per_file.selectExpr(
        SOURCE_FILE, "_records AS records", f"stack({len(RAW_LOAN_COLUMNS)}, {stacked}) AS (column_name, missing)"
    ).select(
        SOURCE_FILE, "column_name", "records", "missing",
        ((F.col("records") - F.col("missing")) / F.col("records")).alias("fill_rate"),
    )


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

RUN_DATA_TESTS_SQL = f"""
WITH stg AS ({STG_LOANS_SQL}), dd AS ({DIM_DATE_SQL})
SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM (VALUES
 ('stg_loans','loan_id','unique', (SELECT count(*) FROM (SELECT loan_id FROM stg WHERE loan_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
 ('stg_loans','loan_id','not_null', (SELECT count(*) FROM stg WHERE loan_id IS NULL)),
 ('stg_loans','loan_amount','not_null', (SELECT count(*) FROM stg WHERE loan_amount IS NULL)),
 ('stg_loans','term_months','not_null', (SELECT count(*) FROM stg WHERE term_months IS NULL)),
 ('stg_loans','term_months','accepted_values', (SELECT count(DISTINCT term_months) FROM stg WHERE term_months NOT IN (36, 60))),
 ('stg_loans','issued_at','not_null', (SELECT count(*) FROM stg WHERE issued_at IS NULL)),
 ('stg_loans','grade','not_null', (SELECT count(*) FROM stg WHERE grade IS NULL)),
 ('stg_loans','grade','accepted_values', (SELECT count(DISTINCT grade) FROM stg WHERE grade NOT IN ('A','B','C','D','E','F','G'))),
 ('dim_date','date_key','unique', (SELECT count(*) FROM (SELECT date_key FROM dd GROUP BY 1 HAVING count(*) > 1))),
 ('dim_date','date_key','not_null', (SELECT count(*) FROM dd WHERE date_key IS NULL)),
 ('dim_date','calendar_date','unique', (SELECT count(*) FROM (SELECT calendar_date FROM dd GROUP BY 1 HAVING count(*) > 1))),
 ('dim_date','calendar_date','not_null', (SELECT count(*) FROM dd WHERE calendar_date IS NULL)),
 ('dim_date','calendar_year','not_null', (SELECT count(*) FROM dd WHERE calendar_year IS NULL)),
 ('dim_date','calendar_quarter','not_null', (SELECT count(*) FROM dd WHERE calendar_quarter IS NULL)),
 ('dim_date','calendar_quarter','accepted_values', (SELECT count(DISTINCT calendar_quarter) FROM dd WHERE calendar_quarter NOT IN (1,2,3,4))),
 ('dim_date','month_number','not_null', (SELECT count(*) FROM dd WHERE month_number IS NULL)),
 ('dim_date','month_number','accepted_values', (SELECT count(DISTINCT month_number) FROM dd WHERE month_number NOT BETWEEN 1 AND 12))
) t(model, column_name, check_name, failures)
"""
