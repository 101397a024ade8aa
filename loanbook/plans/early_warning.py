"""Early warning of charge-offs: open loans scored by their payment behaviour up to the file date.

Later servicing extracts only say which loans were charged off afterwards. Loans are dealt into folds by a hash of their
id, and each fold is scored by a model that learned from the other folds, so no model ever scores a loan that it saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.plans import payments as P
from loanbook.schemas import FILE_CUTOFF_UTC, FILE_MONTH

FOLDS = 3
#: Months back from the file month over which payments are compared with the installments due.
WINDOWS = (1, 2, 3, 6, 12)
LOAN_FEATURES = ("interest_rate_pct", "fico_at_origination", "fico_at_last_pull", "debt_to_income_pct", "months_on_book", "owed_share")
PAYMENT_FEATURES = ("months_since_payment", "months_paid_share", "paid_share", *(f"paid_share_{n}" for n in WINDOWS), *(f"months_paid_{n}" for n in WINDOWS))


def behaviour(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per open loan with what its payments and staged fields told at the file date.

    Payments count only if they were both made and received by then.
    """
    cutoff, month = F.lit(FILE_CUTOFF_UTC).cast("timestamp"), F.lit(FILE_MONTH).cast("date")
    known = payments.where((F.col("paid_at") < cutoff) & (F.col("received_at") < cutoff))
    paid = P.loan_month_totals(known).where("total_paid > 0").withColumn("age", F.months_between(month, "payment_month"))
    signals = paid.groupBy("loan_id").agg(
        F.min("age").alias("last_age"), F.count(F.lit(1)).alias("months_paid"), F.sum("total_paid").alias("total"),
        *[F.sum(F.when(F.col("age") < n, F.col("total_paid"))).alias(f"total_{n}") for n in WINDOWS],
        *[F.count_if(F.col("age") < n).alias(f"count_{n}") for n in WINDOWS],
    )
    status = F.col("loan_status")
    still_open = loans.where(status.isNotNull() & ~status.endswith(P.FULLY_PAID) & ~status.endswith(P.CHARGED_OFF))
    due = F.greatest(F.months_between(month, F.trunc("issued_at", "month")), F.lit(1.0))
    # A share of 0 months or nothing paid is a fact; only a missing installment or issue date leaves a share unknown.
    share = lambda amount, months: (F.coalesce(amount, F.lit(0)) / F.nullif(F.col("installment_amount"), F.lit(0)) / months).cast("double")
    name = lambda c: F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit("(missing)")).alias(c)
    return still_open.join(signals, "loan_id", "left").select(
        "loan_id", name("loan_status"), name("grade"),
        *[F.col(c).cast("double").alias(c) for c in LOAN_FEATURES[:4]],
        due.alias("months_on_book"), (F.col("outstanding_principal") / F.nullif(F.col("funded_amount"), F.lit(0))).cast("double").alias("owed_share"),
        F.least(F.coalesce("last_age", due), F.lit(24.0)).alias("months_since_payment"),
        (F.coalesce("months_paid", F.lit(0)) / due).alias("months_paid_share"),
        F.least(share(F.col("total"), due), F.lit(3.0)).alias("paid_share"),
        *[F.least(share(F.col(f"total_{n}"), F.least(due, F.lit(n))), F.lit(3.0)).alias(f"paid_share_{n}") for n in WINDOWS],
        *[(F.coalesce(f"count_{n}", F.lit(0)) / F.least(due, F.lit(n))).alias(f"months_paid_{n}") for n in WINDOWS],
    )


def later_outcomes(snapshots: DataFrame) -> DataFrame:
    """``(loan_id, label)``: 1 when any servicing extract calls the loan charged off, else 0."""
    off = F.coalesce(F.trim("loan_status").endswith(P.CHARGED_OFF), F.lit(False))
    return snapshots.where("loan_id IS NOT NULL").groupBy("loan_id").agg(F.max(off.cast("int")).alias("label"))


def warning_pipeline(numbers: list[str]) -> Pipeline:
    names = ["loan_status", "grade"]
    return Pipeline(stages=[
        Imputer(inputCols=numbers, outputCols=[f"{c}_filled" for c in numbers]),
        VectorAssembler(inputCols=[f"{c}_filled" for c in numbers], outputCol="raw_numbers"),
        StandardScaler(inputCol="raw_numbers", outputCol="numbers", withMean=True),
        StringIndexer(inputCols=names, outputCols=[f"{c}_index" for c in names], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in names], outputCols=[f"{c}_flags" for c in names], handleInvalid="keep"),
        VectorAssembler(inputCols=["numbers", *(f"{c}_flags" for c in names)], outputCol="features"),
        LogisticRegression(labelCol="label", maxIter=50, regParam=0.01),
    ])


def cross_fitted_scores(loans: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``(loan_id, label, charge_off_score)``; read ``loans`` from storage, as each fold scans it.

    Where the other folds hold no loan of one label, the share of label 1 among them is the score, and 0.5 without any.
    """
    fold = F.pmod(F.xxhash64("loan_id"), F.lit(folds))
    counts = {(r.fold, r.label): r["count"] for r in loans.where("label IS NOT NULL").groupBy(fold.alias("fold"), "label").count().collect()}
    scored = None
    for k in range(folds):
        seen = [sum(n for (f, y), n in counts.items() if f != k and y == label) for label in (0, 1)]
        own = loans.where(fold == k)
        if all(seen):
            others = loans.where((fold != k) & F.col("label").isNotNull())
            filled = others.agg(*[F.count(c).alias(c) for c in (*LOAN_FEATURES, *PAYMENT_FEATURES)]).first().asDict()
            model = warning_pipeline([c for c, n in filled.items() if n]).fit(others)
            part = model.transform(own).withColumn("charge_off_score", vector_to_array("probability")[1])
        else:
            part = own.withColumn("charge_off_score", F.lit(seen[1] / sum(seen) if sum(seen) else 0.5))
        part = part.select("loan_id", "label", "charge_off_score")
        scored = part if scored is None else scored.unionByName(part)
    return scored
