"""The mart behind the monitoring dashboard: every open loan's payment signals, arrears and servicing status."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import dates as D
from loanbook.plans import arrears
from loanbook.plans import payments as P

#: Signal counts of the mart.
SIGNALS = ("missed_months", "shortfall_months", "multi_payment_months", "autopay_bursts", "channel_shifts")


def stored_by_loan(df: DataFrame, path: str, buckets: int) -> DataFrame:
    """Store rows in ``buckets`` by loan, so that tables stored alike join without another shuffle."""
    name = f"by_loan_{uuid.uuid4().hex}"
    df.repartition(buckets, "loan_id").write.bucketBy(buckets, "loan_id").sortBy("loan_id").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def loan_signals(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Per loan, how many months or bursts each signal has, and the latest month among them.

    ``payments`` feeds five signals, so pass it as a stored table.
    """
    found = {
        "missed_months": P.missed_payment_months(payments, loans).select("loan_id", F.col("due_month").alias("month")),
        "shortfall_months": P.payment_shortfall(payments, loans).select("loan_id", F.col("payment_month").alias("month")),
        "multi_payment_months": P.multi_payment_months(payments).select("loan_id", F.col("payment_month").alias("month")),
        "autopay_bursts": P.autopay_loop_bursts(payments).select("loan_id", D.utc_month(F.col("burst_start")).alias("month")),
        "channel_shifts": arrears.payment_channel_shift(payments).select("loan_id", F.col("payment_month").alias("month")),
    }
    every = None
    for name, months in found.items():
        months = months.withColumn("signal", F.lit(name))
        every = months if every is None else every.unionByName(months)
    return every.groupBy("loan_id").agg(
        *[F.count_if(F.col("signal") == name).alias(name) for name in SIGNALS], F.max("month").alias("last_signal_month")
    )


def latest_arrears(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """``(loan_id, arrears)``: the gap between installments due and amounts paid in the loan's latest month."""
    gaps = arrears.collections_gap(payments, loans)
    return gaps.groupBy("loan_id").agg(F.max_by("gap", "month").alias("arrears"))


def monitoring_mart(merged: DataFrame, signals: DataFrame, gaps: DataFrame) -> DataFrame:
    """One row per open loan of ``merged`` (the loans with their latest servicing state); signals it lacks count 0."""
    status = F.col("loan_status")
    still_open = merged.where(status.isNotNull() & ~status.endswith(P.FULLY_PAID) & ~status.endswith(P.CHARGED_OFF))
    return still_open.join(signals, "loan_id", "left").join(gaps, "loan_id", "left").select(
        "loan_id", "grade", "loan_status", "outstanding_principal", "version_at",
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in SIGNALS], "last_signal_month", "arrears",
    )
