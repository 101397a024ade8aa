"""Applying each loan's payments to its installments, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import dates as D
from loanbook.plans import payments as P
from loanbook.plans.staging import LOANS_SQL


def lasting_totals(payments: DataFrame) -> DataFrame:
    """``(loan_id, hour, total, lasting)``: what a loan had paid by the end of an hour, and what of it lasted.

    The lasting total is the smallest running total from the hour's last payment on; a later reversal lowers it. A
    loan may have very many payments, so running totals are taken within each of its hours first, and only one row an
    hour goes into the loan's own window.
    """
    paid = P.unique_payments(payments, ("payment_id", "loan_id", "paid_at", "received_at", "amount"))
    hour = F.timestamp_seconds(F.floor(F.unix_micros("paid_at") / 3_600_000_000) * 3600)
    paid = paid.where("loan_id IS NOT NULL AND amount IS NOT NULL").select(
        "loan_id", hour.alias("hour"), "paid_at", "payment_id", F.col("amount").cast("decimal(22,2)").alias("amount")
    )
    in_hour = Window.partitionBy("loan_id", "hour").orderBy("paid_at", "payment_id")
    hours = paid.withColumn("so_far", F.sum("amount").over(in_hour.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "loan_id", "hour"
    ).agg(F.sum("amount").alias("amount"), F.min("so_far").alias("lowest"))
    by_hour = Window.partitionBy("loan_id").orderBy("hour")
    total = F.sum("amount").over(by_hour.rowsBetween(Window.unboundedPreceding, 0))
    totals = hours.withColumn("total", total).withColumn("low", F.col("total") - F.col("amount") + F.col("lowest"))
    # Counted from the last hour back, each row adds to a running minimum; a frame reaching forward is read anew per row.
    latest_first = Window.partitionBy("loan_id").orderBy(F.desc("hour"))
    later = F.min("low").over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    return totals.select("loan_id", "hour", "total", F.least("total", later).alias("lasting"))


def covered_installments(totals: DataFrame, loans: DataFrame) -> DataFrame:
    """Per loan, its final total and ``dates``: when each covered installment was covered for good, in their order.

    Lasting totals never fall, so each hour covers the installments right after those covered before it. An hour that
    covers none is left out, so a loan has no more steps than installments.
    """
    by_hour = Window.partitionBy("loan_id").orderBy("hour")
    before = F.coalesce(F.lag("lasting").over(by_hour), F.lit(0))
    known = totals.withColumn("before", before).join(loans.select("loan_id", "installment_amount", "installments"), "loan_id")

    def covered(total: str):
        return F.greatest(F.expr(f"CAST({total} * 100 AS BIGINT) DIV CAST(installment_amount * 100 AS BIGINT)"), F.lit(0))

    up_to = F.least(covered("lasting"), F.col("installments"))
    newly = (up_to - covered("before")).cast("int")
    step = F.when(newly > 0, F.struct("hour", D.utc_date(F.col("hour")).alias("paid_on"), newly.alias("newly")))
    steps = known.groupBy("loan_id").agg(
        F.max_by("total", "hour").alias("total"), F.sort_array(F.collect_list(step)).alias("steps")
    )
    dates = F.flatten(F.transform("steps", lambda s: F.array_repeat(s.paid_on, s.newly)))
    return steps.select("loan_id", "total", dates.alias("dates"))


def apply_payments_to_installments(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per installment: when it was covered for good, how late that was, and what of it is still unpaid.

    An installment is covered by the earliest payment from which on the running total never falls below all
    installments up to it. Loans without a positive installment have none, and payments outside the due months count.
    """
    due = P.due_months(loans.where("installment_amount > 0"), cap_on_charge_off=True)
    schedules = due.groupBy("loan_id", "installment_amount").agg(
        F.sort_array(F.collect_list("due_month")).alias("months"), F.count(F.lit(1)).alias("installments")
    )
    steps = covered_installments(lasting_totals(payments), schedules)
    rows = schedules.join(steps, "loan_id", "left").select(
        "loan_id", "installment_amount", "dates", F.coalesce("total", F.lit(0)).alias("total"),
        F.posexplode("months").alias("earlier", "due_month"),
    )
    number = F.col("earlier") + 1
    covered_on = F.get("dates", F.col("earlier"))
    open_amount = (number * F.col("installment_amount") - F.col("total")).cast("decimal(25,2)")
    return rows.select(
        "loan_id", number.alias("installment_no"), "due_month", covered_on.alias("covered_on"),
        F.months_between(F.trunc(covered_on, "month"), "due_month").cast("int").alias("months_late"),
        F.least(F.greatest(open_amount, F.lit(0)), "installment_amount").cast("decimal(10,2)").alias("unpaid_amount"),
    )


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

APPLIED_PAYMENTS_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), due AS (" + P.DUE_MONTHS_SQL.format(
        closed="coalesce(ends_with(loan_status, 'Fully Paid') OR ends_with(loan_status, 'Charged Off'), false)")
    + f"), t AS (SELECT *, sum(amount) OVER (PARTITION BY loan_id ORDER BY paid_at, payment_id) AS total "
    f"FROM ({P.UNIQUE_PAYMENTS_SQL}) WHERE amount IS NOT NULL), "
    "s AS (SELECT *, min(total) OVER (PARTITION BY loan_id ORDER BY paid_at, payment_id "
    "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS lasting FROM t), "
    "k AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY due_month) AS k FROM due WHERE installment_amount > 0), "
    "f AS (SELECT loan_id, sum(amount) AS paid FROM t GROUP BY 1), "
    "c AS (SELECT k.loan_id, k.k, min(s.paid_day) AS covered_on FROM k JOIN s ON s.loan_id = k.loan_id "
    "AND s.lasting >= k.k * k.installment_amount GROUP BY 1, 2) "
    "SELECT k.loan_id, CAST(k.k AS INTEGER), k.due_month, c.covered_on, "
    "CAST(date_diff('month', k.due_month, c.covered_on) AS INTEGER), CAST(least(greatest("
    "k.k * k.installment_amount - coalesce(f.paid, 0), 0), k.installment_amount) AS DECIMAL(10,2)) "
    "FROM k LEFT JOIN c ON c.loan_id = k.loan_id AND c.k = k.k LEFT JOIN f ON f.loan_id = k.loan_id"
)
