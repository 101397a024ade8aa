"""Early signs of trouble in a loan's payments: the gap to its installments, and changes of channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.plans import payments as P
from loanbook.plans.staging import LOANS_SQL


def collections_gap(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Per loan and due month, what was due so far less what was paid so far, ranked within month and status.

    Payments are reduced to loan-months before they meet the schedule, so a loan's window holds one row a
    month. A payment outside the loan's due months still counts towards what was paid.
    """
    due = P.due_months(loans.where(F.col("installment_amount").isNotNull()), cap_on_charge_off=True)
    paid = P.loan_month_totals(payments).select("loan_id", F.col("payment_month").alias("month"), "total_paid")
    months = due.select("loan_id", F.col("due_month").alias("month"), F.lit(1).alias("is_due")).join(
        paid, ["loan_id", "month"], "full"
    )
    so_far = Window.partitionBy("loan_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    amount = F.coalesce("total_paid", F.lit(0)).cast("decimal(22,2)")
    running = months.select(
        "loan_id", "month", "is_due", amount.alias("paid"),
        F.sum("is_due").over(so_far).alias("installments"),
        F.sum(amount).over(so_far).cast("decimal(22,2)").alias("cumulative_paid"),
    ).where("is_due = 1")
    cumulative_due = (F.col("installment_amount") * F.col("installments")).cast("decimal(22,2)")
    gaps = running.join(loans.select("loan_id", "loan_status", "installment_amount"), "loan_id").select(
        "loan_id", "month", "loan_status", "installment_amount", "paid",
        cumulative_due.alias("cumulative_due"), "cumulative_paid",
        (cumulative_due - F.col("cumulative_paid")).cast("decimal(23,2)").alias("gap"),
    )
    return _rank_gaps(gaps)


def _rank_gaps(gaps: DataFrame, band: int = 100) -> DataFrame:
    """Add ``arrears_rank``: 1 plus the rows of the same month and status with a greater gap.

    Most loans of a month share one status, so one window per month and status would gather them in one
    task. Equal gaps are counted first, then ranked within bands of ``band`` currency units, which hold at
    most 100 * ``band`` different amounts in cents; the bands above add their totals.
    """
    # NULL statuses form their own group, told apart from an empty status by the flag.
    keyed = gaps.select(
        "*", F.coalesce("loan_status", F.lit("")).alias("_status"), F.col("loan_status").isNull().alias("_none"),
        F.floor(F.col("gap") / band).cast("bigint").alias("_band"),
    )
    group = ["month", "_status", "_none"]
    per_gap = keyed.groupBy(*group, "_band", "gap").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy(*group).orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = per_gap.groupBy(*group, "_band").agg(F.sum("n").alias("n")).select(
        *group, "_band", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above_band")
    )
    within = Window.partitionBy(*group, "_band").orderBy(F.desc("gap")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_gap.withColumn("above_gap", F.coalesce(F.sum("n").over(within), F.lit(0))).join(
        bands, [*group, "_band"]
    ).select(*group, "gap", (F.col("above_band") + F.col("above_gap") + 1).cast("bigint").alias("arrears_rank"))
    return keyed.join(ranks, [*group, "gap"]).select(*gaps.columns, "arrears_rank")


def payment_channel_shift(payments: DataFrame) -> DataFrame:
    """Loan-months whose last payment came through another channel than the loan's previous month with one."""
    columns = ("payment_id", "loan_id", "paid_at", "received_at", "channel")
    named = P.with_month(P.unique_payments(payments, columns)).select(
        "loan_id", "payment_month", "paid_at", "payment_id", P.normalize_channel(F.col("channel")).alias("channel")
    ).where("loan_id IS NOT NULL AND channel <> 'UNKNOWN'")
    per_month = named.groupBy("loan_id", "payment_month").agg(
        F.max_by("channel", F.struct("paid_at", "payment_id")).alias("to_channel")
    )
    by_month = Window.partitionBy("loan_id").orderBy("payment_month")
    return per_month.select(
        "loan_id", "payment_month",
        F.lag("payment_month").over(by_month).alias("previous_month"),
        F.lag("to_channel").over(by_month).alias("from_channel"),
        "to_channel",
    ).where("from_channel <> to_channel")


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

COLLECTIONS_GAP_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), due AS (" + P.DUE_MONTHS_SQL.format(
        closed="coalesce(ends_with(loan_status, 'Fully Paid') OR ends_with(loan_status, 'Charged Off'), false)")
    + f"), paid AS ({P.LOAN_MONTH_TOTALS_SQL}), g AS (SELECT d.loan_id, d.due_month AS month, l.loan_status, "
    "d.installment_amount, CAST(coalesce((SELECT sum(total_paid) FROM paid p WHERE p.loan_id = d.loan_id "
    "AND p.payment_month = d.due_month), 0) AS DECIMAL(22,2)) AS paid, "
    "CAST(d.installment_amount * row_number() OVER (PARTITION BY d.loan_id ORDER BY d.due_month) AS DECIMAL(22,2)) "
    "AS cumulative_due, CAST(coalesce((SELECT sum(total_paid) FROM paid p WHERE p.loan_id = d.loan_id "
    "AND p.payment_month <= d.due_month), 0) AS DECIMAL(22,2)) AS cumulative_paid "
    "FROM due d JOIN loans l ON l.loan_id = d.loan_id WHERE d.installment_amount IS NOT NULL) "
    "SELECT *, CAST(cumulative_due - cumulative_paid AS DECIMAL(23,2)) AS gap, rank() OVER "
    "(PARTITION BY month, loan_status ORDER BY cumulative_due - cumulative_paid DESC) AS arrears_rank FROM g"
)

PAYMENT_CHANNEL_SHIFT_SQL = (
    f"WITH p AS (SELECT *, {P.CHANNEL_SQL} AS named FROM ({P.UNIQUE_PAYMENTS_SQL}) WHERE loan_id IS NOT NULL), "
    "m AS (SELECT * FROM p WHERE named <> 'UNKNOWN' QUALIFY row_number() OVER "
    "(PARTITION BY loan_id, payment_month ORDER BY paid_at DESC, payment_id DESC) = 1), "
    "s AS (SELECT loan_id, payment_month, lag(payment_month) OVER w AS previous_month, lag(named) OVER w AS "
    "from_channel, named AS to_channel FROM m WINDOW w AS (PARTITION BY loan_id ORDER BY payment_month)) "
    "SELECT * FROM s WHERE from_channel <> to_channel"
)
