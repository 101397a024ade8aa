"""How loans end: money lost on charged-off loans, and when loans leave the book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import cleaning as C
from loanbook.plans.payments import CHARGED_OFF, FULLY_PAID
from loanbook.plans.staging import LOANS_SQL, latest_staged, stg_loans
from loanbook.schemas import FILE_MONTH

RECOVERY_COLUMNS = ("total_rec_prncp", "recoveries", "collection_recovery_fee")


def net_charge_off_losses(raw: DataFrame) -> DataFrame:
    """Per issue year and grade: principal never repaid on charged-off loans, less what collections recovered."""
    extra = [C.to_decimal(C.null_tokens(F.col(c)), 14, 2).alias(c) for c in RECOVERY_COLUMNS]
    loans = latest_staged(
        stg_loans(raw, keep_source=True, extra=extra),
        ("issued_at", "grade", "funded_amount", "loan_status", *RECOVERY_COLUMNS),
    )
    off = F.coalesce(F.col("loan_status").endswith(CHARGED_OFF), F.lit(False))

    def amount(name: str):
        return F.coalesce(name, F.lit(0).cast("decimal(14,2)"))

    def lost(value):
        return F.coalesce(F.sum(F.when(off, value)), F.lit(0)).cast("decimal(24,2)")

    totals = loans.where("issued_at IS NOT NULL").groupBy(F.year("issued_at").alias("issue_year"), "grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(amount("funded_amount")).cast("decimal(24,2)").alias("funded_total"),
        F.count_if(off).alias("charged_off_loans"),
        lost(amount("funded_amount") - amount("total_rec_prncp")).alias("principal_lost"),
        lost(amount("recoveries") - amount("collection_recovery_fee")).alias("recovered"),
    )
    net = (F.col("principal_lost") - F.col("recovered")).cast("decimal(24,2)")
    rate = F.when(F.col("funded_total") != 0, net.cast("double") / F.col("funded_total").cast("double"))
    return totals.select("*", net.alias("net_loss"), rate.alias("loss_rate"))


def loan_exit_curves(loans: DataFrame) -> DataFrame:
    """Survival, charge-off and payoff shares per grade and month on book; open loans count while observed.

    Loans are reduced to one row per grade and age first, so the windows run over a few hundred rows a grade.
    """
    off, paid = (F.coalesce(F.col("loan_status").endswith(s), F.lit(False)) for s in (CHARGED_OFF, FULLY_PAID))
    last = F.when(off | paid, F.col("last_payment_at")).otherwise(F.lit(FILE_MONTH).cast("date"))
    ages = loans.select(
        "grade", F.months_between(F.trunc(last, "month"), F.trunc("issued_at", "month")).cast("int").alias("age"),
        off.alias("off"), paid.alias("paid"),
    ).where("age >= 0").groupBy("grade", "age").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if("off").alias("charged_off"), F.count_if("paid").alias("paid_off")
    )
    grid = ages.groupBy("grade").agg(F.max("age").alias("oldest")).select(
        "grade", F.explode(F.sequence(F.lit(0), "oldest")).alias("months_on_book")
    )
    same = grid["grade"].eqNullSafe(ages["grade"]) & (grid["months_on_book"] == ages["age"])
    months = grid.join(ages, same, "left").select(
        grid["grade"], "months_on_book",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("loans", "charged_off", "paid_off")],
    )
    by_month = Window.partitionBy("grade").orderBy("months_on_book")
    at_risk = months.withColumn("at_risk", F.sum("loans").over(by_month.rowsBetween(0, Window.unboundedFollowing)))
    stay = 1 - (F.col("charged_off") + F.col("paid_off")) / F.col("at_risk")
    before = F.coalesce(F.product(stay).over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    entering = at_risk.withColumn("entering", before)
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)

    def share(column: str):
        return F.sum(F.col("entering") * F.col(column) / F.col("at_risk")).over(so_far).alias(f"{column}_share")

    return entering.select(
        "grade", "months_on_book", "at_risk", "charged_off", "paid_off",
        (F.col("entering") * stay).alias("survival"), share("charged_off"), share("paid_off"),
    )


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

LOAN_EXIT_CURVES_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), a AS (SELECT grade, coalesce(ends_with(loan_status, 'Charged Off'), false) AS o, "
    "coalesce(ends_with(loan_status, 'Fully Paid'), false) AS p, date_diff('month', issued_at, "
    "CASE WHEN o OR p THEN last_payment_at ELSE DATE '2019-03-01' END) AS age FROM loans), "
    "m AS (SELECT grade, unnest(range(max(age) + 1)) AS m FROM a WHERE age >= 0 GROUP BY grade), "
    "r AS (SELECT m.grade, m.m, count(*) AS at_risk, count_if(o AND age = m.m) AS co, count_if(p AND age = m.m) AS po "
    "FROM m JOIN a ON a.grade IS NOT DISTINCT FROM m.grade AND a.age >= m.m GROUP BY 1, 2), "
    "s AS (SELECT *, coalesce(product(1 - (co + po) / at_risk) OVER (PARTITION BY grade ORDER BY m "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) AS s0 FROM r) "
    "SELECT grade, CAST(m AS INTEGER) AS months_on_book, at_risk, co AS charged_off, po AS paid_off, "
    "s0 * (1 - (co + po) / at_risk) AS survival, sum(s0 * co / at_risk) OVER w AS charged_off_share, "
    "sum(s0 * po / at_risk) OVER w AS paid_off_share FROM s WINDOW w AS (PARTITION BY grade ORDER BY m)"
)
