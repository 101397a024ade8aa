"""The loan star schema and the portfolio reports built on the one-row-per-loan basis.

Dimensions are ``distinct`` projections of the loan basis with a hash surrogate key, so the fact can
compute the same keys from its own columns and needs no join to resolve them. Reports aggregate the
loan basis with partial aggregation; none of them joins a data-sized table to another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import dates as D
from loanbook.plans.payments import CHARGED_OFF, FULLY_PAID
from loanbook.plans.staging import LOANS_SQL

# Dimension name -> (key column, natural columns), in the order the star schema writes them.
DIMENSIONS: dict[str, tuple[str, tuple[str, ...]]] = {
    "dim_grade": ("grade_key", ("grade", "sub_grade")),
    "dim_purpose": ("purpose_key", ("purpose",)),
    "dim_state": ("state_key", ("state_code",)),
    "dim_loan_status": ("status_key", ("loan_status",)),
    "dim_borrower": (
        "borrower_key",
        ("employment_length_years", "annual_income", "debt_to_income_pct", "fico_at_origination"),
    ),
}

FACT_MEASURES = (
    "loan_amount", "funded_amount", "installment_amount", "interest_rate_pct", "term_months",
    "total_paid_to_date", "outstanding_principal", "last_payment_amount",
)
FACT_ATTRIBUTES = ("home_ownership", "verification_status", "application_type")


def surrogate_key(*cols: str) -> Column:
    """Deterministic key of the natural columns as text: SHA-256 of their JSON array.

    JSON keeps NULL (``null``) apart from the empty string (``""``) and escapes every separator, so
    distinct value tuples give distinct inputs; equal tuples always give equal keys.
    """
    return F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in cols])), 256)


def dimension(loans: DataFrame, name: str) -> DataFrame:
    """One row per distinct natural-key tuple of the loan basis (NULL is its own member), keyed."""
    key, natural = DIMENSIONS[name]
    return loans.select(*natural).distinct().select(surrogate_key(*natural).alias(key), *natural)


def fct_loans(loans: DataFrame) -> DataFrame:
    """One row per loan: dimension keys, yyyymmdd date keys and the loan measures."""
    keys = [surrogate_key(*natural).alias(key) for key, natural in DIMENSIONS.values()]
    return loans.select(
        "loan_id", *keys,
        D.date_key(F.col("issued_at")).alias("issued_date_key"),
        D.date_key(F.col("last_payment_at")).alias("last_payment_date_key"),
        D.date_key(F.col("last_credit_pull_at")).alias("last_credit_pull_date_key"),
        *FACT_MEASURES, *FACT_ATTRIBUTES,
    )


def portfolio_summary(loans: DataFrame) -> DataFrame:
    """Loan count and funded, paid and outstanding totals per issue year and grade."""
    return loans.groupBy(F.year("issued_at").alias("issue_year"), "grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amount").cast("decimal(24,2)").alias("funded_total"),
        F.sum("total_paid_to_date").cast("decimal(24,2)").alias("paid_total"),
        F.sum("outstanding_principal").cast("decimal(24,2)").alias("outstanding_total"),
    )


def fico_migration(loans: DataFrame, band_width: int = 20) -> DataFrame:
    """Loans and mean score change from origination FICO band to latest-pull band."""
    def band(c: str) -> Column:
        return (F.floor(F.col(c) / band_width) * band_width).cast("int")

    return (
        loans.where(F.col("fico_at_origination").isNotNull() & F.col("fico_at_last_pull").isNotNull())
        .groupBy(band("fico_at_origination").alias("origination_band"), band("fico_at_last_pull").alias("latest_band"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.avg((F.col("fico_at_last_pull") - F.col("fico_at_origination")).cast("double")).alias("mean_change"),
        )
    )


SMALL_BUSINESS = "small_business"


def small_business_slice(loans: DataFrame) -> DataFrame:
    """Loans whose purpose is exactly 'small_business'."""
    return loans.where(F.col("purpose") == SMALL_BUSINESS).select(
        "loan_id", "grade", "sub_grade", "loan_amount", "funded_amount", "interest_rate_pct", "issued_at",
        "loan_status",
    )


def _ends(c: str, suffix: str) -> Column:
    return F.coalesce(F.col(c).endswith(suffix), F.lit(False))


def small_business_portfolio(loans: DataFrame) -> DataFrame:
    """Per issue year: all loans, small-business loans, their share, funded total and charge-off rate."""
    sb = F.col("purpose") == SMALL_BUSINESS
    sb = F.coalesce(sb, F.lit(False))
    off = sb & _ends("loan_status", CHARGED_OFF)
    closed = sb & (_ends("loan_status", CHARGED_OFF) | _ends("loan_status", FULLY_PAID))
    agg = (
        loans.where(F.col("issued_at").isNotNull())
        .groupBy(F.year("issued_at").alias("issue_year"))
        .agg(
            F.count(F.lit(1)).alias("all_loans"),
            F.count_if(sb).alias("sb_loans"),
            F.sum(F.when(sb, F.col("funded_amount"))).alias("sb_funded"),
            F.count_if(off).alias("sb_charged_off"),
            F.count_if(closed).alias("sb_closed"),
        )
    )
    return agg.select(
        "issue_year", "all_loans", "sb_loans",
        (F.col("sb_loans") / F.col("all_loans")).alias("sb_share"),
        F.coalesce("sb_funded", F.lit(0)).cast("decimal(24,2)").alias("sb_funded"),
        "sb_charged_off", "sb_closed",
        F.when(F.col("sb_closed") > 0, F.col("sb_charged_off") / F.col("sb_closed")).alias("sb_charge_off_rate"),
    )


def issue_vintage_performance(loans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month from the first to the last issue month: loans, outcomes and funded total.

    Loans are aggregated to one row per issue month first; the calendar supplies the month list
    (months without loans included) and is small, so the final join never touches loan rows.
    """
    per_month = (
        loans.where(F.col("issued_at").isNotNull())
        .groupBy(F.trunc("issued_at", "month").alias("issue_month"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(_ends("loan_status", FULLY_PAID)).alias("fully_paid"),
            F.count_if(_ends("loan_status", CHARGED_OFF)).alias("charged_off"),
            F.sum("funded_amount").alias("funded_total"),
        )
    )
    bounds = per_month.agg(F.min("issue_month").alias("lo"), F.max("issue_month").alias("hi"))
    months = (
        calendar.where(F.col("day_of_month") == 1)
        .select(F.col("calendar_date").alias("issue_month"), "year_month")
        .join(F.broadcast(bounds), F.col("issue_month").between(F.col("lo"), F.col("hi")))
        .select("issue_month", "year_month")
    )
    closed = F.col("fully_paid") + F.col("charged_off")
    return months.join(per_month, "issue_month", "left").select(
        "issue_month", "year_month",
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("fully_paid", F.lit(0)).cast("bigint").alias("fully_paid"),
        F.coalesce("charged_off", F.lit(0)).cast("bigint").alias("charged_off"),
        F.when(closed > 0, F.col("charged_off") / closed).alias("charge_off_rate"),
        F.coalesce("funded_total", F.lit(0)).cast("decimal(24,2)").alias("funded_total"),
    )


def portfolio_rollup(loans: DataFrame) -> DataFrame:
    """Totals per (grade, sub_grade), per grade and overall, from one ``rollup`` aggregate.

    ``grouping_id`` tells a subtotal row from a group whose grade or sub_grade is itself NULL.
    """
    agg = loans.rollup("grade", "sub_grade").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amount").cast("decimal(22,2)").alias("funded_total"),
        F.sum("outstanding_principal").cast("decimal(24,2)").alias("outstanding_total"),
        F.avg(F.col("interest_rate_pct").cast("double")).alias("avg_interest_rate_pct"),
    )
    level = F.when(F.col("gid") == 0, "sub_grade").when(F.col("gid") == 1, "grade").otherwise("total")
    return agg.select(
        level.alias("level"), "grade", "sub_grade", "loans", "funded_total", "outstanding_total",
        "avg_interest_rate_pct",
    )


def top_states_by_funded(loans: DataFrame, n: int = 10) -> DataFrame:
    """Per issue year, the ``n`` states with the largest funded volume, ties at the cut kept.

    Loans are reduced to one row per (year, state) before ranking, so each window partition holds at
    most one row per state of a year.
    """
    per = (
        loans.where(F.col("issued_at").isNotNull() & F.col("state_code").isNotNull())
        .groupBy(F.year("issued_at").alias("issue_year"), "state_code")
        .agg(F.sum("funded_amount").alias("funded_total"), F.count(F.lit(1)).alias("loans"))
        .withColumn("funded_total", F.coalesce("funded_total", F.lit(0)).cast("decimal(22,2)"))
    )
    w = Window.partitionBy("issue_year").orderBy(F.col("funded_total").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= n)


def level_payment(principal: Column, rate_pct: Column, term: Column) -> Column:
    """Level monthly payment P*r/(1-(1+r)^-n), r = rate_pct/1200; P/n when the rate is zero (doubles)."""
    p = principal.cast("double")
    r = rate_pct.cast("double") / 1200.0
    n = term.cast("double")
    return F.when(r == 0, p / n).otherwise(p * r / (1 - F.pow(1 + r, -n)))


def _schedulable(loans: DataFrame) -> DataFrame:
    return loans.where(
        (F.col("funded_amount") > 0) & (F.col("term_months") > 0) & (F.col("interest_rate_pct") >= 0)
        & F.col("issued_at").isNotNull()
    )


def installment_consistency(loans: DataFrame, tolerance: str = "0.05") -> DataFrame:
    """Loans whose stated installment differs by more than ``tolerance`` from the implied level payment."""
    checked = loans.where(
        F.col("funded_amount").isNotNull() & F.col("interest_rate_pct").isNotNull()
        & F.col("term_months").isNotNull() & F.col("installment_amount").isNotNull()
        & (F.col("funded_amount") > 0) & (F.col("term_months") > 0) & (F.col("interest_rate_pct") >= 0)
    )
    expected = F.round(
        level_payment(F.col("funded_amount"), F.col("interest_rate_pct"), F.col("term_months")).cast("decimal(38,10)"), 2
    ).cast("decimal(12,2)")
    diff = (F.col("installment_amount") - F.col("expected_installment")).cast("decimal(13,2)")
    return (
        checked.select("loan_id", "installment_amount", expected.alias("expected_installment"))
        .select("loan_id", "installment_amount", "expected_installment", diff.alias("difference"))
        .where(F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(3,2)"))
    )


def amortization_schedule(loans: DataFrame) -> DataFrame:
    """Every period of every schedulable loan: level payment split into interest and principal.

    The balance after k payments has a closed form, B_k = P(1+r)^k - pay((1+r)^k - 1)/r, so each period
    is computed independently after ``explode``: no window, no state carried between rows.
    """
    base = _schedulable(loans).select(
        "loan_id", "issued_at", F.col("term_months").alias("n"),
        F.col("funded_amount").cast("double").alias("P"),
        (F.col("interest_rate_pct").cast("double") / 1200.0).alias("r"),
    ).withColumn("pay", level_payment(F.col("P"), F.col("r") * 1200.0, F.col("n")))
    per = base.select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("period"))

    def balance(k: Column) -> Column:
        g = F.pow(1 + F.col("r"), k)
        return F.when(F.col("r") == 0, F.col("P") - F.col("pay") * k).otherwise(
            F.col("P") * g - F.col("pay") * (g - 1) / F.col("r")
        )

    opening = F.when(F.col("period") == 1, F.col("P")).otherwise(balance(F.col("period") - 1))
    interest = opening * F.col("r")
    principal = F.col("pay") - interest
    return per.select(
        "loan_id", F.col("period").cast("int"), F.add_months("issued_at", F.col("period")).alias("due_month"),
        F.col("pay").alias("payment"), opening.alias("opening_balance"), interest.alias("interest"),
        principal.alias("principal"), (opening - principal).alias("closing_balance"),
    )


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), formatted with the one-row-per-loan CTE body as ``{loans}``.

PORTFOLIO_SUMMARY_SQL = (
    "WITH loans AS (" + LOANS_SQL + ") SELECT CAST(year(issued_at) AS INTEGER) AS issue_year, grade, count(*) AS loans, "
    "CAST(sum(funded_amount) AS DECIMAL(24,2)) AS funded_total, CAST(sum(total_paid_to_date) AS DECIMAL(24,2)) AS paid_total, "
    "CAST(sum(outstanding_principal) AS DECIMAL(24,2)) AS outstanding_total FROM loans GROUP BY 1, 2"
)

FICO_MIGRATION_SQL = (
    "WITH loans AS (" + LOANS_SQL + ") SELECT CAST(floor(fico_at_origination / 20) * 20 AS INTEGER) AS origination_band, "
    "CAST(floor(fico_at_last_pull / 20) * 20 AS INTEGER) AS latest_band, count(*) AS loans, "
    "avg(CAST(fico_at_last_pull - fico_at_origination AS DOUBLE)) AS mean_change FROM loans "
    "WHERE fico_at_origination IS NOT NULL AND fico_at_last_pull IS NOT NULL GROUP BY 1, 2"
)

SMALL_BUSINESS_SLICE_SQL = (
    "WITH loans AS (" + LOANS_SQL + ") SELECT loan_id, grade, sub_grade, loan_amount, funded_amount, interest_rate_pct, "
    "issued_at, loan_status FROM loans WHERE purpose = 'small_business'"
)

SMALL_BUSINESS_PORTFOLIO_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), x AS (SELECT CAST(year(issued_at) AS INTEGER) AS issue_year, "
    "coalesce(purpose = 'small_business', false) AS sb, funded_amount, "
    "coalesce(ends_with(loan_status, 'Charged Off'), false) AS co, "
    "coalesce(ends_with(loan_status, 'Fully Paid'), false) AS fp FROM loans WHERE issued_at IS NOT NULL) "
    "SELECT issue_year, count(*) AS all_loans, count(*) FILTER (WHERE sb) AS sb_loans, "
    "count(*) FILTER (WHERE sb) / count(*) AS sb_share, "
    "CAST(coalesce(sum(funded_amount) FILTER (WHERE sb), 0) AS DECIMAL(24,2)) AS sb_funded, "
    "count(*) FILTER (WHERE sb AND co) AS sb_charged_off, count(*) FILTER (WHERE sb AND (co OR fp)) AS sb_closed, "
    "CASE WHEN count(*) FILTER (WHERE sb AND (co OR fp)) > 0 THEN count(*) FILTER (WHERE sb AND co) / "
    "count(*) FILTER (WHERE sb AND (co OR fp)) END AS sb_charge_off_rate FROM x GROUP BY 1"
)

ISSUE_VINTAGE_PERFORMANCE_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), m AS (SELECT CAST(date_trunc('month', issued_at) AS DATE) AS issue_month, count(*) AS loans, "
    "count(*) FILTER (WHERE ends_with(loan_status, 'Fully Paid')) AS fp, "
    "count(*) FILTER (WHERE ends_with(loan_status, 'Charged Off')) AS co, sum(funded_amount) AS funded "
    "FROM loans WHERE issued_at IS NOT NULL GROUP BY 1), "
    "cal AS (SELECT CAST(d AS DATE) AS issue_month FROM range(TIMESTAMP '2007-01-01', TIMESTAMP '2028-01-01', INTERVAL 1 MONTH) t(d)) "
    "SELECT c.issue_month, strftime(c.issue_month, '%Y-%m') AS year_month, CAST(coalesce(m.loans, 0) AS BIGINT) AS loans, "
    "CAST(coalesce(m.fp, 0) AS BIGINT) AS fully_paid, CAST(coalesce(m.co, 0) AS BIGINT) AS charged_off, "
    "CASE WHEN coalesce(m.fp, 0) + coalesce(m.co, 0) > 0 THEN m.co / (m.fp + m.co) END AS charge_off_rate, "
    "CAST(coalesce(m.funded, 0) AS DECIMAL(24,2)) AS funded_total FROM cal c LEFT JOIN m ON c.issue_month = m.issue_month "
    "WHERE c.issue_month BETWEEN (SELECT min(issue_month) FROM m) AND (SELECT max(issue_month) FROM m)"
)

PORTFOLIO_ROLLUP_SQL = (
    "WITH loans AS (" + LOANS_SQL + ") SELECT CASE grouping(grade, sub_grade) WHEN 0 THEN 'sub_grade' WHEN 1 THEN 'grade' "
    "ELSE 'total' END AS level, grade, sub_grade, count(*) AS loans, CAST(sum(funded_amount) AS DECIMAL(22,2)) AS funded_total, "
    "CAST(sum(outstanding_principal) AS DECIMAL(24,2)) AS outstanding_total, "
    "avg(CAST(interest_rate_pct AS DOUBLE)) AS avg_interest_rate_pct FROM loans GROUP BY ROLLUP (grade, sub_grade)"
)

TOP_STATES_BY_FUNDED_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), s AS (SELECT CAST(year(issued_at) AS INTEGER) AS issue_year, state_code, "
    "CAST(coalesce(sum(funded_amount), 0) AS DECIMAL(22,2)) AS funded_total, count(*) AS loans FROM loans "
    "WHERE issued_at IS NOT NULL AND state_code IS NOT NULL GROUP BY 1, 2) SELECT * FROM (SELECT *, "
    "CAST(rank() OVER (PARTITION BY issue_year ORDER BY funded_total DESC) AS INTEGER) AS rank FROM s) WHERE rank <= 10"
)

INSTALLMENT_CONSISTENCY_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), c AS (SELECT loan_id, installment_amount, CAST(round(CAST(CASE WHEN interest_rate_pct = 0 "
    "THEN CAST(funded_amount AS DOUBLE) / term_months ELSE CAST(funded_amount AS DOUBLE) * (CAST(interest_rate_pct AS DOUBLE) / 1200) / "
    "(1 - pow(1 + CAST(interest_rate_pct AS DOUBLE) / 1200, -term_months)) END AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) AS expected_installment "
    "FROM loans WHERE funded_amount > 0 AND term_months > 0 AND interest_rate_pct >= 0 AND installment_amount IS NOT NULL) "
    "SELECT loan_id, installment_amount, expected_installment, "
    "CAST(installment_amount - expected_installment AS DECIMAL(13,2)) AS difference FROM c "
    "WHERE abs(installment_amount - expected_installment) > 0.05"
)

FCT_LOANS_COUNT_SQL = "WITH loans AS (" + LOANS_SQL + ") SELECT count(*) AS n FROM loans"
