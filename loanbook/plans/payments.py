"""Payment monitoring: the deduplicated payment stream, loan-month totals and the reports built on them.

Every report starts from :func:`unique_payments`, one row per ``payment_id`` keeping the earliest
arrival. That step shuffles on ``payment_id``, a key with no skew, so the hot autopay loan that carries a
large share of all events is spread evenly. Everything after it aggregates by loan and month with
partial (map-side) aggregation before any shuffle on the loan key, and joins the loan table only after
payments have been reduced to loan-month rows. The loan table is joined by key; Spark's adaptive
execution turns that join into a broadcast only when the loan side measures small at run time, and
splits skewed partitions otherwise. The calendar is broadcast explicitly: it is a fixed 7,670-row table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import dates as D
from loanbook.schemas import FILE_CUTOFF_UTC, FILE_MONTH
from loanbook.plans.staging import LOANS_SQL

PAYMENT_COLUMNS = ("payment_id", "loan_id", "paid_at", "received_at", "amount", "channel")

# A loan status ending in one of these marks a closed loan.
FULLY_PAID = "Fully Paid"
CHARGED_OFF = "Charged Off"


def unique_payments(payments: DataFrame, columns=PAYMENT_COLUMNS) -> DataFrame:
    """One row per payment_id: the earliest arrival (redeliveries and exact copies count once).

    Copies of a payment agree on everything but ``received_at``; the row kept is the ``min_by`` of
    the other columns on ``received_at``, computed with partial aggregation before the shuffle.
    """
    others = [c for c in columns if c not in ("payment_id", "received_at")]
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.col("received_at"))
    out = payments.groupBy("payment_id").agg(first.alias("p"), F.min("received_at").alias("received_at"))
    return out.select(*[F.col(f"p.{c}").alias(c) if c in others else F.col(c) for c in columns])


def with_month(df: DataFrame) -> DataFrame:
    """Add ``payment_month``: first day of the UTC calendar month of ``paid_at``."""
    return df.withColumn("payment_month", D.utc_month(F.col("paid_at")))


def loan_payments(payments: DataFrame) -> DataFrame:
    """Unique payments that name a loan, with their month."""
    # No consumer of loan-level payments reads the channel, so it is not carried (nor scanned).
    kept = ("payment_id", "loan_id", "paid_at", "received_at", "amount")
    return with_month(unique_payments(payments, kept).where(F.col("loan_id").isNotNull()))


def loan_month_totals(payments: DataFrame) -> DataFrame:
    """Per (loan_id, payment_month) with a payment: payments (count) and total_paid (NULLs skipped)."""
    return loan_payments(payments).groupBy("loan_id", "payment_month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(22,2)").alias("total_paid"),
    )


def _ends_with(c: Column, suffix: str) -> Column:
    return F.coalesce(c.endswith(suffix), F.lit(False))


# --- loan-month signals ------------------------------------------------------------------------------

def multi_payment_months(payments: DataFrame, min_count: int = 2) -> DataFrame:
    """Loan-months with ``min_count`` or more payments; unknown loans included."""
    return loan_month_totals(payments).where(F.col("payments") >= min_count)


def payment_shortfall(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Loan-months of known loans whose payments sum to strictly less than the installment."""
    totals = loan_month_totals(payments)
    return (
        totals.join(loans.select("loan_id", "installment_amount"), "loan_id", "inner")
        .where(F.col("total_paid") < F.col("installment_amount"))
        .select(
            "loan_id", "payment_month", "payments", "total_paid", "installment_amount",
            (F.col("installment_amount") - F.col("total_paid")).cast("decimal(23,2)").alias("shortfall"),
        )
    )


def flag_anomalies(totals: DataFrame, loans: DataFrame) -> DataFrame:
    """Attach loan context to loan-month totals and keep rows with a multi-payment or shortfall flag."""
    context = loans.select("loan_id", "installment_amount", "grade", "loan_status")
    short = F.coalesce(F.col("total_paid") < F.col("installment_amount"), F.lit(False))
    return (
        totals.join(context, "loan_id", "left")
        .select(
            "loan_id", "payment_month", "payments", "total_paid", "installment_amount", "grade", "loan_status",
            (F.col("payments") >= 2).alias("is_multi_payment"),
            short.alias("is_shortfall"),
        )
        .where(F.col("is_multi_payment") | F.col("is_shortfall"))
    )


def payment_anomaly_review(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Review queue: loan-months with either signal, loan context attached, no verdict."""
    return flag_anomalies(loan_month_totals(payments), loans)


# --- schedules ---------------------------------------------------------------------------------------

def due_months(loans: DataFrame, cap_on_charge_off: bool) -> DataFrame:
    """(loan_id, due_month, installment_amount) for every month a loan has an installment due.

    Due from the month after issue through issue plus term, capped at the file month and, for closed
    loans with a last payment date, at that month (charged-off loans only when ``cap_on_charge_off``).
    The months are generated per loan with ``sequence`` and ``explode``: a narrow step, no shuffle.
    """
    status = F.col("loan_status")
    closed = _ends_with(status, FULLY_PAID)
    if cap_on_charge_off:
        closed = closed | _ends_with(status, CHARGED_OFF)
    issued = F.col("issued_at")
    end = F.least(
        F.add_months(issued, F.col("term_months")),
        F.lit(FILE_MONTH).cast("date"),
        F.when(closed & F.col("last_payment_at").isNotNull(), F.trunc(F.col("last_payment_at"), "month")),
    )
    start = F.add_months(F.trunc(issued, "month"), 1)
    months = F.when(
        issued.isNotNull() & F.col("term_months").isNotNull() & (start <= end),
        F.sequence(start, end, F.expr("INTERVAL 1 MONTH")),
    )
    return loans.select(
        "loan_id", "installment_amount", F.explode(months).alias("due_month")
    )


def missed_payment_months(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """(loan_id, due_month) pairs with an installment due and no payment of that loan in the month."""
    paid = loan_payments(payments).select(
        "loan_id", F.col("payment_month").alias("due_month")
    ).distinct()
    return due_months(loans, cap_on_charge_off=False).select("loan_id", "due_month").join(
        paid, ["loan_id", "due_month"], "left_anti"
    )


def monthly_collections(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Per month: loans due and installments due against known loans paying and the amount collected."""
    due = due_months(loans, cap_on_charge_off=True).groupBy(F.col("due_month").alias("month")).agg(
        F.count(F.lit(1)).alias("loans_due"),
        F.sum("installment_amount").alias("installments_due"),
    )
    known = loan_month_totals(payments).join(loans.select("loan_id"), "loan_id", "left_semi")
    paid = known.groupBy(F.col("payment_month").alias("month")).agg(
        F.count(F.lit(1)).alias("loans_paying"),
        F.sum("total_paid").alias("collected"),
    )
    inst = F.col("installments_due")
    return due.join(paid, "month", "full").select(
        "month",
        F.coalesce("loans_due", F.lit(0)).cast("bigint").alias("loans_due"),
        inst.cast("decimal(22,2)").alias("installments_due"),
        F.coalesce("loans_paying", F.lit(0)).cast("bigint").alias("loans_paying"),
        F.col("collected").cast("decimal(22,2)").alias("collected"),
        F.when(inst != 0, F.col("collected").cast("double") / inst.cast("double")).alias("collection_rate"),
    )


def paid_to_date_reconciliation(payments: DataFrame, loans: DataFrame, tolerance: str = "1.00") -> DataFrame:
    """Per loan: staged total paid to date against the sum of its payments before the file cutoff."""
    streamed = (
        loan_payments(payments)
        .where(F.col("paid_at") < F.lit(FILE_CUTOFF_UTC).cast("timestamp"))
        .groupBy("loan_id")
        .agg(F.sum("amount").alias("streamed"))
    )
    total = F.coalesce(F.col("streamed"), F.lit(0)).cast("decimal(22,2)")
    diff = (total - F.col("total_paid_to_date")).cast("decimal(23,2)")
    return loans.select("loan_id", "total_paid_to_date").join(streamed, "loan_id", "left").select(
        "loan_id", "total_paid_to_date", total.alias("streamed_total"), diff.alias("difference"),
        F.coalesce(F.abs(diff) <= F.lit(tolerance).cast("decimal(3,2)"), F.lit(False)).alias("agrees"),
    )


def payment_running_totals(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Per known loan and month: the month's payments and the running total against the funded amount.

    The running sum is a window over one loan's months, so a window partition holds at most one row
    per month of a loan's life, whatever the payment volume.
    """
    totals = loan_month_totals(payments).join(loans.select("loan_id", "funded_amount"), "loan_id", "inner")
    w = Window.partitionBy("loan_id").orderBy("payment_month").rowsBetween(Window.unboundedPreceding, 0)
    month_total = F.coalesce(F.col("total_paid"), F.lit(0)).cast("decimal(22,2)")
    cumulative = F.sum(month_total).over(w).cast("decimal(22,2)")
    return totals.select(
        "loan_id", "payment_month", "payments",
        month_total.alias("month_total"),
        cumulative.alias("cumulative_paid"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("months_paid"),
        (F.col("funded_amount") - cumulative).cast("decimal(23,2)").alias("remaining"),
    )


def vintage_collection_curves(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Cumulative collected share of funded volume per issue-month vintage and months on book.

    Payments are reduced to (vintage, months_on_book) sums before the curve grid is built, so the
    final window runs over at most one row per vintage and month.
    """
    vint = loans.where(F.col("issued_at").isNotNull()).select(
        "loan_id", "funded_amount", F.trunc("issued_at", "month").alias("vintage")
    )
    per_vintage = vint.groupBy("vintage").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("funded_amount").cast("decimal(22,2)").alias("funded_total")
    )
    file_month = F.lit(FILE_MONTH).cast("date")
    counted = (
        loan_month_totals(payments)
        .where(F.col("payment_month") <= file_month)
        .join(vint.select("loan_id", "vintage"), "loan_id", "inner")
        .select(
            "vintage",
            F.greatest(F.months_between("payment_month", "vintage").cast("int"), F.lit(1)).alias("months_on_book"),
            "total_paid",
        )
        .groupBy("vintage", "months_on_book")
        .agg(F.sum("total_paid").alias("collected"))
    )
    horizon = F.months_between(file_month, F.col("vintage")).cast("int")
    grid = per_vintage.where(horizon >= 1).select(
        "vintage", "loans", "funded_total", F.explode(F.sequence(F.lit(1), horizon)).alias("months_on_book")
    )
    w = Window.partitionBy("vintage").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.coalesce(F.sum(F.coalesce("collected", F.lit(0))).over(w), F.lit(0)).cast("decimal(22,2)")
    funded = F.col("funded_total")
    return grid.join(counted, ["vintage", "months_on_book"], "left").select(
        "vintage", F.col("months_on_book").cast("int"), F.col("loans").cast("bigint"), "funded_total",
        cum.alias("cumulative_collected"),
        F.when(funded != 0, cum.cast("double") / funded.cast("double")).alias("collected_ratio"),
    )


def delinquency_aging(payments: DataFrame, loans: DataFrame, as_of: str = "2019-03-31") -> DataFrame:
    """Open loans at the file date: days since the last positive payment and the delinquency bucket."""
    last_paid = (
        unique_payments(payments, ("payment_id", "loan_id", "paid_at", "received_at", "amount"))
        .where(F.col("loan_id").isNotNull() & (F.col("amount") > 0)
               & (F.col("paid_at") < F.lit(FILE_CUTOFF_UTC).cast("timestamp")))
        .groupBy("loan_id")
        .agg(F.max("paid_at").alias("last_paid_at"))
    )
    status = F.col("loan_status")
    open_loans = loans.where(
        status.isNotNull() & ~status.endswith(FULLY_PAID) & ~status.endswith(CHARGED_OFF)
    ).select("loan_id", "grade", "loan_status", "issued_at")
    last_on = D.utc_date(F.col("last_paid_at"))
    days = F.datediff(F.lit(as_of).cast("date"), F.coalesce(last_on, F.col("issued_at")))
    bucket = (
        F.when(days.isNull(), F.lit(None))
        .when(days <= 30, "0-30").when(days <= 60, "31-60").when(days <= 90, "61-90")
        .when(days <= 120, "91-120").otherwise("120+")
    )
    return open_loans.join(last_paid, "loan_id", "left").select(
        "loan_id", "grade", "loan_status", last_on.alias("last_paid_on"),
        days.cast("int").alias("days_past"), bucket.cast("string").alias("bucket"),
    )


# --- payment-level reports ---------------------------------------------------------------------------

def fct_payments(payments: DataFrame, loans: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per payment_id (earliest arrival), with its calendar key and whether its loan is known.

    The calendar is broadcast (fixed size). The known-loan flag is a left join on loan_id against the
    distinct loan keys. Pass ``loans`` as a stored table: adaptive execution then splits the partition of
    a loan with very many payments, which it cannot do when the loan side is an aggregate.
    """
    unique = unique_payments(payments)
    cal = F.broadcast(calendar.select(F.col("calendar_date").alias("_d"), F.col("date_key").alias("paid_date_key")))
    known = loans.select("loan_id", F.lit(True).alias("_known"))
    return (
        unique.withColumn("_d", D.utc_date(F.col("paid_at")))
        .join(cal, "_d", "left")
        .join(known, "loan_id", "left")
        .select(*PAYMENT_COLUMNS, "paid_date_key", F.coalesce("_known", F.lit(False)).alias("loan_known"))
    )


def normalize_channel(c: Column) -> Column:
    """Trim white space, upper-case, runs of spaces or hyphens to '_'; NULL or blank is 'UNKNOWN'."""
    cleaned = F.regexp_replace(F.upper(F.regexp_replace(c, r"^\s+|\s+$", "")), r"[ \-]+", "_")
    return F.when(c.isNull() | (cleaned == ""), F.lit("UNKNOWN")).otherwise(cleaned)


def payment_channel_mix(payments: DataFrame) -> DataFrame:
    """Payments and amounts per month and normalized channel, with the channel's share of the month."""
    per = (
        with_month(unique_payments(payments))
        .groupBy("payment_month", normalize_channel(F.col("channel")).alias("channel"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_total"))
    )
    month = Window.partitionBy("payment_month")
    return per.select(
        "payment_month", "channel", "payments",
        F.coalesce("amount_total", F.lit(0)).cast("decimal(22,2)").alias("amount_total"),
        (F.col("payments") / F.sum("payments").over(month)).alias("share"),
    )


def late_payment_quarantine(payments: DataFrame, grace_days: int = 3) -> DataFrame:
    """First arrivals received after their month closed (first day of the next month plus the grace).

    These are the payments a month-closing monitor leaves out of its counts; listing them with the
    loan-month they belong to lets a reviewer see which closed months they would have changed.
    """
    closed_at = F.timestamp_add("DAY", F.lit(grace_days), F.add_months(F.col("payment_month"), 1).cast("timestamp"))
    return (
        loan_payments(payments)
        .withColumn("closed_at", closed_at)
        .where(F.col("received_at") >= F.col("closed_at"))
        .select("payment_id", "loan_id", "payment_month", "paid_at", "received_at", "amount", "closed_at")
    )


def payment_arrival_lag(payments: DataFrame) -> DataFrame:
    """Per month paid: payments, late and very late first arrivals, the worst lag and redeliveries."""
    per_payment = payments.groupBy("payment_id").agg(
        F.min("paid_at").alias("paid_at"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    lag_s = F.unix_micros("received_at") - F.unix_micros("paid_at")
    day_us = 86_400 * 1_000_000
    return with_month(per_payment.withColumn("lag_us", lag_s)).groupBy("payment_month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("lag_us") > day_us).alias("late_over_1d"),
        F.count_if(F.col("lag_us") > 30 * day_us).alias("late_over_30d"),
        F.max(F.floor(F.col("lag_us") / 1_000_000)).cast("bigint").alias("max_lag_seconds"),
        F.count_if(F.col("rows") > 1).alias("redelivered"),
    )


def payments_by_weekday(payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Payments and amounts per calendar year and day of week, with day name and weekend flag.

    Payments are reduced to one row per UTC date before the (broadcast) calendar join.
    """
    per_day = (
        unique_payments(payments, ("payment_id", "paid_at", "received_at", "amount"))
        .groupBy(D.utc_date(F.col("paid_at")).alias("calendar_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    )
    cal = F.broadcast(calendar.select("calendar_date", "calendar_year", "day_of_week_number", "day_name", "is_weekend"))
    return (
        per_day.join(cal, "calendar_date", "inner")
        .groupBy("calendar_year", "day_of_week_number", "day_name", "is_weekend")
        .agg(F.sum("n").cast("bigint").alias("payments"), F.sum("amt").cast("decimal(22,2)").alias("total_paid"))
    )


def approx_payment_quantiles(payments: DataFrame, loans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 payment amounts per loan grade (known loans, non-NULL amounts).

    ``percentile_approx`` keeps a mergeable sketch per task, so no group is ever gathered in one place;
    its rank error is at most 1/``accuracy`` of the group size.
    """
    amounts = loan_payments(payments).where(F.col("amount").isNotNull()).select("loan_id", "amount")
    graded = amounts.join(loans.select("loan_id", "grade"), "loan_id", "inner")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return graded.groupBy("grade").agg(F.count(F.lit(1)).alias("payments"), q.alias("q")).select(
        "grade", "payments",
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("q")[2].cast("decimal(12,2)").alias("p99"),
    )


def approx_monthly_paying_loans(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact payment count and a HyperLogLog++ estimate of distinct paying loans."""
    return loan_payments(payments).groupBy("payment_month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.approx_count_distinct("loan_id", rsd).cast("double").alias("paying_loans"),
    )


def autopay_loop_bursts(payments: DataFrame, gap_minutes: int = 30, min_payments: int = 3) -> DataFrame:
    """Bursts of payments on one loan, each at most ``gap_minutes`` after the previous one.

    Splitting a loan's ordered payments at gaps is a prefix scan. To keep a hot loan from landing in one
    task, the scan runs in two levels: within (loan, hour) buckets, then across the buckets of a loan,
    whose one-row-per-bucket summaries are small. The burst number of a payment is the count of burst
    starts up to it; bursts are then ordinary keyed aggregates.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    p = loan_payments(payments).select(
        "loan_id", "payment_id", "paid_at", "amount",
        F.unix_micros("paid_at").alias("t"),
        F.floor(F.unix_micros("paid_at") / 3_600_000_000).alias("bucket"),
    )
    local = Window.partitionBy("loan_id", "bucket").orderBy("t", "payment_id")
    prev_t = F.lag("t").over(local)
    starts = p.withColumn("start", (prev_t.isNull() | (F.col("t") - prev_t > gap_us)).cast("int"))
    starts = starts.withColumn("local_idx", F.sum("start").over(local.rowsBetween(Window.unboundedPreceding, 0)))
    summary = starts.groupBy("loan_id", "bucket").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.sum("start").alias("local_starts")
    )
    across = Window.partitionBy("loan_id").orderBy("bucket")
    prev_last = F.lag("last_t").over(across)
    first_starts = (prev_last.isNull() | (F.col("first_t") - prev_last > gap_us)).cast("int")
    summary = summary.withColumn("first_starts", first_starts).withColumn(
        "true_starts", F.col("local_starts") - 1 + F.col("first_starts")
    )
    summary = summary.withColumn(
        "offset",
        F.coalesce(F.sum("true_starts").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("loan_id", "bucket", "offset", "first_starts")
    numbered = starts.join(summary, ["loan_id", "bucket"]).withColumn(
        "burst", F.col("offset") + F.col("local_idx") - 1 + F.col("first_starts")
    )
    return (
        numbered.groupBy("loan_id", "burst")
        .agg(
            F.min("paid_at").alias("burst_start"),
            F.max("paid_at").alias("burst_end"),
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
            F.count_distinct("amount").alias("distinct_amounts"),
        )
        .where(F.col("payments") >= min_payments)
        .drop("burst")
    )


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views. ``LOANS`` is the one-row-per-
# loan staging CTE body (see staging.LOANS_SQL); these statements are formatted with it.

UNIQUE_PAYMENTS_SQL = (
    "SELECT payment_id, loan_id, paid_at, received_at, amount, channel, "
    "CAST(date_trunc('month', timezone('UTC', paid_at)) AS DATE) AS payment_month, "
    "CAST(timezone('UTC', paid_at) AS DATE) AS paid_day "
    "FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at) AS rn FROM payments) "
    "WHERE rn = 1"
)

LOAN_MONTH_TOTALS_SQL = (
    f"SELECT loan_id, payment_month, count(*) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS total_paid "
    f"FROM ({UNIQUE_PAYMENTS_SQL}) WHERE loan_id IS NOT NULL GROUP BY 1, 2"
)

MULTI_PAYMENT_MONTHS_SQL = f"SELECT * FROM ({LOAN_MONTH_TOTALS_SQL}) WHERE payments >= 2"

PAYMENT_SHORTFALL_SQL = (
    "WITH loans AS (" + LOANS_SQL + ") SELECT t.loan_id, t.payment_month, t.payments, t.total_paid, "
    "l.installment_amount, CAST(l.installment_amount - t.total_paid AS DECIMAL(23,2)) AS shortfall "
    f"FROM ({LOAN_MONTH_TOTALS_SQL}) t JOIN loans l ON t.loan_id = l.loan_id "
    "WHERE t.total_paid < l.installment_amount"
)

PAYMENT_ANOMALY_REVIEW_SQL = (
    "WITH loans AS (" + LOANS_SQL + ") SELECT * FROM (SELECT t.loan_id, t.payment_month, t.payments, t.total_paid, "
    "l.installment_amount, l.grade, l.loan_status, t.payments >= 2 AS is_multi_payment, "
    "coalesce(t.total_paid < l.installment_amount, false) AS is_shortfall "
    f"FROM ({LOAN_MONTH_TOTALS_SQL}) t LEFT JOIN loans l ON t.loan_id = l.loan_id) "
    "WHERE is_multi_payment OR is_shortfall"
)

DUE_MONTHS_SQL = (
    "SELECT loan_id, installment_amount, CAST(m AS DATE) AS due_month FROM (SELECT loan_id, installment_amount, "
    "CAST(date_trunc('month', issued_at) + INTERVAL 1 MONTH AS DATE) AS s, "
    "least(CAST(issued_at + to_months(term_months) AS DATE), DATE '2019-03-01', "
    "CASE WHEN ({closed}) AND last_payment_at IS NOT NULL THEN CAST(date_trunc('month', last_payment_at) AS DATE) END) AS e "
    "FROM loans WHERE issued_at IS NOT NULL AND term_months IS NOT NULL) x, "
    "LATERAL (SELECT unnest(generate_series(x.s, x.e, INTERVAL 1 MONTH)) AS m) g WHERE x.s <= x.e"
)

MISSED_PAYMENT_MONTHS_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), due AS ("
    + DUE_MONTHS_SQL.format(closed="coalesce(ends_with(loan_status, 'Fully Paid'), false)")
    + ") SELECT d.loan_id, d.due_month FROM due d WHERE NOT EXISTS (SELECT 1 FROM ("
    + UNIQUE_PAYMENTS_SQL + ") p WHERE p.loan_id = d.loan_id AND p.payment_month = d.due_month)"
)

MONTHLY_COLLECTIONS_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), due AS ("
    + DUE_MONTHS_SQL.format(
        closed="coalesce(ends_with(loan_status, 'Fully Paid') OR ends_with(loan_status, 'Charged Off'), false)")
    + "), d AS (SELECT due_month AS month, count(*) AS loans_due, sum(installment_amount) AS installments_due "
    "FROM due GROUP BY 1), p AS (SELECT payment_month AS month, count(DISTINCT t.loan_id) AS loans_paying, "
    f"sum(t.total_paid) AS collected FROM ({LOAN_MONTH_TOTALS_SQL}) t WHERE t.loan_id IN (SELECT loan_id FROM loans) "
    "GROUP BY 1) SELECT coalesce(d.month, p.month) AS month, CAST(coalesce(loans_due, 0) AS BIGINT) AS loans_due, "
    "CAST(installments_due AS DECIMAL(22,2)) AS installments_due, CAST(coalesce(loans_paying, 0) AS BIGINT) AS loans_paying, "
    "CAST(collected AS DECIMAL(22,2)) AS collected, "
    "CASE WHEN installments_due <> 0 THEN CAST(collected AS DOUBLE) / CAST(installments_due AS DOUBLE) END AS collection_rate "
    "FROM d FULL JOIN p ON d.month = p.month"
)

PAID_TO_DATE_RECONCILIATION_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), s AS (SELECT loan_id, sum(amount) AS streamed FROM ("
    + UNIQUE_PAYMENTS_SQL
    + ") WHERE loan_id IS NOT NULL AND paid_at < TIMESTAMPTZ '2019-04-01 00:00:00+00' GROUP BY 1) "
    "SELECT l.loan_id, l.total_paid_to_date, CAST(coalesce(s.streamed, 0) AS DECIMAL(22,2)) AS streamed_total, "
    "CAST(coalesce(s.streamed, 0) - l.total_paid_to_date AS DECIMAL(23,2)) AS difference, "
    "coalesce(abs(coalesce(s.streamed, 0) - l.total_paid_to_date) <= 1.00, false) AS agrees "
    "FROM loans l LEFT JOIN s ON l.loan_id = s.loan_id"
)

PAYMENT_RUNNING_TOTALS_SQL = (
    "WITH loans AS (" + LOANS_SQL + ") SELECT t.loan_id, t.payment_month, t.payments, "
    "CAST(coalesce(t.total_paid, 0) AS DECIMAL(22,2)) AS month_total, "
    "CAST(sum(coalesce(t.total_paid, 0)) OVER w AS DECIMAL(22,2)) AS cumulative_paid, "
    "CAST(count(*) OVER w AS BIGINT) AS months_paid, "
    "CAST(l.funded_amount - sum(coalesce(t.total_paid, 0)) OVER w AS DECIMAL(23,2)) AS remaining "
    f"FROM ({LOAN_MONTH_TOTALS_SQL}) t JOIN loans l ON t.loan_id = l.loan_id "
    "WINDOW w AS (PARTITION BY t.loan_id ORDER BY t.payment_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)

DELINQUENCY_AGING_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), lp AS (SELECT loan_id, max(paid_at) AS last_paid_at FROM ("
    + UNIQUE_PAYMENTS_SQL
    + ") WHERE loan_id IS NOT NULL AND amount > 0 AND paid_at < TIMESTAMPTZ '2019-04-01 00:00:00+00' GROUP BY 1), "
    "o AS (SELECT l.loan_id, l.grade, l.loan_status, CAST(timezone('UTC', lp.last_paid_at) AS DATE) AS last_paid_on, "
    "CAST(date_diff('day', coalesce(CAST(timezone('UTC', lp.last_paid_at) AS DATE), l.issued_at), DATE '2019-03-31') AS INTEGER) AS days_past "
    "FROM loans l LEFT JOIN lp ON l.loan_id = lp.loan_id WHERE l.loan_status IS NOT NULL "
    "AND NOT ends_with(l.loan_status, 'Fully Paid') AND NOT ends_with(l.loan_status, 'Charged Off')) "
    "SELECT loan_id, grade, loan_status, last_paid_on, days_past, CASE WHEN days_past IS NULL THEN NULL "
    "WHEN days_past <= 30 THEN '0-30' WHEN days_past <= 60 THEN '31-60' WHEN days_past <= 90 THEN '61-90' "
    "WHEN days_past <= 120 THEN '91-120' ELSE '120+' END AS bucket FROM o"
)

FCT_PAYMENTS_SQL = (
    "WITH loans AS (" + LOANS_SQL + ") SELECT p.payment_id, p.loan_id, p.paid_at, p.received_at, p.amount, p.channel, "
    "CASE WHEN p.paid_day >= DATE '2007-01-01' AND p.paid_day < DATE '2028-01-01' "
    "THEN CAST(strftime(p.paid_day, '%Y%m%d') AS INTEGER) END AS paid_date_key, "
    "p.loan_id IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL) IS TRUE AS loan_known "
    f"FROM ({UNIQUE_PAYMENTS_SQL}) p"
)

CHANNEL_SQL = (
    "CASE WHEN channel IS NULL OR regexp_replace(channel, '^\\s+|\\s+$', '', 'g') = '' THEN 'UNKNOWN' ELSE "
    "regexp_replace(upper(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')), '[ \\-]+', '_', 'g') END"
)

PAYMENT_CHANNEL_MIX_SQL = (
    f"WITH p AS (SELECT payment_month, {CHANNEL_SQL} AS channel, amount "
    f"FROM ({UNIQUE_PAYMENTS_SQL})) SELECT payment_month, channel, count(*) AS payments, "
    "CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS amount_total, "
    "count(*) / sum(count(*)) OVER (PARTITION BY payment_month) AS share FROM p GROUP BY 1, 2"
)

PAYMENT_ARRIVAL_LAG_SQL = (
    "WITH pp AS (SELECT payment_id, min(paid_at) AS paid_at, min(received_at) AS received_at, count(*) AS n "
    "FROM payments GROUP BY 1), l AS (SELECT *, epoch_us(received_at) - epoch_us(paid_at) AS lag_us, "
    "CAST(date_trunc('month', timezone('UTC', paid_at)) AS DATE) AS payment_month FROM pp) "
    "SELECT payment_month, count(*) AS payments, count(*) FILTER (WHERE lag_us > 86400000000) AS late_over_1d, "
    "count(*) FILTER (WHERE lag_us > 30 * 86400000000) AS late_over_30d, "
    "CAST(max(floor(lag_us / 1000000)) AS BIGINT) AS max_lag_seconds, "
    "count(*) FILTER (WHERE n > 1) AS redelivered FROM l GROUP BY 1"
)

PAYMENTS_BY_WEEKDAY_SQL = (
    "SELECT CAST(year(paid_day) AS INTEGER) AS calendar_year, CAST(dayofweek(paid_day) AS INTEGER) AS day_of_week_number, "
    "strftime(paid_day, '%a') AS day_name, dayofweek(paid_day) IN (0, 6) AS is_weekend, count(*) AS payments, "
    f"CAST(sum(amount) AS DECIMAL(22,2)) AS total_paid FROM ({UNIQUE_PAYMENTS_SQL}) "
    "WHERE paid_day >= DATE '2007-01-01' AND paid_day < DATE '2028-01-01' GROUP BY 1, 2, 3, 4"
)

AUTOPAY_LOOP_BURSTS_SQL = (
    "WITH p AS (SELECT loan_id, payment_id, paid_at, amount FROM (" + UNIQUE_PAYMENTS_SQL + ") WHERE loan_id IS NOT NULL), "
    "f AS (SELECT *, CASE WHEN lag(paid_at) OVER w IS NULL OR paid_at - lag(paid_at) OVER w > INTERVAL 30 MINUTE "
    "THEN 1 ELSE 0 END AS s FROM p WINDOW w AS (PARTITION BY loan_id ORDER BY paid_at, payment_id)), "
    "b AS (SELECT *, sum(s) OVER (PARTITION BY loan_id ORDER BY paid_at, payment_id ROWS UNBOUNDED PRECEDING) AS burst FROM f) "
    "SELECT loan_id, min(paid_at) AS burst_start, max(paid_at) AS burst_end, count(*) AS payments, "
    "CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount, count(DISTINCT amount) AS distinct_amounts "
    "FROM b GROUP BY loan_id, burst HAVING count(*) >= 3"
)

VINTAGE_COLLECTION_CURVES_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), v AS (SELECT loan_id, funded_amount, CAST(date_trunc('month', issued_at) AS DATE) AS vintage "
    "FROM loans WHERE issued_at IS NOT NULL), pv AS (SELECT vintage, count(*) AS loans, "
    "CAST(sum(funded_amount) AS DECIMAL(22,2)) AS funded_total, "
    "CAST(date_diff('month', vintage, DATE '2019-03-01') AS INTEGER) AS horizon FROM v GROUP BY vintage), "
    "c AS (SELECT v.vintage, greatest(CAST(date_diff('month', v.vintage, t.payment_month) AS INTEGER), 1) AS mob, "
    f"t.total_paid FROM ({LOAN_MONTH_TOTALS_SQL}) t JOIN v ON t.loan_id = v.loan_id "
    "WHERE t.payment_month <= DATE '2019-03-01'), "
    "g AS (SELECT pv.*, CAST(m AS INTEGER) AS months_on_book FROM pv, LATERAL (SELECT unnest(range(1, horizon + 1)) AS m) r "
    "WHERE horizon >= 1) "
    "SELECT g.vintage, g.months_on_book, CAST(g.loans AS BIGINT) AS loans, g.funded_total, "
    "CAST(coalesce((SELECT sum(c.total_paid) FROM c WHERE c.vintage = g.vintage AND c.mob <= g.months_on_book), 0) "
    "AS DECIMAL(22,2)) AS cumulative_collected, "
    "CASE WHEN g.funded_total <> 0 THEN CAST(coalesce((SELECT sum(c.total_paid) FROM c WHERE c.vintage = g.vintage "
    "AND c.mob <= g.months_on_book), 0) AS DOUBLE) / CAST(g.funded_total AS DOUBLE) END AS collected_ratio FROM g"
)

APPROX_MONTHLY_PAYING_LOANS_SQL = (
    "SELECT payment_month, count(*) AS payments, CAST(count(DISTINCT loan_id) AS DOUBLE) AS paying_loans "
    f"FROM ({UNIQUE_PAYMENTS_SQL}) WHERE loan_id IS NOT NULL GROUP BY 1"
)

LATE_PAYMENT_QUARANTINE_SQL = (
    "SELECT payment_id, loan_id, payment_month, paid_at, received_at, amount, "
    "CAST(payment_month + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP) AS closed_at "
    f"FROM ({UNIQUE_PAYMENTS_SQL}) WHERE loan_id IS NOT NULL "
    "AND timezone('UTC', received_at) >= CAST(payment_month + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP)"
)
