"""Runnable jobs: each reads the loan book's tables from a folder and returns its result DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the raw tables as Parquet
(``accepted_loans``, ``payments``, ``loan_snapshots``, ``copy_history``, ``stage_files``,
``malformed_lines``). Jobs that publish tables write them under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import checks, publish
from loanbook.plans import allocation, arrears, calendar, deliveries, early_warning, marts, monitoring, outcomes, payments, quality, returns, risk, servicing, staging
from loanbook.schemas import RAW_LOAN_COLUMNS, STG_LOAN_NAMES
from loanbook.sources import ledger
from loanbook.session import checkpoint_root, new_work_dir, read_table, use_utc


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "accepted_loans")


def loans(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The loan basis: one staged row per loan_id, latest delivered copy wins; only ``columns`` when given."""
    return staging.latest_loans(_raw(spark, base_dir), columns or None)


def stored_loans(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The loan basis written once and read back.

    Jobs join single payments to it: adaptive execution splits the partition of a loan with very many
    payments only when the loan side comes straight from a scan, not from an aggregate. Jobs that read
    the basis several times save staging it again.
    """
    return publish.materialize_table(loans(spark, base_dir, *columns), new_work_dir(spark, "loan_basis"))


# --- staging -----------------------------------------------------------------------------------------

def build_stg_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the raw loans and publish ``stg_loans`` as a view (recomputed on read, as staging is)."""
    use_utc(spark)
    return publish.materialize_view(staging.stg_loans(_raw(spark, base_dir)), "stg_loans")


def footer_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine of raw rows that staging drops, and return it."""
    path = new_work_dir(spark, "footer_rows")
    return publish.materialize_table(staging.footer_rows(_raw(spark, base_dir)), path)


def duplicate_loan_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.duplicate_loan_records(_raw(spark, base_dir), RAW_LOAN_COLUMNS)


def percent_to_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.percent_to_fraction(_raw(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.preview_rows(_raw(spark, base_dir))


# --- calendar ----------------------------------------------------------------------------------------

def build_dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild dim_date in full as a table, after checking every payment date falls in the calendar."""
    use_utc(spark)
    dd = calendar.dim_date(spark)
    payments = read_table(spark, base_dir, "payments")
    missing = calendar.uncovered_event_dates(dd, payments, "paid_at").limit(1).collect()
    if missing:
        raise ValueError(f"payment date {missing[0]['d']} has no calendar row")
    return publish.materialize_table(dd, new_work_dir(spark, "dim_date"))


# --- quality -----------------------------------------------------------------------------------------

def run_data_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    models = {"stg_loans": staging.stg_loans(_raw(spark, base_dir)), "dim_date": calendar.dim_date(spark)}
    return quality.run_data_tests(models)


def publish_if_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    candidates = {"stg_loans": staging.stg_loans(_raw(spark, base_dir)), "dim_date": calendar.dim_date(spark)}
    return quality.publish_if_valid(spark, candidates, new_work_dir(spark, "published"))


def grain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    raw_keyed = raw.select(F.when(~F.col("id").isin("", "NULL", "null", "n/a"), F.col("id")).alias("id"))
    return checks.grain_check(raw_keyed, "id", "accepted_loans").unionByName(
        checks.grain_check(staging.stg_loans(raw), "loan_id", "stg_loans")
    )


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return checks.column_profile(staging.stg_loans(_raw(spark, base_dir)), list(STG_LOAN_NAMES))


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return checks.approx_column_profile(staging.stg_loans(_raw(spark, base_dir)), list(STG_LOAN_NAMES))


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = staging.stg_loans(_raw(spark, base_dir))
    out = None
    for table in ("payments", "loan_snapshots"):
        child = read_table(spark, base_dir, table)
        part = checks.check_relationships(child, "loan_id", stg, "loan_id").select(
            F.lit(f"{table}.loan_id").alias("relationship"), "orphan_key", "child_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_funded_not_above_requested(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = staging.stg_loans(_raw(spark, base_dir))
    return checks.check_business_rule(stg, F.col("funded_amount") <= F.col("loan_amount")).select(
        "loan_id", "loan_amount", "funded_amount"
    )


def raw_column_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.raw_column_fill(_raw(spark, base_dir))


# --- payments ----------------------------------------------------------------------------------------

def _payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payments")


def multi_payment_months(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return payments.multi_payment_months(_payments(spark, base_dir))


def payment_shortfall(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return payments.payment_shortfall(_payments(spark, base_dir), loans(spark, base_dir, "installment_amount"))


def payment_anomaly_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the review queue and publish it as the ``payment_anomaly_review`` view."""
    use_utc(spark)
    basis = loans(spark, base_dir, "installment_amount", "grade", "loan_status")
    queue = payments.payment_anomaly_review(_payments(spark, base_dir), basis)
    return publish.materialize_view(queue, "payment_anomaly_review")


def missed_payment_months(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    basis = loans(spark, base_dir, "installment_amount", "issued_at", "term_months", "last_payment_at", "loan_status")
    return payments.missed_payment_months(_payments(spark, base_dir), basis)


def monthly_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    basis = loans(spark, base_dir, "installment_amount", "issued_at", "term_months", "last_payment_at", "loan_status")
    return payments.monthly_collections(_payments(spark, base_dir), basis)


def paid_to_date_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    basis = loans(spark, base_dir, "total_paid_to_date")
    return payments.paid_to_date_reconciliation(_payments(spark, base_dir), basis)


def payment_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return payments.payment_running_totals(_payments(spark, base_dir), loans(spark, base_dir, "funded_amount"))


def vintage_collection_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    basis = loans(spark, base_dir, "funded_amount", "issued_at")
    return payments.vintage_collection_curves(_payments(spark, base_dir), basis)


def delinquency_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    basis = loans(spark, base_dir, "grade", "loan_status", "issued_at")
    return payments.delinquency_aging(_payments(spark, base_dir), basis)


def build_fct_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the payment fact table and return the stored rows."""
    use_utc(spark)
    known = stored_loans(spark, base_dir, "loan_id")
    fct = payments.fct_payments(_payments(spark, base_dir), known, calendar.dim_date(spark))
    return publish.materialize_table(fct, new_work_dir(spark, "fct_payments"))


def late_payment_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return payments.late_payment_quarantine(_payments(spark, base_dir))


def payment_channel_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return payments.payment_channel_mix(_payments(spark, base_dir))


def payment_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return payments.payment_arrival_lag(_payments(spark, base_dir))


def payments_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return payments.payments_by_weekday(_payments(spark, base_dir), calendar.dim_date(spark))


def approx_payment_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return payments.approx_payment_quantiles(_payments(spark, base_dir), stored_loans(spark, base_dir, "grade"))


def approx_monthly_paying_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return payments.approx_monthly_paying_loans(_payments(spark, base_dir))


def autopay_loop_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return payments.autopay_loop_bursts(_payments(spark, base_dir))


def loan_level_collections_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    columns = ("installment_amount", "issued_at", "term_months", "last_payment_at", "loan_status")
    return arrears.collections_gap(_payments(spark, base_dir), stored_loans(spark, base_dir, *columns))


def payment_channel_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return arrears.payment_channel_shift(_payments(spark, base_dir))


# --- marts -------------------------------------------------------------------------------------------

def _dimension_job(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        use_utc(spark)
        dim = marts.dimension(loans(spark, base_dir, *marts.DIMENSIONS[name][1]), name)
        return publish.materialize_table(dim, new_work_dir(spark, name))

    job.__name__ = name
    job.__doc__ = f"Write the {name} dimension from the loan basis and return the stored table."
    return job


dim_grade = _dimension_job("dim_grade")
dim_purpose = _dimension_job("dim_purpose")
dim_state = _dimension_job("dim_state")
dim_loan_status = _dimension_job("dim_loan_status")
dim_borrower = _dimension_job("dim_borrower")


def fct_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the loan fact table and return the stored table."""
    use_utc(spark)
    return publish.materialize_table(marts.fct_loans(loans(spark, base_dir)), new_work_dir(spark, "fct_loans"))


def build_loan_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the five dimensions, the loan fact and the calendar; report each table's row count.

    The loan basis is written once and every table is derived from the stored copy, so the raw table
    is staged and deduplicated a single time.
    """
    use_utc(spark)
    root = new_work_dir(spark, "star")
    basis = publish.materialize_table(loans(spark, base_dir), f"{root}/_loans")
    return star_schema(spark, basis, root)


def star_schema(spark: SparkSession, basis: DataFrame, root: str) -> DataFrame:
    """Write dimensions, fact and calendar under ``root`` from a stored loan basis; row counts per table."""
    tables = {name: marts.dimension(basis, name) for name in marts.DIMENSIONS}
    tables["fct_loans"] = marts.fct_loans(basis)
    tables["dim_date"] = calendar.dim_date(spark)
    counts = []
    for name, df in tables.items():
        stored = publish.materialize_table(df, f"{root}/{name}")
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def check_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the star schema, read its tables back and check their keys, row count and totals."""
    use_utc(spark)
    root = new_work_dir(spark, "star")
    basis = stored_loans(spark, base_dir)
    star_schema(spark, basis, root)
    tables = {name: spark.read.parquet(f"{root}/{name}") for name in (*marts.DIMENSIONS, "fct_loans", "dim_date")}
    return quality.check_star_schema(basis, tables)


def portfolio_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    basis = loans(spark, base_dir, "issued_at", "grade", "funded_amount", "total_paid_to_date", "outstanding_principal")
    return marts.portfolio_summary(basis)


def fico_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return marts.fico_migration(loans(spark, base_dir, "fico_at_origination", "fico_at_last_pull"))


def small_business_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    basis = loans(spark, base_dir, "purpose", "grade", "sub_grade", "loan_amount", "funded_amount", "interest_rate_pct", "issued_at", "loan_status")
    return marts.small_business_slice(basis)


def small_business_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    basis = loans(spark, base_dir, "purpose", "issued_at", "funded_amount", "loan_status")
    return marts.small_business_portfolio(basis)


def issue_vintage_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    basis = loans(spark, base_dir, "issued_at", "loan_status", "funded_amount")
    return marts.issue_vintage_performance(basis, calendar.dim_date(spark))


def portfolio_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    basis = loans(spark, base_dir, "grade", "sub_grade", "funded_amount", "outstanding_principal", "interest_rate_pct")
    return marts.portfolio_rollup(basis)


def top_states_by_funded(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return marts.top_states_by_funded(loans(spark, base_dir, "issued_at", "state_code", "funded_amount"))


def installment_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return marts.installment_consistency(loans(spark, base_dir))


def amortization_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return marts.amortization_schedule(loans(spark, base_dir))


def net_charge_off_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return outcomes.net_charge_off_losses(_raw(spark, base_dir))


def loan_exit_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return outcomes.loan_exit_curves(loans(spark, base_dir, "grade", "loan_status", "issued_at", "last_payment_at"))


def apply_payments_to_installments(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    basis = stored_loans(spark, base_dir, "installment_amount", "issued_at", "term_months", "loan_status", "last_payment_at")
    return allocation.apply_payments_to_installments(read_table(spark, base_dir, "payments"), basis)


def vintage_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    basis = loans(spark, base_dir, "issued_at", "grade", "funded_amount", "outstanding_principal")
    return returns.vintage_returns(read_table(spark, base_dir, "payments"), basis)


def charge_off_early_warning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store what was known of each open loan, then score the loans fold by fold."""
    use_utc(spark)
    known = early_warning.behaviour(read_table(spark, base_dir, "payments"), loans(spark, base_dir))
    known = known.join(early_warning.later_outcomes(_snapshots(spark, base_dir)), "loan_id", "left")
    return early_warning.cross_fitted_scores(publish.materialize_table(known, new_work_dir(spark, "loan_behaviour")))


# --- servicing ---------------------------------------------------------------------------------------

def _snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "loan_snapshots")


def merge_loan_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a new version of the loan table with the latest servicing fields; return the merged columns.

    The stored version keeps every loan column and recomputes ``status_key`` from the new status.
    """
    use_utc(spark)
    merged = servicing.merge_loan_snapshots(loans(spark, base_dir), _snapshots(spark, base_dir))
    key, natural = marts.DIMENSIONS["dim_loan_status"]
    table = merged.withColumn(key, marts.surrogate_key(*natural))
    stored = publish.materialize_table(table, new_work_dir(spark, "loans_merged"))
    return stored.select("loan_id", *servicing.SERVICED_COLUMNS, "version_at")


def loan_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return servicing.loan_status_history(_snapshots(spark, base_dir))


def status_roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return servicing.status_roll_rates(loans(spark, base_dir, "loan_status"), _snapshots(spark, base_dir))


def build_loan_monitoring_mart(spark: SparkSession, base_dir: str, buckets: int = 0) -> DataFrame:
    """Store each loan's signals, arrears and servicing state in matching buckets, then publish the mart from them.

    ``buckets`` is by default the number of shuffle partitions. A rerun publishes a new version in place of the last.
    """
    use_utc(spark)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder, root = new_work_dir(spark, "loan_monitoring"), f"{checkpoint_root(spark)}/loanbook/marts"
    basis = stored_loans(spark, base_dir)
    paid = publish.materialize_table(payments.unique_payments(read_table(spark, base_dir, "payments")), f"{folder}/payments")
    parts = {
        "merged": servicing.merge_loan_snapshots(basis, _snapshots(spark, base_dir)),
        "signals": monitoring.loan_signals(paid, basis), "gaps": monitoring.latest_arrears(paid, basis),
    }
    stored = {name: monitoring.stored_by_loan(df, f"{folder}/{name}", buckets) for name, df in parts.items()}
    path, mart = publish.write_candidate(monitoring.monitoring_mart(**stored), root, "loan_monitoring")
    publish.publish(spark, root, {"loan_monitoring": path})
    return mart


def delivery_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return deliveries.profile_deliveries(spark, _raw(spark, base_dir), new_work_dir(spark, "delivery_summaries"))


def loan_record_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return deliveries.loan_record_changes(_raw(spark, base_dir))


# --- landing area and load ledger --------------------------------------------------------------------

def stage_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.stage_list(read_table(spark, base_dir, "stage_files"))


def latest_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.latest_loads(read_table(spark, base_dir, "copy_history"))


def load_history_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads into the raw loan table in the 24 hours up to its latest load."""
    return ledger.load_history(read_table(spark, base_dir, "copy_history"), "accepted_loans", hours=24)


def create_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """(Re)create the empty all-text ``accepted_loans_raw`` table with the loan file's layout."""
    columns = ledger.raw_layout(_raw(spark, base_dir))
    location = new_work_dir(spark, "accepted_loans_raw")
    return ledger.create_raw_table(spark, "accepted_loans_raw", columns, location)


# --- default risk ------------------------------------------------------------------------------------

def default_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on closed, non-holdout loans and score every loan; the scores are written once and returned."""
    use_utc(spark)
    scores = risk.default_risk_scores(stored_loans(spark, base_dir))
    return publish.materialize_table(scores, new_work_dir(spark, "default_risk_scores"))
