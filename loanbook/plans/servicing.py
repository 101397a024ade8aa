"""Servicing snapshots: versions per loan, the latest-version merge, status spells and roll rates.

Snapshots are keyed by loan. Per-loan windows here hold one row per extract of a loan (a handful), so
they stay small whatever the table size; the merge is a keyed ``max_by`` aggregate, which Spark
combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import cleaning as C
from loanbook.plans.staging import LOANS_SQL

SNAPSHOT_FIELDS = ("loan_status", "out_prncp", "total_pymnt", "last_pymnt_d", "last_pymnt_amnt", "last_fico_range_low")

# Servicing columns of the loan table that a snapshot replaces, each parsed by the staging rules.
SERVICED_COLUMNS = (
    "loan_status", "outstanding_principal", "total_paid_to_date", "last_payment_at", "last_payment_amount",
    "fico_at_last_pull",
)


def parsed_servicing(snapshots: DataFrame) -> list[Column]:
    """Snapshot text fields parsed into the loan table's servicing columns (staging rules)."""
    def raw(c: str) -> Column:
        return C.null_tokens(F.col(c))

    return [
        C.trim_spaces(raw("loan_status")).alias("loan_status"),
        C.to_decimal(raw("out_prncp"), 14, 2).alias("outstanding_principal"),
        C.to_decimal(raw("total_pymnt"), 14, 2).alias("total_paid_to_date"),
        C.month_start(raw("last_pymnt_d")).alias("last_payment_at"),
        C.to_decimal(raw("last_pymnt_amnt"), 12, 2).alias("last_payment_amount"),
        C.to_rounded_int(raw("last_fico_range_low")).alias("fico_at_last_pull"),
    ]


# What tells one version of a loan from another, in order of age.
VERSION_COLUMNS = ("version_at", "snapshot_id")


def latest_versions(snapshots: DataFrame) -> DataFrame:
    """One row per loan: the parsed servicing fields of its last version, ``version_at`` and ``snapshot_id``.

    The last version is the greatest (extracted_at, snapshot_id); exact repeats do not change it.
    """
    return newest_versions(snapshots.select(
        "loan_id", *parsed_servicing(snapshots), F.col("extracted_at").alias("version_at"), "snapshot_id"
    ))


def newest_versions(versions: DataFrame) -> DataFrame:
    """The greatest (version_at, snapshot_id) per loan, from versions that are parsed already."""
    columns = (*SERVICED_COLUMNS, *VERSION_COLUMNS)
    winner = F.max_by(F.struct(*columns), F.struct(*VERSION_COLUMNS))
    return versions.groupBy("loan_id").agg(winner.alias("w")).select(
        "loan_id", *[F.col(f"w.{c}").alias(c) for c in columns]
    )


def merge_latest(loans: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace each loan's servicing fields with its latest version; loans without one keep theirs.

    ``loans`` may already carry ``version_at`` and ``snapshot_id`` (an earlier merge); only a greater pair
    wins, so merging the same or older versions again changes nothing, in whatever order they come.
    """
    for name, kind in zip(VERSION_COLUMNS, ("timestamp", "bigint")):
        if name not in loans.columns:
            loans = loans.withColumn(name, F.lit(None).cast(kind))
    replaced = (*SERVICED_COLUMNS, *VERSION_COLUMNS)
    other = [c for c in loans.columns if c not in replaced]
    s = latest.select("loan_id", *[F.col(c).alias(f"_s_{c}") for c in replaced])
    # A struct with NULL fields sorts before every version, and so does a loan without one.
    newer = F.struct("_s_version_at", "_s_snapshot_id") > F.struct("version_at", "snapshot_id")
    take = F.col("_s_version_at").isNotNull() & newer
    return loans.join(s, "loan_id", "left").select(
        *other, *[F.when(take, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in replaced]
    )


def merge_loan_snapshots(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The loan table after upserting every loan's latest servicing version."""
    return merge_latest(loans, latest_versions(snapshots))


def kept_versions(snapshots: DataFrame) -> DataFrame:
    """Versions for status history: per (loan_id, extracted_at) only the greatest snapshot_id's row."""
    winner = F.max_by(F.struct(F.col("snapshot_id"), F.col("loan_status")), F.col("snapshot_id"))
    return snapshots.groupBy("loan_id", "extracted_at").agg(winner.alias("w")).select(
        "loan_id", "extracted_at", F.col("w.snapshot_id").alias("snapshot_id"),
        F.trim(F.col("w.loan_status")).alias("loan_status"),
    )


def loan_status_history(snapshots: DataFrame) -> DataFrame:
    """One row per status spell of a loan: runs of consecutive versions with an equal (trimmed) status."""
    v = kept_versions(snapshots)
    w = Window.partitionBy("loan_id").orderBy("extracted_at")
    prev = F.lag("loan_status").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~prev.eqNullSafe(F.col("loan_status"))
    spells = v.withColumn("spell", F.sum(changed.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per = spells.groupBy("loan_id", "spell").agg(
        F.first("loan_status").alias("loan_status"),
        F.min("extracted_at").alias("valid_from"),
        F.count(F.lit(1)).alias("versions"),
    )
    nxt = Window.partitionBy("loan_id").orderBy("spell")
    return per.select(
        "loan_id", "loan_status", "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
        F.lead("valid_from").over(nxt).isNull().alias("is_current"),
        "versions",
    )


def status_roll_rates(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Transition counts and shares between consecutive statuses of each loan's status chain.

    A loan's chain starts with its staged status, then its kept versions in (extracted_at, snapshot_id)
    order. Consecutive pairs come from a per-loan ``lag``; counts are a keyed aggregate.
    """
    start = loans.select("loan_id", F.lit(0).alias("seq"), F.lit(None).cast("timestamp").alias("extracted_at"),
                         F.lit(None).cast("bigint").alias("snapshot_id"), "loan_status")
    versions = kept_versions(snapshots).join(loans.select("loan_id"), "loan_id", "left_semi").select(
        "loan_id", F.lit(1).alias("seq"), "extracted_at", "snapshot_id", "loan_status"
    )
    chain = start.unionByName(versions)
    w = Window.partitionBy("loan_id").orderBy("seq", "extracted_at", "snapshot_id")
    pairs = chain.select(F.lag("loan_status").over(w).alias("from_status"), F.col("loan_status").alias("to_status"),
                         F.row_number().over(w).alias("k")).where(F.col("k") > 1)
    counts = pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
    out_of = Window.partitionBy("from_status")
    return counts.select(
        "from_status", "to_status", "transitions",
        (F.col("transitions") / F.sum("transitions").over(out_of)).alias("share"),
    )


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect); ``{loans}`` is the one-row-per-loan CTE body.

def _sql_null(c: str) -> str:
    return f"(CASE WHEN {c} IN ('', 'NULL', 'null', 'n/a') THEN NULL ELSE {c} END)"


_PARSED_SNAPSHOTS_SQL = (
    "SELECT loan_id, extracted_at, snapshot_id, trim(" + _sql_null("loan_status") + ", ' ') AS loan_status, "
    "TRY_CAST(trim(" + _sql_null("out_prncp") + ") AS DECIMAL(14,2)) AS outstanding_principal, "
    "TRY_CAST(trim(" + _sql_null("total_pymnt") + ") AS DECIMAL(14,2)) AS total_paid_to_date, "
    "(CASE WHEN regexp_full_match(" + _sql_null("last_pymnt_d") + ", '[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime("
    + _sql_null("last_pymnt_d") + ", '%b-%Y') AS DATE) END) AS last_payment_at, "
    "TRY_CAST(trim(" + _sql_null("last_pymnt_amnt") + ") AS DECIMAL(12,2)) AS last_payment_amount, "
    "TRY_CAST(TRY_CAST(trim(" + _sql_null("last_fico_range_low") + ") AS DECIMAL(38,0)) AS INTEGER) AS fico_at_last_pull "
    "FROM loan_snapshots"
)

MERGE_LOAN_SNAPSHOTS_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), v AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY loan_id "
    "ORDER BY extracted_at DESC, snapshot_id DESC) AS rn FROM (" + _PARSED_SNAPSHOTS_SQL + ")) WHERE rn = 1) "
    "SELECT l.loan_id, CASE WHEN v.loan_id IS NULL THEN l.loan_status ELSE v.loan_status END AS loan_status, "
    "CASE WHEN v.loan_id IS NULL THEN l.outstanding_principal ELSE v.outstanding_principal END AS outstanding_principal, "
    "CASE WHEN v.loan_id IS NULL THEN l.total_paid_to_date ELSE v.total_paid_to_date END AS total_paid_to_date, "
    "CASE WHEN v.loan_id IS NULL THEN l.last_payment_at ELSE v.last_payment_at END AS last_payment_at, "
    "CASE WHEN v.loan_id IS NULL THEN l.last_payment_amount ELSE v.last_payment_amount END AS last_payment_amount, "
    "CASE WHEN v.loan_id IS NULL THEN l.fico_at_last_pull ELSE v.fico_at_last_pull END AS fico_at_last_pull, "
    "v.extracted_at AS version_at FROM loans l LEFT JOIN v ON l.loan_id = v.loan_id"
)

_KEPT_VERSIONS_SQL = (
    "SELECT loan_id, extracted_at, snapshot_id, trim(loan_status, ' ') AS loan_status FROM ("
    "SELECT *, row_number() OVER (PARTITION BY loan_id, extracted_at ORDER BY snapshot_id DESC) AS rn FROM loan_snapshots) "
    "WHERE rn = 1"
)

LOAN_STATUS_HISTORY_SQL = (
    "WITH v AS (" + _KEPT_VERSIONS_SQL + "), c AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR "
    "lag(loan_status) OVER w IS DISTINCT FROM loan_status THEN 1 ELSE 0 END AS ch FROM v "
    "WINDOW w AS (PARTITION BY loan_id ORDER BY extracted_at)), s AS (SELECT *, sum(ch) OVER (PARTITION BY loan_id "
    "ORDER BY extracted_at ROWS UNBOUNDED PRECEDING) AS spell FROM c), g AS (SELECT loan_id, spell, "
    "arg_min(loan_status, extracted_at) AS loan_status, min(extracted_at) AS valid_from, count(*) AS versions "
    "FROM s GROUP BY 1, 2) SELECT loan_id, loan_status, valid_from, lead(valid_from) OVER (PARTITION BY loan_id "
    "ORDER BY spell) AS valid_to, lead(valid_from) OVER (PARTITION BY loan_id ORDER BY spell) IS NULL AS is_current, "
    "versions FROM g"
)

STATUS_ROLL_RATES_SQL = (
    "WITH loans AS (" + LOANS_SQL + "), chain AS (SELECT loan_id, 0 AS seq, NULL::TIMESTAMPTZ AS extracted_at, NULL::BIGINT AS snapshot_id, "
    "loan_status FROM loans UNION ALL SELECT loan_id, 1, extracted_at, snapshot_id, loan_status FROM ("
    + _KEPT_VERSIONS_SQL + ") WHERE loan_id IN (SELECT loan_id FROM loans)), "
    "p AS (SELECT lag(loan_status) OVER w AS from_status, loan_status AS to_status, row_number() OVER w AS k FROM chain "
    "WINDOW w AS (PARTITION BY loan_id ORDER BY seq, extracted_at, snapshot_id)), "
    "t AS (SELECT from_status, to_status, count(*) AS transitions FROM p WHERE k > 1 GROUP BY 1, 2) "
    "SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_status) AS share FROM t"
)
