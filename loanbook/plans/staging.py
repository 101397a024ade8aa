"""Staging of the raw loan table: numeric-key filter, typed 25-column projection, footers, loan basis.

The raw table keeps every field as text (151 columns plus provenance). Staging reads only the 25 fields
it needs, so a Parquet raw table is scanned with a 27-column ReadSchema, and the whole cleaning is one
codegen'd projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import cleaning as C
from loanbook.schemas import SOURCE_FILE, SOURCE_LINE, STG_LOAN_COLUMNS, STG_LOAN_NAMES


def _clean(raw_col: Column, kind: tuple) -> Column:
    tag = kind[0]
    if tag == "key":
        return raw_col
    if tag == "dec":
        return C.to_decimal(raw_col, kind[1], kind[2])
    if tag == "int_round":
        return C.to_rounded_int(raw_col)
    if tag == "digits":
        return C.first_integer(raw_col)
    if tag == "emp":
        return C.employment_years(raw_col)
    if tag == "trim":
        return C.trim_spaces(raw_col)
    if tag == "month":
        return C.month_start(raw_col)
    raise ValueError(f"unknown cleaning kind {kind!r}")


def staged_columns() -> list[Column]:
    """The 25 typed staging columns as expressions over the raw text (missing tokens already NULL)."""
    return [_clean(C.null_tokens(F.col(src)), kind).alias(out) for out, src, kind in STG_LOAN_COLUMNS]


def raw_id() -> Column:
    return C.null_tokens(F.col("id"))


def stg_loans(raw: DataFrame, keep_source: bool = False, extra: Sequence[Column] = ()) -> DataFrame:
    """Clean the raw loan table into the typed staging table; one row per raw record, footers removed.

    Rows whose id does not parse as a number (summary footers, NULL ids) are dropped; nothing is
    deduplicated. With ``keep_source`` the provenance columns ride along for later deduplication.
    ``extra`` adds named expressions over the raw columns.
    """
    cols = [*staged_columns(), *extra]
    if keep_source:
        cols += [F.col(SOURCE_FILE), F.col(SOURCE_LINE)]
    return raw.where(C.is_numeric(raw_id())).select(*cols)


def footer_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that staging drops: id NULL or not a number (summary footers and the like)."""
    return raw.where(~C.is_numeric(raw_id())).select(
        F.col(SOURCE_FILE), F.col(SOURCE_LINE), F.col("id")
    )


def latest_loans(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One staged row per loan_id: the copy whose raw row has the greatest (source_file, source_line).

    Implemented as a ``max_by`` aggregate rather than a window, so repeated deliveries of one loan are
    combined map-side before the shuffle on loan_id. Only ``columns`` (all by default) are read from
    the raw table and shuffled, since the optimizer cannot see through the packed winner.
    """
    return latest_staged(stg_loans(raw, keep_source=True), columns)


def latest_staged(staged: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per loan_id from staged rows that carry their provenance (see :func:`latest_loans`)."""
    if columns is None:
        columns = (*STG_LOAN_NAMES[1:], SOURCE_FILE)
    kept = [c for c in columns if c != "loan_id"]
    if not kept:
        return staged.select("loan_id").distinct()
    winner = F.max_by(F.struct(*kept), F.struct(F.col(SOURCE_FILE), F.col(SOURCE_LINE)))
    return staged.groupBy("loan_id").agg(winner.alias("w")).select(
        "loan_id", *[F.col(f"w.{c}").alias(c) for c in kept]
    )


def duplicate_loan_records(raw: DataFrame, raw_columns) -> DataFrame:
    """Loan ids held by two or more staged rows, with copies, distinct 151-field versions and files."""
    kept = raw.where(C.is_numeric(raw_id()))
    # A record's version is a SHA-256 of all its fields (NULL kept distinct from any text), so the
    # distinct count shuffles one short string per row instead of 151 fields.
    version = F.sha2(F.to_json(F.array(*[C.null_tokens(F.col(c)) for c in raw_columns])), 256)
    per_version = kept.select(raw_id().alias("loan_id"), version.alias("version"), F.col(SOURCE_FILE))
    return (
        per_version.groupBy("loan_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("version").alias("versions"),
            F.count_distinct(SOURCE_FILE).alias("files"),
        )
        .where(F.col("copies") >= 2)
    )


def percent_to_fraction(raw: DataFrame) -> DataFrame:
    """Interest rate as a fraction, tolerating a trailing percent sign."""
    return raw.where(C.is_numeric(raw_id())).select(
        raw_id().alias("loan_id"),
        C.percent_to_fraction(C.null_tokens(F.col("int_rate"))).alias("interest_rate_fraction"),
    )


def preview_rows(raw: DataFrame, columns=("id", "loan_amnt", "term", "purpose"), n: int = 5) -> DataFrame:
    """The first ``n`` rows of a few raw columns, ordered by those columns (NULLs first).

    A top-n over a global sort: Spark plans it as TakeOrderedAndProject, keeping n rows per task.
    """
    cols = [C.null_tokens(F.col(c)).alias(c) for c in columns]
    return raw.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in columns]).limit(n)


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their own names). Tests compare the
# Spark jobs against these statements.

def _sql_null(c: str) -> str:
    return f"(CASE WHEN \"{c}\" IN ('', 'NULL', 'null', 'n/a') THEN NULL ELSE \"{c}\" END)"


def _sql_clean(src: str, kind: tuple) -> str:
    x = _sql_null(src)
    digits = f"TRY_CAST(NULLIF(regexp_extract({x}, '[0-9]+'), '') AS INTEGER)"
    tag = kind[0]
    if tag == "key":
        return x
    if tag == "dec":
        return f"TRY_CAST(trim({x}) AS DECIMAL({kind[1]},{kind[2]}))"
    if tag == "int_round":
        return f"TRY_CAST(TRY_CAST(trim({x}) AS DECIMAL(38,0)) AS INTEGER)"
    if tag == "digits":
        return digits
    if tag == "emp":
        return f"(CASE WHEN {x} = '< 1 year' THEN 0 WHEN {x} = '10+ years' THEN 10 ELSE {digits} END)"
    if tag == "trim":
        return f"trim({x}, ' ')"
    if tag == "month":
        return (f"(CASE WHEN regexp_full_match({x}, '[A-Za-z]{{3}}-[0-9]{{4}}') "
                f"THEN CAST(try_strptime({x}, '%b-%Y') AS DATE) END)")
    raise ValueError(kind)


_SQL_NUMERIC = (f"regexp_full_match(coalesce({_sql_null('id')}, ''), "
                r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')")

# Staged rows with provenance, as a CTE body.
STG_WITH_SOURCE_SQL = (
    "SELECT " + ", ".join(f"{_sql_clean(src, kind)} AS {out}" for out, src, kind in STG_LOAN_COLUMNS)
    + ", source_file, source_line FROM accepted_loans WHERE " + _SQL_NUMERIC
)

STG_LOANS_SQL = "SELECT " + ", ".join(STG_LOAN_NAMES) + f" FROM ({STG_WITH_SOURCE_SQL}) s"

# One row per loan_id: the copy with the greatest (source_file, source_line).
LOANS_SQL = (
    "SELECT * EXCLUDE (rn, source_line) FROM (SELECT *, row_number() OVER (PARTITION BY loan_id "
    f"ORDER BY source_file DESC, source_line DESC) AS rn FROM ({STG_WITH_SOURCE_SQL}) s) t WHERE rn = 1"
)

FOOTER_ROWS_SQL = (
    "SELECT source_file, source_line, id FROM accepted_loans WHERE NOT " + _SQL_NUMERIC
)

PERCENT_TO_FRACTION_SQL = (
    f"SELECT {_sql_null('id')} AS loan_id, CAST(TRY_CAST(regexp_replace(trim({_sql_null('int_rate')}), "
    "'%$', '') AS DECIMAL(6,4)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(8,6)) AS interest_rate_fraction "
    "FROM accepted_loans WHERE " + _SQL_NUMERIC
)

PREVIEW_ROWS_SQL = (
    "SELECT * FROM (SELECT " + ", ".join(f"{_sql_null(c)} AS {c}" for c in ("id", "loan_amnt", "term", "purpose"))
    + " FROM accepted_loans) ORDER BY id ASC NULLS FIRST, loan_amnt ASC NULLS FIRST, "
    "term ASC NULLS FIRST, purpose ASC NULLS FIRST LIMIT 5"
)
