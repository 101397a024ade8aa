"""Column expressions that turn raw loan-file text into typed values.

Every function maps a text Column to a Column and stays inside Spark's built-in expressions, so the
whole cleaning step compiles into one whole-stage-codegen projection. Bad text becomes NULL, never an
error, because ANSI mode would otherwise fail a whole load on one junk value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.schemas import NULL_TOKENS

# A decimal number with optional sign, fraction and exponent; surrounding spaces allowed.
NUMERIC_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# 'Mon-YYYY' with the month abbreviation in any case.
MONTH_YEAR_PATTERN = r"^[A-Za-z]{3}-[0-9]{4}$"


def null_tokens(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the text equals one of the missing-value tokens (exact, case-sensitive)."""
    return F.when(~c.isin(list(tokens)), c)


def is_numeric(c: Column) -> Column:
    """True when the text parses as a number ('007', '1e3', ' 12.5 '); NULL input gives false."""
    return F.coalesce(c.rlike(NUMERIC_PATTERN), F.lit(False))


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Text to decimal(p, s): spaces ignored, ties away from zero, junk or overflow NULL."""
    return F.trim(c).try_cast(f"decimal({precision},{scale})")


def to_rounded_int(c: Column) -> Column:
    """Text to int through a whole-number decimal, so '675.0' is 675 and '675.5' is 676."""
    return F.trim(c).try_cast("decimal(38,0)").try_cast("int")


def first_integer(c: Column) -> Column:
    """The first run of digits as an int (' 36 months' is 36); no digits gives NULL."""
    return F.regexp_extract(c, "[0-9]+", 0).try_cast("int")


def employment_years(c: Column) -> Column:
    """'< 1 year' is 0 and '10+ years' is 10 (exact text, padding defeats it); else the first digits."""
    return (
        F.when(c == "< 1 year", F.lit(0))
        .when(c == "10+ years", F.lit(10))
        .otherwise(first_integer(c))
    )


def trim_spaces(c: Column) -> Column:
    """Strip surrounding spaces only; case and inner text are kept."""
    return F.trim(c)


def month_start(c: Column) -> Column:
    """'Dec-2018' (month in any case) gives 2018-12-01; anything else gives NULL."""
    return F.when(c.rlike(MONTH_YEAR_PATTERN), F.try_to_date(F.initcap(c), "MMM-yyyy"))


def percent_to_fraction(c: Column) -> Column:
    """'13.56%' or '13.56' gives 0.135600: one trailing '%' dropped, decimal(6,4) rules, times 0.01."""
    stripped = F.regexp_replace(F.trim(c), "%$", "")
    return (to_decimal(stripped, 6, 4) * F.lit(0.01).cast("decimal(2,2)")).cast("decimal(8,6)")
