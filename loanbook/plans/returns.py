"""Internal rate of return of the loan book, from each group's cash flow by month of age."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanbook.plans import payments as P
from loanbook.schemas import FILE_CUTOFF_UTC, FILE_MONTH

#: Intervals are halved this often before a root that only touches zero is taken as found.
MAX_HALVINGS = 60


def sign_changes(coefficients: list[int]) -> int:
    signs = [c > 0 for c in coefficients if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def shifted(coefficients: list[int]) -> list[int]:
    """The polynomial (lowest power first) of x + 1."""
    out = list(coefficients)
    for start in range(len(out) - 1):
        for k in range(len(out) - 2, start - 1, -1):
            out[k] += out[k + 1]
    return out


def value(coefficients: list[int], x: float) -> float:
    total = 0.0
    for c in reversed(coefficients):
        total = total * x + c
    return total


def bisect(f: Callable[[float], float], low: float, high: float, above: bool) -> float:
    """Where ``f`` changes its sign once; ``above`` says whether it is positive just above ``low``."""
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if (f(middle) > 0) == above else (low, middle)
    return (low + high) / 2


def end_root(coefficients: list[int], smallest: bool) -> float | None:
    """The smallest or greatest root strictly between 0 and 1, in exact whole numbers until it stands alone.

    By Descartes' rule, no sign change of the transformed polynomial means no root in an interval, and one means one.
    Other intervals are halved, and the half at the wanted end is searched first.
    """
    # Each entry: the polynomial stretched to (0, 1), the interval that it stands for, and how often it was halved.
    waiting = [(coefficients, 0.0, 1.0, 0)]
    while waiting:
        part, low, high, depth = waiting.pop()
        if low == high:  # a root between two halves
            return low
        changes = sign_changes(shifted(part[::-1]))
        if changes == 0:
            continue
        if changes == 1:
            return bisect(lambda x: value(coefficients, x), low, high, above=next(c for c in part if c) > 0)
        if depth == MAX_HALVINGS:
            return (low + high) / 2
        n, middle = len(part) - 1, (low + high) / 2
        left = [c << (n - k) for k, c in enumerate(part)]
        right = shifted(left)
        at_middle = [([0], middle, middle, depth)] if right[0] == 0 else []
        halves = [(left, low, middle, depth + 1), *at_middle, (right, middle, high, depth + 1)]
        waiting += reversed(halves) if smallest else halves
    return None


def greatest_growth(flows: dict[int, int]) -> float | None:
    """The greatest g > 0 for which the flows (whole cents by age), each divided by g to the power of its age, sum to 0."""
    ages = [age for age, cents in flows.items() if cents]
    if not ages:
        return None
    by_age = [flows.get(age) or 0 for age in range(min(ages), max(ages) + 1)]
    # Growth above 1 is a root of the flows below 1, where x = 1 / g; growth below 1 is a root of the reversed flows.
    if (x := end_root(by_age, smallest=True)) is not None:
        return 1 / x
    return 1.0 if sum(by_age) == 0 else end_root(by_age[::-1], smallest=False)


@F.pandas_udf(DoubleType())
def monthly_growth(groups: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """``greatest_growth`` of arrays of (age, cents), which hold one entry per month of age."""
    for batch in groups:
        yield pd.Series([greatest_growth({f["age"]: f["cents"] for f in flows}) for flows in batch], dtype="float64")


def vintage_returns(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Per issue year and grade: money lent, collected and still owed, and the monthly growth that they amount to.

    Loans issued after the file month, and those without a funded amount, are left out. Payments become loan-months
    before they meet the loans, and everything is summed by month of age before a group's flow is put together.
    """
    month = F.lit(FILE_MONTH).cast("date")
    lent = loans.where((F.col("issued_at") < month) & (F.col("funded_amount") > 0)).select(
        "loan_id", F.year("issued_at").alias("issue_year"), "grade", F.trunc("issued_at", "month").alias("issue_month"),
        "funded_amount", F.coalesce("outstanding_principal", F.lit(0)).alias("owed"),
    )
    nothing, money = F.lit(0).cast("decimal(24,2)"), lambda c: F.col(c).cast("decimal(24,2)")

    def flows(rows: DataFrame, age, loans_in, funded, collected, owed) -> DataFrame:
        return rows.select(
            "issue_year", "grade", age.cast("int").alias("age"), loans_in.cast("bigint").alias("loans"),
            funded.alias("funded"), collected.alias("collected"), owed.alias("owed"),
        )

    paid = P.loan_month_totals(payments.where(F.col("paid_at") < F.lit(FILE_CUTOFF_UTC).cast("timestamp"))).join(lent, "loan_id")
    paid_age = F.greatest(F.months_between("payment_month", "issue_month"), F.lit(0))
    every = flows(lent, F.lit(0), F.lit(1), money("funded_amount"), nothing, nothing).unionByName(
        flows(lent, F.months_between(month, "issue_month"), F.lit(0), nothing, nothing, money("owed"))
    ).unionByName(flows(paid, paid_age, F.lit(0), nothing, F.coalesce(money("total_paid"), nothing), nothing))
    sums = [F.sum(c).alias(c) for c in ("loans", "funded", "collected", "owed")]
    by_age = every.groupBy("issue_year", "grade", "age").agg(*sums)
    cents = ((F.col("collected") + F.col("owed") - F.col("funded")) * 100).cast("bigint")
    groups = by_age.groupBy("issue_year", "grade").agg(*sums, F.collect_list(F.struct("age", cents.alias("cents"))).alias("flows"))
    return groups.select(
        "issue_year", "grade", "loans", money("funded").alias("funded_total"), money("collected").alias("collected"),
        money("owed").alias("outstanding"), monthly_growth("flows").alias("monthly_growth"),
    )
