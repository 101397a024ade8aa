"""Payments applied to installments, rates of return and early warnings, on a few loans written by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.plans import allocation, early_warning, returns

LOANS = "loan_id string, installment_amount decimal(10,2), issued_at date, term_months int, loan_status string, last_payment_at date"
PAYMENTS = "payment_id string, loan_id string, paid_at timestamp, received_at timestamp, amount decimal(12,2)"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def payment_rows(spark, rows):
    return spark.createDataFrame([(f"p{k:04d}", loan, at(day), at(day), amount and Decimal(amount)) for k, (loan, day, amount) in enumerate(rows)], PAYMENTS)


def applied(spark, loans, payments):
    frame = spark.createDataFrame([(i, Decimal(a), dt.date(2018, 1, 1), n, "Current", None) for i, a, n in loans], LOANS)
    rows = allocation.apply_payments_to_installments(payments, frame).orderBy("loan_id", "installment_no").collect()
    return [(r.loan_id, r.installment_no, str(r.covered_on or ""), r.months_late, float(r.unpaid_amount)) for r in rows]


def test_early_payments_and_reversals(spark):
    paid = payment_rows(spark, [
        ("a", "2018-01-05", "250"), ("a", "2018-03-05", "60"), ("a", "2018-03-05T00:10", "-40"), ("a", "2018-03-09", None),
        ("b", "2018-02-05", "100"), ("b", "2018-03-05", "100"), ("b", "2018-03-06", "-150"), ("b", "2018-05-01", "80"), ("gone", "2018-02-05", "9"),
    ])
    assert applied(spark, [("a", "100", 3), ("b", "100", 2), ("c", "100", 1), ("d", "0", 5)], paid) == [
        ("a", 1, "2018-01-05", -1, 0), ("a", 2, "2018-01-05", -2, 0), ("a", 3, "", None, 30),
        ("b", 1, "2018-05-01", 3, 0), ("b", 2, "", None, 70), ("c", 1, "", None, 100),
    ]


def test_busy_loans_are_summed_in_one_pass(spark, capsys):
    allocation.lasting_totals(payment_rows(spark, [("a", "2018-01-05", "250")])).explain()
    plan = capsys.readouterr().out
    assert "unboundedpreceding$" in plan and "unboundedfollowing$" not in plan


def test_coverage_follows_its_definition(spark):
    rng = random.Random(1)
    rows = [(rng.choice("xyz"), f"2018-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}T{rng.randint(0, 2):02d}:{rng.randint(0, 59):02d}", str(rng.choice([50, 100, 130, -60]))) for _ in range(150)]
    order = sorted(range(len(rows)), key=lambda k: (at(rows[k][1]), k))
    expected = []
    for loan in "xyz":
        totals, total = [], 0
        for k in order:
            if rows[k][0] == loan:
                total += int(rows[k][2])
                totals.append((total, rows[k][1][:10]))
        for n in range(1, 13):
            lasting = [day for k, (_, day) in enumerate(totals) if all(t >= 100 * n for t, _ in totals[k:])]
            late = int(lasting[0][5:7]) - 1 - n if lasting else None
            expected.append((loan, n, lasting[0] if lasting else "", late, max(0, min(100, 100 * n - total))))
    got = applied(spark, [(loan, "100", 12) for loan in "xyz"], payment_rows(spark, rows))
    assert got == expected
    assert all((covered != "") == (unpaid == 0) for _, _, covered, _, unpaid in got)


@pytest.mark.parametrize("flows, growth", [
    ({}, None), ({0: 0}, None), ({0: -100}, None), ({0: 100, 3: 5}, None), ({0: -100, 2: 121}, 1.1), ({0: -100, 1: 100}, 1.0), ({0: -100, 1: 50}, 0.5),
    ({0: -100, 1: 320, 2: -240}, 2.0), ({0: 600, 1: -500, 2: 100}, 1 / 2), ({0: -100, 1: 200, 2: -100}, 1.0), ({0: -100, 1: 200, 2: -101}, None),
    ({0: -400, 1: 400, 2: -100}, 0.5), ({1: -100, 3: 400}, 2.0),
])
def test_greatest_growth(flows, growth):
    assert returns.greatest_growth(flows) == (growth if growth is None else pytest.approx(growth, rel=1e-9))


def test_growth_of_long_flows():
    rng = random.Random(7)
    for _ in range(20):
        flows = {0: -10**11} | {age: rng.randint(-10**7, 3 * 10**9) for age in range(1, 141)}
        g = returns.greatest_growth(flows)
        assert abs(sum(c / g**age for age, c in flows.items())) < 1e-3 * 10**5


def test_returns_by_year_and_grade(spark):
    loans = spark.createDataFrame(
        [("a", dt.date(2019, 1, 1), "A", Decimal(100), Decimal(21)), ("b", dt.date(2019, 1, 1), None, Decimal(50), None), ("c", dt.date(2019, 3, 1), "A", Decimal(1), None)],
        "loan_id string, issued_at date, grade string, funded_amount decimal(12,2), outstanding_principal decimal(14,2)")
    paid = payment_rows(spark, [("a", "2018-12-30", "10"), ("a", "2019-03-31T23:59", "87.90"), ("a", "2019-04-01", "500"), ("b", "2019-02-01", None)])
    got = {r.grade: (r.issue_year, r.loans, float(r.funded_total), float(r.collected), float(r.outstanding), r.monthly_growth) for r in returns.vintage_returns(paid, loans).collect()}
    assert got == {"A": (2019, 1, 100, 97.9, 21, pytest.approx(1.1)), None: (2019, 1, 50, 0, 0, None)}


def test_later_payments_change_no_feature(spark, small_dir):
    payments, loans = spark.read.parquet(f"{small_dir}/payments.parquet"), jobs.stored_loans(spark, small_dir)
    later = payments.limit(500).select(
        F.concat(F.lit("later"), "payment_id").alias("payment_id"), "loan_id", "paid_at", F.lit(at("2019-04-02")).alias("received_at"), "amount", "channel")
    rows = lambda p: sorted(map(str, early_warning.behaviour(p, loans).collect()))
    assert rows(payments) == rows(payments.unionByName(later))


def test_warnings_learn_from_other_loans(spark):
    rng = random.Random(3)
    names = [*early_warning.LOAN_FEATURES, *early_warning.PAYMENT_FEATURES]
    rows = [(str(k), "Current", "A", (k % 7 < 2) if k % 10 else None, *[rng.random() + (k % 7 < 2) * (c == "paid_share_3") for c in names]) for k in range(600)]
    rows = [(i, s, g, y if y is None else int(y), *x[:-1], None) for i, s, g, y, *x in rows]
    loans = spark.createDataFrame(rows, "loan_id string, loan_status string, grade string, label int, " + ", ".join(f"{c} double" for c in names))
    scores = early_warning.cross_fitted_scores(loans)
    assert scores.count() == 600 and scores.where("charge_off_score BETWEEN 0 AND 1").count() == 600
    auc = BinaryClassificationEvaluator(rawPredictionCol="charge_off_score").evaluate(scores.where("label IS NOT NULL").withColumn("label", F.col("label").cast("double")))
    assert auc > 0.9
    # A loan whose own label is turned over keeps its score, as no model that scores it has seen it.
    turned = loans.withColumn("label", F.when(F.col("loan_id") == "1", 1 - F.col("label")).otherwise(F.col("label")))
    one = lambda s: s.where("loan_id = '1'").first().charge_off_score
    assert one(early_warning.cross_fitted_scores(turned)) == pytest.approx(one(scores), rel=1e-6)


@pytest.mark.parametrize("label, score", [(None, 0.5), (0, 0.0), (1, 1.0)])
def test_warnings_without_both_labels(spark, label, score):
    loans = spark.createDataFrame([(str(k), label) for k in range(9)], "loan_id string, label int")
    assert {r.charge_off_score for r in early_warning.cross_fitted_scores(loans).collect()} == {score}
