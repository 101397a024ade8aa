"""Data checks, publishing, dimensions and schedules on a few loans written by hand, one fault for each check."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.operators import checks, publish
from loanbook.plans import outcomes, payments, quality, servicing, staging
from loanbook.schemas import RAW_LOAN_COLUMNS

GOOD = {
    "loan_amnt": "1000", "funded_amnt": "1000", "term": " 36 months", "int_rate": "12.00", "installment": "33.21",
    "grade": "A", "sub_grade": "A1", "purpose": "car", "addr_state": "CA", "loan_status": "Current",
    "issue_d": "Jan-2018", "last_pymnt_d": "Feb-2019", "total_pymnt": "400.00", "out_prncp": "600.00",
}


def raw_loans(spark, *changes):
    """Raw loan rows, each a good loan with some fields changed."""
    rows = []
    for line, change in enumerate(changes, start=2):
        loan = GOOD | {"id": str(line)} | change
        rows.append([loan.get(c) for c in RAW_LOAN_COLUMNS] + [change.get("source_file", "a.csv"), line])
    schema = ", ".join(f"`{c}` string" for c in RAW_LOAN_COLUMNS) + ", source_file string, source_line bigint"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    """A folder of tables: loan 7 comes twice with another status, loan 8 exceeds its request, one row is a footer."""
    root = str(tmp_path_factory.mktemp("book"))
    raw_loans(
        spark, {"id": "7"}, {"id": "7", "loan_status": "Fully Paid", "source_file": "b.csv"},
        {"id": "8", "funded_amnt": "1500", "grade": "B", "sub_grade": "B2"}, {"id": "9", "addr_state": None},
        {"id": "Total funded"},
    ).write.parquet(f"{root}/accepted_loans.parquet")
    day = dt.datetime(2019, 1, 5, 12, tzinfo=dt.timezone.utc)
    spark.createDataFrame(
        [("p1", "7", day, day, 10, "ACH"), ("p2", "7", day, day, 20, "ACH"), ("p3", "8", day, day, 30, "ACH"),
         ("p4", "lost", day, day, 40, "ACH"), ("p5", "lost", day, day, 40, "ACH"), ("p6", None, day, day, 40, "ACH")],
        "payment_id string, loan_id string, paid_at timestamp, received_at timestamp, amount int, channel string",
    ).withColumn("amount", F.col("amount").cast("decimal(12,2)")).write.parquet(f"{root}/payments.parquet")
    spark.createDataFrame([("9",), ("gone",)], "loan_id string").write.parquet(f"{root}/loan_snapshots.parquet")
    return root


def test_duplicates_grain_and_business_rule(spark, book):
    assert [tuple(r) for r in jobs.duplicate_loan_records(spark, book).collect()] == [("7", 2, 2, 2)]
    grain = {r["table_name"]: tuple(r)[1:] for r in jobs.grain_check(spark, book).collect()}
    assert grain == {"accepted_loans": (5, 4, 0, False), "stg_loans": (4, 3, 0, False)}
    broken = jobs.check_funded_not_above_requested(spark, book).collect()
    assert [(r["loan_id"], int(r["funded_amount"])) for r in broken] == [("8", 1500)]


def test_orphan_keys(spark, book):
    found = {tuple(r) for r in jobs.check_relationships(spark, book).collect()}
    assert found == {("payments.loan_id", "lost", 2), ("loan_snapshots.loan_id", "gone", 1)}


def test_profiles(spark, book):
    exact = {r["column_name"]: r for r in jobs.column_profile(spark, book).collect()}
    near = {r["column_name"]: r for r in jobs.approx_column_profile(spark, book).collect()}
    assert len(exact) == len(near) == 25
    state = exact["state_code"]
    assert (state["row_count"], state["null_count"], state["null_rate"], state["distinct_count"]) == (4, 1, 0.25, 1)
    assert exact["loan_id"]["distinct_count"] == 3 and near["loan_id"]["approx_distinct"] == 3


@pytest.mark.parametrize("change, column, check", [
    ({"id": "2"}, "loan_id", "unique"),
    ({"loan_amnt": "1,250"}, "loan_amount", "not_null"),
    ({"term": "n/a"}, "term_months", "not_null"),
    ({"term": " 48 months"}, "term_months", "accepted_values"),
    ({"issue_d": "2018-12-01"}, "issued_at", "not_null"),
    ({"grade": ""}, "grade", "not_null"),
    ({"grade": "H"}, "grade", "accepted_values"),
])
def test_each_fault_fails_its_test_only(spark, change, column, check):
    report = quality.run_data_tests({"stg_loans": staging.stg_loans(raw_loans(spark, {}, change))}).collect()
    assert [(r["column_name"], r["check_name"], r["failures"]) for r in report if not r["passed"]] == [(column, check, 1)]


def test_failed_candidate_stays_unseen(spark, tmp_path):
    root = str(tmp_path)
    for raw, passed in ((raw_loans(spark, {}), True), (raw_loans(spark, {}, {}, {"grade": "H"}), False)):
        report = quality.publish_if_valid(spark, {"stg_loans": staging.stg_loans(raw)}, root).collect()
        assert [(r["failed_checks"], r["published"]) for r in report] == [(0 if passed else 1, passed)]
        assert publish.read_published(spark, root, "stg_loans").count() == 1


def test_models_are_published_together(spark, tmp_path):
    root, old, new = str(tmp_path), {}, {}
    for paths, rows in ((old, 1), (new, 2)):
        for model in ("a", "b"):
            paths[model], _ = publish.write_candidate(spark.range(rows), root, model)
    publish.publish(spark, root, old)
    seen = lambda: [publish.read_published(spark, root, m).count() for m in ("a", "b")]
    assert seen() == [1, 1] and publish.read_published(spark, root, "c") is None
    publish.publish(spark, root, new)
    assert seen() == [2, 2]


@pytest.mark.parametrize("name, members", [
    ("dim_grade", {("A", "A1"), ("B", "B2")}), ("dim_purpose", {("car",)}), ("dim_state", {("CA",), (None,)}),
    ("dim_loan_status", {("Fully Paid",), ("Current",)}), ("dim_borrower", {(None, None, None, None)}),
])
def test_dimension_members(spark, book, name, members):
    rows = getattr(jobs, name)(spark, book).collect()
    assert {tuple(r)[1:] for r in rows} == members
    assert len({r[0] for r in rows}) == len(rows) == len(members)


def test_star_schema_resolves(spark, book):
    counts = {r["table_name"]: r["row_count"] for r in jobs.build_loan_star_schema(spark, book).collect()}
    assert counts == {"dim_grade": 2, "dim_purpose": 1, "dim_state": 2, "dim_loan_status": 2, "dim_borrower": 1,
                      "fct_loans": 3, "dim_date": 7670}
    fact = {r["loan_id"]: r for r in jobs.fct_loans(spark, book).collect()}
    assert fact["7"]["issued_date_key"] == 20180101 and len(fact) == 3
    report = jobs.check_star_schema(spark, book).collect()
    assert len(report) == 13 and all(r["passed"] for r in report)


def test_approximate_reports(spark, book):
    quantiles = {r["grade"]: (r["payments"], int(r["p50"]), int(r["p99"]))
                 for r in jobs.approx_payment_quantiles(spark, book).collect()}
    assert quantiles == {"A": (2, 10, 20), "B": (1, 30, 30)}
    month = jobs.approx_monthly_paying_loans(spark, book).collect()
    assert [(r["payments"], r["paying_loans"]) for r in month] == [(5, 3.0)]


def test_schedule_repays_the_loan(spark, book):
    plan = jobs.amortization_schedule(spark, book).where("loan_id = '7'").orderBy("due_month").collect()
    assert len(plan) == 36 and plan[0]["opening_balance"] == 1000 and plan[-1]["closing_balance"] == pytest.approx(0, abs=1e-6)
    assert plan[0]["interest"] == pytest.approx(10)  # one percent a month
    assert sum(r["principal"] for r in plan) == pytest.approx(1000)


def test_losses_and_column_fill(spark):
    off = {"loan_status": "Charged Off", "total_rec_prncp": "300", "recoveries": "50", "collection_recovery_fee": "n/a"}
    raw = raw_loans(spark, {}, off, {"id": "Total funded"})
    row = outcomes.net_charge_off_losses(raw).collect()[0]
    assert (row["loans"], row["charged_off_loans"], row["principal_lost"], row["recovered"]) == (2, 1, 700, 50)
    assert row["net_loss"] == 650 and row["loss_rate"] == 0.325
    fill = {r["column_name"]: (r["records"], r["missing"], r["fill_rate"]) for r in quality.raw_column_fill(raw).collect()}
    assert len(fill) == 151
    assert (fill["id"], fill["recoveries"], fill["collection_recovery_fee"]) == ((2, 0, 1.0), (2, 1, 0.5), (2, 2, 0.0))


def snapshot(spark, snapshot_id, status):
    at = dt.datetime(2019, 5, 1, tzinfo=dt.timezone.utc)
    fields = ("7", snapshot_id, at, status, "1", "1", "Apr-2019", "1", "700")
    return spark.createDataFrame([fields], "loan_id string, snapshot_id bigint, extracted_at timestamp, " + ", ".join(
        f"{c} string" for c in servicing.SNAPSHOT_FIELDS))


def test_older_snapshot_merged_later_changes_nothing(spark, book):
    merged = servicing.merge_loan_snapshots(jobs.loans(spark, book), snapshot(spark, 2, "Late"))
    again = servicing.merge_loan_snapshots(merged, snapshot(spark, 1, "Current"))
    assert {r["loan_id"]: (r["loan_status"], r["snapshot_id"]) for r in again.collect()}["7"] == ("Late", 2)


def test_report_reads_only_its_columns(spark, book):
    plan = jobs.portfolio_summary(spark, book)._jdf.queryExecution().executedPlan().toString()
    scanned = plan[plan.index("FileScan parquet ["):].split("[")[1].split("]")[0]
    assert {c.split("#")[0] for c in scanned.split(",")} == {
        "id", "funded_amnt", "grade", "issue_d", "out_prncp", "total_pymnt", "source_file", "source_line"}


def test_checks_on_null_keys(spark):
    df = spark.createDataFrame([(None,), ("a",), ("a",), ("b",)], "k string")
    assert [tuple(r) for r in checks.check_unique(df, "k").collect()] == [("a", 2)]
    assert checks.check_not_null(df, "k").count() == 1
    assert [tuple(r) for r in checks.check_accepted_values(df, "k", ["a"]).collect()] == [("b", 1)]
