"""Incremental tables on small made-up rows, and the default-risk model's held-out quality."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_compare import data_root
from loanbook import jobs
from loanbook.plans import incremental, payments, risk

T = dt.datetime


def _dir(spark, name):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), f"{name}-{uuid.uuid4().hex}")


@pytest.mark.parametrize("fixed_ts", [False, True])
def test_append_with_lookback_and_rerun(spark, fixed_ts):
    # made-up loans: L3 is new and inside the lookback; L0 is new but issued before it, so it is missed
    target = _dir(spark, "loans")
    built = spark.createDataFrame([("L1", dt.date(2018, 9, 1)), ("L2", dt.date(2018, 6, 1))],
                                  "loan_id string, issued_at date")
    incremental.incremental_append(spark, built, target, "loan_id", "issued_at", lambda hw: hw)
    source = spark.createDataFrame(
        [("L1", dt.date(2018, 9, 1)), ("L2", dt.date(2018, 6, 1)), ("L3", dt.date(2018, 7, 1)),
         ("L0", dt.date(2018, 5, 31)), (None, dt.date(2018, 8, 1))],
        "loan_id string, issued_at date",
    )
    def lookback(hw):
        return F.add_months(hw, -3)

    after = incremental.incremental_append(spark, source, target, "loan_id", "issued_at", lookback, fixed_ts=fixed_ts)
    assert sorted(str(r[0]) for r in after.collect()) == ["L1", "L2", "L3", "None"]
    again = incremental.incremental_append(spark, source, target, "loan_id", "issued_at", lookback, fixed_ts=fixed_ts)
    assert again.count() == 4
    full = incremental.incremental_append(spark, source, target, "loan_id", "issued_at", lookback, full_refresh=True)
    assert full.count() == 5
    # the rebuild is a new generation; the earlier one's files are still there
    assert sorted(n for n in os.listdir(target) if n.startswith("generation=")) == ["generation=0", "generation=1"]


def test_insert_overwrite_keeps_untouched_partitions(spark):
    target = _dir(spark, "totals")
    pays = spark.createDataFrame(
        [("P1", "L1", T(2018, 11, 5), T(2018, 11, 5), Decimal("10.00"), "ACH"),
         ("P2", "L1", T(2018, 12, 5), T(2018, 12, 5), Decimal("20.00"), "ACH"),
         ("P3", "L1", T(2018, 12, 20), T(2019, 1, 2), Decimal("5.00"), "ACH"),
         ("P3", "L1", T(2018, 12, 20), T(2019, 1, 3), Decimal("5.00"), "ACH"),
         ("P4", None, T(2018, 10, 20), T(2019, 1, 2), Decimal("7.00"), "ACH")],
        "payment_id string, loan_id string, paid_at timestamp, received_at timestamp, amount decimal(12,2), channel string",
    )
    cut = T(2019, 1, 1)
    incremental.insert_overwrite(payments.loan_month_totals(pays.where(F.col("received_at") < cut)), target, "payment_month")
    nov = os.listdir(os.path.join(target, "payment_month=2018-11-01"))
    first = spark.read.parquet(target).select("loan_id", "payment_month", "payments", "total_paid").collect()
    incremental.insert_overwrite(incremental.touched_month_totals(pays, cut), target, "payment_month")
    assert os.listdir(os.path.join(target, "payment_month=2018-11-01")) == nov
    got = sorted((str(r["payment_month"]), r["payments"], r["total_paid"])
                 for r in incremental.read_overwritten(spark, target, "payment_month").collect())
    assert got == [("2018-11-01", 1, Decimal("10.00")), ("2018-12-01", 2, Decimal("25.00"))]
    # December's earlier totals are superseded, not deleted
    assert sorted(os.listdir(os.path.join(target, "payment_month=2018-12-01"))) == ["write=0", "write=1"]
    assert len(first) == 2


def test_default_risk_holdout_auc(spark):
    scores = jobs.default_risk_scores(spark, os.path.join(data_root(), "sf0.1"))
    holdout = scores.where("split = 'holdout'").groupBy("label").count().collect()
    assert all(r["count"] >= 100 for r in holdout)
    assert risk.holdout_auc(scores) >= 0.65
    bounds = scores.agg(F.min("default_score"), F.max("default_score"), F.count("*")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert bounds[2] == scores.select("loan_id").distinct().count()
