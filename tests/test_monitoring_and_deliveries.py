"""The monitoring mart, delivery profiles, record changes and the smoke load, against plain counts of their inputs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.operators import publish
from loanbook.plans import deliveries, monitoring
from loanbook.schemas import RAW_LOAN_COLUMNS
from loanbook.session import checkpoint_root, new_work_dir


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_mart_counts_each_signal(spark, folder, request):
    base = request.getfixturevalue(folder)
    months, latest = defaultdict(Counter), {}
    found = {
        "missed_months": (jobs.missed_payment_months, "due_month"), "shortfall_months": (jobs.payment_shortfall, "payment_month"),
        "multi_payment_months": (jobs.multi_payment_months, "payment_month"), "autopay_bursts": (jobs.autopay_loop_bursts, "burst_start"),
        "channel_shifts": (jobs.payment_channel_shift, "payment_month"),
    }
    for name, (job, month) in found.items():
        for r in job(spark, base).collect():
            day = r[month].date() if isinstance(r[month], dt.datetime) else r[month]
            months[r.loan_id][name] += 1
            latest[r.loan_id] = max(latest.get(r.loan_id, dt.date.min), day.replace(day=1))
    gaps = {}
    for r in sorted(jobs.loan_level_collections_gap(spark, base).collect(), key=lambda r: r.month):
        gaps[r.loan_id] = r.gap
    still_open = [r for r in jobs.merge_loan_snapshots(spark, base).collect() if r.loan_status is not None and not r.loan_status.endswith(("Fully Paid", "Charged Off"))]
    expected = {r.loan_id: (r.loan_status, r.outstanding_principal, r.version_at, *(months[r.loan_id][s] for s in monitoring.SIGNALS), latest.get(r.loan_id), gaps.get(r.loan_id)) for r in still_open}
    got = jobs.build_loan_monitoring_mart(spark, base, buckets=4).collect()
    assert {r.loan_id: tuple(r)[2:] for r in got} == expected and len(got) == len(expected) > 0
    published = publish.read_published(spark, f"{checkpoint_root(spark)}/loanbook/marts", "loan_monitoring")
    assert published.count() == len(expected)


def test_stored_signals_join_without_a_shuffle(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loans = spark.range(50).select(F.col("id").cast("string").alias("loan_id"), F.lit("A").alias("grade"), F.lit("Late").alias("loan_status"),
                                       F.lit(1).alias("outstanding_principal"), F.current_timestamp().alias("version_at"))
        signals = loans.select("loan_id", *[F.lit(1).alias(s) for s in monitoring.SIGNALS], F.current_date().alias("last_signal_month"))
        stored = [monitoring.stored_by_loan(df, new_work_dir(spark, "test"), 3) for df in (loans, signals, loans.select("loan_id", F.lit(5).alias("arrears")))]
        mart = monitoring.monitoring_mart(*stored)
        assert mart.count() == 50 and "Exchange" not in mart._jdf.queryExecution().sparkPlan().toString()
        assert "Exchange" not in mart._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def raw_records(spark, *records):
    """Made-up raw records: (file, line, id, changed fields)."""
    rows = [[(changes | {"id": i}).get(c) for c in RAW_LOAN_COLUMNS] + [file, line] for file, line, i, changes in records]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in RAW_LOAN_COLUMNS) + ", source_file string, source_line bigint")


def test_new_deliveries_need_only_their_own_rows(spark, small_dir):
    raw, store = spark.read.parquet(f"{small_dir}/accepted_loans.parquet"), new_work_dir(spark, "summaries")
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    deliveries.profile_deliveries(spark, raw.where(F.col("source_file").isin(names[:-2])), store)
    # The files profiled already come back empty: a second run must not read them.
    later = raw.where(F.col("source_file").isin(names[-2:]))
    history = {(r.source_file, r.column_name): r for r in deliveries.profile_deliveries(spark, later, store).collect()}
    last = max(f for f, _ in history)
    for r in jobs.column_profile(spark, small_dir).collect():
        total = history[last, r.column_name]
        assert (total.total_rows, total.total_nulls) == (r["row_count"], r["null_count"])
        assert abs(total.total_distinct - r["distinct_count"]) <= 0.05 * r["distinct_count"]
    assert deliveries.profile_deliveries(spark, raw, store).count() == len(history)


def test_changes_between_deliveries(spark):
    raw = raw_records(
        spark, ("a", 2, "1", {"grade": "A", "term": "n/a"}), ("a", 9, "1", {"grade": "A"}), ("b", 2, "1", {"grade": "a", "term": " 36"}), ("b", 3, "1", {"term": " 36"}),
        ("a", 3, "2", {"grade": "B"}), ("b", 4, "footer", {}), ("c", 4, "footer", {"grade": "x"}))
    changes = {tuple(r) for r in deliveries.loan_record_changes(raw).collect()}
    assert changes == {("1", "b", 2, "grade", "A", "a"), ("1", "b", 2, "term", None, " 36"), ("1", "b", 3, "grade", "a", None)}
