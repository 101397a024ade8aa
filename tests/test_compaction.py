"""Compacted tables read the same as before, stay open to later batches and need no superseded file."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from loanbook.plans import incremental, servicing
from loanbook.session import new_work_dir


def files(df) -> set[str]:
    """Files that a scan opens: those of its partitions that the plan's filters leave."""
    return {r[0] for r in df.select("_metadata.file_path").distinct().collect()}


def months(spark, *rows):
    return spark.createDataFrame([(loan, month and dt.date(2019, month, 1), total) for loan, month, total in rows], "loan_id string, payment_month date, total int")


def test_overwritten_months(spark):
    path = new_work_dir(spark, "totals")
    read = lambda: sorted((r.loan_id, r.payment_month and r.payment_month.month, r.total) for r in incremental.read_overwritten(spark, path, "payment_month").collect())
    for total in range(12):
        incremental.insert_overwrite(months(spark, ("a", 1, total), ("a", 2 + total % 2, total), ("b", None, total)), path, "payment_month")
    expected = sorted([("a", 1, 11), ("a", 2, 10), ("a", 3, 11)]) + [("b", None, 11)]
    assert read() == expected
    assert incremental.compact_overwritten(spark, path, "payment_month") and read() == expected
    assert len(files(incremental.read_overwritten(spark, path, "payment_month"))) == 4
    assert not incremental.compact_overwritten(spark, path, "payment_month")
    incremental.insert_overwrite(months(spark, ("c", 3, 7), ("b", None, 8)), path, "payment_month")
    assert read() == [("a", 1, 11), ("a", 2, 10), ("b", None, 8), ("c", 3, 7)]
    assert incremental.compact_overwritten(spark, path, "payment_month") and len(read()) == 4


def versions(spark, *rows):
    """Servicing versions (loan, day, status), with every other field missing."""
    at = lambda day: dt.datetime(2019, 5, day, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(loan, day, at(day), status, *[None] * 5) for loan, day, status in rows], "loan_id string, snapshot_id bigint, extracted_at timestamp, "
                                 + ", ".join(f"{c} string" for c in servicing.SNAPSHOT_FIELDS))


@pytest.fixture
def loans(spark):
    missing = [F.lit(None).cast(t).alias(c) for c, t in zip(servicing.SERVICED_COLUMNS[1:], ("decimal(14,2)", "decimal(14,2)", "date", "decimal(12,2)", "int"))]
    return spark.createDataFrame([("a", "New"), ("b", "New"), ("c", "New")], "loan_id string, loan_status string").select("*", *missing)
