"""Incremental tables: append-only growth with a lookback, and month partitions rewritten in place.

* :func:`incremental_append` adds rows whose key the target lacks, reading only the source rows at or
  after the target's high-water mark minus a lookback (late rows inside the lookback are caught);
  existing target rows never change. An empty target or ``full_refresh`` rebuilds it from everything
  as a new generation of the target.
* :func:`insert_overwrite` replaces exactly the partitions present in its input by writing them anew
  beside the old ones; :func:`read_overwritten` reads each partition at its newest write, so untouched
  partitions keep their files and nothing is deleted.
* :func:`touched_month_totals` recomputes loan-month payment totals only for months that new arrivals
  touched; together with :func:`insert_overwrite` the table stays equal to a full recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import compaction
from loanbook.plans import payments as P


def _read_target(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


GENERATION = "generation"


def current_generation(spark: SparkSession, target_path: str) -> tuple[DataFrame | None, int | None]:
    """The target's rows of its newest generation, and that generation (None, None when empty)."""
    target = _read_target(spark, target_path)
    if target is None:
        return None, None
    newest = target.agg(F.max(GENERATION)).first()[0]
    if newest is None:
        return None, None
    return target.where(F.col(GENERATION) == newest).drop(GENERATION), newest


def _write_generation(df: DataFrame, target_path: str, generation: int) -> None:
    (df.withColumn(GENERATION, F.lit(generation).cast("bigint"))
       .write.mode("append").partitionBy(GENERATION).parquet(target_path))


def incremental_append(spark: SparkSession, source: DataFrame, target_path: str, key: str, ts: str,
                       lookback, full_refresh: bool = False, prepare=None, fixed_ts: bool = False) -> DataFrame:
    """Append source rows that are new by ``key``; return the target after the run.

    ``lookback`` maps the target's high-water mark (max ``ts``, one value to the driver) to the start of
    the source window, e.g. ``lambda hw: F.add_months(hw, -3)``. ``prepare`` (optional) turns the
    windowed source into target rows, so the window is cut before any expensive step such as a
    deduplication. The anti join is on the key only (NULL-safe), so a rerun appends nothing. Say
    ``fixed_ts`` when copies of a key always share ``ts``: a known row of the window then lies in the same
    window of the target, and an increment reads only that part of it.

    The target is stored as ``generation=<n>`` partitions and read at its newest generation: a first
    run or a full refresh writes a new generation from everything, so a rebuild never deletes the files
    readers may still be using, and an increment appends to the current generation.
    """
    prepare = prepare or (lambda df: df)
    target, generation = current_generation(spark, target_path)
    high = None if target is None else target.agg(F.max(ts)).first()[0]
    if full_refresh or high is None:
        fresh_generation = 0 if generation is None else generation + 1
        _write_generation(prepare(source), target_path, fresh_generation)
        return current_generation(spark, target_path)[0]
    start: Column = lookback(F.lit(high))
    window = prepare(source.where(F.col(ts) >= start))
    known = (target.where(F.col(ts) >= start) if fixed_ts else target).select(F.col(key).alias("_known_key"))
    # Null-safe: a row with a NULL key is appended once, not again on every run.
    fresh = window.join(known, window[key].eqNullSafe(known["_known_key"]), "left_anti")
    _write_generation(fresh.select(*target.columns), target_path, generation)
    return current_generation(spark, target_path)[0]


WRITE = "write"


def insert_overwrite(df: DataFrame, target_path: str, partition: str) -> None:
    """Replace the partitions present in ``df``; every other partition keeps its rows and files.

    Each call appends its rows as a new ``write=<n>`` sub-partition of the partitions it touches, and
    :func:`read_overwritten` shows each partition at its newest write. Replaced rows are superseded, not
    deleted, so a reader scanning the table while it is written never loses files.
    """
    existing = _read_target(df.sparkSession, target_path)
    newest = None if existing is None else existing.agg(F.max(WRITE)).first()[0]
    write = 0 if newest is None else newest + 1
    (df.withColumn(WRITE, F.lit(write).cast("bigint"))
       .repartition(partition)
       .write.mode("append")
       .partitionBy(partition, WRITE)
       .parquet(target_path))


def read_overwritten(spark: SparkSession, target_path: str, partition: str) -> DataFrame:
    """The rows of a table written by :func:`insert_overwrite`: each partition at its newest write.

    The newest writes come from partition values alone, one for each partition, and go into the scan as plain values.
    So superseded files are not opened, nor are any that a compaction covers.
    """
    through, path = compaction.compacted(spark, target_path)
    table = spark.read.parquet(target_path).where(F.col(WRITE) > through)
    newest: dict[int, list] = {}
    for row in table.groupBy(partition).agg(F.max(WRITE).alias(WRITE)).collect():
        newest.setdefault(row[WRITE], []).append(row[partition])
    current = F.lit(False)
    for write, values in newest.items():
        named = F.col(partition).isin([v for v in values if v is not None])
        current = current | ((F.col(WRITE) == write) & (named | F.col(partition).isNull() if None in values else named))
    later = table.where(current).drop(WRITE)
    if path is None:
        return later
    replaced = {v for values in newest.values() for v in values}
    kept = spark.read.parquet(path)
    if not replaced:
        return kept
    again = F.col(partition).isin([v for v in replaced if v is not None])
    unnamed = F.col(partition).isNull()
    kept = kept.where(~F.coalesce(again, F.lit(False)) & (~unnamed if None in replaced else F.lit(True)))
    return kept.unionByName(later)


def compact_overwritten(spark: SparkSession, target_path: str, partition: str) -> bool:
    """Rewrite the table's current rows as one table; False when nothing was written since the last time."""
    through, _ = compaction.compacted(spark, target_path)
    newest = spark.read.parquet(target_path).where(F.col(WRITE) > through).agg(F.max(WRITE)).first()[0]
    if newest is None:
        return False
    rows = read_overwritten(spark, target_path, partition).repartition(partition)
    compaction.record(spark, target_path, rows, newest, (partition,))
    return True


def touched_month_totals(payments: DataFrame, arrived_since) -> DataFrame:
    """Loan-month totals, in full, for the months of payments received at or after ``arrived_since``.

    The touched months are few (at most one per calendar month), so they are broadcast to a semi join
    that keeps every payment of those months before deduplication (copies of a payment share its
    ``paid_at``, hence its month); the totals then follow the batch rules exactly.
    """
    arrived = payments.where(F.col("received_at") >= F.lit(arrived_since)).where(F.col("loan_id").isNotNull())
    months = P.with_month(arrived).select("payment_month").distinct()
    scoped = P.with_month(payments).join(F.broadcast(months), "payment_month", "left_semi").drop("payment_month")
    return P.loan_month_totals(scoped).select("loan_id", "payment_month", "payments", "total_paid")
