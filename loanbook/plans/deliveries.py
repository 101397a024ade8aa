"""What each delivery of the loan file brought: a running profile of the table, and changes to records sent before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions import cleaning as C
from loanbook.operators.compaction import read_if_written
from loanbook.plans.staging import raw_id, stg_loans
from loanbook.schemas import RAW_LOAN_COLUMNS, SOURCE_FILE, SOURCE_LINE, STG_LOAN_NAMES

#: Registers of a distinct-count sketch, as a power of two: a standard error of about 0.8%.
SKETCH_BITS = 14


def delivery_summaries(staged: DataFrame) -> DataFrame:
    """Per file and staged column: rows, NULLs and a sketch of the distinct values, all from one aggregate."""
    columns = [F.struct(
        F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count"),
        F.hll_sketch_agg(F.col(c).cast("string"), SKETCH_BITS).alias("sketch"),
    ) for c in STG_LOAN_NAMES]
    per_file = staged.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("row_count"), F.array(*columns).alias("columns"))
    return per_file.select(SOURCE_FILE, "row_count", F.inline("columns"))


def profile_deliveries(spark: SparkSession, raw: DataFrame, store: str) -> DataFrame:
    """Summarise the files that ``store`` does not know yet, and return the running profile from all summaries.

    Only new files are read. Each adds one small row per column to the store, and sketches of several files merge, so
    a value that many files hold counts once.
    """
    known = read_if_written(lambda: spark.read.parquet(store))
    names = [] if known is None else [r[0] for r in known.select(SOURCE_FILE).distinct().collect()]
    new = raw.where(~F.col(SOURCE_FILE).isin(names)) if names else raw
    delivery_summaries(stg_loans(new, keep_source=True)).coalesce(1).write.mode("append").parquet(store)
    so_far = Window.partitionBy("column_name").orderBy(SOURCE_FILE).rowsBetween(Window.unboundedPreceding, 0)
    return spark.read.parquet(store).select(
        SOURCE_FILE, "column_name", "row_count", "null_count",
        F.sum("row_count").over(so_far).alias("total_rows"), F.sum("null_count").over(so_far).alias("total_nulls"),
        F.hll_sketch_estimate("sketch").cast("double").alias("distinct_values"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("total_distinct"),
    )


def loan_record_changes(raw: DataFrame) -> DataFrame:
    """Each value that a later record of a loan changed, from what to what; missing-value tokens count as missing.

    Few loans are delivered again, so ids are counted first and only repeated ones carry all their fields along.
    """
    kept = raw.where(C.is_numeric(raw_id())).withColumn("loan_id", F.col("id"))
    repeated = kept.groupBy("loan_id").count().where("count > 1").select("loan_id")
    values = F.array(*[C.null_tokens(F.col(c)) for c in RAW_LOAN_COLUMNS])
    records = kept.join(repeated, "loan_id", "left_semi").select("loan_id", SOURCE_FILE, SOURCE_LINE, values.alias("new"))
    order = Window.partitionBy("loan_id").orderBy(SOURCE_FILE, SOURCE_LINE)
    pairs = records.withColumn("old", F.lag("new").over(order)).where("old IS NOT NULL")
    names = F.array(*map(F.lit, RAW_LOAN_COLUMNS))
    fields = pairs.select("loan_id", SOURCE_FILE, SOURCE_LINE, F.inline(F.arrays_zip(names.alias("column_name"), F.col("old").alias("old_value"), F.col("new").alias("new_value"))))
    return fields.toDF("loan_id", SOURCE_FILE, SOURCE_LINE, "column_name", "old_value", "new_value").where("NOT old_value <=> new_value")
