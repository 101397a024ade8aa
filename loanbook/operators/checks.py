"""Data-quality checks. A check returns its violations as a DataFrame; zero rows is a pass.

Every check is a filter or a keyed aggregate, so it runs on executors with partial (map-side)
aggregation; only the small summary of a report ever needs to reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Non-NULL values of ``col`` outside ``values``, with counts; NULL passes."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(col).count()


def check_business_rule(df: DataFrame, rule: Column) -> DataFrame:
    """Rows that break ``rule``; rows where the rule evaluates to NULL are not reported."""
    return df.where(~rule)


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL child keys with no parent row, with the number of child rows holding each.

    Child rows are counted per key first (map-side combine absorbs hot keys), so the anti join
    shuffles one row per distinct key rather than one per child row.
    """
    counted = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("orphan_key")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    parents = parent.select(F.col(pk).alias("orphan_key")).where(F.col("orphan_key").isNotNull()).distinct()
    return counted.join(parents, "orphan_key", "left_anti")


def grain_check(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Total rows against the exact number of distinct non-NULL keys; grain holds when they agree."""
    k = F.col(key).cast("string")
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(k).alias("distinct_keys"),
        F.count_if(k.isNull()).alias("null_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "total_rows",
        "distinct_keys",
        "null_keys",
        ((F.col("null_keys") == 0) & (F.col("distinct_keys") == F.col("total_rows"))).alias("grain_holds"),
    )


def _unpivot_as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, NULLs, NULL rate and exact distinct non-NULL count.

    The table is unpivoted to (column, value) and deduplicated with a partial aggregate, so each task
    ships only its distinct values per column; text compares exactly, decimals by value (one scale per
    column, so their text form is canonical).
    """
    columns = list(columns or df.columns)
    per_value = _unpivot_as_text(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, pos int")
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    nulls = F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint")
    return (
        names.join(profile, "column_name", "left")
        .select(
            "column_name",
            rows.alias("row_count"),
            nulls.alias("null_count"),
            F.when(rows == 0, F.lit(0.0)).otherwise(nulls / rows).alias("null_rate"),
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
            "pos",
        )
        .orderBy("pos")
        .drop("pos")
    )


def approx_column_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Per column: exact rows and NULLs, HyperLogLog++ distinct estimate.

    The table is unpivoted to (column, value) and aggregated per column, so each task keeps one sketch
    per column and ships only those sketches to the merge; no values are shuffled. A single wide
    aggregate with one sketch per column would instead carry every sketch in one buffer row.
    """
    columns = list(columns or df.columns)
    per_column = _unpivot_as_text(df, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, pos int")
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    nulls = F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint")
    return (
        names.join(per_column, "column_name", "left")
        .select(
            "column_name",
            rows.alias("row_count"),
            nulls.alias("null_count"),
            F.when(rows == 0, F.lit(0.0)).otherwise(nulls / rows).alias("null_rate"),
            F.coalesce("approx_distinct", F.lit(0)).cast("double").alias("approx_distinct"),
            "pos",
        )
        .orderBy("pos")
        .drop("pos")
    )


def run_declared_tests(models: Mapping[str, DataFrame], tests: Sequence[tuple]) -> DataFrame:
    """Run (model, column, check, values) tests; one report row per test with failures and passed.

    Per model, all not_null and accepted_values tests share one aggregate pass; each unique test is
    one keyed aggregate. The report is a union of one-row DataFrames and stays lazy.
    """
    parts: list[DataFrame] = []
    for model, df in models.items():
        mine = [t for t in tests if t[0] == model]
        aggs, labels = [], []
        for i, (_, col, check, values) in enumerate(mine):
            c = F.col(col)
            if check == "not_null":
                aggs.append(F.count_if(c.isNull()).alias(f"f{i}"))
            elif check == "accepted_values":
                aggs.append(F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(values)), c)).alias(f"f{i}"))
            elif check == "unique":
                dup = check_unique(df, col).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(dup.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                                        F.lit(check).alias("check_name"), F.col("failures"), F.lit(i).alias("pos")))
                continue
            else:
                raise ValueError(f"unknown check {check!r}")
            labels.append((i, col, check))
        if aggs:
            one = df.agg(*aggs)
            stacked = ", ".join(f"'{col}', '{check}', CAST(f{i} AS BIGINT), {i}" for i, col, check in labels)
            parts.append(one.selectExpr(
                f"'{model}' AS model",
                f"stack({len(labels)}, {stacked}) AS (column_name, check_name, failures, pos)",
            ))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    order = {m: k for k, m in enumerate(models)}
    model_pos = F.create_map(*[x for m, k in order.items() for x in (F.lit(m), F.lit(k))])
    return report.select(
        "model", "column_name", "check_name", F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"), model_pos[F.col("model")].alias("_m"), "pos",
    ).orderBy("_m", "pos").drop("_m", "pos")
