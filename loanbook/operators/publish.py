"""Materialising models: views, full-rebuild tables, and versioned publishing behind data tests.

Publishing never overwrites data that readers may be scanning. Each build writes a new version folder;
models become visible only when rows naming their versions are appended to the publish log, which Spark
commits as one new file. So models published together appear together, or not at all if the run ends
early. Readers resolve the newest logged version. This assumes one writer
per model and a store whose committed files are visible atomically (HDFS and most object stores with a
commit protocol); S3 without one cannot promise it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.compaction import read_if_written

_LOG_SCHEMA = "model string, version string, path string, published_at timestamp"


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model that is recomputed on every read (a temporary view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a model in full as a new Parquet table at ``path`` and return the stored table.

    ``path`` must not exist yet: a rebuild goes to a new folder, so files a reader may still be scanning
    are never replaced underneath it.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_candidate(df: DataFrame, root: str, model: str) -> tuple[str, DataFrame]:
    """Write a model build as a new, unpublished version; return its path and the stored rows."""
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = f"{root}/{model}/versions/{version}"
    df.write.mode("errorifexists").parquet(path)
    return path, df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """Make the given version of each model the one readers see, all at once."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(model, path.rsplit("/", 1)[-1], path, now) for model, path in paths.items()]
    if rows:
        spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_publish_log")


def published_path(spark: SparkSession, root: str, model: str) -> str | None:
    """Path of the newest published version of ``model``, or None when nothing was published."""
    log = read_if_written(lambda: spark.read.schema(_LOG_SCHEMA).json(f"{root}/_publish_log"))
    if log is None:
        return None
    newest = log.where(F.col("model") == model).orderBy(F.col("published_at").desc(), F.col("version").desc()).limit(1).collect()
    return newest[0]["path"] if newest else None


def read_published(spark: SparkSession, root: str, model: str) -> DataFrame | None:
    """The published rows of ``model``, or None when it was never published."""
    path = published_path(spark, root, model)
    return spark.read.parquet(path) if path else None
