"""Session-level helpers: the shared work folder, UTC handling and table reads.

Jobs write their tables under the folder that the cluster names in ``spark.checkpoint.dir``; that folder
is shared by all executors, so written tables and checkpoints survive the loss of any one machine.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; loanbook jobs write their tables to that shared folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/loanbook/{name}/{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Loan-book dates are UTC calendar dates; pin the session time zone so every date cast agrees."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run the enclosed code with one session setting changed, then put the earlier value back."""
    earlier = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if earlier is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, earlier)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
