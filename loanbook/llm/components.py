"""Connected components of a large graph, by alternating star contractions on stored edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows of up to three numbers each that are sent whole to every executor; they fit into a heap of 750 MB.
MAX_SENT_ROWS = 2_000_000


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write to the shared folder and read back: cuts the lineage, and lets joins split hot keys."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_keys(keys: DataFrame, path: str) -> DataFrame:
    """``stored`` for rows of a few numbers that texts are joined with.

    Up to ``MAX_SENT_ROWS``, the keys go to the texts. Only with more keys are the texts shuffled to meet them.
    """
    keys = stored(keys, path)
    return F.broadcast(keys) if keys.count() <= MAX_SENT_ROWS else keys


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (a, b), where ``root`` is the component's smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node it knows. The
    number of rounds grows with the logarithm of the graph, and a hub's edges are split among tasks.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/edges")
    seen, turn = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), f"{folder}/large{turn}")
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        edges = stored(edges, f"{folder}/linked{turn}")
        least = stored(edges.groupBy("a").agg(F.min("b").alias("root")), f"{folder}/small{turn}")
        moved = edges.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(moved.unionByName(least.select("a", F.col("root").alias("b"))).distinct(), f"{folder}/edges{turn}")
