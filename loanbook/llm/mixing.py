"""Mixing to target weights: how often each document should be read so that domains reach their token shares.

Domains are soft. A naive Bayes classifier, learned from a labelled table, gives every document its probability of
each domain, so a half French, half English text counts for both. Nonnegative reading rates are then fitted by
projected gradient steps on a least-squares objective: the expected domain totals should match the targets, and
rates should stay near 1. The gradient of a document's rate depends on the document only through its domain
probabilities, so the accumulated steps are one number per domain; each step is one aggregation over a stored table,
and the rates themselves never leave the executors.

Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import new_work_dir, read_table

#: Wanted shares of all tokens, by language.
TARGETS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}
#: Most labelled documents that the classifier is learned from.
MAX_TRAINING_ROWS = 5000
WORD_BUCKETS = 4096
#: A document's evidence counts like that of this many words, which keeps mixed documents between domains.
EVIDENCE_WORDS = 20.0
#: Weight that keeps rates near 1, against matching the targets.
NEAR_ONE = 1e-3
MAX_STEPS = 60
TOLERANCE = 1e-4


def words_of(text: Column) -> Column:
    return F.split(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))), " ")


def bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("int")


def learn_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Log-likelihoods of every word bucket under each domain, from ``labelled`` (doc_id, domain).

    One row per bucket with a column per domain: at most ``WORD_BUCKETS`` rows. The sample is chosen by a hash of the
    id; domains outside ``domains`` are not learned.
    """
    chosen = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(max_rows)
    words = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").select("domain", F.explode(words_of(F.col("text"))).alias("word"))
    counts = words.where("word <> ''").groupBy(bucket(F.col("word")).alias("bucket")).agg(*(F.count(F.when(F.col("domain") == d, 1)).alias(f"n{k}") for k, d in enumerate(domains)))
    every = docs.sparkSession.range(WORD_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(counts, "bucket", "left").fillna(0)
    totals = counts.agg(*(F.sum(f"n{k}").alias(f"t{k}") for k in range(len(domains))))
    return counts.crossJoin(F.broadcast(totals)).select("bucket", *(F.log((F.col(f"n{k}") + 0.5) / (F.col(f"t{k}") + 0.5 * WORD_BUCKETS)).alias(f"l{k}") for k in range(len(domains))))


def domain_posteriors(docs: DataFrame, model: DataFrame, domains: list[str]) -> DataFrame:
    """``(doc_id, n_tokens, p0, p1, ...)``: words and domain probabilities of every row of ``docs``.

    A text without words has no evidence and is equally likely of each domain; it holds no tokens either.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.select("row", "doc_id", F.explode_outer(words_of(F.col("text"))).alias("word"))
    rows = rows.withColumn("bucket", F.when(F.col("word") != "", bucket(F.col("word"))))
    sums = rows.join(F.broadcast(model), "bucket", "left").groupBy("row", "doc_id").agg(
        F.count("bucket").alias("n_tokens"), *(F.coalesce(F.sum(f"l{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(len(domains)))
    )
    weight = F.lit(EVIDENCE_WORDS) / F.greatest("n_tokens", F.lit(EVIDENCE_WORDS))
    top = F.greatest(*(F.col(f"s{k}") for k in range(len(domains)))) if len(domains) > 1 else F.col("s0")
    sums = sums.select("doc_id", "n_tokens", *(F.exp((F.col(f"s{k}") - top) * weight).alias(f"e{k}") for k in range(len(domains))))
    total = sum((F.col(f"e{k}") for k in range(len(domains))), F.lit(0.0))
    return sums.select("doc_id", "n_tokens", *((F.col(f"e{k}") / total).alias(f"p{k}") for k in range(len(domains))))


def rate(steps: list[float]) -> Column:
    """The rate after the accumulated gradient ``steps``, projected onto the nonnegative numbers."""
    return F.greatest(F.lit(0.0), F.lit(1.0) - sum((F.lit(float(s)) * F.col(f"p{k}") for k, s in enumerate(steps)), F.lit(0.0)))


def fit_rates(profiles: DataFrame, targets: list[float]) -> list[float]:
    """Accumulated gradient steps per domain, until the totals stop moving.

    A domain's step size is the inverse of its token share. As the probabilities of a document sum to 1, that never
    oversteps. A corpus without tokens keeps every rate at 1.
    """
    steps = [0.0] * len(targets)
    shares: list[float] = []
    for _ in range(MAX_STEPS):
        totals = profiles.agg(F.sum("n_tokens"), *(F.sum(rate(steps) * F.col("n_tokens") * F.col(f"p{k}")) for k in range(len(targets)))).first()
        if not totals[0]:
            return steps
        now = [t / totals[0] for t in totals[1:]]
        shares = shares or now
        slopes = [n - t - NEAR_ONE * s for n, t, s in zip(now, targets, steps)]
        if max(map(abs, slopes)) < TOLERANCE:
            return steps
        steps = [s + g / (share + NEAR_ONE) for s, g, share in zip(steps, slopes, shares)]
    return steps


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """One row per document: tokens, reading rate, likeliest domain and its probability of each domain.

    ``targets`` are scaled to sum to 1. Repeated rows get a rate each. Other columns of ``docs`` are not read.
    """
    domains = sorted(targets)
    wanted = [targets[d] / sum(targets.values()) for d in domains]
    path = new_work_dir(docs.sparkSession, "mixing")
    domain_posteriors(docs, learn_domains(docs, labelled, domains), domains).write.parquet(path)
    profiles = docs.sparkSession.read.parquet(path)
    best = F.greatest(*(F.struct(F.col(f"p{k}").alias("p"), F.lit(d).alias("domain")) for k, d in enumerate(domains))) if len(domains) > 1 else F.struct(F.col("p0").alias("p"), F.lit(domains[0]).alias("domain"))
    return profiles.select("doc_id", "n_tokens", rate(fit_rates(profiles, wanted)).alias("rate"), best["domain"].alias("domain"), *(F.col(f"p{k}").alias(f"p_{d}") for k, d in enumerate(domains)))


def reviewed_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled table of the language domains: documents that reviewers have labelled, with their language."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").alias("domain")).join(labels.select(F.col("doc_id").cast("long").alias("doc_id")), "doc_id", "left_semi")


def source_mixing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading rates that bring the languages of ``documents`` to their target shares."""
    docs = read_table(spark, base_dir, "documents")
    return mix_documents(docs, reviewed_languages(docs, read_table(spark, base_dir, "labels")))
