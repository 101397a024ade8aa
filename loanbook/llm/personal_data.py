"""Personal data: fixed patterns, plus candidate spans that boosted trees accept.

Fixed patterns with checks (address parts, checksums, digit counts) find what is certain. High-recall generators
also propose loosely written numbers and addresses, which may overlap the fixed spans. Gradient-boosted trees learn
from the format and context of the certain and of the failed candidates, and a threshold that is calibrated on
held-out candidates selects further spans.

Everything is DataFrame functions and Spark ML's trees. Positions come from the lengths of the text between
matches, summed along each text, so long texts need no array of positions. The patterns never retry inside a run of
characters they have given up on, so their time is linear in the text.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.components import stored
from loanbook.session import new_work_dir, read_table

#: Fixed kinds in the order in which spans are listed, with their patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-][A-Za-z0-9.-]*?(?![A-Za-z0-9-]|\.[A-Za-z0-9-])",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?=[ -]?[0-9])[0-9 -]*?(?![0-9]|[ -][0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Generators of loosely written candidates: runs of digits and their separators, and spelled-out addresses.
GENERATORS = {
    "number": r"(?<![0-9A-Za-z])[(]?[0-9][0-9 ()./-]{5,40}[0-9](?![0-9A-Za-z])",
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64} ?[(\[]?(?:at|AT|@)[)\]]? ?[A-Za-z0-9-]{1,63}(?: ?[(\[]?(?:dot|DOT)[)\]]? ?|\.)[A-Za-z]{2,24}(?![A-Za-z0-9])",
}
KINDS = [*PATTERNS, *GENERATORS]
#: The precision that the threshold keeps on held-out candidates.
MIN_PRECISION = 0.95

_FEATURES = ["size", "digits", "groups", "longest", "brackets", "dots", "dashes", "spaces", "letters", "at", "named", "inside"]
_CUE = r"(?i)(phone|tel|call|fax|mobile|mail|contact|card|account|ssn|ip|address|write|reach)[^A-Za-z]{0,12}$"


def valid(kind: Column, match: Column) -> Column:
    """Whether a fixed pattern's match passes its check."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, k: d.cast("int") * (1 + k % 2))
    luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(F.when(d > 9, d - 9).otherwise(d), F.lit(0))) % 10 == 0
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"))
        .when(kind == "card", F.when(F.length(digits).between(16, 19), luhn).otherwise(False))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(False)
    )


def candidates(docs: DataFrame) -> DataFrame:
    """``(key, kind, start, end, match, left, right)`` of every match, in code points, end exclusive."""
    could = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+"), "address": F.col("text").rlike(r"(?i)@|\bat\b[)\]]? ?[a-z0-9-]+ ?[(\[]?dot\b")}
    numeric = F.col("text").rlike("[0-9]")

    def found(kind: str, pattern: str) -> Column:
        pieces = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"))
        return F.when(could.get(kind, numeric) & F.col("text").rlike(pattern), F.struct(F.lit(kind).alias("kind"), pieces.alias("pieces")))

    lists = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.explode(F.array_compact(F.array(*(found(k, p) for k, p in {**PATTERNS, **GENERATORS}.items())))).alias("of"))
    # Kind and pieces become columns first, so that the exploded rows do not each carry the whole array.
    pieces = lists.select("key", "of.kind", "of.pieces").select("key", "kind", F.posexplode("pieces").alias("number", "piece"))
    pieces = pieces.select(
        "key", "kind", "number", F.col("piece.match").alias("match"), F.length("piece.gap").alias("gap"),
        F.right("piece.gap", F.lit(24)).alias("left"), F.left("piece.gap", F.lit(1)).alias("head"),
    ).distinct()  # rows that are repeated as a whole share their spans
    along = Window.partitionBy("key", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(along)
    return pieces.select("key", "kind", (end - F.length("match")).alias("start"), end.alias("end"), "match", "left", F.lead("head").over(along).alias("right")).where("match is not null")


def with_features(spans: DataFrame) -> DataFrame:
    """Format and context of a candidate. What a fixed check decides on (the plus sign, the checksum) is left out."""
    count = lambda pattern: F.regexp_count("match", F.lit(pattern)).cast("double")
    groups = F.split(F.regexp_replace("match", "[^0-9]+", " "), " ")
    return spans.select(
        "*", F.length("match").cast("double").alias("size"), count("[0-9]").alias("digits"), count("[0-9]+").alias("groups"),
        F.array_max(F.transform(groups, F.length)).cast("double").alias("longest"), count("[()]").alias("brackets"), count(r"\.").alias("dots"),
        count("-").alias("dashes"), count(" ").alias("spaces"), count("[A-Za-z]").alias("letters"), count(r"@|\bat\b|\bAT\b").alias("at"),
        F.col("left").rlike(_CUE).cast("double").alias("named"), F.coalesce(F.col("right").rlike("[A-Za-z0-9]"), F.lit(False)).cast("double").alias("inside"),
    )


def known_formats(spans: DataFrame) -> DataFrame:
    """All matches of the fixed patterns, right or failed: one row for those alike in features, with their number as ``weight``.

    A quarter of the matches, chosen by hash, is ``held`` out.
    """
    held = F.xxhash64("key", "kind", "start") % 4 == 0
    known = with_features(spans.where(F.col("kind").isin(list(PATTERNS))))
    return known.groupBy(*_FEATURES, F.col("valid").cast("double").alias("label"), held.alias("held")).agg(F.count("*").cast("double").alias("weight"))


def accepted(spans: DataFrame, min_precision: float = MIN_PRECISION) -> DataFrame | None:
    """Generated candidates that the trees accept; None when there is nothing to learn from.

    The trees learn from all of the fixed patterns' matches that are not held out. The threshold is the lowest score
    from which on the held-out matches keep the precision.
    """
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    known = assembler.transform(stored(known_formats(spans), new_work_dir(spans.sparkSession, "known_formats")))
    train, held = known.where("not held"), known.where("held")
    counts = train.agg(F.sum("weight"), F.sum(F.col("label") * F.col("weight"))).first()
    if not counts[0] or counts[1] in (0, counts[0]):
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="weight").fit(train)
    scored = lambda df: model.transform(df).withColumn("p", F.floor(vector_to_array("probability")[1] * 50) / 50)
    bins = scored(held).groupBy("p").agg(F.sum("weight"), F.sum(F.col("label") * F.col("weight"))).collect()
    bins = sorted((tuple(r) for r in bins), reverse=True)
    threshold, all_rows, right = None, 0, 0
    for p, n, good in bins:
        all_rows, right = all_rows + n, right + good
        if right >= min_precision * all_rows:
            threshold = p
    if threshold is None:
        return None
    rows = assembler.transform(with_features(spans.where(F.col("kind").isin(list(GENERATORS)))))
    return scored(rows).where(F.col("p") >= max(threshold, 0.5)).select("key", "kind", "start", "end")


def without_overlaps(fixed: DataFrame, extra: DataFrame) -> DataFrame:
    """``extra`` spans that touch no fixed span and no earlier extra one."""
    both = fixed.select("key", "kind", "start", "end", F.lit(True).alias("fixed")).unionByName(extra.withColumn("fixed", F.lit(False)))
    order = Window.partitionBy("key").orderBy("start", F.desc("fixed"), "end", "kind")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("key").orderBy(F.desc("start"), "fixed", F.desc("end"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    marked = both.select("*", F.max("end").over(before).alias("reached"), F.min(F.when(F.col("fixed"), F.col("start"))).over(after).alias("next"))
    free = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce(F.col("next") >= F.col("end"), F.lit(True)))
    return marked.where(~F.col("fixed") & free).select("key", "kind", "start", "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts by kind, a digest of the fixed spans and the list of all spans.

    Missing and empty texts have no spans. Repeated rows each get their own output row with the same spans, and other
    columns of ``docs`` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = new_work_dir(docs.sparkSession, "personal_data")
    candidates(docs).withColumn("valid", valid(F.col("kind"), F.col("match"))).write.parquet(path)
    spans = docs.sparkSession.read.parquet(path)
    fixed = spans.where("valid").select("key", "kind", "start", "end")
    extra = accepted(spans)
    every = fixed if extra is None else fixed.unionByName(without_overlaps(fixed, extra))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    per_doc = every.groupBy("key").agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "start", "end", "kind"))).alias("spans"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.place <= len(PATTERNS))
    count = lambda kind: F.coalesce(F.size(F.filter("spans", lambda s: s.kind == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")
    spans_of = F.coalesce("spans", F.array().cast("array<struct<place:bigint,start:bigint,end:bigint,kind:string>>"))
    return (
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key")).join(per_doc, "key", "left").withColumn("spans", spans_of)
        .select("doc_id", *(count(k) for k in PATTERNS), F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
    )


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document of ``documents``."""
    return find_personal_data(read_table(spark, base_dir, "documents"))
