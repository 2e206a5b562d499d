"""I-Match document fingerprints with randomised lexicons, in Spark expressions only.

Very common terms say nothing about a text and very rare ones are often slips, so
only terms in a band of document frequency count. Their hashes are sorted, and each
of several random subsets of the lexicon gives one hash of the terms it keeps. The
subsets differ in size: large ones show that texts are equal, small ones survive
edits, so the share of equal hashes tells how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsift.session import work_path

#: The lexicon is a bitmap: a term's hash names one of so many bits. It travels with
#: the rows, so it is small.
SLOTS = 1 << 18
#: A subset keeps terms whose hash has this many zero bits at one of these places.
ZERO_BITS = [2, 4, 6, 7, 8, 10, 12]
PLACES = [0, 8, 16, 24, 32, 40, 48]


def terms(text: Column) -> Column:
    """Hashes of the distinct words and numbers of a text, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(F.array_distinct(words), lambda w: F.xxhash64(w))


def build_lexicon(docs: DataFrame, least: float = 0.002, most: float = 0.05) -> DataFrame:
    """The terms found in a share of ``least`` to ``most`` of the texts, as one row with a bitmap.

    The band bounds the lexicon: texts of 300 terms allow 300 / ``least`` entries at
    most, however many texts there are. Terms that share a bit with one of the band
    count as in it, for every text alike. Null texts have no terms.
    """
    spark = docs.sparkSession
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    n = docs.count()
    slot = F.pmod("term", F.lit(SLOTS))
    words = counts.filter((F.col("count") >= least * n) & (F.col("count") <= most * n)) \
        .groupBy(F.floor(slot / 64).alias("at")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(term, {SLOTS}) % 64 as int))")).alias("bits"))
    path = work_path(spark, "lexicon")
    filled = spark.range(SLOTS // 64).withColumnRenamed("id", "at").join(words, "at", "left") \
        .select("at", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    filled.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "bits"))), lambda w: w["bits"]).alias("bitmap")) \
        .write.parquet(path)
    return spark.read.parquet(path)


def add_hashes(docs: DataFrame, lexicon: DataFrame, text: str = "text", name: str = "hashes") -> DataFrame:
    """Adds the hashes of the lexicon subsets for a text column; null counts as empty.

    A subset without terms of the text gives null. A text with fewer than five terms
    in the lexicon uses all its terms, and one without terms has the hash of its
    characters, so texts too short for the lexicon differ too.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    kept = F.col("_kept")
    docs = docs.withColumn("_terms", F.array_sort(terms(whole))) \
        .withColumn("_lexicon", lexicon.scalar()) \
        .withColumn("_kept", F.filter("_terms", lambda t: F.getbit(
            F.get("_lexicon", F.shiftright(F.pmod(t, F.lit(SLOTS)), 6).cast("int")), F.pmod(t, F.lit(64)).cast("int")) == 1)) \
        .drop("_lexicon")
    docs = docs.withColumn("_kept", F.when(F.size(kept) < 5, F.col("_terms")).otherwise(kept)).drop("_terms")
    hashes = [F.when(F.size(kept) == 0, F.hash(whole)).otherwise(F.hash(kept))]
    for zeros in ZERO_BITS:
        for place in PLACES:
            hashes.append(_subset_hash(kept, F.lit(((1 << zeros) - 1) << place)))
    return docs.withColumn(name, F.array(*hashes)).drop("_kept")


def _subset_hash(kept: Column, zeros: Column) -> Column:
    subset = F.filter(kept, lambda term: term.bitwiseAND(zeros) == 0)
    return F.nullif(F.hash(subset), F.hash(F.array().cast("array<long>")))


def fingerprint(hashes: Column) -> Column:
    """The hashes as text: eight hexadecimal digits each, ``-`` for an empty subset."""
    return F.concat_ws("", F.transform(hashes, lambda h: F.coalesce(
        F.lpad(F.lower(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0"), F.lit("-"))))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among the subsets that keep a term of either text."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    filled = F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x, y)), lambda h: h.isNotNull()))
    return F.when(filled > 0, equal / filled).otherwise(0.0)
