"""Samples documents so that sources, languages and topics reach target weights.

Tokens are summed by source, language and topic. Iterative proportional fitting
rakes these sums to the targets of one column after another until all hold. A
document is then drawn with the probability that brings its cell to its new weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsift.session import work_path

#: Phrases that show what a text is about; the first topic with a match counts.
TOPICS = {
    "licence": ["icensed under", "License", "Copyright"],
    "contact": ["http://", "https://", "@"],
    "table": [" | ", "\t"],
}
MARGINS = ["source", "lang", "topic"]


def topic(text: Column, topics: dict[str, list[str]] = TOPICS) -> Column:
    """The first topic of which the text has a phrase, else ``prose``; null for a null text."""
    found = F.when(text.isNull(), None)
    for name, phrases in topics.items():
        match = F.lit(False)
        for phrase in phrases:
            match |= F.contains(text, F.lit(phrase))
        found = found.when(match, name)
    return found.otherwise("prose")


def mix_documents(docs: DataFrame, share: float | None = 0.3, evenness: float = 0.3,
                  targets: dict[str, dict[str, float]] | None = None, seed: int = 0, slack: float = 0.005) -> DataFrame:
    """Draws documents with about ``share`` of all tokens, in the target mixture.

    Without a ``share``, as many are drawn as the targets allow. The cells that are scarcest
    for their weight are drawn whole; together they miss ``slack`` of the whole weight at
    most, so a few stray documents don't hold back all others.

    ``targets`` gives weights for values of source, lang or topic (0 for others). For
    a column without targets, a value's weight is its share of tokens to the power
    1 - ``evenness``: 0 keeps the mixture, 1 makes all values equal. Returns a row
    for each row of ``docs``: doc_id, source, lang, topic, n_tokens (words),
    probability and sampled. Null is a value like any other. No document is drawn
    twice: where a cell has too few tokens for its weight, all its documents are
    drawn and the others make up for it. A row's draw depends on its doc_id and
    columns above, so repeated rows share it. A text without words has the
    probability of its cell, and a cell without words is not drawn. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = work_path(spark, "document-tokens")
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != ""))
    docs.select("doc_id", "source", "lang", topic(F.col("text")).alias("topic"), words.cast("long").alias("n_tokens")) \
        .write.parquet(path)
    rows = spark.read.parquet(path)
    cells = _probabilities(_rake(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), evenness, targets), share, slack)
    cells = cells.select(*(F.col(c).alias(f"_{c}") for c in MARGINS), "probability")
    same = [rows[c].eqNullSafe(cells[f"_{c}"]) for c in MARGINS]
    draw = F.pmod(F.xxhash64("doc_id", *MARGINS, "n_tokens", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    return rows.join(cells, same[0] & same[1] & same[2]) \
        .select("doc_id", *MARGINS, "n_tokens", "probability", (draw < F.col("probability")).alias("sampled"))


def _rake(cells: DataFrame, evenness: float, targets: dict[str, dict[str, float]] | None,
          tolerance: float = 1e-4, rounds: int = 12) -> DataFrame:
    """Adds to each cell its weight; all weights sum to 1.

    The cells are a table of categories, not of documents, and fit one partition, so
    that raking shuffles nothing. Targets that contradict each other can't all hold;
    ``rounds`` of five sweeps then end the fitting.
    """
    spark = cells.sparkSession
    total = F.sum("tokens").over(Window.partitionBy())
    cells = cells.coalesce(1).withColumn("weight", F.col("tokens") / F.nullif(total, F.lit(0)))
    for column in MARGINS:
        wanted = (targets or {}).get(column)
        if wanted:
            goal = F.coalesce(F.create_map(*(F.lit(x) for kv in wanted.items() for x in kv))[F.col(column)], F.lit(0.0))
        else:
            goal = F.pow(F.sum("weight").over(Window.partitionBy(column)), F.lit(1.0 - evenness))
        # The goals of the values that occur sum to 1.
        cells = cells.withColumn("goal", goal) \
            .withColumn("_first", F.row_number().over(Window.partitionBy(column).orderBy(*MARGINS)) == 1) \
            .withColumn(f"{column}_goal", F.col("goal") / F.nullif(
                F.sum(F.when(F.col("_first"), F.col("goal"))).over(Window.partitionBy()), F.lit(0.0))) \
            .drop("goal", "_first")
    for _ in range(rounds):
        for _ in range(5):
            for column in MARGINS:
                now = F.sum("weight").over(Window.partitionBy(column))
                cells = cells.withColumn("weight", F.coalesce(
                    F.col("weight") * F.col(f"{column}_goal") / F.nullif(now, F.lit(0.0)), F.lit(0.0)))
        path = work_path(spark, "raked-cells")
        cells.write.parquet(path)
        cells = spark.read.parquet(path).coalesce(1)
        off = [F.abs(F.sum("weight").over(Window.partitionBy(c)) - F.col(f"{c}_goal")) for c in MARGINS]
        if (cells.select(F.greatest(*off).alias("off")).agg(F.max("off")).first()[0] or 0) <= tolerance:
            break
    return cells.select(*MARGINS, "tokens", "weight")


def _probabilities(cells: DataFrame, share: float | None, slack: float) -> DataFrame:
    """Adds the probability at which a cell's documents are drawn: in proportion to
    weight / tokens, at most 1, and such that ``share`` of all tokens is expected, or the
    most with which cells drawn whole miss at most ``slack`` of the weight."""
    order = Window.partitionBy().orderBy(F.desc("need"), *MARGINS)
    above = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    sized = cells.withColumn("need", F.coalesce(F.col("weight") / F.nullif(F.col("tokens"), F.lit(0)), F.lit(0.0)))
    if share is None:
        # With k cells drawn whole, the scale s misses their weight less their tokens / s.
        so_far = order.rowsBetween(Window.unboundedPreceding, 0)
        missing = F.sum("weight").over(so_far) - slack
        sized = sized.withColumn("most", F.when(missing > 1e-9, F.sum("tokens").over(so_far) / missing))
        return _at_scale(sized, F.min("most").over(Window.partitionBy()))
    wanted = share * F.sum("tokens").over(Window.partitionBy())
    # If all cells above a cell are drawn whole, the rest of the tokens is for it and those below.
    factor = (wanted - F.coalesce(F.sum("tokens").over(above), F.lit(0))) \
        / F.nullif(F.sum("weight").over(onward), F.lit(0.0))
    sized = sized.withColumn("factor", factor)
    fits = F.when(F.col("factor") * F.col("need") <= 1, F.struct((-F.col("need")).alias("rank"), "factor"))
    return _at_scale(sized, F.min(fits).over(Window.partitionBy())["factor"])


def _at_scale(cells: DataFrame, scale: Column) -> DataFrame:
    return cells.withColumn("scale", scale) \
        .withColumn("probability", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(F.col("scale") * F.col("need"), F.lit(1.0)))))
