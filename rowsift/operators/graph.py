"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsift.session import work_path


def component_labels(links: DataFrame) -> DataFrame:
    """Labels every node of ``links`` (a, b) with the smallest node it is connected to.

    Nodes can be of any type with an order; a link with a null end is ignored.
    Returns node and label. Alternates two steps until only stars are left: every node
    hands its larger neighbours to its smallest one, then its smaller neighbours.
    Paths shrink by half or more, so the steps grow with the logarithm of the
    longest chain. Each pair of steps is written to the shared folder. Links are joined
    by sorting, so the driver never holds them.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), "a", "b") \
        .toDF("a", "b", "x", "y").filter("x is not null and y is not null").select("a", "b").distinct()
    links = _written(links)
    while not _settled(links):
        apart = links.filter("a != b")
        both = apart.unionByName(apart.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        star = both.filter("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        kept = links.select("b", "b").toDF("a", "b")  # roots stay as nodes
        star = star.distinct()
        least = star.groupBy("a").agg(F.min("b").alias("m"))
        down = star.join(least.hint("merge"), "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = _written(down.select("l.a", "l.b").unionByName(kept.join(links.filter("a != b").select("a").hint("merge"), "a", "anti"))
                         .distinct())
    return _both_ends(links).groupBy("node").agg(F.min("b").alias("label"))


def _written(df: DataFrame) -> DataFrame:
    path = work_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _both_ends(links: DataFrame) -> DataFrame:
    """A row for each end of a link, with the link's smaller end."""
    return links.select("b", F.explode(F.array("a", "b")).alias("node"))


def _settled(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and then no larger one."""
    smaller = F.count_if(F.col("b") < F.col("node"))
    return _both_ends(links.filter("a != b")).groupBy("node").agg(smaller.alias("smaller"), F.count("*").alias("n")) \
        .filter("smaller > 1 or (smaller = 1 and n > 1)").isEmpty()
