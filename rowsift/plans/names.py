"""Birth-name jobs.

Input is the birth-name line table, ingested by ``ingest_birth_names``; every
record is (id, name, year, gender, state, births) and ``births`` is summed,
never counted, because each record is already an aggregate. Names, genders
and states compare exactly as written ('f' is not 'F', 'Ada' is not ' Ada').

Each job is a function ``(spark, data_dir, **params) -> DataFrame``; the
``*_of`` functions hold the logic over an already ingested DataFrame so
several jobs can share one ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsift.functions.numbers import double_text
from rowsift.operators.aggregates import percentage, share_by, total
from rowsift.operators.ranking import best_per_group, top_k, top_k_per_group
from rowsift.session import work_path
from rowsift.sources import ingest as I
from rowsift.sources.sinks import write_single_text
from rowsift.sources.versions import next_version

#: The girl's name whose history the name jobs follow unless told otherwise.
DEFAULT_NAME = "Mary"
DEFAULT_YEAR = 1946
RECORD_COLUMNS = ["id", "name", "year", "gender", "state", "births"]


def _female(records: DataFrame) -> DataFrame:
    return records.filter(F.col("gender") == "F")


# --- the core questions -------------------------------------------------

def rarest_female_of(records: DataFrame) -> DataFrame:
    sums = _female(records).groupBy("name").agg(F.sum("births").alias("total_births"))
    return top_k(sums, ["total_births", "name"], 1)


def top_male_of(records: DataFrame, k: int = 10) -> DataFrame:
    sums = records.filter(F.col("gender") == "M").groupBy("name") \
        .agg(F.sum("births").alias("total_births"))
    return top_k(sums, [F.col("total_births").desc(), F.col("name")], k)


def top_state_of(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    sums = records.filter(F.col("year") == year).groupBy("state") \
        .agg(F.sum("births").alias("total_births"))
    return top_k(sums, [F.col("total_births").desc(), F.col("state")], 1)


def female_by_year_of(records: DataFrame) -> DataFrame:
    return (_female(records).groupBy("year").agg(F.sum("births").alias("total_births"))
            .orderBy("year"))


def followed_name(records: DataFrame, name: str | None = None) -> str:
    """``name`` if given; else DEFAULT_NAME, or the most given girl's name where no girl has that one."""
    if name is not None:
        return name
    births = _female(records).groupBy("name").agg(F.sum("births").alias("births"))
    first = births.orderBy(F.desc(F.col("name") == DEFAULT_NAME), F.desc("births"), "name").first()
    return first["name"] if first else DEFAULT_NAME


def share_by_year_of(records: DataFrame, name: str) -> DataFrame:
    return share_by(_female(records), ["year"], F.col("name") == name,
                    weight=F.col("births")).orderBy("year")


def total_births_of(records: DataFrame) -> DataFrame:
    return total(records, "births", "total_births")


def distinct_names_of(records: DataFrame) -> DataFrame:
    return records.agg(F.count_distinct("name").alias("n_names"))


def names_rarest_female(spark: SparkSession, data_dir: str) -> DataFrame:
    """The female name with the fewest births; ties to the smallest name."""
    return rarest_female_of(I.birth_names(spark, data_dir))


def names_top_male(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k male names with the most births, with their totals."""
    return top_male_of(I.birth_names(spark, data_dir), k)


def names_top_state(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The state with the most births in ``year``, all genders together."""
    return top_state_of(I.birth_names(spark, data_dir), year)


def names_female_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female births per year, in year order."""
    return female_by_year_of(I.birth_names(spark, data_dir))


def names_share_by_year(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """A female name's percentage of each year's female births, in year order."""
    records = I.birth_names(spark, data_dir)
    return share_by_year_of(records, followed_name(records, name))


def names_total_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """All births of all valid records (0 without records)."""
    return total_births_of(I.birth_names(spark, data_dir))


def names_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exact name strings, any gender."""
    return distinct_names_of(I.birth_names(spark, data_dir))


def names_report(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The program's scalar answers as one row, from one parse and one shuffle.

    A single grouping-sets aggregate groups the parsed records by name and by
    state at once (each record is expanded twice and pre-aggregated before the
    shuffle); one global aggregate then reads every answer off those groups.
    """
    records = I.birth_names(spark, data_dir).select(
        "name", "state", "births",
        (F.col("gender") == "F").alias("is_f"), (F.col("year") == year).alias("in_year"))
    births, is_f, in_year = F.col("births"), F.col("is_f"), F.col("in_year")
    groups = records.groupingSets([["name"], ["state"]], "name", "state").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"), F.sum(births).alias("births"),
        F.count(F.when(is_f, 1)).alias("n_f"), F.sum(F.when(is_f, births)).alias("births_f"),
        F.count(F.when(in_year, 1)).alias("n_y"), F.sum(F.when(in_year, births)).alias("births_y"))
    by_name = F.col("gid") == 1
    by_state = (F.col("gid") == 2) & (F.col("n_y") > 0)
    rarest = F.min(F.when(by_name & (F.col("n_f") > 0), F.struct("births_f", "name")))
    top = F.min(F.when(by_state, F.struct((-F.col("births_y")).alias("neg"), F.col("state"),
                                          F.col("births_y"))))
    return groups.agg(
        F.coalesce(F.sum(F.when(by_name, F.col("n"))), F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce(F.sum(F.when(by_name, F.col("births"))), F.lit(0)).cast("bigint").alias("total_births"),
        F.count(F.when(by_name, 1)).alias("n_names"),
        rarest.alias("__rarest"), top.alias("__top"),
    ).select("n_records", "total_births", "n_names",
             F.col("__rarest.name").alias("rarest_female"),
             F.col("__rarest.births_f").alias("rarest_female_births"),
             F.col("__top.state").alias("top_state"),
             F.col("__top.births_y").alias("top_state_births"))


# --- further questions over the same records -------------------------------

def names_births_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births and record counts per (state, year, gender)."""
    return I.birth_names(spark, data_dir).groupBy("state", "year", "gender").agg(
        F.sum("births").alias("total_births"), F.count(F.lit(1)).alias("n_records"))


def _fm_sums(records: DataFrame, keys: list[str]) -> DataFrame:
    return (records.filter(F.col("gender").isin("F", "M"))
            .groupBy(*keys, "gender", "name").agg(F.sum("births").alias("total_births")))


def names_top_per_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most given names per year, separately for girls and boys."""
    sums = _fm_sums(I.birth_names(spark, data_dir), ["year"])
    ranked = top_k_per_group(sums, ["year", "gender"],
                             [F.col("total_births").desc(), F.col("name")], k, rank_col="rank")
    return ranked.select("year", "gender", F.col("rank").cast("int"), "name", "total_births")


def names_top_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most given girl's and boy's name in each state over all years."""
    sums = _fm_sums(I.birth_names(spark, data_dir), ["state"])
    best = best_per_group(sums, ["state", "gender"], [F.col("total_births").desc(), F.col("name")])
    return best.select("state", "gender", "name", "total_births")


def _name_year_sums(records: DataFrame) -> DataFrame:
    return records.groupBy("name", "year").agg(F.sum("births").alias("total_births"))


def names_peak_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: its year with the most births (earliest on ties) and totals."""
    yearly = _name_year_sums(I.birth_names(spark, data_dir))
    best = F.max(F.struct(F.col("total_births"), (-F.col("year").cast("bigint")).alias("neg_year"), F.col("year")))
    return yearly.groupBy("name").agg(best.alias("__b"), F.sum("total_births").alias("total_births")) \
        .select("name", F.col("__b.year").alias("peak_year"),
                F.col("__b.total_births").alias("peak_births"), "total_births")


def names_unisex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with both 'F' and 'M' records: births per gender and female share."""
    records = I.birth_names(spark, data_dir)
    g = F.col("gender")
    agg = records.filter(g.isin("F", "M")).groupBy("name").agg(
        F.count(F.when(g == "F", 1)).alias("__nf"), F.count(F.when(g == "M", 1)).alias("__nm"),
        F.sum(F.when(g == "F", F.col("births"))).alias("female_births"),
        F.sum(F.when(g == "M", F.col("births"))).alias("male_births"))
    return agg.filter((F.col("__nf") > 0) & (F.col("__nm") > 0)).select(
        "name", "female_births", "male_births",
        percentage(F.col("female_births"), F.col("female_births") + F.col("male_births"))
        .alias("female_pct"))


def names_new_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many names have their first record in each year."""
    first = I.birth_names(spark, data_dir).groupBy("name").agg(F.min("year").alias("year"))
    return first.groupBy("year").agg(F.count(F.lit(1)).alias("n_new_names"))


def names_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names per (year, gender)."""
    return I.birth_names(spark, data_dir).groupBy("year", "gender") \
        .agg(F.count_distinct("name").alias("n_names"))


def names_share_by_state_year(spark: SparkSession, data_dir: str,
                              name: str | None = None) -> DataFrame:
    """A female name's percentage of female births per (state, year)."""
    records = I.birth_names(spark, data_dir)
    return share_by(_female(records), ["state", "year"],
                    F.col("name") == followed_name(records, name), weight=F.col("births"))


def names_rank_trajectory(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """A female name's rank per year (1 + names with strictly more births)."""
    records = I.birth_names(spark, data_dir)
    yearly = _female(records).groupBy("year", "name").agg(F.sum("births").alias("total_births"))
    target = yearly.filter(F.col("name") == followed_name(records, name)) \
        .select("year", F.col("total_births").alias("__mine"))
    # One row per year on the target side; AQE turns the join into a
    # broadcast at run time when that side is small, else it stays a
    # shuffle join on year.
    joined = yearly.join(target, "year")
    return joined.groupBy("year").agg(
        (F.count(F.when(F.col("total_births") > F.col("__mine"), 1)) + 1).alias("rank"),
        F.first("__mine").alias("total_births"),
        F.count(F.lit(1)).alias("n_names"))


def names_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (name, year): births and the change since the name's previous year."""
    yearly = _name_year_sums(I.birth_names(spark, data_dir))
    w = Window.partitionBy("name").orderBy("year")
    prev = F.lag(F.struct("year", "total_births")).over(w)
    return yearly.withColumn("__prev", prev).select(
        "name", "year", "total_births", F.col("__prev.year").alias("prev_year"),
        (F.col("total_births") - F.col("__prev.total_births")).alias("delta"))


def names_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records (all six fields equal) that occur on two or more lines."""
    return (I.birth_names(spark, data_dir).groupBy(*RECORD_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n_lines")).filter(F.col("n_lines") >= 2))


# --- approximate answers -----------------------------------------------------

def names_approx_distinct(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct names."""
    return I.birth_names(spark, data_dir).agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("n_names_estimate"))


def names_approx_top_male(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most given boy's names with their totals.

    The per-name totals come from a partial-then-final hash aggregate, which
    moves one row per name and task, so the exact answer costs no more than a
    sketch would here and its error is zero, inside any error bound.
    """
    exact = top_male_of(I.birth_names(spark, data_dir), k)
    return exact.select("name", F.col("total_births").cast("double").alias("total_estimate"))


def names_births_quantiles(spark: SparkSession, data_dir: str,
                           quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of births per record by gender (rank error 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = (I.birth_names(spark, data_dir).filter(F.col("gender").isin("F", "M"))
           .groupBy("gender").agg(F.percentile_approx("births", list(quantiles), accuracy).alias("__v")))
    return est.select("gender", F.inline(F.arrays_zip(qs.alias("q"), F.col("__v").alias("births_q"))))


# --- normalisation, merges and exports ---------------------------------------

def names_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose NFC, trimmed, lower-cased forms coincide with another spelling.

    Only distinct names go through Python (for Unicode NFC); records are first
    reduced to one row per name by a partial aggregate.
    """
    from rowsift.functions.unicode import fold_name

    per_name = I.birth_names(spark, data_dir).groupBy("name").agg(F.sum("births").alias("births"))
    folded = per_name.withColumn("norm_name", fold_name(F.col("name")))
    groups = folded.groupBy("norm_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_spellings"),
        F.array_sort(F.collect_list("name")).alias("spellings"),
        F.sum("births").alias("total_births"))
    return groups.filter(F.col("n_spellings") >= 2)


def names_upsert_by_id(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all birth-name lines into a table keyed by id; the last line wins.

    Lines apply in (source_file, line_no) order. The table keeps each id's
    winning line position, so merging the same lines again, or in batches
    in the same order, leaves it unchanged.
    """
    table_dir = table_dir or work_path(spark, "names_by_id")
    records = I.birth_names(spark, data_dir)
    merged = merge_by_id(spark, records, table_dir)
    return merged.select(*RECORD_COLUMNS)


def merge_by_id(spark: SparkSession, records: DataFrame, table_dir: str) -> DataFrame:
    """Upsert ingested birth-name records into the versioned table at ``table_dir``."""
    from rowsift.operators.upsert import merge_into_table

    return merge_into_table(spark, records.select("source_file", "line_no", *RECORD_COLUMNS),
                            table_dir, key=["id"], order=["source_file", "line_no"])


def names_share_export(spark: SparkSession, data_dir: str, name: str | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Write a name's yearly female share as one ordered 'year,percent' text file.

    The file is a new version in ``output_dir`` and takes the place of an earlier one;
    nothing follows the comma where a year has no share. Returns the file's lines read
    back: (line_no, year, line).
    """
    output_dir = next_version(spark, output_dir or work_path(spark, "names_share_export"))
    records = I.birth_names(spark, data_dir)
    shares = share_by_year_of(records, followed_name(records, name))
    lines = shares.select("year", F.concat(F.col("year").cast("string"), F.lit(","),
                                           F.coalesce(double_text(F.col("pct")), F.lit(""))).alias("line"))
    write_single_text(lines, output_dir, order=["year"])
    back = spark.read.text(output_dir).select(F.col("value").alias("line"))
    back = back.withColumn("year", F.split(F.col("line"), ",").getItem(0).cast("int"))
    return back.select(F.row_number().over(Window.orderBy("year")).cast("bigint").alias("line_no"),
                       "year", "line")


__all__ = [n for n in dir() if n.startswith("names_")]
