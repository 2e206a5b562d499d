"""Mortality jobs.

Input is the mortality line table, ingested by ``ingest_deaths`` (all 37
fields validated, one row per death). Text codes compare exactly ('y' is not
'Y'); ``age`` is the raw value whatever ``age_type`` says, except where a job
asks for ages in years (age_type 1, age not 999).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsift.operators.aggregates import count_where, percentage, share_by
from rowsift.operators.ranking import top_k
from rowsift.session import materialize
from rowsift.sources import ingest as I
from rowsift.sources.records import DEATH

MIN_AGE_EXCLUSIVE = 45
MAX_AGE_EXCLUSIVE = 65
OLDER_THAN = 50


def _male_midlife(records: DataFrame, lo: int = MIN_AGE_EXCLUSIVE, hi: int = MAX_AGE_EXCLUSIVE) -> DataFrame:
    # Strict on both sides: 46 to 64 with the defaults.
    return records.filter((F.col("sex") == "M") & (F.col("age") > lo) & (F.col("age") < hi))


def _in_years(records: DataFrame) -> DataFrame:
    return records.filter((F.col("age_type") == 1) & (F.col("age") != 999))


def _female_june() -> Column:
    return (F.col("sex") == "F") & (F.col("month_of_death") == 6)


def _older_men(older_than: int = OLDER_THAN) -> Column:
    return (F.col("sex") == "M") & (F.col("age") > older_than)


# --- the core questions -------------------------------------------------

def deaths_female_june(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths of women in June."""
    return count_where(I.deaths(spark, data_dir), _female_june(), "n_deaths")


def deaths_peak_weekday(spark: SparkSession, data_dir: str, older_than: int = OLDER_THAN) -> DataFrame:
    """The weekday code with the most deaths of men older than ``older_than``."""
    counts = (I.deaths(spark, data_dir).filter(_older_men(older_than))
              .groupBy("day_of_week_of_death").agg(F.count(F.lit(1)).alias("n_deaths")))
    return top_k(counts, [F.col("n_deaths").desc(), F.col("day_of_week_of_death")], 1)


def deaths_autopsied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths with autopsy exactly 'Y'."""
    return count_where(I.deaths(spark, data_dir), F.col("autopsy") == "Y", "n_deaths")


def deaths_male_by_month(spark: SparkSession, data_dir: str, lo: int = MIN_AGE_EXCLUSIVE,
                         hi: int = MAX_AGE_EXCLUSIVE) -> DataFrame:
    """Male deaths per month at lo < age < hi, in month order."""
    return (_male_midlife(I.deaths(spark, data_dir), lo, hi).groupBy("month_of_death")
            .agg(F.count(F.lit(1)).alias("n_deaths")).orderBy("month_of_death"))


def deaths_married_share(spark: SparkSession, data_dir: str, lo: int = MIN_AGE_EXCLUSIVE,
                         hi: int = MAX_AGE_EXCLUSIVE) -> DataFrame:
    """Per month, the percentage of those male deaths where the man was married.

    One scan and one conditional aggregate; months without a married death
    are absent.
    """
    return share_by(_male_midlife(I.deaths(spark, data_dir), lo, hi), ["month_of_death"],
                    F.col("marital_status") == "M").orderBy("month_of_death")


def deaths_accidental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths with manner of death 1 (accident)."""
    return count_where(I.deaths(spark, data_dir), F.col("manner_of_death") == 1, "n_deaths")


def deaths_distinct_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw age values."""
    return I.deaths(spark, data_dir).agg(F.count_distinct("age").alias("n_ages"))


def deaths_report(spark: SparkSession, data_dir: str, older_than: int = OLDER_THAN) -> DataFrame:
    """The program's scalar answers as one row, from one parse and one shuffle.

    One grouping-sets aggregate groups the parsed records by age and by
    weekday at once; a global aggregate reads every answer off those groups.
    """
    records = I.deaths(spark, data_dir).select(
        "age", "day_of_week_of_death", _female_june().alias("fj"),
        (F.col("autopsy") == "Y").alias("au"), (F.col("manner_of_death") == 1).alias("ac"),
        _older_men(older_than).alias("om"))
    groups = records.groupingSets([["age"], ["day_of_week_of_death"]], "age", "day_of_week_of_death").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("fj"), 1)).alias("fj"), F.count(F.when(F.col("au"), 1)).alias("au"),
        F.count(F.when(F.col("ac"), 1)).alias("ac"), F.count(F.when(F.col("om"), 1)).alias("om"))
    by_age = F.col("gid") == 1
    by_day = (F.col("gid") == 2) & (F.col("om") > 0)

    def total(c: str) -> Column:
        return F.coalesce(F.sum(F.when(by_age, F.col(c))), F.lit(0)).cast("bigint")

    peak = F.min(F.when(by_day, F.struct((-F.col("om")).alias("neg"), F.col("day_of_week_of_death"),
                                         F.col("om"))))
    return groups.agg(total("n").alias("n_records"), total("fj").alias("female_june"),
                      total("au").alias("autopsied"), total("ac").alias("accidental"),
                      F.count(F.when(by_age, 1)).alias("distinct_ages"), peak.alias("__p")) \
        .select("n_records", "female_june", "autopsied", "accidental", "distinct_ages",
                F.col("__p.day_of_week_of_death").alias("peak_weekday"),
                F.col("__p.om").alias("peak_weekday_deaths"))


# --- further questions over the same records -------------------------------

def deaths_top_causes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k underlying-cause codes with the most deaths."""
    counts = I.deaths(spark, data_dir).groupBy("icd10_code").agg(F.count(F.lit(1)).alias("n_deaths"))
    return top_k(counts, [F.col("n_deaths").desc(), F.col("icd10_code")], k)


def deaths_by_cause_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per (cause_recode_39, sex)."""
    return I.deaths(spark, data_dir).groupBy("cause_recode_39", "sex") \
        .agg(F.count(F.lit(1)).alias("n_deaths"))


def deaths_by_month_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per (month, weekday code)."""
    return I.deaths(spark, data_dir).groupBy("month_of_death", "day_of_week_of_death") \
        .agg(F.count(F.lit(1)).alias("n_deaths"))


def _count_and_share(records: DataFrame, key: str, predicate: Column, alias: str) -> DataFrame:
    agg = records.groupBy(key).agg(F.count(F.lit(1)).alias("n_deaths"),
                                   F.count(F.when(predicate, 1)).alias("__hits"))
    return agg.select(key, "n_deaths", percentage(F.col("__hits"), F.col("n_deaths")).alias(alias))


def deaths_autopsy_share_by_manner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manner of death: deaths and the percentage autopsied ('Y')."""
    return _count_and_share(I.deaths(spark, data_dir), "manner_of_death",
                            F.col("autopsy") == "Y", "pct_autopsied")


def deaths_cremation_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: deaths and the percentage cremated (disposition 'C')."""
    return _count_and_share(I.deaths(spark, data_dir), "month_of_death",
                            F.col("method_of_disposition") == "C", "pct_cremated")


def deaths_median_age_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median age in years per cause_recode_39.

    ``percentile`` keeps a value-to-count map per group, so its state is the
    number of distinct ages (about a hundred), not the number of deaths.
    """
    return _in_years(I.deaths(spark, data_dir)).groupBy("cause_recode_39").agg(
        F.count(F.lit(1)).alias("n_deaths"),
        F.percentile(F.col("age"), F.lit(0.5)).cast("double").alias("median_age"))


def deaths_age_histogram(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Deaths per sex and ``width``-year age band, ages in years only."""
    band = (F.floor(F.col("age") / F.lit(width)) * F.lit(width)).cast("int")
    return _in_years(I.deaths(spark, data_dir)).groupBy("sex", band.alias("age_band")) \
        .agg(F.count(F.lit(1)).alias("n_deaths"))


def deaths_rollup_sex_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per (sex, marital status), with per-sex subtotals and a total."""
    return I.deaths(spark, data_dir).rollup("sex", "marital_status") \
        .agg(F.count(F.lit(1)).alias("n_deaths"))


def deaths_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on two or more lines, with the number of distinct full records.

    Two partial aggregates: by full record (collapsing pure repeats before
    the shuffle), then by id.
    """
    per_record = I.deaths(spark, data_dir).groupBy(*DEATH.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_id = per_record.groupBy("id").agg(F.sum("__n").alias("n_lines"),
                                          F.count(F.lit(1)).alias("n_variants"))
    return per_id.filter(F.col("n_lines") >= 2)


def deaths_approx_distinct_codes(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct icd10 codes."""
    return I.deaths(spark, data_dir).agg(
        F.approx_count_distinct("icd10_code", rsd).cast("double").alias("n_codes_estimate"))


def deaths_approx_age_quartiles(spark: SparkSession, data_dir: str,
                                quantiles: tuple[float, ...] = (0.25, 0.5, 0.75),
                                accuracy: int = 10000) -> DataFrame:
    """Approximate age quartiles (in years) by sex; rank error 1/accuracy."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = _in_years(I.deaths(spark, data_dir)).groupBy("sex").agg(
        F.percentile_approx("age", list(quantiles), accuracy).alias("__v"))
    return est.select("sex", F.inline(F.arrays_zip(qs.alias("q"), F.col("__v").alias("age_q"))))


def _years_of_age(records: DataFrame) -> DataFrame:
    """Records with a known age, as ``years``: 0 for ages in months, days, hours or minutes."""
    years = F.when(F.col("age_type") == 1, F.col("age")).when(F.col("age_type").isin(2, 4, 5, 6), 0)
    return records.filter(F.col("age") != 999).withColumn("years", years).filter(F.col("years").isNotNull())


def deaths_years_lost(spark: SparkSession, data_dir: str, limit: int = 75) -> DataFrame:
    """Years of life lost before age ``limit`` per cause and sex, with their percentage of all."""
    lost = F.greatest(F.lit(limit) - F.col("years"), F.lit(0)).cast("bigint")
    groups = _years_of_age(I.deaths(spark, data_dir)).groupBy("cause_recode_39", "sex").agg(
        F.count(F.lit(1)).alias("n_deaths"), F.count(F.when(F.col("years") < limit, 1)).alias("n_premature"),
        F.sum(lost).alias("years_lost"))
    everyone = F.sum("years_lost").over(Window.partitionBy())  # a row for each cause and sex
    return groups.withColumn("pct", percentage(F.col("years_lost"), everyone))


def deaths_life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sex and age: the dead, those still alive before, their risk of dying and the years they have left.

    The dead of each sex are taken as one group that is followed from birth to death.
    """
    by_age = _years_of_age(I.deaths(spark, data_dir)).filter(F.col("years") >= 0).groupBy("sex", F.col("years").alias("age")) \
        .agg(F.count(F.lit(1)).alias("n_deaths"))
    later = Window.partitionBy("sex").orderBy(F.desc("age"))
    alive = F.sum("n_deaths").over(later)
    lived = F.sum(F.col("n_deaths") * F.col("age")).over(later)
    return by_age.select("sex", "age", "n_deaths", alive.alias("n_alive"), (F.col("n_deaths") / alive).alias("death_probability"),
                         (lived / alive - F.col("age") + 0.5).alias("life_expectancy"))


def deaths_manner_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each field of the inquest records goes together with the manner of death."""
    records = I.inquests(spark, data_dir)
    fields = [f for f in DEATH.columns if f not in ("id", "manner_of_death")]
    return association_with(records, "manner_of_death", fields)


def association_with(records: DataFrame, outcome: str, fields: list[str]) -> DataFrame:
    """Chi-square and Cramer's V of each of ``fields`` with the column ``outcome``.

    Returns field, n_values, chi_square and cramers_v; both measures are null where the field
    or the outcome has only one value. Every distinct value is a category. All fields are
    counted in one pass over the records; what follows works on the counts alone.
    """
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    cells = materialize(records.select(F.col(outcome).alias("outcome"), F.explode(values).alias("v"))
                        .groupBy("v.field", "v.value", "outcome").agg(F.count(F.lit(1)).alias("n")))
    # Every record has every field, so one field's counts add up to those of the outcomes.
    outcomes = cells.filter(F.col("field") == fields[0]).groupBy("outcome").agg(F.sum("n").alias("of_outcome"))
    row = outcomes.agg(F.sum("of_outcome").alias("total"), F.count(F.lit(1)).alias("n_outcomes")).first()
    total, n_outcomes = F.lit(row["total"] or 0).cast("double"), F.lit(row["n_outcomes"])

    of_value = F.sum("n").over(Window.partitionBy("field", "value"))
    expected = F.col("of_value") * F.col("of_outcome") / total
    by_value = cells.withColumn("of_value", of_value).join(outcomes, "outcome").groupBy("field", "value").agg(
        F.sum((F.col("n") - expected) ** 2 / expected).alias("met"),
        # What is expected of the outcomes that never occur with the value.
        (F.first("of_value") * (total - F.sum("of_outcome")) / total).alias("unmet"))
    by_field = by_value.groupBy("field").agg(F.count(F.lit(1)).alias("n_values"), F.sum(F.col("met") + F.col("unmet")).alias("sum"))
    smaller = F.least("n_values", n_outcomes)
    return by_field.select("field", "n_values", F.when(smaller > 1, F.col("sum")).alias("chi_square"),
                           F.when(smaller > 1, F.sqrt(F.col("sum") / (total * (smaller - 1)))).alias("cramers_v"))
