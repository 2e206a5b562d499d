"""Learning jobs with Spark ML.

* ``deaths_manner_model``: classify manner of death from the other fields of
  an inquest record (random forest), saved and applied to records not learned from.
* ``pollution_ozone_forecast``: forecast a station's ozone one hour ahead
  from its current and recent readings and the time of day (linear
  regression), trained on the earlier 80 % of time and applied to all.

Both are distributed end to end: features are DataFrame expressions, the
split is by id or a time cut, and fitting runs on the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.functions.times import strict_utc_epoch
from rowsift.session import work_path
from rowsift.sources import ingest as I
from rowsift.sources.sinks import path_exists
from rowsift.sources.versions import next_version

_TEXT_FEATURES = ["sex", "marital_status", "injury_at_work", "method_of_disposition", "autopsy", "icd10_letter"]
_NUMERIC_FEATURES = [
    "resident_status", "education_2003_revision", "month_of_death", "age_type", "age",
    "age_recode_52", "place_of_death_and_decedents_status", "day_of_week_of_death",
    "activity_code", "place_of_injury", "cause_recode_358", "cause_recode_113", "cause_recode_39",
    "number_of_entity_axis_conditions", "number_of_record_axis_conditions", "race_recode_5",
    "hispanic_origin", "icd10_position",
]


def deaths_manner_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn the manner of death from four fifths of the inquest records, and predict it for the others.

    The records to predict are those with an id divisible by 5. The model is saved as a new
    version in ``model_dir``, and what is applied is the saved model.
    """
    records = I.inquests(spark, data_dir)
    held_out = F.col("id") % 5 == 0
    version = next_version(spark, model_dir or work_path(spark, "manner_model"))
    save_manner_model(records.filter(~held_out), version)
    return predict_manner(records.filter(held_out), version)


def _manner_features(records: DataFrame) -> DataFrame:
    # A code is also a number in the order of codes, so that ranges of them can be learned.
    letter = F.substring("icd10_code", 1, 1)
    digits = F.coalesce(F.substring("icd10_code", 2, 2).try_cast("int"), F.lit(0))
    return records.withColumn("icd10_letter", letter).withColumn("icd10_position", F.ascii(letter) * 100 + digits)


def save_manner_model(records: DataFrame, path: str, trees: int = 20, depth: int = 10, seed: int = 7) -> None:
    """Fit a random forest to death records and write it to the new folder ``path``.

    Without records, an empty model is written, which predicts null.
    """
    data = _manner_features(records).withColumn("manner_label", F.col("manner_of_death").cast("string"))
    manners = [r[0] for r in data.select("manner_label").distinct().limit(2).collect()]
    if len(manners) < 2:
        # There is nothing to tell apart.
        records.sparkSession.createDataFrame([(m,) for m in manners], "manner_label string").coalesce(1).write.parquet(f"{path}/only")
        return
    categories = StringIndexer(inputCols=_TEXT_FEATURES, outputCols=[f"{c}_ix" for c in _TEXT_FEATURES], handleInvalid="keep").fit(data)
    labels = StringIndexer(inputCol="manner_label", outputCol="label").fit(data)
    # As plain numbers, categories need no bins of their own, so there can be any number of them.
    numbers = SQLTransformer(statement=f"SELECT *, {', '.join(f'{c}_ix + 0D AS {c}_number' for c in _TEXT_FEATURES)} FROM __THIS__")
    assembler = VectorAssembler(inputCols=_NUMERIC_FEATURES + [f"{c}_number" for c in _TEXT_FEATURES], outputCol="features")
    # Few features: let every split consider all of them.
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="all")
    fitted = forest.fit(assembler.transform(numbers.transform(categories.transform(labels.transform(data)))))
    names = IndexToString(inputCol="prediction", outputCol="manner_name", labels=labels.labels)
    PipelineModel([categories, numbers, assembler, fitted, names]).save(f"{path}/forest")


def predict_manner(records: DataFrame, path: str) -> DataFrame:
    """Apply a saved model: source_file, line_no, id, manner_of_death as recorded and predicted_manner."""
    spark = records.sparkSession
    if path_exists(spark, f"{path}/only"):
        only = spark.read.parquet(f"{path}/only").first()
        scored = records.withColumn("manner_name", F.lit(only[0] if only else None))
    else:
        scored = PipelineModel.load(f"{path}/forest").transform(_manner_features(records))
    return scored.select("source_file", "line_no", "id", "manner_of_death", F.col("manner_name").cast("int").alias("predicted_manner"))


_ROLES = {"now": 0, "lag_5m": 300, "lag_10m": 600, "lag_1h": 3600, "next_1h": -3600}


def ozone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and reading time: ozone now, 5 and 10 minutes and one hour
    before, and one hour after (the target), plus the hour of day.

    Each reading is emitted once per role, shifted to the time it serves as
    that role, and one aggregate per (station, time) collects the roles: one
    shuffle with map-side combining, no per-station window, no self-join.
    Repeated readings of a station and time are averaged.
    """
    r = I.pollution_readings(spark, data_dir).withColumn("__e", strict_utc_epoch(F.col("ts_text"))) \
        .filter(F.col("__e").isNotNull())
    roles = F.array(*[F.struct(F.lit(k).alias("role"), F.lit(v).alias("shift")) for k, v in _ROLES.items()])
    expanded = r.select("latitude", "longitude", F.col("ozone").cast("double").alias("ozone"),
                        "__e", F.explode(roles).alias("__r"))
    expanded = expanded.select("latitude", "longitude", "ozone", F.col("__r.role").alias("role"),
                               (F.col("__e") + F.col("__r.shift")).alias("epoch"))
    feats = expanded.groupBy("latitude", "longitude", "epoch").agg(
        *[F.avg(F.when(F.col("role") == k, F.col("ozone"))).alias(k) for k in _ROLES])
    hour = (F.col("epoch") % 86400) / F.lit(3600.0)
    angle = hour * F.lit(2 * 3.141592653589793 / 24)
    return feats.filter(F.col("now").isNotNull()).select(
        "latitude", "longitude", F.timestamp_seconds("epoch").alias("time"), "epoch", *_ROLES.keys(),
        F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"))


def _fit_by_later_part(train: DataFrame) -> LinearRegressionModel:
    """The model with the penalty that predicts the later part of ``train`` best from the earlier one.

    There is no intercept, so a high penalty means that no change is forecast.
    """
    def fit(rows: DataFrame, penalty: float) -> LinearRegressionModel:
        return LinearRegression(regParam=penalty, elasticNetParam=0.0, fitIntercept=False).fit(rows)

    cut = (train.stat.approxQuantile("epoch", [0.6], 0.001) or [0])[0]
    earlier, later = train.filter(F.col("epoch") <= cut - 3600), train.filter(F.col("epoch") > cut)
    penalties = [0.01, 10.0, 1e3, 1e6]
    if earlier.isEmpty() or later.isEmpty():
        return fit(train, penalties[-1])
    return fit(train, min(penalties, key=lambda p: fit(earlier, p).evaluate(later).meanSquaredError))


def pollution_ozone_forecast(spark: SparkSession, data_dir: str, train_share: float = 0.8) -> DataFrame:
    """Forecast each station's ozone one hour ahead; returns every reading
    time with the forecast, the actual value (null at the end of a series)
    and whether it was in the training period."""
    # Fitting reads the features many times, so they are written once.
    path = work_path(spark, "ozone_features")
    ozone_features(spark, data_dir).write.parquet(path)
    feats = spark.read.parquet(path)
    inputs = ["now", "lag_5m_change", "lag_10m_change", "lag_1h_change", "hour_sin", "hour_cos"]
    # A missing lag (series start, gap) counts as no change.
    complete = feats.withColumns({c: F.coalesce(c, "now") for c in ["lag_5m", "lag_10m", "lag_1h"]})
    cut = feats.stat.approxQuantile("epoch", [train_share], 0.001)
    cutoff = cut[0] if cut else 0
    labelled = complete.withColumn("is_train", F.col("epoch") <= F.lit(cutoff))
    # The change is predicted, from changes: without anything to learn, the forecast is the present value.
    labelled = labelled.withColumns({f"{c}_change": F.col("now") - F.col(c) for c in ["lag_5m", "lag_10m", "lag_1h"]})
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    # What is learned from ends, with its target, before the later period begins.
    learned = (F.col("epoch") <= F.lit(cutoff - 3600)) & F.col("next_1h").isNotNull()
    train = assembler.transform(labelled.filter(learned)) \
        .withColumn("label", F.col("next_1h") - F.col("now"))
    model = _fit_by_later_part(train)
    scored = model.transform(assembler.transform(labelled))
    return scored.select("latitude", "longitude", "time", F.col("now").alias("ozone_now"),
                         (F.col("now") + F.col("prediction")).alias("forecast_next_hour"),
                         F.col("next_1h").alias("actual_next_hour"), "is_train")
