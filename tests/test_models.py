import math

from pyspark.sql import functions as F

from rowsift.plans import models as M
from rowsift.sources import ingest as I
from death_records import death_line


def test_manner_of_held_out_inquests(spark, sf001, tmp_path):
    model = str(tmp_path / "model")
    found = M.deaths_manner_model(spark, sf001, model).toPandas()
    assert len(found) >= 100 and (found.id % 5 == 0).all() and not found.duplicated(["source_file", "line_no"]).any()
    right = (found.manner_of_death == found.predicted_manner).mean()
    assert right >= 0.8 and right > found.manner_of_death.value_counts(normalize=True).max()
    # The saved model gives the same again, whatever manner the records state.
    records = I.inquests(spark, sf001).filter("id % 5 = 0").withColumn("manner_of_death", F.lit(99))
    again = M.predict_manner(records, f"{model}/v000001").toPandas().set_index(["source_file", "line_no"]).predicted_manner
    assert (found.set_index(["source_file", "line_no"]).predicted_manner.sort_index() == again.sort_index()).all()


def test_manner_with_little_to_learn_from(spark, tmp_path):
    # Records made up for the test: none to learn from, one manner only, then codes that were never seen.
    for name, records, expected in [("none", [dict(id=5)], {None}), ("one", [dict(id=1, manner_of_death=3), dict(id=5)], {3}),
                                    ("new", [dict(id=1, manner_of_death=7), dict(id=2, manner_of_death=1, icd10_code="V01"),
                                             dict(id=5, icd10_code="?", marital_status="new")], {1, 7})]:
        rows = [("a.csv", i, death_line(**fields)) for i, fields in enumerate(records)]
        spark.createDataFrame(rows, "source_file string, line_no bigint, line string").write.parquet(str(tmp_path / name / "inquest_lines.parquet"))
        found = M.deaths_manner_model(spark, str(tmp_path / name)).collect()
        assert [r.id for r in found] == [5] and found[0].predicted_manner in expected


def test_ozone_forecast_beats_mean_on_later_period(spark, sf001):
    scored = M.pollution_ozone_forecast(spark, sf001)
    train = scored.filter(F.col("is_train") & F.col("actual_next_hour").isNotNull())
    test = scored.filter(~F.col("is_train") & F.col("actual_next_hour").isNotNull())
    mean = train.agg(F.avg("actual_next_hour")).collect()[0][0]
    err = test.agg(F.avg((F.col("forecast_next_hour") - F.col("actual_next_hour")) ** 2),
                   F.avg((F.lit(mean) - F.col("actual_next_hour")) ** 2)).collect()[0]
    assert test.count() > 50
    assert math.sqrt(err[0]) < math.sqrt(err[1])
    same = test.agg(F.avg((F.col("ozone_now") - F.col("actual_next_hour")) ** 2)).first()[0]
    assert err[0] < same  # the present value as the forecast


def test_ozone_features_are_made_once(spark, sf001, monkeypatch):
    made, features = spark.sparkContext.accumulator(0), M.ozone_features

    def counted(*args):
        rows = features(*args)

        def count(batches):
            for batch in batches:
                made.add(len(batch))
                yield batch
        return rows.mapInArrow(count, rows.schema)

    monkeypatch.setattr(M, "ozone_features", counted)
    assert M.pollution_ozone_forecast(spark, sf001).count() == made.value > 0


def test_ozone_features_roles(spark, sf001):
    feats = M.ozone_features(spark, sf001)
    row = feats.filter(F.col("lag_5m").isNotNull() & F.col("next_1h").isNotNull()).first()
    assert row is not None
    base = feats.filter((F.col("latitude") == row.latitude) & (F.col("longitude") == row.longitude))
    ahead = base.filter(F.col("epoch") == row.epoch + 3600).first()
    before = base.filter(F.col("epoch") == row.epoch - 300).first()
    assert ahead.now == row.next_1h and before.now == row.lag_5m
