import os

import pytest

from rowsift.plans import mortality, mortality_sql, quality
from compare import assert_same_rows


@pytest.mark.parametrize("fn,sql", [(quality.ingest_field_profile, quality.FIELD_PROFILE),
                                    (mortality.deaths_manner_factors, mortality_sql.MANNER_FACTORS)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, fn, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(fn(spark, data_dir), data_dir, sql)


def test_profile_orders_each_type_by_its_own_rules(spark):
    ddl = "big long, number float, word string"
    rows = [(2 ** 60 + 1, -0.0, "b"), (2 ** 60, 0.0, "B"), (9, float("nan"), "B "), (10, float("nan"), "é")]
    found = {r.field: tuple(r)[2:] for r in
             quality.field_profile_of("t", spark.createDataFrame(rows, ddl), ["big", "number", "word"]).collect()}
    assert found == {"big": (4, "9", str(2 ** 60 + 1), "9", 1), "number": (2, "0.0", "NaN", "0.0", 2), "word": (4, "B", "é", "B", 1)}
    empty = quality.field_profile_of("t", spark.createDataFrame([], ddl), ["big", "word"]).collect()
    assert sorted(map(tuple, empty)) == [("t", "big", 0, None, None, None, 0), ("t", "word", 0, None, None, None, 0)]


def test_association_is_full_for_a_copy_and_none_for_independent_facts(spark):
    rows = [(m, m, i % 2, 7) for m in (1, 2, 3) for i in range(4)]
    records = spark.createDataFrame(rows, "manner int, copy int, other int, same int")
    found = {r.field: (r.n_values, r.chi_square, r.cramers_v) for r in
             mortality.association_with(records, "manner", ["copy", "other", "same"]).collect()}
    assert found == {"copy": (3, pytest.approx(24.0), pytest.approx(1.0)), "other": (2, 0.0, 0.0), "same": (1, None, None)}
    assert mortality.association_with(records.limit(0), "manner", ["copy"]).count() == 0
