import pytest

from rowsift.plans import mortality as M
from rowsift.plans import mortality_sql as S
from rowsift.sources.lines import LINE_TABLE_DDL
from death_records import death_line
from compare import assert_same_rows

CASES = [
    (M.deaths_years_lost, S.YEARS_LOST),
    (M.deaths_life_table, S.LIFE_TABLE),
    (M.deaths_female_june, S.FEMALE_JUNE_DEATHS),
    (M.deaths_peak_weekday, S.PEAK_WEEKDAY_OLDER_MEN),
    (M.deaths_autopsied, S.AUTOPSIED_DEATHS),
    (M.deaths_male_by_month, S.MALE_MIDLIFE_DEATHS_BY_MONTH),
    (M.deaths_married_share, S.MARRIED_SHARE_BY_MONTH),
    (M.deaths_accidental, S.ACCIDENTAL_DEATHS),
    (M.deaths_distinct_ages, S.DISTINCT_AGES),
    (M.deaths_report, S.DEATHS_REPORT),
    (M.deaths_top_causes, S.TOP_CAUSE_CODES),
    (M.deaths_by_cause_and_sex, S.DEATHS_BY_CAUSE_AND_SEX),
    (M.deaths_by_month_weekday, S.DEATHS_BY_MONTH_WEEKDAY),
    (M.deaths_autopsy_share_by_manner, S.AUTOPSY_SHARE_BY_MANNER),
    (M.deaths_median_age_by_cause, S.MEDIAN_AGE_BY_CAUSE),
    (M.deaths_age_histogram, S.AGE_HISTOGRAM),
    (M.deaths_cremation_share_by_month, S.CREMATION_SHARE_BY_MONTH),
    (M.deaths_rollup_sex_marital, S.ROLLUP_SEX_MARITAL),
    (M.deaths_duplicate_ids, S.DUPLICATE_DEATH_IDS),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(fn(spark, data_dir), data_dir, sql)


def _line(month=1, sex="M", age=50, marital="M", day=1, autopsy="N"):
    return death_line(month_of_death=month, sex=sex, age_type=1, age=age, marital_status=marital,
                      day_of_week_of_death=day, manner_of_death=7, autopsy=autopsy)


def _deaths_dir(spark, tmp_path, lines):
    rows = [("d.csv", i + 1, s) for i, s in enumerate(lines)]
    spark.createDataFrame(rows, LINE_TABLE_DDL).write.parquet(str(tmp_path / "death_lines.parquet"))
    return str(tmp_path)


def test_age_bounds_are_strict(spark, tmp_path):
    d = _deaths_dir(spark, tmp_path, [_line(age=a) for a in (45, 46, 64, 65)])
    assert [tuple(r) for r in M.deaths_male_by_month(spark, d).collect()] == [(1, 2)]


def test_married_share_skips_months_without_married(spark, tmp_path):
    d = _deaths_dir(spark, tmp_path, [_line(month=1, marital="D"), _line(month=3, marital="M"),
                                      _line(month=3, marital="W")])
    assert [tuple(r) for r in M.deaths_married_share(spark, d).collect()] == [(3, 50.0)]


def test_peak_weekday_and_autopsy_case(spark, tmp_path):
    d = _deaths_dir(spark, tmp_path, [_line(age=50, day=1), _line(age=50, day=1), _line(age=51, day=2),
                                      _line(autopsy="Y"), _line(autopsy="Yes"), _line(autopsy="y")])
    assert [tuple(r) for r in M.deaths_peak_weekday(spark, d).collect()] == [(2, 1)]
    assert M.deaths_autopsied(spark, d).collect()[0][0] == 2


def test_report_on_empty_input(spark, tmp_path):
    d = _deaths_dir(spark, tmp_path, ["Id,ResidentStatus"])
    row = M.deaths_report(spark, d).collect()[0]
    assert tuple(row) == (0, 0, 0, 0, 0, None, None)
