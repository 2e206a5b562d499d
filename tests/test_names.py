import pytest
from pyspark.sql import functions as F

from rowsift.plans import names as N
from rowsift.plans import names_sql as S
from rowsift.sources import ingest as I
from rowsift.sources.lines import LINE_TABLE_DDL
from compare import assert_same_rows

CASES = [
    (N.names_rarest_female, S.RAREST_FEMALE_NAME),
    (N.names_top_male, S.TOP_MALE_NAMES),
    (N.names_top_state, S.TOP_STATE_OF_YEAR),
    (N.names_female_by_year, S.FEMALE_BIRTHS_BY_YEAR),
    (N.names_share_by_year, S.NAME_SHARE_BY_YEAR),
    (N.names_total_births, S.TOTAL_BIRTHS),
    (N.names_distinct, S.DISTINCT_NAMES),
    (N.names_births_by_state_year, S.BIRTHS_BY_STATE_YEAR),
    (N.names_top_per_year, S.TOP_NAMES_PER_YEAR),
    (N.names_peak_year, S.PEAK_YEAR_PER_NAME),
    (N.names_unisex, S.UNISEX_NAMES),
    (N.names_new_per_year, S.NEW_NAMES_PER_YEAR),
    (N.names_distinct_by_year, S.DISTINCT_NAMES_BY_YEAR),
    (N.names_top_per_state, S.TOP_NAME_PER_STATE),
    (N.names_share_by_state_year, S.NAME_SHARE_BY_STATE_YEAR),
    (N.names_case_variants, S.NAME_CASE_VARIANTS),
    (N.names_duplicate_lines, S.DUPLICATE_NAME_LINES),
    (N.names_rank_trajectory, S.NAME_RANK_TRAJECTORY),
    (N.names_year_over_year, S.NAME_YEAR_OVER_YEAR),
    (N.names_report, S.NAMES_REPORT),
    (N.names_upsert_by_id, S.NAMES_BY_ID),
    (N.names_share_export, S.NAME_SHARE_EXPORT),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(fn(spark, data_dir), data_dir, sql)


def test_shares_with_a_present_name(spark, sf001):
    name = "Deri"
    assert_same_rows(N.names_share_by_year(spark, sf001, name=name), sf001,
                     S.NAME_SHARE_BY_YEAR.replace("'Mary'", f"'{name}'"), ordered=True)
    assert_same_rows(N.names_rank_trajectory(spark, sf001, name=name), sf001,
                     S.NAME_RANK_TRAJECTORY.replace("'Mary'", f"'{name}'"))
    assert_same_rows(N.names_share_export(spark, sf001, name=name), sf001,
                     S.NAME_SHARE_EXPORT.replace("'Mary'", f"'{name}'"), ordered=True)


def _records(spark, lines):
    rows = [("f.csv", i + 1, s) for i, s in enumerate(lines)]
    return I.ingest_birth_names(spark.createDataFrame(rows, LINE_TABLE_DDL))


def test_share_edge_cases(spark):
    # 1990: Ada F 1, Zoe F 3, Ada M 9; 1991: Zoe F 2 -> only (1990, 25.0)
    rec = _records(spark, ["1,Ada,1990,F,NY,1", "2,Zoe,1990,F,NY,3", "3,Ada,1990,M,NY,9",
                           "4,Zoe,1991,F,NY,2"])
    assert [tuple(r) for r in N.share_by_year_of(rec, "Ada").collect()] == [(1990, 25.0)]


def test_zero_denominator_gives_null(spark):
    rec = _records(spark, ["1,Ada,1990,F,NY,0", "2,Zoe,1990,F,NY,0"])
    assert [tuple(r) for r in N.share_by_year_of(rec, "Ada").collect()] == [(1990, None)]


def test_rarest_tie_and_distinct(spark):
    rec = _records(spark, ["1,Zoe,1990,F,NY,5", "2,Ada,1990,F,NY,5", "3,Ada,1990,M,NY,1",
                           "4,ada,1990,F,NY,9"])
    assert [tuple(r) for r in N.rarest_female_of(rec).collect()] == [("Ada", 5)]
    assert N.distinct_names_of(rec).collect()[0][0] == 3


def test_empty_input(spark):
    rec = _records(spark, ["Id,Name,Year,Gender,State,Count"])
    assert N.total_births_of(rec).collect()[0][0] == 0
    assert N.rarest_female_of(rec).count() == 0


def test_upsert_is_idempotent(spark, tiny, tmp_path):
    table = str(tmp_path / "by_id")
    records = I.birth_names(spark, tiny)
    first = N.merge_by_id(spark, records, table)
    once = sorted(map(tuple, first.collect()))
    # merging the same lines again, then in two ordered batches, changes nothing
    again = sorted(map(tuple, N.merge_by_id(spark, records, table).collect()))
    assert again == once
    table2 = str(tmp_path / "by_id_batches")
    files = sorted(r[0] for r in records.select("source_file").distinct().collect())
    cut = F.col("line_no") <= 400
    N.merge_by_id(spark, records.filter(cut), table2)
    batched = sorted(map(tuple, N.merge_by_id(spark, records.filter(~cut), table2).collect()))
    assert batched == once and len(files) >= 1


def test_upsert_after_an_interrupted_one(spark, tiny, tmp_path):
    table = tmp_path / "by_id"
    records = I.birth_names(spark, tiny)
    once = sorted(map(tuple, N.merge_by_id(spark, records, str(table)).collect()))
    (table / "v000002").mkdir()  # as a merge leaves it that was stopped while writing
    assert sorted(map(tuple, N.merge_by_id(spark, records, str(table)).collect())) == once


@pytest.mark.parametrize("name", ["Deri", "Mary"])
def test_export_writes_exactly_one_file(spark, sf001, tmp_path, name):
    import os

    out = str(tmp_path / "export")
    rows = N.names_share_export(spark, sf001, name=name, output_dir=out).collect()
    out = os.path.join(out, "v000001")
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as f:
        assert [line.rstrip("\n") for line in f] == [r.line for r in rows]
