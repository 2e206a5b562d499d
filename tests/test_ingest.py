import pytest
from pyspark.sql import functions as F

from rowsift.sources import ingest as I
from rowsift.sources import ingest_sql as Q
from rowsift.sources.lines import LINE_TABLE_DDL
from death_records import death_line
from compare import assert_same_rows


def _lines(spark, lines):
    rows = [("f.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_TABLE_DDL)


def test_birth_name_cases(spark):
    lines = [
        "1,Ada,1990,F,NY,7",            # ordinary
        "Id,Name,Year,Gender,State,Count",  # header
        "2,Ada,1990,F,NY,7,extra",      # extra field ignored
        "3,Ada,1990,F,NY",              # too short
        "4,,1990,F,NY,7",               # empty name kept
        "5,Ada,1990,,NY,7",             # empty char
        "6,Ada,1990,Female,NY,+007",    # first char, signed births
        "7,Ada, 1990,F,NY,7",           # blank in an integer
        '8,"Ada,Jo",1990,F,NY,7',       # quotes mean nothing
        "9,Ada,2147483648,F,NY,7",      # year overflow
        "x,Ada,1990,F,NY,7",            # bad unused field
        "10,Ada,1990,F,NY,-3",          # negative births pass
        "11,Ada,1990,F,NY,7,,,",        # trailing empties dropped, still 6 tokens
        "12,Ada,1990,F,NY,",            # trailing empty drops the count
        "",
        "13,Ada,1990,F,NY,7\r",         # carriage return is not a digit
    ]
    got = {r.id: r for r in I.ingest_birth_names(_lines(spark, lines)).collect()}
    assert sorted(got) == [1, 2, 4, 6, 10, 11]
    assert got[4].name == "" and got[6].gender == "F" and got[6].births == 7
    assert got[10].births == -3


def test_sensor_cases(spark):
    base = "7 2024 1 1 0 0 0 1704067200 1 30 30 1 15 868 4 3 {} 2 1"
    lines = [base.format("98.126"), base.format("NaN"), base.format("nan"),
             base.format("inf"), base.format("Infinity"), base.format("3.9E0"),
             base.format("0x1.8p1"), base.format("1.5f"),
             "7  2024 1 1 0 0 0 1704067200 1 30 30 1 15 868 4 3 5 2 1",
             " " + base.format("1"), base.format("1") + " ", base.format("1") + " 9",
             "7 2024 1 1 0 0 0 4294967296 1 30 30 1 15 868 4 3 5 2 1",
             "7\t2024 1 1 0 0 0 1704067200 1 30 30 1 15 868 4 3 5 2 1"]
    got = {r.line_no: r.solar_panel_current for r in I.ingest_sensor(_lines(spark, lines)).collect()}
    assert sorted(got) == [1, 2, 5, 6, 7, 8, 11, 12]
    assert str(got[1]) != "nan" and abs(got[1] - 98.126) < 1e-5
    assert got[7] == 3.0 and got[8] == 1.5


def test_pollution_cases(spark):
    lines = ["1,2,3,4,5,10.5,56.5,soon", "1,2,3,4,5,10.5,56.5,", "1,2,3,4,5,10.5,56.5,,x",
             "ozone,particullate_matter,carbon_monoxide,sulfure_dioxide,nitrogen_dioxide,longitude,latitude,timestamp",
             "1.5,2,3,4,5,10.5,56.5,t", "1,2,3,4,5,10.5,56.5"]
    got = {r.line_no: r.ts_text for r in I.ingest_pollution(_lines(spark, lines)).collect()}
    assert got == {1: "soon", 3: ""}


def test_death_field_count(spark):
    sample = death_line(sex="M", age_type=1, age=87, icd10_code="C34")
    toks = sample.split(",")
    lines = [sample, ",".join(toks[:37]), ",".join(toks[:36]),
             ",".join(toks[:31] + ["x"] + toks[32:]), sample.replace(",M,1,87", ",Female,1,87")]
    got = {r.line_no: r for r in I.ingest_deaths(_lines(spark, lines)).collect()}
    assert sorted(got) == [1, 2, 5]
    assert got[5].sex == "F" and got[1].icd10_code == "C34"


@pytest.mark.parametrize("fn,sql", [
    (I.birth_names, Q.INGEST_BIRTH_NAMES),
    (I.deaths, Q.INGEST_DEATHS),
    (I.sensor_readings, Q.INGEST_SENSOR_READINGS),
    (I.pollution_readings, Q.INGEST_POLLUTION_READINGS),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(fn(spark, data_dir), data_dir, sql)


def test_text_folder_rejects_partition_like_subfolders(spark, tmp_path):
    from rowsift.sources.lines import read_text_folder

    (tmp_path / "k=v").mkdir()
    (tmp_path / "k=v" / "a.txt").write_text("1,Ada,1990,F,NY,7\n")
    (tmp_path / "b.txt").write_text("2,Zoe,1990,F,NY,7\n")
    with pytest.raises(ValueError):
        read_text_folder(spark, str(tmp_path))


def test_text_folder_reads_regular_files_only(spark, tmp_path):
    from rowsift.sources.lines import read_text_folder

    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "a.txt").write_text("1,Ada,1990,F,NY,7\n")
    (tmp_path / "b.txt").write_text("Id,Name,Year,Gender,State,Count\n2,Zoe,1990,F,NY,7\n")
    lines = read_text_folder(spark, str(tmp_path)).withColumn("line_no", F.lit(None).cast("bigint"))
    assert [r.id for r in I.ingest_birth_names(lines).collect()] == [2]


def test_rejected_lines_name_the_first_bad_field(spark):
    from rowsift.plans.quality import rejected_lines_of
    from rowsift.sources.records import BIRTH_NAME, POLLUTION

    names = ["Id,Name,Year,Gender,State,Count", "", "1,Ada,1990,F,NY", "2,Ada,x,,NY,7", "3,Ada,1990,,NY,y", "4,Ada,1990,F,NY,7"]
    found = {r.line_no: (r.line, r.bad_field) for r in rejected_lines_of("name_lines", _lines(spark, names), BIRTH_NAME).collect()}
    assert found == {i + 1: (names[i], field) for i, field in enumerate(["id", "id", "births", "year", "gender"])}
    times = ["1,2,3,4,5,10.5,56.5,", "1,2,3,4,5,10.5,56.5,t"]
    assert [r.bad_field for r in rejected_lines_of("pollution_lines", _lines(spark, times), POLLUTION).collect()] == ["ts_text"]


def test_kept_and_rejected_lines_are_all_lines(spark, odd):
    from rowsift.plans.quality import ingest_rejected_lines
    from rowsift.sources.lines import read_line_table

    rejected = ingest_rejected_lines(spark, odd)
    for table, kept in [("name_lines", I.birth_names), ("death_lines", I.deaths), ("sensor_lines", I.sensor_readings),
                        ("pollution_lines", I.pollution_readings)]:
        place = ["source_file", "line_no"]
        both = kept(spark, odd).select(*place).unionByName(rejected.filter(F.col("table_name") == table).select(*place))
        lines = read_line_table(spark, odd, table).select(*place)
        assert both.exceptAll(lines).count() == lines.exceptAll(both).count() == 0


def test_coordinates_have_a_plain_form(spark):
    forms = {"10.5": 10.5, "1e2": 100.0, "+.5": 0.5, "5.": 5.0, "Infinity": float("inf"), "+NaN": None, " 10.5": None, "0x1p3": None,
             "5d": None, "-Infinity": None, "nan": None, "1e": None}
    lines = [f"1,2,3,4,5,{form},56.5,t" for form in forms]
    got = {r.line_no: r.longitude for r in I.ingest_pollution(_lines(spark, lines)).collect()}
    assert got == {i + 1: value for i, value in enumerate(forms.values()) if value is not None}
