"""Line tables loaded from text files made up for the tests."""

import pytest

from rowsift.plans import names
from rowsift.sources.lines import NAME_LINES, read_table, stream_table, LINE_TABLE_DDL
from rowsift.sources.loading import load_line_tables, numbered_lines


def write(folder, files):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_lines_and_their_numbers(spark, tmp_path):
    folder = write(tmp_path / "in", {"names%2Fa b.csv": "x\ny\r\n\rz", "a+b": "\n", "50%.txt": "é\n", "empty": ""})
    write(tmp_path / "in" / "nested", {"c": "not read\n"})
    found = {tuple(r) for r in numbered_lines(spark, folder).collect()}
    assert found == {("names/a b.csv", 1, "x"), ("names/a b.csv", 2, "y"), ("names/a b.csv", 3, ""), ("names/a b.csv", 4, "z"),
                     ("a+b", 1, ""), ("50%.txt", 1, "é")}


def test_a_file_in_many_splits_is_numbered_through(spark, tmp_path):
    texts = {name: "".join(f"{name}{i}{end}" for i in range(1, 4001)) for name, end in [("a", "\n"), ("b", "\r\n")]}
    folder = write(tmp_path / "in", texts)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = numbered_lines(spark, folder)
        assert lines.filter("line <> concat(source_file, line_no)").count() == 0
        assert lines.distinct().count() == 8000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_names_are_decoded_for_splits_not_for_lines(spark, tmp_path):
    lines = numbered_lines(spark, write(tmp_path / "in", {"a%2Fb": "x\ny\n"}))
    plan = lines._jdf.queryExecution().optimizedPlan().toString().splitlines()
    decoding = [i for i, node in enumerate(plan) if "decode" in node]
    assert len(decoding) == 1 and any("Aggregate" in node for node in plan[decoding[0]:])


def test_files_whose_names_decode_to_the_same(spark, tmp_path):
    folder = write(tmp_path / "in", {"a%2Bb": "x\ny\n", "a+b": "z\n", "%2": "x\n\nx\n"})
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # one task reads all files
    try:
        found = sorted(tuple(r) for r in numbered_lines(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert [row for row in found if row[0] == "%2"] == [("%2", 1, "x"), ("%2", 2, ""), ("%2", 3, "x")]
    assert [row[:2] for row in found if row[0] == "a+b"] == [("a+b", 1), ("a+b", 2), ("a+b", 3)]


def test_jobs_run_on_loaded_tables(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    folder = write(tmp_path / "in", {"a.csv": "Id,Name,Year,Gender,State,Count\n1,Ben,1990,M,NY,7\n", "b.csv": "2,Ben,1991,M,NY,2"})
    assert load_line_tables(spark, {NAME_LINES: folder}, data_dir).count() == 3
    assert [tuple(r) for r in names.names_top_male(spark, data_dir).collect()] == [("Ben", 9)]
    with pytest.raises(FileExistsError):
        load_line_tables(spark, {NAME_LINES: folder}, data_dir)
    load_line_tables(spark, {NAME_LINES: write(tmp_path / "new", {"c.csv": "3,Al,1990,M,NY,1\n"})}, data_dir, replace=True)
    assert [r.line for r in read_table(spark, data_dir, NAME_LINES).collect()] == ["3,Al,1990,M,NY,1"]
    seen = []
    query = stream_table(spark, data_dir, NAME_LINES, LINE_TABLE_DDL).writeStream.foreachBatch(lambda rows, _: seen.extend(rows.collect())) \
        .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination(60)
    assert [r.line for r in seen] == ["3,Al,1990,M,NY,1"]
