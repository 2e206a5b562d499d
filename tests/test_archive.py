"""The archive of station readings; the deliveries and their lines are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from rowsift.plans import archive as A

DAY = 86400


def line(station, epoch, sequence):
    return " ".join(map(str, [station, 2009, 1, 1, 0, 0, 0, epoch, sequence, *[1.5] * 10]))


def delivery(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def stored(spark, path):
    return sorted((r.source_file, r.line_no, (r.archive_day - r.archive_day.replace(1970, 1, 1)).days, r.sequence_number)
                  for r in A.archived_readings(spark, path).collect())


def test_a_file_that_comes_again_replaces_its_readings_on_all_days(spark, tmp_path):
    path = str(tmp_path / "archive")
    assert stored(spark, path) == []
    A.refresh_archive(spark, delivery(spark, {"a": [line(1, 5, 1), line(1, DAY, 2)], "b": [line(1, 5, 1), "broken", line(2, 3 * DAY, 4)]}), path)
    assert stored(spark, path) == [("a", 1, 0, 1), ("a", 2, 1, 2), ("b", 1, 0, 1), ("b", 3, 3, 4)]
    newer = delivery(spark, {"a": [line(1, 2 * DAY, 7)], "c": ["broken"]})
    for _ in range(2):  # the same delivery again changes nothing
        A.refresh_archive(spark, newer, path)
        assert stored(spark, path) == [("a", 1, 2, 7), ("b", 1, 0, 1), ("b", 3, 3, 4)]
    # Day 3 was not touched and still lies in the first write.
    assert (tmp_path / "archive" / "rows" / "v000001" / "__part=3").exists()
    assert not (tmp_path / "archive" / "rows" / "v000002" / "__part=3").exists()
    # Without a valid line in any file, all days are empty; then readings can come again.
    A.refresh_archive(spark, delivery(spark, {"a": ["broken"], "b": [""]}), path)
    assert stored(spark, path) == []
    A.refresh_archive(spark, newer, path)
    assert stored(spark, path) == [("a", 1, 2, 7)]


def test_a_delivery_that_fails_midway_loses_nothing(spark, tmp_path):
    path = str(tmp_path / "archive")
    A.refresh_archive(spark, delivery(spark, {"a": [line(1, 5, 1)]}), path)
    newer = delivery(spark, {"a": [line(1, 5, 2)], "b": [line(1, DAY, 3)]})
    broken = newer.withColumn("line", F.when(F.col("source_file") == "b", F.raise_error(F.lit("disk lost"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="disk lost"):
        A.refresh_archive(spark, broken, path)
    assert stored(spark, path) == [("a", 1, 0, 1)]
    A.refresh_archive(spark, newer, path)
    assert stored(spark, path) == [("a", 1, 0, 2), ("b", 1, 1, 3)]


def test_a_delivery_is_read_once(spark, tmp_path):
    path, read = str(tmp_path / "archive"), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    files = delivery(spark, {"a": [line(1, 5, 1), "broken"], "b": [line(2, DAY, 3)]})
    for times in (1, 2):
        A.refresh_archive(spark, files.mapInArrow(count, files.schema), path)
        assert read.value == 3 * times
    assert stored(spark, path) == [("a", 1, 0, 1), ("b", 1, 1, 3)]


def test_a_delivery_is_stored_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(A, "work_path", lambda _, name: str(tmp_path / name))
    files = delivery(spark, {"a": [line(1, 5, 1), line(1, DAY, 2)], "b": [line(2, DAY, 3)]})
    A.refresh_archive(spark, files, str(tmp_path / "archive"))
    written = [spark.read.parquet(str(path)) for path in tmp_path.rglob("part-*.parquet")]
    assert sum(rows.count() for rows in written if "epoch_s" in rows.columns) == 3


def test_only_days_with_other_files_are_read_again(spark, tmp_path, monkeypatch):
    path, read, asked = str(tmp_path / "archive"), A.PartitionedTable.read, []
    A.refresh_archive(spark, delivery(spark, {"a": [line(1, 5, 1), line(1, DAY, 2)], "b": [line(2, DAY, 3)]}), path)
    monkeypatch.setattr(A.PartitionedTable, "read", lambda table, parts=None: asked.append(parts) or read(table, parts))
    A.refresh_archive(spark, delivery(spark, {"a": [line(1, 5, 7), line(1, DAY, 8)]}), path)
    assert asked == [None, {1}]
    assert stored(spark, path) == [("a", 1, 0, 7), ("a", 2, 1, 8), ("b", 1, 1, 3)]


def test_odd_deliveries(spark, tmp_path):
    path = str(tmp_path / "archive")
    A.refresh_archive(spark, delivery(spark, {}), path)
    assert stored(spark, path) == []
    twice = delivery(spark, {"": [line(1, 5, 1)], "b": [line(1, 5, 2), None]})
    nameless = twice.withColumn("source_file", F.expr("nullif(source_file, '')"))
    A.refresh_archive(spark, nameless.union(nameless), path)
    A.refresh_archive(spark, delivery(spark, {}), path)
    rows = A.archived_readings(spark, path).select("source_file", "sequence_number").collect()
    assert sorted(map(tuple, rows), key=str) == [("b", 2), ("b", 2), (None, 1), (None, 1)]
    A.refresh_archive(spark, nameless.filter("source_file is null").withColumn("line", F.lit(line(1, DAY, 9))), path)
    rows = A.archived_readings(spark, path).select("source_file", "sequence_number").collect()
    assert sorted(map(tuple, rows), key=str) == [("b", 2), ("b", 2), (None, 9)]
