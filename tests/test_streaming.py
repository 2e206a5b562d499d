import pytest
from rowsift.sources import lines as L
from rowsift.streaming import feed as FD
from rowsift.streaming import windows_sql as Q
from compare import assert_same_rows


@pytest.fixture()
def out(tmp_path):
    return str(tmp_path / "out")


def test_feed_ingest_splits_and_survives_restart(spark, sf001, tmp_path):
    out = str(tmp_path / "feed")
    readings = FD.ingest_sensor_feed(spark, sf001, out_dir=out)
    assert_same_rows(readings, sf001, Q.FEED_READINGS)
    total = L.read_table(spark, sf001, L.SENSOR_FEED).count()
    _, quarantine = FD.run_feed_ingest(spark, FD.feed_stream(spark, sf001), out)
    assert readings.count() + quarantine.count() == total
    # running again from the same checkpoint adds nothing
    again, _ = FD.run_feed_ingest(spark, FD.feed_stream(spark, sf001), out)
    assert again.count() == readings.count()


def test_feed_dedup_latest_arrival(spark, sf001, tmp_path):
    assert_same_rows(FD.sensor_feed_dedup(spark, sf001, out_dir=str(tmp_path / "d")), sf001, Q.FEED_DEDUP)
    assert_same_rows(FD.sensor_stream_latest(spark, sf001, out_dir=str(tmp_path / "l")), sf001, Q.FEED_LATEST)
    assert_same_rows(FD.sensor_rolling_max_arrival(spark, sf001, out_dir=str(tmp_path / "a")), sf001,
                     Q.FEED_ARRIVAL_WINDOW_MAX)


def test_a_stream_reads_a_table_of_part_files(spark, tmp_path):
    from rowsift.sources.lines import stream_table

    rows = spark.range(300).selectExpr("cast(id as string) line")
    rows.repartition(3).write.parquet(str(tmp_path / "feed.parquet"))
    rows.limit(5).write.parquet(str(tmp_path / "other_feed.parquet"))
    seen = []
    stream = stream_table(spark, str(tmp_path), "feed", "line string", max_files_per_trigger=1)
    query = stream.writeStream.foreachBatch(lambda batch, _: seen.append(batch.count())) \
        .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination(60)
    assert sum(seen) == 300 and len([n for n in seen if n]) == 3
