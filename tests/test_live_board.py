"""The live board and the table behind it, which a failed write must leave as it was."""

import threading

import pytest
from pyspark.sql import functions as F
from rowsift.sources import lines as L
from rowsift.streaming.board import live_board, sensor_live_board, start_live_board
from rowsift.streaming.feed import feed_stream
from rowsift.streaming.windows_sql import FEED_BOARD
from compare import assert_same_rows


def test_board_takes_in_what_arrives_and_continues_after_a_stop(spark, tiny, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    feed = L.read_feed(spark, tiny).withColumn("piece", F.minute("received_at") % 3)

    def land(piece):
        feed.filter(F.col("piece") == piece).drop("piece").write.mode("append").parquet(L.table_path(data, L.SENSOR_FEED))

    land(0)
    query = start_live_board(feed_stream(spark, data), out, "1 second")
    query.processAllAvailable()
    some = live_board(spark, out).agg(F.sum("n_readings")).first()[0]
    land(1)
    query.processAllAvailable()
    query.stop()
    assert live_board(spark, out).agg(F.sum("n_readings")).first()[0] > some
    land(2)
    # The job itself ends at the sign, once it has taken in the last piece.
    timer = threading.Timer(20, (tmp_path / "out" / "stop").touch)
    timer.start()
    assert_same_rows(sensor_live_board(spark, data, out, interval="1 second"), tiny, FEED_BOARD)
