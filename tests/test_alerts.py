import random

import pytest
from pyspark.sql import functions as F

from rowsift.sources import lines as L
from rowsift.streaming import alerts as A
from rowsift.streaming.feed import feed_stream
from rowsift.streaming.windows_sql import FEED_BATTERY_ALERTS
from compare import assert_same_rows


def expected_alerts(readings, low=3.5, recovered=3.7):
    """A plain loop over the readings (station, time, voltage) in order of time."""
    found, running = [], {}
    for station, time, voltage in sorted(readings):
        if station in running and voltage >= recovered:
            found.append((station, running[station][0], time, *running.pop(station)[1:]))
        elif station in running or voltage < low:
            start, n, least = running.get(station, (time, 0, voltage))
            running[station] = start, n + 1, min(least, voltage)
    return sorted(found + [(station, start, None, n, least) for station, (start, n, least) in running.items()], key=str)


@pytest.mark.parametrize("weights", [(1, 1, 1), (1, 20, 1), (5, 3, 1)])
def test_alerts_across_days_equal_a_plain_loop(spark, weights):
    # Voltages are made up; days have few readings, so alerts often span several or begin a day.
    draw = random.Random(weights[1])
    readings = [(station, time, draw.choices([3.25, 3.5, 3.75], weights)[0] + draw.choice([0, 0.125]))
                for station in range(20) for time in draw.sample(range(60), 40)]
    rows = spark.createDataFrame(readings, "station_id int, epoch_s int, voltage float").withColumn("day", F.floor(F.col("epoch_s") / 4))
    found = A.join_stretches(A.day_stretches(rows, 3.5, 3.7)).collect()
    assert sorted(map(tuple, found), key=str) == expected_alerts(readings)


def test_late_readings_and_restarts_dont_change_the_alerts(spark, tiny, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    feed = L.read_feed(spark, tiny)
    for piece in range(3):  # each piece has readings of all times
        feed.filter(F.abs(F.hash("line")) % 3 == piece).write.mode("append").parquet(L.table_path(data, L.SENSOR_FEED))
        found = A.sensor_battery_alerts(spark, data, out)
    assert_same_rows(found, tiny, FEED_BATTERY_ALERTS)
    with pytest.raises(ValueError):
        A.follow_batteries(feed_stream(spark, data), out, low=4.0)


def test_odd_rows(spark, odd):
    assert_same_rows(A.sensor_battery_alerts(spark, odd), odd, FEED_BATTERY_ALERTS)
