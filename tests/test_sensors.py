import math

import numpy as np
import pytest

from rowsift.plans import sensors as S
from rowsift.plans import sensors_sql as Q
from rowsift.sources import ingest as I
from rowsift.sources.sinks import text_lines
from rowsift.sources.versions import current_version
from compare import assert_same_rows, rows_of_spark, rows_of_sql
from rowsift.sources.ingest_sql import SENSOR_RECORDS

CASES = [
    (S.sensor_daily_energy, Q.DAILY_CHARGE),
    (S.sensor_station_summary, Q.STATION_SUMMARY),
    (S.sensor_daily_max_current, Q.DAILY_MAX_CURRENT),
    (S.sensor_latest_reading, Q.LATEST_READING),
    (S.sensor_sequence_gaps, Q.SEQUENCE_GAPS),
    (S.sensor_outages, Q.OUTAGES),
    (S.sensor_out_of_order_lines, Q.OUT_OF_ORDER_LINES),
    (S.sensor_low_voltage, Q.LOW_VOLTAGE_DAYS),
    (S.sensor_current_outliers, Q.CURRENT_OUTLIERS),
    (S.sensor_session_activity, Q.SESSIONS),
    (S.sensor_tumbling_stats, Q.TUMBLING_STATS),
    (S.sensor_readings_upsert, Q.READINGS_BY_KEY),
    (S.sensor_feed_latency, Q.FEED_LATENCY),
    (S.sensor_merge, Q.MERGED_READINGS),
    (S.sensor_hourly_profile, Q.HOURLY_PROFILE),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(fn(spark, data_dir), data_dir, sql)


def test_merge_part_files_are_in_order(spark, sf001, tmp_path):
    out = str(tmp_path / "merged")
    S.sensor_merge(spark, sf001, output_dir=out)
    parts = text_lines(spark, current_version(spark, out)).collect()
    by_part = {}
    for r in parts:
        by_part.setdefault(r.part, []).append(r.line)
    # concatenating the part files in name order gives time order
    keys = []
    for name in sorted(by_part):
        for line in by_part[name]:
            t = line.split(",")
            keys.append((int(t[7]), int(t[0]), int(t[8])))
    assert keys == sorted(keys)
    assert len(parts) == I.sensor_readings(spark, sf001).count()


def test_merge_single_file(spark, tiny, tmp_path):
    out = str(tmp_path / "one")
    S.sensor_merge(spark, tiny, output_dir=out, single_file=True)
    assert text_lines(spark, current_version(spark, out)).select("part").distinct().count() == 1


def test_second_merge_replaces_the_first(spark, tiny, odd, tmp_path):
    out = str(tmp_path / "merged")
    S.sensor_merge(spark, odd, output_dir=out)
    (tmp_path / "merged" / "v000002").mkdir()  # as a run leaves it that was stopped while writing
    S.sensor_merge(spark, tiny, output_dir=out)
    assert text_lines(spark, current_version(spark, out)).count() == I.sensor_readings(spark, tiny).count()


def test_merged_rows_come_in_file_order_without_a_second_sort(spark, sf001, tmp_path):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # for several part files
    try:
        merged = S.sensor_merge(spark, sf001, output_dir=str(tmp_path / "a,b"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert "Exchange" not in merged._jdf.queryExecution().toString()
    files = sorted((tmp_path / "a,b" / "v000001").glob("part-*"))
    assert len(files) > 1
    rows = merged.collect()
    assert [r.line for r in rows] == [line for file in files for line in file.read_text().splitlines()]
    keys = [(r.epoch_s, r.station_id, r.sequence_number) for r in rows]
    assert keys == sorted(keys)


def test_merge_parses_each_line_once(spark, tmp_path):
    # Readings made up for the test; two are equal, and one line is broken.
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    texts = [" ".join(map(str, [1, 2009, 1, 1, 0, 0, 0, epoch, 7, *[1.5] * 10])) for epoch in (30, 10, 20, 10)] + ["broken", None]
    lines = spark.createDataFrame([("a", i, text) for i, text in enumerate(texts)], "source_file string, line_no long, line string")
    merged = S.merge_readings_to_text(spark, I.ingest_sensor(lines.mapInArrow(count, lines.schema)), str(tmp_path / "merged"))
    assert [r.epoch_s for r in merged.collect()] == [10, 10, 20, 30]
    assert read.value == len(texts)
    nothing = S.merge_readings_to_text(spark, I.ingest_sensor(lines.filter("line = 'broken'")), str(tmp_path / "merged"))
    assert nothing.collect() == []


def test_ema_matches_sequential(spark, sf001):
    got = {(r.source_file, r.line_no): r.ema_voltage for r in S.sensor_ema_voltage(spark, sf001).collect()}
    rows = rows_of_sql(sf001, SENSOR_RECORDS + """
        SELECT station_id, epoch_s, sequence_number, source_file, line_no, primary_buffer_voltage
        FROM sensor_readings ORDER BY station_id, epoch_s, sequence_number, source_file, line_no""")
    want, prev_station, ema = {}, None, None
    for st, _, _, f, ln, v in rows:
        v = float("nan") if isinstance(v, tuple) else float(v)
        if st != prev_station:
            ema, prev_station = v, st
        else:
            ema = 0.1 * v + 0.9 * ema
        want[(f, ln)] = ema
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (math.isnan(g) and math.isnan(w)) or math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9), k


def test_quantiles_within_rank_bounds(spark, sf001):
    got = S.sensor_approx_current_quantiles(spark, sf001).collect()
    values = {}
    for st, c in rows_of_sql(sf001, SENSOR_RECORDS + "SELECT station_id, solar_panel_current FROM sensor_readings "
                                                     "WHERE NOT isnan(solar_panel_current)"):
        values.setdefault(st, []).append(c)
    assert {r.station_id for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.station_id])
        n = len(xs)
        ranks = [i + 1 for i, x in enumerate(xs) if math.isclose(x, r.current_q, rel_tol=1e-6, abs_tol=1e-6)]
        assert ranks and any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)


def test_upsert_rerun_is_unchanged(spark, tiny, tmp_path):
    table = str(tmp_path / "readings")
    readings = I.sensor_readings(spark, tiny)
    once = sorted(rows_of_spark(S.merge_readings(spark, readings, table)), key=str)
    twice = sorted(rows_of_spark(S.merge_readings(spark, readings, table)), key=str)
    assert once == twice


def test_merge_from_text_folder_skips_subfolders(spark, tmp_path):
    folder = tmp_path / "stations"
    (folder / "nested").mkdir(parents=True)
    a = "7 2024 1 1 0 0 {s} {e} {q} 30 30 1 15 868 4 3 {c} 2 1"
    (folder / "station-7.txt").write_text("\n".join([a.format(s=0, e=1704067200, q=1, c="98.126"),
                                                      a.format(s=20, e=1704067220, q=3, c="1"),
                                                      "junk line"]) + "\n")
    (folder / "station-8.txt").write_text("\n".join([a.format(s=10, e=1704067210, q=2, c="NaN"),
                                                      a.format(s=0, e=1704067200, q=1, c="98.126")]) + "\n")
    (folder / "nested" / "station-9.txt").write_text(a.format(s=5, e=1704067205, q=9, c="5") + "\n")
    out = str(tmp_path / "merged")
    rows = S.merge_station_folder(spark, str(folder), out).collect()
    assert [r.epoch_s for r in rows] == [1704067200, 1704067200, 1704067210, 1704067220]
    assert rows[0].line == rows[1].line == "7,2024,1,1,0,0,0,1704067200,1,30.0,30.0,1.0,15.0,868.0,4.0,3.0,98.126,2.0,1.0"
    assert "NaN" in rows[2].line


def test_charge_of_days_adds_up_to_the_whole_area(spark):
    day = 86400
    # Station 1 has a gap of three days, a repeated time and a reading at midnight; station 2 one time.
    rows = [(1, 1000, 4.0), (1, 5000, -2.0), (1, 3 * day + 7200, 6.0), (1, 3 * day + 7200, 6.0), (1, 3 * day + 7200, 8.0),
            (1, 4 * day, 1.0), (1, 4 * day, float("nan")), (2, 50, 3.0), (2, 50, 5.0), (3, day - 10, 3.0), (3, day, 3.0)]
    found = {(r.station_id, r.day.day): r.charge_mah for r in S.daily_charge(
        spark.createDataFrame(rows, "station_id int, epoch_s int, solar_panel_current float")).collect()}
    area = 4000 * 1.0 + (3 * day + 2200) * 2.5 + (day - 7200) * 4.0
    assert sorted(found) == [(1, 1), (1, 2), (1, 3), (1, 4), (3, 1)]
    assert math.isclose(sum(v for (station, _), v in found.items() if station == 1), area / 3600)
    assert math.isclose(found[3, 1], 30 / 3600)
