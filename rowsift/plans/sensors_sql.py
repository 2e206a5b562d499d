"""Reference SQL (DuckDB dialect) for the weather-station batch jobs.

Test oracles only, for the default parameters. DuckDB orders NaN above
every number like Spark, so maxima and minima agree.
"""

from rowsift.sources.ingest_sql import FEED_RECORDS, SENSOR_RECORDS as _R

_INTS = ["station_id", "year", "month", "day", "hour", "minute", "second", "epoch_s", "sequence_number"]
_FLOATS = ["config_sampling_time", "data_sampling_time", "radio_duty_cycle", "radio_transmission_power",
           "radio_transmission_frequency", "primary_buffer_voltage", "secondary_buffer_voltage",
           "solar_panel_current", "global_current", "energy_source"]
_COLS = ", ".join(_INTS + _FLOATS)


def _ftext(c: str) -> str:
    return (f"CASE WHEN isnan({c}) THEN 'NaN' WHEN isinf({c}) THEN "
            f"(CASE WHEN {c} > 0 THEN 'Infinity' ELSE '-Infinity' END) ELSE CAST({c} AS VARCHAR) END")


_LINE = " || ',' || ".join([f"CAST({c} AS VARCHAR)" for c in _INTS] + [_ftext(c) for c in _FLOATS])
_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER))"

MERGED_READINGS = _R + f"""
SELECT {_COLS}, {_LINE} AS line FROM sensor_readings"""

STATION_SUMMARY = _R + """
SELECT station_id, count(*) AS n_readings, count(DISTINCT source_file) AS n_files,
       min(epoch_s) AS first_epoch, max(epoch_s) AS last_epoch, max(solar_panel_current) AS max_current,
       avg(CAST(primary_buffer_voltage AS DOUBLE)) AS mean_primary_voltage
FROM sensor_readings GROUP BY station_id"""

DAILY_MAX_CURRENT = _R + f"""
SELECT station_id, {_DAY} AS day, max(solar_panel_current) AS max_current, count(*) AS n_readings
FROM sensor_readings GROUP BY 1, 2"""

LATEST_READING = _R + """
SELECT station_id, arg_max(epoch_s, (epoch_s, sequence_number, source_file, line_no)) AS epoch_s,
       arg_max(sequence_number, (epoch_s, sequence_number, source_file, line_no)) AS sequence_number,
       arg_max(primary_buffer_voltage, (epoch_s, sequence_number, source_file, line_no)) AS primary_buffer_voltage,
       arg_max(solar_panel_current, (epoch_s, sequence_number, source_file, line_no)) AS solar_panel_current
FROM sensor_readings GROUP BY station_id"""

SEQUENCE_GAPS = _R + """
SELECT source_file, station_id, count(*) AS n_readings, count(DISTINCT sequence_number) AS n_distinct,
       min(sequence_number) AS min_seq, max(sequence_number) AS max_seq,
       (CAST(max(sequence_number) AS BIGINT) - min(sequence_number) + 1) - count(DISTINCT sequence_number) AS n_missing
FROM sensor_readings GROUP BY 1, 2"""

OUTAGES = _R + """
SELECT station_id, gap_start, gap_end, CAST(gap_end AS BIGINT) - gap_start AS gap_seconds FROM (
  SELECT station_id, lag(epoch_s) OVER (PARTITION BY station_id ORDER BY epoch_s) AS gap_start, epoch_s AS gap_end
  FROM (SELECT DISTINCT station_id, epoch_s FROM sensor_readings))
WHERE CAST(gap_end AS BIGINT) - gap_start > 600"""

OUT_OF_ORDER_LINES = _R + """
SELECT source_file, line_no, station_id, epoch_s, max_earlier_epoch FROM (
  SELECT *, max(epoch_s) OVER (PARTITION BY source_file ORDER BY line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_epoch
  FROM sensor_readings)
WHERE epoch_s < max_earlier_epoch"""

LOW_VOLTAGE_DAYS = _R + f"""
SELECT station_id, {_DAY} AS day, count(*) FILTER (WHERE primary_buffer_voltage < 3.5) AS n_low,
       count(*) AS n_readings
FROM sensor_readings GROUP BY 1, 2 HAVING count(*) FILTER (WHERE primary_buffer_voltage < 3.5) > 0"""

CURRENT_OUTLIERS = _R + """
, finite AS (SELECT * FROM sensor_readings WHERE isfinite(solar_panel_current))
, stats AS (SELECT station_id, avg(CAST(solar_panel_current AS DOUBLE)) AS m,
                   stddev_pop(CAST(solar_panel_current AS DOUBLE)) AS s FROM finite GROUP BY 1)
SELECT source_file, line_no, f.station_id, epoch_s, solar_panel_current,
       (CAST(solar_panel_current AS DOUBLE) - m) / s AS z
FROM finite f JOIN stats USING (station_id)
WHERE s > 0 AND abs(CAST(solar_panel_current AS DOUBLE) - m) > 3 * s"""

SESSIONS = _R + """
, marked AS (
  SELECT station_id, epoch_s,
         CASE WHEN lag(epoch_s) OVER w IS NULL OR CAST(epoch_s AS BIGINT) - lag(epoch_s) OVER w >= 300
              THEN 1 ELSE 0 END AS starts
  FROM sensor_readings WINDOW w AS (PARTITION BY station_id ORDER BY epoch_s))
, numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY station_id ORDER BY epoch_s, starts DESC
                              ROWS UNBOUNDED PRECEDING) AS sid FROM marked)
SELECT station_id, min(epoch_s) AS session_start, CAST(max(epoch_s) AS BIGINT) + 300 AS session_end,
       count(*) AS n_readings
FROM numbered GROUP BY station_id, sid"""

TUMBLING_STATS = _R + """
SELECT station_id, CAST(floor(epoch_s / 600) * 600 AS BIGINT) AS window_start, count(*) AS n_readings,
       min(primary_buffer_voltage) AS min_voltage, max(primary_buffer_voltage) AS max_voltage,
       avg(CAST(primary_buffer_voltage AS DOUBLE)) AS mean_voltage
FROM sensor_readings GROUP BY 1, 2"""

READINGS_BY_KEY = _R + "\nSELECT " + _COLS + " FROM (SELECT station_id, epoch_s, sequence_number, " + ", ".join(
    f"arg_max({c}, (source_file, line_no)) AS {c}" for c in _INTS + _FLOATS
    if c not in ("station_id", "epoch_s", "sequence_number")) + \
    "\nFROM sensor_readings GROUP BY station_id, epoch_s, sequence_number)"

FEED_LATENCY = FEED_RECORDS + """
SELECT station_id, count(*) AS n_rows, avg(d) AS mean_delay_s, max(d) AS max_delay_s,
       count(*) FILTER (WHERE d > 60) AS n_late
FROM (SELECT station_id, epoch_us(received_at) / 1e6 - epoch_s AS d FROM feed_readings) GROUP BY 1"""

HOURLY_PROFILE = _R + """
SELECT station_id, CAST(floor((CAST(epoch_s AS BIGINT) % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS hour_of_day,
       count(*) AS n_readings,
       avg(CAST(solar_panel_current AS DOUBLE)) FILTER (WHERE isfinite(solar_panel_current)) AS mean_current,
       max(solar_panel_current) FILTER (WHERE isfinite(solar_panel_current)) AS max_current
FROM sensor_readings GROUP BY 1, 2"""


DAILY_CHARGE = _R + """
, points AS (SELECT station_id, epoch_s AS t, avg(c) AS c
             FROM (SELECT DISTINCT station_id, epoch_s, CAST(solar_panel_current AS DOUBLE) AS c FROM sensor_readings
                   WHERE isfinite(solar_panel_current)) GROUP BY 1, 2),
lines AS (SELECT station_id, t AS t0, c AS c0, lead(t) OVER w AS t1, lead(c) OVER w AS c1
          FROM points WINDOW w AS (PARTITION BY station_id ORDER BY t)),
cut AS (SELECT *, unnest(range(CAST(floor(t0 / 86400) AS BIGINT), CAST(floor(t1 / 86400) AS BIGINT) + 1)) AS d FROM lines WHERE t1 IS NOT NULL),
parts AS (SELECT *, greatest(t0, d * 86400) AS a, least(t1, (d + 1) * 86400) AS b FROM cut)
SELECT station_id, CAST(make_timestamp(d * 86400000000) AS DATE) AS day,
       sum((c0 + (c1 - c0) * ((a + b) / 2 - t0) / (t1 - t0)) * (b - a) / 3600) AS charge_mah
FROM parts WHERE b > a GROUP BY 1, 2"""
