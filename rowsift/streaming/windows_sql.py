"""Reference SQL (DuckDB dialect) for the windowed stream results.

Test oracles only. Each reading belongs to the windows ending at the next
six (or three) slide boundaries after its time, so the statements expand
every reading with ``unnest(range(...))`` and aggregate per window end.
"""

from rowsift.sources.ingest_sql import FEED_RECORDS, POLLUTION_RECORDS, SENSOR_RECORDS

SENSOR_WINDOW_MAX = SENSOR_RECORDS + """
SELECT station_id, window_end, max(solar_panel_current) AS max_current FROM (
  SELECT station_id, solar_panel_current,
         (CAST(floor(epoch_s / 10) AS BIGINT) + unnest(range(1, 7))) * 10 AS window_end
  FROM sensor_readings)
GROUP BY 1, 2"""

_TIMED = """
, timed AS (
  SELECT latitude, longitude, ozone,
         epoch(try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')) AS e
  FROM pollution_readings
  WHERE regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
"""

POLLUTION_WINDOW_MIN = POLLUTION_RECORDS + _TIMED + """
SELECT latitude, longitude, window_end, min(ozone) AS min_ozone FROM (
  SELECT latitude, longitude, ozone, (CAST(floor(e / 15) AS BIGINT) + unnest(range(1, 4))) * 15 AS window_end
  FROM timed WHERE e IS NOT NULL)
GROUP BY 1, 2, 3"""

POLLUTION_WINDOW_FILES = POLLUTION_RECORDS + _TIMED + """
SELECT window_end, '(' || CAST(latitude AS VARCHAR) || CAST(longitude AS VARCHAR) || ',' || min(ozone) || ')' AS line
FROM (
  SELECT latitude, longitude, ozone, (CAST(floor(e / 15) AS BIGINT) + unnest(range(1, 4))) * 15 AS window_end
  FROM timed WHERE e IS NOT NULL)
GROUP BY latitude, longitude, window_end"""

POLLUTION_HOURLY_OZONE = POLLUTION_RECORDS + _TIMED + """
SELECT latitude, longitude, to_timestamp(CAST(floor(e / 3600) * 3600 AS BIGINT)) AS hour_start,
       max(ozone) AS max_ozone, count(*) AS n_readings
FROM timed WHERE e IS NOT NULL GROUP BY 1, 2, 3"""

FEED_ARRIVAL_WINDOW_MAX = FEED_RECORDS + """
SELECT station_id, to_timestamp((CAST(floor(epoch_us(received_at) / 10000000) AS BIGINT) + i) * 10) AS window_end,
       max(solar_panel_current) AS max_current
FROM (SELECT *, unnest(range(1, 7)) AS i FROM feed_readings)
GROUP BY 1, 2"""

FEED_DEDUP = FEED_RECORDS + """
SELECT station_id, epoch_s, sequence_number,
       arg_min(received_at, (received_at, line)) AS received_at,
       arg_min(primary_buffer_voltage, (received_at, line)) AS primary_buffer_voltage,
       arg_min(solar_panel_current, (received_at, line)) AS solar_panel_current
FROM feed_readings GROUP BY 1, 2, 3"""

FEED_LATEST = FEED_RECORDS + """
SELECT station_id,
       arg_max(epoch_s, (epoch_s, sequence_number, received_at, line)) AS epoch_s,
       arg_max(sequence_number, (epoch_s, sequence_number, received_at, line)) AS sequence_number,
       arg_max(received_at, (epoch_s, sequence_number, received_at, line)) AS received_at,
       arg_max(solar_panel_current, (epoch_s, sequence_number, received_at, line)) AS solar_panel_current
FROM feed_readings GROUP BY 1"""

FEED_READINGS = FEED_RECORDS + """
SELECT * EXCLUDE (line) FROM feed_readings"""


FEED_BOARD = FEED_RECORDS + """
SELECT station_id, make_timestamp(CAST(floor(epoch_s / 3600) AS BIGINT) * 3600000000) AS hour_start, count(*) AS n_readings,
       count(*) FILTER (WHERE epoch_us(received_at) > (CAST(epoch_s AS BIGINT) + 60) * 1000000) AS n_late,
       min(primary_buffer_voltage) AS min_voltage, max(solar_panel_current) AS max_current
FROM feed_readings GROUP BY 1, 2"""

FEED_BATTERY_ALERTS = FEED_RECORDS + """
, readings AS (SELECT station_id, epoch_s, min(primary_buffer_voltage) AS v FROM feed_readings
               WHERE NOT isnan(primary_buffer_voltage) GROUP BY ALL)
, ends AS (SELECT *, min(CASE WHEN v >= 3.7::FLOAT THEN epoch_s END) OVER (PARTITION BY station_id ORDER BY epoch_s
                         ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_well FROM readings)
, starts AS (SELECT station_id, min(epoch_s) AS alert_start, next_well AS alert_end FROM ends WHERE v < 3.5 GROUP BY station_id, next_well)
SELECT s.station_id, alert_start, alert_end, count(*) AS n_times, min(v) AS min_voltage
FROM starts s JOIN readings r ON r.station_id = s.station_id AND r.epoch_s >= alert_start AND (alert_end IS NULL OR r.epoch_s < alert_end)
GROUP BY ALL"""
