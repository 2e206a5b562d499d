"""Reference SQL (DuckDB dialect) for the air-quality batch jobs.

Test oracles only, for the default parameters.
"""

from rowsift.sources.ingest_sql import POLLUTION_RECORDS as _R

_TIMED = _R + """
, timed AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS t
  FROM pollution_readings)
"""


def _dtext(c: str) -> str:
    return f"CAST({c} AS VARCHAR)"


MERGED_READINGS = _R + f"""
SELECT ozone, particulate_matter, carbon_monoxide, sulfur_dioxide, nitrogen_dioxide, longitude, latitude,
       ts_text, concat_ws(',', ozone, particulate_matter, carbon_monoxide, sulfur_dioxide, nitrogen_dioxide,
                          {_dtext('longitude')}, {_dtext('latitude')}, ts_text) AS line
FROM pollution_readings"""

HOURLY_MAX = _TIMED + """
SELECT latitude, longitude, date_trunc('hour', t) AS hour_start, count(*) AS n_readings,
       max(ozone) AS max_ozone, max(particulate_matter) AS max_particulate_matter,
       max(carbon_monoxide) AS max_carbon_monoxide, max(sulfur_dioxide) AS max_sulfur_dioxide,
       max(nitrogen_dioxide) AS max_nitrogen_dioxide
FROM timed WHERE t IS NOT NULL GROUP BY 1, 2, 3"""

DAILY_MEAN_OZONE = _TIMED + """
SELECT latitude, longitude, CAST(t AS DATE) AS day, count(*) AS n_readings, avg(ozone) AS mean_ozone
FROM timed WHERE t IS NOT NULL GROUP BY 1, 2, 3"""

OZONE_EXCEEDANCES = _TIMED + """
SELECT latitude, longitude, CAST(t AS DATE) AS day, count(*) FILTER (WHERE ozone > 100) AS n_exceed,
       max(ozone) AS max_ozone
FROM timed WHERE t IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE ozone > 100) > 0"""

STATION_INVENTORY = _TIMED + f"""
SELECT latitude, longitude, count(*) AS n_readings, count(*) FILTER (WHERE t IS NULL) AS n_no_time,
       min(t) AS first_time, max(t) AS last_time, {_dtext('latitude')} || {_dtext('longitude')} AS label
FROM timed GROUP BY 1, 2"""

LABEL_COLLISIONS = _R + f"""
, stations AS (SELECT DISTINCT latitude, longitude, {_dtext('latitude')} || {_dtext('longitude')} AS label
               FROM pollution_readings)
SELECT label, latitude, longitude, count(*) OVER (PARTITION BY label) AS n_pairs FROM stations
QUALIFY count(*) OVER (PARTITION BY label) >= 2"""

UNPARSED_TIMES = _TIMED + """
SELECT source_file, line_no, latitude, longitude, ts_text FROM timed WHERE t IS NULL"""

OZONE_NO2_CORRELATION = _R + """
SELECT latitude, longitude, count(*) AS n_readings,
       CASE WHEN count(*) >= 2 AND min(ozone) < max(ozone) AND min(nitrogen_dioxide) < max(nitrogen_dioxide)
            THEN corr(CAST(ozone AS DOUBLE), CAST(nitrogen_dioxide AS DOUBLE)) END AS corr
FROM pollution_readings GROUP BY 1, 2"""

DAILY_COMPLETENESS = _TIMED + """
SELECT latitude, longitude, CAST(t AS DATE) AS day, count(*) AS n_readings,
       count(DISTINCT floor(epoch(t) / 300)) AS n_slots, 288 - count(DISTINCT floor(epoch(t) / 300)) AS n_missing
FROM timed WHERE t IS NOT NULL GROUP BY 1, 2, 3"""


STATION_GAPS = _TIMED + """
, steps AS (SELECT DISTINCT latitude, longitude, CAST(floor(epoch(t) / 300) AS BIGINT) AS step FROM timed WHERE t IS NOT NULL),
pairs AS (SELECT latitude, longitude, step, lead(step) OVER (PARTITION BY latitude, longitude ORDER BY step) AS later FROM steps)
SELECT latitude, longitude, make_timestamp((step + 1) * 300000000) AS gap_start, make_timestamp(later * 300000000) AS gap_end,
       later - step - 1 AS n_missing
FROM pairs WHERE later > step + 1"""

OZONE_8H_MAX = _TIMED + """
, hourly AS (SELECT latitude, longitude, CAST(floor(epoch(t) / 3600) AS BIGINT) AS hour, avg(ozone) AS ozone
             FROM timed WHERE t IS NOT NULL GROUP BY 1, 2, 3),
ends AS (SELECT DISTINCT latitude, longitude, hour + unnest(range(8)) AS hour FROM hourly),
means AS (SELECT e.latitude, e.longitude, e.hour, avg(h.ozone) AS mean
          FROM ends e JOIN hourly h ON h.latitude = e.latitude AND h.longitude = e.longitude AND h.hour BETWEEN e.hour - 7 AND e.hour
          GROUP BY 1, 2, 3 HAVING count(*) >= 6)
SELECT latitude, longitude, CAST(make_timestamp(hour * 3600000000) AS DATE) AS day, count(*) AS n_means, max(mean) AS max_8h_ozone
FROM means GROUP BY 1, 2, 3"""

NEIGHBOUR_CHECK = _TIMED + """
, hourly AS (SELECT latitude, longitude, date_trunc('hour', t) AS hour, avg(ozone) AS ozone FROM timed
             WHERE t IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL)
, stations AS (SELECT DISTINCT latitude AS lat, longitude AS lon, cos(radians(latitude)) * cos(radians(longitude)) AS x,
                      cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z FROM hourly)
, nearest AS (SELECT a.lat, a.lon, b.lat AS near_lat, b.lon AS near_lon FROM stations a JOIN stations b ON a.lat <> b.lat OR a.lon <> b.lon
              QUALIFY row_number() OVER (PARTITION BY a.lat, a.lon ORDER BY
                round(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2), 10), b.lat, b.lon) <= 5)
, around AS (SELECT lat, lon, hour, avg(ozone) AS ozone FROM nearest JOIN hourly ON latitude = near_lat AND longitude = near_lon GROUP BY ALL)
SELECT latitude, longitude, count(*) AS n_hours, avg(h.ozone - a.ozone) AS mean_difference
FROM hourly h JOIN around a ON latitude = lat AND longitude = lon AND h.hour = a.hour GROUP BY ALL"""
