"""Reference SQL (DuckDB dialect) for the birth-name jobs, over ``name_lines``.

Test oracles only: each statement states what the job of the same name
returns with default parameters ('Mary' or else the most given girl's name, 1946, k=10 or 5).
"""

from rowsift.sources.ingest_sql import BIRTH_NAME_RECORDS as _R

_FOLLOWED = """(SELECT name FROM birth_names WHERE gender = 'F' GROUP BY name
                ORDER BY name = 'Mary' DESC, sum(births) DESC, name LIMIT 1)"""

RAREST_FEMALE_NAME = _R + """
SELECT name, CAST(sum(births) AS BIGINT) AS total_births FROM birth_names
WHERE gender = 'F' GROUP BY name ORDER BY total_births, name LIMIT 1"""

TOP_MALE_NAMES = _R + """
SELECT name, CAST(sum(births) AS BIGINT) AS total_births FROM birth_names
WHERE gender = 'M' GROUP BY name ORDER BY total_births DESC, name LIMIT 10"""

TOP_STATE_OF_YEAR = _R + """
SELECT state, CAST(sum(births) AS BIGINT) AS total_births FROM birth_names
WHERE year = 1946 GROUP BY state ORDER BY total_births DESC, state LIMIT 1"""

FEMALE_BIRTHS_BY_YEAR = _R + """
SELECT year, CAST(sum(births) AS BIGINT) AS total_births FROM birth_names
WHERE gender = 'F' GROUP BY year ORDER BY year"""

NAME_SHARE_BY_YEAR = _R + f"""
SELECT year, CAST(sum(births) FILTER (WHERE name = {_FOLLOWED}) AS DOUBLE)
             / nullif(sum(births), 0) * 100 AS pct
FROM birth_names WHERE gender = 'F' GROUP BY year
HAVING count(*) FILTER (WHERE name = {_FOLLOWED}) > 0 ORDER BY year"""

TOTAL_BIRTHS = _R + """
SELECT CAST(coalesce(sum(births), 0) AS BIGINT) AS total_births FROM birth_names"""

DISTINCT_NAMES = _R + """
SELECT count(DISTINCT name) AS n_names FROM birth_names"""

BIRTHS_BY_STATE_YEAR = _R + """
SELECT state, year, gender, CAST(sum(births) AS BIGINT) AS total_births, count(*) AS n_records
FROM birth_names GROUP BY state, year, gender"""

TOP_NAMES_PER_YEAR = _R + """
SELECT year, gender, CAST(rank AS INTEGER) AS rank, name, total_births FROM (
  SELECT year, gender, name, total_births,
         row_number() OVER (PARTITION BY year, gender ORDER BY total_births DESC, name) AS rank
  FROM (SELECT year, gender, name, CAST(sum(births) AS BIGINT) AS total_births
        FROM birth_names WHERE gender IN ('F', 'M') GROUP BY year, gender, name))
WHERE rank <= 5"""

PEAK_YEAR_PER_NAME = _R + """
SELECT name, arg_min(year, (-total_births, year)) AS peak_year, max(total_births) AS peak_births,
       CAST(sum(total_births) AS BIGINT) AS total_births
FROM (SELECT name, year, CAST(sum(births) AS BIGINT) AS total_births FROM birth_names GROUP BY name, year)
GROUP BY name"""

UNISEX_NAMES = _R + """
SELECT name, female_births, male_births,
       CAST(female_births AS DOUBLE) / nullif(female_births + male_births, 0) * 100 AS female_pct
FROM (SELECT name, count(*) FILTER (WHERE gender = 'F') AS nf, count(*) FILTER (WHERE gender = 'M') AS nm,
             CAST(sum(births) FILTER (WHERE gender = 'F') AS BIGINT) AS female_births,
             CAST(sum(births) FILTER (WHERE gender = 'M') AS BIGINT) AS male_births
      FROM birth_names GROUP BY name)
WHERE nf > 0 AND nm > 0"""

NEW_NAMES_PER_YEAR = _R + """
SELECT year, count(*) AS n_new_names
FROM (SELECT name, min(year) AS year FROM birth_names GROUP BY name) GROUP BY year"""

DISTINCT_NAMES_BY_YEAR = _R + """
SELECT year, gender, count(DISTINCT name) AS n_names FROM birth_names GROUP BY year, gender"""

TOP_NAME_PER_STATE = _R + """
SELECT state, gender, name, total_births FROM (
  SELECT state, gender, name, total_births,
         row_number() OVER (PARTITION BY state, gender ORDER BY total_births DESC, name) AS pos
  FROM (SELECT state, gender, name, CAST(sum(births) AS BIGINT) AS total_births
        FROM birth_names WHERE gender IN ('F', 'M') GROUP BY state, gender, name))
WHERE pos = 1"""

NAME_SHARE_BY_STATE_YEAR = _R + f"""
SELECT state, year, CAST(sum(births) FILTER (WHERE name = {_FOLLOWED}) AS DOUBLE)
                    / nullif(sum(births), 0) * 100 AS pct
FROM birth_names WHERE gender = 'F' GROUP BY state, year
HAVING count(*) FILTER (WHERE name = {_FOLLOWED}) > 0"""

NAME_CASE_VARIANTS = _R + """
SELECT norm_name, CAST(count(*) AS INTEGER) AS n_spellings, list_sort(list(name)) AS spellings,
       CAST(sum(births) AS BIGINT) AS total_births
FROM (SELECT name, lower(trim(nfc_normalize(name))) AS norm_name, sum(births) AS births
      FROM birth_names GROUP BY name)
GROUP BY norm_name HAVING count(*) >= 2"""

DUPLICATE_NAME_LINES = _R + """
SELECT id, name, year, gender, state, births, count(*) AS n_lines
FROM birth_names GROUP BY id, name, year, gender, state, births HAVING count(*) >= 2"""

NAME_RANK_TRAJECTORY = _R + f"""
, yearly AS (SELECT year, name, CAST(sum(births) AS BIGINT) AS total_births
                FROM birth_names WHERE gender = 'F' GROUP BY year, name)
SELECT t.year, 1 + count(*) FILTER (WHERE y.total_births > t.total_births) AS rank,
       t.total_births, count(*) AS n_names
FROM yearly t JOIN yearly y ON y.year = t.year
WHERE t.name = {_FOLLOWED} GROUP BY t.year, t.total_births"""

NAME_YEAR_OVER_YEAR = _R + """
, yearly AS (SELECT name, year, CAST(sum(births) AS BIGINT) AS total_births
                FROM birth_names GROUP BY name, year)
SELECT name, year, total_births,
       lag(year) OVER (PARTITION BY name ORDER BY year) AS prev_year,
       total_births - lag(total_births) OVER (PARTITION BY name ORDER BY year) AS delta
FROM yearly"""

NAMES_REPORT = _R + """
SELECT (SELECT count(*) FROM birth_names) AS n_records,
       (SELECT CAST(coalesce(sum(births), 0) AS BIGINT) FROM birth_names) AS total_births,
       (SELECT count(DISTINCT name) FROM birth_names) AS n_names,
       r.name AS rarest_female, r.total_births AS rarest_female_births,
       s.state AS top_state, s.total_births AS top_state_births
FROM (SELECT 1) AS one
LEFT JOIN (SELECT name, CAST(sum(births) AS BIGINT) AS total_births FROM birth_names
           WHERE gender = 'F' GROUP BY name ORDER BY total_births, name LIMIT 1) r ON true
LEFT JOIN (SELECT state, CAST(sum(births) AS BIGINT) AS total_births FROM birth_names
           WHERE year = 1946 GROUP BY state ORDER BY total_births DESC, state LIMIT 1) s ON true"""

NAMES_BY_ID = _R + """
SELECT id, arg_max(name, (source_file, line_no)) AS name, arg_max(year, (source_file, line_no)) AS year,
       arg_max(gender, (source_file, line_no)) AS gender, arg_max(state, (source_file, line_no)) AS state,
       arg_max(births, (source_file, line_no)) AS births
FROM birth_names GROUP BY id"""

NAME_SHARE_EXPORT = _R + f"""
SELECT row_number() OVER (ORDER BY year) AS line_no, year, CAST(year AS VARCHAR) || ',' || coalesce(CAST(pct AS VARCHAR), '') AS line
FROM (SELECT year, CAST(sum(births) FILTER (WHERE name = {_FOLLOWED}) AS DOUBLE) / nullif(sum(births), 0) * 100 AS pct
      FROM birth_names WHERE gender = 'F' GROUP BY year
      HAVING count(*) FILTER (WHERE name = {_FOLLOWED}) > 0)"""


STATE_SIMILARITY = _R + """
, sums AS (SELECT state, name, gender, CAST(sum(births) AS DOUBLE) AS births FROM birth_names GROUP BY 1, 2, 3),
norms AS (SELECT state, sqrt(sum(births * births)) AS norm FROM sums GROUP BY 1)
SELECT a.state AS state_a, b.state AS state_b, count(y.name) AS n_common,
       coalesce(sum(x.births * y.births), 0) / nullif(any_value(a.norm) * any_value(b.norm), 0) AS similarity
FROM norms a JOIN norms b ON a.state < b.state JOIN sums x ON x.state = a.state
LEFT JOIN sums y ON y.state = b.state AND y.name = x.name AND y.gender = x.gender
GROUP BY 1, 2"""

BIRTH_YEAR_PROFILE = _R + """
, running AS (
  SELECT name, gender, year, sum(sum(births)) OVER (PARTITION BY name, gender ORDER BY year) AS born,
         sum(sum(births)) OVER (PARTITION BY name, gender) AS total
  FROM birth_names WHERE births > 0 GROUP BY name, gender, year)
SELECT name, gender, CAST(any_value(total) AS BIGINT) AS total_births, min(year) FILTER (WHERE 4 * born >= total) AS q1_year,
       min(year) FILTER (WHERE 2 * born >= total) AS median_year, min(year) FILTER (WHERE 4 * born >= 3 * total) AS q3_year
FROM running GROUP BY name, gender"""

SPELLING_VARIANTS = _R + """
, totals AS (SELECT name, length(name) AS n, CAST(sum(births) AS BIGINT) AS births FROM birth_names GROUP BY name)
SELECT a.name AS name_a, b.name AS name_b, a.births AS births_a, b.births AS births_b
FROM totals a JOIN totals b ON encode(a.name) < encode(b.name) AND abs(a.n - b.n) <= 1
WHERE CASE WHEN a.n = b.n THEN len([i for i in range(1, a.n + 1) if substr(a.name, i, 1) <> substr(b.name, i, 1)]) = 1
           WHEN a.n > b.n THEN len([i for i in range(1, a.n + 1) if substr(a.name, 1, i - 1) || substr(a.name, i + 1) = b.name]) > 0
           ELSE len([i for i in range(1, b.n + 1) if substr(b.name, 1, i - 1) || substr(b.name, i + 1) = a.name]) > 0 END"""
