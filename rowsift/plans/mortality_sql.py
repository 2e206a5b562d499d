"""Reference SQL (DuckDB dialect) for the mortality jobs, over ``death_lines``.

Test oracles only, for the default parameters.
"""

from rowsift.sources.ingest_sql import DEATH_FIELDS, DEATH_RECORDS as _R, INQUEST_RECORDS

_FIELDS = ("id, resident_status, education_1989_revision, education_2003_revision, "
           "education_reporting_flag, month_of_death, sex, age_type, age, age_substitution_flag, "
           "age_recode_52, age_recode_27, age_recode_12, infant_age_recode_22, "
           "place_of_death_and_decedents_status, marital_status, day_of_week_of_death, "
           "current_data_year, injury_at_work, manner_of_death, method_of_disposition, autopsy, "
           "activity_code, place_of_injury, icd10_code, cause_recode_358, cause_recode_113, "
           "infant_cause_recode_130, cause_recode_39, number_of_entity_axis_conditions, "
           "number_of_record_axis_conditions, race, bridged_race_flag, race_imputation_flag, "
           "race_recode_3, race_recode_5, hispanic_origin")

FEMALE_JUNE_DEATHS = _R + """
SELECT count(*) AS n_deaths FROM deaths WHERE sex = 'F' AND month_of_death = 6"""

PEAK_WEEKDAY_OLDER_MEN = _R + """
SELECT day_of_week_of_death, count(*) AS n_deaths FROM deaths
WHERE sex = 'M' AND age > 50 GROUP BY 1 ORDER BY n_deaths DESC, 1 LIMIT 1"""

AUTOPSIED_DEATHS = _R + """
SELECT count(*) AS n_deaths FROM deaths WHERE autopsy = 'Y'"""

MALE_MIDLIFE_DEATHS_BY_MONTH = _R + """
SELECT month_of_death, count(*) AS n_deaths FROM deaths
WHERE sex = 'M' AND age > 45 AND age < 65 GROUP BY 1 ORDER BY 1"""

MARRIED_SHARE_BY_MONTH = _R + """
SELECT month_of_death,
       CAST(count(*) FILTER (WHERE marital_status = 'M') AS DOUBLE) / count(*) * 100 AS pct
FROM deaths WHERE sex = 'M' AND age > 45 AND age < 65 GROUP BY 1
HAVING count(*) FILTER (WHERE marital_status = 'M') > 0 ORDER BY 1"""

ACCIDENTAL_DEATHS = _R + """
SELECT count(*) AS n_deaths FROM deaths WHERE manner_of_death = 1"""

DISTINCT_AGES = _R + """
SELECT count(DISTINCT age) AS n_ages FROM deaths"""

DEATHS_REPORT = _R + """
SELECT (SELECT count(*) FROM deaths) AS n_records,
       (SELECT count(*) FROM deaths WHERE sex = 'F' AND month_of_death = 6) AS female_june,
       (SELECT count(*) FROM deaths WHERE autopsy = 'Y') AS autopsied,
       (SELECT count(*) FROM deaths WHERE manner_of_death = 1) AS accidental,
       (SELECT count(DISTINCT age) FROM deaths) AS distinct_ages,
       p.day_of_week_of_death AS peak_weekday, p.n_deaths AS peak_weekday_deaths
FROM (SELECT 1) AS one
LEFT JOIN (SELECT day_of_week_of_death, count(*) AS n_deaths FROM deaths
           WHERE sex = 'M' AND age > 50 GROUP BY 1 ORDER BY n_deaths DESC, 1 LIMIT 1) p ON true"""

TOP_CAUSE_CODES = _R + """
SELECT icd10_code, count(*) AS n_deaths FROM deaths GROUP BY 1 ORDER BY n_deaths DESC, icd10_code LIMIT 10"""

DEATHS_BY_CAUSE_AND_SEX = _R + """
SELECT cause_recode_39, sex, count(*) AS n_deaths FROM deaths GROUP BY 1, 2"""

DEATHS_BY_MONTH_WEEKDAY = _R + """
SELECT month_of_death, day_of_week_of_death, count(*) AS n_deaths FROM deaths GROUP BY 1, 2"""

AUTOPSY_SHARE_BY_MANNER = _R + """
SELECT manner_of_death, count(*) AS n_deaths,
       CAST(count(*) FILTER (WHERE autopsy = 'Y') AS DOUBLE) / count(*) * 100 AS pct_autopsied
FROM deaths GROUP BY 1"""

MEDIAN_AGE_BY_CAUSE = _R + """
SELECT cause_recode_39, count(*) AS n_deaths, CAST(quantile_cont(age, 0.5) AS DOUBLE) AS median_age
FROM deaths WHERE age_type = 1 AND age <> 999 GROUP BY 1"""

AGE_HISTOGRAM = _R + """
SELECT sex, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*) AS n_deaths
FROM deaths WHERE age_type = 1 AND age <> 999 GROUP BY 1, 2"""

CREMATION_SHARE_BY_MONTH = _R + """
SELECT month_of_death, count(*) AS n_deaths,
       CAST(count(*) FILTER (WHERE method_of_disposition = 'C') AS DOUBLE) / count(*) * 100 AS pct_cremated
FROM deaths GROUP BY 1"""

ROLLUP_SEX_MARITAL = _R + """
SELECT sex, marital_status, count(*) AS n_deaths FROM deaths GROUP BY ROLLUP (sex, marital_status)"""

DUPLICATE_DEATH_IDS = _R + f"""
SELECT id, sum(n) AS n_lines, count(*) AS n_variants
FROM (SELECT {_FIELDS}, count(*) AS n FROM deaths GROUP BY ALL)
GROUP BY id HAVING sum(n) >= 2"""


_KNOWN_AGE = _R + """
, known AS (
  SELECT sex, cause_recode_39, CASE WHEN age_type = 1 THEN age WHEN age_type IN (2, 4, 5, 6) THEN 0 END AS years
  FROM deaths WHERE age <> 999)"""

YEARS_LOST = _KNOWN_AGE + """
SELECT cause_recode_39, sex, n_deaths, n_premature, years_lost,
       100.0 * years_lost / nullif(sum(years_lost) OVER (), 0) AS pct
FROM (SELECT cause_recode_39, sex, count(*) AS n_deaths, count(*) FILTER (WHERE years < 75) AS n_premature,
             CAST(sum(greatest(75 - years, 0)) AS BIGINT) AS years_lost
      FROM known WHERE years IS NOT NULL GROUP BY 1, 2)"""

LIFE_TABLE = _KNOWN_AGE + """
SELECT a.sex, a.years AS age, count(*) FILTER (WHERE b.years = a.years) AS n_deaths, count(*) AS n_alive,
       count(*) FILTER (WHERE b.years = a.years) / count(*) AS death_probability,
       0.5 + avg(b.years - a.years) AS life_expectancy
FROM (SELECT DISTINCT sex, years FROM known WHERE years >= 0) a
JOIN known b ON b.sex = a.sex AND b.years >= a.years GROUP BY 1, 2"""

_FACTS = "\n  UNION ALL ".join(f"SELECT '{f}' AS field, CAST({f} AS VARCHAR) AS value, manner_of_death AS manner FROM inquests"
                              for f, _ in DEATH_FIELDS if f not in ("id", "manner_of_death"))

MANNER_FACTORS = INQUEST_RECORDS + f"""
, facts AS ({_FACTS})
, found AS (SELECT field, value, manner, count(*) AS n FROM facts GROUP BY ALL)
, of_value AS (SELECT field, value, count(*) AS n FROM facts GROUP BY ALL)
, of_manner AS (SELECT manner_of_death AS manner, count(*) AS n, sum(count(*)) OVER () AS total FROM inquests GROUP BY 1)
, pairs AS (SELECT v.field, v.value, m.total, v.n * m.n / m.total AS expected, coalesce(f.n, 0) AS observed
            FROM of_value v CROSS JOIN of_manner m LEFT JOIN found f ON f.field = v.field AND f.value = v.value AND f.manner = m.manner)
, sums AS (SELECT field, count(DISTINCT value) AS n_values, sum((observed - expected) ^ 2 / expected) AS chi_square, any_value(total) AS total
           FROM pairs GROUP BY field)
, smaller AS (SELECT *, least(n_values, (SELECT count(*) FROM of_manner)) AS m FROM sums)
SELECT field, n_values, CASE WHEN m > 1 THEN chi_square END AS chi_square,
       CASE WHEN m > 1 THEN sqrt(chi_square / (total * (m - 1))) END AS cramers_v FROM smaller"""
