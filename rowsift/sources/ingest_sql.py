"""Reference SQL (DuckDB dialect) for the four record ingests.

Each constant is a complete statement over the raw line table of the same
name. The ``*_RECORDS`` constants are ``WITH`` clauses that end in a view
named like the record (``birth_names``, ``deaths``, ``sensor_readings``,
``pollution_readings``), so job SQL can append its own SELECT. They are
test oracles for the Spark ingest and are not used by the jobs themselves.

Not covered by the SQL: hexadecimal float tokens (``0x1.8p1``), which the
Spark ingest accepts like the JVM does and DuckDB cannot cast.
"""

from __future__ import annotations


def _int(tok: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({tok}, '[+-]?[0-9]+') THEN TRY_CAST({tok} AS {sql_type}) END"


def _char(tok: str) -> str:
    return f"CASE WHEN length({tok}) > 0 THEN substr({tok}, 1, 1) END"


def _float(tok: str, sql_type: str) -> str:
    # JVM float grammar: blanks around, sign, NaN/Infinity words or a decimal
    # with optional exponent and f/d suffix.
    pattern = (r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)"
               r"([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*")
    stripped = rf"regexp_replace(trim({tok}, chr(32) || chr(9) || chr(13) || chr(10)), '[fFdD]$', '')"
    return (f"CASE WHEN regexp_full_match({tok}, '{pattern}') "
            f"THEN TRY_CAST({stripped} AS {sql_type}) END")


def _plain_float(tok: str) -> str:
    pattern = r"NaN|Infinity|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({tok}, '{pattern}') THEN TRY_CAST({tok} AS DOUBLE) END"


def _text(tok: str) -> str:
    return tok


_CONV = {
    "int": lambda t: _int(t, "INTEGER"),
    "bigint": lambda t: _int(t, "BIGINT"),
    "float": lambda t: _float(t, "FLOAT"),
    "double": _plain_float,
    "char": _char,
    "text": _text,
}


def _records_cte(view: str, source: str, separator: str, fields: list[tuple[str, str]],
                 carry: str = "source_file, line_no", line: str = "line") -> str:
    sep = separator.replace("'", "''")
    sep_re = "," if separator == "," else " "
    typed = ",\n    ".join(
        f"{_CONV[kind](f'__t[{i + 1}]')} AS {name}" for i, (name, kind) in enumerate(fields))
    checks = " AND ".join(f"{name} IS NOT NULL" for name, _ in fields)
    names = ", ".join(name for name, _ in fields)
    return f"""WITH __tok_{view} AS (
  SELECT {carry}, string_split(regexp_replace({line}, '{sep_re}+$', ''), '{sep}') AS __t
  FROM {source}
), __typed_{view} AS (
  SELECT {carry},
    {typed}
  FROM __tok_{view}
), {view} AS (
  SELECT {carry}, {names} FROM __typed_{view} WHERE {checks}
)
"""


BIRTH_NAME_FIELDS = [("id", "bigint"), ("name", "text"), ("year", "int"),
                     ("gender", "char"), ("state", "text"), ("births", "bigint")]

DEATH_FIELDS = [
    ("id", "int"), ("resident_status", "int"), ("education_1989_revision", "int"),
    ("education_2003_revision", "int"), ("education_reporting_flag", "int"),
    ("month_of_death", "int"), ("sex", "char"), ("age_type", "int"), ("age", "int"),
    ("age_substitution_flag", "int"), ("age_recode_52", "int"), ("age_recode_27", "int"),
    ("age_recode_12", "int"), ("infant_age_recode_22", "int"),
    ("place_of_death_and_decedents_status", "int"), ("marital_status", "char"),
    ("day_of_week_of_death", "int"), ("current_data_year", "int"), ("injury_at_work", "char"),
    ("manner_of_death", "int"), ("method_of_disposition", "char"), ("autopsy", "char"),
    ("activity_code", "int"), ("place_of_injury", "int"), ("icd10_code", "text"),
    ("cause_recode_358", "int"), ("cause_recode_113", "int"), ("infant_cause_recode_130", "int"),
    ("cause_recode_39", "int"), ("number_of_entity_axis_conditions", "int"),
    ("number_of_record_axis_conditions", "int"), ("race", "int"), ("bridged_race_flag", "int"),
    ("race_imputation_flag", "int"), ("race_recode_3", "int"), ("race_recode_5", "int"),
    ("hispanic_origin", "int"),
]

SENSOR_FIELDS = [
    ("station_id", "int"), ("year", "int"), ("month", "int"), ("day", "int"), ("hour", "int"),
    ("minute", "int"), ("second", "int"), ("epoch_s", "int"), ("sequence_number", "int"),
    ("config_sampling_time", "float"), ("data_sampling_time", "float"),
    ("radio_duty_cycle", "float"), ("radio_transmission_power", "float"),
    ("radio_transmission_frequency", "float"), ("primary_buffer_voltage", "float"),
    ("secondary_buffer_voltage", "float"), ("solar_panel_current", "float"),
    ("global_current", "float"), ("energy_source", "float"),
]

POLLUTION_FIELDS = [
    ("ozone", "int"), ("particulate_matter", "int"), ("carbon_monoxide", "int"),
    ("sulfur_dioxide", "int"), ("nitrogen_dioxide", "int"), ("longitude", "double"),
    ("latitude", "double"), ("ts_text", "text"),
]

BIRTH_NAME_RECORDS = _records_cte("birth_names", "name_lines", ",", BIRTH_NAME_FIELDS)
DEATH_RECORDS = _records_cte("deaths", "death_lines", ",", DEATH_FIELDS)
INQUEST_RECORDS = _records_cte("inquests", "inquest_lines", ",", DEATH_FIELDS)
SENSOR_RECORDS = _records_cte("sensor_readings", "sensor_lines", " ", SENSOR_FIELDS)
POLLUTION_RECORDS = _records_cte("pollution_readings", "pollution_lines", ",", POLLUTION_FIELDS)
FEED_RECORDS = _records_cte("feed_readings", "sensor_feed", " ", SENSOR_FIELDS,
                            carry="received_at, line")

INGEST_BIRTH_NAMES = BIRTH_NAME_RECORDS + "SELECT * FROM birth_names"
INGEST_DEATHS = DEATH_RECORDS + "SELECT * FROM deaths"
INGEST_SENSOR_READINGS = SENSOR_RECORDS + "SELECT * FROM sensor_readings"
INGEST_POLLUTION_READINGS = POLLUTION_RECORDS + "SELECT * FROM pollution_readings"


def with_records(*ctes: str) -> str:
    """Join several ``*_RECORDS`` clauses into one WITH clause."""
    first, *rest = ctes
    return first + "".join(", " + c[len("WITH "):] for c in rest)
