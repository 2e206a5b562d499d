"""The four positional record layouts: field names, token converters, types.

Each layout lists its fields in token order. A line is a record when it has
at least as many tokens as the layout has fields and every token converts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column

from rowsift.functions import tokens as T

Converter = Callable[[Column], Column]

_TYPES = {
    T.int32: "int",
    T.int64: "bigint",
    T.float32: "float",
    T.float64: "double",
    T.plain_float64: "double",
    T.first_char: "string",
    T.text: "string",
}


@dataclass(frozen=True)
class RecordLayout:
    name: str
    separator: str
    fields: tuple[tuple[str, Converter], ...]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    def ddl(self) -> str:
        return ", ".join(f"{name} {_TYPES[conv]}" for name, conv in self.fields)


# Birth-name files: id,name,year,gender,state,count (count = births).
BIRTH_NAME = RecordLayout(
    "birth_name",
    ",",
    (
        ("id", T.int64),
        ("name", T.text),
        ("year", T.int32),
        ("gender", T.first_char),
        ("state", T.text),
        ("births", T.int64),
    ),
)

# Mortality files: the first 37 of 38 comma-separated fields, in file order.
DEATH = RecordLayout(
    "death",
    ",",
    (
        ("id", T.int32),
        ("resident_status", T.int32),
        ("education_1989_revision", T.int32),
        ("education_2003_revision", T.int32),
        ("education_reporting_flag", T.int32),
        ("month_of_death", T.int32),
        ("sex", T.first_char),
        ("age_type", T.int32),
        ("age", T.int32),
        ("age_substitution_flag", T.int32),
        ("age_recode_52", T.int32),
        ("age_recode_27", T.int32),
        ("age_recode_12", T.int32),
        ("infant_age_recode_22", T.int32),
        ("place_of_death_and_decedents_status", T.int32),
        ("marital_status", T.first_char),
        ("day_of_week_of_death", T.int32),
        ("current_data_year", T.int32),
        ("injury_at_work", T.first_char),
        ("manner_of_death", T.int32),
        ("method_of_disposition", T.first_char),
        ("autopsy", T.first_char),
        ("activity_code", T.int32),
        ("place_of_injury", T.int32),
        ("icd10_code", T.text),
        ("cause_recode_358", T.int32),
        ("cause_recode_113", T.int32),
        ("infant_cause_recode_130", T.int32),
        ("cause_recode_39", T.int32),
        ("number_of_entity_axis_conditions", T.int32),
        ("number_of_record_axis_conditions", T.int32),
        ("race", T.int32),
        ("bridged_race_flag", T.int32),
        ("race_imputation_flag", T.int32),
        ("race_recode_3", T.int32),
        ("race_recode_5", T.int32),
        ("hispanic_origin", T.int32),
    ),
)

# Weather-station files: nine integers then ten floats, one space apart.
SENSOR = RecordLayout(
    "sensor",
    " ",
    (
        ("station_id", T.int32),
        ("year", T.int32),
        ("month", T.int32),
        ("day", T.int32),
        ("hour", T.int32),
        ("minute", T.int32),
        ("second", T.int32),
        ("epoch_s", T.int32),
        ("sequence_number", T.int32),
        ("config_sampling_time", T.float32),
        ("data_sampling_time", T.float32),
        ("radio_duty_cycle", T.float32),
        ("radio_transmission_power", T.float32),
        ("radio_transmission_frequency", T.float32),
        ("primary_buffer_voltage", T.float32),
        ("secondary_buffer_voltage", T.float32),
        ("solar_panel_current", T.float32),
        ("global_current", T.float32),
        ("energy_source", T.float32),
    ),
)

# Air-quality files: five pollutant integers, longitude, latitude, time text.
POLLUTION = RecordLayout(
    "pollution",
    ",",
    (
        ("ozone", T.int32),
        ("particulate_matter", T.int32),
        ("carbon_monoxide", T.int32),
        ("sulfur_dioxide", T.int32),
        ("nitrogen_dioxide", T.int32),
        ("longitude", T.plain_float64),
        ("latitude", T.plain_float64),
        ("ts_text", T.text),
    ),
)
