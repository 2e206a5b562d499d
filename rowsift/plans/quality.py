"""Ingest quality: what the record ingests drop, per file and line by line, and what the kept fields hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.functions.numbers import double_text, float_text, int_text
from rowsift.session import work_path
from rowsift.sources import ingest as I
from rowsift.sources import lines as L
from rowsift.sources.records import BIRTH_NAME, DEATH, POLLUTION, SENSOR, RecordLayout
from rowsift.sources.versions import next_version

_LAYOUTS = [
    (L.NAME_LINES, BIRTH_NAME),
    (L.DEATH_LINES, DEATH),
    (L.SENSOR_LINES, SENSOR),
    (L.POLLUTION_LINES, POLLUTION),
]


def reject_report_of(table: str, lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Lines, kept lines and dropped lines per source file of one line table.

    One pass: every line is parsed once with a validity flag and counted in
    a partial aggregate keyed by file.
    """
    flagged = I.flag_records(lines.select("source_file", "line"), layout, carry=["source_file"])
    counts = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col(I.VALID), 1)).alias("n_kept"))
    return counts.select(F.lit(table).alias("table_name"), "source_file", "n_lines", "n_kept",
                         (F.col("n_lines") - F.col("n_kept")).alias("n_dropped"))


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line table and file: lines read, kept by its ingest, and dropped."""
    parts = [reject_report_of(t, L.read_line_table(spark, data_dir, t), layout) for t, layout in _LAYOUTS]
    return reduce(DataFrame.unionByName, parts)


def rejected_lines_of(table: str, lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """The lines that ``layout`` drops, each with the leftmost field that is missing or does not convert."""
    position = ["source_file", "line_no", "line"]
    flagged = I.flag_records(lines.select(*position, F.col("line").alias("__line")), layout, carry=position, line_col="__line")
    bad_field = F.coalesce(*[F.when(F.col(field).isNull(), F.lit(field)) for field in layout.columns])
    return flagged.filter(~F.col(I.VALID)).select(F.lit(table).alias("table_name"), *position, bad_field.alias("bad_field"))


def ingest_rejected_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every line that the record ingests drop, with the first field that made it fail.

    The lines are written to a quarantine table, a new version in ``quarantine_dir`` with a
    part for each line table, and returned as read back from it.
    """
    version = next_version(spark, quarantine_dir or work_path(spark, "rejected_lines"))
    parts = [rejected_lines_of(t, L.read_line_table(spark, data_dir, t), layout) for t, layout in _LAYOUTS]
    rejected = reduce(DataFrame.unionByName, parts)
    rejected.write.partitionBy("table_name").parquet(version)
    return spark.read.schema(rejected.schema).parquet(version).select(*rejected.columns)


def field_profile_of(table: str, records: DataFrame, fields: list[str]) -> DataFrame:
    """Distinct, smallest, largest and most common value of each of ``fields``, as text.

    All fields are profiled in one pass: each record brings a (field, value) row for each
    field, and these are counted before they are shuffled. A value is a struct of an
    integer, a number and a text, of which only the one of the field's type is set, so
    values of all types are grouped and ordered by their own rules.
    """
    types = dict(records.dtypes)
    kinds = {"int": "whole", "bigint": "whole", "float": "number", "double": "number", "string": "text"}

    def value(field: str):
        slots = {"whole": F.lit(None).cast("bigint"), "number": F.lit(None).cast("double"), "text": F.lit(None).cast("string")}
        kind, column = kinds[types[field]], F.col(field)
        # Adding zero turns -0.0 into 0.0.
        slots[kind] = {"whole": column.cast("bigint"), "number": column.cast("double") + F.lit(0.0), "text": column}[kind]
        return F.struct(F.lit(field).alias("field"), F.struct(*[c.alias(n) for n, c in slots.items()]).alias("value"))

    counts = records.select(F.explode(F.array(*[value(f) for f in fields])).alias("v")).select("v.*") \
        .groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = counts.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min(F.struct((-F.col("n")).alias("less"), "value")).alias("top"))

    single = F.col("field").isin([f for f in fields if types[f] == "float"])

    def text(value: Column) -> Column:
        number = value["number"]
        return F.coalesce(value["text"], int_text(value["whole"]),
                          F.when(single, float_text(number.cast("float"))).otherwise(double_text(number)))

    every = records.sparkSession.createDataFrame([(f,) for f in fields], "field string")
    # One expression for all three values: the code generated for three would be too long to compile.
    texts = F.transform(F.array("min_value", "max_value", "top.value"), text)
    return every.join(profile, "field", "left").withColumn("texts", texts).select(
        F.lit(table).alias("table_name"), "field", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.get("texts", F.lit(0)).alias("min_value"), F.get("texts", F.lit(1)).alias("max_value"), F.get("texts", F.lit(2)).alias("top_value"),
        F.coalesce(-F.col("top.less"), F.lit(0)).cast("bigint").alias("n_top"))


def ingest_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line table and field of its records: distinct, smallest, largest and most common value."""
    parts = [field_profile_of(t, I.parse_records(L.read_line_table(spark, data_dir, t), layout), layout.columns)
             for t, layout in _LAYOUTS]
    return reduce(DataFrame.unionByName, parts)


def ingest_birth_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed birth-name records of the data folder's name lines."""
    return I.birth_names(spark, data_dir)


def ingest_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 37-field death records of the data folder's mortality lines."""
    return I.deaths(spark, data_dir)


def ingest_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 19-field readings of the data folder's station lines."""
    return I.sensor_readings(spark, data_dir)


def ingest_pollution_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 8-field readings of the data folder's air-quality lines."""
    return I.pollution_readings(spark, data_dir)


def _reject_sql(table: str, view: str, records_cte: str) -> str:
    return records_cte + f"""
SELECT '{table}' AS table_name, l.source_file, l.n_lines, coalesce(k.n_kept, 0) AS n_kept,
       l.n_lines - coalesce(k.n_kept, 0) AS n_dropped
FROM (SELECT source_file, count(*) AS n_lines FROM {table} GROUP BY 1) l
LEFT JOIN (SELECT source_file, count(*) AS n_kept FROM {view} GROUP BY 1) k USING (source_file)"""


def _reject_report_sql() -> str:
    from rowsift.sources import ingest_sql as Q

    parts = [_reject_sql("name_lines", "birth_names", Q.BIRTH_NAME_RECORDS),
             _reject_sql("death_lines", "deaths", Q.DEATH_RECORDS),
             _reject_sql("sensor_lines", "sensor_readings", Q.SENSOR_RECORDS),
             _reject_sql("pollution_lines", "pollution_readings", Q.POLLUTION_RECORDS)]
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


# Reference SQL (DuckDB dialect) for ingest_reject_report; a test oracle.
REJECT_REPORT = _reject_report_sql()


def _field_profile_sql() -> str:
    from rowsift.sources import ingest_sql as Q

    def profile(table: str, view: str, field: str, kind: str) -> str:
        value = f"CASE WHEN {field} = 0 THEN 0 ELSE {field} END" if kind in ("float", "double") else field
        if kind in ("text", "char"):
            value = f"encode({field})"  # bytes of UTF-8 are in the order of code points

        def text(column: str) -> str:
            if kind in ("text", "char"):
                return f"decode({column})"
            words = f"WHEN isnan({column}) THEN 'NaN' WHEN isinf({column}) THEN if({column} > 0, 'Infinity', '-Infinity')"
            return f"CASE {words} ELSE CAST({column} AS VARCHAR) END" if kind in ("float", "double") else f"CAST({column} AS VARCHAR)"

        return f"""
SELECT '{table}' AS table_name, '{field}' AS field, count(*) AS n_distinct, {text('min(v)')} AS min_value, {text('max(v)')} AS max_value,
       {text('first(v ORDER BY n DESC, v)')} AS top_value, coalesce(max(n), 0) AS n_top
FROM (SELECT {value} AS v, count(*) AS n FROM {view} GROUP BY 1)"""

    tables = [("name_lines", "birth_names", Q.BIRTH_NAME_FIELDS), ("death_lines", "deaths", Q.DEATH_FIELDS),
              ("sensor_lines", "sensor_readings", Q.SENSOR_FIELDS), ("pollution_lines", "pollution_readings", Q.POLLUTION_FIELDS)]
    records = Q.with_records(Q.BIRTH_NAME_RECORDS, Q.DEATH_RECORDS, Q.SENSOR_RECORDS, Q.POLLUTION_RECORDS)
    return records + "\nUNION ALL".join(profile(t, view, f, kind) for t, view, fields in tables for f, kind in fields)


# Reference SQL (DuckDB dialect) for ingest_field_profile; a test oracle.
FIELD_PROFILE = _field_profile_sql()
