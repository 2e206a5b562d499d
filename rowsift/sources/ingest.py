"""Record ingest: raw lines to typed, validated rows.

One generic parser serves all four layouts, in batch and in streaming plans:
split the line once, convert every token of the layout, keep the line only if
all conversions succeed. Lines that fail are dropped silently, never fail the
job.

Plan shape: the token array and the typed record are each produced by a
one-element ``explode``. The generator is a barrier Catalyst does not inline
through, so the line is split once and every field is converted once; a plain
select-then-filter would copy the split (and the casts) into the filter for
every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.functions.tokens import split_tokens
from rowsift.sources import lines as L
from rowsift.sources.records import BIRTH_NAME, DEATH, POLLUTION, SENSOR, RecordLayout

_TOK = "__tokens"
_REC = "__record"


def parse_records(lines: DataFrame, layout: RecordLayout,
                  carry: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """Typed rows of ``layout`` for every valid line of ``lines``.

    ``carry`` names input columns passed through unchanged (default: every
    column except the line itself).
    """
    flagged = flag_records(lines, layout, carry, line_col)
    return flagged.filter(F.col(VALID)).drop(VALID)


VALID = "__valid"


def flag_records(lines: DataFrame, layout: RecordLayout,
                 carry: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """Every line with its typed fields and a ``__valid`` flag (for quarantines)."""
    if carry is None:
        carry = [c for c in lines.columns if c != line_col]
    tokens = split_tokens(F.col(line_col), layout.separator)
    staged = lines.select(*carry, F.explode(F.array(tokens)).alias(_TOK))
    tok = F.col(_TOK)
    typed = [conv(F.get(tok, i)).alias(name) for i, (name, conv) in enumerate(layout.fields)]
    record = staged.select(*carry, F.explode(F.array(F.struct(*typed))).alias(_REC))
    # An index past the last token gives null, so a short line fails here too.
    cond: Column | None = None
    for name in layout.columns:
        c = F.col(f"{_REC}.{name}").isNotNull()
        cond = c if cond is None else cond & c
    return record.select(*carry, *[F.col(f"{_REC}.{n}").alias(n) for n in layout.columns],
                         cond.alias(VALID))


def ingest_birth_names(lines: DataFrame) -> DataFrame:
    """Birth-name lines to (source_file, line_no, id, name, year, gender, state, births)."""
    return parse_records(lines, BIRTH_NAME)


def ingest_deaths(lines: DataFrame) -> DataFrame:
    """Mortality lines to source_file, line_no and the 37 typed death fields."""
    return parse_records(lines, DEATH)


def ingest_sensor(lines: DataFrame) -> DataFrame:
    """Station lines to source_file, line_no and the 19 typed reading fields."""
    return parse_records(lines, SENSOR)


def ingest_pollution(lines: DataFrame) -> DataFrame:
    """Air-quality lines to source_file, line_no and the 8 typed reading fields."""
    return parse_records(lines, POLLUTION)


# Convenience loaders: the stored line table of a data folder, ingested.

def birth_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_birth_names(L.read_line_table(spark, data_dir, L.NAME_LINES))


def deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_deaths(L.read_line_table(spark, data_dir, L.DEATH_LINES))


def inquests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_deaths(L.read_line_table(spark, data_dir, L.INQUEST_LINES))


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_sensor(L.read_line_table(spark, data_dir, L.SENSOR_LINES))


def pollution_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_pollution(L.read_line_table(spark, data_dir, L.POLLUTION_LINES))


def feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows of the live feed table: received_at, line and the 19 fields."""
    return ingest_feed(L.read_feed(spark, data_dir))


def ingest_feed(feed: DataFrame) -> DataFrame:
    """Feed rows (received_at, line) to received_at, line and the 19 fields."""
    staged = feed.select("received_at", "line", F.col("line").alias("__line"))
    return parse_records(staged, SENSOR, carry=["received_at", "line"], line_col="__line")
