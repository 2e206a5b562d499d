"""Column expressions that tokenize a line and convert tokens like the JVM's
``String.split``, ``Integer.parseInt``, ``Long.parseLong``, ``Float.parseFloat``
and ``Double.parseDouble`` do.

Every converter returns null where the JVM parser would throw, so a record is
valid exactly when none of its typed fields is null. All of it stays in
built-in expressions, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer token: optional sign, ASCII digits. \z (not $) so that a token
# ending in a carriage return does not pass.
INT_TOKEN = r"^[+-]?[0-9]+\z"
PLAIN_FLOAT = r"^(?:NaN|Infinity|[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"
# Java's trim() strips every character at or below U+0020.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# The only digit-free spellings the JVM float parsers accept.
JAVA_FLOAT_WORDS = ["NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity"]


def split_tokens(line: Column, separator: str) -> Column:
    """``line.split(separator)`` with the JVM's rules: no quoting, adjacent
    separators give an empty token, trailing empty tokens are dropped."""
    sep = re.escape(separator)
    # Only a line ending in the separator has trailing empty tokens to drop.
    trimmed = F.when(line.endswith(separator), F.regexp_replace(line, f"(?:{sep})+\\z", "")).otherwise(line)
    return F.split(trimmed, sep, -1)


def int32(token: Column) -> Column:
    """32-bit integer or null: sign and leading zeros allowed, no blanks or point."""
    return F.when(token.rlike(INT_TOKEN), token.try_cast("int"))


def int64(token: Column) -> Column:
    """64-bit integer or null, same rules as ``int32``."""
    return F.when(token.rlike(INT_TOKEN), token.try_cast("bigint"))


def _jvm_floating(token: Column, spark_type: str) -> Column:
    # Spark's cast calls the JVM parser first, so every token with a digit is
    # judged by JVM rules (decimal, exponent, f/d suffix, hex, surrounding
    # blanks). Without a digit, Spark would also accept 'nan', 'inf' and
    # other spellings the JVM rejects, so only the exact words pass.
    words = F.regexp_replace(token, _JAVA_TRIM, "").isin(JAVA_FLOAT_WORDS)
    return F.when(token.rlike("[0-9]") | words, token.try_cast(spark_type))


def float32(token: Column) -> Column:
    """32-bit float or null, like ``Float.parseFloat``; keeps float precision."""
    return _jvm_floating(token, "float")


def float64(token: Column) -> Column:
    """64-bit float or null, like ``Double.parseDouble``."""
    return _jvm_floating(token, "double")


def plain_float64(token: Column) -> Column:
    """64-bit float or null: a decimal number with an optional exponent, or exactly NaN or
    Infinity; no blanks, suffixes or hexadecimal digits."""
    return F.when(token.rlike(PLAIN_FLOAT), token.try_cast("double"))


def first_char(token: Column) -> Column:
    """The token's first character; an empty token is invalid (null)."""
    return F.when(F.length(token) > 0, F.substring(token, 1, 1))


def text(token: Column) -> Column:
    """The token kept exactly as written."""
    return token
