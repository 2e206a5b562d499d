"""Unicode folding of names.

Spark has no built-in Unicode normalization, so this one step runs as an
Arrow-batched pandas UDF. Callers apply it to distinct values only (after an
aggregate), never to every record.

The UDF is built inside ``fold_name`` so it is shipped to the executors by
value and works without the package installed on them.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def fold(text: str | None) -> str | None:
    """NFC, then strip surrounding white space, then Unicode default lower case."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().lower()


def fold_name(names: Column) -> Column:
    """``fold`` applied to a string column."""

    @pandas_udf(StringType())
    def folded(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda t: None if t is None else ud.normalize("NFC", t).strip().lower())

    return folded(names)
