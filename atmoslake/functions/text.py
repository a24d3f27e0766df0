"""String expressions: URL encoding of request parameters and label normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Outer white space in the Unicode sense, as Python's str.strip() removes it.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def url_encode(value: Column) -> Column:
    """UTF-8 percent-encoding that keeps letters, digits and ``_.-~/``.

    Spark's ``url_encode`` follows the HTML form rules (space as ``+``, ``*``
    kept, ``~`` and ``/`` escaped); the replacements turn that into the
    path-safe encoding the providers expect.  A literal ``+`` is already
    ``%2B`` at that point, so only spaces become ``%20``.
    """
    encoded = F.url_encode(value)
    for old, new in (("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", "/")):
        encoded = F.replace(encoded, F.lit(old), F.lit(new))
    return encoded


def strip_outer_space(value: Column) -> Column:
    return F.regexp_replace(value, _OUTER_SPACE, "")


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def nfc(value: Column) -> Column:
    """Unicode NFC form (composed accents).  Runs in Python, Arrow-batched:
    apply it to distinct or pre-aggregated values, not to raw rows."""
    return _nfc(value)


def normalize_label(value: Column, collapse_inner: bool = False) -> Column:
    """NFC form, outer white space removed, optionally inner runs made one space,
    then Unicode lower case."""
    out = strip_outer_space(nfc(value))
    if collapse_inner:
        out = F.regexp_replace(out, _INNER_SPACE, " ")
    return F.lower(out)
