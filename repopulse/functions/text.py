"""Text helpers for commit messages."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# A word: a maximal run of Unicode letters, marks and decimal digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


@pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x))


def nfc(text: Column) -> Column:
    """Unicode NFC form (Arrow-batched; Spark has no built-in normalisation)."""
    return _nfc(text)


def is_ascii(text: Column) -> Column:
    return text.rlike(r"^[\x00-\x7F]*$")


def words(text: Column) -> Column:
    """Array of the lower-cased words of ``text``."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
