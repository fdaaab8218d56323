"""Cleanup of free text sent by devices."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _nfc_strip(values: pd.Series) -> pd.Series:
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip(),
                      na_action="ignore")


_nfc_strip_udf = F.pandas_udf(_nfc_strip, StringType())


def clean_name(text: Column | str) -> Column:
    """Unicode NFC form with leading and trailing white space removed; case is kept.

    Spark has no Unicode normalization built in, so this is an Arrow-batched
    pandas UDF; callers apply it to distinct values only.
    """
    col = F.col(text) if isinstance(text, str) else text
    return _nfc_strip_udf(col)
