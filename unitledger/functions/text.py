"""Text normalisation used to find near-duplicate names and titles."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python tasks receive this module's functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACES = re.compile(r"\s+")


def normalize_text_value(value: str | None) -> str | None:
    """Unicode NFC, lower case, trimmed, each run of white space one space."""
    if value is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", value).lower()).strip()


@F.pandas_udf(T.StringType())
def _normalize_batch(values: pd.Series) -> pd.Series:
    return values.map(normalize_text_value, na_action="ignore")


def normalized_text(col: Column) -> Column:
    """Column form of :func:`normalize_text_value`, Arrow-batched (Spark has no NFC built-in)."""
    return _normalize_batch(col)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """UTC calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing the timestamp."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)
