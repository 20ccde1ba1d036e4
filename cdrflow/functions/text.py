"""Text normalisation helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrflow.rules import TECHNOLOGY_ALIASES


def map_values(column: Column, mapping: dict) -> Column:
    """Replace values found in mapping exactly; anything else is unchanged."""
    expr = None
    for source, target in mapping.items():
        cond = column == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return column if expr is None else expr.otherwise(column)


def normalize_technology(column: Column, aliases=TECHNOLOGY_ALIASES) -> Column:
    """Map radio technology aliases (LTE, NR, UMTS) to generation names."""
    return map_values(column, aliases)


@F.pandas_udf(T.StringType())
def _nfc_casefold(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        return unicodedata.normalize("NFC", v).strip().lower()

    return values.map(one)


def region_key(column: Column) -> Column:
    """Region text in Unicode NFC, trimmed of white space and lower-cased.

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF.  Callers apply it to the few distinct region values left after
    aggregating, never to every usage record.
    """
    return _nfc_casefold(column)
