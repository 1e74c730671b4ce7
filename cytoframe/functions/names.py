"""Splitting the sample sheet's researcher list into names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator between names on the sample sheet.
NAME_SEPARATOR = "; "


def researcher_names(researchers: Column) -> Column:
    """Array of names listed in a researcher-list field.

    Null reads as the empty string; one trailing run of "; " repeats is
    dropped; the rest is split on exactly "; ".  An empty value, or one made
    only of separators, gives a single empty name.  Names are not trimmed,
    case-folded or normalised, and a name listed twice appears twice.
    """
    text = F.coalesce(researchers, F.lit(""))
    return F.split(F.regexp_replace(text, r"(; )+\z", ""), NAME_SEPARATOR, -1)


def instrument_of(source_file: Column) -> Column:
    """The instrument that wrote a file: its path up to the first '/', as spelled."""
    return F.substring_index(source_file, "/", 1)


def normalized_names(researchers: Column) -> Column:
    """Array of name keys after reconciling spellings.

    Split on ';', trim white space, drop empty parts, then take the NFC
    Unicode form, case-folded.  A value with no parts gives an empty array.
    """
    return _name_keys(F.coalesce(researchers, F.lit("")))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _name_keys(values: pd.Series) -> pd.Series:
    """Arrow-batched: split on ';', trim, drop empties, NFC form, case-fold.

    Spark has no Unicode normalisation function; this runs once per sheet
    row, never per cell.
    """
    def keys(text: str) -> list[str]:
        parts = (p.strip() for p in text.split(";"))
        return [unicodedata.normalize("NFC", p).casefold() for p in parts if p]
    return values.map(keys)


@F.pandas_udf(T.ArrayType(T.StringType()))
def listed_names(values: pd.Series) -> pd.Series:
    """Distinct names between semicolons, trimmed, in lower case and composed Unicode form, in code point order; null gives none.

    Arrow-batched, once per sheet row: Spark has no Unicode normalisation function.
    """
    def names(text: str | None) -> list[str]:
        parts = (unicodedata.normalize("NFC", unicodedata.normalize("NFC", p.strip()).lower()) for p in (text or "").split(";"))
        return sorted({p for p in parts if p})
    return values.map(names)
