"""Cleansing expressions shared by the staging, merge and edge jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accented capital letters folded by name normalisation, and the plain letter
# each one becomes (position by position).
ACCENTED_LETTERS = "ÁÀÂÃÄÅĀÉÈÊËĒÍÌÎÏĪÓÒÔÕÖŌÚÙÛÜŰŪÇÑÝ"
PLAIN_LETTERS = "AAAAAAAEEEEEIIIIIOOOOOOUUUUUUCNY"


def fold_upper(column: Column, accented: str = ACCENTED_LETTERS, plain: str = PLAIN_LETTERS) -> Column:
    """Upper-case text and fold accented letters to their base letters."""
    return F.translate(F.upper(column), accented, plain)


def pad_key(column: Column, width: int = 11) -> Column:
    """Left-pad a key with zeros to ``width`` characters (``lpad`` semantics)."""
    return F.lpad(column, width, "0")


def person_key(column: Column, prefix_len: int = 3, prefix: str | None = None) -> Column:
    """The person key inside a mixed person/company owner key.

    The key is the value from character ``prefix_len + 1`` on.  With
    ``prefix`` set, only values that start with it give a key (others NULL).
    """
    key = column.substr(F.lit(prefix_len + 1), F.greatest(F.length(column), F.lit(1)))
    if prefix is None:
        return key
    return F.when(column.startswith(prefix), key)


def drop_header_rows(df: DataFrame, column: str, token: str) -> DataFrame:
    """Drop header lines that were loaded as data (and rows with NULL there)."""
    return df.filter(F.col(column) != F.lit(token))


def keep_source_rows(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep only the rows of one origin, such as ``base = 'DETRAN'``."""
    return df.filter(F.col(column) == F.lit(value))


def is_blank(column: Column) -> Column:
    return column.isNull() | (column == F.lit(""))


def not_blank(column: Column) -> Column:
    return column.isNotNull() & (column != F.lit(""))


def ntz(value: str | _dt.date) -> Column:
    """A time-zone-free timestamp literal from ``'yyyy-MM-dd[ HH:mm:ss]'`` text."""
    return F.lit(str(value)).cast("timestamp_ntz")


def plausible_birth(column: Column, lo: str = "1800-01-01", hi: str = "2019-01-01") -> Column:
    """Birth dates strictly between ``lo`` and ``hi`` (placeholders fall out)."""
    return (column > ntz(lo)) & (column < ntz(hi))


def fill_blank(column: Column, fallback: Column) -> Column:
    """``fallback`` where ``column`` is exactly ``''``; NULL stays NULL."""
    return F.when(column == F.lit(""), fallback).otherwise(column)
