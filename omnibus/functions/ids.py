"""Identifier cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.btrim(col, F.lit(" \t\n\x0b\f\r"))


def blank_to_null(col: Column) -> Column:
    """Stripped text, NULL when nothing is left."""
    s = strip(col)
    return F.when(s != "", s)


def stop_int(col: Column) -> Column:
    """Integer stop id from raw text.

    The stripped text when it is a whole signed integer, else its trailing digits
    (``par_4_4120`` gives 4120), else NULL.
    """
    s = strip(col)
    whole = F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))
    return F.coalesce(whole, F.regexp_extract(s, r"([0-9]+)$", 1).try_cast("int"))


def integer_text(col: Column) -> Column:
    """Stripped text; a number written with a zero fraction (``3017.0``) loses it."""
    return F.regexp_replace(strip(col), r"^(-?[0-9]+)\.0*$", "$1")


def decimal_text(col: Column) -> Column:
    """Text read as a finite decimal with a point; anything else is NULL."""
    s = strip(col)
    return F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), s.try_cast("double"))


def truncated_int(col: Column) -> Column:
    """Numeric text truncated toward zero (``'12.7'`` gives 12); other text is NULL."""
    return decimal_text(col).try_cast("int")
