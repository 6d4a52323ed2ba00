"""Typed parsing of text cells. Failures give null, never an error, under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stockroom.functions.text import strip_edges

DECIMAL = "decimal(18,4)"

# A number written with an optional sign, digits and an optional '.' fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A calendar date written year-month-day, month and day with one or two digits.
ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# An integer id: digits, optionally with a zero fraction such as '7.0'.
INTEGER_ID = r"^[0-9]+(\.0+)?$"


def parse_date(c: Column) -> Column:
    """Date from 'yyyy-M-d' text after trimming; anything else is null."""
    return date_of(strip_edges(c))


def date_of(t: Column) -> Column:
    """parse_date of text that is trimmed already."""
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def parse_decimal(c: Column) -> Column:
    """Exact decimal(18,4) from plain-number text, rounded half away from zero."""
    return decimal_of(strip_edges(c))


def decimal_of(t: Column) -> Column:
    """parse_decimal of text that is trimmed already."""
    # A short text has too few digits for the wider type to make a difference.
    exact = F.when(F.length(t) <= 20, t.try_cast(DECIMAL)).otherwise(F.round(t.try_cast("decimal(38,20)"), 4).try_cast(DECIMAL))
    return F.when(t.rlike(PLAIN_NUMBER), exact)


def is_negative_text(c: Column) -> Column:
    """True when plain-number text is below zero before any rounding (-0.00001 is)."""
    return below_zero(strip_edges(c))


def below_zero(t: Column) -> Column:
    """is_negative_text of text that is trimmed already."""
    return F.when(t.startswith("-"), t.rlike(PLAIN_NUMBER) & t.rlike("[1-9]")).when(t.isNotNull(), F.lit(False))


def parse_id(c: Column) -> Column:
    """Integer id from text such as '0007' or '7.0'; prefixes and words give null."""
    return id_of(strip_edges(c))


def id_of(t: Column) -> Column:
    """parse_id of text that is trimmed already."""
    digits = F.substring_index(t, ".", 1)
    return F.when(t.rlike(INTEGER_ID), digits.try_cast("bigint"))


def numeric_to_decimal(c: Column, data_type) -> Column:
    """Type a source column as decimal(18,4) whether it arrives as a number or as text."""
    if isinstance(data_type, NumericType):
        return F.round(c.try_cast("decimal(38,20)"), 4).try_cast(DECIMAL)
    return parse_decimal(c)


def numeric_is_negative(c: Column, data_type) -> Column:
    if isinstance(data_type, NumericType):
        return c < 0
    return is_negative_text(c)


def round_half_away(c: Column) -> Column:
    """Round a decimal to the nearest integer, halves away from zero (2.5 -> 3)."""
    return F.round(c, 0)
