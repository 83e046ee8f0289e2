"""Parsing of comma-separated data lines with JVM regular expressions.

A data line is valid text only when every feature field is a plain decimal
number. Spark's CSV reader is more lenient (it trims spaces and accepts
``NaN``), so raw lines are parsed here with explicit patterns instead.
Patterns are anchored with ``\\A`` and ``\\z``: Java's ``$`` would also match
before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
INTEGER_PATTERN = r"-?[0-9]+"


def split_fields(text: Column) -> Column:
    """Split a line on every comma, keeping empty and trailing fields."""
    return F.split(text, ",", -1)


def field_count(text: Column) -> Column:
    """Number of comma-separated fields (commas plus one), without building the field array."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","), F.lit(""))) + 1


def last_field(text: Column) -> Column:
    """What follows a line's last comma, or the whole line without one."""
    return F.substring_index(text, ",", -1)


def is_number(field: Column) -> Column:
    """True when the whole field is a plain decimal number."""
    return field.rlike(r"\A" + NUMBER_PATTERN + r"\z")


def is_decimal_integer(field: Column) -> Column:
    """True when the whole field is a decimal integer such as ``-3``."""
    return field.rlike(r"\A" + INTEGER_PATTERN + r"\z")


def numeric_fields(text: Column) -> Column:
    """The fields of a line, null where one is not a plain decimal number.

    Most lines hold nothing but numbers, which one pattern over the whole line
    finds out. Only the others are looked at field by field.
    """
    fields = split_fields(text)
    only_numbers = text.rlike(r"\A(?:" + NUMBER_PATTERN + r",)*+" + NUMBER_PATTERN + r"\z")
    return F.when(only_numbers, fields).otherwise(F.transform(fields, lambda f: F.when(is_number(f), f)))


def leading_fields_numeric(text: Column) -> Column:
    """True when every field but the last is a plain decimal number.

    Once a line is known to have one field per name plus the label, this is
    the check that all feature fields are numbers, as one literal pattern
    over the whole line (compiled once, whatever the dataset). The
    repetition is possessive, so a damaged field fails at once without
    backtracking.
    """
    return text.rlike(r"\A(?:" + NUMBER_PATTERN + r",)*+[^,]*\z")
