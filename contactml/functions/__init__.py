"""Column expressions shared by the operators."""

from contactml.functions.draws import uniform_draw
from contactml.functions.fields import (
    NUMBER_PATTERN,
    is_decimal_integer,
    is_number,
    split_fields,
)

__all__ = [
    "NUMBER_PATTERN",
    "is_decimal_integer",
    "is_number",
    "split_fields",
    "uniform_draw",
]
