"""Predicates, normalization and strict parsing for string columns."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    rtrim,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

_INTEGER_PATTERN = r"^-?[0-9]+\z"
_NUMBER_PATTERN = r"^-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"


def has_text(value: Column) -> Column:
    """Return true if the value is neither null nor empty. Whitespace counts as text."""
    return value.isNotNull() & (value != "")


def null_if_empty(value: Column) -> Column:
    """Replace empty strings with null."""
    return when(value != "", value)


def fold_spelling(value: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving non-ASCII letters unchanged."""
    return translate(trim(value), string.ascii_uppercase, string.ascii_lowercase)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null for invalid input.

    This is stricter than a cast, which accepts padding, a plus sign, `NaN` and `1.5d`.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    raise TypeError(f"cannot parse text as {data_type.simpleString()}")


def parse_whole_number(text: Column) -> Column:
    """Parse a number such as `1.73080E+12` as a bigint; null if it is not exactly representable."""
    int_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    significant_digits = length(rtrim(concat(int_part, fraction), lit("0")))
    int_digits = length(int_part) + coalesce(
        null_if_empty(exponent).cast("double"), lit(0)
    )
    return (
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(int_part == "", None)
        .when(significant_digits == 0, 0)
        .when(
            significant_digits <= int_digits,
            text.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    )
