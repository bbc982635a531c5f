"""Column expressions for cleaning and validating scalar values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.defaults import MISSING_LEVEL

# Numeric strings, optionally space-padded. A plain Spark cast would also accept "1d" and "nan".
INTEGER_PATTERN = r" *+[+-]?[0-9]++ *+"
NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"

# Leading or trailing Unicode whitespace. The lookbehind avoids rescanning long interior runs.
_TRIM_PATTERN = r"(?U)\A\s++|\s(?<!\s\s)\s*+\z"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def coerce_numeric(text: Column) -> Column:
    """Cast a numeric string to double, returning null for any other text."""
    return F.when(matches(text, NUMBER_PATTERN), text.try_cast("double"))


def fill_zero(number: Column) -> Column:
    """Replace null with zero."""
    return F.coalesce(number, F.lit(0))


def clamp_flag(number: Column) -> Column:
    """Cap a value at 1 and cast it to long. Null and negative values are not clamped."""
    return F.when(number > 1, 1).otherwise(number).cast("long")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def normalize_category(value: Column) -> Column:
    """Cast to a trimmed, lowercase string so formatting variants map to the same category."""
    return F.lower(strip_whitespace(value.cast("string")))


def fill_missing_level(level: Column) -> Column:
    """Cast a categorical level to string, replacing null with `MISSING_LEVEL`."""
    return F.coalesce(level.cast("string"), F.lit(MISSING_LEVEL))


def is_present(number: Column) -> Column:
    """Check whether a number is neither null nor NaN."""
    return number.isNotNull() & ~F.isnan(number)


def threshold_rule(number: Column, threshold: float | Column) -> Column:
    """Return 1 if `number >= threshold`, else 0. Null and NaN (which Spark sorts highest) give 0."""
    return F.when((number >= threshold) & ~F.isnan(number), 1).otherwise(0)
