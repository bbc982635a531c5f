"""Helpers for quoting column names and building multi-column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def double_sql(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{value!r}')"


def format_columns_sql(template: str, names: Iterable[str]) -> str:
    """Build a comma-separated SQL list, substituting each quoted column name for `{c}`.

    A single SQL string needs one JVM call, whereas dozens of `Column` objects need hundreds.
    """
    return ", ".join(template.format(c=quoted(name)) for name in names)


def as_struct(names: Iterable[str]) -> Column:
    """Combine columns into a struct, usable as a null-safe grouping or join key."""
    return F.expr(f"struct({format_columns_sql('{c}', names)})")


def digest(names: Iterable[str]) -> Column:
    """Hash columns to 64 bits. Unlike plain `xxhash64`, null positions affect the result."""
    return F.expr(f"xxhash64({format_columns_sql('{c}, {c} IS NULL', names)})")


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in `select` and `agg`."""
    return [value.alias(name) for name, value in columns.items()]


def explode_rows(rows: Iterable[dict]) -> Column:
    """Build a generator expression that emits one row per dict of columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in r.items())) for r in rows
    ]
    return F.inline(F.array(*structs))
