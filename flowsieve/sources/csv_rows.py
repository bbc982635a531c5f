"""Parse numbered lines of unquoted CSV into typed rows, and profile their field types."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType, StringType, StructType

from flowsieve.functions.columns import column, alias_columns, quoted
from flowsieve.functions.values import NUMBER_PATTERN, INTEGER_PATTERN, matches
from flowsieve.roles import ColumnRoles

# Field values that are read as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_LINE_COLUMNS = ("header", "line_no", "line")
_REJECTION_COLUMNS = ("reason", "column_name", "line")


def parse_lines(
    lines: DataFrame, schema: StructType, roles: ColumnRoles | None = None
) -> DataFrame:
    """Parse each line using its file's header, or reject it with the first applicable `reason`.

    - `unreadable`: the file is corrupt; this is its only row, with a null line 1.
    - `header`: the file's columns do not exactly match the schema's; only its line 1 is returned.
    - `width`: the line has the wrong number of fields.
    - `type`: a field does not match its column's type; `column_name` is the leftmost such column.
    - `id`, `label` (with `roles` only): the row id is missing, or the target is not 0 or 1.

    Valid headers and empty lines are dropped. Only rejected lines retain their raw text.
    """
    keys = [*_keys(lines), "line_no"]
    typed_df = _validate_lines(lines, schema).selectExpr(
        *keys,
        "line",
        "column_name",
        "CASE WHEN line IS NULL THEN 'unreadable' WHEN line_no = 1 THEN 'header' "
        "WHEN column_name IS NOT NULL THEN 'type' WHEN _values IS NULL THEN 'width' END AS reason",
        *(
            f"CAST(_values[{i}] AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for i, field in enumerate(schema)
        ),
    )
    if roles is not None:
        has_valid_label = F.coalesce(column(roles.target).isin(0, 1), F.lit(False))
        role_error = F.when(column(roles.row_id).isNull(), "id").when(
            ~has_valid_label, "label"
        )
        typed_df = typed_df.withColumn("reason", F.coalesce("reason", role_error))
    typed_df = typed_df.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )
    return typed_df.selectExpr(*keys, *_REJECTION_COLUMNS, *map(quoted, schema.names))


def numbered_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the file keys, line number and typed values of lines accepted by `parse_lines`."""
    return parsed_df.filter(F.col("reason").isNull()).drop(*_REJECTION_COLUMNS)


def loaded_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted rows without their line numbers."""
    return numbered_rows(parsed_df).drop("line_no")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file keys, location, reason and raw text of lines rejected by `parse_lines`."""
    rejection = F.struct(
        *parsed_df.columns[: parsed_df.columns.index(_REJECTION_COLUMNS[-1]) + 1]
    )
    # Use a generator instead of a filter: predicate pushdown would duplicate the parsing work.
    return parsed_df.select(
        F.inline(F.when(F.col("reason").isNotNull(), F.array(rejection)))
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Return field counts by kind and the inferred type for each column name, across all files.

    One non-numeric value makes a column `text`, and one missing value widens integers to `float`.
    Lines with the wrong number of fields are ignored.
    """
    names = F.col("names")
    fields = F.col("fields")
    field = F.col("col.fields")
    kind = F.col("kind")
    kind_expr = (
        F.when(F.col("line_no") == 1, "header")
        .when(matches(field, INTEGER_PATTERN), "whole")
        .when(matches(field, NUMBER_PATTERN), "fraction")
        .when(field.isin(*NULL_TOKENS), "missing")
        .otherwise("junk")
    )
    cells = F.when(F.size(fields) == F.size(names), F.arrays_zip(names, fields))
    n_fields = F.count_if(kind != "header")
    n_non_numeric = F.count_if(kind == "junk")
    inferred_type = (
        F.when(n_non_numeric > 0, "text")
        .when((n_fields > 0) & (F.count_if(kind == "whole") == n_fields), "integer")
        .otherwise("float")
    )
    return (
        lines.withColumns(
            {"names": F.split("header", ","), "fields": F.split("line", ",")}
        )
        .select(*_keys(lines), "line_no", F.explode(cells))
        .withColumn("kind", kind_expr)
        .groupBy(F.col("col.names").alias("column_name"))
        .agg(
            *alias_columns(
                n_files=F.count_if(kind == "header"),
                n_fields=n_fields,
                missing=F.count_if(kind == "missing"),
                non_numeric=n_non_numeric,
                text_files=F.count_distinct(
                    F.when(kind == "junk", F.struct(_keys(lines)))
                ),
                inferred_type=inferred_type,
            )
        )
    )


def _validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the lines to report, with the first invalid `column_name` or else string `_values`."""
    header = F.col("header")
    line = F.col("line")
    fields = F.col("_fields")
    expected_header = ",".join(schema.names)
    is_exact_header = header == expected_header
    names = F.split(header, ",")
    is_reordered = (F.octet_length(header) == len(expected_header.encode())) & (
        F.sort_array(names) == _string_array_literal(sorted(schema.names))
    )
    is_valid_header = is_exact_header | is_reordered
    should_report = F.when(F.col("line_no") == 1, ~is_valid_header).otherwise(
        is_valid_header & (line != "")
    )

    # Fast path: one regex validates nearly all lines; only the rest are checked field by field.
    passes_fast_path = is_exact_header & matches(
        line, ",".join(_build_field_pattern(f.dataType) for f in schema)
    )
    has_valid_width = (F.col("line_no") > 1) & (F.size(fields) == len(schema))
    fields_by_name = F.transform(
        _string_array_literal(schema.names),
        lambda name: F.get(fields, _array_index(F.col("_names"), name)),
    )
    values = F.transform(
        F.when(is_exact_header, fields).otherwise(fields_by_name),
        lambda f: F.when(~f.isin(*NULL_TOKENS), f),
    )
    return (
        lines.filter(should_report)
        .withColumn(
            "_names",
            F.when(is_exact_header, _string_array_literal(schema.names)).otherwise(
                names
            ),
        )
        .withColumn("_fields", F.split(line, ","))
        .withColumn(
            "column_name",
            F.when(
                has_valid_width & ~passes_fast_path, _find_first_invalid_column(schema)
            ),
        )
        .withColumn(
            "_values", F.when(has_valid_width & F.col("column_name").isNull(), values)
        )
    )


def _keys(lines: DataFrame) -> list[str]:
    """Return the key columns that identify a line's source file."""
    return [name for name in lines.columns if name not in _LINE_COLUMNS]


def _string_array_literal(names: list[str]) -> Column:
    """Build a constant array of column names, which must not contain commas."""
    return F.split(F.lit(",".join(names)), ",")


def _array_index(array: Column, value: Column) -> Column:
    return (F.array_position(array, value) - 1).cast("int")


def _build_field_pattern(data_type: DataType) -> str:
    """Build a regex for fields sure to fit the type. Integers near its limit are left to the cast."""
    if isinstance(data_type, StringType):
        return "[^,]*+"
    pattern = NUMBER_PATTERN
    if isinstance(data_type, IntegralType):
        pattern = (
            "-?[0-9]{1,18}+" if isinstance(data_type, LongType) else "-?[0-9]{1,2}+"
        )
    return f"(?:{pattern}|{'|'.join(map(re.escape, NULL_TOKENS))})"


def _find_first_invalid_column(schema: StructType) -> Column:
    """Return the column name of the first non-missing value in `_fields` with a type mismatch."""

    def get_name_if_invalid(name: Column, field: Column) -> Column:
        is_invalid = F.lit(False)
        for data_type in dict.fromkeys(
            f.dataType for f in schema if f.dataType != StringType()
        ):
            pattern = (
                INTEGER_PATTERN
                if isinstance(data_type, IntegralType)
                else NUMBER_PATTERN
            )
            value = F.when(matches(field, pattern), field.try_cast(data_type))
            columns_of_type = _string_array_literal(
                [f.name for f in schema if f.dataType == data_type]
            )
            is_invalid |= F.array_contains(columns_of_type, name) & value.isNull()
        return F.when(~field.isin(*NULL_TOKENS) & is_invalid, name)

    return F.get(
        F.array_compact(F.zip_with("_names", "_fields", get_name_if_invalid)), 0
    )
