"""Validation and parsing of the trip export CSV format, as expressions on string columns.

Fields are comma-separated and may be double-quoted, with embedded quotes escaped by doubling. Whitespace
is not trimmed and backslashes are literal. Spark's CSV reader is more permissive (it accepts ' 5', 'NaN'
or a stray quote), so lines are validated against the format before any value is cast.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for the values of each data type.
_INTEGER_PATTERN = r"-?\d++"
VALUE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": rf"{_INTEGER_PATTERN}(?:\.\d++)?(?:[eE][+-]?\d++)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d UTC|T\d\d:\d\d:\d\dZ)",
}
# Possessive quantifiers keep matching linear and avoid stack overflows on long free-text fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def line_matches_types(line: Column, data_types: Sequence[str]) -> Column:
    """Check that the line has one field per data type, each empty or matching that type's pattern."""
    patterns = [VALUE_PATTERNS.get(data_type) for data_type in data_types]
    return _full_match(
        line,
        ",".join(
            f'(?:{pattern}|"(?:{pattern})?")?' if pattern else _FIELD_PATTERN
            for pattern in patterns
        ),
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    has_valid_quoting = _full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a well-formed field. Return null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def column_names(header: Column) -> Column:
    """Parse a header into lowercase names, with `_c<index>` for empty ones. Return null on malformed quoting."""

    def normalize_name(field: Column, index: Column) -> Column:
        return F.coalesce(
            F.lower(unquote_field(field)), F.concat(F.lit("_c"), index.cast("string"))
        )

    return F.transform(split_fields(header), normalize_name)


def get_field_by_name(fields: Column, header_names: Column, name: str) -> Column:
    """Look up a field by column name, preserving quotes. Return null if the name is not in the header."""
    return F.get(fields, (F.array_position(header_names, name) - 1).cast("int"))


def infer_value_type(text_col: str) -> Column:
    """Infer the type of unquoted text, trying bigint, double, timestamp, then string. Return null for null input."""
    return (
        F.when(
            value_matches_type(text_col, "bigint")
            & try_cast_text(text_col, "bigint").isNotNull(),
            "bigint",
        )
        .when(value_matches_type(text_col, "double"), "double")
        .when(
            value_matches_type(text_col, "timestamp_ntz")
            & try_cast_text(text_col, "timestamp_ntz").isNotNull(),
            "timestamp",
        )
        .when(F.isnotnull(text_col), "string")
    )


def infer_common_type(type_col: str) -> Column:
    """Aggregate `infer_value_type` results into the narrowest common type, or string if there are no values."""
    return F.expr(f"""
        CASE
            WHEN every({type_col} = 'bigint') THEN 'bigint'
            WHEN every({type_col} IN ('bigint', 'double')) THEN 'double'
            WHEN every({type_col} = 'timestamp') THEN 'timestamp'
            ELSE 'string'
        END
    """)


def value_matches_type(text_col: str, data_type: str) -> Column:
    """Check whether unquoted text matches the pattern for the data type."""
    return _full_match(F.col(text_col), VALUE_PATTERNS[data_type])


def try_cast_text(text_col: str, data_type: str) -> Column:
    """Cast well-formed text to the data type. Return null for empty text, numeric overflow or an invalid timestamp."""
    if data_type == "timestamp_ntz":
        return F.expr(
            f"try_cast(left({text_col}, {len('yyyy-MM-dd HH:mm:ss')}) AS timestamp_ntz)"
        )
    cast_expr = f"try_cast({text_col} AS {data_type})"
    return F.expr(
        f"nullif(nullif({cast_expr}, double('inf')), double('-inf'))"
        if data_type == "double"
        else cast_expr
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
