"""Column expressions for parsing a CSV line into fields.

`from_csv` needs one schema for all rows, but column names and order vary between uploads. Each line is therefore
parsed into an array, and features are looked up by their position in the upload's header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following field. A quoted field extends to its closing quote or the end of the line.
_FIELD = r',( *+(?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_QUOTED = r'^"((?:[^"]++|"")*+)"?'
# Matches a quoted field. Captures its content unless it contains a comma or a quote and so cannot be numeric.
_WHOLE_QUOTED_FIELD = r'(^|,) *+"(?:([^",]*+)(?:"(?!")|\z)|(?:[^"]++|"")*+"?[^,]*+)'
_BYTE_ORDER_MARK = r"^\x{feff}"

# Spark's cast also accepts "1f", "0x1p3", "NaN" and tabs. Masking these characters restricts it to decimal numbers.
_NON_NUMERIC_CHAR = r"[^0-9eE+\-., ]"

_INTEGER = r"\A[+-]?[0-9]++\z"
_DOUBLE = r"(?i)\A[+-]?(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|nan|inf|infinity)\z"

# Ordered from narrowest to widest.
FIELD_TYPES = ("integer", "double", "string")


def is_blank(line: Column) -> Column:
    """Return whether a line is null, empty or only spaces."""
    return line.isNull() | (F.trim(line) == "")


def _unquote(field: Column) -> Column:
    unescaped = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_replace(field, _QUOTED, ""))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Fields may still have leading or trailing spaces."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    unquoted_fields = F.transform(raw_fields, lambda field: _unquote(F.trim(field)))
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def header_names(line: Column) -> Column:
    """Parse the column names from a header line."""
    return F.transform(
        split_fields(F.regexp_replace(line, _BYTE_ORDER_MARK, "")),
        lambda name: F.trim(name),
    )


def field_numbers(line: Column) -> Column:
    """Parse each field as a double: null if it is not a decimal number, infinite if it overflows."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _WHOLE_QUOTED_FIELD, "$1$2")
    ).otherwise(line)
    return F.split(F.regexp_replace(unquoted, _NON_NUMERIC_CHAR, "?"), ",").try_cast(
        "array<double>"
    )


def field_doubles(line: Column) -> Column:
    """Parse fields like `field_numbers`, but also accept NaN and infinity literals."""
    trimmed = F.transform(split_fields(line), lambda field: F.trim(field))
    doubles = F.transform(
        trimmed, lambda field: F.when(field.rlike(_DOUBLE), field.try_cast("double"))
    )
    return F.when(line.contains("n") | line.contains("N"), doubles).otherwise(
        field_numbers(line)
    )


def field_type(field: Column) -> Column:
    """Infer the narrowest type of a trimmed field as an index into `FIELD_TYPES`, or null if the field is empty."""
    return (
        F.when(field == "", None)
        .when(field.rlike(_INTEGER), 0)
        .when(field.rlike(_DOUBLE), 1)
        .otherwise(2)
    )
