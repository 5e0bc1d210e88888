"""Strict parsing and serialization of the JSON objects on the payment topic.

`from_json` does the parsing, but it is too permissive: it ignores trailing text, cannot distinguish quoted from
unquoted numbers once both are strings, and keeps the earlier value of a duplicate key if the later one has the
wrong type. Typical messages take a fast path and are parsed once. Only the rest incur the extra validation.

Input is never rejected for its size. Parser options lift the limits on number length and read nesting depth. The limits
on key length and on the nesting depth of values returned as text are not configurable, so long inputs are rewritten.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NO_LIMIT = str(2**31 - 1)
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}
_CORRUPT_RECORD_COLUMN = "_unparsed"
# Keys and inputs shorter than this cannot hit any parser limit.
_LONG_KEY_THRESHOLD = 1500

_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
# Captures everything through the opening quote of the next non-key string, then the rest of that string.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_REST}\s*+:)*+")({_STRING_REST})'
_STRING_MARKER = "s"
_LONG_KEY = rf'"(?=(?:[^"\\]|\\.){{{_LONG_KEY_THRESHOLD}}}+){_STRING_REST}\s*+:'
# Captures everything through the opening quote of the next long key, then the rest of that key.
_NEXT_LONG_KEY = rf'\G((?:[^"]++|(?!{_LONG_KEY})"{_STRING_REST})*+")({_STRING_REST})'
_KEY_MARKER = "k"
# Matches the text between two brackets, or a single bracket. Brackets inside strings are treated as text.
_RUN_OR_BRACKET = rf'(?:[^"\[\]{{}}]++|"{_STRING_REST})++|.'
# Aliases for infinity that Spark's parser accepts besides Infinity and -Infinity.
_INFINITY_ALIASES = r"INF|\+Infinity"
# Matches a plain decimal value right after a key. A quote that follows a letter or digit can only be a closing quote.
_PLAIN_NUMBER_VALUE = r'(\w":) ?-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?=[,}])'


def decode_utf8(payload: Column) -> Column:
    """Decode a payload to a string, or return null if it is not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def encode_object(columns_by_key: Mapping[str, str]) -> Column:
    """Serialize columns to a UTF-8 JSON object with the given keys, omitting null values."""
    members = ", ".join(
        f"`{column}` AS {_quote_identifier(key)}"
        for key, column in columns_by_key.items()
    )
    return F.to_json(F.expr(f"struct({members})"), {"ignoreNullFields": "true"}).cast(
        "binary"
    )


def _long_keys_as_values(text: Column) -> Column:
    """Move each long key into a marker-prefixed string value just before its member. JSON validity is unaffected."""
    rewritten = F.regexp_replace(text, _NEXT_LONG_KEY, f'$1":"{_KEY_MARKER}$2,""')
    return F.when(F.octet_length(text) < _LONG_KEY_THRESHOLD, text).otherwise(rewritten)


def _strip_nested_content(text: Column) -> Column:
    """Remove the contents of nested arrays and objects from a valid JSON object."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        output = F.when(F.least(acc["depth"], depth) > 1, acc["kept"]).otherwise(
            F.concat(acc["kept"], token)
        )
        return F.struct(depth.alias("depth"), output.alias("kept"))

    tokens = F.regexp_extract_all(text, F.lit(_RUN_OR_BRACKET), 0)
    return F.aggregate(tokens, F.expr("struct(0 AS depth, '' AS kept)"), consume_token)[
        "kept"
    ]


def is_json_object(text: Column) -> Column:
    """Return whether the text is a single complete JSON object with no trailing content.

    The text is parsed as both an array element and an object value. Only "]" can follow a sole array element, and
    "]" can never follow an object value, so text that parses in both contexts has nothing after its first value.
    """
    element_type = f"struct<{_CORRUPT_RECORD_COLUMN}: string>"
    normalized = _long_keys_as_values(text)
    as_array = F.from_json(
        F.concat(F.lit("["), normalized, F.lit("]")), f"array<{element_type}>", _OPTIONS
    )
    as_map = F.from_json(
        F.concat(F.lit('{"":'), normalized, F.lit("}")),
        f"map<string, {element_type}>",
        _OPTIONS,
    )
    without_strings = F.regexp_replace(text, f'"{_STRING_REST}', "")
    return (
        (F.size(as_array) == 1)
        & as_map[""].isNotNull()
        & ~without_strings.rlike(_INFINITY_ALIASES)
    )


def _mark_strings(text: Column) -> Column:
    """Prefix string values with a marker, so the first character of any value parsed as text identifies its type."""
    return F.regexp_replace(text, _NEXT_STRING_VALUE, f"$1{_STRING_MARKER}$2")


def _prepare_for_parsing(text: Column) -> Column:
    """Rewrite a valid JSON object so the parser can return every value as text, with string values marked."""
    within_limits = _let(
        _mark_strings(_strip_nested_content(text)), _long_keys_as_values
    )
    return F.when(
        F.octet_length(text) < _LONG_KEY_THRESHOLD, _mark_strings(text)
    ).otherwise(within_limits)


def _json_type(marked_value: Column) -> Column:
    first_char = F.left(marked_value, F.lit(1))
    return (
        F.when(marked_value.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _parse_number(marked_value: Column) -> Column:
    return F.when(
        marked_value.isNotNull(),
        F.coalesce(marked_value.try_cast("double"), F.lit(math.nan)),
    )


def _let(value: Column, body) -> Column:
    """Return `body(value)`, evaluating `value` only once."""
    return F.get(F.transform(F.array(value), body), 0)


def extract_numbers(text: Column, keys: Sequence[str]) -> Column:
    """Extract one double per given top-level key, or return null if the text is not a single complete JSON object.

    An element is null if its key is missing or null, and non-finite if the value is anything but a finite, unquoted
    number. Duplicate keys resolve to the last value. Keys are case-sensitive and may contain any character.
    """
    corrupt_column = _CORRUPT_RECORD_COLUMN.ljust(max(map(len, keys)) + 1, "_")
    positional_names = [f"value{index}" for index in range(len(keys))]

    def parse(source: Column, value_type: str) -> Column:
        def build_schema(names: Sequence[str]) -> str:
            fields = "".join(
                f"{_quote_identifier(name)}: {value_type}, " for name in names
            )
            return f"struct<{fields}{corrupt_column}: string>"

        options = {**_OPTIONS, "columnNameOfCorruptRecord": corrupt_column}
        return F.from_json(source, build_schema(keys), options).cast(
            build_schema(positional_names)
        )

    def to_array(record: Column) -> Column:
        return F.array(*(record[name] for name in positional_names))

    ends_at_first_brace = F.octet_length(
        F.substring_index(text, "}", 1)
    ) + 1 == F.octet_length(text)
    fast_path = F.when(
        text.startswith("{") & ends_at_first_brace & ~text.contains("I"),
        _let(
            parse(text, "double"),
            lambda record: F.when(record[corrupt_column].isNull(), to_array(record)),
        ),
    )
    slow_path = F.when(
        is_json_object(text),
        F.transform(
            _let(parse(_prepare_for_parsing(text), "string"), to_array), _parse_number
        ),
    )
    return F.coalesce(fast_path, slow_path)


def shape(text: Column) -> Column:
    """Replace plain numeric values with 0 to reduce cardinality while preserving keys, types and validity."""
    return F.regexp_replace(text, _PLAIN_NUMBER_VALUE, "$1 0")


def extract_member_types(text: Column) -> Column:
    """Return each top-level key and its last value's type, or null if the text is not a single complete JSON object."""

    def infer_key_types(members: Column) -> Column:
        keys, values = members["keys"], members["values"]
        return F.transform(
            F.array_distinct(keys),
            lambda key: F.struct(
                key.alias("key_name"),
                _json_type(
                    F.element_at(values, F.array_position(keys, key).cast("int"))
                ).alias("json_type"),
            ),
        )

    def restore_long_keys(entries: Column) -> Column:
        def restore_key(entry: Column, index: Column) -> Column:
            prev_value = F.get(entries, index - 1)["value"]
            key = F.when(
                prev_value.startswith(_KEY_MARKER), F.substr(prev_value, F.lit(2))
            ).otherwise(entry["key"])
            return F.struct(key.alias("key"), entry["value"].alias("value"))

        members = F.transform(entries, restore_key)
        return F.filter(
            members,
            lambda member: ~member["value"].startswith(_KEY_MARKER).eqNullSafe(True),
        )

    def reverse_members(members: Column) -> Column:
        return F.struct(
            F.reverse(members["key"]).alias("keys"),
            F.reverse(members["value"]).alias("values"),
        )

    entries = F.map_entries(
        F.from_json(_prepare_for_parsing(text), "map<string, string>", _OPTIONS)
    )
    return F.when(
        is_json_object(text),
        _let(_let(_let(entries, restore_long_keys), reverse_members), infer_key_types),
    )
