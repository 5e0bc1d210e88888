"""Compare JSON object parsing with Python's parser. The malformed messages are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from txnrisk.functions import json_text
from txnrisk.workspace import small_table

KEYS = ['"a"', '"a"', '"b"', '"A"', '"\\u0062"', '"x.y"', '""', '": 1,"', '"_unparsed"']
NUMBERS = [
    "1",
    "-0.25",
    "3.5",
    "1E2",
    "1e999",
    "9" * 25,
    "NaN",
    "-Infinity",
    "+INF",
    "01",
    "1.",
]
OTHER_VALUES = [
    "null",
    "true",
    '"1.5"',
    '"NaN"',
    '""',
    '"}"',
    '"a\\": 1,"',
    '[1, ":"]',
    '{"a": 2, "a": {}}',
    "'x'",
]
TYPE_NAMES = {
    float: "number",
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(7)
    cases = [
        "",
        "null",
        "7",
        '[{"a": 1}]',
        '{"a": 1}]',
        '{"a": 1},"x":{}',
        '{"a": 1}{"b": 2}',
    ]
    for _ in range(4000):
        colon = rng.choice([":", ": ", " :\n"])
        members = (
            rng.choice(KEYS) + colon + rng.choice(NUMBERS + OTHER_VALUES)
            for _ in range(rng.randrange(4))
        )
        text = "{" + ", ".join(members) + "}"
        pos = rng.randrange(len(text) + 1)
        cases.append(
            rng.choice(
                [
                    text,
                    text,
                    text,
                    text[:pos],
                    text[:pos] + rng.choice('{}[]",: \\\t') + text[pos:],
                ]
            )
        )
    return cases + list(oversized_texts())


def oversized_texts():
    """Yield valid and malformed JSON objects that exceed the default limits of Spark's parser."""
    key, fraction = "k" * 60_000, "0." + "1" * 1200
    nested_arrays = "[" * 1100 + '"]"' + "]" * 1100
    nested_objects = '{"a":' * 1100 + "1" + "}" * 1100
    members = [
        f'"{key}": {value}'
        for value in ("1", "null", '"k"', f'1, "{key}": [2], "": true', "01")
    ]
    members += [f'"{key}{suffix}": 1' for suffix in ('\\"', "\\u00e9", "\\q", "\t")]
    values = [
        nested_arrays,
        nested_objects,
        fraction,
        "7" * 1200,
        f'{{"{key}": 1}}',
        f'"{key}"',
    ]
    values += [
        nested_arrays[:-1] + "}",
        nested_objects[:-1],
        "0" + fraction,
        f'["{key}": 1]',
        f'"{key}": 1',
    ]
    for member in members + [f'"{name}": {value}' for name in "bx" for value in values]:
        yield from (
            f'{{"a": 4, {member}}}',
            f'{{{member}, "a": 4}}',
            f'{{"a": 4, {member}',
        )


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_int=float)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def apply(spark, column_fn, texts):
    df = small_table(spark, [(text,) for text in texts], "text string")
    return zip(
        texts,
        (row[0] for row in df.select(column_fn(F.col("text"))).collect()),
        strict=True,
    )


def normalise_value(value):
    return (
        value
        if value is None or (isinstance(value, float) and math.isfinite(value))
        else "unusable"
    )


def test_extracted_numbers_match_python_parser(spark, texts):
    for text, numbers in apply(
        spark, lambda text: json_text.extract_numbers(text, ["a", "b"]), texts
    ):
        members = parse_json_object(text)
        expected = (
            None
            if members is None
            else [normalise_value(members.get(key)) for key in "ab"]
        )
        assert (
            numbers and [normalise_value(number) for number in numbers]
        ) == expected, text


def test_member_types_match_python_parser_after_masking_numbers(spark, texts):
    for text, types in apply(
        spark, lambda text: json_text.extract_member_types(json_text.shape(text)), texts
    ):
        members = parse_json_object(text)
        expected = (
            None
            if members is None
            else sorted((key, TYPE_NAMES[type(item)]) for key, item in members.items())
        )
        assert (types and sorted(map(tuple, types))) == expected, text


def test_extract_numbers_ignores_large_extra_values(spark):
    text = json.dumps({"note": 'say "hi", ' * 50_000, "tags": ["x"] * 20_000, "a": 4})
    assert dict(
        apply(spark, lambda text: json_text.extract_numbers(text, ["a"]), [text])
    ) == {text: [4.0]}


def test_encoded_doubles_round_trip_exactly(spark):
    rng = random.Random(1)
    values = [
        rng.uniform(-1, 1) * 10.0 ** rng.randrange(-300, 300) for _ in range(2000)
    ] + [2e23, 5e-324, 0.1]
    df = small_table(
        spark, [(value, None) for value in values], "amount double, label int"
    )
    payloads = df.select(
        json_text.encode_object({"Amount": "amount", "Class": "label"})
    ).collect()
    assert [json.loads(row[0]) for row in payloads] == [
        {"Amount": value} for value in values
    ]


def test_extract_numbers_tolerates_long_keys_deep_nesting_and_long_numbers(spark):
    def make_messages(key_length: int, depth: int, digits: int) -> list[str]:
        extras = (
            f'"{"k" * key_length}": 1',
            f'"x": {"[" * depth}{"]" * depth}',
            f'"x": 0.{"1" * digits}',
        )
        return [
            f'{{"a": 4, {extra}{suffix}}}'
            for extra in extras
            for suffix in ("", ', "y": {}')
        ]

    texts = (
        make_messages(50_000, 990, 990)
        + make_messages(60_000, 1100, 1200)
        + make_messages(1_000_000, 100_000, 100_000)
    )
    actual = [
        numbers
        for _, numbers in apply(
            spark, lambda text: json_text.extract_numbers(text, ["a"]), texts
        )
    ]
    assert actual == [[4.0]] * len(texts)
