"""Test CSV parsing against a character-by-character reference parser. The malformed lines are synthetic."""

import random
import re

from pyspark.sql import functions as F

from txnrisk.functions import csv_text
from txnrisk.workspace import small_table

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
CSV_FRAGMENTS = [
    *',,,""" .+-e',
    "1",
    "25",
    "0.5",
    '"7"',
    "d",
    "f",
    "0x1p3",
    "\t",
    "NaN",
    "inf",
    "٣",
    "1e999",
    "é",
]


def reference_split_fields(line: str) -> list[str]:
    fields = [""]
    in_quotes = False
    at_field_start = True
    pos = 0
    while pos < len(line):
        character = line[pos]
        if in_quotes and line.startswith('""', pos):
            fields[-1] += '"'
            pos += 1
        elif character == '"' and (in_quotes or at_field_start):
            in_quotes, at_field_start = not in_quotes, False
        elif character == "," and not in_quotes:
            fields.append("")
            at_field_start = True
        else:
            fields[-1] += character
            at_field_start = at_field_start and character == " "
        pos += 1
    return [field.strip(" ") for field in fields]


def apply(spark, function, lines):
    df = small_table(spark, [(line,) for line in lines], "line string")
    return [row[0] for row in df.select(function(F.col("line"))).collect()]


def generate_fuzz_lines() -> list[str]:
    rng = random.Random(5)
    return [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]


def test_header_names_match_reference_parser(spark):
    lines = generate_fuzz_lines()
    assert apply(spark, csv_text.header_names, lines) == [
        reference_split_fields(line) for line in lines
    ]


def test_only_decimal_numbers_parse_as_doubles(spark):
    lines = generate_fuzz_lines()
    expected = [
        [
            float(field) if DECIMAL.fullmatch(field) else None
            for field in reference_split_fields(line)
        ]
        for line in lines
    ]
    assert apply(spark, csv_text.field_numbers, lines) == expected


def test_high_precision_decimals_round_to_nearest_double(spark):
    midpoint = "1.00000000000000011102230246251565404236316680908203125"
    assert apply(spark, csv_text.field_numbers, [f"{midpoint},{midpoint}1"]) == [
        [1.0, 1.0000000000000002]
    ]


def test_long_quoted_value_parses_as_one_field(spark):
    line = '1,"' + 'said ""no"", then ' * 50_000 + '",2'
    assert apply(spark, csv_text.field_numbers, [line]) == [[1.0, None, 2.0]]
    assert apply(spark, csv_text.header_names, [line]) == [
        ["1", ('said "no", then ' * 50_000).strip(), "2"]
    ]


def test_field_types(spark):
    fields = {
        "": None,
        "-7": 0,
        "9" * 30: 0,
        "7.": 1,
        "1e999": 1,
        "-INF": 1,
        "nan": 1,
        "7\n": 2,
        "1,5": 2,
        ".": 2,
    }
    assert apply(spark, csv_text.field_type, fields) == list(fields.values())
