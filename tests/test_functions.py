"""Test column expressions against explicit cases and against Python's standard parsers on fuzzed input."""

import csv
import io
import json
import random
import re
import time
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payloom.functions import amounts, csv_text, json_text, text, times


def apply(spark, function, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    # Coalesce so the expression is evaluated through codegen, as it is on real tables.
    return (
        df.coalesce(1)
        .select(function(F.col("text")).alias("value"))
        .toArrow()["value"]
        .to_pylist()
    )


def assert_cases(spark, function, cases):
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def generate_fuzz_strings(tokens, count, max_tokens):
    """Generate deliberately malformed strings by concatenating random ``tokens``."""
    rng = random.Random(7)
    return sorted(
        {
            "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_amount_returns_exact_decimal_or_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "12.5": "12.5",
        " +007.2500 ": "7.25",
        ".75": "0.75",
        "5.": "5",
        "-44.16": "-44.16",
        "2.5e2": "250",
        "1E-4": "0.0001",
        "-0.000": "0",
        "0e999999999999": "0",
        "99999999999999.9999": "99999999999999.9999",
        "-99999999999999.99990": "-99999999999999.9999",
        "1." + "0" * 80: "1",
        "1" + "0" * 60 + "e-60": "1",
    }
    unparseable = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1,000",
        "1_000",
        "1d",
        "0x10",
        "\t5",
        "5\n",
        "٥",
        ".",
        "e5",
        "1e",
        None,
    ]
    unrepresentable = [
        "-0.00001",
        "1.23455",
        "1e14",
        "1e999999999",
        "1e-999999999",
        "1." + "0" * 60 + "1",
    ]
    cases = {key: Decimal(value) for key, value in valid.items()} | dict.fromkeys(
        unparseable + unrepresentable
    )
    assert_cases(spark, amounts.parse_amount, cases)
    assert all(apply(spark, amounts.is_number, unrepresentable))
    assert not any(apply(spark, amounts.is_number, unparseable))


def test_parse_amount_matches_exact_fractions(spark):
    def reference_parse(candidate):
        try:
            value = Fraction(Decimal(candidate))
        except ArithmeticError:
            return None
        return (
            Decimal(candidate)
            if (value * 10**4).denominator == 1 and abs(value) < 10**14
            else None
        )

    tokens = ["0", "0000", "1", "5", "99999", ".", ".", "-", "+", " "]
    texts = [
        mantissa + exponent
        for mantissa in generate_fuzz_strings(tokens, 1500, 8)
        for exponent in ("", "e3", "E-7", "e+20")
    ]
    assert_cases(
        spark,
        amounts.parse_amount,
        {candidate: reference_parse(candidate) for candidate in texts},
    )


def test_parse_iso_time(spark):
    out_of_range = [
        "2025-02-29",
        "2025-07-01T24:00",
        "2025-07-01T10:60",
        "2025-07-01T10:00:60Z",
        "0000-01-01",
    ]
    bad_formats = [
        "2025",
        "07:08:00",
        "2025-7-1",
        " 2025-07-01",
        "2025-07-01Z",
        "2025-07-01T10",
        "today",
        "",
        None,
    ]
    bad_suffixes = [
        "2025-07-01T10:00+0300",
        "2025-07-01T10:00+24:00",
        "2025-07-01T10:00Z\n",
        "2025-07-01T10:00:00.",
    ]
    cases = {
        "2024-02-29": utc(2024, 2, 29),
        "2025-03-09T02:30": utc(2025, 3, 9, 2, 30),
        "2025-07-01T02:09Z": utc(2025, 7, 1, 2, 9),
        "2025-07-01 01:35:44": utc(2025, 7, 1, 1, 35, 44),
        "2025-07-01T01:08+03:00": utc(2025, 6, 30, 22, 8),
        "2025-07-01T23:59:59.5-00:30": utc(2025, 7, 2, 0, 29, 59, 500000),
        "2025-07-01T00:00:00.123456789+23:59": utc(2025, 6, 30, 0, 1, 0, 123456),
        "1500-03-01T00:00:00Z": utc(1500, 3, 1),
    }
    assert_cases(
        spark,
        times.parse_iso_time,
        cases | dict.fromkeys(out_of_range + bad_formats + bad_suffixes),
    )


def test_parse_epoch_millis(spark):
    unparseable = [
        "1.5",
        "1e12",
        "9223372036854775807",
        "9" * 30,
        "253402300800000",
        "-62135596800001",
        "",
        "-",
        None,
    ]
    cases = {
        "0": utc(1970, 1, 1),
        " +1740817800250 ": utc(2025, 3, 1, 8, 30, 0, 250000),
        "-1": utc(1969, 12, 31, 23, 59, 59, 999000),
        "0" * 40 + "1000": utc(1970, 1, 1, 0, 0, 1),
        "253402300799999": utc(9999, 12, 31, 23, 59, 59, 999000),
        "-62135596800000": utc(1, 1, 1),
    }
    assert_cases(spark, times.parse_epoch_millis, cases | dict.fromkeys(unparseable))


def test_parse_day_first_time(spark):
    out_of_range = [
        "31/02/2024 07:08",
        "1/13/2024 07:08",
        "1/1/2024 24:00",
        "1/1/2024 7:60",
        "1/1/0000 0:0",
    ]
    bad_formats = [
        "1/1/24 07:08",
        "01/07/2025",
        "01/07/2025 14:02:00",
        "2025-07-01 10:00",
        " 1/1/2024 1:1",
        "",
        None,
    ]
    cases = {
        "6/5/2024 7:8": utc(2024, 5, 6, 7, 8),
        "09/03/2025 02:30": utc(2025, 3, 9, 2, 30),
    }
    assert_cases(
        spark,
        times.parse_day_first_time,
        cases | dict.fromkeys(out_of_range + bad_formats),
    )


def test_date_and_hour_are_extracted_in_utc(spark):
    def extract_day_and_hour(value):
        timestamp = times.parse_iso_time(value)
        return F.struct(
            times.utc_date(timestamp).alias("day"),
            times.utc_hour_of_day(timestamp).alias("hour"),
        )

    cases = {
        "2025-03-01T00:00:00Z": {"day": date(2025, 3, 1), "hour": 0},
        "2025-02-28T23:59:59.999999Z": {"day": date(2025, 2, 28), "hour": 23},
        "1969-12-31T23:59:59.5Z": {"day": date(1969, 12, 31), "hour": 23},
    }
    assert_cases(spark, extract_day_and_hour, cases)


@pytest.mark.parametrize(
    ("to_even", "mode"), [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_rounded_ratio_avoids_double_rounding(spark, to_even, mode):
    pairs = [
        (100, 16),
        (300, 16),
        (-100, 16),
        (0, 5),
        (200, 3),
        (10**13 // 20 - 1, 10**13),
        (10**14, 10**12),
    ]
    df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*pairs)))))
    actual = df.select(
        amounts.rounded_ratio(F.col("a"), F.col("b"), 1, to_even)
    ).collect()
    assert [row[0] for row in actual] == [
        float((Decimal(a) / b).quantize(Decimal("0.1"), mode)) for a, b in pairs
    ]


def test_deterministic_uuid_distinguishes_field_boundaries_empty_strings_and_nulls(
    spark,
):
    pairs = [
        ("a:b", "c"),
        ("a", "b:c"),
        ("", "a"),
        ("a", ""),
        (None, "a"),
        ("a", None),
        ("1:a", None),
    ]
    df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*pairs)))))
    ids = [
        row[0]
        for row in df.select(text.deterministic_uuid(F.col("a"), F.col("b"))).collect()
    ]
    assert len(set(ids)) == len(pairs)
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", value)
        for value in ids
    )


def test_csv_parsing_matches_standard_library(spark):
    texts = generate_fuzz_strings(
        ["a", "é", " ", ",", ",", '"', '"', "\\", "\n", "\r\n"], 4000, 14
    )
    texts.append('note\n"' + 'long, ""cell""\n' * 5000 + '"')
    expected = [
        [row for row in csv.reader(io.StringIO(content, newline="")) if row]
        for content in texts
    ]

    def parse_csv(content):
        return F.transform(
            csv_text.split_csv_records(content),
            lambda line: csv_text.split_csv_cells(line),
        )

    assert_cases(spark, parse_csv, dict(zip(texts, expected)))
    assert apply(spark, csv_text.csv_header, texts) == [
        rows[0] if rows else [] for rows in expected
    ]
    assert apply(spark, parse_csv, ["a\rb,c\r\r\nd"]) == [[["a\rb", "c\r"], ["d"]]]


def test_json_members_preserve_exact_text(spark):
    cases = {
        "{}": [],
        ' {"a": " x|y ", "b": "", "c": null}\n': [
            ("a", " x|y "),
            ("b", ""),
            ("c", None),
        ],
        '{"n": 12345678901234.5670, "e": -1E+3, "t": true}': [
            ("n", "12345678901234.5670"),
            ("e", "-1E+3"),
            ("t", "true"),
        ],
        '{"o": { "z" : [1.10, "a b", null], "a" : {"|": "1|"} }}': [
            ("o", '{"z":[1.10,"a b",null],"a":{"|":"1|"}}')
        ],
        '{"k": 1, "j": 2, "k": 3, "K": 4}': [("j", "2"), ("k", "3"), ("K", "4")],
        r'{"q\"": "\"\\\n\u00e9\ud83c\udf81", "end": "null"}': [
            ('q"', '"\\\né🎁'),
            ("end", "null"),
        ],
        r'{"l": ["🎁 \"x\" \\uD83C\n"]}': [("l", r'["🎁 \"x\" \\uD83C\n"]')],
        json.dumps({"long": 'x"' * 20_000}): [("long", 'x"' * 20_000)],
    }
    assert_cases(spark, json_text.json_object, cases)


def test_verbatim_json_members_preserve_type(spark):
    def extract_version(payload):
        return json_text.json_object(payload, verbatim=["v"])["v"]

    assert_cases(
        spark,
        extract_version,
        {'{"v": 2}': "2", '{"v": "[2]"}': '"[2]"', '{"v": null}': "null", "{}": None},
    )


def test_only_well_formed_json_objects_are_accepted(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_object(candidate):
        try:
            return isinstance(
                json.loads(candidate, parse_constant=reject_constant), dict
            )
        except ValueError:
            return False

    # Mutate a valid document at every position.
    valid_json = '{"a": [1, {"b": -0.5e1}], "c": "x\\"y", "d": null}'
    tokens = [
        "",
        "{",
        "}",
        "[",
        "]",
        '"',
        ",",
        ":",
        "\\",
        "1",
        "'",
        " ",
        "\n",
        "x",
        "|",
    ]
    offsets = range(len(valid_json) + 1)
    texts = [
        valid_json[:i] + token + valid_json[i + skip :]
        for i in offsets
        for token in tokens
        for skip in (0, 1)
    ]
    texts += [valid_json[:i] for i in offsets]
    texts += generate_fuzz_strings(
        ["{", "}", "[", "]", '"end"', '"a":', '""', ":", ",", "1", "{}"], 3000, 7
    )
    texts += [
        '{"a":NaN}',
        "{'a':1}",
        "{1:2}",
        '{"a":01}',
        '{},{"end":""}]}',
        "null",
        '"{}"',
    ]
    expected = {candidate: is_object(candidate) for candidate in texts}
    assert_cases(spark, json_text.is_json_object, expected)
    assert_cases(
        spark, lambda candidate: json_text.json_object(candidate).isNotNull(), expected
    )


def test_duplicate_key_in_large_json_object_has_bounded_overhead(spark):
    def measure_parse_time(last_key):
        members = ",".join(f'"key{i}":"first"' for i in range(60_000))
        start_time = time.perf_counter()
        (entries,) = apply(
            spark, json_text.json_object, [f'{{{members},"{last_key}":"last"}}']
        )
        assert entries[-2:] == [("key59999", "first"), (last_key, "last")] and len(
            entries
        ) == len(dict(entries))
        return time.perf_counter() - start_time

    assert 15 * measure_parse_time("another") > measure_parse_time("key0")
