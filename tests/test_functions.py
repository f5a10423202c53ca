import csv
import io
import json
import random
import sys
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import csv_text, dates, maps, numbers, text
from tallyhouse.functions.json_values import with_numbers_quoted
from tallyhouse.operators.documents import with_parsed_json
from tests.support import make_df


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = make_df(spark, f"n int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(df.select("n", function(F.col("value"))).collect())
    ]


def test_whitespace_matches_unicode_definition():
    separators = set(range(0x1C, 0x20))
    spaces = {
        chr(c)
        for c in range(sys.maxunicode)
        if chr(c).isspace() and c not in separators
    }
    assert set(text.WHITE_SPACE) == spaces


def test_trim_preserves_inner_whitespace(spark):
    padded = f"{text.WHITE_SPACE}a\t b{text.WHITE_SPACE}"
    assert apply_column_function(
        spark, text.trimmed, [padded, text.WHITE_SPACE, None]
    ) == ["a\t b", "", None]


def test_converts_names_to_snake_case(spark):
    names = {
        "Salary ($)": "salary",
        " Full  Name": "full__name",
        "Größe": "gr__e",
        "?": "",
    }
    assert apply_column_function(spark, text.snake_name, names) == list(names.values())


def test_parses_only_valid_iso_dates(spark):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-02-29 01:02:03.5": datetime(2024, 2, 29, 1, 2, 3, 500_000),
        **dict.fromkeys(
            ["2023-02-29", "2024", "2024-1-5", "2024-01-05T01:02", "2024-01-05\n"]
        ),
        **dict.fromkeys(
            ["2024-01-05T01:02:03Z", "2024-01-05T01:02:03.1234567", "0000-01-01"]
        ),
    }
    assert apply_column_function(spark, dates.iso_timestamp, cases) == list(
        cases.values()
    )


def test_elapsed_days_round_down(spark):
    start = F.lit("2024-01-15 12:00:00").cast("timestamp_ntz")
    ends = [datetime(2024, 1, 15, 11), datetime(2024, 1, 16, 11, 59, 59, 999_999)]
    ends += [datetime(2024, 1, 16, 12), datetime(2024, 1, 14, 12), None]
    days = apply_column_function(
        spark, lambda end: dates.elapsed_days(start, end), ends, "timestamp"
    )
    assert days == [-1, 0, 1, -1, None]


def test_parses_only_plain_decimals(spark):
    invalid_values = ["3d", "1e3", ".5", "5.", "+1", " 1", "NaN"]
    cases = {"-2.50": -2.5, "007": 7.0, **dict.fromkeys(invalid_values)}
    assert apply_column_function(spark, numbers.plain_decimal, cases) == list(
        cases.values()
    )


def test_percent_rounds_half_to_even(spark):
    def percent_of_20000(numerator):
        return numbers.rounded_percent(numerator, F.lit(20_000)).cast("double")

    assert apply_column_function(
        spark, percent_of_20000, [1, 3, 201, 203], "bigint"
    ) == [0.0, 0.02, 1.0, 1.02]


def test_csv_parsing_matches_python_csv_reader(spark):
    # Synthetic fuzz input with a high density of quotes and delimiters.
    rng = random.Random(1)
    tokens = ["a", " ", ",", '"', '""', "\n", "\r\n"]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(2000)]

    def parse_records(body):
        return F.transform(csv_text.split_records(body), csv_text.split_fields)

    expected = [
        [row for row in csv.reader(io.StringIO(body, "")) if row] for body in bodies
    ]
    assert apply_column_function(spark, parse_records, bodies) == expected


def test_csv_round_trip_preserves_fields(spark):
    records = [
        ["a,b", 'say "x"', "line\r\nbreak", "", " padded "],
        [""],
        ['"' * 50_000],
    ]

    def round_trip(fields):
        return csv_text.split_fields(
            csv_text.split_records(csv_text.join_fields(fields))[0]
        )

    assert apply_column_function(spark, round_trip, records, "strings") == records


def test_duplicate_map_keys_keep_last_value_in_small_and_large_records(spark):
    def get_last_positions(keys):
        entries = F.array(F.transform(keys, maps.entry))
        return F.map_entries(F.transform(entries, maps.last_wins)[0])

    small_result, large_result = apply_column_function(
        spark,
        get_last_positions,
        [list("bacab"), [str(n % 30_000) for n in range(50_000)]],
        "strings",
    )
    assert small_result == [("c", 2), ("a", 3), ("b", 4)]
    assert [position for _, position in large_result] == list(range(20_000, 50_000))


def test_quoting_numbers_preserves_strings(spark):
    document = '{"a1": [1.50, -2E+3, "3 \\" 4", "\\\\", 5], "long": "%s"}' % (
        "\\n1" * 50_000
    )
    (quoted,) = apply_column_function(spark, with_numbers_quoted, [document])
    assert json.loads(quoted) == json.loads(document, parse_int=str, parse_float=str)


@pytest.mark.parametrize(
    ("body", "parsed"),
    [
        ('{"a": 1, "a": 2}', '{"a":2}'),
        (" 7\n", "7"),
        ("404 Not Found", None),
        ("1, 2", None),
    ],
)
def test_json_parsing_requires_single_top_level_value(spark, body, parsed):
    df = with_parsed_json(
        make_df(spark, "body string", [(body,)]), F.col("body"), "body"
    )
    assert df.select(F.to_json("document")).first()[0] == parsed
