from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform_values
from pyspark.sql.types import StructType

from daybook.functions import json_values
from daybook.functions.forms import COUNT, DURATION, RATING, TIME, list_items
from daybook.functions.json_values import (
    protect_numbers,
    read_json,
    restore_numbers,
    strict_document,
)
from daybook.functions.text import row_digest
from daybook.windows import MONTHLY_LOAD, ROLLING_LOAD, SESSIONS_LOAD, DateWindow
from tests.builders import day, make_df


def evaluate(spark, column_fn, texts) -> dict:
    df = make_df(
        spark, StructType.fromDDL("text string"), [{"text": text} for text in texts]
    )
    return dict(df.select("text", column_fn(col("text"))).collect())


@pytest.mark.parametrize(
    ("form", "good", "bad"),
    [
        (
            TIME,
            {
                "29/02/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
                "10/03/2024 02:30:00": datetime(2024, 3, 10, 2, 30),
            },
            [
                "1/02/2024 10:00:00",
                "01/02/2024",
                "01/02/2024 24:00:00",
                "2024-02-01 10:00:00",
            ],
        ),
        (
            COUNT,
            {"007": 7, "-3": -3, "9" * 18: 10**18 - 1},
            ["9" * 19, "+1", "3.0", "1 000", "٣"],
        ),
        (
            RATING,
            {
                "4": Decimal(4),
                "-0.5": Decimal("-0.5"),
                "99999999.99": Decimal("99999999.99"),
            },
            ["4.", ".5", "4,5", "4.500", "123456789", "1e1"],
        ),
        (
            DURATION,
            {"0:00:01": 1, "999999:59:59": 3_599_999_999},
            ["1:60:00", "1:0:00", "-1:00:00", "1000000:00:00", "10:00"],
        ),
    ],
)
def test_parse_requires_exact_format_match(spark, form, good, bad):
    valid_text = next(iter(good))
    expected = good | dict.fromkeys(
        [*bad, None, "", f" {valid_text}", f"{valid_text} ", f"{valid_text}\n"]
    )
    assert evaluate(spark, form.parse, expected) == expected


def test_timestamp_parsing_requires_valid_calendar_date(spark):
    def parse_with_strptime(text):
        try:
            return datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
        except ValueError:
            return None

    texts = [f"{d:02}/{m:02}/2023 12:00:00" for d in range(33) for m in range(14)]
    texts += [f"29/02/{year:04} 12:00:00" for year in [0, *range(1896, 2105), 2400]]
    assert evaluate(spark, TIME.parse, texts) == {
        text: parse_with_strptime(text) for text in texts
    }


def test_list_items_trims_spaces_and_drops_empty_items(spark):
    expected = {" a b , ,c,,\td": ["a b", "c", "\td"], " , ": [], "": [], None: None}
    assert evaluate(spark, list_items, expected) == expected


def test_strict_json_requires_single_value_without_duplicate_keys(spark):
    valid = ["null", " 1 ", '"x"', '\n{"a": [{"a": 1}, {"a": 2}]}\r\n', '{"a":1,"A":2}']
    # Synthetic, deliberately malformed JSON.
    invalid = [
        "",
        " ",
        "{} x",
        "{}{}",
        "1,2",
        "1],[2",
        "[1,]",
        "{'a':1}",
        "NaN",
        "01",
        '"\t"',
        None,
    ]
    invalid += ['{"a":1,"a":1}', '[{"b":{"a":1,"\\u0061":2}}]', "﻿{}", "{}//"]
    is_parsed = evaluate(
        spark, lambda text: strict_document(text).isNotNull(), valid + invalid
    )
    assert is_parsed == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_numbers_are_protected_outside_strings_only(spark):
    def parse_values(text):
        parsed = read_json(protect_numbers(text), "map<string, string>")
        return transform_values(parsed, lambda _, value: restore_numbers(value))

    text = r'{"a 1.5":"\"2.5", "b":[7,-1.50,1e3,true,"1.0"], "c":-0}'
    assert evaluate(spark, parse_values, [text]) == {
        text: {"a 1.5": '"2.5', "b": '[7,-1.50,1e3,true,"1.0"]', "c": "-0"}
    }


def test_strict_json_raises_when_document_is_too_large_to_validate(spark, monkeypatch):
    monkeypatch.setattr(json_values, "_SURELY_FITS_VARIANT", 4)
    assert evaluate(spark, lambda text: strict_document(text).isNull(), ["[1, 2,"]) == {
        "[1, 2,": True
    }
    with pytest.raises(Exception, match="too many values"):
        evaluate(spark, strict_document, ['{"a":1,"a":2}'])


def test_row_digest_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","', ""),
    ]
    schema = StructType.fromDDL("x string, y string")
    df = make_df(spark, schema, [{"x": x, "y": y} for x, y in pairs])
    assert df.select(row_digest(["x", "y"])).distinct().count() == len(pairs)


def test_date_windows_handle_year_boundaries_and_leap_days():
    assert SESSIONS_LOAD.window(day(30)) == DateWindow(day(23), day(30))
    assert ROLLING_LOAD.window(day(3)) == DateWindow(date(2023, 12, 28), day(3))
    assert MONTHLY_LOAD.window(date(2024, 2, 3)) == DateWindow(
        date(2024, 2, 1), date(2024, 2, 29)
    )
    with pytest.raises(ValueError, match="starts after its end"):
        DateWindow(day(2), day(1))
