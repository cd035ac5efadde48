"""Tests for column expressions on edge-case values. The corrupted strings and error messages are synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    ShortType,
    StringType,
)

from rowferry.functions import conversion, dates, entries, keys, messages, numbers, text
from rowferry.operators.cleaning import strip_unsupported_chars
from tests.support import to_multiset

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture
def check(frame):
    """Assert that an expression over the column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        assert (
            dict(frame(f"x {data_type}", list(cases)).select("x", expression).collect())
            == cases
        )

    return assert_cases


def test_strip_control_chars_preserves_tabs_and_line_breaks(check):
    check(
        text.strip_control_chars("x"),
        {"a\0b\tc\r\n\x1f\x0b": "ab\tc\r\n", "\x7f": "\x7f", "": "", None: None},
    )


def test_windows_874_keeps_only_encodable_chars(check):
    all_chars = "".join(
        chr(code_point) for code_point in [*range(0xD800), 0xFEFF, 0x1F600]
    )
    encodable = re.sub(
        r"[\x00-\x08\x0b\x0c\x0e-\x1f]",
        "",
        all_chars.encode("cp874", "ignore").decode("cp874"),
    )
    check(
        text.restrict_to_charset("x", text.Charset.WINDOWS_874),
        {all_chars: encodable, "aก€é😀?": "aก€?"},
    )


@pytest.mark.parametrize("width", [2, 9])
def test_strip_unsupported_chars_preserves_column_positions(frame, width):
    columns = [f"c{index}" for index in range(width)]
    padding = ("",) * (width - 2)
    df = frame(
        ", ".join(f"{name} string" for name in columns),
        [(None, *padding, "a\0b"), ("ok", *padding, None)],
    )

    cleaned_df = strip_unsupported_chars(df, columns, text.Charset.UNICODE)

    assert cleaned_df.columns == columns
    assert to_multiset(cleaned_df) == to_multiset(
        [(None, *padding, "ab"), ("ok", *padding, None)]
    )


def test_truncate_text_counts_code_points(check):
    check(text.truncate_text("x", 2), {"😀😀😀": "😀😀", "a": "a", None: None})


def test_default_if_blank_treats_unicode_whitespace_as_blank(check):
    zero_width = "\N{ZERO WIDTH SPACE}"
    blank_cases = dict.fromkeys([None, "", f" \t{NBSP}\n"], "-")
    check(
        text.default_if_blank("x", "-"),
        blank_cases | {zero_width: zero_width, " a": " a"},
    )


def test_split_distinct_trims_and_deduplicates_items(check):
    raw_list = f" 12,{NBSP}15\t,,20 ,12, "
    check(
        text.split_distinct("x", ","),
        {raw_list: ["12", "15", "20"], "a b": ["a b"], "": [], None: None},
    )


def test_split_field(check):
    check(
        text.split_field("x", "/", 2),
        {"120/80": "80", "120": None, "/": None, "1/2/3": "2", None: None},
    )


def test_pad_code_pads_or_truncates(check):
    check(text.pad_code("x", 2), {" 1 ": "01", "123": "12", " ": None, None: None})


def test_recode_returns_default_for_unmapped_and_null_values(check):
    check(text.recode("x", {"L": 2}, default=1), {"L": 2, "l": 1, None: 1})


def test_parse_number_is_lenient(check):
    valid_cases = {" 12.5\t": 12.5, "1e3": 1000.0, "+7": 7.0, ".5": 0.5, "12.": 12.0}
    invalid_cases = dict.fromkeys(
        ["", "1,200", "NaN", "Infinity", "1d", "0x1F", "๕๐", "1e999", ".", None]
    )
    check(numbers.parse_number("x"), valid_cases | invalid_cases)


def test_parse_plain_decimal_is_strict(check):
    check(
        numbers.parse_plain_decimal("x"),
        {" -1.5 ": -1.5} | dict.fromkeys(["1e3", ".5", "+1", "1\n", "9" * 400]),
    )


def test_parse_scaled_is_exact_and_truncates(check):
    invalid_cases = dict.fromkeys(["-3", "9" * 17, ""])
    check(
        numbers.parse_scaled("x", 3),
        {"64.1": 64100, "1.0059": 1005, "007": 7000} | invalid_cases,
    )


def test_zero_pad_never_truncates(check):
    check(numbers.zero_pad("x", 7), {124: "0000124", 10_000_000: "10000000"}, "bigint")


def test_to_gregorian_converts_buddhist_years(check):
    cases = {
        datetime(2567, 3, 1, 10): datetime(2024, 3, 1, 10),
        datetime(2568, 2, 29, 1, 2, 3): datetime(2025, 2, 28, 1, 2, 3),
        datetime(2399, 1, 1): datetime(2399, 1, 1),
        None: None,
    }
    check(dates.to_gregorian("x"), cases, "timestamp_ntz")


def test_wall_clock_times_are_preserved_in_dst_gap(check, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    timestamp = datetime(2024, 3, 10, 2, 30, 5, 900_000)

    check(dates.time_of("x"), {timestamp: "02:30:05", None: None}, "timestamp_ntz")
    check(
        dates.whole_seconds("x"),
        {timestamp: timestamp.replace(microsecond=0), None: None},
        "timestamp_ntz",
    )
    check(
        dates.format_timestamp_micros("x"),
        {timestamp: "2024-03-10 02:30:05.900000", None: None},
        "timestamp_ntz",
    )


def test_parse_leading_date(check):
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "0000-01-01", "20240105", "31/12/2567", "2024-1-5", None]
    )
    check(
        dates.parse_leading_date("x"),
        {" 2024-02-29 00:00": date(2024, 2, 29)} | invalid_cases,
    )


def test_parse_clock(check):
    invalid_cases = dict.fromkeys(["25:00", "8.30", "am", "", None])
    check(
        dates.parse_clock("x"),
        {"9:30": "09:30:00", " 13:05 ": "13:05:00", "8:15:30": "08:15:30"}
        | invalid_cases,
    )


def test_min_and_max_entry_sort_nulls_last_and_break_ties_by_first_occurrence(frame):
    items = [
        {"at": at, "name": name}
        for at, name in [(2, "a"), (1, "b"), (None, "c"), (1, "d"), (None, "e")]
    ]
    df = frame(
        "x array<struct<at int, name string>>", [items, items[:2], [], None, [None]]
    )

    result_df = df.select(
        entries.min_entry_by("x", "at")["name"], entries.max_entry_by("x", "at")["name"]
    )

    assert result_df.collect() == [
        ("b", "c"),
        ("b", "a"),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_encode_key_has_no_collisions(frame):
    parts = [None, "", "-", "|", "a", "1:a", "a|1:b", "b"]
    df = frame("a string, b string", [(a, b) for a in parts for b in parts])
    assert (
        len(to_multiset(df.select(keys.encode_key(df.schema, ["a", "b"]))))
        == len(parts) ** 2
    )


@pytest.mark.parametrize(
    ("family", "fitting", "misfitting"),
    [
        ("boolean", ["", None, " YES ", "f", "0"], [" ", "2", "on"]),
        ("numeric", ["", None, f"{NBSP}1e2", "-.5"], [" ", "1e999", "1 2"]),
        (
            "date",
            ["", "0001-01-01", "2024-02-29T23:59:59"],
            ["0000-01-01", "2023-02-29", "2024-01-01 24:00:00"],
        ),
    ],
)
def test_is_invalid_for_type(check, family, fitting, misfitting):
    cases = dict.fromkeys(fitting, False) | dict.fromkeys(misfitting, True)
    check(conversion.is_invalid_for_type("x", conversion.TypeFamily(family)), cases)


@pytest.mark.parametrize(
    ("target", "cases"),
    [
        (ShortType(), {" +12 ": 12, "1.0": None, "40000": None}),
        (DecimalType(4, 1), {"1e2": Decimal("100.0"), "1000": None, "NaN": None}),
        (DoubleType(), {"0.5": 0.5, "Infinity": None}),
        (BooleanType(), {"yes": True, "maybe": None}),
    ],
)
def test_convert_returns_null_for_invalid_or_out_of_range_strings(check, target, cases):
    check(conversion.convert("x", StringType(), target), cases)


def test_error_message_masking_and_field_extraction(check):
    key_error = 'Index "ix_2" | Key (hn)=(7) is taken'
    value_error = "Bad value 'it's' FOR COLUMN `qty` in line 150"
    masked = {
        key_error: 'Index "…" | Key (…)=(…) is taken',
        value_error: "Bad value '…'s' FOR COLUMN `qty` in line N",
    }

    check(messages.mask_message("x"), masked | {"x" * 300: "x" * 200})
    check(
        messages.extract_error_field("x"),
        {
            key_error: "hn",
            value_error: "qty",
            "column 'a_1' cannot be null": "a_1",
            "": None,
        },
    )
