from datetime import date, datetime

import pytest

from rowferry import DateRange, NumberRange, SetupError
from rowferry.operators.filters import drop_blank
from tests.support import to_multiset

JANUARY = DateRange(date(2024, 1, 1), date(2024, 1, 31))
LAST_MOMENT = datetime(2024, 1, 31, 23, 59, 59, 999_999)


def test_date_range_includes_whole_days(frame):
    df = frame(
        "at timestamp_ntz",
        [datetime(2023, 12, 31, 23, 59), LAST_MOMENT, datetime(2024, 2, 1), None],
    )

    assert to_multiset(df.where(JANUARY.covers("at"))) == to_multiset([LAST_MOMENT])
    assert df.where(DateRange(first=JANUARY.first).covers("at")).count() == 4


def test_reversed_date_range_raises_setup_error():
    with pytest.raises(SetupError):
        DateRange(JANUARY.last, JANUARY.first)


def test_monthly_ranges_match_each_buddhist_date_exactly_once(frame):
    days = [date(2568, 2, 28), date(2568, 2, 29), date(2568, 3, 1), date(2025, 2, 28)]
    df = frame("day date", days)
    february = DateRange(date(2025, 2, 1), date(2025, 2, 28))
    march = DateRange(date(2025, 3, 1), date(2025, 3, 31))

    assert to_multiset(df.where(march.covers_either_calendar("day"))) == to_multiset(
        [date(2568, 3, 1)]
    )
    assert to_multiset(df.where(february.covers_either_calendar("day"))) == to_multiset(
        days
    ) - to_multiset([date(2568, 3, 1)])


def test_number_range_compares_strings_numerically(frame):
    df = frame(
        "hn string",
        ["007", "10", "11", "A7", " 7", "7\n", "0" * 30 + "5", "9" * 30, None],
    )

    assert to_multiset(df.where(NumberRange(1, 10).covers("hn"))) == to_multiset(
        ["007", "10", "0" * 30 + "5"]
    )
    assert df.where(NumberRange().covers("hn")).count() == 9


def test_drop_blank_trims_required_text_but_not_keys(frame):
    df = frame(
        "key string, note string",
        [(None, "a"), ("", "a"), (" ", "a"), ("k", "\t "), ("k", None)],
    )
    assert to_multiset(drop_blank(df, "key", ["note"])) == to_multiset([(" ", "a")])
