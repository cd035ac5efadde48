import pytest

from rowferry import CodeBook, SetupError, TableLookup, Translate
from rowferry.functions.text import Charset
from rowferry.operators.lookups import translate
from tests.support import get_physical_plan

INPUTS = ["a", "b", "c", " a", "", None]


@pytest.fixture
def codes(frame) -> CodeBook:
    first_rows = [
        ("first", code, value)
        for code, value in [("a", "2"), ("a", "1"), ("a", None), ("b", None), ("", "e")]
    ]
    other_rows = [
        ("first", None, "n"),
        ("second", "1", "one"),
        ("second", "c", "stray"),
    ]
    return CodeBook(
        frame(
            "list_name string, match_value string, ret_value string",
            first_rows + other_rows,
        )
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (Translate("x", "first"), ["1", None, None, None, None, None]),
        (
            Translate("x", "first", keep_unlisted=True),
            ["1", None, "c", " a", None, None],
        ),
        (
            Translate("x", "first", default="999"),
            ["1", None, "999", "999", "999", "999"],
        ),
        (Translate("x", ("first", "second")), ["one", None, None, None, None, None]),
        (
            Translate("x", ("first", "second"), if_blank="?"),
            ["one", "?", "?", "?", "?", "?"],
        ),
    ],
)
def test_translate_returns_one_result_per_input_row(frame, codes, rule, expected):
    results = codes.translate(frame("x string", INPUTS), answer=rule).collect()

    assert len(results) == len(INPUTS)
    assert dict(results) == dict(zip(INPUTS, expected))


def test_delimited_list_lookup_matches_whole_items(frame):
    batches_df = frame(
        "ids string, number bigint", [("12, 15,,20", 7), ("15", 9), (None, 1)]
    )
    rule = Translate("id", TableLookup("batches", "ids", "number", separator=","))

    result_df = translate(
        frame("id int", [15, 1, 20]),
        {"number": rule},
        lambda lookup_spec: lookup_spec.on(batches_df),
    )

    assert dict(result_df.collect()) == {15: 7, 1: None, 20: 7}


def test_cleaned_lookup_skips_null_codes_without_constraint_propagation(
    frame, settings
):
    settings({"spark.sql.constraintPropagation.enabled": "false"})
    usages_df = frame("key string, number bigint", [("a", 1), (None, 2)])
    rules = {"number": Translate("x", TableLookup("usages", "key", "number"))}
    input_df = frame("x string", ["a", "a\x01", None])

    result_df = translate(
        input_df, rules, lambda lookup_spec: lookup_spec.on(usages_df, Charset.UNICODE)
    )

    assert dict(result_df.collect()) == {"a": 1, "a\x01": 1, None: None}


def test_code_lists_reuse_one_broadcast_exchange(frame, codes):
    result_df = codes.translate(
        frame("x string", INPUTS),
        a=Translate("x", ("first", "second")),
        b=Translate("x", "second"),
    )
    result_df.collect()

    assert get_physical_plan(result_df).count("BroadcastHashJoin") == 3
    assert get_physical_plan(result_df).count("ReusedExchange") == 2


@pytest.mark.parametrize(
    ("stored_bytes", "broadcast"), [(1000, True), (10**9, False), (None, False)]
)
def test_broadcast_hint_applies_only_when_code_book_is_known_to_be_small(
    frame, codes, settings, stored_bytes, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    code_book = CodeBook(codes.table, stored_bytes=stored_bytes)

    plan = get_physical_plan(
        code_book.translate(frame("x string", INPUTS), a=Translate("x", "first"))
    )

    assert ("Broadcast" in plan) == broadcast


def test_require_raises_for_missing_code_lists_unless_declared(codes):
    with pytest.raises(SetupError, match="third"):
        codes.require(["first", "third"])
    CodeBook(codes.table, declared=["third"]).require(["first", "third"])
