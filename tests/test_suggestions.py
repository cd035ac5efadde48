"""Test the ML jobs by comparing their accuracy on held-out rows with a simple baseline."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean

from rowferry.jobs.suggestions import (
    FLAG_COLUMN,
    FLAG_LEVELS,
    MEASUREMENT_PATTERN,
    impute_lab_flags,
    suggest_income_groups,
)
from tests.support import to_multiset, code_lists, write_hospital_tables, run_sql

EARLY = datetime(2024, 9, 30, 23, 59)
CUT_OFF = datetime(2024, 10, 1)


def most_common_value(values) -> str:
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


def noted(journal_dir) -> dict:
    (entry_path,) = journal_dir.glob("*.json")
    return json.loads(entry_path.read_text())


def test_income_group_accuracy_meets_subgroup_majority_baseline(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    subgroups = dict(
        to_multiset(
            run_sql(
                data_dir,
                "SELECT b_item_id, mode(b_item_subgroup_id) FROM t_order GROUP BY ALL",
            )
        ).keys()
    )

    items = suggest_income_groups(spark, data_dir, str(tmp_path)).collect()

    labels = defaultdict(list)
    for item in items:
        if item.split == "train":
            labels[subgroups[item.b_item_id]].append(item.known_income)
    held_out = [item for item in items if item.split == "test"]
    accuracy = mean(item.suggested_income == item.known_income for item in held_out)
    assert to_multiset([item.b_item_id for item in items]) == to_multiset(
        [item for item in subgroups if item]
    )
    assert accuracy >= mean(
        most_common_value(labels[subgroups[item.b_item_id]]) == item.known_income
        for item in held_out
    )
    assert all(0 < item.confidence <= 1 for item in items)
    assert noted(tmp_path / "journal" / "income_accuracy") == {
        "rows": len(held_out),
        "accuracy": accuracy,
    }


def test_held_out_labels_do_not_leak_into_suggestions(spark, tmp_path):
    subgroups = {
        "i1": "drug",
        "i2": "drug",
        "i3": "lab",
        "i5": "drug",
        "i10": "lab",
        "new": "lab",
        "bare": None,
        "": "x",
    }
    orders = [
        {"t_order_id": f"o{item}", "b_item_id": item, "b_item_subgroup_id": subgroup}
        for item, subgroup in subgroups.items()
    ]

    def get_suggestions(name: str, **incomes: str) -> dict:
        data_dir = write_hospital_tables(
            tmp_path / name, t_order=orders, code_map=code_lists(income=incomes)
        )
        return {
            row.b_item_id: row.suggested_income
            for row in suggest_income_groups(spark, data_dir).collect()
        }

    expected = {
        "i1": "D",
        "i2": "D",
        "i3": "L",
        "i5": "D",
        "i10": "L",
        "new": "L",
        "bare": "D",
    }
    assert get_suggestions("true", i1="D", i2="D", i3="L", i5="D", i10="L") == expected
    assert get_suggestions("false", i1="D", i2="D", i3="L", i5="X", i10="X") == expected
    assert get_suggestions("untrained", i5="D") == dict.fromkeys(expected)


def test_flag_accuracy_meets_nearest_neighbor_baseline(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    results = run_sql(
        data_dir,
        f"SELECT b_item_id, result_lab_value, {FLAG_COLUMN}, record_date_time FROM t_result_lab",
    )
    training_samples = defaultdict(set)
    expected_rows = []
    for item, value, flag, recorded_at in to_multiset(results).elements():
        if item and re.fullmatch(MEASUREMENT_PATTERN, value or ""):
            if flag in FLAG_LEVELS and recorded_at and recorded_at < CUT_OFF:
                training_samples[item].add((float(value), flag))
            else:
                expected_rows.append((item, value, flag))

    def predict_nearest_flag(item: str, value: str) -> str:
        return min(
            (
                (abs(train_value - float(value)), flag)
                for train_value, flag in training_samples[item]
            ),
            default=(0, ""),
        )[1]

    rows = (
        impute_lab_flags(spark, data_dir, output_dir=str(tmp_path))
        .drop("t_order_id")
        .collect()
    )

    held_out = [row for row in rows if row.result_lab_normal_flag in FLAG_LEVELS]
    accuracy = mean(flag == suggested for _, _, flag, suggested in held_out)
    assert to_multiset([row[:3] for row in rows]) == to_multiset(expected_rows)
    assert accuracy >= mean(
        flag == predict_nearest_flag(item, value) for item, value, flag, _ in held_out
    )
    assert noted(tmp_path / "journal" / "flag_accuracy") == {
        "rows": len(held_out),
        "accuracy": accuracy,
    }


def test_thresholds_ignore_outlier_flag_and_are_not_fitted_on_output_rows(
    spark, tmp_path
):
    def make_result(
        item, value, flag=None, recorded_at=EARLY, normal_range=None
    ) -> dict:
        columns = (
            "b_item_id",
            "result_lab_value",
            "result_lab_normal_flag",
            "record_date_time",
            "default_values",
        )
        return dict(zip(columns, (item, value, flag, recorded_at, normal_range)))

    training_flags = {
        "0": "LL",
        "3": "L",
        "5": "",
        "5.5": "",
        "6": "HH",
        "6.5": "",
        "7": "",
        "9": "H",
        "20": "HH",
    }
    results = [
        *(make_result("test", value, flag) for value, flag in training_flags.items()),
        *(
            make_result("test", value)
            for value in ("1", "3.5", "6", "6", "10", "99", "n/a", "-1", "1e2", None)
        ),
        *(
            make_result("test", "5.1", "HH", recorded_at)
            for recorded_at in (CUT_OFF, CUT_OFF, None)
        ),
        make_result("ranged", "15", "", normal_range="10-20"),
        *(make_result("ranged", value, "?") for value in ("9", "10", "21")),
        *(make_result(item, "1") for item in ("unseen", "", None)),
    ]

    imputed_df = impute_lab_flags(
        spark, write_hospital_tables(tmp_path, t_result_lab=results)
    )

    assert to_multiset(
        imputed_df.select("b_item_id", "result_lab_value", "suggested_flag")
    ) == to_multiset(
        [
            ("test", "1", "LL"),
            ("test", "3.5", "L"),
            ("test", "10", "H"),
            ("test", "99", "HH"),
            ("unseen", "1", ""),
        ]
        + [("test", "6", "")] * 2
        + [("test", "5.1", "")] * 3
        + [("ranged", "9", "L"), ("ranged", "10", ""), ("ranged", "21", "H")]
    )


def test_thresholds_distinguish_values_that_differ_in_last_digit(
    spark, tmp_path, many_partitions
):
    results = [
        {
            "b_item_id": item,
            "result_lab_value": f"{item}{step:02}",
            "result_lab_normal_flag": FLAG_LEVELS[step // 8],
            "record_date_time": recorded_at,
        }
        for item in ("1000.0", "999999999.0000000")
        for step in range(40)
        for recorded_at in (EARLY, CUT_OFF)
    ]

    imputed_df = impute_lab_flags(
        spark, write_hospital_tables(tmp_path, t_result_lab=results)
    )

    assert imputed_df.where("suggested_flag = result_lab_normal_flag").count() == 80
