"""Tests for the CLI and migration config files. All credentials are dummy values."""

from datetime import date

import pytest

from rowferry import Charset, SetupError
from rowferry.cli import main
from rowferry.config import MigrationFile
from rowferry.hospital.recipes import RECIPES
from tests.support import to_multiset

STORES_CONFIG = """
journal = "{folder}/journal"
source.folder = "{folder}/source"
target.folder = "{folder}/target"
"""
NOTE_TABLE_CONFIG = """
[tables.note]
key = ["id"]
date_column = "day"
lengths.text = 4
checks.id = "id > 0"
"""


@pytest.fixture
def file_with(tmp_path):
    def write_config(template: str) -> str:
        (tmp_path / "migration.toml").write_text(template.format(folder=tmp_path))
        return str(tmp_path / "migration.toml")

    return write_config


@pytest.fixture
def notes(migration_of):
    schema = "id int, day date, text string"
    day = date(2024, 6, 1)
    source_rows = [
        (1, day, "old"),
        (2, day, "lengthy"),
        (-3, day, "bad"),
        (4, date(2025, 1, 1), "late"),
    ]
    return migration_of(
        {"note": (schema, source_rows)}, {"note": (schema, source_rows[:1])}
    )


def test_compare_load_diagnose_and_history(notes, file_with, capsys):
    config_path = file_with(STORES_CONFIG + NOTE_TABLE_CONFIG)
    date_args = ["--dates", "2024-01-01", "2024-12-31"]

    def run_cli(*argv: str) -> str:
        assert main(argv) == 0
        return capsys.readouterr().out

    assert "id=-3; id=2" in run_cli("compare", config_path, *date_args)
    assert "partial" in run_cli("load", config_path, *date_args)
    assert to_multiset(notes.target.read("note").select("id", "text")) == to_multiset(
        [(1, "old"), (2, "leng")]
    )
    assert "check" in run_cli("diagnose", config_path, *date_args)
    assert "1 values of text are cut" in run_cli("history", config_path)


def test_failed_table_returns_nonzero_exit_code(notes, file_with, capsys):
    assert (
        main(
            [
                "load",
                file_with(STORES_CONFIG + NOTE_TABLE_CONFIG),
                "--tables",
                "absent",
                "note",
                "--dry-run",
            ]
        )
        == 1
    )
    assert "the source has no table absent" in capsys.readouterr().out


def test_job_runs_by_name_and_saves_output(spark, tiny_data, tmp_path, capsys):
    date_args = ["--dates", "2024-06-01", "2024-06-30"]

    assert main(["jobs"]) == 0
    assert "visits_in_period" in capsys.readouterr().out
    assert (
        main(
            [
                "job",
                "visits_in_period",
                tiny_data,
                *date_args,
                "--save",
                str(tmp_path / "june"),
            ]
        )
        == 0
    )
    assert set(
        to_multiset(
            spark.read.parquet(str(tmp_path / "june")).selectExpr(
                "month(visit_begin_visit_time)"
            )
        )
    ) == {6}


@pytest.mark.parametrize(
    ("argv", "complaint"),
    [
        (["job", "nothing", "data"], "there is no job nothing"),
        (
            ["job", "column_profile", "data", "--numbers", "1", "9"],
            "column_profile takes no numbers",
        ),
        (["load", "/nowhere.toml"], "cannot read /nowhere.toml"),
    ],
)
def test_invalid_arguments_print_error_message(capsys, argv, complaint):
    assert main(argv) == 2
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            STORES_CONFIG + "[tables.note]\nrequried = ['id']",
            "unknown settings in tables.note: requried",
        ),
        (
            STORES_CONFIG + "[tables.note]\nkey = 'id'",
            "tables.note: key must be a list",
        ),
        (
            STORES_CONFIG + "charset = 'latin'\n[tables.note]",
            "the charset must be one of",
        ),
        (STORES_CONFIG, "no tables are listed"),
        (NOTE_TABLE_CONFIG, "does not set journal, source, target"),
    ],
)
def test_invalid_config_raises_setup_error(file_with, tmp_path, text, complaint):
    file_with(text)
    with pytest.raises(SetupError, match=complaint):
        MigrationFile(tmp_path / "migration.toml").plans()


def test_hospital_config_includes_recipes_and_additional_tables(file_with, tmp_path):
    file_with(
        STORES_CONFIG
        + "hospital = true\ncharset = 'windows-874'\n[tables.oapp]\nrequired = ['nextdate']\n"
        + NOTE_TABLE_CONFIG
    )

    target_specs = {
        plan.target.name: plan.target
        for plan in MigrationFile(tmp_path / "migration.toml").plans()
    }

    assert list(target_specs) == [*RECIPES, "note"]
    assert (target_specs["oapp"].key, target_specs["oapp"].required) == (
        ["hos_guid"],
        ["nextdate"],
    )
    assert {spec.charset for spec in target_specs.values()} == {Charset.WINDOWS_874}


def test_password_is_read_from_environment_variable(
    spark, file_with, tmp_path, monkeypatch
):
    jdbc_config = "source = {{ url = 'jdbc:postgresql://host/old', user = 'me', password_variable = 'OLD_PASSWORD' }}"
    file_with(STORES_CONFIG.replace('source.folder = "{folder}/source"', jdbc_config))
    config = MigrationFile(tmp_path / "migration.toml")

    with pytest.raises(SetupError, match="OLD_PASSWORD is not set"):
        config.open(spark)
    monkeypatch.setenv("OLD_PASSWORD", "made-up")
    assert config.open(spark).source.properties["password"] == "made-up"
