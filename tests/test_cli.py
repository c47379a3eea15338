import json
from pathlib import Path

import pytest

from eventmart import Settings
from eventmart.catalog import JOBS, REPORTS, STREAMS
from eventmart.cli import main
from eventmart.rules import FULFILMENT_STAGES
from eventmart.settings import SettingsError
from tests.support import list_subfolders

ROOT = Path(__file__).parents[1]


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    def run_cli(command: str, **overrides) -> int:
        base_settings = {
            "data_dir": str(awkward_dir),
            "output_dir": str(tmp_path),
            "as_of": "2024-01-31",
        }
        (tmp_path / "settings.json").write_text(json.dumps(base_settings | overrides))
        return main([*command.split(), "--settings", str(tmp_path / "settings.json")])

    return run_cli


def test_accepts_run_times_as_options(tmp_path, run):
    assert run("job long_shift_report --as-of 2024-01-30T12:00+03:00") == 0
    run_range_args = "--first-run 2024-01-30T22 --last-run 2024-01-30T23"
    assert run(f"job long_shift_hourly_history {run_range_args}") == 0
    partitions = [
        name.split(".")[1].removeprefix("part-")
        for name in list_subfolders(tmp_path / "long_shifts")
    ]
    assert partitions == ["20240130T090000Z", "20240130T220000Z", "20240130T230000Z"]


def test_report_is_either_printed_or_written(tmp_path, run, capsys):
    assert run("report operation_volume_forecast --holdout-days 0 --show 2") == 0
    assert "predicted_opers" in capsys.readouterr().out
    assert run("report active_positions") == 0
    assert list_subfolders(tmp_path) == ["active_positions"]


def test_stream_processes_available_files_in_configured_folder(
    awkward_dir, run, capsys
):
    landing_source = {
        "path": str(awkward_dir),
        "options": {"pathGlobFilter": "turnstile.*"},
    }
    assert (
        run("stream office_presence --show 5", streams={"turnstile": landing_source})
        == 0
    )
    assert "2024-01-" in capsys.readouterr().out


def test_superseded_folders_are_listed_but_not_deleted(tmp_path, run, capsys):
    assert run("report active_positions") == run("report active_positions") == 0
    assert main(["obsolete", str(tmp_path / "active_positions")]) == 0
    old_version, _ = list_subfolders(tmp_path / "active_positions")
    assert capsys.readouterr().out.split() == [
        str(tmp_path / "active_positions" / old_version)
    ]


def test_failure_is_logged_and_sets_exit_code(awkward_dir, tmp_path, run, caplog):
    invalid_sources = {"operations": {"path": str(awkward_dir / "turnstile.parquet")}}
    assert run("job order_stage_report", sources=invalid_sources) == 1
    assert "operations lacks required columns: item_id, prodtype_id" in caplog.text
    assert run("job order_stage_report", output_dir=None) == 1
    assert (
        run("job order_stage_report", output_dir=None, targets={"other": str(tmp_path)})
        == 1
    )
    assert list_subfolders(tmp_path) == []


@pytest.mark.parametrize(
    "document",
    [
        {"outputdir": "x"},
        {"as_of": "yesterday"},
        {"shift_rules": {"long_from_h": 30}},
        {"order_rules": {"stages": [{"stage": 1, "evidence": "mood", "codes": [1]}]}},
    ],
)
def test_rejects_invalid_settings(tmp_path, document):
    (tmp_path / "settings.json").write_text(json.dumps(document))
    with pytest.raises(SettingsError):
        Settings.load(tmp_path / "settings.json")


def test_example_settings_match_default_rules():
    example = Settings.load(ROOT / "examples" / "settings.json")
    assert example.order_rules.stages == FULFILMENT_STAGES
    assert example.shift_rules == Settings().shift_rules


def test_readme_lists_all_jobs_reports_and_streams():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in (*JOBS, *REPORTS, *STREAMS) if f"`{name}`" not in readme
    ] == []
