"""Tests for the CLI, including an end-to-end file lifecycle on the local filesystem."""

import shutil

import pytest

from studyloom.cli import JOBS, main
from tests.support import bag, write_tables


def run(study, job, *options):
    output_args = (
        [] if study.output_dir == study.data_dir else ["--output-dir", study.output_dir]
    )
    main([job, study.data_dir, *output_args, *options])


def test_recording_is_registered_archived_verified_and_marked_for_deletion(
    blank, tmp_path
):
    session = "1_2024-01-05"
    nas = tmp_path / "nas"
    archive = tmp_path / "archive"
    (nas / session).mkdir(parents=True)
    archive.mkdir()
    file_names = [f"{session}_cam.avi", f"{session}_eye.hdf5", f"{session}_mic.hdf5"]
    for name in file_names:
        (nas / session / name).write_text(name)
    paths = [f"{session}/{name}" for name in file_names]
    sensor_row = {
        "log_sensor_file_id": "s",
        "log_task_id": "t",
        "sensor_file_path": paths,
    }
    write_tables(
        blank.data_dir,
        log_sensor_file=[sensor_row],
        log_task=[{"log_task_id": "t", "task_id": "walk"}],
    )

    volume_args = ["--primary", str(nas), "--archives", str(archive)]
    run(blank, "scan_disks", *volume_args)
    run(
        blank,
        "list_transfers",
        "--now",
        "2024-01-06",
        "--reserve-bytes",
        "0",
        *volume_args,
    )
    run(
        blank,
        "nightly_file_cycle",
        "--now",
        "2024-01-06",
        "--fill-level",
        "0.9",
        *volume_args,
    )
    assert (
        blank.read("files_to_copy").count() == 3
        and blank.read("files_to_delete").isEmpty()
    )

    shutil.copytree(nas / session, archive / session)
    (archive / session / file_names[2]).write_text("damaged on purpose")
    run(blank, "scan_disks", *volume_args)
    run(blank, "close_finished_transfers", "--now", "2024-01-07")
    run(blank, "list_transfers", "--now", "2024-06-01", *volume_args)
    run(
        blank,
        "nightly_file_cycle",
        "--now",
        "2024-06-01",
        "--fill-level",
        "0.9",
        *volume_args,
    )
    to_delete_df = blank.read("files_to_delete").select("dirname", "file_name")
    assert bag(to_delete_df) == bag(
        [(str(nas / session), name) for name in file_names[:2]]
    )
    assert bag(blank.read("files_to_copy").select("fname")) == bag(
        [(f"{session}/{file_names[2]}",)]
    )


@pytest.mark.parametrize(
    ("words", "written"),
    [
        ("dictionary_refresh --projects satellite", "rc_data_dictionary"),
        ("satellite_study_refresh --reports falls", "rc_falls"),
        ("subject_load --target second --projects satellite", "second"),
        ("clinical_wide --target wide --assessments prom", "wide"),
        ("register_new_files --now 2025-01-15 --ledger-name other", "other"),
        ("copy_sessions --now 2025-01-15", "files_to_copy"),
        (
            "delete_copied_files --now 2025-01-15 --fill-level 0.5 --threshold 0.4 --dry-run",
            "deletion_candidates",
        ),
        ("repair_ledger_paths", "log_file"),
        (
            "repair_sensor_paths --since 2024-07-01 --until 2024-07-03",
            "log_sensor_file",
        ),
        ("backfill_sessions", "log_session"),
        ("update_task_subjects", "log_task"),
        ("attach_task_files", "log_task"),
        ("ledger_backup_copy --target backup", "backup"),
        ("export_as_text --table log_session", "log_session_text"),
        ("delete_rows --table log_file --condition is_deleted", "log_file"),
        ("export_view --view visit_dates_clean", "visit_dates_clean"),
        ("storage_growth --save-as growth", "growth"),
    ],
)
def test_command_writes_output_table(trial, words, written):
    run(trial, *words.split())
    assert len(trial.versions(written)) == 1


def test_model_is_saved_to_model_dir(trial, tmp_path):
    run(trial, "learn_severity_from_survey", "--model-dir", str(tmp_path / "severity"))
    assert (tmp_path / "severity" / "model").is_dir()


def test_sql_report_can_query_views(trial, capsys):
    query = "SELECT count(*) > 0 FROM scale_bars JOIN subjects USING (subject_id)"
    run(trial, "named_sql_report", "--query", query, "--names", "rated")
    assert "|true |" in capsys.readouterr().out


def test_fill_level_is_measured_when_not_provided(trial, tmp_path):
    with pytest.raises(SystemExit, match="absent"):
        run(trial, "delete_copied_files", "--primary", str(tmp_path / "absent"))
    run(trial, "delete_copied_files", "--primary", str(tmp_path), "--threshold", "1")
    assert not trial.paths("files_to_delete")
    run(trial, "delete_copied_files", "--primary", str(tmp_path), "--threshold", "0")
    assert trial.paths("files_to_delete")


def test_loads_cohorts_from_config_file(trial, tmp_path, capsys):
    (tmp_path / "cohorts.json").write_text(
        '[{"name": "controls", "short_names": ["CTL1"]}]'
    )
    run(
        trial,
        "cohort_pair",
        "--config-path",
        str(tmp_path / "cohorts.json"),
        "--save-as",
        "members",
    )
    assert bag(trial.read("members").select("cohort", "disease").distinct()) == bag(
        [("controls", "Control")]
    )
    main(["list_tables", trial.output_dir])
    assert capsys.readouterr().out.split() == ["members"]
    main(["drop_table", trial.output_dir, "--table", "members"])
    assert not trial.paths("members")


def test_missing_table_exits_with_error_message(blank):
    with pytest.raises(SystemExit, match="there is no table log_file"):
        run(blank, "repair_ledger_paths")


@pytest.mark.parametrize("name", JOBS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0 and name in capsys.readouterr().out
