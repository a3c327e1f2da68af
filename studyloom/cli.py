"""Command-line interface: `python -m studyloom JOB DATA_DIR [options]`.

Each job is exposed as a subcommand of the same name, with the job's parameters as its options.
"""

import argparse
import inspect
import logging
import shutil
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.plans import (
    archive,
    dictionary,
    integrity,
    ledger,
    logs,
    models,
    refresh,
    research,
    subjects,
    surveys,
    tables,
    views,
)
from studyloom.sources import csv_files, disk_scan, folders
from studyloom.streaming import feeds, live_tables

# Jobs that only require a study data directory.
STANDARD_JOBS = [
    dictionary.dictionary_refresh,
    dictionary.form_schemas,
    dictionary.choice_labels,
    dictionary.annotation_errors,
    dictionary.dictionary_changes,
    surveys.survey_refresh,
    surveys.satellite_study_refresh,
    surveys.wearables_refresh,
    surveys.unknown_report_columns,
    surveys.report_column_coverage,
    surveys.invalid_answers,
    surveys.infer_report_schema,
    surveys.answer_frequencies,
    surveys.answer_change_history,
    surveys.frequent_faller_contacts,
    subjects.subject_load,
    subjects.subject_export_diff,
    subjects.insert_strict,
    subjects.insert_skip_conflicts,
    subjects.upsert_by_key,
    subjects.upsert_by_identity,
    subjects.upsert_conditional,
    subjects.subject_id_lineage,
    subjects.duplicate_subject_groups,
    *views.VIEWS.values(),
    views.views_rebuild,
    views.visit_span_all_subjects,
    views.demographic_lookups,
    views.nearest_assessments,
    views.session_visit_reconciliation,
    views.export_sorted_views,
    refresh.refresh_to_views,
    refresh.refresh_to_wide_table,
    refresh.feature_answers,
    research.clinical_wide,
    research.missing_forms_report,
    research.cohort_pair,
    research.cohort_by_short_name,
    research.cohort_progression,
    research.cohort_recordings,
    research.approx_score_norms,
    research.scale_total_audit,
    research.rater_agreement,
    models.learn_diagnosis_group,
    models.learn_severity_from_survey,
    models.learn_motor_profiles,
    ledger.register_new_files,
    ledger.absent_sensor_files,
    ledger.resolve_listed_files,
    ledger.copy_sessions,
    ledger.close_finished_transfers,
    ledger.delete_copied_files,
    ledger.nightly_file_cycle,
    ledger.repair_ledger_paths,
    archive.copy_verification,
    archive.session_backup_status,
    archive.ledger_disk_audit,
    archive.approx_copy_delay,
    archive.storage_growth,
    archive.assign_archive_volumes,
    archive.pending_transfers,
    logs.backfill_sessions,
    logs.update_task_subjects,
    logs.attach_task_files,
    logs.repair_sensor_paths,
    logs.device_recordings,
    logs.approx_subjects_per_device,
    tables.table_scan_where,
    tables.named_sql_report,
    tables.purge_ledger_rows,
    tables.ledger_backup_copy,
    tables.export_as_text,
    tables.assign_serial_keys,
    tables.key_violations,
    tables.foreign_key_orphans,
    tables.id_format_violations,
    integrity.protect_referenced_rows,
    integrity.research_snapshot,
    live_tables.stream_survey_upsert,
    live_tables.stream_form_completion,
    live_tables.stream_file_registration,
    live_tables.stream_copy_backlog,
    live_tables.stream_recording_runs,
    live_tables.stream_study_forms,
    live_tables.stream_file_ledger,
]
OTHER_JOBS = [
    csv_files.import_report,
    csv_files.load_report,
    csv_files.load_csv,
    disk_scan.scan_disks,
    disk_scan.partition_scan,
    disk_scan.take_inventory,
    disk_scan.rescan_files,
    archive.list_transfers,
    views.export_view,
    refresh.assemble_study_forms,
    folders.list_tables,
    tables.scan_table,
    tables.compare_tables,
    tables.declare_references,
    tables.delete_rows,
    tables.compact_table,
    tables.drop_table,
]
JOBS = {job.__name__: job for job in STANDARD_JOBS + OTHER_JOBS}

# argparse settings for job parameters that map directly to an option of the same name.
COMMON_OPTIONS = {
    "model_dir": {
        "help": "a new folder for the model; without one, the model is not kept"
    },
    "now": {
        "type": datetime.fromisoformat,
        "help": "local time of the run; by default the present",
    },
    "since": {"type": datetime.fromisoformat},
    "until": {"type": datetime.fromisoformat},
    "fill_level": {
        "type": float,
        "help": "how full primary storage is, from 0 to 1; by default as measured",
    },
    **dict.fromkeys(["dry_run", "rehash", "cascade"], {"action": "store_true"}),
    "leave_out": {
        "nargs": "+",
        "metavar": "SUBJECT_ID",
        "help": "by default the test subjects",
    },
    "condition": {"help": "a condition in Spark SQL"},
    "view": {"choices": list(views.VIEWS)},
    "year": {"type": int},
    **dict.fromkeys(
        [
            "projects",
            "reports",
            "assessments",
            "short_names",
            "columns",
            "names",
            "key",
        ],
        {"nargs": "+"},
    ),
    **dict.fromkeys(
        [
            "table",
            "target",
            "ledger_name",
            "listing_name",
            "device",
            "subgroup",
            "query",
        ],
        {},
    ),
    **dict.fromkeys(
        ["report", "operation", "source", "root", "schema_path", "config_path"], {}
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(prog="studyloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument("data_dir", help="the study folder")
        subparser.add_argument(
            "--output-dir",
            help="write here, as for a trial, instead of into the study folder",
        )
        subparser.add_argument(
            "--save-as",
            metavar="TABLE",
            help="store the result instead of showing its first rows",
        )

        parameters = inspect.signature(job).parameters
        for option in filter(COMMON_OPTIONS.__contains__, parameters):
            required = (
                parameters[option].default is inspect.Parameter.empty
                and option != "now"
            )
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **COMMON_OPTIONS[option],
            )
        if job in (csv_files.import_report, csv_files.load_report):
            subparser.add_argument("--project", required=True)
        if "sources" in parameters:
            required = parameters["sources"].default is inspect.Parameter.empty
            subparser.add_argument(
                "--form",
                nargs=2,
                action="append",
                required=required,
                metavar=("FORM", "TABLE"),
            )
        if "targets" in parameters:
            subparser.add_argument("--target", help="load only this table")
            subparser.add_argument(
                "--projects",
                nargs="+",
                help="the projects that feed --target; by default all",
            )
        if "storage" in parameters:
            subparser.add_argument("--primary", default=ledger.STUDY_STORAGE.primary)
            subparser.add_argument(
                "--archives", nargs="*", default=ledger.STUDY_STORAGE.archives
            )
        if "open_volumes" in parameters:
            subparser.add_argument(
                "--reserve-bytes",
                type=int,
                help="a volume with no more than this free is full",
            )
            subparser.add_argument(
                "--spare-volumes",
                type=int,
                default=0,
                help="stop unless more than these have room",
            )
        if "retention" in parameters:
            subparser.add_argument(
                "--threshold", type=float, default=ledger.STUDY_RETENTION.fill_threshold
            )
            subparser.add_argument(
                "--registered-days",
                type=float,
                default=ledger.STUDY_RETENTION.registered_for.days,
            )
            subparser.add_argument(
                "--archived-days",
                type=float,
                default=ledger.STUDY_RETENTION.archived_for.days,
            )
        if "feed" in parameters:
            subparser.add_argument(
                "--drop-dir",
                help="the folder to follow; by default the stored table is replayed",
            )
            subparser.add_argument("--poll-seconds", type=float, default=60)
            subparser.add_argument(
                "--time-limit", type=float, help="stop after this many seconds"
            )
    return parser


def build_job_arguments(args: argparse.Namespace) -> dict:
    """Convert parsed options to job keyword arguments. Disk usage is measured when it is not specified."""
    job_args = {"now": datetime.now().replace(microsecond=0), **vars(args)}
    job_args["output_dir"] = job_args["folder"] = args.output_dir or args.data_dir
    if "primary" in args:
        job_args["storage"] = ledger.Storage(
            args.primary.rstrip("/"), tuple(path.rstrip("/") for path in args.archives)
        )
    if "threshold" in args:
        retention_periods = timedelta(days=args.registered_days), timedelta(
            days=args.archived_days
        )
        job_args["retention"] = ledger.Retention(args.threshold, *retention_periods)
        if "fill_level" not in args:
            usage = shutil.disk_usage(args.primary)
            job_args["fill_level"] = usage.used / usage.total
    if job_args.get("reserve_bytes") is not None:
        free_bytes = {
            volume: shutil.disk_usage(volume).free
            for volume in job_args["storage"].archives
        }
        job_args["open_volumes"] = archive.get_available_volumes(
            free_bytes, args.reserve_bytes, args.spare_volumes
        )
    if job_args.get("drop_dir"):
        job_args["feed"] = feeds.Feed(args.drop_dir, args.poll_seconds, args.time_limit)
        if "now" not in args:
            del job_args["now"]
    if job_args.get("form"):
        job_args["sources"] = dict(args.form)
    if job_args.get("target"):
        job_args["targets"] = {args.target: job_args.get("projects")}
    if "query" in args:
        job_args.setdefault("names", None)
    if "condition" in args:
        job_args["condition"] = F.expr(args.condition)
    return job_args


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Exit with an error message if the job rejects its input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("studyloom").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"studyloom {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )

    job = JOBS[args.job]
    try:
        job_args = build_job_arguments(args)
        if any(view in job_args.get("query", "") for view in views.VIEWS):
            views.views_rebuild(spark, args.data_dir)
        result = job(
            spark,
            **{
                name: job_args[name]
                for name in inspect.signature(job).parameters
                if name in job_args
            },
        )
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(f"{args.job}: {exc}") from exc

    if isinstance(result, DataFrame) and args.save_as:
        result.write.parquet(
            folders.next_version_path(spark, args.save_as, job_args["output_dir"])
        )
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result:
        print(*result, sep="\n")
