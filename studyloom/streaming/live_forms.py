"""Propagating response changes to the main study's typed tables, validation results and study forms.

These tables are co-partitioned by subject and event, so a batch rebuilds only the partitions with a changed response.
Whether a report can be loaded depends on all of its responses, so its column counts are updated incrementally from
each batch's changes. A full rebuild is needed only when the set of loadable reports or the data dictionary changes.
"""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.functions.answers import with_parsed_answers
from studyloom.plans.refresh import to_rating_scales, replace_form
from studyloom.plans.surveys import MAIN, TABLES_LOADED_AT_ONCE, ProjectForms
from studyloom.sources.folders import table_paths
from studyloom.sources.schemas import DATA_DICTIONARY, RESPONSE_KEY, STUDY_FORMS
from studyloom.streaming.partitions import (
    ChangeSet,
    KeyedTable,
    LiveTable,
    hash_partitioner,
)

log = logging.getLogger(__name__)


class LiveForms:
    """Maintains the tables derived from `main_responses` during one stream run; `sources` maps forms to tables."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        sources: Mapping[str, str],
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir
        self.sources = sources
        partitioner = hash_partitioner(
            "record_id", "redcap_event_name", at_least_rows=self.given_forms().count()
        )
        self.responses = KeyedTable(
            spark, output_dir, "main_responses", RESPONSE_KEY, partitioner
        )
        self.tables: dict[str, LiveTable] = {}
        self.dictionary_paths = None
        self.forms = None
        self.held = None
        self.loaded = None

    def given_forms(self) -> DataFrame:
        """Read the baseline study forms, as originally delivered or as last written by a batch job."""
        search_dirs = self.output_dir, self.data_dir
        paths = table_paths(
            self.spark, "study_forms", search_dirs, missing_ok=True, without_live=True
        )
        return self.spark.read.schema(STUDY_FORMS).parquet(*paths)

    def carry_on(self, changes: ChangeSet) -> None:
        """Propagate response changes to all derived tables."""
        dictionary_paths = table_paths(self.spark, "data_dictionary", self.data_dir)
        if dictionary_paths != self.dictionary_paths:
            dictionary_df = self.spark.read.schema(DATA_DICTIONARY).parquet(
                *dictionary_paths
            )
            self.dictionary_paths, self.forms = dictionary_paths, ProjectForms(
                dictionary_df, MAIN
            )
            changes = ChangeSet(None, changes.before.limit(0), self.responses.read())
        if changes.parts == set():
            return

        validation_results = self.recount_columns(changes)
        source_reports = [
            table.removeprefix(MAIN.table_prefix) for table in self.sources.values()
        ]
        rejection_reasons = self.forms.refusals(
            validation_results, never_skipped=source_reports
        )
        loadable_reports = set(validation_results["answered"]) - set(rejection_reasons)
        if changes.parts is not None and loadable_reports == self.loaded:
            changed_reports = {
                row.report
                for row in changes.after.select("report").distinct().collect()
            }
            self.retype(loadable_reports & changed_reports, changes.parts)
            return

        for report, reason in sorted(rejection_reasons.items()):
            log.warning(
                "report %s of project %s is not loaded: %s", report, MAIN.name, reason
            )
        self.loaded, self.tables, self.responses.derived = loadable_reports, {}, []
        self.retype(loadable_reports, None)

    def recount_columns(self, changes: ChangeSet) -> dict[str, list[str]]:
        """Apply a change set to the per-report column counts and return the updated validation results."""
        counts_df = self.forms.held_columns(with_parsed_answers(changes.after))
        response_count = F.col("responses")
        if changes.parts is not None:
            retractions_df = self.forms.held_columns(
                with_parsed_answers(changes.before)
            ).withColumn("responses", -response_count)
            counts_df = counts_df.unionByName(retractions_df).unionByName(self.held)
        totals_df = counts_df.groupBy(*counts_df.drop("responses").columns).agg(
            F.sum(response_count).alias("responses")
        )
        self.held = (
            totals_df.where(response_count > 0).select(*counts_df.columns).checkpoint()
        )
        return self.held.agg(*self.forms.findings()).first().asDict()

    def retype(self, reports: set[str], parts: set[int] | None) -> None:
        """Rebuild `parts` (all if None) of the validation tables, the reports' typed tables and downstream forms."""

        def write_table(name: str, df: DataFrame) -> DataFrame:
            keyed_df = df.select(
                F.struct("*").alias("row"),
                F.col("subject_id").alias("record_id"),
                "redcap_event_name",
            )
            self.table(name).write(
                keyed_df.select("row.*", self.responses.part.alias("part")), parts
            )
            return self.table(name).read(parts).drop("part")

        responses_df = (
            with_parsed_answers(self.responses.read(parts)).drop("payload").checkpoint()
        )
        type_errors_df = (
            self.forms.ill_typed(responses_df)
            .join(responses_df.select("row_id", "part"), "row_id")
            .checkpoint()
        )
        typed_dfs = {
            MAIN.table_prefix
            + report: self.forms.typed_table(responses_df, report, type_errors_df)
            for report in reports
        }
        counts_df = self.held.withColumn("part", F.lit(0))
        *written_dfs, _, _ = self.all_at_once(
            *(partial(write_table, name, df) for name, df in typed_dfs.items()),
            partial(self.table("main_quarantine").write, type_errors_df, parts),
            partial(self.table("main_report_columns").write, counts_df, parts and {0}),
        )
        typed_dfs = dict(zip(typed_dfs, written_dfs))

        existing_df = forms_df = (
            self.given_forms()
            if parts is None
            else self.table("study_forms").read(parts).drop("part")
        )
        for form, table in self.sources.items():
            if table in typed_dfs and form == "rating_scales":
                write_table(form, to_rating_scales(table, typed_dfs[table]))
            elif table in typed_dfs:
                forms_df = replace_form(forms_df, form, table, typed_dfs[table])
        if parts is None or forms_df is not existing_df:
            write_table("study_forms", forms_df)

    def table(self, name: str) -> LiveTable:
        """Get or create the derived table with the given name."""
        if name not in self.tables:
            self.tables[name] = self.responses.derive(name)
        return self.tables[name]

    def all_at_once(
        self, *write_fns: Callable[[], DataFrame | None]
    ) -> list[DataFrame | None]:
        """Run several small writes concurrently and return their results in order."""
        with ThreadPoolExecutor(TABLES_LOADED_AT_ONCE) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_fn))
                for write_fn in write_fns
            ]
        return [future.result() for future in futures]
