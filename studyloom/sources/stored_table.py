"""Transactional table writes with database-style constraints, on plain Parquet.

* **Optimistic concurrency control.** A write commits only if the table has not changed since it was read. Otherwise it
  raises `ConcurrentModificationError`, has no effect, and can be retried. There are no locks, so a crashed job never
  blocks other writers.
* **Primary and unique keys.** Keys are recorded in column metadata, so they are stored and copied with the rows.
* **Sequence values are never reused.** Each sequence's high-water mark is also recorded in column metadata, so it is
  committed atomically with the rows that use it and persists after they are deleted.
* **Foreign keys are enforced on both parent and child.** They are stored in the small `table_references` table, so they
  can be declared without rewriting data and looked up from either side. Existing violations are left as they are, but
  no write may introduce a new one.

Error and log messages never include table values, since keys may be personal data.
"""

import copy
import itertools
import logging
import random
import re
import time
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import or_
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyloom.operators.row_changes import quoted, update_rows
from studyloom.operators.skew_safe import add_row_numbers
from studyloom.sources.folders import (
    Folders,
    list_committed_versions,
    mark_finished,
    next_version_path,
    staged,
    table_paths,
)

log = logging.getLogger(__name__)

REFERENCES_TABLE = "table_references"
REFERENCE_COLUMNS = "child string, column_name string, parent string"

ATTEMPTS = 8

Outcome = TypeVar("Outcome")


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified a table after this one read it. Nothing was committed, so it is safe to retry."""


class ConstraintViolationError(ValueError):
    """Raised when a write violates a key, foreign key or ID format constraint. The entire write is rejected."""


def find_key_violations(df: DataFrame, key: Sequence[str], primary: bool) -> DataFrame:
    """Return duplicate or null keys with their `problem` and `row_count`. Nulls violate only a primary key."""
    has_null = reduce(or_, (F.isnull(quoted(name)) for name in key))
    return (
        (df if primary else df.where(~has_null))
        .groupBy(*map(quoted, key))
        .agg(
            F.when(has_null, "null").otherwise("duplicate").alias("problem"),
            F.count("*").alias("row_count"),
        )
        .where((F.col("problem") == "null") | (F.col("row_count") > 1))
    )


def _values(df: DataFrame, column: str) -> DataFrame:
    """Select the column as `value`, dropping nulls since they do not reference any row."""
    return df.select(F.col(quoted(column)).alias("value")).dropna()


def _raise_on_violations(violations_df: DataFrame, constraint: str) -> None:
    if not violations_df.isEmpty():
        raise ConstraintViolationError(f"the change would break {constraint}")


class StoredTable:
    """A point-in-time snapshot of a table's `rows`, against which one write can be committed.

    The table is looked up in `folder` and then in the fallback folders `below`; new versions are written to `folder`.
    If `schema` is omitted, the schema of the latest version is used. `rules` holds each column's metadata (`keys`,
    `default` and `serial` prefix), and any changes to it are committed with the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        *below: Folders,
        schema: str | StructType | None = None,
        missing_ok: bool = False,
    ):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.below = below
        self._options = {"schema": schema, "missing_ok": missing_ok}
        self._consulted: dict[str, StoredTable] = {}

        # List the versions before reading the rows, so a commit in between is detected as a conflict.
        self._versions = list_committed_versions(spark, name, folder)
        self.paths = table_paths(spark, name, folder, *below, missing_ok=missing_ok)
        should_read_schema = self.paths and (
            schema is None or not self.paths[0].endswith(".parquet")
        )
        latest_schema = (
            spark.read.parquet(self.paths[0]).schema
            if should_read_schema
            else StructType()
        )
        self.rows = spark.read.schema(
            latest_schema if schema is None else schema
        ).parquet(*self.paths)
        self.rules = defaultdict(
            dict, {field.name: copy.deepcopy(field.metadata) for field in latest_schema}
        )

    def reopened(self) -> "StoredTable":
        """Return a fresh snapshot of the table."""
        return StoredTable(
            self.spark, self.name, self.folder, *self.below, **self._options
        )

    def until_committed(
        self, transaction: Callable[["StoredTable"], Outcome], attempts: int = ATTEMPTS
    ) -> Outcome:
        """Run `transaction` up to `attempts` times, retrying on a fresh snapshot after each write conflict."""
        snapshot = self
        for attempt in itertools.count(1):
            try:
                return transaction(snapshot)
            except ConcurrentModificationError as conflict:
                if attempt >= attempts:
                    raise
                log.info("%s; trying again", conflict)
                time.sleep(random.uniform(0, 0.1 * attempt))
                snapshot = self.reopened()

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows without rewriting the table, and return them as stored."""
        self._check_keys(
            df, lambda key: df.unionByName(self.rows.join(df, key, "left_semi"))
        )
        if self.references:
            self._check_references(self.rows.unionByName(df))
        return self._commit(self._with_rules(df), "added", label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `df`, and return the rows as stored."""
        self._check_keys(df, lambda key: df)
        self._check_references(df)
        for column in self.referenced_columns:
            self._check_children(
                column,
                self.rows.join(df.select(quoted(column)), column, "left_anti"),
                df,
            )
        return self._commit(self._with_rules(df), "whole", label)

    def update(
        self, updates_df: DataFrame, key: str, match: str | None = None
    ) -> DataFrame:
        """Update the columns present in `updates_df`, joining the table's `key` to its `match` column (default: `key`).

        The key of a referenced row cannot change, even if another row takes over the old value.
        """
        updates_df = staged(updates_df)
        match = match or key
        if (
            not updates_df.groupBy(quoted(match))
            .count()
            .where(F.col("count") > 1)
            .isEmpty()
        ):
            raise ValueError("the changes name a row twice")
        updated_df = update_rows(self.rows, updates_df, key, match).drop("updated")
        for column in self.referenced_columns:
            if column != match and column in updates_df.columns:
                new_keys_df = updates_df.select(quoted(match), quoted(column)).toDF(
                    key, "_new"
                )
                rekeyed_df = self.rows.join(new_keys_df, key).where(
                    ~F.col("_new").eqNullSafe(F.col(quoted(column)))
                )
                self._check_children(column, rekeyed_df, updated_df)
        return self.replace(updated_df)

    def delete(self, condition_or_keys: Column | DataFrame) -> DataFrame:
        """Delete the rows that match a condition or a DataFrame of keys, and return the remaining rows."""
        if isinstance(condition_or_keys, DataFrame):
            deleted_df, remaining_df = (
                self.rows.join(condition_or_keys, condition_or_keys.columns, how)
                for how in ("left_semi", "left_anti")
            )
        else:
            deleted_df = self.rows.where(condition_or_keys)
            remaining_df = self.rows.where(~condition_or_keys.eqNullSafe(True))
        for column in self.referenced_columns:
            self._check_children(column, deleted_df, remaining_df)
        return self._commit(self._with_rules(remaining_df), "whole", None)

    def with_serial_keys(self, batch_df: DataFrame, order: str) -> DataFrame:
        """Add each serial column missing from the batch, assigning the next sequence values ordered by `order`."""
        for name, prefix in self._serial_prefixes().items():
            if name not in batch_df.columns:
                batch_df = add_row_numbers(
                    batch_df, [quoted(order)], name, self._reached(name) + 1
                )
                batch_df = batch_df.withColumn(
                    name, F.concat(F.lit(prefix), F.col(quoted(name)).cast("string"))
                )
        return batch_df

    def unique_keys(self) -> dict[str, list[str]]:
        """Return a mapping from each key's name to its columns."""
        keys = defaultdict(list)
        for name, column_rules in self.rules.items():
            for key_name in column_rules.get("keys", ()):
                keys[key_name].append(name)
        return dict(keys)

    @cached_property
    def references(self) -> list[Row]:
        """The declared foreign keys in which this table is the child or the parent."""
        references_table = self._consult(
            REFERENCES_TABLE, schema=REFERENCE_COLUMNS, missing_ok=True
        )
        references_df = references_table.rows.where(
            (F.col("child") == self.name) | (F.col("parent") == self.name)
        )
        return references_df.collect() if references_table.paths else []

    @property
    def referenced_columns(self) -> list[str]:
        """The columns of this table that are referenced by a foreign key."""
        return sorted(
            {
                reference.column_name
                for reference in self.references
                if reference.parent == self.name
            }
        )

    def referring_rows(
        self, column: str, parents: DataFrame, self_ref_df: DataFrame | None = None
    ) -> DataFrame:
        """Count the `child_rows` that reference `parents` through `column`, per `child_table` and `value`.

        Children are aggregated before the join, so a parent may have any number of them. For a self-referencing foreign
        key, `self_ref_df` is used in place of this table's rows.
        """
        count_dfs = []
        for child, column_name, parent in self.references:
            if (column_name, parent) == (column, self.name):
                child_keys_df = _values(self._rows_of(child, self_ref_df), column)
                count_dfs.append(
                    child_keys_df.groupBy(
                        F.lit(child).alias("child_table"), "value"
                    ).count()
                )
        child_counts_df = reduce(DataFrame.unionByName, count_dfs).withColumnRenamed(
            "count", "child_rows"
        )
        return child_counts_df.join(_values(parents, column), "value", "left_semi")

    def _consult(self, name: str, **options) -> "StoredTable":
        """Open another table that the write depends on, and track it so that changes to it also fail the commit."""
        if name not in self._consulted:
            self._consulted[name] = StoredTable(
                self.spark, name, self.folder, *self.below, **options
            )
        return self._consulted[name]

    def _rows_of(self, name: str, self_ref_df: DataFrame | None) -> DataFrame:
        if name == self.name:
            return self.rows if self_ref_df is None else self_ref_df
        return self._consult(name).rows

    def _serial_prefixes(self) -> dict[str, str]:
        return {
            name: column_rules["serial"]
            for name, column_rules in self.rules.items()
            if "serial" in column_rules
        }

    def _highest_number(self, df: DataFrame, name: str) -> int:
        digits = F.substr(
            F.col(quoted(name)).cast("string"),
            F.lit(len(self.rules[name]["serial"]) + 1),
        )
        return df.agg(F.max(digits.try_cast("bigint"))).first()[0] or 0

    def _reached(self, name: str) -> int:
        """Return a serial column's high-water mark. A new sequence is initialized from the stored rows."""
        if "reached" in self.rules[name]:
            return self.rules[name]["reached"]
        return self._highest_number(self.rows, name) if name in self.rows.columns else 0

    def _with_rules(self, df: DataFrame) -> DataFrame:
        """Attach the table's rules as column metadata, advancing each sequence's high-water mark to cover `df`."""
        rules = copy.deepcopy(self.rules)
        for name in self._serial_prefixes():
            rules[name]["reached"] = max(
                self._reached(name), self._highest_number(df, name)
            )
        if not any(rules.values()):
            return df
        return df.select(
            *(
                F.col(quoted(name)).alias(name, metadata=rules[name])
                for name in df.columns
            )
        )

    def _check_keys(
        self, df: DataFrame, get_rows_to_check: Callable[[list[str]], DataFrame]
    ) -> None:
        """Raise if any key is violated within `get_rows_to_check(key)`, or if `df` has a malformed serial ID."""
        for key_name, key in self.unique_keys().items():
            _raise_on_violations(
                find_key_violations(
                    get_rows_to_check(key), key, primary=key_name == "primary"
                ),
                f"the {key_name} key",
            )
        for name, prefix in self._serial_prefixes().items():
            is_well_formed = (
                F.col(quoted(name))
                .cast("string")
                .rlike(rf"\A{re.escape(prefix)}[0-9]+\z")
            )
            _raise_on_violations(df.where(~is_well_formed), f"the format of {name}")

    def _check_references(self, proposed_df: DataFrame) -> None:
        """Raise if the proposed table contents add an orphaned row or a duplicate value in a referenced column."""

        def get_added_values(column: str) -> DataFrame:
            """Return the values whose row count would increase, with the new count as `holders`."""
            return (
                _values(proposed_df, column)
                .withColumn("sign", F.lit(1))
                .unionByName(_values(self.rows, column).withColumn("sign", F.lit(-1)))
                .groupBy("value")
                .agg(
                    F.count_if(F.col("sign") > 0).alias("holders"),
                    F.sum("sign").alias("growth"),
                )
                .where(F.col("growth") > 0)
            )

        for child, column, parent in self.references:
            if child == self.name:
                parent_keys_df = _values(self._rows_of(parent, proposed_df), column)
                _raise_on_violations(
                    get_added_values(column).join(parent_keys_df, "value", "left_anti"),
                    f"the reference of {column}",
                )
        for column in self.referenced_columns:
            _raise_on_violations(
                get_added_values(column).where(F.col("holders") > 1),
                f"the key {column}",
            )

    def _check_children(
        self, column: str, removed_df: DataFrame, proposed_df: DataFrame
    ) -> None:
        """Raise if any of the deleted or re-keyed rows in `removed_df` is still referenced by a child row."""
        child_tables_df = (
            self.referring_rows(column, removed_df, proposed_df)
            .select("child_table")
            .distinct()
        )
        if child_tables := sorted(row.child_table for row in child_tables_df.collect()):
            raise ConstraintViolationError(
                f"the change would leave rows of {', '.join(child_tables)} without their parent in {self.name}"
            )

    def _check_unchanged(self, own_version: str | None = None) -> None:
        for table in (self, *self._consulted.values()):
            committed_versions = list_committed_versions(
                self.spark, table.name, self.folder
            )
            if [
                version for version in committed_versions if version != own_version
            ] != table._versions:
                raise ConcurrentModificationError(
                    f"table {table.name} was changed by another job after this one had read it"
                )

    def _commit(self, df: DataFrame, kind: str, label: str | None) -> DataFrame:
        """Write a new version, and commit it only if none of the tables that were read has changed.

        The final conflict check runs after the `_SUCCESS` marker is created. If two jobs commit simultaneously, at
        least one therefore detects the other and rolls back its marker.
        """
        self._check_unchanged()
        path = next_version_path(self.spark, self.name, self.folder, kind, label)
        try:
            df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            ).parquet(path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_ALREADY_EXISTS":
                raise ConcurrentModificationError(
                    f"another job is writing the same version of table {self.name}"
                ) from error
            raise
        self._check_unchanged()
        mark_finished(
            self.spark, path, confirm=lambda: self._check_unchanged(own_version=path)
        )
        return self.spark.read.schema(df.schema).parquet(path)
