"""Insert, upsert and update operations on DataFrames, with database semantics.

A batch behaves as if its rows were applied sequentially, sorted by a unique integer `order` column.
As in SQL, a key containing a null never conflicts. Persisting the results is left to the calling job.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from studyloom.operators.skew_safe import (
    contract_to_stars,
    resolve_chains,
    add_row_numbers,
)
from studyloom.sources.folders import ensure_checkpoint_dir, create_scratch_dir, staged

UniqueKeys = Mapping[str, Sequence[str]]
RowFunction = Callable[[Column, Column], Column]

ROWS_PER_FOLD = 5_000
ROWS_PER_COMPONENT = 200_000


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def conform_batch(
    table: DataFrame, batch: DataFrame, order: str | None = None
) -> DataFrame:
    """Conform the batch to the table's schema, followed by the batch's `order` column.

    Columns not in the table raise ValueError. A missing column is filled with the `default` from its metadata, or null;
    explicit nulls are preserved. Maps and structs are serialized to JSON when the target column is a string.
    """
    batch_types = {field.name: field.dataType for field in batch.schema}
    unknown_cols = sorted(set(batch_types) - {*table.columns, order})
    if unknown_cols:
        raise ValueError(f"the table has no columns {unknown_cols}")

    columns = []
    for field in table.schema:
        if field.name not in batch_types:
            value = F.lit(field.metadata.get("default"))
        elif (
            isinstance(batch_types[field.name], MapType | StructType)
            and field.dataType == StringType()
        ):
            value = F.to_json(quoted(field.name))
        else:
            value = F.col(quoted(field.name))
        columns.append(
            value.cast(field.dataType).alias(field.name, metadata=field.metadata)
        )
    if order and order not in table.columns:
        columns.append(quoted(order))
    return batch.select(*columns)


def _unique_key_values(keys: UniqueKeys) -> Column:
    """Return an array of the row's values for each unique key, excluding values that contain a null."""
    entries = []
    for key_name, key in keys.items():
        value = F.array(*(F.col(quoted(name)).cast("string") for name in key))
        entries.append(F.struct(F.lit(key_name), value))
    key_values = F.array(*entries).cast(
        "array<struct<key_name string, key_value array<string>>>"
    )
    return F.filter(key_values, lambda entry: F.forall(entry["key_value"], F.isnotnull))


def find_insert_conflicts(
    table: DataFrame, batch: DataFrame, keys: UniqueKeys, order: str
) -> DataFrame:
    """Return the unique key violations of a plain insert, one row per batch row and violated `key_name`.

    `conflict_with` is 'stored' if the value exists in the table, otherwise 'batch' if an earlier batch row has it.
    """
    join_keys = ["key_name", "key_value"]
    position = F.col("_place")
    batch_keys = batch.withColumn("_place", F.col(quoted(order))).select(
        "*", F.inline(_unique_key_values(keys))
    )
    first_occurrences = (
        batch_keys.select(*join_keys, position)
        .unionByName(
            table.select(F.inline(_unique_key_values(keys))), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(
            F.bool_or(position.isNull()).alias("_is_stored"),
            F.min(position).alias("_earliest"),
        )
    )
    # The rebalance hint gives the aggregated side its own shuffle, which Spark needs to split a skewed join key.
    return (
        batch_keys.join(first_occurrences.hint("rebalance"), join_keys)
        .where(F.col("_is_stored") | (F.col("_earliest") < position))
        .withColumn(
            "conflict_with", F.when(F.col("_is_stored"), "stored").otherwise("batch")
        )
        .select(*map(quoted, batch.columns), "key_name", "conflict_with")
    )


def skip_conflicting_rows(
    table: DataFrame,
    batch: DataFrame,
    keys: UniqueKeys,
    order: str,
    max_component_rows: int = ROWS_PER_COMPONENT,
) -> DataFrame:
    """Return the batch rows that a sequential INSERT ... ON CONFLICT DO NOTHING would insert.

    A skipped row does not block later rows, so a row's outcome can depend on a chain of earlier ones. Each pass accepts
    the rows that are the first occurrence of all their key values and drops the rows that conflict with them, which
    resolves most rows and every hot key. When a pass fails to halve the pending rows, the next pass groups them into
    connected components by shared key values and fully resolves every component of up to `max_component_rows` rows.
    For a larger component, each pass resolves that many rows plus linear conflict chains of any length.
    """
    rows = batch.select(
        F.col(quoted(order)).alias("place"), _unique_key_values(keys).alias("claims")
    )
    pending = (
        rows.where(F.size("claims") > 0)
        .groupBy("claims")
        .agg(F.min("place").alias("place"))
    )
    blocking_rows = table.select(_unique_key_values(keys).alias("claims"))

    # Stage each pass as Parquet, because a checkpoint would retain a size estimate that compounds across passes.
    accepted = rows.where(F.size("claims") == 0)
    pending_count = math.inf
    while True:
        existing_keys = blocking_rows.select(F.explode("claims").alias("claim"))
        conflicts = (
            pending.withColumn("claim", F.explode("claims"))
            .join(existing_keys, "claim", "left_semi")
            .select("place")
        )
        pending = staged(pending.join(conflicts, "place", "left_anti"))
        previous_count = pending_count
        pending_count = pending.count()
        if not pending_count:
            break
        is_converging_slowly = 2 * pending_count > previous_count
        blocking_rows = staged(
            _settle_components(pending, max_component_rows)
            if is_converging_slowly
            else _first_in_line(pending)
        )
        accepted = accepted.unionByName(blocking_rows)

    rows_to_insert = batch.join(
        accepted.select(F.col("place").alias(order)), order, "left_semi"
    )
    return rows_to_insert.select(*map(quoted, batch.columns))


def _first_in_line(pending: DataFrame) -> DataFrame:
    """Return the pending rows that share no key value with an earlier pending row."""
    return (
        pending.withColumn("claim", F.explode("claims"))
        .groupBy("claim")
        .agg(
            F.min("place").alias("place"),
            F.min_by(F.size("claims"), "place").alias("needed"),
        )
        .groupBy("place", "needed")
        .agg(F.collect_list("claim").alias("claims"))
        .where(F.size("claims") == F.col("needed"))
        .drop("needed")
    )


def _settle_components(pending: DataFrame, max_component_rows: int) -> DataFrame:
    """Return the rows accepted among each component's first `max_component_rows`, and along chains in larger ones.

    A row's outcome depends only on earlier rows in its connected component, so one task can process them sequentially.
    """
    position = F.col("place")
    first_position = F.col("first")
    key_values = pending.select(position, F.explode("claims").alias("claim"))
    first_occurrences = key_values.groupBy("claim").agg(F.min(position).alias("first"))

    # Within a key, identify each value by the position of its first row to avoid shuffling the values themselves.
    key_groups = staged(
        key_values.join(first_occurrences.hint("rebalance"), "claim").select(
            position, "claim.key_name", first_position
        )
    )
    components = contract_to_stars(
        key_groups.select(position.alias("high"), first_position.alias("low"))
    ).toDF("place", "component")
    members = (
        key_groups.groupBy(position)
        .agg(
            F.collect_list(
                F.concat_ws(":", first_position.cast("string"), "key_name")
            ).alias("queues")
        )
        .join(components, "place", "left")
        .withColumn("component", F.coalesce("component", position))
    )
    numbered = add_row_numbers(members, ["component", "place"], "turn", first=0)
    component_stats = numbered.groupBy("component").agg(
        F.min("turn").alias("opening"), F.count("*").alias("size")
    )

    def accept_sequentially(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("turn")
        used_keys = set()
        accepted_mask = []
        for row_keys in rows["queues"].to_pylist():
            accepted_mask.append(used_keys.isdisjoint(row_keys))
            used_keys.update(row_keys if accepted_mask[-1] else ())
        return rows.select(["place"]).filter(accepted_mask)

    # Small components are packed into shared groups, each with fewer than 2 * `max_component_rows` rows.
    accepted = (
        numbered.join(component_stats.hint("rebalance"), "component")
        .where(F.col("turn") - F.col("opening") < max_component_rows)
        .select(
            position,
            "turn",
            "queues",
            F.floor(F.col("opening") / max_component_rows).alias("group"),
        )
        .groupBy("group")
        .applyInArrow(accept_sequentially, pending.select(position).schema)
    )
    if not component_stats.where(F.col("size") > max_component_rows).isEmpty():
        accepted = accepted.unionByName(
            _resolve_conflict_chains(
                key_groups, _first_in_line(pending).select(position)
            )
        )
    return pending.join(accepted, "place", "left_semi")


def _resolve_conflict_chains(key_groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the `place` of the accepted `roots` and of every second row in the conflict chains that start at them.

    A row that conflicts with exactly one earlier row is accepted only if that row is skipped, so these chains can be
    resolved by pointer jumping.
    """
    position = F.col("place")
    first_position = F.col("first")
    group_cols = ["key_name", "first"]
    duplicates = key_groups.where(position > first_position)
    second_occurrences = duplicates.groupBy(*group_cols).agg(
        F.min(position).alias("second")
    )
    has_single_predecessor = F.bool_and(position == F.col("second")) & (
        F.min(first_position) == F.max(first_position)
    )
    edges = (
        duplicates.join(second_occurrences.hint("rebalance"), group_cols)
        .groupBy(position.alias("node"))
        .agg(F.when(has_single_predecessor, F.min(first_position)).alias("target"))
        .where(F.col("target").isNotNull())
    )
    even_depth_nodes = resolve_chains(edges).where(F.col("steps") % 2 == 0)
    accepted_descendants = even_depth_nodes.join(
        roots.toDF("target"), "target", "left_semi"
    )
    return roots.unionByName(accepted_descendants.select(F.col("node").alias("place")))


def upsert(
    table: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order: str,
    update: Sequence[str] | None = None,
) -> DataFrame:
    """Insert rows with a new key and overwrite the `update` columns of matching rows, including with nulls.

    `key` may be any unique key. `update` may include the primary key and defaults to all table columns in the batch.
    Only two batch rows per key affect the result, and both are found by aggregation: the first supplies the inserted
    row and the last supplies the updated values.
    """
    update = (
        [name for name in batch.columns if name in table.columns]
        if update is None
        else update
    )
    row_struct = F.struct(*map(quoted, table.columns))
    position = F.col(quoted(order))
    has_null_key = reduce(or_, (F.isnull(quoted(name)) for name in key))
    # Null keys never match in the join. The extra join column is only a salt that spreads those rows across tasks.
    first_and_last = (
        conform_batch(table, batch, order)
        .groupBy(
            *map(quoted, key),
            F.when(has_null_key, position).otherwise(0).cast("bigint").alias("_apart"),
        )
        .agg(
            F.min_by(row_struct, position).alias("_first"),
            F.max_by(F.struct(*map(quoted, update)), position).alias("_last"),
        )
    )
    salt = F.when(has_null_key, F.xxhash64(row_struct.cast("string"))).otherwise(0)
    existing = table.select(
        *map(quoted, key), salt.alias("_apart"), row_struct.alias("_stored")
    )

    current = F.coalesce("_stored", "_first")
    latest = F.col("_last")
    values = {name: current[name] for name in table.columns}
    values |= {
        name: F.when(latest.isNull(), current[name]).otherwise(latest[name])
        for name in update
    }
    return existing.join(first_and_last, [*key, "_apart"], "full").select(
        *(value.alias(name) for name, value in values.items())
    )


def upsert_where(
    table: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order: str,
    condition: RowFunction | Sequence[str],
    update: Sequence[str] | None = None,
    rows_per_fold: int = ROWS_PER_FOLD,
) -> DataFrame:
    """Like `upsert`, but apply each update only if `condition` holds between the current row and the incoming row.

    `condition` is a function of the current and incoming rows, as structs, or a list of columns of which at least one
    must be equal. A null result counts as false. Adds `applied` and `refused` columns with batch row counts.

    A key's history (its existing row, then its batch rows) is folded in a single step if it is short. A long history is
    never collected whole: a list of columns that are all in `update` is resolved in parallel by pointer jumping, while
    any other condition must be evaluated sequentially and is folded block by block.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    update = (
        [name for name in batch.columns if name in table.columns]
        if update is None
        else update
    )
    if not set(update) <= set(table.columns):
        raise ValueError(
            f"the table has no columns {sorted(set(update) - set(table.columns))}"
        )

    def should_update(current: Column, incoming: Column) -> Column:
        if callable(condition):
            return condition(current, incoming)
        return reduce(or_, (current[name] == incoming[name] for name in condition))

    def apply_update(current: Column, incoming: Column) -> Column:
        return F.struct(
            *(
                (incoming if name in update else current)[name].alias(name)
                for name in table.columns
            )
        )

    has_null_key = reduce(or_, (F.isnull(quoted(name)) for name in key))
    key_and_row = [
        F.when(~has_null_key, F.struct(*map(quoted, key))).alias("key"),
        F.struct(*map(quoted, table.columns)).alias("row"),
    ]
    existing = table.select(
        *key_and_row,
        F.lit(None).alias("place"),
        F.lit(0).cast("bigint").alias("applied"),
    )
    incoming = (
        conform_batch(table, batch, order)
        .select(
            *key_and_row,
            F.col(quoted(order)).alias("place"),
            F.lit(1).cast("bigint").alias("applied"),
        )
        .checkpoint()
    )
    records = existing.unionByName(incoming)
    results = [
        records.where(F.col("key").isNull()).withColumn("incoming", F.col("applied"))
    ]
    records = records.where(F.col("key").isNotNull())

    key_counts = (
        incoming.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count("*").alias("incoming"))
    )
    hot_keys = key_counts.where(F.col("incoming") > rows_per_fold)
    if not hot_keys.isEmpty():
        keys_path = f"{create_scratch_dir(spark)}/long_keys"
        hot_keys.write.parquet(keys_path)
        hot_keys = spark.read.schema(hot_keys.schema).parquet(keys_path)
        history = add_row_numbers(
            records.join(hot_keys, "key", "left_semi"), ["key", "place"], "step"
        )
        if not callable(condition) and set(condition) <= set(update):
            hot_key_results = _follow_accepted_rows(history, condition, apply_update)
        else:
            hot_key_results = _fold_in_blocks(
                history, should_update, apply_update, rows_per_fold
            )
        results.append(hot_key_results.join(hot_keys, "key"))
        records = records.join(hot_keys, "key", "left_anti")
    results.append(_fold_by_key(records, should_update, apply_update))

    rejected_count = (F.col("incoming") - F.col("applied")).alias("refused")
    return reduce(
        DataFrame.unionByName,
        (result.select("row.*", "applied", rejected_count) for result in results),
    )


def _fold_by_key(
    records: DataFrame, should_update: RowFunction, apply_update: RowFunction
) -> DataFrame:
    """Fold each key's records in order, using the first as the initial state. The caller must bound the group size."""

    def merge_record(state: Column, record: Column) -> Column:
        updated = state.withField(
            "row", apply_update(state["row"], record["row"])
        ).withField("applied", state["applied"] + 1)
        return F.when(should_update(state["row"], record["row"]), updated).otherwise(
            state
        )

    histories = records.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("place", "row", "applied"))).alias(
            "steps"
        ),
        F.sum("applied").alias("incoming"),
    )
    final_state = F.aggregate(
        F.slice("steps", 2, F.size("steps")), F.col("steps")[0], merge_record
    )
    return histories.select("key", "incoming", F.inline(F.array(final_state))).drop(
        "place"
    )


def _fold_in_blocks(
    history: DataFrame,
    should_update: RowFunction,
    apply_update: RowFunction,
    block_size: int,
) -> DataFrame:
    """Fold each key's history in blocks of `block_size` rows, carrying the state from one block to the next."""
    key_offsets = history.groupBy("key").agg(F.min("step").alias("start"))
    block = F.floor((F.col("step") - F.col("start")) / block_size)
    spark = history.sparkSession
    blocks = history.join(key_offsets.hint("rebalance"), "key").withColumn(
        "block", block
    )
    path = f"{create_scratch_dir(spark)}/blocks"
    blocks.write.partitionBy("block").parquet(path)
    states = history.select("key", "row", "applied").limit(0)
    for block_index in range(
        spark.read.parquet(path).agg(F.max("block")).first()[0] + 1
    ):
        current_block = spark.read.schema(history.schema).parquet(
            f"{path}/block={block_index}"
        )
        records = states.unionByName(current_block, allowMissingColumns=True)
        states = (
            _fold_by_key(records, should_update, apply_update)
            .drop("incoming")
            .checkpoint()
        )
    return states


def _follow_accepted_rows(
    history: DataFrame, columns: Sequence[str], apply_update: RowFunction
) -> DataFrame:
    """Compute each key's final row by following the chain of accepted updates.

    The next accepted row is the nearest later row that matches the current one in any of `columns`. When sorted by
    value and step, the two are adjacent. Linking adjacent rows forms one chain from each key's first row to its last
    accepted row.
    """
    match_values = F.array(*(F.col("row")[name].cast("string") for name in columns))
    values = history.select(
        "key", "step", F.posexplode(match_values).alias("field", "value")
    ).dropna(subset="value")
    ranked = add_row_numbers(values, ["key", "field", "value", "step"], "rank")
    next_rows = ranked.withColumn("rank", F.col("rank") - 1).withColumnRenamed(
        "step", "later_step"
    )
    edges = (
        ranked.join(next_rows, ["rank", "key", "field", "value"])
        .groupBy(F.col("step").alias("node"))
        .agg(F.min("later_step").alias("target"))
    )
    first_rows = history.groupBy("key").agg(
        F.min("step").alias("node"),
        F.min_by(F.struct("row", "applied"), "step").alias("start"),
    )
    return (
        first_rows.join(resolve_chains(edges), "node", "left")
        .withColumn("step", F.coalesce("target", "node"))
        .join(history.select("step", "row"), "step")
        .select(
            "key",
            apply_update(F.col("start.row"), F.col("row")).alias("row"),
            (F.col("start.applied") + F.coalesce("steps", F.lit(0))).alias("applied"),
        )
    )


def update_rows(
    table: DataFrame, changes: DataFrame, key: str, match: str | None = None
) -> DataFrame:
    """Update matching rows with the columns in `changes`, and flag them in a new `updated` column.

    `changes` has one row per value of the table's `key`, given in its `match` column (`key` by default). Using a
    different `match` column allows the key itself to be updated. Columns not in the table raise ValueError.
    """
    match = match or key
    update_cols = [name for name in changes.columns if name != match]
    unknown_cols = sorted({key, *update_cols} - set(table.columns))
    if unknown_cols:
        raise ValueError(f"the table has no columns {unknown_cols}")

    new_values = F.col("_new")
    changes_by_key = changes.select(
        F.col(quoted(match)).alias(key),
        F.struct(*map(quoted, update_cols)).alias("_new"),
    )
    values = {name: F.col(quoted(name)) for name in table.columns}
    for name in update_cols:
        values[name] = F.when(new_values.isNull(), values[name]).otherwise(
            new_values[name].cast(table.schema[name].dataType)
        )
    return table.join(changes_by_key, key, "left").select(
        *(value.alias(name) for name, value in values.items()),
        new_values.isNotNull().alias("updated"),
    )
