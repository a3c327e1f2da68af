"""Test that inserts and upserts match the result of applying the batch row by row."""

import random

import pytest

from studyloom.operators import row_changes
from studyloom.operators.row_changes import (
    find_insert_conflicts,
    skip_conflicting_rows,
    upsert,
    upsert_where,
)
from tests.support import bag, make_dataframe

TABLE = "id int, name string, born int, note string"
BATCH_SCHEMA = f"{TABLE}, seq bigint"
KEYS = {"id": ["id"], "person": ["name", "born"]}
EXISTING_ROWS = [
    (0, "n0", 0, "stored"),
    (1, "n1", None, "stored"),
    (None, "n2", 2, "stored"),
    (500, "n500", 1, "stored"),
]


def random_batch(seed, size, num_ids, num_names):
    """Generate a skewed batch in which about a third of the rows have id 0 and any key column may be null."""
    rng = random.Random(seed)
    pools = (
        [0] * (num_ids // 2) + [*range(num_ids)],
        [f"n{n}" for n in range(num_names)],
        range(4),
    )
    values = (
        [None if rng.random() < 0.06 else rng.choice(pool) for pool in pools]
        for _ in range(size)
    )
    return [(*row, f"note {seq}", seq * 3 - 20) for seq, row in enumerate(values)]


def keys_of(row):
    return {
        (name, value)
        for name, value in (("id", row[:1]), ("person", row[1:3]))
        if None not in value
    }


def reference_upsert(batch, update_cols, should_update):
    table = [
        dict(zip(("id", "name", "born", "note"), row), applied=0, refused=0)
        for row in EXISTING_ROWS
    ]
    for values in batch:
        new = dict(zip(("id", "name", "born", "note"), values))
        existing = next(
            (row for row in table if new["id"] is not None and row["id"] == new["id"]),
            None,
        )
        if existing is None:
            table.append(new | {"applied": 1, "refused": 0})
        elif should_update(existing, new):
            existing.update(
                {name: new[name] for name in update_cols or new},
                applied=existing["applied"] + 1,
            )
        else:
            existing["refused"] += 1
    return table


def test_finds_insert_conflicts_with_table_and_within_batch(spark):
    batch = random_batch(1, 120, 60, 20)
    existing_keys = set().union(*map(keys_of, EXISTING_ROWS))
    seen_keys = set()
    expected = []
    for row in batch:
        for key in keys_of(row) & (existing_keys | seen_keys):
            expected.append(
                (row[-1], key[0], "stored" if key in existing_keys else "batch")
            )
        seen_keys |= keys_of(row)
    conflicts_df = find_insert_conflicts(
        make_dataframe(spark, TABLE, EXISTING_ROWS),
        make_dataframe(spark, BATCH_SCHEMA, batch),
        KEYS,
        "seq",
    )
    assert bag(conflicts_df.select("seq", "key_name", "conflict_with")) == bag(expected)


CHAINED_CONFLICT_ROWS = [
    (10 + n // 2, f"c{(n + 1) // 2}", 0, None, n) for n in range(150)
]
"""Each row shares one key with the row before it and the other with the row after it."""

FORKED_CONFLICT_ROWS = [(*row[:4], 2 * row[4]) for row in CHAINED_CONFLICT_ROWS] + [
    (*CHAINED_CONFLICT_ROWS[n][:2], 1, None, 2 * n + 1) for n in (40, 41, 90)
]
"""The conflict chain with a few extra rows, so that some rows depend on two earlier rows."""


def reference_insert(batch, get_keys, used_keys):
    for row in batch:
        if not used_keys & get_keys(row):
            used_keys |= get_keys(row)
            yield row


@pytest.mark.parametrize(
    ("batch", "component_rows"),
    [
        (random_batch(2, 400, 90, 25), 1_000),
        (CHAINED_CONFLICT_ROWS, 5),
        (FORKED_CONFLICT_ROWS, 1_000),
        (FORKED_CONFLICT_ROWS, 50),
        ([], 1_000),
    ],
    ids=[
        "random",
        "chain beyond the bound",
        "forked",
        "forked beyond the bound",
        "empty",
    ],
)
def test_skipped_rows_do_not_block_later_inserts(spark, batch, component_rows):
    target_df = make_dataframe(spark, TABLE, EXISTING_ROWS)
    batch_df = make_dataframe(spark, BATCH_SCHEMA, batch)
    expected = list(
        reference_insert(batch, keys_of, set().union(*map(keys_of, EXISTING_ROWS)))
    )
    assert bag(
        skip_conflicting_rows(target_df, batch_df, KEYS, "seq", component_rows)
    ) == bag(expected)


def test_many_conflict_chains_are_resolved_in_two_passes(spark, monkeypatch):
    """With three unique keys, each row conflicts with the two preceding rows in its chain."""
    calls, schema = [], "a int, b int, c int, seq int"

    def track_calls(func):
        return lambda *args: calls.append(func) or func(*args)

    for name in ("_first_in_line", "_settle_components"):
        monkeypatch.setattr(row_changes, name, track_calls(getattr(row_changes, name)))
    chain_positions = [
        (chain_id, position) for position in range(120) for chain_id in range(100)
    ]
    batch = [
        (*(1_000 * chain_id + (position + n) // 3 for n in range(3)), seq)
        for seq, (chain_id, position) in enumerate(chain_positions)
    ]

    batch_df = make_dataframe(spark, schema, batch)
    result_df = skip_conflicting_rows(
        batch_df.limit(0), batch_df, {name: [name] for name in "abc"}, "seq"
    )
    assert bag(result_df) == bag(
        list(reference_insert(batch, lambda row: set(zip("abc", row)), set()))
    )
    assert len(calls) == 2


@pytest.mark.parametrize("update", [None, ["name"]])
def test_upsert(spark, update):
    batch = random_batch(3, 150, 30, 10)
    expected = [
        list(row.values())[:4]
        for row in reference_upsert(batch, update, lambda present, new: True)
    ]
    assert bag(
        upsert(
            make_dataframe(spark, TABLE, EXISTING_ROWS),
            make_dataframe(spark, BATCH_SCHEMA, batch),
            ["id"],
            "seq",
            update,
        )
    ) == bag(expected)


def shares_a_value(present, new):
    return any(
        new[name] is not None and present[name] == new[name]
        for name in ("name", "born")
    )


def is_one_older(present, new):
    return (
        None not in (present["born"], new["born"])
        and (present["born"] + 1) % 4 == new["born"]
    )


@pytest.mark.parametrize("rows_per_fold", [1_000, 20])
@pytest.mark.parametrize(
    ("condition", "accept", "update"),
    [
        (["name", "born"], shares_a_value, None),
        (["name", "born"], shares_a_value, ["name", "born"]),
        (["name", "born"], shares_a_value, ["name"]),
        (
            lambda present, new: (present["born"] + 1) % 4 == new["born"],
            is_one_older,
            None,
        ),
    ],
    ids=["any equal", "some columns", "one compared column stays", "any condition"],
)
def test_conditional_upsert_with_short_and_long_histories(
    spark, condition, accept, update, rows_per_fold
):
    batch = random_batch(4, 200, 7, 6)
    target_df = make_dataframe(spark, TABLE, EXISTING_ROWS)
    batch_df = make_dataframe(spark, BATCH_SCHEMA, batch)
    result_df = upsert_where(
        target_df,
        batch_df,
        ["id"],
        "seq",
        condition,
        update,
        rows_per_fold=rows_per_fold,
    )
    assert bag(result_df) == bag(reference_upsert(batch, update, accept))
