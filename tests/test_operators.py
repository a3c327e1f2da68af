"""Test the generic operators against naive row-by-row reference implementations."""

import random
from datetime import date, datetime, timedelta
from functools import partial
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from studyloom.operators import skew_safe
from studyloom.operators.skew_safe import (
    combine_per_key,
    contract_to_stars,
    resolve_chains,
    join_nearest_records,
    add_row_numbers,
)
from studyloom.plans import (
    archive,
    subjects,
    subjects_sql,
    surveys,
    surveys_sql,
    views,
    views_sql,
)
from studyloom.plans.ledger import Storage
from studyloom.plans.tables import find_key_violations
from studyloom.streaming.live_tables import RECORDING_RUNS, sessionize_tasks
from tests.support import (
    assert_matches_sql,
    bag,
    count_exchanged_rows,
    make_dataframe,
    settings,
    write_tables,
)

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("rows_per_cell", [8, 10**6])
def test_combine_per_key_emits_each_combination_once(spark, rows_per_cell):
    rng = random.Random(1)
    inputs = [
        [(rng.choice(["hot"] * 4 + ["a", "b", name, None]), n % 17) for n in range(25)]
        for name in "xyz"
    ]
    dfs = [
        make_dataframe(spark, f"key string, {name} int", rows)
        for name, rows in zip("xyz", inputs)
    ]
    joined_df = combine_per_key(dfs, "key", rows_per_cell)
    assert bag(joined_df) == bag(
        [
            (*x, y[1], z[1])
            for x, y, z in product(*inputs)
            if x[0] and x[0] == y[0] == z[0]
        ]
    )


def test_join_nearest_records_matches_brute_force(spark):
    rng = random.Random(2)
    start = datetime(2024, 3, 1)
    times = [None, *(start + timedelta(hours=6 * step) for step in range(120))]
    forms = [
        (rng.choice("aaab"), rng.choice(times), f"e{rng.random()}") for _ in range(70)
    ]
    days = [
        (key, date(2024, 2, 25) + timedelta(step))
        for key in "abc"
        for step in range(45)
    ]

    def find_nearest(key, day, truncate):
        midnight = datetime.combine(day, datetime.min.time())
        candidates = [
            (abs(truncate(time) - midnight), event)
            for subject_id, time, event in forms
            if subject_id == key and time
        ]
        return min(candidates)[1] if candidates else None

    forms_df = make_dataframe(
        spark,
        "subject_id string, taken_at timestamp_ntz, redcap_event_name string",
        forms,
    )
    time_cols = {"by_time": F.col("taken_at"), "by_day": F.to_date("taken_at")}
    struct_cols = [
        F.struct("redcap_event_name", time.alias("taken_at")).alias(name)
        for name, time in time_cols.items()
    ]
    result_df = join_nearest_records(
        make_dataframe(spark, "subject_id string, day date", days),
        forms_df.select("subject_id", *struct_cols),
    )
    event_cols = [F.col(f"{name}.redcap_event_name").alias(name) for name in time_cols]
    assert bag(result_df.select("subject_id", "day", *event_cols)) == bag(
        [
            (
                *day,
                find_nearest(*day, lambda time: time),
                find_nearest(*day, lambda time: time.replace(hour=0)),
            )
            for day in days
        ]
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    names = [f"{random.Random(n).random()}" for n in range(500)]
    df = make_dataframe(spark, "name string", [(name,) for name in names])
    with settings(spark, NO_COALESCE_CONFIG):
        numbered_df = add_row_numbers(df, ["name"], "number", first=2**40)
    assert bag(numbered_df) == bag(
        [(name, number) for number, name in enumerate(sorted(names), start=2**40)]
    )


@pytest.mark.parametrize("window_rows", [0, 2])
def test_answer_change_history_above_window_row_limit(
    spark, awkward_study, window_rows
):
    with settings(spark, NO_COALESCE_CONFIG):
        history_df = surveys.answer_change_history(spark, awkward_study, window_rows)
    assert assert_matches_sql(
        history_df, surveys_sql.ANSWER_CHANGE_HISTORY, awkward_study
    )


def test_job_results_are_unchanged_with_low_hot_key_thresholds(
    spark, awkward_study, monkeypatch
):
    for module in (views, surveys):
        monkeypatch.setattr(
            module, "combine_per_key", partial(combine_per_key, per_cell=2)
        )
    monkeypatch.setattr(
        subjects, "upsert_where", partial(subjects.upsert_where, rows_per_fold=2)
    )
    for job, sql in (
        (views.demographic_clean, views_sql.DEMOGRAPHIC_CLEAN),
        (surveys.frequent_faller_contacts, surveys_sql.FREQUENT_FALLER_CONTACTS),
        (subjects.upsert_conditional, subjects_sql.UPSERT_CONDITIONAL),
    ):
        assert assert_matches_sql(job(spark, awkward_study), sql, awkward_study)


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    rng = random.Random(4)
    edges = (
        {n: n + 1 for n in range(300)}
        | {n: 1000 + (n + 1) % 16 for n in range(1000, 1040)}
        | {5000: 5000}
    )
    edges |= {n: rng.randrange(2000, 2230) for n in range(2000, 2200)}

    def find_root(node):
        for steps in range(len(edges) + 1):
            if node not in edges:
                return node, steps
            node = edges[node]
        return None, None

    result_df = resolve_chains(
        make_dataframe(spark, "node int, target int", edges.items())
    )
    assert bag(result_df) == bag([(node, *find_root(node)) for node in edges])


def test_connected_components_with_long_path_and_high_degree_node(spark):
    rng = random.Random(5)
    edges = (
        list(pairwise(rng.sample(range(200), 200)))
        + [(999, n) for n in range(900, 960)]
        + [(7000, 7000)]
    )
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert bag(
        contract_to_stars(make_dataframe(spark, "high int, low int", edges))
    ) == bag(expected)


def test_plan_size_estimate_stays_bounded_over_many_iterations(spark):
    edges_df = spark.range(20_000).select(
        (F.col("id") + 1).alias("high"), F.col("id").alias("low")
    )
    stars_df = contract_to_stars(edges_df)
    roots_df = resolve_chains(edges_df.toDF("node", "target"))
    assert (
        bag(stars_df)
        == bag(roots_df.drop("steps"))
        == bag([(node, 0) for node in range(1, 20_001)])
    )
    for result_df in (stars_df, roots_df):
        assert (
            int(
                str(
                    result_df._jdf.queryExecution()
                    .optimizedPlan()
                    .stats()
                    .sizeInBytes()
                )
            )
            < 10**7
        )


@pytest.mark.parametrize(
    "loads", [(0, 0, 0, 0), (900, 10, 2_500, 905), (0, 50, 10**9, 10**9), (7,)]
)
def test_new_folders_are_assigned_to_least_loaded_volume(
    spark, tmp_path, monkeypatch, loads
):
    monkeypatch.setattr(archive, "SEARCH_BLOCKS", 7)
    rng = random.Random(6)
    folders = [
        (f"new{n}", rng.choice([0, 10, 10, rng.randrange(100), rng.randrange(300)]))
        for n in range(200)
    ]
    loads = dict(zip("abcd", loads))
    files = [(name, "/nas", "x", size) for name, size in folders] + [
        ("old", name, "x", loads[name]) for name in loads
    ]
    data_dir = write_tables(tmp_path, disk_files=files)
    assignments = archive.assign_archive_volumes(
        spark, data_dir, Storage(archives=tuple(loads))
    ).collect()
    assert sorted((row.folder, row.folder_bytes) for row in assignments) == sorted(
        folders
    )
    for row in sorted(assignments, key=lambda row: (row.folder_bytes, row.folder)):
        assert loads[row.archive_volume] == min(loads.values())
        loads[row.archive_volume] += row.folder_bytes


def test_sessionize_tasks_merges_partial_results(spark):
    rng = random.Random(7)
    start = datetime(1969, 12, 31, 23)
    offsets = (
        timedelta(seconds=20 * rng.randrange(500), microseconds=rng.randrange(2))
        for _ in range(200)
    )
    times = sorted(start + offset for offset in offsets)
    runs = []
    for time in times:
        if not runs or time - runs[-1][-1] > timedelta(seconds=60):
            runs.append([])
        runs[-1].append(time)

    max_gap = timedelta(seconds=60)
    tasks = [("a", time, time, 1, 0) for time in times]
    even_df, odd_df = (
        sessionize_tasks(
            make_dataframe(spark, RECORDING_RUNS, tasks[parity::2]), max_gap
        )
        for parity in (0, 1)
    )
    assert bag(sessionize_tasks(even_df.union(odd_df), max_gap)) == bag(
        [("a", run[0], run[-1], len(run), 0) for run in runs]
    )


def test_nulls_violate_primary_key_but_not_unique_key(spark):
    df = make_dataframe(
        spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (1, None), (1, None), (None, 3)]
    )
    assert bag(find_key_violations(df, ["a", "b"], primary=False)) == bag(
        [(1, 1, "duplicate", 2)]
    )
    assert bag(find_key_violations(df, ["a", "b"], primary=True)) == bag(
        [(1, 1, "duplicate", 2), (1, None, "null", 2), (None, 3, "null", 1)]
    )


@pytest.mark.parametrize(("words", "strays"), [(1 << 19, 0), (128, 200), (1, 4500)])
def test_prefilter_has_no_false_negatives_and_bounded_broadcast_size(
    spark, monkeypatch, words, strays
):
    monkeypatch.setattr(skew_safe, "FILTER_WORDS", words)
    df = spark.range(5000).withColumn("name", F.col("id").cast("string"))
    filtered_df = skew_safe.prefilter_by_keys(
        df, df.where(F.col("id") % 10 == 0).select("name"), ["name"]
    )
    assert 0 < max(count_exchanged_rows(filtered_df, "Broadcast")) <= words
    actual_ids = [row.id for row in filtered_df.collect()]
    assert (
        set(actual_ids) >= set(range(0, 5000, 10))
        and len(set(actual_ids)) == len(actual_ids) <= 500 + strays
    )
