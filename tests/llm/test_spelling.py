"""Test spelling variant grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from studyloom.llm import spelling
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return len(shorter) + 1 == len(longer) and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def reference_variants(words, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if n >= min_count and len(word) >= min_length
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in best.items()
        if counts[parent] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def collect_variants(spark, words, **options):
    return sorted(
        spelling.group_spelling_variants(
            documents(spark, zip(words), "word string"), **options
        ).collect()
    )


@pytest.mark.parametrize("cell_words", [2048, 12])
def test_variants_match_brute_force(spark, monkeypatch, cell_words):
    """A small alphabet makes runs, ties and chains common. A third of the words share a prefix and span several blocks."""
    monkeypatch.setattr(spelling, "SHARD_CODE_POINTS", 10_000)
    rng = random.Random(1)
    spellings = {"".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(900)}
    spellings |= {
        "stemstem" + "".join(rng.choices("mnopÿ", k=rng.randint(3, 4)))
        for _ in range(600)
    }
    words = [
        word
        for word in sorted(spellings)
        for _ in range(rng.choice([2, 3, 3, 5, 6, 6, 12, 24, 50]))
    ]

    expected = reference_variants(words)
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)
    assert collect_variants(spark, words, cell_words=cell_words) == expected


def test_blocking_splits_shared_prefix_into_small_cells(spark):
    words = spark.range(4096).select(
        F.format_string("stemstem%04o", "id").alias("word"), F.lit(3).alias("n")
    )
    assert (
        spelling.assign_blocking_cells(words, 100)
        .groupBy("cell")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 100
    )


def test_handles_empty_short_non_bmp_and_long_words(spark):
    long_word = "x" * 3000
    words = ["", "a", "b", "b", "ab", "ba", "🙂", "\uffff", "a🙂", "a🙂", "a\x00"]
    words += [long_word, long_word + "x", long_word + "x", "y" + long_word]
    assert collect_variants(
        spark, [*words, None], min_length=0, min_count=1
    ) == reference_variants(words, 0, 1)


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    docs = documents(
        spark,
        [
            (1, "ÄRGER×Ärger,it's 漢Straße1Āx"),
            (None, "Twice"),
            (None, "Twice"),
            (2, None),
            (3, ""),
        ],
    )
    actual = [row.word for row in spelling.explode_words(docs).collect()]
    assert sorted(actual) == sorted(
        ["Ärger×Ärger", "it", "s", "straße", "x", "twice", "twice"]
    )


def test_handles_edge_case_texts_and_empty_input(spark):
    grouped = spelling.group_spelling_variants(
        spelling.explode_words(documents(spark, enumerate(EDGE_CASE_TEXTS * 3)))
    )
    assert {row.word: row.n for row in grouped.collect()}.items() >= {
        "again": 120_000,
        "x" * 30_000: 3,
    }.items()
    assert spelling.group_spelling_variants(
        spelling.explode_words(documents(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="circle"):
        collect_variants(spark, ["word"], dominance=1)
