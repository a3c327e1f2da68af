"""Tests that CSV parsing is independent of input splits. Malformed test files are intentional."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from studyloom.sources.csv_records import POSITION_COLUMN, read_csv
from tests.support import settings

SINGLE_LINE_VALUES = [
    "a,b",
    '"',
    '""',
    'a"',
    "\\",
    '\\"',
    " ",
    " a ",
    "\t",
    "#a",
    "null",
    "é😀",
    "\x00a",
    "",
    "one",
    "two",
]
MULTILINE_VALUES = [
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    '\n"one","two"\n',
    '"\n\n"',
    "line\n" * 3_000,
]
SMALL_SPLITS_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "0",
}


def read_records(spark, path):
    return [
        list(row)
        for row in read_csv(spark, str(path))
        .orderBy(POSITION_COLUMN)
        .drop(POSITION_COLUMN)
        .collect()
    ]


def write_csv(path, rows, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator=line_end).writerows(
            [["one", "two"], *rows]
        )


def test_large_file_is_read_in_multiple_partitions(spark, tmp_path):
    rows = [
        [first, second] for first in SINGLE_LINE_VALUES for second in SINGLE_LINE_VALUES
    ] * 15
    write_csv(tmp_path / "large.csv", rows)
    with settings(spark, SMALL_SPLITS_CONFIG):
        partition_counts = (
            read_csv(spark, str(tmp_path))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        assert len(partition_counts) >= 10 and read_records(spark, tmp_path) == rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_values_can_span_splits(spark, tmp_path, caplog, line_end):
    rng = random.Random(1)
    rows = [
        rng.choices(SINGLE_LINE_VALUES + MULTILINE_VALUES[:-1], k=2)
        for _ in range(2_000)
    ]
    rows[700] = MULTILINE_VALUES[-2:]
    write_csv(tmp_path / "large.csv", rows, line_end)
    with settings(spark, SMALL_SPLITS_CONFIG):
        actual = read_csv(spark, str(tmp_path)).orderBy(POSITION_COLUMN).collect()
    assert [[row.one, row.two] for row in actual] == rows
    assert (
        len({row[POSITION_COLUMN].split for row in actual}) >= 7
        and "one task" not in caplog.text
    )


def test_merges_files_with_different_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("\ufeffa,b.c\n\n1,\n", encoding="utf-8")
    (tmp_path / "2.csv").write_text('d,a\r\n"",2')
    (tmp_path / "3.csv").write_text("")
    assert read_csv(spark, str(tmp_path)).drop(POSITION_COLUMN).columns == [
        "a",
        "b.c",
        "d",
    ]
    assert read_records(spark, tmp_path) == [["1", None, None], ["2", None, ""]]
    with pytest.raises(ValueError, match="'d'"):
        read_csv(spark, str(tmp_path), required=["a", "d"])


def test_unescaped_quotes_do_not_drop_records(spark, tmp_path, caplog):
    (tmp_path / "sizes.csv").write_text('a,b\n5" disk,"x\ny"\n3" disk,z\n')
    assert (
        read_records(spark, tmp_path) == [['5" disk', "x\ny"], ['3" disk', "z"]]
        and "one task" in caplog.text
    )


@pytest.mark.parametrize(
    ("text", "fault"),
    [("a,b\n1,2,3\n", "MALFORMED"), ("a,A\n", "twice"), ("\n", "header")],
)
def test_rejects_malformed_files(spark, tmp_path, text, fault):
    (tmp_path / "broken.csv").write_text(text)
    with pytest.raises(Exception, match=fault):
        read_records(spark, tmp_path)
