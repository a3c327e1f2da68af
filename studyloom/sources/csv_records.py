"""Read CSV files of any size in parallel, even when quoted values span multiple lines.

Spark splits a CSV file only when `multiLine` is off, and otherwise reads the whole file in one task. However, a line
ends inside a quoted value if and only if an odd number of quotes precedes its end. The files are therefore read as text
splits, and one pass checks whether every line is a complete record. If not, the quote parity of the preceding splits
determines whether each split starts inside a value, and the lines of the few multiline records are merged. The records
are then parsed with Spark's `from_csv`.
"""

import csv
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.operators.row_changes import quoted
from studyloom.sources.folders import staged

log = logging.getLogger(__name__)

# These options round-trip any string, including commas, quotes, backslashes, line feeds and surrounding whitespace.
VERBATIM_TEXT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_OPTIONS = {
    **VERBATIM_TEXT_OPTIONS,
    "header": True,
    "quoteAll": True,
    "multiLine": True,
    "enforceSchema": False,
}

# Without a custom `nullValue`, Spark also reads a quoted empty string as null. Its parser drops a NUL after an opening
# quote too, so NULs are replaced with a placeholder during parsing. Unicode reserves these code points for such use.
RECORD_OPTIONS = {
    **VERBATIM_TEXT_OPTIONS,
    "mode": "FAILFAST",
    "nullValue": "\ufffe\uffff",
}
NUL, NUL_STAND_IN = "\x00", "\uffff\ufdd0"

# An RFC 4180 record. Possessive quantifiers prevent backtracking, so values of any length match without recursion.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\r?\z"

POSITION_COLUMN = "_place"


def read_csv(
    spark: SparkSession, source: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read the CSV files at `source` as string columns named by their headers, with record order in POSITION_COLUMN.

    Column order may differ between files. Columns missing from a file and unquoted empty values are read as null.
    A file without the `required` columns is rejected, and a record with too few or too many fields fails the read.
    Stray quotes make it impossible to find record boundaries from the middle of a file, so any such input falls back
    to one task per file, in which case all headers must be identical.
    """
    metadata = F.col("_metadata")
    line_id = F.monotonically_increasing_id().alias("line")
    lines_df = spark.read.text(source, lineSep="\n").select(
        metadata["file_path"].alias("file"),
        metadata["file_block_start"].alias("split"),
        line_id,
        "value",
    )
    records_df = lines_df.withColumn("is_sound", F.col("value").rlike(RECORD_PATTERN))
    headers_df, layouts = _extract_headers(records_df)
    if not all(layout.is_sound for layout in layouts):
        records_df = _merge_multiline_records(lines_df)
        if records_df is None:
            log.warning(
                "a file of %s has a stray quote or line end, so each is read by one task",
                source,
            )
            return _read_file_by_file(spark, source, required)
        headers_df, layouts = _extract_headers(records_df)
    if not layouts:
        raise ValueError(f"no file of {source} has a header")

    position = F.struct("file", "split", "line").alias(POSITION_COLUMN)
    data_df = (
        _drop_blank_lines(records_df)
        .join(headers_df.drop("header", "is_sound"), "file")
        .where(position != F.col("header_place"))
    )
    parsed_dfs = []
    for layout in layouts:
        column_names = _validate_header(next(csv.reader([layout.header])), required)
        positional_schema = ", ".join(
            f"value_{i} string" for i in range(len(column_names))
        )
        record = F.replace(
            F.rtrim("value", F.lit("\r")), F.lit(NUL), F.lit(NUL_STAND_IN)
        )
        layout_df = data_df.where(F.col("layout") == layout.layout)
        layout_df = layout_df.select(
            F.from_csv(record, positional_schema, RECORD_OPTIONS).alias("values"),
            position,
        ).select("values.*", POSITION_COLUMN)
        restored_cols = (
            F.replace(name, F.lit(NUL_STAND_IN), F.lit(NUL))
            for name in layout_df.columns[:-1]
        )
        parsed_dfs.append(
            layout_df.select(*restored_cols, POSITION_COLUMN).toDF(
                *column_names, POSITION_COLUMN
            )
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parsed_dfs
    )


def _validate_header(column_names: list[str], required: Sequence[str]) -> list[str]:
    """Return the header's column names, raising ValueError if a required one is missing or any is duplicated."""
    if missing_columns := [name for name in required if name not in column_names]:
        raise ValueError(f"a header lacks the required columns {missing_columns}")
    if len({name.lower() for name in [*column_names, POSITION_COLUMN]}) <= len(
        column_names
    ):
        raise ValueError("a header names a column twice")
    return column_names


def _drop_blank_lines(records_df: DataFrame) -> DataFrame:
    """Filter out blank lines."""
    return records_df.where(~F.col("value").isin("", "\r"))


def _extract_headers(records_df: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Return each file's header, and the distinct headers (layouts) flagged by whether all their records are valid."""
    position = F.struct("file", "split", "line")
    headers_df = staged(
        _drop_blank_lines(records_df)
        .groupBy("file")
        .agg(
            F.min(position).alias("header_place"),
            F.min_by("value", position).alias("header"),
            F.bool_and("is_sound").alias("is_sound"),
        )
        .withColumn("layout", F.xxhash64("header"))
    )
    layouts_df = headers_df.groupBy("layout", "header").agg(
        F.bool_and("is_sound").alias("is_sound"), F.min("file")
    )
    return headers_df, sorted(layouts_df.collect(), key=lambda layout: layout[-1])


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame | None:
    """Merge lines into records, each positioned at its first line. Return None if the quoting is malformed.

    Windows partitioned by file process only one row per split, so this scales to files of any size.
    """
    value = F.col("value")
    position = F.struct("split", "line")
    split_key = ["file", "split"]
    quote_count = F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"')))
    prior_splits_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*split_key)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    quote_counts_df = lines_df.groupBy(*split_key).agg(
        F.sum(quote_count).alias("quotes")
    )
    quote_counts_df = staged(
        quote_counts_df.withColumn(
            "quotes_before",
            F.coalesce(F.sum("quotes").over(prior_splits_window), F.lit(0)),
        )
    )
    if (
        not quote_counts_df.groupBy("file")
        .agg(F.sum("quotes").alias("quotes"))
        .where(F.col("quotes") % 2 == 1)
        .isEmpty()
    ):
        return None

    # Every line must be a valid record once a quote is added at each end that falls inside a quoted value.
    starts_in_quotes = F.col("continues")
    ends_in_quotes = F.col("goes_on")
    balanced_line = F.concat(
        F.when(starts_in_quotes, '"').otherwise(""),
        value,
        F.when(ends_in_quotes, '"').otherwise(""),
    )
    flagged_df = staged(
        lines_df.join(quote_counts_df.drop("quotes"), split_key)
        .withColumn(
            "goes_on",
            (F.col("quotes_before") + F.sum(quote_count).over(running_window)) % 2 == 1,
        )
        .withColumn("continues", ends_in_quotes != (quote_count % 2 == 1))
        .withColumn(
            "opening",
            F.last(F.when(~starts_in_quotes, position), ignorenulls=True).over(
                running_window
            ),
        )
        .withColumn("is_sound", balanced_line.rlike(RECORD_PATTERN))
    )
    if not flagged_df.where(~F.col("is_sound")).isEmpty():
        return None

    # The first lines of a split may belong to the last record started in an earlier split.
    fragments_df = flagged_df.where(starts_in_quotes | ends_in_quotes)
    last_starts_df = fragments_df.groupBy(*split_key).agg(
        F.max("opening").alias("opening")
    )
    prior_starts_df = last_starts_df.select(
        *split_key, F.max("opening").over(prior_splits_window).alias("inherited")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", value)))
    merged_df = (
        fragments_df.join(prior_starts_df, split_key)
        .groupBy("file", F.coalesce("opening", "inherited").alias("start"))
        .agg(F.array_join(sorted_lines["value"], "\n").alias("value"))
        .select("file", "start.*", value, F.lit(True).alias("is_sound"))
    )
    return (
        flagged_df.where(~starts_in_quotes & ~ends_in_quotes)
        .select(*merged_df.columns)
        .unionByName(staged(merged_df))
    )


def _read_file_by_file(
    spark: SparkSession, source: str, required: Sequence[str]
) -> DataFrame:
    raw_df = spark.read.options(**CSV_OPTIONS).csv(source, mode="FAILFAST")
    position = F.struct(F.col("_metadata.file_path"), F.monotonically_increasing_id())
    return raw_df.select(
        *map(quoted, _validate_header(raw_df.columns, required)),
        position.alias(POSITION_COLUMN),
    )
