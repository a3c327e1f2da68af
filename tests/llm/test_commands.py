"""Test that the CLI writes each job's output."""

import pytest

from studyloom.llm.__main__ import main


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("group_by_simhash", "documents"),
        ("group_by_minhash", "documents"),
        ("score_likelihood", "documents"),
        ("group_embeddings", "embeddings"),
    ],
)
def test_command_writes_one_row_per_input_row(spark, small_study, tmp_path, job, table):
    main([job, small_study, str(tmp_path / "result")])
    output_df = spark.read.parquet(str(tmp_path / "result"))
    input_df = spark.read.parquet(f"{small_study}/{table}.parquet")
    assert sorted(output_df.select(output_df[0]).collect()) == sorted(
        input_df.select(input_df[0]).collect()
    )
