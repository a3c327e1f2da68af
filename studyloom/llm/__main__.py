"""Command-line interface for the corpus jobs: `python -m studyloom.llm JOB INPUT... OUTPUT`."""

import argparse
import inspect

from pyspark.sql import SparkSession

from studyloom.llm import (
    classifiers,
    duplicates,
    embeddings,
    hard_negatives,
    language_model,
    mixing,
    packing,
    quality_rules,
    spelling,
    tool_calls,
)

JOBS = [
    classifiers.score_toxicity,
    classifiers.score_quality,
    quality_rules.apply_quality_rules,
    duplicates.group_by_simhash,
    duplicates.group_by_minhash,
    embeddings.group_embeddings,
    hard_negatives.mine_negatives,
    spelling.group_spellings,
    language_model.score_likelihood,
    mixing.mix_documents,
    packing.pack_documents,
    packing.shard_documents,
    tool_calls.format_tool_logs,
]


def main(argv: list[str] | None = None) -> None:
    """Run the selected job, taking its input and output paths as positional arguments."""
    parser = argparse.ArgumentParser(prog="studyloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        for name in inspect.signature(job).parameters:
            if name.endswith(("_dir", "_path")):
                subparser.add_argument(name)

    job_args = vars(parser.parse_args(argv))
    job = job_args.pop("job")
    spark = (
        SparkSession.builder.appName(f"studyloom {job.__name__}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    job(spark, **job_args)


if __name__ == "__main__":
    main()
