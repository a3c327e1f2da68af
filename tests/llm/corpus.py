"""Synthetic test corpora and reference implementations. Generated texts consist of random letters."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Null, blank and very long texts, unusual whitespace, and characters of every UTF-8 byte length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "ONE two\tThree",
    "Ärger ÄRGER a b c \x1c d\x00e \x85 漢字 🙂🙂 it's  two   spaces \n\n end ",
    "<|endoftext|> a <|endoftext|>b",
    "x" * 30_000,
    " " * 20_000 + "y",
    "again " * 40_000,
]


def generate_vocabulary(
    seed: int, size: int = 400, letters: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(size)]


def generate_text(rng: random.Random, vocabulary: list[str], num_words: int) -> str:
    return " ".join(
        word + "." * (i % 9 == 8)
        for i, word in enumerate(rng.choices(vocabulary, k=num_words))
    )


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_shingles(text: str | None, shingle_size: int) -> list[str]:
    tokens = reference_tokenize(text)
    return [
        " ".join(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using naive label propagation."""
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def documents(spark, rows, schema: str = DOCUMENTS_SCHEMA):
    """Create a DataFrame with up to three partitions and extra columns that collide with the jobs' own column names."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    colliding_cols = (
        "score",
        "fingerprint",
        "bucket",
        "size",
        "shard",
        "slot",
        "rate",
        "block",
        "held_out",
        "key",
        "cell",
    )
    colliding_cols += ("group", "kept", "words", "n", "row", "is_anchor", "meta.url")
    return df.withColumns(dict.fromkeys(colliding_cols, df[0].cast("string")))
