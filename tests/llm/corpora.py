"""Builders for small test corpora. All text is synthetic."""

import os
import string
from collections.abc import Callable, Sequence
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00 a\xa0 \u2003 b\x85  c \n\n",
    "日本語 😀 é́ it's 12 <|endoftext|> \\ ",
]
CONFLICTING_COLUMN_NAMES = "row rank node count draw copies lines gone score length start place order part shard a.b _word".split()


def words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: Random, original: Sequence[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = words(rng, 1)[0]
    return edited


def documents(
    spark, texts: Sequence, ids: Sequence | None = None, **columns: Sequence
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64()), **string_columns})
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def load_reference_tokenizer(file_name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


def brute_force_components(nodes: Sequence, has_edge: Callable) -> dict:
    """Find connected components by comparing all pairs of nodes."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in combinations(nodes, 2):
        min_root, max_root = sorted([find(left), find(right)])
        if min_root != max_root and has_edge(left, right):
            parent[max_root] = min_root
    return {node: find(node) for node in nodes}
