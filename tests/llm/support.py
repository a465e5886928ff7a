"""Builders for small test corpora. All texts, toxic phrases and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\x00b",
    "İ ß ΣΑΣ 漢字 🙂 é",
    "x" * 30_000,
    "to and fro " * 20_000,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    ]


def documents(texts: Iterable[str | None], first_id: int = 0) -> DataFrame:
    indexed = enumerate(texts, first_id)
    return make_df(
        DOCUMENT_SCHEMA,
        [
            (n, text, "en", f"s{n % 3}", len(text) if text else None)
            for n, text in indexed
        ],
    )


def embeddings(vectors: Iterable, labels: Iterable) -> DataFrame:
    vector_lists = (
        vector.tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    )
    return make_df(
        "vec_id long, embedding array<double>, label int",
        [(n, *row) for n, row in enumerate(zip(vector_lists, labels))],
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
