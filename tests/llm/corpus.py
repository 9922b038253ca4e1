"""Synthetic test texts and the edge-case rows that every operator must handle."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "vas", "é", "zo", "ßi", "na", "pe", "dor"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "id",
        "group",
        "order",
        "block",
        "before",
        "total",
        "words",
        "linear",
        "digest",
        "data",
        "node",
    ),
    *(
        "Score",
        "kept",
        "shard",
        "host",
        "removed",
        "target",
        "tokens",
        "fingerprint",
        "bucket",
        "trusted",
        "a.`b",
    ),
)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def make_edge_case_texts(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank, non-ASCII and very long texts, null and duplicate ids, and a duplicate row."""
    rng = Random(99)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "Two\N{NO-BREAK SPACE}WORDS É",
        "\0\N{GRINNING FACE}\x85 x\x1cy",
    ]
    texts += [generate_text(rng, 40_000), "x" * 70_000, "ab " * 20_000]
    duplicate_row = (first_id - 1, generate_text(rng, 120))
    ids = [None, None, first_id - 2, first_id - 2]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *((doc_id, generate_text(rng, 70)) for doc_id in ids),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS`` as map columns, which can be neither hashed nor compared."""
    return df.select(
        "*",
        *(
            F.create_map(F.lit("extra"), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def sort_nulls_last(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of ``sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def reference_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Return the smallest node index in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return list(map(find_root, range(num_nodes)))


def min_ids_by_component(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component. Edges are pairs of row indices."""
    roots = reference_components(len(ids), edges)
    min_ids = {}
    for root, row_id in zip(roots, ids):
        if row_id is not None:
            min_ids[root] = min(min_ids.get(root, row_id), row_id)
    return [min_ids.get(root) for root in roots]
