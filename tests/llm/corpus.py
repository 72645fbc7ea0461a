"""Helpers for generating synthetic documents and reading the sample corpus in Python or DuckDB."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronkit.runtime import create_small_df
from patronkit.sources.tables import table_path

SYLLABLES = "ta ri mo ke su na lo vi de pu ga ne ho zi ba cu".split()

# Synthetic edge cases: null, whitespace, control characters, Unicode and very long inputs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12345 ... !!!",
    "nul\x00byte and no-break space and \x1c separators\x85",
    "ΟΔΟΣ İstanbul ǅ é 한 漢字 😀👩‍👩‍👧 ﻿",
    "it's   they'll 'd <|endoftext|>a<|startoftext|> \n\n  end  ",
    "x" * 30_000,
    " " * 30_000 + "gap",
]


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate text from random pseudo-words, with three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_small_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_duckdb_query(sql: str, data_dir: str, table_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(table_name, pq.read_table(table_path(data_dir, table_name)))
        return connection.execute(sql).fetchall()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def format_spans(
    spans: Iterable[tuple[str, int, int]], span_types: Sequence[str]
) -> str:
    sorted_spans = sorted(spans, key=lambda span: (span[1], span_types.index(span[0])))
    return ",".join(
        f"{span_type}:{start}:{end}" for span_type, start, end in sorted_spans
    )
