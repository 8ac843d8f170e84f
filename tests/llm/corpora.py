"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "node",
    "chunk",
    "key",
    "count",
    "n_tokens",
    "weight",
    "rank",
    "bucket",
    "odd.`name",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(
    seed: int, num_words: int, vocab_size: int = 5000, stem: str = "w"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{stem}{int(vocab_size ** rng.random())}" for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows; lang defaults to ``en`` and source to ``src0``."""
    return spark.createDataFrame(
        [(*row, *("en", "src0")[len(row) - 2 :]) for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def build_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering nulls in every column, ties, a negative ID, and empty, blank, very long and non-ASCII text."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "tie tie",
        "tie tie",
        generate_text(77, 30_000),
        "x" * 100_000,
        "Ünï çödé 😀 \x00 \x1c İ ß\x0b\x0cend",
    ]
    rows = [(first_id + i, text, "en", "src0") for i, text in enumerate(texts)]
    return [
        *rows,
        (-5, generate_text(78, 40), None, None),
        (None, generate_text(79, 40), "en", "src0"),
    ]


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def query(data_dir: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return connection.execute(sql).fetchall()


def reference_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
