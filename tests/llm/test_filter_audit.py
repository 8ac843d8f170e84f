"""Test the filter order audit against a reference that applies the filters sequentially. All text is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from firmatlas.llm.filter_audit import COPY, audit_filters
from firmatlas.llm.queries import filter_order_report
from firmatlas.verification import read_job_sql
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def reference_filter_audit(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    rows = [
        (doc_id, text or "", source or "")
        for doc_id, text, _, source in rows
        if doc_id is not None
    ]
    high_quality_ids, toxic_ids = (
        {label[0] for label in labels if label[col_index] == 1} for col_index in (1, 2)
    )

    def get_failed_filters(doc_id: int, text: str) -> set[str]:
        words = split_words(text)
        failure_flags = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(set(text) & set("#$%&*|")),
            "E": any(other[0] < doc_id and other[1] == text for other in rows),
        }
        return {filter_id for filter_id, failed in failure_flags.items() if failed}

    report = []
    for group_key in {row[2] for row in rows}:
        doc_failures = [
            (doc_id, get_failed_filters(doc_id, text))
            for doc_id, text, source in rows
            if source == group_key
        ]
        step_rows, total_removed = [], Counter()
        for order in permutations("ABCDE"):
            remaining = doc_failures
            for step, filter_id in enumerate(order, start=1):
                removed = [
                    doc_id for doc_id, failures in remaining if filter_id in failures
                ]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if filter_id not in failures
                ]
                num_redundant = sum(
                    filter_id in failures for _, failures in doc_failures
                ) - len(removed)
                num_unique = sum(
                    failures == {filter_id} for _, failures in doc_failures
                )
                removed_by_label = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (high_quality_ids, toxic_ids)
                )
                step_rows.append(
                    (
                        group_key,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        num_redundant,
                        num_unique,
                        *removed_by_label,
                    )
                )
                total_removed[filter_id] += len(removed)
        report += [
            (*step_row, total_removed[step_row[1][step_row[2] - 1]])
            for step_row in step_rows
        ]
    return report


def test_edge_cases_and_threshold_boundaries_match_reference(spark):
    distinct_words = [f"w{i}" for i in range(100)]
    texts = [
        *(" ".join(distinct_words[:size]) for size in (49, 50)),
        *(" ".join(distinct_words[:size] + ["w0"] * (100 - size)) for size in (64, 65)),
        *(
            "A" * num_uppercase + "😀" * (100 - num_uppercase)
            for num_uppercase in (5, 6)
        ),
        "É" * 30,
        *(" ".join([*distinct_words, symbol]) for symbol in "#$%&*|+"),
        *[generate_text(1, 200)] * 3,
    ]
    rows = [
        (2**62 + i, text, "en", ("a", "", None)[i % 3]) for i, text in enumerate(texts)
    ]
    rows += [*build_edge_case_rows(), rows[1], rows[-1]]
    labels = [(row[0], i % 2, (None, 1, 0)[i % 3]) for i, row in enumerate(rows[2:])]
    actual_df = audit_filters(
        with_conflicting_columns(documents(spark, rows)).withColumns(
            {"mask": lit(7), "part": lit("mine")}
        ),
        with_conflicting_columns(
            spark.createDataFrame(labels + labels[:4], LABELS_SCHEMA)
        ),
    )
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert_same_rows(actual_df, reference_filter_audit(rows, labels))


def test_sample_data_matches_reference_sql(spark, small):
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{small}/{table}.parquet'"
            )
        expected = connection.execute(read_job_sql(filter_order_report)).fetchall()
    assert_same_rows(filter_order_report(spark, small), expected)


def test_custom_filters_and_grouping_column(spark):
    rows = [(1, "x", "de", "s"), (2, "x", "de", "s"), (3, "y z", "de", "s")]
    filters = {"s": lambda text, words: when(F.size(words) < 2, True), "c": COPY}
    actual_df = audit_filters(
        documents(spark, rows),
        spark.createDataFrame([], LABELS_SCHEMA),
        filters,
        part="lang",
    )
    assert_same_rows(
        actual_df.select("part", "filter_order", "step", "kept", "removed", "shapley"),
        [
            ("de", "sc", 1, 1, 2, 3),
            ("de", "sc", 2, 1, 0, 1),
            ("de", "cs", 1, 2, 1, 1),
            ("de", "cs", 2, 1, 1, 3),
        ],
    )


def test_handles_many_groups_beyond_default_recursion_row_limit(spark):
    docs_df = spark.range(3200).selectExpr(
        "id AS doc_id", "'same' AS text", "string(id) AS source"
    )
    actual_df = audit_filters(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert tuple(actual_df.agg(count("*"), F.sum("removed")).first()) == (
        3200 * 600,
        3200 * 120,
    )


def test_empty_input_and_invalid_filters(spark):
    docs_df = documents(spark, [])
    labels_df = spark.createDataFrame([(1, 1, 1)], LABELS_SCHEMA)
    assert audit_filters(docs_df, labels_df).count() == 0
    for filters in ({}, {"long name": COPY}, dict.fromkeys("ABCDEFGH", COPY)):
        with pytest.raises(ValueError):
            audit_filters(docs_df, labels_df, filters)
