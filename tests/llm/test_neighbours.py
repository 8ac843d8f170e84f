from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit

from firmatlas.llm.neighbours import compare_with_next
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, build_edge_case_rows, with_conflicting_columns

_HASHED_IDS = [random.Random(seed).getrandbits(64) - 2**63 for seed in range(500)]
CASES = {
    "hashed and extreme ids": [
        (n, str(n)) for n in (*_HASHED_IDS, -(2**63), 2**63 - 1, 2**53, 2**53 + 1)
    ],
    "odd rows": [*build_edge_case_rows(), (9003, "another"), (9003, "one")],
    "one": [(7, "alone")],
    "none": [],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_pairs_each_document_with_next_in_id_order(spark, settings, rows):
    def add_text_columns(pairs_df):
        return pairs_df.withColumns({"own": col("text"), "next": col("next_text")})

    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "range", lit("mine")
    )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual_df = compare_with_next(docs_df, add_text_columns, documents_per_task=30)
    ordered = sorted((row[0], row[1] or "") for row in rows if row[0] is not None)
    assert_same_rows(
        actual_df,
        [
            (*current_row, next_row[1])
            for current_row, next_row in zip(ordered, ordered[1:] + ordered[:1])
        ],
    )
