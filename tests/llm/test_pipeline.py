"""End-to-end tests for the corpus pipeline. The "toxic" word is a made-up placeholder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.functions import length

from corpus_pipeline import STAGES, run
from firmatlas.sources.folders import shared_folder
from tests.llm.corpora import (
    collect_by_id,
    documents,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

PASSAGE = generate_text(1000, 60, stem="p")
TOXIC_IDS = set(range(0, 300, 6))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (
            n,
            generate_text(n, 200) + " zorblik" * (n in TOXIC_IDS),
            "en",
            f"src{n % 4 * 3}",
        )
        for n in range(300)
    ]
    rows += [
        (400, rows[1][1]),
        (401, rows[2][1] + " more"),
        (402, f"{generate_text(402, 99)} {PASSAGE}"),
        (403, f"{PASSAGE} {generate_text(403, 99)}"),
    ]
    docs_df = documents(spark, [*rows, rows[5], *build_edge_case_rows()]).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_conflicting_columns(docs_df).selectExpr(
        "*", "'mine' AS epoch", "'mine' AS n_words"
    ).write.parquet(f"{path}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(n, int(n in TOXIC_IDS)) for n in range(240)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    docs_df, results = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{tmp_path}/{name}")
        input_dtypes, docs_df = docs_df.dtypes, spark.read.parquet(f"{tmp_path}/{name}")
        results[name] = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.dtypes == input_dtypes and {
            row.epoch + row.n_words for row in results[name].values()
        } == {"minemine"}
    non_toxic, deduped, trimmed, mixed = results.values()
    assert (
        non_toxic.keys()
        == {-5, *range(300), *range(400, 404), *range(9000, 9010)} - TOXIC_IDS
    )
    assert non_toxic.keys() - deduped.keys() == {400, 401, 9004, 9006}
    # The very long document 9007 shares a prefix with document 77, so it is trimmed too.
    assert trimmed.keys() == deduped.keys() and {
        n for n in trimmed if trimmed[n] != deduped[n]
    } - {5} == {403, 9007}
    assert trimmed[403].text == generate_text(403, 99) and trimmed[403].n_chars == len(
        trimmed[403].text
    )
    assert mixed.keys() < trimmed.keys() and all(
        split_words(row.text) for row in mixed.values()
    )
    assert {
        row.doc_id for row in STAGES[-1][1](spark, docs_df, folder).collect()
    } == mixed.keys()


def test_run_cleans_up_intermediate_outputs(spark, folder):
    shared_dir = shared_folder(spark).removeprefix("file:")
    entries_before = set(os.listdir(shared_dir))
    assert (
        collect_by_id(run(spark, folder).filter("piece = 0").select("doc_id"))
        .keys()
        .isdisjoint(TOXIC_IDS)
    )
    assert len(set(os.listdir(shared_dir)) - entries_before) == 1


def test_empty_input_returns_no_rows(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, docs_df, folder).isEmpty() for _, stage in STAGES)
