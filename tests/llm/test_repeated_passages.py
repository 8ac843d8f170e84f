from __future__ import annotations

import random

import numpy as np
import pytest

from firmatlas.llm.countmin import CountMinSketch, build_sparse_sketch
from firmatlas.llm.queries import repeated_passage_report
from firmatlas.llm.repeated_passages import remove_repeated_passages
from firmatlas.verification import read_job_sql
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    build_edge_case_rows,
    get_executed_plan,
    generate_text,
    query,
    with_conflicting_columns,
    split_words,
)


def reference_repeated_passages(rows: list[tuple], window: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(
        ((row[0], row[1] or "") for row in rows if row[0] is not None)
    ):
        words, removed = split_words(text), set()
        for i in range(len(words) - window + 1):
            if tuple(words[i : i + window]) in seen:
                removed.update(range(i, i + window))
            seen.add(tuple(words[i : i + window]))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        result.append((doc_id, len(words), len(removed), deduped_text, sorted(removed)))
    return result


@pytest.mark.parametrize("width", [16, 40_000])
def test_merged_sketches_never_underestimate(width):
    partitions = np.random.default_rng(0).integers(0, 30_000, (5, 2000), np.uint32)
    sketch = CountMinSketch(width)
    for partition in partitions:
        sketch.merge(build_sparse_sketch(partition))
    keys, counts = np.unique(partitions, return_counts=True)
    estimates = sketch.estimate(keys)
    assert (estimates >= np.minimum(counts, 2)).all()
    assert width == 16 or (estimates[counts == 1] > 1).mean() < 0.02


@pytest.mark.parametrize(("window", "size"), [(20, 4 << 20), (20, 5000), (3, 5000)])
def test_matches_brute_force(spark, window, size):
    rng = random.Random(2)
    passage = generate_text(1, 60)
    rows = [
        (
            n,
            f"{generate_text(n + 10, rng.randrange(50))}\n{passage * (n % 3 == 0)}\t{generate_text(n + 500, 9)}",
        )
        for n in range(200)
    ]
    rows += [
        (300, "again " * 70),
        (301, passage.upper()),
        (302, " ".join(passage.split()[:19])),
        rows[7],
        (7, generate_text(4, 40)),
    ]
    rows += build_edge_case_rows()
    deduped_rows = remove_repeated_passages(
        documents(spark, rows), window, size, size
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            " ".join(split_words(r.text)),
            [n for s in r.removed_spans for n in range(*s)],
        )
        for r in deduped_rows
    ]
    assert_same_rows(actual, reference_repeated_passages(rows, window))


def test_preserves_remaining_whitespace_and_input_columns(spark):
    rows = [(1, " a b c\n"), (2, "x\ta b  c\n\ny "), (3, None), (4, "a b c")]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS N_WORDS", "map(1, array(now())) AS m"
    )
    deduped_df = remove_repeated_passages(docs_df, window=3)
    actual = collect_by_id(deduped_df)
    assert [actual[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        " a b c\n",
        "x\ty ",
        None,
        "",
    ]
    assert deduped_df.columns == [
        *(name for name in docs_df.columns if name != "N_WORDS"),
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert actual[2].chunk == "mine" and actual[2].n_words == 5
    assert (
        get_executed_plan(deduped_df)
        .partition("Initial Plan")[0]
        .count("ReusedExchange")
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_sample_data_matches_reference_sql(spark, small):
    expected = query(small, "documents", read_job_sql(repeated_passage_report))
    assert_same_rows(repeated_passage_report(spark, small), expected)
