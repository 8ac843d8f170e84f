from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import pytest

from firmatlas.llm.corpus import seeded_fraction
from firmatlas.llm.mixing import WILDCARD, MixConfig, compute_leaf_quotas, mix_sources
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)

LEAVES_SCHEMA = "domain string, lang string, source string, available long"
TREE = [
    ("web", "en", "a", 10),
    ("web", "en", "b", 1000),
    ("web", "fr", "c", 1000),
    ("books", "en", "d", 1000),
]


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        # The shortfall from source a is reallocated to its sibling b.
        (MixConfig(tokens=400), [10, 90, 100, 200]),
        # English web text is exhausted, so its shortfall is reallocated to French web text before books.
        (
            MixConfig(tokens=2000, weights={("web",): 3, (WILDCARD, "en"): 9}),
            [10, 1000, 490, 500],
        ),
        (MixConfig(tokens=2500, weights={("web",): 99}), [10, 1000, 1000, 490]),
        (MixConfig(tokens=10**6, max_epochs=2), [20, 2000, 2000, 2000]),
        (
            MixConfig(tokens=2000, weights={("web", "en", "b"): 0, ("books",): 0}),
            [10, 0, 1000, 0],
        ),
        (MixConfig(share=0.1), [10, 65, 75, 151]),
        (MixConfig(tokens=0), [0, 0, 0, 0]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, recipe, expected):
    quotas_df = compute_leaf_quotas(
        spark.createDataFrame(TREE, LEAVES_SCHEMA), recipe
    ).orderBy("source")
    assert [row.quota for row in quotas_df.collect()] == expected


def test_each_leaf_fills_quota_in_seeded_epoch_order(spark):
    rows = [
        (
            n,
            generate_text(n, n % 17),
            ("en", "fr")[n % 7 == 0],
            ("hot", "hot", "s1", "s2x")[n % 4],
        )
        for n in range(900)
    ]
    rows += build_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    config = MixConfig(
        {"small": "s[0-9]"},
        {("small",): 2, (WILDCARD, WILDCARD, "src0"): 0.2},
        tokens=9000,
        max_epochs=4,
        seed=5,
    )
    mixed_df = mix_sources(docs_df, config)
    assert (
        "Python" not in get_executed_plan(mixed_df)
        and mixed_df.first()["key"] == "mine"
    )

    sort_keys = docs_df.selectExpr("doc_id", "explode(sequence(0L, 3L)) AS epoch")
    sort_keys = {
        row[:2]: row[2]
        for row in sort_keys.select(
            "*", seeded_fraction(5, "epoch", "doc_id")
        ).collect()
    }
    token_counts_by_leaf = defaultdict(dict)
    for doc_id, text, lang, source in rows:
        if doc_id is not None and split_words(text):
            token_counts_by_leaf[
                "small" if source == "s1" else "web", lang or "", source or ""
            ][doc_id] = len(split_words(text))
    leaves_df = spark.createDataFrame(
        [
            (*leaf, sum(token_counts.values()))
            for leaf, token_counts in token_counts_by_leaf.items()
        ],
        LEAVES_SCHEMA,
    )
    expected = []
    for row in compute_leaf_quotas(leaves_df, config).collect():
        token_counts, remaining_quota = (
            token_counts_by_leaf[row.domain, row.lang, row.source],
            row.quota,
        )
        for epoch in range(4):
            for doc_id in sorted(
                token_counts, key=lambda doc_id: sort_keys[doc_id, epoch]
            ):
                expected += [(doc_id, epoch, token_counts[doc_id])] * (
                    remaining_quota > 0
                )
                remaining_quota -= token_counts[doc_id]
    actual = sorted(
        map(tuple, mixed_df.select("doc_id", "epoch", "n_tokens").collect())
    )
    assert actual == sorted(expected) and max(epoch for _, epoch, _ in actual) == 3

    def collect_sampled_keys(df, config) -> set:
        return set(mix_sources(df, config).select("doc_id", "epoch").collect())

    assert (
        collect_sampled_keys(docs_df.repartition(7), config)
        == {row[:2] for row in actual}
        != collect_sampled_keys(docs_df, replace(config, seed=6))
    )


def test_samples_duplicates_together_and_handles_empty_input(spark):
    assert (
        mix_sources(documents(spark, [(1, "a b")] * 2), MixConfig(tokens=1)).count()
        == 2
    )
    assert mix_sources(documents(spark, []), MixConfig()).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig(weights={("web",): -1})


def test_quotas_sum_to_budget_with_many_sibling_sources(spark):
    leaves_df = spark.range(200_000).selectExpr(
        "'web' AS domain", "'en' AS lang", "string(id) AS source", "id % 100 + 1"
    )
    quotas_df = compute_leaf_quotas(
        leaves_df.toDF("domain", "lang", "source", "available"),
        MixConfig(tokens=5_000_000),
    )
    assert "currentrow$(), unboundedfollowing$()" not in get_executed_plan(quotas_df)
    assert tuple(
        quotas_df.selectExpr("sum(quota)", "bool_and(quota <= available)").first()
    ) == (5_000_000, True)
