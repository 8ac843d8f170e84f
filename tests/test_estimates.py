"""Tests that sketch estimates stay within their documented error bounds of the exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from firmatlas.plans.estimates.sketches import (
    approx_capital_quantiles,
    approx_distinct_companies,
    approx_most_requested_companies,
)
from firmatlas.verification import read_job_sql
from tests.building import START_TIME, write_tables
from tests.comparing import assert_same_rows, query, arrow_to_rows


@pytest.fixture(scope="module")
def many(tmp_path_factory) -> str:
    """Write a synthetic dataset large enough to force every sketch to approximate."""
    rng = random.Random(4)
    keys = (
        [f"rare{n}" for n in range(97_000)]
        + ["at"] * 500
        + ["below"] * 399
        + [""] * 2101
    )
    rng.shuffle(keys)
    requests = [
        {"request_id": n, "requested_at": START_TIME, "cnpj_basico": key}
        for n, key in enumerate([*keys, None])
    ]
    return write_tables(
        tmp_path_factory.mktemp("many"),
        estabelecimentos=[
            {
                "cnpj_basico": f"{n % 70_000}",
                "uf": "SP",
                "situacao_cadastral": "02",
                "month": 1 + n // 50_000,
            }
            for n in range(100_000)
        ],
        empresas=[
            {"capital_social_da_empresa": f"{rng.paretovariate(1):.2f}"}
            for _ in range(100_000)
        ],
        lookup_requests=requests
        + [row for row in requests if row["cnpj_basico"] == "below"],
    )


@pytest.fixture(params=["small", "awkward", "empty", "many"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_companies(spark, folder):
    exact_rows = query(
        folder, read_job_sql(approx_distinct_companies, "exact_distinct_companies")
    )
    approx_rows = arrow_to_rows(approx_distinct_companies(spark, folder))
    for (*group, estimate), (*expected_group, exact_count) in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert group == expected_group
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            0.05 * exact_count, 2
        )


def test_merges_new_month_with_stored_sketches(spark, awkward, tmp_path):
    approx_distinct_companies(spark, awkward, [202309, 202312, 202401], str(tmp_path))
    merged_df = approx_distinct_companies(
        spark, awkward, [202401, 202402, 202404], str(tmp_path)
    )
    assert_same_rows(merged_df, approx_distinct_companies(spark, awkward))


def test_capital_quantiles(spark, folder):
    sql = read_job_sql(approx_capital_quantiles, "sorted_capitals")
    amounts_by_group = {row[:3]: row[3] for row in query(folder, sql)}
    approx_rows = sorted(arrow_to_rows(approx_capital_quantiles(spark, folder)))
    assert [row[:4] for row in approx_rows] == [
        (*group, p)
        for group in sorted(amounts_by_group)
        for p in (10, 25, 50, 75, 90, 99)
    ]
    for *group, percentile, count, capital in approx_rows:
        amounts = amounts_by_group[tuple(group)]
        assert count == len(amounts) and capital in amounts
        assert bisect_right(amounts, capital) >= (percentile / 100 - 0.005) * count
        assert bisect_left(amounts, capital) <= (percentile / 100 + 0.005) * count
    assert all(
        lower[5] <= upper[5]
        for lower, upper in zip(approx_rows, approx_rows[1:])
        if lower[:3] == upper[:3]
    )


def test_most_requested_companies(spark, folder):
    exact_counts = Counter(
        dict(
            query(
                folder,
                read_job_sql(approx_most_requested_companies, "exact_request_counts"),
            )
        )
    )
    total = exact_counts.total()
    approx_rows = arrow_to_rows(approx_most_requested_companies(spark, folder))
    assert {row[0] for row in approx_rows} >= {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    }
    for key, estimate, reported_total in approx_rows:
        assert (
            exact_counts[key] >= 0.004 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
            and reported_total == total
        )
