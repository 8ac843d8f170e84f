from __future__ import annotations

import math
import random
import zlib
from itertools import combinations
from string import ascii_lowercase

import numpy as np
from pyspark.sql.functions import col

from firmatlas.llm.arrays import mix
from firmatlas.llm.fingerprints import (
    MAX_DISTANCE,
    fingerprint_distance,
    fingerprint,
    fingerprint_documents,
    likeness,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_difference(left: str, right: str) -> int:
    distance = left[:2] != right[:2]
    for header_field in (slice(2, 4), slice(4, 5), slice(5, 6)):
        delta = abs(int(left[header_field], 16) - int(right[header_field], 16))
        distance += delta if delta < 2 else 1 + 6 * (delta - 1)
    for shift in range(0, 256, 2):
        distance += (0, 1, 2, 6)[
            abs((int(left[6:], 16) >> shift & 3) - (int(right[6:], 16) >> shift & 3))
        ]
    return min(distance, MAX_DISTANCE)


def reference_digest(text: str | None) -> str:
    data, counts = (text or "").encode(), [0] * 128
    padded = bytes(4) + data + bytes(4)
    for multiplier, (near_offset, far_offset) in zip(
        mix(np.arange(1, 7, dtype=np.uint64)).tolist(), combinations(range(1, 5), 2)
    ):
        for pos in range(4, len(padded)):
            triplet = (
                padded[pos]
                + 256 * padded[pos - near_offset]
                + 65_536 * padded[pos - far_offset]
            )
            counts[triplet * (multiplier | 1) % 2**32 // 2**25] += 1
    quartiles = [sorted(counts)[rank] for rank in (31, 63, 95)]
    ratios = "".join(
        f"{min(16 * quartile // max(quartiles[2], 1), 15):x}"
        for quartile in quartiles[:2]
    )
    codes = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    return f"{zlib.crc32(data) % 256:02x}{int(math.log(len(data) + 1, 1.2)):02x}{ratios}{codes:064x}"


def test_fingerprints_match_reference(spark):
    rows = [
        *build_edge_case_rows()[:-1],
        (1, generate_text(1, 150_000)),
        *((n, generate_text(n, 7 * n)) for n in range(2, 30)),
    ]
    actual = fingerprint_documents(documents(spark, rows).coalesce(1)).collect()
    assert dict(actual) == {row[0]: reference_digest(row[1]) for row in rows}


def test_fingerprint_distance_matches_reference(spark):
    rng = random.Random(0)
    digests = ["".join(rng.choices("0123456789abcdef", k=70)) for _ in range(200)]
    pairs = [
        (a, "".join(rng.choice(b) if rng.random() < n / 200 else x for x in a))
        for n, (a, b) in enumerate(zip(digests, digests[1:]))
    ]
    pairs += [("0" * 70, "f" * 70), (digests[0], None)]
    actual = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(fingerprint_distance(col("a"), col("b")))
        .collect()
    )
    assert [row[0] for row in actual] == [
        b and reference_difference(a, b) for a, b in pairs
    ]


def test_similarity_decreases_as_more_words_are_replaced(spark):
    def generate_words(seed: int, num_words: int) -> list[str]:
        rng = random.Random(seed)
        return [
            "".join(rng.choices(ascii_lowercase, k=rng.randrange(2, 9)))
            for _ in range(num_words)
        ]

    def generate_variant(seed: int, num_replaced: int) -> str:
        return " ".join(
            generate_words(seed, 600 - num_replaced)
            + generate_words(seed + 100, num_replaced)
        )

    rows = [
        (num_replaced, generate_variant(seed, 0), generate_variant(seed, num_replaced))
        for seed in range(20)
        for num_replaced in (0, 20, 300, 600)
    ]
    pairs_df = spark.createDataFrame(rows, "words int, a string, b string")
    pairs_df = pairs_df.select(
        "words",
        likeness(fingerprint(col("a")), fingerprint(col("b"))).alias("likeness"),
    )
    means = [
        row[1]
        for row in pairs_df.groupBy("words").avg("likeness").orderBy("words").collect()
    ]
    assert (
        means[0] == 1
        and means == sorted(means, reverse=True)
        and means[1] > means[3] + 0.1
    )


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = generate_text(1, 40_000)
    rows = [
        *build_edge_case_rows(),
        (1, long_text),
        (2, long_text + " and a different end " * 500),
    ]
    actual = collect_by_id(
        fingerprint_documents(
            with_conflicting_columns(documents(spark, rows)).coalesce(1)
        )
    )
    assert actual == collect_by_id(
        fingerprint_documents(documents(spark, rows[::-1]).repartition(5))
    )
    assert None not in actual and {len(row.fingerprint) for row in actual.values()} == {
        70
    }
    assert (
        actual[9000][1] == actual[9001][1] != actual[9002][1]
        and actual[9005][1] == actual[9006][1]
    )
    assert actual[1][1] != actual[2][1] and actual[9003][1] != actual[9004][1]


def test_preserves_duplicates_and_handles_empty_input(spark):
    first, second = fingerprint_documents(documents(spark, [(1, "same")] * 2)).collect()
    assert first == second and fingerprint_documents(documents(spark, [])).isEmpty()
