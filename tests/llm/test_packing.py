from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from firmatlas.llm import tokenizing
from firmatlas.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from firmatlas.llm.patterns import (
    best_fit_decreasing,
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_sequences,
)
from firmatlas.llm.tokenizing import Encoder, default_tokenizer_path
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ENCODER = Encoder(default_tokenizer_path())
REFERENCE_TOKENIZER = Tokenizer.from_file(default_tokenizer_path())
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    ",",
    "'s",
    "'",
    "a",
    "The",
    "é",
    "ß",
    "12",
    " ",
    "\u0085",
    " ",
    "😀",
    "<|endoftext|>",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        min_size=1,
        max_size=5,
    )
)
def test_word_cache_does_not_change_token_ids(texts):
    ids, counts = ENCODER.encode(pa.array(texts))
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


def test_incompatible_tokenizer_falls_back_to_encoding_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Encoder(path)
    text = "Some words, then. More"
    assert ENCODER.cuts_words and not encoder.cuts_words
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def assert_same_encoding(
    encoder: Encoder, reference: Tokenizer, texts: list[str | None]
) -> None:
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert counts.tolist() == list(map(len, expected)) and ids.tolist() == [
        token for tokens in expected for token in tokens
    ]


def make_spied_encoder() -> tuple[Encoder, Mock]:
    encoder = Encoder(default_tokenizer_path())
    encoder.tokenizer = Mock(
        wraps=encoder.tokenizer, pre_tokenizer=encoder.tokenizer.pre_tokenizer
    )
    return encoder, encoder.tokenizer.encode_batch_fast


def test_uncached_words_are_concatenated_for_tokenization():
    encoder, encode_spy = make_spied_encoder()
    words = ["".join(letters) for letters in product("aeTsßénж", repeat=5)]
    assert_same_encoding(
        encoder,
        REFERENCE_TOKENIZER,
        [" ".join(words), "\n".join(words[:9000]), "'s ".join(words[:9000])],
    )
    assert (
        sum(len(call.args[0]) for call in encode_spy.call_args_list) < len(words) / 20
    )


def test_cache_eviction_retains_frequent_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    encoder, encode_spy = make_spied_encoder()
    for batch in range(20):
        assert_same_encoding(
            encoder,
            REFERENCE_TOKENIZER,
            [" common" + "".join(f" w{batch}x{n}" for n in range(20))],
        )
        assert len(encoder.words) <= 50 + 21
    assert (
        sum(
            text.count("common")
            for call in encode_spy.call_args_list
            for text in call.args[0]
        )
        == 1
    )


def test_edge_case_texts_match_reference_tokenizer():
    # Synthetic input: every one- and two-byte UTF-8 character as a word, plus unusual symbols and whitespace.
    characters = "".join(
        f" {chr(code_point)} a{chr(code_point)}s" for code_point in range(0x800)
    )
    edge_cases = [
        None,
        "",
        " ",
        "a \xa0 \xa0 à à",
        " x<|endoftext|> y <|endoftext|>",
        "字" * 3000,
        " " + "z" * 5000,
        "a",
        "a",
    ]
    encoder = Encoder(default_tokenizer_path())
    for texts in ([], [None, ""], [characters], edge_cases, edge_cases):
        assert_same_encoding(encoder, REFERENCE_TOKENIZER, texts)


@pytest.mark.parametrize(("missing", "merges"), [("b", []), ("", [("a", "Ġ")])])
def test_words_are_encoded_separately_if_vocab_has_missing_bytes_or_cross_word_merges(
    tmp_path, missing, merges
):
    tokens = [
        *sorted(set(pre_tokenizers.ByteLevel.alphabet()) - {missing}),
        *map("".join, merges),
    ]
    reference = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    reference.save(path := str(tmp_path / "tokenizer.json"))
    assert_same_encoding(Encoder(path), reference, ["a ba ca bb da"])


def test_fitted_pattern_counts_satisfy_kkt_conditions():
    patterns = enumerate_full_patterns(40)
    histogram = np.random.default_rng(1).integers(0, 500, 41).astype(float)
    weights = np.minimum(np.arange(41), 1.0)
    pattern_counts = fit_pattern_counts(patterns, histogram, weights)
    matrix = (
        np.array([np.bincount(pattern, minlength=41) for pattern in patterns]).T
        * weights[:, None]
    )
    gradient = matrix.T @ (weights * histogram - matrix @ pattern_counts)
    assert (patterns.sum(axis=1) == 40).all() and len(patterns) == round(
        (40 + 3) ** 2 / 12
    )
    assert (
        pattern_counts.min() >= 0
        and gradient.max() < 1e-3
        and abs(gradient[pattern_counts > 0]).max() < 1e-3
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_assigns_every_chunk_exactly_once(counts):
    histogram = np.array([0, *counts])
    assigned_counts = Counter()
    for pattern, num_sequences in plan_sequences(histogram).items():
        assert 0 < sum(pattern) <= len(counts) and num_sequences > 0
        for length in pattern:
            assigned_counts[length] += num_sequences
    assert [
        assigned_counts[length] for length in range(len(histogram))
    ] == histogram.tolist()


def optimal_sequence_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum sequence count, using bitmask DP over (sequence count, tokens in the last sequence)."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        transitions = [
            (*best[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        ]
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in transitions
            )
        )
    return best[-1][0]


def test_plan_is_within_one_sequence_of_optimal():
    optimality_gaps = [
        sum(plan_sequences(np.bincount(lengths, minlength=25)).values())
        - optimal_sequence_count(lengths.tolist(), 24)
        for lengths in np.random.default_rng(2).integers(1, 20, (100, 10))
    ]
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= 10


def test_plan_beats_best_fit_decreasing_on_adversarial_input():
    histogram = np.bincount([44, 24, 32] * 600 + [35, 35, 30] * 600, minlength=101)
    assert (
        sum(plan_sequences(histogram).values())
        == 1200
        < sum(best_fit_decreasing(histogram).values())
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *((n, generate_text(n, n % 90)) for n in range(300)),
        *((400 + n, "hot copy") for n in range(200)),
        *build_edge_case_rows(),
    ]
    rows += [(1000 + n, " a" * n) for n in (62, 63, 64, 127, 128)]
    chunks_df = chunk_documents(
        with_conflicting_columns(documents(spark, rows)), max_tokens=64
    )
    packed_df = pack_pieces(
        with_conflicting_columns(chunks_df).selectExpr("*", "-1 AS offset"),
        max_tokens=64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    lengths = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert (row.start, row.piece, row.rank) == (
            len(tokens_by_doc[row.doc_id]),
            len(lengths[row.doc_id]),
            "mine",
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
        lengths[row.doc_id].append(row.length)
    assert tokens_by_doc == {
        row[0]: [*REFERENCE_TOKENIZER.encode(row[1] or "").ids, 2]
        for row in rows
        if row[0] is not None
    }
    assert (
        all(set(chunk_lengths[1:]) <= {64} for chunk_lengths in lengths.values())
        and lengths[1063] == [64]
        and lengths[1064] == [1, 64]
    )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert (
        max(map(len, sequences.values())) == 64
        and len(sequences) <= 1.005 * total_tokens / 64 + 1
    )


def test_packing_keeps_duplicate_rows_and_handles_empty_input(spark):
    packed_df = pack_pieces(chunk_documents(documents(spark, [(1, "a")] * 2)))
    assert sorted((row.sequence_id, row.offset) for row in packed_df.collect()) == [
        (0, 0),
        (0, 2),
    ]
    assert pack_pieces(chunk_documents(documents(spark, []))).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            max_tokens=8,
        )
