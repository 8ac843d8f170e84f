from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmatlas.llm.arrays import pack_binary, slice_text_batches, unpack_binary
from firmatlas.llm.lookup import (
    HotKeyTable,
    BloomFilter,
    commonest,
    anti_join_documents,
)
from firmatlas.llm.words import TokenizedTexts
from tests.llm.corpora import ascii_lower, with_conflicting_columns, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé😀\x00 \t\n\x0b\x1c ", max_size=60), max_size=8
)


@given(TEXTS_STRATEGY, st.booleans())
def test_tokenization_matches_reference_without_hash_collisions(texts, lower):
    tokenized = TokenizedTexts.of(
        pa.array([None, *texts], pa.string()).slice(1), lower=lower
    )
    expected = [split_words(ascii_lower(text) if lower else text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert tokenized.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert [
        bytes(tokenized.data[start : start + n]).decode()
        for start, n in zip(tokenized.starts, tokenized.lengths)
    ] == all_words
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(TokenizedTexts.of(pa.array(variants)).hashes())) == 100


def test_pack_binary_round_trips():
    values = np.arange(7, dtype=np.uint32)
    offsets = np.array([0, 0, 3, 7])
    actual_values, actual_offsets = unpack_binary(
        pack_binary(values, offsets).slice(2), np.uint32
    )
    assert actual_values.tolist() == [3, 4, 5, 6] and actual_offsets.tolist() == [0, 4]


def test_batch_slicing_preserves_rows_and_limits_slice_size():
    batch = pa.record_batch({"text": ["x" * 700, None, "y" * 5000, *["z" * 300] * 20]})
    slices = list(slice_text_batches([batch], 2000))
    assert pa.Table.from_batches(slices).equals(pa.Table.from_batches([batch]))
    assert max(batch_slice.num_rows for batch_slice in slices) <= 4


def test_hot_key_table_returns_correct_index_or_miss():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 2000)
    indices = HotKeyTable(keys[:1000]).find(keys.view(np.uint64))
    assert ((indices == np.arange(2000)) | (indices == -1)).all() and (
        indices[1000:] == -1
    ).all()
    assert indices[0] == 0 and (indices >= 0).sum() > 800


def test_bloom_filter_has_no_false_negatives_and_hot_keys_respect_limit(spark):
    counts_df = spark.range(5000).selectExpr(
        "xxhash64(id) AS key", "1 + 5000 DIV (id + 1) AS count"
    )
    keys = counts_df.toArrow()["key"].to_numpy().view(np.uint64)
    bloom_filter = BloomFilter.of(counts_df)
    assert (
        bloom_filter.may_hold(keys).all()
        and bloom_filter.may_hold(keys * np.uint64(3)).mean() < 0.02
    )
    hot_keys = commonest(counts_df, 100)
    assert 50 < hot_keys.num_rows <= 100 and hot_keys["count"][0].as_py() == 5001


@pytest.mark.parametrize("max_words", [1, 1 << 20])
def test_anti_join_is_exact_even_with_saturated_bloom_filter(spark, max_words):
    docs_df = with_conflicting_columns(
        spark.range(3000).selectExpr("int(nullif(id % 1500, 7)) AS doc_id")
    )
    actual_df = anti_join_documents(
        docs_df, spark.range(0, 2000, 3).toDF("doc_id"), max_words
    )
    assert actual_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in actual_df.collect()) == sorted(
        [n for n in range(1500) if n % 3 and n != 7] * 2
    )
