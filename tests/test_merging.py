"""Tests comparing MergedTable with an in-memory reference on the same synthetic batches."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmatlas.sources import folders, merging
from firmatlas.sources.merging import MergedTable
from tests.comparing import assert_same_rows, get_parquet_mtimes


@pytest.fixture
def table(spark, tmp_path) -> MergedTable:
    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    table = MergedTable(
        spark,
        str(tmp_path),
        "key bigint, value bigint",
        "key",
        get_max_per_key,
        buckets=4,
    )
    table.merge(spark.range(20_000).selectExpr("id AS key", "id AS value"))
    return table


def test_small_batch_is_evaluated_once_without_rewriting_existing_rows(
    spark, table, tmp_path
):
    table.fold()
    initial_mtimes = get_parquet_mtimes(tmp_path)
    evaluated_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            evaluated_count.add(batch.num_rows)
            yield batch

    batch_df = spark.range(50).selectExpr("id * 401 AS key", "15000L AS value")
    table.merge(batch_df.mapInArrow(count_rows, batch_df.schema))
    written_files = get_parquet_mtimes(tmp_path).items() - initial_mtimes.items()
    assert (
        evaluated_count.value
        == sum(pq.read_metadata(path).num_rows for path, _ in written_files)
        == 50
    )
    assert_same_rows(
        table.read(),
        [(key, max(key, 15_000 * (key % 401 == 0))) for key in range(20_000)],
    )


def test_compaction_of_pending_batches_recovers_from_interruption(
    spark, table, monkeypatch
):
    expected = {key: key for key in range(20_000)}
    original_touch = folders.touch

    def upsert(key: int) -> None:
        expected[key] = 10**6
        table.merge(spark.sql(f"SELECT {key}L AS key, 1000000L AS value"))

    def interrupt_compaction(_, path: str) -> None:
        if path.endswith("-0"):
            raise InterruptedError
        original_touch(spark, path)

    monkeypatch.setattr(merging, "MAX_PENDING_BATCHES", 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "touch", interrupt_compaction)
        upsert(1)
    assert_same_rows(table.read(), expected.items())
    for key, is_pending in ((-1, False), (2, True), (3, False)):
        upsert(key)
        assert (
            any("_pending" in path for path in table.read().inputFiles()) == is_pending
        )
        assert_same_rows(table.read(), expected.items())
