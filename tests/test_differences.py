"""Tests that a diff-based history restores every snapshot exactly, using synthetic data and injected failures."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import lower, spark_partition_id, trim, udf

from firmatlas.catalog import ACTIVITIES, COMPANIES
from firmatlas.plans.storage import differences as storage
from firmatlas.plans.storage.differences import (
    SnapshotHistory,
    restore_snapshot,
    shrink_snapshot_history,
)
from firmatlas.sources import folders
from firmatlas.sources.registry import Registry, list_snapshot_periods
from tests.building import write_tables
from tests.comparing import assert_same_rows, get_parquet_mtimes

CODES_BY_PERIOD = {
    202311: ["a", "a", "b", None],
    202312: ["a", "B", None, None],
    202402: ["a", "a", "a", "b "],
}


def add(history: SnapshotHistory, *periods: int) -> None:
    def build_snapshot(period: int):
        return history.spark.createDataFrame(
            [(code, "same") for code in CODES_BY_PERIOD[period]], ACTIVITIES.columns
        )

    history.add((period, build_snapshot(period)) for period in periods)


def assert_restores(history: SnapshotHistory, *periods: int) -> None:
    assert history.periods() == list(periods)
    for period in periods:
        assert_same_rows(
            history.restore(period),
            [(code, "same", *divmod(period, 100)) for code in CODES_BY_PERIOD[period]],
        )


def test_restores_all_edge_case_snapshots_from_history_alone(spark, awkward, tmp_path):
    registry = Registry(spark, awkward)
    snapshots = {
        period: registry.during([period]).table(COMPANIES)
        for period in list_snapshot_periods(registry.table(COMPANIES))
    }
    SnapshotHistory(spark, str(tmp_path), COMPANIES).add(snapshots.items())
    for period, snapshot_df in snapshots.items():
        assert_same_rows(
            restore_snapshot(spark, str(tmp_path), "empresas", *divmod(period, 100)),
            snapshot_df,
        )
    with pytest.raises(ValueError, match="but not 202310"):
        restore_snapshot(spark, str(tmp_path), "empresas", 2023, 10)


def test_report_matches_hand_computed_counts(spark, tmp_path):
    companies_by_month = {
        1: [("A", "1,50"), ("A", "1,50"), ("b", "-0"), (None, "NA")],
        3: [("A", "01.5"), ("b", "0"), ("B", "")],
    }
    rows = [
        {"month": month, "razao_social": name, "capital_social_da_empresa": amount}
        for month, companies in companies_by_month.items()
        for name, amount in companies
    ]
    assert_same_rows(
        shrink_snapshot_history(spark, write_tables(tmp_path, empresas=rows)),
        [("empresas", 2024, 1, 2, 1, 4, 3, 6), ("empresas", 2024, 3, 3, 0, 3, 3, 5)],
    )


def test_incremental_run_keeps_one_full_snapshot_without_rewriting_diffs(
    spark, tmp_path
):
    history = SnapshotHistory(spark, str(tmp_path), ACTIVITIES)
    add(history, 202311, 202312)
    diff_mtimes = get_parquet_mtimes(tmp_path / "cnaes" / "differences")
    add(history, 202312, 202402)
    mtimes = get_parquet_mtimes(tmp_path)
    assert diff_mtimes.items() < mtimes.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in mtimes
            if "differences" not in path.parts
        )
        == 4
    )
    add(history, *CODES_BY_PERIOD)
    assert get_parquet_mtimes(tmp_path) == mtimes
    assert_restores(history, *CODES_BY_PERIOD)
    with pytest.raises(ValueError, match="after 202402"):
        history.add([(202401, history.restore(202311))])


@pytest.mark.parametrize(
    ("marker", "held"), [("-copy-", [202311]), ("-latest", [202311, 202312])]
)
def test_history_is_restorable_and_resumable_after_interruption(
    spark, tmp_path, monkeypatch, marker, held
):
    history = SnapshotHistory(spark, str(tmp_path), ACTIVITIES)
    original_touch = folders.touch
    add(history, 202311)

    def failing_touch(_, path: str) -> None:
        if marker in Path(path).name:
            raise InterruptedError
        original_touch(spark, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "touch", failing_touch)
        add(history, 202312)
    assert_restores(history, *held)
    add(history, *CODES_BY_PERIOD)
    assert_restores(history, *CODES_BY_PERIOD)


def test_keeps_full_snapshot_when_diff_fails_verification(spark, tmp_path, monkeypatch):
    history = SnapshotHistory(spark, str(tmp_path), ACTIVITIES)
    original_net = SnapshotHistory._net
    add(history, 202311)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="kept whole"
    ):
        patch.setattr(
            SnapshotHistory,
            "_net",
            lambda *args: original_net(*args).withColumn("codigo", lower("codigo")),
        )
        add(history, 202312)
    assert_restores(history, 202311)


def test_restore_splits_heavily_duplicated_row_across_tasks(spark, tmp_path):
    history = SnapshotHistory(spark, str(tmp_path), ACTIVITIES)
    history.add(
        [
            (
                202401,
                spark.range(30_001).selectExpr(
                    "if(id < 5, string(id), NULL) AS codigo", "'' AS descricao"
                ),
            )
        ]
    )
    partition_sizes = (
        history.restore(202401, copies_per_task=1000)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_sizes) == 30_001
        and max(count for _, count in partition_sizes) < 15_000
    )


def codes(spark, *values: str | None):
    return spark.createDataFrame(
        [(code, "same") for code in values], "codigo string, descricao string"
    )


def test_reads_new_snapshots_once_and_copies_only_latest(spark, tmp_path, monkeypatch):
    history = SnapshotHistory(spark, str(tmp_path), ACTIVITIES)
    rows_read = spark.sparkContext.accumulator(0)
    written_dfs = []
    counting_udf = udf(lambda code: rows_read.add(1) or code)
    original_writer = storage.table_writer
    monkeypatch.setattr(
        storage,
        "table_writer",
        lambda df: written_dfs.append(df) or original_writer(df),
    )
    history.add(
        (
            period,
            codes(spark, *CODES_BY_PERIOD[period]).withColumn(
                "codigo", counting_udf("codigo")
            ),
        )
        for period in CODES_BY_PERIOD
    )
    assert rows_read.value == 12 and len(written_dfs) == 1
    assert_restores(history, *CODES_BY_PERIOD)


def test_report_shuffles_stored_rows_once(spark, tmp_path):
    history = SnapshotHistory(spark, str(tmp_path), ACTIVITIES)
    add(history, *CODES_BY_PERIOD)
    plan = history.report()._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(codigo", plan)) == 1
    expected = [
        (2023, 11, 2, 2, 4, 3, 7),
        (2023, 12, 3, 3, 4, 3, 6),
        (2024, 2, 4, 0, 4, 2, 8),
    ]
    assert_same_rows(history.report().drop("dataset"), expected)


def test_restores_unchanged_and_empty_snapshots_across_batches(spark, tmp_path):
    history = SnapshotHistory(spark, str(tmp_path), ACTIVITIES)
    codes_by_period = dict(
        enumerate(
            [["a", None, None], ["a", None, None], [], ["b", "b"], ["b", "b"], []],
            202401,
        )
    )
    snapshots = {
        period: codes(spark, *values).limit(len(values))
        for period, values in codes_by_period.items()
    }
    history.add(snapshots.items(), months_at_once=2)
    assert {path.name for path in (tmp_path / "cnaes").iterdir()} == {
        "_markers",
        "differences",
        "latest",
    }
    for period, values in codes_by_period.items():
        assert_same_rows(history.restore(period).select("codigo"), zip(values))


def test_ignores_diffs_from_interrupted_batch(spark, tmp_path, monkeypatch):
    history = SnapshotHistory(spark, str(tmp_path), ACTIVITIES)

    def failing_touch(*_) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "touch", failing_touch)
        add(history, *CODES_BY_PERIOD)
    assert history.periods() == []
    history.add((period, codes(spark, "c")) for period in (202311, 202402))
    assert_same_rows(history.steps(), [("c", "same", 1, 202402)])


def test_invalid_diff_between_new_snapshots_aborts_batch(spark, tmp_path, monkeypatch):
    history = SnapshotHistory(spark, str(tmp_path), ACTIVITIES)
    original_net = SnapshotHistory._net
    add(history, 202311)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="202312 could not be restored"
    ):
        patch.setattr(
            SnapshotHistory,
            "_net",
            lambda *args: original_net(*args).withColumn("codigo", trim("codigo")),
        )
        add(history, 202312, 202402)
    assert_restores(history, 202311)


def test_verification_tolerates_metrics_doubled_by_task_retries(
    spark, tmp_path, monkeypatch
):
    history = SnapshotHistory(spark, str(tmp_path), ACTIVITIES)
    original_get = Observation.get.fget
    doubled_metrics = property(
        lambda observation: {
            name: 2 * value for name, value in original_get(observation).items()
        }
    )
    monkeypatch.setattr(Observation, "get", doubled_metrics)
    add(history, *CODES_BY_PERIOD)
    assert_restores(history, *CODES_BY_PERIOD)
