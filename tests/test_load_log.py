"""Tests for ingest planning from load log summaries, using synthetic runs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from firmatlas.plans.ingest.planning import load_log_report, pending_loads
from firmatlas.sources import folders
from firmatlas.sources.load_log import (
    LoadLog,
    archive_histories,
    loaded_archives,
    published_months,
)
from tests.building import answers, entries, write_rows, write_tables
from tests.comparing import assert_same_rows


def append_event(log: LoadLog, month: int, event: str, detail: str | int) -> None:
    detail = (
        f"{detail} AS http_status"
        if event == "probe"
        else f"'{detail}' AS archive_name"
    )
    log.append(
        log.spark.sql(f"SELECT 2024 AS year, {month} AS month, {detail}"), lit(event)
    )


def assert_state_matches_full_log(log: LoadLog) -> None:
    for query_fn in (published_months, loaded_archives, archive_histories):
        assert_same_rows(query_fn(log.state()), query_fn(log.read()))


def test_planning_reads_bounded_number_of_files_after_many_runs(spark, tmp_path):
    warehouse = tmp_path / "warehouse"
    # Simulate a legacy log file that predates summaries and contains a duplicate entry.
    legacy_entries = entries(
        (3, "started", "Cnaes"), (3, "probe", 200), (5, "probe", 200)
    )
    write_rows(
        warehouse / "load_log.parquet" / "part-0.parquet",
        "load_log",
        legacy_entries + legacy_entries[:1],
    )
    log = LoadLog(spark, str(warehouse), files_per_summary=4)
    rng = random.Random(5)
    events = [(3, "started", "Cnaes"), (3, "failed", "Cnaes")] * 6 + [
        (3, "loaded", "Paises"),
        (4, "probe", 404),
    ]
    for event in [
        *rng.sample(events, len(events)),
        (4, "probe", 301),
        (5, "probe", 404),
        (3, "skipped", "Cnaes"),
    ]:
        append_event(log, *event)
        assert len(log.state().inputFiles()) <= 4
    assert len(log.read().inputFiles()) == 18
    assert_state_matches_full_log(log)

    archives = answers(
        (3, "Cnaes", b"old"),
        (3, "Cnaes", b"latest"),
        (3, "Paises", b""),
        (4, "Cnaes", None),
    )
    source = write_tables(
        tmp_path / "source", source_archives=archives + answers((5, "Cnaes", b""))
    )
    pending_df = pending_loads(spark, source, str(warehouse))
    assert len(pending_df.inputFiles()) <= 4 + 2
    assert_same_rows(
        pending_df.drop("year", "dataset"),
        [(3, "Cnaes", 7, "skipped", 6), (4, "Cnaes", 0, None, None)],
    )
    assert (
        load_log_report(spark, str(warehouse))
        .filter("dataset = 'cnaes'")
        .first()
        .started
        == 7
    )


def test_uncommitted_summary_is_ignored(spark, tmp_path, monkeypatch):
    def interrupt_move(*_):
        raise InterruptedError

    log = LoadLog(spark, str(tmp_path), files_per_summary=2)
    append_event(log, 3, "started", "Cnaes")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move", interrupt_move)
        append_event(log, 3, "started", "Cnaes")
    assert_state_matches_full_log(log)
    append_event(log, 3, "started", "Cnaes")
    assert (
        len(log.state().inputFiles()) == 1
        and archive_histories(log.state()).first().attempts == 3
    )
