"""Tests that streaming results match batch results regardless of input order, batch size, restarts and replays."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

from firmatlas.catalog import DATASETS
from firmatlas.sources.load_log import LoadLog
from firmatlas.sources.registry import Registry
from firmatlas.streaming import ingest
from firmatlas.streaming.attempts import stream_load_attempts
from firmatlas.streaming.ingest import (
    ingest_landed_archives,
    scheduled_incremental_ingest,
)
from firmatlas.streaming.lookups import stream_lookup_answers, stream_request_windows
from firmatlas.streaming.statuses import stream_establishment_status
from firmatlas.verification import build_expected_sql
from tests.building import SCHEMAS, read_rows, write_rows, zipped
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.naive import (
    load_reference_archives,
    expected_ingest_status,
    expected_table_rows,
)


def deliver_incrementally(source: str, table: str, target_dir: Path, num_runs: int = 2):
    """Copy ``source`` to ``target_dir``, shuffling ``table`` and writing two more of its files before each run."""
    for name in SCHEMAS.keys() - {table}:
        write_rows(target_dir / f"{name}.parquet", name, read_rows(source, name))
    rows = read_rows(source, table)
    random.Random(3).shuffle(rows)
    for run in range(num_runs):
        for part in (2 * run, 2 * run + 1):
            write_rows(
                target_dir / f"{table}.parquet" / f"{part}.parquet",
                table,
                rows[part :: 2 * num_runs],
            )
        yield str(target_dir)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's writes and its commit."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_lookup_answers, "lookup_requests"),
        (stream_request_windows, "lookup_requests"),
        (stream_establishment_status, "estabelecimentos"),
        (stream_load_attempts, "load_log"),
    ],
)
def test_stream_matches_batch_result_after_restarts_and_replays(
    spark, awkward, tmp_path, job, table
):
    output = tmp_path / "output"
    for source in deliver_incrementally(awkward, table, tmp_path / "source"):
        assert_matches_sql(
            job(spark, source, str(output), files_per_batch=1),
            source,
            build_expected_sql(job),
        )
        delete_last_commit(output / "_progress")
    assert_matches_sql(
        job(spark, source, str(output)), awkward, build_expected_sql(job)
    )

    files = set(output.rglob("*.parquet"))
    job(spark, source, str(output))
    assert set(output.rglob("*.parquet")) == files


@pytest.mark.parametrize("tables", ["small", "empty"])
def test_incremental_ingest_reports_every_month(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert_same_rows(
        scheduled_incremental_ingest(spark, source),
        expected_ingest_status(load_reference_archives(source)),
    )


def test_incremental_ingest_loads_each_archive_once_across_restarts(
    spark, awkward, tmp_path
):
    warehouse = tmp_path / "warehouse"
    for source in deliver_incrementally(
        awkward, "source_archives", tmp_path / "source"
    ):
        status_df = scheduled_incremental_ingest(
            spark, source, str(warehouse), files_per_batch=1
        )
        assert_same_rows(
            status_df, expected_ingest_status(load_reference_archives(source))
        )
        delete_last_commit(warehouse / "_progress" / "source_archives")
    archives = load_reference_archives(awkward)
    assert_same_rows(
        scheduled_incremental_ingest(spark, source, str(warehouse)),
        expected_ingest_status(archives),
    )
    for dataset in DATASETS:
        assert_same_rows(
            Registry(spark, str(warehouse)).table(dataset),
            expected_table_rows(archives, dataset),
        )
    loaded_df = (
        LoadLog(spark, str(warehouse))
        .read()
        .filter("event = 'loaded'")
        .select("year", "month", "archive_name")
    )
    assert_same_rows(
        loaded_df, [archive.key for archive in archives if archive.verdict() == "valid"]
    )


def test_late_arriving_archive_is_added_to_its_month_partition(spark, tmp_path):
    landing = tmp_path / "landing area"
    warehouse = str(tmp_path / "warehouse")

    def land_and_ingest(path: str, content: bytes):
        (landing / path).parent.mkdir(parents=True, exist_ok=True)
        (landing / path).write_bytes(content)
        return ingest_landed_archives(spark, str(landing), warehouse)

    land_and_ingest("2024-03/Socios0.zip", zipped("1\n2\n"))
    land_and_ingest("2024-04/Socios0.zip", b"not a ZIP file")
    assert_same_rows(
        land_and_ingest("2024-03/Socios1.zip", zipped("3\n")),
        [("socios", 2024, 3, 2, 0, 3), ("socios", 2024, 4, 0, 1, 0)],
    )


def test_corrected_archive_is_loaded_once(spark, tmp_path):
    archive = tmp_path / "landing" / "2024-03" / "Cnaes.zip"
    warehouse = str(tmp_path / "warehouse")
    archive.parent.mkdir(parents=True)
    # The first version of the archive is deliberately truncated.
    for content, status in [
        (zipped("1;a\n")[:30], (0, 1, 0)),
        (zipped("1;a\n"), (1, 0, 1)),
        (zipped("1;a\n"), (1, 0, 1)),
    ]:
        archive.write_bytes(content)
        assert_same_rows(
            ingest_landed_archives(spark, str(tmp_path / "landing"), warehouse),
            [("cnaes", 2024, 3, *status)],
        )


def test_unchanged_months_are_skipped_even_after_interruption(
    spark, tmp_path, monkeypatch
):
    landing = tmp_path / "landing"
    warehouse = tmp_path / "warehouse"
    batches = []

    def capture_batch(archives_df, _) -> None:
        batches.append(
            sorted(f"{row.month}/{row.archive_name}" for row in archives_df.collect())
        )

    def run_ingest(
        *new_archives: str, folder_mtime: int | None = None
    ) -> list[list[str]]:
        for path in (landing / f"2024-0{name}.zip" for name in new_archives):
            path.parent.mkdir(parents=True, exist_ok=True)
            path.touch()
            if folder_mtime:
                os.utime(path.parent, (folder_mtime, folder_mtime))
        batches.clear()
        ingest_landed_archives(spark, str(landing), str(warehouse))
        return [batch for batch in batches if batch]

    monkeypatch.setattr(ingest, "load_new_archives", capture_batch)
    assert run_ingest() == []
    assert run_ingest("3/Socios0", "4/Socios0", folder_mtime=1000) == [
        ["3/Socios0", "4/Socios0"]
    ]
    # Add a file but reset its folder's mtime, to verify that a month with an unchanged mtime is not listed again.
    assert run_ingest("4/Unseen", folder_mtime=1000) == []
    assert run_ingest("3/Socios1") == [["3/Socios0", "3/Socios1"]]
    assert run_ingest() == []
    delete_last_commit(warehouse / "_progress" / "month_folders")
    assert run_ingest("5/Cnaes") == [["3/Socios0", "3/Socios1"], ["5/Cnaes"]]
