"""Test that small archives share output files but are validated and replaced individually. All data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from firmatlas.catalog import PARTNERS
from firmatlas.plans.ingest import loader
from firmatlas.plans.ingest.calendar import calendar_driven_ingest
from firmatlas.plans.ingest.loader import load_archives, count_stored_rows
from firmatlas.plans.ingest.monthly import unlisted_site_ingest
from firmatlas.plans.storage.erasure import erase_persons
from firmatlas.sources.feeds import SOURCE_ARCHIVES
from firmatlas.sources.registry import Registry
from firmatlas.sources.site import downloads_from_responses
from firmatlas.streaming.ingest import (
    ingest_landed_archives,
    scheduled_incremental_ingest,
)
from tests.building import START_TIME, answers, write_tables, zipped
from tests.comparing import assert_same_rows
from tests.stopping import stopping

NUM_SHARDS = 40
EXTRA_FIELDS_ZIP = zipped("bad;2\n" + "bad;" * 20 + "\n")


def shards(month: int = 3) -> list[tuple]:
    """Build valid archives with two partner records each."""
    return [
        (month, f"Socios{n}", zipped(f"{n};2;ANA;*{n}*\n{n};2;BIA\n"))
        for n in range(NUM_SHARDS)
    ]


def build_invalid_archives(month: int = 3) -> list[tuple]:
    return [
        (month, f"Socios{NUM_SHARDS}", EXTRA_FIELDS_ZIP),
        (month, f"Socios{NUM_SHARDS + 1}", b"no ZIP file"),
    ]


def list_partner_files(warehouse: Path) -> list[Path]:
    return list((warehouse / PARTNERS.name).rglob("*.parquet"))


def load(spark, folder: Path, warehouse: Path, archives: list[tuple]) -> None:
    source = write_tables(folder, source_archives=answers(*archives))
    load_archives(
        downloads_from_responses(SOURCE_ARCHIVES.read(spark, source)), str(warehouse)
    )


def counts(spark, warehouse: Path) -> dict[str, int]:
    return {
        row.archive_name: row.row_count
        for row in count_stored_rows(spark, str(warehouse), [PARTNERS]).collect()
    }


def test_landed_ingest_packs_small_archives_and_excludes_invalid_ones(spark, tmp_path):
    month_dir = tmp_path / "landing" / "2024-03"
    warehouse = tmp_path / "warehouse"
    month_dir.mkdir(parents=True)
    for _, name, content in shards() + build_invalid_archives():
        (month_dir / f"{name}.zip").write_bytes(content)
    status_df = ingest_landed_archives(spark, str(month_dir.parent), str(warehouse))
    assert_same_rows(status_df, [("socios", 2024, 3, NUM_SHARDS, 2, 2 * NUM_SHARDS)])
    assert len(list_partner_files(warehouse)) == 1
    partners_df = (
        Registry(spark, str(warehouse))
        .table(PARTNERS)
        .select("cnpj_basico", "nome_do_socio")
    )
    assert_same_rows(
        partners_df,
        [(str(n), name) for n in range(NUM_SHARDS) for name in ("ANA", "BIA")],
    )


def test_reload_replaces_packed_archive_after_erasure(spark, tmp_path):
    warehouse = tmp_path / "warehouse"
    load(spark, tmp_path / "first", warehouse, shards())
    erase_persons(spark.sql("SELECT 'ANA' AS name, '*5*' AS number"), str(warehouse))
    load(
        spark,
        tmp_path / "again",
        warehouse,
        [(3, "Socios0", zipped("0;2;NEW\n")), (3, "Socios1", EXTRA_FIELDS_ZIP)],
    )
    assert counts(spark, warehouse) == {"Socios0": 1} | {
        f"Socios{n}": 2 for n in range(2, NUM_SHARDS)
    }
    assert len(list_partner_files(warehouse)) == 2
    assert (
        Registry(spark, str(warehouse))
        .table(PARTNERS)
        .filter("nome_do_socio IS NULL")
        .count()
        == 1
    )


def test_packs_replace_per_archive_partitions_except_for_large_archives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loader, "_SMALL_ARCHIVE_BYTES", 400)
    warehouse = tmp_path / "warehouse"
    large_zip = zipped("".join(f"{n * n};2\n" for n in range(500)))
    load(spark, tmp_path / "first", warehouse, shards()[:2])
    load(
        spark,
        tmp_path / "again",
        warehouse,
        [*shards(), (3, "Socios99", large_zip), (3, "Socios2", EXTRA_FIELDS_ZIP)],
    )
    assert counts(spark, warehouse) == {"Socios99": 500} | {
        f"Socios{n}": 2 for n in range(NUM_SHARDS)
    }
    names = {
        path.parent.name.removeprefix("archive_name=").partition("-")[0]
        for path in list_partner_files(warehouse)
    }
    assert names == {"Socios99", "pack"}


@pytest.mark.parametrize("was_loaded", [False, True])
def test_retrying_interrupted_pack_load_is_idempotent(
    spark, tmp_path, monkeypatch, was_loaded
):
    warehouse = tmp_path / "warehouse"
    if was_loaded:
        load(spark, tmp_path / "first", warehouse, shards())
    with stopping(monkeypatch, containing=f"{warehouse}/socios"):
        load(spark, tmp_path / "stopped", warehouse, shards())
    assert counts(spark, warehouse) == {f"Socios{n}": 2 for n in range(NUM_SHARDS)}
    load(spark, tmp_path / "again", warehouse, shards())
    assert counts(spark, warehouse) == {f"Socios{n}": 2 for n in range(NUM_SHARDS)}
    assert len(list_partner_files(warehouse)) == 1


def test_calendar_ingest_packs_month_and_retries_only_failed_archives(spark, tmp_path):
    probe = {
        "entry_id": 1,
        "logged_at": START_TIME,
        "year": 2030,
        "month": 3,
        "event": "probe",
        "http_status": 200,
    }
    responses = [
        response | {"year": 2030}
        for response in answers(*shards(), *build_invalid_archives())
    ]
    source = write_tables(
        tmp_path / "source", source_archives=responses, load_log=[probe]
    )
    runs_df = calendar_driven_ingest(
        spark, source, ["2030-04-15", "2030-03-20"], str(tmp_path / "warehouse")
    )
    assert_same_rows(
        runs_df,
        [
            (1, 2030, 3, True, NUM_SHARDS, 0, 2, 2 * NUM_SHARDS),
            (2, 2030, 3, True, 0, NUM_SHARDS, 2, 0),
        ],
    )
    assert len(list_partner_files(tmp_path / "warehouse")) == 1


def test_unlisted_site_ingest_reports_row_count_per_packed_archive(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        source_archives=answers(*shards(), *build_invalid_archives()),
    )
    report_df = unlisted_site_ingest(
        spark, source, reach=50, warehouse=str(tmp_path / "warehouse")
    )
    expected = [(name, "loaded", 2) for _, name, _ in shards()] + [
        (name, "failed", None) for _, name, _ in build_invalid_archives()
    ]
    assert_same_rows(
        report_df.filter("status != 'absent'").select(
            "archive_name", "status", "row_count"
        ),
        expected,
    )
    assert len(list_partner_files(tmp_path / "warehouse")) == 1


def test_scheduled_ingest_packs_small_archives_into_one_file_per_month(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        source_archives=answers(*shards(3), *shards(4), *build_invalid_archives(4)),
    )
    status_df = scheduled_incremental_ingest(spark, source, str(tmp_path / "warehouse"))
    assert_same_rows(
        status_df,
        [
            ("socios", 2024, 3, NUM_SHARDS, 0, 2 * NUM_SHARDS),
            ("socios", 2024, 4, NUM_SHARDS, 2, 2 * NUM_SHARDS),
        ],
    )
    assert len(list_partner_files(tmp_path / "warehouse")) == 2


def test_each_pack_is_written_by_a_separate_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loader, "_PACK_BYTES", 400)
    source = write_tables(
        tmp_path / "source",
        source_archives=answers(*shards(), *build_invalid_archives()),
    )
    report_df = unlisted_site_ingest(
        spark, source, reach=50, warehouse=str(tmp_path / "warehouse")
    )
    assert report_df.filter("row_count = 2").count() == NUM_SHARDS
    # The prefix of a part file's name identifies the task that wrote it.
    task_ids = [
        path.name.split("-")[1] for path in list_partner_files(tmp_path / "warehouse")
    ]
    assert len(set(task_ids)) == len(task_ids) > 8


def test_ingest_overrides_and_restores_codegen_huge_method_limit(
    spark, tmp_path, monkeypatch, settings
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    observed_limits = []
    original_table_writer = loader.table_writer

    def spy_table_writer(df, partitions):
        observed_limits.append(df.sparkSession.conf.get(conf_key))
        return original_table_writer(df, partitions)

    monkeypatch.setattr(loader, "table_writer", spy_table_writer)
    source = write_tables(tmp_path / "source", source_archives=answers(*shards()))
    with settings({conf_key: "65535"}):
        status_df = scheduled_incremental_ingest(
            spark, source, str(tmp_path / "warehouse")
        )
        assert observed_limits == ["8000"] and spark.conf.get(conf_key) == "65535"
    assert_same_rows(status_df, [("socios", 2024, 3, NUM_SHARDS, 0, 2 * NUM_SHARDS)])
