"""Tests for archive ingestion, using synthetic sites, archives and failures."""

from __future__ import annotations

import io
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.request import HTTPRedirectHandler, OpenerDirector

import pyarrow.parquet as pq
import pytest

from firmatlas import catalog
from firmatlas.catalog import CODE_LISTS, DATASETS, datasets_from_json
from firmatlas.plans.ingest import datasets, loader
from firmatlas.plans.ingest.calendar import calendar_driven_ingest, ingest_due_month
from firmatlas.plans.ingest.monthly import (
    ingest_from_site,
    monthly_snapshot_ingest,
    resume_loads,
)
from firmatlas.plans.ingest.planning import fetch_archives
from firmatlas.sources import folders, transfers, workspace
from firmatlas.sources.feeds import SOURCE_ARCHIVES
from firmatlas.sources.load_log import LoadLog
from firmatlas.sources.registry import Registry
from firmatlas.sources.site import download_archives, downloads_from_urls
from tests.building import (
    answers,
    build_corrupt_archives,
    entries,
    read_rows,
    write_tables,
    zipped,
)
from tests.comparing import assert_same_rows, query, arrow_to_rows
from tests.naive import load_reference_archives, expected_table_rows

DATASET_JOBS = {
    catalog.ESTABLISHMENTS: datasets.ingest_establishments,
    catalog.COMPANIES: datasets.ingest_companies,
    catalog.PARTNERS: datasets.ingest_partners,
    catalog.TAX_REGIMES: datasets.ingest_tax_regimes,
}


def get_table_file_mtimes(warehouse: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for dataset in DATASETS
        for path in (warehouse / dataset.name).rglob("*.parquet")
    }


def assert_tables_match_archives(spark, warehouse: Path, archives) -> None:
    for dataset in DATASETS:
        assert_same_rows(
            Registry(spark, str(warehouse)).table(dataset),
            expected_table_rows(archives, dataset),
        )


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_each_dataset_loads_its_valid_archives(spark, request, tables):
    folder = request.getfixturevalue(tables)
    archives = load_reference_archives(folder)
    for dataset, job in DATASET_JOBS.items():
        assert_same_rows(job(spark, folder), expected_table_rows(archives, dataset))
    expected = [
        (dataset.name, *row)
        for dataset in CODE_LISTS
        for row in expected_table_rows(archives, dataset)
    ]
    assert_same_rows(datasets.ingest_code_tables(spark, folder), expected)


def test_ingest_is_idempotent_and_writes_snappy_parquet(spark, awkward, tmp_path):
    first_run_rows = arrow_to_rows(
        datasets.ingest_companies(spark, awkward, str(tmp_path))
    )
    mtimes = get_table_file_mtimes(tmp_path)
    assert_same_rows(
        datasets.ingest_companies(spark, awkward, str(tmp_path)), first_run_rows
    )
    assert get_table_file_mtimes(tmp_path) == mtimes
    for path in mtimes:
        assert path.relative_to(tmp_path).parts[:3] == (
            "empresas",
            "year=2024",
            "month=3",
        )
        assert pq.read_metadata(path).row_group(0).column(0).compression == "SNAPPY"


def test_enrichment_from_archives_matches_enrichment_from_extracts(
    spark, small, tmp_path
):
    archives = [
        archive
        for archive in load_reference_archives(small)
        if archive.month == 3 and archive.verdict() == "valid"
    ]
    extracts = {
        dataset.name: [
            dict(zip(dataset.fields, fields))
            for archive in archives
            if archive.dataset is dataset
            for fields in archive.padded()
        ]
        for dataset in DATASETS
    }
    expected = query(
        write_tables(tmp_path, **extracts),
        "SELECT * EXCLUDE (year, month, cnpj_basico) FROM enriched",
    )
    assert len(expected) > 100
    assert_same_rows(datasets.ingest_then_enrich(spark, small), expected)


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_monthly_ingest_reports_all_archives_and_stores_only_loaded(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    published_months = set(query(folder, "SELECT * FROM published"))
    loaded_keys = set(
        query(
            folder,
            "SELECT year, month, archive_name FROM load_log WHERE event = 'loaded'",
        )
    )

    def expected_status(archive) -> str:
        if archive.key[:2] not in published_months:
            return "unavailable"
        return (
            "skipped"
            if archive.key in loaded_keys
            else "loaded" if archive.verdict() == "valid" else "failed"
        )

    archives = [
        archive for archive in load_reference_archives(folder) if archive.dataset
    ]
    report_df = monthly_snapshot_ingest(spark, folder, warehouse=str(tmp_path))
    assert_same_rows(
        [(*row[:-1], bool(row[-1])) for row in arrow_to_rows(report_df)],
        [
            (
                *archive.key,
                archive.dataset.name,
                expected_status(archive),
                len(archive.rows()) if expected_status(archive) == "loaded" else None,
                expected_status(archive) == "failed",
            )
            for archive in archives
        ],
    )
    assert_tables_match_archives(
        spark,
        tmp_path,
        [archive for archive in archives if expected_status(archive) == "loaded"],
    )


def test_monthly_ingest_logs_outcomes_and_skips_loaded_archives_on_rerun(
    spark, tmp_path, monkeypatch
):
    log = entries(
        (3, "probe", 404),
        (3, "probe", 301),
        (5, "probe", 200),
        (5, "probe", None),
        (3, "loaded", "Simples"),
    )
    source = write_tables(
        tmp_path / "source", source_archives=build_corrupt_archives(), load_log=log
    )
    warehouse = tmp_path / "warehouse"
    shared_dir = tmp_path / "shared"
    for module in (folders, workspace):
        monkeypatch.setattr(module, "shared_folder", lambda _: str(shared_dir))

    first_run = {
        row.archive_name: row
        for row in monthly_snapshot_ingest(
            spark, source, "2024", "03", str(warehouse)
        ).collect()
    }
    assert {row.month for row in first_run.values()} == {3}
    assert [
        first_run[name].status for name in ("Empresas0", "Empresas1", "Simples")
    ] == ["loaded", "failed", "skipped"]
    assert [path.name[:6] for path in shared_dir.iterdir()] == ["table-"] and not list(
        shared_dir.rglob("*.zip")
    )
    log_rows = (
        LoadLog(spark, str(warehouse))
        .read()
        .filter("event IN ('loaded', 'failed')")
        .collect()
    )
    assert {(row.archive_name, row.row_count, row.error) for row in log_rows} == {
        (name, row.row_count, row.error)
        for name, row in first_run.items()
        if row.status != "skipped"
    }
    assert all(row.seconds >= 0 for row in log_rows)

    mtimes = get_table_file_mtimes(warehouse)
    second_run = monthly_snapshot_ingest(
        spark, source, 2024, 3, str(warehouse)
    ).collect()
    assert {row.archive_name: row.status for row in second_run} == {
        name: row.status.replace("loaded", "skipped") for name, row in first_run.items()
    }
    assert get_table_file_mtimes(warehouse) == mtimes
    assert [
        row.status
        for row in monthly_snapshot_ingest(
            spark, source, 2024, 5, str(warehouse)
        ).collect()
    ] == ["unavailable"]


def test_run_interrupted_before_logging_outcomes_resumes_without_duplicates(
    spark, tmp_path, monkeypatch
):
    initial_archives = answers(
        (3, "Socios0", zipped("1;2;ANA\n")),
        (3, "Socios1", zipped("2;2;BIA\n")),
        (3, "Socios2", zipped("3\n")),
    )
    source, warehouse = (
        write_tables(tmp_path / "source", source_archives=initial_archives),
        tmp_path / "warehouse",
    )
    original_append = LoadLog.append

    def interrupt_outcome_logging(log, rows, event):
        if "status" in rows.columns:
            raise KeyboardInterrupt
        original_append(log, rows, event)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(LoadLog, "append", interrupt_outcome_logging)
        datasets.ingest_partners(spark, source, str(warehouse))

    # Before the retry, one source archive gains rows, one becomes corrupt and one becomes empty.
    updated_archives = answers(
        (3, "Socios0", zipped("1;2;ANA\n" * 3)),
        (3, "Socios1", b"broken"),
        (3, "Socios2", zipped("")),
    )
    source = write_tables(tmp_path / "later", source_archives=updated_archives)
    assert_same_rows(
        resume_loads(spark, source, str(warehouse)).select(
            "archive_name", "attempts", "leftover_rows", "status", "row_count"
        ),
        [
            ("Socios0", 1, 1, "loaded", 3),
            ("Socios1", 1, 1, "failed", 0),
            ("Socios2", 1, 1, "loaded", 0),
        ],
    )
    assert [
        row.archive_name
        for row in resume_loads(spark, source, str(warehouse)).collect()
    ] == ["Socios1"]
    assert_tables_match_archives(spark, warehouse, load_reference_archives(source))


def test_write_failure_only_fails_archives_of_affected_table(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        source_archives=answers(
            (3, "Cnaes", zipped("1;a\n")), (3, "Paises", zipped("2;b\n"))
        ),
    )
    (tmp_path / "warehouse").mkdir()
    (tmp_path / "warehouse" / "paises").write_text(
        "a file where the table's folder should be"
    )
    with pytest.raises(ExceptionGroup, match="could not write paises"):
        datasets.ingest_datasets(
            SOURCE_ARCHIVES.read(spark, source), CODE_LISTS, str(tmp_path / "warehouse")
        )
    outcomes_df = (
        LoadLog(spark, str(tmp_path / "warehouse")).read().filter("event != 'started'")
    )
    assert_same_rows(
        outcomes_df.select("archive_name", "event", "row_count"),
        [("Cnaes", "loaded", 1), ("Paises", "failed", None)],
    )


def test_ingests_custom_dataset(spark, tmp_path):
    (custom_dataset,) = datasets_from_json(
        '{"motivos": {"stem": "Motivos", "fields": {"order": "int", "text": "string"}, "null_words": []}}'
    )
    archives = answers(
        (3, "Motivos", zipped("007;NA\n;x\n")),
        (4, "Motivos", zipped("1,5;not whole\n")),
    )
    registry = datasets.ingest_datasets(
        SOURCE_ARCHIVES.read(spark, write_tables(tmp_path, source_archives=archives)),
        [custom_dataset],
    )
    assert_same_rows(
        registry.table(custom_dataset), [(7, "NA", 2024, 3), (None, "x", 2024, 3)]
    )
    assert_same_rows(
        loader.count_stored_rows(spark, registry.root, [custom_dataset]),
        [("motivos", 2024, 3, "Motivos", 2)],
    )


def test_ingest_from_site_loads_all_listed_shards(spark, tmp_path):
    site = tmp_path / "the site"
    warehouse = str(tmp_path / "warehouse")

    def ingest_and_get_statuses() -> dict[str, str]:
        return {
            row.archive_name: row.status
            for row in ingest_from_site(
                spark, site.as_uri(), 2024, 3, warehouse
            ).collect()
        }

    assert set(ingest_and_get_statuses().values()) == {"unavailable"}
    (site / "2024-03").mkdir(parents=True)
    available = ("Cnaes", "Socios1", "Socios12", "Simples", "Simples3", "Empresas10")
    for name in (*available, "Avisos"):
        (site / "2024-03" / f"{name}.zip").write_bytes(zipped("01;2\n"))
    missing = (
        "Estabelecimentos0",
        "Municipios",
        "Naturezas",
        "Qualificacoes",
        "Paises",
    )
    assert ingest_and_get_statuses() == dict.fromkeys(
        available, "loaded"
    ) | dict.fromkeys(missing, "unavailable")
    assert_same_rows(
        Registry(spark, warehouse).table(catalog.ACTIVITIES), [("01", "2", 2024, 3)]
    )
    assert Registry(spark, warehouse).table(catalog.TAX_REGIMES).count() == 2


def test_list_archives_parses_index_page():
    page = b"""<a href="?C=N">x</a><A HREF='/d/2024-03/Socios12.zip'>a</A>
        <a href=Cnaes.zip>b</a><a href="Cnaes.zip.sig">"""
    assert transfers.list_archives(
        "https://site.example/03", lambda _: io.BytesIO(page)
    ) == ["Cnaes", "Socios12"]


def test_ingest_uses_latest_response_per_archive(spark, tmp_path):
    archives = answers(
        (3, "Cnaes", zipped("1;new\n")),
        (3, "Cnaes", b"old"),
        (3, "Paises", b"old"),
        (3, "Paises", zipped("")),
    )
    archives[0]["published_at"] += timedelta(days=1)
    source = write_tables(
        tmp_path, source_archives=archives, load_log=entries((3, "probe", 200))
    )
    report_df = monthly_snapshot_ingest(spark, source).select(
        "archive_name", "status", "row_count"
    )
    assert_same_rows(report_df, [("Cnaes", "loaded", 1), ("Paises", "loaded", 0)])


def test_calendar_ingest_loads_previous_month_once_then_current_month(spark, tmp_path):
    archives = answers(
        (3, "Cnaes", zipped("1;a\n2;b\n")),
        (4, "Cnaes", zipped("3;c\n")),
        (4, "Paises", b"cut"),
        (4, "Paises", zipped("4;d\n")),
    )
    archives[-1]["published_at"] = datetime(2024, 4, 30, tzinfo=UTC)
    log = entries(
        (3, "probe", 200), (4, "probe", 301), (4, "loaded", "Cnaes"), (5, "probe", 200)
    )
    log[-1]["logged_at"] = datetime(2024, 5, 16, tzinfo=UTC)
    assert arrow_to_rows(
        calendar_driven_ingest(
            spark, write_tables(tmp_path, source_archives=archives, load_log=log)
        ).orderBy("run_no")
    ) == [
        (1, 2024, 3, True, 1, 0, 0, 2),
        (2, 2024, 4, True, 1, 0, 1, 1),
        (3, 2024, 4, True, 1, 1, 0, 1),
        (4, 2024, 5, False, 0, 0, 0, 0),
        (5, 2024, 6, False, 0, 0, 0, 0),
    ]


def test_ingest_due_month_selects_previous_then_current_month(spark, tmp_path):
    site = (tmp_path / "site").as_uri()
    warehouse = str(tmp_path / "warehouse")
    months = [
        ingest_due_month(spark, site, warehouse, "2024-01-15T12:00").first()[:2]
        for _ in range(2)
    ]
    assert months == [(2023, 12), (2024, 1)]


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (HTTPError("", 301, "moved", None, None), 301),
        (URLError("no route"), None),
        (TimeoutError(), None),
    ],
)
def test_head_status_returns_status_without_redirecting_or_none_on_network_error(
    monkeypatch, failure, status
):
    def fake_open(opener, request, timeout):
        assert request.method == "HEAD"
        (redirect_handler,) = [
            handler
            for handler in opener.handlers
            if isinstance(handler, HTTPRedirectHandler)
        ]
        assert (
            redirect_handler.redirect_request(
                request, None, 301, "moved", {}, "https://site.example/"
            )
            is None
        )
        raise failure

    monkeypatch.setattr(OpenerDirector, "open", fake_open)
    assert transfers.head_status("https://site.example/2024-03") == status


def test_fetch_archives_preserves_content_and_writes_no_file_on_failure(
    spark, awkward, tmp_path
):
    expected = {
        f"2024-{row['month']:02d}/{row['archive_name']}.zip": row["content"]
        for row in read_rows(awkward, "source_archives")
        if row["http_status"] == 200 and row["content"] is not None
    }
    for _ in range(2):
        fetch_archives(spark, awkward, str(tmp_path))
        assert {
            str(path.relative_to(tmp_path)): path.read_bytes()
            for path in tmp_path.rglob("*")
            if path.is_file()
        } == expected


def test_fetch_archives_rejects_path_traversal(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", source_archives=answers((3, "../../outside", b"x"))
    )
    assert (
        fetch_archives(spark, source, str(tmp_path / "landing")).first().status
        == "failed"
    )
    assert not list(tmp_path.rglob("*.zip"))


def test_failed_download_leaves_no_partial_file(spark, tmp_path):
    class ConnectionResetResponse(io.BytesIO):
        def read(self, size):
            if self.tell():
                raise ConnectionResetError("dropped")
            return super().read(size)

    class TruncatedResponse(io.BytesIO):
        length = 5

    def fake_open(url: str) -> io.BytesIO:
        return {
            "Dropped": ConnectionResetResponse,
            "Short": TruncatedResponse,
            "Whole": io.BytesIO,
        }[Path(url).stem](b"bytes")

    archives_df = spark.createDataFrame(
        [(2024, 3, name) for name in ("Dropped", "Short", "Whole")],
        "year int, month int, archive_name string",
    )
    downloads_df = download_archives(
        downloads_from_urls(archives_df, "https://site.example"),
        str(tmp_path),
        opener=fake_open,
    )
    assert {row.archive_name: row.size_bytes for row in downloads_df.collect()} == {
        "Dropped": None,
        "Short": None,
        "Whole": 5,
    }
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "Whole.zip"
    ]
