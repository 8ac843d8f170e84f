"""Tests for ingesting from sites without a directory listing. All sites and archives are synthetic."""

from __future__ import annotations

import io
from datetime import timedelta
from urllib.error import HTTPError

import pytest

from firmatlas.catalog import ACTIVITIES, COUNTRIES, DATASETS, PARTNERS
from firmatlas.plans.ingest.monthly import ingest_from_site, unlisted_site_ingest
from firmatlas.sources.discovery import discover_archives, make_http_probe
from firmatlas.sources.load_log import LoadLog
from firmatlas.sources.registry import Registry
from firmatlas.sources.transfers import Retries
from tests.building import answers, read_rows, write_tables, zipped
from tests.comparing import assert_same_rows, get_parquet_mtimes
from tests.naive import load_reference_archives, expected_table_rows

BASE_URL = "https://site.example"
NO_WAIT_RETRIES = Retries(attempts=2, first_wait=0)


def reference_discovery(source: str, lookahead: int) -> tuple[list[tuple], list]:
    """Probe candidate archive names sequentially and return the expected report and the discovered archives."""
    sorted_responses = sorted(
        read_rows(source, "source_archives"),
        key=lambda row: (row["published_at"], row["archive_id"]),
    )
    latest_responses = {
        (row["year"], row["month"], row["archive_name"]): row
        for row in sorted_responses
    }
    archives_by_id = {
        archive.archive_id: archive for archive in load_reference_archives(source)
    }
    report, discovered = [], []
    for year, month in {key[:2] for key in latest_responses}:
        for dataset in DATASETS:
            shard, max_shard = -1, lookahead
            while shard <= max_shard:
                name = dataset.stem + (str(shard) if shard >= 0 else "")
                response = latest_responses.get(
                    (year, month, name), {"http_status": 404}
                )
                outcome = ("absent", None)
                if response["http_status"] != 404:
                    discovered.append(archive := archives_by_id[response["archive_id"]])
                    outcome = (
                        ("loaded", len(archive.rows()))
                        if archive.verdict() == "valid"
                        else ("failed", None)
                    )
                    max_shard = max(max_shard, shard + lookahead)
                report.append((year, month, name, dataset.name, *outcome))
                shard += 1
    return report, discovered


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_reports_all_probed_names_and_stores_valid_archives(
    spark, request, tmp_path, tables
):
    source = request.getfixturevalue(tables)
    expected_report, discovered = reference_discovery(source, 1000)
    assert_same_rows(
        unlisted_site_ingest(spark, source, warehouse=str(tmp_path)), expected_report
    )
    for dataset in DATASETS:
        assert_same_rows(
            Registry(spark, str(tmp_path)).table(dataset),
            expected_table_rows(discovered, dataset),
        )


def test_each_discovered_shard_extends_search_by_exact_lookahead(spark, tmp_path):
    payload = zipped("1;2\n")
    responses = answers(
        (3, "Socios3", payload),
        (3, "Socios6", None, None),
        (3, "Socios9", payload, 500),
        (3, "Socios10", payload, 404),
        (3, "Socios11", b"superseded"),
        (3, "Socios11", zipped("")),
        (3, "Socios12", None, 404),
        (3, "Socios12", payload),
        (3, "Socios15", payload),
        (3, "Socios01", payload),
        (3, "Socios", payload),
        (4, "Socios0", payload),
    )
    responses[6]["published_at"] += timedelta(days=1)
    source = write_tables(tmp_path / "source", source_archives=responses)
    warehouse = tmp_path / "warehouse"

    def run_ingest() -> dict:
        report_df = unlisted_site_ingest(
            spark, source, 2024, "03", 3, str(warehouse)
        ).filter("dataset = 'socios'")
        return {
            row.archive_name.removeprefix("Socios"): (row.status, row.row_count)
            for row in report_df.collect()
        }

    discovered = {
        "": ("loaded", 1),
        "3": ("loaded", 1),
        "6": ("failed", None),
        "9": ("failed", None),
        "11": ("loaded", 0),
    }
    expected = {str(shard): ("absent", None) for shard in range(15)} | discovered
    assert run_ingest() == expected
    log_df = LoadLog(spark, str(warehouse)).read().filter("event != 'started'")
    assert_same_rows(
        log_df.select("archive_name", "event"),
        [(f"Socios{n}", discovered[n][0]) for n in discovered],
    )
    mtimes = get_parquet_mtimes(warehouse / "socios")
    assert (
        run_ingest() == expected and get_parquet_mtimes(warehouse / "socios") == mtimes
    )


@pytest.mark.parametrize(
    ("folder_status", "index", "has_folders"),
    [
        (200, None, True),
        (403, None, True),
        (404, None, False),
        (200, b"<script>list()</script>", True),
    ],
    ids=["broken index", "refused index", "object store", "index without links"],
)
def test_ingests_from_live_site_without_usable_index(
    spark, tmp_path, folder_status, index, has_folders
):
    archives = {
        "Socios0": zipped("1\n2\n"),
        "Socios2": b"no archive",
        "Socios4": zipped("3\n"),
    }
    pages = {
        f"{BASE_URL}/2024-03/{name}.zip": body for name, body in archives.items()
    } | {f"{BASE_URL}/2024-03/": index}

    def get_status(url: str) -> int:
        return (
            folder_status if url.endswith("2024-03") else 200 if url in pages else 404
        )

    def open_url(url: str) -> io.BytesIO:
        if pages.get(url) is None:
            raise HTTPError(url, 403, "forbidden", {}, None)
        return io.BytesIO(pages[url])

    report_df = ingest_from_site(
        spark,
        BASE_URL,
        2024,
        3,
        str(tmp_path),
        [PARTNERS, COUNTRIES],
        get_status,
        open_url,
        2,
        has_folders,
    )
    statuses = {
        "Socios0": "loaded",
        "Socios2": "failed",
        "Socios4": "loaded",
        "Paises": "unavailable",
    }
    absent = [
        "Socios",
        "Socios1",
        "Socios3",
        "Socios5",
        "Socios6",
        "Paises0",
        "Paises1",
        "Paises2",
    ]
    assert_same_rows(
        report_df.select("archive_name", "status"),
        (statuses | dict.fromkeys(absent, "absent")).items(),
    )
    assert Registry(spark, str(tmp_path)).table(PARTNERS).count() == 3


def test_skips_discovery_for_missing_month(spark, tmp_path):
    def get_status(url: str) -> int:
        assert url == f"{BASE_URL}/2024-03"
        return 404

    report_df = ingest_from_site(
        spark, BASE_URL, 2024, 3, str(tmp_path), [ACTIVITIES], get_status
    )
    assert_same_rows(
        report_df.select("archive_name", "status"), [("Cnaes", "unavailable")]
    )


@pytest.mark.parametrize(
    ("present", "otherwise", "found", "tried"),
    [
        ({"Socios2": 200}, 403, {"Socios0", "Socios2"}, 7),
        ({}, 200, {"Socios0"}, 5),
        ({}, 405, {"Socios0"}, 5),
        ({}, None, {"Socios0"}, 2),
    ],
    ids=["403 for what is missing", "200 for anything", "no HEAD requests", "silent"],
)
def test_discovery_terminates_when_site_never_returns_404(
    spark, present, otherwise, found, tried
):
    probe = make_http_probe(
        BASE_URL,
        lambda url: present.get(url.rpartition("/")[2].removesuffix(".zip"), otherwise),
        NO_WAIT_RETRIES,
    )
    probe_results = discover_archives(
        spark.sql("SELECT 2024 AS year, 3 AS month"), probe, [PARTNERS], reach=3
    ).collect()
    assert (
        {row.archive_name for row in probe_results if row.found},
        len(probe_results),
    ) == (found, tried)
