"""Tests for filter pushdown and block parsing in ZIP scans. All archives, including corrupt ones, are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from firmatlas.plans.ingest.inspection import landed_records_scan
from firmatlas.sources import tasks
from firmatlas.sources.records import scan_zip_files
from tests.building import zipped
from tests.naive import split_records

ARCHIVES = ("2024-03/Cnaes", "2024-03/Socios0", "2024-04/Cnaes", "2024-05/Socios0")


@pytest.fixture
def landing(tmp_path):
    for path in ARCHIVES:
        (tmp_path / "landing" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / f"{path}.zip").write_bytes(zipped(path))
    return tmp_path / "landing"


@pytest.fixture
def watched(tmp_path, monkeypatch):
    """Provide a function that runs a scan and returns each record's first field and the archives its tasks opened."""
    log_path = tmp_path / "opened"
    original_open = tasks._open

    def logged_open(source: str):
        with log_path.open("a") as log_file:
            log_file.write("/".join(source.removesuffix(".zip").split("/")[-2:]) + "\n")
        return original_open(source)

    def run_scan(records_df) -> tuple[list[str], list[str]]:
        log_path.write_text("")
        return sorted(row.fields[0] for row in records_df.collect()), sorted(
            log_path.read_text().split()
        )

    monkeypatch.setattr(tasks, "_open", logged_open)
    return run_scan


def expected_archive_opens(*archives: str) -> tuple[list[str], list[str]]:
    """Return the expected ``watched`` result. Each archive is opened twice: to validate it and to read its blocks."""
    return sorted(archives), sorted(archives * 2)


def test_each_filter_on_shared_scan_opens_only_matching_archives(
    spark, landing, watched
):
    df = landed_records_scan(spark, str(landing))
    march_df = df.filter("year * 100 + month = 202403")
    may_df = df.filter(col("month").isin(5, 6))
    assert watched(march_df) == expected_archive_opens(
        "2024-03/Cnaes", "2024-03/Socios0"
    )
    assert watched(march_df.union(may_df)) == expected_archive_opens(
        "2024-03/Cnaes", "2024-03/Socios0", "2024-05/Socios0"
    )
    assert watched(df.filter("year = 2023")) == expected_archive_opens()
    assert watched(df) == expected_archive_opens(*ARCHIVES)


def test_sql_archive_predicates_are_applied_before_record_predicates(
    spark, landing, watched
):
    query = "SELECT * FROM {records} WHERE archive_name LIKE 'Soc%' AND fields[0] LIKE '2024-05%'"
    first_fields, opened = watched(
        spark.sql(query, records=landed_records_scan(spark, str(landing)))
    )
    assert first_fields == ["2024-05/Socios0"]
    assert set(opened) == {"2024-03/Socios0", "2024-05/Socios0"}


def test_unreadable_and_empty_archives_yield_no_records(spark, landing, watched):
    for name, content in {
        "cut": zipped("a;b")[:-9],
        "page": b"<html>",
        "void": b"",
        "empty": zipped(""),
    }.items():
        (landing / "2024-04" / f"{name}.zip").write_bytes(content)
    assert watched(landed_records_scan(spark, str(landing)).filter("month = 4"))[0] == [
        "2024-04/Cnaes"
    ]


def test_large_archive_is_parsed_once_across_multiple_tasks(spark, tmp_path):
    text = "".join(
        f'{number};"a\n""{"ç" * (9000 if number == 700 else number % 50)}"\r\n\n'
        for number in range(5000)
    )
    (tmp_path / "large.zip").write_bytes(zipped(text))
    files_df = spark.createDataFrame(
        [(3, f"file:{tmp_path}/large.zip"), (3, None), (4, "file:/gone")],
        ["month", "source"],
    )
    records_df = scan_zip_files(files_df, block_bytes=2000).filter("month = 3")
    actual = sorted(
        records_df.select("record_number", "fields", spark_partition_id()).collect()
    )
    assert [row[:2] for row in actual] == list(enumerate(split_records(text), start=1))
    assert len({row[2] for row in actual}) > 1
    assert (
        records_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("block_records(")
        == 1
    )


def read_blocks(
    source: str, size: int, block_bytes: int, numbers: list[int]
) -> list[dict]:
    block_specs = [
        {"source": source, "size": size, "block_bytes": block_bytes, "block": number}
        for number in numbers
    ]
    return [
        block[0].as_py()
        for block in tasks.blocks_at(pa.array([spec]) for spec in block_specs)
    ]


@pytest.mark.parametrize("block_bytes", [1, 7, 60, 1000])
def test_blocks_read_in_any_order_yield_all_records_of_random_text(
    tmp_path, block_bytes
):
    rng = random.Random(block_bytes)
    source = f"file:{tmp_path}/a.zip"
    for size in range(0, 121, 3):
        text = "".join(rng.choices('aaç;;"\r\n\n', k=size))
        (tmp_path / "a.zip").write_bytes(zipped(text))
        assert tasks.text_sizes(pa.array([source])).to_pylist() == [size]
        num_blocks, actual = size // block_bytes + 1, []
        for block in read_blocks(
            source, size, block_bytes, rng.sample(range(num_blocks), num_blocks)
        ):
            (records,) = tasks.block_records([pa.array([block["text"]])])
            actual += enumerate(records[0].as_py(), start=block["first_record"])
        assert sorted(actual) == list(enumerate(split_records(text), start=1))


@pytest.mark.parametrize("lines", [5, 11, 50])
def test_read_fails_if_archive_is_replaced_after_validation(tmp_path, lines):
    (tmp_path / "a.zip").write_bytes(zipped("a;b\n" * lines))
    with pytest.raises(OSError, match="changed while it was read"):
        read_blocks(
            f"file:{tmp_path}/a.zip", size=40, block_bytes=16, numbers=[0, 1, 2]
        )


def test_missing_file_raises_instead_of_being_treated_as_corrupt(tmp_path):
    with pytest.raises(FileNotFoundError):
        tasks.text_sizes(pa.array([f"file:{tmp_path}/gone.zip"]))
