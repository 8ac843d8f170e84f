"""Tests that rows are written once and committed atomically, using synthetic data and injected failures."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from firmatlas.catalog import ACTIVITIES, COMPANIES, COUNTRIES, DATASETS, PARTNERS
from firmatlas.plans.ingest.datasets import ingest_companies, ingest_datasets
from firmatlas.plans.lookup.requests import establishment_lookup
from firmatlas.plans.storage.publication import (
    audit_and_publish_months,
    publication_log,
)
from firmatlas.sources.commits import finish_commit, staging, read_pending_commit
from firmatlas.sources.feeds import SOURCE_ARCHIVES
from firmatlas.sources.load_log import LoadLog
from firmatlas.sources.registry import Registry
from tests.building import answers, write_rows, write_tables, zipped
from tests.comparing import assert_same_rows, get_parquet_mtimes
from tests.stopping import stopping


def write_codes(root: Path, codes_by_partition: dict[tuple[str, int], str]) -> None:
    for (table, month), code in codes_by_partition.items():
        write_rows(
            root / table / "year=2024" / f"month={month}" / "0.parquet",
            table,
            [{"codigo": code}],
        )


def read_codes(spark, warehouse: Path) -> dict[tuple[str, int], str]:
    registry = Registry(spark, str(warehouse))
    rows = [
        (dataset.name, row)
        for dataset in (ACTIVITIES, COUNTRIES)
        for row in registry.table(dataset).collect()
    ]
    codes_by_partition = {(table, row.month): row.codigo for table, row in rows}
    assert len(codes_by_partition) == len(rows)
    return codes_by_partition


@pytest.mark.parametrize("at_move", range(7))
def test_commit_is_atomic_when_interrupted_at_any_rename(
    spark, tmp_path, monkeypatch, at_move
):
    initial = {("cnaes", 1): "old", ("cnaes", 2): "dropped", ("cnaes", 12): "kept"}
    staged = {("cnaes", 1): "new", ("cnaes", 3): "added", ("paises", 1): "first"}
    write_codes(tmp_path, initial)
    with stopping(monkeypatch, at_move), staging(spark, str(tmp_path)) as stage:
        write_codes(Path(stage.root), staged | {("cnaes", 4): "never committed"})
        assert read_codes(spark, tmp_path) == initial
        stage.commit_months(["cnaes", "paises"], [202401, 202402, 202403])

    expected = staged | {("cnaes", 12): "kept"} if at_move else initial
    assert read_codes(spark, tmp_path) == expected
    finish_commit(spark, str(tmp_path))
    assert read_pending_commit(spark, str(tmp_path)) is None
    codes_on_disk = [
        pq.ParquetFile(path).read()["codigo"][0].as_py()
        for path in tmp_path.glob("[cp]*/*/*/*.parquet")
    ]
    assert sorted(codes_on_disk) == sorted(expected.values())


def test_ingest_writes_records_once_and_discards_invalid_archive(
    spark, tmp_path, monkeypatch
):
    records = "".join(f"{key:08d};NAME;;;1,5\n" for key in range(3000))
    archives = answers(
        (3, "Empresas0", zipped(records)),
        (3, "Empresas1", zipped("1;A\n2;B;;;1.000,50\n")),
    )
    source = write_tables(tmp_path / "source", source_archives=archives)
    warehouse = tmp_path / "warehouse"
    file_stats = []

    def spy_on(write):
        def write_and_record(writer, path, *args, **kwargs):
            write(writer, path, *args, **kwargs)
            file_stats.extend(
                (pq.read_metadata(file).num_rows, file.stat().st_ino)
                for file in get_parquet_mtimes(Path(path))
            )

        return write_and_record

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, spy_on(getattr(DataFrameWriter, method))
        )
    assert ingest_companies(spark, source, str(warehouse)).count() == 3000
    (committed_file,) = get_parquet_mtimes(warehouse / "empresas")
    assert [stats for stats in file_stats if stats[0] > 2] == [
        (3000, committed_file.stat().st_ino)
    ]
    assert pq.read_schema(committed_file).names == COMPANIES.columns
    assert not list((warehouse / "_stages").iterdir())


def test_only_large_archives_are_split_across_tasks(spark, tmp_path):
    rng = random.Random(0)
    large_csv = "".join(
        f"{key:08d};{rng.randbytes(100).hex()}\n" for key in range(100_000)
    )
    archives = answers(
        (3, "Empresas0", zipped(large_csv)),
        (3, "Empresas1", zipped(f"1;{'A' * 200}\n" * 100_000)),
    )
    source = write_tables(tmp_path / "source", source_archives=archives)
    warehouse = tmp_path / "warehouse"
    assert ingest_companies(spark, source, str(warehouse)).count() == 200_000
    files_per_shard = Counter(
        path.parent.name[-1] for path in get_parquet_mtimes(warehouse / "empresas")
    )
    assert files_per_shard["0"] > 1 and files_per_shard["1"] == 1
    assert {
        row.row_count for row in LoadLog(spark, str(warehouse)).read().collect()
    } == {None, 100_000}


def test_archives_with_same_name_are_validated_independently(spark, tmp_path):
    csv_texts = ("1;A\n", "2;B\n3;C;;;1d\n", "4;D\n")
    source = write_tables(
        tmp_path,
        source_archives=answers(
            *((3, "Empresas0", zipped(text)) for text in csv_texts)
        ),
    )
    assert sorted(
        row.razao_social for row in ingest_companies(spark, source).collect()
    ) == ["A", "D"]


def test_ingest_interrupted_mid_commit_is_fully_visible_before_and_after_rerun(
    spark, tmp_path, monkeypatch
):
    archives = answers(
        (3, "Socios0", zipped("1\n2\n")),
        (3, "Socios1", zipped("3\n")),
        (3, "Cnaes", zipped("4\n")),
    )
    archives_df = SOURCE_ARCHIVES.read(
        spark, write_tables(tmp_path / "source", source_archives=archives)
    )
    registry = Registry(spark, str(tmp_path / "warehouse"))

    def read_keys() -> list[str]:
        return sorted(
            row[0]
            for dataset in (PARTNERS, ACTIVITIES)
            for row in registry.table(dataset).collect()
        )

    with stopping(monkeypatch, 1, containing="month=3"):
        ingest_datasets(archives_df, DATASETS, registry.root)
    assert read_pending_commit(spark, registry.root) and read_keys() == [
        "1",
        "2",
        "3",
        "4",
    ]
    ingest_datasets(archives_df, DATASETS, registry.root)
    assert not read_pending_commit(spark, registry.root) and read_keys() == [
        "1",
        "2",
        "3",
        "4",
    ]


def write_source_data(
    source_dir: Path,
    counts_by_month: dict[int, tuple[int, int]],
    missing_tables: dict[int, str],
) -> str:
    """Write the given numbers of valid and orphaned establishments for each month.

    Every other table gets one row per month, unless ``missing_tables`` names it for that month.
    """
    tables = {
        dataset.name: [
            {dataset.key: "1", "month": month}
            for month in counts_by_month
            if missing_tables.get(month) != dataset.name
        ]
        for dataset in DATASETS
    }
    foreign_keys = itertools.cycle(
        ["cnpj_basico", "municipio", "cnae_fiscal_principal"]
    )
    tables["estabelecimentos"] = [
        {"cnpj_basico": "1", "municipio": "1", "month": month}
        | ({next(foreign_keys): "01"} if i >= valid_count else {})
        for month, (valid_count, orphan_count) in counts_by_month.items()
        for i in range(valid_count + orphan_count)
    ]
    return write_tables(source_dir, **tables)


def test_each_audit_check_blocks_month_just_past_threshold(spark, tmp_path):
    counts_by_month = {1: (16, 4), 2: (0, 17), 3: (79, 21), 4: (50, 0), 5: (18, 0)}
    source = write_source_data(tmp_path / "source", counts_by_month, {4: "paises"})
    warehouse = str(tmp_path / "warehouse")
    report_df = audit_and_publish_months(spark, source, warehouse=warehouse)
    assert_same_rows(
        report_df.filter("dataset = 'estabelecimentos'").drop("year", "dataset"),
        [
            (1, None, 20, 20),
            (2, "volume", 17, 0),
            (3, "references", 100, 0),
            (4, "complete", 50, 0),
            (5, None, 18, 18),
        ],
    )
    errors = {
        row.month: row.error for row in publication_log(spark, warehouse).collect()
    }
    assert (
        errors[1] is None
        and errors[2]
        == "volume: 17 establishment rows, under 90% of the 20 last published"
    )
    assert [
        establishment_lookup(spark, warehouse, 2024, month, "1").count()
        for month in (4, 5)
    ] == [0, 18]
    assert {
        path.parent.name for path in Path(warehouse).rglob("month=*/*.parquet")
    } == {"month=1", "month=5"}


def test_interrupted_publish_is_atomic_across_all_tables(spark, tmp_path, monkeypatch):
    source = write_source_data(tmp_path / "source", {1: (1, 0), 2: (1, 0)}, {})
    warehouse = str(tmp_path / "warehouse")
    (tmp_path / "lenient.sql").write_text(
        "SELECT assert_true(count(*) = 0) FROM published_socios"
    )
    (tmp_path / "misspelled.sql").write_text("SELECT * FROM staged_partners")

    def get_row_counts() -> set[int]:
        return {
            Registry(spark, warehouse).table(dataset).count() for dataset in DATASETS
        }

    with pytest.raises(AnalysisException):
        audit_and_publish_months(
            spark, source, 2024, "01", "misspelled", tmp_path, warehouse
        )
    assert get_row_counts() == {0}
    with stopping(monkeypatch, 4, containing="year=2024"):
        audit_and_publish_months(
            spark, source, 2024, "01", "lenient", tmp_path, warehouse
        )
    assert len(
        list(Path(warehouse).glob("[a-z]*/year=2024"))
    ) == 4 and get_row_counts() == {1}
