"""Tests for erasing PII from the stored partners table. All names and tax IDs are synthetic."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmatlas.catalog import PARTNERS
from firmatlas.plans.ingest.datasets import ingest_partners
from firmatlas.plans.storage import erasure
from firmatlas.plans.storage.erasure import erase_persons, erasure_log
from firmatlas.sources import folders
from firmatlas.sources.registry import Registry
from tests.building import answers, write_tables, zipped
from tests.comparing import assert_same_rows, get_parquet_mtimes

PII_COLUMNS = (
    "nome_do_socio",
    "cpf_cnpj_do_socio",
    "faixa_etaria",
    "nome_do_representante",
    "representante_legal",
)
# Each case is (month, original PII values, expected values after erasing José with tax ID *1*).
CASES = [
    (1, ("José  da Silva", "*1*", "4", "ANA", "*2*"), (None, None, None, "ANA", "*2*")),
    (1, ("José  da Silva", "*1*", "4", "ANA", "*2*"), (None, None, None, "ANA", "*2*")),
    (1, ("ANA", "*2*", "1", "jose da silva", "*1*"), ("ANA", "*2*", "1", None, None)),
    (1, (None, None, "5", None, None), (None, None, "5", None, None)),
    (2, ("JOSE DA SILVA", "*1*", None, "JOSE DA SILVA", "*1*"), (None,) * 5),
    (
        3,
        ("JOSE DA SILVA", "*1* ", "4", "BIA", None),
        ("JOSE DA SILVA", "*1* ", "4", "BIA", None),
    ),
]
ERASED_ROWS = [(month, *after) for month, _, after in CASES]


def listing(spark, *persons: tuple):
    return spark.createDataFrame(persons, "name string, number string")


def read_all_stored_values(warehouse: Path) -> set:
    tables = [pq.ParquetFile(path).read() for path in get_parquet_mtimes(warehouse)]
    return {
        value
        for table in tables
        for column in table.columns
        for value in column.to_pylist()
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Path:
    rows = [
        {"month": month, **dict(zip(PII_COLUMNS, before))} for month, before, _ in CASES
    ]
    Registry(spark, write_tables(tmp_path / "source", socios=rows)).store(
        [PARTNERS], str(tmp_path / "warehouse")
    )
    return tmp_path / "warehouse"


def test_erasure_matches_on_name_and_tax_id_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    unaffected_mtimes = get_parquet_mtimes(
        warehouse / "socios" / "year=2024" / "month=3"
    )
    persons_df = listing(
        spark,
        ("JOSÉ DA SILVA", "*1*"),
        ("Jose da Silva", "*1*"),
        ("BIA", None),
        (None, "*2*"),
    )
    assert_same_rows(
        erase_persons(persons_df, str(warehouse)).select("month", *PII_COLUMNS),
        ERASED_ROWS,
    )
    assert "*1*" not in read_all_stored_values(warehouse)
    mtimes = get_parquet_mtimes(warehouse)
    assert unaffected_mtimes.items() < mtimes.items()
    assert_same_rows(
        erase_persons(persons_df, str(warehouse)).select("month", *PII_COLUMNS),
        ERASED_ROWS,
    )
    assert get_parquet_mtimes(warehouse) == mtimes
    assert_same_rows(
        erasure_log(spark, str(warehouse)).select("month", "changed_rows"),
        [(1, 3), (2, 1)],
    )


@pytest.mark.parametrize(
    "stop", ["before the journal counts", "amid the switch", "before the last marker"]
)
def test_interrupted_erasure_completes_on_next_run(spark, warehouse, monkeypatch, stop):
    original_touch = folders.touch
    original_write = erasure.write_partitions

    def failing_touch(_, path: str) -> None:
        if path.endswith("done") == (stop == "before the last marker"):
            raise InterruptedError
        original_touch(spark, path)

    def fail_after_partial_write(df, *args) -> None:
        original_write(df.limit(1), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        if stop == "amid the switch":
            patch.setattr(erasure, "write_partitions", fail_after_partial_write)
        else:
            patch.setattr(folders, "touch", failing_touch)
        erase_persons(listing(spark, ("JOSE DA SILVA", "*1*")), str(warehouse))
    erased_df = erase_persons(listing(spark, ("JOSE DA SILVA", "*1*")), str(warehouse))
    assert_same_rows(erased_df.select("month", *PII_COLUMNS), ERASED_ROWS)
    assert_same_rows(
        erasure_log(spark, str(warehouse)).select("month", "changed_rows"),
        [(1, 3), (2, 1)],
    )

    assert erase_persons(listing(spark, ("ANA", "*2*")), str(warehouse)).count() == len(
        CASES
    )
    assert not {"*1*", "*2*", "ANA"} & read_all_stored_values(warehouse)


def test_erases_ingested_and_replaced_data_and_reports_orphaned_staging_dirs(
    spark, tmp_path
):
    shards = answers(
        (3, "Socios0", zipped("1;2;ANA;*2*\n")), (3, "Socios1", zipped("2;2;BIA;*3*\n"))
    )
    warehouse = tmp_path / "warehouse"
    ingest_partners(
        spark, write_tables(tmp_path / "source", source_archives=shards), str(warehouse)
    )
    shutil.copytree(
        warehouse / "socios", warehouse / "_replaced" / "earlier" / "socios"
    )
    unaffected_mtimes = get_parquet_mtimes(
        warehouse / "socios" / "year=2024" / "month=3" / "archive_name=Socios1"
    )

    erased_df = erase_persons(listing(spark, ("Ana", "*2*")), str(warehouse))
    assert_same_rows(
        erased_df.select("cnpj_basico", "nome_do_socio"), [("1", None), ("2", "BIA")]
    )
    assert (
        "ANA" not in read_all_stored_values(warehouse)
        and unaffected_mtimes.items() < get_parquet_mtimes(warehouse).items()
    )

    shutil.copytree(
        warehouse / "socios", warehouse / "_stages" / "stage-stopped" / "socios"
    )
    with pytest.raises(RuntimeError, match="stage-stopped"):
        erase_persons(listing(spark, ("Ana", "*2*")), str(warehouse))


def test_rejects_raw_extracts(spark, awkward):
    with pytest.raises(ValueError, match="raw extract"):
        erase_persons(listing(spark, ("ANA", "*2*")), awkward)
