from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from firmatlas.catalog import COMPANIES, ESTABLISHMENTS, PARTNERS
from firmatlas.plans.history.establishments import (
    open_current_table,
    establishment_changes,
    merge_current_establishments,
)
from firmatlas.plans.ingest.datasets import ingest_partners
from firmatlas.plans.lookup.requests import establishment_lookup
from firmatlas.plans.quality.integrity import validate_establishment_numbers
from firmatlas.plans.storage import compaction
from firmatlas.plans.storage.compaction import compact_table
from firmatlas.plans.storage.extracts import regional_registry_extract
from firmatlas.plans.storage.migration import migrate_store
from firmatlas.plans.storage.snapshots import (
    replace_month,
    store_company_snapshots,
    store_establishment_snapshots,
    store_snapshots,
)
from firmatlas.sources import folders
from firmatlas.sources.registry import Registry, list_snapshot_periods
from firmatlas.sources.tables import write_partitions
from firmatlas.streaming.ingest import get_warehouse_status
from tests.building import answers, write_rows, write_tables, zipped
from tests.comparing import assert_same_rows, query, arrow_to_rows
from tests.stopping import stopping


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_storing_snapshots_is_idempotent(spark, awkward, tmp_path):
    first_run_rows = arrow_to_rows(
        store_establishment_snapshots(spark, awkward, str(tmp_path))
    )
    assert_same_rows(
        store_establishment_snapshots(spark, awkward, str(tmp_path)), first_run_rows
    )
    assert (tmp_path / "estabelecimentos" / "year=2024" / "month=1").is_dir()


def test_store_snapshots_rejects_schema_mismatch(spark, awkward, tmp_path):
    raw_df = Registry(spark, awkward).raw(COMPANIES)
    for invalid_df in (
        raw_df.drop("razao_social"),
        raw_df.withColumn("extra", lit("x")),
        raw_df.withColumn("year", lit("2024")),
    ):
        with pytest.raises(ValueError, match="missing columns"):
            store_snapshots(invalid_df, COMPANIES, str(tmp_path))


def test_rejected_month_is_reported_with_invalid_values(spark, awkward, tmp_path):
    store_company_snapshots(spark, awkward, str(tmp_path))
    assert not (tmp_path / "empresas" / "year=2023" / "month=12").exists()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/refused/empresas").select(
            "year", "month", "raw_value"
        ),
        [(2023, 12, value) for value in ("1.000,50", "1d", "5\n", " 5", "Infinity")],
    )


@pytest.mark.parametrize("keep", ["cnpj_basico = '00000002'", "false"])
def test_replace_month_leaves_other_partitions_unchanged(
    spark, awkward, tmp_path, keep
):
    registry = Registry(spark, awkward).store([PARTNERS], str(tmp_path))
    other_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if path.parent.name != "month=1"
    }
    expected = arrow_to_rows(registry.table(PARTNERS).filter(f"month != 1 OR {keep}"))
    for month in ("01", 1):
        df = replace_month(
            registry.at(2024, 1).table(PARTNERS).filter(keep),
            PARTNERS,
            str(tmp_path),
            "2024",
            month,
        )
        assert_same_rows(df, expected)
    assert other_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_ingested_table_supports_partition_overwrite_and_compaction(
    spark, awkward, tmp_path
):
    loaded_df = ingest_partners(spark, awkward, str(tmp_path))
    expected = arrow_to_rows(loaded_df.filter("month = 4")) + arrow_to_rows(
        loaded_df.filter("month = 3").distinct()
    )
    assert_same_rows(
        replace_month(
            loaded_df.filter("month = 3").distinct(), PARTNERS, str(tmp_path), 2024, 3
        ),
        expected,
    )
    compact_table(spark, str(tmp_path), PARTNERS.name)
    assert_same_rows(Registry(spark, str(tmp_path)).table(PARTNERS), expected)


@pytest.fixture
def scattered(spark, awkward, tmp_path) -> Registry:
    """Return a registry of small, unsorted files, skewed so that duplicates of one row make up half of each month."""
    df = Registry(spark, awkward).table(ESTABLISHMENTS).filter("year = 2024")
    df = df.unionByName(
        df.selectExpr("'00000030' AS cnpj_basico", "year", "month"),
        allowMissingColumns=True,
    )
    write_partitions(df, f"{tmp_path}/estabelecimentos", max_rows_per_file=40)
    return Registry(spark, str(tmp_path))


def test_compaction_preserves_rows_and_range_partitions_files_by_key(spark, scattered):
    before = arrow_to_rows(scattered.table(ESTABLISHMENTS))
    report = compact_table(spark, scattered.root, rows_per_file=120).collect()
    assert_same_rows(scattered.table(ESTABLISHMENTS), before)
    for stats in report:
        files = list(
            Path(scattered.root).glob(
                f"estabelecimentos/year=2024/month={stats.month}/*.parquet"
            )
        )
        keys = [
            [
                key or ""
                for key in pq.ParquetFile(path).read(["cnpj_basico"])[0].to_pylist()
            ]
            for path in files
        ]
        assert 1 < len(files) == stats.files_after < stats.files_before
        assert max(map(len, keys)) < 200
        ordered_keys = [
            key
            for file in sorted(keys, key=lambda file: (file[0], file[-1]))
            for key in file
        ]
        assert ordered_keys == sorted(
            row[0] or "" for row in before if row[-1] == stats.month
        )
        non_null = [key for key in ordered_keys if key]
        assert stats[2:7] == (
            len(ordered_keys),
            ordered_keys.count(""),
            len(set(non_null)),
            non_null[0],
            non_null[-1],
        )


def test_compaction_splits_wide_rows_across_tasks_by_size(spark, tmp_path):
    wide_rows = [
        {"cnpj_basico": f"{n:04d}", "nome_fantasia": "x" * 10_000} for n in range(200)
    ]
    df = Registry(
        spark, write_tables(tmp_path / "source", estabelecimentos=wide_rows)
    ).table(ESTABLISHMENTS)
    write_partitions(df, f"{tmp_path}/estabelecimentos", max_rows_per_file=20)
    report = compact_table(spark, str(tmp_path), bytes_per_file=600_000).first()
    assert (report.row_count, report.files_before, report.files_after) == (200, 10, 4)
    assert all(
        pq.read_metadata(path).num_rows <= 60
        for path in get_file_mtimes(tmp_path / "estabelecimentos")
    )


def test_compaction_replaces_zero_padded_month_partition(spark, scattered):
    year_dir = Path(scattered.root, "estabelecimentos", "year=2024")
    (year_dir / "month=2").rename(year_dir / "month=02")
    before = arrow_to_rows(scattered.table(ESTABLISHMENTS))
    compact_table(spark, scattered.root)
    assert_same_rows(scattered.table(ESTABLISHMENTS), before)


def test_compaction_aborts_on_row_loss_and_leaves_files_unchanged(
    spark, scattered, monkeypatch
):
    mtimes = get_file_mtimes(Path(scattered.root) / "estabelecimentos")
    monkeypatch.setattr(
        compaction,
        "snapshot_filter",
        lambda year, month: expr(f"month = {month} AND uf IS NOT NULL"),
    )
    with pytest.raises(RuntimeError, match="left as it was"):
        compact_table(spark, scattered.root)
    assert get_file_mtimes(Path(scattered.root) / "estabelecimentos") == mtimes


@pytest.mark.parametrize("stop_at", range(4))
def test_compaction_merges_shards_after_interruption(
    spark, tmp_path, monkeypatch, stop_at
):
    shards = [
        (3, f"Socios{n}", zipped("".join(f"{key:04d};2\n" for key in range(n, 240, 8))))
        for n in range(8)
    ]
    warehouse = str(tmp_path / "warehouse")
    before = arrow_to_rows(
        ingest_partners(
            spark,
            write_tables(tmp_path / "source", source_archives=answers(*shards)),
            warehouse,
        )
    )
    with stopping(monkeypatch, stop_at):
        compact_table(spark, warehouse, PARTNERS.name, rows_per_file=100)
    assert_same_rows(Registry(spark, warehouse).table(PARTNERS), before)
    assert (
        compact_table(spark, warehouse, PARTNERS.name, rows_per_file=100)
        .first()
        .files_after
        == 3
    )
    assert_same_rows(Registry(spark, warehouse).table(PARTNERS), before)
    files = sorted(
        pq.ParquetFile(path).read()[0].to_pylist()
        for path in Path(warehouse, "socios").rglob("*.parquet")
    )
    assert [key for keys in files for key in keys] == [
        f"{key:04d}" for key in range(240)
    ]
    assert_same_rows(
        get_warehouse_status(spark, warehouse), [("socios", 2024, 3, 8, 0, 240)]
    )


def test_late_arriving_snapshot_preserves_latest_flags_and_other_buckets(
    spark, tmp_path
):
    def merge_snapshot(name: str, month: int, keys) -> dict[str, bool]:
        source = write_tables(
            tmp_path / name,
            estabelecimentos=[{"cnpj_basico": key, "month": month} for key in keys],
        )
        return {
            row.cnpj: row.in_latest
            for row in merge_current_establishments(
                spark, source, output=str(table)
            ).collect()
        }

    table = tmp_path / "current"
    keys = [f"{n}" for n in range(100)]
    merge_snapshot("new", 2, keys)
    mtimes = get_file_mtimes(table)
    assert merge_snapshot("old", 1, ["gone"]) == dict.fromkeys(keys, True) | {
        "gone": False
    }
    assert (
        mtimes.items() < get_file_mtimes(table).items()
        and len(get_file_mtimes(table)) == len(mtimes) + 1
    )


def test_change_feed_can_be_built_incrementally(spark, awkward, tmp_path):
    full_df = establishment_changes(spark, awkward)
    periods = list_snapshot_periods(full_df)
    establishment_changes(spark, awkward, str(tmp_path), periods[:-1:2])
    assert_same_rows(
        establishment_changes(
            spark, awkward, str(tmp_path), periods[1::2] + periods[-1:]
        ),
        full_df,
    )


def test_migration_copies_larger_duplicate_partition_once_without_modifying_source(
    spark, tmp_path
):
    legacy_dir = tmp_path / "old"
    warehouse = tmp_path / "new"
    for month, parts in {
        "1": [["a"]],
        "01": [["a", "a"], [None, "b"]],
        "12": [["c"]],
        "06": [],
    }.items():
        (folder := legacy_dir / "Cnaes" / "year=2024" / f"month={month}").mkdir(
            parents=True
        )
        for index, codes in enumerate(parts):
            write_rows(
                folder / f"{index}.parquet",
                "cnaes",
                [{"codigo": code, "year": None, "month": None} for code in codes],
            )
    expected = [("cnaes", 2024, 1, "01", 1, 4, 2), ("cnaes", 2024, 12, "12", 0, 1, 1)]
    before = get_file_mtimes(legacy_dir)
    assert_same_rows(migrate_store(spark, str(legacy_dir), str(warehouse)), expected)
    warehouse_mtimes = get_file_mtimes(warehouse)
    assert_same_rows(migrate_store(spark, str(legacy_dir), str(warehouse)), expected)
    assert (
        get_file_mtimes(warehouse) == warehouse_mtimes
        and get_file_mtimes(legacy_dir) == before
    )


def test_regional_extract_includes_transitive_owners_and_supports_lookups(
    spark, tmp_path
):
    chain = [f"{n:08d}" for n in range(40)]
    source = write_tables(
        tmp_path / "source",
        estabelecimentos=[
            {"cnpj_basico": chain[0], "uf": "MG", "cnae_fiscal_secundario": " 1 ,,2"},
            {"cnpj_basico": chain[0], "uf": "SP"},
            {
                "cnpj_basico": chain[-1],
                "uf": "SP",
                "identificador_matriz_filial": "1",
                "cnae_fiscal_principal": "3",
            },
            {
                "cnpj_basico": "other",
                "uf": "SP",
                "identificador_matriz_filial": "1",
                "cnae_fiscal_principal": "4",
            },
        ],
        socios=[
            {
                "cnpj_basico": owned,
                "identificador_socio": "1",
                "cpf_cnpj_do_socio": f"{owner}000100",
            }
            for owned, owner in [
                *zip(chain, chain[1:]),
                (chain[-1], chain[5]),
                ("other", chain[0]),
            ]
        ],
        cnaes=[{"codigo": code, "descricao": f"activity {code}"} for code in "12344"],
    )
    result_df = regional_registry_extract(
        spark, source, output=str(tmp_path / "extract")
    )
    expected_keys = {
        "socios": chain,
        "estabelecimentos": [chain[0], chain[-1]],
        "cnaes": "123",
    }
    assert_same_rows(
        result_df,
        [(table, key, 1) for table, keys in expected_keys.items() for key in keys],
    )
    assert (
        establishment_lookup(spark, str(tmp_path / "extract"), 2024, 1, chain[-1])
        .first()
        .cnae
        == "activity 3"
    )


def test_merge_is_order_independent_and_recovers_from_interruption(
    spark, awkward, tmp_path, monkeypatch
):
    expected = arrow_to_rows(merge_current_establishments(spark, awkward))
    merge_current_establishments(spark, awkward, [202404, 202309], str(tmp_path))
    before = arrow_to_rows(open_current_table(spark, str(tmp_path)).read())

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders, "touch", raise_interrupt)
        merge_current_establishments(spark, awkward, [202401], str(tmp_path))
    assert_same_rows(open_current_table(spark, str(tmp_path)).read(), before)
    assert_same_rows(
        merge_current_establishments(
            spark, awkward, [202401, 202402, 202312, 202401], str(tmp_path)
        ),
        expected,
    )


def test_all_rows_with_invalid_cnpj_are_quarantined(spark, awkward, tmp_path):
    validation_df = validate_establishment_numbers(spark, awkward, str(tmp_path))
    assert {row.verdict for row in validation_df.collect()} == {
        "valid",
        "malformed",
        "wrong_digits",
    }
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine"))
        .groupBy("cnpj", "verdict")
        .count(),
        validation_df.filter("verdict != 'valid'").drop("expected_digits"),
    )
    assert (
        sum(row.row_count for row in validation_df.collect())
        == query(awkward, "SELECT count(*) FROM estabelecimentos")[0][0]
    )


def test_missing_registry_raises_and_missing_table_is_empty(spark, tmp_path):
    assert Registry(spark, str(tmp_path)).table(PARTNERS).isEmpty()
    with pytest.raises(FileNotFoundError):
        Registry(spark, str(tmp_path / "nowhere")).table(PARTNERS)


def test_cluster_requires_shared_checkpoint_dir():
    def make_session(checkpoint_dir: str | None) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(
            sparkContext=context, conf={folders.CHECKPOINT_SETTING: checkpoint_dir}
        )

    assert folders.shared_folder(make_session("hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_SETTING):
        folders.shared_folder(make_session(None))


def test_registry_reads_per_archive_layout_with_zero_padded_months(spark, tmp_path):
    folder = tmp_path / "Socios0" / "year=2024" / "month=08"
    folder.mkdir(parents=True)
    nulls = pa.nulls(1, pa.int32())
    pq.write_table(
        pa.table({"cnpj_basico": ["1"], "year": nulls, "month": nulls}),
        folder / "chunk.parquet",
    )
    df = Registry(spark, str(tmp_path)).at(2024, 8).table(PARTNERS)
    assert arrow_to_rows(df.select("cnpj_basico", "year", "month")) == [("1", 2024, 8)]
